"""Test sessions that overlap or cross midnight, and bars far outside the trading calendar."""

from datetime import datetime, timedelta

import pytest

from chartrhyme.operators.calendar import fill_gaps, session_coverage
from chartrhyme.operators.series import Series
from tests.support import create_df, collect_sorted_rows


def timestamp_at(minutes):
    return datetime(2024, 1, 2) + timedelta(minutes=minutes)


@pytest.fixture
def sessions(spark):
    rows = [
        (timestamp_at(-1).date(), timestamp_at(-2), timestamp_at(2)),
        (timestamp_at(0).date(), timestamp_at(1), timestamp_at(3.5)),
    ]
    return create_df(
        spark, "session_date date, open_ts timestamp_ntz, close_ts timestamp_ntz", rows
    )


@pytest.fixture
def bars(spark):
    timestamps = [
        datetime(1900, 1, 1),
        timestamp_at(-0.5),
        timestamp_at(2),
        datetime(9999, 1, 1),
    ]
    rows = [("A", ts, float(price)) for price, ts in enumerate(timestamps)]
    return create_df(spark, "symb string, ts timestamp_ntz, price double", rows)


def test_forward_fills_each_minute_once_without_lookahead(bars, sessions):
    assert collect_sorted_rows(
        fill_gaps(Series.from_bars(bars), sessions), "ts", "price", "is_filled"
    ) == [
        (timestamp_at(-2), 0, True),
        (timestamp_at(-1), 0, True),
        (timestamp_at(0), 1, True),
        (timestamp_at(1), 1, True),
        (timestamp_at(2), 2, False),
        (timestamp_at(3), 2, True),
    ]


def test_coverage_counts_minutes_per_session(bars, sessions):
    assert collect_sorted_rows(session_coverage(bars, sessions)) == [
        ("A", timestamp_at(-1).date(), 4, 1, 2),
        ("A", timestamp_at(0).date(), 3, 1, 1),
    ]
