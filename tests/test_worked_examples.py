"""Tests with hand-calculated expected results on small synthetic series.

Compared with a linear uptrend, a three-bar window scores 1 if it rises linearly, 0.5 for patterns
like [1, 3, 2] or [2, 1, 3], 0 if its first and last prices are equal, and -1 if it falls linearly.
"""

from datetime import date, datetime, timedelta

import pytest

from chartrhyme.functions import scoring
from chartrhyme.operators import adjustment, forecast, quality, search
from chartrhyme.operators.comovement import lead_lag
from chartrhyme.operators.history import roll_forward
from chartrhyme.operators.motifs import nearest_neighbours
from chartrhyme.operators.probes import past_only_matches
from chartrhyme.operators.requests import process_requests
from chartrhyme.operators.series import BLOCK_SIZE_SETTING, Series
from chartrhyme.sources.catalog import SCHEMAS
from tests.support import create_df, collect_sorted_rows, create_series, settings

# The historical windows score 1, 1, 0, -1, -1, 0.5 and 1 against the last three bars.
PRICES = [1, 2, 3, 4, 3, 2, 1, 3, 5, 10, 20, 30]
LABELLED_SCHEMA = "struct<ts: array<string>, price: array<double>>"


@pytest.fixture(autouse=True)
def tiny_blocks(spark):
    with settings(spark, {BLOCK_SIZE_SETTING: 2}):
        yield


def collect_rounded_rows(df, *columns):
    rows = collect_sorted_rows(df, *columns)
    return [
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    ]


def timestamp_at(minute):
    return datetime(2024, 1, 2, 23, 55) + timedelta(minutes=minute)


def test_similar_episodes(spark):
    episodes = search.similar_episodes(create_series(spark, A=PRICES), size=3)
    assert collect_rounded_rows(episodes) == [
        ("A", 0, 2, 0, 3, 0, 1.0),
        ("A", 6, 1, 6, 8, 6, 1.0),
    ]


def test_mirror_match_finds_most_negative_correlation(spark):
    matches = search.best_self_match(
        create_series(spark, A=PRICES), 3, scoring.best_by_mirror
    )
    assert collect_rounded_rows(matches, "start_idx", "correlation") == [(3, -1.0)]


def test_returns_match_ignores_trend_that_dominates_price_match(spark):
    # The returns of 2, 6, 12, 18 equal the snapshot's returns plus one.
    series = create_series(spark, A=[5, 9, 8, 5, 2, 6, 12, 18, 100, 200, 200, 100])
    assert collect_rounded_rows(search.best_self_match(series, 4), "start_idx") == [
        (0,)
    ]
    matches = search.best_self_match(series, 4, scoring.best_by_returns)
    assert collect_rounded_rows(matches, "start_idx", "similarity") == [(4, 1.0)]


def test_process_search_requests(spark):
    far_future_ts = datetime(9999, 12, 30)
    bars = [
        ("A", timestamp_at(minute), float(price)) for minute, price in enumerate(PRICES)
    ]
    bars.append(("A", far_future_ts, 40.0))
    bars = create_df(spark, "symb string, ts timestamp_ntz, price double", bars)
    request_params = [
        (timestamp_at(11), 3, None),
        (timestamp_at(11), 3, 4),
        (timestamp_at(6.5), 3, 3),
        (timestamp_at(4), 3, 9),
        (timestamp_at(11), 1, 9),
    ]
    request_params += [(far_future_ts, 3, 5)]
    requests = create_df(
        spark,
        SCHEMAS["search_requests"],
        [(i, "A", *r) for i, r in enumerate(request_params)],
    )
    assert collect_rounded_rows(process_requests(Series.from_bars(bars), requests)) == [
        (0, "matched", timestamp_at(0), timestamp_at(2), 1.0),
        (1, "matched", timestamp_at(6), timestamp_at(8), 1.0),
        (2, "matched", timestamp_at(1), timestamp_at(3), -1.0),
        (3, "no_match", None, None, None),
        (4, "invalid", None, None, None),
        (5, "matched", timestamp_at(6), timestamp_at(8), 1.0),
    ]


def test_nearest_neighbours_returns_earliest_best_match_in_either_direction(spark):
    neighbours = nearest_neighbours(
        create_series(spark, A=[1, 2, 3, 1, 2, 3, 4]), size=3
    )
    expected = [(0, 3, 1.0), (1, 4, -0.5), (2, None, None), (3, 0, 1.0), (4, 0, 1.0)]
    assert (
        collect_rounded_rows(neighbours, "start_idx", "match_idx", "similarity")
        == expected
    )


def test_lead_lag(spark):
    prices = [10.0, 12.0, 9.0, 15.0, 14.0, 20.0, 8.0, 9.0]
    bars = [
        (symb, timestamp_at(5 * slot + delay), scale * price)
        for symb, delay, scale in (("A", 0, 1), ("B", 10, 2))
        for slot, price in enumerate(prices)
    ]
    bars = create_df(spark, "symb string, ts timestamp_ntz, price double", bars)
    pairs = create_df(spark, "symb_a string, symb_b string", [("A", "B")])
    assert collect_rounded_rows(lead_lag(bars, pairs, min_slots=5)) == [
        ("A", "B", 10, 7, 1.0)
    ]


def test_past_only_match(spark):
    blocks = create_series(spark, A=[1, 3, 2, 1, 4, 5, 6]).window_blocks(3)
    schema = "symb string, live struct<ts: array<long>, price: array<double>>"
    snapshots = create_df(spark, schema, [("A", {"ts": [4, 5, 6], "price": [4, 5, 6]})])
    assert collect_rounded_rows(past_only_matches(blocks, snapshots)) == [
        ("A", 4, 1.0, 0, 0.5, False)
    ]


def test_roll_forward(spark):
    history_rows = [("A", "1", 10.0), ("A", "2", 20.0), ("A", "3", 30.0)]
    messages = [("A", 1, [33, 44]), ("A", 0, [31, 41]), ("B", 2, [5, 6])]
    snapshots = create_df(
        spark,
        f"symb string, msg_offset long, live {LABELLED_SCHEMA}, last_label string,"
        " arrived_at timestamp_ntz, topic string, msg_partition int, object_pos int",
        [
            (s, i, {"ts": ["3", "4"], "price": p}, "4", timestamp_at(0), "t", 0, 0)
            for s, i, p in messages
        ],
    )
    history = create_df(spark, "symb string, label string, price double", history_rows)
    assert collect_rounded_rows(roll_forward(history, snapshots, hist_size=3)) == [
        ("A", "2", 20.0, "unchanged"),
        ("A", "3", 33.0, "updated"),
        ("A", "4", 44.0, "inserted"),
        ("B", "3", 5.0, "inserted"),
        ("B", "4", 6.0, "inserted"),
    ]


def test_backtest(spark):
    # At bar 8, the best match (bars 0-2) forecasts that the price doubles, but it actually halves.
    series = create_series(spark, A=[1, 2, 3, 2, 6, 9, 10, 20, 30, 33, 15])
    assert collect_rounded_rows(forecast.backtest(series, [3], horizon=2)) == [
        ("A", 3, 8, 0, 1.0, 2.0, 0.5, 10)
    ]


def test_trading_curve(spark):
    trials = [
        (0.9, 1.1, 2.0),
        (0.5, 1.1, 4.0),
        (0.9, 1.1, 0.25),
        (0.9, 1.0, 2.0),
        (0.8, 1.1, 2.0),
    ]
    rows = [("A", ts, *trial) for ts, trial in enumerate(trials)] + [
        ("B", 0, 0.9, 1.1, 0.5)
    ]
    schema = "symb string, ts long, similarity double, forecast_growth double, actual_growth double"
    assert collect_rounded_rows(
        forecast.trading_curve(create_df(spark, schema, rows))
    ) == [
        ("A", 0, True, 2.0, 1.0, 2.0),
        ("A", 1, False, 2.0, 1.0, 8.0),
        ("A", 2, True, 0.5, 0.25, 2.0),
        ("A", 3, False, 0.5, 0.25, 4.0),
        ("A", 4, True, 1.0, 0.5, 8.0),
        ("B", 0, True, 0.5, 0.5, 0.5),
    ]


def test_stock_split_masks_uptrend_until_prices_are_adjusted(spark):
    prices = [20.0, 22.0, 12.0, 10.0, 14.0]
    bars = [("A", f"2024010{day}", price) for day, price in enumerate(prices, 1)]
    history = Series.from_bars(
        create_df(spark, "symb string, ts string, price double", bars)
    )
    split = (1, "A", date(2024, 1, 3), "split", 0.5)
    future_action = (2, "A", date(2025, 1, 1), None, 0.1)
    actions = create_df(
        spark, SCHEMAS["corporate_actions"], [split, split, future_action]
    )
    steps = adjustment.adjustment_steps(actions, as_of=date(2024, 6, 1))
    adjusted = [
        row[3:]
        for row in collect_rounded_rows(adjustment.adjusted_bars(history, steps))
    ]
    assert adjusted == [(1, 0.5, 10), (1, 0.5, 11), (0, 1, 12), (0, 1, 10), (0, 1, 14)]

    live_window = {"ts": ["20240201", "20240202", "20240203"], "price": [1, 2, 3]}
    snapshots = create_df(
        spark, f"symb string, live {LABELLED_SCHEMA}", [("A", live_window)]
    )
    assert collect_rounded_rows(
        adjustment.raw_and_adjusted_matches(history, snapshots, steps, size=3)
    ) == [("A", "20240103", "20240105", 0.5, "20240101", "20240103", 1.0, True)]


def test_price_jumps(spark):
    jumps = quality.price_jumps(create_series(spark, A=[95, 100, 125, 50, 50]))
    assert collect_rounded_rows(jumps) == [
        ("A", 2, 125.0, 1, 100.0, 1.25),
        ("A", 3, 50.0, 2, 125.0, 0.4),
    ]


def test_offset_gaps(spark):
    records = [("t", 0, offset) for offset in (3, 4, 4, 8, 10)] + [
        ("t", 1, 5),
        ("u", 0, 6),
    ]
    archive = create_df(
        spark, "topic string, msg_partition int, msg_offset long", records
    )
    assert collect_rounded_rows(quality.offset_gaps(archive)) == [
        ("t", 0, 5, 7, 3),
        ("t", 0, 9, 9, 1),
    ]
