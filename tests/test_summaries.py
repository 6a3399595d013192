"""Compare stored sketch estimates with exact results on data that exceeds sketch capacity."""

import math
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chartrhyme.operators.summaries import FeedSummaries
from chartrhyme.plans.bars import approx_feed_trends, approx_symbol_turnover
from tests.support import collect_sorted_rows

HOUR = timedelta(hours=1)


def load_valid_ticks(path):
    ticks = (
        pq.read_table(path)
        .to_pandas()
        .dropna(subset=["symb", "ts"])
        .drop_duplicates("tick_id")
    )
    delay = (ticks.received_at - ticks.ts) // timedelta(microseconds=1) / 1e6
    return ticks.assign(hour=ticks.received_at.dt.floor("h"), delay=delay)


def assert_summary_matches(row, ticks):
    delays = np.sort(ticks.delay)
    symbol_count = ticks.symb.nunique()
    assert (
        row.tick_count == len(ticks)
        and abs(row.symbol_count - symbol_count) <= 0.03 * symbol_count
    )
    for quantile, delay in ((0.5, row.median_delay), (0.99, row.p99_delay)):
        min_rank = np.searchsorted(delays, delay) + 1
        max_rank = np.searchsorted(delays, delay, "right")
        tolerance = 0.005 * len(delays) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(delays) <= max_rank + tolerance
        )


def assert_trends_match(trends, ticks):
    rows = trends.collect()
    assert sorted(row.hour_start for row in rows) == sorted(ticks.hour.unique())
    for row in rows:
        in_week = ticks.hour.between(row.hour_start - 167 * HOUR, row.hour_start)
        assert_summary_matches(row, ticks[in_week])
        symbols, prev_symbols = (
            {*ticks.symb[ticks.hour == row.hour_start - n * HOUR]} for n in (0, 1)
        )
        tolerance = math.ceil(0.03 * len(symbols | prev_symbols)) if prev_symbols else 0
        assert abs(row.shared_symbols - len(symbols & prev_symbols)) <= tolerance


def assert_turnover_matches(turnover, ticks):
    prev_symbols = set()
    ticks_by_day = ticks.groupby(ticks.received_at.dt.date)
    for row, (day, day_ticks) in zip(
        turnover.orderBy("feed_date").collect(), ticks_by_day, strict=True
    ):
        assert row.feed_date == day
        assert_summary_matches(row, day_ticks)
        symbols = set(day_ticks.symb)
        expected = [
            len(symbols & prev_symbols),
            len(symbols - prev_symbols),
            len(prev_symbols - symbols),
        ]
        assert list(row[-3:]) == pytest.approx(
            expected, abs=0.03 * len(symbols | prev_symbols)
        )
        prev_symbols = symbols


@pytest.fixture(scope="module")
def busy_feed(tmp_path_factory):
    rng = np.random.default_rng(8)
    tick_count = 400_000
    hours = rng.choice([0, 1, 2, 30, 167, 168, 169, 400], tick_count)
    seconds = hours * 3600 + np.arange(tick_count) % 3600
    received_at = np.datetime64("2024-01-01T20", "us") + seconds * 10**6
    columns = {
        "tick_id": np.arange(tick_count),
        "symb": (rng.integers(0, 60_000, tick_count) + 150 * hours).astype(str),
        "ts": received_at - (1e5 * rng.lognormal(hours / 100, 2) - 2e4).astype(int),
        "received_at": received_at,
    }
    path = tmp_path_factory.mktemp("feed") / "ticks.parquet"
    pq.write_table(pa.table(columns), path)
    return str(path)


def test_merged_and_intersected_sketches_stay_within_error_bounds(
    spark, tmp_path, busy_feed
):
    FeedSummaries(spark, str(tmp_path)).add(spark.read.parquet(busy_feed))
    summaries = FeedSummaries(spark, str(tmp_path))
    ticks = load_valid_ticks(busy_feed)
    assert_trends_match(summaries.trends(), ticks)
    assert_turnover_matches(summaries.turnover(), ticks)
    assert all(str(tmp_path) in path for path in summaries.trends().inputFiles())
    assert summaries.read().where("length(delays) + length(symbols) > 200000").isEmpty()


def test_daily_load_is_idempotent_and_does_not_rewrite_other_days(
    spark, tmp_path, market
):
    ticks = spark.read.parquet(f"{market}/ticks.parquet")
    is_target_date = ticks.received_at.cast("date") == "2024-03-18"
    summaries = FeedSummaries(spark, str(tmp_path))
    summaries.add(ticks.where(~is_target_date))
    existing_files = set(summaries.read().inputFiles())
    for _ in range(2):
        summaries.add(ticks.where(is_target_date))
    assert existing_files < set(summaries.read().inputFiles())
    counts = load_valid_ticks(f"{market}/ticks.parquet").groupby("hour").size()
    assert collect_sorted_rows(summaries.read(), "hour_start", "tick_count") == list(
        counts.items()
    )


def test_summary_jobs_handle_edge_case_rows(spark, market):
    ticks = load_valid_ticks(f"{market}/ticks.parquet")
    assert_trends_match(approx_feed_trends(spark, market), ticks)
    assert_turnover_matches(approx_symbol_turnover(spark, market), ticks)
