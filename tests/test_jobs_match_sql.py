"""Check that jobs with a SQL equivalent return the same results as their reference queries."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chartrhyme.plans import sql
from chartrhyme.plans.registry import JOBS
from tests.support import assert_same_table, run_sql

JOBS_WITH_SQL = [
    name for name in JOBS if (Path(sql.__file__).parent / f"{name}.sql").exists()
]

REPRESENTATIVE_JOBS = [
    "batch_match_report",
    "best_match",
    "concurrent_episodes",
    "cross_symbol_match",
    "gap_filled_bars",
    "history_rejects",
    "long_snapshot_match",
    "match_chains",
    "nightly_archive_match",
    "pair_lead_lag",
    "request_outcomes",
    "resampled_bars",
    "snapshot_replay_matches",
    "walk_forward_backtest",
]


def assert_matches_sql(spark, job_name, data_dir):
    expected = run_sql(sql.build_statement(job_name), data_dir)
    assert expected.num_rows > 0
    assert_same_table(JOBS[job_name](spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("name", REPRESENTATIVE_JOBS)
def test_job_matches_sql_on_sample_tables(spark, sample_tables, name):
    assert_matches_sql(spark, name, sample_tables)


@pytest.mark.parametrize(
    "name",
    [
        "approx_feed_trends",
        "approx_market_match",
        "approx_symbol_turnover",
        "backtest_scorecard",
        "batch_match_report",
        "concurrent_episodes",
        "feed_outages",
        "long_snapshot_match",
        "market_analog_dates",
        "nightly_archive_match",
        "shape_clusters",
        "trade_markouts",
        "trailing_vwap",
    ],
)
def test_job_returns_no_rows_for_empty_tables(spark, market, tmp_path, name):
    for table_path in Path(market).iterdir():
        pq.write_table(
            pq.read_schema(table_path).empty_table(), tmp_path / table_path.name
        )
    assert JOBS[name](spark, str(tmp_path)).count() == 0
