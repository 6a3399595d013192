"""Compare approximate and exact search, with and without splitting symbols into blocks."""

from datetime import datetime

import pytest

from chartrhyme.operators.screening import MAX_UNSPLIT_ROWS, approx_best_matches
from chartrhyme.plans.sql import build_statement
from chartrhyme.sources.catalog import SCHEMAS, read_table
from tests.support import (
    get_executed_operators,
    create_df,
    collect_sorted_rows,
    run_sql,
)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("max_whole_rows", [0, 300, MAX_UNSPLIT_ROWS])
def test_approx_matches_are_valid_windows_within_tolerance_of_best(
    spark, market, max_whole_rows
):
    profile = run_sql(build_statement("similarity_profile"), market).to_pylist()
    windows = {(row["symb"], row["start_idx"]): row for row in profile}
    exact_matches = run_sql(build_statement("best_match"), market).to_pylist()
    best_scores = {row["symb"]: row["similarity"] for row in exact_matches}
    bars = read_table(spark, market, "minute_bars")
    matches = (
        approx_best_matches(bars, max_whole_rows=max_whole_rows).toArrow().to_pylist()
    )
    assert sorted(row["symb"] for row in matches) == sorted(best_scores)
    for row in matches:
        window = windows[row["symb"], row["start_idx"]]
        assert row == window | {
            "similarity": pytest.approx(window["similarity"], abs=1e-12)
        }
        assert row["similarity"] >= best_scores[row["symb"]] - 1e-4


def test_uses_latest_valid_version_of_each_bar(spark):
    def timestamp_at(minute):
        return datetime(2024, 3, 12, 9, minute)

    prices = [5.0, 9.0, 8.0, 2.0, 1.0, 2.0, 4.0]
    rows = [(i, "A", timestamp_at(i), price, 1) for i, price in enumerate(prices)]
    rows += [(20, "A", timestamp_at(1), 6.0, 1)] * 2 + [
        (21, "A", timestamp_at(1), -1.0, 1),
        (19, "A", timestamp_at(1), 1.0, 1),
    ]
    matches = approx_best_matches(
        create_df(spark, SCHEMAS["minute_bars"], rows[::-1]), size=3
    )
    assert collect_sorted_rows(matches) == [
        ("A", 0, timestamp_at(0), timestamp_at(2), pytest.approx(1.0))
    ]


def test_medium_length_series_use_one_shuffle_and_no_joins(spark, market):
    plan = get_executed_operators(
        approx_best_matches(read_table(spark, market, "minute_bars"))
    )
    assert sum(line.startswith("Exchange") for line in plan) == 1
    assert not any("Join" in line for line in plan)


def test_empty_table_returns_no_matches(spark):
    assert (
        approx_best_matches(create_df(spark, SCHEMAS["minute_bars"], [])).count() == 0
    )
