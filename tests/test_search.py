"""Tests for similarity search on handcrafted series and for metrics not expressible in SQL."""

import pytest

from chartrhyme.functions.scoring import best_by_screening
from chartrhyme.operators.forecast import continuation
from chartrhyme.operators.search import (
    best_self_match,
    select_non_overlapping,
    similarity_profile,
)
from chartrhyme.operators.series import BLOCK_SIZE_SETTING
from chartrhyme.plans import matching
from tests import brute_force
from tests.support import create_df, collect_sorted_rows, create_series, settings


@pytest.fixture(scope="module", params=[2, 2048])
def corner_cases(spark, request):
    """Build edge-case series, each with a price history followed by a three-bar snapshot."""
    with settings(spark, {BLOCK_SIZE_SETTING: request.param}):
        return create_series(
            spark,
            tie=[1, 2, 4, 1, 2, 4] + [10, 20, 40],
            flat_first=[5, 5, 5, 6, 8] + [1, 2, 4],
            flat_last=[1, 2, 4, 4, 4] + [1, 2, 4],
            flat_snapshot=[1, 2, 4, 3] + [7, 7, 7],
            negative=[9, 7, 4, 3] + [1, 2, 3],
            one_window=[1, 2, 4] + [1, 2, 4],
            too_short=[1, 2] + [1, 2, 4],
        )


def test_best_match_in_corner_cases(corner_cases):
    matches = best_self_match(corner_cases, 3)
    assert collect_sorted_rows(
        matches, "symb", "start_idx", "scored_windows", "similarity"
    ) == [
        ("flat_first", 2, 2, pytest.approx(1)),
        ("flat_last", 0, 2, pytest.approx(1)),
        ("negative", 1, 2, pytest.approx(-0.960768922831)),
        ("one_window", 0, 1, pytest.approx(1)),
        ("tie", 0, 4, pytest.approx(1)),
    ]


def test_constant_windows_have_null_similarity(corner_cases):
    unscored = similarity_profile(corner_cases, 3).filter("similarity IS NULL")
    assert collect_sorted_rows(unscored, "symb", "start_idx") == [
        ("flat_first", 0),
        ("flat_last", 2),
        ("flat_snapshot", 0),
        ("flat_snapshot", 1),
    ]


def test_continuation_stops_at_snapshot(corner_cases):
    bars = continuation(corner_cases, 3, horizon=5)
    assert collect_sorted_rows(bars, "symb", "bars_ahead", "projected_price") == [
        ("flat_last", 1, 4.0),
        ("flat_last", 2, 4.0),
        ("tie", 1, 10.0),
        ("tie", 2, 20.0),
        ("tie", 3, 40.0),
    ]


def test_selection_skips_all_windows_overlapping_higher_ranked_matches(spark):
    peaks = {10: 1.0, 30: 0.9}
    candidates = [
        ("A", idx + d, score - abs(d) / 99)
        for idx, score in peaks.items()
        for d in range(-3, 4)
    ]
    schema = "symb string, start_idx long, similarity double"
    windows = create_df(spark, schema, [*candidates, ("A", 50, -1.0), ("A", 60, None)])
    selected = select_non_overlapping(windows, ["symb"], size=4, count=3)
    assert collect_sorted_rows(selected, "match_rank", "start_idx") == [
        (1, 10),
        (2, 30),
        (3, 50),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_dtw_match_equals_brute_force(spark, market):
    expected = []
    for symb, prices in sorted(brute_force.load_bars_by_symbol(market).items()):
        snapshot = brute_force.min_max_scale(prices[-59:])
        scores = {
            start: -brute_force.warp_cost(
                snapshot, brute_force.min_max_scale(prices[start : start + 59]), 5
            )
            for start in brute_force.score_past_windows(prices)
        }
        if scores:
            start = brute_force.find_best_start(scores)
            expected.append((symb, start, pytest.approx(-scores[start], abs=1e-12)))
    matches = matching.warped_match(spark, market)
    assert collect_sorted_rows(matches, "symb", "start_idx", "warp_cost") == expected


@pytest.mark.usefixtures("as_if_large")
def test_screening_reports_exact_score_within_tolerance_of_best(spark, market):
    scores = brute_force.scores_by_symbol(market)
    matches = matching.approx_best_match(spark, market).collect()
    assert sorted(row.symb for row in matches) == list(scores)
    for row in matches:
        assert row.similarity == pytest.approx(
            scores[row.symb][row.start_idx], abs=1e-12
        )
        assert row.similarity >= max(scores[row.symb].values()) - 1e-4


def test_screening_detects_small_moves_next_to_large_prices(spark):
    history = [3e12, 1e12, 2e12, 1.000001, 1.000002, 1.000004, 1.000003, 5e12, 4e12]
    series = create_series(spark, A=history + [1, 2, 4, 3])
    assert collect_sorted_rows(
        best_self_match(series, 4, best_by_screening), "start_idx"
    ) == [(3,)]
