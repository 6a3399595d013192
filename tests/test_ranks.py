"""Compare rank correlations with their textbook definitions."""

import math
import random
import statistics
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chartrhyme.functions import ranks, scoring
from chartrhyme.operators.search import best_self_match
from chartrhyme.plans.matching import kendall_match
from tests import brute_force
from tests.market import random_walk
from tests.support import collect_sorted_rows, create_series


def plain_spearman(first, second):
    both_vary = len(set(first)) > 1 and len(set(second)) > 1
    return (
        statistics.correlation(first, second, method="ranked")
        if both_vary
        else math.nan
    )


def plain_kendall(first, second):
    x_signs, y_signs = (
        [(a < b) - (a > b) for a, b in combinations(values, 2)]
        for values in (first, second)
    )
    untied_product = sum(map(abs, x_signs)) * sum(map(abs, y_signs))
    return (
        sum(a * b for a, b in zip(x_signs, y_signs)) / math.sqrt(untied_product)
        if untied_product
        else math.nan
    )


PRICES = st.sampled_from([1.0, 2.0, 2.5, 3.0, 1e300])


@pytest.mark.parametrize(
    ("sliding", "plain"),
    [(ranks.spearman, plain_spearman), (ranks.kendall, plain_kendall)],
)
@given(
    st.lists(PRICES, min_size=8, max_size=30), st.lists(PRICES, min_size=2, max_size=8)
)
def test_sliding_scores_match_per_window_reference(sliding, plain, history, live):
    expected = [
        plain(live, window) for window in brute_force.windows(history, len(live))
    ]
    assert sliding(np.array(history), np.array(live)) == pytest.approx(
        expected, nan_ok=True
    )


@pytest.mark.usefixtures("as_if_large")
def test_outlier_dominates_price_match_but_not_rank_matches(spark):
    rng = random.Random(4)
    pattern = random_walk(rng, 59)
    history = random_walk(rng, 400)
    history[100:159], history[330] = pattern, 1e9
    series = create_series(spark, A=[*history, *pattern[:30], 1e9, *pattern[31:]])
    measures = scoring.best_by_price, scoring.best_by_spearman, scoring.best_by_kendall
    starts = [
        best_self_match(series, measure=measure).first().start_idx
        for measure in measures
    ]
    assert starts == [300, 100, 100]


@pytest.mark.usefixtures("as_if_large")
def test_kendall_match_equals_brute_force(spark, market):
    expected = []
    for symb, prices in sorted(brute_force.load_bars_by_symbol(market).items()):
        all_scores = (
            plain_kendall(prices[-59:], w) for w in brute_force.windows(prices[:-59])
        )
        if scores := {
            start: tau for start, tau in enumerate(all_scores) if not math.isnan(tau)
        }:
            best_start = brute_force.find_best_start(scores)
            expected.append((symb, best_start, pytest.approx(scores[best_start])))
    assert (
        collect_sorted_rows(
            kendall_match(spark, market), "symb", "start_idx", "similarity"
        )
        == expected
    )
