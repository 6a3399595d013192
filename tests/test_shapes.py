"""The arithmetic that runs inside tasks."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartrhyme.functions.shapes import ScaledWindows, best_in_range, min_max_quantize
from tests import brute_force

PRICES = st.integers(-3, 40).map(lambda cents: cents / 7)
relaxed_settings = settings(deadline=None, database=None)


def test_scaling_truncates_instead_of_rounding():
    assert min_max_quantize(np.array([[0.0, 2.0, 3.0]])).tolist() == [
        [0, 666_666, 1_000_000]
    ]


@relaxed_settings
@given(
    st.lists(PRICES, min_size=5, max_size=40), st.lists(PRICES, min_size=5, max_size=5)
)
def test_correlation_equals_the_textbook_value(history, snapshot):
    scores = ScaledWindows.from_prices(np.array(snapshot)).correlate(
        ScaledWindows.sliding(np.array(history), 5)
    )
    expected = [
        brute_force.similarity(snapshot, w) for w in brute_force.windows(history, 5)
    ]
    np.testing.assert_allclose(scores[0], np.array(expected, dtype=float), atol=1e-14)


@relaxed_settings
@given(
    st.lists(st.integers(0, 3), min_size=4, max_size=150),
    st.integers(-9, 20),
    st.integers(0, 30),
)
def test_best_in_range_takes_the_earliest_of_many_ties(history, behind, width):
    windows = ScaledWindows.sliding(np.array(history, dtype=float), 4)
    first = np.arange(len(windows)) - behind
    positions, scores = best_in_range(windows, windows, first, first + width)
    for query, row in enumerate(windows.correlate(windows)):
        allowed = {
            start: score
            for start, score in enumerate(row)
            if 0 <= start - first[query] <= width and not np.isnan(score)
        }
        if allowed:
            best = brute_force.find_best_start(allowed)
            assert (positions[query], scores[query]) == (best, allowed[best])
        else:
            assert np.isnan(scores[query])


@pytest.mark.parametrize("size", [20, 59, 120])
def test_equal_windows_get_identical_scores_wherever_they_lie(size):
    rng = np.random.default_rng(size)
    windows = ScaledWindows.sliding(np.tile(rng.normal(size=37).cumsum(), 20), size)
    scores = ScaledWindows.from_prices(rng.normal(size=(9, size))).correlate(windows)
    assert np.array_equal(scores[:, 37:], scores[:, :-37])
