"""Check that long-snapshot FFT bounds are valid and tight, and best matches equal brute force."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartrhyme.functions import spectral
from chartrhyme.operators.long_windows import best_long_match
from tests import brute_force
from tests.support import create_df, collect_sorted_rows, create_series


def random_walk(seed, count):
    return 50_000.0 + np.random.default_rng(seed).integers(-9, 10, count).cumsum()


def make_tiles(history, live, segment_size):
    quantized = spectral.quantize_prices(live, live.min(), np.ptp(live))
    num_windows = len(history) - len(live) + 1
    segments = (
        (offset, quantized[offset : offset + segment_size])
        for offset in range(0, len(live), segment_size)
    )
    return [
        spectral.Tile(
            history[offset : offset + num_windows + len(segment) - 1], segment
        )
        for offset, segment in segments
    ]


def brute_force_scores(history, live):
    def quantize(values):
        return np.floor((values - values.min()) / np.ptp(values) * 1e6)

    windows = np.lib.stride_tricks.sliding_window_view(history, len(live))
    scores = (
        np.corrcoef(quantize(live), quantize(w))[0, 1] if np.ptp(w) else np.nan
        for w in windows
    )
    return np.fromiter(scores, float)


PRICES = st.one_of(
    st.integers(1, 4).map(float),
    st.integers(0, 3).map(lambda steps: 1e9 + steps * 2.0**-23),
    st.floats(5e-324, 1.7e308),
    st.floats(1e-170, 1e-150),
)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(PRICES, min_size=12, max_size=40),
    st.lists(PRICES, min_size=2, max_size=12).filter(
        lambda prices: len(set(prices)) > 1
    ),
    st.integers(1, 12),
)
def test_bounds_hold_for_extreme_and_nearly_equal_prices(history, live, segment_size):
    history, live = np.array(history), np.array(live)
    tiles = make_tiles(history, live, segment_size)
    expected = brute_force_scores(history, live)
    lower, upper, window_min, window_range = spectral.score_bounds(tiles[::-1])
    valid_indices = np.flatnonzero(~np.isnan(expected))
    assert np.array_equal(np.isnan(upper), np.isnan(expected))
    assert np.all(
        (lower <= expected)[valid_indices] & (expected <= upper)[valid_indices]
    )
    actual = spectral.exact_scores(
        tiles, valid_indices, window_min[valid_indices], window_range[valid_indices]
    )
    assert actual == pytest.approx(expected[valid_indices], abs=1e-13)


def test_bounds_prune_most_windows_of_long_random_walk():
    history, live = np.split(random_walk(1, 40_000), [-4096])
    bounds = spectral.score_bounds(make_tiles(history, live, 4096))
    assert np.count_nonzero(bounds.upper >= bounds.lower.max()) < 20


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("tile_size", [500, 32_768])
def test_best_matches_equal_brute_force(spark, tile_size):
    prices_with_outlier = random_walk(3, 2_000)
    prices_with_outlier[700] = 1e14
    cases = {
        "LONG": (random_walk(2, 11_000), 4096),
        "LOOP": (np.tile(random_walk(4, 333), 9), 1_100),
        "WILD": (prices_with_outlier, 300),
        "EDGE": (random_walk(5, 1_002), 501),
        "PAIR": (random_walk(6, 1_500), 2),
        "HALT": (np.concatenate([[7.0] * 1_200, random_walk(7, 90)]), 40),
        "DEAD": (np.concatenate([random_walk(8, 200), [7.0] * 50]), 50),
        "IDLE": (np.concatenate([[7.0] * 60, random_walk(9, 20)]), 20),
        "NEW": (random_walk(10, 99), 50),
    }
    series = create_series(
        spark, **{symb: prices for symb, (prices, _) in cases.items()}
    )
    snapshots_df = create_df(
        spark,
        "symb string, length long, rt_size long, live_lo double, live_hi double",
        [
            (symb, len(p), n, p[-n:].min(), p[-n:].max())
            for symb, (p, n) in cases.items()
        ],
    )
    expected = []
    for symb, (prices, size) in sorted(cases.items()):
        if symb not in ("DEAD", "IDLE", "NEW"):
            all_scores = enumerate(brute_force_scores(prices[:-size], prices[-size:]))
            scores = {
                start: score for start, score in all_scores if not np.isnan(score)
            }
            best_start = brute_force.find_best_start(scores)
            score = pytest.approx(scores[best_start], abs=1e-13)
            expected.append(
                (
                    symb,
                    size,
                    best_start,
                    best_start,
                    best_start + size - 1,
                    score,
                    len(scores),
                )
            )
    assert (
        collect_sorted_rows(best_long_match(series, snapshots_df, tile_size))
        == expected
    )
