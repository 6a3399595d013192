"""Rank correlations between a snapshot and every window of a block.

Both measures depend only on the ordering of prices, so they are robust to outliers. Adjacent
windows share nearly all of their pairwise comparisons, and each is computed once. Sums are
integers, so windows with the same ordering tie exactly.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from chartrhyme.functions.shapes import ScaledWindows


def sliding_ranks(prices: np.ndarray, size: int) -> np.ndarray:
    """Return the centred rank of each price, with one row per window.

    A centred rank is the count of lower prices in the window minus the count of higher ones.
    This equals `2 * rank - (size + 1)`, with tied prices assigned their average rank.
    """
    num_windows = len(prices) - size + 1
    shifted_prices = sliding_window_view(np.pad(prices, size - 1), len(prices))
    prefix_sums = np.zeros((2 * size, len(prices)), np.int32)
    for shift, neighbours in enumerate(shifted_prices):
        prefix_sums[shift + 1] = (
            prefix_sums[shift] + (prices > neighbours) - (prices < neighbours)
        )
    ranks = np.empty((num_windows, size), order="F")
    for pos in range(size):
        bars = slice(pos, pos + num_windows)
        ranks[:, pos] = (
            prefix_sums[2 * size - 1 - pos, bars] - prefix_sums[size - 1 - pos, bars]
        )
    return ranks


def spearman(prices: np.ndarray, snapshot: np.ndarray) -> np.ndarray:
    """Compute Spearman's rho for every window; NaN if the window or snapshot is flat."""
    query, windows = (
        ScaledWindows.from_steps(sliding_ranks(p, len(snapshot)))
        for p in (snapshot, prices)
    )
    return query.correlate(windows)[0]


def kendall(prices: np.ndarray, snapshot: np.ndarray) -> np.ndarray:
    """Compute Kendall's tau-b for every window; NaN if the window or snapshot is flat."""
    net_concordant, hist_untied = np.zeros((2, len(prices) - len(snapshot) + 1))
    query_untied = 0
    for lag in range(1, len(snapshot)):
        query_signs, hist_signs = (
            np.sign(values[lag:] - values[:-lag]) for values in (snapshot, prices)
        )
        net_concordant += np.correlate(hist_signs, query_signs)
        untied_cumsum = np.append(0, np.cumsum(hist_signs != 0))
        hist_untied += (
            untied_cumsum[len(query_signs) :] - untied_cumsum[: -len(query_signs)]
        )
        query_untied += np.count_nonzero(query_signs)
    with np.errstate(invalid="ignore"):
        return net_concordant / np.sqrt(hist_untied * query_untied)
