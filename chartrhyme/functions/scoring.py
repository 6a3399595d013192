"""Block functions that score the windows of one block against a snapshot.

`pos` is always a window's 0-based start position in the block. The `best_by_*` functions are the
similarity measures accepted by `operators.search.best_self_match`.
"""

import numpy as np

from chartrhyme.functions.blockwise import TableBatches, block_function
from chartrhyme.functions.ranks import kendall, spearman
from chartrhyme.functions.shapes import (
    SCALE_STEPS,
    ScaledWindows,
    best_position,
    windows_of,
)


def _score_windows(values: np.ndarray, snapshot: np.ndarray) -> np.ndarray:
    return ScaledWindows.from_prices(snapshot).correlate(
        ScaledWindows.sliding(values, len(snapshot))
    )[0]


def select_best_window(
    scores: np.ndarray, *metrics: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the best window's position, the count of scored windows, and its score and metrics.

    The arrays are empty if no window has a score.
    """
    pos = best_position(scores)
    num_scored = np.full(len(pos), np.count_nonzero(~np.isnan(scores)))
    return pos, num_scored, scores[pos], *(metric[pos] for metric in metrics)


@block_function(pos="int", similarity="double")
def window_scores(prices: np.ndarray, snapshot: np.ndarray) -> TableBatches:
    """Score every window; the score is null if the window or snapshot is flat."""
    scores = _score_windows(prices, snapshot)
    yield np.arange(len(scores)), scores


@block_function(pos="int", scored="long", similarity="double")
def best_by_price(prices: np.ndarray, snapshot: np.ndarray) -> TableBatches:
    """Find the best window by Pearson correlation of scaled prices."""
    yield select_best_window(_score_windows(prices, snapshot))


@block_function(pos="int", scored="long", similarity="double")
def best_by_spearman(prices: np.ndarray, snapshot: np.ndarray) -> TableBatches:
    """Find the best window by Spearman rank correlation."""
    yield select_best_window(spearman(prices, snapshot))


@block_function(pos="int", scored="long", similarity="double")
def best_by_kendall(prices: np.ndarray, snapshot: np.ndarray) -> TableBatches:
    """Find the best window by Kendall rank correlation (tau-b)."""
    yield select_best_window(kendall(prices, snapshot))


@block_function(pos="int", scored="long", similarity="double", correlation="double")
def best_by_mirror(prices: np.ndarray, snapshot: np.ndarray) -> TableBatches:
    """Find the best inverse match: the window with the lowest `correlation`."""
    scores = _score_windows(prices, snapshot)
    yield select_best_window(-scores, scores)


@block_function(
    pos="int",
    scored="long",
    similarity="double",
    price_similarity="double",
    volume_similarity="double",
)
def best_by_price_and_volume(
    prices: np.ndarray,
    live_prices: np.ndarray,
    volumes: np.ndarray,
    live_volumes: np.ndarray,
) -> TableBatches:
    """Find the best window by the mean of its price and volume scores."""
    price_scores = _score_windows(prices, live_prices)
    volume_scores = _score_windows(volumes, live_volumes)
    yield select_best_window(
        (price_scores + volume_scores) / 2, price_scores, volume_scores
    )


def _centred_returns(prices: np.ndarray, size: int) -> np.ndarray:
    returns = np.array(windows_of(prices[1:] / prices[:-1] - 1, size - 1), order="C")
    returns[np.ptp(returns, axis=1) == 0] = np.nan
    return returns - returns.mean(axis=1, keepdims=True)


@block_function(pos="int", scored="long", similarity="double")
def best_by_returns(prices: np.ndarray, snapshot: np.ndarray) -> TableBatches:
    """Find the best window by Pearson correlation of bar-to-bar returns."""
    hist, query = (
        _centred_returns(values, len(snapshot)) for values in (prices, snapshot)
    )
    # Use row sums instead of a matrix product, whose rounding would vary with a row's position.
    scores = (hist * query).sum(axis=1) / np.sqrt(
        (hist * hist).sum(axis=1) * (query * query).sum()
    )
    yield select_best_window(np.clip(scores, -1.0, 1.0))


@block_function(pos="int", scored="long", similarity="double", warp_cost="double")
def best_by_warping(
    prices: np.ndarray, snapshot: np.ndarray, *, band: int
) -> TableBatches:
    """Find the window with the lowest dynamic time warping cost; `similarity` is the negated cost.

    Aligned positions differ by at most `band` (Sakoe and Chiba, 1978). The recurrence is vectorised
    across windows; row `k` of `costs` aligns snapshot bar `i` with window bar `i - band + k`.
    """
    size = len(snapshot)
    query = ScaledWindows.from_prices(snapshot)
    windows = ScaledWindows.sliding(prices, size)
    padded = np.full((size + 2 * band, len(windows)), np.inf)
    padded[band : band + size] = windows.steps.T
    costs = np.full((2 * band + 2, len(windows)), np.inf)
    costs[band] = 0.0
    for i, value in enumerate(query.steps[0]):
        errors = np.square(padded[i : i + 2 * band + 1] - value)
        costs[:-1] = errors + np.minimum(costs[:-1], costs[1:])
        for k in range(1, 2 * band + 1):
            np.minimum(costs[k], costs[k - 1] + errors[k], out=costs[k])
    dtw_costs = np.where(
        query.norms * windows.norms > 0, costs[band] / SCALE_STEPS**2, np.nan
    )
    yield select_best_window(-dtw_costs, dtw_costs)


def screened_scores(prices: np.ndarray, snapshot: np.ndarray) -> np.ndarray:
    """Return exact scores for a few candidate windows, including a near-best one; NaN elsewhere.

    Correlation is scale-invariant, so running sums over the raw prices estimate every score up to
    truncation error. Only the window with the highest estimate is scaled and scored, along with
    any window whose variance is too low for the running sums to resolve.
    """
    size = len(snapshot)
    query = ScaledWindows.from_prices(snapshot)
    centred = prices - prices.mean()
    sums, sums_sq = (
        np.cumsum(np.append(0.0, terms)) for terms in (centred, centred * centred)
    )
    sum_sq_dev = (
        sums_sq[size:] - sums_sq[:-size] - (sums[size:] - sums[:-size]) ** 2 / size
    )
    is_candidate = ~(sum_sq_dev > 1e-10 * sums_sq[-1])
    estimates = np.correlate(centred, query.centred()[0]) / np.sqrt(
        np.where(is_candidate, 1, sum_sq_dev)
    )
    is_candidate[np.where(is_candidate, -np.inf, estimates).argmax()] = True
    scores = np.full(len(sum_sq_dev), np.nan)
    scores[is_candidate] = query.correlate(
        ScaledWindows.from_prices(windows_of(prices, size)[is_candidate])
    )[0]
    return scores


@block_function(pos="int", scored="long", similarity="double")
def best_by_screening(prices: np.ndarray, snapshot: np.ndarray) -> TableBatches:
    """Find an approximate best window and its exact score, without scaling every window."""
    yield select_best_window(screened_scores(prices, snapshot))
