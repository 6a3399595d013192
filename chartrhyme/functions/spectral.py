"""Scoring for very long windows: FFT-based bounds for all, and exact scores for a few candidates.

Exact scoring is linear in the window length, because each window is scaled and truncated
independently. Without truncation a score is a plain correlation, which one FFT computes for a whole
block. `score_bounds` adds margins that provably cover both truncation and rounding error, so the
best window is always among those whose upper bound is at least the highest lower bound.

A snapshot may be too large for a task to hold in memory. It is therefore processed one segment at
a time, and the sums for a block's windows are accumulated over its *tiles*, in any order.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from chartrhyme.functions.shapes import SCALE_STEPS, TIE_DECIMALS, windows_of

_EPSILON = np.finfo(float).eps
_UNDERFLOW = 1e-290
# FFT correlation error is about 13 log2(length) rounding units times the product of the input norms
# (Percival, Mathematics of Computation 72, 2003).
_FFT_ROUNDINGS = 512
_VALUES_PER_BATCH = 2**20


class Tile(NamedTuple):
    """A quantized snapshot segment (`steps`) and the `prices` it aligns with in a block's windows."""

    prices: np.ndarray
    steps: np.ndarray


class ScoreBounds(NamedTuple):
    """Per-window score bounds (NaN for flat windows), minimum price and price range."""

    lower: np.ndarray
    upper: np.ndarray
    lo: np.ndarray
    span: np.ndarray


def quantize_prices(
    prices: np.ndarray, lo: np.ndarray | float, span: np.ndarray | float
) -> np.ndarray:
    """Quantize a window segment to integer millionths of the full window's price range."""
    return np.floor((prices - lo) / span * SCALE_STEPS)


def sliding_max(values: np.ndarray, size: int) -> np.ndarray:
    """Compute the maximum of each sliding window in linear time (van Herk, 1992)."""
    rows = np.pad(values, (0, -len(values) % size), "edge").reshape(-1, size)
    prefix_max = np.maximum.accumulate(rows, axis=1).ravel()
    suffix_max = np.maximum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.maximum(
        suffix_max[: len(values) - size + 1], prefix_max[size - 1 : len(values)]
    )


def _sliding_sums(values: np.ndarray, size: int) -> np.ndarray:
    prefix_sums = np.append(0.0, np.cumsum(values))
    return prefix_sums[size:] - prefix_sums[:-size]


def _sliding_products(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    fft_size = 1 << max(len(values) - 1, 1).bit_length()
    spectrum = np.fft.rfft(values, fft_size) * np.fft.rfft(weights, fft_size).conj()
    return np.fft.irfft(spectrum, fft_size)[: len(values) - len(weights) + 1]


def score_bounds(tiles: Iterable[Tile]) -> ScoreBounds:
    """Compute score bounds for every window of a block. The snapshot must not be flat.

    For mean-centred window x and snapshot q, the estimate is x.q / (|x| |q|).

    - Rounding: if the errors in x.q and x.x are at most a and b, the estimate's error is at most
      a / (|x| |q|) + b / x.x. Both follow from the worst case of a running sum over the tiles.
    - Truncation reduces each of n values by less than one step, which moves x by at most
      sqrt(n) / 2 steps. That rotates x by an angle whose sine is at most this distance over |x|.
      The cosine changes by no more than that angle, which is less than twice its sine.

    If overflow or cancellation prevents a finite estimate, the bounds fall back to -1 and 1.
    """
    with np.errstate(all="ignore"):
        estimates, margins, lo, span = _estimate_scores(tiles)
        is_valid = np.isfinite(estimates + margins)
        lower, upper = (
            np.where(is_valid, estimates + sign * margins, sign) for sign in (-1, 1)
        )
    return ScoreBounds(
        *(np.where(span > 0, bound, np.nan) for bound in (lower, upper)), lo, span
    )


def _estimate_scores(tiles: Iterable[Tile]) -> tuple[np.ndarray, ...]:
    baseline, lo, hi = None, np.inf, -np.inf
    size = num_prices = step_sum = step_sum_sq = sums = sums_sq = products = 0
    energy = _UNDERFLOW
    for prices, steps in tiles:
        baseline = np.median(prices) if baseline is None else baseline
        values = prices - baseline
        int_steps = steps.astype(np.int64)
        lo = np.minimum(lo, -sliding_max(-prices, len(steps)))
        hi = np.maximum(hi, sliding_max(prices, len(steps)))
        sums += _sliding_sums(values, len(steps))
        sums_sq += _sliding_sums(values * values, len(steps))
        products += _sliding_products(values, steps)
        energy += np.sum(values * values)
        size = size + len(steps)
        num_prices = num_prices + len(prices)
        step_sum += int(int_steps.sum())
        step_sum_sq += int(int_steps @ int_steps)

    span = hi - lo
    sum_sq_dev = sums_sq - sums * (sums / size)
    norms = np.sqrt(sum_sq_dev) * np.sqrt((size * step_sum_sq - step_sum**2) / size)
    estimates = (products - sums * (step_sum / size)) / norms
    rel_error = (
        8 * (num_prices + _FFT_ROUNDINGS) * _EPSILON * np.sqrt(num_prices / size)
    )
    rounding_error = rel_error * (
        np.sqrt(energy) * np.sqrt(float(step_sum_sq)) / norms + energy / sum_sq_dev
    )
    truncation_error = (
        np.sqrt(size / (sum_sq_dev - rel_error * energy)) * span / SCALE_STEPS
    )
    return estimates, rounding_error + truncation_error + 10.0**-TIE_DECIMALS, lo, span


def exact_scores(
    tiles: Iterable[Tile], positions: np.ndarray, lo: np.ndarray, span: np.ndarray
) -> np.ndarray:
    """Compute exact scores for a block's windows at `positions`. The windows must not be flat.

    Sums use arbitrary-precision integers, so identical windows tie exactly at any length.
    """
    size = step_sum = step_sum_sq = 0
    sums, sums_sq, products = np.zeros((3, len(positions)), object)
    for prices, steps in tiles:
        query_steps = steps.astype(np.int64)
        windows = windows_of(prices, len(steps))
        size += len(query_steps)
        step_sum += int(query_steps.sum())
        step_sum_sq += int(query_steps @ query_steps)
        batch_size = max(_VALUES_PER_BATCH // len(query_steps), 1)
        for start in range(0, len(positions), batch_size):
            batch = slice(start, start + batch_size)
            hist_steps = quantize_prices(
                windows[positions[batch]], lo[batch, None], span[batch, None]
            )
            hist_steps = hist_steps.astype(np.int64)
            sums[batch] += hist_steps.sum(axis=1).astype(object)
            sums_sq[batch] += np.einsum("ij,ij->i", hist_steps, hist_steps).astype(
                object
            )
            products[batch] += (hist_steps @ query_steps).astype(object)
    norms_sq = (size * sums_sq - sums * sums) * (size * step_sum_sq - step_sum**2)
    scores = (size * products - sums * step_sum).astype(float) / np.sqrt(
        norms_sq.astype(float)
    )
    return scores.clip(-1.0, 1.0)
