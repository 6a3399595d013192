"""Numerical routines for the similarity search, on NumPy arrays of bounded size.

Scaled values are quantized and stored as an integer number of millionths (*steps*). Sums of
products of steps are integers that a double represents exactly for windows of up to 189 bars, so
scores do not depend on summation order: identical windows tie exactly, regardless of the block,
task or BLAS routine that processes them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

SCALE_STEPS = 1e6
"""Scaled values are truncated to six decimals."""

TIE_DECIMALS = 12
"""Scores that agree to this many decimals are tied."""

_QUERIES_PER_TILE = 64


def windows_of(values: np.ndarray, size: int) -> np.ndarray:
    """Return a view with one row per sliding window; empty with fewer than `size` values."""
    return (
        sliding_window_view(values, size)
        if len(values) >= size
        else np.empty((0, size))
    )


def min_max_quantize(rows: np.ndarray) -> np.ndarray:
    """Min-max scale each row and quantize it to integer millionths. Flat rows become all zeros."""
    # Column-major order vectorises each operation across the many windows, not the few bars of one.
    steps = np.array(rows, dtype=float, order="F")
    steps -= steps.min(axis=1, keepdims=True)
    span = steps.max(axis=1, keepdims=True)
    steps /= np.where(span > 0, span, 1.0)
    steps *= SCALE_STEPS
    return np.floor(steps, out=steps)


@dataclass(frozen=True)
class ScaledWindows:
    """Scaled windows of equal length, one per row, with precomputed norms for correlation."""

    steps: np.ndarray
    norms: np.ndarray

    @classmethod
    def from_steps(cls, steps: np.ndarray) -> ScaledWindows:
        sums_sq = np.einsum("ij,ij->i", steps, steps)
        return cls(
            steps, np.sqrt(steps.shape[1] * sums_sq - np.einsum("ij->i", steps) ** 2)
        )

    @classmethod
    def from_prices(cls, prices: np.ndarray) -> ScaledWindows:
        return cls.from_steps(min_max_quantize(np.atleast_2d(prices)))

    @classmethod
    def sliding(cls, prices: np.ndarray, size: int) -> ScaledWindows:
        return cls.from_prices(windows_of(prices, size))

    def __len__(self) -> int:
        return len(self.steps)

    def __getitem__(self, index: slice | np.ndarray) -> ScaledWindows:
        return ScaledWindows(self.steps[index], self.norms[index])

    def varying(self) -> np.ndarray:
        """Return the indices of the non-flat rows."""
        return np.flatnonzero(self.norms > 0)

    def centred(self) -> np.ndarray:
        """Return deviations from each row's mean, multiplied by the row length to stay integers."""
        return self.steps.shape[1] * self.steps - self.steps.sum(axis=1, keepdims=True)

    def correlate(self, other: ScaledWindows) -> np.ndarray:
        """Compute pairwise Pearson correlations with the rows of `other`; NaN if either is flat."""
        scores = self.centred() @ other.steps.T
        with np.errstate(invalid="ignore"):
            scores /= np.outer(self.norms, other.norms)
        return np.clip(scores, -1.0, 1.0, out=scores)


def to_ranking_scores(scores: np.ndarray) -> np.ndarray:
    """Round scores for ranking, replacing NaN with -inf so that missing scores rank last."""
    return np.fmax(np.round(scores, TIE_DECIMALS), -np.inf)


def best_position(scores: np.ndarray) -> np.ndarray:
    """Return the position of the first highest score as an array; empty if all scores are NaN."""
    if np.isnan(scores).all():
        return np.empty(0, dtype=int)
    return to_ranking_scores(scores).argmax(keepdims=True)


def best_in_range(
    queries: ScaledWindows,
    windows: ScaledWindows,
    first: np.ndarray | int,
    last: np.ndarray | int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and score of each query's best window from `first` to `last` inclusive.

    The score is NaN if the range contains no scored window. Queries are processed in tiles, and
    each tile is compared only with the range of windows spanned by its queries.
    """
    first, last = (np.broadcast_to(bound, len(queries)) for bound in (first, last))
    positions = np.zeros(len(queries), dtype=int)
    scores = np.full(len(queries), np.nan)
    for tile_start in range(0, len(queries), _QUERIES_PER_TILE):
        tile = slice(tile_start, tile_start + _QUERIES_PER_TILE)
        start = max(first[tile].min(), 0)
        stop = min(last[tile].max() + 1, len(windows))
        if start < stop:
            bounds = first[tile, None] - start, last[tile, None] - start
            with np.errstate(divide="ignore", invalid="ignore"):
                best_idx, scores[tile] = _best_in_tile(
                    queries[tile], windows[start:stop], *bounds
                )
            positions[tile] = start + best_idx
    return positions, scores


def _best_in_tile(
    queries: ScaledWindows, windows: ScaledWindows, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like `to_ranking_scores(correlate(...)).argmax(axis=1)`, but fully score only the best."""
    centred = queries.centred()
    raw_scores = centred @ windows.steps.T
    raw_scores *= 1 / windows.norms
    columns = np.arange(len(windows))
    head = slice(max(first.max(), 0))
    tail = slice(max(last.min() + 1, 0), None)
    raw_scores[:, head][columns[head] < first] = np.nan
    raw_scores[:, tail][columns[tail] > last] = np.nan
    row_max = np.fmax.reduce(raw_scores, axis=1)
    tie_threshold = (
        to_ranking_scores(row_max / queries.norms) - 0.5 / 10**TIE_DECIMALS
    ) * queries.norms
    best_idx = (raw_scores >= np.minimum(tie_threshold, row_max)[:, None]).argmax(
        axis=1
    )
    matches = windows[best_idx]
    scores = np.einsum("ij,ij->i", centred, matches.steps) / (
        queries.norms * matches.norms
    )
    return best_idx, np.where(np.isnan(row_max), np.nan, scores.clip(-1.0, 1.0))


def best_matches_bidirectional(
    later: ScaledWindows, earlier: ScaledWindows, max_offset: int
) -> list[tuple[np.ndarray, ...]]:
    """Compare row i of `later` with `earlier` rows up to i + `max_offset`, scoring each pair once.

    Returns the position and score of the best match for each row of `later`, then for each row of
    `earlier`. Ties are broken by earliest position, and the score is NaN if there is no match.
    """
    rows, columns = later.varying(), earlier.varying()
    limits = np.searchsorted(columns, rows + max_offset, "right")
    rows = rows[limits > 0]
    limits = limits[limits > 0]
    candidates = earlier[columns]
    backward_idx = np.full(len(later), -1)
    forward_idx = np.full(len(earlier), -1)
    running_max = np.full(len(columns), -np.inf)
    for tile_start in range(0, len(rows), _QUERIES_PER_TILE):
        tile = slice(tile_start, tile_start + _QUERIES_PER_TILE)
        queries = later[rows[tile]]
        low = limits[tile][0]
        high = limits[tile][-1]
        scores = queries.centred() @ candidates.steps[:high].T
        scores *= 1 / candidates.norms[:high]
        scores *= 10**TIE_DECIMALS / queries.norms[:, None]
        np.rint(scores, out=scores)
        scores[:, low:][np.arange(low, high) >= limits[tile, None]] = -np.inf
        backward_idx[rows[tile]] = columns[scores.argmax(axis=1)]
        column_max = scores.max(axis=0)
        improved = np.flatnonzero(column_max > running_max[:high])
        running_max[improved] = column_max[improved]
        forward_idx[columns[improved]] = rows[tile][scores[:, improved].argmax(axis=0)]
    return [
        _score_pairs(later, earlier, backward_idx),
        _score_pairs(earlier, later, forward_idx),
    ]


def _score_pairs(
    queries: ScaledWindows, candidates: ScaledWindows, match_idx: np.ndarray
) -> tuple[np.ndarray, ...]:
    matches = candidates[match_idx]
    norms = np.where(match_idx >= 0, queries.norms * matches.norms, np.nan)
    scores = np.einsum("ij,ij->i", queries.centred(), matches.steps) / norms
    return np.maximum(match_idx, 0), scores.clip(-1.0, 1.0)
