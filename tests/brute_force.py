"""Brute-force reference implementation of the search, independent of the library's."""

import math
import statistics
from collections.abc import Sequence

import numpy as np

from chartrhyme.plans.sql import build_statement
from tests.support import run_sql


def min_max_scale(prices: Sequence[float]) -> list[float] | None:
    lo, hi = min(prices), max(prices)
    return (
        [math.floor((p - lo) / (hi - lo) * 1e6) / 1e6 for p in prices]
        if hi > lo
        else None
    )


def similarity(first: Sequence[float], second: Sequence[float]) -> float | None:
    first = min_max_scale(first)
    second = min_max_scale(second)
    return statistics.correlation(first, second) if first and second else None


def windows(values: Sequence, size: int = 59) -> list[Sequence]:
    return [values[start : start + size] for start in range(len(values) - size + 1)]


def score_past_windows(prices: Sequence[float], size: int = 59) -> dict[int, float]:
    """Score past windows against the latest window, keyed by start index; omit undefined scores."""
    scores = (
        similarity(prices[-size:], window) for window in windows(prices[:-size], size)
    )
    return {start: score for start, score in enumerate(scores) if score is not None}


def find_best_start(scores: dict[int, float]) -> int:
    return min(scores, key=lambda start: (-round(scores[start], 12), start))


def warp_cost(first: Sequence[float], second: Sequence[float], band: int) -> float:
    cost = {(-1, -1): 0.0}
    for i, value in enumerate(first):
        for j in range(max(i - band, 0), min(i + band + 1, len(second))):
            predecessors = ((i - 1, j), (i, j - 1), (i - 1, j - 1))
            min_previous_cost = min(cost.get(cell, math.inf) for cell in predecessors)
            cost[i, j] = min_previous_cost + (value - second[j]) ** 2
    return cost[len(first) - 1, len(second) - 1]


def correlations(first: Sequence, second: Sequence) -> np.ndarray:
    """Return the pairwise similarities between the non-flat windows in `first` and `second`."""
    matrix = np.corrcoef([min_max_scale(prices) for prices in (*first, *second)])
    return matrix[: len(first), len(first) :]


def load_bars_by_symbol(data_dir: str, column: str = "price") -> dict[str, list]:
    """Load one column of the cleaned minute bars, in time order per symbol."""
    query = f"SELECT symb, list({column} ORDER BY ts) FROM ({build_statement('clean_bars')}) GROUP BY 1"
    return dict(
        zip(*(values.to_pylist() for values in run_sql(query, data_dir).columns))
    )


def scores_by_symbol(data_dir: str) -> dict[str, dict[int, float]]:
    """Return the non-empty `score_past_windows` results, keyed and sorted by symbol."""
    series = sorted(load_bars_by_symbol(data_dir).items())
    return {
        symb: scores
        for symb, prices in series
        if (scores := score_past_windows(prices))
    }


def scaled_windows(data_dir: str) -> dict[tuple[str, int], list[float]]:
    """Min-max scale every non-flat window of the minute bars, keyed by symbol and start index."""
    return {
        (symb, start): scaled
        for symb, prices in load_bars_by_symbol(data_dir).items()
        for start, window in enumerate(windows(prices))
        if (scaled := min_max_scale(window))
    }
