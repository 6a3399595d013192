"""Predict from a chart's shape the probability that the price is higher after a given horizon."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from chartrhyme.defaults import HORIZON, RT_SIZE
from chartrhyme.functions.blockwise import TableBatches, block_function, explode_table
from chartrhyme.functions.shapes import SCALE_STEPS, ScaledWindows
from chartrhyme.models.training import StoredModel, sum_over_blocks

# Distributed floating-point sums vary in their last digits. Round the weights for reproducibility.
_WEIGHT_DECIMALS = 6


def _build_examples(
    prices: np.ndarray, size: int, horizon: int
) -> tuple[np.ndarray, ...]:
    """Return the end position, features and label of each non-flat window with a known outcome."""
    windows = ScaledWindows.sliding(prices[:-horizon], size)
    starts = windows.varying()
    ends = starts + size - 1
    features = np.insert(windows.steps[starts] / SCALE_STEPS, 0, 1.0, axis=1)
    return ends, features, prices[ends + horizon] > prices[ends]


def _predict_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (1 + np.tanh((features * weights).sum(axis=1) / 2)) / 2


@block_function(end="int", went_up="boolean", up_probability="double")
def _predict(
    prices: np.ndarray, first_end: int, *, weights: np.ndarray, horizon: int
) -> TableBatches:
    size = len(weights) - 1
    offset = max(first_end - size + 1, 0)
    ends, features, labels = _build_examples(prices[offset:], size, horizon)
    yield offset + ends, labels, _predict_probabilities(features, weights)


def _count_bars_before(cutoff: date) -> Column:
    return F.size(F.filter("ts", lambda ts: ts < lit(cutoff)))


def _newton_step(
    train_blocks: DataFrame, weights: np.ndarray, horizon: int, ridge: float
) -> tuple:
    """Compute the Newton update and its expected log-likelihood gain in one pass."""
    n_weights = len(weights)

    def compute_derivatives(prices: np.ndarray) -> np.ndarray:
        _, features, labels = _build_examples(prices, n_weights - 1, horizon)
        probs = _predict_probabilities(features, weights)
        weighted = features * np.sqrt(probs * (1 - probs))[:, None]
        return np.vstack([weighted.T @ weighted, (labels - probs) @ features])

    totals = sum_over_blocks(
        train_blocks, compute_derivatives, (n_weights + 1, n_weights)
    )
    gradient = totals[-1] - ridge * weights
    step = np.linalg.solve(totals[:-1] + ridge * np.eye(n_weights), gradient)
    return step, step @ gradient / 2


@dataclass(frozen=True)
class DirectionModel(StoredModel):
    """Logistic regression on a window's scaled prices; `weights` begins with the intercept.

    Both methods take `Series.window_blocks(size, follow=horizon)`.
    """

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        blocks: DataFrame,
        cutoff: date,
        size: int = RT_SIZE,
        horizon: int = HORIZON,
        ridge: float = 1.0,
        tolerance: float = 0.5,
        max_passes: int = 25,
    ) -> DirectionModel:
        """Fit by Newton's method until the expected log-likelihood gain falls below `tolerance`.

        Bars on or after `cutoff` are dropped first to prevent data leakage.
        """
        train_blocks = blocks.select(
            F.slice("price", 1, _count_bars_before(cutoff)).alias("price")
        )
        weights = np.zeros(size + 1)
        for _ in range(max_passes):
            step, gain = _newton_step(train_blocks, weights, horizon, ridge)
            weights = weights + step
            if gain < tolerance:
                return cls(weights.round(_WEIGHT_DECIMALS))
        raise ArithmeticError(f"the weights did not settle in {max_passes} passes")

    def score(
        self, blocks: DataFrame, since: date, horizon: int = HORIZON
    ) -> DataFrame:
        """Return `went_up` and `up_probability` for each example ending on or after `since`."""
        scores = _predict("price", "first_end", weights=self.weights, horizon=horizon)
        return explode_table(
            blocks.withColumn("first_end", _count_bars_before(since)), scores
        ).select("symb", col("ts")[col("end")].alias("ts"), "went_up", "up_probability")
