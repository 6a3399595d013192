"""Principal component analysis (PCA) of scaled price windows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chartrhyme.defaults import RT_SIZE
from chartrhyme.functions.shapes import SCALE_STEPS, ScaledWindows
from chartrhyme.models.training import StoredModel, sum_over_blocks

_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class WindowComponents(StoredModel):
    """PCA model: the `mean` scaled window, and per-component loadings and explained variance ratio."""

    mean: np.ndarray
    loadings: np.ndarray
    variance_shares: np.ndarray

    @classmethod
    def fit(
        cls, blocks: DataFrame, size: int = RT_SIZE, count: int = 4
    ) -> WindowComponents:
        """Fit PCA on window blocks in one pass. Zero-variance input yields no components."""

        def compute_moments(prices: np.ndarray) -> np.ndarray:
            windows = ScaledWindows.sliding(prices, size)
            features = np.insert(windows.steps[windows.varying()], 0, 1.0, axis=1)
            return features.T @ features

        moments = sum_over_blocks(
            blocks.select("price"), compute_moments, (size + 1, size + 1)
        )
        moments /= max(moments[0, 0], 1)
        mean = moments[0, 1:]
        covariance = (moments[1:, 1:] - np.outer(mean, mean)) / SCALE_STEPS**2
        if covariance.trace() <= _ROUNDING_TOLERANCE:
            return cls(mean / SCALE_STEPS, np.empty((0, size)), np.empty(0))
        variances, eigenvectors = np.linalg.eigh(covariance)
        loadings = eigenvectors.T[::-1][:count]
        # Eigenvector signs are arbitrary. Make the largest loading positive so runs are comparable.
        largest = np.take_along_axis(
            loadings, np.abs(loadings).argmax(axis=1)[:, None], axis=1
        )
        variance_shares = np.maximum(variances[::-1][:count], 0) / covariance.trace()
        return cls(mean / SCALE_STEPS, loadings * np.sign(largest), variance_shares)

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per `component` (numbered from 1 by descending variance) and position."""
        component, pos = np.indices(self.loadings.shape, dtype=np.int32).reshape(2, -1)
        columns = {
            "component": component + 1,
            "pos": pos,
            "loading": self.loadings.ravel(),
            "variance_share": self.variance_shares[component],
        }
        return spark.createDataFrame(pa.table(columns))
