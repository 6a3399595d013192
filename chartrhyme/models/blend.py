"""Calibrate match-based forecasts with a linear regression on backtest trials."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, covar_pop, lit

from chartrhyme.models.training import StoredModel

_COLLINEARITY_TOLERANCE = 1e-12


def _terms() -> tuple[Column, Column]:
    forecast_return = col("forecast_growth") - 1
    return forecast_return, forecast_return * col("similarity")


@dataclass(frozen=True)
class ForecastBlend(StoredModel):
    """`actual_growth = a + b * f + c * f * similarity`, where `f` is `forecast_growth - 1`.

    `coefficients` holds a, b and c, or is empty if the fit is underdetermined.
    """

    coefficients: np.ndarray

    @classmethod
    def fit(cls, trials: DataFrame) -> ForecastBlend:
        """Fit by ordinary least squares, using a single aggregation of means and covariances."""
        columns = (*_terms(), col("actual_growth"))
        covariances = [
            covar_pop(term, other) for term in columns[:2] for other in columns
        ]
        moments = np.array(
            trials.agg(*map(avg, columns), *covariances).first(), dtype=float
        )
        means = moments[:3]
        covariance = moments[3:].reshape(2, 3)
        cov_xx = covariance[:, :2]
        cov_xy = covariance[:, 2]
        scale = np.prod(cov_xx.diagonal() + means[:2] ** 2)
        if np.isnan(scale) or np.linalg.det(cov_xx) <= _COLLINEARITY_TOLERANCE * scale:
            return cls(np.empty(0))
        slopes = np.linalg.solve(cov_xx, cov_xy)
        return cls(np.append(means[2] - slopes @ means[:2], slopes))

    def blended_growth(self) -> Column:
        """Return the predicted growth for a trial, or null if the fit is underdetermined."""
        if not len(self.coefficients):
            return lit(None).cast("double")
        (a, b, c), (forecast_return, weighted_return) = (
            self.coefficients.tolist(),
            _terms(),
        )
        return a + b * forecast_return + c * weighted_return
