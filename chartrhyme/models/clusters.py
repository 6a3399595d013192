"""Cluster chart shapes with k-means over the scaled windows of all symbols."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, xxhash64

from chartrhyme.defaults import RT_SIZE
from chartrhyme.functions.blockwise import TableBatches, block_function, explode_table
from chartrhyme.functions.columns import array_slice
from chartrhyme.functions.shapes import SCALE_STEPS, ScaledWindows
from chartrhyme.models.training import StoredModel, sum_over_blocks
from chartrhyme.operators.series import start_idx


def _partial_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances to the centres of one or more runs, minus each point's squared norm."""
    return np.square(centres).sum(axis=-1) - 2 * np.tensordot(points, centres, (1, -1))


def _nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _partial_squared_distances(points, centres).argmin(axis=-1)


@block_function(run="int", pos="int", wait="double")
def _race(prices: np.ndarray, lot: int, *, centres: np.ndarray) -> TableBatches:
    """Sample one window per run, weighted by squared distance to the nearest centre.

    Each window gets an exponential random key with its weight as the rate, seeded by `lot`. The
    smallest key across all blocks is then an exact weighted sample.
    """
    n_runs, n_centres, size = centres.shape
    windows = ScaledWindows.sliding(prices, size)
    pos = windows.varying()
    points = windows.steps[pos]
    rates = np.ones((len(pos), n_runs))
    if n_centres:
        rates = (
            _partial_squared_distances(points, centres).min(axis=-1)
            + np.square(points).sum(axis=1)[:, None]
        )
    draws = np.random.default_rng([abs(int(lot)), n_centres]).exponential(
        size=rates.shape
    )
    sample_keys = np.where(rates > 0, draws / np.maximum(rates, 1), np.inf)
    if len(pos):
        yield np.arange(n_runs), pos[sample_keys.argmin(axis=0)], sample_keys.min(
            axis=0
        )


def _init_centres(
    blocks: DataFrame, n_runs: int, clusters: int, size: int, seed: int
) -> np.ndarray:
    """Run k-means++ (Arthur and Vassilvitskii, 2007) over all windows, with one pass per centre."""
    centres = np.zeros((n_runs, clusters, size))
    block_seed = xxhash64("symb", "first_idx", lit(seed))
    window = array_slice("price", "pos", size)
    for k in range(clusters):
        candidates = explode_table(
            blocks, _race("price", block_seed, centres=centres[:, :k])
        )
        for run, prices in (
            candidates.groupBy("run").agg(min_by(window, "wait")).collect()
        ):
            centres[run, k] = ScaledWindows.from_prices(np.array(prices)).steps[0]
    return centres


def _lloyd_step(
    blocks: DataFrame, centres: np.ndarray, prev_centres: np.ndarray
) -> tuple:
    """Return the cluster means, the fraction of reassigned windows and a score for each run.

    The score is the windows' total sum of squares minus the within-cluster sum of squares.
    """
    n_runs, clusters, size = centres.shape

    def compute_cluster_stats(prices: np.ndarray) -> np.ndarray:
        windows = ScaledWindows.sliding(prices, size)
        points = windows.steps[windows.varying()]
        labels = _nearest_centres(points, centres)
        one_hot = np.eye(clusters)[labels]
        reassigned = np.einsum(
            "nrk,nr->rk", one_hot, labels != _nearest_centres(points, prev_centres)
        )
        return np.dstack(
            [np.tensordot(one_hot, points, (0, 0)), one_hot.sum(axis=0), reassigned]
        )

    totals = sum_over_blocks(
        blocks.select("price"), compute_cluster_stats, (n_runs, clusters, size + 2)
    )
    sums, counts, reassigned = np.split(totals, [size, size + 1], axis=2)
    means = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    reassigned_fraction = reassigned.sum(axis=(1, 2)) / max(counts[0].sum(), 1)
    return means, reassigned_fraction, (sums * means).sum(axis=(1, 2))


@block_function(pos="int", cluster_id="int", squared_distance="double")
def _assign(
    prices: np.ndarray, *, centres: np.ndarray, shapes: np.ndarray
) -> TableBatches:
    windows = ScaledWindows.sliding(prices, centres.shape[1])
    pos = windows.varying()
    labels = _nearest_centres(windows.steps[pos], centres)
    residuals = windows.steps[pos] / SCALE_STEPS - shapes[labels]
    yield pos, labels, np.einsum("ij,ij->i", residuals, residuals)


@dataclass(frozen=True)
class ShapeClusters(StoredModel):
    """K-means model: `centres` (in millionths) decide assignment; `shapes` are the cluster means."""

    centres: np.ndarray
    shapes: np.ndarray

    @classmethod
    def fit(
        cls,
        blocks: DataFrame,
        size: int = RT_SIZE,
        clusters: int = 8,
        tolerance: float = 0.02,
        max_passes: int = 100,
        n_runs: int = 8,
        seed: int = 0,
    ) -> ShapeClusters:
        """Fit k-means on materialized window blocks.

        The `n_runs` independent initializations share each pass over the windows. The run with the
        lowest inertia is returned once its fraction of reassigned windows is at most `tolerance`.
        The sums are integer-valued, so the result is deterministic.
        """
        centres = _init_centres(blocks, n_runs, clusters, size, seed)
        means, _, scores = _lloyd_step(blocks, centres, centres)
        for _ in range(max_passes):
            best_run = scores.argmax()
            next_means, reassigned_fraction, scores = _lloyd_step(
                blocks, means, centres
            )
            if reassigned_fraction[best_run] <= tolerance:
                return cls(centres[best_run], means[best_run] / SCALE_STEPS)
            centres, means = means, next_means
        raise ArithmeticError(f"the clusters did not settle in {max_passes} passes")

    def assign(self, blocks: DataFrame) -> DataFrame:
        """Return each non-flat window's cluster and its squared distance to the cluster mean."""
        assigned = explode_table(
            blocks, _assign("price", centres=self.centres, shapes=self.shapes)
        )
        return assigned.select("symb", start_idx(), "cluster_id", "squared_distance")
