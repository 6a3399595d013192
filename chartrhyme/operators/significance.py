"""Assess the significance of a best match using score quantiles and a permutation test."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    shiftrightunsigned,
    xxhash64,
)

from chartrhyme.defaults import RT_SIZE
from chartrhyme.functions.blockwise import TableBatches, block_function, explode_table
from chartrhyme.functions.columns import round_score
from chartrhyme.functions.shapes import ScaledWindows
from chartrhyme.operators.search import similarity_profile
from chartrhyme.operators.series import Series


def similarity_quantiles(
    series: Series,
    size: int = RT_SIZE,
    percentiles: Sequence[int] = (10, 50, 90, 99),
    accuracy: int = 400,
) -> DataFrame:
    """Return quantiles of each series' window scores, with rank error at most `1 / accuracy`."""
    scored = similarity_profile(series, size).filter(col("similarity").isNotNull())
    fractions = [pct / 100 for pct in percentiles]
    stats = scored.groupBy(*series.keys).agg(
        count("*").alias("scored_windows"),
        percentile_approx("similarity", fractions, accuracy).alias("quantiles"),
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "quantiles"))
    exploded = stats.select("*", by_percentile.alias("pct", "similarity"))
    return exploded.select(*series.keys, "pct", "scored_windows", "similarity")


@block_function(shuffle="int", by_chance="double", similarity="double")
def _best_per_shuffle(
    prices: np.ndarray, snapshot: np.ndarray, seed: int, *, shuffles: int
) -> TableBatches:
    """Yield a block's best score for each permuted snapshot, along with the best observed score."""
    changes = np.tile(np.diff(snapshot), (shuffles, 1))
    changes = np.random.default_rng(seed).permuted(changes, axis=1)
    paths = np.cumsum(
        np.column_stack([np.full(shuffles, snapshot[0]), changes]), axis=1
    )
    queries = ScaledWindows.from_prices(np.vstack([snapshot, paths]))
    best = np.fmax.reduce(
        queries.correlate(ScaledWindows.sliding(prices, len(snapshot))), axis=1
    )
    if not np.isnan(best[0]):
        yield np.arange(shuffles), best[1:], np.full(shuffles, best[0])


def match_significance(
    series: Series, size: int = RT_SIZE, shuffles: int = 256, seed: int = 0
) -> DataFrame:
    """Return each series' best `similarity` and its permutation test `p_value`.

    The null distribution comes from permuting the snapshot's price changes. All blocks of a series
    use the same permutations, seeded from its keys. The standard error is at most
    `0.5 / sqrt(shuffles)`, and the estimate includes the observed snapshot, so it is never zero.
    """
    keys = series.keys
    series_seed = shiftrightunsigned(xxhash64(*keys, lit(seed)), 1)
    block_scores = _best_per_shuffle(
        "price", "live.price", series_seed, shuffles=shuffles
    )
    permutation_scores = (
        explode_table(series.past_beside_snapshot(size), block_scores)
        .groupBy(*keys, "shuffle")
        .agg(
            F.max("by_chance").alias("by_chance"),
            F.max("similarity").alias("similarity"),
        )
    )
    num_extreme = count_if(round_score("by_chance") >= round_score("similarity"))
    return permutation_scores.groupBy(*keys).agg(
        F.max("similarity").alias("similarity"),
        ((num_extreme + 1) / (shuffles + 1)).alias("p_value"),
    )
