"""Lead-lag correlation and co-movement groups for watchlist symbols."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    floor,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    stddev_pop,
    struct,
    transform,
    try_divide,
)

from chartrhyme.functions.clock import epoch_seconds
from chartrhyme.functions.columns import score_sort_order, round_score
from chartrhyme.operators.bars import last_prices
from chartrhyme.operators.graphs import connected_components
from chartrhyme.operators.skew import grid_join, lookup_join, top_per_key
from chartrhyme.sources.scratch import materialize

_SLOTS_PER_CHUNK = 96


def _return_chunks(bars: DataFrame, slot_minutes: int, overlap: int) -> DataFrame:
    """Pack each symbol's slot returns into fixed-length arrays, with null for missing returns.

    The `returns` array of a `chunk` covers its own slots plus `overlap` slots on either side.
    """
    slot_seconds = 60 * slot_minutes
    slot = floor(epoch_seconds(col("ts")) / slot_seconds)
    chunk_ids = sequence(
        floor((slot - overlap) / _SLOTS_PER_CHUNK),
        floor((slot + overlap + 1) / _SLOTS_PER_CHUNK),
    )
    entry = struct((slot - col("chunk") * _SLOTS_PER_CHUNK).cast("int"), "price")
    chunks = (
        last_prices(bars, slot_seconds)
        .withColumn("chunk", explode(chunk_ids))
        .groupBy("symb", "chunk")
        .agg(map_from_entries(collect_list(entry)).alias("prices"))
    )
    prices = col("prices")
    slots = sequence(lit(-overlap), lit(_SLOTS_PER_CHUNK + overlap - 1))
    returns = transform(slots, lambda i: prices[i] / prices[i - 1] - 1)
    return chunks.select("symb", "chunk", returns.alias("returns"))


def co_listed_pairs(members: DataFrame) -> DataFrame:
    """Return the distinct pairs of symbols that share a list, with `symb_a` < `symb_b`."""
    left, right = (
        members.withColumnRenamed("symb", name) for name in ("symb_a", "symb_b")
    )
    pairs = grid_join(left, right, ["list_id"], cell=(256, 256)).filter(
        "symb_a < symb_b"
    )
    return pairs.select("symb_a", "symb_b").distinct()


def lead_lag(
    bars: DataFrame,
    pairs: DataFrame,
    slot_minutes: int = 5,
    max_lag: int = 3,
    min_slots: int = 30,
) -> DataFrame:
    """Find the lag of up to `max_lag` slots that maximizes each pair's return correlation.

    A positive `lag_minutes` means that `symb_b` lags `symb_a`. A lag is valid if it has at least
    `min_slots` slots and neither side is constant. Returns are joined as arrays and exploded
    in the aggregation stage to avoid shuffling one row per slot.
    """
    chunks = materialize(_return_chunks(bars, slot_minutes, max_lag))
    chunks_a, chunks_b = (chunks.toDF(f"symb_{side}", "chunk", side) for side in "ab")
    joined = grid_join(materialize(pairs), chunks_a, ["symb_a"], cell=(256, 64)).join(
        chunks_b, ["symb_b", "chunk"]
    )
    returns_a = posexplode(F.slice("a", max_lag + 1, _SLOTS_PER_CHUNK)).alias(
        "slot", "x"
    )
    returns_b = posexplode(F.slice("b", col("slot") + 1, 2 * max_lag + 1)).alias(
        "shift", "y"
    )
    samples = (
        joined.select("symb_a", "symb_b", "b", returns_a)
        .filter(col("x").isNotNull())
        .select("symb_a", "symb_b", "x", returns_b)
        .filter(col("y").isNotNull())
    )
    # `corr` raises on a constant column in ANSI mode, so compute it with `try_divide` instead.
    correlation = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    lags = samples.groupBy("symb_a", "symb_b", "shift").agg(
        count("*").alias("slot_count"),
        correlation.alias("correlation"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("both_vary"),
    )
    valid = lags.filter(col("both_vary") & (col("slot_count") >= min_slots))
    best = top_per_key(
        valid, ["symb_a", "symb_b"], score_sort_order("shift", score="correlation")
    )
    lag_minutes = ((col("shift") - max_lag) * slot_minutes).alias("lag_minutes")
    return best.select("symb_a", "symb_b", lag_minutes, "slot_count", "correlation")


def comoving_groups(
    symbols: DataFrame, lags: DataFrame, threshold: float = 0.4
) -> DataFrame:
    """Group symbols into connected components linked by `lead_lag` correlations >= `threshold`.

    A group is identified by its smallest symbol. An isolated symbol forms its own group.
    """
    correlated_pairs = lags.filter(round_score("correlation") >= threshold)
    edges = materialize(correlated_pairs.select("symb_a", "symb_b"))
    endpoints = edges.select(explode(array("symb_a", "symb_b")).alias("symb"))
    degrees = endpoints.groupBy("symb").agg(count("*").alias("link_count"))
    components = connected_components(edges).toDF("symb", "group_symb")
    sizes = components.groupBy("group_symb").agg((count("*") + 1).alias("group_size"))
    grouped = (
        symbols.join(components, "symb", "left")
        .join(degrees, "symb", "left")
        .withColumn("group_symb", coalesce("group_symb", "symb"))
    )
    return (
        lookup_join(grouped, sizes, ["group_symb"], "left")
        .fillna({"group_size": 1, "link_count": 0})
        .select("symb", "group_symb", "group_size", "link_count")
    )
