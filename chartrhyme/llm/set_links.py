"""Exact set similarity join: link sets whose Jaccard similarity meets a percentage threshold.

A `sets` table has one row per `node` with its `shingles`. A `groups` table maps each linked node to
its `group`, which is identified by one of its nodes. Any other node is a singleton group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    row_number,
)

from chartrhyme.llm.corpus import broadcast_if_small, store
from chartrhyme.operators.graphs import connected_components
from chartrhyme.operators.skew import grid_join

_HUB_CELL = (32, 1)
_SHINGLE_CELL = (64, 64)


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to a narrow `lookup` table with at most one row per join key.

    The lookup is materialized first and broadcast if it is small. Otherwise both sides use plain
    shuffles, which lets AQE split a hot key.
    """
    return df.join(broadcast_if_small(store(lookup)), key, how)


def with_group(df: DataFrame, groups: DataFrame, node_col: str = "node") -> DataFrame:
    """Add the `group` of the node in `node_col`, defaulting to the node itself."""
    joined = df.join(
        broadcast_if_small(groups.toDF(node_col, "group")), node_col, "left"
    )
    return joined.withColumn("group", coalesce("group", node_col))


def merge_groups(
    links: DataFrame, existing_groups: DataFrame | None = None
) -> DataFrame:
    """Materialize the connected components of materialized `links` and any existing groups."""
    if existing_groups is not None and links.isEmpty():
        return existing_groups
    edges = links if existing_groups is None else links.union(existing_groups)
    return store(connected_components(edges).toDF("node", "group"))


def verify_candidates(
    candidates: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Materialize the distinct (`hub`, `node`) pairs whose full sets meet the Jaccard threshold.

    A hub with many pairs is replicated across several tasks.
    """
    pairs = store(candidates.select("hub", "node").distinct())
    if pairs.isEmpty():
        return pairs
    hub_sets, node_sets = (
        join_lookup(
            sets.selectExpr(f"node AS {side}", f"shingles AS {side}_set"),
            ids.distinct(),
            side,
        )
        for side, ids in (("hub", pairs.select("hub")), ("node", pairs.select("node")))
    )
    joined = grid_join(pairs, hub_sets, ["hub"], _HUB_CELL).join(
        node_sets.hint("merge"), "node"
    )
    intersection_size = F.size(array_intersect("hub_set", "node_set")).cast("long")
    total_size = F.size("hub_set").cast("long") + F.size("node_set")
    verified = joined.filter(
        (100 + min_percent) * intersection_size >= min_percent * total_size
    )
    return store(verified.select("hub", "node"))


def _prefix_shingles(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest it shares with a match.

    Only shingles that occur in multiple groups are considered. The intersection cannot exceed the
    number of these from the rarest shared one onward, which bounds the other set's size by `reach`.
    """
    size = F.size("shingles").cast("long").alias("size")
    postings = sets.select("node", "group", size, "shingles")
    postings = postings.select(
        "node", "group", "size", explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"),
        (F.min("group") != F.max("group")).alias("is_shared"),
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    ranked = join_lookup(
        postings, shingle_stats.filter("is_shared"), "shingle"
    ).withColumn("room", row_number().over(frequency_window).cast("long"))
    max_size_expr = f"({100 + min_percent} * room) div {min_percent} - size AS reach"
    prefixes = ranked.filter(100 * col("room") >= min_percent * col("size"))
    return prefixes.selectExpr("shingle", "node", "group", "size", max_size_expr)


def complete_groups(sets: DataFrame, groups: DataFrame, min_percent: int) -> DataFrame:
    """Merge all groups connected by a pair of similar sets, with no false negatives.

    Candidates come from the prefix and position filters of Xiao et al., "Efficient Similarity
    Joins for Near Duplicate Detection", 2008, so texts that merely share a passage are not paired.
    Pairs within a group are also skipped. Each node is first compared with the best candidate in
    each other group, then with the remaining members only if the two groups are still separate.
    """
    if sets.isEmpty():
        return groups
    prefixes = store(_prefix_shingles(with_group(sets, groups), min_percent))
    # The hub is the smaller set of a pair, so its size bound (`reach`) must be at least its size.
    hubs = prefixes.filter("reach >= size").toDF(
        "shingle", "hub", "host", "hub_size", "hub_reach"
    )
    best_hubs = hubs.groupBy("shingle", "host").agg(
        expr("max_by(hub, struct(hub_reach - hub_size, hub))").alias("hub"),
        F.min("hub_size").alias("hub_size"),
        F.max("hub_reach").alias("hub_reach"),
        (count("*") > 1).alias("has_others"),
    )
    size_filter = "hub_size <= least(size, reach) AND size <= hub_reach"
    joined = grid_join(prefixes, store(best_hubs), ["shingle"], _SHINGLE_CELL)
    candidates = store(
        joined.filter(f"group != host AND {size_filter}").drop(
            "group", "hub_size", "hub_reach"
        )
    )
    groups = merge_groups(verify_candidates(candidates, sets, min_percent), groups)

    regrouped = with_group(candidates.filter("has_others"), groups).withColumnRenamed(
        "group", "own"
    )
    cross_group_pairs = with_group(regrouped, groups, "hub").filter("own != group")
    unresolved = store(
        cross_group_pairs.select("shingle", "host", "node", "size", "reach")
    )
    if unresolved.isEmpty():
        return groups
    remaining_candidates = grid_join(
        unresolved, hubs, ["shingle", "host"], _SHINGLE_CELL
    ).filter(size_filter)
    return merge_groups(
        verify_candidates(remaining_candidates, sets, min_percent), groups
    )
