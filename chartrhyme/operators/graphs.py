"""Graph algorithms whose iteration count grows logarithmically with path length."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    struct,
)

from chartrhyme.operators.skew import lookup_join
from chartrhyme.sources.scratch import iterate, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, omitting that node's own row.

    `edge_list` has two node columns. Large-star and small-star steps alternate until only stars
    are left (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    return iterate(edges.filter("high != low"), _run_star_steps, _is_star_forest)


def _run_star_steps(edges: DataFrame) -> DataFrame:
    return _small_star(materialize(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = lookup_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    neighbours = lookup_join(edges, min_neighbours, ["high"]).filter("low != lowest")
    return (
        min_neighbours.union(neighbours.select("low", "lowest"))
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    is_inner = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def find_roots(nodes: DataFrame, keys: Sequence[str], node_col: str) -> DataFrame:
    """Resolve each node's `ancestor` to the root of its tree by pointer doubling.

    Each row has `keys`, `node_col`, an `ancestor` that is `depth` levels up, and an `at_root` flag
    set if that ancestor is known to be the root. Each iteration rewrites only unresolved rows.
    """
    resolved, current = [], materialize(nodes)
    while not (unresolved := current.filter(~col("at_root"))).isEmpty():
        all_nodes = reduce(DataFrame.unionByName, resolved, current)
        hop = struct("ancestor", "depth", "at_root").alias("hop")
        ancestor_lookup = all_nodes.select(*keys, col(node_col).alias("ancestor"), hop)
        advanced = unresolved.join(ancestor_lookup, [*keys, "ancestor"]).withColumns(
            {
                "ancestor": col("hop.ancestor"),
                "depth": col("depth") + col("hop.depth"),
                "at_root": col("hop.at_root"),
            }
        )
        resolved.append(current.filter("at_root"))
        current = materialize(advanced.drop("hop"))
    return reduce(DataFrame.unionByName, resolved, current).drop("at_root")
