"""Similarity searches scoped by analysts' watchlists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chartrhyme.defaults import RT_SIZE
from chartrhyme.functions.clock import epoch_micros
from chartrhyme.functions.columns import score_sort_order, round_score
from chartrhyme.operators.intervals import overlap_join
from chartrhyme.operators.probes import probe_blocks
from chartrhyme.operators.search import best_self_match
from chartrhyme.operators.series import Series
from chartrhyme.operators.skew import grid_join, lookup_join, top_per_key
from chartrhyme.sources.scratch import materialize


def list_members(watchlists: DataFrame) -> DataFrame:
    """Return the distinct watchlist entries with a non-null symbol."""
    return (
        watchlists.filter(col("symb").isNotNull()).select("list_id", "symb").distinct()
    )


def filter_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep rows whose `symb` is in `symbols`. A small symbol set is pushed down to the scan."""
    return df.join(materialize(symbols.select("symb").distinct()), "symb", "semi")


def rank_lists(series: Series, members: DataFrame, size: int = RT_SIZE) -> DataFrame:
    """Return each watchlist entry's best self-match and `list_rank`, or nulls if it has no match.

    Each symbol is searched once, even if it is on several watchlists. Ranking reuses the
    distributed row numbering of `Series`, so a very long watchlist is not handled by a single task.
    """
    match_cols = ("start_ts", "end_ts", "similarity")
    matches = materialize(best_self_match(series, size).select("symb", *match_cols))
    matched = members.join(matches, "symb").withColumn(
        "order", -round_score("similarity")
    )
    list_series = Series.from_bars(
        matched, ["list_id"], ["order", "symb"], ["symb", *match_cols]
    )
    ranked = list_series.bars().withColumn(
        "list_rank", (col("bar_idx") + 1).cast("int")
    )
    unmatched = members.join(matches, "symb", "anti")
    return ranked.drop("bar_idx").unionByName(unmatched, allowMissingColumns=True)


def match_across_list(
    series: Series, members: DataFrame, size: int = RT_SIZE
) -> DataFrame:
    """Find each entry's best matching window in the history of the other symbols on its watchlist.

    To avoid building a table of symbol pairs, each member's blocks are scored against the
    watchlist's packed snapshots, and each task emits only its best candidate per entry.
    """
    history_blocks = materialize(series.without_last(size).window_blocks(size))
    member_blocks = grid_join(members, history_blocks, ["symb"], cell=(64, 4))
    blocks = member_blocks.withColumnRenamed("symb", "match_symb")
    snapshots = series.snapshots(size).select("symb", col("live.price").alias("shape"))
    probes = materialize(lookup_join(members, snapshots, ["symb"]))
    candidates = probe_blocks(blocks, probes, ["list_id"]).filter("symb != match_symb")
    best = top_per_key(
        candidates, ["list_id", "symb"], score_sort_order("match_symb", "start_idx")
    )
    return best.select(
        "list_id", "symb", "match_symb", "start_idx", "start_ts", "end_ts", "similarity"
    )


def concurrent_episodes(episodes: DataFrame, members: DataFrame) -> DataFrame:
    """Find pairs of `similar_episodes` that overlap in time, for symbols on the same watchlist.

    An interval join compares only episodes that are close in time within each watchlist, which
    avoids building a table of symbol pairs.
    """
    episode_cols = ("symb", "first_idx", "start_ts", "end_ts", "peak_similarity")
    symbol_episodes = materialize(episodes.select(*episode_cols))
    member_episodes = materialize(
        grid_join(members, symbol_episodes, ["symb"], cell=(256, 256))
    )
    sides = (
        member_episodes.selectExpr(
            "list_id", *(f"{c} AS {c}_{s}" for c in episode_cols)
        )
        for s in "ab"
    )
    intervals = (
        (epoch_micros(col(f"start_ts_{side}")), epoch_micros(col(f"end_ts_{side}")))
        for side in "ab"
    )
    pairs = overlap_join(*sides, ["list_id"], *intervals).filter("symb_a < symb_b")
    return pairs.selectExpr(
        "symb_a",
        "first_idx_a",
        "symb_b",
        "first_idx_b",
        "greatest(start_ts_a, start_ts_b) AS overlap_start",
        "least(end_ts_a, end_ts_b) AS overlap_end",
        "least(peak_similarity_a, peak_similarity_b) AS joint_similarity",
    ).distinct()
