"""Search each series' history for the window most similar to its latest bars.

The snapshot is a series' last `size` bars, and the candidates are the windows entirely before it.
Blocks are scored independently, then aggregated to find the best match per series.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    collect_list,
    concat,
    forall,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from chartrhyme.defaults import RT_SIZE
from chartrhyme.functions.blockwise import explode_table
from chartrhyme.functions.columns import score_sort_order, round_score
from chartrhyme.functions.scoring import best_by_price, window_scores
from chartrhyme.operators.series import Series, bars_from, window_bounds, window_values
from chartrhyme.operators.skew import top_per_key


def scored_windows(series: Series, size: int = RT_SIZE, follow: int = 0) -> DataFrame:
    """Return one row per past window, with its block's columns, `live`, `pos` and `similarity`."""
    blocks = series.past_beside_snapshot(size, follow)
    return explode_table(
        blocks, window_scores(window_values("price", size), "live.price")
    )


def similarity_profile(series: Series, size: int = RT_SIZE) -> DataFrame:
    """Return each past window's bounds and `similarity` (null if it or the snapshot is flat)."""
    return scored_windows(series, size).select(
        *series.keys, *window_bounds(size), "similarity"
    )


def best_self_match(
    series: Series,
    size: int = RT_SIZE,
    measure: Callable[..., Column] = best_by_price,
    compared: Sequence[str] = ("price",),
    follow: int = 0,
) -> DataFrame:
    """Return each series' best past window, if any has a score, breaking ties by earliest start.

    `measure` is one of `functions.scoring.best_by_*` and receives the historical and live values of
    each `compared` field. The result has the keys, the measure's scores, `start_idx`, `start_ts`,
    `end_ts`, `scored_windows`, and three bar sequences: `live` (the snapshot), `past` (the matched
    window) and `following` (up to `follow` bars between the window and the snapshot).
    """
    blocks = series.past_beside_snapshot(size, follow)
    inputs = [
        col for name in compared for col in (window_values(name, size), f"live.{name}")
    ]
    matches = explode_table(blocks, measure(*inputs))
    score_cols = [
        col for col in matches.columns if col not in (*blocks.columns, "pos", "scored")
    ]
    match = struct(
        *window_bounds(size),
        *score_cols,
        "live",
        bars_from("pos", size).alias("past"),
        bars_from(f"pos + {size}", follow).alias("following"),
    )
    sort_key = struct(-round_score("similarity"), "block")
    best_matches = matches.groupBy(*series.keys).agg(
        min_by(match, sort_key).alias("match"), F.sum("scored").alias("scored_windows")
    )
    return best_matches.select(*series.keys, "match.*", "scored_windows")


def select_non_overlapping(
    windows: DataFrame, keys: Sequence[str], size: int, count: int
) -> DataFrame:
    """Greedily select up to `count` non-overlapping windows per key, highest score first.

    `windows` must have `start_idx` and `similarity`; selected rows get a 1-based `match_rank`. Each
    selection excludes fewer than `2 * size` windows, so only a bounded number of top-ranked
    candidates need to be collected.
    """
    max_candidates = (count - 1) * (2 * size - 1) + 1
    scored = windows.filter(F.col("similarity").isNotNull())
    ranked = top_per_key(
        scored, keys, score_sort_order("start_idx"), max_candidates, rank="place"
    )
    payload = struct("place", *(name for name in windows.columns if name not in keys))
    candidates = ranked.groupBy(*keys).agg(
        sort_array(collect_list(payload)).alias("leaders")
    )

    def add_if_disjoint(acc: Column, window: Column) -> Column:
        is_disjoint = forall(
            acc, lambda x: F.abs(x["start_idx"] - window["start_idx"]) >= size
        )
        should_add = (F.size(acc) < count) & is_disjoint
        return when(should_add, concat(acc, array(window))).otherwise(acc)

    selected = aggregate("leaders", F.slice("leaders", 1, 0), add_if_disjoint)
    matches = candidates.select(*keys, posexplode(selected).alias("turn", "window"))
    return matches.select(
        *keys, (F.col("turn") + 1).alias("match_rank"), "window.*"
    ).drop("place")


def top_matches(series: Series, size: int = RT_SIZE, count: int = 5) -> DataFrame:
    """Return the top `count` non-overlapping past windows for each series."""
    return select_non_overlapping(
        similarity_profile(series, size), series.keys, size, count
    )


def similar_episodes(
    series: Series, size: int = RT_SIZE, threshold: float = 0.8
) -> DataFrame:
    """Return the maximal runs of consecutive past windows that score at least `threshold`.

    Runs are first found within each block. Only those that touch a block boundary, at most two per
    block, are then sorted per series and merged with adjacent runs.
    """
    keys = series.keys
    windows = (
        scored_windows(series, size)
        .filter(round_score("similarity") >= threshold)
        .select(*keys, "block", *window_bounds(size), "similarity")
    )
    peak = struct(
        (-round_score("similarity")).alias("order"), "start_idx", "similarity"
    )
    initial_runs = windows.withColumns({"window_count": lit(1), "peak": peak})
    runs = _merge_adjacent(initial_runs, [*keys, "block"])
    start = F.col("start_idx")
    stop = F.col("start_idx") + F.col("window_count")
    is_interior = (start % series.block_size != 0) & (stop % series.block_size != 0)
    regrouped = runs.withColumn("block", when(is_interior, F.col("block")))
    return _merge_adjacent(regrouped, [*keys, "block"]).select(
        *keys,
        F.col("start_idx").alias("first_idx"),
        "window_count",
        "start_ts",
        "end_ts",
        F.col("peak.start_idx").alias("peak_idx"),
        F.col("peak.similarity").alias("peak_similarity"),
    )


def _merge_adjacent(runs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    running_count = F.sum("window_count").over(
        Window.partitionBy(*group_cols).orderBy("start_idx")
    )
    island_id = F.col("start_idx") + F.col("window_count") - running_count
    islands = runs.withColumn("skipped", island_id).groupBy(*group_cols, "skipped")
    return islands.agg(
        F.min("start_idx").alias("start_idx"),
        F.sum("window_count").alias("window_count"),
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.min("peak").alias("peak"),
    )
