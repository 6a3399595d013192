"""Search stored price history for externally supplied query shapes.

A *probe* is a query row containing the prices to match (`shape`), the join keys of the blocks to
search, and any passthrough columns. All probes for a block are scored in one matrix product, so its
windows are scaled once regardless of the probe count, or not at all when read from an index.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_and,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    when,
    zip_with,
)

from chartrhyme.functions.blockwise import TableBatches, block_function, explode_table
from chartrhyme.functions.columns import score_sort_order, array_first
from chartrhyme.functions.shapes import (
    ScaledWindows,
    best_in_range,
    best_position,
    windows_of,
)
from chartrhyme.operators.index import WindowIndex, unpack_steps
from chartrhyme.operators.series import bars_from, window_bounds
from chartrhyme.operators.skew import (
    attach_probes,
    broadcast_limit,
    probe_bytes,
    top_per_key,
)
from chartrhyme.sources.scratch import materialize, scratch_folder
from chartrhyme.sources.stored import KeyedTable

MATCH_COLUMNS = ("start_idx", "start_ts", "end_ts", "similarity", "past", "next_price")

_VALUES_PER_CHUNK = 2**21
_HOT_BUCKET_RATIO = 1 / 16


def _iter_window_chunks(
    prices: np.ndarray, packed: bytes | None, size: int, start: int, stop: int
) -> Iterator[tuple[int, ScaledWindows]]:
    """Yield scaled windows from `start` to `stop`, chunked to bound memory use for any `size`."""
    if packed is not None:
        yield 0, ScaledWindows.from_steps(unpack_steps(packed, size))
        return
    windows = windows_of(prices, size)[: max(stop, 0)]
    chunk_size = max(_VALUES_PER_CHUNK // size, 1)
    for offset in range(max(start, 0), len(windows), chunk_size):
        yield offset, ScaledWindows.from_prices(windows[offset : offset + chunk_size])


@block_function(probe="int", pos="int", similarity="double")
def _best_per_probe(
    prices: np.ndarray,
    packed: bytes | None,
    shapes: Sequence[np.ndarray],
    first: np.ndarray,
    last: np.ndarray,
) -> TableBatches:
    sizes = np.array([len(shape) for shape in shapes])
    first, last = (np.broadcast_to(bound, len(shapes)) for bound in (first, last))
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        queries = ScaledWindows.from_prices(np.stack([shapes[row] for row in rows]))
        lower, upper = first[rows], last[rows]
        for offset, windows in _iter_window_chunks(
            prices, packed, size, lower.min(), upper.max() + 1
        ):
            pos, scores = best_in_range(
                queries, windows, lower - offset, upper - offset
            )
            has_score = ~np.isnan(scores)
            yield rows[has_score], offset + pos[has_score], scores[has_score]


def probe_blocks(
    blocks: DataFrame,
    probes: DataFrame,
    keys: Sequence[str] = ("symb",),
    between: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Find the best window per block and probe, omitting pairs with no scored window.

    `blocks` come from `Series.window_blocks` or `WindowIndex.blocks`. `between` optionally sets
    inclusive bounds on the window start position, either as scalars per block or as arrays with
    one element per probe. Each result row has the block's scalar columns, the probe's passthrough
    columns, and `MATCH_COLUMNS`: `past` holds the window's bars and `next_price` the next price.
    """
    first, last = between or (lit(0), col("windows") - 1)
    packed = col("scaled") if "scaled" in blocks.columns else lit(None).cast("binary")
    joined = attach_probes(blocks, probes, keys).withColumns(
        {"_first": first, "_last": last}
    )
    matches = explode_table(
        joined, _best_per_probe("price", packed, "probes.shape", "_first", "_last")
    )
    passthrough_columns = [
        name for name in probes.columns if name not in (*keys, "shape")
    ]
    size = "size(probes[probe].shape)"
    return matches.select(
        *(name for name in blocks.columns if name not in ("ts", "price", "scaled")),
        *(expr(f"probes[probe].{name} AS {name}") for name in passthrough_columns),
        *window_bounds(size),
        "similarity",
        bars_from("pos", size).alias("past"),
        expr(f"get(price, pos + {size}) AS next_price"),
    )


def snapshot_blocks(snapshots: DataFrame) -> DataFrame:
    """Convert snapshots to single-window blocks so they can be used as search targets."""
    blocks = snapshots.select("symb", "live.ts", "live.price", lit(1).alias("windows"))
    return blocks.withColumns(
        dict.fromkeys(["block", "first_idx"], lit(0).cast("long"))
    )


def match_snapshots(
    blocks: DataFrame,
    snapshots: DataFrame,
    id_columns: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Add `MATCH_COLUMNS` for each snapshot's best window in the history of its own symbol.

    `snapshots` must have `live` and be unique by `symb` and `id_columns`. It is read several times,
    so it should be materialized. Use `how="left"` to retain snapshots with no scored window.
    """
    key_columns = ["symb", *id_columns]
    best_matches = _best_windows(
        blocks, _as_probes(snapshots, key_columns), key_columns
    )
    return snapshots.join(best_matches, key_columns, how)


def match_in_index(
    index: WindowIndex,
    snapshots: DataFrame,
    id_columns: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Run `match_snapshots` against an index, whose scaled windows are expensive to shuffle.

    If the snapshots exceed the broadcast limit, they are staged by index bucket and searched a few
    buckets at a time to avoid shuffling the windows.
    """
    spark = index.spark
    key_columns = ["symb", *id_columns]
    probes = _as_probes(snapshots, key_columns)
    passes = _plan_broadcast_passes(index, probes)
    if len(passes) == 1:
        return match_snapshots(index.blocks_in(passes[0]), snapshots, id_columns, how)
    staging_table = KeyedTable(
        spark, scratch_folder(spark), probes.schema.toDDL(), key_columns, index.bucket
    )
    staging_table.replace(probes)
    pass_results = (
        materialize(
            _best_windows(
                index.blocks_in(buckets), staging_table.read(buckets), key_columns
            )
        )
        for buckets in passes
    )
    return snapshots.join(reduce(DataFrame.union, pass_results), key_columns, how)


def _plan_broadcast_passes(index: WindowIndex, probes: DataFrame) -> list[list[int]]:
    """Group the probed buckets so that each group's probes fit within the broadcast limit.

    A bucket is hot if its probes alone exceed the limit or are not much smaller than an average
    bucket's windows. Hot buckets form one final group, for which a shuffle is worth the cost.
    """
    limit = broadcast_limit(index.spark)
    bucket_sizes = dict(
        sorted(probes.groupBy(index.bucket).agg(F.sum(probe_bytes(probes))).collect())
    )
    if sum(bucket_sizes.values()) <= limit:
        return [list(bucket_sizes)]
    hot_threshold = min(limit, _HOT_BUCKET_RATIO * index.scaled_bytes() / index.buckets)
    groups, hot_buckets, remaining_bytes = [], [], 0
    for bucket, size in bucket_sizes.items():
        if size > hot_threshold:
            hot_buckets.append(bucket)
        elif size > remaining_bytes:
            groups.append([bucket])
            remaining_bytes = limit - size
        else:
            groups[-1].append(bucket)
            remaining_bytes -= size
    return [*groups, hot_buckets] if hot_buckets else groups


def _as_probes(snapshots: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return snapshots.select(*key_columns, col("live.price").alias("shape"))


def _best_windows(
    blocks: DataFrame, probes: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    best_matches = top_per_key(
        probe_blocks(blocks, probes), key_columns, score_sort_order("start_idx")
    )
    return best_matches.select(*key_columns, *MATCH_COLUMNS)


def past_only_matches(blocks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each symbol's best window overall and the best ending before its snapshot starts."""
    probes = snapshots.select(
        "symb",
        col("live.price").alias("shape"),
        array_first("live.ts").alias("live_from"),
        explode(lit([False, True])).alias("past_only"),
    )
    snapshot = array_first("probes")
    prior_bar_count = F.size(F.filter("ts", lambda ts: ts < snapshot["live_from"]))
    max_starts = zip_with(
        "probes.past_only",
        array_repeat(prior_bar_count - F.size(snapshot["shape"]), F.size("probes")),
        lambda past_only, max_past_start: least(
            when(past_only, max_past_start), col("windows") - 1
        ),
    )
    matches = probe_blocks(blocks, probes, between=(lit(0), max_starts))
    best_matches = top_per_key(
        matches, ["symb", "past_only"], score_sort_order("start_idx")
    )
    past_only = col("past_only")
    is_past = col("end_ts") < col("live_from")
    return best_matches.groupBy("symb").agg(
        F.max(when(~past_only, col("start_ts"))).alias("any_start_label"),
        F.max(when(~past_only, col("similarity"))).alias("any_similarity"),
        F.max(when(past_only, col("start_ts"))).alias("past_start_label"),
        F.max(when(past_only, col("similarity"))).alias("past_similarity"),
        bool_and(is_past).alias("best_is_past"),
    )


@block_function(end="int", similarity="double", leads="boolean")
def _scores_by_end(
    prices: np.ndarray, shape: np.ndarray, windows: int, bars: int
) -> TableBatches:
    """Yield end position, score and a best-in-block flag for windows in the first `bars` prices."""
    past_windows = ScaledWindows.from_prices(
        windows_of(prices[:bars], len(shape))[:windows]
    )
    scores = ScaledWindows.from_prices(shape).correlate(past_windows)[0]
    pos = np.flatnonzero(~np.isnan(scores))
    yield pos + len(shape) - 1, scores[pos], np.isin(pos, best_position(scores))


def analog_dates(blocks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate scores across symbols by end label, for windows that precede their snapshots.

    Each row has `end_label`, the `symbol_count` and `mean_similarity` of its scored windows, and
    `best_count`, the number of symbols whose best window ends there. Scores are pre-aggregated
    map-side; only each block's best window keeps its symbol through the shuffle.
    """
    probes = snapshots.select(
        "symb",
        col("live.price").alias("shape"),
        array_first("live.ts").alias("live_from"),
    )
    snapshot = array_first("probes")
    prior_bar_count = F.size(F.filter("ts", lambda ts: ts < snapshot["live_from"]))
    joined = attach_probes(blocks, probes, ["symb"]).withColumn("bars", prior_bar_count)
    scored = explode_table(
        joined, _scores_by_end("price", snapshot["shape"], "windows", "bars")
    )
    labelled = scored.selectExpr(
        "ts[end] AS end_label", "if(leads, symb, NULL) AS leader", "*"
    )
    partial_sums = materialize(
        labelled.groupBy("end_label", "leader").agg(
            count("*").alias("windows"), F.sum("similarity").alias("total")
        )
    )
    best_per_block = partial_sums.filter(col("leader").isNotNull())
    best_per_symbol = top_per_key(
        best_per_block, ["leader"], score_sort_order("end_label", score="total")
    )
    label_stats = partial_sums.groupBy("end_label").agg(
        F.sum("windows").alias("symbol_count"),
        (F.sum("total") / F.sum("windows")).alias("mean_similarity"),
    )
    best_counts = best_per_symbol.groupBy("end_label").agg(
        count("*").alias("best_count")
    )
    return label_stats.join(best_counts, "end_label", "left").fillna({"best_count": 0})
