"""Similarity search for snapshots of arbitrary length, which may vary by series.

Window start positions are split into blocks, and snapshots into segments of the same size. A *tile*
is a (block, segment) pair. Each task streams through a block's tiles, so it never loads a whole
series or snapshot into memory. The first pass bounds all scores using an FFT. The second computes
exact scores for the few remaining candidates, giving the same result as an exhaustive search.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    expr,
    inline,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartrhyme.functions.blockwise import numpy_rows
from chartrhyme.functions.clock import plus_seconds
from chartrhyme.functions.columns import score_sort_order, array_last, array_slice
from chartrhyme.functions.shapes import best_position
from chartrhyme.functions.spectral import (
    Tile,
    exact_scores,
    score_bounds,
    quantize_prices,
)
from chartrhyme.operators.series import Series
from chartrhyme.operators.skew import top_per_key
from chartrhyme.session import task_count
from chartrhyme.sources.scratch import materialize

_BLOCKS_PER_TILE = 16
_CANDIDATE_SCHEMA = (
    "scored long, lower double, pos long, upper double, lo double, span double"
)


def latest_periods(series: Series, seconds: int) -> DataFrame:
    """Summarize the points less than `seconds` before each series' last timestamp.

    Each row has the keys, the series `length`, the number of such points `rt_size`, and their
    minimum and maximum prices `live_lo` and `live_hi`.
    """
    keys = list(series.keys)
    cutoff = plus_seconds(F.max(array_last("ts")), -seconds).alias("since")
    runs = series.runs.join(materialize(series.runs.groupBy(*keys).agg(cutoff)), keys)
    points = runs.where(array_last("ts") > col("since")).select(
        *keys, "length", "since", inline(arrays_zip("ts", "price"))
    )
    latest_points = points.where("ts > since").groupBy(*keys, "length")
    return latest_points.agg(
        count("*").alias("rt_size"),
        F.min("price").alias("live_lo"),
        F.max("price").alias("live_hi"),
    )


def _build_tiles(
    series: Series, snapshots: DataFrame, blocks: DataFrame, size: int
) -> DataFrame:
    """Join each block to every snapshot segment (`live`) and the aligned history (`price`).

    The join is salted: a series' blocks are assigned round-robin to one salt value (`lane`) per
    task, and the segments are replicated for each salt value.
    """
    keys = list(series.keys)
    snapshot_cols = ("rt_size", "live_lo", "live_hi")
    num_salts = task_count(series.runs)
    max_salt_expr = (
        f"least((length - 2 * rt_size) div {size}, {num_salts - 1}) AS last_lane"
    )
    runs = series.runs.drop("ts").join(
        snapshots.selectExpr(*keys, *snapshot_cols, max_salt_expr), keys
    )
    prices = Series(runs, (*keys, *snapshot_cols, "last_lane"), ("price",), size)
    segments = prices.last("rt_size").blocks()
    salt_expr = "explode(sequence(0, last_lane)) AS lane"
    salted_segments = segments.selectExpr(
        *keys, *snapshot_cols, "block AS segment", "price AS live", salt_expr
    )
    history = prices.without_last("rt_size").blocks(
        after=f"(least(rt_size, {size}) - 1)"
    )
    salted_blocks = blocks.withColumn("lane", col("block") % num_salts)
    pairs = salted_blocks.join(salted_segments.hint("merge"), [*keys, "lane"])
    tiles = pairs.withColumn("under", col("block") + col("segment")).join(
        history.selectExpr(*keys, "block AS under", "price").hint("merge"),
        [*keys, "under"],
    )
    return tiles.withColumn(
        "price", array_slice("price", 0, "windows + size(live) - 1")
    )


def _apply_per_block(
    tiles: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, Iterator[Tile]], Sequence[np.ndarray]],
    result_ddl: str,
) -> DataFrame:
    """Apply `func` to each block's first row and tiles; return the keys, `block` and its output."""
    group_cols = [*keys, "block"]
    schema = StructType(
        [*tiles.select(*group_cols).schema, *StructType.fromDDL(result_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_block(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        block_tiles = (
            Tile(prices, quantize_prices(live, lo, hi - lo))
            for batch in chain([first_batch], batches)
            for prices, live, lo, hi in zip(
                *(
                    numpy_rows(batch[name])
                    for name in ("price", "live", "live_lo", "live_hi")
                )
            )
        )
        results = np.broadcast_arrays(*func(first_batch.slice(0, 1), block_tiles))
        key_cols = [pa.repeat(value, len(results[0])) for value in key]
        yield pa.record_batch(
            [*key_cols, *map(np.ascontiguousarray, results)], schema=arrow_schema
        )

    repartitioned = tiles.repartition(task_count(tiles), *group_cols)
    return repartitioned.groupBy(*group_cols).applyInArrow(process_block, schema)


def _screen_block(_: pa.RecordBatch, tiles: Iterator[Tile]) -> Sequence[np.ndarray]:
    """Return a block's scored window count, highest lower bound and best-match candidates."""
    lower, upper, lo, span = score_bounds(tiles)
    max_lower = np.fmax.reduce(lower)
    pos = np.flatnonzero(upper >= max_lower)
    return np.count_nonzero(span), max_lower, pos, upper[pos], lo[pos], span[pos]


def _rescore(block: pa.RecordBatch, tiles: Iterator[Tile]) -> Sequence[np.ndarray]:
    pos, lo, span = (
        field.to_numpy() for field in block["candidates"].flatten().flatten()
    )
    scores = exact_scores(tiles, pos, lo, span)
    best_idx = best_position(scores)
    return pos[best_idx], scores[best_idx]


def screen_windows(series: Series, snapshots: DataFrame, size: int) -> DataFrame:
    """Prune each block of `size` windows by score bounds; return candidates as `block`, `pos`."""
    num_starts_expr = "length - 2 * rt_size + 1"
    block_expr = f"explode(sequence(0, ({num_starts_expr} - 1) div {size})) AS block"
    windows_expr = f"least({num_starts_expr} - block * {size}, {size}) AS windows"
    blocks = snapshots.selectExpr("*", block_expr).selectExpr(
        *series.keys, "block", windows_expr
    )
    return _apply_per_block(
        _build_tiles(series, snapshots, blocks, size),
        series.keys,
        _screen_block,
        _CANDIDATE_SCHEMA,
    )


def _with_match_timestamps(series: Series, matches: DataFrame) -> DataFrame:
    """Look up each materialized match's `start_ts` and `end_ts` in the series' runs."""
    index_exprs = {"start_ts": "start_idx", "end_ts": "start_idx + rt_size - 1"}
    timestamp_cols = {
        name: expr(f"get(ts, int(greatest(least({idx} - first_idx, run_size), -1)))")
        for name, idx in index_exprs.items()
    }
    joined = series.runs.join(matches, list(series.keys)).withColumns(timestamp_cols)
    return joined.groupBy(*matches.columns).agg(
        *(F.max(name).alias(name) for name in index_exprs)
    )


def best_long_match(
    series: Series, snapshots: DataFrame, tile_size: int | None = None
) -> DataFrame:
    """Find each series' best-matching window that ends before its snapshot starts.

    `snapshots` has the schema returned by `latest_periods`. The result has the keys, `rt_size`, the
    bounds and `similarity` of the best window (the earliest on ties), and `scored_windows`. Series
    with no scored window are omitted.
    """
    keys = list(series.keys)
    size = tile_size or _BLOCKS_PER_TILE * series.block_size
    snapshots = materialize(
        snapshots.where("live_lo < live_hi AND length >= 2 * rt_size")
    )
    screened = materialize(screen_windows(series, snapshots, size))
    block_stats = (
        screened.select(*keys, "block", "scored", "lower").distinct().groupBy(*keys)
    )
    series_stats = materialize(
        block_stats.agg(
            F.sum("scored").alias("scored_windows"), F.max("lower").alias("floor")
        )
    )
    candidates = (
        screened.join(series_stats, keys)
        .where("upper >= floor")
        .groupBy(*keys, "block")
    )
    candidate_blocks = candidates.agg(
        (F.max("pos") + 1).alias("windows"),
        sort_array(collect_list(struct("pos", "lo", "span"))).alias("candidates"),
    )
    tiles = _build_tiles(series, snapshots, candidate_blocks, size)
    scored = _apply_per_block(tiles, keys, _rescore, "pos long, similarity double")
    block_matches = scored.selectExpr(
        *keys, f"block * {size} + pos AS start_idx", "similarity"
    )
    best_matches = top_per_key(block_matches, keys, score_sort_order("start_idx"))
    enriched = best_matches.join(series_stats.drop("floor"), keys).join(
        snapshots.select(*keys, "rt_size"), keys
    )
    return _with_match_timestamps(series, materialize(enriched)).select(
        *keys,
        "rt_size",
        "start_idx",
        "start_ts",
        "end_ts",
        "similarity",
        "scored_windows",
    )
