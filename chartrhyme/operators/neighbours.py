"""Approximate nearest-neighbour search across all symbols, avoiding an all-pairs comparison.

The correlation of two shapes is the dot product of their centred unit vectors. Sampled snapshots
serve as pivots that partition the vector space into cells: each window is assigned to its nearest
pivot's cell, and each snapshot is compared only with the windows in its nearest cells (an inverted
file index, as in Jegou et al., 2011). The resulting candidates are then rescored exactly.

The number of cells to probe depends on the data: few for trending charts, most for noise. This
depth is calibrated by first running an exhaustive search for a sample of snapshots.

Window vectors are many times larger than their bars, so they are never persisted. Calibration
computes them without a shuffle; the main search recomputes them and shuffles them once.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    explode,
    from_json,
    lit,
    nvl,
    percentile,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from chartrhyme.defaults import RT_SIZE
from chartrhyme.functions.blockwise import (
    TableBatches,
    block_function,
    numpy_rows,
    explode_table,
)
from chartrhyme.functions.columns import score_sort_order, array_range
from chartrhyme.functions.shapes import ScaledWindows, windows_of
from chartrhyme.operators.probes import probe_blocks, snapshot_blocks
from chartrhyme.operators.series import Series
from chartrhyme.operators.skew import repartition_small_input, top_per_key
from chartrhyme.operators.windows import sample_shapes
from chartrhyme.session import task_count
from chartrhyme.sources.scratch import materialize

RECALL = 0.98
CALIBRATION_SNAPSHOTS = 400

_MAX_PIVOTS = 16_384
_WINDOWS_PER_PASS = 16_384
_WINDOWS_PER_PIECE = 128
_WINDOWS_PER_ROW = 8192
_WINDOWS_PER_TASK = 1_048_576
_SALTS_PER_TASK = 4
_PROBES_PER_PACK = 2048
_ROWS_PER_TILE = 256


def _unit_vectors(shapes: ScaledWindows) -> np.ndarray:
    centred = shapes.centred()
    return (centred / np.linalg.norm(centred, axis=1, keepdims=True)).astype(np.float32)


def _tile_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _ROWS_PER_TILE)
        for start in range(0, count, _ROWS_PER_TILE)
    )


def _rank_cells(shape: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return all cell IDs sorted by distance to `shape`, nearest first."""
    return np.argsort(
        -pivots @ _unit_vectors(ScaledWindows.from_prices(shape))[0], kind="stable"
    )


def _assign_cells(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield chunks of non-flat windows sorted by cell: (cells, owners, blocks, float16 vectors)."""
    for batch in batches:
        chunk_ids = np.cumsum(numpy_rows(batch["windows"])) // _WINDOWS_PER_PASS
        _, starts, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
        for chunk in map(batch.slice, starts, counts):
            windows = [
                windows_of(prices, size) for prices in numpy_rows(chunk["price"])
            ]
            shapes = ScaledWindows.from_prices(np.concatenate(windows))
            rows = np.repeat(np.arange(len(chunk)), list(map(len, windows)))[
                shapes.varying()
            ]
            vectors = _unit_vectors(shapes[shapes.varying()])
            cells = np.empty(len(vectors), dtype=np.int32)
            for tile in _tile_slices(len(vectors)):
                cells[tile] = (vectors[tile] @ pivots.T).argmax(axis=1)
            order = np.argsort(cells, kind="stable")
            owners, blocks = (
                numpy_rows(chunk[name])[rows[order]] for name in ("owner", "block")
            )
            if len(order):
                yield cells[order], owners, blocks, vectors[order].astype(np.float16)


def _windows_by_cell(blocks: DataFrame, pivots: np.ndarray, size: int) -> DataFrame:
    """Return non-flat windows in chunks per `cell`, with `owner`, `block` and float16 `units`."""

    def chunk_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, *block_keys, vectors in _assign_cells(batches, pivots, size):
            is_new_cell = np.diff(cells, prepend=-1) > 0
            starts = np.flatnonzero(
                is_new_cell | (np.arange(len(cells)) % _WINDOWS_PER_PIECE == 0)
            )
            offsets = np.append(starts, len(cells)).astype(np.int32)
            vector_bytes = [chunk.tobytes() for chunk in np.split(vectors, starts[1:])]
            key_arrays = (
                pa.ListArray.from_arrays(offsets, values) for values in block_keys
            )
            columns = [cells[starts], *key_arrays, pa.array(vector_bytes, pa.binary())]
            yield pa.record_batch(columns, ["cell", "owner", "block", "units"])

    return blocks.mapInArrow(
        chunk_by_cell, "cell int, owner array<long>, block array<long>, units binary"
    )


def _run_calibration_search(
    blocks: DataFrame,
    sample: list[Row],
    pivots: np.ndarray,
    count: int,
    tolerance: float,
) -> tuple[DataFrame, np.ndarray]:
    """Compare sampled snapshots with every window, counting windows per cell in the same pass.

    Each result row has the snapshot's symbol hash (`asker`), a cell's rank for that snapshot
    (`depth`), and an approximate score from that cell (`estimate`). A cell is pruned if its best
    score is more than `tolerance` below the scores of `count` windows already seen.
    """
    size = pivots.shape[1]
    query_ids = np.array([row.asker for row in sample], np.int64)
    shapes = np.reshape([row.shape for row in sample], (-1, size))
    names = ["cell", "windows", "asker", "depth", "estimate"]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = _unit_vectors(ScaledWindows.from_prices(shapes))
        depths = np.array(
            [_rank_cells(shape, pivots).argsort() + 1 for shape in shapes], np.int32
        )
        top_scores = np.full((len(query_ids), count), -np.inf)
        sizes = np.zeros(len(pivots), np.int64)
        for cells, owners, _, vectors in _assign_cells(batches, pivots, size):
            cell_ids, starts, lengths = np.unique(
                cells, return_index=True, return_counts=True
            )
            sizes[cell_ids] += lengths
            estimates = queries @ vectors.astype(np.float32).T
            estimates[query_ids[:, None] == owners] = -np.inf
            cell_max = np.maximum.reduceat(estimates, starts, axis=1)
            top_scores = np.sort(np.hstack([top_scores, cell_max]))[:, -count:]
            is_close = cell_max >= top_scores[:, :1] - tolerance
            results = []
            for cell_idx in np.flatnonzero(is_close.any(axis=0)):
                rows = np.flatnonzero(is_close[:, cell_idx])
                start = starts[cell_idx]
                best = np.sort(estimates[rows, start : start + lengths[cell_idx]])[
                    :, -count:
                ]
                rows = rows.repeat(best.shape[1])
                results.append(
                    (query_ids[rows], depths[rows, cell_ids[cell_idx]], best.ravel())
                )
            if results:
                columns = list(map(np.concatenate, zip(*results)))
                yield pa.record_batch(
                    [pa.nulls(len(columns[0]), pa.int64())] * 2 + columns, names
                )
        null_columns = (
            pa.nulls(len(sizes), dtype)
            for dtype in (pa.int64(), pa.int32(), pa.float32())
        )
        yield pa.record_batch([np.arange(len(sizes)), sizes, *null_columns], names)

    schema = "cell long, windows long, asker long, depth int, estimate float"
    calibration = materialize(blocks.mapInArrow(search_partition, schema))
    cell_sizes = np.zeros(len(pivots), int)
    for cell, window_count in (
        calibration.filter("windows > 0").groupBy("cell").sum("windows").collect()
    ):
        cell_sizes[cell] = window_count
    estimates = calibration.select("asker", "depth", col("estimate").cast("double"))
    return estimates.filter(col("estimate") > -math.inf), cell_sizes


def _join_cell_probes(
    window_chunks: DataFrame, probes: DataFrame, cell_sizes: np.ndarray
) -> DataFrame:
    """Group windows and `probes` into bounded batches, and join all batch pairs within each cell.

    Large cells are salted by `lane` to reduce skew. Only the probes are replicated to each salt.
    """
    total_windows = int(cell_sizes.sum())
    num_partitions = max(task_count(window_chunks), total_windows // _WINDOWS_PER_TASK)
    rows_per_salt = (
        total_windows // (num_partitions * _SALTS_PER_TASK * _WINDOWS_PER_ROW) + 1
    )
    rows_per_cell = (cell_sizes // _WINDOWS_PER_ROW + 1).tolist()
    row_count = from_json(lit(str(rows_per_cell)), "array<long>")[col("cell")]
    salt_count = ceil(row_count / rows_per_salt)
    join_keys = ["cell", "lane"]
    window_batches = (
        window_chunks.withColumn(
            "row", pmod(xxhash64("owner", "block", "units"), row_count)
        )
        .withColumn("lane", col("row") % salt_count)
        .repartition(num_partitions, *join_keys)
        .groupBy(*join_keys, "row")
        .agg(collect_list(struct("owner", "block", "units")).alias("pieces"))
        .select(*join_keys, "pieces.owner", "pieces.block", "pieces.units")
    )
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy("asker"))
    probe_batches = (
        probes.withColumn("lane", explode(sequence(lit(0), salt_count - 1)))
        .repartition(num_partitions, *join_keys)
        .withColumn("pack", ceil(row_number / _PROBES_PER_PACK))
        .groupBy(*join_keys, "pack")
        .agg(collect_list(struct("symb", "asker", "shape")).alias("probes"))
    )
    return probe_batches.join(window_batches.hint("merge"), join_keys)


@block_function(cell="int")
def _closest_cells(
    shape: np.ndarray,
    needed: int,
    *,
    pivots: np.ndarray,
    cell_sizes: np.ndarray,
    depth: int,
) -> TableBatches:
    """Yield the `depth` nearest cells, or more if required to cover `needed` windows."""
    order = _rank_cells(shape, pivots)
    yield (
        order[: max(depth, np.searchsorted(np.cumsum(cell_sizes[order]), needed) + 1)],
    )


@block_function(probe="int", match_owner="long", match_block="long", estimate="double")
def _closest_windows(
    owners: Sequence[np.ndarray],
    blocks: Sequence[np.ndarray],
    units: Sequence[bytes],
    askers: np.ndarray,
    shapes: Sequence[np.ndarray],
    *,
    count: int,
) -> TableBatches:
    """Yield the `count` nearest windows for each probe, excluding its own symbol."""
    owners = np.concatenate(owners)
    blocks = np.concatenate(blocks)
    windows = (
        np.frombuffer(b"".join(units), np.float16)
        .reshape(len(owners), -1)
        .astype(np.float32)
    )
    queries = _unit_vectors(ScaledWindows.from_prices(np.stack(shapes)))
    count = min(count, len(owners))
    for tile in _tile_slices(len(queries)):
        estimates = queries[tile] @ windows.T
        estimates[askers[tile, None] == owners] = -np.inf
        for _ in range(count):
            closest = estimates.argmax(axis=1)
            rows = np.flatnonzero(estimates[np.arange(len(closest)), closest] > -np.inf)
            match_idx = closest[rows]
            yield tile.start + rows, owners[match_idx], blocks[match_idx], estimates[
                rows, match_idx
            ]
            estimates[rows, match_idx] = -np.inf


def _depth_for_recall(
    estimates: DataFrame, count: int, tolerance: float, recall: float
) -> int:
    """Estimate the number of cells to probe for the target `recall` from calibration results."""
    top_k = top_per_key(estimates, ["asker"], [desc("estimate")], count)
    thresholds = top_k.groupBy("asker").agg(
        (F.min("estimate") - tolerance).alias("bar")
    )
    relevant = estimates.join(thresholds, "asker").filter("estimate >= bar")
    first_hits = top_per_key(relevant, ["asker"], ["depth"], count)
    return math.ceil(first_hits.agg(percentile("depth", recall)).first()[0] or 1)


def nearest_other_symbols(
    blocks: DataFrame,
    snapshots: DataFrame,
    size: int,
    count: int,
    tolerance: float = 0.0,
    recall: float = RECALL,
    calibration_snapshots: int = CALIBRATION_SNAPSHOTS,
) -> DataFrame:
    """Find similar windows in `count` blocks of other symbols per snapshot, with exact scores.

    `recall` is the approximate fraction of results that score at most `tolerance` below the true
    `count`-th best, measured on up to `calibration_snapshots` snapshots. Every window is indexed,
    and extra cells are probed where necessary so that each snapshot gets enough candidates.
    """
    symbol_hash = xxhash64("symb")
    targets = materialize(
        blocks.withColumn("owner", symbol_hash).withColumnRenamed("symb", "match_symb")
    )
    window_counts = targets.groupBy(col("owner").alias("asker")).agg(
        F.sum("windows").alias("own_windows")
    )
    shapes = snapshots.select(
        "symb", symbol_hash.alias("asker"), col("live.price").alias("shape")
    )
    queries = materialize(
        shapes.filter(array_range(col("shape")) > 0).join(
            window_counts, "asker", "left"
        )
    )

    # Assigning a window costs one dot product per pivot, so scale the pivot count with the queries.
    num_queries = queries.count()
    num_pivots = min(2 * math.isqrt(num_queries), _MAX_PIVOTS)
    pivots = _unit_vectors(
        sample_shapes(queries, "shape", ["symb"], size, num_pivots, num_queries)
    )
    if not len(pivots):
        pivots = np.ones((1, size), dtype=np.float32)
    price_blocks = targets.select("owner", "block", "windows", "price")
    sample = queries.orderBy("asker").limit(calibration_snapshots).collect()
    calibration, cell_sizes = _run_calibration_search(
        price_blocks, sample, pivots, count, tolerance
    )
    depth = _depth_for_recall(calibration, count, tolerance, recall)

    min_windows = nvl("own_windows", lit(0)) + count
    closest = _closest_cells(
        "shape", min_windows, pivots=pivots, cell_sizes=cell_sizes, depth=depth
    )
    probes = explode_table(repartition_small_input(queries), closest)
    batch_pairs = _join_cell_probes(
        _windows_by_cell(price_blocks, pivots, size), probes, cell_sizes
    )
    input_columns = ("owner", "block", "units", "probes.asker", "probes.shape")
    estimates = explode_table(
        batch_pairs, _closest_windows(*input_columns, count=2 * count)
    ).selectExpr(
        "probes[probe].symb AS symb",
        "match_owner AS owner",
        "match_block AS block",
        "estimate",
    )
    candidates = top_per_key(
        estimates, ["symb"], [desc("estimate"), "owner", "block"], 2 * count
    )
    candidate_blocks = candidates.select("symb", "owner", "block").distinct()
    scored = probe_blocks(
        targets, materialize(candidate_blocks.join(queries, "symb")), ["owner", "block"]
    )
    return top_per_key(
        scored,
        ["symb"],
        score_sort_order("match_symb", "start_idx"),
        count,
        "match_rank",
    )


def market_matches(
    series: Series, size: int = RT_SIZE, tolerance: float = 0.025
) -> DataFrame:
    """Match each snapshot to another symbol's history, usually within `tolerance` of the best."""
    history = series.without_last(size).window_blocks(size)
    matches = nearest_other_symbols(history, series.snapshots(size), size, 1, tolerance)
    return matches.select(
        "symb", "match_symb", "start_idx", "start_ts", "end_ts", "similarity"
    )


def lookalikes(
    snapshots: DataFrame, size: int = RT_SIZE, count: int = 5, recall: float = RECALL
) -> DataFrame:
    """For each symbol, find the `count` other symbols with the most similar snapshots."""
    matches = nearest_other_symbols(
        snapshot_blocks(snapshots), snapshots, size, count, recall=recall
    )
    return matches.select("symb", "match_rank", "match_symb", "similarity")
