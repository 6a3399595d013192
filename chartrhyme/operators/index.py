"""Persisted search index of precomputed, min-max scaled windows for all price histories.

Each index row is a series block (see `Series.blocks`) with an extra binary column, `scaled`, that
packs the block's scaled windows in row-major order as little-endian int32 millionths. The encoding
is exact, half the size of doubles, and can be read as a matrix without parsing. Blocks are bucketed
by symbol hash, so a search reads only the buckets for its symbols.

A service caches its index on the executors between batches. An index built only for caching can be
*compact*: it stores just the bars, which are scaled once when the cache is populated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    expr,
    floor,
    inline,
    least,
    lit,
    when,
    xxhash64,
)

from chartrhyme.defaults import RT_SIZE
from chartrhyme.functions.blockwise import (
    TableBatches,
    block_function,
    numpy_rows,
    explode_table,
)
from chartrhyme.functions.columns import array_slice
from chartrhyme.functions.scoring import select_best_window
from chartrhyme.functions.shapes import (
    SCALE_STEPS,
    ScaledWindows,
    min_max_quantize,
    windows_of,
)
from chartrhyme.operators.corrections import apply_corrections
from chartrhyme.operators.series import (
    Series,
    bars_from,
    window_bounds,
    window_positions,
)
from chartrhyme.session import setting, task_count
from chartrhyme.sources.folders import read_json, write_json
from chartrhyme.sources.scratch import materialize
from chartrhyme.sources.stored import KeyedTable, bucket_count, bucket_of

_STEP_TYPE = np.dtype("<i4")
_VALUES_PER_BATCH = 2**19
_BLOCKS_PER_FILE = 256
_OPEN_FILES_PER_TASK = 8
_BYTES_PER_SHELF = 2 * 1024**3
_MAX_SHARDS = 256
_SCALED_BYTES_PER_TASK = 64 * 1024**2

# Rows are large, so use small pages and row groups to limit reader buffer sizes. Each value uses
# only 20 of its 32 bits, which Zstandard can exploit and Snappy cannot.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.size.row.check.min": "4",
    "parquet.page.size.row.check.max": "16",
    "parquet.enable.dictionary#scaled": "false",
    "parquet.column.statistics.enabled#scaled": "false",
}


def unpack_steps(packed: bytes, size: int) -> np.ndarray:
    """Unpack an index row's `scaled` value into a matrix with one row per window."""
    return np.frombuffer(packed, _STEP_TYPE).reshape(-1, size).astype(float)


def with_scaled_windows(blocks: DataFrame, size: int) -> DataFrame:
    """Add a `scaled` column that packs the first `windows` scaled windows of each `price` array."""

    def pack_windows(prices: np.ndarray, count: int) -> bytes:
        quantized = min_max_quantize(windows_of(prices, size)[:count])
        return np.ascontiguousarray(quantized, _STEP_TYPE).tobytes()

    def add_scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                np.cumsum(numpy_rows(batch["windows"])) * size // _VALUES_PER_BATCH
            )
            _, starts, counts = np.unique(
                chunk_ids, return_index=True, return_counts=True
            )
            for chunk in map(batch.slice, starts, counts):
                scaled = map(
                    pack_windows,
                    numpy_rows(chunk["price"]),
                    numpy_rows(chunk["windows"]),
                )
                yield chunk.append_column("scaled", pa.array(list(scaled), pa.binary()))

    return blocks.mapInArrow(add_scaled, _with_null_scaled(blocks).schema)


def _with_null_scaled(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("scaled", lit(None).cast("binary"))


@block_function(pos="int", scored="long", similarity="double")
def best_stored(packed: bytes, snapshot: np.ndarray, count: int) -> TableBatches:
    """Find the best match for `snapshot` among the first `count` windows of an index row."""
    windows = ScaledWindows.from_steps(
        unpack_steps(packed, len(snapshot))[: max(count, 0)]
    )
    yield select_best_window(ScaledWindows.from_prices(snapshot).correlate(windows)[0])


@block_function(
    pos="int", lo="double", span="double", scaled_sum="double", weighted_sum="double"
)
def _window_summaries(prices: np.ndarray, packed: bytes, *, size: int) -> TableBatches:
    quantized = unpack_steps(packed, size)
    windows = np.asfortranarray(windows_of(prices, size)[: len(quantized)])
    lo = windows.min(axis=1)
    sums = (
        quantized
        @ np.column_stack([np.ones(size), np.arange(1, size + 1)])
        / SCALE_STEPS
    )
    sums[sums[:, 0] == 0] = np.nan
    yield np.arange(len(quantized)), lo, windows.max(axis=1) - lo, *sums.T


@dataclass(frozen=True)
class WindowIndex:
    """An index of `size`-bar windows stored at `path`, with timestamps of type `time_type`."""

    spark: SparkSession
    path: str
    size: int
    time_type: str
    buckets: int
    is_compact: bool = False
    shelves: tuple[DataFrame, ...] = ()
    held_bytes: int = 0

    @classmethod
    def build(
        cls, history: Series, path: str, size: int = RT_SIZE, is_compact: bool = False
    ) -> WindowIndex:
        """Build and write an index of all windows in a history keyed by `symb`."""
        spark = history.runs.sparkSession
        metadata = {
            "size": size,
            "time_type": history.runs.schema["ts"].dataType.elementType.simpleString(),
            "buckets": bucket_count(history.runs),
            "is_compact": is_compact,
        }
        index = cls(spark, path, **metadata)
        # Concurrent writers let a task with few buckets skip sorting the scaled blocks by bucket.
        with setting(
            spark, "spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES_PER_TASK
        ):
            index._table.replace(index._scale(history), is_arranged=True)
        write_json(spark, f"{path}/_index.json", metadata)
        return index

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> WindowIndex:
        """Open an index written by `build`."""
        return cls(spark, path, **read_json(spark, f"{path}/_index.json"))

    @contextmanager
    def held(self) -> Iterator[WindowIndex]:
        """Yield a copy of the index cached in executor memory and disk, and unpersist it on exit.

        A large index is cached as several shards (`shelves`) of consecutive buckets, so that
        searching a few buckets does not scan the whole cache.
        """
        total_bytes = self.scaled_bytes()
        num_shards = min(total_bytes // _BYTES_PER_SHELF + 1, self.buckets, _MAX_SHARDS)

        def cache_shard(shard_id: int) -> DataFrame:
            buckets = [
                b
                for b in range(self.buckets)
                if b * num_shards // self.buckets == shard_id
            ]
            min_tasks = total_bytes // num_shards // _SCALED_BYTES_PER_TASK
            blocks = self._completed(self._stored(buckets), min_tasks)
            return blocks.withColumn("bucket", self.bucket).persist()

        shards = tuple(map(cache_shard, range(num_shards)))
        try:
            yield replace(self, shelves=shards, held_bytes=total_bytes)
        finally:
            for shard in shards:
                shard.unpersist()

    @property
    def held_blocks(self) -> DataFrame | None:
        """All cached blocks with their `bucket` column, or None if the index is not cached."""
        return reduce(DataFrame.union, self.shelves) if self.shelves else None

    @property
    def bucket(self) -> Column:
        """The column expression that maps `symb` to its hash bucket."""
        return bucket_of("symb", self.buckets)

    def scaled_bytes(self) -> int:
        """Return the uncompressed size of all scaled windows in bytes."""
        if self.shelves:
            return self.held_bytes
        num_windows = self._table.read().agg(F.sum("windows")).first()[0] or 0
        return num_windows * self.size * _STEP_TYPE.itemsize

    def blocks(self, symbols: DataFrame | None = None) -> DataFrame:
        """Return blocks for `operators.probes`, optionally pruned to the buckets of `symbols`."""
        if symbols is not None:
            return self.blocks_in(self._table.parts_of(symbols))
        if self.shelves:
            return self.held_blocks.drop("bucket")
        return self.blocks_in(range(self.buckets))

    def blocks_in(self, buckets: Sequence[int]) -> DataFrame:
        """Return the window blocks in the given buckets."""
        if not self.shelves:
            return self._completed(self._stored(buckets))
        shard_ids = sorted(
            {bucket * len(self.shelves) // self.buckets for bucket in buckets}
        )
        cached = reduce(
            DataFrame.union, (self.shelves[shard_id] for shard_id in shard_ids or [0])
        )
        return cached.filter(col("bucket").isin(*buckets)).drop("bucket")

    def windows(self) -> DataFrame:
        """Return one row per indexed window: its bounds, `bars`, `lo`, `span` and two checksums.

        `scaled_sum` is the sum of the scaled values, and `weighted_sum` weights each value by its
        1-based position. Both are null for a flat window.
        """
        return self._windows(self.blocks())

    def scaled_windows(self) -> DataFrame:
        """Return one row per indexed window, with its bounds and `scaled` as `array<double>`."""
        size = self.size
        window_bytes = self.size * _STEP_TYPE.itemsize

        @arrow_udf("array<double>")
        def unpack(packed: pa.Array) -> pa.Array:
            values = unpack_steps(b"".join(packed.to_pylist()), size) / SCALE_STEPS
            offsets = np.arange(0, values.size + 1, size, dtype=np.int32)
            is_flat = pa.array(~values.any(axis=1))
            return pa.ListArray.from_arrays(offsets, values.ravel(), mask=is_flat)

        scaled = unpack(
            expr(f"substring(scaled, pos * {window_bytes} + 1, {window_bytes})")
        )
        windows = self.blocks().select("*", window_positions())
        return windows.select("symb", *window_bounds(size), scaled.alias("scaled"))

    def refresh(self, corrections: DataFrame) -> DataFrame:
        """Apply resolved corrections and return the windows they add, remove or change.

        Only the affected symbols are rescaled, using the bars already in the index, and only their
        buckets are rewritten.
        """
        corrections = materialize(corrections)
        affected_symbols = materialize(corrections.select("symb").distinct())
        buckets = self._table.parts_of(affected_symbols)
        old_blocks = self._table.read(buckets).join(affected_symbols, "symb", "semi")
        own_bars = arrays_zip(array_slice("ts", 0, "own_bars").alias("ts"), "price")
        bars = old_blocks.select("symb", inline(own_bars)).filter(col("ts").isNotNull())
        rebuilt_blocks = self._scale(
            Series.from_bars(apply_corrections(bars, corrections))
        )
        self._table.upsert(rebuilt_blocks, delete=affected_symbols)
        new_blocks = self._table.read(buckets).join(affected_symbols, "symb", "semi")
        return self._differences(
            self._completed(old_blocks), self._completed(new_blocks)
        )

    @cached_property
    def _table(self) -> KeyedTable:
        schema = (
            "symb string, first_idx long, own_bars int, windows int,"
            f" ts array<{self.time_type}>, price array<double>, scaled binary"
        )
        return KeyedTable(
            self.spark, self.path, schema, ["symb"], self.bucket, PARQUET_OPTIONS
        )

    def _stored(self, buckets: Sequence[int]) -> DataFrame:
        return self._table.read(buckets).filter("windows > 0")

    def _scale(self, history: Series) -> DataFrame:
        size = self.size
        # Blocks extend one bar past their last window so that the bar after a match is available.
        # Partition them by output file before scaling, while the rows are still small.
        file_id = bucket_of("symb", self.buckets) + floor(
            col("block") / _BLOCKS_PER_FILE
        )
        blocks = history.blocks(after=size, shard=file_id).select(
            "symb",
            "first_idx",
            least(F.size("price"), lit(history.block_size)).alias("own_bars"),
            history.windows_in_block(size).alias("windows"),
            "ts",
            "price",
        )
        return (
            _with_null_scaled(blocks)
            if self.is_compact
            else with_scaled_windows(blocks, size)
        )

    def _completed(self, stored_blocks: DataFrame, least_tasks: int = 1) -> DataFrame:
        if not self.is_compact:
            return stored_blocks
        num_tasks = max(task_count(stored_blocks), least_tasks)
        return with_scaled_windows(
            stored_blocks.drop("scaled").repartition(num_tasks), self.size
        )

    def _windows(self, blocks: DataFrame) -> DataFrame:
        return explode_table(
            blocks, _window_summaries("price", "scaled", size=self.size)
        ).select(
            "symb",
            *window_bounds(self.size),
            bars_from("pos", self.size).alias("bars"),
            "lo",
            "span",
            "scaled_sum",
            "weighted_sum",
        )

    def _differences(self, old_blocks: DataFrame, new_blocks: DataFrame) -> DataFrame:
        old = self._windows(old_blocks).select(
            "symb", "start_ts", xxhash64("bars").alias("old")
        )
        detail_cols = ["end_ts", "lo", "span", "scaled_sum"]
        new = self._windows(new_blocks).select(
            "symb", "start_ts", xxhash64("bars").alias("new"), *detail_cols
        )
        change_kind = (
            when(col("old").isNull(), "added")
            .when(col("new").isNull(), "removed")
            .otherwise("changed")
        )
        joined = old.join(new, ["symb", "start_ts"], "full")
        return joined.filter(~col("old").eqNullSafe(col("new"))).select(
            "symb", "start_ts", change_kind.alias("change_kind"), *detail_cols
        )
