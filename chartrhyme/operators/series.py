"""Keyed series of any length, indexed and split into overlapping blocks.

`Window.partitionBy("symb")` would send a whole series through one task, and a row per window would
multiply the data by the window length. A `Series` avoids both. Its bars are range-partitioned and
packed into short arrays (*runs*), indexed by a running total over one row per key and partition.
Windows are then processed in *blocks*: arrays of consecutive bars that overlap just enough for each
window to be fully contained in one block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, struct

from chartrhyme.functions.columns import array_slice
from chartrhyme.operators.skew import pack_runs
from chartrhyme.session import task_count
from chartrhyme.sources.scratch import materialize

BLOCK_SIZE_SETTING = "spark.chartrhyme.blockSize"
_DEFAULT_BLOCK_SIZE = 2048
_SALT_BUCKETS = 65_536


@dataclass(frozen=True)
class Series:
    """A collection of keyed series, stored as runs of consecutive bars.

    Each row of `runs` has the keys; `length`, the total number of bars in the series; `first_idx`,
    the 0-based index of the run's first bar; `run_size`; and one array per field.
    """

    runs: DataFrame
    keys: tuple[str, ...]
    fields: tuple[str, ...]
    block_size: int

    @classmethod
    def from_bars(
        cls,
        bars: DataFrame,
        keys: Sequence[str] = ("symb",),
        order: Sequence[str] = ("ts",),
        fields: Sequence[str] = ("ts", "price"),
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Series:
        """Build a `Series` from rows with non-null keys and a unique `order` within each key.

        `condense` can deduplicate by grouping on the keys and order without an extra shuffle.
        """
        spark = bars.sparkSession
        block_size = int(spark.conf.get(BLOCK_SIZE_SETTING, str(_DEFAULT_BLOCK_SIZE)))
        runs = pack_runs(bars, keys, order, fields, block_size, condense)
        partition_stats = runs.groupBy(*keys, "part").agg(
            F.min("row").alias("first_row"), F.sum("run_size").alias("bars")
        )
        partition_by = f"PARTITION BY {', '.join(keys)}"
        offsets = partition_stats.selectExpr(
            *keys,
            "part",
            f"sum(bars) OVER ({partition_by} ORDER BY part) - bars - first_row AS shift",
            f"sum(bars) OVER ({partition_by}) AS length",
        )
        # Materializing gives the offsets a known size, so if small they join without a shuffle.
        indexed_runs = runs.join(materialize(offsets), [*keys, "part"]).selectExpr(
            *keys, "length", "row + shift AS first_idx", "run_size", *fields
        )
        return cls(indexed_runs, tuple(keys), tuple(fields), block_size)

    def with_whole_series(self, df: DataFrame) -> Series:
        """Add new series, each given as a single row with one ordered array per field."""
        size = f"size({self.fields[0]})"
        runs = df.selectExpr(
            *self.keys,
            f"{size} AS length",
            "0 AS first_idx",
            f"{size} AS run_size",
            *self.fields,
        )
        return replace(self, runs=self.runs.unionByName(runs))

    def last(self, count: int) -> Series:
        """Keep up to the latest `count` bars of each series, reindexed from 0."""
        start = f"greatest(length - {count}, 0)"
        shifted = {name: expr(f"{name} - {start}") for name in ("first_idx", "length")}
        return replace(
            self, runs=self._clip(self.runs, start, "length").withColumns(shifted)
        )

    def without_last(self, count: int) -> Series:
        """Drop the latest `count` bars of each series."""
        stop = f"length - {count}"
        runs = self._clip(self.runs, "0", stop)
        return replace(self, runs=runs.withColumn("length", expr(stop)))

    def bars(self) -> DataFrame:
        """Return one row per bar, with the keys, the fields and the index `bar_idx`."""
        bar_expr = f"posexplode(arrays_zip({', '.join(self.fields)})) AS (pos, bar)"
        exploded = self.runs.selectExpr(*self.keys, "first_idx", bar_expr)
        return exploded.selectExpr(*self.keys, "bar.*", "first_idx + pos AS bar_idx")

    def steps(self) -> DataFrame:
        """Return `bars` with the next bar's fields as `next_<field>` (null for the last bar)."""
        bar_count = f"least(length - first_idx, {self.block_size})"
        exploded = self.blocks(after=1).selectExpr(
            "*", f"explode(sequence(0, int({bar_count}) - 1)) AS pos"
        )
        return exploded.selectExpr(
            *self.keys,
            *(f"{name}[pos] AS {name}" for name in self.fields),
            *(f"get({name}, pos + 1) AS next_{name}" for name in self.fields),
            "first_idx + pos AS bar_idx",
        )

    def snapshots(self, size: int) -> DataFrame:
        """Return the keys, `length` and latest `size` bars as `live`, omitting shorter series."""
        tails = self._clip(
            self.runs.filter(f"length >= {size}"), f"length - {size}", "length"
        )
        live_expr = f"struct({', '.join(self.fields)}) AS live"
        return self._stitch(tails).selectExpr(*self.keys, "length", live_expr)

    def blocks(
        self, before: int = 0, after: int = 0, shard: Column | None = None
    ) -> DataFrame:
        """Split each series into blocks of `block_size` bars, plus overlap on either side.

        `before` and `after` give the overlap in bars. Each row has the keys, `length`, `block`,
        `lane` (the salt bucket), one array per field, and `first_idx` (the index of the arrays'
        first bar). Blocks are hash-partitioned by keys and `lane` for an even load, or assigned to
        partitions by `shard`, an integer expression determined by the keys and `block`.
        """
        size = self.block_size
        first = f"greatest(first_idx - {after}, 0) div {size}"
        last = f"greatest(least(first_idx + run_size + {before}, length) - 1, 0) div {size}"
        exploded = self.runs.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS block"
        )
        start = f"block * {size} - {before}"
        stop = f"(block + 1) * {size} + {after}"
        clipped = self._clip(exploded, start, stop)
        salted = clipped.selectExpr("*", f"block % {_SALT_BUCKETS} AS lane")
        num_tasks = task_count(self.runs)
        if shard is None:
            return self._stitch(
                salted.repartition(num_tasks, *self.keys, "lane"), "lane", "block"
            )
        sharded = salted.withColumn("task", pmod(shard, lit(num_tasks)).cast("int"))
        merged = self._stitch(
            sharded.repartitionById(num_tasks, "task"), "task", "lane", "block"
        )
        return merged.drop("task")

    def window_blocks(self, size: int, follow: int = 0) -> DataFrame:
        """Return blocks in which a window starts, with up to `follow` bars after the last window.

        `windows` counts the windows of `size` bars that start in the block.
        """
        blocks = self.blocks(after=size - 1 + follow)
        return blocks.withColumn("windows", self.windows_in_block(size)).filter(
            "windows > 0"
        )

    def windows_in_block(self, size: int) -> Column:
        """Count the windows of `size` bars that start in a row of `blocks`."""
        if size < 2:
            raise ValueError(f"a window needs at least 2 bars, not {size}")
        remaining = f"length - {size - 1} - block * {self.block_size}"
        return expr(f"int(greatest(least({remaining}, {self.block_size}), 0))")

    def past_beside_snapshot(self, size: int, follow: int = 0) -> DataFrame:
        """Join each series' snapshot, as `live`, to the window blocks that precede it.

        The snapshot is replicated to every salt bucket of its series to avoid reshuffling blocks.
        """
        max_salt = f"least(length div {self.block_size}, {_SALT_BUCKETS - 1})"
        salt_expr = f"explode(sequence(0, {max_salt})) AS lane"
        salted_snapshots = self.snapshots(size).selectExpr(
            *self.keys, "live", salt_expr
        )
        history_blocks = self.without_last(size).window_blocks(size, follow)
        return history_blocks.join(salted_snapshots.hint("merge"), [*self.keys, "lane"])

    def _clip(self, runs: DataFrame, start: str, stop: str) -> DataFrame:
        """Trim the runs to the bars in the index range `[start, stop)`."""
        first = f"greatest(first_idx, {start})"
        count = f"least(first_idx + run_size, {stop}) - {first}"
        arrays = {
            name: array_slice(name, f"{first} - first_idx", count)
            for name in self.fields
        }
        extent = {"first_idx": expr(first), "run_size": expr(count)}
        return runs.filter(f"{count} > 0").withColumns(extent | arrays)

    def _stitch(self, runs: DataFrame, *extra_keys: str) -> DataFrame:
        """Concatenate adjacent runs into one row per series and `extra_keys` group."""
        group_cols = [*self.keys, "length", *extra_keys]
        runs_expr = f"sort_array(collect_list(struct(first_idx, {', '.join(self.fields)}))) AS runs"
        collected = runs.groupBy(*group_cols).agg(expr(runs_expr))
        arrays = [f"flatten(runs.{name}) AS {name}" for name in self.fields]
        return collected.selectExpr(
            *group_cols, "runs[0].first_idx AS first_idx", *arrays
        )


def window_positions() -> Column:
    """Return a generator expression for `pos`, the start offset of each window in a block."""
    return expr("explode(sequence(0, windows - 1)) AS pos")


def window_values(field: str, size: int) -> Column:
    """Return a window block's `field` array, excluding the bars after its last window."""
    return array_slice(field, 0, f"windows + {size - 1}")


def start_idx() -> Column:
    """Return the series index of the window that starts at block offset `pos`."""
    return expr("first_idx + pos AS start_idx")


def window_bounds(size: int | str) -> list[Column]:
    """Return `start_idx`, `start_ts` and `end_ts` of the window starting at block offset `pos`."""
    return [
        start_idx(),
        expr("ts[pos] AS start_ts"),
        expr(f"ts[pos + {size} - 1] AS end_ts"),
    ]


def bars_from(start: str, count: int | str) -> Column:
    """Return up to `count` bars from block offset `start`, as `ts` and `price` arrays."""
    return struct(
        *(array_slice(name, start, count).alias(name) for name in ("ts", "price"))
    )
