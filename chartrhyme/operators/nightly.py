"""Catalog tables for the minute-bar archive, loaded incrementally each night.

- `<name>_bars` stores the bars, partitioned by `bar_date`.
- `<name>_windows` is the window index. Each row is a block of bars for one symbol and day, prefixed
  with lookback bars, plus the scaled windows that *end* in that block. Loading a new day is
  therefore append-only.
- `<name>_matches` stores the best match for each traded symbol's closing chart, by `trade_date`.

The index is bucketed by symbol and `lane`, a segment number that increments every few thousand
bars. A search shuffles only the closing charts, regardless of their number; the index is never
shuffled or sorted. A long series spans many segments, so many tasks can search it in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from chartrhyme.defaults import RT_SIZE
from chartrhyme.functions.blockwise import explode_table
from chartrhyme.functions.columns import (
    round_score,
    array_first,
    array_last,
    array_slice,
)
from chartrhyme.operators.index import PARQUET_OPTIONS, best_stored, with_scaled_windows
from chartrhyme.operators.series import Series
from chartrhyme.session import task_count
from chartrhyme.sources.folders import child_names, read_json, write_json
from chartrhyme.sources.scratch import materialize, scratch_scope
from chartrhyme.sources.warehouse import DayTable

BARS_PER_SEGMENT = 16_384

_FIRST_LOAD = 0
_BARS_SCHEMA = "symb string, ts timestamp_ntz, price double, is_traded boolean"
_WINDOWS_SCHEMA = (
    "symb string, lane long, own_bars int, windows int, ts array<timestamp_ntz>,"
    " price array<double>, scaled binary"
)
_MATCHES_SCHEMA = (
    "symb string, loaded_bars long, stored_bars long, scored_windows long,"
    " start_ts timestamp_ntz, end_ts timestamp_ntz, similarity double"
)


def _to_archive_bars(bars: DataFrame, is_traded: bool) -> DataFrame:
    traded_flag = lit(is_traded).alias("is_traded")
    bar_date = col("ts").cast("date").alias("bar_date")
    return bars.select("symb", "ts", "price", traded_flag, bar_date)


def _archive_tables(
    spark: SparkSession, name: str, folder: str, buckets: int
) -> list[DayTable]:
    table_specs = {
        "bars": (_BARS_SCHEMA, "bar_date"),
        "windows": (
            _WINDOWS_SCHEMA,
            "bar_date",
            ("symb", "lane"),
            buckets,
            PARQUET_OPTIONS,
        ),
        "matches": (_MATCHES_SCHEMA, "trade_date"),
    }
    return [
        DayTable(spark, f"{name}_{suffix}", f"{folder}/{suffix}", *spec)
        for suffix, spec in table_specs.items()
    ]


def _check_name_available(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(f"{name}_bars"):
        raise ValueError(f"the catalog already has an archive named {name}")


class MinuteArchive:
    """An archive written to `folder` by `create`, exposed as tables prefixed with `name`."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        metadata = read_json(spark, f"{folder}/_archive.json")
        self._spark = spark
        self._size = metadata["size"]
        self._lane_bars = metadata["lane_bars"]
        self.bars, self.windows, self.matches = _archive_tables(
            spark, name, folder, metadata["buckets"]
        )

    @classmethod
    def create(
        cls,
        bars: DataFrame,
        name: str,
        folder: str,
        size: int = RT_SIZE,
        buckets: int | None = None,
        bars_per_segment: int = BARS_PER_SEGMENT,
    ) -> MinuteArchive:
        """Store and index cleaned bars in a new folder.

        Searches run in `buckets` tasks; the default is derived from the size of `bars`.
        """
        spark = bars.sparkSession
        _check_name_available(spark, name)
        metadata = {
            "size": size,
            "buckets": buckets or task_count(bars),
            "lane_bars": bars_per_segment,
        }
        write_json(spark, f"{folder}/_archive.json", metadata)
        archive = cls(spark, name, folder)
        archive.bars.replace(
            _to_archive_bars(bars, False).hint("rebalance", "bar_date"), _FIRST_LOAD
        )
        archive.catch_up()
        return archive

    def rebucketed(self, name: str, folder: str, buckets: int) -> MinuteArchive:
        """Copy the archive to a new folder with a different bucket count, to accommodate growth.

        Scaled windows and matches are not recomputed, and superseded partition files are skipped.
        The copy cannot be opened until it is complete. The source archive is not modified.
        """
        spark = self._spark
        _check_name_available(spark, name)
        if child_names(spark, folder):
            raise FileExistsError(f"{folder} is not empty")
        sources = self.bars, self.windows, self.matches
        for target, source in zip(
            _archive_tables(spark, name, folder, buckets), sources
        ):
            target.copy_from(source)
        metadata = {
            "size": self._size,
            "buckets": buckets,
            "lane_bars": self._lane_bars,
        }
        write_json(spark, f"{folder}/_archive.json", metadata)
        return MinuteArchive(spark, name, folder)

    def load(self, day: date, traded_bars: DataFrame) -> None:
        """Upsert the `traded_bars` for `day`, index them, and match that day's closing charts.

        The upsert is keyed on symbol and timestamp and is idempotent: a rerun writes nothing.
        Backfilling an earlier day also refreshes the later days.
        """
        date_filter = col("bar_date") == day
        existing = self.bars.read().filter(date_filter)
        incoming = _to_archive_bars(traded_bars, True).filter(date_filter)
        with scratch_scope(self._spark):
            changed = materialize(incoming.join(existing, incoming.columns, "anti"))
            if not changed.isEmpty():
                merged = existing.join(changed, ["symb", "ts"], "anti").unionByName(
                    changed
                )
                self.bars.replace(merged, self._next_load())
        self.catch_up()

    def catch_up(self) -> None:
        """Rebuild stale index and match partitions. This also completes an interrupted load."""
        bar_loads = self.bars.loads()
        index_loads = self.windows.loads()
        match_loads = self.matches.loads()
        if stale_days := [
            day
            for day, load_id in bar_loads.items()
            if index_loads.get(day, -1) < load_id
        ]:
            with scratch_scope(self._spark):
                blocks = self._blocks(
                    min(stale_days), self._reach(stale_days, max(bar_loads))
                )
                self.windows.replace(blocks, self._next_load())
        max_load_id = _FIRST_LOAD
        for day, load_id in sorted(bar_loads.items()):
            max_load_id = max(max_load_id, load_id)
            if load_id > _FIRST_LOAD and match_loads.get(day, -1) < max_load_id:
                with scratch_scope(self._spark):
                    self.matches.replace(self.closing_matches(day), self._next_load())

    def closing_matches(self, day: date) -> DataFrame:
        """For each symbol traded on `day`, find the best window before that day and its snapshot."""
        traded_bars = self.bars.read().filter(
            (col("bar_date") == day) & col("is_traded")
        )
        bar_counts = traded_bars.groupBy("symb").agg(count("*").alias("loaded_bars"))
        snapshots = materialize(
            bar_counts.join(self._latest(col("bar_date") <= day), "symb")
        )
        best_matches = self.search(
            snapshots.filter(col("stored_bars") >= self._size), before=day
        )
        matches = (
            snapshots.drop("live")
            .join(best_matches, "symb", "left")
            .fillna({"scored_windows": 0})
        )
        return matches.withColumn("trade_date", lit(day))

    def search(self, snapshots: DataFrame, before: date) -> DataFrame:
        """Find each snapshot's best same-symbol window ending prior to both its start and `before`.

        `snapshots` needs `symb`, `live` (the snapshot's bars) and `stored_bars` (an upper bound on
        the bar count prior to `before`). Snapshots with no scored window are omitted.
        """
        size, live_from = self._size, col("live_from")
        probes = snapshots.select(
            "symb",
            expr(f"explode(sequence(0, stored_bars div {self._lane_bars})) AS lane"),
            col("live.price").alias("shape"),
            array_first("live.ts").alias("live_from"),
        )
        history = self.windows.read().filter(
            (col("bar_date") < before) & (col("windows") > 0)
        )
        blocks = history.join(probes.hint("shuffle_hash"), ["symb", "lane"])
        truncated_count = F.size(F.filter("ts", lambda ts: ts < live_from)) - size + 1
        eligible_count = when(array_last("ts") < live_from, col("windows")).otherwise(
            truncated_count
        )
        scores = best_stored("scaled", "shape", "allowed")
        candidates = explode_table(blocks.withColumn("allowed", eligible_count), scores)
        start, end = (col("ts")[col("pos") + offset] for offset in (0, size - 1))
        match = struct(start.alias("start_ts"), end.alias("end_ts"), "similarity")
        best_matches = candidates.groupBy("symb").agg(
            F.sum("scored").alias("scored_windows"),
            min_by(match, struct(-round_score("similarity"), start)).alias("match"),
        )
        return best_matches.select("symb", "scored_windows", "match.*")

    def _next_load(self) -> int:
        return 1 + max(
            table.last_load() for table in (self.bars, self.windows, self.matches)
        )

    def _latest(self, date_filter: Column) -> DataFrame:
        """Return each symbol's `stored_bars` count and latest bars (`live`) within `date_filter`."""
        tail_start = f"greatest(size(ts) - {self._size}, 0)"
        tail = struct(
            *(
                array_slice(name, tail_start, self._size).alias(name)
                for name in ("ts", "price")
            )
        )
        by_symbol = self.windows.read().filter(date_filter).groupBy("symb")
        return by_symbol.agg(
            F.sum("own_bars").alias("stored_bars"),
            max_by(tail, array_last("ts")).alias("live"),
        )

    def _reach(self, changed_days: Sequence[date], last_day: date) -> date:
        """Return the latest possible end date of a window containing a bar from `changed_days`."""
        if (day := max(changed_days)) == last_day:
            return day
        symbols = (
            self.bars.read()
            .filter(col("bar_date").isin(*changed_days))
            .select("symb")
            .distinct()
        )
        is_affected = (array_first("ts").cast("date") <= day) | (
            col("windows") < col("own_bars")
        )
        affected_blocks = self.windows.read().filter(
            (col("bar_date") > day) & is_affected
        )
        return (
            affected_blocks.join(symbols, "symb", "semi")
            .agg(F.max("bar_date"))
            .first()[0]
            or day
        )

    def _blocks(self, first_day: date, last_day: date) -> DataFrame:
        """Build index rows for an inclusive date range, using earlier indexed bars as lookback."""
        size, bar_date = self._size, col("bar_date")
        bars = self.bars.read().filter(bar_date.between(first_day, last_day))
        prior_snapshots = materialize(self._latest(bar_date < first_day))
        lookback = prior_snapshots.select(
            "symb", inline(arrays_zip("live.ts", "live.price"))
        )
        series = Series.from_bars(lookback.union(bars.select(*lookback.columns)))

        block_start = f"int(block * {series.block_size} - first_idx)"
        is_day_start = f"pos = {block_start} OR date(ts[pos]) != date(get(ts, pos - 1))"
        starts = f"filter(sequence({block_start}, size(ts) - 1), pos -> {is_day_start})"
        with_starts = series.blocks(before=size - 1).selectExpr(
            "*", f"{starts} AS starts"
        )
        # Plain posexplode would add an inferred filter that rebuilds the block once per bar.
        daily_blocks = with_starts.selectExpr(
            "*", "posexplode_outer(starts) AS (nth, start)"
        ).selectExpr(
            "*",
            "coalesce(get(starts, nth + 1), size(ts)) AS stop",
            f"greatest(start - {size - 1}, 0) AS lead_from",
        )
        offsets = prior_snapshots.selectExpr(
            "symb", "stored_bars - size(live.ts) AS skipped"
        )
        blocks = daily_blocks.join(offsets, "symb", "left").select(
            "symb",
            expr(
                f"(nvl(skipped, 0) + first_idx + start) div {self._lane_bars} AS lane"
            ),
            expr("stop - start AS own_bars"),
            expr(f"greatest(stop - lead_from - {size - 1}, 0) AS windows"),
            *(
                array_slice(name, "lead_from", "stop - lead_from").alias(name)
                for name in series.fields
            ),
            expr("date(ts[start]) AS bar_date"),
        )
        return with_scaled_windows(
            self.windows.arranged(blocks.filter(bar_date >= first_day)), size
        )
