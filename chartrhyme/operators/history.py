"""Load wide JSON history files into indexed bars, and report rejected records with reasons."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    inline,
    isnull,
    lit,
    when,
)

from chartrhyme.defaults import HIST_SIZE
from chartrhyme.operators.messages import get_latest_prices
from chartrhyme.operators.series import Series
from chartrhyme.operators.skew import lookup_join, repartition_small_input, top_per_key
from chartrhyme.sources.scratch import materialize
from chartrhyme.sources.wide_json import (
    decode_objects,
    has_bad_price,
    read_files,
    has_duplicate_label,
    unpivot_wide,
)


@dataclass(frozen=True)
class HistoryFiles:
    """Decoded history files.

    Most symbols arrive as a single object with no duplicate labels, which is used as the symbol's
    series without a shuffle. Only the symbols in `repeated` are deduplicated bar by bar.
    """

    objects: DataFrame
    repeated: DataFrame

    @classmethod
    def decode(cls, files: DataFrame) -> HistoryFiles:
        """Parse rows of `file_id` and `body`, materializing the result to avoid reparsing."""
        decoded = decode_objects(
            repartition_small_input(files.select("file_id", "body")), "body"
        )
        objects = materialize(decoded.withColumn("repeats", has_duplicate_label()))
        by_symbol = objects.filter(col("symb").isNotNull()).groupBy("symb")
        flagged = by_symbol.agg(
            ((count("*") > 1) | bool_or("repeats")).alias("repeats")
        )
        return cls(objects, materialize(flagged.filter("repeats").select("symb")))

    def series(self) -> Series:
        """Return valid bars deduplicated by symbol and label, dropping all conflicting prices."""
        deduplicated = _drop_price_conflicts(_price_ranges(self._repeated_prices()))
        unique = self.objects.filter(col("symb").isNotNull()).join(
            self.repeated, "symb", "anti"
        )
        valid_arrays = {name: _filter_by_valid_price(name) for name in ("ts", "price")}
        return deduplicated.with_whole_series(unique.withColumns(valid_arrays))

    def rejects(self) -> DataFrame:
        """Return every rejected file, object and price with its source location and `reason`."""
        location_cols = ["file_id", "object_pos", "symb", "ts"]
        rejected_objects = self.objects.filter(col("symb").isNull()).select(
            *location_cols[:3],
            lit(None).cast("string").alias("label"),
            when(isnull("object_pos"), "malformed")
            .otherwise("no_symbol")
            .alias("reason"),
        )
        bad_price_objects = self.objects.filter(
            col("symb").isNotNull() & has_bad_price()
        )
        bad_prices = _entries(bad_price_objects).filter(col("price").isNull())
        conflicts = _price_ranges(self._repeated_prices()).filter(
            col("price") != col("highest")
        )
        conflicting_prices = lookup_join(
            self._repeated_prices(), conflicts, ["symb", "ts"], "semi"
        )
        rejected_prices = bad_prices.select(*location_cols, lit("bad_price")).union(
            conflicting_prices.select(*location_cols, lit("conflicting_price"))
        )
        return rejected_objects.union(rejected_prices.distinct())

    def _repeated_prices(self) -> DataFrame:
        entries = _entries(self.objects.join(self.repeated, "symb", "semi"))
        return entries.filter(col("price").isNotNull())


def _price_ranges(prices: DataFrame) -> DataFrame:
    by_bar = prices.groupBy("symb", "ts")
    return by_bar.agg(F.min("price").alias("price"), F.max("price").alias("highest"))


def _drop_price_conflicts(ranges: DataFrame) -> Series:
    return Series.from_bars(ranges.filter(col("price") == col("highest")))


def _entries(objects: DataFrame) -> DataFrame:
    return objects.select(
        "file_id", "object_pos", "symb", inline(arrays_zip("ts", "price"))
    )


def _filter_by_valid_price(array_col: str) -> Column:
    filtered = F.filter(array_col, lambda _, pos: col("price")[pos].isNotNull())
    return when(has_bad_price(), filtered).otherwise(col(array_col))


def wide_table_series(wide_df: DataFrame) -> Series:
    """Unpivot `symb` and one price column per label into valid bars, deduplicated as for files."""
    return _drop_price_conflicts(_price_ranges(unpivot_wide(wide_df)))


def read_history(
    spark: SparkSession, path: str, hist_size: int | None = None
) -> Series:
    """Load the JSON files under `path`, or a wide table if `path` ends in `.parquet`.

    Parquet files may have different label columns. `hist_size` keeps each symbol's latest bars.
    """
    if path.rstrip("/").endswith(".parquet"):
        history = wide_table_series(spark.read.parquet(path, mergeSchema=True))
    else:
        history = HistoryFiles.decode(read_files(spark, path)).series()
    return history if hist_size is None else history.last(hist_size)


def labelled_bars(history: Series) -> DataFrame:
    """Flatten a history into rows of `symb`, `label`, `price` and `bar_idx`."""
    return history.bars().withColumnRenamed("ts", "label")


def roll_forward(
    stored: DataFrame, snapshots: DataFrame, hist_size: int = HIST_SIZE
) -> DataFrame:
    """Upsert live bars into the stored history and keep each symbol's latest `hist_size` bars.

    A live price replaces a stored one. `origin` is `inserted`, `updated` or `unchanged`.
    """
    stored_price = col("stored_price")
    live_price = col("price")
    existing = stored.select("symb", "label", col("price").alias("stored_price"))
    merged = existing.join(
        get_latest_prices(snapshots), ["symb", "label"], "full"
    ).select(
        "symb",
        "label",
        coalesce(live_price, stored_price).alias("price"),
        when(stored_price.isNull(), "inserted")
        .when(live_price != stored_price, "updated")
        .otherwise("unchanged")
        .alias("origin"),
    )
    return top_per_key(merged, ["symb"], [desc("label")], hist_size)
