"""Persisted hourly sketches of the trade feed, for querying any hour range without the raw trades.

Each hourly summary holds an exact trade count, a KLL sketch of delivery delays (Karnin, Lang and
Liberty, 2016) and a Theta sketch of symbols (Dasgupta et al., 2016). A summary takes at most about
200 kB, regardless of trade volume. Both sketch types merge without further loss of accuracy, and
Theta sketches also support intersection.

With 99% confidence, quantile rank error is below 0.15%, and distinct count error is below 2.1% of
the symbols across all input sketches. Results are exact up to 2,048 trades and 16,384 symbols.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    first,
    floor,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from chartrhyme.functions.clock import (
    SECONDS_PER_HOUR,
    epoch_day,
    epoch_hour,
    period_start,
)
from chartrhyme.operators.quality import delivery_delays
from chartrhyme.sources.stored import KeyedTable

WEEK_HOURS = 168

_DELAY_SKETCH_K = 2048
_SYMBOL_SKETCH_LG_K = 14
_SCHEMA = "hour_start timestamp_ntz, tick_count long, delays binary, symbols binary"


def _merge_summaries(
    apply_window: Callable[[Column], Column] = lambda column: column,
) -> list[Column]:
    """Return aggregates that merge summaries per group, or over a window via `apply_window`."""
    return [
        apply_window(F.sum("tick_count")).alias("tick_count"),
        apply_window(kll_merge_agg_double("delays", _DELAY_SKETCH_K)).alias("delays"),
        apply_window(theta_union_agg("symbols", _SYMBOL_SKETCH_LG_K)).alias("symbols"),
    ]


def _sketch_estimates() -> list[Column]:
    return [
        col("tick_count"),
        theta_sketch_estimate("symbols").alias("symbol_count"),
        kll_sketch_get_quantile_double("delays", lit(0.5)).alias("median_delay"),
        kll_sketch_get_quantile_double("delays", lit(0.99)).alias("p99_delay"),
    ]


def _estimate_distinct_count(sketch: Column) -> Column:
    return coalesce(theta_sketch_estimate(sketch), lit(0))


class FeedSummaries:
    """Feed summaries stored at `path`, one per hour of `received_at`, partitioned by day."""

    def __init__(self, spark: SparkSession, path: str):
        day = epoch_day(col("hour_start"))
        self._spark = spark
        self._table = KeyedTable(spark, path, _SCHEMA, ["hour_start"], day)

    def add(self, ticks: DataFrame) -> None:
        """Aggregate `ticks` by hour and upsert the summaries, replacing any for the same hours.

        `ticks` must contain every trade for the hours it covers. Partitions for other days are
        neither read nor written.
        """
        hour = period_start(col("received_at"), SECONDS_PER_HOUR).alias("hour_start")
        delays_by_hour = delivery_delays(ticks).groupBy(hour)
        # Hash the symbol first, because Theta sketches ignore empty strings.
        summaries = delays_by_hour.agg(
            count("*").alias("tick_count"),
            kll_sketch_agg_double("delay", _DELAY_SKETCH_K).alias("delays"),
            theta_sketch_agg(xxhash64("symb"), _SYMBOL_SKETCH_LG_K).alias("symbols"),
        )
        self._table.upsert(summaries)

    def read(self) -> DataFrame:
        """Read the stored summaries."""
        return self._table.read()

    def trends(self, hours: int = WEEK_HOURS) -> DataFrame:
        """Return trade, symbol and delay statistics over the trailing `hours` for each stored hour.

        `shared_symbols` counts symbols seen in both the current and the previous hour. Rows are
        partitioned into time buckets of `hours`, and each summary is replicated into the next
        bucket so that buckets can be processed independently.
        """
        if hours < 2:
            raise ValueError(f"a trend needs at least 2 hours, not {hours}")
        hour = epoch_hour(col("hour_start"))
        bucket = floor(hour / hours)
        replicated = self.read().select(
            "*", posexplode(array(bucket, bucket + 1)).alias("visit", "part")
        )
        window_spec = Window.partitionBy("part").orderBy(hour)
        prev_symbols = first("symbols").over(window_spec.rangeBetween(-1, -1))
        rolling = replicated.select(
            "hour_start",
            "visit",
            _estimate_distinct_count(theta_intersection("symbols", prev_symbols)).alias(
                "shared_symbols"
            ),
            *_merge_summaries(
                lambda column: column.over(window_spec.rangeBetween(1 - hours, 0))
            ),
        )
        return rolling.filter("visit = 0").select(
            "hour_start", *_sketch_estimates(), "shared_symbols"
        )

    def turnover(self) -> DataFrame:
        """Return daily trade, symbol and delay statistics, along with symbol turnover.

        Symbols are counted as `returning`, `new` or `lost` relative to the previous stored day.
        On the first day, all symbols are new.
        """
        day = col("hour_start").cast("date").alias("feed_date")
        daily = self.read().groupBy(day).agg(*_merge_summaries())
        partitions = self._table.parts()
        dates = pa.array(partitions, pa.int32()).cast(pa.date32())
        date_pairs = self._spark.createDataFrame(
            pa.table({"feed_date": dates[:-1], "next": dates[1:]})
        )
        previous = daily.join(date_pairs, "feed_date").selectExpr(
            "next AS feed_date", "symbols AS before"
        )
        new_symbols = coalesce(theta_difference("symbols", "before"), "symbols")
        return daily.join(previous.hint("merge"), "feed_date", "left").select(
            "feed_date",
            *_sketch_estimates(),
            _estimate_distinct_count(theta_intersection("symbols", "before")).alias(
                "returning_symbols"
            ),
            _estimate_distinct_count(new_symbols).alias("new_symbols"),
            _estimate_distinct_count(theta_difference("before", "symbols")).alias(
                "lost_symbols"
            ),
        )
