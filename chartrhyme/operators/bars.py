"""Clean, deduplicate and resample raw trades and archived bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    max_by,
    struct,
)

from chartrhyme.functions.clock import period_start
from chartrhyme.functions.columns import is_valid_price
from chartrhyme.session import grouping_tasks

GRAIN_SECONDS = {"minute": 60, "hour": 3_600, "day": 86_400}


def is_valid_record() -> Column:
    """Check that a trade or bar has a symbol, a timestamp and a positive finite price."""
    return (
        col("symb").isNotNull() & col("ts").isNotNull() & is_valid_price(col("price"))
    )


def clean_bars(minute_bars: DataFrame, *derived: str) -> DataFrame:
    """Deduplicate valid bars by symbol and timestamp, keeping the most recently loaded revision.

    The `derived` columns are retained and must depend only on symbol and timestamp.
    """
    latest = [max_by(name, "bar_id").alias(name) for name in ("price", "volume")]
    return (
        minute_bars.filter(is_valid_record())
        .groupBy("symb", "ts", *derived)
        .agg(*latest)
    )


def clean_ticks(ticks: DataFrame, *extra_columns: str) -> DataFrame:
    """Drop invalid and duplicate trades. Rows with the same `tick_id` are assumed identical."""
    valid_ticks = ticks.filter(is_valid_record())
    return valid_ticks.select(
        "symb", "ts", "tick_id", "price", *extra_columns
    ).distinct()


def last_prices(
    prices: DataFrame,
    seconds: Column | int,
    keys: Sequence[str] = ("symb",),
    order: Sequence[str] = ("ts",),
) -> DataFrame:
    """Return the last `price` per key and non-empty period, with `ts` set to the period start."""
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    periods = prices.groupBy(*keys, period_start(col("ts"), seconds).alias("period"))
    return periods.agg(max_by("price", sort_key).alias("price")).withColumnRenamed(
        "period", "ts"
    )


def coarse_prices(minute_bars: DataFrame, grains: Sequence[int]) -> DataFrame:
    """Clean the bars and downsample them to `last_prices` per `symb` and `grain_minutes`.

    Each grain must divide a day evenly. No period then crosses midnight, so one shuffle by symbol
    and day covers all the aggregations.
    """
    day_seconds = GRAIN_SECONDS["day"]
    if any(day_seconds % (60 * grain) for grain in grains):
        raise ValueError(f"not all of the grains {grains} divide a day")
    with_day = minute_bars.filter(is_valid_record()).withColumn(
        "day", period_start(col("ts"), day_seconds)
    )
    n_tasks = grouping_tasks(with_day)
    partitioned = (
        with_day.repartition(n_tasks, "symb", "day")
        if n_tasks
        else with_day.repartition("symb", "day")
    )
    bars = clean_bars(partitioned, "day").withColumn(
        "grain_minutes", explode(lit(list(grains)))
    )
    keys = ("symb", "grain_minutes", "day")
    return last_prices(bars, col("grain_minutes") * 60, keys).drop("day")


def minute_prices(ticks: DataFrame) -> DataFrame:
    """Return the last traded price per symbol and minute. Duplicate trades do not affect it."""
    return last_prices(ticks.filter(is_valid_record()), 60, order=("ts", "tick_id"))


def single_trade_bars(ticks: DataFrame) -> DataFrame:
    """Convert each clean trade to a partial minute bar that `combine_bars` can merge."""
    trade = struct("ts", "tick_id", "price")
    return ticks.select(
        "symb",
        period_start(col("ts"), 60).alias("bar_ts"),
        trade.alias("first_trade"),
        trade.alias("last_trade"),
        col("price").alias("high_price"),
        col("price").alias("low_price"),
        coalesce("volume", lit(0)).alias("volume"),
        lit(1).cast("long").alias("tick_count"),
    )


def combine_bars(partial_bars: DataFrame, *keys: str) -> DataFrame:
    """Merge partial bars by `symb`, `bar_ts` and any extra `keys`. The output can be merged again."""
    return partial_bars.groupBy(*keys, "symb", "bar_ts").agg(
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.sum("volume").alias("volume"),
        F.sum("tick_count").alias("tick_count"),
    )


def resample(
    ticks: DataFrame, grains: Sequence[str] = tuple(GRAIN_SECONDS)
) -> DataFrame:
    """Resample trades to OHLCV bars with trade counts, per symbol and period of each grain.

    The trades are aggregated once, to minutes, and every grain is rolled up from those.
    """
    minute_bars = combine_bars(single_trade_bars(clean_ticks(ticks, "volume")))
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_start(col("minute"), GRAIN_SECONDS[grain]).alias("bar_ts"),
        )
        for grain in grains
    ]
    exploded = minute_bars.withColumnRenamed("bar_ts", "minute").select(
        "*", inline(array(*periods))
    )
    return combine_bars(exploded, "grain").select(
        "grain",
        "symb",
        "bar_ts",
        col("first_trade.price").alias("open_price"),
        "high_price",
        "low_price",
        col("last_trade.price").alias("price"),
        "volume",
        "tick_count",
    )
