"""Data quality checks for the feeds: symbol coverage, price consistency and delivery latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    try_divide,
    when,
    xxhash64,
)

from chartrhyme.defaults import BATCH_SECONDS, RT_SIZE
from chartrhyme.functions.clock import period_start, seconds_between
from chartrhyme.operators.history import labelled_bars
from chartrhyme.operators.messages import live_bars
from chartrhyme.operators.series import Series


def symbol_coverage(
    history: Series, snapshots: DataFrame, names: DataFrame, size: int = RT_SIZE
) -> DataFrame:
    """Return counts and search readiness for every symbol with historical or live data."""
    history_stats = history.runs.filter("run_size > 0").groupBy("symb")
    history_stats = history_stats.agg(
        F.max("length").alias("history_bars"),
        F.max(array_max("ts")).alias("last_history_label"),
    )
    live_stats = snapshots.groupBy("symb").agg(count("*").alias("snapshot_count"))
    symbols = (
        history_stats.join(live_stats, "symb", "full")
        .fillna(0)
        .join(names, "symb", "left")
    )
    bar_count = col("history_bars")
    status = (
        when(bar_count == 0, "no_history")
        .when(bar_count < size, "short_history")
        .when(col("snapshot_count") == 0, "not_live")
        .otherwise("ready")
    )
    return symbols.select(
        "symb",
        "name",
        bar_count,
        greatest(bar_count - size + 1, lit(0)).alias("window_count"),
        "last_history_label",
        "snapshot_count",
        status.alias("status"),
    )


def price_mismatches(history: Series, snapshots: DataFrame) -> DataFrame:
    """Return historical bars that conflict with a snapshot, with the conflicting price range."""
    quotes = live_bars(snapshots).groupBy("symb", "label", "price").count()
    history_bars = labelled_bars(history).withColumnRenamed("price", "hist_price")
    is_mismatch = col("price") != col("hist_price")
    grouped = quotes.join(history_bars, ["symb", "label"]).groupBy(
        "symb", "label", "hist_price"
    )
    return grouped.agg(
        F.sum("count").alias("snapshot_count"),
        F.sum(when(is_mismatch, col("count"))).alias("differing_count"),
        F.min(when(is_mismatch, col("price"))).alias("min_live_price"),
        F.max(when(is_mismatch, col("price"))).alias("max_live_price"),
    ).filter("differing_count > 0")


def price_jumps(history: Series, min_change: float = 0.1) -> DataFrame:
    """Return bars whose price moves by at least the fraction `min_change` from the previous bar.

    A stock split or an erroneous price dominates the range of every window that contains it.
    """
    price = col("price")
    next_price = col("next_price")
    changes = history.steps().filter(next_price != price)
    return changes.filter(
        F.abs(next_price - price) >= min_change * F.abs(price)
    ).select(
        "symb",
        col("next_ts").alias("label"),
        next_price.alias("price"),
        col("ts").alias("previous_label"),
        price.alias("previous_price"),
        try_divide(next_price, price).alias("growth"),
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between the records of each topic and partition."""
    keys = ["topic", "msg_partition"]
    offset = ["msg_offset"]
    offsets = Series.from_bars(
        messages.select(*keys, *offset).distinct(), keys, offset, offset
    )
    gaps = offsets.steps().filter("next_msg_offset > msg_offset + 1")
    return gaps.selectExpr(
        *keys,
        "msg_offset + 1 AS first_missing",
        "next_msg_offset - 1 AS last_missing",
        "next_msg_offset - msg_offset - 1 AS missing_count",
    )


def delivery_delays(ticks: DataFrame) -> DataFrame:
    """Return distinct trades that have a symbol and timestamp, with delivery `delay` in seconds."""
    valid_ticks = ticks.filter(col("symb").isNotNull() & col("ts").isNotNull())
    trades = valid_ticks.select("tick_id", "symb", "ts", "received_at").distinct()
    return trades.withColumn("delay", seconds_between(col("ts"), col("received_at")))


def feed_delays(
    ticks: DataFrame, seconds: int = BATCH_SECONDS, accuracy: int = 1000
) -> DataFrame:
    """Return the trade count, symbol count and delivery delays in seconds per arrival period.

    Symbol counts and quantiles use mergeable sketches, so a high-volume period is partially
    aggregated by every task that reads it. The quantile rank error is at most `1 / accuracy`.
    """
    delays = delivery_delays(ticks)
    quantiles = percentile_approx("delay", [0.5, 0.99], accuracy)
    return delays.groupBy(
        period_start(col("received_at"), seconds).alias("batch_start")
    ).agg(
        count("*").alias("tick_count"),
        hll_sketch_estimate(hll_sketch_agg(xxhash64("symb"))).alias("symbol_count"),
        quantiles[0].alias("median_delay"),
        quantiles[1].alias("p99_delay"),
        F.max("delay").alias("max_delay"),
    )
