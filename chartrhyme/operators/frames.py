"""Trailing time-window sums that scale to skewed keys.

Spark's sliding range frame processes a whole key in one task and recomputes each frame. Taking the
difference of two running totals is faster, but one huge value degrades the precision of all later
sums. Instead, time is split into buckets as long as the frame, and each row is replicated into the
next bucket (the `echo_*` columns). A frame is then a bucket's original rows up to an offset plus
its replicas after that offset: two running sums, with no subtraction, partitioned by bucket.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    try_divide,
    when,
)

from chartrhyme.functions.clock import MICROS_PER_SECOND, epoch_micros
from chartrhyme.operators.skew import lookup_join
from chartrhyme.sources.scratch import materialize

VWAP_SECONDS = 300
MAX_BUCKET_ROWS = 1_000_000


def _frame_sums(
    names: Sequence[str], keys: Sequence[str], order_col: str, frame_end: int
) -> list[Column]:
    """Sum each amount's originals up to `order_col + frame_end` and replicas after `order_col`."""
    window = Window.partitionBy(*keys)
    before = window.orderBy(order_col).rangeBetween(
        Window.unboundedPreceding, frame_end
    )
    after = window.orderBy(desc(order_col)).rangeBetween(Window.unboundedPreceding, -1)

    def sum_over(column: str, frame: Window) -> Column:
        return coalesce(F.sum(column).over(frame), lit(0))

    return [
        (sum_over(f"own_{n}", before) + sum_over(f"echo_{n}", after)).alias(n)
        for n in names
    ]


def _sliced_trailing_sums(
    events: DataFrame, names: Sequence[str], bucket_keys: list[str], width: int
) -> DataFrame:
    """Compute sums for skewed buckets in two levels, each with about sqrt(`width`) rows at most.

    Rows with the same timestamp are pre-aggregated. Running sums are then computed over the
    timestamps within each slice of the bucket, and over the slice totals within the bucket.
    """
    sums = [
        F.sum(f"{side}_{n}").alias(f"{side}_{n}")
        for n in names
        for side in ("own", "echo")
    ]
    slice_keys = [*bucket_keys, "_slice"]
    sliced = events.withColumn("_slice", expr(f"_offset div {math.isqrt(width)}"))
    by_offset = materialize(sliced.groupBy(*slice_keys, "_offset").agg(*sums))
    intra_slice = by_offset.select(
        *slice_keys, "_offset", *_frame_sums(names, slice_keys, "_offset", 0)
    )
    by_slice = by_offset.groupBy(*slice_keys).agg(*sums)
    cross_slice = by_slice.select(
        *slice_keys,
        struct(*_frame_sums(names, bucket_keys, "_slice", -1)).alias("_far"),
    )
    totals = intra_slice.join(cross_slice, slice_keys).select(
        *bucket_keys, "_offset", *((col(n) + col("_far")[n]).alias(n) for n in names)
    )
    original_rows = events.filter(col("_row").isNotNull()).select(
        *bucket_keys, "_offset", "_row"
    )
    return lookup_join(original_rows, totals, [*bucket_keys, "_offset"]).select(
        "_row.*", *names
    )


def trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    seconds: int,
    amounts: Mapping[str, Column],
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Add a per-key rolling sum of each of `amounts` over the trailing `seconds`.

    The frame includes all rows with the same timestamp and excludes those exactly `seconds` older.
    Timestamps must not be null; null amounts count as zero. `df` is read twice, so materialize it.
    """
    names = list(amounts)
    width = seconds * MICROS_PER_SECOND
    bucket_keys = [*keys, "_bucket"]
    is_replica = col("_is_echo")
    offset = pmod("_at", lit(width))
    with_amounts = df.select(
        *keys,
        struct("*").alias("_row"),
        epoch_micros(col(time_col)).alias("_at"),
        *(amount.alias(name) for name, amount in amounts.items()),
    )
    events = with_amounts.withColumn("_is_echo", explode(lit([False, True]))).select(
        *keys,
        (col("_at") - offset + is_replica.cast("long") * width).alias("_bucket"),
        offset.alias("_offset"),
        when(~is_replica, col("_row")).alias("_row"),
        *(when(~is_replica, col(name)).alias(f"own_{name}") for name in names),
        *(when(is_replica, col(name)).alias(f"echo_{name}") for name in names),
    )

    def sum_in_one_pass(bucket_events: DataFrame) -> DataFrame:
        summed = bucket_events.select(
            "_row", *_frame_sums(names, bucket_keys, "_offset", 0)
        )
        return summed.filter(col("_row").isNotNull()).select("_row.*", *names)

    bucket_sizes = events.groupBy(*bucket_keys).agg(count("*").alias("_rows"))
    skewed = materialize(
        bucket_sizes.filter(col("_rows") > max_bucket_rows).select(*bucket_keys)
    )
    if skewed.isEmpty():
        return sum_in_one_pass(events)
    skewed_sums = _sliced_trailing_sums(
        events.join(skewed, bucket_keys, "semi"), names, bucket_keys, width
    )
    return sum_in_one_pass(events.join(skewed, bucket_keys, "anti")).union(skewed_sums)


def trailing_vwap(
    ticks: DataFrame,
    seconds: int = VWAP_SECONDS,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Compute trailing `tick_count`, `traded_volume` and `vwap` for cleaned, materialized ticks.

    Only positive volumes are used as weights; `vwap` is null if the frame has none.
    """
    weight = greatest("volume", lit(0))
    amounts = {
        "tick_count": lit(1),
        "traded_volume": weight,
        "turnover": col("price") * weight,
    }
    summed = trailing_sums(ticks, ["symb"], "ts", seconds, amounts, max_bucket_rows)
    vwap = try_divide("turnover", "traded_volume").alias("vwap")
    return summed.select(
        "tick_id", "symb", "ts", "price", "tick_count", "traded_volume", vwap
    )
