"""Decode live messages, validate their snapshots and select the latest per symbol.

`validate` and `filter_accepted` are stateless, so they work on both streaming and batch DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, posexplode, size, struct, when

from chartrhyme.defaults import BATCH_SECONDS, LIVE_TOPICS, RT_SIZE
from chartrhyme.functions.clock import period_start
from chartrhyme.functions.columns import array_last
from chartrhyme.operators.skew import repartition_small_input
from chartrhyme.sources.wide_json import (
    decode_objects,
    has_bad_price,
    has_duplicate_label,
)

RECORD_ID = ("msg_partition", "msg_offset")
POOLED_RECORD_ID = ("topic", *RECORD_ID)
SNAPSHOT_ID = (*RECORD_ID, "object_pos")

RECENCY_ORDER = ("last_label", "arrived_at", "topic", *SNAPSHOT_ID)
"""Snapshot sort key. `last_label` comes first so late-arriving stale data never ranks as latest."""


def filter_topics(
    messages: DataFrame, topics: Sequence[str] = LIVE_TOPICS
) -> DataFrame:
    """Filter messages to `topics` and select `topic`, the record ID, `arrived_at` and `payload`."""
    filtered = messages.filter(col("topic").isin(*topics))
    return filtered.select("topic", *RECORD_ID, "arrived_at", "payload")


def deduplicate_records(
    messages: DataFrame, topics: Sequence[str] = LIVE_TOPICS
) -> DataFrame:
    """Filter a batch DataFrame of messages to `topics` and drop duplicate deliveries."""
    return repartition_small_input(filter_topics(messages, topics).distinct())


def validate(records: DataFrame, rt_size: int = RT_SIZE) -> DataFrame:
    """Expand `payload` into rows with `decode_objects` and add the validation result as `verdict`.

    A malformed payload produces a single row with `object_pos` set to -1.
    """
    status = (
        when(col("object_pos").isNull(), "malformed")
        .when(col("symb").isNull(), "no_symbol")
        .when(has_duplicate_label(), "repeated_label")
        .when(size("ts") != rt_size, "wrong_length")
        .when(has_bad_price(), "bad_price")
        .otherwise("accepted")
    )
    decoded = decode_objects(records, "payload")
    return decoded.withColumn("verdict", status).fillna({"object_pos": -1})


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return accepted snapshots with `last_label` and a `live` struct of `ts`, `price` arrays."""
    derived_cols = {"last_label": array_last("ts"), "live": struct("ts", "price")}
    snapshots = validated.filter(col("verdict") == "accepted")
    return snapshots.withColumns(derived_cols).drop("ts", "price", "verdict")


def accepted_snapshots(
    messages: DataFrame, topics: Sequence[str] = LIVE_TOPICS, rt_size: int = RT_SIZE
) -> DataFrame:
    """Deduplicate and validate a batch DataFrame of messages and return the accepted snapshots."""
    return filter_accepted(validate(deduplicate_records(messages, topics), rt_size))


def get_latest_snapshots(snapshots: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return `last_label` and `live` from the latest snapshot for each group and `symb`."""
    return snapshots.groupBy(*group_cols, "symb").agg(
        F.max("last_label").alias("last_label"),
        max_by("live", struct(*RECENCY_ORDER)).alias("live"),
    )


def get_latest_per_batch(
    snapshots: DataFrame, seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Return `recency` and `live` from the latest snapshot for each batch and symbol."""
    recency = struct(*RECENCY_ORDER)
    return snapshots.groupBy(batch_start(seconds), "symb").agg(
        F.max(recency).alias("recency"), max_by("live", recency).alias("live")
    )


def batch_start(seconds: int = BATCH_SECONDS) -> Column:
    """Return the start of the batch interval in which a record arrived."""
    return period_start(col("arrived_at"), seconds).alias("batch_start")


def live_bars(snapshots: DataFrame) -> DataFrame:
    """Explode `live` into one row per bar, with `pos`, `label` and `price`."""
    bars = posexplode("live.ts").alias("pos", "label")
    price = col("live.price")[col("pos")]
    return snapshots.select("*", bars).withColumn("price", price).drop("live")


def get_latest_prices(snapshots: DataFrame) -> DataFrame:
    """Return the `price` per `symb` and `label` from the latest snapshot containing that bar."""
    bars = live_bars(snapshots).groupBy("symb", "label")
    return bars.agg(max_by("price", struct(*RECENCY_ORDER)).alias("price"))
