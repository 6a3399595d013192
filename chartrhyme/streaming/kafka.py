"""Kafka source for the live topics. Requires `spark-sql-kafka-0-10` on the classpath."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartrhyme.defaults import BATCH_SECONDS
from chartrhyme.streaming.feed import Feed


def kafka_options(
    servers: str, topics: Sequence[str], group_id: str | None = None
) -> dict[str, str]:
    """Build source options that start at the latest offset. Restarts resume from the checkpoint."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "latest",
    }
    return options | {"kafka.group.id": group_id} if group_id else options


def as_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the `snapshot_messages` schema.

    Arrival times use the session time zone, whose clocks must not move back (e.g. for DST) while
    messages are arriving. The topic's timestamp type should be `LogAppendTime`.
    """
    return kafka_df.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("msg_partition"),
        "topic",
        col("timestamp").cast("timestamp_ntz").alias("arrived_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
    )


def kafka_feed(
    spark: SparkSession,
    servers: str,
    topics: Sequence[str],
    group_id: str | None = None,
    poll_seconds: int = BATCH_SECONDS,
) -> Feed:
    """Create a feed subscribed to the given topics.

    Triggers align to multiples of `poll_seconds`, like batch windows, so by default a batch is
    emitted when it ends. With a shorter interval it is emitted early and updated on each trigger.
    """
    source = spark.readStream.format("kafka").options(
        **kafka_options(servers, topics, group_id)
    )
    return Feed(
        as_messages(source.load()), {"processingTime": f"{poll_seconds} seconds"}
    )
