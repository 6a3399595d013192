"""Ingest the live topic into tables of bars, rejected records and per-batch metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    count_if,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from chartrhyme.functions.clock import epoch_hour
from chartrhyme.functions.columns import array_last
from chartrhyme.operators import messages
from chartrhyme.operators.skew import lookup_join
from chartrhyme.sources.scratch import materialize
from chartrhyme.sources.stored import AppendTable, KeyedTable
from chartrhyme.streaming.feed import Feed
from chartrhyme.streaming.ledger import SeenRecordStore
from chartrhyme.streaming.service import LiveOptions

_RECORD_KEYS = messages.POOLED_RECORD_ID


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()


class SnapshotIntake:
    """Ingests bars from accepted snapshots and writes records with rejections to `quarantine`."""

    def __init__(
        self, spark: SparkSession, folder: str, options: LiveOptions = LiveOptions()
    ):
        self._folder, self._options = folder, options
        self._ledger = SeenRecordStore(f"{folder}/ledger", _RECORD_KEYS, "arrived_at")
        self._bars = AppendTable(
            spark,
            f"{folder}/bars",
            "msg_partition int, msg_offset long, object_pos int, pos int, symb string,"
            " arrived_at timestamp_ntz, label string, price double, topic string",
        )
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine",
            "msg_partition int, msg_offset long, arrived_at timestamp_ntz, payload string,"
            " refusals array<struct<object_pos: int, reason: string>>, topic string",
        )

    def start(self, feed: Feed) -> StreamingQuery:
        """Start or resume ingestion. Tolerates out-of-order and duplicate records."""
        records = messages.filter_topics(feed.records, self._options.topics)
        return feed.start(records, self._folder, self._land, condense=_deduplicate)

    def read(self) -> DataFrame:
        """Return the ingested bars, including `topic` if multiple topics are configured."""
        bars = self._bars.read()
        return bars if len(self._options.topics) > 1 else bars.drop("topic")

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        records = self._ledger.admit(batch_df, batch_id)
        validated = materialize(messages.validate(records, self._options.rt_size))
        self._bars.append(
            messages.live_bars(messages.filter_accepted(validated)), batch_id
        )
        rejection = struct("object_pos", col("verdict").alias("reason"))
        rejected_by_record = validated.filter(col("verdict") != "accepted").groupBy(
            *_RECORD_KEYS
        )
        rejections = rejected_by_record.agg(
            sort_array(collect_list(rejection)).alias("refusals")
        )
        self.quarantine.append(records.join(rejections, list(_RECORD_KEYS)), batch_id)


class BatchLog:
    """Logs one row per batch with its message counts, rejection counts and version."""

    def __init__(
        self, spark: SparkSession, folder: str, options: LiveOptions = LiveOptions()
    ):
        self._folder = folder
        self._options = options
        hour = epoch_hour(col("batch_start"))
        self._objects = KeyedTable(
            spark,
            f"{folder}/objects",
            "batch_start timestamp_ntz, topic string, msg_partition int, msg_offset long,"
            " object_pos int, verdict string, symb string, last_label string",
            ["batch_start", *_RECORD_KEYS, "object_pos"],
            hour,
        )
        self._log = KeyedTable(
            spark,
            f"{folder}/log",
            "batch_start timestamp_ntz, message_count long, malformed_count long,"
            " accepted_count long, refused_count long, symbol_count long, version string,"
            " stale_count long",
            ["batch_start"],
            hour,
        )

    def start(self, feed: Feed) -> StreamingQuery:
        """Start or resume logging. Tolerates out-of-order and duplicate records."""
        records = messages.filter_topics(feed.records, self._options.topics)
        is_accepted = col("verdict") == "accepted"
        derived_cols = {
            "batch_start": messages.batch_start(self._options.batch_seconds),
            "symb": when(is_accepted, col("symb")),
            "last_label": when(is_accepted, array_last("ts")),
        }
        validated = messages.validate(records, self._options.rt_size).withColumns(
            derived_cols
        )
        objects = validated.select(*self._objects.schema.names)
        return feed.start(objects, self._folder, self._revise, condense=_deduplicate)

    def read(self) -> DataFrame:
        """Return the metrics for all batches logged so far."""
        return self._log.read()

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        hours = self._objects.merge(batch_df, _deduplicate, batch_id)
        objects = self._objects.read(hours)
        verdict = col("verdict")
        versions = objects.groupBy("batch_start").agg(
            F.max("last_label").alias("version")
        )
        batches = lookup_join(objects, versions, ["batch_start"]).groupBy(
            "batch_start", "version"
        )
        metrics = batches.agg(
            count_if(col("object_pos") <= 0).alias("message_count"),
            count_if(verdict == "malformed").alias("malformed_count"),
            count_if(verdict == "accepted").alias("accepted_count"),
            count_if(~verdict.isin("malformed", "accepted")).alias("refused_count"),
            count_distinct("symb").alias("symbol_count"),
            count_if(col("last_label") < col("version")).alias("stale_count"),
        )
        self._log.replace(metrics, hours, batch_id)
