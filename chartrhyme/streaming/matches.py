"""Streams that track each symbol's matches: a serving table, alerts, and forecast outcomes."""

from abc import ABC, abstractmethod

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lag,
    lead,
    signum,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from chartrhyme.functions.blockwise import TableBatches, block_function, explode_table
from chartrhyme.functions.clock import epoch_hour_or_max
from chartrhyme.functions.columns import round_score, array_first, array_last
from chartrhyme.operators import messages
from chartrhyme.operators.index import WindowIndex
from chartrhyme.operators.probes import match_in_index
from chartrhyme.sources.stored import KeyedTable, bucket_of
from chartrhyme.streaming.feed import Feed
from chartrhyme.streaming.service import BatchMatches, LiveOptions, snapshot_stream


class CurrentMatches:
    """Maintains a table of each symbol's latest snapshot and its best match, if any."""

    def __init__(
        self, index: WindowIndex, folder: str, options: LiveOptions = LiveOptions()
    ):
        self._index = index
        self._folder = folder
        self._options = options
        self._matches = KeyedTable(
            index.spark,
            f"{folder}/matches",
            "symb string, last_label string, last_price double, start_label string,"
            " end_label string, similarity double",
            ["symb"],
            bucket_of("symb", index.buckets),
        )

    def start(self, feed: Feed) -> StreamingQuery:
        """Start or resume the query. The state holds one snapshot per symbol."""
        latest_snapshots = messages.get_latest_snapshots(
            snapshot_stream(feed, self._options)
        )
        return feed.start(
            latest_snapshots, self._folder, self._upsert, output_mode="update"
        )

    def read(self) -> DataFrame:
        """Return the current contents of the serving table."""
        return self._matches.read()

    def _upsert(self, snapshots: DataFrame, batch_id: int) -> None:
        matches = match_in_index(self._index, snapshots, how="left")
        renamed = matches.withColumnsRenamed(
            {"start_ts": "start_label", "end_ts": "end_label"}
        )
        self._matches.upsert(
            renamed.withColumn("last_price", array_last("live.price")), batch_id
        )


class _SettlementLog(ABC):
    """A log of per-symbol entries opened in one batch and settled in a later one, `settled_in`.

    Entries are partitioned by settlement hour. A new record causes its symbol to be reprocessed
    from that record's batch onward, which requires only the entries unsettled at that point.
    """

    columns: str

    def __init__(
        self, index: WindowIndex, folder: str, options: LiveOptions = LiveOptions()
    ):
        self._matches = BatchMatches(index, folder, options)
        self._entries = KeyedTable(
            index.spark,
            f"{folder}/entries",
            f"symb string, batch_start timestamp_ntz, {self.columns}, settled_in timestamp_ntz",
            ["symb", "batch_start"],
            epoch_hour_or_max(col("settled_in")),
        )

    def start(self, feed: Feed) -> StreamingQuery:
        """Start or resume the query. Open entries are preserved across restarts."""
        return self._matches.start(feed, self._revise)

    def read(self) -> DataFrame:
        """Return all entries logged so far."""
        return self._entries.read().drop("settled_in")

    @abstractmethod
    def _outline(self, stored_snapshots: DataFrame) -> DataFrame:
        """Project snapshots to the columns the timeline needs, to avoid shuffling their bars."""

    @abstractmethod
    def _continue(
        self, unsettled: DataFrame, batches: DataFrame, stored_snapshots: DataFrame
    ) -> DataFrame:
        """Recompute unsettled entries and those of later batches, projected from the snapshots."""

    def _revise(self, snapshots: DataFrame, hours: list[int], batch_id: int) -> None:
        table = self._matches.table
        entries = self._entries
        stored_snapshots = table.read(table.parts(hours[0]))
        replay_starts = snapshots.groupBy("symb").agg(
            F.min("batch_start").alias("since")
        )
        batches = (
            self._outline(stored_snapshots)
            .join(replay_starts, "symb")
            .filter("batch_start >= since")
        )
        stored_entries = entries.read(entries.parts(hours[0], batch_id), batch_id).join(
            replay_starts, "symb"
        )
        stale_entries = stored_entries.filter("nvl(settled_in >= since, true)")
        unsettled = stale_entries.filter("batch_start < since").drop("since")
        entries.exchange(
            stale_entries,
            self._continue(unsettled, batches.drop("since"), stored_snapshots),
            batch_id,
        )


class MatchAlerts(_SettlementLog):
    """Raises or clears an alert whenever a symbol's best similarity crosses `threshold`."""

    columns = "alert string, start_label string, similarity double"

    def __init__(
        self,
        index: WindowIndex,
        folder: str,
        options: LiveOptions = LiveOptions(),
        threshold: float = 0.9,
    ):
        super().__init__(index, folder, options)
        self._threshold = threshold

    def _outline(self, stored_snapshots: DataFrame) -> DataFrame:
        meets_threshold = round_score("similarity") >= self._threshold
        return stored_snapshots.filter(col("similarity").isNotNull()).select(
            "symb",
            "batch_start",
            when(meets_threshold, "raised").otherwise("cleared").alias("alert"),
            array_first("past.ts").alias("start_label"),
            "similarity",
        )

    def _continue(
        self, unsettled: DataFrame, batches: DataFrame, stored_snapshots: DataFrame
    ) -> DataFrame:
        symbol_window = Window.partitionBy("symb").orderBy("batch_start")
        timeline = batches.union(unsettled.drop("settled_in"))
        previous_alert = lag("alert", default="cleared").over(symbol_window)
        changes = timeline.withColumn("before", previous_alert).filter(
            "alert != before"
        )
        cleared_in = when(
            col("alert") == "raised", lead("batch_start").over(symbol_window)
        )
        return changes.withColumn(
            "settled_in", cleared_in.otherwise(col("batch_start"))
        )


@block_function(pos="int", later_pos="int")
def _next_greater(labels: np.ndarray) -> TableBatches:
    """Find the position of the next greater label for each label, or -1 if there is none."""
    next_greater, stack = np.full(len(labels), -1), []
    for pos, label in enumerate(labels):
        while stack and labels[stack[-1]] < label:
            next_greater[stack.pop()] = pos
        stack.append(pos)
    yield np.arange(len(labels)), next_greater


class ForecastOutcomes(_SettlementLog):
    """Forecasts a symbol's next bar from each match and records the outcome once it arrives."""

    columns = (
        "last_label string, forecast_sign int, last_price double, outcome_label string,"
        " actual_sign int"
    )

    def read(self) -> DataFrame:
        """Return all forecasts; `outcome_label` and `actual_sign` are null until settled."""
        return super().read().drop("last_price")

    def _outline(self, stored_snapshots: DataFrame) -> DataFrame:
        price_change = col("next_price") - array_last("past.price")
        return stored_snapshots.select(
            "symb",
            "batch_start",
            "recency.last_label",
            signum(price_change).cast("int").alias("forecast_sign"),
            array_last("live.price").alias("last_price"),
        )

    def _continue(
        self, unsettled: DataFrame, batches: DataFrame, stored_snapshots: DataFrame
    ) -> DataFrame:
        observed_bars = stored_snapshots.select(
            "symb", col("batch_start").alias("settled_in"), "live"
        )
        pos = size(F.filter("live.ts", lambda label: label <= col("last_label")))
        outcome_cols = {
            "outcome_label": get("live.ts", pos),
            "actual_sign": signum(get("live.price", pos) - col("last_price")).cast(
                "int"
            ),
        }
        forecasts = self._with_settling_batch(unsettled, batches)
        return forecasts.join(
            observed_bars, ["symb", "settled_in"], "left"
        ).withColumns(outcome_cols)

    def _with_settling_batch(
        self, unsettled: DataFrame, batches: DataFrame
    ) -> DataFrame:
        """Return open and new forecasts with `settled_in`, the batch containing their outcome.

        A symbol's timeline has one small entry per open forecast and per batch, regardless of
        message volume.
        """
        entries = batches.union(unsettled.select(*batches.columns))
        timeline = sort_array(collect_list(struct(*batches.columns[1:])))
        timelines = entries.groupBy("symb").agg(timeline.alias("entries"))
        linked = explode_table(timelines, _next_greater("entries.last_label")).select(
            "symb",
            get("entries", "pos").alias("entry"),
            get("entries", "later_pos")["batch_start"].alias("settled_in"),
        )
        forecasts = linked.select("symb", "entry.*", "settled_in")
        return forecasts.filter(col("forecast_sign").isNotNull())
