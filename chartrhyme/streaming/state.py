"""Stateful streaming aggregation that keeps a small aggregate per key in Spark's state store.

A micro-batch loads and saves only the keys it contains, and RocksDB checkpoints only the changes.
Rows are pre-aggregated map-side and merged after the shuffle, so even a hot key shuffles only a
few partial aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from chartrhyme.session import setting
from chartrhyme.sources.folders import child_names, exists, publish
from chartrhyme.sources.stored import AppendTable
from chartrhyme.streaming.feed import CHECKPOINT, Feed

Fold = Callable[..., Sequence[np.ndarray]]
"""Reduces arrays `(group_ids, *columns)` to a bounded number of such rows per key, in order.

Merging partial aggregates with new rows must equal aggregating all rows at once. The state is then
independent of delivery order, duplicates and micro-batch boundaries.
"""

_ROWS_PER_FOLD = 250_000
_SEED = "seed"
_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class _FoldProcessor:
    """Executor-side logic for pre-aggregation and state updates."""

    keys: list[str]
    columns: list[str]
    fold: Fold

    def condense(self, frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer: list[pd.DataFrame] = []
        for frame in frames:
            buffer.append(frame)
            if sum(map(len, buffer)) >= _ROWS_PER_FOLD:
                yield self._condensed(pd.concat(buffer))
                buffer = []
        if buffer:
            yield self._condensed(pd.concat(buffer))

    def update(
        self, key: tuple, frames: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        revision, *previous = (
            state.get if state.exists else (0, *([] for _ in self.columns))
        )
        current = previous
        for frame in frames:
            incoming = (frame[name].to_numpy() for name in self.columns)
            combined = [
                np.append(np.array(old, new.dtype), new)
                for old, new in zip(current, incoming)
            ]
            _, *aggregated = self.fold(np.zeros(len(combined[0]), int), *combined)
            current = [values.tolist() for values in aggregated]
        if current != previous:
            state.update((revision + 1, *current))
            names = [*self.keys, "revision", *self.columns]
            yield pd.DataFrame([(*key, revision + 1, *current)], columns=names)

    def _condensed(self, frame: pd.DataFrame) -> pd.DataFrame:
        group_ids = frame.groupby(self.keys, sort=False).ngroup().to_numpy()
        output_group_ids, *columns = self.fold(
            group_ids, *(frame[name].to_numpy() for name in self.columns)
        )
        first_indices = np.unique(group_ids, return_index=True)[1]
        return (
            frame[self.keys]
            .iloc[first_indices[output_group_ids]]
            .assign(**dict(zip(self.columns, columns)))
        )


class KeyedState:
    """Per-key state for a stream, given DDL schemas for its `keys` and numeric `columns`.

    `changes` logs each aggregate that a micro-batch modified, with a per-key `revision` starting
    at 1. The number of `partitions` is fixed on first start and defaults to the session's shuffle
    partitions. To change it, migrate to a new state with `take_over`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: str,
        columns: str,
        fold: Fold,
        partitions: int | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._partitions = partitions
        self._row_schema = StructType.fromDDL(f"{keys}, {columns}")
        fields = StructType.fromDDL(columns)
        self._folding = _FoldProcessor(
            StructType.fromDDL(keys).names, fields.names, fold
        )
        array_fields = (
            f"{field.name} array<{field.dataType.simpleString()}>" for field in fields
        )
        self._state_schema = f"revision long, {', '.join(array_fields)}"
        self._schema = f"{keys}, {self._state_schema}"
        self.changes = AppendTable(spark, f"{folder}/changes", self._schema)

    def seed(self, df: DataFrame) -> None:
        """Bootstrap the state from a static DataFrame, aggregated in the first micro-batch.

        Must be called before the first start. Only the first seed takes effect, so a job can
        safely call this on every start.
        """
        spark, folder = self._spark, self._folder
        if not self._is_seeded() and exists(spark, f"{folder}/{CHECKPOINT}"):
            raise ValueError(f"the state in {folder} was started without a seed")
        publish(spark, folder, _SEED, self._condensed(df).write.parquet)

    def take_over(self, source: KeyedState, key_filter: Column | None = None) -> None:
        """Seed this state from a compatible one, optionally limited to keys matching `key_filter`.

        The new stream has its own checkpoint. Its feed may overlap with what `source` processed.
        """
        aggregates = (
            source.read() if key_filter is None else source.read().where(key_filter)
        )
        exploded = inline(arrays_zip(*self._folding.columns))
        self.seed(aggregates.select(*self._folding.keys, exploded))

    def start(self, feed: Feed, df: DataFrame) -> StreamingQuery:
        """Start or resume aggregating `df`, which must come from the feed and contain no nulls."""
        processor = self._folding

        def update(key, frames, state):
            return processor.update(key, frames, state)

        aggregates = self._condensed(df)
        if self._is_seeded():
            reader = feed.spark.readStream.schema(self._row_schema)
            aggregates = aggregates.union(reader.parquet(f"{self._folder}/{_SEED}"))
        updates = aggregates.groupBy(*processor.keys).applyInPandasWithState(
            update,
            self._schema,
            self._state_schema,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        partition_conf = (
            {"spark.sql.shuffle.partitions": self._partitions}
            if self._partitions
            else {}
        )
        with ExitStack() as stack:
            for name, value in (_STORE_SETTINGS | partition_conf).items():
                stack.enter_context(setting(feed.spark, name, value))
            return feed.start(updates, self._folder, self.changes.append)

    def read(self) -> DataFrame:
        """Read each key's aggregate from the checkpoint, as of the last committed micro-batch."""
        checkpoint = f"{self._folder}/{CHECKPOINT}"
        if not any(
            name.isdigit() for name in child_names(self._spark, f"{checkpoint}/commits")
        ):
            return self._spark.createDataFrame([], self._schema)
        state_df = self._spark.read.format("statestore").load(checkpoint)
        return state_df.select("key.*", col("value.groupState.*"))

    def _is_seeded(self) -> bool:
        return exists(self._spark, f"{self._folder}/{_SEED}")

    def _condensed(self, df: DataFrame) -> DataFrame:
        processor = self._folding

        def pre_aggregate(frames):
            return processor.condense(frames)

        return df.select(*self._row_schema.names).mapInPandas(
            pre_aggregate, self._row_schema
        )
