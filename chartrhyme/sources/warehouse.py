"""Session catalog tables that are loaded incrementally by day.

Each is an external Parquet table partitioned by `load_id` and a date. A load writes complete days
to new partitions, then drops the superseded partitions from the catalog. SQL queries therefore see
each day once, and no file is ever modified or deleted. Concurrent writers to a table are not
supported.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chartrhyme.session import setting
from chartrhyme.sources.folders import child_names, exists, write_json

_OPEN_FILES_PER_TASK = 8


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class DayTable:
    """The table `name` at `folder`, with DDL schema `columns` and date partition column `day`.

    If missing from the catalog, it is created and its partitions are recovered from `folder`, so it
    can be reopened without a persistent metastore. With `bucket_keys`, each day is hashed into
    `buckets` buckets, so joins and aggregations on those keys avoid shuffling the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        columns: str,
        day: str,
        bucket_keys: Sequence[str] = (),
        buckets: int = 1,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._day = day
        self._bucket_keys = list(bucket_keys)
        self._buckets = buckets
        self.name = ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))
        if not spark.catalog.tableExists(self.name):
            self._declare(columns, options or {})
        self._drop_outdated()

    def read(self) -> DataFrame:
        """Read the table from the catalog, without the `load_id` column."""
        return self._spark.table(self.name).drop("load_id")

    def loads(self) -> dict[date, int]:
        """Map each day to the ID of the load that wrote it."""
        return {day: load_id for load_id, day in self._partitions()}

    def last_load(self) -> int:
        """Return the highest load ID, including incomplete loads, or -1 if there are none."""
        split_names = (
            name.partition("load_id=")
            for name in child_names(self._spark, self._folder)
        )
        return max((int(load_id) for *_, load_id in split_names if load_id), default=-1)

    def arranged(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket keys, so that each day has one file per bucket."""
        return df.repartition(self._buckets, *self._bucket_keys)

    def replace(self, df: DataFrame, load_id: int) -> None:
        """Overwrite the days present in `df`. `load_id` must not have been used before."""
        self._write(df.withColumn("load_id", lit(load_id)), [load_id])

    def copy_from(self, source: DayTable) -> None:
        """Copy the current partitions of `source` into this new table, preserving load IDs."""
        df = self._spark.table(source.name)
        self._write(
            self.arranged(df) if self._bucket_keys else df, source.loads().values()
        )

    def _write(self, df: DataFrame, load_ids: Iterable[int]) -> None:
        writer = df.write.partitionBy("load_id", self._day)
        if self._bucket_keys:
            writer = writer.bucketBy(self._buckets, *self._bucket_keys)
        # Concurrent file writers let a task with few output files skip sorting its rows by day.
        with setting(
            self._spark,
            "spark.sql.maxConcurrentOutputFileWriters",
            _OPEN_FILES_PER_TASK,
        ):
            writer.saveAsTable(self.name, "parquet", "append")
        for load_id in sorted(set(load_ids)):
            write_json(self._spark, self._seal(load_id), {})
        self._drop_outdated()

    def _declare(self, columns: str, options: Mapping[str, str]) -> None:
        clauses = [f"PARTITIONED BY (load_id int, {self._day} date)"]
        if self._bucket_keys:
            keys = ", ".join(self._bucket_keys)
            clauses.append(f"CLUSTERED BY ({keys}) INTO {self._buckets} BUCKETS")
        pairs = (
            f"{_quote_literal(k)} {_quote_literal(v)}"
            for k, v in {**options, "path": self._folder}.items()
        )
        clauses.append(f"OPTIONS ({', '.join(pairs)})")
        self._spark.sql(
            f"CREATE TABLE {self.name} ({columns}) USING parquet {' '.join(clauses)}"
        )
        if self.last_load() >= 0:
            self._spark.catalog.recoverPartitions(self.name)

    def _seal(self, load_id: int) -> str:
        return f"{self._folder}/load_id={load_id}/_complete.json"

    def _partitions(self) -> list[tuple[int, date]]:
        specs = self._spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        values = (
            [part.partition("=")[2] for part in spec.split("/")] for (spec,) in specs
        )
        return sorted(
            (int(load_id), date.fromisoformat(day)) for load_id, day in values
        )

    def _drop_outdated(self) -> None:
        """Drop all partitions from the catalog except each day's latest completed load."""
        partitions = self._partitions()
        load_ids = {load_id for load_id, _ in partitions}
        completed = {
            load_id for load_id in load_ids if exists(self._spark, self._seal(load_id))
        }
        latest_by_day = {
            day: load_id for load_id, day in partitions if load_id in completed
        }
        outdated = [
            f"PARTITION (load_id = {load_id}, {self._day} = '{day}')"
            for load_id, day in partitions
            if latest_by_day.get(day) != load_id
        ]
        if outdated:
            self._spark.sql(f"ALTER TABLE {self.name} DROP {', '.join(outdated)}")
