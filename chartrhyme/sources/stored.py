"""Parquet tables with atomic commits for batch and streaming jobs.

Each write adds a numbered commit directory without modifying earlier ones. Streams use their
trigger number as the commit ID, so replaying a committed trigger after a crash is a no-op.
Concurrent writers are not supported.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from chartrhyme.session import input_bytes
from chartrhyme.sources.folders import (
    child_names,
    hadoop_path,
    publish,
    read_json,
    write_json,
)
from chartrhyme.sources.scratch import materialize

_BYTES_PER_BUCKET = 8 * 1024 * 1024
_LEAST_BUCKETS, _MOST_BUCKETS = 16, 16_384
_VERSION_PREFIX = "version-"


def bucket_count(df: DataFrame) -> int:
    """Choose a table's bucket count based on the input size of `df`."""
    return min(max(input_bytes(df) // _BYTES_PER_BUCKET, _LEAST_BUCKETS), _MOST_BUCKETS)


def bucket_of(column: str, num_buckets: int) -> Column:
    """Hash a column to a bucket ID."""
    return pmod(xxhash64(column), lit(num_buckets))


def _list_commits(spark: SparkSession, path: str, prefix: str) -> list[int]:
    names = (name for name in child_names(spark, path) if name.startswith(prefix))
    return sorted(int(name.removeprefix(prefix)) for name in names)


class AppendTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)

    def append(self, df: DataFrame, commit: int) -> None:
        """Append `df`, unless this commit already exists."""
        writer = df.select(*self._schema.names).write
        publish(self._spark, self._path, f"rows-{commit}", writer.parquet)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        paths = [
            f"{self._path}/rows-{n}"
            for n in _list_commits(self._spark, self._path, "rows-")
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)


class _VersionedPartitions:
    """Partition directories that are replaced atomically, at `<path>/version-<commit>/<name>`.

    Each commit's `_partitions.json` manifest maps partitions to the commits that hold their current
    versions. A version written by this instance is deleted one commit after it is superseded;
    versions from earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._written: dict[int, set[str]] = {}

    def next_commit(self) -> int:
        """Return the next commit ID."""
        return (
            max(_list_commits(self._spark, self._path, _VERSION_PREFIX), default=-1) + 1
        )

    def folders(self, before: float = math.inf) -> dict[str, str]:
        """Map each partition to its current directory, or its directory before the given commit."""
        return {
            name: f"{self._folder(n)}/{name}"
            for name, n in self._listing(before).items()
        }

    def replace(
        self, names: Iterable[str], write: Callable[[str], None], commit: int
    ) -> None:
        """Atomically replace the named partitions with the subdirectories that `write` creates."""
        old_manifest = self._listing(commit)
        replaced = set(names)
        manifest = {
            name: version
            for name, version in old_manifest.items()
            if name not in replaced
        }

        def write_with_manifest(staging_dir: str) -> None:
            write(staging_dir)
            new_partitions = (
                name for name in child_names(self._spark, staging_dir) if "=" in name
            )
            manifest.update(dict.fromkeys(new_partitions, commit))
            write_json(self._spark, f"{staging_dir}/_partitions.json", manifest)

        if publish(
            self._spark, self._path, f"{_VERSION_PREFIX}{commit}", write_with_manifest
        ):
            self._expire(old_manifest)
            self._written[commit] = {
                name for name, version in manifest.items() if version == commit
            }

    def _folder(self, commit: int) -> str:
        return f"{self._path}/{_VERSION_PREFIX}{commit}"

    def _listing(self, before: float) -> dict[str, int]:
        commits = [
            n
            for n in _list_commits(self._spark, self._path, _VERSION_PREFIX)
            if n < before
        ]
        if not commits:
            return {}
        return read_json(self._spark, f"{self._folder(commits[-1])}/_partitions.json")

    def _expire(self, manifest: Mapping[str, int]) -> None:
        for commit in sorted(self._written)[:-1]:
            commit_dir, names = self._folder(commit), self._written.pop(commit)
            if retained := {name for name in names if manifest.get(name) == commit}:
                self._written[commit] = retained
            for path in (
                [f"{commit_dir}/{name}" for name in names - retained]
                if retained
                else [commit_dir]
            ):
                fs, jvm_path = hadoop_path(self._spark, path)
                fs.delete(jvm_path, True)


class KeyedTable:
    """A copy-on-write table whose updates rewrite only the affected partitions.

    `partition_expr` derives an integer ID from each row, such as an hour or `bucket_of` on a key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_expr: Column,
        options: Mapping[str, str] | None = None,
    ):
        self.schema = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._part = partition_expr
        self._spark, self._options = spark, options or {}
        self._partitions = _VersionedPartitions(spark, path)

    def parts(self, min_id: float = -math.inf, before: float = math.inf) -> list[int]:
        """List non-empty partition IDs >= `min_id`, optionally as they were before a commit."""
        partition_ids = (
            int(name.removeprefix("part=")) for name in self._partitions.folders(before)
        )
        return sorted(part for part in partition_ids if part >= min_id)

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition IDs of the rows in `df`."""
        return sorted(part for (part,) in df.select(self._part).distinct().collect())

    def read(
        self, partition_ids: Iterable[int] | None = None, before: float = math.inf
    ) -> DataFrame:
        """Read the given partitions (all by default), optionally as they were before a commit."""
        partition_dirs = self._partitions.folders(before)
        names = (
            partition_dirs.keys()
            if partition_ids is None
            else {f"part={part}" for part in partition_ids}
        )
        paths = [path for name, path in partition_dirs.items() if name in names]
        return self._spark.read.schema(self.schema).parquet(*paths)

    def replace(
        self,
        df: DataFrame,
        partition_ids: Iterable[int] | None = None,
        commit: int | None = None,
        is_arranged: bool = False,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with `df`.

        Rows are rebalanced to avoid small files, unless already partitioned (`is_arranged`).
        """
        commit = self._commit(commit)
        names = (
            f"part={part}"
            for part in (
                self.parts(before=commit) if partition_ids is None else partition_ids
            )
        )
        output_df = df.select(*self.schema.names, self._part.alias("part"))
        writer = (
            output_df if is_arranged else output_df.hint("rebalance", "part")
        ).write
        write = writer.options(**self._options).partitionBy("part").parquet
        self._partitions.replace(names, write, commit)

    def merge(
        self, new_df: DataFrame, combine: Callable[[DataFrame], DataFrame], commit: int
    ) -> list[int]:
        """Merge `new_df` into its partitions using `combine` and return the partition IDs."""
        partition_ids = self.parts_of(new_df)
        self.replace(
            combine(self.read(partition_ids, commit).union(self._fitted(new_df))),
            partition_ids,
            commit,
        )
        return partition_ids

    def upsert(
        self, df: DataFrame, commit: int | None = None, delete: DataFrame | None = None
    ) -> None:
        """Replace all rows for the keys in `df`, and remove keys that appear only in `delete`."""
        commit = self._commit(commit)
        df = materialize(self._fitted(df))
        keys = df.select(*self._keys)
        keys = keys if delete is None else keys.union(delete.select(*self._keys))
        partition_ids = self.parts_of(keys)
        unchanged = self._fitted(
            self.read(partition_ids, commit).join(keys, self._keys, "anti")
        )
        self.replace(unchanged.union(df), partition_ids, commit)

    def exchange(self, old_df: DataFrame, new_df: DataFrame, commit: int) -> None:
        """Replace the stored rows `old_df` with `new_df`, rewriting only partitions that differ."""
        deletes, inserts = (
            self._fitted(df).withColumn("n", lit(sign))
            for df, sign in ((old_df, -1), (new_df, 1))
        )
        net_counts = (
            deletes.union(inserts)
            .groupBy(*self.schema.names)
            .agg(F.sum("n").alias("n"))
        )
        changed = materialize(net_counts.filter("n != 0"))
        partition_ids = self.parts_of(changed)
        unchanged = self._fitted(
            self.read(partition_ids, commit).join(changed, self._keys, "anti")
        )
        self.replace(
            unchanged.union(self._fitted(changed.filter("n > 0"))),
            partition_ids,
            commit,
        )

    def _fitted(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names)

    def _commit(self, commit: int | None) -> int:
        return self._partitions.next_commit() if commit is None else commit
