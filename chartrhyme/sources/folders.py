"""File and directory utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, jvm_path = hadoop_path(spark, directory)
    if not fs.exists(jvm_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(jvm_path))


def write_json(spark: SparkSession, path: str, value: object) -> None:
    """Create a small JSON file."""
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.create(jvm_path, False)) as stream:
        stream.write(bytearray(json.dumps(value, sort_keys=True).encode()))


def read_json(spark: SparkSession, path: str):
    """Read a small JSON file."""
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.open(jvm_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, creating parent directories as needed. Fail if `target` exists."""
    fs, jvm_target = hadoop_path(spark, target)
    fs.mkdirs(jvm_target.getParent())
    if fs.exists(jvm_target):
        raise FileExistsError(target)
    if not fs.rename(hadoop_path(spark, source)[1], jvm_target):
        raise OSError(f"could not move {source} to {target}")


def publish(
    spark: SparkSession, directory: str, name: str, write: Callable[[str], None]
) -> bool:
    """Atomically create `directory/name`. If it already exists, leave it and return False.

    `write` populates a hidden staging directory, which is then renamed. Readers never see partial
    output, and retries after a crash are idempotent. The rename must be atomic, as on HDFS.
    """
    fs, jvm_target = hadoop_path(spark, f"{directory}/{name}")
    if fs.exists(jvm_target):
        return False
    staging_dir = f"{directory}/_draft-{uuid.uuid4().hex}"
    jvm_staging_dir = hadoop_path(spark, staging_dir)[1]
    try:
        write(staging_dir)
        if not fs.rename(jvm_staging_dir, jvm_target):
            raise OSError(f"could not publish {staging_dir} as {directory}/{name}")
    finally:
        fs.delete(jvm_staging_dir, True)
    return True
