"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage and gives the planner its actual size.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from chartrhyme.sources.folders import hadoop_path

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartrhyme-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the application or enclosing scope exits."""
    scope_dir = _scope.get()
    scratch_dir = f"{scope_dir or _shared_folder(spark)}/chartrhyme-{uuid.uuid4().hex}"
    fs, jvm_path = hadoop_path(spark, scratch_dir)
    fs.mkdirs(jvm_path)
    if not scope_dir:
        fs.deleteOnExit(jvm_path)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in the block on exit. Required for streaming jobs."""
    scope_dir = scratch_folder(spark)
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs, jvm_path = hadoop_path(spark, scope_dir)
        fs.cancelDeleteOnExit(jvm_path)
        fs.delete(jvm_path, True)


def iterate(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply `step` until `is_done`, materializing each result and deleting the previous one."""
    spark, previous_path = df.sparkSession, None
    while not is_done(df):
        path = f"{scratch_folder(spark)}/rows"
        with scratch_scope(spark):
            next_df = step(df)
            next_df.write.parquet(path)
        fs, jvm_path = hadoop_path(spark, path)
        if previous_path is not None:
            fs.delete(previous_path, True)
        df = spark.read.schema(next_df.schema).parquet(path)
        previous_path = jvm_path
    return df


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to a scratch table and read it back, using the `spark` session if given."""
    spark = spark or df.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
