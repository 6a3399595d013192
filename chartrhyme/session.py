"""Recommended Spark session configuration and helpers for sizing task parallelism."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split join partitions skewed by high-volume symbols, even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a call site for every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_BYTES_PER_TASK = 8 * 1024 * 1024
_BYTES_PER_GROUPING_TASK = 2 * 1024 * 1024


def session_builder(app_name: str = "chartrhyme") -> SparkSession.Builder:
    """Return a builder that leaves master, memory and partition count to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark SQL config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def task_count(*inputs: DataFrame) -> int:
    """Return the task count for a compute-heavy stage whose partitions AQE must not coalesce.

    Use one task per core, or one per 8 MiB for larger inputs, up to the shuffle partition count.
    """
    spark = inputs[0].sparkSession
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if shuffle_partitions <= cores:
        return cores
    return max(
        cores, min(sum(map(input_bytes, inputs)) // _BYTES_PER_TASK, shuffle_partitions)
    )


def grouping_tasks(rows: DataFrame) -> int | None:
    """Return the task count for a memory-heavy stage, or None to defer to AQE for small inputs.

    Narrow rows take about 40x their file size in a hash table and a sort, which AQE does not
    account for. The count therefore scales with input size and can exceed the shuffle partitions.
    """
    num_tasks = input_bytes(rows) // _BYTES_PER_GROUPING_TASK
    return (
        num_tasks
        if num_tasks > rows.sparkSession.sparkContext.defaultParallelism
        else None
    )


def input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a plan's input tables in bytes, skipping unknown sizes."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < default_size)


def file_count(rows: DataFrame) -> int:
    """Count a plan's input files. `DataFrame.inputFiles` would fetch each name from the JVM."""
    return len(rows._jdf.inputFiles())
