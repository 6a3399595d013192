"""Measure shuffle writes, output size and execution memory using Spark's stage metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class TrafficMetrics:
    shuffled_bytes: int = 0
    written_bytes: int = 0
    task_memory: int = 0


@contextmanager
def traffic(spark: SparkSession) -> Iterator[TrafficMetrics]:
    """Sum the metrics of stages run inside the `with` block. Totals are populated on exit."""
    spark_context = spark.sparkContext._jsc.sc()
    metrics = TrafficMetrics()
    status_store = spark_context.statusStore()

    def iter_stages_newest_first() -> Iterator:
        spark_context.listenerBus().waitUntilEmpty()
        default_args = (
            getattr(status_store, f"stageList$default${n}")() for n in range(2, 6)
        )
        stages = status_store.stageList(None, *default_args).iterator()
        while stages.hasNext():
            yield stages.next()

    spark.range(1).collect()
    baseline_stage_id = next(iter_stages_newest_first()).stageId()
    yield metrics
    for stage in iter_stages_newest_first():
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.written_bytes += stage.outputBytes()
        metrics.task_memory += stage.peakExecutionMemory()
