"""Shared model utilities: block aggregation and persistence.

Exploding to one row per window would multiply the data size by the window length. The window models
only need sums over windows, so each task scales and pre-aggregates its blocks into a single array.
"""

from collections.abc import Callable, Iterator
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartrhyme.functions.blockwise import numpy_rows


def sum_over_blocks(
    blocks: DataFrame, compute_stats: Callable[..., np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum `compute_stats(*columns)`, an array of the given shape, over all rows."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtotal = np.zeros(shape)
        for batch in batches:
            for row in zip(*map(numpy_rows, batch.columns)):
                subtotal += compute_stats(*row)
        yield pa.record_batch(
            {"slot": np.arange(subtotal.size), "value": subtotal.ravel()}
        )

    subtotals = blocks.mapInArrow(sum_partition, "slot long, value double")
    sums = subtotals.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["slot"].to_numpy()] = sums["value"].to_numpy()
    return total


class StoredModel:
    """Persistence mixin for dataclasses whose fields are all NumPy arrays."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new Parquet table with the `name`, `shape` and `values` of each array."""
        arrays = vars(self).values()
        table = pa.table(
            {
                "name": list(vars(self)),
                "shape": pa.array(
                    [array.shape for array in arrays], pa.list_(pa.int32())
                ),
                "values": pa.array(
                    [array.ravel() for array in arrays], pa.list_(pa.float64())
                ),
            }
        )
        spark.createDataFrame(table).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a saved model."""
        rows = spark.read.parquet(path).collect()
        return cls(
            **{row["name"]: np.reshape(row["values"], row["shape"]) for row in rows}
        )
