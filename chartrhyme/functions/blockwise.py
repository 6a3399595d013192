"""Apply a NumPy function to one block of bars per row, and turn what it finds into rows."""

from collections.abc import Callable, Iterator, Sequence
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, inline

TableBatches = Iterator[tuple[np.ndarray, ...]]
"""What a block function yields: equally long arrays, one per output column."""

_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
}


def numpy_rows(column: pa.Array) -> Sequence:
    """The values of an Arrow column, with lists as NumPy views instead of Python lists."""
    if isinstance(column, (pa.ListArray, pa.LargeListArray)):
        values = numpy_rows(column.values)
        return [
            values[start:stop] for start, stop in pairwise(column.offsets.to_numpy())
        ]
    return column.to_numpy(zero_copy_only=False)


def block_function(
    **columns: str,
) -> Callable[[Callable[..., TableBatches]], Callable[..., Column]]:
    """Decorate a generator that turns the arrays of one row into a small table.

    `columns` names the table's columns and their types; NaN becomes null. The decorated function
    takes columns as positional arguments and constants as keyword arguments, and gives a column
    for `unfold`. Only its inputs travel to Python, in Arrow batches; the rest stays in the JVM.
    """
    fields = [pa.field(name, _ARROW_TYPES[kind]) for name, kind in columns.items()]
    schema = ", ".join(f"{name}: {kind}" for name, kind in columns.items())

    def to_arrow(tables: list[list[tuple]]) -> pa.Array:
        pieces = [piece for table in tables for piece in table]
        arrays = [
            pa.array(
                np.concatenate([p[i] for p in pieces]) if pieces else [],
                from_pandas=True,
            )
            for i in range(len(fields))
        ]
        rows = pa.StructArray.from_arrays(
            [array.cast(field.type) for array, field in zip(arrays, fields)],
            fields=fields,
        )
        counts = [sum(len(piece[0]) for piece in table) for table in tables]
        return pa.ListArray.from_arrays(np.cumsum([0, *counts], dtype=np.int32), rows)

    def decorate(function: Callable[..., TableBatches]) -> Callable[..., Column]:
        @wraps(function)
        def table(*inputs: Column | str, **constants) -> Column:
            def on_batch(*batch: pa.Array) -> pa.Array:
                rows = zip(*map(numpy_rows, batch))
                return to_arrow([list(function(*row, **constants)) for row in rows])

            on_batch.__name__ = function.__name__
            udf = arrow_udf(on_batch, f"array<struct<{schema}>>")
            # The flag stops the optimiser from copying the call into an inferred filter.
            return udf.asNondeterministic()(*inputs)

        return table

    return decorate


def explode_table(rows: DataFrame, table: Column) -> DataFrame:
    """Repeat each row for every row of a block function's table, and add that table's columns."""
    # Two steps, because Spark prunes the wrong columns around a generator that calls Python.
    return rows.withColumn("_table", table).select("*", inline("_table")).drop("_table")
