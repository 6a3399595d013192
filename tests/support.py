"""Helpers for comparing results and for building small inputs."""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartrhyme.operators.series import Series

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a small JVM-backed DataFrame, so that reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_series(spark: SparkSession, **prices: Sequence[float]) -> Series:
    """Create one price series per keyword argument, with timestamps starting at 0."""
    bars = [
        (symb, ts, float(p))
        for symb, values in prices.items()
        for ts, p in enumerate(values)
    ]
    return Series.from_bars(
        create_df(spark, "symb string, ts long, price double", bars[::-1])
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*(columns or ["*"])).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_operators(df: DataFrame) -> list[str]:
    """Execute the query and return the lines of its final physical plan, root first."""
    df.collect()
    plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    return re.findall(r"^[ :+-]*(?:\*\(\d+\) )?(\w.*)", plan, flags=re.MULTILINE)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return connection.sql(statement).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-13)
    return actual == expected


def assert_same_table(
    actual: pa.Table, expected: pa.Table, exact: bool = False
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point values are compared with a tolerance unless `exact` is set.
    """
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or (
            not exact and all(map(_values_match, actual_row, expected_row))
        ), (actual_row, expected_row)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
