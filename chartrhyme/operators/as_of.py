"""Backward and forward as-of joins.

A range join would pair each row with all earlier rows for its key. Instead, both sides are unioned
and the latest right row is forward-filled as a running maximum with `running_aggregates`. This takes
one shuffle and avoids row explosion, regardless of key or timestamp skew and lookback distance.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    lit,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from chartrhyme.operators.running import running_aggregates


def _tie_breaker(df: DataFrame) -> Column:
    """Hash each row so that rows with the same timestamp can be split across partitions."""
    hashable_cols = (
        df[i] for i, (_, dtype) in enumerate(df.dtypes) if "map<" not in dtype
    )
    return xxhash64(*hashable_cols).alias("_lot")


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: Column,
    right_time: Column,
    name: str,
    forward: bool = False,
    strict: bool = False,
    tolerance: int | None = None,
) -> DataFrame:
    """Join each left row on `keys` to the latest right row at or before its time, as struct `name`.

    Times are integers. `forward` matches the earliest right row at or after that time instead, and
    `strict` excludes exact time matches. Ties on time resolve to the greatest right row, compared
    column by column. The struct is null if there is no match within `tolerance`, or if a join key
    or the time is null. Both inputs are scanned several times, so they should be materialized.
    """

    def to_timeline(
        df: DataFrame, time: Column, side_order: int, payload_col: str
    ) -> DataFrame:
        sort_time = bitwise_not(time.cast("long")) if forward else time.cast("long")
        sort_cols = (
            sort_time.alias("_at"),
            lit(side_order).alias("_turn"),
            _tie_breaker(df),
        )
        return df.select(*keys, *sort_cols, struct("*").alias(payload_col))

    left_rows = to_timeline(left, left_time, 0 if strict else 2, "_row")
    right_rows = to_timeline(right, right_time, 1, "_offer")
    for column in (*keys, "_at"):
        right_rows = right_rows.filter(col(column).isNotNull())
    candidates = right_rows.withColumn(
        "_offer", struct("_at", col("_offer").alias("row"))
    )
    timeline = left_rows.unionByName(candidates, allowMissingColumns=True)
    filled = running_aggregates(
        timeline, keys, ["_at", "_turn", "_lot"], {"_offer": F.max}
    )
    match = col("_offer.row")
    if tolerance is not None:
        match = when(try_subtract("_at", "_offer._at") <= tolerance, match)
    return filled.filter(col("_row").isNotNull()).select("_row.*", match.alias(name))
