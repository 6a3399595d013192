"""Skew-tolerant running sums, minima and maxima, with a single shuffle of the rows.

A window partitioned by key sends a hot key through one task. Instead, rows are range-partitioned by
key and sort order into *slices* of similar size, and the window runs per slice and key. Only the
key at a boundary can continue into the next slice. Its subtotal is carried forward as an extra row
that sorts first. Boundaries are sampled, which affects load balancing but never the result.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from chartrhyme.session import task_count
from chartrhyme.sources.scratch import materialize

Aggregate = Callable[[str], Column]
"""An aggregate function that can merge its own partial results, such as `sum`, `min` or `max`."""

_SLICES_PER_TASK = 4
_SAMPLED_PER_SLICE = 64


def _compute_boundaries(df: DataFrame, sort_key: Column) -> DataFrame:
    """Return one materialized row with `cuts`, the ascending boundaries sampled from `sort_key`."""
    stride = _SAMPLED_PER_SLICE
    fraction = min(1.0, stride * _SLICES_PER_TASK * task_count(df) / max(df.count(), 1))
    sorted_keys = sort_array(collect_list(sort_key)).alias("places")
    is_boundary = (
        f"(place, i) -> i % {stride} = 0 AND place > get(places, i - {stride})"
    )
    sampled = df.sample(fraction, seed=0).agg(sorted_keys)
    return materialize(sampled.selectExpr(f"filter(places, {is_boundary}) AS cuts"))


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign `_slice` by binary search, and set `_goes_on` if the key spans the next boundary."""
    key = struct(lit(0).alias("_all"), *keys)
    sort_key = struct(key.alias("key"), struct(*order).alias("order"))
    bounds_df = _compute_boundaries(df, sort_key)
    bounds = bounds_df.scalar()
    num_bounds = bounds_df.select(size("cuts")).first()[0]
    cast_key = sort_key.cast(bounds_df.schema["cuts"].dataType.elementType)
    sliced = df.withColumns({"_place": cast_key, "_slice": lit(0)})
    slice_id = col("_slice")
    for step in (1 << bit for bit in reversed(range(num_bounds.bit_length()))):
        should_advance = get(bounds, slice_id + (step - 1)) <= col("_place")
        sliced = sliced.withColumn(
            "_slice", slice_id + when(should_advance, step).otherwise(0)
        )
    # The generator blocks predicate pushdown, which would double the filter at every search step.
    key_continues = explode(array(get(bounds, slice_id)["key"] == col("_place.key")))
    return sliced.withColumn("_goes_on", key_continues).drop("_place")


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    """Replace each column in `aggregates` with its running aggregate per key.

    Equivalent to SQL's `OVER (PARTITION BY keys ORDER BY order)`: nulls sort first, null keys form
    a group, and tied rows share a frame and therefore a task. Without keys, the whole table is one
    group. `df` is read several times, so it must be materialized or deterministic.
    """

    def aggregate_over(window: Window) -> dict[str, Column]:
        return {name: agg_fn(name).over(window) for name, agg_fn in aggregates.items()}

    sliced = _assign_slices(df, keys, order)
    continuing = sliced.filter("_goes_on").groupBy(*keys, "_slice")
    subtotals = continuing.agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    carryover = subtotals.withColumns(aggregate_over(key_window)).withColumn(
        "_slice", col("_slice") + 1
    )

    source = sliced.drop("_goes_on").withColumn("_is_own", lit(True))
    slice_window = Window.partitionBy("_slice", *keys).orderBy("_is_own", *order)
    totals = source.unionByName(carryover, allowMissingColumns=True).withColumns(
        aggregate_over(slice_window)
    )
    return totals.filter("_is_own").drop("_slice", "_is_own")
