"""Interval overlap joins, implemented as binned equi-joins, and interval coverage by overlap depth.

No single bin width suits both minutes and years: either long intervals are replicated to too many
bins or short ones are concentrated in a few. Bins are therefore organised into *levels*, each eight
times as wide as the previous one. An interval's native level is the first whose bins are wider than
the interval. A pair is joined at the native level of its longer interval, where each side spans at
most two bins, and is kept only in the bin where the overlap starts, so it is emitted exactly once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    explode,
    expr,
    inline,
    least,
    length,
    lit,
    posexplode,
    struct,
    try_subtract,
    when,
)

from chartrhyme.operators.running import running_aggregates
from chartrhyme.operators.skew import grid_join
from chartrhyme.sources.scratch import materialize

Span = tuple[Column, Column]
"""The inclusive integer start and end of a row's interval."""

_BITS_PER_LEVEL = 3
_MAX_LEVEL = 63
_CELL = (1024, 1024)
_BIN_KEYS = ("_level", "_left_hosts", "_bin")


def _with_span_level(df: DataFrame, span: Span, span_col: str) -> DataFrame:
    """Add the span as the struct `span_col` and its native level (log2 of bin width) as `_own`."""
    first, last = (bound.cast("long") for bound in span)
    bit_length = length(F.bin(try_subtract(last, first)))
    level = least(
        ceil(bit_length / _BITS_PER_LEVEL) * _BITS_PER_LEVEL, lit(_MAX_LEVEL)
    ).cast("int")
    bounds = struct(first.alias("first"), last.alias("last"))
    return df.filter(first <= last).withColumns({span_col: bounds, "_own": level})


def _explode_to_bins(
    df: DataFrame, span_col: str, other_levels: Sequence[int]
) -> DataFrame:
    """Replicate each row to its bins at its native level and at the other side's coarser levels.

    `_left_hosts` marks whether the left interval sets the join level, which it also does when both
    intervals have the same native level.
    """
    is_left = span_col == "_span_l"
    native_level = col("_own")
    candidate_levels = lit(sorted(other_levels)).cast("array<int>")
    probe_levels = F.filter(
        candidate_levels,
        lambda level: level > native_level if is_left else level >= native_level,
    )
    per_level = df.select(
        "*",
        posexplode(concat(array(native_level), probe_levels)).alias("_nth", "_level"),
    )
    bins = expr(
        f"sequence(shiftright({span_col}.first, _level), shiftright({span_col}.last, _level))"
    )
    is_left_level = (col("_nth") == 0) == is_left
    binned = per_level.select(
        "*", is_left_level.alias("_left_hosts"), explode(bins).alias("_bin")
    )
    return binned.drop("_own", "_nth")


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: Span,
    right_span: Span,
) -> DataFrame:
    """Join rows that have equal `keys` and overlapping intervals, with inclusive endpoints.

    For a range join, pass the point as both bounds of its span. Rows with a null key, a null bound
    or reversed bounds never match. The inputs must share only the key columns and are read three
    times, so they should be materialized. Skewed bins are distributed over a grid of tasks.
    """
    left = _with_span_level(left, left_span, "_span_l")
    right = _with_span_level(right, right_span, "_span_r")
    tagged_levels = left.select("_own", lit(True)).union(
        right.select("_own", lit(False))
    )
    levels = tagged_levels.distinct().collect()
    pairs = grid_join(
        _explode_to_bins(
            left, "_span_l", [level for level, is_left in levels if not is_left]
        ),
        _explode_to_bins(
            right, "_span_r", [level for level, is_left in levels if is_left]
        ),
        [*keys, *_BIN_KEYS],
        _CELL,
    )
    overlap_start = "greatest(_span_l.first, _span_r.first)"
    overlap_starts_in_bin = f"{overlap_start} <= least(_span_l.last, _span_r.last) AND shiftright({overlap_start}, _level) = _bin"
    return pairs.filter(overlap_starts_in_bin).drop("_span_l", "_span_r", *_BIN_KEYS)


def covered_spans(
    df: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    min_depth: Column | int = 1,
) -> DataFrame:
    """Return each key's maximal spans that are covered by at least `min_depth` intervals.

    The result has the keys, `start`, `end` and `peak_depth`. The default depth gives the union of
    the intervals; `min_depth` must be positive and may depend on the keys. Bounds can be of any
    orderable type, and `end` is exclusive here, so adjacent intervals leave no gap. Intervals that
    are empty, reversed or have a null bound are ignored. Depth is a running sum over the endpoints
    (a sweep line), which avoids a self-join.
    """
    events = array(
        struct(start.alias("_at"), lit(1).alias("_step")),
        struct(end.alias("_at"), lit(-1).alias("_step")),
    )
    grouped_events = (
        df.filter(start < end).select(*keys, inline(events)).groupBy(*keys, "_at")
    )
    deltas = materialize(grouped_events.agg(F.sum("_step").alias("_step")))
    depths = running_aggregates(
        deltas.withColumn("_depth", col("_step")), keys, ["_at"], {"_depth": F.sum}
    )
    is_covered = col("_depth") >= min_depth
    was_covered = expr("_depth - _step") >= min_depth
    covered = depths.filter(is_covered | was_covered).withColumn(
        "start", when(~was_covered, col("_at"))
    )
    spans = running_aggregates(
        materialize(covered), keys, ["_at"], {"start": F.max}
    ).groupBy(*keys, "start")
    return spans.agg(F.max("_at").alias("end"), F.max("_depth").alias("peak_depth"))
