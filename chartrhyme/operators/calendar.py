"""Align minute bars with the trading calendar.

Bars are equi-joined to sessions on the calendar day. A session's minutes are computed as offsets
from its opening time, so no table of all minutes is ever built.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_set,
    date_part,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    when,
    zip_with,
)

from chartrhyme.functions.clock import plus_seconds, seconds_between
from chartrhyme.operators.series import Series


def _explode_range(first: Column, last: Column) -> Column:
    return explode(when(first <= last, sequence(first, last)))


def _calendar_days(sessions: DataFrame, start_col: str, end_col: str) -> Column:
    """Generate one row per day from `start_col` to `end_col`, clipped to the calendar's range."""
    calendar_bounds = sessions.selectExpr(
        "min(least(session_date, date(open_ts)))",
        "max(greatest(session_date, date(close_ts)))",
    )
    min_date, max_date = map(lit, calendar_bounds.first())
    start_date, end_date = (col(name).cast("date") for name in (start_col, end_col))
    return _explode_range(greatest(start_date, min_date), least(end_date, max_date))


def _explode_session_days(sessions: DataFrame) -> DataFrame:
    days = _explode_range(col("open_ts").cast("date"), col("close_ts").cast("date"))
    return sessions.withColumn("day", days)


def _minutes_since_open(ts: Column) -> Column:
    return seconds_between(col("open_ts"), ts) / 60


def session_coverage(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count the minutes with a bar per symbol and session, from the symbol's first bar to its last.

    `longest_gap` is the longest run of minutes without a bar. `bars` may contain duplicates.
    """
    session_minutes = greatest(ceil(_minutes_since_open(col("close_ts"))), lit(0))
    ts_bounds = bars.groupBy("symb").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    expected = ts_bounds.withColumn(
        "session_date", _calendar_days(sessions, "first", "last")
    )
    covered = (
        bars.withColumn("day", col("ts").cast("date"))
        .join(_explode_session_days(sessions), "day")
        .withColumn("minute", floor(_minutes_since_open(col("ts"))))
        .filter(col("minute").between(0, session_minutes - 1))
        .groupBy("symb", "session_date")
        .agg(sort_array(collect_set("minute")).alias("minutes"))
    )
    minutes = coalesce("minutes", array())
    gaps = zip_with(
        array_prepend(minutes, lit(-1).cast("long")),
        array_append(minutes, session_minutes),
        lambda prev_minute, next_minute: next_minute - prev_minute - 1,
    )
    joined = expected.join(sessions, "session_date").join(
        covered, ["symb", "session_date"], "left"
    )
    return joined.select(
        "symb",
        "session_date",
        session_minutes.alias("session_minutes"),
        size(minutes).cast("long").alias("covered_minutes"),
        array_max(gaps).alias("longest_gap"),
    )


def fill_gaps(series: Series, sessions: DataFrame) -> DataFrame:
    """Forward-fill prices for every session minute from a symbol's first bar to the market's last.

    Each bar generates the minutes up to the next bar, so a long gap needs no running window.
    """
    max_ts = series.runs.agg(F.max(array_max("ts"))).scalar()
    until = coalesce("next_ts", max_ts + expr("INTERVAL 1 MICROSECOND"))
    spans = (
        series.steps().withColumn("until", until).withColumnRenamed("ts", "source_ts")
    )
    daily = spans.withColumn("day", _calendar_days(sessions, "source_ts", "until"))
    midnight = col("day").cast("timestamp_ntz")
    start = greatest("source_ts", "open_ts", "taken_until", midnight)
    stop = least("until", "close_ts", plus_seconds(midnight, 86_400))
    ranges = daily.join(
        _explode_session_days(_mark_session_overlap(sessions)), "day"
    ).withColumns(
        {
            "first": ceil(_minutes_since_open(start)),
            "last": ceil(_minutes_since_open(stop)) - 1,
        }
    )
    ts = plus_seconds(col("open_ts"), 60 * col("minute"))
    return ranges.withColumn(
        "minute", _explode_range(col("first"), col("last"))
    ).select(
        "symb",
        ts.alias("ts"),
        "price",
        "source_ts",
        (ts != col("source_ts")).alias("is_filled"),
    )


def _mark_session_overlap(sessions: DataFrame) -> DataFrame:
    """Add `taken_until`, the latest close of any earlier session on the same minute grid."""
    grid_window = Window.partitionBy(date_part(lit("SECOND"), "open_ts"))
    ordered_window = grid_window.orderBy("open_ts", "session_date")
    preceding = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    return sessions.withColumn("taken_until", F.max("close_ts").over(preceding))
