"""Detect trade feed outages, distinguishing them from gaps in thinly traded symbols."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_distinct, lag

from chartrhyme.defaults import LATE_SECONDS
from chartrhyme.functions.clock import period_start, plus_seconds, seconds_between
from chartrhyme.operators.intervals import covered_spans
from chartrhyme.operators.skew import lookup_join
from chartrhyme.sources.scratch import materialize

OUTAGE_PERCENT = 50


def _active_periods(
    ticks: DataFrame, sessions: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return each symbol's `first` and `last` arrival per period, too short to contain a gap."""
    received_at = col("received_at")
    in_session = (received_at >= col("open_ts")) & (received_at < col("close_ts"))
    session_ticks = ticks.join(
        sessions, received_at.cast("date") == col("session_date")
    )
    periods = session_ticks.filter(in_session & col("symb").isNotNull()).groupBy(
        "session_date", "symb", period_start(received_at, gap_seconds).alias("period")
    )
    return periods.agg(
        F.min(received_at).alias("first"), F.max(received_at).alias("last")
    )


def feed_outages(
    ticks: DataFrame,
    sessions: DataFrame,
    gap_seconds: int = LATE_SECONDS,
    min_percent: int = OUTAGE_PERCENT,
) -> DataFrame:
    """Find intervals in which at least `min_percent` of a session's symbols were silent at once.

    A symbol is silent between consecutive ticks in a session received more than `gap_seconds`
    apart. Ticks with invalid prices still count. `silent_symbols` is the peak concurrent count.
    """
    periods = materialize(_active_periods(ticks, sessions, gap_seconds))
    symbol_counts = periods.groupBy("session_date").agg(
        count_distinct("symb").alias("session_symbols")
    )
    prev_received_at = lag("last").over(
        Window.partitionBy("session_date", "symb").orderBy("period")
    )
    gaps = periods.select(
        "session_date", prev_received_at.alias("paused"), col("first").alias("resumed")
    )
    long_gaps = gaps.filter(col("resumed") > plus_seconds(col("paused"), gap_seconds))
    outages = covered_spans(
        lookup_join(long_gaps, symbol_counts, ["session_date"]),
        symbol_counts.columns,
        col("paused"),
        col("resumed"),
        min_depth=ceil(col("session_symbols") * min_percent / 100),
    )
    return outages.select(
        "session_date",
        col("start").alias("outage_from"),
        col("end").alias("outage_until"),
        seconds_between(col("start"), col("end")).alias("outage_seconds"),
        col("peak_depth").alias("silent_symbols"),
        "session_symbols",
    )
