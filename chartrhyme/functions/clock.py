"""Arithmetic on exchange-local timestamps (`timestamp_ntz`).

`date_trunc`, `date_format` and casts to `timestamp` use the session time zone and shift timestamps
that fall in a daylight-saving gap. These expressions return the same result in any time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    floor,
    lit,
    substring,
    translate,
    unix_date,
)

SECONDS_PER_HOUR = 3_600
MICROS_PER_SECOND = 1_000_000
_SECONDS_BEFORE_1970 = 62_135_596_800
_OPEN_ENDED_HOUR = 999_999_999


def epoch_seconds(ts: Column) -> Column:
    """Return seconds since the Unix epoch, rounded down."""
    # The cast truncates towards zero, so measure from year 1 to keep the interval non-negative.
    return (ts - expr("TIMESTAMP_NTZ '0001-01-01'")).cast("long") - _SECONDS_BEFORE_1970


def epoch_micros(ts: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    elapsed = ts - expr("TIMESTAMP_NTZ '1970-01-01'")
    return call_function("div", elapsed, expr("INTERVAL '0.000001' SECOND"))


def from_epoch_micros(micros: Column | int) -> Column:
    """Convert integer microseconds since the Unix epoch to a timestamp."""
    return (
        expr("TIMESTAMP_NTZ '1970-01-01'") + expr("INTERVAL '0.000001' SECOND") * micros
    )


def epoch_hour(ts: Column) -> Column:
    """Return hours since the Unix epoch, rounded down."""
    return floor(epoch_seconds(ts) / SECONDS_PER_HOUR)


def epoch_day(ts: Column) -> Column:
    """Return days since the Unix epoch, rounded down."""
    return unix_date(ts.cast("date"))


def is_on_day(ts: Column, day: date) -> Column:
    """Check whether a timestamp falls on `day`. Supports Parquet predicate pushdown."""
    bounds = f"{day} 00:00:00", f"{day} 23:59:59.999999"
    return ts.between(*(expr(f"TIMESTAMP_NTZ '{bound}'") for bound in bounds))


def epoch_hour_or_max(ts: Column) -> Column:
    """Like `epoch_hour`, but map null to a sentinel that sorts after every other hour."""
    return coalesce(epoch_hour(ts), lit(_OPEN_ENDED_HOUR))


def plus_seconds(ts: Column, seconds: Column | int) -> Column:
    """Add an integer number of seconds to a timestamp."""
    return ts + expr("INTERVAL 1 SECOND") * seconds


def from_epoch_seconds(seconds: Column | int) -> Column:
    """Convert integer seconds since the Unix epoch to a timestamp."""
    return plus_seconds(expr("TIMESTAMP_NTZ '1970-01-01'"), seconds)


def seconds_between(start_ts: Column, end_ts: Column) -> Column:
    """Return the signed difference `end_ts - start_ts` in fractional seconds."""
    return (end_ts - start_ts).cast("decimal(18,6)").cast("double")


def period_start(ts: Column, period_seconds: Column | int) -> Column:
    """Floor a timestamp to its period. Periods that evenly divide a day are aligned to midnight."""
    return from_epoch_seconds(
        floor(epoch_seconds(ts) / period_seconds) * period_seconds
    )


def minute_label(ts: Column) -> Column:
    """Format a timestamp as yyyyMMddHHmm."""
    return translate(substring(ts.cast("string"), 1, 16), "-: ", "")
