"""Forward returns over fixed time horizons after a trade or search request.

Forecast horizons are measured in bars, and ten bars can span seconds for one symbol and hours for
another. These outcomes use elapsed time, so they are comparable across symbols.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from chartrhyme.functions.clock import (
    MICROS_PER_SECOND,
    epoch_micros,
    plus_seconds,
    seconds_between,
)
from chartrhyme.operators.as_of import as_of_join
from chartrhyme.sources.scratch import materialize

MARKOUT_SECONDS = (60, 300)
OUTCOME_SECONDS = 600
MAX_WAIT_SECONDS = 1_800


def trade_markouts(
    ticks: DataFrame, sessions: DataFrame, horizons: Sequence[int] = MARKOUT_SECONDS
) -> DataFrame:
    """Compute markouts for stored, cleaned trades at each horizon, given in seconds.

    Uses the symbol's last price as of the horizon, or the trade's own price if no trade followed.
    Horizons ending at or after the session close and trades outside a session are excluded.
    """
    ts, later = col("ts"), col("later")
    horizon_ts = plus_seconds(ts, col("horizon_seconds"))
    trade_horizons = (
        ticks.join(sessions, ts.cast("date") == col("session_date"))
        .withColumn("horizon_seconds", explode(lit(list(horizons))))
        .filter((ts >= col("open_ts")) & (horizon_ts < col("close_ts")))
        .select("tick_id", "symb", "ts", "price", "horizon_seconds")
    )
    trades = ticks.select("symb", "ts", "tick_id", "price")
    joined = as_of_join(
        trade_horizons,
        trades,
        ["symb"],
        epoch_micros(horizon_ts),
        epoch_micros(ts),
        "later",
    )
    return joined.select(
        *trade_horizons.columns,
        later.ts.alias("later_ts"),
        later.price.alias("later_price"),
        (later.price / col("price") - 1).alias("markout"),
    )


def request_outcomes(
    requests: DataFrame,
    bars: DataFrame,
    horizon_seconds: int = OUTCOME_SECONDS,
    max_wait_seconds: int = MAX_WAIT_SECONDS,
) -> DataFrame:
    """Join each request to the last stored, cleaned bar up to `as_of` and to its outcome bar.

    `age_seconds` measures how stale the searched chart was. The outcome is the first bar at least
    `horizon_seconds` after `as_of`, within a tolerance of `max_wait_seconds`. All requests are
    retained, with nulls for missing bars.
    """
    as_of = epoch_micros(col("as_of"))
    ts = epoch_micros(col("ts"))
    request_keys = requests.select("request_id", "symb", "as_of")
    prices = bars.select("symb", "ts", "price")
    with_last_bar = materialize(
        as_of_join(request_keys, prices, ["symb"], as_of, ts, "last")
    )
    horizon_ts = as_of + horizon_seconds * MICROS_PER_SECOND
    tolerance = max_wait_seconds * MICROS_PER_SECOND
    with_outcome = as_of_join(
        with_last_bar,
        prices,
        ["symb"],
        horizon_ts,
        ts,
        "outcome",
        forward=True,
        tolerance=tolerance,
    )
    last_bar = col("last")
    outcome = col("outcome")
    return with_outcome.select(
        *request_keys.columns,
        last_bar.ts.alias("last_ts"),
        last_bar.price.alias("last_price"),
        seconds_between(last_bar.ts, col("as_of")).alias("age_seconds"),
        outcome.ts.alias("outcome_ts"),
        outcome.price.alias("outcome_price"),
        (outcome.price / last_bar.price - 1).alias("outcome_return"),
    )
