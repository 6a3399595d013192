"""Forecast prices from the bars that followed past matches, and backtest those forecasts."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count_distinct,
    count_if,
    get,
    greatest,
    grouping_id,
    least,
    lit,
    nvl,
    posexplode,
    product,
    sequence,
    signum,
    when,
)

from chartrhyme.defaults import HIST_SIZE, HORIZON, RT_SIZE
from chartrhyme.functions.blockwise import TableBatches, block_function, explode_table
from chartrhyme.functions.columns import round_score, array_last
from chartrhyme.functions.shapes import ScaledWindows, best_in_range
from chartrhyme.operators.search import (
    best_self_match,
    select_non_overlapping,
    scored_windows,
)
from chartrhyme.operators.series import Series, start_idx
from chartrhyme.sources.scratch import materialize

SIMILARITY_BANDS = (-100, 0, 50, 70, 80, 90, 95)
"""Lower bounds, in percent, of the bands that `calibration` reports."""

SCORECARD_DIMENSIONS = ("symb", "trial_date", "band_pct")


def continuation(
    series: Series, size: int = RT_SIZE, horizon: int = HORIZON
) -> DataFrame:
    """Return up to `horizon` historical bars after each best match, rebased to the latest price."""
    bars = best_self_match(series, size, follow=horizon).select(
        "*", posexplode("following.price").alias("step", "price")
    )
    growth = col("price") / array_last("past.price")
    return bars.select(
        *series.keys,
        (col("step") + 1).alias("bars_ahead"),
        col("following.ts")[col("step")].alias("ts"),
        "price",
        growth.alias("growth"),
        (growth * array_last("live.price")).alias("projected_price"),
    )


def analog_forecast(
    series: Series, size: int = RT_SIZE, horizon: int = HORIZON, count: int = 5
) -> DataFrame:
    """Forecast the price `horizon` bars ahead from growth after the top non-overlapping matches."""
    end_pos = col("pos") + size - 1
    windows = scored_windows(series, size, follow=horizon).select(
        *series.keys,
        start_idx(),
        "similarity",
        (get("price", end_pos + horizon) / get("price", end_pos)).alias("growth"),
        array_last("live.price").alias("last_price"),
    )
    analogs = select_non_overlapping(
        windows.filter(col("growth").isNotNull()), series.keys, size, count
    )
    return analogs.groupBy(*series.keys).agg(
        F.count("*").cast("int").alias("analog_count"),
        count_if(col("growth") > 1).cast("int").alias("up_count"),
        F.min("growth").alias("min_growth"),
        avg("growth").alias("mean_growth"),
        F.max("growth").alias("max_growth"),
        (avg("growth") * F.max("last_price")).alias("forecast_price"),
    )


@block_function(rt_size="int", trial="int", pos="int", similarity="double")
def _best_per_trial(
    prices: np.ndarray,
    trials: np.ndarray,
    *,
    sizes: Sequence[int],
    hist_size: int,
    horizon: int
) -> TableBatches:
    """Find the best historical match for the snapshot that ends at each position in `trials`."""
    for size in sizes:
        windows = ScaledWindows.sliding(prices, size)
        ends = trials[trials >= size - 1]
        starts = ends - size + 1
        min_pos = starts - hist_size
        max_pos = starts - size - horizon
        pos, scores = best_in_range(windows[starts], windows, min_pos, max_pos)
        has_match = ~np.isnan(scores)
        yield np.full(has_match.sum(), size), ends[has_match], pos[has_match], scores[
            has_match
        ]


def backtest(
    series: Series,
    sizes: Sequence[int] = (RT_SIZE,),
    hist_size: int = HIST_SIZE,
    horizon: int = HORIZON,
) -> DataFrame:
    """Run a walk-forward backtest of the search at every `horizon`-th bar, without look-ahead.

    There is one row per trial and `rt_size`, with the trial's `ts`, the best window's `start_ts`
    and `similarity`, the growth that followed it, and the actual growth up to `outcome_ts`.
    Each block includes the lookback history for its trials, so no join is needed.
    """
    blocks = series.blocks(before=hist_size + max(sizes) - 1, after=horizon)
    block_start = col("block") * series.block_size
    first_pos = ceil(block_start / horizon) * horizon - col("first_idx")
    last_pos = least(block_start + series.block_size, col("length") - horizon) - 1
    last_pos -= col("first_idx")
    trials = sequence(first_pos, last_pos, lit(horizon))
    matches = _best_per_trial(
        "price", trials, sizes=sizes, hist_size=hist_size, horizon=horizon
    )
    exploded = explode_table(blocks.filter(first_pos <= last_pos), matches)
    times = col("ts")
    prices = col("price")
    trial = col("trial")
    end_pos = col("pos") + col("rt_size") - 1
    return exploded.select(
        *series.keys,
        "rt_size",
        times[trial].alias("ts"),
        times[col("pos")].alias("start_ts"),
        "similarity",
        (prices[end_pos + horizon] / prices[end_pos]).alias("forecast_growth"),
        (prices[trial + horizon] / prices[trial]).alias("actual_growth"),
        times[trial + horizon].alias("outcome_ts"),
    )


def _add_trial_metrics(trials: DataFrame, bands: Sequence[int]) -> DataFrame:
    """Add `band_pct`, `is_hit` (correct direction), absolute `error` and absolute actual `move`."""
    band = greatest(
        *(when(round_score("similarity") >= pct / 100, pct) for pct in bands)
    )
    forecast = col("forecast_growth")
    actual = col("actual_growth")
    return trials.withColumns(
        {
            "band_pct": band,
            "is_hit": signum(forecast - 1) == signum(actual - 1),
            "error": F.abs(forecast - actual),
            "move": F.abs(actual - 1),
        }
    )


def calibration(
    trials: DataFrame, bands: Sequence[int] = SIMILARITY_BANDS
) -> DataFrame:
    """Aggregate directional hits and mean absolute errors of backtest trials by similarity band."""
    by_band = _add_trial_metrics(trials, bands).groupBy("band_pct")
    return by_band.agg(
        F.count("*").alias("trial_count"),
        count_distinct("symb").alias("symbol_count"),
        count_if("is_hit").alias("hit_count"),
        avg("error").alias("forecast_error"),
        avg("move").alias("no_change_error"),
    )


def scorecard(
    trials: DataFrame,
    levels: Sequence[Sequence[str]] | None = None,
    bands: Sequence[int] = SIMILARITY_BANDS,
) -> DataFrame:
    """Compute the `calibration` metrics by symbol, day and band, with subtotals, in one scan.

    `levels` lists grouping sets of `SCORECARD_DIMENSIONS` and defaults to the full cube of eight.
    Rolled-up dimensions are null and flagged in the `total_level` bitmask: 4 for the symbol, 2 for
    the day and 1 for the band. Trials are pre-aggregated at the finest grain, so only those
    aggregates are replicated for each grouping set.
    """
    metrics = _add_trial_metrics(trials, bands).withColumn(
        "trial_date", col("ts").cast("date")
    )
    pre_aggregated = metrics.groupBy(*SCORECARD_DIMENSIONS).agg(
        F.count("*").alias("trials"),
        count_if("is_hit").alias("hits"),
        F.sum("error").alias("errors"),
        F.sum("move").alias("moves"),
    )
    pre_aggregated = pre_aggregated.withColumn("member", col("symb"))
    if levels is None:
        grouped = pre_aggregated.cube(*SCORECARD_DIMENSIONS)
    else:
        grouped = pre_aggregated.groupingSets(levels, *SCORECARD_DIMENSIONS)
    totals = grouped.agg(
        grouping_id().cast("int").alias("total_level"),
        F.sum("trials").alias("trial_count"),
        count_distinct("member").alias("symbol_count"),
        F.sum("hits").alias("hit_count"),
        (F.sum("errors") / F.sum("trials")).alias("forecast_error"),
        (F.sum("moves") / F.sum("trials")).alias("no_change_error"),
    )
    return totals.select(
        "total_level", *(name for name in totals.columns if name != "total_level")
    )


@block_function(pos="int", equity="double", peak="double", hold_equity="double")
def _compound(
    growth: np.ndarray, is_bought: np.ndarray, *, only_last: bool
) -> TableBatches:
    """Compute equity, its peak and buy-and-hold equity after each trial of a run, starting at 1."""
    equity = np.cumprod(np.where(is_bought, growth, 1.0))
    columns = (
        np.arange(len(growth)),
        equity,
        np.maximum.accumulate(equity),
        np.cumprod(growth),
    )
    yield tuple(column[-1:] if only_last else column for column in columns)


def trading_curve(trials: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Compute each symbol's equity curve from its materialized backtest trials, ignoring fees.

    A trial `is_bought` if its match scores at least `threshold` and forecasts a rise. `peak_ratio`
    is `equity` divided by its running peak, and `hold_equity` is the buy-and-hold benchmark.
    Trials are compounded within runs, so the per-symbol window processes only one row per run.
    """
    is_bought = (round_score("similarity") >= threshold) & (col("forecast_growth") > 1)
    fields = "actual_growth", "is_bought"
    runs = Series.from_bars(
        trials.withColumn("is_bought", is_bought), fields=("ts", *fields)
    ).runs
    preceding = Window.partitionBy("symb").orderBy("first_idx")
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)

    def opening_equity(equity_col: str) -> Column:
        return nvl(product(equity_col).over(preceding), lit(1.0))

    prior_peak = greatest(F.max(col("open") * col("peak")).over(preceding), lit(1.0))
    opening_balances = (
        explode_table(runs, _compound(*fields, only_last=True))
        .withColumns(
            {
                "open": opening_equity("equity"),
                "hold_open": opening_equity("hold_equity"),
            }
        )
        .select("symb", "first_idx", "open", "hold_open", prior_peak.alias("high"))
    )
    joined = runs.join(materialize(opening_balances), ["symb", "first_idx"])
    return explode_table(joined, _compound(*fields, only_last=False)).selectExpr(
        "symb",
        "ts[pos] AS ts",
        "is_bought[pos] AS is_bought",
        "open * equity AS equity",
        "open * equity / greatest(high, open * peak) AS peak_ratio",
        "hold_open * hold_equity AS hold_equity",
    )
