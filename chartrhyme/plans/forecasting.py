"""Jobs that generate forecasts from matches and evaluate their accuracy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chartrhyme.defaults import HORIZON, RT_SIZE
from chartrhyme.models.blend import ForecastBlend
from chartrhyme.models.direction import DirectionModel
from chartrhyme.models.tuning import tune_window_length
from chartrhyme.operators import forecast
from chartrhyme.plans import inputs
from chartrhyme.plans.matching import COMPARED_SIZES
from chartrhyme.sources.scratch import materialize

HOLDOUT_FROM = date(2024, 3, 18)
"""Default first day of the holdout period. Models are trained on outcomes before this date."""


def match_continuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that followed each best match, projected from the current price."""
    return forecast.continuation(inputs.minute_series(spark, data_dir))


def analog_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's price from the outcomes of its top five historical matches."""
    return forecast.analog_forecast(inputs.minute_series(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest of the search, pairing each forecast with its actual outcome."""
    return forecast.backtest(inputs.minute_series(spark, data_dir)).drop(
        "rt_size", "outcome_ts"
    )


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether matches with higher similarity produce more accurate forecasts."""
    return forecast.calibration(walk_forward_backtest(spark, data_dir))


def backtest_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate backtest hits and errors by symbol, day and similarity, with all subtotals."""
    return forecast.scorecard(walk_forward_backtest(spark, data_dir))


def forecast_trading_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare returns from buying on high-similarity bullish matches against buy-and-hold."""
    return forecast.trading_curve(materialize(walk_forward_backtest(spark, data_dir)))


def direction_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = HOLDOUT_FROM,
) -> DataFrame:
    """Fit and save a model of the probability of a rise after a shape; score the holdout period."""
    series = inputs.minute_series(spark, data_dir)
    blocks = materialize(series.window_blocks(RT_SIZE, follow=HORIZON))
    model = DirectionModel.fit(blocks, cutoff)
    model.save(spark, f"{inputs.output_folder(spark, output_dir)}/direction_model")
    return model.score(blocks, since=cutoff)


def forecast_blend_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = HOLDOUT_FROM,
) -> DataFrame:
    """Fit and save a model that weights match-based forecasts; apply it to the holdout period."""
    backtest_results = materialize(
        forecast.backtest(inputs.minute_series(spark, data_dir))
    )
    model = ForecastBlend.fit(backtest_results.filter(col("outcome_ts") < lit(cutoff)))
    model.save(spark, f"{inputs.output_folder(spark, output_dir)}/forecast_blend")
    blended_growth = model.blended_growth().alias("blended_growth")
    holdout = backtest_results.filter(col("ts") >= lit(cutoff))
    return holdout.select(
        "symb", "ts", "forecast_growth", blended_growth, "actual_growth"
    )


def window_length_tuning(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_FROM
) -> DataFrame:
    """Select each symbol's most accurate snapshot length, and evaluate it on the holdout period."""
    return tune_window_length(
        inputs.minute_series(spark, data_dir), COMPARED_SIZES, cutoff
    )
