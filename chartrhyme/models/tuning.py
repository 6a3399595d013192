"""Tune each symbol's snapshot length by backtest forecast error."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from chartrhyme.functions.columns import round_score
from chartrhyme.operators.forecast import backtest
from chartrhyme.operators.series import Series
from chartrhyme.operators.skew import top_per_key


def tune_window_length(series: Series, sizes: Sequence[int], cutoff: date) -> DataFrame:
    """Select the `rt_size` with the lowest mean absolute training error and report its test error.

    Lengths are compared only on trials common to all of them. Training trials have their outcome
    before `cutoff` and test trials start on or after it. Trials spanning the cutoff are excluded.
    """
    keys = series.keys
    lengths_tried = count("*").over(Window.partitionBy(*keys, "ts"))
    trials = backtest(series, sizes).withColumn("lengths_tried", lengths_tried)
    error = F.abs(col("forecast_growth") - col("actual_growth"))
    is_training = col("outcome_ts") < lit(cutoff)
    is_test = col("ts") >= lit(cutoff)
    errors = (
        trials.filter(col("lengths_tried") == len(sizes))
        .groupBy(*keys, "rt_size")
        .agg(
            count_if(is_training).alias("train_trials"),
            avg(when(is_training, error)).alias("train_error"),
            count_if(is_test).alias("test_trials"),
            avg(when(is_test, error)).alias("test_error"),
        )
    )
    candidates = errors.filter("train_trials > 0")
    return top_per_key(candidates, keys, [round_score("train_error"), "rt_size"])
