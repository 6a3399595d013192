"""Jobs that match each symbol's latest bars against its own history."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from chartrhyme.functions import scoring
from chartrhyme.functions.clock import SECONDS_PER_HOUR
from chartrhyme.operators import report, search, significance
from chartrhyme.operators.bars import coarse_prices
from chartrhyme.operators.long_windows import best_long_match, latest_periods
from chartrhyme.operators.requests import process_requests
from chartrhyme.operators.screening import approx_best_matches
from chartrhyme.operators.search import best_self_match
from chartrhyme.operators.series import Series
from chartrhyme.plans import inputs
from chartrhyme.sources.catalog import read_table
from chartrhyme.sources.scratch import materialize

COMPARED_SIZES = (20, 59, 120)
COMPARED_GRAINS = (3, 5, 10)
WARP_BAND = 5

_WINDOW_BOUNDS = ("start_idx", "start_ts", "end_ts")


def similarity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each symbol's latest minute bars against every window in its history."""
    return search.similarity_profile(inputs.minute_series(spark, data_dir))


def best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the window in each symbol's history that is most similar to its latest minute bars."""
    matches = best_self_match(inputs.minute_series(spark, data_dir))
    return matches.select("symb", *_WINDOW_BOUNDS, "similarity", "scored_windows")


def tick_series_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the similarity search on tick data."""
    matches = best_self_match(inputs.tick_series(spark, data_dir))
    return matches.select("symb", *_WINDOW_BOUNDS, "similarity", "scored_windows")


def long_snapshot_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each symbol's last hour of ticks against its tick history."""
    series = inputs.tick_series(spark, data_dir)
    return best_long_match(series, latest_periods(series, SECONDS_PER_HOUR))


def match_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each symbol's latest bars with its best match: raw, scaled and on one price axis."""
    return report.overlay(best_self_match(inputs.minute_series(spark, data_dir)))


def top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five most similar non-overlapping historical windows."""
    return search.top_matches(inputs.minute_series(spark, data_dir))


def similar_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the historical episodes that are similar to each symbol's latest bars."""
    return search.similar_episodes(inputs.minute_series(spark, data_dir))


def multi_length_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the search with short, default and long snapshot lengths."""
    series = inputs.minute_series(spark, data_dir)
    matches = (
        best_self_match(series, size).withColumn("rt_size", lit(size))
        for size in COMPARED_SIZES
    )
    return reduce(DataFrame.union, matches).select(
        "symb", "rt_size", *_WINDOW_BOUNDS, "similarity"
    )


def multi_grain_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the minute bars to several coarser intervals and run the search on each."""
    keys = ("symb", "grain_minutes")
    bars = materialize(
        coarse_prices(read_table(spark, data_dir, "minute_bars"), COMPARED_GRAINS)
    )
    return best_self_match(Series.from_bars(bars, keys)).select(
        *keys, *_WINDOW_BOUNDS, "similarity"
    )


def returns_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match on bar-to-bar returns, so that a shared trend alone does not score high."""
    series = inputs.minute_series(spark, data_dir)
    matches = best_self_match(series, measure=scoring.best_by_returns)
    return matches.select("symb", *_WINDOW_BOUNDS, "similarity")


def rank_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match by Spearman rank correlation, which is robust to price outliers."""
    series = inputs.minute_series(spark, data_dir)
    matches = best_self_match(series, measure=scoring.best_by_spearman)
    return matches.select("symb", *_WINDOW_BOUNDS, "similarity")


def kendall_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the historical window with the highest Kendall rank correlation to the latest bars."""
    series = inputs.minute_series(spark, data_dir)
    matches = best_self_match(series, measure=scoring.best_by_kendall)
    return matches.select("symb", *_WINDOW_BOUNDS, "similarity")


def mirror_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the historical window most negatively correlated with each symbol's latest bars."""
    series = inputs.minute_series(spark, data_dir)
    matches = best_self_match(series, measure=scoring.best_by_mirror)
    return matches.select("symb", *_WINDOW_BOUNDS, "correlation")


def price_volume_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the historical window most similar to the latest bars in both price and volume."""
    volume = coalesce(col("volume").cast("double"), lit(0.0))
    bars = inputs.minute_bars(spark, data_dir).withColumn("volume", volume)
    matches = best_self_match(
        Series.from_bars(bars, fields=("ts", "price", "volume")),
        measure=scoring.best_by_price_and_volume,
        compared=("price", "volume"),
    )
    return matches.select(
        "symb", *_WINDOW_BOUNDS, "price_similarity", "volume_similarity", "similarity"
    )


def warped_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest historical window using banded dynamic time warping (DTW)."""
    measure = partial(scoring.best_by_warping, band=WARP_BAND)
    matches = best_self_match(inputs.minute_series(spark, data_dir), measure=measure)
    return matches.select("symb", *_WINDOW_BOUNDS, "warp_cost")


def approx_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an approximate best match for each symbol without normalizing every window."""
    return approx_best_matches(read_table(spark, data_dir, "minute_bars"))


def requested_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run analysts' search requests, each with its own symbol, as-of time and window sizes."""
    requests = read_table(spark, data_dir, "search_requests")
    return process_requests(
        inputs.minute_series(spark, data_dir, symbols=requests), requests
    )


def approx_similarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each symbol's window similarity scores."""
    return significance.similarity_quantiles(inputs.minute_series(spark, data_dir))


def match_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the statistical significance of each symbol's best match."""
    return significance.match_significance(inputs.minute_series(spark, data_dir))
