"""Jobs that compare symbols with each other and with user-drawn chart patterns."""

from pyspark.sql import DataFrame, SparkSession

from chartrhyme.operators import (
    comovement,
    neighbours,
    patterns,
    probes,
    search,
    watchlists,
)
from chartrhyme.operators.bars import clean_bars
from chartrhyme.operators.series import Series
from chartrhyme.plans import inputs
from chartrhyme.sources.catalog import read_table
from chartrhyme.sources.scratch import materialize


def _load_watchlist_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the watchlist entries and the minute bars filtered to their symbols."""
    members = materialize(
        watchlists.list_members(read_table(spark, data_dir, "watchlists"))
    )
    raw_bars = read_table(spark, data_dir, "minute_bars")
    return members, clean_bars(watchlists.filter_symbols(raw_bars, members))


def watchlist_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search only watchlist symbols, and rank them within each list by self-match similarity."""
    members, bars = _load_watchlist_inputs(spark, data_dir)
    return watchlists.rank_lists(Series.from_bars(bars), members)


def cross_symbol_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's best match in the history of the other symbols on its watchlist."""
    members, bars = _load_watchlist_inputs(spark, data_dir)
    return watchlists.match_across_list(Series.from_bars(bars), members)


def concurrent_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when two symbols on the same watchlist both resembled their current charts."""
    members, bars = _load_watchlist_inputs(spark, data_dir)
    return watchlists.concurrent_episodes(
        search.similar_episodes(Series.from_bars(bars)), members
    )


def market_analog_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the historical dates when the overall market was most similar to today."""
    blocks = inputs.daily_blocks(spark, data_dir)
    return probes.analog_dates(blocks, inputs.latest_snapshots(spark, data_dir))


def pair_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure co-movement and lead-lag relationships between symbols on the same watchlist."""
    members, bars = _load_watchlist_inputs(spark, data_dir)
    return comovement.lead_lag(bars, comovement.co_listed_pairs(members))


def comoving_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group watchlist symbols into connected components of co-moving pairs."""
    members, bars = _load_watchlist_inputs(spark, data_dir)
    lags = comovement.lead_lag(bars, comovement.co_listed_pairs(members))
    return comovement.comoving_groups(members.select("symb").distinct(), lags)


def pattern_history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 symbols whose history best matches each chart pattern, with the match times."""
    chart_patterns = read_table(spark, data_dir, "chart_patterns")
    return patterns.scan_history(inputs.minute_series(spark, data_dir), chart_patterns)


def pattern_live_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each symbol's current chart with the most similar chart pattern."""
    chart_patterns = read_table(spark, data_dir, "chart_patterns")
    return patterns.screen_snapshots(
        inputs.latest_snapshots(spark, data_dir), chart_patterns
    )


def approx_market_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each current chart's approximate nearest neighbour in all other symbols' history."""
    return neighbours.market_matches(inputs.minute_series(spark, data_dir))


def approx_live_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each symbol, find the five other symbols with the most similar current charts."""
    return neighbours.lookalikes(inputs.latest_snapshots(spark, data_dir))
