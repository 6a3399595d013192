"""Jobs that build, correct, validate and export bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode

from chartrhyme.defaults import HIST_SIZE, RT_SIZE
from chartrhyme.functions.clock import epoch_day, is_on_day
from chartrhyme.functions.columns import array_first, array_last
from chartrhyme.operators import corrections, frames, outages, outcomes, quality
from chartrhyme.operators.bars import (
    clean_ticks,
    is_valid_record,
    last_prices,
    minute_prices,
    resample,
)
from chartrhyme.operators.calendar import fill_gaps, session_coverage
from chartrhyme.operators.export import read_exported, encode_wide_json
from chartrhyme.operators.index import WindowIndex
from chartrhyme.operators.summaries import FeedSummaries
from chartrhyme.operators.windows import (
    latest_bars,
    scaled_snapshot_bars,
    sliding_windows,
)
from chartrhyme.plans import inputs
from chartrhyme.sources.catalog import read_table, write_table
from chartrhyme.sources.scratch import materialize
from chartrhyme.sources.stored import KeyedTable


def resampled_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resample trades into a table of minute, hourly and daily bars."""
    bars = resample(read_table(spark, data_dir, "ticks"))
    return write_table(bars, inputs.output_folder(spark, output_dir), "resampled_bars")


def snapshot_message_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each symbol's latest minute bars as a live message, and return the messages."""
    path = f"{inputs.output_folder(spark, output_dir)}/messages"
    bars = minute_prices(read_table(spark, data_dir, "ticks"))
    encode_wide_json(bars, RT_SIZE, min_count=RT_SIZE).write.text(path)
    return read_exported(spark, path).select(
        "symb",
        array_first("ts").alias("first_label"),
        array_last("ts").alias("last_label"),
        array_last("price").alias("last_price"),
        "payload",
    )


def history_file_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each symbol's latest minute bars as history files, and return the exported bars."""
    path = f"{inputs.output_folder(spark, output_dir)}/history"
    encode_wide_json(
        last_prices(inputs.minute_bars(spark, data_dir), 60), HIST_SIZE
    ).write.text(path)
    bars = read_exported(spark, path).select(
        "*", posexplode("ts").alias("pos", "label")
    )
    return bars.selectExpr(
        "symb", "label", "price[pos] AS price", "bigint(pos) AS bar_idx"
    )


def bar_corrections_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the minute bars and upsert late-arriving corrections, quarantining invalid ones."""
    output_path = inputs.output_folder(spark, output_dir)
    table = KeyedTable(
        spark,
        f"{output_path}/bars",
        "symb string, ts timestamp_ntz, price double, volume long, origin string",
        ["symb", "ts"],
        epoch_day(col("ts")),
    )
    table.replace(
        inputs.minute_bars(spark, data_dir).withColumn("origin", lit("loaded"))
    )
    raw_corrections = read_table(spark, data_dir, "bar_corrections")
    write_table(
        corrections.unusable_corrections(raw_corrections),
        output_path,
        "unusable_corrections",
    )
    final_corrections = materialize(corrections.deciding_corrections(raw_corrections))
    table.upsert(
        corrections.upserted_bars(table.read(), final_corrections),
        delete=final_corrections,
    )
    return table.read()


def window_index_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the minute bars, apply corrections to the index, and return the changed windows."""
    output_path = inputs.output_folder(spark, output_dir)
    index = WindowIndex.build(inputs.minute_series(spark, data_dir), output_path)
    raw_corrections = read_table(spark, data_dir, "bar_corrections")
    return index.refresh(corrections.deciding_corrections(raw_corrections))


def trailing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest minute bars as its snapshot, with a count of earlier bars."""
    bars = inputs.minute_bars(spark, data_dir)
    history_counts = bars.groupBy("symb").agg(
        (count("*") - RT_SIZE).alias("history_bars")
    )
    snapshots = latest_bars(bars, RT_SIZE, min_count=RT_SIZE).join(
        history_counts, "symb"
    )
    scaled_bars = scaled_snapshot_bars(snapshots)
    return scaled_bars.select("symb", "pos", "ts", "price", "scaled", "history_bars")


def tick_window_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum price and price range of every sliding window of trades."""
    windows = sliding_windows(inputs.tick_series(spark, data_dir, "tick_id"))
    return windows.select(
        "symb", "start_idx", "start_tick_id", "start_ts", "end_ts", "lo", "span"
    )


def trailing_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's trailing five-minute volume-weighted average price at every trade."""
    ticks = clean_ticks(read_table(spark, data_dir, "ticks"), "volume")
    return frames.trailing_vwap(materialize(ticks))


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trade with its symbol's price one and five minutes later."""
    ticks = materialize(clean_ticks(read_table(spark, data_dir, "ticks")))
    return outcomes.trade_markouts(
        ticks, read_table(spark, data_dir, "trading_sessions")
    )


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report chart staleness and the subsequent price movement for each search request."""
    bars = materialize(inputs.minute_bars(spark, data_dir).drop("volume"))
    return outcomes.request_outcomes(
        read_table(spark, data_dir, "search_requests"), bars
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in a trading session when the feed had no data for half of its symbols."""
    sessions = read_table(spark, data_dir, "trading_sessions")
    return outages.feed_outages(read_table(spark, data_dir, "ticks"), sessions)


def session_bar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the minutes covered by bars and find the longest gap, per symbol and session."""
    bars = read_table(spark, data_dir, "minute_bars").filter(is_valid_record())
    return session_coverage(bars, read_table(spark, data_dir, "trading_sessions"))


def gap_filled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all symbols to session minutes, forward-filling prices for minutes without trades."""
    sessions = read_table(spark, data_dir, "trading_sessions")
    return fill_gaps(inputs.minute_series(spark, data_dir), sessions)


def approx_feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trade feed's active symbol count and delivery delays per five-minute window."""
    return quality.feed_delays(read_table(spark, data_dir, "ticks"))


def _feed_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> FeedSummaries:
    """Backfill trade feed summaries for earlier days, then add the latest day incrementally."""
    summaries = FeedSummaries(spark, inputs.output_folder(spark, output_dir))
    ticks = read_table(spark, data_dir, "ticks")
    received_at = col("received_at")
    if latest_date := ticks.agg(F.max(received_at).cast("date")).first()[0]:
        summaries.add(ticks.filter(~is_on_day(received_at, latest_date)))
        summaries.add(ticks.filter(is_on_day(received_at, latest_date)))
    return summaries


def approx_feed_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build hourly trade feed sketches, and estimate rolling weekly delays and symbol counts."""
    return _feed_summaries(spark, data_dir, output_dir).trends()


def approx_symbol_turnover(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily counts of returning, new and lost symbols from the hourly sketches."""
    return _feed_summaries(spark, data_dir, output_dir).turnover()
