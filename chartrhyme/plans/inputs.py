"""Loaders for the cleaned inputs shared across jobs."""

from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartrhyme.defaults import RT_SIZE
from chartrhyme.operators import messages
from chartrhyme.operators.adjustment import adjustment_steps
from chartrhyme.operators.bars import clean_bars, clean_ticks, is_valid_record
from chartrhyme.operators.history import HistoryFiles
from chartrhyme.operators.index import WindowIndex
from chartrhyme.operators.names import load_names
from chartrhyme.operators.series import Series
from chartrhyme.operators.skew import repartition_small_input
from chartrhyme.operators.watchlists import filter_symbols
from chartrhyme.sources.archive import restore_files
from chartrhyme.sources.catalog import read_table
from chartrhyme.sources.folders import child_names
from chartrhyme.sources.scratch import materialize, scratch_folder
from chartrhyme.streaming.replay import INBOX, Replay
from chartrhyme.streaming.service import MatchService

PRICE_BASIS_DAY = date(2024, 3, 20)
"""Default as-of date for adjusted prices."""


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new scratch directory.

    The directory must be empty, or the job would pick up a previous run's output and checkpoints.
    """
    if output_dir and child_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    return output_dir or scratch_folder(spark)


def stream_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Like `output_folder`, but also accept a previous replay's directory so it can be resumed."""
    has_replay = output_dir and INBOX in child_names(spark, output_dir)
    return output_dir if has_replay else output_folder(spark, output_dir)


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the archived minute bars."""
    return clean_bars(read_table(spark, data_dir, "minute_bars"))


def minute_series(
    spark: SparkSession, data_dir: str, symbols: DataFrame | None = None
) -> Series:
    """Load the archived minute bars as one series per symbol, optionally filtered to `symbols`."""
    bars = read_table(spark, data_dir, "minute_bars").filter(is_valid_record())
    filtered_bars = bars if symbols is None else filter_symbols(bars, symbols)
    return Series.from_bars(filtered_bars, condense=clean_bars)


def tick_series(spark: SparkSession, data_dir: str, *extra_fields: str) -> Series:
    """Load the trades as one series per symbol, with one data point per trade."""
    ticks = clean_ticks(read_table(spark, data_dir, "ticks"))
    return Series.from_bars(
        ticks, order=("ts", "tick_id"), fields=("ts", "price", *extra_fields)
    )


def daily_history(spark: SparkSession, data_dir: str) -> Series:
    """Load the archived history files as one series per symbol."""
    return HistoryFiles.decode(read_table(spark, data_dir, "history_files")).series()


def daily_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily history as window blocks for searching."""
    return daily_history(spark, data_dir).window_blocks(RT_SIZE, follow=1)


def cached_index(history: Series) -> AbstractContextManager[WindowIndex]:
    """Build a window index of `history`, cached on the executors until the context exits."""
    index_dir = scratch_folder(history.runs.sparkSession)
    return WindowIndex.build(history, index_dir, is_compact=True).held()


def names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the display name of each symbol."""
    return load_names(read_table(spark, data_dir, "name_files"))


def price_steps(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Compute each symbol's historical price adjustments from corporate actions up to `as_of`."""
    return adjustment_steps(read_table(spark, data_dir, "corporate_actions"), as_of)


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all accepted snapshots from the live topic."""
    return messages.accepted_snapshots(read_table(spark, data_dir, "snapshot_messages"))


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the latest snapshot per symbol."""
    return materialize(messages.get_latest_snapshots(snapshots(spark, data_dir)))


def batch_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the latest snapshot per symbol and batch."""
    return materialize(
        messages.get_latest_snapshots(
            snapshots(spark, data_dir), messages.batch_start()
        )
    )


def history_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived history files and return their directory."""
    archive = read_table(spark, data_dir, "history_files")
    return restore_files(archive, f"{scratch_folder(spark)}/history", in_order=False)


def names_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived name files in delivery order and return their directory."""
    archive = read_table(spark, data_dir, "name_files")
    return restore_files(archive, f"{scratch_folder(spark)}/names")


def match_service(spark: SparkSession, data_dir: str) -> MatchService:
    """Create the live match service from the archived history and name files."""
    hist_path = history_folder(spark, data_dir)
    names_path = names_folder(spark, data_dir)
    return MatchService.from_files(spark, hist_path, names_path)


def message_replay(spark: SparkSession, data_dir: str, job_dir: str) -> Replay:
    """Create a replay of the archived live topics for the streaming job in `job_dir`."""
    archive = repartition_small_input(read_table(spark, data_dir, "snapshot_messages"))
    return Replay(archive, messages.POOLED_RECORD_ID, "arrived_at", job_dir)


def tick_replay(spark: SparkSession, data_dir: str, job_dir: str) -> Replay:
    """Create a replay of the archived trades for the streaming job in `job_dir`."""
    return Replay(
        read_table(spark, data_dir, "ticks"), ["tick_id"], "received_at", job_dir
    )
