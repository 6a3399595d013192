"""Jobs that load the JSON feeds and check them for consistency."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit

from chartrhyme.defaults import HIST_SIZE
from chartrhyme.operators import messages, quality
from chartrhyme.operators.adjustment import adjusted_bars
from chartrhyme.operators.history import (
    HistoryFiles,
    labelled_bars,
    read_history,
    roll_forward,
)
from chartrhyme.operators.index import WindowIndex
from chartrhyme.operators.names import read_names
from chartrhyme.operators.windows import scaled_snapshot_bars
from chartrhyme.plans import inputs
from chartrhyme.sources.catalog import read_table, write_table
from chartrhyme.sources.scratch import materialize
from chartrhyme.sources.stored import KeyedTable, bucket_count, bucket_of
from chartrhyme.sources.wide_json import read_files


def history_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the JSON history files into a table of numbered bars, quarantining rejected input."""
    output_path = inputs.output_folder(spark, output_dir)
    files = HistoryFiles.decode(
        read_files(spark, inputs.history_folder(spark, data_dir))
    )
    write_table(files.rejects(), output_path, "history_rejects")
    return write_table(labelled_bars(files.series()), output_path, "history_bars")


def history_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every rejected history file, object and price, with its rejection reason."""
    files = HistoryFiles.decode(read_table(spark, data_dir, "history_files"))
    return write_table(
        files.rejects(), inputs.output_folder(spark, output_dir), "history_rejects"
    )


def history_roll_forward(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert live bars into the stored history, and drop bars beyond the retention limit."""
    history = inputs.daily_history(spark, data_dir)
    table = KeyedTable(
        spark,
        inputs.output_folder(spark, output_dir),
        "symb string, label string, price double, origin string",
        ["symb"],
        bucket_of("symb", bucket_count(history.runs)),
    )
    table.replace(labelled_bars(history).withColumn("origin", lit("unchanged")))
    snapshots = materialize(inputs.snapshots(spark, data_dir))
    over_limit = history.runs.filter(col("length") > HIST_SIZE)
    affected_symbols = materialize(
        snapshots.select("symb").union(over_limit.select("symb")).distinct()
    )
    stored_bars = table.read(table.parts_of(affected_symbols)).join(
        affected_symbols, "symb", "semi"
    )
    table.upsert(roll_forward(stored_bars, snapshots))
    return table.read()


def split_adjusted_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = inputs.PRICE_BASIS_DAY,
) -> DataFrame:
    """Write the history with split- and dividend-adjusted prices alongside the raw prices."""
    output_path = inputs.output_folder(spark, output_dir)
    history = inputs.daily_history(spark, data_dir)
    adjustments = inputs.price_steps(spark, data_dir, as_of)
    return write_table(
        adjusted_bars(history, adjustments), output_path, "adjusted_history"
    )


def window_index_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale and store every window of the history files, and summarise the stored index."""
    history = read_history(spark, inputs.history_folder(spark, data_dir))
    index = WindowIndex.build(history, inputs.output_folder(spark, output_dir))
    windows = index.windows().drop("bars")
    return windows.withColumnsRenamed(
        {"start_ts": "start_label", "end_ts": "end_label"}
    )


def symbol_names_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one display name per symbol from the JSON name files."""
    return read_names(spark, inputs.names_folder(spark, data_dir))


def snapshot_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every object in the live messages, marking it accepted or with a reject reason."""
    records = messages.deduplicate_records(
        read_table(spark, data_dir, "snapshot_messages")
    )
    return messages.validate(records).select(
        *messages.SNAPSHOT_ID, "symb", array_size("ts").alias("bar_count"), "verdict"
    )


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars of each symbol's latest live snapshot, with raw and scaled prices."""
    bars = scaled_snapshot_bars(
        messages.get_latest_snapshots(inputs.snapshots(spark, data_dir))
    )
    return bars.select("symb", "pos", col("ts").alias("label"), "price", "scaled")


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which symbols are searchable, and which are missing history, live data or a name."""
    return quality.symbol_coverage(
        inputs.daily_history(spark, data_dir),
        inputs.snapshots(spark, data_dir),
        inputs.names(spark, data_dir),
    )


def live_history_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose price differs between the live snapshots and the loaded history."""
    history = inputs.daily_history(spark, data_dir)
    return quality.price_mismatches(history, inputs.snapshots(spark, data_dir))


def history_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find history bars with a price change of 10% or more, which may indicate a split or typo."""
    return quality.price_jumps(inputs.daily_history(spark, data_dir))


def message_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offsets in the message archive before it is used for a replay.

    Older records are archived without payloads, but share an offset sequence with recent ones.
    """
    archived = read_table(spark, data_dir, "archived_records")
    recent = read_table(spark, data_dir, "snapshot_messages").select(*archived.columns)
    return quality.offset_gaps(archived.union(recent))
