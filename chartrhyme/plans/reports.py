"""Jobs that produce the side-by-side report, and views of the live service's matches."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chartrhyme.defaults import RT_SIZE
from chartrhyme.functions.columns import is_finite
from chartrhyme.operators import messages, report
from chartrhyme.operators.adjustment import raw_and_adjusted_matches
from chartrhyme.operators.bars import minute_prices
from chartrhyme.operators.index import WindowIndex
from chartrhyme.operators.nightly import MinuteArchive
from chartrhyme.operators.probes import (
    match_in_index,
    match_snapshots,
    past_only_matches,
)
from chartrhyme.operators.series import Series
from chartrhyme.operators.windows import latest_bars
from chartrhyme.plans import inputs
from chartrhyme.sources.catalog import read_table
from chartrhyme.sources.documents import ReportDocuments
from chartrhyme.sources.report_csv import ReportFolder, read_report, write_report
from chartrhyme.sources.scratch import materialize
from chartrhyme.sources.stored import bucket_count
from chartrhyme.streaming.service import report_backlog


def batch_match_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the full message backlog in one batch, from JSON files to a CSV report."""
    output_path = inputs.output_folder(spark, output_dir)
    report_backlog(
        read_table(spark, data_dir, "snapshot_messages"),
        hist_path=inputs.history_folder(spark, data_dir),
        names_path=inputs.names_folder(spark, data_dir),
        output_dir=output_path,
    )
    return read_report(spark, output_path)


def minute_match_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match the latest minute bars built from ticks against the archive and write a CSV report."""
    output_path = inputs.output_folder(spark, output_dir)
    live_bars = minute_prices(read_table(spark, data_dir, "ticks"))
    snapshots = materialize(latest_bars(live_bars, RT_SIZE, min_count=RT_SIZE))
    blocks = inputs.minute_series(spark, data_dir).window_blocks(RT_SIZE)
    write_report(
        report.match_report(blocks, snapshots, inputs.names(spark, data_dir)),
        output_path,
    )
    return read_report(spark, output_path, "timestamp_ntz")


def nightly_archive_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Load each day's trades into the archive's catalog tables and match end-of-day snapshots.

    `name` is the table name prefix. If omitted, a unique prefix is generated for this run.
    """
    output_path = inputs.output_folder(spark, output_dir)
    name = name or f"minutes_{uuid.uuid4().hex}"
    archive = MinuteArchive.create(
        inputs.minute_bars(spark, data_dir), name, output_path
    )
    new_bars = materialize(minute_prices(read_table(spark, data_dir, "ticks")))
    for (day,) in sorted(new_bars.select(col("ts").cast("date")).distinct().collect()):
        archive.load(day, new_bars)
    matches = archive.matches.read()
    return matches.select(
        "symb", "trade_date", *matches.drop("symb", "trade_date").columns
    )


def supplier_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match report for each supplier's daily maximum line item price, in cents."""
    line_items = read_table(spark, data_dir, "lineitem").filter(
        is_finite(col("l_extendedprice"))
    )
    by_supplier_day = line_items.dropna(subset=["l_suppkey", "l_shipdate"]).groupBy(
        col("l_suppkey").cast("string").alias("symb"),
        col("l_shipdate").cast("date").alias("ts"),
    )
    bars = by_supplier_day.agg(F.round(F.max("l_extendedprice") * 100).alias("price"))
    names = read_table(spark, data_dir, "supplier").select(
        col("s_suppkey").cast("string").alias("symb"), col("s_name").alias("name")
    )
    return report.own_past_report(Series.from_bars(bars), names)


def report_documents_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the service's CSV batches and upsert them into the dashboard's keyed table.

    The newer half is loaded first, so that the dashboard is current as early as possible.
    """
    output_path = inputs.output_folder(spark, output_dir)
    reports = ReportFolder(spark, f"{output_path}/reports")
    report_df = report.match_report(
        inputs.daily_blocks(spark, data_dir),
        inputs.batch_snapshots(spark, data_dir),
        inputs.names(spark, data_dir),
        batch=["batch_start"],
    )
    reports.publish(report_df, replaced=reports.read(), trigger=0)
    documents = ReportDocuments(
        spark, f"{output_path}/documents", bucket_count(reports.read())
    )
    batch_dirs = reports.batch_folders()
    midpoint = len(batch_dirs) // 2
    for dirs_to_load in (batch_dirs[midpoint:], batch_dirs[:midpoint]):
        documents.load(reports.read(dirs_to_load))
    return documents.read()


def snapshot_replay_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the window index, then replay all received snapshots against it."""
    history = inputs.daily_history(spark, data_dir)
    index = WindowIndex.build(history, inputs.output_folder(spark, output_dir))
    snapshots = materialize(inputs.snapshots(spark, data_dir))
    return match_in_index(index, snapshots, messages.SNAPSHOT_ID, how="left").select(
        *messages.SNAPSHOT_ID,
        "symb",
        "last_label",
        "start_idx",
        col("start_ts").alias("start_label"),
        col("end_ts").alias("end_label"),
        "similarity",
    )


def past_only_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's best match with the best one that ends before its snapshot starts."""
    blocks = inputs.daily_blocks(spark, data_dir)
    return past_only_matches(blocks, inputs.latest_snapshots(spark, data_dir))


def split_adjusted_match(
    spark: SparkSession, data_dir: str, as_of: date = inputs.PRICE_BASIS_DAY
) -> DataFrame:
    """Compare matches on raw prices with matches on split- and dividend-adjusted prices."""
    return raw_and_adjusted_matches(
        inputs.daily_history(spark, data_dir),
        inputs.latest_snapshots(spark, data_dir),
        inputs.price_steps(spark, data_dir, as_of),
    )


def match_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten symbols in each batch by best-match similarity."""
    snapshots = inputs.batch_snapshots(spark, data_dir)
    matches = match_snapshots(
        inputs.daily_blocks(spark, data_dir), snapshots, ["batch_start"]
    )
    versioned = report.with_version(
        matches.drop("live", "past"), snapshots, ["batch_start"]
    )
    return report.leaderboard(materialize(versioned), inputs.names(spark, data_dir))


def match_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each symbol's match tracks the same historical period across batches."""
    blocks = inputs.daily_blocks(spark, data_dir)
    snapshots = inputs.batch_snapshots(spark, data_dir)
    return report.drift(match_snapshots(blocks, snapshots, ["batch_start"]))
