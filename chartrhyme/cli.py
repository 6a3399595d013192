"""Command-line interface for the streaming service, replays, one-off reports and other jobs."""

import argparse
import inspect
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from chartrhyme.defaults import BATCH_SECONDS, LIVE_TOPICS, RT_SIZE
from chartrhyme.functions.clock import is_on_day
from chartrhyme.operators.bars import clean_bars, minute_prices
from chartrhyme.operators.history import read_history
from chartrhyme.operators.index import WindowIndex
from chartrhyme.operators.messages import POOLED_RECORD_ID
from chartrhyme.operators.nightly import MinuteArchive
from chartrhyme.plans.inputs import output_folder, stream_folder
from chartrhyme.plans.registry import JOBS
from chartrhyme.session import session_builder
from chartrhyme.sources.catalog import SCHEMAS, read_table
from chartrhyme.sources.folders import child_names
from chartrhyme.sources.report_csv import ReportFolder
from chartrhyme.sources.search_index import SearchIndex
from chartrhyme.streaming.feed import Feed
from chartrhyme.streaming.kafka import kafka_feed
from chartrhyme.streaming.replay import Replay
from chartrhyme.streaming.service import LiveOptions, MatchService, report_backlog


def _int_at_least(minimum: int) -> Callable[[str], int]:
    def number(text: str) -> int:
        if int(text) < minimum:
            raise argparse.ArgumentTypeError(f"must be at least {minimum}")
        return int(text)

    return number


def _parse_names(text: str) -> tuple[str, ...]:
    return tuple(name.strip() for name in text.split(","))


def _add_history_options(
    parser: argparse.ArgumentParser, or_index: bool = False
) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    add = parser.add_argument
    source_group.add_argument(
        "--hist-path", help="wide history: JSON files, or a table named *.parquet"
    )
    if or_index:
        source_group.add_argument(
            "--index-path", help="a window index that was saved before"
        )
    add(
        "--rt-size",
        type=_int_at_least(2),
        default=RT_SIZE,
        help="bars in a snapshot (%(default)s)",
    )
    add(
        "--hist-size",
        type=_int_at_least(2),
        help="take only the latest bars of the history files",
    )


def _add_search_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--names-path", required=True, help="JSON display names, a file or a folder")
    add(
        "--output-dir",
        required=True,
        help="folder for the CSV report and a stream's progress",
    )
    add(
        "--topic",
        type=_parse_names,
        default=LIVE_TOPICS,
        help="topics, separated by commas",
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    _add_history_options(parser, or_index=True)
    add = parser.add_argument
    add(
        "--no-cache",
        action="store_true",
        help="read each batch's buckets of the index anew",
    )
    add(
        "--batch-interval",
        type=_int_at_least(1),
        default=BATCH_SECONDS,
        help="seconds (%(default)s)",
    )
    add(
        "--search-index",
        nargs=2,
        metavar=("URL", "NAME"),
        help="report there instead of as CSV",
    )


def _add_archive_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--messages", required=True, help="Parquet archive of the topic's records"
    )


def _read_archive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(SCHEMAS["snapshot_messages"]).parquet(args.messages)


@contextmanager
def _open_service(
    spark: SparkSession, args: argparse.Namespace, folder: str
) -> Iterator[Callable[[Feed], StreamingQuery]]:
    options = LiveOptions(args.topic, args.rt_size, args.batch_interval)
    if args.index_path:
        service = MatchService.from_index(
            spark, args.index_path, args.names_path, options
        )
    else:
        paths = args.hist_path, args.names_path
        service = MatchService.from_files(spark, *paths, options, args.hist_size)
    sink = (
        SearchIndex(*args.search_index)
        if args.search_index
        else ReportFolder(spark, folder)
    )
    with nullcontext(service) if args.no_cache else service.held() as active_service:
        yield lambda feed: active_service.start(feed, sink, folder)


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    poll_seconds = args.poll_interval or args.batch_interval
    feed = kafka_feed(
        spark,
        args.kafka_bootstrap_servers,
        args.topic,
        args.kafka_group_id,
        poll_seconds,
    )
    with _open_service(spark, args, args.output_dir) as start_query:
        start_query(feed).awaitTermination()


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    folder = stream_folder(spark, args.output_dir)
    with _open_service(spark, args, folder) as start_query:
        replay = Replay(
            _read_archive(spark, args),
            POOLED_RECORD_ID,
            "arrived_at",
            folder,
            deliveries=1,
        )
        replay.run(start_query)


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    folder = output_folder(spark, args.output_dir)
    WindowIndex.build(
        read_history(spark, args.hist_path, args.hist_size), folder, args.rt_size
    )


def _report_backlog(spark: SparkSession, args: argparse.Namespace) -> None:
    paths = args.hist_path, args.names_path, args.output_dir
    options = LiveOptions(args.topic, args.rt_size)
    report_backlog(_read_archive(spark, args), *paths, options, args.hist_size)


def _load_nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    if not child_names(spark, args.archive_dir):
        bars = clean_bars(read_table(spark, args.data_dir, "minute_bars"))
        MinuteArchive.create(bars, args.name, args.archive_dir, buckets=args.buckets)
    ticks = read_table(spark, args.data_dir, "ticks").filter(
        is_on_day(col("ts"), args.date)
    )
    MinuteArchive(spark, args.name, args.archive_dir).load(
        args.date, minute_prices(ticks)
    )


def _rebucket(spark: SparkSession, args: argparse.Namespace) -> None:
    archive = MinuteArchive(spark, args.name, args.archive_dir)
    archive.rebucketed(args.new_name, args.output_dir, args.buckets)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    folder = output_folder(spark, args.output_dir)
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    options = {"output_dir": f"{folder}/stored"} if accepts_output_dir else {}
    job(spark, args.data_dir, **options).write.parquet(f"{folder}/result")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets `action` to its handler function."""
    parser = argparse.ArgumentParser(prog="chartrhyme", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    serve = commands.add_parser(
        "serve", help="report every batch of a live Kafka topic"
    )
    serve.set_defaults(action=_serve)
    _add_search_options(serve)
    _add_stream_options(serve)
    serve.add_argument("--kafka-bootstrap-servers", required=True, metavar="HOST:PORT")
    serve.add_argument("--kafka-group-id")
    serve.add_argument(
        "--poll-interval", type=_int_at_least(1), help="seconds (the batch interval)"
    )

    replay = commands.add_parser(
        "replay", help="report every batch of an archived topic"
    )
    replay.set_defaults(action=_replay)
    _add_search_options(replay)
    _add_stream_options(replay)
    _add_archive_option(replay)

    report = commands.add_parser(
        "report", help="report each symbol's newest archived snapshot"
    )
    report.set_defaults(action=_report_backlog)
    _add_history_options(report)
    _add_search_options(report)
    _add_archive_option(report)

    index = commands.add_parser(
        "index", help="save a window index for `serve` and `replay`"
    )
    index.set_defaults(action=_index)
    _add_history_options(index)
    index.add_argument("--output-dir", required=True, help="new folder for the index")

    nightly = commands.add_parser(
        "nightly", help="archive a day's trades and match them"
    )
    nightly.set_defaults(action=_load_nightly)
    nightly.add_argument("date", type=date.fromisoformat, help="the day of the trades")
    nightly.add_argument("--data-dir", required=True, help="folder of the input tables")
    nightly.add_argument(
        "--archive-dir", required=True, help="filled with the minute bars if new"
    )
    nightly.add_argument(
        "--name", default="minutes", help="start of the table names (%(default)s)"
    )
    nightly.add_argument(
        "--buckets", type=_int_at_least(1), help="tasks that search a new archive"
    )

    rebucket = commands.add_parser(
        "rebucket", help="copy a nightly archive into other buckets"
    )
    rebucket.set_defaults(action=_rebucket)
    rebucket.add_argument(
        "--archive-dir", required=True, help="the archive, which is not changed"
    )
    rebucket.add_argument(
        "--name", default="minutes", help="its tables' prefix (%(default)s)"
    )
    rebucket.add_argument("--output-dir", required=True, help="new folder for the copy")
    rebucket.add_argument(
        "--new-name", required=True, help="start of the copy's table names"
    )
    rebucket.add_argument(
        "--buckets", type=_int_at_least(1), required=True, help="tasks of a search"
    )

    summaries = (
        f"  {name:29}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    run = commands.add_parser(
        "run",
        help="run a job on the input tables",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run.set_defaults(action=_run_job)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("--data-dir", required=True, help="folder of the input tables")
    run.add_argument(
        "--output-dir", required=True, help="new folder for the job's output"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    args.action(session_builder().getOrCreate(), args)
