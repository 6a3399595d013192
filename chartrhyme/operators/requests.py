"""Process a batch of search requests, each with its own symbol, as-of time and sizes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lag,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from chartrhyme.defaults import HIST_SIZE, RT_SIZE
from chartrhyme.functions.columns import score_sort_order, array_slice
from chartrhyme.operators.probes import probe_blocks
from chartrhyme.operators.series import Series
from chartrhyme.operators.skew import (
    grid_join,
    lookup_join,
    repartition_small_input,
    top_per_key,
)
from chartrhyme.sources.scratch import materialize

_QUERY_KEYS = ("symb", "as_of", "rt_size", "hist_size")
_SECTION_KEYS = ("symb", "reach", "section")
_MIN_REACH = 256
_BLOCK_CELL_SIZE = (1024, 1)


def process_requests(
    series: Series,
    requests: DataFrame,
    rt_size: int = RT_SIZE,
    hist_size: int = HIST_SIZE,
) -> DataFrame:
    """Return each request's `status` and best window, using the size arguments as defaults.

    The snapshot is the last `rt_size` bars at or before `as_of`, and the history is up to
    `hist_size` bars before the snapshot. Identical queries are deduplicated before searching.
    """
    with_defaults = requests.fillna({"rt_size": rt_size, "hist_size": hist_size})
    is_valid = (
        col("symb").isNotNull()
        & col("as_of").isNotNull()
        & col("rt_size").between(2, col("hist_size"))
    )
    matches = _best_windows(
        series, with_defaults.filter(is_valid).select(*_QUERY_KEYS).distinct()
    )
    status = (
        when(~is_valid, "invalid")
        .when(col("similarity").isNull(), "no_match")
        .otherwise("matched")
    )
    return lookup_join(with_defaults, matches, _QUERY_KEYS, "left").select(
        "request_id", status.alias("status"), "start_ts", "end_ts", "similarity"
    )


def _best_windows(series: Series, queries: DataFrame) -> DataFrame:
    """Find each query's best window, splitting the series into sections per snapshot size bucket.

    A section contains the windows of up to `reach` bars that end within one index range. Only the
    sections that a query needs are built, so a long snapshot adds no cost to other queries.
    """
    blocks = materialize(series.blocks(after=1))
    block_size = series.block_size
    size_bucket = f"shiftleft(1L, int(ceil(log2(greatest(rt_size, {_MIN_REACH})))))"
    snapshot_ranges = _with_last_bar(
        materialize(queries), blocks, block_size
    ).selectExpr(
        *_QUERY_KEYS, "stop - rt_size AS start", "stop", f"{size_bucket} AS reach"
    )
    snapshots = _with_bars(
        snapshot_ranges.filter("start >= rt_size"), blocks, block_size, "price"
    )

    span = f"greatest(reach, {block_size})"
    first_end = "(greatest(start - hist_size, 0) + rt_size - 1)"
    last_end = "(start - 1)"
    section_expr = (
        f"explode(sequence({first_end} div {span}, {last_end} div {span})) AS section"
    )
    probes = materialize(
        snapshots.selectExpr("*", section_expr).selectExpr(
            *_QUERY_KEYS,
            *_SECTION_KEYS[1:],
            "price AS shape",
            f"greatest({first_end}, section * {span}) - rt_size + 1 AS first",
            f"least(start, (section + 1) * {span}) - rt_size AS last",
        )
    )
    section_ranges = probes.groupBy(*_SECTION_KEYS).agg(
        F.min("first").alias("start"), F.max(col("last") + col("rt_size")).alias("stop")
    )
    sections = _with_bars(section_ranges, blocks, block_size, "ts", "price")
    sections = repartition_small_input(
        materialize(sections.withColumnRenamed("start", "first_idx"))
    )

    def to_offsets(bound: str) -> Column:
        return transform(f"probes.{bound}", lambda idx: idx - col("first_idx"))

    matches = probe_blocks(
        sections, probes, _SECTION_KEYS, (to_offsets("first"), to_offsets("last"))
    )
    return top_per_key(matches, _QUERY_KEYS, score_sort_order("start_idx"))


def _with_last_bar(queries: DataFrame, blocks: DataFrame, block_size: int) -> DataFrame:
    """Add `stop`, the number of bars at or before `as_of`, dropping queries that have none.

    The as-of lookup runs as an equi-join: each query is checked against the blocks that start on
    its date and the block preceding them. Each symbol's window partition has one row per date
    with a block or a query.
    """
    period_exprs = "ts[0] AS since", f"get(ts, {block_size}) AS until"
    periods = blocks.selectExpr("symb", "block", *period_exprs)
    dated_queries = queries.withColumn("day", col("as_of").cast("date"))
    block_starts = periods.selectExpr("symb", "date(since) AS day", "block")
    by_day = block_starts.union(dated_queries.select("symb", "day", lit(0))).groupBy(
        "symb", "day"
    )
    day_window = Window.partitionBy("symb").orderBy("day")
    block_ranges = (
        by_day.agg(F.max("block").alias("block"))
        .withColumn("last", F.max("block").over(day_window))
        .select(
            "symb",
            "day",
            "last",
            lag("last", default=0).over(day_window).alias("first"),
        )
    )
    candidates = lookup_join(dated_queries, block_ranges, ["symb", "day"])
    candidates = candidates.select(
        *_QUERY_KEYS, explode(sequence("first", "last")).alias("block")
    )
    is_in_period = "since <= as_of AND (until IS NULL OR as_of < until)"
    matched = candidates.join(periods, ["symb", "block"]).filter(is_in_period)
    joined = grid_join(
        materialize(matched), blocks.drop("price"), ["symb", "block"], _BLOCK_CELL_SIZE
    )
    return joined.selectExpr(
        *_QUERY_KEYS, "first_idx + size(filter(ts, t -> t <= as_of)) AS stop"
    )


def _with_bars(
    ranges: DataFrame, blocks: DataFrame, block_size: int, *fields: str
) -> DataFrame:
    """Add one array per field with the bars in `[start, stop)` for each distinct row."""
    block_expr = f"explode(sequence(start div {block_size}, (stop - 1) div {block_size})) AS block"
    exploded = materialize(ranges.selectExpr("*", block_expr))
    offset = "greatest(start - first_idx, 0)"
    count = f"least(stop - first_idx, {block_size}) - {offset}"
    chunk = struct(
        "block", *(array_slice(name, offset, count).alias(name) for name in fields)
    )
    grouped = grid_join(exploded, blocks, ["symb", "block"], _BLOCK_CELL_SIZE).groupBy(
        *ranges.columns
    )
    collected = grouped.agg(sort_array(collect_list(chunk)).alias("pieces"))
    return collected.selectExpr(
        *ranges.columns, *(f"flatten(pieces.{n}) AS {n}" for n in fields)
    )
