"""Exact substring deduplication using a suffix array sharded by minimizers.

Texts are UTF-8 bytes, and a *window* is a substring of `min_bytes` bytes within one text. A byte is
repeated if it lies in a window that also occurs elsewhere, in the same document or another.

1. Split texts into segments whose windows share an anchor (minimizer). Equal windows have equal
   anchors, so only segments with a recurring anchor can contain a repeat, and only their bytes are
   fetched.
2. Deduplicate texts and segments, so any number of copies becomes one entry in an anchor's bucket.
   If a bucket is still oversized, process its segments recursively as separate texts, with longer
   anchors.
3. Sort each bucket's suffixes and test their longest common prefix (LCP) intervals for left
   diversity with a stack-based scan. This yields every occurrence of every repeat, not only those
   adjacent in the suffix array.

A null or empty text has no bytes. Duplicate rows count as repeats, and every occurrence is removed.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_min,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    expr,
    first,
    flatten,
    get,
    inline,
    left,
    lit,
    min_by,
    nvl,
    rpad,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartrhyme.llm.corpus import (
    broadcast_if_small,
    byte_view,
    let,
    map_slices,
    record_batch,
    store,
    store_result,
    select_texts,
)
from chartrhyme.llm.suffix_array import (
    ID_DIGITS,
    Segment,
    common_prefix,
    cut_segments,
    scan_bucket,
    scan_heads,
)
from chartrhyme.operators.skew import grid_join, lookup_join

MIN_BYTES = 200
BUCKET_SEGMENTS = 500

_ROWS_PER_BATCH = 10_000
_SEGMENT_CELL = (128, 256)
# A segment has one coverage row, so each extra grid cell replicates only a single row.
_CELLS_PER_TASK = 64
_SEGMENT_COLUMNS = ("anchor", "segment_id", "before", "bytes", "periodic")
_POSITION_COLUMNS = ("starts", "ends", "heads")


def _digest(content: Column) -> Column:
    return left(sha2(content, 256), lit(ID_DIGITS))


def _prefix_id(length: Column | int) -> Column:
    return _digest(substring("bytes", 1, length))


def _with_segment_id(segments: DataFrame) -> DataFrame:
    """Add `segment_id`, a hash of each segment's `bytes` and its preceding byte, `before`."""
    content = concat(rpad(F.hex("before"), 2, "-").cast("binary"), "bytes")
    return segments.withColumn("segment_id", unhex(_digest(content)))


def _docs_as_segments(docs: DataFrame) -> DataFrame:
    """Convert each document to a single segment with a copy count of 1."""
    columns = "doc_id", "X'' AS before", "binary(text) AS bytes", "1L AS copies"
    return _with_segment_id(select_texts(docs).selectExpr(*columns))


def _recurring_cuts(parents: DataFrame, min_bytes: int, anchor_bytes: int) -> DataFrame:
    """Return each parent's segment ranges (`cuts`) whose anchor occurs more than once."""

    def segment_batch(batch: pa.RecordBatch) -> list:
        parent_indices, *columns = cut_segments(
            *byte_view(batch["bytes"]), min_bytes, anchor_bytes
        )
        return [
            *batch.select(["segment_id", "copies"]).take(parent_indices).columns,
            *columns,
        ]

    schema = "parent_id binary, copies long, start int, size int, anchor long, periodic boolean"
    cuts = store(
        map_slices(
            parents.select("segment_id", "copies", "bytes"),
            segment_batch,
            schema,
            "bytes",
        )
    )
    occurrence_count = F.sum(col("copies") + col("periodic").cast("int")).alias("times")
    recurring_anchors = (
        cuts.groupBy("anchor").agg(occurrence_count).where("times > 1").select("anchor")
    )
    cuts_agg = collect_set(struct("start", "size", "anchor", "periodic")).alias("cuts")
    return (
        lookup_join(cuts, recurring_anchors, ["anchor"])
        .groupBy("parent_id")
        .agg(cuts_agg)
    )


def _extract_segments(parents: DataFrame, cuts_by_parent: DataFrame) -> DataFrame:
    """Extract the segments listed in `cuts` from each distinct parent, with its total `copies`."""
    distinct_parents = parents.groupBy(col("segment_id").alias("parent_id")).agg(
        first("before").alias("outside"),
        first("bytes").alias("whole"),
        F.sum("copies").alias("copies"),
    )
    exploded = distinct_parents.join(cuts_by_parent, "parent_id").select(
        "*", inline("cuts")
    )
    content_columns = {
        "before": expr("IF(start = 0, outside, substring(whole, start, 1))"),
        "bytes": expr("substring(whole, start + 1, size)"),
    }
    return store(
        _with_segment_id(
            exploded.withColumns(content_columns).drop(
                "outside", "whole", "cuts", "size"
            )
        )
    )


def _deduplicate_segments(segments: DataFrame, *extra_keys: str) -> DataFrame:
    return segments.groupBy(*extra_keys, *_SEGMENT_COLUMNS).agg(
        F.sum("copies").alias("copies")
    )


def _split_by_bucket_size(
    segments: DataFrame, most: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split materialized segments into buckets of at most `most` rows and oversized buckets.

    The second result is None if no bucket is oversized.
    """
    hot_anchors = store(
        segments.groupBy("anchor").count().where(col("count") > most).select("anchor")
    )
    projected = segments.select(*_SEGMENT_COLUMNS, "copies")
    if hot_anchors.isEmpty():
        return projected, None
    hot_anchors = broadcast_if_small(hot_anchors, 2 * ID_DIGITS)
    return projected.join(hot_anchors, "anchor", "left_anti"), projected.join(
        hot_anchors, "anchor", "left_semi"
    )


def _scan_buckets(
    segments: DataFrame,
    scan: Callable[[Sequence[Segment]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `scan` to each anchor's bucket, returning `segment_id` and the columns in `schema`.

    A single shuffle co-locates each bucket for both deduplication and scanning. Buckets are
    range-partitioned by anchor hash, so all tasks get roughly the same number of segments.
    """
    output_schema = StructType.fromDDL(f"segment_id binary, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = (
            [column.to_numpy(False).tolist() for column in b.columns] for b in batches
        )
        buckets = groupby(
            (row for table in tables for row in zip(*table)), lambda row: row[0]
        )
        results = (
            result
            for _, rows in buckets
            for result in scan([Segment(*row[1:]) for row in rows])
        )
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield record_batch(list(zip(*output_rows)), arrow_schema)

    partitioned = segments.withColumn("lot", xxhash64("anchor")).repartitionByRange(
        "lot"
    )
    buckets = (
        _deduplicate_segments(partitioned, "lot")
        .drop("lot")
        .sortWithinPartitions("anchor")
    )
    return buckets.mapInArrow(scan_partition, output_schema)


def _find_repeat_coverage(
    parents: DataFrame, min_bytes: int, slack: int, bucket_segments: int
) -> DataFrame:
    """Return the `segment_id`, repeated `spans` and `heads` of each parent containing a repeat.

    Anchors are `slack` bytes shorter than a window. With zero slack, a bucket holds only one
    distinct window.
    """
    spark = parents.sparkSession
    find_cuts = partial(_recurring_cuts, parents, min_bytes, min_bytes - slack)
    segments = _extract_segments(parents, store_result(spark, find_cuts))
    (small_buckets, large_buckets), oversized = (
        _split_by_bucket_size(segments, bucket_segments),
        None,
    )
    if large_buckets is not None:
        deduplicated = store(_deduplicate_segments(large_buckets))
        if slack > 0:
            deduplicated, oversized = _split_by_bucket_size(
                deduplicated, bucket_segments
            )
        small_buckets = small_buckets.union(deduplicated)

    schema = ", ".join(f"{name} array<int>" for name in _POSITION_COLUMNS)
    coverage = _scan_buckets(
        small_buckets, partial(scan_bucket, window=min_bytes), schema
    )
    if oversized is not None:
        recurse = partial(
            _find_repeat_coverage, oversized, min_bytes, slack // 6, bucket_segments
        )
        oversized_coverage = store_result(spark, recurse)
        coverage = coverage.union(
            oversized_coverage.select("segment_id", "spans.start", "spans.end", "heads")
        )
    return _map_coverage_to_parents(segments, store(coverage))


def _map_coverage_to_parents(segments: DataFrame, coverage: DataFrame) -> DataFrame:
    """Map coverage to parent offsets for every segment occurrence, and merge contiguous spans."""
    occurrences = segments.select("parent_id", "start", "segment_id")
    joined = grid_join(
        occurrences, coverage, ["segment_id"], _SEGMENT_CELL, _CELLS_PER_TASK
    )

    def collect_sorted_offsets(name: str) -> Column:
        parent_offsets = transform(name, lambda offset: offset + col("start"))
        return sort_array(flatten(collect_list(parent_offsets))).alias(name)

    by_parent = joined.groupBy(col("parent_id").alias("segment_id")).agg(
        *map(collect_sorted_offsets, _POSITION_COLUMNS)
    )
    spans = let(
        struct("starts", "ends"),
        lambda bounds: _merge_ranges(bounds.starts, bounds.ends),
    )
    return by_parent.select("segment_id", spans.alias("spans"), "heads")


def _with_pivot_depth(suffixes: DataFrame) -> DataFrame:
    """Add `depth`, the LCP length between each suffix and its bucket's pseudo-random pivot."""

    @arrow_udf("int")
    def lcp_length(suffix: pa.Array, pivot: pa.Array) -> pa.Array:
        return pa.array(
            map(common_prefix, suffix.to_pylist(), pivot.to_pylist()), pa.int32()
        )

    pivots = suffixes.groupBy("anchor").agg(
        min_by("bytes", "segment_id").alias("pivot")
    )
    joined = lookup_join(suffixes, pivots, ["anchor"])
    return store(joined.withColumn("depth", lcp_length("bytes", "pivot")).drop("pivot"))


def _repeats_along_pivots(suffixes: DataFrame) -> DataFrame:
    """Return the occurrences of the maximal repeats that are prefixes of a pivot.

    A pivot's LCP intervals are nested: the interval at a given depth contains the suffixes that
    diverge at that depth or deeper. Each bucket therefore aggregates to at most one row per pivot
    byte, regardless of how many suffixes it contains.
    """
    depth_stats = suffixes.groupBy(
        "anchor", "depth", _prefix_id(col("depth")).alias("repeat_id")
    ).agg(
        F.min("before").alias("least"),
        F.max("before").alias("most"),
        F.sum("copies").alias("n"),
    )
    depth_window = Window.partitionBy("anchor").orderBy(desc("depth"))
    min_left = F.min("least").over(depth_window)
    max_left = F.max("most").over(depth_window)
    is_maximal = (F.sum("n").over(depth_window) > 1) & (
        (min_left != max_left) | (F.length(min_left) == 0)
    )
    repeats_agg = collect_list(struct("repeat_id", col("depth").alias("length"))).alias(
        "nested"
    )
    maximal = depth_stats.withColumn("is_maximal", is_maximal).where("is_maximal")
    joined = lookup_join(
        suffixes, maximal.groupBy("anchor").agg(repeats_agg), ["anchor"]
    )
    matching_repeats = F.filter("nested", lambda repeat: repeat.length <= col("depth"))
    return joined.select("segment_id", inline(matching_repeats))


def _repeat_members(
    suffixes: DataFrame, min_bytes: int, bucket_segments: int
) -> DataFrame:
    """Return `segment_id`, `repeat_id` and `length` for each maximal repeat that starts a suffix.

    Oversized buckets are partitioned around a pivot, as in quicksort. Intervals on the path to the
    pivot are resolved by aggregation, and each subtree off that path becomes a new bucket.
    """
    members = []
    scan = partial(scan_heads, window=min_bytes)
    while True:
        small_buckets, oversized = _split_by_bucket_size(suffixes, bucket_segments)
        members.append(
            _scan_buckets(small_buckets, scan, "repeat_id string, length int")
        )
        if oversized is None:
            return reduce(DataFrame.union, members)
        with_depth = _with_pivot_depth(oversized)
        members.append(_repeats_along_pivots(with_depth))
        remaining = with_depth.where(F.length("bytes") > col("depth"))
        suffixes = remaining.withColumn("anchor", _prefix_id(col("depth") + 1)).drop(
            "depth"
        )


def _merge_ranges(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent ranges, given separately sorted arrays of starts and ends."""
    merged_starts = F.filter(
        starts, lambda start, i: nvl(start > get(ends, i - 1), lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: nvl(end < get(starts, i + 1), lit(True))
    )
    return zip_with(
        merged_starts,
        merged_ends,
        lambda a, b: struct(a.alias("start"), b.alias("end")),
    )


@dataclass(frozen=True)
class Repeats:
    """The repeated substrings found in a corpus.

    `found` has one row per distinct text containing a repeat, with its merged repeated `spans` and
    its `heads`, the start offsets of maximal repeats. Offsets are in bytes, and ends are exclusive.
    """

    whole_texts: DataFrame
    min_bytes: int
    found: DataFrame

    def removed(self) -> DataFrame:
        """Return each document's `n_bytes`, removed `spans` and concatenated `kept` bytes.

        A span may start or end inside a character, so `kept` is not necessarily valid UTF-8.
        """
        raw_bytes, spans = col("bytes"), col("spans")

        def remove_spans(text: Column) -> Column:
            gap_starts = array_prepend(spans.end, 0)
            gap_ends = array_append(spans.start, F.length(text))
            gaps = zip_with(
                gap_starts, gap_ends, lambda a, b: substring(text, a + 1, b - a)
            )
            return array_join(gaps.cast("array<string>"), "").cast("binary")

        return self.whole_texts.join(self.found, "segment_id", "left").select(
            "doc_id",
            F.length(raw_bytes).cast("long").alias("n_bytes"),
            coalesce(spans, array()).alias("spans"),
            when(spans.isNull(), raw_bytes)
            .otherwise(let(raw_bytes, remove_spans))
            .alias("kept"),
        )

    def maximal_repeats(self, bucket_segments: int = BUCKET_SEGMENTS) -> DataFrame:
        """Return all occurrences (`doc_id`, `start`) of maximal repeats (`repeat_id`, `length`).

        Segments show where repeats start but not how long they are, so the suffix at each head is
        read to the end of its span and scanned again. The result can be far larger than the corpus:
        k variants of one passage have about k * k repeats, most of which occur in most copies.
        A task scans at most `bucket_segments` suffixes at a time, which affects only performance.
        """

        def range_to_span_end(head: Column) -> Column:
            end = array_min(F.filter("spans.end", lambda end: end > head))
            return struct(head.alias("start"), (end - head).alias("size"))

        cuts = transform("heads", range_to_span_end).alias("cuts")
        cuts_by_parent = self.found.select(col("segment_id").alias("parent_id"), cuts)
        head_segments = _extract_segments(self.whole_texts, cuts_by_parent)
        anchor_columns = {"anchor": _prefix_id(self.min_bytes), "periodic": lit(False)}

        def find_members() -> DataFrame:
            suffixes = store(
                _deduplicate_segments(head_segments.withColumns(anchor_columns))
            )
            return _repeat_members(suffixes, self.min_bytes, bucket_segments)

        members = store_result(head_segments.sparkSession, find_members)
        parent_docs = self.whole_texts.select(
            "doc_id", col("segment_id").alias("parent_id")
        )
        occurrences = head_segments.join(parent_docs, "parent_id").join(
            members, "segment_id"
        )
        return occurrences.select("repeat_id", "length", "doc_id", "start")


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_segments: int = BUCKET_SEGMENTS
) -> Repeats:
    """Find all repeats of at least `min_bytes`. `bucket_segments` affects only performance."""
    doc_segments = _docs_as_segments(docs)
    find_coverage = partial(
        _find_repeat_coverage,
        doc_segments,
        min_bytes,
        2 * min_bytes // 3,
        bucket_segments,
    )
    return Repeats(
        doc_segments, min_bytes, store_result(docs.sparkSession, find_coverage)
    )
