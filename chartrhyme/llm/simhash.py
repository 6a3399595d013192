"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Fingerprints that differ in at most r bits differ in at most r // m bits in one of their m segments
(Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012). Each
segment has a hash table. A fingerprint probes the small Hamming ball around each of its segments,
and candidates are verified against the full Hamming distance. There are no false negatives.

Fingerprints are deduplicated before the search, so any number of exact duplicates becomes one
entry. Texts without words, including nulls, have fingerprint zero and are matched like any other.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    lit,
    struct,
    try_subtract,
)

from chartrhyme.llm.corpus import (
    KEY,
    join_by_key,
    select_keyed_texts,
    map_slices,
    store,
    anti_join_by_key,
)
from chartrhyme.operators.graphs import connected_components
from chartrhyme.operators.skew import grid_join, lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEGMENTS = 2

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_BUCKET_CELL = (2048, 2048)
_MAX_UNION_FIND_NODES = 500_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash of UTF-8 text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased, words are split on ASCII whitespace, and every occurrence of a shingle counts.
    A text with fewer than `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, n_shingles, _SHINGLES_PER_BATCH):
        hash_batch = np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the `KEY` columns and `fingerprint` of each document."""

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        encoded = batch["text"].cast(pa.binary()).to_pylist()
        return [
            batch["doc_id"],
            batch["text_hash"],
            [fingerprint(t, shingle_words) for t in encoded],
        ]

    return map_slices(
        select_keyed_texts(docs),
        fingerprint_batch,
        "doc_id long, text_hash long, fingerprint long",
    )


def _to_signed_int64(bits: Iterable[int]) -> int:
    value = sum(1 << bit for bit in bits)
    return value - (value >> 63 << 64)


def _segment_hamming_balls(n_segments: int, radius: int) -> Column:
    """Return each segment's index, bit `mask` and XOR masks (`flips`) of up to `radius` bits."""
    balls = []
    for index in range(n_segments):
        bits = range(64 * index // n_segments, 64 * (index + 1) // n_segments)
        flips = [
            _to_signed_int64(subset)
            for size in range(radius + 1)
            for subset in combinations(bits, size)
        ]
        mask = lit(_to_signed_int64(bits)).cast("long").alias("mask")
        flips_col = from_json(lit(str(flips)), "array<long>").alias("flips")
        balls.append(struct(lit(index).alias("segment"), mask, flips_col))
    return array(*balls)


def hamming_links(
    distinct: DataFrame, max_distance: int = MAX_DISTANCE, n_segments: int = SEGMENTS
) -> DataFrame:
    """Return all (`probe`, `fingerprint`) pairs within Hamming distance `max_distance`.

    `distinct` must be a materialized table of distinct fingerprints. A pair may appear more than
    once. More segments mean fewer lookups but larger buckets: a segment should have about
    log2(rows) bits. Skewed buckets are distributed over a grid of tasks.
    """
    value = col("fingerprint")
    flip = col("flip")
    bucket_keys = ["segment", "bits"]
    segmented = distinct.select(
        value, inline(_segment_hamming_balls(n_segments, max_distance // n_segments))
    )
    segment_index = segmented.select(
        "segment", value.bitwiseAND(col("mask")).alias("bits"), value
    )

    # Two neighbours lie in each other's Hamming ball, so only the one with the lowest
    # differing bit set needs to probe.
    lowest_flip_bit = flip.bitwiseAND(coalesce(try_subtract(lit(0), flip), flip))
    probe_bits = value.bitwiseXOR(flip).bitwiseAND(col("mask"))
    probes = (
        segmented.withColumn("flip", explode("flips"))
        .filter(value.bitwiseAND(lowest_flip_bit) == lowest_flip_bit)
        .select(
            "segment",
            probe_bits.alias("bits"),
            value.alias("probe"),
            (flip == 0).alias("own"),
        )
    )
    # Spark's size estimate ignores the number of probes per fingerprint, so without the hint it
    # would collect them all for a broadcast.
    matched_probes = lookup_join(
        probes.hint("merge"), segment_index.groupBy(*bucket_keys).count(), bucket_keys
    )
    hits = store(matched_probes.filter(~col("own") | (col("count") > 1)).drop("count"))

    is_within_distance = bit_count(value.bitwiseXOR(col("probe"))) <= max_distance
    candidates = grid_join(hits, segment_index, bucket_keys, _BUCKET_CELL).filter(
        "NOT own OR probe > fingerprint"
    )
    return candidates.filter(is_within_distance).select("probe", value)


def _spanning_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's edges to (node, root) edges with union-find, preserving connectivity."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    def flush() -> pa.RecordBatch:
        nodes = list(parents)
        columns = [
            pa.array(nodes, pa.int64()),
            pa.array([find_root(node) for node in nodes], pa.int64()),
        ]
        parents.clear()
        return pa.record_batch(columns, ["node", "root"])

    for batch in batches:
        for edge in zip(*(column.to_numpy().tolist() for column in batch.columns)):
            low, high = sorted(map(find_root, edge))
            if low != high:
                parents[high] = low
        if len(parents) >= _MAX_UNION_FIND_NODES:
            yield flush()
    yield flush()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    n_segments: int = SEGMENTS,
) -> DataFrame:
    """Return each document's `fingerprint`, `component_id` and `is_representative` flag.

    Documents are linked if their fingerprints differ in at most `max_distance` bits. `component_id`
    is the smallest id in the connected component, and is null only if all its ids are null. The
    representative is the document with that id, with ties broken by the smallest text hash.
    """
    fingerprints = store(compute_fingerprints(docs, shingle_words))
    sort_key = struct(col("doc_id").isNull().alias("unnumbered"), *KEY)
    distinct = store(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    links = hamming_links(distinct, max_distance, n_segments)
    components = connected_components(
        store(links.mapInArrow(_spanning_stars, "node long, root long"))
    )
    with_root = distinct.join(
        components.toDF("fingerprint", "root"), "fingerprint", "left"
    ).select("fingerprint", "first", coalesce("root", "fingerprint").alias("root"))
    representatives = with_root.groupBy("root").agg(F.min("first").alias("leader"))
    representative_lookup = lookup_join(with_root, representatives, ["root"]).select(
        "fingerprint", "leader"
    )
    return lookup_join(
        fingerprints.hint("merge"), representative_lookup, ["fingerprint"]
    ).select(
        *KEY,
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (sort_key == col("leader")).alias("is_representative"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one representative row per group, even if that row has exact duplicates."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    rows_per_key = groups.groupBy(*KEY, "is_representative").count()
    duplicate_keys = store(
        rows_per_key.filter(~col("is_representative") | (col("count") > 1))
    )
    unique_docs = anti_join_by_key(docs, duplicate_keys)
    duplicated_representatives = duplicate_keys.filter("is_representative")
    if duplicated_representatives.isEmpty():
        return unique_docs
    joined, result_col = join_by_key(docs, duplicated_representatives, "inner")
    return unique_docs.union(joined.dropDuplicates([result_col]).drop(result_col))
