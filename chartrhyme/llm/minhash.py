"""Near-duplicate detection with MinHash LSH, based on the Jaccard similarity of word shingles.

1. Hash all shingles with one function and split its range into bins. A set's signature is its
   minimum hash in each bin (Li, Owen and Zhang, "One Permutation Hashing", 2012). An empty bin
   copies the first non-empty bin in its own random probe sequence (Shrivastava, "Optimal
   Densification for Fast and Accurate Minwise Hashing", 2017).
2. Collapse documents with identical sets into one node, so duplicates cost no more than one text.
3. Bucket the nodes by signature band. Each bucket yields a star of candidate edges, from its most
   central node to every other node, and the edges are verified against the full shingle sets.
4. A star can miss similar pairs that are not connected through its hub. Buckets that still span
   multiple groups therefore get an exact search with `set_links.complete_groups`.

There are no false positives. A pair is missed only if its sets share no bucket: with 48 bands of
8 bins, the probability is about 1e-6 at a similarity of 0.85, and 1e-11 at 0.9.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)

from chartrhyme.llm.corpus import (
    KEY,
    broadcast_if_small,
    join_by_key,
    select_keyed_texts,
    map_slices,
    mix_hashes,
    split_words,
    store,
    store_result,
    select_texts,
    anti_join_by_key,
)
from chartrhyme.llm.set_links import (
    join_lookup,
    complete_groups,
    verify_candidates,
    with_group,
    merge_groups,
)

SHINGLE_WORDS = 5
MIN_PERCENT = 85
BANDS = 48
BAND_BINS = 8


def shingle_sets(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    `shingle_words` words yields one shingle, and a text with no words yields none.
    """
    words, offsets = split_words(texts)
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    vocabulary_hashes = map(
        xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(vocabulary_hashes, np.uint64)[encoded.indices.to_numpy()]
    words_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(word_hashes))
    shingles = mix_hashes(word_hashes)
    for shift in range(1, shingle_words):
        extended = mix_hashes(shingles[:-shift] + word_hashes[shift:])
        np.copyto(shingles[:-shift], extended, where=words_left[:-shift] > shift)

    def deduplicate_shingles(start: int, end: int) -> np.ndarray:
        hashes = np.sort(shingles[start:end][: max(end - start - shingle_words + 1, 1)])
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    return [
        deduplicate_shingles(start, end) for start, end in pairwise(offsets.tolist())
    ]


class OnePermutationHasher:
    """Compute MinHash signatures of `n_bins` values, whose match rate estimates Jaccard similarity."""

    def __init__(self, n_bins: int):
        self._bins = np.arange(n_bins)
        self._edges = self._bins.astype(np.uint64) * np.uint64((2**64 - 1) // n_bins)
        sort_keys = mix_hashes(
            np.arange(1, n_bins * n_bins + 1, dtype=np.uint64)
        ).reshape(n_bins, n_bins)
        np.fill_diagonal(sort_keys, 0)
        # `_probes[i]` is bin i's probe sequence, starting with itself. `_turns[j, i]` is bin j's rank in it.
        self._probes = sort_keys.argsort(axis=1).astype(np.int16)
        self._turns = np.ascontiguousarray(self._probes.argsort(axis=1).T, np.int16)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the densified signature of a set from `shingle_sets`, or zeros if it is empty."""
        if not len(shingles):
            return np.zeros_like(self._edges)
        bin_offsets = np.append(np.searchsorted(shingles, self._edges), len(shingles))
        first_hit_ranks = self._turns[bin_offsets[1:] > bin_offsets[:-1]].min(axis=0)
        return shingles[bin_offsets[self._probes[self._bins, first_hit_ranks]]]


def compute_sketches(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    band_bins: int = BAND_BINS,
) -> DataFrame:
    """Return each document's `KEY`, shingle set `size` and 128-bit `digest`, and LSH `buckets`."""
    hasher = OnePermutationHasher(bands * band_bins)

    def sketch_batch(batch: pa.RecordBatch) -> list:
        sets = shingle_sets(batch["text"], shingle_words)
        signatures = np.stack([hasher.signature(shingles) for shingles in sets])
        buckets = np.arange(bands, dtype=np.uint64)
        for values in np.split(signatures, band_bins, axis=1):
            buckets = mix_hashes(buckets + values)
        offsets = np.arange(0, buckets.size + 1, bands, dtype=np.int32)
        return [
            *(batch[name] for name in KEY),
            [len(shingles) for shingles in sets],
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            pa.ListArray.from_arrays(offsets, buckets.ravel().view(np.int64)),
        ]

    schema = (
        "doc_id long, text_hash long, size long, digest binary, buckets array<long>"
    )
    return map_slices(select_keyed_texts(docs), sketch_batch, schema)


def bucket_star_edges(nodes: DataFrame) -> DataFrame:
    """Return an edge from each `bucket`'s `hub` to every other `node` in it, with both set sizes.

    The hub is the node whose shared buckets have the largest total size. Among variants of a text,
    it is the closest to the original, so most bands yield the same candidate edges, and those are
    the most likely to pass verification.
    """
    members = nodes.select("node", "size", explode("buckets").alias("bucket"))
    collisions = store(
        join_lookup(
            members, members.groupBy("bucket").count().filter("count > 1"), "bucket"
        )
    )
    centrality = collisions.groupBy("node").agg(F.sum("count").alias("company"))
    hub_agg = F.max(struct("company", "node", "size")).alias("centre")
    hubs = join_lookup(collisions, centrality, "node").groupBy("bucket").agg(hub_agg)
    hubs = hubs.selectExpr("bucket", "centre.node AS hub", "centre.size AS hub_size")
    return join_lookup(collisions.drop("count"), hubs, "bucket").filter("node != hub")


def _recompute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute `shingles` from text for the given nodes, to avoid storing them for every node."""

    def shingle_batch(batch: pa.RecordBatch) -> list:
        sets = shingle_sets(batch["text"], shingle_words)
        return [batch["node"], [shingles.view(np.int64) for shingles in sets]]

    node_keys = broadcast_if_small(store(nodes.select(*KEY, "node")))
    joined, match_alias = join_by_key(select_texts(docs), node_keys, "inner")
    node_texts = joined.select(f"{match_alias}.node", "text")
    return map_slices(
        node_texts, shingle_batch, "node long, shingles array<long>"
    ).dropDuplicates(["node"])


def _find_components(
    docs: DataFrame, nodes: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    edges = store(bucket_star_edges(nodes))
    endpoints = edges.select(explode(array("hub", "node")).alias("node")).distinct()
    sets = store(
        _recompute_shingle_sets(
            docs, join_lookup(nodes, endpoints, "node"), shingle_words
        )
    )
    size_filter = 100 * least("size", "hub_size") >= min_percent * greatest(
        "size", "hub_size"
    )
    groups = merge_groups(
        verify_candidates(edges.filter(size_filter), sets, min_percent)
    )

    spans_groups = (F.min("group") != F.max("group")).alias("is_divided")
    unresolved_buckets = (
        with_group(edges, groups)
        .groupBy("bucket")
        .agg(spans_groups)
        .filter("is_divided")
    )
    unresolved_nodes = (
        join_lookup(edges, unresolved_buckets, "bucket").select("node").distinct()
    )
    return complete_groups(
        join_lookup(sets, unresolved_nodes, "node"), groups, min_percent
    )


def _build_nodes(sketches: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Materialize one `node` per distinct shingle set, with its lowest-id document and `extra_aggs`."""
    first_doc = F.min(struct(col("doc_id").isNull(), *KEY, "size", "buckets")).alias(
        "first"
    )
    distinct_sets = (
        sketches.filter("size > 0").groupBy("digest").agg(first_doc, *extra_aggs)
    )
    nodes = distinct_sets.select(
        monotonically_increasing_id().alias("node"),
        "*",
        *(f"first.{name}" for name in (*KEY, "size", "buckets")),
    )
    return store(nodes.drop("first"))


def _validate_min_percent(min_percent: int) -> None:
    if not 0 < min_percent <= 100:
        raise ValueError(f"min_percent must be from 1 to 100, not {min_percent}")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    bands: int = BANDS,
    band_bins: int = BAND_BINS,
) -> DataFrame:
    """Group near duplicates and return each document's `KEY`, `n_shingles` and `component_id`.

    Documents are linked if their Jaccard similarity is at least `min_percent` percent.
    `component_id` is the smallest id in the connected component, and is null only if all its ids
    are null. Null texts and texts with no words are never linked. A lower `min_percent` needs more
    or shorter bands: a pair with similarity s shares a bucket with probability
    1 - (1 - s^band_bins)^bands.
    """
    _validate_min_percent(min_percent)
    sketches = store(compute_sketches(docs, shingle_words, bands, band_bins))
    nodes = _build_nodes(sketches)
    groups = store_result(
        docs.sparkSession,
        lambda: _find_components(docs, nodes, shingle_words, min_percent),
    )
    grouped = with_group(nodes.select("node", "digest", "doc_id"), groups)
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("leader"))
    component_lookup = join_lookup(grouped, component_ids, "group").select(
        "digest", "leader"
    )
    return join_lookup(sketches, component_lookup, "digest", "left").selectExpr(
        *KEY, "size AS n_shingles", "coalesce(leader, doc_id) AS component_id"
    )


def _nodes_in_affected_buckets(nodes: DataFrame) -> DataFrame:
    """Return the nodes in buckets that contain a new set (null `family`), with only those buckets."""
    members = nodes.select("node", "family", explode("buckets").alias("bucket"))
    affected_buckets = members.filter("family IS NULL").select("bucket").distinct()
    buckets = collect_list("bucket").alias("buckets")
    affected_nodes = (
        join_lookup(members.drop("family"), affected_buckets, "bucket")
        .groupBy("node")
        .agg(buckets)
    )
    return store(nodes.drop("buckets").join(affected_nodes, "node"))


def extend_groups(
    docs: DataFrame,
    new_docs: DataFrame,
    previous_result: DataFrame | None = None,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    bands: int = BANDS,
    band_bins: int = BAND_BINS,
) -> DataFrame:
    """Incrementally update the near-duplicate groups of a growing corpus.

    The result has the `compute_sketches` columns and the `component_id` of `near_duplicate_groups`.
    Save it and pass it as `previous_result` with the next batch and the same parameters. `docs` is
    the full corpus, including `new_docs`. Only new documents are sketched and only their buckets
    are searched, so an existing text is shingled again only if it is a candidate. Each group is
    also identified by its minimum digest, `family`, since ids may be null or duplicated.
    """
    _validate_min_percent(min_percent)
    sketches = store(compute_sketches(new_docs, shingle_words, bands, band_bins))
    sketches = sketches.withColumn("family", lit(None).cast("binary"))
    if previous_result is not None:
        sketches = sketches.union(previous_result.select(*sketches.columns))
    nodes = _build_nodes(sketches, F.max("family").alias("family"))

    def update_groups() -> DataFrame:
        roots = nodes.filter("family = digest").selectExpr("family", "node AS group")
        existing_groups = join_lookup(
            nodes.filter("family != digest"), roots, "family"
        ).select("node", "group")
        links = _find_components(
            docs, _nodes_in_affected_buckets(nodes), shingle_words, min_percent
        )
        return merge_groups(links, store(existing_groups))

    groups = store_result(docs.sparkSession, update_groups)
    grouped = with_group(nodes.select("node", "digest", "doc_id"), groups)
    label_aggs = F.min("doc_id").alias("leader"), F.min("digest").alias("family")
    labelled = join_lookup(grouped, grouped.groupBy("group").agg(*label_aggs), "group")
    doc_sketches = sketches.drop("family")
    component_lookup = labelled.select("digest", "leader", "family")
    return join_lookup(doc_sketches, component_lookup, "digest", "left").selectExpr(
        *doc_sketches.columns, "family", "coalesce(leader, doc_id) AS component_id"
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the documents with the smallest id in each near-duplicate group, preserving all columns.

    All rows that share that id are kept, as are all texts with no words. `options` are passed to
    `near_duplicate_groups`.
    """
    groups = near_duplicate_groups(docs, **options)
    return anti_join_by_key(docs, groups.filter("NOT doc_id <=> component_id"))
