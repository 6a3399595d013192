"""Top-k maximum inner product search over a table of sparse integer vectors.

This follows LEMP (Teflioudi, Gemulla and Mykytiuk, "Fast Retrieval of Large Entries in a Matrix
Product", 2015). Vectors are bucketed in descending order of norm, and each query has a *threshold*:
the minimum score needed to enter its top k. A query skips a bucket if the Cauchy-Schwarz bound for
the bucket's largest norm is below that threshold. In the remaining buckets, per-coordinate bounds
prune most vectors, and only the rest are scored, using exact integer arithmetic.

Vectors are never shuffled. A first pass searches the table's highest-norm vectors, and its
thresholds let every task in the second pass prune from the start. Tasks emit only their local top k.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, spark_partition_id

from chartrhyme.llm.corpus import store
from chartrhyme.operators.skew import top_per_key

BUCKET_VECTORS = 1024

_FIRST_WAVE_SHARE = 1 / 8
_MERGE_LANES = 256
# Bounds are doubles. Widen them well beyond their rounding error so that ties are never pruned.
_BOUND_SAFETY_FACTOR = 1 + 1e-7


class Query(NamedTuple):
    """A sparse query vector: `terms` and their positive `weights`, sorted by ascending weight."""

    terms: np.ndarray
    weights: np.ndarray


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + count)` into one array."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


class NormBucket:
    """Vectors of similar norm, stored by row, with a lazily built inverted index."""

    def __init__(self, vectors: pa.RecordBatch, dimensions: int):
        self.lengths = vectors["length"].to_numpy()
        self._terms = vectors["terms"].flatten().to_numpy()
        self._impacts = vectors["impacts"].flatten().to_numpy().astype(np.int64)
        self._sizes = vectors["terms"].value_lengths().to_numpy()
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._dense_query = np.zeros(dimensions, np.int64)

    @cached_property
    def _by_term(self) -> tuple[np.ndarray, ...]:
        order = np.argsort(self._terms)
        counts = np.bincount(self._terms, minlength=len(self._dense_query))
        max_impacts = np.zeros_like(self._dense_query)
        np.maximum.at(max_impacts, self._terms, self._impacts)
        rows = np.repeat(np.arange(len(self.lengths)), self._sizes)
        return (
            np.cumsum(counts) - counts,
            counts,
            max_impacts,
            rows[order],
            self._impacts[order],
        )

    def survivors(self, query: Query, threshold: int, top: int) -> np.ndarray:
        """Return the indices of rows that may reach `threshold` and rank in the bucket's `top`.

        Only the postings of high-weight terms are read. The contribution of low-weight terms is
        bounded by their maximum impacts in the bucket, and by Cauchy-Schwarz on each vector's
        residual norm.
        """
        starts, counts, max_impacts, rows, impacts = self._by_term
        upper_bounds = np.append(0, np.cumsum(query.weights * max_impacts[query.terms]))
        if upper_bounds[-1] < threshold:
            return np.empty(0, int)
        split = np.searchsorted(upper_bounds, threshold / 2) - 1
        high_weight_terms = query.terms[split:]
        n_rows = len(self.lengths)
        postings = _concat_ranges(starts[high_weight_terms], counts[high_weight_terms])
        posting_rows = rows[postings]
        values = impacts[postings]
        partial_scores = np.bincount(
            posting_rows,
            values * np.repeat(query.weights[split:], counts[high_weight_terms]),
            n_rows,
        )
        residual_norms = np.sqrt(
            self.lengths**2 * _BOUND_SAFETY_FACTOR
            - np.bincount(posting_rows, values * values, n_rows)
        )
        residual_bounds = np.minimum(
            upper_bounds[split], np.linalg.norm(query.weights[:split]) * residual_norms
        )
        kth_score = np.partition(partial_scores, -top)[-top] if n_rows >= top else 0
        return np.flatnonzero(
            (partial_scores + residual_bounds) * _BOUND_SAFETY_FACTOR
            >= max(threshold, kth_score)
        )

    def scores(self, query: Query, rows: np.ndarray) -> np.ndarray:
        """Compute the exact inner products of the given rows with a query."""
        sizes = self._sizes[rows]
        entries = _concat_ranges(self._starts[rows], sizes)
        self._dense_query[query.terms] = query.weights
        products = self._dense_query[self._terms[entries]] * self._impacts[entries]
        self._dense_query[query.terms] = 0
        return np.add.reduceat(products, np.cumsum(sizes) - sizes)


class TopKAccumulator:
    """Tracks each query's `top` vectors across the buckets processed by one task."""

    def __init__(
        self,
        queries: Sequence[Query],
        dimensions: int,
        thresholds: np.ndarray,
        top: int,
    ):
        self._queries = queries
        self._dimensions = dimensions
        self._top = top
        self._floors = thresholds.copy()
        self._lengths = np.array([np.linalg.norm(query.weights) for query in queries])
        # One column per vector: its ID, a null-ID flag and its negated score.
        self._best = [np.empty((3, 0), np.int64)] * len(queries)

    def add(self, vectors: pa.RecordBatch) -> None:
        """Search a bucket and update each query's top-k results and threshold."""
        bucket = NormBucket(vectors, self._dimensions)
        ids = vectors["doc_id"]
        id_keys = np.stack([ids.fill_null(0), ids.is_null().cast(pa.int64())])
        passes_norm_bound = (
            self._lengths * bucket.lengths.max() * _BOUND_SAFETY_FACTOR >= self._floors
        )
        for query_index in np.flatnonzero(passes_norm_bound):
            query = self._queries[query_index]
            threshold = self._floors[query_index]
            if not len(rows := bucket.survivors(query, threshold, self._top)):
                continue
            scores = bucket.scores(query, rows)
            candidates = np.vstack([id_keys[:, rows], -scores])[:, scores >= threshold]
            merged = np.hstack([self._best[query_index], candidates])
            top_k = self._best[query_index] = merged[:, np.lexsort(merged)[: self._top]]
            if top_k.shape[1] == self._top:
                self._floors[query_index] = -top_k[2, -1]

    def rows(self) -> pa.RecordBatch:
        """Return the current top-k results as `query`, `doc_id` and `score`."""
        ids, is_null, negated_scores = np.hstack(self._best)
        query_indices = np.repeat(
            np.arange(len(self._best)), [top_k.shape[1] for top_k in self._best]
        )
        columns = [query_indices, pa.array(ids, mask=is_null > 0), -negated_scores]
        return pa.record_batch(columns, ["query", "doc_id", "score"])


def _top_k_per_partition(
    vectors: DataFrame,
    queries: Sequence[Query],
    dimensions: int,
    thresholds: np.ndarray,
    top: int,
) -> DataFrame:
    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accumulator = TopKAccumulator(queries, dimensions, thresholds, top)
        for batch in batches:
            for start in range(0, len(batch), BUCKET_VECTORS):
                accumulator.add(batch.slice(start, BUCKET_VECTORS))
        yield accumulator.rows()

    sorted_by_norm = vectors.sortWithinPartitions(desc("length"))
    return sorted_by_norm.mapInArrow(
        search_partition, "query long, doc_id long, score long"
    )


def _merge_top_k(candidates: DataFrame, top: int) -> DataFrame:
    """Merge per-partition top-k results in two stages so that no task reads from all the others."""
    order = [desc("score"), asc_nulls_last("doc_id")]
    salted = candidates.withColumn("lane", spark_partition_id() % _MERGE_LANES)
    merged = top_per_key(salted, ["query", "lane"], order, top).drop("lane")
    return top_per_key(merged, ["query"], order, top, rank="rank")


def top_inner_products(
    vectors: DataFrame, queries: Sequence[Query], dimensions: int, top: int
) -> DataFrame:
    """Return the `top` positive inner products per `query` as `doc_id`, `score` and 1-based `rank`.

    `vectors` must be materialized. Each row has a `doc_id`, one or more `terms` below `dimensions`,
    their non-negative `impacts`, and its Euclidean norm in `length`. Queries are numbered from 0.
    Ties are broken by ascending ID, nulls last.
    """
    fraction = _FIRST_WAVE_SHARE
    is_high_norm = col("length") >= max(
        vectors.approxQuantile("length", [1 - fraction], 0.01), default=0
    )
    thresholds = np.ones(len(queries), np.int64)
    first_pass = _top_k_per_partition(
        vectors.filter(is_high_norm), queries, dimensions, thresholds, top
    )
    initial_top_k = store(_merge_top_k(first_pass, top))
    updated_thresholds = thresholds.copy()
    for query_index, score in (
        initial_top_k.filter(col("rank") == top).select("query", "score").collect()
    ):
        updated_thresholds[query_index] = score
    second_pass = _top_k_per_partition(
        vectors.filter(~is_high_norm), queries, dimensions, updated_thresholds, top
    )
    return _merge_top_k(second_pass.union(initial_top_k.drop("rank")), top)
