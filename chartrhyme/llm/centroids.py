"""Exact k-means on dictionary-encoded subvectors.

Components are turned into whole numbers, and the vectors are stored once in *pages*. For each block
of dimensions a page has a dictionary of the distinct subvectors, and a code per vector. Nothing is
lost, unlike in product quantization. In each round a distinct subvector's distance to every
centroid is computed once, and a vector's distances are the sums of those that its codes name.

Dictionaries belong to a page, so they stay bounded however many subvectors the table has, and a
round needs no join. It shuffles only a sum per page, cluster and dimension. All arithmetic is in
integers, so the result does not depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, concat, inline, lit, sha2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartrhyme.llm.corpus import record_batch, store

CLUSTERS = 8
ITERATIONS = 10
SCALE = 1024
SEED = 3
BLOCK_DIMENSIONS = 2

_PAGE_VALUES = 1 << 21
_MAX_PAGE_ROWS = 1 << 15
_MAX_COMPONENT = 1 << 47
_ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long"
_PAGE_SCHEMA = (
    "vec_id array<long>, value_type string, dictionaries array<binary>, codes array<binary>,"
    " seeds array<struct<lot: string, vector: array<long>>>"
)


@dataclass(frozen=True)
class EncodedPage:
    """Some vectors: for each block of dimensions, the distinct subvectors and each one's code."""

    dictionaries: list[np.ndarray]
    codes: list[np.ndarray]

    @classmethod
    def encode(cls, vectors: np.ndarray, block_dimensions: int) -> EncodedPage:
        """Encode a matrix of whole numbers with a row per vector. The last block may be narrow."""
        dictionaries, all_codes = [], []
        for start in range(0, vectors.shape[1], block_dimensions):
            block = vectors[:, start : start + block_dimensions]
            codes = 0
            for column in block.T:
                codes, distinct = pd.factorize(
                    codes * len(column) + pd.factorize(column)[0]
                )
            dictionary = np.empty((len(distinct), block.shape[1]), vectors.dtype)
            dictionary[codes] = block
            dictionaries.append(dictionary)
            all_codes.append(codes.astype("<u2"))
        return cls(dictionaries, all_codes)

    @classmethod
    def read(cls, stored: pa.RecordBatch, row: int) -> EncodedPage:
        """A page from a row of `encode_pages`."""
        value_type = stored["value_type"][row].as_py()
        codes = [
            np.frombuffer(part.as_buffer(), "<u2") for part in stored["codes"][row]
        ]
        dictionaries = [
            np.frombuffer(part.as_buffer(), value_type)
            .astype(np.int64)
            .reshape(own.max() + 1, -1)
            for part, own in zip(stored["dictionaries"][row], codes)
        ]
        return cls(dictionaries, codes)

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the first among ties, and its squared distance."""
        distances = np.zeros((len(self.codes[0]), len(centroids)), np.int64)
        coordinates, largest = iter(centroids.T), 0
        for dictionary, codes in zip(self.dictionaries, self.codes):
            table = np.zeros((len(centroids), len(dictionary)), np.int64)
            for values, centres in zip(np.ascontiguousarray(dictionary.T), coordinates):
                gaps = values - centres[:, None]
                table += np.square(gaps, out=gaps)
                largest += (
                    int(max(values.max() - centres.min(), centres.max() - values.min()))
                    ** 2
                )
            distances += np.ascontiguousarray(table.T).take(codes, axis=0)
        if largest >= 2**63:
            raise OverflowError(
                "squared distances may exceed 64 bits; choose a smaller scale"
            )
        clusters = distances.argmin(axis=1)
        return clusters, distances[np.arange(len(clusters)), clusters]

    def sums(self, clusters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The clusters that have vectors, their counts, and a row of component sums for each."""
        order = np.argsort(clusters)
        used, starts, counts = np.unique(
            clusters[order], return_index=True, return_counts=True
        )
        blocks = (
            np.add.reduceat(dictionary.take(codes[order], axis=0), starts)
            for dictionary, codes in zip(self.dictionaries, self.codes)
        )
        return used, counts, np.hstack(list(blocks))


def _rebatch(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        while sum(map(len, held)) > rows:
            joined = pa.concat_batches(held)
            yield joined.slice(0, rows)
            held = [joined.slice(rows)]
    if held:
        yield pa.concat_batches(held)


def encode_pages(
    embeddings: DataFrame,
    dimensions: int,
    clusters: int = CLUSTERS,
    scale: int = SCALE,
    seed: int = SEED,
    block_dimensions: int = BLOCK_DIMENSIONS,
) -> DataFrame:
    """The usable vectors as pages. Each also lists its candidates for the first centroids."""
    fields = StructType.fromDDL(_PAGE_SCHEMA)
    layout = to_arrow_schema(fields)
    page_rows = min(max(_PAGE_VALUES // max(dimensions, clusters), 1), _MAX_PAGE_ROWS)

    def seeds_of(lots: pa.Array, vectors: np.ndarray) -> list[dict]:
        places = pc.rank(lots, tiebreaker="min").to_numpy()
        leading = np.flatnonzero(places <= clusters)
        chosen = leading[
            np.lexsort([*vectors[leading].T[::-1], places[leading]])[:clusters]
        ]
        return [
            {"lot": lots[row].as_py(), "vector": vectors[row].tolist()}
            for row in chosen
        ]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch(batches, page_rows):
            values = rows["embedding"].flatten().to_numpy(zero_copy_only=False)
            values = values.astype(float).reshape(-1, dimensions)
            if not (is_usable := np.isfinite(values).all(axis=1)).any():
                continue
            whole = np.floor(scale * values[is_usable])
            if (largest := np.abs(whole).max()) >= _MAX_COMPONENT:
                raise OverflowError(
                    "a scaled component exceeds 47 bits; choose a smaller scale"
                )
            vectors = whole.astype(np.min_scalar_type(-int(largest) - 1), order="F")
            page = EncodedPage.encode(vectors, block_dimensions)
            ids, lots = (rows[name].filter(is_usable) for name in ("vec_id", "lot"))
            columns = [
                pa.ListArray.from_arrays([0, len(ids)], ids),
                [vectors.dtype.str],
                [[dictionary.tobytes() for dictionary in page.dictionaries]],
                [[codes.tobytes() for codes in page.codes]],
                [seeds_of(lots, vectors)],
            ]
            yield record_batch(columns, layout)

    vec_id = col("vec_id").cast("long")
    lot = sha2(concat(lit(f"{seed}:"), vec_id.cast("string")), 256).alias("lot")
    sized = embeddings.where(F.size("embedding") == dimensions)
    return sized.select(vec_id.alias("vec_id"), lot, "embedding").mapInArrow(
        encode, fields
    )


def _map_pages(
    pages: DataFrame,
    compute: Callable[[EncodedPage, pa.RecordBatch], Sequence],
    schema: str,
) -> DataFrame:
    fields = StructType.fromDDL(schema)
    layout = to_arrow_schema(fields)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield record_batch(
                    compute(EncodedPage.read(batch, row), batch.slice(row, 1)), layout
                )

    return pages.drop("seeds").mapInArrow(apply, fields)


def _page_sums(centroids: np.ndarray, page: EncodedPage, _: pa.RecordBatch) -> list:
    used, counts, sums = page.sums(page.nearest(centroids)[0])
    cells = used[:, None] * sums.shape[1] + np.arange(sums.shape[1])
    return [cells.ravel(), np.repeat(counts, sums.shape[1]), sums.ravel()]


def _assign_clusters(
    pages: DataFrame, numbers: np.ndarray, centroids: np.ndarray
) -> DataFrame:
    def assign(page: EncodedPage, stored: pa.RecordBatch) -> list:
        nearest, distances = page.nearest(centroids)
        return [stored["vec_id"].flatten(), numbers[nearest], distances]

    return _map_pages(pages, assign, _ASSIGNMENT_SCHEMA)


def _exact_sum(column: str) -> Column:
    return F.sum(col(column).cast("decimal(28)"))


def _update_centroids(pages: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """One round: each centroid that has vectors moves to their mean, rounded down."""
    schema = "cell long, vectors long, total long"
    sums = _map_pages(pages.drop("vec_id"), partial(_page_sums, centroids), schema)
    totals = sums.groupBy("cell").agg(_exact_sum("total"), F.sum("vectors"))
    moved = centroids.copy()
    for cell, total, count in totals.collect():
        moved.flat[cell] = int(total) // count
    return moved


@dataclass(frozen=True)
class Clustering:
    """The result of `cluster_vectors`.

    `assignments` has each vector's `vec_id`, `cluster` and squared `distance`. `clusters` has a row
    per centroid: `cluster`, `centroid`, `cluster_size` and `cluster_inertia`, the sum of its
    distances. `inertia` is the sum of all distances.
    """

    assignments: DataFrame
    clusters: DataFrame
    inertia: int


def _fitted(
    pages: DataFrame, numbers: np.ndarray, centroids: np.ndarray, rounds: int
) -> Clustering:
    """Move the centroids, whose cluster `numbers` rise, and assign the stored pages to them."""
    for _ in range(rounds):
        previous = centroids
        centroids = _update_centroids(pages, centroids)
        if np.array_equal(previous, centroids):
            break

    assignments = store(_assign_clusters(pages, numbers, centroids))
    sizes, inertias = np.zeros((2, len(centroids)), np.int64)
    measured = assignments.groupBy("cluster").agg(F.count("*"), _exact_sum("distance"))
    for cluster, size, inertia in measured.collect():
        place = np.searchsorted(numbers, cluster)
        sizes[place], inertias[place] = size, int(inertia)
    summary = {
        "cluster": numbers.astype(np.int32),
        "centroid": pa.array(list(centroids), pa.list_(pa.int64())),
        "cluster_size": sizes,
        "cluster_inertia": inertias,
    }
    table = pages.sparkSession.createDataFrame(pa.table(summary))
    return Clustering(assignments, table, sum(inertias.tolist()))


def cluster_vectors(
    embeddings: DataFrame,
    dimensions: int,
    clusters: int = CLUSTERS,
    rounds: int = ITERATIONS,
    scale: int = SCALE,
    seed: int = SEED,
    block_dimensions: int = BLOCK_DIMENSIONS,
) -> Clustering:
    """Cluster the rows (`vec_id`, `embedding`) that have `dimensions` finite components.

    Other rows, such as null or empty vectors, are left out, and other columns are ignored. A
    component x counts as floor(`scale` * x); values so large that a distance might not fit 64 bits
    raise an error. The first centroids are the vectors with the smallest SHA-256 of
    `<seed>:<vec_id>`: null ids come last, and among equal ids the smaller vector comes first. With
    fewer vectors than `clusters` there are fewer centroids. Repeated rows count each time, a tie
    goes to the lower cluster number, and a centroid without vectors stays where it is.
    """
    pages = store(
        encode_pages(embeddings, dimensions, clusters, scale, seed, block_dimensions)
    )
    drawn = pages.select(inline("seeds")).orderBy(asc_nulls_last("lot"), "vector")
    first = [row.vector for row in drawn.limit(clusters).collect()]
    centroids = np.array(first, np.int64).reshape(-1, dimensions)
    return _fitted(pages, np.arange(len(centroids)), centroids, rounds)


def _collect_centroids(clusters: DataFrame) -> list[np.ndarray]:
    """The rising numbers of saved clusters and their centroids, or nothing if there are none."""
    rows = sorted(clusters.select("cluster", "centroid").collect())
    return [np.array(column, np.int64) for column in zip(*rows)]


def refine_clusters(
    embeddings: DataFrame,
    clusters: DataFrame,
    rounds: int = ITERATIONS,
    scale: int = SCALE,
    block_dimensions: int = BLOCK_DIMENSIONS,
) -> Clustering:
    """Go on from some saved `Clustering.clusters`, on the same vectors or on a table that grew.

    Clusters keep their numbers, so whatever was decided about them still applies. All else is as in
    `cluster_vectors`, whose `scale` must be given again. There must be at least one cluster.
    """
    if not (saved := _collect_centroids(clusters)):
        raise ValueError("there are no clusters to go on from")
    numbers, centroids = saved
    count, dimensions = centroids.shape
    pages = encode_pages(
        embeddings, dimensions, count, scale, block_dimensions=block_dimensions
    )
    return _fitted(store(pages), numbers, centroids, rounds)


def assign_vectors(
    embeddings: DataFrame,
    clusters: DataFrame,
    scale: int = SCALE,
    block_dimensions: int = BLOCK_DIMENSIONS,
) -> DataFrame:
    """The nearest of some saved `Clustering.clusters` for further vectors, with no shuffle.

    Returns `vec_id`, `cluster` and `distance`. Unusable vectors and ties are treated as in
    `cluster_vectors`, whose `scale` must be given again. Without clusters there are no rows.
    """
    if not (saved := _collect_centroids(clusters)):
        return embeddings.sparkSession.createDataFrame([], _ASSIGNMENT_SCHEMA)
    numbers, centroids = saved
    count, dimensions = centroids.shape
    pages = encode_pages(
        embeddings, dimensions, count, scale, block_dimensions=block_dimensions
    )
    return _assign_clusters(pages, numbers, centroids)
