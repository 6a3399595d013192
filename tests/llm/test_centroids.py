"""Test dictionary-encoded subvector clustering against a pure-Python integer k-means reference."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.errors import PythonException

from chartrhyme.llm import centroids
from tests.llm.corpora import sort_nulls_first, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0] * 6,
    [1.0] * 8,
    [None] + [1.0] * 6,
    [math.nan] * 7,
    [-math.inf] * 7,
]


def reference_kmeans(rows, dimensions, count=8, rounds=10):
    quantized_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or []) == dimensions
        if None not in vector and all(map(math.isfinite, vector))
    ]

    def sampling_key(row):
        return (
            row[0] is None,
            hashlib.sha256(f"3:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    def find_nearest(vector):
        distances = (
            sum((a - b) ** 2 for a, b in zip(vector, center)) for center in centers
        )
        return min(
            (distance, cluster_id) for cluster_id, distance in enumerate(distances)
        )[::-1]

    centers = [vector for _, vector in sorted(quantized_rows, key=sampling_key)[:count]]
    for _ in range(rounds):
        labels = [find_nearest(vector)[0] for _, vector in quantized_rows]
        for cluster_id in set(labels):
            members = [
                vector
                for (_, vector), label in zip(quantized_rows, labels)
                if label == cluster_id
            ]
            centers[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return (
        sort_nulls_first(
            (vec_id, *find_nearest(vector)) for vec_id, vector in quantized_rows
        ),
        centers,
    )


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<double>", rows)
    )


def assert_matches_reference(spark, rows, **options):
    result = centroids.cluster_vectors(create_embeddings_df(spark, rows), 7, **options)
    assignments, centers = reference_kmeans(rows, 7)
    assert collect_sorted_rows(result.assignments) == assignments
    distances = [
        [distance for _, label, distance in assignments if label == cluster_id]
        for cluster_id in range(len(centers))
    ]
    expected = [
        (n, center, len(distances[n]), sum(distances[n]))
        for n, center in enumerate(centers)
    ]
    assert collect_sorted_rows(result.clusters) == expected
    assert result.inertia == sum(map(sum, distances))


@pytest.mark.parametrize("block_dimensions", [2, 7])
def test_clusters_match_reference_kmeans(spark, monkeypatch, block_dimensions):
    monkeypatch.setattr(centroids, "_MAX_PAGE_ROWS", 37)
    rng = random.Random(5)
    vectors = [[rng.gauss(0, 1) for _ in range(7)] for _ in range(200)]
    discrete_vectors = [
        [rng.choice([-0.5, 0.0, 0.5]) for _ in range(7)] for _ in range(100)
    ]
    rows = list(
        enumerate(
            [
                *vectors,
                *discrete_vectors,
                *[vectors[0]] * 150,
                [9e4] * 7,
                *INVALID_EMBEDDINGS,
            ],
            -20,
        )
    )
    rows += [
        (None, vectors[1]),
        *((vec_id, vectors[2]) for vec_id in range(-20, 430, 3)),
    ]
    assert_matches_reference(spark, rows, block_dimensions=block_dimensions)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        list(enumerate(INVALID_EMBEDDINGS)),
        [(None, [-0.3] * 7), (1, [0.2] * 7), (1, [0.1] * 7)],
        [(vec_id, [0.5] * 7) for vec_id in range(20)],
    ],
    ids=["empty", "unusable", "fewer than clusters", "all tied"],
)
def test_small_and_degenerate_tables(spark, rows):
    assert_matches_reference(spark, rows)


def test_page_encoding_deduplicates_subvectors_losslessly():
    vectors = np.random.default_rng(2).integers(-1, 2, (500, 5))
    page = centroids.EncodedPage.encode(vectors, 2)
    assert [len(dictionary) for dictionary in page.dictionaries] == [9, 9, 3]
    decoded = np.hstack(
        [dictionary[codes] for dictionary, codes in zip(page.dictionaries, page.codes)]
    )
    assert np.array_equal(decoded, vectors)


def test_raises_on_int64_distance_overflow(spark):
    with pytest.raises(PythonException, match="smaller scale"):
        centroids.cluster_vectors(
            create_embeddings_df(spark, [(1, [1e7] * 7), (2, [0.0] * 7)]), 7
        )


def test_assigns_new_vectors_to_nearest_saved_cluster(spark):
    rng = random.Random(8)
    rows = [(vec_id, [rng.gauss(0, 1) for _ in range(7)]) for vec_id in range(120)]
    saved_clusters = centroids.cluster_vectors(
        create_embeddings_df(spark, rows[:60]), 7
    ).clusters.filter("cluster > 1")
    centers = collect_sorted_rows(saved_clusters, "cluster", "centroid")

    def find_nearest(vector):
        quantized = [math.floor(1024 * x) for x in vector]
        return min(
            (sum((a - b) ** 2 for a, b in zip(quantized, c)), n) for n, c in centers
        )[::-1]

    new_rows = [*rows[60:], rows[60], (None, rows[0][1])]
    embeddings_df = create_embeddings_df(
        spark, [*new_rows, *enumerate(INVALID_EMBEDDINGS, 500)]
    )
    expected = sort_nulls_first(
        (vec_id, *find_nearest(vector)) for vec_id, vector in new_rows
    )
    assert (
        collect_sorted_rows(centroids.assign_vectors(embeddings_df, saved_clusters))
        == expected
    )
    assert centroids.assign_vectors(embeddings_df, saved_clusters.limit(0)).count() == 0


def test_warm_start_matches_full_run_and_preserves_cluster_ids(spark):
    rng = random.Random(9)
    rows = list(
        enumerate(
            [
                *([rng.gauss(0, 1) for _ in range(7)] for _ in range(200)),
                *INVALID_EMBEDDINGS,
            ]
        )
    )
    initial = centroids.cluster_vectors(create_embeddings_df(spark, rows), 7, rounds=1)
    saved_clusters = initial.clusters.selectExpr("10 * cluster AS cluster", "centroid")
    result = centroids.refine_clusters(
        create_embeddings_df(spark, rows), saved_clusters, rounds=2
    )
    assignments, centers = reference_kmeans(rows, 7, rounds=3)
    assert collect_sorted_rows(result.assignments) == [
        (i, 10 * label, distance) for i, label, distance in assignments
    ]
    assert collect_sorted_rows(result.clusters, "cluster", "centroid") == list(
        zip(range(0, 80, 10), centers)
    )
    assert (
        result.inertia
        == sum(distance for *_, distance in assignments)
        < initial.inertia
    )
    with pytest.raises(ValueError, match="no clusters"):
        centroids.refine_clusters(
            create_embeddings_df(spark, rows), saved_clusters.limit(0)
        )
