"""Test ranked search against brute-force scoring of every query-document pair."""

import math
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from chartrhyme.llm import norm_buckets, ranking
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

ITEMS = [
    *((item_id, generate_text(500 + item_id, 12)) for item_id in range(8)),
    (10, generate_text(1, 30)),
    (11, "ONE, two-words; again AND again"),
    (12, "İ ẞ 漢字かな É unheard0f"),
    (13, generate_text(907, 30_000)),
    (14, None),
    (15, " ?! "),
    (16, "unheard0f"),
    (17, generate_text(913, 20)),
    (17, generate_text(910, 20)),
    (None, generate_text(914, 20)),
]


def terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def brute_force_top_k(rows, items, k=50):
    docs = [
        (doc_id, term_freqs)
        for doc_id, text, _ in rows
        if (term_freqs := Counter(terms(text)))
    ]
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in docs)
    terms_by_item = defaultdict(set)
    results = []
    for item_id, text in items:
        terms_by_item[item_id].update(terms(text))

    def score_document(query_terms, term_freqs):
        length_norm = 50 + 50 * term_freqs.total() * len(docs) // total_terms
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 20 * length_norm))
            for term in query_terms & term_freqs.keys()
        )

    for item_id, query_terms in terms_by_item.items():
        top_docs = sorted(
            (-score_document(query_terms, term_freqs), doc_id is None, doc_id)
            for doc_id, term_freqs in docs
        )[:k]
        results += [
            (item_id, index + 1, doc_id, -neg_score)
            for index, (neg_score, _, doc_id) in enumerate(top_docs)
            if neg_score < 0
        ]
    return sort_nulls_first(results)


def create_queries_df(spark, items):
    return with_conflicting_columns(
        create_df(spark, "item_id long, text string", items)
    )


@pytest.fixture(scope="module")
def rows():
    varied_texts = [generate_text(seed, 3 + seed * 7 % 200) for seed in range(2, 400)]
    return (
        make_document_rows([*varied_texts, *[generate_text(1, 30)] * 70])
        + [(None, generate_text(1, 30), "a")]
        + EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("top", [3, 50, 2000])
def test_rankings_match_brute_force(spark, monkeypatch, rows, top):
    monkeypatch.setattr(norm_buckets, "BUCKET_VECTORS", 16)
    ranked_df = ranking.search(
        documents(spark, rows), create_queries_df(spark, ITEMS), top
    )
    assert collect_sorted_rows(ranked_df) == brute_force_top_k(rows, ITEMS, top)


def test_splits_queries_into_multiple_blocks_when_over_size_limit(spark, rows):
    items = ITEMS[8:12]
    ranked_df = ranking.search(
        documents(spark, rows), create_queries_df(spark, items), block_bytes=4000
    )
    assert collect_sorted_rows(ranked_df) == brute_force_top_k(rows, items)
    assert len({path.split("/")[-2] for path in ranked_df.inputFiles()}) > 1


@pytest.mark.parametrize("is_shared", [True, False], ids=["same terms", "other terms"])
def test_blocks_share_one_corpus_scan_when_terms_fit_size_limit(
    spark, monkeypatch, rows, is_shared
):
    original_impact_vectors = ranking.impact_vectors
    calls = []

    def spy_impact_vectors(*args):
        calls.append(args)
        return original_impact_vectors(*args)

    monkeypatch.setattr(ranking, "impact_vectors", spy_impact_vectors)
    items = [
        (n, f"{generate_text(n, 6)} {'x' * 900}{0 if is_shared else n}")
        for n in range(2)
    ]
    ranked_df = ranking.search(
        documents(spark, rows), create_queries_df(spark, items), block_bytes=1500
    )
    assert collect_sorted_rows(ranked_df) == brute_force_top_k(rows, items)
    assert len({path.split("/")[-2] for path in ranked_df.inputFiles()}) == 2
    assert len(calls) == (1 if is_shared else 2)


def test_empty_tables_return_no_rankings(spark, rows):
    assert (
        ranking.search(
            documents(spark, []), create_queries_df(spark, ITEMS[:2])
        ).count()
        == 0
    )
    assert (
        ranking.search(documents(spark, rows), create_queries_df(spark, [])).count()
        == 0
    )


def make_record_batch(matrix):
    return pa.record_batch(
        {
            "doc_id": np.arange(len(matrix)),
            "terms": [np.flatnonzero(row) for row in matrix],
            "impacts": [row[row > 0] for row in matrix],
            "length": np.linalg.norm(matrix, axis=1),
        }
    )


def test_coordinate_bounds_retain_top_k_and_prune_most_candidates():
    rng = np.random.default_rng(1)
    matrix = rng.integers(1, 10**6, (500, 40)) * (
        rng.random((500, 40)) < 1 / np.arange(1, 41)
    )
    bucket = norm_buckets.NormBucket(make_record_batch(matrix), 40)
    n_candidates = 0
    for trial in range(50):
        term_ids = np.array(sorted(random.Random(trial).sample(range(40), 12)))
        query = norm_buckets.Query(term_ids, 100 * term_ids + 1)
        exact_scores = matrix[:, term_ids] @ query.weights
        threshold = np.sort(exact_scores)[-10]
        candidates = bucket.survivors(query, threshold, top=10)
        assert set(np.flatnonzero(exact_scores >= threshold)) <= set(candidates)
        assert (
            bucket.scores(query, candidates).tolist()
            == exact_scores[candidates].tolist()
        )
        n_candidates += len(candidates)
    assert n_candidates < 50 * 500 / 10


def test_skips_bucket_of_low_norm_vectors(monkeypatch):
    monkeypatch.delattr(norm_buckets.NormBucket, "survivors")
    query = norm_buckets.Query(np.array([0, 1]), np.array([3, 4]))
    accumulator = norm_buckets.TopKAccumulator([query], 2, np.array([51]), top=1)
    accumulator.add(make_record_batch(np.array([[6, 8], [1, 1]])))
    assert len(accumulator.rows()) == 0
