"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
import string

import pytest
import xxhash

from chartrhyme.llm import simhash
from chartrhyme.llm.corpus import store
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    make_document_rows,
    generate_text,
)
from tests.support import get_executed_operators, create_df, collect_sorted_rows

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def to_signed_int64(value):
    return value - (1 << 64) * (value >= 1 << 63)


def hamming_distance(a, b):
    return ((a ^ b) % (1 << 64)).bit_count()


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def brute_force_deduplicate(rows):
    fingerprints = [reference_fingerprint(text) for _, text, _ in rows]
    results = []
    for (doc_id, _, _), fingerprint in zip(rows, fingerprints):
        component, size = {fingerprint}, 0
        while size < (size := len(component)):
            component |= {
                a
                for a in fingerprints
                for b in component
                if hamming_distance(a, b) <= 3
            }
        member_ids = [
            row[0]
            for row, fp in zip(rows, fingerprints)
            if fp in component and row[0] is not None
        ]
        results.append((doc_id, fingerprint, min(member_ids, default=None)))
    return sort_nulls_first(results)


@pytest.fixture(scope="module")
def rows():
    words = generate_text(1, 900).split()
    versions = []
    for edit_index in range(40):
        words[edit_index * 20] = "edited"
        versions.append(" ".join(words))
    unrelated_texts = [generate_text(seed, 60) for seed in range(2, 12)]
    return (
        make_document_rows(
            [
                *versions,
                *unrelated_texts,
                unrelated_texts[0].upper(),
                *[unrelated_texts[1]] * 30,
            ]
        )
        + EDGE_CASE_ROWS
    )


def test_groups_match_brute_force(spark, rows):
    groups_df = simhash.near_duplicate_groups(documents(spark, rows))
    expected = brute_force_deduplicate(rows)
    assert (
        collect_sorted_rows(groups_df, "doc_id", "fingerprint", "component_id")
        == expected
    )
    connected_pairs = [
        (a, b)
        for _, a, x in expected
        for _, b, y in expected
        if x == y and x is not None
    ]
    assert any(hamming_distance(a, b) > 3 for a, b in connected_pairs)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, rows):
    docs_df = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, component_id in brute_force_deduplicate(rows)
        if doc_id == component_id
    }
    assert deduplicated_df.columns == docs_df.columns
    actual = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in collect_sorted_rows(deduplicated_df, "doc_id", "text")
    ]
    assert sort_nulls_first(actual) == sort_nulls_first(representatives)


@pytest.mark.parametrize("max_distance, segments", [(3, 2), (3, 4), (6, 3)])
def test_finds_all_links_in_skewed_buckets(spark, monkeypatch, max_distance, segments):
    monkeypatch.setattr(simhash, "_BUCKET_CELL", (8, 8))
    rng = random.Random(3)
    bit_positions = [0, 1, 2, 15, 16, 20, 21, 31, 32, 42, 43, 62, 63]
    centres = [0, (1 << 64) - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 6)))
        for _ in range(300)
    )
    fingerprints = {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    links = collect_sorted_rows(
        simhash.hamming_links(fingerprints_df, max_distance, segments)
    )
    expected = {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and hamming_distance(a, b) <= max_distance
    }
    assert {tuple(sorted(link)) for link in links} == expected


def get_join_operators(df):
    return [
        line.split()[0]
        for line in get_executed_operators(df)
        if "Join" in line.split()[0]
    ]


def test_lookup_join_avoids_broadcast_for_small_materialized_table(spark, monkeypatch):
    stored_dfs = []
    monkeypatch.setattr(simhash, "store", lambda df: stored_dfs.append(df) or store(df))
    simhash.hamming_links(
        store(spark.range(1000).selectExpr("xxhash64(id) AS fingerprint"))
    )
    assert [get_join_operators(df) for df in stored_dfs] == [["SortMergeJoin"]]


def test_joins_documents_to_groups_without_broadcast(spark, rows):
    groups_df = simhash.near_duplicate_groups(documents(spark, rows[-20:]))
    assert get_join_operators(groups_df)[0] == "SortMergeJoin"


def test_empty_table_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0
