"""Test repeated passage detection against brute-force window counts and maximal repeats."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartrhyme.llm import repeats
from chartrhyme.llm.repeats import find_repeats
from chartrhyme.llm.suffix_array import cut_segments, scan_bucket, scan_heads
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    make_document_rows,
    generate_text,
)
from tests.support import collect_sorted_rows


def brute_force_repeats(rows, size):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    window_counts = Counter(
        raw[pos : pos + size]
        for _, raw in encoded_docs
        for pos in range(len(raw) - size + 1)
    )
    results = []
    for doc_id, raw in encoded_docs:
        repeat_mask = np.zeros(len(raw), bool)
        for pos in range(len(raw) - size + 1):
            repeat_mask[pos : pos + size] |= window_counts[raw[pos : pos + size]] > 1
        spans = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        retained_bytes = np.frombuffer(raw, np.uint8)[~repeat_mask].tobytes()
        results.append(
            (doc_id, len(raw), list(map(tuple, spans.tolist())), retained_bytes)
        )
    return sort_nulls_first(results)


def brute_force_maximal_repeats(texts, size):
    spans_by_substring = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + size, len(text) + 1):
                spans_by_substring[text[start:end]].append((doc_id, start, end))

    def is_maximal(spans):
        left_contexts = {
            texts[doc][start - 1] if start else doc for doc, start, _ in spans
        }
        right_contexts = {texts[doc][end : end + 1] or doc for doc, _, end in spans}
        return len(left_contexts) > 1 and len(right_contexts) > 1

    maximal_repeats = (
        (len(text), spans)
        for text, spans in spans_by_substring.items()
        if is_maximal(spans)
    )
    return sorted(
        (length, [(doc, start) for doc, start, _ in spans])
        for length, spans in maximal_repeats
    )


def collect_repeat_groups(occurrences_df):
    groups = groupby(collect_sorted_rows(occurrences_df), lambda row: row[:2])
    return sorted((length, [row[2:] for row in rows]) for (_, length), rows in groups)


def limit_scan_size(scan, max_segments):
    def scan_with_limit(segments, window):
        if len(segments) > max_segments:
            raise OverflowError("a crowded bucket reached a task")
        return scan(segments, window)

    return scan_with_limit


def test_repeat_removal_matches_brute_force_on_injected_passages_and_edge_cases(spark):
    passage = generate_text(1, 90)
    min_length_passage = "".join(random.Random(2).choices("abcdefgh", k=200))
    texts = [
        f"{generate_text(seed, 40)} {passage} {generate_text(seed + 50, 40)}"
        for seed in range(10, 14)
    ]
    texts += [
        f"1{min_length_passage}2",
        f"3{min_length_passage}4",
        f"5{min_length_passage[:199]}6",
        min_length_passage[:120],
        min_length_passage[120:],
        "z" * 201,
    ]
    texts += [
        "y" * 200,
        f"{generate_text(3, 60)} / {generate_text(4, 9)} / {generate_text(3, 60)}",
        generate_text(5, 300),
    ]
    rows = make_document_rows(texts) + EDGE_CASE_ROWS
    assert collect_sorted_rows(
        find_repeats(documents(spark, rows)).removed()
    ) == brute_force_repeats(rows, 200)


@pytest.mark.parametrize("bucket_segments", [2, 500])
def test_finds_all_occurrences_of_all_maximal_repeats(spark, bucket_segments):
    rng = random.Random(7)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(25)]
    texts += ["ab" * 30, "b" * 40, texts[3], "c" + texts[4] + "c", texts[4][:-3]]
    result = find_repeats(
        documents(spark, make_document_rows(texts)), 10, bucket_segments
    )
    assert collect_sorted_rows(result.removed()) == brute_force_repeats(
        make_document_rows(texts), 10
    )
    assert collect_repeat_groups(
        result.maximal_repeats(bucket_segments)
    ) == brute_force_maximal_repeats(texts, 10)


def test_shared_prefix_with_many_suffixes_does_not_cause_bucket_skew(
    spark, monkeypatch
):
    rng = random.Random(3)
    suffixes = ["".join(rng.choices("abcd", k=rng.randint(0, 14))) for _ in range(120)]
    texts = [
        f"{rng.choice(['', 'x', 'y'])}common start {suffix}" for suffix in suffixes * 2
    ]
    monkeypatch.setattr(repeats, "scan_heads", limit_scan_size(scan_heads, 20))
    result = find_repeats(documents(spark, make_document_rows(texts)), 10)
    assert collect_repeat_groups(
        result.maximal_repeats(bucket_segments=20)
    ) == brute_force_maximal_repeats(texts, 10)


def test_passage_in_every_document_does_not_cause_bucket_skew(spark, monkeypatch):
    rows = make_document_rows(
        [
            f"{generate_text(i, 40)} {generate_text(0, 50)} {generate_text(-i - 999, 40)}"
            for i in range(1, 300)
        ]
    )
    monkeypatch.setattr(repeats, "scan_bucket", limit_scan_size(scan_bucket, 40))
    result = find_repeats(documents(spark, rows), bucket_segments=40)
    assert collect_sorted_rows(result.removed()) == brute_force_repeats(rows, 200)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=60), max_size=5),
    st.integers(1, 12),
    st.integers(0, 11),
)
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, size, slack
):
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    segments = cut_segments(
        data, np.cumsum([0, *map(len, texts)]), size, max(size - slack, 1)
    )
    windows = [
        (doc_index, pos, anchor)
        for doc_index, start, length, anchor, _ in zip(*segments)
        for pos in range(start, start + length - size + 1)
    ]
    expected = [
        (i, pos) for i, text in enumerate(texts) for pos in range(len(text) - size + 1)
    ]
    assert [window[:2] for window in windows] == expected
    window_anchor_pairs = {
        (texts[doc_index][pos : pos + size], anchor)
        for doc_index, pos, anchor in windows
    }
    assert len(window_anchor_pairs) == len(
        {window for window, _ in window_anchor_pairs}
    )


def test_empty_table_returns_no_repeats(spark):
    result = find_repeats(documents(spark, []))
    assert result.removed().count() == result.maximal_repeats().count() == 0
