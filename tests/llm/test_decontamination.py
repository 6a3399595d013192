"""Test benchmark overlap detection against a brute-force search over all alignments."""

import random
import re

import pytest

from chartrhyme.llm import decontamination
from chartrhyme.llm.decontamination import OverlapTolerance
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

ITEMS = [
    (0, generate_text(1, 40)),
    (1, generate_text(2, 14)),
    (2, generate_text(3, 9)),
    (3, generate_text(4, 5)),
    (4, None),
]
ITEMS += [
    (5, "What is the capital of Burkina Faso?"),
    (6, "Yes."),
    (7, "None of these"),
]


def create_benchmark_df(spark, items=ITEMS):
    return with_conflicting_columns(
        create_df(spark, "item_id long, text string", items)
    )


def tokens(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_overlaps(texts):
    for doc_id, doc_tokens in enumerate(map(tokens, texts)):
        for item_id, item_tokens in (
            (item_id, tokens(text)) for item_id, text in ITEMS
        ):
            for offset in (
                range(-len(item_tokens), len(doc_tokens))
                if len(item_tokens) >= 4 or item_tokens == doc_tokens
                else ()
            ):
                aligned_positions = range(
                    max(offset, 0), min(offset + len(item_tokens), len(doc_tokens))
                )
                equal_positions = [
                    pos
                    for pos in aligned_positions
                    if doc_tokens[pos] == item_tokens[pos - offset]
                ]
                windows = (
                    [pos for pos in equal_positions if start <= pos < start + 13]
                    for start in equal_positions
                )
                if matched := {
                    pos
                    for window in windows
                    if len(window) >= min(11, len(item_tokens))
                    for pos in window
                }:
                    yield doc_id, item_id, min(matched), max(matched) + 1, len(matched)


def test_overlaps_match_brute_force(spark):
    rng, texts = random.Random(5), []
    for seed in range(100, 300):
        excerpt_slice = slice(rng.choice([0, 0, 2]), rng.choice([None, None, -2]))
        words = tokens(rng.choice(ITEMS[:4])[1])[excerpt_slice]
        substitution_rate = rng.choice([0, 0.1, 0.2, 0.3])
        noisy_excerpt = " ".join(
            "other" if rng.random() < substitution_rate else word for word in words
        )
        prefix = generate_text(seed, rng.choice([0, 30]))
        suffix = generate_text(seed + 500, rng.choice([0, 9]))
        texts.append(f"{prefix} {noisy_excerpt} {suffix}")
    overlaps_df = decontamination.benchmark_overlaps(
        documents(spark, make_document_rows(texts)), create_benchmark_df(spark)
    )
    expected = sort_nulls_first(brute_force_overlaps(texts))
    assert collect_sorted_rows(overlaps_df.drop("text_hash")) == expected
    assert 40 < len(expected) < 160


def test_detects_leaks_despite_case_punctuation_and_substitutions_and_keeps_edge_case_rows(
    spark,
):
    words = tokens(ITEMS[0][1])
    substituted_text = " ".join(
        "other" if pos % 5 == 4 else word for pos, word in enumerate(words)
    )
    contaminated_rows = [
        (1, f"Q: {' -- '.join(words).upper()}?", "a"),
        (None, substituted_text, "a"),
    ] * 2
    docs_df = documents(spark, contaminated_rows + EDGE_CASE_ROWS)
    benchmark_df = create_benchmark_df(spark, ITEMS * 2)

    report = [
        row[:3]
        for row in collect_sorted_rows(
            decontamination.contamination(docs_df, benchmark_df)
        )
    ]
    expected_clean = [(row[0], False, 0) for row in EDGE_CASE_ROWS]
    assert report == sort_nulls_first(
        [(1, True, 1), (None, True, 1)] * 2 + expected_clean
    )
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(
        clean_df, "doc_id", "text", "source"
    ) == sort_nulls_first(EDGE_CASE_ROWS)


def test_short_items_require_full_match(spark):
    question = ITEMS[5][1]
    texts = [
        question,
        f"Quiz: {question.upper()} Go on.",
        question.replace("capital", "flag"),
    ]
    texts += [
        "yes!",
        "Yes, and no.",
        "none",
        "of these",
        "(None of these)",
        "None of these fit.",
    ]
    overlaps_df = decontamination.benchmark_overlaps(
        documents(spark, make_document_rows(texts)), create_benchmark_df(spark)
    )
    assert collect_sorted_rows(overlaps_df.drop("text_hash")) == sort_nulls_first(
        brute_force_overlaps(texts)
    )
    assert collect_sorted_rows(overlaps_df, "doc_id", "item_id") == [
        (0, 5),
        (1, 5),
        (3, 6),
        (7, 7),
    ]


def test_overlap_ties_break_by_lowest_item_id_then_earliest_position(spark):
    text_a = generate_text(1, 20)
    text_b = generate_text(2, 20)
    docs_df = documents(spark, make_document_rows([f"{text_b} {text_a} {text_a}"]))
    report_df = decontamination.contamination(
        docs_df, create_benchmark_df(spark, [(8, text_b), (3, text_a)])
    )
    assert collect_sorted_rows(report_df) == [(0, True, 2, 20, 3, 20, 40)]


def test_detects_full_and_suffix_matches_of_very_long_item(spark):
    words = tokens(generate_text(1, 60_000))
    docs_df = documents(
        spark, make_document_rows([" ".join(words), " ".join(words[-15:])])
    )
    report_df = decontamination.contamination(
        docs_df, create_benchmark_df(spark, [(1, " ".join(words))])
    )
    assert collect_sorted_rows(report_df, "doc_id", "matched_tokens") == [
        (0, 60_000),
        (1, 15),
    ]


def test_detects_item_with_null_id(spark):
    text = generate_text(1, 40)
    docs_df = documents(spark, make_document_rows([text]))
    benchmark_df = create_benchmark_df(spark, [(None, text)])
    assert collect_sorted_rows(
        decontamination.contamination(docs_df, benchmark_df)
    ) == [(0, True, 1, 40, None, 0, 40)]


def test_handles_empty_tables(spark):
    docs_df = documents(spark, make_document_rows([generate_text(1, 40)]))
    assert (
        decontamination.drop_contaminated(
            docs_df, create_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        decontamination.contamination(
            documents(spark, []), create_benchmark_df(spark)
        ).count()
        == 0
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapTolerance(masks=("1111111",))
