"""Test deobfuscation against exhaustive search, and toxicity scoring on held-out documents.

The insults and their obfuscations are synthetic test data.
"""

import math
import random
import re
from itertools import pairwise, product

import pyarrow as pa
import pytest

from chartrhyme.llm.deobfuscation import (
    Deobfuscator,
    character_counts,
    candidate_replacements,
)
from chartrhyme.llm.toxicity import fit_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

INSULTS = ["idiot", "moron", "loser", "stupid", "fool"]
OBFUSCATIONS = {
    "none": str,
    "leetspeak": lambda word: word.translate(str.maketrans("eios", "310$")),
    "symbols": lambda word: word.translate(str.maketrans("ilt", "!|+")),
    "spaces": " ".join,
    "wide_spaces": "   ".join,
    "two_pieces": lambda word: f"{word[:2]} {word[2:]}",
    "three_pieces": lambda word: f"{word[:2]} {word[2:-1]}  {word[-1]}".replace(
        "o", "0"
    ),
    "dots": ".".join,
    "stretching": lambda word: re.sub("([aeiou])", r"\1\1\1", word).upper(),
    "look_alikes": lambda word: word.translate(str.maketrans("oi", "оі")),
}


def generate_toxic_text(seed, obfuscate=str):
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    words.insert(rng.randrange(60), f"({obfuscate(rng.choice(INSULTS))})")
    return " ".join(words)


def create_labels_df(spark, rows):
    df = with_conflicting_columns(create_df(spark, "doc_id long, label int", rows))
    return df.drop("toxic").withColumnRenamed("label", "toxic")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_toxic_text(seed) if seed % 4 == 0 else generate_text(seed, 60)
        for seed in range(600)
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(600)]
    edge_case_labels = [(0, 1), (1, None), (None, 1), (5000, 1), (901, 0)]
    return fit_toxicity(
        documents(spark, make_document_rows(texts) + EDGE_CASE_ROWS),
        create_labels_df(spark, labels + edge_case_labels),
    )


@pytest.mark.parametrize("disguise", OBFUSCATIONS)
def test_classifies_held_out_documents_for_each_obfuscation(spark, model, disguise):
    texts = [
        generate_toxic_text(seed, OBFUSCATIONS[disguise]) for seed in range(1000, 1050)
    ]
    texts += [generate_text(seed, 200) for seed in range(2000, 2050)]
    scores = collect_sorted_rows(
        model.score(documents(spark, make_document_rows(texts)))
    )
    assert [score >= 0.3 for _, score in scores] == [True] * 50 + [False] * 50


def test_flags_insult_at_end_of_long_text_but_not_edge_case_rows(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 30_000) + " 1d10t", None)]
    scores = collect_sorted_rows(model.score(documents(spark, rows)))
    assert all(0 <= score <= 1 for _, score in scores)
    assert [(i, score >= 0.3) for i, score in scores] == sort_nulls_first(
        (r[0], r[0] == 1) for r in rows
    )


def test_score_is_noisy_or_of_distinct_restored_words(spark, model):
    def reference_score(restored):
        words = {word + " " for word in re.findall(r"[^\W\d_]+", restored)}
        matched_weights = (
            weight
            for term, weight in model.evidence.items()
            for word in words
            if word.startswith(term)
        )
        return 1 - math.exp(-model.base - sum(matched_weights))

    texts = [
        generate_toxic_text(seed, obfuscate) * 2 + generate_toxic_text(seed + 50)
        for seed, obfuscate in enumerate(OBFUSCATIONS.values())
    ]
    scored_rows = collect_sorted_rows(
        model.score(
            documents(spark, make_document_rows(texts) + EDGE_CASE_ROWS), with_text=True
        )
    )
    assert [row[1] for row in scored_rows] == pytest.approx(
        [reference_score(row[2]) for row in scored_rows]
    )


def test_does_not_flag_shared_prefixes_or_cross_word_substrings(spark, model):
    texts = [
        "a common idiom",
        "good food",
        "a morose mood",
        "stupendous",
        "a demo ronda",
    ]
    assert all(
        score < 0.3
        for _, score in collect_sorted_rows(
            model.score(documents(spark, make_document_rows(texts)))
        )
    )


def test_restored_text_preserves_numbers_and_valid_double_letters(spark, model):
    docs_df = documents(spark, make_document_rows(["F00L, m o r o n! 2024: foool"]))
    assert collect_sorted_rows(model.score(docs_df, with_text=True), "restored") == [
        ("fool, moron! 2024: fool",)
    ]


def test_viterbi_finds_minimum_cost_path(model):
    deobfuscator = Deobfuscator(model.character_counts)
    rng = random.Random(1)

    def path_cost(path):
        context, total = " ", 0.0
        for character, replacement_cost in [*path, (" ", 0.0)]:
            context, transition_cost = deobfuscator.step(context, character)
            total += replacement_cost + transition_cost
        return total

    for segment in ("".join(rng.choices("mool1 .0$", k=6)) for _ in range(100)):
        paths = list(
            product(
                *(candidate_replacements(segment, pos) for pos in range(len(segment)))
            )
        )
        decoded = deobfuscator.decode(segment)
        matching_paths = [
            path for path in paths if "".join(c for c, _ in path) == decoded
        ]
        assert min(map(path_cost, matching_paths)) == pytest.approx(
            min(map(path_cost, paths))
        )


def test_chunked_deobfuscation_matches_full_text_deobfuscation(model):
    deobfuscator = Deobfuscator(model.character_counts, INSULTS)
    rng = random.Random(2)
    fragments = [
        *"mor0n!.$\nΣéİﬁ\xa0\N{COMBINING ACUTE ACCENT}",
        *" " * 8,
        "fool",
        "l o s",
        "MO R0N",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    distinct_chunks, chunk_indices, offsets = deobfuscator.restore_chunks(
        pa.array(texts)
    )
    reassembled = [
        "".join(distinct_chunks[i] for i in chunk_indices[start:end])
        for start, end in pairwise(offsets)
    ]
    assert reassembled == [deobfuscator.restore(text) for text in texts]


def test_character_counts_cover_all_texts_regardless_of_partitioning(spark):
    docs_df = documents(spark, make_document_rows(["Abcd, a", None, "a 12 abc"]))
    expected = {" a": 4, " a ": 2, " ab": 2, " abc": 2, "abcd": 1, "bcd ": 1, "abc ": 1}
    assert (
        character_counts(docs_df)
        == character_counts(docs_df.repartition(5))
        == expected
    )


def test_rare_ngrams_back_off_to_suffixes_when_max_grams_is_exceeded(spark):
    docs_df = documents(
        spark, make_document_rows(["abcd " * 9, generate_text(1, 50), "щи"])
    )
    full_counts = character_counts(docs_df)
    capped_counts = character_counts(docs_df, max_grams=5)
    assert (
        sum(capped_counts.values()) == sum(full_counts.values())
        and len(capped_counts) < len(full_counts) / 3
    )
    assert (capped_counts["abcd"], capped_counts["щ"], capped_counts["и"]) == (9, 1, 1)


def test_scores_zero_without_toxic_labels_and_handles_empty_input(spark):
    docs_df = documents(spark, make_document_rows(["idiot", None]))
    empty_df = documents(spark, [])
    assert collect_sorted_rows(
        fit_toxicity(docs_df, create_labels_df(spark, [(0, 0)])).score(docs_df)
    ) == [(0, 0), (1, 0)]
    assert (
        fit_toxicity(empty_df, create_labels_df(spark, [])).score(empty_df).count() == 0
    )


def test_predicts_base_rate_without_predictive_words(spark):
    docs_df = documents(spark, make_document_rows([None] * 40))
    scores_df = fit_toxicity(
        docs_df, create_labels_df(spark, [(i, i % 2) for i in range(40)])
    ).score(docs_df)
    assert collect_sorted_rows(scores_df, "score")[0][0] == pytest.approx(0.5, abs=0.02)
