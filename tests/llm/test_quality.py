"""Test quality metrics against a Python reference, plus cascade ordering and short-circuiting."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col, raise_error

from chartrhyme.llm import quality
from chartrhyme.llm.quality import Rule
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    make_document_rows,
    generate_text,
)
from tests.support import collect_sorted_rows

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "b\n", "\n", " \n", "<é>\t", "a\r\n"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(200)
    ]
    rows = make_document_rows([*random_texts, "a " * 5, "a " * 6]) + EDGE_CASE_ROWS
    metrics_df = quality.assess_quality(documents(spark, rows), measures=METRIC_COLUMNS)
    expected = sort_nulls_first(
        (doc_id, *reference_metrics(text or "")) for doc_id, text, _ in rows
    )
    assert collect_sorted_rows(metrics_df, "doc_id", *METRIC_COLUMNS) == expected


def test_each_rule_rejects_its_target_text_and_prose_passes(spark):
    # Synthetic texts, deliberately degraded to trigger each rule.
    words = generate_text(1, 100).split()
    texts_by_rule = {
        None: generate_text(2, 10),
        "too_few_words": generate_text(2, 9),
        "repeated_passages": " ".join(words + words[:20]),
        "symbols": "### ".join(words),
        "repeated_lines": "\nyes\nyes\n".join(words),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "shouting": " ".join(words).upper(),
        "few_letters": " ".join(map(str, range(1000, 1100))),
        "odd_word_length": " ".join(word * 9 for word in words),
    }
    docs_df = documents(spark, make_document_rows(list(texts_by_rule.values())))
    assert collect_sorted_rows(quality.assess_quality(docs_df)) == [
        (i, name, not name) for i, name in enumerate(texts_by_rule)
    ]


def test_filter_preserves_columns_and_avoids_python_udfs(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS).repartition(2)
    filtered_df = quality.drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    ids_with_enough_words = [None, None, 906, 907, 910, 910, 911, 911]
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(filtered_df, "doc_id")
    ] == ids_with_enough_words
    assert not re.search(
        "Python|Arrow", filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = Rule("trap", ("text",), lambda text: raise_error(text).isNull())
    rejection_col = quality.first_rejection(
        [quality.BASE_RULES[0], raising_rule], {"text": col("text")}
    )
    docs_df = documents(spark, make_document_rows(["too short"])).repartition(2)
    assert collect_sorted_rows(docs_df.select(rejection_col)) == [("too_few_words",)]


def test_orders_rules_by_marginal_rejections_per_second():
    cost_seconds = {"slow": 10.0, "cheap": 1.0, "shadowed": 1.5, "rare": 2.0}
    outcome_counts = {
        frozenset({"slow", "cheap", "shadowed"}): 30,
        frozenset({"slow"}): 40,
        frozenset({"rare"}): 10,
        frozenset(): 500,
    }
    order = quality.order_by_rejection_per_cost(cost_seconds, outcome_counts)
    assert order == ["cheap", "rare", "slow", "shadowed"]


def test_cascade_starts_with_the_only_rule_that_rejects_sampled_rows(spark):
    docs_df = documents(
        spark,
        make_document_rows([generate_text(seed, 50).upper() for seed in range(20)]),
    )
    assert quality.plan_cascade(docs_df)[0].name == "shouting"


def test_empty_table_returns_no_rows(spark):
    assert (
        quality.assess_quality(documents(spark, []), measures=METRIC_COLUMNS).count()
        == 0
    )
