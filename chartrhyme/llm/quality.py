"""Quality rules, run as a short-circuit cascade of built-in Spark expressions.

Each rule's cost and selectivity are estimated on a sample, and the rules are ordered by rejections
per unit of cost. Evaluation stops at the first rule that rejects a document, so expensive rules run
only on documents that pass the cheap ones. Rule order affects cost, never which documents are kept.

A null or empty text has no words and is rejected. Rows are evaluated independently, and duplicates
get the same result.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from chartrhyme.llm.corpus import WORD_PATTERN, let, select_texts, text_or_empty
from chartrhyme.sources.scratch import materialize, scratch_scope

SAMPLE_ROWS = 1000
_REPEAT_WINDOW = 5
_CLOCK_NOISE_SECONDS = 0.01


def _word_chars(words: Column) -> Column:
    return length(concat_ws("", words))


def _match_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda text: regexp_count(text, lit(pattern))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_adjacent_duplicates(words: Column) -> Column:
    return size(F.filter(words, lambda word, i: word == get(words, i - 1)))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by a 5-gram that occurs at least twice in the text.

    Most texts have no duplicate n-grams, so hashes are checked first to skip the sort for them.
    """

    def map_ngrams(combine: Callable[..., Column]) -> Column:
        starts = sequence(lit(0), size(words) - _REPEAT_WINDOW)
        return transform(
            starts,
            lambda i: combine(
                i, *(words[i + offset] for offset in range(_REPEAT_WINDOW))
            ),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.words.isin(
                get(sorted_ngrams, i - 1).words, get(sorted_ngrams, i + 1).words
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    hashes = map_ngrams(lambda _, *ngram: xxhash64(*ngram))
    ngrams = map_ngrams(
        lambda i, *ngram: struct(
            concat_ws(" ", *ngram).alias("words"), i.alias("start")
        )
    )
    return (
        when(size(words) <= _REPEAT_WINDOW, 0)
        .when(let(hashes, _count_duplicates) == 0, 0)
        .otherwise(
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )


# Measures available to rules, as name -> (input measure, function that computes it).
MEASURES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "words": ("text", lambda text: regexp_extract_all(text, lit(WORD_PATTERN), 0)),
    "lines": ("text", _non_blank_lines),
    "n_words": ("words", size),
    "n_lines": ("lines", size),
    "word_chars": ("words", _word_chars),
    "n_symbols": ("text", _match_counter(r"[#*$%&|<>]")),
    "n_capital_runs": ("text", _match_counter(r"\p{Lu}{2,}")),
    "n_letter_runs": ("text", _match_counter(r"\p{L}+")),
    "n_dup_lines": ("lines", _count_duplicates),
    "n_stutters": ("words", _count_adjacent_duplicates),
    "n_repeat_words": ("words", _count_repeated_ngram_words),
}


@dataclass(frozen=True)
class Rule:
    """Rejects a document if the `rejects` predicate is true for the measures named in `reads`."""

    name: str
    reads: tuple[str, ...]
    rejects: Callable[..., Column]


def max_ratio_rule(name: str, numerator: str, denominator: str, percent: int) -> Rule:
    """Build a rule that rejects a document if one measure exceeds a percentage of another."""
    return Rule(
        name,
        (numerator, denominator),
        lambda a, b: 100 * a.cast("long") > percent * b.cast("long"),
    )


BASE_RULES = (
    Rule("too_few_words", ("n_words",), lambda n_words: n_words < 10),
    max_ratio_rule("repeated_passages", "n_repeat_words", "n_words", 20),
)
DEFAULT_RULES = (
    *BASE_RULES,
    max_ratio_rule("symbols", "n_symbols", "n_words", 20),
    max_ratio_rule("repeated_lines", "n_dup_lines", "n_lines", 50),
    max_ratio_rule("stuttering", "n_stutters", "n_words", 40),
    max_ratio_rule("shouting", "n_capital_runs", "n_words", 50),
    Rule(
        "few_letters",
        ("n_letter_runs", "n_words"),
        lambda runs, n_words: runs < 0.5 * n_words,
    ),
    Rule(
        "odd_word_length",
        ("word_chars", "n_words"),
        lambda chars, n_words: ~chars.between(2.0 * n_words, 20.0 * n_words),
    ),
)


def _with_measures(
    names: Sequence[str],
    computed: Mapping[str, Column],
    body: Callable[[Mapping], Column],
) -> Column:
    """Compute each missing measure and its dependencies once, then evaluate `body`."""
    missing = next((name for name in names if name not in computed), None)
    if missing is None:
        return body(computed)
    while MEASURES[missing][0] not in computed:
        missing = MEASURES[missing][0]
    dependency, measure_fn = MEASURES[missing]
    return let(
        measure_fn(computed[dependency]),
        lambda value: _with_measures(names, {**computed, missing: value}, body),
    )


def first_rejection(rules: Sequence[Rule], computed: Mapping[str, Column]) -> Column:
    """Return the name of the first rule that rejects a row, or null. Later rules are skipped.

    `computed` holds the `text` and any measures that the caller has already computed.
    """
    if not rules:
        return lit(None).cast("string")
    rule, *remaining_rules = rules

    def apply_rule(values: Mapping[str, Column]) -> Column:
        is_rejected = rule.rejects(*(values[name] for name in rule.reads))
        return when(is_rejected, rule.name).otherwise(
            first_rejection(remaining_rules, values)
        )

    return _with_measures(rule.reads, computed, apply_rule)


def _add_measure_columns(
    df: DataFrame, names: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Add count measures as columns. A generator prevents them from being recomputed per use."""
    computed = {name: col(name) for name in ("text", *names)}
    if not names:
        return df, computed
    values = _with_measures(
        names,
        {"text": col("text")},
        lambda resolved: struct(
            *(resolved[name].cast("long").alias(name) for name in names)
        ),
    )
    return df.select("*", inline(array(values))), computed


def order_by_rejection_per_cost(
    costs: Mapping[str, float], outcomes: Mapping[frozenset[str], int]
) -> list[str]:
    """Order rules greedily by the number of remaining rows they reject per second.

    `costs` holds each rule's run time in seconds. `outcomes` counts sample rows by the set of rules
    that reject them. Only remaining rows are counted, so a rule is not credited with rows that an
    earlier rule removes. Ties go to the cheaper rule.
    """
    order: list[str] = []
    while pending := [name for name in costs if name not in order]:
        remaining = [
            (rules, count)
            for rules, count in outcomes.items()
            if rules.isdisjoint(order)
        ]
        rejections = {
            name: sum(count for rules, count in remaining if name in rules)
            for name in pending
        }
        order.append(max(pending, key=lambda n: (rejections[n] / costs[n], -costs[n])))
    return order


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    measures: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[Rule]:
    """Order the rules by cost and selectivity, profiled on about `sample_rows` random documents.

    `measures` are computed for every document anyway, so they do not count towards a rule's cost.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sampled_texts = (
        docs.select(text_or_empty().alias("text"))
        .sample(fraction, seed=0)
        .repartition(1)
    )
    with scratch_scope(docs.sparkSession):
        measured_df, computed = _add_measure_columns(sampled_texts, measures)
        sample = materialize(measured_df)
        rule_exprs = {rule.name: first_rejection([rule], computed) for rule in rules}
        rejections = sample.groupBy(array_compact(array(*rule_exprs.values()))).count()
        outcomes = {frozenset(names): count for names, count in rejections.collect()}

        def time_expression(expr: Column) -> float:
            writer = sample.select(expr).write.format("noop").mode("append")
            start_time = time.perf_counter()
            writer.save()
            return time.perf_counter() - start_time

        timings = {name: time_expression(expr) for name, expr in rule_exprs.items()}
    overhead = min(timings.values(), default=0.0) - _CLOCK_NOISE_SECONDS
    order = order_by_rejection_per_cost(
        {n: s - overhead for n, s in timings.items()}, outcomes
    )
    return sorted(rules, key=lambda rule: order.index(rule.name))


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, measures: Sequence[str] = ()
) -> DataFrame:
    """Return the requested count `measures`, `kept` and `rejected_by` for each document.

    `rejected_by` is the first rule that rejected the document. If several rules would reject it,
    the one reported depends on measured timings and may differ between runs.
    """
    cascade = plan_cascade(docs, rules, measures)
    measured_df, computed = _add_measure_columns(select_texts(docs), measures)
    rejected_by = explode(array(first_rejection(cascade, computed))).alias(
        "rejected_by"
    )
    assessed_df = measured_df.select("doc_id", *measures, rejected_by)
    return assessed_df.withColumn("kept", col("rejected_by").isNull())


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return the documents that pass every rule. This is a filter on the scan, with no shuffle."""
    return docs.filter(
        first_rejection(plan_cascade(docs, rules), {"text": text_or_empty()}).isNull()
    )
