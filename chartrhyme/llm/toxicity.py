"""Toxicity scoring on deobfuscated text.

The classifier is a noisy-OR: each distinct word has some probability of making its document toxic,
so one insult counts as much in a long text as in a short one. A word's weight is the sum over its
terms, which are the word itself and its stems. A stem is a toxic word, or a common prefix at which
toxic words diverge. Stems generalize to word forms not seen in the training data.

A null or empty text gets the model's base rate. Each row is scored independently, from its text
only. Null labels and labels without an id are ignored. If there are no toxic labels, all scores
are 0.
"""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    lit,
    log,
    nvl,
    sort_array,
    xxhash64,
)

from chartrhyme.llm.corpus import map_slices, store, select_texts
from chartrhyme.llm.deobfuscation import Deobfuscator, character_counts
from chartrhyme.sources.scratch import scratch_scope

MAX_TRAINING_ROWS = 30_000

_LETTERS = re.compile(r"[^\W\d_]+")
_PREFIX_LENGTHS = (4, 5, 6, 7)
_PENALTY = 1.0
_ITERATIONS = 300
_SLICE_BYTES = 1 << 22


def _terms(word: str) -> list[str]:
    """Return the word's prefixes, plus the whole word marked by a trailing space."""
    return [*(word[:size] for size in _PREFIX_LENGTHS if size <= len(word)), word + " "]


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR classifier: P(toxic) = 1 - exp(-(`base` + sum of term weights in `evidence`))."""

    character_counts: Mapping[str, int]
    evidence: Mapping[str, float]
    base: float

    def score(self, docs: DataFrame, with_text: bool = False) -> DataFrame:
        """Return each document's `score` from 0 to 1 and, optionally, its `restored` text."""
        weights, base = self.evidence, self.base
        lexicon = (term.rstrip() for term in weights if term.endswith(" "))
        deobfuscator = Deobfuscator(self.character_counts, lexicon)
        prefix_length = _PREFIX_LENGTHS[0]
        prefixes = {term.rstrip()[:prefix_length] for term in weights}

        def find_candidate_words(text: str) -> list[str]:
            return [
                word
                for word in _LETTERS.findall(text)
                if word[:prefix_length] in prefixes
            ]

        def sum_weights(text: str) -> float:
            words = sorted(set(find_candidate_words(text)))
            return base + sum(
                weights.get(term, 0.0) for word in words for term in _terms(word)
            )

        def score_batch(batch: pa.RecordBatch) -> list:
            unique_chunks, chunk_ids, offsets = deobfuscator.restore_chunks(
                batch["text"]
            )
            chunks = np.array(unique_chunks, object)
            ids_by_doc = np.split(chunk_ids, offsets[1:-1])
            is_candidate = np.array(
                [bool(find_candidate_words(chunk)) for chunk in unique_chunks], bool
            )
            totals = [
                sum_weights(" ".join(chunks[ids[is_candidate[ids]]]))
                for ids in ids_by_doc
            ]
            columns = [batch["doc_id"], -np.expm1(-np.array(totals))]
            return (
                [*columns, ["".join(chunks[ids]) for ids in ids_by_doc]]
                if with_text
                else columns
            )

        schema = "doc_id long, score double" + ", restored string" * with_text
        return map_slices(
            select_texts(docs), score_batch, schema, slice_bytes=_SLICE_BYTES
        )


def _labelled_terms(
    docs: DataFrame, labels: DataFrame, deobfuscator: Deobfuscator, max_rows: int
) -> DataFrame:
    """Return `toxic` and the deobfuscated text's `terms` for at most `max_rows` labelled ids."""
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = store(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    )

    def extract_terms(batch: pa.RecordBatch) -> list:
        word_sets = (
            set(_LETTERS.findall(deobfuscator.restore(t)))
            for t in batch["text"].to_pylist()
        )
        return [
            batch["toxic"],
            [[term for word in words for term in _terms(word)] for words in word_sets],
        ]

    sample = select_texts(docs).join(broadcast(sampled_labels), "doc_id")
    return store(
        map_slices(sample, extract_terms, "toxic boolean, terms array<string>")
    )


def _select_toxic_terms(sample: DataFrame, toxic_prior: float) -> pa.Table:
    """Select terms significantly associated with toxic rows, with their counts in each class.

    Among n terms, about one reaches a likelihood ratio of n by chance, so a term must exceed that.
    """
    n_toxic = col("in_toxic")
    n_clean = col("in_clean")
    term_counts = sample.select("toxic", explode("terms").alias("term")).groupBy("term")
    term_counts = term_counts.agg(
        count_if("toxic").alias("in_toxic"), count_if(~col("toxic")).alias("in_clean")
    )
    term_counts = store(term_counts.filter(n_toxic > 0))
    toxic_rate = n_toxic / (n_toxic + n_clean)
    is_word = col("term").endswith(" ")
    prefix_splits = term_counts.filter(is_word & (toxic_rate > toxic_prior)).select(
        "term", explode(lit(list(_PREFIX_LENGTHS))).alias("size")
    )
    by_prefix = prefix_splits.filter("size < length(term)").groupBy(
        expr("left(term, size) AS term")
    )
    next_char = expr("substring(term, size + 1, 1)")
    is_stem = (F.min(next_char) == " ") | (F.min(next_char) != F.max(next_char))
    stems = by_prefix.agg(is_stem.alias("is_stem")).filter("is_stem")
    recurring = term_counts.filter(n_toxic >= 2)
    candidates = recurring.filter(is_word).union(
        recurring.join(stems, "term", "left_semi")
    )

    clean_log_ratio = nvl(n_clean * log((1 - toxic_rate) / (1 - toxic_prior)), lit(0.0))
    log_ratio = n_toxic * log(toxic_rate / toxic_prior) + clean_log_ratio
    significant = candidates.filter(
        (toxic_rate > toxic_prior) & (log_ratio > math.log1p(recurring.count()))
    )
    return significant.toArrow().sort_by("term")


def _term_indices(sample: DataFrame, vocab: pa.Array) -> pa.ChunkedArray:
    """Encode each row's terms as indices into `vocab`, dropping out-of-vocabulary terms."""

    def encode_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (terms,) in (batch.columns for batch in batches):
            indices = pa.ListArray.from_arrays(
                terms.offsets, pc.index_in(terms.values, vocab)
            )
            yield pa.record_batch([indices], ["places"])

    encoded = sample.select("terms").mapInArrow(encode_terms, "places array<int>")
    return encoded.select(sort_array(array_compact("places"))).toArrow().column(0)


def _fit_noisy_or(
    row_ids: np.ndarray, term_ids: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Fit term weights by maximizing the penalized likelihood with multiplicative updates.

    Toxic row `row_ids[i]` contains term `term_ids[i]`. Clean rows contribute only through `costs`:
    each term's count in clean rows, plus its penalty. The problem is convex.
    """
    weights = np.full(len(costs), 0.01)
    for _ in range(_ITERATIONS):
        totals = np.bincount(row_ids, weights[term_ids])
        toxic_grad = np.bincount(
            term_ids, 1 / np.expm1(np.minimum(totals, 30))[row_ids], len(costs)
        )
        weights *= np.clip(toxic_grad / costs, 1e-2, 1e2) ** 0.2
    return weights


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit the character model on all documents and the classifier on `labels.toxic`.

    The classifier trains on a hash sample of at most `max_training_rows` labelled ids and selects
    every term that is significant in that sample. An id with conflicting labels counts as toxic.
    """
    char_counts = character_counts(docs)
    with scratch_scope(docs.sparkSession):
        sample = _labelled_terms(
            docs, labels, Deobfuscator(char_counts), max_training_rows
        )
        n_toxic, n_clean = sample.agg(
            count_if("toxic"), count_if(~col("toxic"))
        ).first()
        if not n_toxic:
            return ToxicityModel(char_counts, {}, 0.0)
        toxic_terms = _select_toxic_terms(sample, n_toxic / (n_toxic + n_clean + 1))
        vocab = toxic_terms["term"].combine_chunks()
        encoded_rows = _term_indices(sample.filter("toxic"), vocab)

    # Add an intercept term to every row to model the base rate.
    row_ids = np.append(
        pc.list_parent_indices(encoded_rows).to_numpy(), np.arange(n_toxic)
    )
    term_ids = np.append(
        pc.list_flatten(encoded_rows).to_numpy(), np.full(n_toxic, len(vocab))
    )
    costs = np.append(toxic_terms["in_clean"].to_numpy(), n_clean) + _PENALTY
    *weights, base = _fit_noisy_or(row_ids, term_ids, costs).round(6).tolist()
    evidence = {
        term: weight
        for term, weight in zip(vocab.to_pylist(), weights)
        if weight >= 1e-3
    }
    return ToxicityModel(char_counts, evidence, base)
