"""Ranked lexical search: exact top-k BM25 retrieval using integer arithmetic.

A score is the inner product of a query's term weights with a document's term impacts, so the top
documents are found by `norm_buckets.top_inner_products`. Queries are processed in size-limited
blocks. Document vectors include only query terms, which keeps them small and their norms useful for
pruning. Blocks share those vectors while their combined vocabulary fits the size limit, so texts
are rarely scanned twice.

Terms are the maximal runs of ASCII letters, digits and non-ASCII characters, with A to Z
lower-cased. A query or document without terms, including one with null text, never matches.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    translate,
    xxhash64,
)

from chartrhyme.llm.corpus import (
    map_slices,
    split_words,
    store,
    select_texts,
    text_or_empty,
)
from chartrhyme.llm.norm_buckets import Query, top_inner_products
from chartrhyme.sources.scratch import scratch_folder, scratch_scope

TOP_K = 50
BLOCK_BYTES = 8 * 1024 * 1024

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_ENTRY_BYTES = 24
_RESULT_SCHEMA = "item_id long, rank int, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25: k1 in tenths, b in percent, and scores in billionths."""

    k1_tenths: int = 20
    b_percent: int = 50

    def weight(self, doc_freq: int, n_docs: int) -> int:
        """Return the IDF, in thousandths, of a term found in `doc_freq` of `n_docs` documents."""
        return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))

    def damping(self, n_docs: int, total_terms: int) -> Column:
        """Return k1 in thousandths, normalized by document length (`n_terms`) relative to the mean."""
        scaled_length = f"CAST(n_terms AS decimal(18)) * {self.b_percent * n_docs}"
        return self.k1_tenths * (
            100 - self.b_percent + expr(f"({scaled_length}) div {total_terms}")
        )


def _term_counts(vocabulary: pa.Array, rows: pa.RecordBatch) -> list:
    """Return each document's ID, total term count, vocabulary term IDs and term frequencies."""
    words, word_offsets = split_words(rows["text"], _SEPARATORS)
    term_ids = pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy()
    row_indices = np.repeat(np.arange(len(rows)), np.diff(word_offsets))
    vocab_size = len(vocabulary)
    doc_term_keys, counts = np.unique(
        (row_indices * vocab_size + term_ids)[term_ids >= 0], return_counts=True
    )
    offsets = np.searchsorted(
        doc_term_keys, np.arange(len(rows) + 1) * vocab_size
    ).astype(np.int32)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, v.astype(np.int32))
        for v in (doc_term_keys % vocab_size, counts)
    )
    return [rows["doc_id"], np.diff(word_offsets), *list_arrays]


def impact_vectors(
    docs: DataFrame, vocabulary: pa.Array, formula: Bm25 = Bm25()
) -> tuple[DataFrame, np.ndarray]:
    """Return materialized vectors for documents with a vocabulary term, and each term's IDF weight.

    Corpus statistics cover all documents that have any term, including duplicate rows.
    """
    schema = "doc_id long, n_terms long, terms array<int>, counts array<int>"
    term_counts = store(
        map_slices(select_texts(docs), partial(_term_counts, vocabulary), schema)
    )
    n_docs, total_terms = term_counts.agg(
        count_if(col("n_terms") > 0), F.sum("n_terms")
    ).first()
    doc_freqs = (
        term_counts.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    weights = np.zeros(len(vocabulary), np.int64)
    weights[doc_freqs["term"].to_numpy()] = [
        formula.weight(count, n_docs) for count in doc_freqs["count"].to_pylist()
    ]
    impacts_sql = (
        "transform(counts, tf -> int((1000000000L * tf) div (1000L * tf + damping)))"
    )
    norm_sql = "sqrt(aggregate(impacts, 0D, (total, x) -> total + double(x) * x))"
    # The generator keeps the optimizer from moving the division into the loop over the terms.
    damping = explode(array(formula.damping(n_docs, total_terms or 1)))
    vectors = (
        term_counts.filter(size("terms") > 0)
        .withColumn("damping", damping)
        .selectExpr("doc_id", "terms", f"{impacts_sql} AS impacts")
        .withColumn("length", expr(norm_sql))
    )
    return store(vectors), weights


def _query_terms(queries: DataFrame) -> DataFrame:
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    terms = explode(
        array_distinct(regexp_extract_all(lowercased, lit(_TERM_PATTERN), 0))
    )
    exploded = queries.select(
        col("item_id").cast("long").alias("item_id"), terms.alias("term")
    )
    return exploded.groupBy("item_id").agg(collect_set("term").alias("terms"))


def _blocks(queries: DataFrame, top: int, block_bytes: int) -> list[DataFrame]:
    """Hash-partition materialized queries into blocks whose terms and results fit `block_bytes`.

    The largest query in each block does not count towards the limit.
    """
    entry_bytes = (size("terms").cast("long") + top) * _ENTRY_BYTES
    query_bytes = entry_bytes + octet_length(array_join("terms", ""))
    n_blocks = 1
    while True:
        block_id = pmod(xxhash64("item_id"), n_blocks)
        block_sizes = dict(
            queries.groupBy(block_id)
            .agg(F.sum(query_bytes) - F.max(query_bytes))
            .collect()
        )
        if (max_size := max(block_sizes.values(), default=0)) <= block_bytes:
            return [queries.filter(block_id == i) for i in sorted(block_sizes)]
        n_blocks = math.ceil(1.1 * n_blocks * max_size / block_bytes)


def _batch_by_vocabulary(
    blocks: list[DataFrame], limit: int
) -> Iterator[tuple[pa.Array, list]]:
    """Group consecutive blocks into batches, yielding each batch's vocabulary and blocks.

    A vocabulary exceeds `limit` bytes only if its batch is a single block.
    """
    vocabulary = pa.array([], pa.large_string())
    batch = []
    for block in blocks:
        terms = block.select(explode("terms")).toArrow()[0]
        block_vocab = pc.unique(terms.cast(pa.large_string()))
        merged_vocab = pc.unique(pa.concat_arrays([vocabulary, block_vocab]))
        if batch and merged_vocab.nbytes > limit:
            yield vocabulary, batch
            merged_vocab, batch = block_vocab, []
        vocabulary, batch = merged_vocab, [*batch, block]
    if batch:
        yield vocabulary, batch


def _search_block(
    vectors: DataFrame,
    vocabulary: pa.Array,
    weights: np.ndarray,
    block: pa.Table,
    top: int,
) -> DataFrame:
    term_lists = block["terms"].combine_chunks()
    term_ids = pc.index_in(
        term_lists.flatten().cast(pa.large_string()), value_set=vocabulary
    )

    def build_query(terms: np.ndarray) -> Query:
        terms = terms[weights[terms] > 0]
        terms = terms[np.argsort(weights[terms])]
        return Query(terms, weights[terms])

    end_offsets = np.cumsum(term_lists.value_lengths().to_numpy())
    queries = [
        build_query(terms) for terms in np.split(term_ids.to_numpy(), end_offsets[:-1])
    ]
    id_lookup = pa.table(
        {"query": np.arange(len(queries)), "item_id": block["item_id"]}
    )
    results = top_inner_products(vectors, queries, len(weights), top)
    joined = results.join(
        broadcast(vectors.sparkSession.createDataFrame(id_lookup)), "query"
    )
    return joined.select("item_id", "rank", "doc_id", "score")


def search(
    docs: DataFrame,
    queries: DataFrame,
    top: int = TOP_K,
    formula: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the `top` documents with a positive score for each query (`item_id`, `text`).

    Each row has `item_id`, a 1-based `rank`, `doc_id` and `score`. Ties are broken by ascending ID,
    nulls last, and duplicate document rows are ranked separately. Query terms are deduplicated.
    Rows with the same `item_id`, including null, are merged into one query with all their terms.
    """
    spark = docs.sparkSession
    output_dir, paths = scratch_folder(spark), []
    blocks = _blocks(store(_query_terms(queries)), top, block_bytes)
    for vocabulary, batch in _batch_by_vocabulary(blocks, block_bytes):
        with scratch_scope(spark):
            vectors, weights = impact_vectors(docs, vocabulary, formula)
            for block in batch:
                paths.append(f"{output_dir}/block-{len(paths)}")
                results = _search_block(
                    vectors, vocabulary, weights, block.toArrow(), top
                )
                results.write.parquet(paths[-1])
    return spark.read.schema(_RESULT_SCHEMA).parquet(*paths)
