"""Benchmark decontamination using spaced seeds to match passages despite word substitutions.

A seed is a hash of the tokens at the 1 positions of a fixed mask; tokens at the 0 positions are
ignored (Ma, Tromp and Li, "PatternHunter", 2002). Benchmark seeds are joined to corpus seeds. Each
hit gives a candidate alignment between an item and a document, which is then verified token by
token.

Tokens are runs of letters and digits, or single ideographs, after NFKC normalization and
lowercasing, so matching ignores case, punctuation and line breaks. Null or empty texts have no
tokens and never match. An item shorter than every mask is hashed as a single seed.
"""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    col,
    count_distinct,
    expr,
    greatest,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    substring,
)

from chartrhyme.llm.corpus import (
    KEY,
    broadcast_if_small,
    fold,
    case_folding_table,
    key_columns,
    select_keyed_texts,
    map_slices,
    mix_hashes,
    store,
    anti_join_by_key,
)
from chartrhyme.operators.skew import grid_join, lookup_join

_HASH_BASE = 0x9E3779B97F4A7C15
_IDEOGRAPHS = (0x2E80, 0xA000)
_FILTER_BITS_PER_SEED = 6
_MAX_FILTER_WORDS_LOG2 = 21
_SEED_CELL = (50_000, 200)


@dataclass(frozen=True)
class OverlapTolerance:
    """Overlap criteria: `window` aligned tokens with at most `substitutions` mismatches.

    Positions past the end of a text count as mismatches, but an item too short to meet the
    threshold matches wherever it occurs in full. Items with fewer than `telling_tokens` tokens,
    such as "yes", occur in clean texts by chance, so they must match an entire document. For every
    allowed set of substitutions, at least one mask placement must avoid all substituted positions.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11101111", "111110011", "11010010111")
    telling_tokens: int = 4

    def __post_init__(self) -> None:
        placements = [
            {shift + i for i, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"the masks would miss substitutions at {mismatches}")


def _hash_tokens(
    texts: list[str], fold_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and each text's offsets into it."""
    normalized = [unicodedata.normalize("NFKC", text) for text in texts]
    codes = fold(" ".join(["", *normalized, ""]), fold_table)
    in_token = codes > 0
    can_merge = in_token & ((codes < _IDEOGRAPHS[0]) | (codes >= _IDEOGRAPHS[1]))
    is_boundary = ~(can_merge[:-1] & can_merge[1:])
    starts = np.flatnonzero(is_boundary & in_token[1:])
    ends = np.flatnonzero(is_boundary & in_token[:-1])

    # A token's polynomial hash is a difference of prefix sums, divided by the power at its start.
    powers = np.full(len(codes), _HASH_BASE, np.uint64).cumprod()
    prefix_sums = (codes * powers).cumsum()
    inverses = powers[::-1][starts] * np.uint64(pow(_HASH_BASE, -len(codes), 1 << 64))
    hashes = mix_hashes((prefix_sums[ends] - prefix_sums[starts]) * inverses)
    return hashes, np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in normalized)])
    )


def _hash_seeds(tokens: np.ndarray, mask: str) -> np.ndarray:
    """Compute the seed hash at every position where the mask fits."""
    count = max(len(tokens) - len(mask) + 1, 0)
    seeds = np.full(count, int(mask, 2), np.uint64)
    for offset in (i for i, bit in enumerate(mask) if bit == "1"):
        seeds *= np.uint64(_HASH_BASE)
        seeds += tokens[offset : offset + count]
    return seeds


def _extract_seeds(
    docs: DataFrame,
    masks: Sequence[str],
    full_text_lengths: Sequence[int],
    seed_filter: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Materialize `key`, 32-bit `tokens` and `seeds` for texts with seeds that pass `seed_filter`.

    Masks are applied at every position. A text whose token count is in `full_text_lengths` is also
    hashed as a single seed.
    """
    fold_table = case_folding_table("LMN")
    full_text_masks = ["1" * size for size in full_text_lengths]

    def extract_batch_seeds(batch: pa.RecordBatch) -> list:
        tokens, offsets = _hash_tokens(batch["text"].to_pylist(), fold_table)
        seeds_by_mask = []
        for mask_index, mask in enumerate([*masks, *full_text_masks]):
            seeds = _hash_seeds(tokens, mask)
            positions = seed_filter(seeds)
            ends = np.searchsorted(offsets, positions, "right")
            applies = (mask_index < len(masks)) | (
                offsets[ends] - offsets[ends - 1] == len(mask)
            )
            positions = positions[applies & (positions + len(mask) <= offsets[ends])]
            seeds_by_mask.append((positions, seeds[positions].view(np.int64)))
        positions, seeds = map(np.concatenate, zip(*seeds_by_mask))
        order = np.argsort(positions, kind="stable")
        seed_offsets = np.searchsorted(positions[order], offsets)
        doc_indices = np.flatnonzero(np.diff(seed_offsets))
        seed_indices = [
            order[seed_offsets[i] : seed_offsets[i + 1]] for i in doc_indices
        ]
        return [
            *batch.select(KEY).take(doc_indices).columns,
            [
                (tokens[offsets[i] : offsets[i + 1]] >> 32).astype("<u4").tobytes()
                for i in doc_indices
            ],
            [
                positions[indices] - offsets[i]
                for i, indices in zip(doc_indices, seed_indices)
            ],
            [seeds[indices] for indices in seed_indices],
        ]

    schema = "doc_id long, text_hash long, tokens binary, place array<long>, seed array<long>"
    seeds_df = map_slices(select_keyed_texts(docs), extract_batch_seeds, schema)
    return store(
        seeds_df.select(
            struct(*KEY).alias("key"),
            "tokens",
            arrays_zip("place", "seed").alias("seeds"),
        )
    )


def _bloom_filter(seeds: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter over `seeds` to drop most non-matching seeds before the shuffle.

    The filter is capped at 16 MiB; beyond that, larger benchmarks only add false positives.
    """
    size_log2 = min((8 * seeds.count() + 1).bit_length(), _MAX_FILTER_WORDS_LOG2)
    shifts = range(0, 6 * _FILTER_BITS_PER_SEED, 6)
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in shifts
    )
    word_index = shiftrightunsigned("seed", 64 - size_log2)
    bitmasks = seeds.groupBy(word_index).agg(bit_or(expr(bits))).toArrow()
    bitset = np.zeros(1 << size_log2, np.uint64)
    bitset[bitmasks.column(0).to_numpy()] = (
        bitmasks.column(1).to_numpy().view(np.uint64)
    )
    broadcast_bitset = seeds.sparkSession.sparkContext.broadcast(bitset)

    def probe(candidates: np.ndarray) -> np.ndarray:
        words = broadcast_bitset.value.take(
            (candidates >> (64 - size_log2)).view(np.int64)
        )
        indices = np.flatnonzero(words)
        for shift in shifts:
            indices = indices[
                (words[indices] >> (candidates[indices] >> shift & 63)) & 1 == 1
            ]
        return indices

    return probe


def _verify_alignment(
    doc_tokens: np.ndarray, item_tokens: np.ndarray, min_matches: int, window: int
) -> tuple[int, int, int] | tuple[None, None, int]:
    """Return the start, end and count of matching tokens in windows that reach `min_matches`."""
    is_match = doc_tokens == item_tokens[: len(doc_tokens)]
    kernel = np.ones(window, np.int32)
    meets_threshold = np.convolve(is_match, kernel) >= min_matches
    matched = np.flatnonzero(
        is_match & (np.convolve(meets_threshold, kernel, "valid") > 0)
    )
    return (
        (matched[0], matched[-1] + 1, len(matched)) if len(matched) else (None, None, 0)
    )


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: OverlapTolerance = OverlapTolerance(),
) -> DataFrame:
    """Return one row per alignment where a document overlaps a benchmark item (`item_id`, `text`).

    Each row has the document's `KEY`, the `item_id`, the overlap's `start_token` and exclusive
    `end_token` in the document, and its `matched_tokens`. Duplicates in either input count once.
    """
    item_docs = benchmark.select(col("item_id").alias("doc_id"), "text").distinct()
    short_range = range(1, min(map(len, tolerance.masks)))
    items = _extract_seeds(
        item_docs, tolerance.masks, short_range, lambda seeds: np.arange(len(seeds))
    )
    items = items.toDF("item", "item_tokens", "seeds")
    item_seeds = items.selectExpr(
        "item", "length(item_tokens) AS item_bytes", "inline(seeds)"
    )
    sizes = items.selectExpr("length(item_tokens) div 4 AS size").distinct()
    short_sizes = {
        size for (size,) in sizes.filter(col("size") < short_range.stop).collect()
    }
    ngram_sizes = {size for size in short_sizes if size >= tolerance.telling_tokens}
    masks = [*tolerance.masks, *("1" * size for size in sorted(ngram_sizes))]
    candidates = _extract_seeds(
        docs, masks, sorted(short_sizes - ngram_sizes), _bloom_filter(item_seeds)
    )

    hits = grid_join(
        candidates.select("key", inline("seeds")),
        item_seeds.withColumnRenamed("place", "item_place"),
        ["seed"],
        _SEED_CELL,
    )
    alignments = hits.selectExpr(
        "key", "item", "item_bytes", "int(place - item_place) AS shift"
    )
    doc_start = greatest("shift", lit(0))
    item_start = greatest(-col("shift"), lit(0))
    aligned_tokens = substring(
        "tokens", 4 * doc_start + 1, col("item_bytes") - 4 * item_start
    )
    aligned_df = alignments.distinct().join(
        candidates.select("key", "tokens").distinct(), "key"
    )
    aligned_df = aligned_df.select(
        "key.*", "item", "shift", aligned_tokens.alias("tokens")
    )

    def verify_batch(batch: pa.RecordBatch) -> list:
        results = []
        for row in batch.select(["tokens", "item_tokens", "shift"]).to_pylist():
            doc_tokens, item_tokens = (
                np.frombuffer(row[name], "<u4") for name in ("tokens", "item_tokens")
            )
            min_matches = min(
                tolerance.window - tolerance.substitutions, len(item_tokens)
            )
            results.append(
                _verify_alignment(
                    doc_tokens,
                    item_tokens[max(-row["shift"], 0) :],
                    min_matches,
                    tolerance.window,
                )
            )
        return [
            *batch.select([*KEY, "shift"]).columns,
            batch["item"].field(0),
            *zip(*results),
        ]

    verified_df = map_slices(
        lookup_join(aligned_df, items.select("item", "item_tokens"), ["item"]),
        verify_batch,
        "doc_id long, text_hash long, shift int, item_id long, start long, end long, matched long",
        sized_by="item_tokens",
    )
    return verified_df.filter("matched > 0").select(
        *KEY,
        "item_id",
        (doc_start + col("start")).alias("start_token"),
        (doc_start + col("end")).alias("end_token"),
        col("matched").alias("matched_tokens"),
    )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: OverlapTolerance = OverlapTolerance(),
) -> DataFrame:
    """Return each document's `contaminated` flag, matched item count and longest overlap.

    Ties for the longest overlap are broken by smallest `item_id` (nulls first), then by position.
    """
    sort_key = struct((-col("matched_tokens")), "item_id", "start_token", "end_token")
    stats = benchmark_overlaps(docs, benchmark, tolerance).groupBy(
        struct(*KEY).alias("key")
    )
    stats = stats.agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max("matched_tokens").alias("matched_tokens"),
        F.min(sort_key).alias("longest"),
    )
    keys = docs.select(struct(*key_columns()).alias("key"))
    return keys.join(broadcast_if_small(store(stats), 128), "key", "left").selectExpr(
        "key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "nvl(matched_tokens, 0) AS matched_tokens",
        "longest.item_id",
        "longest.start_token",
        "longest.end_token",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: OverlapTolerance = OverlapTolerance(),
) -> DataFrame:
    """Drop the documents that overlap any benchmark item."""
    return anti_join_by_key(docs, benchmark_overlaps(docs, benchmark, tolerance))
