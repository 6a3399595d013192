"""Exact BPE token counting that skips merges for pre-tokens known to encode to a single token.

A string in the vocabulary does not necessarily encode to one token, because its merges may be
unreachable. Every vocabulary string is therefore encoded once in isolation before the job runs.
Pre-tokens verified this way count directly as one token, and only the rest go through BPE merges.

Counts match the `tokenizers` library without added special tokens, truncation or padding. A special
token inside a text counts as one token. A null or empty text has zero tokens. Each row is counted
independently.
"""

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from chartrhyme.llm.corpus import byte_view, split_chunks, map_slices, select_texts

_SLICE_BYTES = 1 << 22
_MAX_CACHED_CHUNKS = 500_000
_MAX_CACHED_LENGTH = 32

# Words next to every kind of whitespace, to check whether splitting there changes token counts.
_PROBE_TEXT = (
    "It's 12  o'clock.\n\nNew line;\r\n\t(end) . \N{COMBINING ACUTE ACCENT}x"
    " été \N{NO-BREAK SPACE}of the\x0b3 4!\n"
)


def single_token_pretokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens, in their vocabulary form, that BPE encodes as exactly one token."""
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    candidates = {
        token.removesuffix(model.end_of_word_suffix or "") for token in vocabulary
    }
    return frozenset(
        pre_token for pre_token in candidates if len(model.tokenize(pre_token)) == 1
    )


class TokenCounter:
    """Counts BPE tokens using a `tokenizers` JSON file. Can be pickled and sent to executors."""

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        if config["model"].get("type") != "BPE" or config["model"].get("dropout"):
            raise ValueError(f"{path} is not a deterministic BPE tokenizer")
        context_flags = ["lstrip", "rstrip", "single_word"]
        if config["normalizer"]:
            context_flags.append("normalized")
        if any(
            token[flag] for token in config["added_tokens"] for flag in context_flags
        ):
            raise ValueError(
                f"{path} has added tokens that depend on the text around them"
            )

        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )[::-1]
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._whole = single_token_pretokens(Tokenizer.from_str(self._definition))
        probes = pa.array(
            [_PROBE_TEXT, *(f"a {token} b{token}c" for token in added_tokens)]
        )
        self._cuts_words = False
        unsplit_counts = self.count(probes)
        self._cuts_words = True
        self._cuts_words = np.array_equal(unsplit_counts, self.count(probes))

    def __getstate__(self) -> dict:
        return {
            name: v
            for name, v in vars(self).items()
            if name not in ("_steps", "_remembered")
        }

    @cached_property
    def _steps(self) -> tuple:
        tokenizer = Tokenizer.from_str(self._definition)
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer
        return (
            str if normalizer is None else normalizer.normalize_str,
            (
                (lambda text: [(text, None)])
                if pre_tokenizer is None
                else pre_tokenizer.pre_tokenize_str
            ),
            tokenizer.model.tokenize,
        )

    @cached_property
    def _remembered(self) -> dict[str, tuple[int, int]]:
        return {}

    def _count_chunk(self, chunk: str) -> tuple[int, int]:
        normalize, pre_tokenize, tokenize = self._steps
        parts = self._added.split(chunk)
        n_direct, n_merged = len(parts) - 1, 0
        for part in filter(None, parts):
            for pre_token, _ in pre_tokenize(normalize(part)):
                if pre_token in self._whole:
                    n_direct += 1
                else:
                    n_merged += len(tokenize(pre_token))
        if len(chunk) <= _MAX_CACHED_LENGTH:
            self._remembered[chunk] = n_direct, n_merged
        return n_direct, n_merged

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return, for each text, the number of tokens counted directly and through BPE merges.

        If tokenization is unaffected by splitting between a word and the whitespace after it, texts
        are split there, and each distinct chunk is normalized and pre-tokenized once.
        """
        data, bounds = byte_view(texts)
        chunks = split_chunks(
            data, bounds, _word_ends(data) if self._cuts_words else bounds
        )
        if len(self._remembered) > _MAX_CACHED_CHUNKS:
            self._remembered.clear()
        get_cached = self._remembered.get
        counts = [get_cached(c) or self._count_chunk(c) for c in chunks.distinct]
        totals = np.zeros((len(chunks.numbers) + 1, 2), np.int64)
        totals[1:] = np.array(counts, np.int64).reshape(-1, 2)[chunks.numbers]
        return np.diff(totals.cumsum(0)[chunks.bounds], axis=0)


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return offsets of ASCII whitespace after printable ASCII or a 2-byte character >= U+00C0."""
    spaces = np.flatnonzero((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)))
    spaces = spaces[spaces >= 2]
    last_byte = data[spaces - 1]
    lead_byte = data[spaces - 2]
    return spaces[
        ((last_byte > 0x20) & (last_byte < 0x7F))
        | ((lead_byte >= 0xC3) & (lead_byte <= 0xDF))
    ]


def count_tokens(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Return each document's `n_bytes`, `n_tokens` and `n_direct` (tokens counted without merges).

    The tokenizer file is read on the driver and serialized with the tasks.
    """
    counter = TokenCounter(tokenizer_path)

    def count_batch(batch: pa.RecordBatch) -> list:
        n_direct, n_merged = counter.count(batch["text"]).T
        return [
            batch["doc_id"],
            np.diff(byte_view(batch["text"])[1]),
            n_direct + n_merged,
            n_direct,
        ]

    schema = "doc_id long, n_bytes long, n_tokens long, n_direct long"
    return map_slices(select_texts(docs), count_batch, schema, slice_bytes=_SLICE_BYTES)
