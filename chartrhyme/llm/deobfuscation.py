"""Noisy-channel restoration of words obfuscated by leetspeak, spacing and repeated characters.

Each character in a suspicious span can be kept, replaced with a similar-looking letter, or deleted.
The cost of each candidate is its channel cost plus its negative log probability under a character
language model of the corpus. The Viterbi algorithm finds the lowest-cost path through this lattice.

A span is suspicious if it contains symbols, repeated letters or mixed scripts, if its letters are
separated by spaces, or if its fragments form a word in the given lexicon.
"""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from chartrhyme.llm.corpus import (
    Chunks,
    byte_view,
    split_chunks,
    fold,
    case_folding_table,
    map_slices,
    store,
    select_texts,
)

MAX_GRAMS_PER_LENGTH = 300_000

_NGRAM_ORDER = 4
_SMOOTHING = 5.0
_UNSEEN_LETTER_PROB = 1e-4
_CACHE_SIZE = 200_000
_MAX_CACHED_LENGTH = 64

# Map characters to the letters they can represent: leetspeak, then Cyrillic and Greek homoglyphs.
_CHAR_SUBSTITUTIONS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "t",
        "8": "b",
    },
    **{"9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou"},
    **dict(zip("асеіјорѕхуαειον", "aceijopsxyaeiov")),
}
_LEET_TRANSLATION = bytes.maketrans(b"0134579@$", b"oieastgas")
_SEPARATORS = " ._*-\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"

# Channel model costs, in nats.
_SUBSTITUTED = 1.5
_LITERAL_SYMBOL = 4.0
_SPACED = 1.0
_STRETCHED = 0.3
_DOUBLED = 8.0
_WIDE_GAP_PROB = 0.01

_LETTER = r"[^\W\d_]"
_WORD_CHAR = r"(?:[^\W_]|[@$])"
_INNER_SEPARATOR = f"[!|+{re.escape(_SEPARATORS.strip())}]{{1,3}}"
_SPACED_LETTERS = rf"{_WORD_CHAR}(?: ++(?:{_WORD_CHAR}|!)(?!{_WORD_CHAR})){{2,}}"
_GREEK_OR_CYRILLIC = "[α-ωа-џ]"
_MIXED_SCRIPT = f"[a-z]{_GREEK_OR_CYRILLIC}|{_GREEK_OR_CYRILLIC}[a-z]"
_OBFUSCATION_MARKER = (
    rf"[\d@$|+]|({_LETTER})\1|{_INNER_SEPARATOR}{_WORD_CHAR}|{_MIXED_SCRIPT}"
)
# No word has a letter four times in a row, so longer runs add no candidates to the lattice.
_REPEATED_LETTERS = re.compile(rf"({_LETTER})\1{{3,}}+")
_OBFUSCATED_WORD = rf"(?={_LETTER}*?(?:{_OBFUSCATION_MARKER}))[!|+]?{_WORD_CHAR}++(?:{_INNER_SEPARATOR}{_WORD_CHAR}++)*+[|+]?"
_SUSPICIOUS = re.compile(
    rf"(?<![^\W_])(?<![@$])(?:{_SPACED_LETTERS}|{_OBFUSCATED_WORD})"
)


def character_counts(
    docs: DataFrame, max_grams: int = MAX_GRAMS_PER_LENGTH
) -> dict[str, int]:
    """Count character 4-grams across all texts.

    Letters are lowercased, and each run of non-letters collapses to one space. Every task needs the
    whole model, so it keeps at most `max_grams` n-grams of each length above one. Pruning preserves
    the total count: rarer n-grams back off to their last three, two or one characters.
    """
    fold_table = case_folding_table("L")

    def count_ngrams(batch: pa.RecordBatch) -> list:
        codes = fold(" ".join(["", *batch["text"].to_pylist(), ""]), fold_table)
        codes = np.pad(
            codes[1:][(codes[1:] | codes[:-1]) > 0], (_NGRAM_ORDER - 1, 0)
        ).astype("<u2")
        ngrams = np.ndarray(len(codes) - _NGRAM_ORDER + 1, "<i8", codes, strides=(2,))
        return pc.value_counts(pa.array(ngrams.copy())).flatten()

    partial_counts = map_slices(
        select_texts(docs), count_ngrams, "gram long, n long", slice_bytes=1 << 21
    )
    # Truncate contexts at a space so that counts do not depend on how texts are batched.
    ngram = col("gram")
    for pos in range(1, _NGRAM_ORDER - 1):
        is_space = col("gram").bitwiseAND(0xFFFF << 16 * pos) == 0
        ngram = when(is_space, col("gram").bitwiseAND(-1 << 16 * pos)).otherwise(ngram)
    remaining_df = partial_counts.withColumn("gram", ngram)
    counts = Counter()
    for length in range(_NGRAM_ORDER, 0, -1):
        suffix = (
            col("gram").bitwiseAND(-1 << 16 * (_NGRAM_ORDER - length)).alias("gram")
        )
        totals = store(remaining_df.groupBy(suffix).agg(F.sum("n").alias("n")))
        limit = max_grams if length > 1 else 1 << 16
        top = totals.orderBy(desc("n"), "gram").limit(limit).toArrow()
        for decoded, n in zip(
            _decode_ngrams(top["gram"].to_numpy()), top["n"].to_pylist()
        ):
            counts[decoded[-length:]] += n
        if len(top) < limit:
            break
        last_ngram, min_count = (column[-1].as_py() for column in top.columns)
        remaining_df = totals.filter(
            f"n < {min_count} OR n = {min_count} AND gram > {last_ngram}"
        )
    return dict(counts)


def _decode_ngrams(ngrams: np.ndarray) -> list[str]:
    text = ngrams.astype("<i8").tobytes().decode("utf-16-le").replace("\0", " ")
    return [
        re.sub(" +", " ", text[i : i + _NGRAM_ORDER])
        for i in range(0, len(text), _NGRAM_ORDER)
    ]


def candidate_replacements(span: str, pos: int) -> list[tuple[str, float]]:
    """Return (replacement, channel cost) candidates for the character at `pos`."""
    observed = span[pos]
    candidates = [
        (
            observed,
            0.0 if observed.isalpha() or observed in _SEPARATORS else _LITERAL_SYMBOL,
        )
    ]
    candidates += [
        (letter, _SUBSTITUTED) for letter in _CHAR_SUBSTITUTIONS.get(observed, "")
    ]
    if observed in _SEPARATORS:
        candidates.append(
            ("", _WIDE_GAP_PROB if pos and span[pos - 1] == observed else _SPACED)
        )
    elif pos and span[pos - 1] == observed:
        is_elongated = observed * 3 in span[max(pos - 2, 0) : pos + 2]
        candidates.append(("", _STRETCHED if is_elongated else _DOUBLED))
    return candidates


def _safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that no suspicious span crosses: newlines and spaces next to a letter pair."""
    is_letter = np.pad((data | 0x20) - np.uint8(ord("a")) < 26, 2)
    is_letter_pair = is_letter[:-1] & is_letter[1:]
    is_letter_pair[text_offsets + 1] = False
    has_adjacent_pair = is_letter_pair[:-3] | is_letter_pair[3:]
    return np.flatnonzero(
        (data == ord("\n")) | ((data == ord(" ")) & has_adjacent_pair)
    )


def _has_word_boundaries(raw: bytes, start: int, end: int) -> bool:
    """Check that a UTF-8 byte range has no letter or digit immediately before or after it."""
    before = raw[max(start - 4, 0) : start]
    after = raw[end : end + 4]
    neighbours = before.decode(errors="ignore")[-1:], after.decode(errors="ignore")[:1]
    return not any(map(str.isalnum, neighbours))


class Deobfuscator:
    """Restores obfuscated text using a language model built from `character_counts`.

    Spaces between multi-letter fragments can be removed when the fragments form a `lexicon` word.
    """

    def __init__(self, counts: Mapping[str, int], lexicon: Iterable[str] = ()):
        self._lexicon = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in lexicon:
            self._lexicon.add_word(word.encode().decode("latin-1"))
        self._lexicon.make_automaton()
        self._grams: Counter[str] = Counter()
        self._contexts: Counter[str] = Counter()
        for ngram, count in counts.items():
            for start in range(len(ngram)):
                self._grams[ngram[start:]] += count
                self._contexts[ngram[start:-1]] += count
        self._steps: dict[tuple[str, str], tuple[str, float]] = {}
        self._decoded: dict[str, str] = {}

    def _probability(self, ngram: str) -> float:
        backoff_prob = (
            self._probability(ngram[1:]) if len(ngram) > 1 else _UNSEEN_LETTER_PROB
        )
        return (self._grams[ngram] + _SMOOTHING * backoff_prob) / (
            self._contexts[ngram[:-1]] + _SMOOTHING
        )

    def step(self, context: str, character: str) -> tuple[str, float]:
        """Return the next context and the negative log probability. Non-letters end the word."""
        if not character or (context == " " and not character.isalpha()):
            return context, 0.0
        if not character.isalpha():
            return " ", -math.log(self._probability(context + " "))
        ngram = context + character
        return ngram[1 - _NGRAM_ORDER :], -math.log(self._probability(ngram))

    def decode(self, span: str) -> str:
        """Return the most likely original text for a span delimited by word boundaries."""
        paths: dict[str, tuple[float, tuple]] = {" ": (0.0, ())}
        for pos in range(len(span)):
            next_paths: dict[str, tuple[float, tuple]] = {}
            for character, channel_cost in candidate_replacements(span, pos):
                for context, (cost, backpointer) in paths.items():
                    if not (transition := self._steps.get((context, character))):
                        transition = self._steps[context, character] = self.step(
                            context, character
                        )
                    next_context = transition[0]
                    total_cost = cost + channel_cost + transition[1]
                    if (
                        next_context not in next_paths
                        or total_cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = total_cost, (backpointer, character)
            paths = next_paths
        backpointer = paths[
            min(paths, key=lambda ctx: paths[ctx][0] + self.step(ctx, " ")[1])
        ][1]
        reversed_chars = []
        while backpointer:
            backpointer, character = backpointer
            reversed_chars.append(character)
        return "".join(reversed(reversed_chars))

    def _replacement(self, match: re.Match) -> str:
        span = match[0]
        if span in self._decoded:
            return self._decoded[span]
        if len(self._decoded) + len(self._steps) > _CACHE_SIZE:
            self._decoded.clear()
            self._steps.clear()
        has_letters = any(map(str.isalpha, span))
        decoded = (
            self.decode(_REPEATED_LETTERS.sub(r"\1\1\1", span)) if has_letters else span
        )
        if len(span) <= _MAX_CACHED_LENGTH:
            self._decoded[span] = decoded
        return decoded

    def _decode_suspicious(self, text: str) -> str:
        return _SUSPICIOUS.sub(
            self._replacement, unicodedata.normalize("NFKC", text).lower()
        )

    def _rejoined(self, raw: bytes) -> bytes:
        """Decode space-separated fragments that form a lexicon word in lowercased UTF-8 text."""
        if not len(self._lexicon):
            return raw
        hits = list(
            self._lexicon.iter(raw.translate(_LEET_TRANSLATION, b" ").decode("latin-1"))
        )
        if not hits:
            return raw
        positions = np.flatnonzero(np.frombuffer(raw, np.uint8) != ord(" "))
        parts = []
        cursor = 0
        for last_index, length in hits:
            start = positions[last_index - length + 1]
            end = positions[last_index] + 1
            if (
                start >= cursor
                and end - start > length
                and _has_word_boundaries(raw, start, end)
            ):
                parts += (
                    raw[cursor:start],
                    self.decode(raw[start:end].decode()).encode(),
                )
                cursor = end
        return b"".join([*parts, raw[cursor:]])

    def restore(self, text: str) -> str:
        """NFKC-normalize and lowercase the text, and decode suspicious spans. Numbers are kept."""
        return self._decode_suspicious(self._rejoined(text.encode().lower()).decode())

    def restore_chunks(self, texts: pa.Array) -> Chunks:
        """Restore a batch as in `restore`, decoding each distinct, roughly word-sized chunk once."""
        encoded = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
        data, text_offsets = byte_view(
            pa.array(map(self._rejoined, encoded), pa.large_binary())
        )
        chunks = split_chunks(
            data, text_offsets, _safe_split_offsets(data, text_offsets)
        )
        return chunks._replace(
            distinct=list(map(self._decode_suspicious, chunks.distinct))
        )
