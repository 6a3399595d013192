"""Test token counts against full-text encoding with the `tokenizers` library."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from chartrhyme.llm.tokens import TokenCounter, count_tokens, single_token_pretokens
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_nulls_first
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\x0b",
    "\x85",
    "\xa0",
    "\N{EM SPACE}",
    "the",
    "It's",
    "'LL",
]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "42",
    "é",
    "ΟΔΟΣ",
    "İ",
]
EDGE_CASE_FRAGMENTS += ["e\N{COMBINING ACUTE ACCENT}", "\N{COMBINING ACUTE ACCENT}"]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=20
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request):
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return path, TokenCounter(path), Tokenizer.from_file(str(path))


def encoded_length(tokenizer, text):
    return len(tokenizer.encode(text, add_special_tokens=False))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TEXTS, max_size=4))
def test_counts_match_tokenizers_library_on_arbitrary_text(vocabulary, texts):
    _, counter, tokenizer = vocabulary
    counts = counter.count(pa.array(texts, pa.string())).sum(axis=1)
    assert counts.tolist() == [encoded_length(tokenizer, text) for text in texts]


def test_handles_edge_case_rows_and_empty_table(spark, vocabulary):
    path, _, tokenizer = vocabulary
    texts = [(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS]
    expected = sort_nulls_first(
        (doc_id, len(text.encode()), encoded_length(tokenizer, text))
        for doc_id, text in texts
    )
    assert (
        collect_sorted_rows(
            count_tokens(documents(spark, EDGE_CASE_ROWS), path).drop("n_direct")
        )
        == expected
    )
    assert count_tokens(documents(spark, []), path).count() == 0


def test_common_words_skip_bpe_merges(vocabulary):
    ((n_direct, n_merged),) = vocabulary[1].count(
        pa.array(["the cat sat on the qzxvkj"])
    )
    assert n_direct == 5 and n_merged > 1


def test_single_token_pretokens_exclude_entries_unreachable_by_merges():
    vocab = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    tokenizer = Tokenizer(models.BPE(vocab, [("a", "b"), ("b", "c"), ("a", "bc")]))
    assert single_token_pretokens(tokenizer) == set(vocab) - {"abc"}


def test_encodes_full_text_when_tokenizer_merges_across_spaces(tmp_path):
    tokenizer = Tokenizer(models.BPE({"f": 0, " ": 1, "f ": 2}, [("f", " ")]))
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    assert TokenCounter(path).count(pa.array(["ff f f"])).sum() == 4


def test_rejects_non_bpe_tokenizers(tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"a": 0}, "a"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    with pytest.raises(ValueError, match="BPE"):
        TokenCounter(path)
