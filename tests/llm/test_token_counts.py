"""Token counts against the tokenizer library on whole texts."""

from __future__ import annotations

import random

import pytest

from granary.llm.token_counts import VOCABULARY, TokenCounter, count_tokens, whole_tokens
from granary.llm.vocabulary import open_tokenizer, vocabulary_text


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_text(VOCABULARY)


def odd_texts() -> list[str]:
    """Texts made up from pieces that are hard to split."""
    parts = [" ", "  ", "\n", " \n", "\n ", "\t", "\r\n", " ", "　", "\x1c", "\x85", "a", "word", "Über", "'s", "'ll", "'", "12",
             "½", "...", "?!", "é", "é", "中文", "\U0001f600", "՘", "႔0", "x" * 300, "<|endoftext|>", "<|end", "\x00", "ſ", "İ"]
    rng = random.Random(5)
    return ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(4000)]


def test_equals_library(vocabulary):
    tokenizer = open_tokenizer(vocabulary)
    counter = TokenCounter(vocabulary, whole_tokens(vocabulary))
    for text in odd_texts():
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False)), repr(text)


def test_whole_tokens_are_single(vocabulary):
    whole = whole_tokens(vocabulary)
    assert " the" in whole and "the" in whole and "<|endoftext|>" not in whole
    assert len(whole) > 40_000


def test_rows_of_table(spark, vocabulary, sf0001):
    tokenizer = open_tokenizer(vocabulary)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = count_tokens(docs, vocabulary).collect()
    assert len(found) == len(texts)
    for r in found:
        assert r.n_tokens == len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False))
        assert r.n_bytes == len(texts[r.doc_id].encode())


def test_null_empty_and_no_rows(spark, vocabulary):
    docs = spark.createDataFrame([(1, None, 7), (2, "", 7), (None, "two words", 7), (2, "", 7)],
                                 "doc_id long, text string, n_tokens int")
    assert sorted((r.n_bytes, r.n_tokens) for r in count_tokens(docs, vocabulary).collect()) == [(0, 0)] * 3 + [(9, 2)]
    assert count_tokens(docs.limit(0), vocabulary).count() == 0
