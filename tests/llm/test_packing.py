"""Packing: ids against the tokenizer library, gapless sequences, little padding."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from granary.llm.packing import VOCABULARY, Slots, WordIds, best_fit, inverse_of, pack_documents, solve_patterns
from granary.llm.vocabulary import open_tokenizer, vocabulary_text


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_text(VOCABULARY)


def test_ids_equal_library(vocabulary):
    tokenizer, words = open_tokenizer(vocabulary), WordIds(vocabulary)
    parts = [" ", "\n ", "\t", " ", "\x1c", "Word", "ÜBER", "it's", "'LL", "'", "12", "½", "...", "?!", "é", "é", "É", "中文", "ΑΣ", "ß",
             "İ", "\U0001f600", "x" * 300, "<|endoftext|>", "<|ENDOFTEXT|>", "̀", "a,b.", "(c)"]
    rng = random.Random(6)
    for _ in range(4000):  # made-up texts from pieces that are hard to split
        text = "".join(rng.choices(parts, k=rng.randint(1, 10)))
        assert words.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)


def test_words_that_come_once_are_not_kept(vocabulary):
    words = WordIds(vocabulary)
    once = " ".join(a + b + c for a in "abcdefghij" for b in "klmnopqrst" for c in "uvwxyz")  # 600 made-up words
    ids = words.encode(once)
    assert len(words) < 10
    assert words.encode(once) == ids and len(words) >= 600
    assert words.encode(once) == ids


def test_patterns_reach_the_bound():
    # Two of 5 and one of 6 fill 16 exactly; 3 needs five to a sequence.
    answer = solve_patterns({5: 20, 6: 10, 3: 10}, 16)
    assert sum(n for n, _ in answer) == pytest.approx(12, abs=0.05)
    assert solve_patterns({}, 16) == []


def test_sequences_are_full():
    rng = np.random.default_rng(3)
    lengths = np.minimum(rng.lognormal(6, 1, 50_000).astype(int) + 1, 2048)
    sizes = -(-lengths // 8)
    ranks = np.zeros(len(sizes), np.int64)
    for size in np.unique(sizes):
        ranks[sizes == size] = np.arange((sizes == size).sum())
    slots = Slots.of(solve_patterns(dict(zip(*np.unique(sizes, return_counts=True), strict=True)), 256))
    sequence = slots.sequence(sizes, ranks)
    rest = sequence < 0
    assert rest.mean() < 0.05
    sequence[rest] = slots.sequences + best_fit(lengths[rest], 2048)
    filled = np.bincount(sequence, lengths)
    assert filled.min() > 0 and filled.max() <= 2048
    assert filled.sum() / (2048 * len(filled)) > 0.98


def test_inverse():
    matrix = np.random.default_rng(1).integers(0, 9, (60, 60)).astype(float)
    assert np.allclose(np.einsum("ij,jk->ik", matrix, inverse_of(matrix)), np.eye(60))


def test_round_trip(spark, vocabulary):
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(1, None), (2, ""), (3, long), (3, long), (4, "short text"), (None, "no id"), (5, "short text")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, length int")
    out = pack_documents(docs, vocabulary).toPandas()
    tokenizer = open_tokenizer(vocabulary)
    for doc_id, text in rows[:5]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = out[out.doc_id == doc_id].drop_duplicates("start").sort_values("start")
        assert own.length.sum() == len(ids) and (own.doc_tokens == len(ids)).all()
        for r in own.itertuples():
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
    assert (out.doc_id == 3).sum() == 2 * out[out.doc_id == 3].start.nunique()
    for _, s in out.sort_values("offset").groupby("sequence_id"):
        assert list(s.offset) == [0, *s.length.cumsum()[:-1]] and s.length.sum() <= 2048
    assert pack_documents(docs.limit(0), vocabulary).count() == 0
