"""Exact token counts of texts under a byte-level vocabulary, mostly without tokenizing.

Which vocabulary strings encode alone as exactly one token is proved once, by
encoding each of them. A pre-token among these counts as one; only the rest is
merged, once for each distinct pre-token that a worker meets. A text that holds
one of the tokenizer's special strings is encoded as a whole by the library.

Null counts as the empty text: 0 bytes, 0 tokens. Repeated rows count alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.vocabulary import CACHE_UNITS, LETTERS, added_tokens, as_letters, open_tokenizer, vocabulary_text

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
#: How the vocabulary's tokenizer splits a text into pre-tokens.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Code points whose class depends on the Unicode version, so that libraries may split them differently.
_SETTLED = re.compile(r"[\x00-ɏͰ-ͷΑ-Ρα-ωА-я‐-‧ぁ-ゖ一-龥]*")
_UNEVEN_SPACE = re.compile(r"\s | \s")


def whole_tokens(vocabulary: str) -> frozenset[str]:
    """The vocabulary's strings that encode alone as exactly one token."""
    tokenizer = open_tokenizer(vocabulary)
    to_byte = {letter: b for b, letter in enumerate(LETTERS)}
    special = set(added_tokens(vocabulary))
    texts = []
    for token in tokenizer.get_vocab():
        if token not in special:
            try:
                texts.append(bytes(to_byte[x] for x in token).decode())
            except (KeyError, UnicodeDecodeError):
                continue  # part of a character: no text of its own
    alone = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return frozenset(t for t, e in zip(texts, alone, strict=True) if len(e) == 1 and PRE_TOKENS.fullmatch(t))


class TokenCounter(dict):
    """Tokens of each unit met so far; a unit is a run of pre-tokens that starts at a space."""

    def __init__(self, vocabulary: str, whole: frozenset[str]):
        super().__init__()
        self.whole = whole
        self.tokenizer = open_tokenizer(vocabulary)
        self.merge = self.tokenizer.model.tokenize
        self.special = added_tokens(vocabulary)

    def __missing__(self, unit: str) -> int:
        if len(self) > CACHE_UNITS:
            self.clear()
        if _SETTLED.fullmatch(unit):
            n = sum(1 if p in self.whole else len(self.merge(as_letters(p))) for p in PRE_TOKENS.findall(unit))
        else:
            n = len(self.tokenizer.encode(unit, add_special_tokens=False))
        self[unit] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        if _UNEVEN_SPACE.search(text):
            # Runs of white space join what stands beside them, so units can't be cut at every space.
            if not _SETTLED.fullmatch(text):
                return len(self.tokenizer.encode(text, add_special_tokens=False))
            return sum(map(self.__getitem__, PRE_TOKENS.findall(text)))
        head, *rest = text.split(" ")
        return (self[head] if head else 0) + sum(map(self.__getitem__, [f" {x}" for x in rest]))


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes and n_tokens. ``vocabulary`` is the tokenizer's JSON text."""
    sent = docs.sparkSession.sparkContext.broadcast((vocabulary, whole_tokens(vocabulary)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*sent.value)
        for batch in batches:
            texts = batch.column(1)
            n = pa.array([counter.count(t.as_py()) for t in texts], pa.int64())
            size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, n], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", docs["text"].cast("string").alias("text")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return count_tokens(docs, vocabulary_text(VOCABULARY)).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
