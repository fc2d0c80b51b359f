"""Removal of passages that repeat anywhere in the corpus, word for word.

Every text is cut into blocks that don't overlap, about half as long as the
shortest passage to remove, and these anchors are indexed. Each rolling window of
that length then probes the index: wherever two passages are equal, one of them
holds a whole anchor that the other one meets. A hit is extended to windows of the
full length; those that start in two places or more make up the maximal repeats,
and every word they cover goes.

Windows are judged on the input. Null and empty texts have no words, and a text
shorter than a window loses none. Repeated rows remove each other's words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from granary.llm.hash_arrays import Gatherer, HashArrays, mounted, piece_schema, range_bits, store
from granary.llm.words import Texts, covered, slices
from granary.session import run_folder

PASSAGE_WORDS = 35
COUNT = {"n": "<u4"}


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", docs["text"].cast("string").alias("text"))


def _at_least(least: int):
    """Keeps the keys that were counted ``least`` times or more."""

    def keep(kind: str, keys: np.ndarray, sums: list[np.ndarray]):
        often = sums[0] >= least
        return {"keys": keys[often], "n": np.minimum(sums[0][often], least + 1).astype(np.uint8)}, {"size": often.sum()}

    return keep


def find_repeats(docs: DataFrame, words: int = PASSAGE_WORDS) -> tuple[str, int]:
    """Index all windows of ``words`` words that start in two places or more; returns the arrays' folder and bits."""
    anchor = (words + 1) // 2
    texts = _texts(docs)
    bits = range_bits(texts)
    folder = mounted(run_folder(docs.sparkSession, "repeated-passages"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Gatherer("anchor", COUNT, bits, short=True)
        for batch in batches:
            for a, b in slices(batch.column(1)):
                t = Texts(batch.column(1).slice(a, b - a))
                starts, keys = t.windows(t.hashes(), anchor)
                own = keys[(starts - np.repeat(t.first[:-1], t.counts)[starts]) % anchor == 0]
                yield from found.add(own, np.ones(len(own)))
        yield from found.rest()

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, found = HashArrays(folder, "anchor", bits, ["n"]), Gatherer("repeat", COUNT, bits)
        for batch in batches:
            for a, b in slices(batch.column(1)):
                t = Texts(batch.column(1).slice(a, b - a))
                hashes = t.hashes()
                starts, keys = t.windows(hashes, anchor)
                # An anchor always meets itself; only a second place makes it a hit. A wrong match of
                # short keys only adds a window to count.
                own = (starts - np.repeat(t.first[:-1], t.counts)[starts]) % anchor == 0
                hits = np.zeros(len(hashes) + 1, dtype=np.int64)
                hits[starts[index.find(keys)[0] > own] + 1] = 1
                before = np.cumsum(hits)
                starts, keys = t.windows(hashes, words)
                near = before[starts + words - anchor + 1] > before[starts]
                yield from found.add(keys[near], np.ones(int(near.sum())))
        yield from found.rest()

    for tasks, least in ((anchors, 1), (extended, 2)):
        store(texts.mapInArrow(tasks, piece_schema(COUNT)), COUNT, folder, bits, _at_least(least), "size double",
              short=("anchor",)).collect()
    return folder, bits


def remove_repeats(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_removed and the kept words joined by single spaces, as UTF-8."""
    folder, bits = find_repeats(docs, words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = HashArrays(folder, "repeat", bits, ["n"])
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                t = Texts(part.column(1))
                hashes = t.hashes()
                starts, keys = t.windows(hashes, words)
                gone = covered(len(hashes), starts[index.find(keys)[0] > 0], words)
                removed = np.bincount(t.owner[gone], minlength=len(t))
                kept = []
                for i, text in enumerate(part.column(1)):
                    own = (text.as_py() or "").encode().split()
                    kept.append(b" ".join(compress(own, ~gone[t.first[i]:t.first[i + 1]]) if removed[i] else own))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(t.counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                    ["doc_id", "n_words", "n_removed", "kept"])

    return _texts(docs).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept binary")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Words that every document loses to repeated passages, and a digest of what is left."""
    out = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return out.selectExpr("doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256")
