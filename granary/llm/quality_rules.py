"""Quality rules for texts: how much of a text repeats itself.

For each text the characters inside duplicated word n-grams of several lengths
and inside duplicated lines are measured with rolling hashes. A text whose
share of repeated characters exceeds a length's limit is rejected, as is one
with too few words or too many words in repeated eight-word windows.

Null and empty texts have no words, so every count is 0 and they are rejected.
Repeated rows are judged alike; other columns never change a verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from granary.llm.words import BYTE_BASE, BYTE_VALUES, Texts, covered, mix, range_hashes, repeated, slices

#: Largest share of characters inside duplicated n-grams, by n.
NGRAM_LIMITS = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.25, 9: 0.24, 10: 0.23}
#: Largest share of characters inside lines that repeat an earlier line.
LINE_LIMIT = 0.30
MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SCHEMA = ", ".join(f"{c} long" for c in COUNTS) + ", repeated_share double, line_share double, base_failed boolean, kept boolean"


def _measure(texts: pa.Array) -> dict[str, np.ndarray]:
    t = Texts(texts)
    n, owner = len(t), t.owner
    chars = t.inside & ((t.data & 0xC0) != 0x80)
    word_chars = t.per_text(chars)
    char_sums = np.concatenate(([0], np.cumsum(chars)))
    length = char_sums[t.ends] - char_sums[t.begins]
    salt = mix(np.arange(n, dtype=np.uint64))

    def inside_repeats(size: int) -> np.ndarray:
        starts, keys = t.windows(hashes, size)
        return covered(len(hashes), starts[repeated(keys + salt[owner[starts]])], size)

    hashes = t.hashes()
    repeat_words = np.bincount(owner[inside_repeats(WINDOW)], minlength=n)
    total = np.maximum(word_chars, 1)
    worst = np.zeros(n)
    over = np.zeros(n, dtype=bool)
    for size, limit in NGRAM_LIMITS.items():
        flags = inside_repeats(size)
        share = np.bincount(owner[flags], weights=length[flags], minlength=n) / total
        worst = np.maximum(worst, share)
        over |= share > limit

    # Lines end at a line feed or at the end of their text; those without a word don't count.
    breaks = np.flatnonzero(t.data == 10)
    begins = np.union1d(t.offsets[:-1], breaks + 1)
    begins = begins[begins < len(t.data)]
    ends = np.append(begins[1:], len(t.data))[:len(begins)]
    ends = ends - (t.data[ends - 1] == 10)
    line_chars = char_sums[ends] - char_sums[begins]
    begins, ends, line_chars = begins[line_chars > 0], ends[line_chars > 0], line_chars[line_chars > 0]
    of = np.searchsorted(t.offsets, begins, side="right") - 1
    keys = range_hashes(BYTE_VALUES[t.data], begins, ends, BYTE_BASE) + salt[of]
    again = np.ones(len(keys), dtype=bool)
    again[np.unique(keys, return_index=True)[1]] = False
    dup_lines = np.bincount(of[again], minlength=n)
    line_share = np.bincount(of[again], weights=line_chars[again], minlength=n) / total

    failed = (t.counts < MIN_WORDS) | (100 * repeat_words > MAX_REPEATED_PERCENT * t.counts)
    return {
        "n_words": t.counts, "word_chars": word_chars, "n_symbols": t.per_text(SYMBOLS[t.data]),
        "n_dup_lines": dup_lines, "n_repeat_words": repeat_words, "repeated_share": worst,
        "line_share": line_share, "base_failed": failed, "kept": ~failed & ~over & (line_share <= LINE_LIMIT),
    }


def measure_repetition(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its doc_id, its counts and shares, and whether the rules keep it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                part = batch.slice(start, stop - start)
                found = _measure(part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(v) for v in found.values())], ["doc_id", *found])

    return docs.select("doc_id", docs["text"].cast("string").alias("text")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {SCHEMA}")


def keep_clean(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, with all their columns."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(at)):
                part = batch.slice(start, stop - start)
                yield part.filter(pa.array(_measure(part.column(at))["kept"]))

    return docs.mapInArrow(run, docs.schema)


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Repetition counts and verdict of every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return measure_repetition(docs).select("doc_id", *COUNTS, "base_failed", "kept", "repeated_share", "line_share")
