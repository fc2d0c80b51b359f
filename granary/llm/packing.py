"""Packing tokenized texts into training sequences of fixed length with little padding.

Every text becomes token ids and an end id. A text longer than a sequence fills
whole sequences first; what remains of it is one piece. How many pieces of each
length there are is a histogram of bounded size, and the cutting-stock problem
over it is solved by column generation: the linear program over patterns of
lengths gives a price per length, and a knapsack program over these prices finds
the next pattern. Every pattern is then used as often as the answer says, rounded down,
and the pieces of each length, ranked over the whole corpus, take the slots for that
length in turn. Only what rounding leaves over, less than one sequence for each pattern,
goes where it fits best.

A null text counts as empty and still yields its end id. Repeated rows are packed
as often as they occur. An empty table gives no sequences.
"""

from __future__ import annotations

import itertools
import re
import string
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.llm.tables import saved, sent
from granary.llm.vocabulary import CACHE_UNITS, added_tokens, as_letters, open_tokenizer, vocabulary_text
from granary.session import run_folder

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 1
#: Lengths are counted in steps of so many tokens in the linear program.
LENGTH_STEP = 8
#: The linear program's inverse is computed anew after so many changes.
REFRESHED = 100

#: Places where words leave a mark, to tell the second time that a word comes from the first.
MET_MARKS = 1 << 22


class WordIds(dict):
    """Token ids of words that came more than once, as little-endian 32-bit integers.

    The vocabulary drops white space and never joins words across it, so the ids
    of a text are those of its words in turn. Most distinct words of a corpus come
    once; they are not kept, which more than halves a worker's memory.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = open_tokenizer(vocabulary)
        self.merge = self.tokenizer.model.tokenize
        self.special = re.compile("|".join(map(re.escape, added_tokens(vocabulary))) or "(?!)")
        self.met = bytearray(MET_MARKS)

    def _library(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _merged(self, text: str) -> bytes:
        plain = text if text.isascii() else unicodedata.normalize("NFC", text).lower()
        # A word of Latin letters is one pre-token; its letters are merged directly.
        if plain.isalpha() and max(plain) < "ɐ":
            return np.array([t.id for t in self.merge(plain if plain.isascii() else as_letters(plain))], "<u4").tobytes()
        return self._library(text)

    def _ids(self, text: str) -> bytes:
        core = text.rstrip(string.punctuation)
        plain = core.lower() if core.isascii() and core.isalpha() else core
        if not core.lower()[-1:].isalpha() or self.special.search(text):
            return self._library(text)
        if plain != text:
            # Capitals and marks behind a word share the ids of the word itself.
            marks = text[len(core):]
            return self[plain.encode()] + (self[marks.encode()] if marks else b"")
        return self._merged(text)

    def __missing__(self, word: bytes) -> bytes:
        ids = self._ids(word.decode())
        mark = hash(word) % MET_MARKS
        if self.met[mark]:
            if len(self) > CACHE_UNITS:
                self.clear()
            self[word] = ids
        self.met[mark] = 1
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


PIECES = "start long, length long, ids_crc32 long, doc_tokens long"


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, step: int = LENGTH_STEP) -> DataFrame:
    """Pieces of every row's token ids: whole sequences first, then the rest of the text.

    Each piece comes with its ``size`` in steps, the task that cut it (``part``) and
    its place among that task's pieces of the size (``nth``).
    """
    vocabulary_sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([END_ID], "<u4").tobytes()
    key = docs.schema["doc_id"].dataType.simpleString()
    names = [c.split()[0] for c in PIECES.split(", ")] + ["size", "part", "nth"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, met = WordIds(vocabulary_sent.value), TaskContext.get().partitionId(), [0] * (capacity // step + 2)
        for batch in batches:
            rows, out = [], []
            for i, text in enumerate(batch.column(1)):
                ids = words.encode(text.as_py()) + end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at:at + 4 * capacity]
                    size = -(-len(piece) // (4 * step))
                    rows.append(i)
                    out.append((at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, size, part, met[size]))
                    met[size] += 1
            columns = [pa.array(c, pa.int64()) for c in zip(*out, strict=True)] if out else [pa.array([], pa.int64())] * len(names)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *columns], ["doc_id", *names])

    return docs.select("doc_id", docs["text"].cast("string").alias("text")).mapInArrow(
        run, f"doc_id {key}, {PIECES}, size long, part long, nth long")


def price_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern of ``sizes`` within ``capacity``, by dynamic programming."""
    price = np.full(capacity + 1, -np.inf)
    price[sizes] = prices
    value = np.zeros(capacity + 1)
    taken = [0] * (capacity + 1)
    for room in range(1, capacity + 1):
        worth = price[1:room + 1] + value[:room][::-1]
        best = int(worth.argmax())
        value[room] = value[room - 1]
        if worth[best] > value[room] + 1e-12:
            value[room], taken[room] = worth[best], best + 1
    pattern = np.zeros(len(sizes))
    room = capacity
    while room > 0:
        if taken[room]:
            pattern[np.searchsorted(sizes, taken[room])] += 1
        room -= taken[room] or 1
    return float(value[capacity]), pattern


def inverse_of(matrix: np.ndarray) -> np.ndarray:
    """The inverse by elimination, in this thread: the driver also runs a JVM, beside which linear algebra libraries' own threads can stall."""
    size = len(matrix)
    both = np.hstack((matrix, np.eye(size)))
    for i in range(size):
        pivot = i + int(np.abs(both[i:, i]).argmax())
        both[[i, pivot]] = both[[pivot, i]]
        both[i] /= both[i, i]
        factors = both[:, i].copy()
        factors[i] = 0
        both -= factors[:, None] * both[i]
    return both[:, size:]


def solve_patterns(histogram: dict[int, int], capacity: int, gap: float = 1e-3) -> list[tuple[float, dict[int, int]]]:
    """How often to use which pattern of sizes so that the fewest sequences hold all pieces.

    ``histogram`` counts pieces by size, at most ``capacity``. The answer to the
    linear program is fractional; it is within ``gap`` of the best one.
    """
    if not histogram:
        return []
    sizes = np.array(sorted(histogram))
    demand = np.array([histogram[s] for s in sizes], dtype=float)
    basis = np.diag((capacity // sizes).astype(float))
    for turn in itertools.count():
        # One pattern changes at a time, and the inverse with it; now and then it is computed anew against rounding.
        if turn % REFRESHED == 0:
            inverse = inverse_of(basis)
        used = np.maximum(np.einsum("ij,j->i", inverse, demand), 0)
        value, pattern = price_pattern(np.maximum(inverse.sum(axis=0), 0), sizes, capacity)
        if value <= 1 + gap:
            break
        step = np.einsum("ij,j->i", inverse, pattern)
        ratio = np.divide(used, step, out=np.full(len(sizes), np.inf), where=step > 1e-9)
        out = int(np.argmin(ratio))
        basis[:, out] = pattern
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
    return [(float(n), {int(s): int(c) for s, c in zip(sizes, column, strict=True) if c})
            for n, column in zip(used, basis.T, strict=True) if n > 0]


#: Ranks of pieces of one size stay below this.
RANKS = 1 << 48


@dataclass
class Slots:
    """Places for pieces in the sequences of all patterns, in runs of a size and the ranks that it serves."""

    runs: np.ndarray
    ends: np.ndarray
    each: np.ndarray
    first: np.ndarray
    sequences: int

    @classmethod
    def of(cls, patterns: list[tuple[float, dict[int, int]]]) -> Slots:
        """The slots of ``patterns``, each used as often as its number says, rounded down."""
        rows, served, sequences = [], {}, 0
        for n, pattern in patterns:
            uses = int(n + 1e-6)
            for size, count in pattern.items() if uses else ():
                begin = served.get(size, 0)
                served[size] = begin + uses * count
                rows.append((size * RANKS + begin, size * RANKS + served[size], count, sequences))
            sequences += uses
        return cls(*np.array(sorted(rows), np.int64).reshape(-1, 4).T, sequences)

    def sequence(self, sizes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """The sequence of each piece, -1 where its size has no slot left."""
        if not len(self.runs):
            return np.full(len(sizes), -1)
        wanted = sizes * RANKS + ranks
        at = np.maximum(np.searchsorted(self.runs, wanted, side="right") - 1, 0)
        held = (self.runs[at] <= wanted) & (wanted < self.ends[at])
        return np.where(held, self.first[at] + (wanted - self.runs[at]) // self.each[at], -1)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A sequence for each piece: the longest come first, each goes where it leaves the least room."""
    sequence = np.zeros(len(lengths), np.int64)
    room: list[tuple[int, int]] = []
    sequences = 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        at = bisect_left(room, (length, -1))
        free, sequence[i] = room.pop(at) if at < len(room) else (capacity, sequences)
        sequences += free == capacity
        if free > length:
            insort(room, (free - length, int(sequence[i])))
    return sequence


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, step: int = LENGTH_STEP) -> DataFrame:
    """Pieces of all ``docs`` with the sequence and the offset at which each one lies."""
    folder = run_folder(docs.sparkSession, "packing")
    pieces = saved(cut_pieces(docs, vocabulary, capacity, step), f"{folder}/pieces")
    counts = saved(pieces.groupBy("part", "size").count(), f"{folder}/counts")
    # At most capacity / step rows, whatever the number of pieces.
    histogram = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("count").alias("n")).collect()}
    slots = Slots.of(solve_patterns(histogram, capacity // step))

    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "size", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))

    @F.pandas_udf("long")
    def sequence_of(size: pd.Series, rank: pd.Series) -> pd.Series:
        return pd.Series(slots.sequence(size.to_numpy(), rank.to_numpy()))

    placed = pieces.join(sent(before), ["part", "size"]).withColumn("sequence_id", sequence_of("size", F.col("before") + F.col("nth")))
    placed = saved(placed.drop("before"), f"{folder}/placed")

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["part", "size", "nth"])
        return part.assign(sequence_id=slots.sequences + best_fit(part["length"].to_numpy(), capacity))

    # Less than one sequence for each pattern, so one task can hold them.
    rest = placed.where("sequence_id < 0").groupBy().applyInPandas(fit, placed.schema)
    in_turn = Window.partitionBy("sequence_id").orderBy("size", "part", "nth")
    offset = F.sum("length").over(in_turn) - F.col("length")
    return placed.where("sequence_id >= 0").unionByName(rest).select(
        "doc_id", *[c.split()[0] for c in PIECES.split(", ")], "sequence_id", offset.alias("offset"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), vocabulary_text(VOCABULARY))
