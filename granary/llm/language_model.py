"""Log-probabilities of texts under an n-gram model of the corpus itself.

An interpolated modified Kneser-Ney model of n-grams up to a chosen order is counted
over all training texts and kept as sorted hash arrays in the shared folder, which
workers map into memory to score any number of texts. A first pass counts the longest
n-grams. Each further pass counts those one token shorter and looks the longer ones'
counts c up again: adding 1/c at every occurrence gives the number of different tokens
before an n-gram, which is its count in the model, and the same sums over what follows
it give the weight that it leaves to tokens never seen after it. N-grams that begin a
text have nothing before them and count as often as they occur.

Texts are lower-cased (A-Z only) and end with an end token, which is also what
stands before a first word. Null counts as the empty text: one token, the end. Without
training texts every token is equally unlikely. Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.hash_arrays import Gatherer, HashArrays, mounted, piece_schema, range_bits, store
from granary.llm.words import WORD_BASE, Texts, mix, slices
from granary.session import run_folder

ORDER = 3
COUNT = {"n": "<u4"}
#: Occurrences, different tokens before, weight left to unseen tokens, and the sum of the counts of what follows.
LINKS = {"n": "<u4", "before": "<f4", "left": "<f4", "follow": "<f4"}
END = mix(np.array([0x0E4D], dtype=np.uint64))[0]
HELD_OUT = (7, 2)
#: Removes a query's shuffle files when it ends, not when its plan is garbage-collected.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Grams:
    """The tokens of a slice of texts, with a key for the n-gram of each length that ends at each token."""

    def __init__(self, texts: pa.Array, order: int):
        t = Texts(texts, lower=True)
        self.ends = t.first[1:] + np.arange(len(t))
        self.begins = t.first[:-1] + np.arange(len(t))
        now = np.full(len(t.begins) + len(t), END, dtype=np.uint64)
        inner = np.ones(len(now), dtype=bool)
        inner[self.ends] = False
        now[inner] = t.hashes()
        self.owner = np.repeat(np.arange(len(t)), t.counts + 1)
        self.place = np.arange(len(now)) - self.begins[self.owner]
        self.keys = [now]
        for _ in range(1, order):
            self.keys.append(mix(self.previous(self.keys[-1]) * np.uint64(WORD_BASE) + now))

    def previous(self, values: np.ndarray) -> np.ndarray:
        """The value one token earlier; a text's first token has its end before it."""
        out = np.roll(values, 1)
        out[self.begins] = values[self.ends]
        return out

    def next(self, values: np.ndarray) -> np.ndarray:
        """The value one token later; the end stands before its text's first token."""
        out = np.roll(values, -1)
        out[self.ends] = values[self.begins]
        return out

    def within(self, n: int) -> np.ndarray:
        """Flags of the tokens at which an n-gram ends that reaches back to the text's start at most."""
        return self.place >= n - 2


def discounts(n: list[float]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    if min(n[:3]) <= 0:
        return np.array([0.0, 0.5, 0.75, 0.75])  # too few counts to estimate from
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3))])


def taken_off(by: np.ndarray, n: np.ndarray) -> np.ndarray:
    return by[np.minimum(n, 3).astype(int)]


def counts_of_counts(n: np.ndarray) -> dict[str, float]:
    return {f"n{k}": float((n == k).sum()) for k in (1, 2, 3, 4)} | {"more": float((n > 2).sum()), "total": float(n.sum()), "size": len(n)}


FIGURES = [*counts_of_counts(np.zeros(0)), "tokens"]


def whole(n: np.ndarray) -> np.ndarray:
    """Counts in the smallest type that holds them all."""
    return n.astype(np.min_scalar_type(int(n.max(initial=0))))


def links_of(n: int, order: int) -> dict[str, str]:
    """What is gathered for n-grams below the highest order; just below it, what follows adds up to the occurrences."""
    return {c: t for c, t in LINKS.items() if c != "follow" or n < order - 1}


def arrays_of(folder: str, bits: int, n: int, order: int) -> HashArrays:
    return HashArrays(folder, f"gram{n}", bits, list(COUNT if n == order else links_of(n, order)))


@dataclass
class Model:
    """Where the arrays lie, and what holds for all of them."""

    folder: str
    bits: int
    order: int
    discounts: list[np.ndarray]  # of single tokens, pairs and so on
    total: float  # training tokens
    size: float  # distinct ones
    links: float  # distinct pairs
    left: float  # share that known words leave to unknown ones

    def arrays(self) -> list[HashArrays]:
        return [arrays_of(self.folder, self.bits, n, self.order) for n in range(1, self.order + 1)]

    def score(self, texts: pa.Array, arrays: list[HashArrays]) -> dict[str, np.ndarray]:
        """Tokens of each text, how many are known, and the log10 probabilities of single words and of the model."""
        grams = Grams(texts, self.order)
        n, links, left, *follow = arrays[0].find(grams.keys[0])
        known = n
        p = self.left / (self.size + 1)
        if self.links:
            p = p + (links - taken_off(self.discounts[0], links)) / self.links
        p = np.broadcast_to(p, n.shape)
        for keys, own, by, length in zip(grams.keys[1:], arrays[1:], self.discounts[1:], range(2, self.order + 1), strict=True):
            total, weight = grams.previous(follow[0] if follow else n), grams.previous(left)
            n, *more = own.find(keys)
            seen = more[0] if more else n
            follows = np.maximum(seen - taken_off(by, seen), 0) / np.maximum(total, 1)
            p = np.where(grams.within(length) & (total > 0), follows + weight * p, p)
            if more:
                _, left, *follow = more
        size = len(texts)
        return {
            "n_tokens": np.bincount(grams.owner, minlength=size), "n_known": np.bincount(grams.owner[known > 0], minlength=size),
            "base_score": np.bincount(grams.owner, np.log10((known + 1) / (self.total + self.size + 1)), size),
            "score": np.bincount(grams.owner, np.log10(p), size),
        }


def totals(found: DataFrame) -> dict[str, float]:
    """Sums of the figures of all ranges."""
    conf = found.sparkSession.conf
    before = conf.get(CLEAN_UP, None)
    conf.set(CLEAN_UP, "true")
    try:
        row = found.agg(*[F.sum(c).alias(c) for c in FIGURES]).first()
    finally:
        conf.unset(CLEAN_UP) if before is None else conf.set(CLEAN_UP, before)
    return {c: row[c] or 0.0 for c in FIGURES}


def train(docs: DataFrame, order: int = ORDER) -> Model:
    """Count a model of n-grams of up to ``order`` tokens, two at least, over the texts of ``docs``."""
    if order < 2:
        raise ValueError(f"order {order}: the model needs one token of context at least")
    texts = docs.select(docs["text"].cast("string").alias("text"))
    bits = range_bits(texts)
    folder = mounted(run_folder(docs.sparkSession, "language-model"))
    figures = ", ".join(f"{c} double" for c in FIGURES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longest = Gatherer(f"gram{order}", COUNT, bits, short=True)
        for batch in batches:
            for a, b in slices(batch.column(0)):
                grams = Grams(batch.column(0).slice(a, b - a), order)
                keys = grams.keys[-1][grams.within(order)]
                yield from longest.add(keys, np.ones(len(keys)))
        yield from longest.rest()

    def keep_counts(kind: str, keys: np.ndarray, sums: list[np.ndarray]):
        return {"keys": keys, "n": whole(sums[0])}, counts_of_counts(sums[0]) | {"tokens": 0}

    found = totals(store(texts.mapInArrow(count, piece_schema(COUNT)), COUNT, folder, bits, keep_counts, figures, short=(f"gram{order}",)))
    by = [discounts([found[f"n{k}"] for k in (1, 2, 3, 4)])]
    for n in range(order - 1, 0, -1):
        found = totals(shorter(texts, folder, bits, n, order, by[0], figures))
        by.insert(0, discounts([found[f"n{k}"] for k in (1, 2, 3, 4)]))
    left = (by[0][1] * found["n1"] + by[0][2] * found["n2"] + by[0][3] * found["more"]) / found["total"] if found["total"] else 1.0
    return Model(folder, bits, order, by, found["tokens"], found["size"], found["total"], left)


def shorter(texts: DataFrame, folder: str, bits: int, n: int, order: int, by: np.ndarray, figures: str) -> DataFrame:
    """Count the n-grams of ``n`` tokens from the stored ones with one more, whose discounts are ``by``."""
    columns, kind = links_of(n, order), f"gram{n}"

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longer, links = arrays_of(folder, bits, n + 1, order), Gatherer(kind, columns, bits, short=n > 1)
        for batch in batches:
            for a, b in slices(batch.column(0)):
                grams = Grams(batch.column(0).slice(a, b - a), n + 1)
                times, *more = longer.find(grams.keys[-1])
                seen = more[0] if more else times
                share = np.where(grams.within(n + 1), 1 / np.maximum(times, 1), 0)
                values = [np.ones(len(share)), share, grams.next(share * taken_off(by, seen)), grams.next(share * seen)]
                at = grams.within(n)
                yield from links.add(grams.keys[-2][at], *[v[at] for v in values[:len(columns)]])
        yield from links.rest()

    def keep(kind: str, keys: np.ndarray, sums: list[np.ndarray]):
        times, before, weight, *follow = sums
        before = np.rint(before)
        before = np.where(before > 0, before, times)
        left = weight / np.maximum(follow[0] if follow else times, 1)
        arrays = {"keys": keys, "n": whole(times), "before": whole(before), "left": left.astype(np.float32)}
        if follow:
            arrays["follow"] = whole(np.rint(follow[0]))
        return arrays, counts_of_counts(before) | {"tokens": float(times.sum())}

    return store(texts.mapInArrow(link, piece_schema(columns)), columns, folder, bits, keep, figures, short=(kind,) if n > 1 else ())


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, n_known, base_score and score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = model.arrays()
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                found = model.score(part.column(1), arrays)
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, found.values())], ["doc_id", *found])

    return docs.select("doc_id", docs["text"].cast("string").alias("text")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double")


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score of every document by a model that has learned from six sevenths of them."""
    parts, out = HELD_OUT
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts == out
    model = train(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(int(model.total)).cast("long").alias("train_tokens"),
        "base_score", "score")
