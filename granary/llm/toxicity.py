"""Toxicity of texts by logistic regression over hashed words, word pairs and skip-grams.

The weights are learned with FTRL-proximal: each feature has its own learning rate,
and an L1 penalty leaves all but a few hundred weights at zero, so the model is small
enough to send to every task. Features are present or absent, so one insult counts
as much in a long text as in a short one. Only texts are inputs of a score.

The model is fitted on a bounded sample of labelled texts, chosen by hash; every text
is scored whole. Null and empty texts get the score of a text without known features.
Rows without a label teach nothing; without any labels no text is called toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.tables import sent
from granary.llm.words import WORD_BASE, Texts, mix, slices

#: Most labelled texts that a model is fitted on.
TRAINING_TEXTS = 10_000
FEATURE_BITS = 20
RATE, SMOOTHING, L1, L2 = 1.0, 1.0, 5.0, 0.0
#: Passes over the training texts, however many there are.
PASSES = 30
HELD_OUT = (5, 0)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text and the number of each feature present, every one once per text.

    A skip-gram "a ... b" has the number of the word pair "b a".
    """
    t = Texts(texts, lower=True)
    words, owner = t.hashes(), t.owner
    pairs, pair_keys = t.windows(words, 2)
    skips, _ = t.windows(words, 3)
    skip_keys = mix(words[skips] * np.uint64(WORD_BASE) + words[skips + 2])
    number = np.concatenate((mix(words), pair_keys, skip_keys)) >> np.uint64(64 - FEATURE_BITS)
    of = np.concatenate((owner, owner[pairs], owner[skips])).astype(np.uint64)
    both = np.unique((of << np.uint64(FEATURE_BITS)) | number)
    return (both >> np.uint64(FEATURE_BITS)).astype(np.int64), (both & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64)


def fit(rows: list[np.ndarray], labels: np.ndarray) -> tuple[float, np.ndarray]:
    """FTRL-proximal over rows of present features; returns the bias and all weights."""
    size = 1 << FEATURE_BITS
    pull, squares = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = pull[at]
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((SMOOTHING + np.sqrt(squares[at])) / RATE + L2), 0.0)

    share = (labels.sum() + 0.5) / (len(labels) + 2)
    bias = float(np.log(share / (1 - share)))
    for k in range(PASSES):
        for i in np.random.default_rng(k).permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -30, 30))) - labels[i]
            step = (np.sqrt(squares[at] + error * error) - np.sqrt(squares[at])) / RATE
            pull[at] += error - step * w
            squares[at] += error * error
    return bias, weights(slice(None))


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, feature numbers and weights, from the texts of ``docs`` that ``labels`` marks with ``label`` 0 or 1.

    At most ``limit`` labels are used, chosen by hash; all are, if there are no more.
    """
    known = labels.where("label IS NOT NULL").select("doc_id", F.col("label").cast("double").alias("label")) \
        .join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit)
    rows = docs.select("doc_id", docs["text"].cast("string").alias("text")).join(sent(known), "doc_id") \
        .select(F.xxhash64("doc_id").alias("place"), "text", "label")

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                of, number = features(part.column(1))
                cuts = np.searchsorted(of, np.arange(part.num_rows + 1))
                packed = [number[x:y].astype(np.uint32).tobytes() for x, y in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary()), part.column(2)],
                                                 ["place", "features", "label"])

    def learn(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["place", "features"])
        bias, weights = fit([np.frombuffer(x, np.uint32) for x in part["features"]], part["label"].to_numpy(float))
        at = np.flatnonzero(weights)
        return pd.DataFrame({"feature": [-1, *at], "weight": [bias, *weights[at]]})

    found = rows.mapInArrow(present, "place long, features binary, label double") \
        .groupBy(F.lit(0).alias("all")).applyInPandas(learn, "feature int, weight double").toPandas().sort_values("feature")
    if found.empty:
        return fit([], np.zeros(0))[0], np.zeros(0, np.int64), np.zeros(0)
    return float(found["weight"].iloc[0]), found["feature"].to_numpy()[1:], found["weight"].to_numpy()[1:]


def score_texts(docs: DataFrame, model: tuple[float, np.ndarray, np.ndarray]) -> DataFrame:
    """Per row of ``docs``: doc_id and score, from 0 to 1."""
    sent_model = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias, numbers, values = sent_model.value
        weights = np.zeros(1 << FEATURE_BITS)
        weights[numbers] = values
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                of, number = features(part.column(1))
                total = bias + np.bincount(of, weights[number], part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], ["doc_id", "score"])

    return docs.select("doc_id", docs["text"].cast("string").alias("text")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training."""
    parts, out = HELD_OUT
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts == out


def toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document by a model fitted on labelled ones that are not held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = train(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    return score_texts(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
