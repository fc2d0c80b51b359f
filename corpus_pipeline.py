"""From raw documents to packed training sequences, stage by stage.

Every stage works on all that its predecessor kept. Its result is written as Parquet
in the shared folder and read again, so a stage that fails can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from granary.llm import exact_dedup, mixing, near_dedup, packing, quality_rules
from granary.llm.tables import saved
from granary.llm.vocabulary import vocabulary_text
from granary.session import run_folder


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the repetition rules keep."""
    return quality_rules.keep_clean(docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that shares four fifths of its shingles."""
    return near_dedup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the target shares of their sources ask for."""
    return mixing.mixed_rows(docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of all documents in training sequences."""
    return packing.pack_documents(docs, vocabulary_text(packing.VOCABULARY))


STAGES = [
    ("quality rules", quality),
    ("exact dedup", exact_duplicates),
    ("near dedup", near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in ``tables``."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, tables), f"{folder}/{number}")
    return docs
