"""Steps that several corpus jobs share: saving a table between steps, and sending a small one to all executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tables of up to so many short rows go to every executor; larger ones are joined by a shuffle.
SENT_ROWS = 1_000_000


def saved(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written to ``folder`` and read back, so that later steps don't compute it again."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def sent(df: DataFrame) -> DataFrame:
    """``df``, whose rows are short, marked for sending to every executor if it is small."""
    return F.broadcast(df) if df.count() <= SENT_ROWS else df
