"""Numbering rows within groups without sending a whole group to one task.

``row_number().over(Window.partitionBy(key))`` puts every row of a key into a
single task, which fails when one device or silo holds a large share of the
data. ``number_within_groups`` instead range-partitions the rows on the group
and order columns (so a hot group spreads over many tasks), materialises that
ordering once, counts each group's rows per partition, and adds the counts of
earlier partitions as an offset. Only the small (partition, group) count
table is windowed.

For a bounded top-k per group, ``top_k_within_groups`` keeps Spark's
``row_number`` and filter, which the optimizer turns into a per-task group
limit before the shuffle, so at most k rows per group and task move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.session import reliable_checkpoint


def _sort_key(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_within_groups(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column],
                         name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group, following ``order_cols``.

    ``order_cols`` must make the order total within a group (ties broken), so
    that the numbering is deterministic across reruns and task retries.
    """
    keys = [F.col(c) for c in group_cols] + [_sort_key(c) for c in order_cols]
    ordered = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    # One materialisation, so both uses below see the same partitions and ids.
    ordered = reliable_checkpoint(ordered)
    counts = ordered.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = ordered.join(offsets.drop("_n"), ["_part", *group_cols], "inner")
    position = F.col("_offset") + (F.col("_row") - F.col("_first")) + F.lit(1)
    return joined.withColumn(name, position.cast("long")).drop("_part", "_row", "_first", "_offset")


def top_k_within_groups(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                        k: int, name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order_cols``, numbered from 1 as ``name``."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
