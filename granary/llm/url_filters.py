"""Filtering of web captures by dated lists of unwanted sites.

A list is kept as dated changes: an entry is put on the list or taken off it. Changes
become validity intervals, and each capture is judged by the entries that were active
when it was fetched, not by today's list. An entry is a host, which covers its
subdomains, or a host with the first segments of a path. Of several active entries the
most specific one is reported.

Captures without a readable host or fetch time match nothing and are not blocked.
Changes without an entry or a time are ignored; of changes to one entry at the same
moment, removal wins. Repeated captures are judged alike, each on a row of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.llm.tables import sent


def host_of(url: Column) -> Column:
    """Lower-case host of ``url`` without user, port and final dot; null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#@]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def covering_entries(host: Column, url: Column) -> Column:
    """All entries that would cover a capture: its host's parent domains, and its path segment by segment."""
    labels = F.split(host, r"\.")
    path = F.regexp_extract(url, r"^[^:]+://[^/?#]*([^?#]*)", 1)
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.when(F.size(segments) > 0, F.transform(
        F.sequence(F.lit(1), F.size(segments)), lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(segments, F.lit(1), i), "/"))))
    return F.concat(domains, F.coalesce(paths, F.array().cast("array<string>")))


def validity(changes: DataFrame) -> DataFrame:
    """Intervals in which an entry is listed, from changes of ``entry``, ``category``, ``listed`` and ``changed_at``."""
    at_once = changes.where("entry IS NOT NULL AND changed_at IS NOT NULL").groupBy("entry", "changed_at").agg(
        F.min(F.coalesce("listed", F.lit(False))).alias("listed"), F.max("category").alias("category"))
    until = F.lead("changed_at").over(Window.partitionBy("entry").orderBy("changed_at"))
    return at_once.withColumn("until", until).where("listed").select(
        "entry", "category", F.col("changed_at").alias("since"), "until")


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Per row of ``captures`` (``page_id``, ``url``, ``fetched_at``): host, whether it is blocked, and by what."""
    rows = captures.select("page_id", "url", "fetched_at", host_of(F.col("url")).alias("host")) \
        .withColumn("_row", F.monotonically_increasing_id())
    keys = rows.withColumn("_entry", F.explode_outer(covering_entries(F.col("host"), F.col("url"))))
    lists = validity(changes)
    active = (F.col("_entry") == F.col("entry")) & (F.col("since") <= F.col("fetched_at")) \
        & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    hit = F.when(F.col("entry").isNotNull(), F.struct(F.length("entry").alias("size"), "entry", "category", "since"))
    return keys.join(sent(lists), active, "left").groupBy("_row", "page_id", "url", "host", "fetched_at") \
        .agg(F.max(hit).alias("hit")).select(
            "page_id", "url", "host", "fetched_at", F.col("hit").isNotNull().alias("blocked"),
            F.col("hit.entry").alias("entry"), F.col("hit.category").alias("category"), F.col("hit.since").alias("listed_since"))
