"""Update requests whose outcome depends on each other, replayed in arrival order.

Whether a name, tax id or e-mail address is free depends on the updates applied before,
which may have taken it or given it up. Only requests that are tied by a common row or
value can affect each other: these ties split the batch into groups, and every group is
replayed on its own, in order, while its rows stream through one task. A task remembers
who holds which value within the group at hand, not the requests.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.operators import catalog as C
from granary.operators.components import connected

#: Fields whose values no two rows may share, by entity, with their columns.
UNIQUE = {"companies": {"name": "name", "CNPJ": "cnpj"}, "users": {"email": "email"}}
#: Fields that an update may leave out but not set to null.
NOT_NULL = {
    "companies": ("name", "CNPJ"),
    "users": ("name", "email", "password", "role", "mfa"),
    "alerts": ("type", "level", "emailSent"),
    "data-process": ("periodStart", "periodEnd", "alertsCount", "criticalAlertsCount"),
}
PARENTS = {"users": "companies", "alerts": "silos", "data-process": "silos"}
REPORT = ("request_id", "entity", "target_id", "applied", "reason")


def _checked(api_requests: DataFrame, entity: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Parsed update requests with the ``reason`` that holds whatever the other requests do, if any."""
    parents = tables[PARENTS[entity]] if entity in PARENTS else None
    requests = C.patch_requests(api_requests, entity, tables[C.ENTITY_TABLE[entity]], parents)
    nulled = F.lit(False)
    for name in NOT_NULL[entity]:
        nulled = nulled | (F.col(f"s_{name}") & F.col(f"f_{name}").isNull())
    rules = F.array_except("reasons", F.array(F.lit("unknown_target"), F.lit("unknown_parent")))
    return requests.withColumn(
        "reason", F.when((F.size(rules) > 0) | nulled, "invalid")
        .when(F.array_contains("reasons", "unknown_target"), "missing")
        .when(F.array_contains("reasons", "unknown_parent"), "parent"))


def unique_values(fields: dict[str, str], value: str, given: str | None = None):
    """(field, value) of every unique field, those that are not ``given`` left out."""
    pairs = [F.struct(F.lit(f).alias("field"), F.col(value.format(f=f, c=c)).alias("value")) for f, c in fields.items()]
    if given:
        pairs = [F.when(F.col(given.format(f=f)), p) for f, p in zip(fields, pairs, strict=True)]
    return F.array_compact(F.array(*pairs))


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each request asks for a value that another row of its group holds by then."""
    group = None
    for batch in batches:
        ids, taken = [], []
        for row in batch.to_pylist():
            if row["component"] != group:
                group, holders, held = row["component"], defaultdict(set), {}
            wanted = [(v["field"], v["value"]) for v in row["values"]]
            clash = row["request_id"] is not None and any(holders[w] - {row["row"]} for w in wanted)
            if not clash:
                for field, value in wanted:
                    holders[field, held.get((row["row"], field))].discard(row["row"])
                    holders[field, value].add(row["row"])
                    held[row["row"], field] = value
            if row["request_id"] is not None:
                ids.append(row["request_id"])
                taken.append(clash)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(taken, pa.bool_())], ["request_id", "clash"])


def rivals(rows: DataFrame, asked: DataFrame) -> DataFrame:
    """``row`` of those ``rows`` that hold a value which ``asked`` wants."""
    wanted = asked.select(F.explode("values").alias("value")).distinct()
    return rows.select("row", F.explode("values").alias("value")).join(wanted, "value", "left_semi").select("row")


def tied(events: DataFrame, folder: str) -> DataFrame:
    """``events`` with the ``component`` of those that meet in a ``row`` or in one of their ``values``."""
    node = F.concat(F.lit("row "), F.col("row").cast("string"))
    ties = events.select(node.alias("a"), F.explode("values").alias("v")) \
        .select("a", F.concat(F.lit("value "), F.col("v.field"), F.lit(" "), F.col("v.value")).alias("b"))
    groups = connected(ties, folder)
    # The smallest node of a group is not listed with it.
    return events.withColumn("node", node).join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")).drop("node")


def clashes(requests: DataFrame, table: DataFrame, fields: dict[str, str], folder: str) -> DataFrame:
    """``clash`` of every request that sets one of the unique ``fields``, in arrival order."""
    asked = requests.select("request_id", "received_at", F.col("_target").alias("row"), unique_values(fields, "f_{f}", "s_{f}").alias("values")) \
        .where(F.size("values") > 0)
    named = table.select(F.col("id").alias("row"), unique_values(fields, "{c}").alias("values"))
    stored = named.join(rivals(named, asked).unionByName(asked.select("row")).distinct(), "row", "left_semi")
    events = stored.select(F.lit(None).cast("long").alias("request_id"), F.lit(None).cast("timestamp").alias("received_at"), "row", "values") \
        .unionByName(asked)
    placed = tied(events, folder)
    ordered = placed.repartition("component").sortWithinPartitions("component", F.col("received_at").asc_nulls_first(), "request_id")
    return ordered.select("component", "request_id", "row", "values").mapInArrow(_replay, "request_id long, clash boolean")


def judge_updates(api_requests: DataFrame, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """One row per update request of companies, users, alerts and summaries, in columns ``REPORT``.

    ``reason`` is the first that holds: 'invalid' (the body breaks the entity's rules or
    nulls a field that can't be null), 'missing' (no such row), 'parent' (no such
    company or silo) or 'duplicate' (another row holds the name, tax id or e-mail
    address when the request arrives). ``folder`` keeps the groups of tied requests.
    """
    parts = []
    for entity in NOT_NULL:
        checked = _checked(api_requests, entity, tables)
        reason = F.col("reason")
        if entity in UNIQUE:
            found = clashes(checked.where("reason IS NULL"), tables[C.ENTITY_TABLE[entity]], UNIQUE[entity], f"{folder}/{entity}")
            checked = checked.join(found, "request_id", "left")
            reason = F.coalesce(reason, F.when(F.col("clash"), "duplicate"))
        parts.append(checked.select("request_id", "entity", "target_id", reason.isNull().alias("applied"), reason.alias("reason")))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.select(*REPORT)


def updated_tables(api_requests: DataFrame, tables: dict[str, DataFrame], report: DataFrame) -> dict[str, DataFrame]:
    """New snapshots of the four tables after the requests that ``report`` says are applied."""
    applied = api_requests.join(report.where("applied").select("request_id"), "request_id", "left_semi")
    out = {}
    for entity in NOT_NULL:
        name = C.ENTITY_TABLE[entity]
        out[name] = C.patch_rows(applied, entity, tables[name], tables[PARENTS[entity]] if entity in PARENTS else None)
    return out
