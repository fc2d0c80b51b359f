"""API write requests of all kinds, replayed in arrival order.

Every request sees what the requests before it left: a row can be created, updated and
deleted in one batch, and its name be taken again afterwards. The requests are numbered,
and every row gets a lifetime counted in these numbers. Companies come first, then what
belongs to them: a row knows when its parent is deleted, and goes with it unless it has
moved by then. Within a table, requests affect each other only where they meet in a row or
in a value that must be unique. Each such group streams through one task in arrival order,
and that task remembers the group's rows, not its requests.

Like a database sequence, a create request that is refused for a duplicate still uses up an id.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.operators import catalog as C
from granary.operators.alerts import alerts_over, posted_events
from granary.operators.asof import latest_at_or_before
from granary.operators.ranking import number_within_groups
from granary.operators.updates import NOT_NULL, UNIQUE, rivals, tied, unique_values
from granary.sources.sinks import write_snapshot as saved

#: What a create request stores for fields that it leaves out.
DEFAULTS = {
    "users": {"role": "user", "mfa": True},
    "silos": {"inUse": False},
    "alerts": {"level": "info", "emailSent": False},
    "data-process": {"alertsCount": 0.0, "criticalAlertsCount": 0.0},
}
EVENT = ("row", "seq", "kind", "request_id", "values", "moves", "parent_dies")
OUTCOME = pa.schema([("request_id", pa.int64()), ("reason", pa.string()),
                     ("row", pa.string()), ("born", pa.int64()), ("died", pa.int64())])


@dataclass
class Life:
    """A row's lifetime in request numbers, and the unique values it holds."""

    born: int
    died: int | None
    held: dict = field(default_factory=dict)

    def at(self, seq: int) -> bool:
        return self.died is None or self.died > seq


def _outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``reason`` against each request, null if it applies, and the life of each row once its group is over."""
    group, lives, holders = None, {}, defaultdict(set)

    def finished() -> list[dict]:
        return [{"row": row, "born": life.born, "died": life.died} for row, life in lives.items()]

    for batch in batches:
        out = []
        for e in batch.to_pylist():
            if e["component"] != group:
                out += finished()
                group, lives, holders = e["component"], {}, defaultdict(set)
            row, seq, life = e["row"], e["seq"], lives.get(e["row"])
            living = life is not None and life.at(seq)
            wanted = {v["field"]: v["value"] for v in e["values"]}
            reason = None
            if e["kind"] != "create" and not living:
                reason = "unknown_target"
            elif seq and any(r != row and lives[r].at(seq) for w in wanted.items() for r in holders[w]):
                reason = "duplicate"
            elif e["kind"] == "delete":
                life.died = seq
            else:
                if not living:
                    life = lives[row] = Life(seq, e["parent_dies"])
                elif e["moves"]:
                    life.died = e["parent_dies"]
                for name, value in wanted.items():
                    holders[name, life.held.get(name)].discard(row)
                    holders[name, value].add(row)
                    life.held[name] = value
            if e["request_id"] is not None:
                out.append({"request_id": e["request_id"], "reason": reason})
        yield pa.RecordBatch.from_pylist(out, OUTCOME)
    yield pa.RecordBatch.from_pylist(finished(), OUTCOME)


def _judge(events: DataFrame, unique: bool, folder: str) -> tuple[DataFrame, DataFrame]:
    """What becomes of the requests among ``events``, and of the rows that they concern."""
    grouped = tied(saved(events, f"{folder}/events"), f"{folder}/ties") if unique else events.withColumn("component", F.col("row"))
    ordered = grouped.repartition("component").sortWithinPartitions("component", "seq", "row").select("component", *EVENT)
    out = saved(ordered.mapInArrow(_outcomes, "request_id long, reason string, row string, born long, died long"), f"{folder}/outcomes")
    return out.where("request_id IS NOT NULL").select("request_id", "reason"), out.where("row IS NOT NULL").select("row", "born", "died")


def _more(reasons: Column, *more: Column) -> Column:
    return F.concat(reasons, F.array_compact(F.array(*more)))


def _parsed(requests: DataFrame, entity: str, parent: str | None, parents: DataFrame | None) -> DataFrame:
    """Requests of ``entity`` with all reasons against them that don't depend on rows of their own table.

    ``_ref`` is the parent that a request names, if any, and ``parent_dies`` the request that deletes it.
    """
    create, update = F.col("action") == "create", F.col("action") == "update"
    rows = C.parse_bodies(requests.where(create | update), entity, require=create)
    nulled = F.lit(False)
    for name in NOT_NULL.get(entity, ()):
        nulled = nulled | (F.col(f"s_{name}") & F.col(f"f_{name}").isNull())
    target = F.when(F.col("target_id").rlike(C.DECIMAL_ID), F.col("target_id").try_cast("long"))
    rows = rows.withColumns({
        "_target": target, "reasons": _more(F.col("reasons"), F.when(update & nulled, "null_field"), F.when(update & target.isNull(), "unknown_target"))})
    if parent is None:
        return rows.withColumns({"_ref": F.lit(None).cast("long"), "parent_dies": F.lit(None).cast("long")})
    ref = F.col(f"f_{parent}")
    named = ref.isNotNull() if entity != "devices" else ref != 0
    named = F.when(create, named).otherwise(ref != 0)
    known = parents.select(F.col("id").alias("_parent"), F.col("born").alias("_born"), F.col("died").alias("parent_dies"))
    rows = rows.withColumn("_ref", F.when(named & (ref == F.floor(ref)), ref.cast("long"))).join(known, F.col("_ref") == F.col("_parent"), "left")
    found = (F.col("_born") < F.col("seq")) & (F.col("parent_dies").isNull() | (F.col("parent_dies") > F.col("seq")))
    lost = F.coalesce(named, F.lit(False)) & ~F.coalesce(found, F.lit(False))
    return rows.withColumn("reasons", _more(F.col("reasons"), F.when(lost, "unknown_parent"))).drop("_parent", "_born")


def _deletes(requests: DataFrame, row: Column) -> DataFrame:
    return requests.where("action = 'delete'").select(
        row.alias("row"), "seq", F.lit("delete").alias("kind"), "request_id", F.array().cast("array<struct<field:string,value:string>>").alias("values"),
        F.lit(False).alias("moves"), F.lit(None).cast("long").alias("parent_dies"))


def _report(requests: DataFrame, parsed: DataFrame, outcomes: DataFrame) -> DataFrame:
    found = requests.join(parsed.select("request_id", F.col("reasons").alias("_before")), "request_id", "left").join(outcomes, "request_id", "left")
    none = F.array().cast("array<string>")
    untargeted = F.when((F.col("action") == "delete") & F.col("reason").isNull() & F.col("_lost"), "unknown_target")
    reasons = _more(F.coalesce("_before", none), F.col("reason"), untargeted)
    return found.select("request_id", "entity", "action", F.when(F.size(reasons) == 0, "applied").otherwise("rejected").alias("status"),
                        reasons.alias("reasons"))


@dataclass
class Replayed:
    """A table after the replay.

    ``rows`` are all that ever lived, with their last values; ``lives`` says when (``id``,
    ``born``, ``died``). ``begun`` are the rows as stored or created, ``updates`` the applied updates.
    """

    rows: DataFrame
    lives: DataFrame
    begun: DataFrame
    updates: DataFrame
    report: DataFrame

    def living(self) -> DataFrame:
        return self.rows.join(self.lives.where("died IS NOT NULL").select("id"), "id", "left_anti").select(*self.rows.columns)


def replay_table(requests: DataFrame, entity: str, table: DataFrame, parents: DataFrame | None, folder: str,
                 raised: DataFrame | None = None) -> Replayed:
    """Replay the numbered ``requests`` that concern ``entity``, whose parents live as ``parents`` says.

    ``raised`` are rows that other requests bring about, with the number of that request.
    """
    own = requests.where(F.col("entity") == entity)
    parent, parent_column, _ = C.PATCH_PARENT.get(entity, (None, None, None))
    unique, counts = UNIQUE.get(entity, {}), C.COUNT_COLUMNS.get(entity, {})
    table = table.withColumns({c: F.lit(None).cast("double") for c in counts.values() if c not in table.columns})
    parsed = saved(_parsed(own, entity, parent, parents), f"{folder}/parsed")

    given = {c: F.coalesce(F.col(f"f_{f}"), F.lit(DEFAULTS.get(entity, {}).get(f))) for f, c in (C.PATCH_COLUMNS[entity] | counts).items()}
    given |= {"created_at": F.col("received_at"), "updated_at": F.col("received_at"), parent_column: F.col("_ref")}
    if entity == "users":
        given["password"] = F.sha2("f_password", 256)
    made = parsed.where("action = 'create' AND size(reasons) = 0").select(
        "seq", "request_id", *[given.get(c, F.lit(None)).cast(table.schema[c].dataType).alias(c) for c in table.columns if c != "id"])
    if raised is not None:
        made = made.unionByName(raised, allowMissingColumns=True)
    top = table.agg(F.max("id")).first()[0] or 0
    # Of the alerts that one summary raises, the one for temperature comes first.
    order = ["seq", F.col("type").desc()] if "type" in made.columns else ["seq"]
    made = number_within_groups(made, [], order, "id").withColumn("id", F.col("id") + top)
    begun = table.withColumns({"seq": F.lit(0).cast("long"), "request_id": F.lit(None).cast("long")}).unionByName(made)
    if parents is None:
        begun = begun.withColumn("parent_dies", F.lit(None).cast("long"))
    else:
        dying = parents.where("died IS NOT NULL").select(F.col("id").alias(parent_column), F.col("died").alias("parent_dies"))
        begun = begun.join(dying, parent_column, "left")
    begun = saved(begun, f"{folder}/begun")

    starts = begun.select(F.col("id").cast("string").alias("row"), "seq", F.lit("create").alias("kind"), "request_id",
                          unique_values(unique, "{c}").alias("values") if unique else _no_values(), F.lit(False).alias("moves"), "parent_dies")
    changes = parsed.where("action = 'update' AND size(reasons) = 0").select(
        F.col("_target").cast("string").alias("row"), "seq", F.lit("update").alias("kind"), "request_id",
        unique_values(unique, "f_{f}", "s_{f}").alias("values") if unique else _no_values(), F.col("_ref").isNotNull().alias("moves"), "parent_dies")
    target = F.when(F.col("target_id").rlike(C.DECIMAL_ID), F.col("target_id").try_cast("long")).cast("string")
    changes = changes.unionByName(_deletes(own, target).where("row IS NOT NULL"))
    created = starts.where("seq > 0")
    concerned = changes.select("row")
    if unique:
        concerned = concerned.unionByName(rivals(starts.where("seq = 0"), created.unionByName(changes)))
    stored = starts.where("seq = 0").join(concerned.distinct(), "row", "left_semi")
    outcomes, touched = _judge(stored.unionByName(created).unionByName(changes), bool(unique), folder)

    # Rows that no request concerns go with their parent; created ones without a life were refused.
    lives = saved(begun.select("id", "seq", "parent_dies").join(touched.withColumn("id", F.col("row").cast("long")), "id", "left")
                  .where("seq = 0 OR born IS NOT NULL")
                  .select("id", F.coalesce("born", "seq").alias("born"), F.when(F.col("born").isNull(), F.col("parent_dies")).otherwise(F.col("died")).alias("died")),
                  f"{folder}/lives")
    updates = parsed.where("action = 'update' AND size(reasons) = 0").join(outcomes.where("reason IS NULL"), "request_id", "left_semi")
    begun = begun.join(lives.select("id"), "id", "left_semi")
    report = _report(own.withColumn("_lost", target.isNull()), parsed, outcomes)
    return Replayed(C.overwrite_rows(updates, entity, begun.select(*table.columns)), lives, begun, updates, report)


def _no_values() -> Column:
    return F.array().cast("array<struct<field:string,value:string>>").alias("values")


def replay_devices(requests: DataFrame, devices: DataFrame, silos: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """The device table after the replay, and the report.

    A device is saved by the id its owner gives it: a known one gets the new name and,
    if one is named, the new silo. It loses its silo when that is deleted.
    """
    own = requests.where("entity = 'devices'")
    parsed = _parsed(own, "devices", "siloId", silos)
    parsed = saved(parsed.withColumn("reasons", F.when(F.col("action") == "update", F.array(F.lit("no_route"))).otherwise(F.col("reasons"))),
                   f"{folder}/parsed")
    saves = parsed.where("action = 'create' AND size(reasons) = 0").withColumn("row", F.col("f_id"))

    def starts(rows: DataFrame) -> DataFrame:
        return rows.select("row", "seq", F.lit("create").alias("kind"), "request_id", _no_values(), F.lit(False).alias("moves"),
                           F.lit(None).cast("long").alias("parent_dies"))

    events = starts(saves).unionByName(_deletes(own, F.col("target_id")).where("row IS NOT NULL"))
    stored = starts(devices.select(F.col("id").alias("row"), F.lit(0).cast("long").alias("seq"), F.lit(None).cast("long").alias("request_id"))) \
        .join(events.select("row").distinct(), "row", "left_semi")
    outcomes, lives = _judge(stored.unionByName(events), False, folder)

    latest = saves.join(lives.where("died IS NULL"), "row").where("seq >= born").groupBy(F.col("row").alias("id")).agg(
        F.max_by("f_name", "seq").alias("_name"), F.max_by("_ref", F.when(F.col("_ref").isNotNull(), F.col("seq"))).alias("_silo"),
        F.min("received_at").alias("_first"), F.max("received_at").alias("_last"))
    ended = lives.where("died IS NOT NULL OR born > 0").select(F.col("row").alias("id"))
    gone = silos.where("died IS NOT NULL").select(F.col("id").alias("silo_id"), F.lit(True).alias("_gone"))
    after = devices.join(ended, "id", "left_anti").join(latest, "id", "full").withColumn("silo_id", F.coalesce("_silo", "silo_id")) \
        .join(gone, "silo_id", "left")
    new = {"silo_id": F.when(F.col("_gone").isNull(), F.col("silo_id")), "name": F.coalesce("_name", "name"),
           "is_online": F.coalesce("is_online", F.lit(False)), "created_at": F.coalesce("created_at", "_first"), "updated_at": F.coalesce("_last", "updated_at")}
    return after.select(*[new.get(c, F.col(c)).alias(c) for c in devices.columns]), _report(own.withColumn("_lost", F.col("target_id").isNull()), parsed, outcomes)


def _limit(posts: DataFrame, silos: Replayed, name: str, column: str, out: str) -> DataFrame:
    """``posts`` with the silo's limit that was in force when they arrived, as ``out``."""
    # Request numbers stand in for seconds, so that a busy silo's requests are looked up in blocks.
    versions = silos.begun.select(F.col("id").alias("silo_id"), "seq", F.col(column).alias(out)).unionByName(
        silos.updates.where(F.col(f"s_{name}")).select(F.col("_target").alias("silo_id"), "seq", F.col(f"f_{name}").alias(out))) \
        .select("silo_id", F.timestamp_seconds("seq").alias("_since"), out)
    found = latest_at_or_before(posts.withColumn("_at", F.timestamp_seconds("seq")), versions, "silo_id", "_at", "_since", "_since")
    return found.join(versions, ["silo_id", "_since"], "left").drop("_since", "_at")


def raised_alerts(summaries: Replayed, silos: Replayed) -> DataFrame:
    """Alerts of posted summaries whose means are above the silo's maxima of that moment, with ``seq`` and ``request_id`` of the post."""
    posts = summaries.begun.where("seq > 0").withColumn("period_end", F.col("created_at"))
    limited = _limit(_limit(posts, silos, "maxTemperature", "max_temperature", "temp_limit"), silos, "maxHumidity", "max_humidity", "hum_limit")
    return alerts_over(limited, carry=["seq", "request_id"]).select(
        "seq", "request_id", "silo_id", "type", "level", "current_value", "email_sent", "message", "created_at", F.col("created_at").alias("updated_at"))


def replay(api_requests: DataFrame, tables: dict[str, DataFrame], folder: str) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """New snapshots of the six catalog tables, a report with one row per request, and the events for company rooms.

    ``folder`` keeps the steps. Rooms hear of every stored summary and alert, with the silo's name at the end of the batch. Requests with an unknown entity or action are rejected.
    """
    requests = saved(number_within_groups(api_requests, [], C.ORDER, "seq"), f"{folder}/requests")
    companies = replay_table(requests, "companies", tables["companies"], None, f"{folder}/companies")
    users = replay_table(requests, "users", tables["users"], companies.lives, f"{folder}/users")
    silos = replay_table(requests, "silos", tables["silos"], companies.lives, f"{folder}/silos")
    summaries = replay_table(requests, "data-process", tables["summaries"], silos.lives, f"{folder}/summaries")
    alerts = replay_table(requests, "alerts", tables["alerts"], silos.lives, f"{folder}/alerts", raised_alerts(summaries, silos))
    devices, report = replay_devices(requests, tables["devices"], silos.lives, f"{folder}/devices")
    done = {"companies": companies, "users": users, "silos": silos, "summaries": summaries, "alerts": alerts}
    for part in done.values():
        report = report.unionByName(part.report)
    routed = F.col("entity").isin(*C.ENTITY_TABLE) & F.col("action").isin("create", "update", "delete")
    lost = requests.where(~F.coalesce(routed, F.lit(False))).select(
        "request_id", "entity", "action", F.lit("rejected").alias("status"), F.array(F.lit("unknown_route")).alias("reasons"))
    known = report.where(F.col("action").isin("create", "update", "delete"))
    posts = summaries.begun.where("seq > 0").select("request_id", "silo_id").join(requests.select("request_id", "body"), "request_id")
    events = posted_events(posts, alerts.begun.where("seq > 0"), silos.rows)
    return {name: part.living() for name, part in done.items()} | {"devices": devices}, known.unionByName(lost), events
