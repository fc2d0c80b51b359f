"""Multi-step jobs with their sinks: each takes input DataFrames and output folders.

Every job is safe to rerun: snapshots go to new folders and appends skip
keys already stored, so a retried or repeated run adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary import config
from granary.operators import history as H
from granary.operators import ingest
from granary.sources import sinks
from granary.sources.history_store import ENTRY_KEY as HISTORY_KEY
from granary.session import reliable_checkpoint


def ingest_history(envelope_log: DataFrame, out: str, as_of,
                   keep_seconds: int = config.RETENTION_SECONDS) -> dict[str, DataFrame]:
    """The consumer job in batch.

    Decodes the log once, quarantines rejects, writes history entries
    partitioned by hour (retained window only, idempotent on the entry key),
    and writes last state per device over all valid records. Returns the
    written tables read back: history, last_state, quarantine.
    """
    spark = envelope_log.sparkSession
    classified = ingest.distinct_decoded(ingest.classify_records(envelope_log))
    classified = reliable_checkpoint(classified)
    valid = classified.where(F.col("reason").isNull())
    rejected = classified.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason", "value", "broker_ts")
    sinks.append_new_keys(rejected, f"{out}/quarantine", ["topic", "partition", "offset"])

    # Entries keep their canonical payload key, so a later run with a parsed-equal payload adds nothing.
    entries = H.apply_retention(H.history_entries(valid), as_of, keep_seconds).withColumn("hour", H.hour_of(F.col("ts")))
    sinks.append_new_keys(entries, f"{out}/history", HISTORY_KEY, partition_by=["hour"], sort_by=["device_id", "ts"])
    retained = retain_stored_history(spark, f"{out}/history", as_of, keep_seconds)

    sinks.append_rows(H.last_state(valid), f"{out}/last_state")
    return {
        "history": retained,
        "last_state": current_last_state(spark, f"{out}/last_state"),
        "quarantine": spark.read.parquet(f"{out}/quarantine"),
    }


def current_last_state(spark, path: str) -> DataFrame:
    """Fold the last-state log into one row per device: the latest arrival wins.

    Each run appends its per-device winners; folding them is idempotent, so a
    rerun over the same records leaves every device's state unchanged.
    """
    log = spark.read.parquet(path)
    w = F.max_by(F.struct(*log.columns), F.struct("broker_ts", "offset", "partition"))
    return log.groupBy("device_id").agg(w.alias("_w")).select("_w.*")


def retain_stored_history(spark, path: str, as_of, keep_seconds: int = config.RETENTION_SECONDS) -> DataFrame:
    """Read the stored history, pruning whole expired hour partitions at the scan."""
    stored = spark.read.parquet(path)
    cutoff = H._ts_literal(as_of) - F.make_dt_interval(secs=F.lit(keep_seconds))
    # The hour filter prunes partitions; the ts filter trims the boundary hour.
    return stored.where(F.col("hour") >= F.timestamp_seconds(F.floor(F.unix_seconds(cutoff) / 3600) * 3600)) \
        .where(F.col("ts") > cutoff)


def _day(col: str) -> F.Column:
    """Days since the epoch (UTC) of a timestamp, independent of the session time zone."""
    return F.floor(F.unix_seconds(col) / 86400).cast("long")


def store_summaries(summaries: DataFrame, path: str,
                    first: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Append summaries whose (device_id, period_start) is not stored; returns the appended rows.

    The store is partitioned by the day of period_start, so a cycle compares
    its windows only with the stored days it touches. ``first`` handles the new
    summaries before they are stored.
    """
    rows = summaries.withColumn("period_day", _day("period_start"))
    appended = sinks.append_new_keys(rows, path, ["period_day", "device_id", "period_start"],
                                     partition_by=["period_day"], keep=True,
                                     first=first and (lambda fresh: first(fresh.drop("period_day"))))
    return appended.drop("period_day")


def init_summary_store(stored: DataFrame, path: str) -> None:
    """Start a summaries store at ``path`` from existing summaries, in the store's layout."""
    stored.withColumn("period_day", _day("period_start")).write.mode("overwrite") \
        .partitionBy("period_day").parquet(path)


def repair_summaries(stored: DataFrame, computed: DataFrame, path: str) -> DataFrame:
    """Write the store anew to ``path``, with incomplete summaries replaced by ``computed`` ones.

    A device's window is repaired when several rows are stored for it or when more
    readings are known by now, unless a stored row has more readings than the computed
    one. All other rows stay as they are and no window is added. Returns the repaired
    windows; a repair of the new store finds none.
    """
    keys = ["device_id", "period_start"]
    found = stored.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows_before"),
                                      F.max(F.coalesce("n_readings", F.lit(0))).alias("readings_before"))
    due = (F.col("rows_before") > 1) | (F.col("n_readings") > F.col("readings_before"))
    repaired = reliable_checkpoint(computed.join(found, keys).where(due & (F.col("n_readings") >= F.col("readings_before"))))
    kept = stored.join(repaired.select(*keys), keys, "left_anti").select(*stored.columns)
    init_summary_store(kept.unionByName(repaired.select(*stored.columns)), path)
    return repaired.select(*keys, "rows_before", "readings_before", "silo_id", "n_readings", "risk_probability", "risk_category")


def store_alerts(alerts: DataFrame, path: str) -> DataFrame:
    """Append generated alerts whose (device_id, period_start, type) is not stored yet, by day."""
    rows = alerts.withColumn("period_day", _day("period_start"))
    appended = sinks.append_new_keys(rows, path, ["period_day", "device_id", "period_start", "type"],
                                     partition_by=["period_day"], keep=True)
    return appended.drop("period_day")


def analytics_cycle(envelope_log: DataFrame, devices: DataFrame, silos: DataFrame, stored_summaries: DataFrame,
                    out: str, since) -> DataFrame:
    """One analytics cycle over history from the cursor ``since``.

    Summaries of the scanned entries are merged into the job's summaries
    store (only windows not stored yet are appended), alerts are raised for
    the appended summaries only, and their events go to company rooms.
    Returns one row per appended summary with its alert count. Rerunning on
    the same input appends nothing.
    """
    from granary.operators import alerts as A
    from granary.plans import summaries as S

    spark = envelope_log.sparkSession
    valid = ingest.decode_envelopes(envelope_log).where(F.col("ts") >= H._ts_literal(since))
    computed = S.silo_summaries(valid, devices, silos).withColumn("created_at", F.col("period_end"))
    store = f"{out}/summaries"
    if sinks.read_if_exists(spark, store) is None:
        init_summary_store(stored_summaries, store)

    def announce(fresh: DataFrame) -> None:
        # Keyed, and before the summaries are stored: a stopped cycle repeats what is missing, once.
        raised = A.threshold_alerts(fresh, silos)
        store_alerts(raised, f"{out}/alerts")
        events = A.tenant_feed(fresh.drop("created_at"), raised, silos).withColumn("event_key", F.concat_ws(
            "/", "event", "device_id", F.unix_micros("period_start").cast("string"), "alert_type"))
        sinks.append_new_keys(events, f"{out}/rooms", ["room", "event_key"], partition_by=["room"])

    appended = store_summaries(computed.select(*stored_summaries.columns), store, first=announce)
    raised = A.threshold_alerts(appended, silos)
    counts = raised.groupBy("device_id", "period_start").agg(F.count(F.lit(1)).cast("int").alias("alerts"))
    return appended.join(counts, ["device_id", "period_start"], "left").select(
        "device_id", "period_start", "silo_id", "n_readings", "risk_probability", "risk_category",
        F.coalesce("alerts", F.lit(0)).alias("alerts"))


def post_summaries(api_requests: DataFrame, summaries: DataFrame, silos: DataFrame, alerts: DataFrame,
                   out: str, posted_alerts: DataFrame | None = None) -> DataFrame:
    """Store the summaries of accepted create requests, the alerts they raise and the events for company rooms.

    Alerts and events are written first. Their ids follow from the requests, so a
    stopped job, once repeated, leaves each of them once. ``posted_alerts`` are alerts
    from create requests, part of ``alerts``, that get events too. Returns one row per request.
    """
    from granary.operators import alerts as A
    from granary.operators import catalog as C
    from granary.operators.ranking import number_within_groups

    res = reliable_checkpoint(C.create_summaries(api_requests, summaries, silos))
    posted = res.where("accepted").withColumns({"device_id": F.lit(None).cast("string"), "created_at": F.col("received_at")})
    columns = [*summaries.columns, *(c for c in C.COUNT_COLUMNS["data-process"].values() if c not in summaries.columns)]
    rows = posted.select("request_id", *[c for c in columns if c in posted.columns])

    # An alert of a posted summary is dated by its request, not by the window.
    raised = A.threshold_alerts(rows.withColumn("period_end", F.col("created_at")), silos, carry=["request_id"])
    numbered = number_within_groups(raised.withColumn("_all", F.lit(0)), ["_all"],
                                    ["created_at", "request_id", F.col("type").desc()], "_rank")
    top = alerts.agg(F.max("id")).first()[0] or 0
    new_alerts = reliable_checkpoint(numbered.select(
        (F.lit(top) + F.col("_rank")).cast("long").alias("id"), "silo_id", "type", "level", "current_value", "email_sent",
        "message", "created_at", F.col("created_at").alias("updated_at"), "request_id"))
    sinks.write_snapshot(alerts.unionByName(new_alerts.drop("request_id")), f"{out}/alerts")

    told = new_alerts if posted_alerts is None else new_alerts.unionByName(posted_alerts, allowMissingColumns=True)
    events = A.posted_events(rows.join(api_requests.select("request_id", "body"), "request_id"), told, silos)
    events = events.withColumn("event_key", F.concat_ws("/", "request_id", "event", "alert_type"))
    sinks.append_new_keys(events, f"{out}/rooms", ["room", "event_key"], partition_by=["room"])

    sinks.write_snapshot(summaries.unionByName(rows.drop("request_id"), allowMissingColumns=True), f"{out}/summaries")
    return res


def announce_posts(api_requests: DataFrame, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Store posted alerts and summaries with all that follows from them; returns the events of company rooms."""
    from granary.operators import catalog as C

    made = reliable_checkpoint(C.create_alerts(api_requests, tables["alerts"], tables["silos"])).where("accepted") \
        .withColumn("updated_at", F.col("created_at"))
    alerts = tables["alerts"].unionByName(made.select(*tables["alerts"].columns))
    post_summaries(api_requests, tables["summaries"], tables["silos"], alerts, out, made.select(*tables["alerts"].columns, "request_id"))
    return api_requests.sparkSession.read.parquet(f"{out}/rooms").drop("event_key")


def apply_updates(api_requests: DataFrame, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Apply update requests of companies, users, alerts and summaries; write new snapshots and return the report."""
    from granary.operators import updates as U

    report = reliable_checkpoint(U.judge_updates(api_requests, tables, f"{out}/ties"))
    for name, table in U.updated_tables(api_requests, tables, report).items():
        sinks.write_snapshot(table, f"{out}/{name}")
    return report


def send_alert_digests(alerts: DataFrame, silos: DataFrame, users: DataFrame, outbox: str, snapshot: str) -> DataFrame:
    """Write digests of unsent alerts to ``outbox`` and the alerts marked as sent to ``snapshot``.

    Digests are written first and by key: a run that stops in between repeats none of
    them. Returns the digests of this run; a run over the new snapshot finds none.
    """
    from granary.operators import incidents

    digests, marked = incidents.alert_digests(alerts, silos, users)
    fresh = sinks.append_new_keys(digests, outbox, ["user_id", "silo_id", "last_alert_id"], keep=True)
    sinks.write_snapshot(marked, snapshot)
    return fresh


def export_companies(tables: dict[str, DataFrame], entries: DataFrame, out: str) -> DataFrame:
    """Write all that each company owns to its own folder ``company_id=N`` under ``out``; returns what was written."""
    from granary.operators import exports

    records = exports.company_records(tables, entries)
    # Few files per company, while a company with very many rows still spreads over many tasks.
    by_owner = records.hint("rebalance", "company_id", "table_name")
    return sinks.write_snapshot(by_owner, out, partition_by=["company_id", "table_name"]).select(*records.columns)


def apply_api_requests(api_requests: DataFrame, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Replay a batch of API write requests, in arrival order, into new snapshots of the six catalog tables.

    Snapshots, the report and the events for company rooms are written under ``out``.
    Returns the report: one row per request with its status ('applied' or 'rejected')
    and the reasons.
    """
    from granary.operators.replay import replay

    snapshots, report, events = replay(api_requests, tables, f"{out}/steps")
    events = events.withColumn("event_key", F.concat_ws("/", "request_id", "event", "alert_type"))
    sinks.append_new_keys(events, f"{out}/rooms", ["room", "event_key"], partition_by=["room"])
    for name, snapshot in snapshots.items():
        sinks.write_snapshot(snapshot, f"{out}/{name}")
    return sinks.write_snapshot(report, f"{out}/request_report")
