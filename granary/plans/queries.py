"""Named queries: each takes (spark, base folder of the tables) and returns a DataFrame.

These are the job entry points a scheduler or notebook calls. They read the
landed tables with declared schemas, run the operators, perform the job's
writes under the session's shared storage root, and return the result.
Times that the original services read from the clock are explicit here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary import config
from granary.operators import conditions as D
from granary.operators import history as H
from granary.operators import ingest
from granary.operators import model as M
from granary.operators import presence as P
from granary.operators import readings as R
from granary.operators import risk as K
from granary.operators import rollups
from granary.operators import views as V
from granary.operators import windows as W
from granary.plans import jobs
from granary.plans import summaries as S
from granary.session import reliable_checkpoint, run_folder
from granary.sources import sinks
from granary.sources.history_store import HistoryStore
from granary.sources.tables import Tables, read_stream, table_path
from granary.streaming import feed as SF
from granary.streaming import history as SH
from granary.streaming import summaries as SS

UTC = dt.timezone.utc
SPAN_START = dt.datetime(2026, 3, 2, 6, 0, tzinfo=UTC)
RETENTION_AS_OF = dt.datetime(2026, 3, 2, 14, 0, tzinfo=UTC)
COMPACTION_AS_OF = dt.datetime(2026, 3, 2, 16, 30, tzinfo=UTC)
SCAN_SINCE = dt.datetime(2026, 3, 2, 13, 0, tzinfo=UTC)
PRESENCE_AS_OF = dt.datetime(2026, 3, 2, 10, 0, tzinfo=UTC)
SWEEP_AS_OF = dt.datetime(2026, 3, 2, 6, 0, tzinfo=UTC)


def _valid(t: Tables) -> DataFrame:
    return ingest.decode_envelopes(t.envelope_log)


def _records(t: Tables) -> DataFrame:
    """Valid records with landed copies not collapsed, for jobs that collapse them anyway."""
    return ingest.valid_records(t.envelope_log)


def _history(t: Tables) -> DataFrame:
    return H.dedup_history(_valid(t))


def _retained(t: Tables) -> DataFrame:
    return H.apply_retention(_history(t), RETENTION_AS_OF)


# ------------------------------------------------------------ ingest and decoding

def route_messages(spark: SparkSession, base: str) -> DataFrame:
    """Raw MQTT messages split into data and hello kinds by topic."""
    return ingest.route_messages(Tables(spark, base).device_messages)


def bridge_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The deployed bridge: data messages become device-keyed envelopes on the envelope log."""
    env = ingest.bridge_envelopes(Tables(spark, base).device_messages)
    out = run_folder(spark, "bridge_ingest")
    landed = env.select(
        F.lit("silo-telemetry").alias("topic"), F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"), "seq")
    landed.write.mode("overwrite").parquet(out)
    return env


def legacy_bridge_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The older bridge: power-law CO2 added, payloads sent as JSON strings without a record key."""
    env = ingest.legacy_bridge_envelopes(Tables(spark, base).device_messages)
    out = run_folder(spark, "legacy_bridge_ingest")
    env.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "seq") \
        .write.mode("overwrite").parquet(out)
    return env


def decode_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Valid decoded envelope records; rejects are written to a quarantine table."""
    t = Tables(spark, base)
    valid, rejected = ingest.split_records(t.envelope_log)
    sinks.append_new_keys(rejected, run_folder(spark, "quarantine"), ["topic", "partition", "offset"])
    return valid.select("topic", "partition", "offset", "device_id", "ts", "payload", "broker_ts")


def envelope_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Envelope records that cannot be decoded, with the reason, as written to quarantine."""
    rejected = ingest.envelope_rejects(Tables(spark, base).envelope_log)
    path = run_folder(spark, "quarantine")
    sinks.append_new_keys(rejected, path, ["topic", "partition", "offset"])
    return spark.read.schema(rejected.schema).parquet(path)


def dedup_history(spark: SparkSession, base: str) -> DataFrame:
    """History entries: identical envelopes collapsed, with copy counts and first arrival."""
    return _history(Tables(spark, base)).select("device_id", "ts", "payload", "copies", "first_broker_ts")


def last_state(spark: SparkSession, base: str) -> DataFrame:
    """Latest payload per device by arrival, written as the last-state table."""
    state = H.last_state(_valid(Tables(spark, base)))
    path = run_folder(spark, "last_state")
    sinks.append_rows(state, path)
    return jobs.current_last_state(spark, path).select("device_id", "payload", "ts", "broker_ts", "records")


def apply_retention(spark: SparkSession, base: str) -> DataFrame:
    """History trimmed to the five hours before the cut-off, expired entries removed from storage."""
    log = ingest.valid_records(Tables(spark, base).envelope_log)
    store = HistoryStore(spark, "apply_retention")
    H.history_entries(ingest.distinct_decoded(log)).withColumn("hour", H.hour_of(F.col("ts"))) \
        .write.partitionBy("hour").parquet(store.path)
    store.compact(RETENTION_AS_OF)
    return store.entries().select("device_id", "ts", "payload", "copies")


def history_compaction(spark: SparkSession, base: str) -> DataFrame:
    """Expired entries removed from the history that the consumer job stored; rows and files per hour."""
    store = HistoryStore(spark, "history_compaction")
    jobs.ingest_history(Tables(spark, base).envelope_log, store.folder, RETENTION_AS_OF)
    return store.compact(COMPACTION_AS_OF)


def history_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Whole consumer job in batch: quarantine, history by hour, last state, five-hour retention."""
    out = jobs.ingest_history(Tables(spark, base).envelope_log, run_folder(spark, "history_ingest"), RETENTION_AS_OF)
    return out["history"].select("device_id", "ts", "payload", "hour")


def scan_history(spark: SparkSession, base: str) -> DataFrame:
    """Every device's history entries from the cursor on, with no upper bound."""
    return H.scan_history(_history(Tables(spark, base)), SCAN_SINCE).select("device_id", "ts", "payload", "copies")


def device_history(spark: SparkSession, base: str) -> DataFrame:
    """Each device's retained history as ordered points."""
    return H.device_history(_retained(Tables(spark, base)))


def chart_series(spark: SparkSession, base: str) -> DataFrame:
    """Latest 60 complete readings per device for the live chart."""
    return H.chart_series(_retained(Tables(spark, base)))


def unregistered_devices(spark: SparkSession, base: str) -> DataFrame:
    """Devices that send envelopes without a device record."""
    t = Tables(spark, base)
    return H.unregistered_devices(_valid(t), t.devices)


# ------------------------------------------------------------ readings

def extract_readings(spark: SparkSession, base: str) -> DataFrame:
    """Typed readings of every valid envelope record."""
    return R.extract_readings(_valid(Tables(spark, base)))


def calibrate_co2_log(spark: SparkSession, base: str) -> DataFrame:
    """CO2 from resistance with the analytics curve."""
    return R.calibrate_co2_log(R.extract_readings(_valid(Tables(spark, base))))


def calibrate_co2_power(spark: SparkSession, base: str) -> DataFrame:
    """CO2 from resistance with the older bridge's curve."""
    return R.calibrate_co2_power(R.extract_readings(_valid(Tables(spark, base))))


def assign_silo(spark: SparkSession, base: str) -> DataFrame:
    """Readings tagged with their device's silo; unmapped devices skipped."""
    t = Tables(spark, base)
    tagged = R.assign_silo(R.extract_readings(_valid(t)), t.devices)
    return tagged.select("topic", "partition", "offset", "device_id", "silo_id", "ts",
                         "temperature", "humidity", "co2_ppm")


def ready_silos(spark: SparkSession, base: str) -> DataFrame:
    """Whether each silo that devices map to has a record."""
    t = Tables(spark, base)
    return R.ready_silos(t.devices, t.silos)


def attach_limits(spark: SparkSession, base: str) -> DataFrame:
    """Each mapped reading's silo temperature and humidity maxima."""
    t = Tables(spark, base)
    tagged = R.assign_silo(R.extract_readings(_valid(t)), t.devices)
    return R.attach_limits(tagged, t.silos).select("topic", "partition", "offset", "silo_id", "temp_limit", "hum_limit")


# ------------------------------------------------------------ windows and scoring

def _mapped_windows(t: Tables) -> DataFrame:
    """Window measures of every mapped device (missing silos get the default limits)."""
    dims = S.device_dimension(t.devices, t.silos, ready_only=False)
    return W.window_aggregates(S.entry_readings(_records(t), dims), keys=["device_id"])


def window_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per device and window: count, means, sample deviations and extremes."""
    w = _mapped_windows(Tables(spark, base))
    return w.select("device_id", "silo_id", "period_start", "period_end", "n_readings",
                    "avg_temperature", "avg_humidity", "avg_co2", "max_temperature", "min_temperature",
                    "max_humidity", "min_humidity", "std_temperature", "std_humidity", "std_co2")


def limit_exceedance(spark: SparkSession, base: str) -> DataFrame:
    """Per device and window: share of readings strictly above the silo limits."""
    w = _mapped_windows(Tables(spark, base))
    return w.select("device_id", "silo_id", "period_start", "n_readings", "temp_limit", "hum_limit",
                    "pct_over_temp", "pct_over_hum")


def sensor_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Per device and window: Pearson correlations of the sensor pairs."""
    w = _mapped_windows(Tables(spark, base))
    return w.select("device_id", "silo_id", "period_start", "corr_temp_hum", "corr_temp_co2", "corr_hum_co2")


def _sanitized(t: Tables) -> DataFrame:
    return W.sanitize_metrics(_mapped_windows(t))


def sanitize_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Window aggregates with null, NaN and infinities replaced by zero."""
    s = _sanitized(Tables(spark, base))
    return s.select("device_id", "silo_id", "period_start", "period_end", "n_readings", *config.SUMMARY_METRICS)


def environment_score(spark: SparkSession, base: str) -> DataFrame:
    """Environment score of each window."""
    s = K.environment_score(_sanitized(Tables(spark, base)))
    return s.select("device_id", "period_start", "pct_over_temp", "pct_over_hum", "std_co2", "environment_score")


def _features(t: Tables) -> DataFrame:
    feats = K.feature_columns()
    return _sanitized(t).select("device_id", "period_start", *[v.alias(k) for k, v in feats.items()])


def spoilage_features(spark: SparkSession, base: str) -> DataFrame:
    """The ten spoilage features of each window."""
    return _features(Tables(spark, base))


def heuristic_risk(spark: SparkSession, base: str) -> DataFrame:
    """Heuristic spoilage probability and the rule that produced it."""
    scored = K.heuristic_risk(_features(Tables(spark, base)), prefix="")
    return scored.select("device_id", "period_start", F.col("branch").cast("int").alias("branch"), "risk_probability")


def categorize_risk(spark: SparkSession, base: str) -> DataFrame:
    """Risk band, colour and recommended action of each window."""
    scored = K.categorize_risk(K.heuristic_risk(_features(Tables(spark, base)), prefix=""))
    return scored.select("device_id", "period_start", "risk_probability", "risk_category", "risk_color", "risk_action")


def silo_summaries(spark: SparkSession, base: str) -> DataFrame:
    """Flagship: one scored summary per device and window, stored idempotently."""
    t = Tables(spark, base)
    computed = S.silo_summaries(_records(t), t.devices, t.silos)
    path = run_folder(spark, "summaries")
    jobs.store_summaries(computed, path)
    return spark.read.schema(computed.schema).parquet(path).select(*computed.columns)


def silo_summaries_of(spark: SparkSession, base: str) -> DataFrame:
    """The flagship summaries as a lazy plan, without the store write."""
    t = Tables(spark, base)
    return S.silo_summaries(_records(t), t.devices, t.silos)


def silo_pooled_summaries(spark: SparkSession, base: str) -> DataFrame:
    """Scored summaries per silo and window over the pooled readings of its devices."""
    t = Tables(spark, base)
    return S.silo_pooled_summaries(_records(t), t.devices, t.silos)


def summaries_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The stored summaries table after merging the newly computed summaries.

    The job works on its own copy of the store: the new rows whose
    (device_id, period_start) is not stored are appended once; stored rows
    are never touched.
    """
    t = Tables(spark, base)
    stored = t.summaries
    computed = S.silo_summaries(_records(t), t.devices, t.silos) \
        .withColumn("created_at", F.col("period_end")).select(*stored.columns)
    store = run_folder(spark, "summaries")
    jobs.init_summary_store(stored, store)
    appended = jobs.store_summaries(computed, store)
    cols = ["silo_id", "device_id", "period_start", "period_end", "n_readings", "risk_probability", "risk_category"]
    return (
        stored.select(F.lit("stored").alias("source"), *cols)
        .unionByName(appended.select(F.lit("new").alias("source"), *cols))
    )


# ------------------------------------------------------------ alerts and tenants

def _summaries_now(t: Tables) -> DataFrame:
    return S.silo_summaries(_records(t), t.devices, t.silos)


def repair_summaries(spark: SparkSession, base: str) -> DataFrame:
    """Stored summaries that partial runs or late readings left incomplete, replaced by complete ones."""
    t = Tables(spark, base)
    computed = S.silo_summaries(_records(t), t.devices, t.silos).withColumn("created_at", F.col("period_end"))
    return jobs.repair_summaries(t.summaries, computed, run_folder(spark, "summaries"))


def summary_view(spark: SparkSession, base: str) -> DataFrame:
    """Stored summaries with their silo's name."""
    t = Tables(spark, base)
    return V.summary_view(t.summaries, t.silos)


def alert_view(spark: SparkSession, base: str) -> DataFrame:
    """Stored alerts with a nested silo."""
    t = Tables(spark, base)
    return V.alert_view(t.alerts, t.silos)


def device_view(spark: SparkSession, base: str) -> DataFrame:
    """Devices with their silo."""
    t = Tables(spark, base)
    return V.device_view(t.devices, t.silos)


def silo_view(spark: SparkSession, base: str) -> DataFrame:
    """Silos with limits and company name."""
    t = Tables(spark, base)
    return V.silo_view(t.silos, t.companies)


def user_view(spark: SparkSession, base: str) -> DataFrame:
    """Users with a nested company and no secrets."""
    t = Tables(spark, base)
    return V.user_view(t.users, t.companies)


def company_overview(spark: SparkSession, base: str) -> DataFrame:
    """Companies with their users and silos."""
    t = Tables(spark, base)
    return V.company_overview(t.companies, t.users, t.silos)


def alert_email_digest(spark: SparkSession, base: str) -> DataFrame:
    """Digests of unsent alerts for the users of each silo's company; the alerts are then marked as sent."""
    t = Tables(spark, base)
    folder = run_folder(spark, "alert_digests")
    return jobs.send_alert_digests(t.alerts, t.silos, t.users, f"{folder}/outbox", f"{folder}/alerts")


# ------------------------------------------------------------ presence and commands

def _hellos(t: Tables) -> DataFrame:
    return ingest.hellos(t.device_messages)


def online_devices(spark: SparkSession, base: str) -> DataFrame:
    """Devices the bridge reports online at the presence time."""
    return P.online_devices(_hellos(Tables(spark, base)), PRESENCE_AS_OF)


def online_by_silo(spark: SparkSession, base: str) -> DataFrame:
    """Online device count and list per silo."""
    t = Tables(spark, base)
    return P.online_by_silo(t.devices, t.silos)


def apply_heartbeats(spark: SparkSession, base: str) -> DataFrame:
    """Device snapshot after applying hellos up to the presence time, written as a new snapshot."""
    t = Tables(spark, base)
    snap = P.apply_heartbeats(t.devices, _hellos(t), PRESENCE_AS_OF)
    written = sinks.write_snapshot(snap, run_folder(spark, "devices"))
    return written.select("id", "silo_id", "name", "is_online", "last_seen_at", "updated_at")


def mark_offline(spark: SparkSession, base: str) -> DataFrame:
    """Device snapshot after the API's offline sweep at the sweep time."""
    t = Tables(spark, base)
    swept = P.mark_offline(t.devices, SWEEP_AS_OF)
    written = sinks.write_snapshot(swept, run_folder(spark, "devices"))
    return written.select("id", "is_online", "last_seen_at", "changed")


def device_presence_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The API's presence job: hellos applied, then stale devices swept offline."""
    t = Tables(spark, base)
    snap = P.mark_offline(P.apply_heartbeats(t.devices, _hellos(t), PRESENCE_AS_OF), PRESENCE_AS_OF).drop("changed")
    written = sinks.write_snapshot(snap, run_folder(spark, "devices"))
    return written.select("id", "silo_id", "is_online", "last_seen_at")


def online_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Online spans per device under the bridge's hello timeout."""
    return P.online_sessions(_hellos(Tables(spark, base)))


def command_outbox(spark: SparkSession, base: str) -> DataFrame:
    """Commands gated on presence when issued; accepted ones written to an outbox."""
    t = Tables(spark, base)
    out = P.command_outbox(t.commands, _hellos(t))
    out.where(F.col("accepted")).write.mode("overwrite").parquet(run_folder(spark, "command_outbox"))
    return out


def command_outbox_ungated(spark: SparkSession, base: str) -> DataFrame:
    """Every command addressed to its device, written to an outbox."""
    out = P.command_outbox_ungated(Tables(spark, base).commands)
    out.write.mode("overwrite").parquet(run_folder(spark, "command_outbox"))
    return out


# ------------------------------------------------------------ the analytics cycle

def analytics_cycle(spark: SparkSession, base: str) -> DataFrame:
    """Whole analytics job from the cursor: new summaries stored, their alerts raised, rooms notified."""
    t = Tables(spark, base)
    return jobs.analytics_cycle(
        envelope_log=t.envelope_log, devices=t.devices, silos=t.silos, stored_summaries=t.summaries,
        out=run_folder(spark, "analytics_cycle"), since=SPAN_START)


# ------------------------------------------------------------ catalog maintenance

def _catalog(t: Tables) -> dict[str, DataFrame]:
    return {name: getattr(t, name) for name in ("companies", "users", "silos", "devices", "alerts", "summaries")}


def create_summaries(spark: SparkSession, base: str) -> DataFrame:
    """Posted summaries stored through the API path, raising alerts against the silo maxima."""
    t = Tables(spark, base)
    res = jobs.post_summaries(t.api_requests, t.summaries, t.silos, t.alerts, run_folder(spark, "posted_summaries"))
    return res.select("request_id", "accepted", "silo_id", "period_start", "alerts_raised")


def apply_updates(spark: SparkSession, base: str) -> DataFrame:
    """Updates of companies, users, alerts and summaries in arrival order, unique keys kept unique."""
    t = Tables(spark, base)
    return jobs.apply_updates(t.api_requests, _catalog(t), run_folder(spark, "updates"))


def api_room_events(spark: SparkSession, base: str) -> DataFrame:
    """Company rooms told of posted summaries and alerts, and of the alerts that posted summaries raise."""
    t = Tables(spark, base)
    return jobs.announce_posts(t.api_requests, _catalog(t), run_folder(spark, "posts")).select(
        "request_id", "event", "alert_type", "room", "silo_id", "silo_name", "level", "current_value", "message", "payload")


def apply_api_requests(spark: SparkSession, base: str) -> DataFrame:
    """Whole catalog job: every write request replayed; six new snapshots and a request report."""
    t = Tables(spark, base)
    return jobs.apply_api_requests(t.api_requests, _catalog(t), run_folder(spark, "catalog"))


# ------------------------------------------------------------ the spoilage model

def train_risk_model(spark: SparkSession, base: str) -> DataFrame:
    """Fit the classifier on the labelled windows, save it, and report each training row's probability."""
    t = Tables(spark, base)
    rows = M.complete_rows(t.labelled_features)
    model = M.train_risk_model(t.labelled_features)
    if model is None:
        return rows.select("sample_id", "label", F.lit(None).cast("double").alias("p_spoil"))
    M.save_risk_model(model, run_folder(spark, "risk_model"))
    return M.spoil_probability(model, rows).select("sample_id", "label", "p_spoil")


def score_risk_model(spark: SparkSession, base: str) -> DataFrame:
    """Every window scored by the saved model, or by the heuristic when no usable model exists."""
    t = Tables(spark, base)
    model = M.train_risk_model(t.labelled_features)
    path = None
    if model is not None:
        path = run_folder(spark, "risk_model")
        M.save_risk_model(model, path)
    scored = M.score_windows(_sanitized(t), M.load_risk_model(path))
    return scored.select("device_id", "period_start", "risk_probability", "risk_category", "scorer")


def persist_risk_model(spark: SparkSession, base: str) -> DataFrame:
    """Class-1 probabilities of the fitted model and of the same model saved and loaded back."""
    t = Tables(spark, base)
    rows = M.complete_rows(t.labelled_features)
    model = M.train_risk_model(t.labelled_features)
    if model is None:
        return rows.select("sample_id", F.lit(None).cast("double").alias("p_before"),
                           F.lit(None).cast("double").alias("p_after"))
    path = run_folder(spark, "risk_model")
    M.save_risk_model(model, path)
    before = M.spoil_probability(model, rows, "p_before").select("sample_id", "p_before")
    after = M.spoil_probability(M.load_risk_model(path), rows, "p_after").select("sample_id", "p_after")
    return before.join(after, "sample_id", "inner")


def evaluate_risk_scorers(spark: SparkSession, base: str) -> DataFrame:
    """The trained model against the heuristic on labelled windows that the model has not seen."""
    return M.evaluate_scorers(Tables(spark, base).labelled_features)


# ------------------------------------------------------------ streaming jobs

# Files that a stream takes at once, so that a backlog is worked off in batches.
FILES_PER_BATCH = 1000


def _stream_of(spark: SparkSession, base: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    # A landed table may be one file or a folder of files; the glob covers both.
    return read_stream(spark, table_path(base, name) + "*", name, files_per_batch)


def stream_history_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The consumer job run as a stream to the end of the landed log; returns the retained history."""
    out = run_folder(spark, "stream_history")
    q = SH.start(spark, _stream_of(spark, base, "envelope_log"), out, out + "/_checkpoint", as_of=RETENTION_AS_OF)
    q.awaitTermination()
    return SH.history(spark, out, RETENTION_AS_OF).select("device_id", "ts", "payload", "hour")


def stream_summaries(spark: SparkSession, base: str) -> DataFrame:
    """Summaries emitted by the stream as windows close, then the windows open at the end of input."""
    t = Tables(spark, base)
    out = run_folder(spark, "stream_summaries")
    q = SS.start(spark, _stream_of(spark, base, "envelope_log"), t.devices, t.silos, out, out + "/_checkpoint",
                 decode_parallelism=spark.sparkContext.defaultParallelism)
    q.awaitTermination()
    SS.close_open_windows(spark, out, t.devices, t.silos)
    return SS.summaries(spark, out).select(*S.SUMMARY_COLUMNS)


def _published(spark: SparkSession, base: str, devices: DataFrame | None = None) -> DataFrame:
    source, out = _stream_of(spark, base, "envelope_log"), run_folder(spark, "device_feed")
    SF.start(spark, source, out, out + "-checkpoint", devices).awaitTermination()
    schema = SF.feed_messages(source, devices).schema
    messages = sinks.read_if_exists(spark, out, schema)
    return (spark.createDataFrame([], schema) if messages is None else messages).select(
        "topic", "partition", "offset", "channel", "device_id", "broker_ts", "message")


def device_feed(spark: SparkSession, base: str) -> DataFrame:
    """Every valid envelope published to its device's channel, from the envelope stream."""
    return _published(spark, base)


def stream_device_feed_filtered(spark: SparkSession, base: str) -> DataFrame:
    """The live feed of the registered devices only, from the envelope stream."""
    return _published(spark, base, Tables(spark, base).devices.select(F.col("id").alias("device_id")))


def sensor_health(spark: SparkSession, base: str) -> DataFrame:
    """Per mapped device and hour: readings, share missing per sensor, empty windows, last reading."""
    t = Tables(spark, base)
    dims = S.device_dimension(t.devices, t.silos, ready_only=False)
    return W.sensor_health(S.entry_readings(_records(t), dims))


# ------------------------------------------------------------ conditions over longer spans

def calibrate_sensors(spark: SparkSession, base: str) -> DataFrame:
    """Every gas sensor's clean-air constant from its own history, written as the calibration table."""
    t = Tables(spark, base)
    return sinks.write_snapshot(D.calibrate_sensors(_records(t), t.devices), run_folder(spark, "calibration"))


def command_effect(spark: SparkSession, base: str) -> DataFrame:
    """A device's conditions in the half hour before and after each command delivered to it."""
    t = Tables(spark, base)
    delivered = P.command_outbox(t.commands, _hellos(t)).where("accepted").select("command_id")
    # Used twice: to choose the readings, and to meet them.
    accepted = reliable_checkpoint(t.commands.join(delivered, "command_id", "left_semi"))
    return D.command_effect(accepted, _records(t))


def limit_forecast(spark: SparkSession, base: str) -> DataFrame:
    """How soon each device's temperature or humidity reaches its silo's maximum if the last hour's trend goes on."""
    t = Tables(spark, base)
    return D.limit_forecast(_records(t), t.devices, t.silos, RETENTION_AS_OF)


def silo_blackouts(spark: SparkSession, base: str) -> DataFrame:
    """Stretches in which no device of a silo in use sent a usable reading, so that no alert could fire."""
    t = Tables(spark, base)
    return D.silo_blackouts(_records(t), t.devices, t.silos, SPAN_START, RETENTION_AS_OF)


def summary_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Stored summaries rolled up to hours and days per silo, written as the rollup table."""
    rolled = rollups.summary_rollup(Tables(spark, base).summaries)
    return sinks.write_snapshot(rolled, run_folder(spark, "summary_rollup"), partition_by=["period"]).select(*rolled.columns)


def company_export(spark: SparkSession, base: str) -> DataFrame:
    """Everything stored about each company, in a folder per company; returns the catalog rows of all of them."""
    t = Tables(spark, base)
    return jobs.export_companies(_catalog(t), _history(t), run_folder(spark, "company_export")).where("table_name != 'history'")
