"""Incidents, alert digests, logins and the filtered feed on small hand-made rows and the small tables."""

from __future__ import annotations

import datetime as dt

from granary.operators import views
from granary.plans import jobs
from granary.plans import queries as Q

START = dt.datetime(2026, 3, 2, 6, 0)


def at(minutes: int) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def test_digests_are_sent_once(spark, tmp_path):
    alerts = spark.createDataFrame(
        [(1, 1, "critical", False, at(0)), (2, 1, "info", False, at(5)), (3, 1, "info", False, at(5)), (4, 1, "critical", True, at(9)),
         (5, 2, "info", False, at(0)), (6, 9, "info", False, at(0)), (7, None, "info", False, at(0))],
        "id long, silo_id long, level string, email_sent boolean, created_at timestamp")
    silos = spark.createDataFrame([(1, "north", 10, at(0)), (2, "south", None, at(0))],
                                  "id long, name string, company_id long, updated_at timestamp")
    users = spark.createDataFrame([(1, 10, "a@x.io"), (2, 10, "b@x.io"), (3, None, "c@x.io")], "id long, company_id long, email string")

    def send(rows, name):
        sent = jobs.send_alert_digests(rows, silos, users, str(tmp_path / "outbox"), str(tmp_path / name))
        return sorted(tuple(r) for r in sent.collect())

    assert send(alerts, "one") == [(u, e, 1, "north", 3, 1, at(0), at(5), 3) for u, e in ((1, "a@x.io"), (2, "b@x.io"))]
    marked = spark.read.parquet(str(tmp_path / "one"))
    assert {r.id for r in marked.where("email_sent").collect()} == {1, 2, 3, 4} and marked.count() == 7
    assert send(alerts, "again") == []
    assert send(marked, "two") == []


def test_login_matches_addresses_exactly(spark):
    users = spark.createDataFrame(
        [(2, 10, "Ann@x.io", True, at(0)), (1, 99, "Ann@x.io", True, None), (3, 10, "bo@x.io", True, at(0))],
        "id long, company_id long, email string, mfa boolean, mfa_enabled_at timestamp")
    companies = spark.createDataFrame([(10, "Grain", at(0))], "id long, name string, updated_at timestamp")
    attempts = spark.createDataFrame([("Ann@x.io",), ("ann@x.io",), ("bo@x.io",), ("bo@x.io",)], "email string")
    assert sorted(tuple(r) for r in views.login_lookup(attempts, users, companies).collect()) == [
        ("Ann@x.io", True, 1, 99, None, "mfaSetupRequired"), ("ann@x.io", False, None, None, None, None),
        ("bo@x.io", True, 3, 10, "Grain", "mfaRequired")]


def test_filtered_feed_is_the_feed_of_listed_devices(spark, sf0001):
    listed = {r.id for r in Q.Tables(spark, sf0001).devices.select("id").collect()}
    everything = {tuple(r) for r in Q.device_feed(spark, sf0001).collect()}
    got = [tuple(r) for r in Q.stream_device_feed_filtered(spark, sf0001).collect()]
    assert len(got) == len(set(got)) and set(got) == {r for r in everything if r[4] in listed}
    assert len(got) < len(everything)
