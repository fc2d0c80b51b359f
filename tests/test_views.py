"""Listings with nested output checked against plain Python."""

from __future__ import annotations

from granary.plans import queries as Q
from granary.sources.tables import read_table


def test_company_overview(spark, sf001):
    companies = read_table(spark, sf001, "companies").collect()
    users = read_table(spark, sf001, "users").collect()
    silos = read_table(spark, sf001, "silos").collect()
    got = {r.id: r for r in Q.company_overview(spark, sf001).collect()}
    assert set(got) == {c["id"] for c in companies}
    for c in companies:
        r = got[c["id"]]
        assert [(u.id, u.name) for u in r.users] == sorted((u["id"], u["name"]) for u in users
                                                           if u["company_id"] == c["id"])
        assert [(s.id, s.name) for s in r.silos] == sorted((s["id"], s["name"]) for s in silos
                                                           if s["company_id"] == c["id"])


def test_user_and_alert_views(spark, sf001):
    companies = {c["id"]: c["name"] for c in read_table(spark, sf001, "companies").collect()}
    silos = {s["id"]: s["name"] for s in read_table(spark, sf001, "silos").collect()}
    uv = Q.user_view(spark, sf001)
    assert "password" not in uv.columns and "mfa_secret" not in uv.columns
    for r in uv.collect():
        src = [u for u in read_table(spark, sf001, "users").collect() if u["id"] == r.id][0]
        cid = src["company_id"]
        expected = (cid, companies[cid]) if cid in companies else None
        assert (None if r.company is None else (r.company.id, r.company.name)) == expected
        assert r.name == src["name"] and r.email == src["email"]
    alerts = {a["id"]: a for a in read_table(spark, sf001, "alerts").collect()}
    for r in Q.alert_view(spark, sf001).collect():
        sid = alerts[r.id]["silo_id"]
        expected = (sid, silos[sid]) if sid in silos else None
        assert (None if r.silo is None else (r.silo.id, r.silo.name)) == expected
