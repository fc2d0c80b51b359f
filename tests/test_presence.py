"""Presence, sessions and command gating against plain-Python recomputations."""

from __future__ import annotations

import collections
import datetime as dt


from granary.operators import presence
from granary.plans import queries as Q
from granary.sources.tables import read_table

UTC = dt.timezone.utc


def _route(topic):
    parts = topic.split("/")
    if len(parts) < 2:
        return None
    kind = parts[2] if len(parts) >= 3 else ""
    return parts[1], kind


def _py_hellos(spark, base):
    out = []
    seen = set()
    for r in read_table(spark, base, "device_messages").collect():
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        routed = _route(r["topic"])
        if routed and routed[1] == "hello":
            out.append((routed[0], r["received_at"]))
    return out


def test_route_messages_matches_python(spark, sf001):
    got = {r["seq"]: (r["device_id"], r["kind"]) for r in Q.route_messages(spark, sf001).collect()}
    exp = {}
    for r in read_table(spark, sf001, "device_messages").collect():
        routed = _route(r["topic"])
        if routed and routed[1] in ("data", "hello"):
            exp[r["seq"]] = routed
    assert got == exp


def test_online_sessions_match_python(spark, sf001):
    by_dev = collections.defaultdict(list)
    for dev, ts in _py_hellos(spark, sf001):
        by_dev[dev].append(ts)
    exp = set()
    for dev, times in by_dev.items():
        times.sort()
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if (t - last).total_seconds() >= 150:
                exp.add((dev, start, last, n))
                start, n = t, 0
            last = t
            n += 1
        exp.add((dev, start, last, n))
    got = {(r["device_id"], r["span_start"], r["last_hello"], r["hellos"])
           for r in Q.online_sessions(spark, sf001).collect()}
    assert got == exp


def test_command_outbox_matches_python(spark, sf001):
    hellos = collections.defaultdict(list)
    for dev, ts in _py_hellos(spark, sf001):
        hellos[dev].append(ts)
    got = {r["command_id"]: (r["last_hello"], r["accepted"], r["topic"], r["payload"])
           for r in Q.command_outbox(spark, sf001).collect()}
    for c in read_table(spark, sf001, "commands").collect():
        prior = [t for t in hellos.get(c["device_id"], []) if t <= c["issued_at"]]
        last = max(prior) if prior else None
        ok = last is not None and (c["issued_at"] - last).total_seconds() < 150
        topic = f"devices/{c['device_id']}/commands" if ok else None
        assert got[c["command_id"]] == (last, ok, topic, c["command"]), c


def test_online_devices_boundary(spark):
    # Made-up hellos: one exactly 150 s old (offline), one 149 s old (online), one after as_of.
    as_of = dt.datetime(2026, 3, 2, 10, 0, tzinfo=UTC)
    rows = [("a", as_of - dt.timedelta(seconds=150), 1), ("b", as_of - dt.timedelta(seconds=149), 2),
            ("c", as_of + dt.timedelta(seconds=1), 3)]
    hellos = spark.createDataFrame(rows, "device_id string, ts timestamp, seq long")
    got = presence.online_devices(hellos, as_of).collect()
    assert [(r.device_id, r.online_count) for r in got] == [("b", 1)]


def test_mark_offline_boundary(spark):
    # Made-up devices around the 60-second sweep boundary.
    as_of = dt.datetime(2026, 3, 2, 6, 0, tzinfo=UTC)
    rows = [("x", True, as_of - dt.timedelta(seconds=60)), ("y", True, as_of - dt.timedelta(seconds=61)),
            ("z", True, None), ("w", False, as_of - dt.timedelta(hours=1))]
    devices = spark.createDataFrame(rows, "id string, is_online boolean, last_seen_at timestamp")
    got = {r.id: (r.is_online, r.changed) for r in presence.mark_offline(devices, as_of).collect()}
    assert got == {"x": (True, False), "y": (False, True), "z": (True, False), "w": (False, False)}


def test_online_devices_matches_python(spark, sf001):
    # Collected timestamps are naive values in the session zone (UTC).
    as_of = Q.PRESENCE_AS_OF.replace(tzinfo=None)
    last = {}
    for dev, ts in _py_hellos(spark, sf001):
        if ts <= as_of and (dev not in last or ts > last[dev]):
            last[dev] = ts
    exp = {d: t for d, t in last.items() if (as_of - t).total_seconds() < 150}
    got = Q.online_devices(spark, sf001).collect()
    assert {r["device_id"]: r["last_seen"] for r in got} == exp
    assert all(r["online_count"] == len(exp) for r in got)


def test_hot_device_asof_lookup(spark):
    # One made-up device holds most events, spread over many hours.
    base = dt.datetime(2026, 3, 2, 0, 0)
    events = [("hot", base + dt.timedelta(seconds=37 * i)) for i in range(3000)] + [("cold", base)]
    probes = [(i, "hot", base + dt.timedelta(seconds=101 * i + 5)) for i in range(1000)] + [(5000, "none", base)]
    ev = spark.createDataFrame(events, "device_id string, ts timestamp")
    pr = spark.createDataFrame(probes, "command_id long, device_id string, issued_at timestamp")
    from granary.operators.asof import latest_at_or_before
    got = {r.command_id: r.last for r in latest_at_or_before(pr, ev, "device_id", "issued_at", "ts", "last").collect()}
    times = sorted(t for d, t in events if d == "hot")
    for cid, dev, at in probes:
        prior = [t for t in times if t <= at] if dev == "hot" else []
        assert got[cid] == (max(prior) if prior else None)
