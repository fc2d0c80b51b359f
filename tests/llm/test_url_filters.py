"""URL filters against a plain replay of the list, with made-up captures and list changes."""

from __future__ import annotations

import datetime as dt
import random

from granary.llm.url_filters import judge_captures

CAPTURES = "page_id long, url string, fetched_at timestamp, entry string"
CHANGES = "entry string, category string, listed boolean, changed_at timestamp"


def day(n):
    return None if n is None else dt.datetime(2025, 1, 1) + dt.timedelta(days=n)


def plain(url, at, changes):
    rest = url.partition("://")[2].split("?")[0].split("#")[0]
    host, _, path = rest.partition("/")
    host = host.rpartition("@")[2].split(":")[0].lower().rstrip(".")
    state = {}
    for entry, _, listed, when in sorted((c for c in changes if c[0] and c[3] is not None), key=lambda c: (c[3], not c[2])):
        if at is not None and when <= at:
            state[entry] = listed
    parts = host.split(".")
    covering = {".".join(parts[i:]) for i in range(len(parts))}
    segments = [s for s in path.split("/") if s]
    covering |= {"/".join([host, *segments[:i]]) for i in range(1, len(segments) + 1)}
    return max((e for e, on in state.items() if on and e in covering), key=lambda e: (len(e), e), default=None)


def test_equals_plain_replay(spark):
    rng = random.Random(3)
    hosts = ["a.example.com", "b.a.example.com", "example.com", "example.org", "com", "other.net"]
    entries = [*hosts, "example.org/x", "example.org/x/y", "a.example.com/en"]
    changes = [(rng.choice(entries), "spam", rng.random() < 0.6, rng.randint(0, 50)) for _ in range(120)]
    changes += [(None, "spam", True, 1), ("other.net", "spam", True, None), ("example.org", "spam", True, 60), ("example.org", "spam", False, 60)]
    urls = [f"{s}://{u}{h}{p}" for s in ("http", "HTTPS") for u in ("", "me@") for h in [*hosts, "Example.ORG:80", "nowhere.io"]
            for p in ("", "/", "/x", "/x/y/z?q=/en", "/en#top")]
    rows = [(i, url, rng.randint(-5, 65)) for i, url in enumerate(urls * 3)]
    captures = spark.createDataFrame([(i, u, day(n), "x") for i, u, n in rows], CAPTURES)
    lists = spark.createDataFrame([(e, c, on, day(n)) for e, c, on, n in changes], CHANGES)
    found = {r.page_id: r.entry for r in judge_captures(captures, lists).collect()}
    assert found == {i: plain(u, n, changes) for i, u, n in rows}


def test_odd_captures(spark):
    rows = [(1, None, day(1), ""), (2, "", day(1), ""), (3, "no scheme", day(1), ""), (4, "http://x.io/", None, ""),
            (None, "http://x.io/", day(1), ""), (5, "http://x.io/", day(1), ""), (5, "http://x.io/", day(1), "")]
    captures = spark.createDataFrame(rows, CAPTURES)
    lists = spark.createDataFrame([("x.io", None, True, day(0))], CHANGES)
    found = sorted((str(r.page_id), r.blocked) for r in judge_captures(captures, lists).collect())
    assert found == [("1", False), ("2", False), ("3", False), ("4", False), ("5", True), ("5", True), ("None", True)]
    assert judge_captures(captures.limit(0), lists).count() == 0
    assert judge_captures(captures, lists.limit(0)).where("blocked").count() == 0
