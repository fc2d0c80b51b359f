"""Envelope decoding checked record by record against the plain-Python rules."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from granary.functions import json as J
from granary.operators import ingest
from granary.sources.tables import read_table


def test_valid_plus_rejected_is_every_record(spark, sf001):
    log = read_table(spark, sf001, "envelope_log")
    valid, rejected = ingest.split_records(log)
    distinct = log.select("topic", "partition", "offset").distinct().count()
    assert valid.count() + rejected.count() == distinct


def test_odd_records_stop_no_job(spark):
    """Made-up records: trailing text, times that can't be stored, and text that looks like an internal marker."""
    broker = dt.datetime(2026, 3, 2, 8)
    mark = ""
    values = [
        '{"device_id":"a"},2] junk', '{"device_id":"a","payload":{},"timestamp":1772438400000000}',
        '{"device_id":"a","payload":{},"timestamp":-1e30}', json.dumps({"device_id": mark + "x", "payload": mark + "y" * 1_100_000, "timestamp": 1772438400}, ensure_ascii=False),
    ]
    log = spark.createDataFrame([("t", 0, i, broker, None, v.encode()) for i, v in enumerate(values)],
                                "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    rows = {r.offset: r for r in ingest.classify_records(log).collect()}
    assert rows[0].reason is not None
    assert rows[1].reason is None and rows[1].ts == broker and rows[2].ts == broker
    assert rows[3].device_id == mark + "x" and rows[3].payload == mark + "y" * 1_100_000


def test_text_behind_a_value(spark):
    """Made-up texts: an apostrophe or a line break must not hide what follows the value."""
    texts = {'{"a":"it\'s"},0] more': False, '{\n"a":1},0]more': False, '{"a":1},0] x': False, '{"a":1},2': False, "{'a':1}": False,
             '{"a":[1,"]"]}': True, '{"a":"it\'s]"}': True, " [1] ": True, '{"a":1}': True}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", J.is_json_value(F.col("t")).alias("valid"))
    assert {r.t: r.valid for r in df.collect()} == texts


def test_objects_are_edited_at_their_top_level(spark):
    texts = ['{"mq_rs":5500,"cal":{"co2_ppm":7,"k":1}}', '{"co2_ppm":{"a":"x]"},"b":"5","c":5,"e":null,"f":["\u00e9\\"q",{}],"h":true}',
             '{"b":1,"co2_ppm":[1,2]}', "{}", '{"\\"":"\\n\\\\"}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for row in df.select("t", J.edit_object(F.col("t"), ["co2_ppm"], {"co2_ppm": F.lit("1.5")}).alias("out")).collect():
        pairs = json.loads(row.out, object_pairs_hook=list)
        assert [k for k, _ in pairs].count("co2_ppm") == 1
        assert json.loads(row.out) == json.loads(row.t) | {"co2_ppm": 1.5}


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_feed_decodes_only_what_it_publishes(spark, sf0001):
    from granary.streaming.feed import feed_messages

    plan = _plan(feed_messages(read_table(spark, sf0001, "envelope_log")))
    assert "$.device_id" in plan and "$.payload" not in plan and "$.timestamp" not in plan


def test_feed_reads_an_envelope_again_only_for_repeated_keys(spark):
    """Made-up envelopes: the second one repeats a key, so its last device counts."""
    values = ['{"device_id":"a","payload":{},"timestamp":1}', '{"device_id":"a","device_id":"b"}', ' \n{"device_id":5}']
    log = spark.createDataFrame([("t", 0, i, dt.datetime(2026, 3, 2, 8), None, v.encode()) for i, v in enumerate(values)],
                                "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    decoded = ingest.classify_records(log, fields=["device_id"])
    assert "isnull(_v" in _plan(decoded)
    assert {r.offset: r.device_id for r in decoded.collect()} == {0: "a", 1: "b", 2: "unknown"}


def test_common_texts_are_decoded_without_a_search_for_tokens(spark, sf0001):
    assert "NaN|Infinity" not in _plan(ingest.classify_records(read_table(spark, sf0001, "envelope_log")))


def test_markers_are_restored_only_where_a_payload_has_one(spark, sf0001):
    log = read_table(spark, sf0001, "envelope_log")
    for name in ("payload", "payload_key"):
        assert f", {J.NON_FINITE_MARK}) THEN regexp_replace(" in _plan(ingest.classify_records(log, fields=[name]))


def test_text_of_a_value_is_captured_once(spark):
    plan = _plan(spark.createDataFrame([('{"a": NaN}',)], "t string").select(J.restore_non_finite(F.get_json_object("t", "$.a")).alias("x")))
    assert plan.count("get_json_object(") == 1
    marked = [(f'{J.NON_FINITE_MARK}-Infinity', "-Infinity"), (f'[1,"{J.NON_FINITE_MARK}NaN"]', '[1,NaN]'), ('"NaN"', '"NaN"')]
    out = spark.createDataFrame(marked, "t string, want string").select(J.restore_non_finite(F.col("t")).alias("t"), "want").collect()
    assert [r.t for r in out] == [r.want for r in out]


@pytest.mark.parametrize("name", ["payload", "timestamp"])
def test_decode_takes_each_field_out_once(spark, sf0001, name):
    plan = _plan(ingest.classify_records(read_table(spark, sf0001, "envelope_log")))
    assert plan.count(f"$.{name}") == 1
