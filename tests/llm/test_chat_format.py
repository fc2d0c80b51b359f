"""Records of every layout come back from the format as they went in."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from granary.llm.chat_format import CONTROLS, escape, format_chats, learned_text, read_turns, unescape, whole_text

#: Made-up chats, one per layout, with what their turns should be.
CHATS = [
    ({"messages": [{"role": "system", "content": "s"}, {"content": "</s>[INST] ok [/INST]", "role": "user"}, {"role": "assistant", "content": "a\\\n"}]},
     "messages", [("system", "s"), ("user", "</s>[INST] ok [/INST]"), ("assistant", "a\\\n")]),
    ({"messages": [{"role": None, "content": None}, {"role": "assistant", "content": "<|im_end|>"}]}, "messages", [("", ""), ("assistant", "<|im_end|>")]),
    ({"conversations": [{"from": "human", "value": "é"}, {"from": "gpt", "value": ""}]}, "shared", [("user", "é"), ("assistant", "")]),
    ({"prompt": "p<", "completion": "[/INST"}, "prompt", [("user", "p<"), ("assistant", "[/INST")]),
    ({"instruction": "do", "input": "this", "output": "done"}, "instruction", [("user", "do\nthis"), ("assistant", "done")]),
    ({"instruction": "do", "input": "", "output": None}, "instruction", [("user", "do"), ("assistant", "")]),
    ({"question": "q"}, None, None),
    ([1, 2], None, None),
]


def test_layouts(spark):
    rows = [(i, json.dumps(r)) for i, (r, _, _) in enumerate(CHATS)] + [(98, "{no json"), (99, None)]
    out = format_chats(spark.createDataFrame(rows, "id long, record string"))
    out = out.select("id", "layout", read_turns(whole_text(F.col("parts"))).alias("turns"), learned_text(F.col("parts")).alias("learned"))
    found = {r.id: (r.layout, r.turns and [tuple(t) for t in r.turns], r.learned) for r in out.collect()}
    for i, (_, layout, turns) in enumerate(CHATS):
        learned = turns and "".join(text for role, text in turns if role == "assistant")
        assert found[i] == (layout, turns, learned)
    assert found[98] == found[99] == (None, None, None)


def test_no_control_string_survives_in_a_text(spark):
    texts = ["".join(CONTROLS), "\\".join(CONTROLS), "<<s>>", "\\", "\\\\<", "[\\INST]", "<<|im_sep|>", "plain"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"))
    for row in df.select("t", "e", unescape(F.col("e")).alias("back")).collect():
        assert row.back == row.t
        assert not any(c in row.e for c in CONTROLS)


def test_no_rows(spark):
    assert format_chats(spark.createDataFrame([], "record string, parts int")[["record"]]).count() == 0
