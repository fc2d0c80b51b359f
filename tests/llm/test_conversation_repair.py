"""Repairs against a search through all edits, and the faults of made-up conversations."""

from __future__ import annotations

import itertools
import re

from granary.llm.conversation_repair import cheapest_edits, gather, repair


def plain(shape):
    """Cost and letters of the best repair, extending all partial repairs up to any cost that can still matter."""
    best = None
    todo = [(0, "", "", 0)]
    limit = 4 * len(shape) + 1
    while todo:
        cost, letters, roles, at = todo.pop()
        if cost > min(limit, best[0] if best else limit) or not re.fullmatch("(s?((ua)*u?)?)?", roles):
            continue
        if at == len(shape) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, letters), (cost, letters))
        todo += [(cost + 3, letters + "I", roles + r, at) for r in "ua"]
        if at < len(shape):
            row = shape[at]
            todo.append((cost + 4, letters + "D", roles, at + 1))
            if row != "x":
                more = 3 * (row in "SUA+")
                todo += [(cost + 3 + more, letters + "R", roles + r, at + 1) for r in "ua"]
                if row not in "-+":
                    todo.append((cost + more, letters + "K", roles + row.lower(), at + 1))
    return best


def test_equals_search_of_all_edits():
    shapes = ["".join(s) for n in range(4) for s in itertools.product("sua-xUA", repeat=n)]
    for shape in [*shapes, "uaau", "suaxu", "uuaa", "S+ua", "aasu"]:
        assert cheapest_edits(shape)[:2] == plain(shape), shape


def test_long_conversation():
    cost, letters, roles = cheapest_edits("s" + "ua" * 20_000 + "u")
    assert (cost, letters[-2:], len(roles)) == (3, "KI", 40_003)


def test_faults_and_repairs(spark):
    """Invented chats: a lost answer, a repeated row, a blank one, one that breaks off; nulls and a chat without rows."""
    rows = [(1, 0, "user", "Hi."), (1, 2, "user", "There?"), (1, 3, "assistant", "Yes"),
            (2, 0, "system", "Be kind."), (2, 1, "user", "Well?"), (2, 1, "user", "Well?"), (2, 2, "assistant", "Fine!\n"),
            (3, None, None, None), (4, 5, "user", "gone")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = {r.conv_id: r for r in repair(gather(df, df["conv_id"] != 4)).collect()}
    assert [(t.role, t.text) for t in out[1].turns] == [("user", "Hi."), ("assistant", ""), ("user", "There?"), ("assistant", "Yes")]
    assert (out[1].gaps, out[1].truncated, out[1].illegal, out[1].cost, out[1].audit) == (1, 1, 1, 6, "KIKK")
    assert [(t.role, t.text) for t in out[2].turns] == [("system", "Be kind."), ("user", "Well?"), ("assistant", "Fine!\n")]
    assert (out[2].gaps, out[2].duplicate, out[2].illegal, out[2].cost, out[2].audit) == (0, 1, 1, 4, "KKDK")
    assert (out[3].gaps, out[3].blank, out[3].cost, out[3].audit, out[3].turns) == (0, 1, 4, "D", [])
    assert (out[4].gaps, out[4].cost, out[4].audit, out[4].turns) == (0, 0, "", [])
