"""Repair of damaged conversations with the fewest, cheapest edits.

A whole conversation is nothing, or an optional system turn and then user and
assistant turns in alternation. Turns that are blank or repeat an earlier one must go;
others may stay, change their role or go, turns without text may be added, and a turn
that breaks off counts extra wherever it stays. Every edit has a price.

An item says that the last rows of a conversation can be repaired, given what came
before them. Edits deduce longer items from shorter ones. An agenda yields items by
cost, then by the rows they cover, then by the letters of their edits; a deduction
never lowers this value, so the first one that yields an item is the best one, and the
first item that covers all rows ends the search. Different edits lead to an item by
different first letters, so its letters need no other record than the next item.

Null texts and roles count as one space. Rows are taken by turn, nulls first; ties go by
role and text. A conversation without rows needs no edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added for a turn that breaks off and is not deleted.
TRUNCATED_COST = 3
SPACES = " \t\n\v\f\r"
#: What a role's initial leads to, by what the conversation ended with before.
STEPS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
ENDS = ("", "a")
FILLED = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
#: Repairs of conversations of the same shape that a worker keeps.
KEPT_SHAPES = 100_000

SCHEMA = pa.schema([*[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()),
                    ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
REPAIRED = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "turns array<struct<role: string, text: string>>")


def gather(rows: DataFrame, present: Column | None = None) -> DataFrame:
    """One row for each conv_id with its ``turns``, from rows of conv_id, turn, role and text.

    Rows for which ``present`` is false are left out, their conversation is not.
    """
    turn = F.struct("turn", "role", "text")
    return rows.groupBy("conv_id").agg(F.collect_list(turn if present is None else F.when(present, turn)).alias("turns"))


def cheapest_edits(shape: str) -> tuple[int, str, str]:
    """Cost, letters and resulting role initials of the best repair.

    ``shape`` has a letter per row: its role's initial or "-" for another role, as a
    capital ("+") if it breaks off, and "x" if it must go. A deleted row has no initial.
    """
    best: dict[tuple[int, str], tuple[int, str, str]] = {}
    agenda = [(0, 0, "", end, "") for end in ENDS]
    while ("", len(shape)) not in best:
        cost, covered, edit, before, after = heappop(agenda)
        if (before, covered) in best:
            continue
        best[before, covered] = cost, edit, after
        row = shape[-covered - 1] if covered < len(shape) else ""
        if row:
            heappush(agenda, (cost + COSTS[DELETE], covered + 1, DELETE, before, before))
        for (earlier, initial), then in STEPS.items():
            if then != before:
                continue
            if initial in FILLED:
                heappush(agenda, (cost + COSTS[INSERT], covered, INSERT, earlier, before))
            if row and row != "x":
                more = TRUNCATED_COST if row.isupper() or row == "+" else 0
                if row.lower() == initial:
                    heappush(agenda, (cost + COSTS[KEEP] + more, covered + 1, KEEP, earlier, before))
                if initial in FILLED:
                    heappush(agenda, (cost + COSTS[REROLE] + more, covered + 1, REROLE, earlier, before))
    at, left, letters, initials = "", len(shape), [], []
    total = best[at, left][0]
    while (step := best[at, left])[1]:
        _, edit, after = step
        letters.append(edit)
        if edit != DELETE:
            initials.append(after)
        at, left = after, left - (edit != INSERT)
    return total, "".join(letters), "".join(initials)


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate, truncated or none."""
    seen: set[tuple[str, str]] = set()
    found = []
    for turn in turns:
        text = turn[1].rstrip(SPACES)
        found.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def _shape(turns: list[tuple[str, str]], found: list[str]) -> str:
    letters = []
    for (role, _), fault in zip(turns, found, strict=True):
        initial = role[:1] if role[:1] in ("s", "u", "a") else "-"
        letters.append("x" if fault in ("blank", "duplicate") else initial if not fault else "+" if initial == "-" else initial.upper())
    return "".join(letters)


def _repaired(turns: list[tuple[str, str]], letters: str, initials: str) -> list[dict[str, str]]:
    rows, roles, out = iter(turns), iter(initials), []
    for edit in letters:
        role, text = ("", "") if edit == INSERT else next(rows)
        if edit != DELETE:
            initial = next(roles)
            out.append({"role": role if edit == KEEP else FILLED[initial], "text": text})
    return out


def repair(conversations: DataFrame) -> DataFrame:
    """Per row of ``conversations`` (conv_id and ``turns`` of turn, role and text) what was wrong and the repaired turns.

    Columns: conv_id, gaps (turn numbers missing between the first and the last),
    blank, duplicate, truncated (rows by their first fault), illegal (neighbours whose
    roles can't follow each other), cost, audit (a letter per edit) and turns.
    """
    key = conversations.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans: dict[str, tuple[int, str, str]] = {}
        for batch in batches:
            out = []
            for given in batch.column(1):
                rows = given.as_py() or []
                numbers = {r["turn"] for r in rows} - {None}
                turns = [(" " if r["role"] is None else r["role"], " " if r["text"] is None else r["text"]) for r in rows]
                found = faults(turns)
                shape = _shape(turns, found)
                if shape not in plans:
                    if len(plans) >= KEPT_SHAPES:
                        plans.clear()
                    plans[shape] = cheapest_edits(shape)
                cost, letters, initials = plans[shape]
                out.append({
                    "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                    **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
                    "illegal": sum(a[0][:1] + b[0][:1] not in LEGAL for a, b in zip(turns, turns[1:])),
                    "cost": cost, "audit": letters, "turns": _repaired(turns, letters, initials)})
            done = pa.RecordBatch.from_pylist(out, schema=SCHEMA)
            yield pa.RecordBatch.from_arrays([batch.column(0), *done.columns], ["conv_id", *done.schema.names])

    by_turn = F.sort_array(F.transform("turns", lambda t: F.struct(t["turn"].alias("turn"), t["role"].alias("role"), t["text"].alias("text"))))
    return conversations.select("conv_id", by_turn.alias("turns")).mapInArrow(run, f"conv_id {key}, {REPAIRED}")
