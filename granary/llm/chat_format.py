"""Chat records of many layouts as one training format with a loss mask.

A record is JSON text: a prompt with its completion, an instruction with its output, or
a list of messages. The names of its fields and how they nest are its fingerprint,
which selects one of the layouts; a layout only declares where roles and texts lie.

Turns are then marked with control strings. Where a role or text holds such a string
itself, a backslash goes between its first two characters, and backslashes are doubled, so
what the turns said can be read back exactly and no text can pose as a mark.

A missing role or text counts as empty. A record that fits no layout, or is no JSON, has
no turns; its fingerprint tells which layout is missing. Repeated rows stay as they are.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that have a meaning to common chat models, the marks used here included.
CONTROLS = (TURN, SAYS, END, "<|endoftext|>", "<|eot_id|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """Where a kind of record keeps its turns.

    Either ``each`` names a list whose items hold ``role`` and ``text``, or ``fixed``
    gives a role and the fields that make up its text, joined by line breaks.
    ``roles`` translates the layout's own names of roles.
    """

    name: str
    each: str = ""
    role: str = ""
    text: str = ""
    fixed: tuple[tuple[str, tuple[str, ...]], ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def shape(self) -> str:
        """The fields of such a record and how they nest."""
        if self.each:
            return f"OBJECT<{self.each}: ARRAY<OBJECT<{', '.join(f'{f}: ' for f in sorted((self.role, self.text)))}>>>"
        return f"OBJECT<{', '.join(f'{f}: ' for f in sorted(f for _, fields in self.fixed for f in fields))}>"

    def turns(self, record: Column) -> Column:
        """The turns of a ``record`` (variant) of this layout."""
        if not self.each:
            said = [F.struct(F.lit(role).alias("role"), F.array_join(
                F.filter(F.array(*[F.try_variant_get(record, f"$.{f}", "string") for f in fields]), lambda t: t != ""), "\n").alias("text"))
                for role, fields in self.fixed]
            return F.array(*said).cast(TURNS)
        items = F.try_variant_get(record, f"$.{self.each}", f"array<struct<`{self.role}`: string, `{self.text}`: string>>")

        def turn(item: Column) -> Column:
            role = F.coalesce(item[self.role], F.lit(""))
            for own, common in self.roles.items():
                role = F.when(item[self.role] == own, common).otherwise(role)
            return F.struct(role.alias("role"), F.coalesce(item[self.text], F.lit("")).alias("text"))

        return F.transform(items, turn).cast(TURNS)


LAYOUTS = (
    Layout("messages", each="messages", role="role", text="content"),
    Layout("shared", each="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Layout("prompt", fixed=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("instruction", fixed=(("user", ("instruction", "input")), ("assistant", ("output",)))),
)


def shape_of(record: Column) -> Column:
    """The nested field names of a variant, without the types of their values."""
    return F.regexp_replace(F.schema_of_variant(record), r"(: |ARRAY<)[A-Z]+(\(\d+,\s?\d+\))?(?=[,>])", "$1")


def escape(text: Column) -> Column:
    """``text`` without control strings, so that ``unescape`` gives it back."""
    rests = "|".join(re.escape(c[1:]) for c in CONTROLS)
    firsts = "".join(re.escape(c) for c in sorted({c[0] for c in CONTROLS}))
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"([{firsts}])(?={rests})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with their ``record`` column (JSON text) replaced by the formatted conversation.

    Adds ``fingerprint``, ``layout`` (null if none fits) and ``parts``: the
    conversation in pieces of text, each with ``loss``, true for what the assistant says.
    """
    others = [c for c in records.columns if c != "record"]
    parsed = records.select(*others, F.try_parse_json("record").alias("_record"))
    marked = parsed.select(*others, "_record", F.xxhash64(shape_of(F.col("_record"))).alias("fingerprint"))
    turns, name = F.lit(None).cast(TURNS), F.lit(None).cast("string")
    for layout in layouts:
        own = F.col("fingerprint") == F.xxhash64(F.lit(layout.shape()))
        turns, name = F.when(own, layout.turns(F.col("_record"))).otherwise(turns), F.when(own, layout.name).otherwise(name)

    def part(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    parts = F.flatten(F.transform(turns, lambda t: F.array(
        part(F.concat(F.lit(TURN), escape(t["role"]), F.lit(SAYS)), F.lit(False)),
        part(escape(t["text"]), t["role"] == "assistant"),
        part(F.lit(END), F.lit(False)))))
    return marked.select(*others, "fingerprint", name.alias("layout"), parts.alias("parts"))


def whole_text(parts: Column) -> Column:
    """The formatted conversation as one string."""
    return F.array_join(F.transform(parts, lambda p: p["text"]), "")


def learned_text(parts: Column) -> Column:
    """What the assistant says, as a model would learn it, without escapes."""
    return unescape(F.array_join(F.transform(F.filter(parts, lambda p: p["loss"]), lambda p: p["text"]), ""))


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation."""
    turns = F.filter(F.split(text, re.escape(TURN)), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(t, SAYS, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(t, END, 1), SAYS, -1)).alias("text")))


def formatted_digests(records: DataFrame) -> DataFrame:
    """What every formatted conversation holds, read back from the format."""
    out = format_chats(records).select("conv_id", whole_text(F.col("parts")).alias("text"), learned_text(F.col("parts")).alias("learned"))
    out = out.select("conv_id", "text", "learned", read_turns(F.col("text")).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
