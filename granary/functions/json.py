"""JSON column functions with the strictness the consumer applies.

Envelopes and payloads are checked and decoded entirely with built-in Spark
expressions, so decoding stays inside whole-stage code generation:

* ``is_json_value`` accepts exactly one JSON value with surrounding whitespace:
  no trailing text, no single quotes, bare ``NaN``, ``Infinity`` and
  ``-Infinity`` allowed as numbers. It wraps the text as ``[text,0]`` and
  requires Jackson to see exactly two elements, which rejects empty and
  truncated input as well as anything after the value.
* ``typed_json`` parses into a VARIANT, which keeps JSON types apart (string
  versus number versus null). The variant parser refuses non-finite numbers,
  so those tokens, when outside string literals, are first rewritten to
  marker strings; ``restore_non_finite`` turns them back into bare tokens when
  a value is written out as JSON text again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of the marker strings that stand for bare NaN / Infinity / -Infinity.
NON_FINITE_MARK = "\ue000"

# A JSON string literal, or a run of text outside string literals.
_CHUNKS = r'("(?:[^"\\]++|\\.)*+"|[^"]++)'
_NON_FINITE = r"(-?Infinity|NaN)"
# Non-finite spellings Jackson accepts but a strict JSON reader does not.
_MARKER = f"^{NON_FINITE_MARK}{_NON_FINITE}$"
_BAD_NON_FINITE = r"(\+Infinity|[+-]?INF\b)"

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}


def _outside_strings(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_CHUNKS), 1)


def _nothing_behind(text: Column, alone: Column) -> Column:
    """``alone``, computed only for texts that could end the array around them early."""
    return F.when(F.contains(text, F.lit("]")), alone).otherwise(F.lit(True))


def _strict_json_value(text: Column) -> Column:
    def elements(before: str, after: str) -> Column:
        return F.size(F.from_json(F.concat(F.lit(before), text, F.lit(after)), "array<string>", _STRICT))

    two = (elements("[", ",0]") == 2) & _nothing_behind(text, elements("[0,", "]") == 2)
    odd_tokens = F.exists(
        _outside_strings(text),
        lambda x: (~x.startswith('"')) & x.rlike(_BAD_NON_FINITE),
    )
    needs_token_check = text.rlike("INF|Infinity")
    return two & F.when(needs_token_check, ~odd_tokens).otherwise(F.lit(True))


def is_json_value(text: Column, marked: Column | None = None) -> Column:
    """True when ``text`` holds exactly one JSON value; never null.

    The common path counts the elements of ``[text,0]`` (non-finite numbers
    already rewritten as marker strings, which also turns '+Infinity' and
    'INF' into invalid input) without building any value. Texts holding a
    single quote or a raw control character take the stricter reader, which
    rejects single-quoted strings and unescaped control characters.
    """
    marked = _mark_non_finite(text) if marked is None else marked
    # Text after the value adds an element behind it, or ends the array early before it.
    fast = (F.json_array_length(F.concat(F.lit("["), marked, F.lit(",0]"))) == 2) \
        & _nothing_behind(text, F.json_array_length(F.concat(F.lit("[0,"), marked, F.lit("]"))) == 2)
    risky = text.rlike("['\\x00-\\x1f]")
    return F.coalesce(F.when(risky, _strict_json_value(text)).otherwise(fast), F.lit(False))


def first_char(text: Column) -> Column:
    """First character after leading JSON whitespace."""
    return F.substring(F.ltrim(text, F.lit(" \t\n\r")), 1, 1)


def is_json_object(text: Column, marked: Column | None = None) -> Column:
    """True when ``text`` is exactly one JSON value and that value is an object."""
    return is_json_value(text, marked) & (first_char(text) == "{")


def _mark_non_finite(text: Column) -> Column:
    rewritten = F.array_join(
        F.transform(
            _outside_strings(text),
            lambda x: F.when(x.startswith('"'), x).otherwise(
                F.regexp_replace(x, _NON_FINITE, f'"{NON_FINITE_MARK}$1"')),
        ),
        "",
    )
    # A plain search costs a fraction of a regular expression, and most texts hold neither token.
    return F.when(F.contains(text, F.lit("NaN")) | F.contains(text, F.lit("Infinity")), rewritten).otherwise(text)


def mark_non_finite(text: Column) -> Column:
    """Rewrite bare NaN / Infinity / -Infinity outside string literals as marker strings."""
    return _mark_non_finite(text)


def typed_json(text: Column) -> Column:
    """Parse ``text`` into a VARIANT with non-finite numbers kept as marker strings.

    Null when the text is not JSON. Duplicate object keys also give null, since
    the variant format cannot hold them; callers treat that case separately.
    """
    return F.try_parse_json(_mark_non_finite(text))


def restore_non_finite(json_text: Column, captured: Column | None = None) -> Column:
    """Turn marker strings back into bare NaN / Infinity / -Infinity tokens.

    A value that is itself a bare marker (no quotes, as Jackson captures a
    top-level string) becomes the bare token too. ``captured``, a column that holds
    another text of the same value, saves the search where it has no marker.
    """
    restored = F.regexp_replace(json_text, f'{_MARKER}|"{NON_FINITE_MARK}{_NON_FINITE}"', "$1$2")
    return restored if captured is None else F.when(F.contains(captured, F.lit(NON_FINITE_MARK)), restored).otherwise(json_text)


def value_text(text: Column, marked: Column | None = None) -> Column:
    """JSON text of the one JSON value in ``text``, keeping its number text and key order.

    Jackson copies the value token by token (compact, duplicates kept); a
    top-level string comes back quoted and escaped; non-finite numbers stay bare.
    """
    marked = _mark_non_finite(text) if marked is None else marked
    captured = F.from_json(F.concat(F.lit('{"v":'), marked, F.lit("}")), "v string", _STRICT)["v"]
    quoted = F.regexp_extract(F.to_json(F.array(captured)), r"^\[(.*)\]$", 1)
    is_string = (first_char(text) == '"')
    return F.when(is_string, quoted).otherwise(restore_non_finite(captured))


def variant_type(v: Column) -> Column:
    """Type name of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), OBJECT<...>, VOID..."""
    return F.schema_of_variant(v)


def field(v: Column, name: str) -> Column:
    """The VARIANT of top-level key ``name``: SQL null when absent, variant null for JSON null."""
    return F.variant_get(v, f"$.{name}", "variant")


def is_string(v: Column) -> Column:
    """True for a JSON string that is not a non-finite marker."""
    s = F.try_variant_get(v, "$", "string")
    return (variant_type(v) == "STRING") & ~(s.startswith(NON_FINITE_MARK) & s.rlike(_MARKER))


def is_number(v: Column) -> Column:
    """True for a finite JSON number."""
    return variant_type(v).isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | variant_type(v).startswith("DECIMAL")


def as_json_text(v: Column, captured: Column | None = None) -> Column:
    """JSON text of a VARIANT value, with non-finite numbers written bare; ``captured`` as for ``restore_non_finite``."""
    return restore_non_finite(F.to_json(v), captured)


# Stands at the start of every string while an object is taken apart, to tell "5" from 5.
_STRING_MARK = "\ue001"
_STRING_START = r'"((?:[^"\\]++|\\.)*+")'


def string_literal(text: Column) -> Column:
    """JSON string literal of a string column (quoted and escaped)."""
    return F.regexp_extract(F.to_json(F.array(text)), r"(?s)^\[(.*)\]$", 1)


def edit_object(text: Column, remove: Sequence[str], add: dict[str, Column]) -> Column:
    """The JSON object ``text`` without the members ``remove``, and with ``add`` (names and JSON texts) at its end.

    Only members of the object itself count, not those of objects within it; all
    other members keep their order and values. A name in ``add`` must be in ``remove``
    if the object can have it already.
    """
    marked = F.regexp_replace(_mark_non_finite(text), _STRING_START, f'"{_STRING_MARK}$1')
    members = F.map_entries(F.from_json(marked, "map<string,string>", _STRICT))
    left = F.filter(members, lambda m: ~m["key"].isin(*[_STRING_MARK + name for name in remove]))

    def written(member: Column) -> Column:
        value = member["value"]
        return F.concat(string_literal(F.substr(member["key"], F.lit(2))), F.lit(":"), F.when(value.isNull(), F.lit("null"))
                        .when(value.startswith(_STRING_MARK), string_literal(F.substr(value, F.lit(2))))
                        .otherwise(F.replace(value, F.lit(f'"{_STRING_MARK}'), F.lit('"'))))

    added = F.array(*[F.concat(F.lit(f'"{name}":'), value) for name, value in add.items()])
    return restore_non_finite(F.concat(F.lit("{"), F.array_join(F.concat(F.transform(left, written), added), ","), F.lit("}")))


# A decimal number held in a string: optional sign, digits, optional point, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def captured_number(text: Column) -> Column:
    """Double value of a field captured as text by ``from_json`` with a STRING field.

    A JSON number, or a string holding a decimal number, gives that number.
    A bare NaN / Infinity / -Infinity token (captured with quotes) gives that
    value. Booleans, null, empty or other strings, arrays and objects give null.
    """
    return (
        F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
        .when(text == '"NaN"', F.lit(float("nan")))
        .when(text == '"Infinity"', F.lit(float("inf")))
        .when(text == '"-Infinity"', F.lit(float("-inf")))
    )


def read_fields_as_text(obj_text: Column, names: list[str]) -> Column:
    """Struct of the given top-level keys of a JSON object, each captured as text."""
    schema = ", ".join(f"`{n}` string" for n in names)
    return F.from_json(obj_text, schema, _STRICT)
