"""Reading values out of JSON documents held as VARIANT.

Documents are parsed once with ``try_parse_json``; the helpers below take a
VARIANT column and return typed columns with the reports' rules: numbers may be
written as JSON numbers or as quoted decimal text, booleans never count as
numbers, and an absent key is NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerowx.schemas import MEASURE_TYPE

# A decimal number written as text, optionally signed and padded with spaces.
_DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\z"
# Base-16 text: optional sign, optional 0x prefix, hex digits (surrounding spaces allowed).
_HEX_TEXT = r"^\s*([+-]?)(?:0[xX])?0*([0-9a-fA-F]+)\s*\z"
# Digits of the largest base-16 numbers that a DECIMAL(38) always holds.
_MOST_HEX_DIGITS = 31
# A JSON string, a JSON number, other characters up to the next of these, or a character that fits nowhere.
_TOKENS = r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|[^"0-9-]++|.'
# A whole number that does not end in zero.
_PLAIN = r"^-?[1-9](?:[0-9]*[1-9])?$"
_NUMBER_PARTS = r"^(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?$"
# Text values of a tag that mean "true" for a battery flag (compared lower-cased, trimmed).
TRUE_WORDS = ("1", "t", "true", "y", "yes", "on")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def parse_json(text: Column) -> Column:
    """JSON text to VARIANT; NULL when the text is not JSON."""
    return F.try_parse_json(text)


def strict_json(text: Column) -> Column:
    """Parse JSON text, refusing texts that hold more than one value.

    ``try_parse_json`` stops at the end of the first value.  The text is
    therefore parsed as the first element of an array that the text's own digest
    ends, which no text can hold: only if the digest is the second element was
    the text one whole value.
    """
    whole = lambda v, end: F.when(F.try_variant_get(v, "$[1]", "string").eqNullSafe(end), F.try_variant_get(v, "$[0]", "variant"))
    array = lambda t, end: parse_json(F.concat(F.lit("["), t, F.lit(',"'), end, F.lit('"]')))
    return once(text, lambda t: once(F.md5(t), lambda end: once(array(t, end), lambda v: whole(v, end))))


def _number_by_value(token: Column) -> Column:
    """A JSON number as its digits without outer zeros and the exponent that belongs to them."""
    parts = F.struct(*(F.regexp_extract(token, _NUMBER_PARTS, i).alias(name) for i, name in enumerate(("sign", "whole", "rest", "exponent"), 1)))

    def written(p: Column) -> Column:
        given = F.when(p["exponent"] == "", F.lit(0)).otherwise(p["exponent"].try_cast("decimal(37,0)"))
        exponent = lambda digits, short: given - F.length(p["rest"]) + F.length(digits) - F.length(short)
        joined = lambda digits, short: F.concat(p["sign"], short, F.lit("e"), exponent(digits, short).cast("string"))
        return once(
            F.ltrim(F.concat(p["whole"], p["rest"]), F.lit("0")),
            lambda digits: F.when(digits == "", F.lit("0")).otherwise(
                once(F.rtrim(digits, F.lit("0")), lambda short: F.coalesce(joined(digits, short), token))
            ),
        )

    return F.when(token.rlike(_PLAIN), F.concat(token, F.lit("e0"))).otherwise(once(parts, written))


def canonical_json(text: Column) -> Column:
    """A text that two JSON texts share exactly if their values are equal; NULL when the text is not JSON.

    Objects are equal whatever the order of their keys, and numbers by value
    (``100``, ``1e2`` and ``100.0``) however many digits they have.  Numbers are
    therefore written as marked strings before the text is parsed, since no
    number type holds them all.
    """
    marked = F.transform(
        F.regexp_extract_all(text, F.lit(_TOKENS), F.lit(0)),
        lambda t: F.when(t.startswith('"'), F.concat(F.lit('"s'), F.substring(t, F.lit(2), F.length(t))))
        .when(t.rlike("^-?[0-9]"), F.concat(F.lit('"n'), _number_by_value(t), F.lit('"')))
        .otherwise(t),
    )
    return F.to_json(strict_json(F.array_join(marked, "")))


def kind(v: Column) -> Column:
    """Type name of a VARIANT value: OBJECT<...>, ARRAY<...>, STRING, BIGINT, DECIMAL(p,s), ..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT<"), F.lit(False))


def is_json_number(v: Column) -> Column:
    k = kind(v)
    return k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


def member(v: Column, key: str) -> Column:
    """The value under ``key`` of a JSON object as VARIANT: SQL NULL when absent, JSON null kept."""
    path = "$." + key if key.isidentifier() else "$['" + key.replace("'", "\\'") + "']"
    return F.try_variant_get(v, path, "variant")



def as_text(v: Column) -> Column:
    """Text of a value: strings as they are, numbers and booleans by their JSON text."""
    return v.cast("string")


def as_number(v: Column, dtype: str = MEASURE_TYPE, v_kind: Column | None = None) -> Column:
    """A JSON number, or a string whose trimmed text is a decimal number; else NULL.

    ``v_kind`` may pass ``kind(v)`` computed once beforehand.
    """
    k = kind(v) if v_kind is None else v_kind
    numeric = k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")
    text = F.regexp_extract(as_text(v), _DECIMAL_TEXT, 1)
    return F.when(numeric, F.try_variant_get(v, "$", dtype)).when(k == "STRING", text.try_cast(dtype))


def is_true_flag(v: Column) -> Column:
    """JSON true, the number 1, or text such as 'yes' / 'on' / '1' (any case, trimmed)."""
    words = F.lower(F.regexp_replace(as_text(v), r"^\s+|\s+$", ""))
    return F.coalesce(
        F.when(kind(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(is_json_number(v), F.try_variant_get(v, "$", "decimal(38,10)") == 1)
        .when(kind(v) == "STRING", words.isin(*TRUE_WORDS)),
        F.lit(False),
    )


def hex_to_number(v: Column) -> Column:
    """The value's text read as base 16 (optional sign and 0x), as a VARIANT; NULL when unreadable.

    Numbers are read by their text too, so 10 gives 16 and 10.0 is unreadable.
    Values of more than 31 digits exceed every number type and stay text.
    """
    text = as_text(v)
    sign = F.regexp_extract(text, _HEX_TEXT, 1)
    digits = F.regexp_extract(text, _HEX_TEXT, 2)
    padded = F.lpad(digits, _MOST_HEX_DIGITS, "0")
    exact = lambda c: c.cast("decimal(38,0)")
    part = lambda start, size: exact(F.conv(F.substring(padded, start, size), 16, 10))
    high, middle, low = part(1, 7), part(8, 12), part(20, 12)
    magnitude = exact(exact(high * exact(F.lit(str(16**12))) + middle) * exact(F.lit(str(16**12)))) + low
    signed = exact(F.when(sign == "-", -magnitude).otherwise(magnitude))
    usable = kind(v).isin("STRING", "BIGINT", "INT", "SMALLINT", "TINYINT") & (F.length(digits) > 0)
    return F.when(usable & (F.length(digits) > _MOST_HEX_DIGITS), text.cast("variant")).when(
        usable, F.coalesce(signed.try_cast("bigint").cast("variant"), signed.cast("variant"))
    )
