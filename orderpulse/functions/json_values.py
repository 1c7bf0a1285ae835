"""Typed access to fields of a parsed JSON message (a VARIANT value).

The feed is loosely typed: a restaurant id may arrive as 7, 7.9, "7" or true.
These expressions classify a field by its JSON kind and apply the feed's
truthiness and integer-conversion rules without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderpulse.functions.text import JSON_WHITESPACE, strip_outer

ABSENT = "absent"
NULL = "null"
BOOLEAN = "boolean"
INTEGER = "integer"
NUMBER = "number"
STRING = "string"
ARRAY = "array"
OBJECT = "object"

# An optionally signed run of ASCII digits, once outer white space is gone.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A wall-clock time written exactly as yyyy-MM-dd HH:mm:ss.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_framed(value: Column) -> Column:
    """Parse message text as the first of two array elements; SQL null when that is not valid JSON.

    Spark's parser stops after the first complete value and ignores what
    follows.  The second element, a hash of the text itself, is only found
    where it belongs if the text is exactly one JSON value.
    """
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), F.xxhash64(value).cast("string"), F.lit("]")))


def sole_object(framed: Column, value: Column) -> Column:
    """The message of :func:`parse_framed` if it is one JSON object and nothing else, else SQL null."""
    whole = F.try_variant_get(framed, "$[1]", "bigint") == F.xxhash64(value)
    braced = F.btrim(value, F.lit(JSON_WHITESPACE)).startswith("{")
    return F.when(whole & braced, F.try_variant_get(framed, "$[0]", "variant"))


def field(v: Column, key: str) -> Column:
    """The member ``key`` of an object as a VARIANT; SQL null when absent."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def type_name(x: Column) -> Column:
    """Spark's name for the type of a VARIANT value, e.g. 'STRING' or 'DECIMAL(3,0)'."""
    return F.schema_of_variant(x)


def kind(x: Column, t: Column | None = None) -> Column:
    """JSON kind of a field: absent, null, boolean, integer, number, string, array, object.

    ``t`` is the field's :func:`type_name` when it has already been computed.
    """
    if t is None:
        t = type_name(x)
    return (F.when(x.isNull(), F.lit(ABSENT))
            .when(t == "VOID", F.lit(NULL))
            .when(t == "BOOLEAN", F.lit(BOOLEAN))
            .when(t == "BIGINT", F.lit(INTEGER))
            .when(t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT"), F.lit(NUMBER))
            .when(t == "STRING", F.lit(STRING))
            .when(t.startswith("ARRAY"), F.lit(ARRAY))
            .when(t.startswith("OBJECT"), F.lit(OBJECT))
            .otherwise(F.lit("other")))


def as_string(x: Column) -> Column:
    return F.try_variant_get(x, "$", "string")


def is_falsy(x: Column, k: Column) -> Column:
    """Python truthiness of a field: absent, null, false, zero, '', [] and {} are falsy."""
    return (F.when(k.isin(ABSENT, NULL), F.lit(True))
            .when(k == BOOLEAN, ~F.try_variant_get(x, "$", "boolean"))
            .when(k.isin(INTEGER, NUMBER), F.try_variant_get(x, "$", "double") == 0.0)
            .when(k == STRING, as_string(x) == "")
            .when(k == ARRAY, F.try_variant_get(x, "$[0]", "variant").isNull())
            .when(k == OBJECT, F.schema_of_variant(x) == "OBJECT<>")
            .otherwise(F.lit(False)))


def to_bigint(x: Column, k: Column) -> Column:
    """Loose conversion to a 64-bit integer; SQL null when not convertible.

    Integers as they are, booleans as 1/0, other numbers truncated toward
    zero, strings holding an optionally signed decimal integer with outer
    white space.  Anything else, and anything outside 64 bits, is null.
    """
    text = strip_outer(as_string(x))
    return (F.when(k.isin(INTEGER, NUMBER, BOOLEAN), F.try_variant_get(x, "$", "bigint"))
            .when((k == STRING) & text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
            .otherwise(F.lit(None).cast("bigint")))


def strict_integer(x: Column, k: Column) -> Column:
    """A JSON integer literal that fits 64 bits; null for anything else."""
    return F.when(k == INTEGER, F.try_variant_get(x, "$", "bigint"))


def strict_string(x: Column, k: Column) -> Column:
    return F.when(k == STRING, as_string(x))


def wall_clock_time(text: Column) -> Column:
    """A 'yyyy-MM-dd HH:mm:ss' string as TIMESTAMP_NTZ; null when it does not match."""
    return F.when(text.rlike(TIMESTAMP_TEXT),
                  text.try_cast("timestamp_ntz"))
