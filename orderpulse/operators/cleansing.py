"""Decode, validate and normalize raw order messages.

Every message is either accepted as a clean order or rejected with the first
check it fails.  The checks, in order:

1. ``malformed_json``    value is null, empty, not JSON, or not a JSON object
2. ``missing_required``  food_item or restaurant_id absent or falsy
                         (null, false, 0, 0.0, "", [], {})
3. ``bad_food_type``     food_item is not a string
4. ``bad_restaurant_id`` restaurant_id does not convert to a 64-bit integer
5. ``bad_order_id``      order_id present and not convertible (JSON null too)
6. ``bad_location``      location present and not a string (JSON null too)
7. ``blank_food``        food_item empty after lower-casing and stripping

A clean order keeps seq, order_id (0 when absent), the normalized dish, the
restaurant id and the stripped city ('unknown' when absent).  The same
functions serve batch tables and streams.

Each message is parsed exactly once: validation and projection read one
VARIANT column, and the result is bound behind a generator so that filters
on the reason are not pushed back into the parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions import json_values as J
from orderpulse.functions.text import normalize_dish, strip_outer
from orderpulse.session import apply_required_conf

MALFORMED_JSON = "malformed_json"
MISSING_REQUIRED = "missing_required"
BAD_FOOD_TYPE = "bad_food_type"
BAD_RESTAURANT_ID = "bad_restaurant_id"
BAD_ORDER_ID = "bad_order_id"
BAD_LOCATION = "bad_location"
BLANK_FOOD = "blank_food"

REASONS = (MALFORMED_JSON, MISSING_REQUIRED, BAD_FOOD_TYPE, BAD_RESTAURANT_ID,
           BAD_ORDER_ID, BAD_LOCATION, BLANK_FOOD)

UNKNOWN_LOCATION = "unknown"

CLEAN_COLUMNS = ("seq", "order_id", "food_item", "restaurant_id", "location")


def bind(df: DataFrame, passthrough: tuple[str, ...] = ()) -> DataFrame:
    """Materialize the derived columns once per row.

    A filter above this point cannot be rewritten into the expressions
    below it, so an expensive column (the parsed message) is computed once
    even when later steps filter on values derived from it.  The
    ``passthrough`` columns are plain input columns: they are carried beside
    the bound ones, so a later step that does not read them (the raw text,
    say) lets the optimizer drop them.
    """
    bound = [c for c in df.columns if c not in passthrough]
    return df.select(*passthrough, F.inline(F.array(F.struct(*[F.col(c) for c in bound]))))


def parsed_fields(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """seq and value plus the parsed message and its order fields.

    Output columns: seq, value, the ``keep`` columns, is_object, and for each
    of food, restaurant, order, location, user and timestamp a VARIANT
    member (``*_v``) with its JSON kind (``*_k``).
    """
    apply_required_conf(lines.sparkSession)
    value = F.col("value")
    framed = lines.select("seq", "value", *keep, J.parse_framed(value).alias("_framed"))
    parsed = framed.select("seq", "value", *keep, J.sole_object(F.col("_framed"), value).alias("_v"))
    members = parsed.select(
        "seq", "value", *keep,
        F.col("_v").isNotNull().alias("is_object"),
        J.field(F.col("_v"), "food_item").alias("food_v"),
        J.field(F.col("_v"), "restaurant_id").alias("restaurant_v"),
        J.field(F.col("_v"), "order_id").alias("order_v"),
        J.field(F.col("_v"), "location").alias("location_v"),
        J.field(F.col("_v"), "user_id").alias("user_v"),
        J.field(F.col("_v"), "timestamp").alias("timestamp_v"),
    )
    names = ("food", "restaurant", "order", "location", "user", "timestamp")
    typed = members.select(
        "*", *[J.type_name(F.col(f"{name}_v")).alias(f"{name}_t") for name in names])
    return typed.select(
        "seq", "value", *keep, "is_object",
        *[F.col(f"{name}_v") for name in names],
        *[J.kind(F.col(f"{name}_v"), F.col(f"{name}_t")).alias(f"{name}_k") for name in names],
    )


def _reason(food_v: Column, food_k: Column, rest_v: Column, rest_k: Column,
            order_id: Column, order_k: Column, location_k: Column,
            restaurant_id: Column, food_item: Column, is_object: Column) -> Column:
    return (F.when(~is_object, F.lit(MALFORMED_JSON))
            .when(J.is_falsy(food_v, food_k) | J.is_falsy(rest_v, rest_k), F.lit(MISSING_REQUIRED))
            .when(food_k != J.STRING, F.lit(BAD_FOOD_TYPE))
            .when(restaurant_id.isNull(), F.lit(BAD_RESTAURANT_ID))
            .when((order_k != J.ABSENT) & order_id.isNull(), F.lit(BAD_ORDER_ID))
            .when((location_k != J.ABSENT) & (location_k != J.STRING), F.lit(BAD_LOCATION))
            .when(food_item == "", F.lit(BLANK_FOOD)))


def validated(lines: DataFrame, keep: tuple[str, ...] = (), with_user: bool = False,
              with_time: bool = False) -> DataFrame:
    """Every line with its reject reason (null when accepted) and clean fields.

    Columns: seq, value, the ``keep`` columns of ``lines``, reason, order_id,
    food_item, restaurant_id, location, and on request user_id and event_time
    (both as in :func:`decode_orders`).  The clean fields are meaningful only
    where reason is null.
    """
    keep = tuple(keep)
    p = parsed_fields(lines, keep)
    food_v, food_k = F.col("food_v"), F.col("food_k")
    rest_v, rest_k = F.col("restaurant_v"), F.col("restaurant_k")
    order_v, order_k = F.col("order_v"), F.col("order_k")
    loc_v, loc_k = F.col("location_v"), F.col("location_k")

    extra = {}
    if with_user:
        extra["user_id"] = J.strict_integer(F.col("user_v"), F.col("user_k"))
    if with_time:
        extra["event_time"] = J.wall_clock_time(J.strict_string(F.col("timestamp_v"), F.col("timestamp_k")))

    typed = p.select(
        "seq", "value", *keep, "is_object", "food_v", "food_k", "restaurant_v", "restaurant_k",
        "order_k", "location_k",
        J.to_bigint(rest_v, rest_k).alias("restaurant_id"),
        F.when(order_k == J.ABSENT, F.lit(0).cast("bigint"))
         .otherwise(J.to_bigint(order_v, order_k)).alias("order_id"),
        F.when(food_k == J.STRING, normalize_dish(J.as_string(food_v))).alias("food_item"),
        F.when(loc_k == J.ABSENT, F.lit(UNKNOWN_LOCATION))
         .when(loc_k == J.STRING, strip_outer(J.as_string(loc_v))).alias("location"),
        *[member.alias(name) for name, member in extra.items()],
    )
    checked = typed.select(
        "seq", "value", *keep,
        _reason(F.col("food_v"), F.col("food_k"), F.col("restaurant_v"), F.col("restaurant_k"),
                F.col("order_id"), F.col("order_k"), F.col("location_k"),
                F.col("restaurant_id"), F.col("food_item"), F.col("is_object")).alias("reason"),
        "order_id", "food_item", "restaurant_id", "location", *extra,
    )
    return bind(checked, passthrough=("seq", "value", *keep))


def split_valid(validated_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean orders, rejects) from the output of :func:`validated`."""
    clean = validated_lines.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
    rejects = validated_lines.where(F.col("reason").isNotNull()).select("seq", "value", "reason")
    return clean, rejects


def clean_orders(lines: DataFrame) -> DataFrame:
    """Accepted messages as (seq, order_id, food_item, restaurant_id, location)."""
    return split_valid(validated(lines))[0]


def rejected_orders(lines: DataFrame) -> DataFrame:
    """Refused messages as (seq, value, reason), value unchanged."""
    return split_valid(validated(lines))[1]


def decode_orders(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed order fields of each message, without validation or defaults.

    Ids are JSON integer literals that fit 64 bits, strings are taken raw,
    event_time is the timestamp text when it is exactly 'yyyy-MM-dd HH:mm:ss'.
    Anything absent, null or of another type is null.  The ``keep`` columns
    of ``lines`` are carried along.
    """
    p = parsed_fields(lines, tuple(keep))
    c = F.col
    return p.select(
        "seq", *keep, "is_object",
        J.strict_integer(c("order_v"), c("order_k")).alias("order_id"),
        J.strict_integer(c("user_v"), c("user_k")).alias("user_id"),
        J.strict_string(c("food_v"), c("food_k")).alias("food_item"),
        J.strict_integer(c("restaurant_v"), c("restaurant_k")).alias("restaurant_id"),
        J.strict_string(c("location_v"), c("location_k")).alias("location"),
        J.wall_clock_time(J.strict_string(c("timestamp_v"), c("timestamp_k"))).alias("event_time"),
    )


def required_fields_filter(lines: DataFrame) -> DataFrame:
    """Messages that are objects whose food_item and restaurant_id are present and truthy."""
    p = parsed_fields(lines)
    keep = p.select(
        "seq", "value",
        (F.col("is_object")
         & ~J.is_falsy(F.col("food_v"), F.col("food_k"))
         & ~J.is_falsy(F.col("restaurant_v"), F.col("restaurant_k"))).alias("_keep"),
    )
    return bind(keep).where("_keep").select("seq", "value")


def normalize_food(lines: DataFrame) -> DataFrame:
    """Each distinct raw dish string with its normalized name (null when blank)."""
    p = parsed_fields(lines)
    raw = bind(p.select(F.when(F.col("food_k") == J.STRING, J.as_string(F.col("food_v")))
                        .alias("raw_food")))
    distinct = raw.where(F.col("raw_food").isNotNull()).distinct()
    food = normalize_dish(F.col("raw_food"))
    return distinct.select("raw_food", F.when(food != "", food).alias("food_item"))


def coerce_ids(lines: DataFrame) -> DataFrame:
    """restaurant_id and order_id of each object message under the loose rules."""
    p = parsed_fields(lines)
    c = F.col
    out = p.select(
        "seq", "is_object",
        J.to_bigint(c("restaurant_v"), c("restaurant_k")).alias("restaurant_id"),
        F.when(c("order_k") == J.ABSENT, F.lit(0).cast("bigint"))
         .otherwise(J.to_bigint(c("order_v"), c("order_k"))).alias("order_id"),
    )
    return bind(out).where("is_object").select("seq", "restaurant_id", "order_id")


def default_location(lines: DataFrame) -> DataFrame:
    """City of each object message: 'unknown' when absent, null when not a string."""
    p = parsed_fields(lines)
    c = F.col
    out = p.select(
        "seq", "is_object",
        F.when(c("location_k") == J.ABSENT, F.lit(UNKNOWN_LOCATION))
         .when(c("location_k") == J.STRING, strip_outer(J.as_string(c("location_v"))))
         .alias("location"),
    )
    return bind(out).where("is_object").select("seq", "location")
