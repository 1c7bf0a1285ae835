"""Rejected messages whose only faults lie in members that a message may lack."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions import json_values as J
from orderpulse.operators import cleansing

#: Reasons that taking out a member can mend.
REPAIRABLE = (cleansing.BAD_ORDER_ID, cleansing.BAD_LOCATION)


def _member_text(key: Column, members: Column, texts: Column) -> Column:
    """'"key":value' of one member.

    The value stays as the message writes it, if that reads as the same value;
    texts, which ``texts`` holds without their quotes, are written anew.
    """
    anew = F.to_json(members[key])
    written = F.element_at(F.filter(texts, lambda entry: entry["key"] == key), -1)["value"]
    value = F.when(F.to_json(F.try_parse_json(written)) == anew, written).otherwise(anew)
    quoted = F.to_json(F.array(key))
    return F.concat(F.substring(quoted, F.lit(2), F.length(quoted) - 2), F.lit(":"), value)


def without_faulty_members(rejects: DataFrame) -> DataFrame:
    """``rejects`` with each ``value``, a JSON object, less an order_id or location that can't be used.

    An order_id goes if it can't be converted, a location if it is no text;
    JSON null counts as such.  All other members keep their values, and a
    repeated one its last value.
    """
    others = [c for c in rejects.columns if c != "value"]
    rows = rejects.select(*others, F.try_parse_json("value").alias("_parsed"),
                          F.map_entries(F.from_json("value", "map<string,string>")).alias("_texts"))
    order, location = J.field(F.col("_parsed"), "order_id"), J.field(F.col("_parsed"), "location")
    rows = rows.select(
        *others, "_texts", F.try_variant_get("_parsed", "$", "map<string,variant>").alias("_members"),
        J.to_bigint(order, J.kind(order)).isNull().alias("_bad_order"), (J.kind(location) != J.STRING).alias("_bad_location"))
    kept = F.filter(F.map_keys("_members"), lambda key: ~(((key == "order_id") & F.col("_bad_order"))
                                                          | ((key == "location") & F.col("_bad_location"))))
    members = F.transform(kept, lambda key: _member_text(key, F.col("_members"), F.col("_texts")))
    return rows.select(*others, F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}")).alias("value"))


def repaired_orders(lines: DataFrame) -> DataFrame:
    """(seq, reason, value, order_id, food_item, restaurant_id, location) of each reject that can be mended.

    ``value`` is the mended message, ``reason`` what was wrong with it, and
    the other columns are what the feed's own rules make of it.  Messages that
    these rules refuse even then are left out.
    """
    rejects = cleansing.validated(lines).where(F.col("reason").isin(*REPAIRABLE))
    mended = without_faulty_members(rejects.select("seq", "value", F.col("reason").alias("fault")))
    checked = cleansing.validated(mended, keep=("fault",)).where(F.col("reason").isNull())
    return checked.select("seq", F.col("fault").alias("reason"), "value", "order_id", "food_item", "restaurant_id",
                          "location")
