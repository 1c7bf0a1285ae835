"""String expressions: stripping, case, labels and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes by default: the Unicode
# White_Space characters plus the four ASCII separators U+001C..U+001F.
# Dish and city names are stripped of exactly these, at both ends only.
OUTER_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# White space JSON itself allows around a value.
JSON_WHITESPACE = " \t\r\n"

KITCHEN_PREFIX = "Kitchen-"
REDIRECT_TEMPLATE = ("Redirect orders from Kitchen-", " to Kitchen-")
ALL_CLEAR = "All kitchens operating normally ✅"
NO_DATA_YET = "No data yet"
TRENDING_SUFFIX = " will continue trending 🔥"


def strip_outer(col: Column) -> Column:
    """Remove outer white space (both ends), keeping inner white space."""
    return F.btrim(col, F.lit(OUTER_WHITESPACE))


def normalize_dish(col: Column) -> Column:
    """Lower-case, then strip outer white space."""
    return strip_outer(F.lower(col))


def kitchen_label(restaurant_id: Column) -> Column:
    return F.concat(F.lit(KITCHEN_PREFIX), restaurant_id.cast("string"))


def redirect_message(from_id: Column, to_id: Column) -> Column:
    return F.concat(F.lit(REDIRECT_TEMPLATE[0]), from_id.cast("string"),
                    F.lit(REDIRECT_TEMPLATE[1]), to_id.cast("string"))


def trend_message(food_item: Column) -> Column:
    return F.concat(food_item, F.lit(TRENDING_SUFFIX))


def dish_count_label(food_item: Column, count: Column) -> Column:
    """'<FOOD> (<count>)' as the city leaderboard prints it."""
    return F.concat(F.upper(food_item), F.lit(" ("), count.cast("string"), F.lit(")"))


def group_digits(n: Column) -> Column:
    """Decimal text with a comma between groups of three digits."""
    return F.format_number(n, 0)
