"""The typed legacy export, cleaned with the feed's rules.

The export was written in batches and some batches twice, so rows identical
in every column count once.  A row needs a dish and a non-zero kitchen id;
the dish is lower-cased and stripped, the city stripped with its case kept
('unknown' when missing) and a missing order id becomes 0, as in the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.text import normalize_dish, strip_outer
from orderpulse.operators.cleansing import BLANK_FOOD, MISSING_REQUIRED, UNKNOWN_LOCATION

HISTORY_COLUMNS = ("order_id", "user_id", "food_item", "restaurant_id", "location", "ordered_at", "channel")


def checked_history(history: DataFrame, distinct: bool = True) -> DataFrame:
    """Export rows with their reject reason (null when accepted), repeated rows once unless told otherwise."""
    rows = history.select(*HISTORY_COLUMNS)
    rows = rows.distinct() if distinct else rows
    food, rest = F.col("food_item"), F.col("restaurant_id")
    reason = (F.when(food.isNull() | (food == "") | rest.isNull() | (rest == 0), F.lit(MISSING_REQUIRED))
              .when(normalize_dish(food) == "", F.lit(BLANK_FOOD)))
    return rows.withColumn("reason", reason)


def history_clean_orders(history: DataFrame, distinct: bool = True) -> DataFrame:
    rows = checked_history(history, distinct).where(F.col("reason").isNull())
    return rows.select(
        F.coalesce(F.col("order_id"), F.lit(0).cast("bigint")).alias("order_id"),
        "user_id",
        normalize_dish(F.col("food_item")).alias("food_item"),
        "restaurant_id",
        F.coalesce(strip_outer(F.col("location")), F.lit(UNKNOWN_LOCATION)).alias("location"),
        "ordered_at", "channel")


def history_rejected_orders(history: DataFrame) -> DataFrame:
    return checked_history(history).where(F.col("reason").isNotNull()) \
        .select(*HISTORY_COLUMNS, "reason")
