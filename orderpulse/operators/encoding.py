"""Typed orders to UTF-8 JSON order messages, the form the order topic carries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Length of a time written yyyy-MM-dd HH:mm:ss.
EVENT_TIME_LENGTH = 19


def encode_orders(orders: DataFrame, time_col: str = "ordered_at") -> DataFrame:
    """One JSON object text per row with the six order keys; SQL null is written as null."""
    # The text of a zoneless time is its wall-clock time in every session time zone.
    time = F.substring(F.col(time_col).cast("timestamp_ntz").cast("string"), 1, EVENT_TIME_LENGTH)
    body = F.struct(
        F.col("order_id"), F.col("user_id"), F.col("food_item"), F.col("restaurant_id"),
        F.col("location"), time.alias("timestamp"))
    return orders.select(F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def message_bytes(messages: DataFrame) -> DataFrame:
    """The UTF-8 bytes of each message, as a topic producer sends them."""
    return messages.select(F.encode(F.col("value"), "UTF-8").alias("value"))


def legacy_messages(history: DataFrame) -> DataFrame:
    """One message per distinct export row, with its members beside it; null members are left out."""
    time = F.substring(F.col("ordered_at").cast("timestamp_ntz").cast("string"), 1, EVENT_TIME_LENGTH)
    members = history.distinct().select("order_id", "user_id", "food_item", "restaurant_id", "location",
                                        time.alias("timestamp"))
    return members.select(F.to_json(F.struct(*members.columns)).alias("value"), "*")
