"""Jobs over the typed legacy export (``order_history``) and the forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators import cleansing, encoding, forecast
from orderpulse.operators import history as H
from orderpulse.plans.feed import _strip_sql, write_and_read
from orderpulse.session import fresh_folder
from orderpulse.plans.upserts import long_form
from orderpulse.sinks import serving
from orderpulse.sinks.topic import publish
from orderpulse.sources import tables


def history_clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    return H.history_clean_orders(tables.order_history(spark, folder))


def history_rejected_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Refused export rows, written to their own table and read back."""
    return write_and_read(H.history_rejected_orders(tables.order_history(spark, folder)),
                          "history_rejected_orders")


def history_demand_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Serving tables seeded with the totals of the clean export, read back in long form."""
    clean = write_and_read(H.history_clean_orders(tables.order_history(spark, folder)), "clean_history")
    store = serving.ServingStore(spark, fresh_folder(spark, "history_backfill"), tables=serving.COUNT_TABLES)
    store.seed({name: count(clean) for name, count in serving.COUNTERS.items()})
    return long_form(store)


def encode_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The export as JSON order messages, written as UTF-8 JSON lines and read back as text."""
    messages = encoding.encode_orders(tables.order_history(spark, folder))
    path = fresh_folder(spark, "encoded_orders")
    messages.write.mode("overwrite").option("compression", "none").text(path)
    return spark.read.text(path).select(F.col("value"))


def publish_history(spark: SparkSession, folder: str, servers: str | None = None) -> DataFrame:
    """The export as order messages, sent to the order topic at ``servers``, or to a folder without a broker."""
    messages = write_and_read(encoding.legacy_messages(tables.order_history(spark, folder)), "legacy_messages")
    publish(messages, servers)
    return messages


def food_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day daily forecast per dish and per city and dish, from the feed and the export.

    The daily counts (one row per day, city and dish) are written once, so the
    fit reads that small table instead of parsing the feed again.
    """
    lines = tables.order_messages(spark, folder).select("seq", "value", "arrived_at")
    checked = cleansing.validated(lines, keep=("arrived_at",))
    feed = checked.where(F.col("reason").isNull()).select("location", "food_item", "arrived_at")
    hist = H.history_clean_orders(tables.order_history(spark, folder))
    daily = forecast.daily_counts(forecast.dated_orders(feed, hist), F.col("_day"))
    return forecast.forecast(write_and_read(daily, "daily_demand"))


# DuckDB statements of the export cleaning, used to check the jobs above.

HISTORY_CHECKED_SQL = f"""
SELECT *, CASE WHEN food_item IS NULL OR food_item = '' OR restaurant_id IS NULL OR restaurant_id = 0
                    THEN 'missing_required'
               WHEN {_strip_sql('lower(food_item)')} = '' THEN 'blank_food' END AS reason
FROM (SELECT DISTINCT order_id, user_id, food_item, restaurant_id, location, ordered_at, channel
      FROM order_history)"""

HISTORY_CLEAN_ORDERS_SQL = f"""
SELECT coalesce(order_id, 0) AS order_id, user_id, {_strip_sql('lower(food_item)')} AS food_item,
       restaurant_id, coalesce({_strip_sql('location')}, 'unknown') AS location, ordered_at, channel
FROM ({HISTORY_CHECKED_SQL}) WHERE reason IS NULL"""

HISTORY_REJECTED_ORDERS_SQL = f"""
SELECT order_id, user_id, food_item, restaurant_id, location, ordered_at, channel, reason
FROM ({HISTORY_CHECKED_SQL}) WHERE reason IS NOT NULL"""

HISTORY_DEMAND_BACKFILL_SQL = f"""
WITH c AS ({HISTORY_CLEAN_ORDERS_SQL})
SELECT 'food' AS dimension, CAST(NULL AS VARCHAR) AS location, food_item,
       CAST(NULL AS BIGINT) AS restaurant_id, CAST(count(*) AS BIGINT) AS count FROM c GROUP BY food_item
UNION ALL
SELECT 'restaurant', NULL, NULL, restaurant_id, CAST(count(*) AS BIGINT) FROM c GROUP BY restaurant_id
UNION ALL
SELECT 'city_food', location, food_item, NULL, CAST(count(*) AS BIGINT) FROM c GROUP BY location, food_item"""
