"""Batch jobs that fold the order feed into the stored serving tables.

Each job starts a serving store in a fresh folder, seeds it with the stored
tables it needs, applies the messages once and returns the updated table.
Applying the same messages again adds nothing, since the store records the
ranges of offsets it has applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderpulse.operators import demand
from orderpulse.plans import feed
from orderpulse.session import fresh_folder
from orderpulse.sinks import serving as S
from orderpulse.sources import tables

_STORED = {
    S.FOOD_TRENDS: tables.stored_food_trends,
    S.RESTAURANT_LOAD: tables.stored_restaurant_load,
    S.CITY_DEMAND: tables.stored_city_demand,
    S.LATEST_ORDERS: tables.stored_orders,
}


def fold_messages(spark: SparkSession, folder: str, names: tuple[str, ...],
                  store_path: str | None = None) -> S.ServingStore:
    """Seed a store with the stored copies of ``names`` and apply the feed once."""
    store = S.ServingStore(spark, store_path or fresh_folder(spark, "serving"), tables=names)
    store.seed({name: _STORED[name](spark, folder) for name in names})
    store.apply(tables.order_messages(spark, folder))
    return store


def upsert_food_trends(spark: SparkSession, folder: str) -> DataFrame:
    return fold_messages(spark, folder, (S.FOOD_TRENDS,)).table(S.FOOD_TRENDS)


def upsert_restaurant_load(spark: SparkSession, folder: str) -> DataFrame:
    return fold_messages(spark, folder, (S.RESTAURANT_LOAD,)).table(S.RESTAURANT_LOAD)


def upsert_city_demand(spark: SparkSession, folder: str) -> DataFrame:
    return fold_messages(spark, folder, (S.CITY_DEMAND,)).table(S.CITY_DEMAND)


def merge_latest_orders(spark: SparkSession, folder: str) -> DataFrame:
    return fold_messages(spark, folder, (S.LATEST_ORDERS,)).table(S.LATEST_ORDERS)


def long_form(store: S.ServingStore) -> DataFrame:
    """The three count tables of ``store`` in one table."""
    return demand.long_form(*(store.table(name) for name in S.COUNT_TABLES))


def serving_tables_merge(spark: SparkSession, folder: str) -> DataFrame:
    store = fold_messages(spark, folder, S.COUNT_TABLES)
    return long_form(store)


# DuckDB statements of the folded tables, used to check the jobs above.
# Stored rows and new totals meet on the exact key; a null stored count is 0.
_CLEAN = feed.CLEAN_ORDERS_SQL

UPSERT_FOOD_TRENDS_SQL = f"""
SELECT food_item, CAST(sum(n) AS BIGINT) AS count FROM (
  SELECT food_item, coalesce(count, 0) AS n FROM stored_food_trends
  UNION ALL SELECT food_item, 1 FROM ({_CLEAN})) GROUP BY food_item"""

UPSERT_RESTAURANT_LOAD_SQL = f"""
SELECT restaurant_id, CAST(sum(n) AS BIGINT) AS order_count FROM (
  SELECT restaurant_id, coalesce(order_count, 0) AS n FROM stored_restaurant_load
  UNION ALL SELECT restaurant_id, 1 FROM ({_CLEAN})) GROUP BY restaurant_id"""

UPSERT_CITY_DEMAND_SQL = f"""
SELECT location, food_item, CAST(sum(n) AS BIGINT) AS count FROM (
  SELECT location, food_item, coalesce(count, 0) AS n FROM stored_city_demand
  UNION ALL SELECT location, food_item, 1 FROM ({_CLEAN})) GROUP BY location, food_item"""

MERGE_LATEST_ORDERS_SQL = f"""
WITH latest AS ({feed.LATEST_ORDERS_SQL})
SELECT * FROM latest
UNION ALL
SELECT s.order_id, s.food_item, s.restaurant_id, s.location FROM stored_orders s
WHERE s.order_id NOT IN (SELECT order_id FROM latest)"""

SERVING_TABLES_MERGE_SQL = f"""
SELECT 'food' AS dimension, CAST(NULL AS VARCHAR) AS location, food_item,
       CAST(NULL AS BIGINT) AS restaurant_id, count FROM ({UPSERT_FOOD_TRENDS_SQL})
UNION ALL
SELECT 'restaurant', NULL, NULL, restaurant_id, order_count FROM ({UPSERT_RESTAURANT_LOAD_SQL})
UNION ALL
SELECT 'city_food', location, food_item, NULL, count FROM ({UPSERT_CITY_DEMAND_SQL})"""
