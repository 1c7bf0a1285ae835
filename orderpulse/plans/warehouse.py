"""Jobs over all orders, from the feed and the legacy export together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators import cleansing
from orderpulse.operators import history as H
from orderpulse.operators import warehouse as W
from orderpulse.plans.feed import CLEAN_ORDERS_SQL, DECODE_ORDERS_SQL, write_and_read
from orderpulse.plans.history import HISTORY_CLEAN_ORDERS_SQL
from orderpulse.session import fresh_folder
from orderpulse.sinks.named import point_view
from orderpulse.sources import tables


#: Catalog name under which the newest warehouse can be read.
WAREHOUSE_VIEW = "food_warehouse.orders"


def _distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    checked = cleansing.validated(tables.raw_lines(spark, folder), with_user=True, with_time=True)
    feed = checked.where(F.col("reason").isNull()).withColumnRenamed("event_time", "ordered_at")
    # Repeated export rows fall together with all others, so they need no shuffle of their own.
    export = H.history_clean_orders(tables.order_history(spark, folder), distinct=False)
    return W.order_warehouse(feed, export)


def order_warehouse(spark: SparkSession, folder: str, view: str = WAREHOUSE_VIEW) -> DataFrame:
    """Every distinct order of both sources, written as one table with a folder per day, and read back.

    Each run writes the whole table anew and then points ``view`` to it, so
    running it again leaves the same rows, and queries that read the table
    meanwhile keep the copy they began with.  Rows are dealt to tasks by day
    before the write: a day too large for one task is split, and small ones
    share a task.
    """
    path = fresh_folder(spark, "order_warehouse")
    orders = _distinct_orders(spark, folder)
    orders.hint("rebalance", "order_date").write.partitionBy("order_date").parquet(path)
    point_view(spark, view, path)
    return spark.read.schema(orders.schema).parquet(path).select(*orders.columns)


def daily_city_report(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, customers, top dish and change per day and city, from the orders of both sources."""
    orders = _distinct_orders(spark, folder).select("order_date", "location", "user_id", "food_item")
    return W.daily_city_report(write_and_read(orders, "dated_orders"))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers come back, from the orders of both sources."""
    return W.customer_retention(_distinct_orders(spark, folder))


# DuckDB statements of the same results, used to check the jobs above.

ORDER_WAREHOUSE_SQL = f"""
WITH feed AS (SELECT c.order_id, d.user_id, c.food_item, c.restaurant_id, c.location, d.event_time AS ordered_at
              FROM ({CLEAN_ORDERS_SQL}) c JOIN ({DECODE_ORDERS_SQL}) d USING (seq)),
export AS ({HISTORY_CLEAN_ORDERS_SQL}),
both_sources AS (SELECT *, NULL AS channel, 1 AS of_feed FROM feed UNION ALL SELECT *, 0 FROM export)
SELECT order_id, user_id, food_item, restaurant_id, location, ordered_at, CAST(ordered_at AS DATE) AS order_date,
       CASE min(of_feed) + max(of_feed) WHEN 2 THEN 'feed' WHEN 1 THEN 'both' ELSE 'export' END AS source,
       min(channel) AS channel
FROM both_sources GROUP BY order_id, user_id, food_item, restaurant_id, location, ordered_at"""

DAILY_CITY_REPORT_SQL = f"""
WITH w AS MATERIALIZED (SELECT * FROM ({ORDER_WAREHOUSE_SQL}) WHERE order_date IS NOT NULL),
firsts AS (SELECT user_id, min(order_date) AS first_date FROM w GROUP BY user_id),
days AS (SELECT order_date, location, count(*) AS orders, count(DISTINCT user_id) AS customers,
                count(DISTINCT user_id) FILTER (WHERE order_date = first_date) AS new_customers
         FROM w LEFT JOIN firsts USING (user_id) GROUP BY order_date, location),
top AS (SELECT order_date, location, food_item AS top_food FROM w GROUP BY order_date, location, food_item
        QUALIFY row_number() OVER (PARTITION BY order_date, location ORDER BY count(*) DESC, food_item) = 1)
SELECT d.order_date, d.location AS city, d.orders, d.customers, d.new_customers, t.top_food,
       d.orders - coalesce(p.orders, 0) AS change
FROM days d JOIN top t USING (order_date, location)
LEFT JOIN days p ON p.location = d.location AND p.order_date = d.order_date - 1"""

CUSTOMER_RETENTION_SQL = f"""
WITH w AS MATERIALIZED (SELECT DISTINCT user_id, order_date FROM ({ORDER_WAREHOUSE_SQL})
                        WHERE order_date IS NOT NULL AND user_id IS NOT NULL),
firsts AS (SELECT user_id, min(order_date) AS cohort_date FROM w GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM firsts GROUP BY cohort_date)
SELECT cohort_date, order_date - cohort_date AS days_later, any_value(cohort_size) AS cohort_size,
       count(*) AS customers, count(*) / any_value(cohort_size) AS retention
FROM w JOIN firsts USING (user_id) JOIN sizes USING (cohort_date) GROUP BY cohort_date, order_date"""
