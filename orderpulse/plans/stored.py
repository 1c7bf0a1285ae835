"""Jobs over the stored serving tables: routes, insights and dashboard figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderpulse.operators import insights as I
from orderpulse.operators import redirects
from orderpulse.operators import reports as R
from orderpulse.operators.audit import contradicting_totals
from orderpulse.sinks import named
from orderpulse.sources import tables


def _food(spark: SparkSession, folder: str) -> DataFrame:
    return tables.stored_food_trends(spark, folder)


def _load(spark: SparkSession, folder: str) -> DataFrame:
    return tables.stored_restaurant_load(spark, folder)


def _city(spark: SparkSession, folder: str) -> DataFrame:
    return tables.stored_city_demand(spark, folder)


def audit_serving_tables(spark: SparkSession, folder: str) -> DataFrame:
    return contradicting_totals(_food(spark, folder), _load(spark, folder), _city(spark, folder))


def publish_serving_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the named serving tables from the stored ones and read them back in long form."""
    named.publish(spark, {"food_trends": _food(spark, folder), "restaurant_load": _load(spark, folder),
                          "city_demand": _city(spark, folder), "latest_orders": tables.stored_orders(spark, folder)})
    return spark.sql(NAMED_TABLES_SQL)


NAMED_TABLES_SQL = f"""
SELECT 'food_trends' AS table_name, CAST(NULL AS BIGINT) AS order_id, CAST(NULL AS STRING) AS location, food_item,
       CAST(NULL AS BIGINT) AS restaurant_id, count FROM {named.DATABASE}.food_trends
UNION ALL SELECT 'restaurant_load', NULL, NULL, NULL, restaurant_id, order_count FROM {named.DATABASE}.restaurant_load
UNION ALL SELECT 'city_demand', NULL, location, food_item, NULL, count FROM {named.DATABASE}.city_demand
UNION ALL SELECT 'latest_orders', order_id, location, food_item, restaurant_id, NULL
FROM {named.DATABASE}.latest_orders"""


def high_demand_food(spark: SparkSession, folder: str) -> DataFrame:
    return I.high_demand_food(_food(spark, folder))


def overloaded_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    return I.overloaded_restaurant(_load(spark, folder))


def underloaded_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    return I.underloaded_restaurant(_load(spark, folder))


def top_food_per_city(spark: SparkSession, folder: str) -> DataFrame:
    return I.top_food_per_city(_city(spark, folder))


def load_balancing(spark: SparkSession, folder: str) -> DataFrame:
    return I.load_balancing(_load(spark, folder))


def redirect_plan(spark: SparkSession, folder: str) -> DataFrame:
    return redirects.redirect_plan(_load(spark, folder))


def kitchen_status(spark: SparkSession, folder: str) -> DataFrame:
    return I.kitchen_status(_load(spark, folder))


def trend_prediction(spark: SparkSession, folder: str) -> DataFrame:
    return I.trend_prediction(_food(spark, folder), _load(spark, folder))


def insights_empty(spark: SparkSession, folder: str) -> DataFrame:
    return I.insights_empty(_food(spark, folder), _load(spark, folder))


def insights(spark: SparkSession, folder: str) -> DataFrame:
    return I.insights(_food(spark, folder), _load(spark, folder), _city(spark, folder))


def insights_json(spark: SparkSession, folder: str) -> DataFrame:
    return I.insights_json(insights(spark, folder))


def total_orders(spark: SparkSession, folder: str) -> DataFrame:
    return R.total_orders(_food(spark, folder))


def active_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    return R.active_restaurants(_load(spark, folder))


def serve_food_trends(spark: SparkSession, folder: str) -> DataFrame:
    return R.serve_food_trends(_food(spark, folder))


def serve_restaurant_load(spark: SparkSession, folder: str) -> DataFrame:
    return R.serve_restaurant_load(_load(spark, folder))


def serve_city_demand(spark: SparkSession, folder: str) -> DataFrame:
    return R.serve_city_demand(_city(spark, folder))


def food_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return R.food_leaderboard(_food(spark, folder))


def restaurant_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return R.restaurant_leaderboard(_load(spark, folder))


def city_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return R.city_leaderboard(_city(spark, folder))


def top_dish(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_dish(_food(spark, folder))


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return R.dashboard_kpis(_food(spark, folder), _load(spark, folder))


# DuckDB statements of the same results over the stored tables, used to
# check the jobs above.  Ties go to the lowest key; null counts are ignored.

TOP_FOOD_SQL = """
SELECT food_item, count FROM stored_food_trends WHERE count IS NOT NULL
ORDER BY count DESC, food_item LIMIT 1"""

BUSIEST_KITCHEN_SQL = """
SELECT restaurant_id, order_count FROM stored_restaurant_load WHERE order_count IS NOT NULL
ORDER BY order_count DESC, restaurant_id LIMIT 1"""

IDLEST_KITCHEN_SQL = """
SELECT restaurant_id, order_count FROM stored_restaurant_load WHERE order_count IS NOT NULL
ORDER BY order_count, restaurant_id LIMIT 1"""

TOP_FOOD_PER_CITY_SQL = """
SELECT city, top_food, count FROM (
  SELECT location AS city, food_item AS top_food, count,
         row_number() OVER (PARTITION BY location ORDER BY count DESC, food_item) AS rn
  FROM stored_city_demand WHERE count IS NOT NULL) WHERE rn = 1"""

LOAD_BALANCING_SQL = f"""
SELECT b.restaurant_id AS from_restaurant, i.restaurant_id AS to_restaurant,
       'Redirect orders from Kitchen-' || CAST(b.restaurant_id AS VARCHAR)
       || ' to Kitchen-' || CAST(i.restaurant_id AS VARCHAR) AS message
FROM ({BUSIEST_KITCHEN_SQL}) b, ({IDLEST_KITCHEN_SQL}) i
WHERE b.order_count > 50"""

KITCHEN_STATUS_SQL = f"""
SELECT coalesce((SELECT message FROM ({LOAD_BALANCING_SQL})),
                'All kitchens operating normally ✅') AS status"""

NO_DATA_SQL = """
SELECT (SELECT count(*) FROM stored_food_trends) = 0
    OR (SELECT count(*) FROM stored_restaurant_load) = 0 AS no_data"""

TREND_PREDICTION_SQL = f"""
SELECT CASE WHEN ({NO_DATA_SQL}) THEN 'No data yet'
            ELSE (SELECT food_item FROM ({TOP_FOOD_SQL})) || ' will continue trending 🔥' END AS prediction"""

TOTAL_ORDERS_SQL = """
SELECT CAST(coalesce(sum(count), 0) AS BIGINT) AS total_orders,
       format('{:,}', CAST(coalesce(sum(count), 0) AS BIGINT)) AS total_orders_text
FROM stored_food_trends"""

ACTIVE_RESTAURANTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS active_restaurants FROM stored_restaurant_load"""

SERVE_FOOD_TRENDS_SQL = "SELECT food_item, count FROM stored_food_trends"
SERVE_RESTAURANT_LOAD_SQL = "SELECT restaurant_id, order_count FROM stored_restaurant_load"
SERVE_CITY_DEMAND_SQL = "SELECT location AS city, food_item, count FROM stored_city_demand"

FOOD_LEADERBOARD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, food_item) AS BIGINT) AS position,
       upper(food_item) AS label, count
FROM stored_food_trends WHERE count IS NOT NULL"""

RESTAURANT_LEADERBOARD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY order_count DESC, restaurant_id) AS BIGINT) AS position,
       'Kitchen-' || CAST(restaurant_id AS VARCHAR) AS label, restaurant_id, order_count
FROM stored_restaurant_load WHERE order_count IS NOT NULL"""

CITY_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, city) AS BIGINT) AS position, city,
       upper(top_food) || ' (' || CAST(count AS VARCHAR) || ')' AS label, count
FROM ({TOP_FOOD_PER_CITY_SQL})"""

TOP_DISH_SQL = f"SELECT upper(food_item) AS top_dish FROM ({TOP_FOOD_SQL})"

DASHBOARD_KPIS_SQL = f"""
SELECT (SELECT total_orders FROM ({TOTAL_ORDERS_SQL})) AS total_orders,
       (SELECT active_restaurants FROM ({ACTIVE_RESTAURANTS_SQL})) AS active_restaurants,
       (SELECT top_dish FROM ({TOP_DISH_SQL})) AS top_dish,
       (SELECT status FROM ({KITCHEN_STATUS_SQL})) AS kitchen_status"""

INSIGHTS_EMPTY_SQL = NO_DATA_SQL


AUDIT_SERVING_TABLES_SQL = """
SELECT * FROM (
  SELECT 'city_demand' AS comparison, food_item, CAST(coalesce(a, 0) AS BIGINT) AS food_count,
         CAST(coalesce(b, 0) AS BIGINT) AS other_count
  FROM (SELECT food_item, sum(count) AS a FROM stored_food_trends GROUP BY food_item)
  FULL JOIN (SELECT food_item, sum(count) AS b FROM stored_city_demand GROUP BY food_item) USING (food_item)
  UNION ALL SELECT 'restaurant_load', NULL, (SELECT CAST(coalesce(sum(count), 0) AS BIGINT) FROM stored_food_trends),
                   (SELECT CAST(coalesce(sum(order_count), 0) AS BIGINT) FROM stored_restaurant_load))
WHERE food_count <> other_count"""

REDIRECT_PLAN_SQL = """
WITH k AS (SELECT restaurant_id, order_count > 50 AS gives, abs(order_count - 50) AS amount
           FROM stored_restaurant_load WHERE order_count <> 50),
q AS (SELECT *, CAST(sum(amount) OVER (PARTITION BY gives ORDER BY amount DESC, restaurant_id) AS BIGINT) AS stop FROM k),
places AS (SELECT coalesce(max(stop), 0) AS n FROM q WHERE NOT gives)
SELECT * FROM (
  SELECT g.restaurant_id AS from_restaurant, t.restaurant_id AS to_restaurant,
         least(g.stop, t.stop) - greatest(g.stop - g.amount, t.stop - t.amount) AS orders
  FROM q g JOIN q t ON g.gives AND NOT t.gives
  UNION ALL SELECT restaurant_id, NULL, stop - greatest(stop - amount, n) FROM q, places WHERE gives)
WHERE orders > 0"""
