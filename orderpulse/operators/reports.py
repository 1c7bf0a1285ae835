"""Dashboard figures over the serving tables: leaderboards, totals, top dish."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.text import dish_count_label, group_digits, kitchen_label
from orderpulse.operators import insights as I
from orderpulse.operators.demand import top_food_by_city
from orderpulse.operators.ranking import global_position


def serve_food_trends(food_trends: DataFrame) -> DataFrame:
    return food_trends.select("food_item", "count")


def serve_restaurant_load(restaurant_load: DataFrame) -> DataFrame:
    return restaurant_load.select("restaurant_id", "order_count")


def serve_city_demand(city_demand: DataFrame) -> DataFrame:
    return city_demand.select(F.col("location").alias("city"), "food_item", "count")


def food_leaderboard(food_trends: DataFrame) -> DataFrame:
    """(position, label, count): dishes by count, labels in upper case."""
    rows = food_trends.where(F.col("count").isNotNull())
    ranked = global_position(rows, [F.desc("count"), F.asc("food_item")])
    return ranked.select("position", F.upper("food_item").alias("label"), "count")


def restaurant_leaderboard(restaurant_load: DataFrame) -> DataFrame:
    """(position, label, restaurant_id, order_count): kitchens by load."""
    rows = restaurant_load.where(F.col("order_count").isNotNull())
    ranked = global_position(rows, [F.desc("order_count"), F.asc("restaurant_id")])
    return ranked.select("position", kitchen_label(F.col("restaurant_id")).alias("label"),
                         "restaurant_id", "order_count")


def city_leaderboard(city_demand: DataFrame) -> DataFrame:
    """(position, city, label, count): cities ranked by the count of their top dish."""
    tops = top_food_by_city(city_demand)
    ranked = global_position(tops, [F.desc("count"), F.asc("city")])
    return ranked.select("position", "city",
                         dish_count_label(F.col("top_food"), F.col("count")).alias("label"), "count")


def dashboard(food_trends: DataFrame, restaurant_load: DataFrame, city_demand: DataFrame) -> DataFrame:
    """The whole dashboard as (section, position, city, label, count): three leaderboards and four figures."""
    no_text, no_count = F.lit(None).cast("string"), F.lit(None).cast("bigint")

    def section(name: str, rows: DataFrame, position=F.lit(1), city=no_text, label=no_text, count=no_count):
        return rows.select(F.lit(name).alias("section"), position.cast("bigint").alias("position"), city.alias("city"),
                           label.alias("label"), count.cast("bigint").alias("count"))

    at, label = F.col("position"), F.col("label")
    figures = dashboard_kpis(food_trends, restaurant_load)
    parts = [section("food", food_leaderboard(food_trends), at, label=label, count=F.col("count")),
             section("restaurant", restaurant_leaderboard(restaurant_load), at, label=label, count=F.col("order_count")),
             section("city", city_leaderboard(city_demand), at, F.col("city"), label, F.col("count")),
             *(section(name, figures, count=F.col(name)) for name in ("total_orders", "active_restaurants")),
             *(section(name, figures, label=F.col(name)) for name in ("top_dish", "kitchen_status"))]
    return reduce(DataFrame.unionByName, parts)


def top_dish(food_trends: DataFrame) -> DataFrame:
    return I.high_demand_food(food_trends).select(F.upper("food_item").alias("top_dish"))


def total_orders(food_trends: DataFrame) -> DataFrame:
    total = F.coalesce(F.sum("count"), F.lit(0)).cast("bigint")
    return food_trends.agg(total.alias("total_orders")).select(
        "total_orders", group_digits(F.col("total_orders")).alias("total_orders_text"))


def active_restaurants(restaurant_load: DataFrame) -> DataFrame:
    return restaurant_load.agg(F.count(F.lit(1)).cast("bigint").alias("active_restaurants"))


def dashboard_kpis(food_trends: DataFrame, restaurant_load: DataFrame,
                   threshold: int = I.DEFAULT_THRESHOLD) -> DataFrame:
    """One row: total_orders, active_restaurants, top_dish, kitchen_status."""
    food = food_trends.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_orders"),
                           I._top_food_struct().alias("top_food"))
    status = I.kitchen_status(restaurant_load, threshold)
    active = active_restaurants(restaurant_load)
    return I.one_row(food, active, status).select(
        "total_orders", "active_restaurants",
        F.upper(F.col("top_food.food_item")).alias("top_dish"),
        F.col("status").alias("kitchen_status"))
