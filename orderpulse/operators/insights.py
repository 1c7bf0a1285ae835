"""Answers over the serving tables: top dish, busiest and idlest kitchen,
top dish per city, load-balancing advice and the one-row insights document.

Every answer is a global or grouped aggregation (arg-max via ``max_by`` /
``min_by`` on an explicit tie-break key), so it runs with partial
aggregation on each partition and never gathers a table into one task.
Ties go to the lowest key.  Rows whose count is null are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.text import (
    ALL_CLEAR, NO_DATA_YET, redirect_message, trend_message,
)
from orderpulse.operators.demand import top_food_by_city

DEFAULT_THRESHOLD = 50


def _top_food_struct() -> Column:
    """Dish with the highest count, ties to the lowest food_item (null when none)."""
    return F.min_by(F.struct("food_item", "count"),
                    F.when(F.col("count").isNotNull(), F.struct(-F.col("count"), F.col("food_item"))))


def _busiest_struct() -> Column:
    return F.min_by(F.struct("restaurant_id", "order_count"),
                    F.when(F.col("order_count").isNotNull(),
                           F.struct(-F.col("order_count"), F.col("restaurant_id"))))


def _idlest_struct() -> Column:
    return F.min_by(F.struct("restaurant_id", "order_count"),
                    F.when(F.col("order_count").isNotNull(),
                           F.struct(F.col("order_count"), F.col("restaurant_id"))))


def food_summary(food_trends: DataFrame) -> DataFrame:
    """One row: top (food_item, count) struct and the number of rows."""
    return food_trends.agg(_top_food_struct().alias("top_food"),
                           F.count(F.lit(1)).alias("food_rows"))


def load_summary(restaurant_load: DataFrame) -> DataFrame:
    """One row: busiest and idlest (restaurant_id, order_count) and the number of rows."""
    return restaurant_load.agg(_busiest_struct().alias("busiest"), _idlest_struct().alias("idlest"),
                               F.count(F.lit(1)).alias("restaurant_rows"))


def _advice(busiest: Column, idlest: Column, threshold: int) -> Column:
    return F.when(
        busiest.order_count > F.lit(threshold),
        F.struct(busiest.restaurant_id.alias("from"), idlest.restaurant_id.alias("to"),
                 redirect_message(busiest.restaurant_id, idlest.restaurant_id).alias("message")))


def high_demand_food(food_trends: DataFrame) -> DataFrame:
    return food_summary(food_trends).where(F.col("top_food").isNotNull()) \
        .select("top_food.food_item", "top_food.count")


def overloaded_restaurant(restaurant_load: DataFrame) -> DataFrame:
    return load_summary(restaurant_load).where(F.col("busiest").isNotNull()) \
        .select("busiest.restaurant_id", "busiest.order_count")


def underloaded_restaurant(restaurant_load: DataFrame) -> DataFrame:
    return load_summary(restaurant_load).where(F.col("idlest").isNotNull()) \
        .select("idlest.restaurant_id", "idlest.order_count")


def top_food_per_city(city_demand: DataFrame) -> DataFrame:
    """(city, top_food, count) from stored city demand; city keeps its case."""
    return top_food_by_city(city_demand)


def load_balancing(restaurant_load: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """At most one row: redirect advice when the busiest load is strictly above ``threshold``."""
    s = load_summary(restaurant_load).select(_advice(F.col("busiest"), F.col("idlest"), threshold).alias("a"))
    return s.where(F.col("a").isNotNull()).select(
        F.col("a.from").alias("from_restaurant"), F.col("a.to").alias("to_restaurant"),
        F.col("a.message").alias("message"))


def kitchen_status(restaurant_load: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Exactly one row: the redirect advice, or the all-clear line."""
    s = load_summary(restaurant_load)
    advice = _advice(F.col("busiest"), F.col("idlest"), threshold)
    return s.select(F.coalesce(advice.message, F.lit(ALL_CLEAR)).alias("status"))


def _null_of(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


def one_row(*parts: DataFrame) -> DataFrame:
    """The columns of several one-row global aggregates side by side, as one row.

    The first part is the outer query; every other part becomes a scalar
    subquery returning its row as a struct, so no join is planned.
    """
    first, rest = parts[0], parts[1:]
    subqueries = [p.select(F.struct(*p.columns)).scalar().alias(f"_part{i}") for i, p in enumerate(rest)]
    expanded = [F.col(f"_part{i}.{c}").alias(c) for i, p in enumerate(rest) for c in p.columns]
    return first.select("*", *subqueries).select(*first.columns, *expanded)


def _summaries(food_trends: DataFrame, restaurant_load: DataFrame) -> DataFrame:
    return one_row(food_summary(food_trends), load_summary(restaurant_load))


def _no_data() -> Column:
    return (F.col("food_rows") == 0) | (F.col("restaurant_rows") == 0)


def trend_prediction(food_trends: DataFrame, restaurant_load: DataFrame) -> DataFrame:
    s = _summaries(food_trends, restaurant_load)
    return s.select(F.when(_no_data() | F.col("top_food").isNull(), F.lit(NO_DATA_YET))
                    .otherwise(trend_message(F.col("top_food.food_item"))).alias("prediction"))


def insights_empty(food_trends: DataFrame, restaurant_load: DataFrame) -> DataFrame:
    """Exactly one row: whether the no-data document applies (city table ignored)."""
    return _summaries(food_trends, restaurant_load).select(_no_data().alias("no_data"))


def insights(food_trends: DataFrame, restaurant_load: DataFrame, city_demand: DataFrame,
             threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The one-row insights document.

    high_demand_food, overloaded_restaurant, city_wise_demand (one element
    per city, sorted by city), prediction and load_balancing.  When the dish
    or kitchen table is empty: nulls, an empty list and 'No data yet'.
    """
    cities = top_food_by_city(city_demand).agg(
        F.coalesce(F.sort_array(F.collect_list(F.struct("city", "top_food", "count"))),
                   F.array().cast("array<struct<city:string,top_food:string,count:bigint>>"))
        .alias("cities"))
    s = one_row(food_summary(food_trends), load_summary(restaurant_load), cities)
    empty = _no_data()
    return s.select(
        F.when(empty, _null_of("struct<food_item:string,count:bigint>"))
         .otherwise(F.col("top_food")).alias("high_demand_food"),
        F.when(empty, _null_of("struct<restaurant_id:bigint,order_count:bigint>"))
         .otherwise(F.col("busiest")).alias("overloaded_restaurant"),
        F.when(empty, F.array().cast("array<struct<city:string,top_food:string,count:bigint>>"))
         .otherwise(F.col("cities")).alias("city_wise_demand"),
        F.when(empty | F.col("top_food").isNull(), F.lit(NO_DATA_YET))
         .otherwise(trend_message(F.col("top_food.food_item"))).alias("prediction"),
        F.when(empty, _null_of("struct<from:bigint,to:bigint,message:string>"))
         .otherwise(_advice(F.col("busiest"), F.col("idlest"), threshold)).alias("load_balancing"),
    )


def insights_json(document: DataFrame) -> DataFrame:
    """The document as JSON text, null members written as null."""
    return document.select(
        F.to_json(F.struct(*document.columns), {"ignoreNullFields": "false"}).alias("document"))
