"""Heavy dishes in bounded memory, with Spark's mergeable frequent-items sketch.

A sketch that tracks ``t`` items is off by at most 3.5 / t of the rows it has
seen, whatever their number.  Every task keeps one sketch per group, and only
sketches are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dish-level guarantees: every dish with at least LIST_SHARE of the orders is
# listed, none below MAY_LIST_SHARE is, and counts are off by at most ERROR_SHARE.
LIST_SHARE = 0.01
MAY_LIST_SHARE = 0.005
ERROR_SHARE = 0.001
# City-level error bound, as a share of the city's orders.
CITY_ERROR_SHARE = 0.01


def tracked_for(error_share: float) -> int:
    """Items to track so that counts are off by at most ``error_share`` of all rows."""
    return math.ceil(3.5 / error_share)


def _top_k(column: str, k: int, tracked: int) -> Column:
    return F.call_function("approx_top_k", F.col(column), F.lit(k), F.lit(tracked))


def approx_food_trends(clean: DataFrame, error_share: float = ERROR_SHARE,
                       list_share: float = LIST_SHARE,
                       may_list_share: float = MAY_LIST_SHARE) -> DataFrame:
    """(food_item, approx_count) for the heavy dishes.

    Listing the estimates at or above the midpoint of the two shares lists
    every dish at ``list_share`` and none below ``may_list_share``.
    """
    most = math.ceil(1 / may_list_share) + 1
    top = clean.agg(_top_k("food_item", most, max(most, tracked_for(error_share))).alias("top"),
                    F.count(F.lit(1)).alias("n"))
    cut = F.col("n") * ((list_share + may_list_share) / 2)
    return (top.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= cut)
            .select(F.col("t.item").alias("food_item"), F.col("t.count").cast("bigint").alias("approx_count")))


def approx_top_food_per_city(clean: DataFrame, error_share: float = CITY_ERROR_SHARE) -> DataFrame:
    """(city, top_food, approx_count): the dish with the highest estimate in each city.

    Every city with clean orders has a row.  Where the sketch names no dish,
    none is above ``error_share`` of the orders, so any dish is within the
    bound; the lowest name is given, with estimate 0.
    """
    top = _top_k("food_item", 1, tracked_for(error_share))
    best = F.get("top", F.lit(0))
    return (clean.groupBy("location").agg(top.alias("top"), F.min("food_item").alias("lowest"))
            .select(F.col("location").alias("city"),
                    F.when(best.isNull(), F.col("lowest")).otherwise(best["item"]).alias("top_food"),
                    F.coalesce(best["count"], F.lit(0)).cast("bigint").alias("approx_count")))
