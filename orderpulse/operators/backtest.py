"""Forecasts for days already past, set beside what came."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_TEST_DAYS = 3
#: Days whose mean is the forecast: a week, so that every weekday counts once.
MEAN_OF_DAYS = 7


def forecast_backtest(daily: DataFrame, first_day: Column, last_day: Column,
                      test_days: int = DEFAULT_TEST_DAYS) -> DataFrame:
    """(order_date, food_item, predicted, unchanged, actual) for each test day and dish known before that day.

    ``daily`` has day, food_item and orders, one row per day and dish with
    orders.  The test days are the last ones before ``last_day``, which may be
    incomplete.  ``predicted`` is a dish's mean over the week before the test
    day, or over the days since ``first_day`` if that is less; ``unchanged``
    are its orders on the day before.  Days without orders count as zero.
    """
    # Each count plays a part on every test day from its own day on: as what came, or as what was known.
    rows = daily.select("*", F.explode(F.sequence(F.lit(1), F.lit(test_days))).alias("back")).select(
        F.date_sub(last_day, F.col("back")).alias("order_date"), "food_item", "day", "orders")
    ago = F.datediff("order_date", "day")

    def orders_where(chosen: Column) -> Column:
        return F.coalesce(F.sum(F.when(chosen, F.col("orders"))), F.lit(0))

    sums = rows.where(ago >= 0).groupBy("order_date", "food_item").agg(
        F.max(ago).alias("known_for"), orders_where(ago.between(1, MEAN_OF_DAYS)).alias("recent"),
        orders_where(ago == 1).alias("unchanged"), orders_where(ago == 0).alias("actual"))
    days = F.least(F.datediff("order_date", first_day), F.lit(MEAN_OF_DAYS))
    return sums.where(F.col("known_for") > 0).select(
        "order_date", "food_item", (F.col("recent") / days).alias("predicted"), "unchanged", "actual")
