"""Daily demand forecasts per dish and per city and dish.

Orders are counted per calendar day and key.  For each key a least-squares
line is fitted to its daily counts over the whole observed calendar, days
without orders counting as zero, and extended ``horizon`` days past the
last observed day (never below zero).

The fit needs only five sums per key.  Days with no orders add nothing to
the sums over orders, and the sums over days (number of days, sum of day
numbers and of their squares) are the same closed forms for every key, so
no key is ever expanded to a dense calendar and one hot dish costs no more
than any other: every step is a partial-then-final hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOOD = "food"
CITY_FOOD = "city_food"
DEFAULT_HORIZON = 7

FORECAST_COLUMNS = ("level", "location", "food_item", "forecast_date", "horizon",
                    "forecast_count", "fitted_days", "mean_daily")


def daily_counts(orders: DataFrame, day: Column) -> DataFrame:
    """(level, location, food_item, day, orders) for both levels; rows without a day are skipped.

    Orders are grouped once, per day, city and dish; the per-dish counts are
    summed from those small groups, so the orders are shuffled only once.
    """
    dated = orders.select(day.alias("day"), "location", "food_item").where(F.col("day").isNotNull())
    city = dated.groupBy("day", "location", "food_item").agg(F.count(F.lit(1)).alias("orders"))
    food = city.groupBy("day", "food_item").agg(F.sum("orders").alias("orders")).select(
        F.lit(FOOD).alias("level"), F.lit(None).cast("string").alias("location"),
        "food_item", "day", "orders")
    return food.unionByName(city.select(F.lit(CITY_FOOD).alias("level"), "location", "food_item",
                                        "day", "orders"))


def fit_lines(daily: DataFrame) -> DataFrame:
    """Per key: intercept and slope of the daily count over day number, plus the calendar."""
    calendar = daily.select(F.struct(F.min("day").alias("first_day"), F.max("day").alias("last_day")))
    span = calendar.scalar()
    with_t = daily.select("*", span.first_day.alias("first_day"), span.last_day.alias("last_day")) \
        .withColumn("t", F.datediff("day", "first_day").cast("double"))
    sums = with_t.groupBy("level", "location", "food_item", "first_day", "last_day").agg(
        F.sum(F.col("orders").cast("double")).alias("sy"),
        F.sum(F.col("t") * F.col("orders")).alias("sty"))
    n = (F.datediff("last_day", "first_day") + 1).cast("double")
    st = n * (n - 1) / 2.0
    stt = (n - 1) * n * (2 * n - 1) / 6.0
    denom = n * stt - st * st
    slope = F.when(denom > 0, (n * F.col("sty") - st * F.col("sy")) / denom).otherwise(F.lit(0.0))
    return sums.select(
        "level", "location", "food_item", "last_day",
        n.cast("bigint").alias("fitted_days"),
        (F.col("sy") / n).alias("mean_daily"),
        slope.alias("slope"),
        ((F.col("sy") - slope * st) / n).alias("intercept"))


def forecast(daily: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Expected orders on each of the ``horizon`` days after the last observed day."""
    lines = fit_lines(daily)
    steps = lines.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    t = (F.col("fitted_days") - 1 + F.col("horizon")).cast("double")
    return steps.select(
        "level", "location", "food_item",
        F.date_add("last_day", F.col("horizon")).alias("forecast_date"),
        F.col("horizon").cast("int").alias("horizon"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * t).alias("forecast_count"),
        "fitted_days", "mean_daily")


def dated_orders(feed_orders: DataFrame, history_orders: DataFrame) -> DataFrame:
    """(location, food_item, _day): feed orders dated by arrival, export orders by order time."""
    feed = feed_orders.select("location", "food_item", F.to_date("arrived_at").alias("_day"))
    hist = history_orders.select("location", "food_item", F.to_date("ordered_at").alias("_day"))
    return feed.unionByName(hist)


def demand_forecast(feed_orders: DataFrame, history_orders: DataFrame,
                    horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Forecast from clean feed orders (dated by arrival) and the cleaned export (by order time).

    ``feed_orders`` has location, food_item and arrived_at; ``history_orders``
    has location, food_item and ordered_at.
    """
    both = dated_orders(feed_orders, history_orders)
    return forecast(daily_counts(both, F.col("_day")), horizon)
