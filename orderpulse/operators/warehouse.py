"""One table of distinct orders from the feed and the legacy export, and reports over it.

Orders are told apart by all of their fields.  A resent message, or an order
that both sources hold, is one order; a repeated order id with any other
difference is another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER_KEY = ("order_id", "user_id", "food_item", "restaurant_id", "location", "ordered_at")


def order_warehouse(feed: DataFrame, export: DataFrame) -> DataFrame:
    """The ORDER_KEY columns, order_date, source ('feed', 'export' or 'both') and channel of each distinct order.

    ``feed`` and ``export`` have the ORDER_KEY columns, ``export`` its channel
    too; rows may repeat.  Nulls equal each other.  Of several channels the
    lowest stays.
    """
    rows = feed.select(*ORDER_KEY, F.lit(None).cast("string").alias("channel"), F.lit(True).alias("_feed")).unionByName(
        export.select(*ORDER_KEY, "channel", F.lit(False).alias("_feed")))
    source = (F.when(F.bool_and("_feed"), "feed").when(F.bool_or("_feed"), "both").otherwise("export"))
    orders = rows.groupBy(*ORDER_KEY).agg(source.alias("source"), F.min("channel").alias("channel"))
    return orders.select(*ORDER_KEY, F.to_date("ordered_at").alias("order_date"), "source", "channel")


def customer_days(orders: DataFrame) -> DataFrame:
    """(user_id, first_date, days): the first and all distinct days on which each known customer ordered.

    A customer's array is no longer than the calendar, so a shared account
    with a great many orders stays small.
    """
    known = orders.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    return known.groupBy("user_id").agg(F.min("order_date").alias("first_date"),
                                        F.collect_set("order_date").alias("days"))


def daily_city_report(orders: DataFrame) -> DataFrame:
    """(order_date, city, orders, customers, new_customers, top_food, change) for each day and city with orders.

    A customer is new on the day of their first order, in every city where
    they order on that day.  ``change`` is against the calendar day before.
    """
    dated = orders.where(F.col("order_date").isNotNull())
    dishes = dated.groupBy("order_date", "location", "food_item").agg(F.count(F.lit(1)).alias("n"))
    totals = dishes.groupBy("order_date", "location").agg(
        F.sum("n").alias("orders"), F.min_by("food_item", F.struct(-F.col("n"), F.col("food_item"))).alias("top_food"))
    before = Window.partitionBy("location").orderBy("order_date")
    yesterday = F.when(F.lag("order_date").over(before) == F.date_sub("order_date", 1), F.lag("orders").over(before))
    totals = totals.withColumn("change", F.col("orders") - F.coalesce(yesterday, F.lit(0)))

    visits = dated.where(F.col("user_id").isNotNull()).select("order_date", "location", "user_id").distinct()
    firsts = visits.groupBy("user_id").agg(F.min("order_date").alias("first_date"))
    visitors = visits.join(firsts, "user_id").groupBy("order_date", "location").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("order_date") == F.col("first_date")).alias("new_customers"))
    return totals.join(visitors, ["order_date", "location"], "left").select(
        "order_date", F.col("location").alias("city"), "orders", F.coalesce("customers", F.lit(0)).alias("customers"),
        F.coalesce("new_customers", F.lit(0)).alias("new_customers"), "top_food", "change")


def customer_retention(orders: DataFrame) -> DataFrame:
    """(cohort_date, days_later, cohort_size, customers, retention): who comes back, by day of the first order."""
    days = customer_days(orders).select(F.col("first_date").alias("cohort_date"), F.explode("days").alias("day"))
    counts = days.groupBy("cohort_date", F.datediff("day", "cohort_date").alias("days_later")).agg(
        F.count(F.lit(1)).alias("customers"))
    # Everyone in a cohort ordered on its first day.
    size = F.max(F.when(F.col("days_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_date"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_date", "days_later", "cohort_size", "customers", (F.col("customers") / F.col("cohort_size")).alias("retention"))
