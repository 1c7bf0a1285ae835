"""The order warehouse: which orders are one, and what a second run leaves."""

from __future__ import annotations

import datetime as dt

from orderpulse.operators import warehouse as W
from orderpulse.plans import warehouse

DAY = dt.datetime(2026, 5, 1, 12)
EXPORT = ("order_id bigint, user_id bigint, food_item string, restaurant_id bigint, location string, "
          "ordered_at timestamp_ntz, channel string")


def test_orders_of_both_sources_are_one_row(spark):
    resent, other = (1, None, "rice", 5, "Oslo", DAY), (1, None, "rice", 5, "oslo", None)
    feed = spark.createDataFrame([resent, resent, other], EXPORT.rsplit(",", 1)[0])
    export = spark.createDataFrame([(*resent, "web"), (*resent, "app"), (2, *resent[1:], "web")], EXPORT)
    got = {tuple(r[:6]): tuple(r[6:]) for r in W.order_warehouse(feed, export).collect()}
    assert got == {resent: (DAY.date(), "both", "app"), other: (None, "feed", None),
                   (2, *resent[1:]): (DAY.date(), "export", "web")}


def test_second_run_leaves_the_same_rows(spark, sf0001):
    rows = sorted(map(str, warehouse.order_warehouse(spark, sf0001).collect()))
    warehouse.order_warehouse(spark, sf0001)
    table = spark.table(warehouse.WAREHOUSE_VIEW)
    order = warehouse.order_warehouse(spark, sf0001).columns
    assert dict(table.dtypes)["order_date"] == "date"
    assert sorted(map(str, table.select(*order).collect())) == rows


def test_new_customers_and_change(spark):
    one, two, four = (DAY + dt.timedelta(days=i) for i in (0, 1, 3))
    rows = [(1, "Oslo", "rice", one), (1, "Lima", "soup", one), (None, "Oslo", "soup", one), (1, "Oslo", "soup", two),
            (2, "Oslo", "rice", two), (2, "Oslo", "rice", two), (1, "Oslo", "rice", four), (3, "Oslo", "rice", None)]
    orders = spark.createDataFrame([(u, c, f, t and t.date()) for u, c, f, t in rows],
                                   "user_id bigint, location string, food_item string, order_date date")
    assert sorted(map(tuple, W.daily_city_report(orders).collect())) == [
        (one.date(), "Lima", 1, 1, 1, "soup", 1), (one.date(), "Oslo", 2, 1, 1, "rice", 2),
        (two.date(), "Oslo", 3, 2, 1, "rice", 1), (four.date(), "Oslo", 1, 1, 0, "rice", 1)]
    assert sorted(map(tuple, W.customer_retention(orders).collect())) == [
        (one.date(), 0, 1, 1, 1.0), (one.date(), 1, 1, 1, 1.0), (one.date(), 3, 1, 1, 1.0), (two.date(), 0, 1, 1, 1.0)]
