"""Jobs without a SQL statement, checked against brute force, bounds or a round trip."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from orderpulse.operators import approx, cleansing, demand, encoding, forecast
from orderpulse.operators.audit import repeated_messages
from orderpulse.operators.ranking import global_position
from orderpulse.operators.redirects import redirect_plan
from orderpulse.sources import tables

ROWS = StructType([
    StructField("seq", LongType()),
    StructField("food_item", StringType()),
    StructField("restaurant_id", LongType()),
    StructField("location", StringType()),
])


def _skewed_orders(n: int, seed: int = 7) -> list[tuple]:
    """Orders where one kitchen and one dish take a third of the rows, plus a long tail."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            food, rest = "rice", 5
        else:
            food, rest = f"dish{rnd.randint(0, 40)}", rnd.randint(1, 30)
        city = rnd.choice(["Oslo", "Lima", "Pune", None, "oslo"])
        rows.append((i * 3 + rnd.randint(0, 2), food, rest, city))
    return rows


def _brute_running(rows: list[tuple], keys: list[int]) -> dict[int, int]:
    seen: Counter = Counter()
    out = {}
    for row in sorted(rows, key=lambda r: r[0]):
        k = tuple(row[i] for i in keys)
        seen[k] += 1
        out[row[0]] = seen[k]
    return out


@pytest.mark.parametrize("block", [1, 4, 1000])
def test_running_counts_across_blocks(spark, block):
    rows = _skewed_orders(600)
    df = spark.createDataFrame(rows, ROWS).repartition(5)
    got = demand.running_counts(df.withColumn("order_id", F.lit(0).cast("bigint")), seq_block=block)
    got = {r["seq"]: (r["food_count"], r["restaurant_count"], r["city_food_count"]) for r in got.collect()}
    food, rest, city = _brute_running(rows, [1]), _brute_running(rows, [2]), _brute_running(rows, [3, 1])
    assert got == {s: (food[s], rest[s], city[s]) for s in food}


def test_running_counts_start_from_prior_totals(spark):
    rows = _skewed_orders(200, seed=3)
    df = spark.createDataFrame(rows, ROWS).withColumn("order_id", F.lit(0).cast("bigint"))
    prior = spark.createDataFrame(
        [("food", None, "rice", None, 100), ("restaurant", None, None, 5, 1000),
         ("city_food", None, "rice", None, 10)],
        "dimension string, location string, food_item string, restaurant_id bigint, count bigint")
    got = {r["seq"]: r for r in demand.running_counts(df, seq_block=16, prior=prior).collect()}
    food, rest, city = _brute_running(rows, [1]), _brute_running(rows, [2]), _brute_running(rows, [3, 1])
    for seq, f, r, loc in rows:
        assert got[seq]["food_count"] == food[seq] + (100 if f == "rice" else 0)
        assert got[seq]["restaurant_count"] == rest[seq] + (1000 if r == 5 else 0)
        # The prior city row has a null city: it matches only orders without a city.
        assert got[seq]["city_food_count"] == city[seq] + (10 if (loc is None and f == "rice") else 0)


def test_approx_food_trends_lists_heavy_dishes(spark):
    rows = _skewed_orders(3000, seed=5)
    df = spark.createDataFrame(rows, ROWS).repartition(4)
    got = {r["food_item"]: r["approx_count"]
           for r in approx.approx_food_trends(df, error_share=0.02, list_share=0.2,
                                              may_list_share=0.1).collect()}
    truth = Counter(f for _, f, _, _ in rows)
    n = len(rows)
    for food, c in truth.items():
        if c >= 0.2 * n:
            assert food in got
        if c < 0.1 * n:
            assert food not in got
    for food, e in got.items():
        assert abs(truth[food] - e) <= 0.02 * n


def test_approx_top_food_per_city_is_near_the_top(spark):
    rows = _skewed_orders(2000, seed=9)
    df = spark.createDataFrame(rows, ROWS).where(F.col("location").isNotNull()).repartition(4)
    share = 0.25
    got = {r["city"]: r["top_food"] for r in approx.approx_top_food_per_city(df, error_share=share).collect()}
    by_city: dict = defaultdict(Counter)
    for _, f, _, loc in rows:
        if loc is not None:
            by_city[loc][f] += 1
    assert set(got) == set(by_city)
    for city, counts in by_city.items():
        n = sum(counts.values())
        assert counts[got[city]] >= max(counts.values()) - n * share


def test_encode_orders_round_trip(spark, odd):
    """Encoded export rows decode to the same typed fields (time to the second), nulls included."""
    hist = tables.order_history(spark, odd)
    fields = ("order_id", "user_id", "food_item", "restaurant_id", "location")

    def key(t):
        return tuple((x is None, x if x is not None else 0) for x in t)

    expected = sorted((tuple(r[c] for c in fields)
                       + (r["ordered_at"].replace(microsecond=0) if r["ordered_at"] else None,)
                       for r in hist.collect()), key=key)
    assert expected
    lines = encoding.encode_orders(hist).select(F.monotonically_increasing_id().alias("seq"), "value")
    decoded = cleansing.decode_orders(lines).collect()
    assert all(r["is_object"] for r in decoded)
    got = sorted((tuple(r[c] for c in fields) + (r["event_time"],) for r in decoded), key=key)
    assert got == expected


def test_message_bytes_are_utf8(spark):
    df = spark.createDataFrame([("{\"food_item\":\"crème brûlée\"}",)], "value string")
    raw = encoding.message_bytes(df).collect()[0]["value"]
    assert bytes(raw).decode("utf-8") == "{\"food_item\":\"crème brûlée\"}"


def _fit(days: list[dt.date], counts: list[int], first: dt.date, last: dt.date):
    n = (last - first).days + 1
    y = np.zeros(n)
    for d, c in zip(days, counts):
        y[(d - first).days] += c
    t = np.arange(n, dtype=float)
    slope, intercept = (np.polyfit(t, y, 1) if n > 1 else (0.0, y[0]))
    return [max(0.0, intercept + slope * (n - 1 + h)) for h in range(1, 8)], y.mean()


def test_forecast_matches_least_squares_on_dense_calendar(spark):
    """Days without orders count as zero over the whole observed calendar."""
    base = dt.datetime(2024, 3, 1, 12, 0, 0)
    offsets = {"rice": [0, 0, 1, 3, 3, 3, 6, 9], "soup": [2, 2, 9], "tea": [5]}
    feed_rows, hist_rows = [], []
    for food, days in offsets.items():
        for i, d in enumerate(days):
            row = ("Oslo" if i % 2 else "Lima", food, base + dt.timedelta(days=d))
            (feed_rows if i % 3 else hist_rows).append(row)
    feed = spark.createDataFrame(feed_rows, "location string, food_item string, arrived_at timestamp_ntz")
    hist = spark.createDataFrame(hist_rows, "location string, food_item string, ordered_at timestamp_ntz")
    got = forecast.demand_forecast(feed, hist).collect()
    first, last = base.date(), (base + dt.timedelta(days=9)).date()
    all_rows = feed_rows + hist_rows
    for level in ("food", "city_food"):
        keys = {(None if level == "food" else loc, food) for loc, food, _ in all_rows}
        for loc, food in keys:
            mine = [r for r in got if r["level"] == level and r["location"] == loc and r["food_item"] == food]
            days = [ts.date() for l2, f2, ts in all_rows if f2 == food and (loc is None or l2 == loc)]
            want, mean = _fit(days, [1] * len(days), first, last)
            mine.sort(key=lambda r: r["horizon"])
            assert [r["horizon"] for r in mine] == list(range(1, 8))
            assert [r["forecast_date"] for r in mine] == [last + dt.timedelta(days=h) for h in range(1, 8)]
            assert np.allclose([r["forecast_count"] for r in mine], want)
            assert all(r["fitted_days"] == 10 for r in mine)
            assert np.isclose(mine[0]["mean_daily"], mean)


def test_approx_answers_stay_within_bounds_for_thousands_of_dishes(spark):
    # One city takes most orders; its dishes are far more than a sketch tracks.
    df = spark.range(200_000).select(
        F.when(F.col("id") % 10 < 7, F.lit("Hot")).otherwise(F.concat(F.lit("c"), F.col("id") % 5)).alias("location"),
        F.when(F.col("id") % 33 == 0, F.lit("soup")).otherwise(F.concat(F.lit("d"), F.hash("id") % 9_000))
        .alias("food_item")).repartition(7).cache()
    truth = {(r["location"], r["food_item"]): r["count"] for r in df.groupBy("location", "food_item").count().collect()}
    cities = Counter()
    for (city, _), n in truth.items():
        cities[city] += n
    found = approx.approx_top_food_per_city(df).collect()
    assert {r["city"] for r in found} == set(cities)
    for r in found:
        most = max(n for (city, _), n in truth.items() if city == r["city"])
        exact = truth[r["city"], r["top_food"]]
        assert exact >= most - 0.01 * cities[r["city"]] and abs(r["approx_count"] - exact) <= 0.01 * cities[r["city"]]
    soups = sum(n for (_, food), n in truth.items() if food == "soup")
    trends = {r["food_item"]: r["approx_count"] for r in approx.approx_food_trends(df).collect()}
    assert set(trends) == {"soup"} and abs(trends["soup"] - soups) <= 200
    assert "Python" not in approx.approx_food_trends(df)._jdf.queryExecution().executedPlan().toString()


def test_positions_have_no_gaps_or_repeats(spark, scratch_dir):
    cities = spark.range(20_000).select(F.sha1(F.col("id").cast("string")).alias("city"), (F.col("id") % 97).alias("count"))
    for adaptive in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        try:
            placed = global_position(cities, [F.desc("count"), F.col("city")], partitions=16)
            placed.write.mode("overwrite").parquet(f"{scratch_dir}/placed")
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", "true")
        rows = spark.read.parquet(f"{scratch_dir}/placed").orderBy("position").collect()
        assert [r["position"] for r in rows] == list(range(1, 20_001))
        assert [(-r["count"], r["city"]) for r in rows] == sorted((-r["count"], r["city"]) for r in rows)


def test_text_after_the_object_is_rejected(spark):
    # Messages made up for the test, with something behind a complete object.
    good = '{"food_item":"tea","restaurant_id":1}'
    bad = [good + " {}", good + "}", good + good, good + "," + good, good + "] [" + good, good + " x", "[" + good + "]"]
    lines = spark.createDataFrame(list(enumerate([good, f" {good}\n", *bad])), "seq bigint, value string")
    reasons = {r["seq"]: r["reason"] for r in cleansing.validated(lines).collect()}
    assert [reasons[i] for i in range(len(reasons))] == [None, None] + ["malformed_json"] * len(bad)


def test_wall_clock_times_survive_any_session_time_zone(spark):
    # 02:30 does not exist in this zone on that day.
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        orders = spark.sql("""SELECT 1L AS order_id, 2L AS user_id, 'tea' AS food_item, 3L AS restaurant_id, 'X' AS location,
                              TIMESTAMP_NTZ'2026-03-29 02:30:00' AS ordered_at""")
        message = encoding.encode_orders(orders).select(F.lit(1).cast("bigint").alias("seq"), "value")
        assert '"timestamp":"2026-03-29 02:30:00"' in message.first()["value"]
        assert str(cleansing.decode_orders(message).first()["event_time"]) == "2026-03-29 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_running_counts_join_three_block_tables_and_resends_move_no_text(spark, sf0001):
    lines = tables.raw_lines(spark, sf0001)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = demand.running_counts(spark.createDataFrame([], ROWS).withColumn("order_id", F.lit(0)))
        assert plan._jdf.queryExecution().executedPlan().toString().count("Join ") <= 3
        plan = repeated_messages(lines)._jdf.queryExecution().executedPlan().toString()
        above_scan = plan[:plan.index("sha2(")]
        assert "value#" not in above_scan
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("loads", [
    [(1, 9), (2, 9), (3, 0), (4, 5), (5, None), (6, 2), (7, 2), (8, 6)],
    [(1, 20), (2, 7), (3, 4), (4, 3)],
    [(1, 8)], [(1, 2)], []])
def test_redirect_plan_moves_one_order_to_one_place(spark, loads):
    got = redirect_plan(spark.createDataFrame(loads, "restaurant_id bigint, order_count bigint"), threshold=5)
    known = [(k, n) for k, n in loads if n is not None]
    excess = [k for k, n in sorted(known, key=lambda x: (-x[1], x[0])) for _ in range(n - 5)]
    places = [k for k, n in sorted(known, key=lambda x: (x[1], x[0])) for _ in range(5 - n)]
    places += [None] * (len(excess) - len(places))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len({r[:2] for r in rows})
    assert {r[:2]: r[2] for r in rows} == Counter(zip(excess, places))
