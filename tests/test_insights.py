"""The insights document agrees with the separate answers it combines."""

from __future__ import annotations

import json
import os

import pytest

from orderpulse.operators import insights as I
from orderpulse.plans import stored
from orderpulse.sources import tables


def _frames(spark, folder):
    return (tables.stored_food_trends(spark, folder), tables.stored_restaurant_load(spark, folder),
            tables.stored_city_demand(spark, folder))


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_document_matches_its_parts(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    food, load, city = _frames(spark, folder)
    doc = stored.insights(spark, folder).collect()
    assert len(doc) == 1
    doc = doc[0]
    empty = stored.insights_empty(spark, folder).collect()[0]["no_data"]
    if empty:
        assert doc["high_demand_food"] is None and doc["city_wise_demand"] == []
        return
    top = I.high_demand_food(food).collect()
    assert (doc["high_demand_food"] is None) == (not top)
    if top:
        assert tuple(doc["high_demand_food"]) == tuple(top[0])
    busiest = I.overloaded_restaurant(load).collect()
    assert tuple(doc["overloaded_restaurant"]) == tuple(busiest[0])
    cities = sorted(tuple(r) for r in I.top_food_per_city(city).collect())
    assert [tuple(c) for c in doc["city_wise_demand"]] == cities
    assert doc["prediction"] == stored.trend_prediction(spark, folder).collect()[0]["prediction"]
    advice = I.load_balancing(load).collect()
    if advice:
        assert doc["load_balancing"]["message"] == advice[0]["message"]
    else:
        assert doc["load_balancing"] is None


def test_no_data_document(spark):
    food = spark.createDataFrame([], "food_item string, count bigint")
    load = spark.createDataFrame([], "restaurant_id bigint, order_count bigint")
    city = spark.createDataFrame([("Oslo", "soup", 3)], "location string, food_item string, count bigint")
    doc = I.insights(food, load, city).collect()[0]
    assert doc["high_demand_food"] is None
    assert doc["overloaded_restaurant"] is None
    assert doc["city_wise_demand"] == []
    assert doc["prediction"] == "No data yet"
    assert doc["load_balancing"] is None
    text = I.insights_json(I.insights(food, load, city)).collect()[0]["document"]
    assert json.loads(text) == {"high_demand_food": None, "overloaded_restaurant": None,
                                "city_wise_demand": [], "prediction": "No data yet",
                                "load_balancing": None}


def test_advice_only_above_threshold(spark):
    load = spark.createDataFrame([(1, 50), (2, 7), (3, 7)], "restaurant_id bigint, order_count bigint")
    assert I.load_balancing(load).count() == 0
    assert I.kitchen_status(load).collect()[0]["status"].startswith("All kitchens")
    busy = spark.createDataFrame([(1, 51), (2, 7), (3, 7)], "restaurant_id bigint, order_count bigint")
    row = I.load_balancing(busy).collect()[0]
    # Ties for the idlest kitchen go to the lowest id.
    assert row["message"] == "Redirect orders from Kitchen-1 to Kitchen-2"


def test_json_keeps_every_member(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    text = stored.insights_json(spark, folder).collect()[0]["document"]
    assert set(json.loads(text)) == {"high_demand_food", "overloaded_restaurant", "city_wise_demand",
                                     "prediction", "load_balancing"}
