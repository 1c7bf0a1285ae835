"""Validation and normalization of raw messages, against a plain-Python oracle."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderpulse.operators import cleansing
from orderpulse.plans import feed
from orderpulse.sources import tables

import brute_force as B

# Hand-written messages covering each rule; (seq, raw text, expected).
EDGE_CASES = [
    (1, '{"order_id":1,"food_item":"soup","restaurant_id":3,"location":"Oslo"}', (1, "soup", 3, "Oslo")),
    (2, '{"order_id":2,"food_item":"\\t SOUP ","restaurant_id":3,"location":" oslo\\n"}', (2, "soup", 3, "oslo")),
    (3, '{"food_item":"Pea  Soup","restaurant_id":3}', (0, "pea  soup", 3, "unknown")),
    (4, '{"food_item":"pie","restaurant_id":" 7 "}', (0, "pie", 7, "unknown")),
    (5, '{"food_item":"pie","restaurant_id":"0"}', (0, "pie", 0, "unknown")),
    (6, '{"food_item":"pie","restaurant_id":-5.9}', (0, "pie", -5, "unknown")),
    (7, '{"food_item":"pie","restaurant_id":0.5}', (0, "pie", 0, "unknown")),
    (8, '{"food_item":"pie","restaurant_id":true}', (0, "pie", 1, "unknown")),
    (9, '{"food_item":"pie","restaurant_id":3,"location":"  "}', (0, "pie", 3, "")),
    (10, '{"order_id":1,"food_item":"cook\'s pie","restaurant_id":4}', (1, "cook's pie", 4, "unknown")),
    (11, '{"food_item":', "malformed_json"),
    (12, '[1,2]', "malformed_json"),
    (13, '{"restaurant_id":3}', "missing_required"),
    (14, '{"food_item":"","restaurant_id":3}', "missing_required"),
    (15, '{"food_item":"pie","restaurant_id":0}', "missing_required"),
    (16, '{"food_item":"pie","restaurant_id":null}', "missing_required"),
    (17, '{"food_item":[],"restaurant_id":3}', "missing_required"),
    (18, '{"food_item":42,"restaurant_id":3}', "bad_food_type"),
    (19, '{"food_item":"pie","restaurant_id":"5.9"}', "bad_restaurant_id"),
    (20, '{"order_id":null,"food_item":"pie","restaurant_id":3}', "bad_order_id"),
    (21, '{"food_item":"pie","restaurant_id":3,"location":null}', "bad_location"),
    (22, '{"food_item":"  ","restaurant_id":3}', "blank_food"),
    (23, '{"food_item":"  ","restaurant_id":"x"}', "bad_restaurant_id"),
    (24, None, "malformed_json"),
    (25, '', "malformed_json"),
    (26, '{"food_item":"pie","restaurant_id":3} trailing', "malformed_json"),
    (27, '{"food_item":"a","food_item":"B ","restaurant_id":3}', (0, "b", 3, "unknown")),
    (28, '{"food_item":"pie","restaurant_id":123456789012345678901234}', "bad_restaurant_id"),
    (29, '{"food_item":"pie","restaurant_id":{}}', "missing_required"),
    (30, '{"food_item":"pie","restaurant_id":false}', "missing_required"),
    (31, '{"food_item":"pie","restaurant_id":"123.5"}', "bad_restaurant_id"),
    (32, '{"food_item":"pie","restaurant_id":123.7,"order_id":"n/a"}', "bad_order_id"),
    (33, '{"food_item":"\\u00e7a\\u00ed","restaurant_id":2,"location":"\\u3000Castella\\u00a0"}',
     (0, "çaí", 2, "Castella")),
    (34, '{"food_item":"pie","restaurant_id":[1]}', "bad_restaurant_id"),
    (35, '{"food_item":"pie","restaurant_id":3,"location":12}', "bad_location"),
    (36, '"just a string"', "malformed_json"),
    (37, 'null', "malformed_json"),
    (38, '{"food_item":"pie","restaurant_id":"-7","order_id":123.0}', (123, "pie", -7, "unknown")),
]


def _lines(spark, rows):
    return spark.createDataFrame([(s, v) for s, v, _ in rows], "seq bigint, value string")


def test_edge_cases(spark):
    checked = cleansing.validated(_lines(spark, EDGE_CASES)).collect()
    got = {r.seq: (r.reason if r.reason else (r.order_id, r.food_item, r.restaurant_id, r.location))
           for r in checked}
    expected = {s: e for s, _, e in EDGE_CASES}
    assert got == expected


def test_edge_cases_match_plain_python():
    for seq, text, expected in EDGE_CASES:
        reason, fields = B.check(text)
        assert (reason or fields) == expected, seq


def _oracle(folder):
    frame = pq.read_table(os.path.join(folder, "order_messages.parquet"), columns=["seq", "value"]).to_pandas()
    rows = []
    for seq, value in zip(frame["seq"], frame["value"]):
        reason, fields = B.check(value)
        rows.append((int(seq), reason, *(fields or (None,) * 4)))
    return pd.DataFrame(rows, columns=["seq", "reason", "order_id", "food_item", "restaurant_id", "location"])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feed_matches_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = _oracle(folder).sort_values("seq").reset_index(drop=True)
    got = (cleansing.validated(tables.raw_lines(spark, folder))
           .select("seq", "reason", "order_id", "food_item", "restaurant_id", "location")
           .toPandas().sort_values("seq").reset_index(drop=True))
    assert len(got) == len(expected)
    assert (got["reason"].fillna("") == expected["reason"].fillna("")).all()
    ok = expected["reason"].isna()
    for col in ("order_id", "food_item", "restaurant_id", "location"):
        assert (got.loc[ok, col].astype(object).values == expected.loc[ok, col].astype(object).values).all(), col


def test_every_message_is_clean_or_rejected(spark, sf001):
    lines = tables.raw_lines(spark, sf001)
    clean = feed.clean_orders(spark, sf001)
    rejects = feed.rejected_orders(spark, sf001)
    assert clean.count() + rejects.count() == lines.count()
    assert clean.join(rejects, "seq").count() == 0
    assert rejects.where(F.col("reason").isNull()).count() == 0


def test_message_is_parsed_once(spark, sf001):
    plan = cleansing.clean_orders(tables.raw_lines(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1


def test_no_python_in_cleansing_plan(spark, sf001):
    plan = cleansing.clean_orders(tables.raw_lines(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_normalize_food_laws(spark):
    rows = [(1, '{"food_item":"Soup","restaurant_id":1}'), (2, '{"food_item":" SOUP\\t","restaurant_id":1}'),
            (3, '{"food_item":"   ","restaurant_id":1}'), (4, '{"food_item":7,"restaurant_id":1}')]
    out = {r.raw_food: r.food_item for r in cleansing.normalize_food(
        spark.createDataFrame(rows, "seq bigint, value string")).collect()}
    assert out == {"Soup": "soup", " SOUP\t": "soup", "   ": None}


def test_decode_is_strict(spark):
    rows = [(1, '{"order_id":5,"user_id":"7","food_item":" Pie ","restaurant_id":5.0,'
                '"location":"Oslo","timestamp":"2026-05-01 10:00:00"}'),
            (2, 'nonsense'),
            (3, '{"order_id":1e2,"timestamp":"2026-05-01T10:00:00"}')]
    out = {r.seq: r for r in cleansing.decode_orders(spark.createDataFrame(rows, "seq bigint, value string")).collect()}
    assert out[1].order_id == 5 and out[1].user_id is None and out[1].food_item == " Pie "
    assert out[1].restaurant_id is None and str(out[1].event_time) == "2026-05-01 10:00:00"
    assert out[2].is_object is False and out[2].food_item is None
    assert out[3].order_id is None and out[3].event_time is None


def test_required_fields_filter_truthiness(spark):
    rows = [(1, '{"food_item":" ","restaurant_id":"0"}'), (2, '{"food_item":"a","restaurant_id":0.5}'),
            (3, '{"food_item":"a","restaurant_id":0.0}'), (4, '{"food_item":[0],"restaurant_id":1}'),
            (5, '{"food_item":{},"restaurant_id":1}'), (6, '[]')]
    kept = {r.seq for r in cleansing.required_fields_filter(
        spark.createDataFrame(rows, "seq bigint, value string")).collect()}
    assert kept == {1, 2, 4}
