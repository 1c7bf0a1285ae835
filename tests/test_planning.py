"""Overload, repairs, forecasts and recommendations on small made-up input, against brute force."""

from __future__ import annotations

import datetime as dt
import glob
import json
import random

import pytest
from pyspark.sql import functions as F

import brute_force
from orderpulse.operators.backtest import forecast_backtest
from orderpulse.operators.overload import load_changes, overload_periods
from orderpulse.operators.repairs import repaired_orders
from orderpulse.plans import repairs
from orderpulse.session import checkpoint_root, stored
from orderpulse.sources import tables

START = dt.datetime(2026, 5, 1)
HOUR = dt.timedelta(hours=1)


def _overloaded(times: list[dt.datetime], threshold: int, latest: dt.datetime) -> list[tuple]:
    """Stretches with more than ``threshold`` orders in the last hour, by counting at every moment of change."""
    found, started, peak = [], None, 0
    for t in sorted({*times, *(t + HOUR for t in times)}):
        load = sum(t - HOUR < other <= t for other in times)
        if load > threshold:
            started, peak = started or t, max(peak, load)
        elif started:
            found.append((started, t if t <= latest else None, peak))
            started, peak = None, 0
    return found


@pytest.mark.parametrize("block", ["minute", "hour", "month"])
def test_overload_across_blocks(spark, block):
    rnd = random.Random(3)
    # Whole ten minutes, so that orders often arrive just when others leave.
    times = {k: [START + dt.timedelta(minutes=10 * rnd.randint(0, 60)) for _ in range(150)] for k in (1, 2)}
    times[3] = [START]
    latest = max(max(t) for t in times.values())
    rows = spark.createDataFrame([(k, t) for k, ts in times.items() for t in ts] + [(3, None)],
                                 "restaurant_id bigint, arrived_at timestamp_ntz")
    changes = stored(load_changes(rows, "1 hour", block), "load_changes")
    got = overload_periods(changes, F.lit(latest).cast("timestamp_ntz"), threshold=16).collect()
    wanted = [(k, *stretch) for k, ts in times.items() for stretch in _overloaded(ts, 16, latest)]
    assert len(wanted) > 5 and any(w[2] is None for w in wanted)
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)


def _same_json(a, b) -> bool:
    """Equal values of equal types, so that 1, 1.0 and true differ."""
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same_json(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_same_json, a, b))
    return type(a) is type(b) and a == b


def _wanted_repairs(messages: dict[int, str | None]) -> dict[int, tuple]:
    """(reason, repaired members, clean fields) of each message that can be mended."""
    found = {}
    for seq, text in messages.items():
        reason, _ = brute_force.check(text)
        if reason not in ("bad_order_id", "bad_location"):
            continue
        members = json.loads(text)
        if "order_id" in members and brute_force.to_int64(brute_force.parse_object(text)["order_id"]) is None:
            del members["order_id"]
        if "location" in members and not isinstance(members["location"], str):
            del members["location"]
        refused, fields = brute_force.check(json.dumps(members))
        if refused is None:
            found[seq] = (reason, members, fields)
    return found


def _compare_repairs(rows, messages: dict[int, str | None]) -> int:
    wanted = _wanted_repairs(messages)
    assert sorted(r["seq"] for r in rows) == sorted(wanted)
    for r in rows:
        reason, members, fields = wanted[r["seq"]]
        assert r["reason"] == reason and _same_json(json.loads(r["value"]), members), r
        assert (r["order_id"], r["food_item"], r["restaurant_id"], r["location"]) == fields
    return len(wanted)


def test_repairs_of_odd_messages(spark):
    # Made-up messages, broken on purpose.
    good = '"food_item":"Ramen","restaurant_id":7'
    texts = [
        "{%s}" % good, None, "", "[]",
        '{%s,"order_id":null}' % good, '{%s,"order_id":"n/a","location":null}' % good,
        '{%s,"order_id":5,"location":{"order_id":1,"a":"}"}}' % good, '{%s,"order_id":"12","location":[1]}' % good,
        '{%s,"order_id":7.9,"location":3}' % good, '{%s,"order_id":1,"order_id":"x"}' % good,
        '{%s,"order_id":"x","order_id":1}' % good, '{"food_item":" ","restaurant_id":7,"order_id":null}',
        '{"food_item":"A","food_item":"B \\"q\\" \\u00e9\\n","restaurant_id":"7","location":false}',
        '{%s,"order_id":null,"n":123.0,"big":%s,"m":{"x":1.50,"y":[1.0,null,"1"]},"t":"12","u":"null","e":1e3,"k \\"q":true}'
        % (good, "9" * 50),
        '{"restaurant_id":7,"order_id":null}', '{"food_item":"A","restaurant_id":"x","order_id":null}',
    ]
    messages = dict(enumerate(texts))
    rows = repaired_orders(spark.createDataFrame(list(messages.items()), "seq bigint, value string")).collect()
    assert _compare_repairs(rows, messages) == 8


def test_rejects_are_sent_once(spark, odd, scratch_dir):
    pattern = f"{checkpoint_root(spark).removeprefix('file:')}/food_orders-*"

    def run() -> tuple[list, list]:
        before = set(glob.glob(pattern))
        rows = repairs.resubmit_rejects(spark, odd, ledger=f"{scratch_dir}/sent").collect()
        folder, = set(glob.glob(pattern)) - before
        return rows, sorted(r[0] for r in spark.read.schema("value string").text(folder).collect())

    rows, sent = run()
    assert _compare_repairs(rows, {r["seq"]: r["value"] for r in tables.raw_lines(spark, odd).collect()}) > 100
    assert sent == sorted(r["value"] for r in rows)
    again, sent_again = run()
    assert sorted(again) == sorted(rows) and sent_again == []


def test_forecast_knows_only_earlier_days(spark):
    day = START.date()
    known = [(day + dt.timedelta(days=i), "rice", 10 + i) for i in range(5)] + [(day, "soup", 4)]
    later = [(day + dt.timedelta(days=5), "rice", 900), (day + dt.timedelta(days=5), "new", 1)]

    def run(rows):
        daily = spark.createDataFrame(rows, "day date, food_item string, orders bigint")
        got = forecast_backtest(daily, F.lit(day), F.lit(day + dt.timedelta(days=6)), test_days=1)
        return {r["food_item"]: (r["predicted"], r["unchanged"], r["actual"]) for r in got.collect()}

    assert run(known) == {"rice": (12.0, 14, 0), "soup": (0.8, 0, 0)}
    assert run(known + later) == {"rice": (12.0, 14, 900), "soup": (0.8, 0, 0)}
