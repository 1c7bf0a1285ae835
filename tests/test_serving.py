"""Exactly-once updates of the serving tables, in batch and across stream restarts."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderpulse.operators import cleansing, insights
from orderpulse.plans import history, stored, upserts
from orderpulse.sinks import serving as S
from orderpulse.sinks.snapshots import SnapshotTable
from orderpulse.sources import tables


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_applying_the_same_messages_twice_adds_nothing(spark, odd, scratch_dir):
    store = upserts.fold_messages(spark, odd, S.ALL_TABLES, store_path=f"{scratch_dir}/store")
    first = {name: _rows(store.table(name)) for name in S.ALL_TABLES}
    store.apply(tables.order_messages(spark, odd))
    assert {name: _rows(store.table(name)) for name in S.ALL_TABLES} == first


def test_two_partial_batches_equal_one_full_batch(spark, sf0001, scratch_dir):
    messages = tables.order_messages(spark, sf0001)
    cut = messages.agg(F.percentile_approx("msg_offset", 0.5)).collect()[0][0]
    once = upserts.fold_messages(spark, sf0001, S.COUNT_TABLES, store_path=f"{scratch_dir}/once")
    twice = S.ServingStore(spark, f"{scratch_dir}/twice", tables=S.COUNT_TABLES)
    twice.seed({S.FOOD_TRENDS: tables.stored_food_trends(spark, sf0001),
                S.RESTAURANT_LOAD: tables.stored_restaurant_load(spark, sf0001),
                S.CITY_DEMAND: tables.stored_city_demand(spark, sf0001)})
    twice.apply(messages.where(F.col("msg_offset") <= cut))
    twice.apply(messages)
    for name in S.COUNT_TABLES:
        assert _rows(twice.table(name)) == _rows(once.table(name))


def test_late_messages_count_once(spark, scratch_dir):
    # Messages made up for the test; the later offsets arrive first.
    messages = spark.range(10).select(
        "id", F.col("id").alias("seq"), F.lit(3).alias("topic_partition"), F.col("id").alias("msg_offset"),
        F.lit('{"food_item":"tea","restaurant_id":1}').alias("value"))
    store = S.ServingStore(spark, f"{scratch_dir}/late", tables=(S.FOOD_TRENDS, S.LATEST_ORDERS))
    for part, total in (("id >= 5", 5), ("id < 5", 10), ("id >= 5", 10), ("id < 5", 10), ("id = 7", 10)):
        store.apply(messages.where(part))
        assert _rows(store.table(S.FOOD_TRENDS)) == [("tea", total)]
    assert _rows(store.applied.read()) == [(3, 0, 0, 9)]


def test_snapshots_survive_replays_and_expire(spark, scratch_dir):
    table = SnapshotTable(spark, f"{scratch_dir}/table", StructType.fromDDL("k bigint, v bigint"), ["k"], kept_for=0)

    def batch(i):
        # One key is null.
        return spark.range(3).select(F.nullif(F.col("id") + i % 5, F.lit(3)).alias("k"), F.lit(i).cast("bigint").alias("v"))

    expected = {}
    for i in range(8):
        table.upsert(i, batch(i))
        if i in (0, 5):
            table.upsert(i, batch(i))
        expected.update({None if k + i % 5 == 3 else k + i % 5: i for k in range(3)})
        assert dict(_rows(table.read())) == expected
    assert table.batches() == [6, 7]
    # What another run wrote is left alone.
    again = SnapshotTable(spark, table.path, table.schema, ["k"], kept_for=0)
    for i in range(8, 12):
        again.upsert(i, batch(i))
    assert again.batches() == [6, 7, 10, 11]


def _in_parts(folder: str, inbox: str, parts: int):
    """Put the messages of ``folder`` into ``inbox`` part by part, in order of arrival; yields after each."""
    source = pq.read_table(os.path.join(folder, "order_messages.parquet")).sort_by("seq")
    os.makedirs(inbox)
    size = -(-len(source) // parts)
    for i in range(parts):
        pq.write_table(source.slice(i * size, size), f"{inbox}/.part-{i}")
        os.utime(f"{inbox}/.part-{i}", (1_780_000_000 + 60 * i,) * 2)
        os.rename(f"{inbox}/.part-{i}", f"{inbox}/part-{i}.parquet")
        yield i


def test_named_tables_keep_their_rows_and_history_becomes_messages(spark, sf0001, odd):
    first = _rows(stored.publish_serving_tables(spark, sf0001))
    assert _rows(stored.publish_serving_tables(spark, odd)) == first
    assert len(first) == sum(t(spark, sf0001).count() for t in upserts._STORED.values())
    messages = history.publish_history(spark, odd).select(F.expr("uuid()").alias("seq"), "value")
    accepted = cleansing.clean_orders(messages).select("food_item", "restaurant_id", "location")
    expected = history.history_clean_orders(spark, odd).select("food_item", "restaurant_id", "location")
    assert _rows(accepted) == _rows(expected)
