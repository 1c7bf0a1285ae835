"""Publishing messages: what is sent, and where it goes."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException

from orderpulse.operators.encoding import message_bytes
from orderpulse.plans import history
from orderpulse.session import checkpoint_root
from orderpulse.sinks.topic import publish_stream


def test_messages_are_bytes_without_a_key(spark):
    sent = message_bytes(spark.createDataFrame([("1", '{"food_item":"crème"}')], "key string, value string"))
    assert sent.columns == ["value"] and bytes(sent.collect()[0][0]) == '{"food_item":"crème"}'.encode()


def test_history_goes_to_the_topic_if_there_is_a_server(spark, odd):
    # The session has no Kafka package, so choosing the topic shows in this error.
    with pytest.raises(AnalysisException, match="kafka"):
        history.publish_history(spark, odd, servers="broker:9092")


def test_history_goes_to_a_folder_without_a_server(spark, odd):
    pattern = f"{checkpoint_root(spark).removeprefix('file:')}/food_orders-*"
    before = set(glob.glob(pattern))
    messages = history.publish_history(spark, odd)
    folder, = set(glob.glob(pattern)) - before
    assert sorted(r[0] for r in spark.read.text(folder).collect()) == sorted(r["value"] for r in messages.collect())


def test_stream_of_messages_is_published_once_across_restarts(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/in")
    for i in range(3):
        spark.createDataFrame([(f"message {i} é",)], "value string").write.mode("append").parquet(f"{scratch_dir}/in")
        stream = spark.readStream.schema("value string").parquet(f"{scratch_dir}/in")
        publish_stream(stream, f"{scratch_dir}/checkpoint", folder=f"{scratch_dir}/out",
                       trigger={"availableNow": True}).awaitTermination()
    assert sorted(r[0] for r in spark.read.text(f"{scratch_dir}/out").collect()) == [f"message {i} é" for i in range(3)]
