"""Publishing order messages to a topic, or to a folder where there is no broker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderpulse.operators.encoding import message_bytes
from orderpulse.session import fresh_folder

ORDER_TOPIC = "food_orders"


def publish(messages: DataFrame, servers: str | None = None, topic: str = ORDER_TOPIC) -> None:
    """Send each ``value`` as UTF-8 without a key to the brokers at ``servers`` (needs the spark-sql-kafka package).

    Without ``servers`` the messages become lines of text in a new folder
    named after the topic.
    """
    if servers:
        (message_bytes(messages).write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
    else:
        messages.select("value").write.option("compression", "none").text(fresh_folder(messages.sparkSession, topic))


def publish_stream(messages: DataFrame, checkpoint: str, servers: str | None = None, folder: str | None = None,
                   topic: str = ORDER_TOPIC, trigger: dict | None = None) -> StreamingQuery:
    """Like ``publish`` for a stream of messages, as they arrive; without ``servers`` into ``folder``.

    A topic gets each message at least once, a folder exactly once.
    """
    writer = message_bytes(messages) if servers else messages.select("value")
    writer = writer.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if servers:
        return writer.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).start()
    return writer.format("text").option("path", folder).start()
