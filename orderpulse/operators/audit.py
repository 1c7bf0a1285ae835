"""Ingest checks: outcome counts, reconciliation and resent messages.

Resends are found by the SHA-256 digest of a message's text, so shuffles carry
32 bytes per message and never the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.operators.cleansing import REASONS
from orderpulse.operators.insights import one_row
from orderpulse.session import stored

ACCEPTED = "accepted"
OUTCOMES = (ACCEPTED, *REASONS)


def outcome_counts(validated: DataFrame) -> DataFrame:
    """(outcome, messages, share) for every outcome, zeros included."""
    spark = validated.sparkSession
    outcome = F.coalesce(F.col("reason"), F.lit(ACCEPTED))
    counts = validated.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("_n"))
    names = spark.createDataFrame([(o, i) for i, o in enumerate(OUTCOMES)], "outcome string, _i int")
    full = names.join(counts, "outcome", "left").select(
        "outcome", "_i", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("messages"))
    # One row per outcome (eight in all), so a window over the whole table is small.
    total = F.sum("messages").over(Window.partitionBy())
    return full.select(
        "outcome", "messages",
        F.when(total > 0, F.col("messages") / total).otherwise(F.lit(0.0)).cast("double").alias("share"))


def repeated_messages(lines: DataFrame) -> DataFrame:
    """(seq, first_seq) for each line whose exact text appeared at a smaller seq."""
    digests = lines.where(F.col("value").isNotNull()).select(
        "seq", F.unhex(F.sha2("value", 256)).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("_n"))
    # Written first, so that a text which is resent over and over can be split in the join.
    first = stored(first.where("_n > 1").drop("_n"), "resent")
    return (digests.join(first, "digest").where(F.col("seq") > F.col("first_seq"))
            .select("seq", "first_seq"))


def ingest_reconciliation(lines: DataFrame, validated: DataFrame) -> DataFrame:
    """One row: messages, accepted, rejected, null_values, resent."""
    counts = validated.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("value").isNull()).alias("null_values"))
    resent = repeated_messages(lines).agg(F.count(F.lit(1)).alias("resent"))
    return one_row(counts, resent).select(
        *[F.col(c).cast("bigint") for c in ("messages", "accepted", "rejected", "null_values", "resent")])


def reject_rate_by_partition(validated: DataFrame) -> DataFrame:
    """(topic_partition, accepted, rejected, reject_rate): a producer that sends bad messages stands out."""
    counts = validated.groupBy("topic_partition").agg(
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    return counts.withColumn("reject_rate", F.col("rejected") / (F.col("accepted") + F.col("rejected")))


def arrival_lag(decoded: DataFrame) -> DataFrame:
    """Per topic partition how many whole seconds after their own timestamp messages arrive.

    ``decoded`` has topic_partition, arrived_at and event_time.  The
    percentiles are exact and are lags that occur; messages without a
    timestamp are counted as untimed.
    """
    # The difference of two wall-clock times, which no time zone shifts.
    lag = F.floor(F.expr("CAST(CAST(arrived_at - event_time AS INTERVAL SECOND) AS DECIMAL(20, 6))")).cast("bigint")
    share = [F.expr(f"percentile_disc({p / 100}) WITHIN GROUP (ORDER BY lag)").cast("bigint").alias(f"p{p}_lag")
             for p in (50, 95, 99)]
    return decoded.select("topic_partition", lag.alias("lag")).groupBy("topic_partition").agg(
        F.count("lag").alias("timed"), F.count_if(F.col("lag").isNull()).alias("untimed"),
        *share, F.max("lag").alias("max_lag"))


def contradicting_totals(food_trends: DataFrame, restaurant_load: DataFrame, city_demand: DataFrame) -> DataFrame:
    """(comparison, food_item, food_count, other_count) where serving tables that count the same orders differ."""
    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")

    foods = food_trends.groupBy("food_item").agg(total("count").alias("a"))
    cities = city_demand.groupBy("food_item").agg(total("count").alias("b"))
    by_food = foods.join(cities, "food_item", "full").select(
        F.lit("city_demand").alias("comparison"), "food_item", F.coalesce("a", F.lit(0)).alias("food_count"),
        F.coalesce("b", F.lit(0)).alias("other_count"))
    overall = one_row(food_trends.agg(total("count").alias("food_count")),
                      restaurant_load.agg(total("order_count").alias("other_count"))).select(
        F.lit("restaurant_load").alias("comparison"), F.lit(None).cast("string").alias("food_item"),
        "food_count", "other_count")
    return by_food.unionByName(overall).where("food_count != other_count")
