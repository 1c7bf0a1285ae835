"""When each kitchen was overloaded, and for how long.

A kitchen's load is the number of its orders that arrived within the last
``period``.  Each order therefore adds one when it arrives and takes one away
a period later, and the load is the running sum of these changes.

A hot kitchen has too many orders to put in line in one task.  Its changes are
cut into blocks of time.  Each block is put in line on its own, starting from
the sum of all earlier blocks, and stretches that cross blocks are joined last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.session import stored

DEFAULT_THRESHOLD = 50
DEFAULT_PERIOD = "24 hours"
#: Unit of time whose changes one task puts in line, as ``date_trunc`` names it.
DEFAULT_BLOCK = "hour"


def _before(value: str) -> Column:
    """Sum of ``value`` over a kitchen's earlier blocks."""
    earlier = Window.partitionBy("restaurant_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(earlier), F.lit(0))


def load_changes(orders: DataFrame, period: str = DEFAULT_PERIOD, block: str = DEFAULT_BLOCK) -> DataFrame:
    """(restaurant_id, block, at, delta): by how much a kitchen's load changes at each moment.

    ``orders`` has restaurant_id and arrived_at; rows without a time are
    skipped.  Changes at the same moment are one change.
    """
    arrived = F.col("arrived_at")
    changes = F.array(F.struct(arrived.alias("at"), F.lit(1).alias("by")),
                      F.struct((arrived + F.expr(f"INTERVAL {period}")).alias("at"), F.lit(-1).alias("by")))
    return (orders.where(arrived.isNotNull()).select("restaurant_id", F.inline(changes))
            .groupBy("restaurant_id", "at").agg(F.sum("by").alias("delta"))
            .select("restaurant_id", F.date_trunc(block, "at").cast("timestamp_ntz").alias("block"), "at", "delta"))


def overload_periods(changes: DataFrame, latest: Column, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """(restaurant_id, started_at, ended_at, peak_load): each unbroken stretch with a load above ``threshold``.

    ``changes`` is the output of :func:`load_changes`, written to a table.
    ``latest`` is the time up to which the feed is known; a stretch that lasts
    longer has no end yet.
    """
    sums = changes.groupBy("restaurant_id", "block").agg(F.sum("delta").alias("change"))
    offsets = sums.select("restaurant_id", "block", _before("change").alias("offset"))
    so_far = Window.partitionBy("restaurant_id", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    load = changes.withColumn("within", F.sum("delta").over(so_far)).join(offsets, ["restaurant_id", "block"]).select(
        "restaurant_id", "block", "at", (F.col("offset") + F.col("within")).alias("load"), "delta")
    over, was_over = F.col("load") > threshold, F.col("load") - F.col("delta") > threshold
    # Within a block, part 0 carries on the stretch that earlier blocks began; every start opens the next part.
    flagged = load.where(over | was_over).withColumn("starts", (over & ~was_over).cast("bigint"))
    parts = flagged.withColumn("part", F.sum("starts").over(so_far)).groupBy("restaurant_id", "block", "part").agg(
        F.min(F.when(F.col("starts") == 1, F.col("at"))).alias("started_at"),
        F.min(F.when(~over, F.col("at"))).alias("ended_at"), F.max("load").alias("peak_load"))
    parts = stored(parts, "overload_parts")

    starts = parts.groupBy("restaurant_id", "block").agg(F.max("part").alias("starts"))
    numbers = starts.select("restaurant_id", "block", _before("starts").alias("first"))
    stretches = parts.join(numbers, ["restaurant_id", "block"]).groupBy(
        "restaurant_id", (F.col("first") + F.col("part")).alias("stretch")).agg(
        F.min("started_at").alias("started_at"), F.min("ended_at").alias("ended_at"),
        F.max("peak_load").alias("peak_load"))
    return stretches.select("restaurant_id", "started_at",
                            F.when(F.col("ended_at") <= latest, F.col("ended_at")).alias("ended_at"), "peak_load")
