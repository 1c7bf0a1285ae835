"""Ordering helpers that stay distributed.

``running_totals`` adds up values in a total order without moving every row
into one task: rows are range-partitioned on the sort keys, each partition
adds up its own rows, and a tiny table of partition sums gives each partition
its start.  The partitioned rows are written first: range bounds come from a
sample, and two plans over the same rows may draw different ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.session import stored

_PID = "_range_part"


def running_totals(df: DataFrame, order: list[Column], totals: dict[str, Column],
                   partitions: int | None = None) -> DataFrame:
    """Add a column for each of ``totals``: the sum of its whole numbers up to and including this row.

    ``order`` should be a total order (end with a unique key) for the
    sums to be deterministic.
    """
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = stored(df.repartitionByRange(n, *order).withColumn(_PID, F.spark_partition_id()), "ranged")
    so_far = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(value).over(so_far).alias(f"_{name}") for name, value in totals.items()])
    # One row per range partition: at most ``n`` rows, so a single-task
    # window and a broadcast are bounded by the partition count, not the data.
    sums = ranged.groupBy(_PID).agg(*[F.sum(value).alias(f"_{name}") for name, value in totals.items()])
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(_PID, *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}_start")
                                 for name in totals])
    return local.join(F.broadcast(starts), _PID).select(
        *df.columns, *[(F.col(f"_{name}_start") + F.col(f"_{name}")).cast("bigint").alias(name) for name in totals])


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``, which should be a total order."""
    return running_totals(df, order, {name: F.lit(1)}, partitions)


def top_per_group(df: DataFrame, group: list[str], rank_key: Column, payload: list[str]) -> DataFrame:
    """One row per group: the payload of the row with the smallest ``rank_key``.

    Written as an aggregation so partial aggregation runs before the
    shuffle; a group with a third of all rows costs no more than any other.
    """
    best = F.min_by(F.struct(*[F.col(c) for c in payload]), rank_key).alias("_best")
    return df.groupBy(*group).agg(best).select(*group, *[F.col(f"_best.{c}").alias(c) for c in payload])
