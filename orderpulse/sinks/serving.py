"""The serving tables and the batch job that folds order messages into them.

Four tables hold running totals and the latest row per order:

    food_trends      food_item            -> count
    restaurant_load  restaurant_id        -> order_count
    city_demand      location, food_item  -> count
    latest_orders    order_id             -> food_item, restaurant_id, location, seq

Each batch joins the tables' last snapshots with its own totals and writes the
next ones.  Applying a batch of messages counts each message at most once, in whatever
order messages arrive.  The store keeps, per topic partition, the ranges of
offsets it has applied; only messages outside of them are new.  Offsets
mostly follow each other, so the ranges are few.  The log of ranges is
written last: it is the commit marker of a batch.  A batch that fails
half-way is redone under the same id and overwrites its own partial output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from orderpulse import schemas
from orderpulse.operators import cleansing, demand
from orderpulse.sinks.snapshots import SnapshotTable, finished_batches

FOOD_TRENDS = "food_trends"
RESTAURANT_LOAD = "restaurant_load"
CITY_DEMAND = "city_demand"
LATEST_ORDERS = "latest_orders"
COUNT_TABLES = (FOOD_TRENDS, RESTAURANT_LOAD, CITY_DEMAND)
ALL_TABLES = (*COUNT_TABLES, LATEST_ORDERS)

LATEST_WITH_SEQ = StructType(list(schemas.LATEST_ORDERS.fields) + [StructField("seq", LongType(), True)])

APPLIED = StructType([StructField("topic_partition", IntegerType(), True),
                      StructField("chunk", LongType(), True),
                      StructField("first_offset", LongType(), True),
                      StructField("last_offset", LongType(), True)])
# Ranges end at multiples of this, so that one busy topic partition is looked up in many tasks.
OFFSET_CHUNK = 1 << 20

LANDED = StructType([
    StructField("seq", LongType(), True),
    StructField("value", StringType(), True),
    StructField("reason", StringType(), True),
    StructField("order_id", LongType(), True),
    StructField("food_item", StringType(), True),
    StructField("restaurant_id", LongType(), True),
    StructField("location", StringType(), True),
])

# The store also keeps where each message came from.
APPLIED_ROWS = StructType([StructField("topic_partition", IntegerType(), True),
                           StructField("msg_offset", LongType(), True), *LANDED.fields])

TABLE_LAYOUT = {
    FOOD_TRENDS: (schemas.FOOD_TRENDS, ["food_item"], "count"),
    RESTAURANT_LOAD: (schemas.RESTAURANT_LOAD, ["restaurant_id"], "order_count"),
    CITY_DEMAND: (schemas.CITY_DEMAND, ["location", "food_item"], "count"),
    LATEST_ORDERS: (LATEST_WITH_SEQ, ["order_id"], None),
}

COUNTERS = {
    FOOD_TRENDS: demand.food_trends,
    RESTAURANT_LOAD: demand.restaurant_load,
    CITY_DEMAND: demand.city_demand,
}


def add_counts(old: DataFrame, delta: DataFrame, keys: list[str], count: str) -> DataFrame:
    """The table ``old`` with the counts of ``delta`` added (a stored null counts as 0)."""
    return (old.select(*keys, count).unionByName(delta.select(*keys, count)).groupBy(*keys)
            .agg(F.sum(F.coalesce(count, F.lit(0))).alias(count)))


def newer_latest(old: DataFrame, batch_latest: DataFrame) -> DataFrame:
    """The newest row per order id of both tables.

    Stored rows without a seq come from before the feed and always lose.
    """
    values = ["food_item", "restaurant_id", "location", "seq"]
    last = F.max_by(F.struct(*values), F.struct(F.col("seq").isNotNull(), "seq")).alias("_l")
    both = old.select("order_id", *values).unionByName(batch_latest.select("order_id", *values))
    return both.groupBy("order_id").agg(last).select("order_id", *[f"_l.{v}" for v in values])


def latest_with_seq(clean: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("food_item", "restaurant_id", "location", "seq"), F.col("seq")).alias("_l")
    return clean.groupBy("order_id").agg(last).select(
        "order_id", "_l.food_item", "_l.restaurant_id", "_l.location", "_l.seq")


def offset_ranges(messages: DataFrame, applied: DataFrame) -> DataFrame:
    """The ``applied`` ranges together with the offsets of ``messages``, joined where they touch."""
    chunk = F.floor(F.col("msg_offset") / OFFSET_CHUNK).cast("bigint").alias("chunk")
    offsets = messages.select("topic_partition", chunk, "msg_offset").distinct()
    place = Window.partitionBy("topic_partition", "chunk")
    new = (offsets.withColumn("_run", F.col("msg_offset") - F.row_number().over(place.orderBy("msg_offset")))
           .groupBy("topic_partition", "chunk", "_run")
           .agg(F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset")).drop("_run"))
    ordered = place.orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = (reached.isNull() | (F.col("first_offset") > reached + 1)).cast("int")
    return (new.unionByName(applied).withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(ordered))
            .groupBy("topic_partition", "chunk", "_run")
            .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"))
            .select(*APPLIED.fieldNames()))


class ServingStore:
    """The serving tables under one folder, plus the applied-offset log and landed batches."""

    def __init__(self, spark: SparkSession, path: str, tables: tuple[str, ...] = ALL_TABLES):
        self.spark = spark
        self.path = path.rstrip("/")
        self.tables = tuple(tables)
        self.snapshots = {name: SnapshotTable(spark, f"{self.path}/{name}", TABLE_LAYOUT[name][0]) for name in ALL_TABLES}
        self.applied = SnapshotTable(spark, f"{self.path}/_applied", APPLIED)
        self.landed_path = f"{self.path}/_landed"

    # -- reads ------------------------------------------------------------
    def committed(self) -> list[int]:
        return self.applied.batches()

    def next_batch(self) -> int:
        done = self.committed()
        return (max(done) + 1) if done else 0

    def table(self, name: str) -> DataFrame:
        """The table as of the last committed batch, in its serving columns."""
        rows = self.snapshots[name].read(before=self.next_batch())
        if name == LATEST_ORDERS:
            return rows.select(*schemas.LATEST_ORDERS.fieldNames())
        return rows

    def rejects(self) -> DataFrame:
        return self.landed().where(F.col("reason").isNotNull()).select("seq", "value", "reason")

    def landed(self) -> DataFrame:
        last = self.next_batch() - 1
        done = [f"{self.landed_path}/batch={n}" for n in finished_batches(self.spark, self.landed_path) if n <= last]
        return self.spark.read.schema(LANDED).parquet(*done) if done else self.spark.createDataFrame([], LANDED)

    # -- writes -----------------------------------------------------------
    def seed(self, stored: dict[str, DataFrame]) -> None:
        """Start the tables from stored copies, as batch 0.  Only an empty store can be seeded."""
        if self.committed():
            raise ValueError(f"{self.path} already holds batches")
        for name, rows in stored.items():
            if name == LATEST_ORDERS:
                rows = rows.select("*", F.lit(None).cast("bigint").alias("seq"))
            else:
                # A stored null count means nothing counted yet: start it at 0.
                _, keys, count = TABLE_LAYOUT[name]
                rows = rows.select(*keys, F.coalesce(F.col(count), F.lit(0)).cast("bigint").alias(count))
            self.snapshots[name].write(0, rows)
        self._commit(0, self.spark.createDataFrame([], APPLIED))

    def _commit(self, batch_id: int, offsets: DataFrame) -> None:
        self.applied.write(batch_id, offsets)

    def apply(self, messages: DataFrame) -> int:
        """Fold the messages not yet applied into the tables; return the batch id.

        ``messages`` has the order_messages columns.  Only offsets outside the
        applied ranges are counted.  The clean and rejected rows of the batch
        are landed once with their offsets; every table update and the new
        ranges read the landed rows, so they cover the same messages even if
        the source grows meanwhile.
        """
        batch_id = self.next_batch()
        done = self.applied.read(before=batch_id)
        ranges = done.withColumnRenamed("topic_partition", "_partition")
        fresh = messages.join(
            ranges, (F.col("topic_partition") == F.col("_partition"))
            & (F.floor(F.col("msg_offset") / OFFSET_CHUNK).cast("bigint") == F.col("chunk"))
            & F.col("msg_offset").between(F.col("first_offset"), F.col("last_offset")), "left_anti")
        checked = cleansing.validated(fresh, keep=("topic_partition", "msg_offset"))
        landed_batch = f"{self.landed_path}/batch={batch_id}"
        # The text is kept for rejects only.
        text = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
        checked.select(*[text if c == "value" else c for c in APPLIED_ROWS.fieldNames()]) \
            .write.mode("overwrite").parquet(landed_batch)
        landed = self.spark.read.schema(APPLIED_ROWS).parquet(landed_batch)
        clean = landed.where(F.col("reason").isNull()).select(*cleansing.CLEAN_COLUMNS)

        for name in self.tables:
            table = self.snapshots[name]
            old = table.read(before=batch_id)
            if name == LATEST_ORDERS:
                rows = newer_latest(old, latest_with_seq(clean))
            else:
                _, keys, count = TABLE_LAYOUT[name]
                rows = add_counts(old, COUNTERS[name](clean), keys, count)
            table.write(batch_id, rows)

        self._commit(batch_id, offset_ranges(landed, done))
        return batch_id
