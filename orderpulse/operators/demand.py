"""Demand counts over clean orders: per dish, per kitchen, per city and dish.

Counts are of accepted messages, not of distinct orders: a resent message or
a repeated order id counts again.  All counts are hash aggregations with
map-side partial aggregation, so a hot kitchen is absorbed before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.operators.ranking import global_position, top_per_group

FOOD = "food"
RESTAURANT = "restaurant"
CITY_FOOD = "city_food"
DIMENSIONS = (FOOD, RESTAURANT, CITY_FOOD)

# Running counts split each key's history into blocks of this many arrival
# numbers, so one hot key never has to be ordered inside a single task.
DEFAULT_SEQ_BLOCK = 1 << 22


def food_trends(clean: DataFrame) -> DataFrame:
    return clean.groupBy("food_item").agg(F.count(F.lit(1)).alias("count"))


def restaurant_load(clean: DataFrame) -> DataFrame:
    return clean.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("order_count"))


def city_demand(clean: DataFrame) -> DataFrame:
    return clean.groupBy("location", "food_item").agg(F.count(F.lit(1)).alias("count"))


def demand_by_window(orders: DataFrame, width: str = "1 minute", time_col: str = "arrived_at") -> DataFrame:
    """(window_start, window_end, food_item, count): orders per dish in fixed time windows.

    Windows are tumbling, aligned to the epoch; rows without a time are
    skipped.  The grouping key includes the window, so a hot dish is spread
    over as many groups as it has windows, and counts are partially
    aggregated before the shuffle.
    """
    timed = orders.where(F.col(time_col).isNotNull())
    counts = timed.groupBy(F.window(time_col, width).alias("w"), "food_item").agg(
        F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "food_item", "count")


def latest_orders(clean: DataFrame) -> DataFrame:
    """The clean order with the largest seq for each order id."""
    last = F.max_by(F.struct("food_item", "restaurant_id", "location"), F.col("seq")).alias("_last")
    return clean.groupBy("order_id").agg(last).select(
        "order_id", "_last.food_item", "_last.restaurant_id", "_last.location")


def long_form(food: DataFrame, load: DataFrame, city: DataFrame) -> DataFrame:
    """The three count tables as one (dimension, location, food_item, restaurant_id, count)."""
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    food = food.select(F.lit(FOOD).alias("dimension"), null_s.alias("location"), "food_item",
                       null_l.alias("restaurant_id"), "count")
    rest = load.select(F.lit(RESTAURANT).alias("dimension"), null_s.alias("location"), null_s.alias("food_item"),
                       "restaurant_id", F.col("order_count").alias("count"))
    city = city.select(F.lit(CITY_FOOD).alias("dimension"), "location", "food_item", null_l.alias("restaurant_id"),
                       "count")
    return food.unionByName(rest).unionByName(city)


def from_long_form(totals: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Dish totals, kitchen loads and city demand out of a table in long form."""
    by = F.col("dimension")
    return (totals.where(by == FOOD).select("food_item", "count"),
            totals.where(by == RESTAURANT).select("restaurant_id", F.col("count").alias("order_count")),
            totals.where(by == CITY_FOOD).select("location", "food_item", "count"))


def long_counts(clean: DataFrame) -> DataFrame:
    """The three totals of clean orders in long form."""
    return long_form(food_trends(clean), restaurant_load(clean), city_demand(clean))


def top_food_by_city(demand: DataFrame) -> DataFrame:
    """(city, top_food, count): the most ordered dish per city, ties to the lowest dish."""
    rows = demand.where(F.col("count").isNotNull())
    top = top_per_group(rows, ["location"], F.struct(-F.col("count"), F.col("food_item")),
                        ["food_item", "count"])
    return top.select(F.col("location").alias("city"), F.col("food_item").alias("top_food"), "count")


def running_count(df: DataFrame, keys: list[str], out: str, order_col: str = "seq",
                  seq_block: int = DEFAULT_SEQ_BLOCK, base: DataFrame | None = None,
                  rows: DataFrame | None = None) -> DataFrame:
    """Add ``out`` = rows with the same ``keys`` and ``order_col`` at most this row's.

    Each key's rows are cut into blocks of ``seq_block`` consecutive arrival
    numbers.  Rows are numbered within (key, block), and each block adds the
    total of the key's earlier blocks, taken from a small table of block
    sizes.  A hot key is spread over as many tasks as it has blocks.

    ``base`` (the ``keys`` plus ``_base``) holds counts from before ``df``
    started, such as the totals of earlier stream batches; they are added
    per block, so the rows themselves still meet only the block table.
    ``rows`` are the same rows as ``df`` before other columns were joined to
    them; block sizes are counted there.

    Keys are compared as one struct: that matches null keys with each other
    and lets the join use the partitioning of the window before it.
    """
    key, block = F.struct(*keys), F.floor(F.col(order_col) / F.lit(seq_block)).cast("bigint")
    local = df.withColumn("_key", key).withColumn("_block", block).withColumn(
        "_local", F.count(F.lit(1)).over(
            Window.partitionBy("_key", "_block").orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sizes = (df if rows is None else rows).groupBy(key.alias("_key"), block.alias("_block")).agg(
        F.count(F.lit(1)).alias("_size"))
    before = F.coalesce(F.sum("_size").over(Window.partitionBy("_key").orderBy("_block")
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    if base is not None:
        sizes = sizes.join(base.select(key.alias("_key"), "_base"), "_key", "left")
        before = before + F.coalesce("_base", F.lit(0))
    offsets = sizes.select("_key", "_block", before.alias("_offset"))
    return local.join(offsets, ["_key", "_block"]).select(
        *df.columns, (F.col("_offset") + F.col("_local")).cast("bigint").alias(out))


def running_counts(clean: DataFrame, seq_block: int = DEFAULT_SEQ_BLOCK,
                   prior: DataFrame | None = None) -> DataFrame:
    """Each clean order with its dish, kitchen and city-dish totals so far (itself included).

    ``prior`` is an optional long-form table of earlier totals
    (dimension, location, food_item, restaurant_id, count) to start from.
    """
    rows = clean.select("seq", "food_item", "restaurant_id", "location")

    def base(dimension: str, keys: list[str]) -> DataFrame | None:
        if prior is None:
            return None
        return prior.where(F.col("dimension") == dimension).select(*keys, F.col("count").alias("_base"))

    with_food = running_count(rows, ["food_item"], "food_count", seq_block=seq_block,
                              base=base(FOOD, ["food_item"]))
    with_rest = running_count(with_food, ["restaurant_id"], "restaurant_count", seq_block=seq_block,
                              base=base(RESTAURANT, ["restaurant_id"]), rows=rows)
    return running_count(with_rest, ["location", "food_item"], "city_food_count", seq_block=seq_block,
                         base=base(CITY_FOOD, ["location", "food_item"]), rows=rows)


def running_counts_long(running: DataFrame) -> DataFrame:
    """The output of :func:`running_counts` as three rows per order."""
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    rows = F.array(
        F.struct(F.lit(FOOD).alias("dimension"), null_s.alias("location"), F.col("food_item"),
                 null_l.alias("restaurant_id"), F.col("food_count").alias("count")),
        F.struct(F.lit(RESTAURANT).alias("dimension"), null_s.alias("location"),
                 null_s.alias("food_item"), F.col("restaurant_id"),
                 F.col("restaurant_count").alias("count")),
        F.struct(F.lit(CITY_FOOD).alias("dimension"), F.col("location"), F.col("food_item"),
                 null_l.alias("restaurant_id"), F.col("city_food_count").alias("count")),
    )
    return running.select("seq", F.inline(rows))


def kitchen_share(clean: DataFrame, hot_share: float = 0.05) -> DataFrame:
    """(restaurant_id, order_count, share, hot): each kitchen's share of all clean orders."""
    loads = restaurant_load(clean)
    # One row per kitchen is left by then; the total is one value.
    share = F.col("order_count") / loads.agg(F.sum("order_count")).scalar()
    return loads.select("restaurant_id", "order_count", share.alias("share"), (share > hot_share).alias("hot"))


def city_totals(clean: DataFrame) -> DataFrame:
    """(city, count): clean orders per city, whatever the dish."""
    return clean.groupBy(F.col("location").alias("city")).agg(F.count(F.lit(1)).alias("count"))


def rising_dishes(validated: DataFrame, period: str = "24 hours") -> DataFrame:
    """(position, food_item, recent_count, previous_count, change): dishes by growth over the last period.

    ``validated`` has food_item, reason and arrived_at; the latest arrival,
    rejected or not, ends the recent period.
    """
    end, step = validated.agg(F.max("arrived_at")).scalar(), F.expr(f"INTERVAL {period}")
    orders = validated.where(F.col("reason").isNull() & (F.col("arrived_at") > end - step - step))
    recent = F.col("arrived_at") > end - step
    counts = orders.groupBy("food_item").agg(F.count_if(recent).alias("recent_count"),
                                             F.count_if(~recent).alias("previous_count"))
    counts = counts.withColumn("change", F.col("recent_count") - F.col("previous_count"))
    return global_position(counts, [F.desc("change"), F.asc("food_item")]).select(
        "position", "food_item", "recent_count", "previous_count", "change")
