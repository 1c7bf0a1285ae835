"""How many orders each overloaded kitchen hands to which idle one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.operators.insights import DEFAULT_THRESHOLD
from orderpulse.operators.ranking import running_totals


def redirect_plan(restaurant_load: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """(from_restaurant, to_restaurant, orders): the moves that bring kitchens to ``threshold`` orders.

    Orders above the threshold queue by kitchen, the busiest first; free
    places below it queue likewise, the idlest kitchen first, and the n-th
    order takes the n-th place.  Orders without a place have a null
    to_restaurant.  Rows without a count are ignored.

    Each kitchen covers an interval of its queue.  The starts of all
    intervals in one order, numbered per queue, name every pair of
    intervals that can overlap, so the number of pairs tried grows with the
    number of kitchens and both joins are by equal numbers.
    """
    surplus = F.col("order_count") - F.lit(threshold)
    queued = restaurant_load.where(surplus != 0).select(
        "restaurant_id", (surplus > 0).alias("gives"), F.abs(surplus).alias("amount"))
    queued = running_totals(
        queued, [F.desc("gives"), F.desc("amount"), F.asc("restaurant_id")],
        {"given": F.when(F.col("gives"), F.col("amount")).otherwise(0),
         "taken": F.when(F.col("gives"), 0).otherwise(F.col("amount"))})
    end = F.when(F.col("gives"), F.col("given")).otherwise(F.col("taken"))
    intervals = queued.select("restaurant_id", "gives", (end - F.col("amount")).alias("start"), end.alias("end"))
    numbered = running_totals(intervals, [F.asc("start"), F.asc("gives")],
                              {"giver": F.col("gives").cast("int"), "taker": (~F.col("gives")).cast("int")})

    givers = numbered.where("gives").select("giver", F.col("restaurant_id").alias("from_restaurant"),
                                            F.col("start").alias("from_start"), F.col("end").alias("from_end"))
    takers = numbered.where("not gives").select("taker", F.col("restaurant_id").alias("to_restaurant"),
                                                F.col("start").alias("to_start"), F.col("end").alias("to_end"))
    moved = F.least("from_end", "to_end") - F.greatest("from_start", "to_start")
    moves = (numbered.select("giver", "taker").join(givers, "giver").join(takers, "taker")
             .select("from_restaurant", "to_restaurant", moved.alias("orders")))
    places = F.coalesce(takers.agg(F.max("to_end")).scalar(), F.lit(0))
    left = givers.select("from_restaurant", F.lit(None).cast("bigint").alias("to_restaurant"),
                         (F.col("from_end") - F.greatest("from_start", places)).alias("orders"))
    return moves.unionByName(left).where("orders > 0")
