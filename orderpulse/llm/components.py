"""Connected groups of a large graph, by repeated minimum labels over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.tables import stored


def connected(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns a, b) with the smallest node it can reach.

    Returns (node, root).  Each round hangs the neighbours of a node under
    the smallest of them (first the larger ones, then the rest), which turns
    every group into a star within about log(n) rounds.  A hub with very
    many links is aggregated before the shuffle, and its neighbours are
    joined back rather than listed in one row; the aggregate is written
    first, so that Spark can split the hub's rows in the join.  Rounds go through stored
    tables, so the plan stays short and survives lost executors.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = stored(both.groupBy("a").agg(F.min("b").alias("least"))
                        .select("a", F.least("a", "least").alias("root")), "lowest")
        wide = (both.join(lowest, "a").where("b > a")
                .select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b").distinct())
        wide = stored(wide, "links")
        lowest = stored(wide.groupBy("a").agg(F.min("b").alias("root")), "lowest")
        narrow = stored(wide.join(lowest, "a").select(F.when(F.col("b") == F.col("root"), F.col("a"))
                                                      .otherwise(F.col("b")).alias("a"), F.col("root").alias("b"))
                        .where("a != b").distinct(), "links")
        # A star forest: every node hangs under one root, and no root hangs under another.
        unfinished = narrow.groupBy("a").count().where("count > 1").select("a").unionByName(
            narrow.select("a").join(narrow.select(F.col("b").alias("a")), "a", "left_semi"))
        edges = narrow
        if unfinished.isEmpty():
            break
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
