"""Small captures of the head of the feed and the raw-dish counts over them.

The sample queries take the first ``n`` messages in arrival order and count
dish names exactly as they were sent: no case folding, no stripping, and a
JSON null dish forms its own group.  Messages that are not objects, lack the
food_item key or carry a non-string dish are skipped rather than failing the
query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.functions import json_values as J
from orderpulse.operators.cleansing import parsed_fields

SQL_SAMPLE_SIZE = 20
TREND_SAMPLE_SIZE = 30
TREND_TOP_K = 20
SAMPLE_VIEW = "order_sample"

# Count raw dish names in the sample view.
SAMPLE_FOOD_COUNTS_SQL = f"""
SELECT food_item, COUNT(*) AS count
FROM {SAMPLE_VIEW}
GROUP BY food_item
"""


def first_n_orders(lines: DataFrame, n: int = SQL_SAMPLE_SIZE) -> DataFrame:
    """The ``n`` lines with the smallest seq, unchanged.

    Each task keeps its own first ``n`` and only those meet in the final
    merge (a top-k, not a sort of the whole feed).
    """
    return lines.select("seq", "value").orderBy("seq").limit(n)


def raw_food_sample(lines: DataFrame, n: int) -> DataFrame:
    """food_item as sent, for the first ``n`` lines that carry a string or null dish."""
    head = first_n_orders(lines, n)
    p = parsed_fields(head)
    keep = p.where(F.col("is_object") & F.col("food_k").isin(J.STRING, J.NULL))
    return keep.select("seq", F.when(F.col("food_k") == J.STRING, J.as_string(F.col("food_v")))
                       .alias("food_item"))


def sample_food_counts_sql(lines: DataFrame, n: int = SQL_SAMPLE_SIZE) -> DataFrame:
    """Raw dish counts over the first ``n`` messages, computed with Spark SQL on a view."""
    spark = lines.sparkSession
    raw_food_sample(lines, n).select("food_item").createOrReplaceTempView(SAMPLE_VIEW)
    return spark.sql(SAMPLE_FOOD_COUNTS_SQL).select("food_item", F.col("count").cast("bigint"))


def sample_trending_foods(lines: DataFrame, n: int = TREND_SAMPLE_SIZE,
                          k: int = TREND_TOP_K) -> DataFrame:
    """(position, food_item, count): the top ``k`` raw dishes of the first ``n`` messages.

    The sample has at most ``n`` rows, so numbering it in one task is bounded
    by ``n``, not by the feed.
    """
    counts = raw_food_sample(lines, n).groupBy("food_item").agg(F.count(F.lit(1)).alias("count"))
    order = Window.orderBy(F.desc("count"), F.asc_nulls_last("food_item"))
    ranked = counts.withColumn("position", F.row_number().over(order).cast("bigint"))
    return ranked.where(F.col("position") <= k).select("position", "food_item", "count")
