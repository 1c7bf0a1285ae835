"""Reading corpus tables and keeping intermediate results where every executor can reach them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.session import stored


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Tells rows with the same id apart by their texts."""
    return F.xxhash64(id_column, text_column)


def without_dropped(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The documents that ``decisions`` (doc_id, row_key, kept) keeps, each in one row.

    Texts that share an id are decided each for itself.  Of rows that repeat
    an id and its text, one stays.  All columns stay as they are.
    """
    decided = stored(decisions.groupBy(F.col("doc_id").alias("id"), F.col("row_key").alias("key"))
                     .agg(F.max("kept").alias("kept"), F.count("*").alias("rows")).where("not kept or rows > 1"), "decisions")
    gone, again = decided.where("not kept"), decided.where("kept")

    def matching(there: DataFrame, how: str, rows: DataFrame) -> DataFrame:
        return rows.join(there, rows["doc_id"].eqNullSafe(there["id"])
                         & (F.xxhash64(rows["doc_id"], rows["text"]) == there["key"]), how)

    if again.isEmpty():
        return matching(gone, "left_anti", docs)
    return matching(decided, "left_anti", docs).unionByName(
        matching(again, "left_semi", docs).dropDuplicates(["doc_id", "text"]))
