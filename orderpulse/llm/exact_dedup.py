"""Exact deduplication by recipes of content-defined chunks.

A text is cut where its own content says so, which makes equal texts fall
into equal chunks.  Each chunk gets a 64-bit identifier, and a document is
from then on represented by its recipe, the ordered list of identifiers:
some bytes per thousand characters.  Only recipes are shuffled, never texts.

Identifiers are verified: the distinct (identifier, SHA-256) pairs of all
chunks show which identifiers stand for more than one chunk.  At 10**11
chunks a few hundred do.  A recipe that holds one of those is compared by
SHA-256 digests instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.tables import corpus_table, row_key, stored

#: What two texts may differ in and still count as equal: ASCII space, tab and line ends.
IGNORED = r"[\x20\x09-\x0D]+"

#: A chunk ends at the first punctuation mark after 1,024 characters, or after 4,096 characters.
CHUNK = r"(?s).{1024,4095}?[.,;:!?|)\]}]|.{1,4096}"


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), IGNORED, "")


def recipes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One thin row per document: length, digest of the normalised text, and its chunks' identifiers."""
    text = F.col(text_column)
    cut = docs.select(F.col(id_column).alias("doc_id"), row_key(id_column, text_column).alias("row_key"),
                      F.coalesce(F.length(text), F.lit(0)).alias("n_chars"),
                      normalised(text).alias("plain"))
    chunks = F.regexp_extract_all("plain", F.lit(CHUNK), F.lit(0))
    return cut.select(
        "doc_id", "row_key", "n_chars", F.sha2("plain", 256).alias("text_sha256"),
        F.transform(chunks, lambda c: F.struct(F.xxhash64(c).alias("id"),
                                               F.unhex(F.sha2(c, 256)).alias("digest"))).alias("chunks"))


def ambiguous_ids(recipe_rows: DataFrame) -> DataFrame:
    """Identifiers that stand for more than one distinct chunk."""
    chunk = recipe_rows.select(F.explode("chunks").alias("chunk")).select("chunk.id", "chunk.digest")
    return chunk.distinct().groupBy("id").count().where("count > 1").select("id")


def comparable(recipe_rows: DataFrame) -> DataFrame:
    """Recipes as two lists: identifiers, and digests where an identifier is ambiguous.

    The list of ambiguous identifiers is one value of a few kilobytes at
    most: n chunks share n * n / 2**65 identifiers.
    """
    unsure = ambiguous_ids(recipe_rows).agg(F.collect_list("id")).scalar()
    ids = F.col("chunks.id")
    return recipe_rows.select(
        "doc_id", "row_key", "n_chars", "text_sha256", ids.alias("ids"),
        F.when(F.arrays_overlap(ids, unsure), F.col("chunks.digest"))
        .otherwise(F.array().cast("array<binary>")).alias("digests"))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every document the one of its equals that stays.

    Returns doc_id, keep_id, group_size, kept, text_sha256 and row_key, one row
    per input row.  Texts are equal when they match after deleting ASCII white
    space; a null text counts as empty, and empty texts are equal.  The
    longest original stays, among those the one with the smallest id.  Rows
    that repeat an id with an equal text are one document and share its
    answer; a null id loses to any other.

    Groups are aggregated before the shuffle and joined back, so a group
    that holds a third of the corpus is never in one task.
    """
    rows = comparable(stored(recipes(docs, id_column, text_column), "recipes"))
    best = F.min(F.struct((-F.col("n_chars")).alias("shortness"), F.col("doc_id").isNull().alias("unnamed"),
                          F.col("doc_id").alias("keep_id"), F.col("row_key").alias("keep_key")))
    groups = (rows.groupBy("ids", "digests").agg(best.alias("best"), F.count("*").alias("group_size"))
              .select("ids", "digests", "best.keep_id", "best.keep_key", "group_size"))
    # Read back from files, the groups are shuffled by themselves, which lets Spark split a large group in the join.
    groups = stored(groups, "groups")
    return (rows.join(groups, ["ids", "digests"])
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("row_key") == F.col("keep_key"))).alias("kept"),
                    "text_sha256", "row_key"))


def duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(corpus_table(spark, folder, "documents"))
