"""Bounded samples of labelled documents to train classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Text and label (0 or 1) of at most ``most`` labelled documents, the same ones on every run.

    Labels are chosen by a hash of their id before any text is read; the
    chosen ids are few enough to be broadcast.  Rows without an id or a
    label are passed over.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label")).distinct()
              .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(most))
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
            .select("text", "label"))
