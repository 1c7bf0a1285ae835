"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and decides on them:
toxic documents go, exact and near duplicates leave one document each,
sources are brought to their weights, and what is left is packed.  Every
stage's result is written to the shared checkpoint folder, so a lost executor
or a failed stage never costs the stages before it.

Documents have the columns doc_id, text, lang, source and n_chars; others are
carried along.  A null text counts as empty: it is not toxic, all empty texts
are duplicates of each other, and it fills no sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderpulse.llm.exact_dedup import exact_duplicates
from orderpulse.llm.mixing import mix, repeated, repeating_weights
from orderpulse.llm.near_dedup import near_duplicates
from orderpulse.llm.packing import pack_documents
from orderpulse.llm.tables import corpus_table, stored, without_dropped
from orderpulse.llm.tokenizers import token_count, vocabulary_file
from orderpulse.llm.toxicity import learn, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a model learned from the folder's labels."""
    return without_toxic(docs, learn(docs, corpus_table(spark, folder, "labels")))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_dropped(docs, exact_duplicates(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar texts."""
    return without_dropped(docs, near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the proportions of their sources' weights, some left out and some repeated."""
    return repeated(docs, mix(docs, repeating_weights))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack_documents(docs, token_count(docs["text"], vocabulary_file(spark)))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
