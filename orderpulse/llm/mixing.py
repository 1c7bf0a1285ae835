"""Mixing sources to target weights by balanced sampling.

Each source gets a target number of words and so an inclusion rate, the same
for all its documents.  A rate of 2.4 means two copies of every document and
a third one of a sample of 40 %.  That sample is drawn by the cube method:
the inclusion probabilities of three documents at a time are moved along the
direction that changes neither the expected number of documents nor the
expected number of words, until one of them is 0 or 1.  What remains is at
most two undecided documents per block; these go through the same again.  As
soon as a source fits into one block, it is landed: its last documents are
decided together, so that its words come closest to the target.

Sources are rows of a table too, so there may be any number of them.
"""

from __future__ import annotations

from collections.abc import Callable
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.tables import corpus_table, stored
from orderpulse.operators.ranking import global_position, running_totals

#: Documents that one task balances together.
BLOCK = 8192
#: Documents per source that are decided together in the end.
LANDING = 12
#: Copies of a document at most.
MOST_COPIES = 3


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def targets(sources: DataFrame, share: float = 1.0, most_copies: float = MOST_COPIES) -> DataFrame:
    """``sources`` (source, place, size and weight, whole numbers) with the target, the words to take from each.

    ``share`` of all words is split by weight.  No source gives more than
    ``most_copies`` times its size; what it can't give goes to the others by
    their weights.  A source without weight gives nothing.

    Sources reach their limit in the order of size to weight.  So running
    totals in that order tell for each what would be left to split if all
    before it were at their limit, and thereby whether it is at its own.
    """
    weight, limit = F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)), most_copies * F.col("size")
    ordered = running_totals(sources.where(weight > 0), [F.col("size") / F.col("weight"), F.col("place")],
                             {"sizes": F.col("size"), "weights": F.col("weight")})
    words = sources.agg(F.coalesce(F.sum("size"), F.lit(0))).scalar() * share
    weights = sources.agg(F.sum(weight)).scalar()
    left = words - most_copies * (F.col("sizes") - F.col("size"))
    full = left * F.col("weight") > limit * (weights - F.col("weights") + F.col("weight"))
    ordered = ordered.withColumn("full", full)
    open_ones = ordered.where("not full").agg(F.sum("weight")).scalar()
    spent = ordered.where("full").agg(F.coalesce(F.sum("size"), F.lit(0))).scalar() * most_copies
    found = ordered.withColumn("target", F.when(F.col("full"), limit)
                               .otherwise((words - spent) * F.col("weight") / open_ones).cast("double"))
    return found.select(*sources.columns, "target").unionByName(
        sources.where(weight <= 0).withColumn("target", F.lit(0.0)))


def balance(chances: list[float], sizes: list[float], draw: Random) -> list[float]:
    """Move inclusion probabilities to 0 or 1 and keep their sum and their sum weighted by size.

    At most two documents stay undecided.
    """
    out = list(chances)
    waiting = [i for i, p in enumerate(out) if 0 < p < 1][::-1]
    held: list[int] = []
    while True:
        while waiting and len(held) < 3:
            held.append(waiting.pop())
        if len(held) == 3:
            a, b, c = (sizes[i] for i in held)
            step = [c - b, a - c, b - a]
            if not any(step):
                step = [1.0, -1.0, 0.0]
        elif len(held) == 2 and sizes[held[0]] == sizes[held[1]]:
            step = [1.0, -1.0]
        else:
            return out
        moves = [(i, s) for i, s in zip(held, step) if s]
        up = min((1 - out[i]) / s if s > 0 else -out[i] / s for i, s in moves)
        down = min(out[i] / s if s > 0 else (out[i] - 1) / s for i, s in moves)
        # Going up with this probability keeps every document's expected inclusion.
        way = up if draw.random() * (up + down) < down else -down
        for i, s in moves:
            p = out[i] + way * s
            out[i] = 0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p
        held = [i for i in held if 0 < out[i] < 1]


def land(chances: list[float], sizes: list[float], draw: Random) -> list[float]:
    """Like ``balance``, and decide the last documents so that the words come closest to what was expected.

    Up to ``LANDING`` documents of all sizes are kept back for that.  Of
    their subsets the one with the nearest number of words is taken, among
    equals the one with the nearest number of documents.
    """
    ordered = sorted((i for i, p in enumerate(chances) if 0 < p < 1), key=lambda i: (sizes[i], i))
    back = {ordered[i * len(ordered) // LANDING] for i in range(LANDING)} if ordered else set()
    out = balance([0.0 if i in back else p for i, p in enumerate(chances)], sizes, draw)
    last = sorted(back | {i for i, p in enumerate(out) if 0 < p < 1})
    expected = np.array([chances[i] if i in back else out[i] for i in last])
    size = np.array([sizes[i] for i in last])
    subsets = np.arange(1 << len(last))[:, None] >> np.arange(len(last)) & 1
    words, documents = np.abs(subsets @ size - expected @ size), np.abs(subsets.sum(axis=1) - expected.sum())
    for i, taken in zip(last, subsets[np.lexsort((documents, words))[0]]):
        out[i] = float(taken)
    return out


def _decided(group: pd.DataFrame) -> pd.DataFrame:
    """Decide the documents of one task, block by block; a source's only block is landed."""
    group = group.sort_values(["part", "order", "doc_id", "size"], kind="stable", ignore_index=True)
    ends = [*np.flatnonzero(np.diff(group["part"])) + 1, len(group)]
    chances, sizes, orders, blocks = (group[c].tolist() for c in ("chance", "size", "order", "blocks"))
    out = []
    for i, j in zip([0, *ends], ends):
        decide = land if blocks[i] <= 1 else balance
        out += decide(chances[i:j], list(map(float, sizes[i:j])), Random(orders[i]))
    return group.assign(chance=out)


def mix(docs: DataFrame, weigh: Callable[[Column, Column], Column], share: float = 1.0,
        id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How often each document goes into the mix.

    ``weigh`` gives a source's weight, a whole number, by its name and its
    place among all names by code point (from 0, null last).  Returns doc_id,
    size, source_size, target (the source's) and copies, one row per input
    row, the same on every run.
    Null and empty texts have size 0 and take part as documents.  A source
    without words gets no target and no copies.
    """
    rows = stored(docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).cast("string").alias("source"),
                              word_count(F.col(text_column)).alias("size")), "sizes")
    found = stored(rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("documents")), "sources")
    found = global_position(found, [F.col("source").isNull(), F.col("source")], "place").withColumn("place", F.col("place") - 1)
    weight = weigh(F.col("source"), F.col("place")).cast("bigint").alias("weight")
    aims = targets(found.select("*", weight), share)
    # Read from files, so that the rows of a source that holds much of the corpus can be split in the join.
    sources = stored(aims.select(
        F.col("source").alias("name"), F.col("size").alias("source_size"), "target",
        F.when(F.col("size") > 0, F.least(F.col("target") / F.col("size"), F.lit(float(MOST_COPIES))))
        .otherwise(0.0).alias("rate"), "documents", F.ceil(F.col("documents") / BLOCK).alias("blocks")), "sources")
    rows = (rows.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name")
            .withColumn("order", F.xxhash64("doc_id", "size"))
            .withColumn("whole", F.floor("rate")).withColumn("chance", F.col("rate") - F.col("whole")))
    # Documents that are landed: those of small sources, and what the blocks of large ones leave.
    landed = F.sum(F.when(F.col("blocks") <= 1, F.col("documents")).otherwise(2 * F.col("blocks")))
    most, last = sources.agg(F.max("blocks"), landed).first()
    decided, blocks, tasks, turn = [], most or 1, -(-(last or 1) // BLOCK), 0
    while True:
        block = F.pmod(F.xxhash64("order", F.lit(turn)), F.greatest("blocks", F.lit(1)))
        # Small sources share tasks; a task has as many documents as a block on average.
        task = F.when(F.col("blocks") > 1, F.col("part")).otherwise(F.pmod("part", F.lit(tasks)))
        kept = rows.select("doc_id", "source", "size", "source_size", "target", "blocks", "order", "whole", "chance",
                           F.xxhash64("source", block).alias("part")).withColumn("task", task)
        moved = stored(kept.groupBy("task").applyInPandas(_decided, kept.schema), "balanced")
        if blocks <= 1:
            decided.append(moved)
            break
        open_ones = (F.col("chance") > 0) & (F.col("chance") < 1)
        decided.append(moved.where(~open_ones))
        # Each block leaves two documents at most.
        rows = moved.where(open_ones).withColumn("blocks", F.ceil(2 * F.col("blocks") / BLOCK))
        blocks, turn = -(-2 * blocks // BLOCK), turn + 1
    out = decided[0]
    for more in decided[1:]:
        out = out.unionByName(more)
    return out.select("doc_id", "size", "source_size", "target",
                      (F.col("whole") + F.col("chance")).cast("int").alias("copies"))


def repeating_weights(source: Column, place: Column) -> Column:
    """Weights 5, 2 and 1 in turn."""
    return F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (place % 3 + 1).cast("int"))


def mix_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed to as many words as they have, sources weighing 5, 2 and 1 in turn.

    Returns doc_id, size, source_size, target and taken, the words that the
    mix takes from the document, repeats included.
    """
    mixed = mix(corpus_table(spark, folder, "documents"), repeating_weights)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).cast("bigint").alias("taken"))


def repeated(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as often as ``mix`` takes it, with all its columns.

    Rows that repeat an id are one document here and all get its number of copies.
    """
    copies = mixed.where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    # As one value each, documents keep their columns whatever these are called.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return (rows.join(copies, F.col("row.doc_id").eqNullSafe(copies["doc_id"]))
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))
