"""Packing documents into training sequences of several permitted lengths.

Best fit, longest pieces first: a piece goes into the open sequence with the
least room that holds it.  If none does, a new sequence is opened at the
length that costs least per token it can expect to hold.  In the end every
sequence shrinks to the smallest permitted length that holds its contents.

A mix may repeat documents.  Copies of one never share a sequence.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.tables import corpus_table, stored
from orderpulse.llm.tokenizers import token_count, vocabulary_file

LENGTHS = (512, 1024, 2048, 4096)
#: Pieces that one task packs together.  Each such block leaves a few sequences partly filled.
BLOCK = 20_000


def training_cost(length: int) -> float:
    """Relative cost of one sequence: work per token, attention over all pairs, and handling."""
    return length * (1 + length / 16_384) + 64


def pack(pieces: Sequence[int], lengths: Sequence[int] = LENGTHS,
         cost: Callable[[int], float] = training_cost, owners: Sequence | None = None) -> list[tuple[int, int, int]]:
    """Sequence number, position in it and final sequence length of every piece.

    Pieces are numbers of tokens from 1 to the longest permitted length.
    Those of equal size and owner follow each other and get a sequence each;
    an owner of None is no one.
    """
    lengths = sorted(lengths)
    left = sum(pieces)
    room: list[int] = []
    by_room: dict[int, list[int]] = {}
    used: list[int] = []
    opened: list[int] = []
    placed = [(0, 0)] * len(pieces)
    # Sequences that hold the last piece's owner stay out of reach until another one's turn.
    last, aside = (0, None), []

    def offer(free: int, number: int) -> None:
        if free not in by_room:
            insort(room, free)
            by_room[free] = []
        by_room[free].append(number)

    for i in sorted(range(len(pieces)), key=lambda i: (-pieces[i], i)):
        size = pieces[i]
        own = size, owners[i] if owners else None
        if own != last or own[1] is None:
            for free, number in aside:
                offer(free, number)
            last, aside = own, []
        at = bisect_left(room, size)
        if at < len(room):
            free = room[at]
            number = by_room[free].pop()
            if not by_room[free]:
                del by_room[free], room[at]
        else:
            free = min((n for n in lengths if n >= size), key=lambda n: (cost(n) / min(n, left), n))
            number = len(used)
            used.append(0)
            opened.append(free)
        placed[i] = (number, used[number])
        used[number] += size
        left -= size
        if free > size:
            aside.append((free - size, number))
    final = [lengths[bisect_left(lengths, n)] for n in used]
    return [(number, position, final[number]) for number, position in placed]


def pack_documents(docs: DataFrame, size: Column, lengths: Sequence[int] = LENGTHS,
                   id_column: str = "doc_id") -> DataFrame:
    """Place every document in training sequences.

    ``size`` is a column with a document's number of tokens.  A document
    longer than the longest sequence is cut into pieces of that length and a
    rest.  Returns one row per piece: doc_id, piece, first_token, tokens,
    sequence_id, position and sequence_length.  An empty document has one row
    of 0 tokens without a sequence.  Rows that repeat an id and a size are
    copies: each is packed, but no sequence holds two of them.  Pieces are
    dealt to tasks by a hash that differs between copies, so no document or
    source is packed in one task alone.
    """
    longest = max(lengths)
    # Written with the sizes, a row's number stays the same for all who read it.
    whole = stored(docs.select(F.col(id_column).alias("doc_id"),
                               F.greatest(F.coalesce(size, F.lit(0)), F.lit(0)).cast("bigint").alias("size"),
                               F.monotonically_increasing_id().alias("row")), "sizes")
    last = F.greatest(F.ceil(F.col("size") / longest) - 1, F.lit(0)).cast("bigint")
    pieces = (whole.select("doc_id", "row", "size", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("piece"))
              .withColumn("first_token", F.col("piece") * longest)
              .withColumn("tokens", F.least(F.col("size") - F.col("first_token"), F.lit(longest))).drop("size"))
    blocks = whole.agg(F.greatest(F.ceil(F.sum(F.greatest(F.ceil(F.col("size") / longest), F.lit(1))) / BLOCK),
                                  F.lit(1))).scalar()
    result = ("doc_id bigint, piece bigint, first_token bigint, tokens bigint, "
              "sequence_id string, position bigint, sequence_length bigint")

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "tokens", "row"], ignore_index=True)
        owners = [None if pd.isna(x) else x for x in group["doc_id"]]
        number, position, length = zip(*pack(group["tokens"].tolist(), lengths, owners=owners))
        block = int(group["block"].iloc[0])
        return group.drop(columns=["block", "row"]).assign(sequence_id=[f"{block}-{n}" for n in number],
                                                           position=position, sequence_length=length)

    filled = (pieces.where("tokens > 0")
              .withColumn("block", F.pmod(F.xxhash64("row", "piece"), F.coalesce(blocks, F.lit(1))))
              .groupBy("block").applyInPandas(packed, result))
    empty = pieces.where("tokens = 0").select(
        F.col("doc_id").cast("bigint"), "piece", "first_token", "tokens", F.lit(None).cast("string").alias("sequence_id"),
        F.lit(None).cast("bigint").alias("position"), F.lit(None).cast("bigint").alias("sequence_length"))
    return filled.unionByName(empty)


def packing_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 512 to 4,096 tokens."""
    docs = corpus_table(spark, folder, "documents")
    return pack_documents(docs, token_count(docs["text"], vocabulary_file(spark)))
