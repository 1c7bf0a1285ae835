"""Near-duplicate documents by SimHash, with candidates pruned by the pigeonring principle.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
three-word shingles.  Fingerprints that differ in at most ``DISTANCE`` bits
are linked.

Take the bits as a ring of eight segments.  If two fingerprints differ in d
bits, some segment starts a chain around the ring in which the first one
holds at most d/8 of the differences, the first two at most 2d/8, and so on.
For d = 3, the first two segments of that chain are equal and the next three
differ in one bit at most.  So both fingerprints agree in four known
segments, which makes a key of 32 bits: fingerprints are only compared if
they share one of 24 such keys, and their bits are only counted if the
whole chain keeps to its budgets.

Fingerprints that share a key are linked to one representative of their
connected group, never to each other in pairs.  A key shared by very many
different fingerprints is not compared in one task: they are linked through
the points between them instead, which takes a fixed number of rows each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from orderpulse.llm.components import connected
from orderpulse.llm.tables import corpus_table, stored

SHINGLE = 3
SEED = 42
DISTANCE = 3
SEGMENTS = 8
#: Differing bits allowed in the first 1, 2, ... segments of a chain.
BUDGETS = np.array([DISTANCE * n // SEGMENTS for n in range(1, SEGMENTS + 1)])
#: From this many fingerprints to a key, comparing each with all costs more than its points do (see ``through_points``).
MANY = 4096
#: Bytes of a text that are hashed at a time.
SLICE = 1 << 20
_space = re.compile(rb"[\x20\x09-\x0D]")


def _word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, slice by slice; each slice repeats the last words before it, to complete their shingles."""
    before: list[bytes] = []
    at = 0
    while True:
        end = _space.search(text, at + SLICE)
        words = before + text[at:end.start() if end else len(text)].split()
        if end is None:
            yield words
            return
        if len(words) >= SHINGLE:
            yield words
            words = words[1 - SHINGLE:]
        before, at = words, end.end()


def simhash(text: str | None) -> int:
    """The fingerprint of a text; 0 without words.

    A text with fewer words than a shingle has one shingle made of all of them.
    """
    votes, n = np.zeros(64, np.int64), 0
    for words in _word_lists((text or "").encode().lower()):
        shingles = zip(*(words[i:] for i in range(SHINGLE))) if len(words) >= SHINGLE or n else [words] if words else []
        hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.dtype("<u8"))
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


@F.arrow_udf(LongType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Column function: the fingerprint of each text, as a signed number with the same bits."""
    return pa.array(np.array([simhash(x.as_py()) for x in texts], np.uint64).view(np.int64))


def _turned(bits: Column, start: int) -> Column:
    """The ring of bits read from a segment on."""
    by = 8 * start
    return F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, 64 - by)) if by else bits


def keys(bits: Column) -> Column:
    """All keys of a fingerprint, as an array.

    For each first segment and each of the three segments that may differ:
    the other four of the chain's first five, with the number of the case
    in the last byte.
    """
    out = []
    for start in range(SEGMENTS):
        for open_segment in (2, 3, 4):
            kept = sum(0xFF << 8 * (7 - i) for i in range(5) if i != open_segment)
            signed = kept - (1 << 64)
            out.append(_turned(bits, start).bitwiseAND(F.lit(signed)).bitwiseOR(F.lit(3 * start + open_segment - 2)))
    return F.array(*out)


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether fingerprints, turned to their chain's first segment, differ in few enough bits."""
    apart = a ^ b
    chain = np.bitwise_count(apart.astype(">u8").view(np.uint8).reshape(-1, SEGMENTS))
    out = (np.cumsum(chain[:, :-1], axis=1) <= BUDGETS[:-1]).all(axis=1)
    out[out] = np.bitwise_count(apart[out]) <= DISTANCE
    return out


def _representatives(key: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """For fingerprints in order of their key, the first one that each is connected to within its key."""
    start = ((key & 0xFF) // 3 * 8).astype(np.uint64)
    unsigned = bits.view(np.uint64)
    turned = np.where(start > 0, unsigned << start | unsigned >> (np.uint64(64) - start) % np.uint64(64), unsigned)
    label, rows, apart = np.arange(len(key)), np.arange(len(key)), 1
    while True:
        rows = rows[rows + apart < len(key)]
        # Rows with the same key follow each other, so one without such a row at this distance has none further on.
        rows = rows[key[rows] == key[rows + apart]]
        if not len(rows):
            break
        a = rows[_near(turned[rows], turned[rows + apart])]
        b = a + apart
        while (label[a] != label[b]).any():
            lower = np.minimum(label[a], label[b])
            np.minimum.at(label, label[a], lower)
            np.minimum.at(label, label[b], lower)
            while (label[label] != label).any():
                label = label[label]
        apart += 1
    return bits[label]


def within_keys(members: DataFrame) -> DataFrame:
    """Links (a, b) that connect the fingerprints of each key as far as they are near; members has key and bits."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, bits = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def linked(key: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
            first = _representatives(key, bits)
            other = first != bits
            return pa.RecordBatch.from_arrays([pa.array(bits[other]), pa.array(first[other])], names=["a", "b"])

        for batch in batches:
            key = np.concatenate([key, batch.column(0).to_numpy()])
            bits = np.concatenate([bits, batch.column(1).to_numpy()])
            # The last key may go on in the next batch.
            done = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if done:
                yield linked(key[:done], bits[:done])
                key, bits = key[done:], bits[done:]
        if len(key):
            yield linked(key, bits)

    ordered = members.select("key", "bits").repartition("key").sortWithinPartitions("key", "bits")
    return ordered.mapInArrow(compare, "a bigint, b bigint")


def through_points(members: DataFrame) -> DataFrame:
    """Links (a, b) that connect all near fingerprints among ``members`` (bits), however many there are.

    Two fingerprints that differ in three bits have a point between them: one
    bit from the first, two from the second.  So each names all points within
    two bits of it.  Where a point has a fingerprint within one bit, it is
    near all others that name the point, and they are linked to it.  No point
    is named by more than 2,081 fingerprints.
    """
    flips = [0] + [1 << i for i in range(64)] + [1 << i | 1 << j for i in range(64) for j in range(i)]
    # One row per flip, 2,081 in all.
    flip = F.broadcast(members.sparkSession.createDataFrame(
        [(int(np.uint64(x).view(np.int64)), x.bit_count() <= 1) for x in flips], "flip bigint, close boolean"))
    named = members.join(flip).select(F.col("bits").bitwiseXOR(F.col("flip")).alias("point"), "bits", "close")
    points = named.groupBy("point").agg(F.min(F.when(F.col("close"), F.col("bits"))).alias("b"),
                                        F.collect_list("bits").alias("others")).where("b is not null and size(others) > 1")
    return points.select(F.explode("others").alias("a"), "b").where("a != b").distinct()


def near_fingerprints(fingerprints: DataFrame, many: int = MANY) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``DISTANCE`` bits; ``fingerprints`` has each once, in bits."""
    keyed = fingerprints.select("bits", F.explode(keys(F.col("bits"))).alias("key"))
    shared = stored(keyed.groupBy("key").count().where("count > 1"), "keys")
    members = stored(keyed.join(shared, "key"), "members")
    links = within_keys(members.where(F.col("count") <= many))
    crowded = stored(members.where(F.col("count") > many).select("bits").distinct(), "crowded")
    return links if crowded.isEmpty() else links.unionByName(through_points(crowded))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    many: int = MANY) -> DataFrame:
    """Every document's fingerprint and the group it is connected to.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest id in the group, one row per input row.  ASCII letters count in
    either case, and words are what stands between ASCII white space.  Null
    and empty texts have fingerprint 0 and are linked like any other.  A null
    id never names a group, unless the group has no other.
    """
    marked = stored(docs.select(F.col(id_column).alias("doc_id"), fingerprint(text_column).alias("bits")), "fingerprints")
    distinct = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("least")), "fingerprints")
    roots = connected(near_fingerprints(distinct.select("bits"), many))
    placed = distinct.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root"))
    groups = stored(placed.groupBy("root").agg(F.min("least").alias("component_id")), "groups")
    # Read back from files, so that a fingerprint shared by very many documents can be split in the join.
    placed = stored(placed.join(groups, "root").select("bits", "component_id"), "groups")
    return marked.join(placed, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                                              "component_id")


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents, by SimHash."""
    return near_duplicates(corpus_table(spark, folder, "documents"))
