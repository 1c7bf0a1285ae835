"""Near-duplicate documents by weighted MinHash over shingles of five words.

1. Every shingle weighs its count in the text times an inverse document
   frequency.  The frequency only matters for shingles in more than a
   quarter of all documents (license lines, menus); rarer ones weigh the
   same, so a large group of near copies does not count as boilerplate.
2. Improved consistent weighted sampling draws 48 samples per text; two
   texts agree in a sample with a probability equal to their weighted
   Jaccard similarity.
3. Texts that agree in a whole band of four samples meet in a bucket.  Pairs
   at similarity 0.8 meet with probability 0.998.
4. In each bucket all texts are compared with one hub, the text that shares
   most buckets.  What these links do not join is compared among itself, so
   that no link between different texts is lost although a group of near
   copies is not expanded into all its pairs.
   Outlines of 2,048 bits rule out most of those pairs beforehand.
5. Every link is verified on the whole texts by exact weighted Jaccard
   similarity.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.components import connected
from orderpulse.llm.tables import corpus_table, row_key, stored
from orderpulse.llm.word_hashes import hash_shingles, hash_words, find_words, in_slices, mixed, text_bytes

SHINGLE = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 12, 4
SAMPLES = BANDS * BAND_ROWS
#: Agreeing samples below which a pair is not verified: a pair at 0.8 has 38.4 on average, and fewer than this in 1 of 2,000 cases.
AGREEING = 29
#: Document frequencies are counted per bucket of shingle hashes.
FREQUENCY_BUCKETS = 1 << 18
#: Shingles in a smaller share of documents than this all weigh the same.
COMMON_SHARE = 0.25
DRAWS = 1 << 16
OUTLINE_BITS = 2048
#: Shingles that a task keeps while it compares texts, so that a hub is read once.
REMEMBERED = 4_000_000


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The random variables r and ln c (c and r from Gamma(2, 1)), beta (uniform), and the outcome for weight 1."""
    uniform = (mixed(np.arange(1, 5 * DRAWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
               >> np.uint64(11)).reshape(5, DRAWS).astype(np.float64) / 2.0**53 + 2.0**-54
    r = -np.log(uniform[0] * uniform[1])
    log_c = np.log(-np.log(uniform[2] * uniform[3]))
    beta = uniform[4]
    return r, log_c, beta, np.exp(log_c - r * (1 - beta)).astype(np.float32)


def sample(shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Consistent weighted samples of several non-empty texts: an array of texts by ``SAMPLES``.

    ``starts`` holds where each text's shingles begin.  A sample identifies
    the chosen shingle and its quantised weight.
    """
    r, log_c, beta, for_one = _draws()
    out = np.empty((len(starts), SAMPLES), np.uint64)
    special = np.flatnonzero(weights != 1)
    log_weight = np.log(weights[special])
    low = np.uint64(0xFFFFFFFF)
    for k in range(SAMPLES):
        z = (shingles ^ np.uint64(0x9E3779B97F4A7C15 * (k + 1) & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
        z ^= z >> np.uint64(32)
        z *= np.uint64(0x94D049BB133111EB)
        slot = (z >> np.uint64(48)).astype(np.int64)
        key = for_one[slot].view(np.uint32).astype(np.uint64) << np.uint64(32)
        tail = (z >> np.uint64(8)) & low
        if len(special):
            s = slot[special]
            level = np.floor(log_weight / r[s] + beta[s])
            chosen = np.exp(log_c[s] - r[s] * (level - beta[s] + 1)).astype(np.float32)
            key[special] = chosen.view(np.uint32).astype(np.uint64) << np.uint64(32)
            # Level 0 is that of weight 1 and leaves the sample's identity as it is.
            shift = mixed(level.astype(np.int64).view(np.uint64)) & low
            tail[special] ^= np.where(level != 0, shift, np.uint64(0))
        out[:, k] = np.minimum.reduceat(key | tail, starts)
    return out


def rarity(shingles: np.ndarray, common: dict[int, float]) -> np.ndarray:
    """What each shingle weighs every time it occurs: 1, or less for common ones."""
    if not common:
        return np.ones(len(shingles))
    keys = np.fromiter(common, np.int64, len(common))
    bucket = (shingles % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64)
    at = np.minimum(np.searchsorted(keys, bucket), len(keys) - 1)
    return np.where(keys[at] == bucket, np.fromiter(common.values(), float, len(common))[at], 1.0)


def weighted(shingles: np.ndarray, common: dict[int, float]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text, ascending, and their weights."""
    distinct, counts = np.unique(shingles, return_counts=True)
    return distinct, counts * rarity(distinct, common)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity: sum of minima over sum of maxima."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    total = a[1].sum() + b[1].sum() - shared
    return float(shared / total) if total else 1.0


def common_shingles(docs: DataFrame) -> dict[int, float]:
    """Weights of the hash buckets whose shingles stand in more than ``COMMON_SHARE`` of the documents.

    All documents are counted.  At most (mean distinct shingles per
    document) / ``COMMON_SHARE`` buckets can pass, so the result is small.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(FREQUENCY_BUCKETS, np.int64), 0
        for batch in batches:
            for part in in_slices(batch.column(0)):
                shingles, at = _shingles(part)
                bucket = (shingles % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64)
                for i, j in zip(at[:-1], at[1:]):
                    seen[np.unique(bucket[i:j])] += 1
            n += batch.num_rows
        # A bucket that is rare in this task may be common elsewhere, so all counts are passed on.
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(seen[used], n))],
                                         names=["bucket", "documents"])

    counts = (docs.select("text").mapInArrow(count, "bucket bigint, documents bigint")
              .groupBy("bucket").agg(F.sum("documents").alias("documents")))
    counts = stored(counts, "frequencies")
    n = counts.where("bucket = -1").agg(F.coalesce(F.sum("documents"), F.lit(0))).scalar()
    heavy = counts.where((F.col("bucket") >= 0) & (F.col("documents") > COMMON_SHARE * n))
    share = {row["bucket"]: row["share"] for row in
             heavy.select("bucket", (F.col("documents") / n).alias("share")).orderBy("bucket").collect()}
    return {bucket: float(np.log1p(1 / x) / np.log1p(1 / COMMON_SHARE)) for bucket, x in share.items()}


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, at = text_bytes(column)
    starts, ends, first = find_words(data, at)
    return hash_shingles(hash_words(data, starts, ends), first, SHINGLE)


def signatures(docs: DataFrame, common: dict[int, float]) -> DataFrame:
    """Per document its row_key, text_key (equal for texts with the same words in the same order), samples and band keys."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 256) for i in range(0, whole.num_rows, 256)):
                data, at = text_bytes(batch.column(1))
                starts, ends, first = find_words(data, at)
                words = hash_words(data, starts, ends)
                keys = [hashlib.blake2b(words[i:j].tobytes(), digest_size=16).digest()
                        for i, j in zip(first[:-1], first[1:])]
                shingles, at = hash_shingles(words, first, SHINGLE)
                samples = np.zeros((batch.num_rows, SAMPLES), np.uint64)
                filled = np.flatnonzero(np.diff(at))
                group, size = [], 0
                for i in filled:
                    group.append((i, *weighted(shingles[at[i]:at[i + 1]], common)))
                    size += len(group[-1][1])
                    if size >= 1 << 15 or i == filled[-1]:
                        rows, distinct, weights = zip(*group)
                        begin = np.cumsum([0, *map(len, distinct[:-1])])
                        samples[list(rows)] = sample(np.concatenate(distinct), np.concatenate(weights), begin)
                        group, size = [], 0
                bands = np.zeros((batch.num_rows, BANDS), np.uint64)
                for k in range(BAND_ROWS):
                    bands = mixed(bands + samples[:, k::BAND_ROWS])
                bands += np.arange(BANDS, dtype=np.uint64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), batch.column(2), pa.array(keys, pa.binary()),
                    _lists((samples ^ samples >> np.uint64(32)).astype(np.uint16).view(np.int16)),
                    _lists(bands.view(np.int64))], names=["doc_id", "row_key", "text_key", "samples", "bands"])

    return docs.select("doc_id", "text", "row_key").mapInArrow(
        sign, "doc_id bigint, row_key bigint, text_key binary, samples array<smallint>, bands array<bigint>")


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.reshape(-1)))


def bodies(keys: DataFrame, docs: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of the given text keys, each once; no other text is joined to anything."""
    named = texts.select("text_key", "row_key").join(keys, "text_key", "left_semi")
    return stored(docs.select("row_key", "text").join(named, "row_key").select("text_key", "text")
                  .dropDuplicates(["text_key"]), "texts")


def verified(pairs: DataFrame, docs: DataFrame, texts: DataFrame, common: dict[int, float]) -> DataFrame:
    """Those of ``pairs`` (text keys a, b) whose texts reach ``SIMILARITY``, with their similarity.

    Texts of documents that stand in no pair are dropped before anything is joined to them.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        size = 0
        for batch in batches:
            found = []
            for a, b, *bodies_ab in zip(*(batch.column(i) for i in range(4))):
                sides = []
                for key, body in zip((a.as_py(), b.as_py()), bodies_ab):
                    if key not in known:
                        if size > REMEMBERED:
                            known, size = {}, 0
                        known[key] = weighted(_shingles(pa.array([body.as_py()]))[0], common)
                        size += len(known[key][0])
                    sides.append(known[key])
                found.append(similarity(*sides))
            found = pa.array(found, pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found],
                                             names=["a", "b", "similarity"]).filter(pc.greater_equal(found, SIMILARITY))

    wanted = bodies(pairs.select(F.explode(F.array("a", "b")).alias("text_key")).distinct(), docs, texts)
    left = wanted.select(F.col("text_key").alias("a"), F.col("text").alias("text_a"))
    right = wanted.select(F.col("text_key").alias("b"), F.col("text").alias("text_b"))
    return (pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(compare, "a binary, b binary, similarity double"))


def outlines(wanted: DataFrame, common: dict[int, float]) -> DataFrame:
    """Per text its weight and an outline that bounds how much two texts differ.

    Each distinct shingle flips one of ``OUTLINE_BITS`` bits.  Two outlines
    differ in no more bits than there are shingles in only one of the texts,
    so pairs that differ too much are told apart without their texts.
    Common shingles are left out however often a text repeats them: one that
    weighs less than 1 would flip a whole bit for a smaller difference.
    """
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, 256) for whole in batches for i in range(0, whole.num_rows, 256)):
            shingles, at = _shingles(batch.column(1))
            weights, rows = [], np.zeros((batch.num_rows, OUTLINE_BITS // 64), np.int64)
            for k, (i, j) in enumerate(zip(at[:-1], at[1:])):
                distinct, each = weighted(shingles[i:j], common)
                weights.append(each.sum())
                bits = (distinct[rarity(distinct, common) == 1] >> np.uint64(32)).astype(np.int64) % OUTLINE_BITS
                flipped = (np.bincount(bits, minlength=OUTLINE_BITS) & 1).astype(np.uint8)
                rows[k] = np.packbits(flipped).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights, pa.float64()), _lists(rows)],
                                             names=["text_key", "weight", "outline"])

    return wanted.select("text_key", "text").mapInArrow(draw, "text_key binary, weight double, outline array<bigint>")


def _differing(a: str, b: str) -> Column:
    words = [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(OUTLINE_BITS // 64)]
    return reduce(add, words)


def alike(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` that agree in enough samples to be worth verifying."""
    a = texts.select(F.col("text_key").alias("a"), F.col("samples").alias("samples_a"))
    b = texts.select(F.col("text_key").alias("b"), F.col("samples").alias("samples_b"))
    return (pairs.join(a, "a").join(b, "b").where(_agreeing("samples_a", "samples_b") >= AGREEING)
            .select("a", "b"))


def _agreeing(a: str, b: str) -> Column:
    same = F.zip_with(a, b, lambda x, y: x == y)
    return F.size(F.filter(same, lambda x: x))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every document its group of near duplicates.

    Returns doc_id, group_id (the smallest id of the group), group_size, kept
    (true for the group's document with that id) and row_key, one row per
    input row.  Groups are connected by links of at least ``SIMILARITY``.  Texts
    with the same words count as equal whatever their spacing; null and
    empty texts are equal to each other.  Rows that repeat an id with the
    same text share one answer; rows without an id belong to the group of
    their text.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"),
                       row_key(id_column, text_column).alias("row_key"))
    common = common_shingles(docs)
    signed = stored(signatures(docs, common), "signatures")
    # Samples and bands follow from the words, so any row of a text has the right ones.
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("least")
    texts = stored(signed.groupBy("text_key").agg(least, F.count("*").alias("copies"), F.first("samples").alias("samples"),
                                                  F.first("bands").alias("bands"))
                   .withColumn("row_key", F.col("least.row_key")), "texts")

    # Aggregates are written before they are joined back, which lets Spark split a large bucket in the join.
    buckets = texts.select("text_key", F.explode("bands").alias("bucket"))
    crowds = stored(buckets.groupBy("bucket").count().where("count > 1"), "buckets")
    shared = stored(buckets.join(crowds, "bucket"), "buckets")
    scores = stored(shared.groupBy("text_key").agg(F.sum("count").alias("score")), "scores")
    hubs = stored(shared.join(scores, "text_key").groupBy("bucket")
                  .agg(F.max(F.struct("score", "text_key")).alias("hub")).select("bucket", "hub.text_key")
                  .withColumnRenamed("text_key", "hub"), "hubs")
    to_hubs = (shared.join(hubs, "bucket").where("text_key != hub")
               .select(F.least("text_key", "hub").alias("a"), F.greatest("text_key", "hub").alias("b")).distinct())
    links = stored(verified(stored(alike(to_hubs, texts), "pairs"), docs, texts, common), "links")

    roots = connected(links)
    placed = (shared.select("bucket", "text_key").join(roots, F.col("text_key") == F.col("node"), "left")
              .select("bucket", "text_key", F.coalesce("root", "text_key").alias("root")))
    main = (placed.join(hubs.withColumnRenamed("hub", "text_key"), ["bucket", "text_key"])
            .select("bucket", F.col("root").alias("main"), F.col("text_key").alias("hub")))
    # Members that their bucket's hub did not reach, against all members in other groups.
    placed = stored(placed.join(main, "bucket").where("text_key != hub"), "placed")
    split = placed.where("root != main").select("bucket").distinct()
    placed = placed.join(split, "bucket", "left_semi")
    outlined = outlines(bodies(placed.select("text_key").distinct(), docs, texts), common)
    placed = placed.join(stored(outlined.join(texts.select("text_key", "samples", "bands"), "text_key"), "outlines"),
                         "text_key")
    apart, others = (placed.select("bucket", *[F.col(c).alias(f"{c}_{side}") for c in
                                               ("text_key", "root", "main", "weight", "outline", "samples", "bands")])
                     for side in "ab")
    # The similarity is (sum of weights - difference) / (sum of weights + difference).
    widest = (F.col("weight_a") + F.col("weight_b")) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6
    missed = apart.where("root_a != main_a").join(others, "bucket").where(
        (F.col("root_a") != F.col("root_b"))
        & ((F.col("root_b") == F.col("main_b")) | (F.col("text_key_a") < F.col("text_key_b")))
        & (_differing("outline_a", "outline_b") <= widest)
        # A pair that meets in several buckets counts in the first.
        & (F.array_intersect("bands_a", "bands_b")[0] == F.col("bucket"))
        & (_agreeing("samples_a", "samples_b") >= AGREEING))
    missed = stored(missed.select(F.least("text_key_a", "text_key_b").alias("a"),
                                  F.greatest("text_key_a", "text_key_b").alias("b")), "pairs")
    if not missed.isEmpty():
        roots = connected(stored(links.unionByName(verified(missed, docs, texts, common)), "links"))

    grouped = (texts.select("text_key", "least", "copies").join(roots, F.col("text_key") == F.col("node"), "left")
               .select("text_key", "least", "copies", F.coalesce("root", "text_key").alias("root")))
    groups = stored(grouped.groupBy("root").agg(F.min("least").alias("least"), F.sum("copies").alias("group_size"))
                    .select("root", F.col("least.doc_id").alias("group_id"), F.col("least.row_key").alias("kept_key"),
                            "group_size"), "groups")
    placed = stored(grouped.select("text_key", "root").join(groups, "root").drop("root"), "groups")
    return (signed.select("doc_id", "text_key", "row_key").join(placed, "text_key")
            .select("doc_id", "group_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("group_id"))
                                                         & (F.col("row_key") == F.col("kept_key"))).alias("kept"), "row_key"))


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicates(corpus_table(spark, folder, "documents"))
