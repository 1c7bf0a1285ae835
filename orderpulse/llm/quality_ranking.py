"""Document quality by pairwise ranking.

A Bradley-Terry model is fitted to all pairs of a document marked good and
one marked bad: the chance that the first is preferred is the logistic
function of the difference of their scores.  Scores are linear in a
few measurements of a text's form.  The acceptance threshold is a quantile
of the scores: the one above which lies the same share of the training
documents as is marked good.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.tables import corpus_table, stored
from orderpulse.llm.word_hashes import find_words, hash_shingles, hash_words, in_slices, text_bytes
from orderpulse.operators.ranking import running_totals

#: Steps of the score by which documents are summed up while a model is fitted.
STEPS = 2000
#: The score that the threshold quantile is given.
ACCEPTED = 0.7

_byte = np.arange(256)
#: Bytes counted for a share of the text each: capitals, digits, exclamation marks, other marks that prose seldom uses.
KINDS = [(_byte >= 65) & (_byte <= 90), (_byte >= 48) & (_byte <= 57), _byte == ord("!"),
         np.isin(_byte, list(b"#$%&*+/<=>@[\\]^_`{|}~"))]


def measure(texts: pa.Array) -> np.ndarray:
    """One row of measurements per text; an empty or null text has zeros."""
    data, at = text_bytes(texts)
    length = np.maximum(np.diff(at), 1)
    columns = []
    for kind in KINDS:
        total = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
        columns.append(np.sqrt(np.diff(total[at]) / length))
    starts, ends, first = find_words(data, at)
    words, n = hash_words(data, starts, ends), np.diff(first)
    same = np.concatenate([[0, 0], np.cumsum(words[1:] == words[:-1])])[:len(words) + 1]
    # Pairs of equal neighbours inside each text; a text's first word has no neighbour before it.
    columns.append(np.where(n > 1, same[first[1:]] - same[np.minimum(first[:-1] + 1, first[1:])], 0)
                   / np.maximum(n - 1, 1))
    runs, begin = hash_shingles(words, first, 3)
    distinct = np.array([len(np.unique(runs[i:j])) for i, j in zip(begin[:-1], begin[1:])], float)
    columns.append(1 - np.where(np.diff(begin) > 0, distinct, 1) / np.maximum(np.diff(begin), 1))
    columns.append(np.where(n > 0, np.minimum(np.diff(at) / np.maximum(n, 1), 40) / 40, 0))
    return np.column_stack(columns)


@dataclass(frozen=True)
class Ranking:
    """A fitted model: a text scores ``ACCEPTED`` where its linear score equals ``threshold``."""

    weights: np.ndarray
    threshold: float
    spread: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        above = (rows @ self.weights - self.threshold) / self.spread + np.log(ACCEPTED / (1 - ACCEPTED))
        return 1 / (1 + np.exp(-np.clip(above, -500, 500)))


def _by_score(rows: np.ndarray, good: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents summed up by score and mark: places (twice the step of the score, plus 1 if good) and their sums.

    The sums are those of all products of two of 1 and the measurements,
    which lie between 0 and 1: the number of documents is among them.
    """
    low, high = np.minimum(weights, 0).sum(), np.maximum(weights, 0).sum()
    steps = np.clip((rows @ weights - low) / max(high - low, 1e-9) * STEPS, 0, STEPS - 1).astype(np.int64)
    places, at = np.unique(2 * steps + good, return_inverse=True)
    i, j = np.triu_indices(rows.shape[1] + 1)
    rows = np.column_stack([np.ones(len(rows)), rows])
    return places, np.column_stack([np.bincount(at, rows[:, a] * rows[:, b], len(places)) for a, b in zip(i, j)])


def _fit(summed: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], width: int) -> tuple[np.ndarray, float, float]:
    """Weights by Newton's method, the spread of the scores, and the share of bad documents.

    ``summed`` gives the output of :func:`_by_score` over all documents for
    some weights.  Each pair of a good and a bad document counts once:
    documents in the same small step of the score share its mean, so the sums
    hold all that the loss of the pairs and its slope need.
    """
    i, j = np.triu_indices(width + 1)

    def sums(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places, totals = summed(weights)
        products = np.zeros((len(places), width + 1, width + 1))
        products[:, i, j] = products[:, j, i] = totals
        return places % 2 == 1, products

    good, products = sums(np.zeros(width))
    if good.all() or not good.any():
        return np.zeros(width), 1.0, 0.0
    bad = products[~good, 0, 0].sum() / products[:, 0, 0].sum()
    mean = products.sum(axis=0) / products[:, 0, 0].sum()
    covariance = mean[1:, 1:] - np.outer(mean[0, 1:], mean[0, 1:])
    scale = np.sqrt(np.maximum(np.diag(covariance), 0)) + 1e-9
    weights = np.zeros(width)
    for _ in range(25):
        good, products = sums(weights / scale)
        n, first, second = products[:, 0, 0], products[:, 0, 1:] / scale, products[:, 1:, 1:] / np.outer(scale, scale)
        score = first @ weights / n
        missed = 1 / (1 + np.exp(np.clip(score[good][:, None] - score[~good], -500, 500)))
        pairs = n[good].sum() * n[~good].sum()
        slope = (missed @ n[~good] @ first[good] - n[good] @ missed @ first[~good]) / pairs - 1e-3 * weights
        bend = missed * (1 - missed)
        both = first[good].T @ bend @ first[~good]
        curve = (np.tensordot(bend @ n[~good], second[good], 1) + np.tensordot(n[good] @ bend, second[~good], 1)
                 - both - both.T) / pairs
        step = np.linalg.solve(curve + 1e-3 * np.eye(width), slope)
        weights += step
        # What is left after a step shrinks with its square.
        if np.abs(step).max() < 1e-4:
            break
    # Rounded, so that the order in which the sums were added up doesn't show.
    weights = np.round(weights, 6) / scale
    return weights, float(np.sqrt(max(weights @ covariance @ weights, 0))) or 1.0, float(bad)


def fit(rows: np.ndarray, good: np.ndarray) -> Ranking:
    """Fit to all pairs of a good and a bad document, given by their measurements.

    Without documents of both kinds there is nothing to prefer: all weights
    are 0 and every text scores ``ACCEPTED``.
    """
    weights, spread, bad = _fit(lambda w: _by_score(rows, good, w), rows.shape[1])
    return Ranking(weights, float(np.quantile(rows @ weights, bad)) if len(rows) else 0.0, spread)


def learn(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Fit a ranking to all labelled documents (label column ``quality``), as :func:`fit` does.

    Texts are measured before labels are joined, so only measurements are
    shuffled.  The driver gets sums by score, whose number doesn't grow with
    the documents.  Rows without an id or a label are passed over.
    """
    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([row for part in in_slices(texts) for row in measure(part)], pa.list_(pa.float64()))

    marks = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
             .select("doc_id", F.col("quality").cast("int").alias("label")).distinct())
    rows = stored(docs.select("doc_id", measured("text").alias("row")).join(marks, "doc_id")
                  .select("row", (F.col("label") == 1).alias("good")), "measured")
    width = len(KINDS) + 3
    columns = [f"s{i}" for i in range((width + 1) * (width + 2) // 2)]

    def summed(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places, sums = _by_score(batch.column(0).flatten().to_numpy().reshape(-1, width),
                                         batch.column(1).to_numpy(zero_copy_only=False), weights)
                yield pa.RecordBatch.from_arrays([pa.array(places), *map(pa.array, sums.T)], names=["place", *columns])

        found = (rows.mapInArrow(parts, "place bigint, " + ", ".join(f"{c} double" for c in columns))
                 .groupBy("place").agg(*[F.sum(c).alias(c) for c in columns]).toArrow())
        return found["place"].to_numpy(), np.column_stack([found[c].to_numpy() for c in columns])

    weights, spread, bad = _fit(summed, width)
    score = sum((F.col("row")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))
    return Ranking(weights, _quantile(rows.select(score.alias("score")), bad), spread)


def _quantile(scores: DataFrame, share: float) -> float:
    """The exact quantile of column ``score``, between neighbours in proportion; 0 without rows."""
    counts = running_totals(scores.groupBy("score").agg(F.count(F.lit(1)).alias("n")), [F.asc("score")], {"reached": F.col("n")})
    counts = stored(counts, "score_counts")
    rank = share * ((counts.agg(F.max("reached")).first()[0] or 1) - 1)
    low, high = counts.agg(*[F.min(F.when(F.col("reached") > i, F.col("score")))
                             for i in (math.floor(rank), math.ceil(rank))]).first()
    return 0.0 if low is None else low + (high - low) * (rank - math.floor(rank))


def scorer(ranking: Ranking):
    """The model as a column function over texts, from 0 to 1."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [ranking.score(measure(part)) for part in in_slices(texts)]
        return pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())

    return score


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, chosen by their id, from which no model learns."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.7).
    """
    docs, labels = corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels")
    score = scorer(learn(docs, labels.where(~held_out(F.col("doc_id")))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int")))
