"""Severity of toxic language by cumulative-link ordinal regression.

Grades are ordered: 0 is clean, higher is worse.  One weight per text
feature is shared by all thresholds t1 < t2 < ...; the chance of a grade of
at least k is the logistic function of (score - tk).  The expected severity
is the sum of those chances.

Features are the words of a text and their beginnings, which also catches
inflected and compound words.  Only features that stand in toxic documents
clearly more often than chance allows enter the model, so ordinary words
cannot add up to a rejection in a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.labelled import labelled_sample
from orderpulse.llm.tables import corpus_table, stored
from orderpulse.llm.word_hashes import (CASELESS_VALUES, NOT_ALPHANUMERIC, find_words, hash_words, in_slices, mixed,
                                         text_bytes)

TRAINING_DOCUMENTS = 12_000
#: Features that a model has at most; the clearest ones are taken.
MOST_FEATURES = 20_000
#: Bytes of a word's beginning that count as a feature of their own.
BEGINNINGS = (5, 7)
#: Standard deviations by which a feature must exceed its expected number of toxic documents.
CLEARLY = 5.0


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts end to end, and where each text's start."""
    data, at = text_bytes(texts)
    starts, ends, first = find_words(data, at, NOT_ALPHANUMERIC)
    columns = [hash_words(data, starts, ends, CASELESS_VALUES)]
    for k in BEGINNINGS:
        long = ends - starts > k
        begun = columns[0].copy()
        begun[long] = mixed(hash_words(data, starts[long], starts[long] + k, CASELESS_VALUES) + np.uint64(k))
        columns.append(begun)
    return np.column_stack(columns).reshape(-1), first * len(columns)


@dataclass(frozen=True)
class Severity:
    """A fitted model; ``known`` is ascending and ``weights`` belongs to it."""

    known: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, texts: pa.Array) -> np.ndarray:
        """Chances of grade 1 or more, 2 or more, ... for each text."""
        found, at = features(texts)
        scores = np.zeros(len(texts))
        if len(self.known) and len(found):
            place = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
            hits = np.flatnonzero(self.known[place] == found)
            rows = np.searchsorted(at, hits, side="right") - 1
            pairs = np.unique(np.column_stack([rows, place[hits]]), axis=0)
            scores += np.bincount(pairs[:, 0], self.weights[pairs[:, 1]], len(texts))
        return _logistic(scores[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _telling(bad, seen, rate):
    """Whether a feature stands in toxic documents clearly more often than in others; numbers, arrays or columns.

    It was ``seen`` in so many documents, of which ``bad`` are toxic; ``rate``
    is the share of toxic ones among all.
    """
    return (bad >= 3) & (bad >= 0.5 * seen) & (bad - seen * rate >= CLEARLY * (seen * rate * (1 - rate)) ** 0.5)


def telling(docs: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The telling features of documents that are given as their distinct features."""
    if not len(docs) or not toxic.any():
        return np.zeros(0, np.uint64)
    known, seen = np.unique(np.concatenate(docs), return_counts=True)
    bad = np.zeros(len(known))
    for row in (d for d, t in zip(docs, toxic) if t):
        bad[np.searchsorted(known, row)] += 1
    return known[_telling(bad, seen, toxic.mean())]


def severity_grades(docs: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades for documents that are only marked toxic or not.

    A toxic document gets grade 1, and grade 2 if it has more telling
    features than the median toxic document.
    """
    known = telling(docs, toxic)
    hits = np.array([np.isin(d, known).sum() for d in docs])
    grades = toxic.astype(int)
    if toxic.any():
        grades[toxic & (hits > np.median(hits[toxic]))] = 2
    return grades


def fit(docs: list[np.ndarray], grades: np.ndarray, steps: int = 400) -> Severity:
    """Maximise the likelihood of the grades by gradient steps over all documents.

    ``docs`` holds each document's distinct features, ascending.  Without
    both clean and toxic documents every text gets severity near 0.
    """
    highest = max(int(grades.max(initial=0)), 1)
    known = telling(docs, grades > 0)
    if not len(known):
        return Severity(known, np.zeros(0), np.full(highest, 20.0))
    rows, columns = [], []
    for i, d in enumerate(docs):
        here = np.flatnonzero(np.isin(known, d, assume_unique=True))
        rows.append(np.full(len(here), i))
        columns.append(here)
    rows, columns = np.concatenate(rows), np.concatenate(columns)
    above = (grades[:, None] >= np.arange(1, highest + 1)).astype(float)
    weights, first, gaps = np.full(len(known), 2.0), 3.0, np.zeros(highest - 1)
    moments = [np.zeros(len(known) + highest) for _ in range(2)]
    for step in range(1, steps + 1):
        thresholds = first + np.concatenate([[0], np.cumsum(np.exp(gaps))])
        score = np.bincount(rows, weights[columns], len(docs))
        reached = _logistic(score[:, None] - thresholds)
        # Grade k has the chance reached[k-1] - reached[k]; its logarithm's slope by either bound.
        upper = np.column_stack([np.ones(len(docs)), reached])
        lower = np.column_stack([reached, np.zeros(len(docs))])
        chance = np.maximum((upper - lower)[np.arange(len(docs)), grades], 1e-12)
        slope = reached * (1 - reached) / chance[:, None]
        own = np.arange(1, highest + 1)
        by_score = np.where(own == grades[:, None], slope, 0) - np.where(own == grades[:, None] + 1, slope, 0)
        of_doc, of_threshold = by_score.sum(axis=1), -by_score.sum(axis=0)
        later = np.cumsum(of_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(columns, of_doc[rows], len(known)) - 0.02 * weights,
                                   [later[0]], later[1:] * np.exp(gaps)])
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
        move = 0.05 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights = np.maximum(weights + move[:len(known)], 0)
        first += move[len(known)]
        gaps += move[len(known) + 1:]
    return Severity(known, weights, first + np.concatenate([[0], np.cumsum(np.exp(gaps))]))


def learn(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Severity:
    """Fit to at most ``most`` labelled documents (label column ``toxic``, 0 or 1).

    Features are counted and chosen in Spark.  The driver gets each
    document's label and chosen features, however long its text is.
    """
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                found, at = features(part.column(0))
                lists = [np.unique(found[i:j]).view(np.int64) for i, j in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays([part.column(1), pa.array(lists, pa.list_(pa.int64()))],
                                                 names=["label", "features"])

    rows = stored(labelled_sample(docs, labels, "toxic", most)
                  .mapInArrow(described, "label int, features array<bigint>"), "features")
    counts = rows.select("label", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("label").alias("bad"), F.count("*").alias("seen"))
    rate = F.lit(rows.agg(F.avg("label")).first()[0] or 0.0)
    clear = (F.col("bad") - F.col("seen") * rate) / F.sqrt("seen")
    chosen = np.sort(counts.where(_telling(F.col("bad"), F.col("seen"), rate)).orderBy(clear.desc(), "feature")
                     .limit(MOST_FEATURES).toPandas()["feature"].to_numpy(np.int64))

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.intersect1d(np.asarray(x.values, np.int64), chosen, assume_unique=True) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, pa.list_(pa.int64()))],
                                             names=["label", "features"])

    found = rows.mapInArrow(reduced, rows.schema).toArrow()
    docs = [np.sort(np.asarray(x.values, np.int64).view(np.uint64)) for x in found["features"]]
    toxic = found["label"].to_numpy() == 1
    return fit(docs, severity_grades(docs, toxic))


def severity(docs: DataFrame, model: Severity, text_column: str = "text"):
    """A column with each text's chances of reaching grade 1, 2, ...; empty and null texts hold nothing toxic."""
    @F.arrow_udf("array<double>")
    def grade(texts: pa.Array) -> pa.Array:
        reached = np.concatenate([np.zeros((0, len(model.thresholds))), *map(model.at_least, in_slices(texts))])
        offsets = np.arange(0, reached.size + 1, reached.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(reached.reshape(-1), pa.float64()))

    return grade(docs[text_column])


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of every document, learned from the labelled ones.

    Returns doc_id, severity (the expected grade), grade (the highest one
    that is more likely reached than not) and toxic (grade 1 or more).
    """
    docs = corpus_table(spark, folder, "documents")
    model = learn(docs, corpus_table(spark, folder, "labels"))
    reached = docs.select("doc_id", severity(docs, model).alias("reached"))
    return reached.select(
        "doc_id", F.aggregate("reached", F.lit(0.0), lambda total, x: total + x).alias("severity"),
        F.size(F.filter("reached", lambda x: x >= 0.5)).alias("grade"), (F.col("reached")[0] >= 0.5).alias("toxic"))


def without_toxic(docs: DataFrame, model: Severity, text_column: str = "text") -> DataFrame:
    """The documents that are more likely clean than toxic, with all their columns."""
    return docs.where(severity(docs, model, text_column)[0] < 0.5)
