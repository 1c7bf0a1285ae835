"""Whitening of embeddings: leading principal components, each with unit variance and none correlated.

Sums and the covariance are added up over all vectors, one partial sum per
task.  What reaches the driver is one matrix whose size follows the number of
dimensions alone; its leading eigenpairs come from slicing its spectrum (see
``spectrum``).  Whole-number vectors are summed exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.spectrum import leading

COMPONENTS = 32


def complete(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double"))
                      & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _rows(vectors: pa.Array) -> np.ndarray:
    """The vectors of a column as rows; they must be equally long."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.diff(vectors.offsets.to_numpy())
    if len(set(lengths.tolist())) > 1:
        raise ValueError(f"vectors differ in length: {sorted(set(lengths.tolist()))[:5]}")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], element: str) -> np.ndarray:
    """The sum of ``measure`` over all vectors, a flat list of numbers that each task adds up by itself first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(_rows(batch.column(0)))
                if total is not None and len(part) != len(total):
                    raise ValueError("vectors differ in length")
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], names=["cells"])

    sums = (vectors.mapInArrow(add, f"cells array<{element}>").select(F.posexplode("cells"))
            .groupBy("pos").agg(F.sum("col").alias("total"), F.count("*").alias("tasks")).toPandas().sort_values("pos"))
    if sums["tasks"].nunique() > 1:
        raise ValueError("vectors differ in length")
    return sums["total"].to_numpy()


@dataclass(frozen=True)
class Moments:
    """Number of vectors, their sum per dimension, and their covariance (divisor n)."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


def moments(vectors: DataFrame) -> Moments:
    """Moments of a table with one column of complete vectors.

    Vectors are centred before they are multiplied, so a mean far from 0
    costs no precision.
    """
    element = vectors.schema[0].dataType.elementType.simpleString()
    wide = "bigint" if element in ("tinyint", "smallint", "int", "bigint") else "double"
    kind = np.int64 if wide == "bigint" else np.float64
    n = vectors.count()
    if not n:
        return Moments(0, np.zeros(0, kind), np.zeros((0, 0)))
    sums = _total(vectors, lambda rows: rows.sum(axis=0, dtype=kind), wide)
    mean = sums / n

    def products(rows: np.ndarray) -> np.ndarray:
        apart = rows - mean
        return (apart.T @ apart).reshape(-1)

    return Moments(n, sums, _total(vectors, products, "double").reshape(len(mean), len(mean)) / n)


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation; ``values`` fall, ``vectors`` has a unit vector for each."""

    moments: Moments
    values: np.ndarray
    vectors: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.values / np.trace(self.moments.covariance) if len(self.values) else self.values

    def apply(self, vector: Column) -> Column:
        """The whitened components of each vector; null for an incomplete one."""
        mean = self.moments.sums / max(self.moments.n, 1)
        onto = (self.vectors / np.sqrt(self.values)[:, None]).T

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            there = vectors.drop_null()
            found = (_rows(there) - mean) @ onto if len(there) and len(self.values) else np.zeros((len(there), 0))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(there) + 1, dtype=np.int32) * found.shape[1]),
                                             pa.array(found.reshape(-1), pa.float64()))
            if len(there) == len(vectors):
                return lists
            places = np.cumsum(np.asarray(vectors.is_valid())) - 1
            return lists.take(pa.array(places, mask=np.asarray(vectors.is_null())))

        return project(F.when(complete(vector), vector))


def fit(vectors: DataFrame, vector_column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Fit to all complete vectors of a table.

    Vectors that are null or hold null or non-finite entries are left out.
    There are at most as many components as directions in which the vectors
    differ: none for an empty table, a single vector or equal vectors.
    """
    found = moments(vectors.where(complete(F.col(vector_column))).select(vector_column))
    return Whitening(found, *leading(found.covariance, components))
