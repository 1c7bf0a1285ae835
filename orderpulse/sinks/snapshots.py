"""Tables that are replaced whole: every batch writes the next snapshot, and a view names the newest one.

A snapshot is an ordinary Parquet folder, ``<path>/batch=<n>``.  Batch n starts
from the newest snapshot below n, so a batch that is run again writes the same
rows again and counts nothing twice.  A replaced snapshot stays for a while:
whoever has begun to read it can finish.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderpulse.sinks.named import point_view

#: Seconds for which a replaced snapshot can still be read.
KEPT_FOR = 15 * 60


def finished_batches(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the ``batch=<n>`` folders under ``path`` whose write completed, ascending."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(int(mark.getPath().getParent().getName().split("=")[1]) for mark in found or [])


def upserted(table: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``table`` with ``rows``, one per key, in place of those with the same key; null keys are equal."""
    new = rows.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_new_{k}"))
    return table.join(new, same, "left_anti").unionByName(rows.select(*table.columns))


class SnapshotTable:
    """A table under ``path``; ``view`` is the catalog name under which its newest snapshot can be read."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str] | None = None,
                 view: str | None = None, kept_for: float = KEPT_FOR):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = keys or []
        self.view = view
        self.kept_for = kept_for
        #: Snapshots that this object wrote, and when each was replaced.
        self._written: dict[int, float | None] = {}

    def batches(self) -> list[int]:
        return finished_batches(self.spark, self.path)

    def read(self, before: int | None = None) -> DataFrame:
        """The newest snapshot, or the newest below ``before``; without one, an empty table."""
        found = [n for n in self.batches() if before is None or n < before]
        if not found:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/batch={found[-1]}")

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Make ``rows`` the whole table as of ``batch_id``."""
        folder = f"{self.path}/batch={batch_id}"
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(folder)
        if self.view:
            point_view(self.spark, self.view, folder)
        self._expire(batch_id)

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Set ``rows``, one per key, as of ``batch_id``; all others stay as they were before it."""
        self.write(batch_id, upserted(self.read(before=batch_id), rows, self.keys))

    def _expire(self, newest: int) -> None:
        """Delete snapshots that this object wrote and that were replaced long enough ago.

        The one before the newest always stays, since a replay of the newest
        batch starts from it.
        """
        now = time.monotonic()
        for batch_id in self._written:
            self._written[batch_id] = self._written[batch_id] or now
        self._written[newest] = None
        for batch_id in sorted(self._written)[:-2]:
            if now - (self._written[batch_id] or now) >= self.kept_for:
                folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch={batch_id}")
                folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
                del self._written[batch_id]
