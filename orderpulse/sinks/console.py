"""Printing results and feeds of updates to standard output, for operators watching a job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def print_result(df: DataFrame, rows: int = 20, truncate: bool = False) -> None:
    """Print the first ``rows`` rows of a result as a table."""
    df.show(rows, truncate=truncate)


def print_updates(stream: DataFrame, checkpoint: str, trigger: dict | None = None,
                  mode: str = "append", rows: int = 20) -> StreamingQuery:
    """Print each micro-batch of a streaming result as it is produced.

    ``mode`` is the output mode ("update" for running aggregates).  The
    checkpoint keeps the position, so a restarted watcher goes on from the
    last printed batch.
    """
    writer = (stream.writeStream.format("console").outputMode(mode)
              .option("numRows", str(rows)).option("truncate", "false")
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
