"""Sending repaired orders to the order topic again."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from orderpulse.operators.repairs import repaired_orders
from orderpulse.plans.feed import write_and_read
from orderpulse.session import checkpoint_root
from orderpulse.sinks.topic import publish
from orderpulse.sources import tables


def resubmit_rejects(spark: SparkSession, folder: str, servers: str | None = None, ledger: str | None = None) -> DataFrame:
    """Repair rejected messages, send those not sent before, and return all of them.

    They go to the order topic at ``servers``, or to a folder without a
    broker.  ``ledger`` is a table of the arrival numbers already sent; by
    default it lies under the shared checkpoint folder, one for each
    ``folder``.  It is written after the messages, so a run that is stopped
    between the two sends its messages once more rather than never.
    """
    repaired = write_and_read(repaired_orders(tables.raw_lines(spark, folder)), "repaired_orders")
    if ledger is None:
        ledger = f"{checkpoint_root(spark).rstrip('/')}/resubmitted-{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
    # Appending nothing makes sure that the ledger can be read.
    repaired.select("seq").limit(0).write.mode("append").parquet(ledger)
    sent = spark.read.schema("seq bigint").parquet(ledger)
    unsent = write_and_read(repaired.join(sent, "seq", "left_anti").select("seq", "value"), "resubmissions")
    publish(unsent, servers)
    unsent.select("seq").write.mode("append").parquet(ledger)
    return repaired
