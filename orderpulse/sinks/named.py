"""Serving tables and live snapshots under fixed names in the catalog, for anyone who reads them with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderpulse.session import fresh_folder

DATABASE = "food_keyspace"
#: Holds the views on what the streams keep up to date.
LIVE_DATABASE = "food_live"


def publish(spark: SparkSession, tables: dict[str, DataFrame], database: str = DATABASE) -> None:
    """Create the database and its tables if absent; a table that exists keeps its rows."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, rows in tables.items():
        if not spark.catalog.tableExists(f"{database}.{name}"):
            rows.write.format("parquet").option("path", fresh_folder(spark, name)).saveAsTable(f"{database}.{name}")


def point_view(spark: SparkSession, view: str, folder: str) -> None:
    """Let ``view`` (database.name) show the Parquet files in ``folder``; queries that run already keep theirs."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {view.split('.')[0]}")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{folder}`")
