"""Batch readers for the order tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderpulse import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables from ``folder`` without schema inference."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def order_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_messages")


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The (seq, value) lines of the order feed."""
    return order_messages(spark, folder).select("seq", "value")


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_history")


def stored_food_trends(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_food_trends")


def stored_restaurant_load(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_restaurant_load")


def stored_city_demand(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_city_demand")


def stored_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_orders")
