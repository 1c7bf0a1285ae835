"""Run a job in Spark and its DuckDB statement over the same Parquet tables, and diff the rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("order_messages", "order_history", "stored_food_trends", "stored_restaurant_load",
          "stored_city_demand", "stored_orders")


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, round(v, 9))
    if hasattr(v, "item"):
        v = v.item()
    return (1, v)


def diff(df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list, list]:
    """(rows only in the DataFrame, rows only in the statement's result), as multisets."""
    a = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    b = Counter(tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall())
    return sorted((a - b).elements()), sorted((b - a).elements())
