"""Printing results and streamed updates."""

from __future__ import annotations

from orderpulse.operators import cleansing
from orderpulse.sinks import console
from orderpulse.sources import tables


def test_print_result(spark, sf0001, capsys):
    clean = cleansing.clean_orders(tables.raw_lines(spark, sf0001))
    console.print_result(clean.groupBy("food_item").count().orderBy("food_item"), rows=3)
    out = capsys.readouterr().out
    assert "food_item" in out and "only showing top 3 rows" in out
