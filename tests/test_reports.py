"""Listening reports and loads by column position, on small rows made up for the tests."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from encore.operators.sinks import TableStore, load_from_select
from encore.session import fresh_work_dir

START, START_MS, HOUR = datetime(2018, 11, 1, 21), 1541106000000, 3_600_000


def test_select_fills_columns_by_position_or_is_refused(spark):
    store = TableStore(spark, fresh_work_dir(spark, "test-select"))
    store.write("t", spark.createDataFrame([("a", 1, 1.0)], "name string, n int, x double"))
    source = spark.createDataFrame([("b", "12.5", "7"), ("", None, None)], "x string, name string, n string")
    load_from_select(store, "t", "SELECT x, n, name FROM {rows}", rows=source)
    want = [("", None, None), ("a", 1, 1.0), ("b", 7, 12.5)]
    assert sorted(map(tuple, store.read("t").collect()), key=str) == sorted(want, key=str)
    for select, error in [("SELECT x, n FROM {rows}", "2 columns for a table of 3"), ("SELECT x, n, name, 1 FROM {rows}", "4 columns"),
                          ("SELECT x, name, n FROM {rows}", "column n of type int cannot hold 12.5"), ("SELECT x, 3000000000, 1 FROM {rows}", "cannot hold 3000000000"),
                          ("SELECT name, n, x FROM {rows}", "column x of type double cannot hold")]:
        with pytest.raises(Exception, match=error):
            load_from_select(store, "t", select, rows=source)
    assert store.read("t").count() == 3
    load_from_select(store, "t", "SELECT x, n, name FROM {rows}", rows=source)
    assert store.read("t").count() == 5
