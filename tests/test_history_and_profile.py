"""Versions over snapshots, distances and column profiles, with rows worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stratum.operators.audit import column_profile
from stratum.operators.history import add_snapshot, read_history
from stratum.operators.marts import distance_km


def test_history_opens_a_version_per_change_and_a_repeat_adds_none(spark, scratch):
    nan = float("nan")
    snapshots = [
        [("a", "x", 1.0), ("b", None, nan), ("gone", "x", 0.0)],
        [("a", "y", 1.0), ("b", None, nan), ("new", "x", 2.0)],
        [("a", "x", 1.0), ("b", None, 3.0), ("new", "x", 2.0 + 1e-12)],
        [("a", "x", 1.0), ("b", None, 3.0), ("new", "x", 2.0)],
    ]
    for number, rows in zip((1, 2, 3, 3), snapshots, strict=True):
        add_snapshot(spark, spark.createDataFrame(rows, "k string, v string, x double"), scratch, ["k"], number)
    got = read_history(spark, scratch, ["k"]).select("k", "version", "v", "first_snapshot", "last_snapshot").collect()
    assert sorted(map(tuple, got)) == [
        ("a", 1, "x", 1, 1), ("a", 2, "y", 2, 2), ("a", 3, "x", 3, None), ("b", 1, None, 1, 2), ("b", 2, None, 3, None),
        ("gone", 1, "x", 1, None), ("new", 1, "x", 2, None)]


def test_distance(spark):
    rows = [(0.0, 0.0, 0.0, 90.0), (-23.5, -46.6, -23.5, -46.6), (90.0, 0.0, -90.0, 0.0), (91.0, 0.0, 0.0, 0.0),
            (float("nan"), 0.0, 0.0, 0.0), (None, 0.0, 0.0, 0.0)]
    got = spark.createDataFrame(rows, "a double, b double, c double, d double").select(
        distance_km(*map(F.col, "abcd"))).collect()
    quarter = 6371 * 3.141592653589793 / 2
    assert [r[0] for r in got] == [pytest.approx(quarter), 0.0, pytest.approx(2 * quarter), None, None, None]


def test_profile_of_odd_values_and_of_an_empty_table(spark):
    rows = [("b", 0.0), ("b", -0.0), ("a", float("nan")), ("a", float("nan")), (" \t", None), (None, 1.0)]
    table = spark.createDataFrame(rows, "`a.text` string, x double")
    got = {r.column_name: tuple(r)[2:] for r in column_profile("t", table).collect()}
    assert got == {"a.text": (6, 1, 3, 1, 1, 2, "a", 2), "x": (6, 1, 3, None, None, None, None, None)}
    empty = {r.column_name: tuple(r)[2:] for r in column_profile("t", table.limit(0)).collect()}
    assert empty == {"a.text": (0, 0, 0, 0, None, None, None, None), "x": (0, 0, 0, None, None, None, None, None)}
