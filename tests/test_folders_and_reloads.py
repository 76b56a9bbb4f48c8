"""Tables stored as folders, repeated loads, and values far outside the usual."""

from __future__ import annotations

import datetime as dt

import pytest
from tablesets import data_dir
from stratum.plans import facts
from stratum.plans.dimensions import DimensionTables, load_dimension, typed_dimension
from stratum.retail import DIM_CATEGORY


def test_a_folder_table_streams_like_a_single_file(spark, scratch):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/raw_orders.parquet")
    raw.repartition(3).write.parquet(f"{scratch}/raw_orders.parquet")
    want, got = (facts.orders_silver_stream(spark, d) for d in (data_dir("sf0.001"), scratch))
    assert want.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_later_snapshot_replaces_and_a_reload_does_nothing(spark, scratch):
    def snapshot(name, rows):
        spark.createDataFrame(rows, DIM_CATEGORY.raw_ddl).write.parquet(f"{scratch}/{name}.parquet")

    snapshot("later", [("cha", "tea"), ("pao", "bread")])
    snapshot("earlier", [("cha", "herbs")])
    snapshot("none", [])
    tables = DimensionTables(f"{scratch}/category")
    seen = []
    for name in ("none", "earlier", "later", "later"):
        gate = load_dimension(spark, scratch, DIM_CATEGORY, tables, f"{scratch}/log", raw_name=name)
        seen.append((sorted(r[:2] for r in map(tuple, typed_dimension(spark, DIM_CATEGORY, tables).collect())), gate.overall_success))
    assert seen[0][0] == []
    assert [rows for rows, _ in seen[1:]] == [[("cha", "herbs")], [("cha", "tea"), ("pao", "bread")], [("cha", "tea"), ("pao", "bread")]]
