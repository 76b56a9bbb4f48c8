"""Keyed upsert, the typed stream's micro-batch writer, and CSV landing round trips."""

from __future__ import annotations

import datetime as dt

import pytest
from stratum.retail import FACT_ORDERS
from stratum.sources.files import read_csv, write_csv

ORDERS_RAW = FACT_ORDERS.raw_ddl + ", _source_file string, _ingestion_ts timestamp"


def table(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).drop("_bucket").collect())


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDERS_RAW)


def _order(oid, status, file, at, bought="2024-01-01 10:00:00"):
    return (oid, "c", status, bought, None, None, None, None, file, at)


# Made-up review text with the characters that break naive CSV handling.
AWKWARD = [("r1", "05", 'said "great", twice', "line one\nline two", "\tleading tab", "  edge  "),
           ("r2", "5", None, "", "emoji 😀 ação", "x\r\ny"), ("r3", None, "a,b", '"quoted"', "", None)]


def test_csv_round_trip_keeps_text_nulls_and_empties(spark, scratch):
    ddl = "id string, score string, title string, message string, extra string, tail string"
    write_csv(spark.createDataFrame(AWKWARD, ddl), f"{scratch}/csv")
    back = sorted(tuple(r) for r in read_csv(spark, f"{scratch}/csv", ddl).collect())
    assert back == sorted(AWKWARD)
