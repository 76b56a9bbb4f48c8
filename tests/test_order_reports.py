"""Reports over typed tables, snapshots and rejects, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from tablesets import data_dir

from stratum.operators import marts
from stratum.operators.checks import offending_rows, validate
from stratum.operators.current_state import fact_candidates, unrecovered
from stratum.plans import facts, gates
from stratum.plans.dimensions import key_changes, snapshot_key_changes
from stratum.retail import DIM_GEOLOCATION, DIMENSIONS, FACT_ORDER_PAYMENTS, RAW_TABLES
from stratum.spec import Check


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_lines_and_payments_do_not_multiply(spark):
    lines = spark.createDataFrame(
        [("a", Decimal("10.00"), Decimal("1.50")), ("a", Decimal("5.00"), None), ("b", Decimal("7.00"), Decimal("0.00"))],
        "order_id string, price decimal(10,2), freight_value decimal(10,2)")
    payments = spark.createDataFrame([("a", Decimal("6.50")), ("a", Decimal("10.00")), ("c", Decimal("3.00"))],
                                     "order_id string, payment_value decimal(10,2)")
    assert rows(marts.order_payment_reconciliation(lines, payments)) == [
        ("a", Decimal("16.50"), Decimal("16.50"), Decimal("0.00")), ("b", Decimal("7.00"), None, None), ("c", None, Decimal("3.00"), None)]


def test_cohorts_count_each_person_once_a_month(spark):
    day = lambda m, d: dt.datetime(2023, m, d)
    orders = spark.createDataFrame(
        [("c1", day(1, 5)), ("c2", day(1, 30)), ("c2", day(3, 1)), ("c3", day(1, 9)), ("c4", day(2, 2)), ("gone", day(1, 1))],
        "customer_id string, order_purchase_timestamp timestamp")
    customers = spark.createDataFrame([("c1", "ann"), ("c2", "ann"), ("c3", "bo"), ("c4", None)],
                                      "customer_id string, customer_unique_id string")
    january = dt.date(2023, 1, 1)
    assert rows(marts.customer_cohort_retention(orders, customers)) == [(january, 0, 2, 2, 1.0), (january, 2, 1, 2, 0.5)]


def test_a_key_is_unrecovered_only_if_no_file_had_it_right(spark):
    def row(order, value, day):
        return order, 1, "boleto", 1, value, f"f{day}.csv", dt.datetime(2023, 1, day)

    raw = spark.createDataFrame(
        [row("fixed", "x", 1), row("fixed", "2.00", 2), row("spoilt", "2.00", 1), row("spoilt", "x", 2),
         row("lost", "x", 1), row("lost", None, 3), row(None, "x", 1)],
        f"{FACT_ORDER_PAYMENTS.raw_ddl}, _source_file string, _ingestion_ts timestamp")
    found = unrecovered(fact_candidates(raw, FACT_ORDER_PAYMENTS), FACT_ORDER_PAYMENTS)
    assert rows(found) == [("order_payments", ["lost", "1"], 2, "payment_value_unparseable", "f3.csv")]


def test_key_changes_ignore_rounding_and_treat_nulls_as_equal(spark):
    nan = float("nan")
    before = [("1", 1.0, nan, "A", None), ("2", 1.0, 2.0, "A", "SP"), ("3", None, 2.0, "A", "SP")]
    after = [("1", 1.0 + 1e-12, nan, "A", None), ("2", 1.0, 2.1, "A", "SP"), ("4", 1.0, 2.0, "A", "SP"), ("5", 1.0, 2.0, "A", "SP")]
    a, b = (spark.createDataFrame(r, DIM_GEOLOCATION.raw_ddl) for r in (before, after))
    assert rows(key_changes(a, b, DIM_GEOLOCATION)) == [(2, 1, 1, 1)]
    assert rows(key_changes(b, a, DIM_GEOLOCATION)) == [(1, 1, 1, 2)]
    assert rows(key_changes(a.limit(0), b.limit(0), DIM_GEOLOCATION)) == [(0, 0, 0, 0)]


def test_every_dimension_has_its_key_changes(spark, scratch):
    for spec in DIMENSIONS:
        for name, keys in ((RAW_TABLES[spec.label], "a b"), (f"{RAW_TABLES[spec.label]}_later", "b c d")):
            no_values = [[key, *[None] * (len(spec.raw_columns) - 1)] for key in keys.split()]
            spark.createDataFrame(no_values, spec.raw_ddl).write.parquet(f"{scratch}/{name}.parquet")
    found = {r.dimension: tuple(r)[1:] for r in snapshot_key_changes(spark, scratch).collect()}
    assert set(found) == {spec.label for spec in DIMENSIONS}
    assert found["customer"] == found["product"] == (2, 0, 1, 1)


def test_offending_rows_add_up_to_the_unexpected_counts(spark):
    df = spark.createDataFrame([("a", 1, 5.0), ("a", 1, float("nan")), (None, None, 50.0), ("b", None, None), (None, 2, 1.0), (None, 2, 2.0)],
                               "k string, n int, x double")
    checks = [Check("rows", "row_count", min_value=99), Check("n_known", "not_null", ("n",)), Check("x_small", "between", ("x",), max_value=9),
              Check("k_known", "in_set", ("k",), value_set=("a",)), Check("k_once", "unique", ("k",)), Check("kn_once", "compound_unique", ("k", "n"))]
    listed = {r["check_id"]: r["count"] for r in offending_rows(df, checks, ("k", "n")).groupBy("check_id").count().collect()}
    assert listed == {"n_known": 2, "x_small": 2, "k_known": 1, "k_once": 2, "kn_once": 4}
    assert {r["check_id"]: r["unexpected_count"] for r in validate(df, checks).collect()} == {**listed, "rows": 0}


def test_every_line_appears_once_in_the_wide_table_and_a_failed_write_keeps_it(spark, scratch):
    from stratum.plans.marts import sales_wide_table
    from stratum.sources.versions import read_newest, write_version

    folder = data_dir("odd")
    wide = sales_wide_table(spark, folder, f"{scratch}/sales")
    lines = facts.order_items_silver_stream(spark, folder).select("order_id", "order_item_id", "price")
    assert wide.select(*lines.columns).exceptAll(lines).isEmpty() and wide.count() == lines.count() > 0
    with pytest.raises(Exception):
        write_version(spark.range(3).selectExpr("raise_error('made up') as x"), f"{scratch}/sales")
    assert read_newest(spark, f"{scratch}/sales").count() == lines.count()


def test_failure_report_agrees_with_the_offending_rows(spark):
    folder = data_dir("odd")
    listed = {(r["asset"], r["check_id"]): r["count"] for r in gates.gate_offending_rows(spark, folder).groupBy("asset", "check_id").count().collect()}
    failed = gates.gate_failure_report(spark, folder).collect()
    assert failed and all(listed.get((r["asset"], r["check_id"]), 0) == r["unexpected_count"] for r in failed)


def test_file_counts_add_up_to_the_reasons(spark):
    folder = data_dir("odd")
    by_file = facts.quarantine_by_file(spark, folder).groupBy("feed", "reason").agg({"rejected_rows": "sum"})
    assert rows(by_file) == rows(facts.fact_quarantine_reasons(spark, folder))
