"""Typing, deduplication and hard rules on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from stratum.functions.parse import days_between, safe_decimal, safe_int, safe_timestamp, week_start
from stratum.operators.conform import conform_geolocation, conform_rows
from stratum.operators.current_state import (
    dimension_candidates,
    fact_candidates,
    fact_current_state,
    passing,
    rejected,
)
from stratum.operators.dedupe import greatest_per_key, latest_per_key
from stratum.operators.quarantine import REASON, tag_hard_rules
from stratum.retail import DIM_CUSTOMER, DIM_GEOLOCATION, FACT_ORDER_ITEMS, FACT_ORDERS
from stratum.spec import HardRule

ORDERS_DDL = FACT_ORDERS.raw_ddl + ", _source_file string, _ingestion_ts timestamp"
ITEMS_DDL = FACT_ORDER_ITEMS.raw_ddl + ", _source_file string, _ingestion_ts timestamp"
T0 = dt.datetime(2024, 1, 8, 3, 0)
T1 = dt.datetime(2024, 1, 15, 3, 0)


def order(oid, status, bought="2024-01-01 10:00:00", delivered=None, customer="c1", file="f1", at=T0):
    return (oid, customer, status, bought, None, None, delivered, None, file, at)


def test_timestamp_text_forms(spark):
    texts = ["2023-05-01 14:03:22", "2023-05-01T14:03:22", "2023-05-01", "2023-02-30 10:00:00", "junk", "",
             " 2023-05-01", "31/12/2023 10:00", "2023-05-01 14:03:60", "2023-05-01 24:00:00", "2023-05-01 14:03:22\n", "2023-05-01\n", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "s string").select(safe_timestamp("s")).collect()]
    assert got == [dt.datetime(2023, 5, 1, 14, 3, 22), dt.datetime(2023, 5, 1, 14, 3, 22), dt.datetime(2023, 5, 1),
                   None, None, None, None, None, None, None, None, None, None]


def test_money_and_integer_text(spark):
    texts = ["58.90", " 12.5 ", "1.005", "1.234,50", "R$ 59,90", "NaN", "1e3", "99999999.999", "", "-3", None]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(safe_decimal("s"), safe_int("s")).collect()
    assert [r[0] for r in rows] == [Decimal("58.90"), Decimal("12.50"), Decimal("1.01"), None, None, None, None,
                                    None, None, Decimal("-3.00"), None]
    assert [r[1] for r in rows] == [None, None, None, None, None, None, None, None, None, -3, None]
    scores = spark.createDataFrame([(t,) for t in ["5", " 5", "4.0", "cinco", "6"]], "s string")
    assert [r[0] for r in scores.select(safe_int("s")).collect()] == [5, 5, None, None, 6]


def test_days_are_calendar_days_and_weeks_start_on_monday(spark):
    df = spark.createDataFrame([("2024-01-07 23:59:00", "2024-01-08 00:01:00")], "a string, b string")
    row = df.select(days_between(safe_timestamp("b"), safe_timestamp("a")).alias("d"),
                    week_start(safe_timestamp("a")).alias("sunday_week"),
                    week_start(safe_timestamp("b")).alias("monday_week")).first()
    assert row["d"] == 1
    assert row["sunday_week"] == dt.datetime(2024, 1, 1)
    assert row["monday_week"] == dt.datetime(2024, 1, 8)


def test_order_days_count_midnights_and_may_be_negative(spark):
    raw = spark.createDataFrame([order("late", "DeLiVeReD", bought="2022-02-27 23:59:59", delivered="2022-03-01"),
                                 order("early", "delivered", bought="2022-03-01T00:00:00", delivered="2022-02-28 23:00:00"),
                                 order("none", None)], ORDERS_DDL)
    rows = {r["order_id"]: (r["order_status"], r["days_to_delivery"]) for r in conform_rows(raw, "orders").collect()}
    assert rows == {"late": ("delivered", 2), "early": ("delivered", -1), "none": (None, None)}


def test_customer_text_changes_case_only(spark):
    raw = spark.createDataFrame([("k1", "p1", "00007", "  porto VELHO", "ro"), ("k2", "p1", None, "óbidos", "pA"),
                                 ("k3", None, "7", None, "")], DIM_CUSTOMER.raw_ddl)
    rows = {r["customer_id"]: (r["customer_zip_code_prefix"], r["customer_city"], r["customer_state"])
            for r in conform_rows(raw, "customer").collect()}
    assert rows == {"k1": ("00007", "  Porto Velho", "RO"), "k2": (None, "Óbidos", "PA"), "k3": ("7", None, "")}


def test_zip_prefixes_become_one_mean_point(spark):
    raw = spark.createDataFrame([("20", 2.0, 10.0, None, None), ("20", 4.0, 40.0, "niterói", "rj"), ("20", None, 10.0, None, None),
                                 ("31", float("nan"), 0.5, "ouro preto", None), (None, 9.0, 9.0, "nowhere", "zz")],
                                DIM_GEOLOCATION.raw_ddl)
    rows = {r["geolocation_zip_code_prefix"]: r for r in conform_geolocation(raw).collect()}
    point = rows["20"]
    assert (point["geolocation_lat"], point["geolocation_lng"]) == (3.0, 20.0)
    assert (point["geolocation_city"], point["geolocation_state"]) == ("Niterói", "RJ")
    assert math.isnan(rows["31"]["geolocation_lat"]) and rows["31"]["geolocation_lng"] == 0.5
    assert [r[REASON] for r in rejected(dimension_candidates(raw, DIM_GEOLOCATION)).collect()] == ["zip_prefix_null"]


def test_latest_file_wins_and_ties_break_on_columns(spark):
    raw = spark.createDataFrame([order("o1", "shipped", file="f1", at=T0),
                                 order("o1", "delivered", delivered="2024-01-02 10:00:00", file="f2", at=T1),
                                 order("o2", "approved", file="f1", at=T0), order("o2", "canceled", file="f1", at=T0)],
                                ORDERS_DDL)
    rows = {r["order_id"]: r["order_status"] for r in fact_current_state(raw, FACT_ORDERS).collect()}
    # o1: the later file wins; o2: two rows in one file tie on arrival, the greater text wins.
    assert rows == {"o1": "delivered", "o2": "canceled"}


def test_line_number_is_part_of_the_line_key(spark):
    def line(number, price, file, at):
        return ("basket", number, "tea", "shop", None, price, "0", file, at)

    rows = [line(7, "3.30", "b", T1), line(7, "9.90", "a", T0), line(8, "3.30", "a", T0), line(8, "3.10", "a", T0)]
    got = fact_current_state(spark.createDataFrame(rows, ITEMS_DDL), FACT_ORDER_ITEMS)
    assert sorted((r["order_item_id"], r["price"]) for r in got.collect()) == [(7, Decimal("3.30")), (8, Decimal("3.30"))]


def test_bad_newest_version_keeps_the_good_older_row(spark):
    raw = spark.createDataFrame([order("o1", "shipped", file="f1", at=T0),
                                 order("o1", "delivered", bought="junk", file="f2", at=T1)], ORDERS_DDL)
    assert [r["order_status"] for r in fact_current_state(raw, FACT_ORDERS).collect()] == ["shipped"]
    assert [r[REASON] for r in rejected(fact_candidates(raw, FACT_ORDERS)).collect()] == ["purchase_ts_unparseable"]


def test_null_keys_stand_alone_and_all_reach_quarantine(spark):
    raw = spark.createDataFrame([order(None, "shipped"), order(None, "shipped"), order(None, "created"),
                                 order("o9", "shipped", bought=None)], ORDERS_DDL)
    reasons = sorted(r[REASON] for r in rejected(fact_candidates(raw, FACT_ORDERS)).collect())
    assert reasons == ["order_id_null"] * 3 + ["purchase_ts_unparseable"]
    assert passing(fact_candidates(raw, FACT_ORDERS)).count() == 0


def test_first_true_rule_wins_and_null_conditions_do_not_fire(spark):
    rules = (HardRule("it's first", "a IS NULL"), HardRule("second", "b IS NULL"), HardRule("never", "a > 5"))
    df = spark.createDataFrame([(None, None), (1, None), (None, 2), (1, 2)], "a int, b int")
    labels = [r[REASON] for r in tag_hard_rules(df, rules).collect()]
    assert labels == ["it's first", "second", "it's first", None]
    assert [r[REASON] for r in tag_hard_rules(df, ()).collect()] == [None] * 4
    labelled = tag_hard_rules(df, rules)
    assert passing(labelled).count() == 1 and rejected(labelled).count() == 3


def test_dedupe_does_not_depend_on_partitioning(spark):
    rows = [(f"k{i % 7}", f"v{(i * 13) % 11}", str(i % 3) if i % 5 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, a string, b string")
    one = sorted(greatest_per_key(df.coalesce(1), ["k"], ["a", "b"]).collect())
    many = sorted(greatest_per_key(df.repartition(16), ["k"], ["a", "b"]).collect())
    assert one == many and len(one) == 7
    seq = spark.createDataFrame([("k", 1, "x"), ("k", 2, "y"), ("k", 2, "z")], "k string, s int, v string")
    assert latest_per_key(seq, ["k"], ["s"]).first()["v"] == "z"
