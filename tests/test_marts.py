"""Marts: approximate reports against exact answers, and gated publishing."""

from __future__ import annotations

from tablesets import data_dir
from pyspark.sql import functions as F

from stratum.operators import marts
from stratum.plans import marts as mart_jobs
from stratum.retail import DIM_CUSTOMER, FACT_ORDERS


def test_approx_unique_people_within_tolerance(spark):
    folder = data_dir("sf0.01")
    approx = {r["order_date"]: r for r in mart_jobs.approx_daily_unique_customers(spark, folder).collect()}
    orders = mart_jobs.typed_fact(spark, folder, FACT_ORDERS)
    customers = mart_jobs.typed_dimension(spark, folder, DIM_CUSTOMER)
    exact = (orders.join(customers, "customer_id", "left")
             .groupBy(F.to_date("order_purchase_timestamp").alias("d"))
             .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_unique_id").alias("people")).collect())
    assert len(exact) == len(approx)
    for row in exact:
        got = approx[row["d"]]
        assert got["orders"] == row["orders"]
        allowed = 1 if row["people"] < 20 else 0.05 * row["people"]
        assert abs(got["unique_people"] - row["people"]) <= allowed


def test_approx_percentiles_are_actual_values_near_their_ranks(spark):
    folder = data_dir("sf0.01")
    orders = mart_jobs.typed_fact(spark, folder, FACT_ORDERS)
    approx = {r["week_start"]: r for r in mart_jobs.approx_delivery_percentiles(spark, folder).collect()}
    weekly = (orders.filter(F.col("days_to_delivery").isNotNull())
              .groupBy(F.date_trunc("week", "order_purchase_timestamp").alias("w"))
              .agg(F.sort_array(F.collect_list("days_to_delivery")).alias("v")).collect())
    assert len(weekly) == len(approx)
    for row in weekly:
        values, got = row["v"], approx[row["w"]]
        n = len(values)
        assert got["delivered_orders"] == n
        slack = max(1.0, 0.01 * n)
        for q, value in ((0.5, got["p50_days"]), (0.95, got["p95_days"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, "the estimate must be one of the week's values"
            assert min(abs(r - q * n) for r in ranks) <= slack + 1


def test_daily_orders_counts_every_typed_order_once(spark):
    folder = data_dir("sf0.001")
    orders = mart_jobs.typed_fact(spark, folder, FACT_ORDERS)
    total = marts.daily_orders(orders).agg(F.sum("order_count")).first()[0]
    assert total == orders.count()
