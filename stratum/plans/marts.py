"""Marts and fact-to-dimension reports over the typed tables.

Each report starts from the raw tables and applies the same typing,
deduplication and rules as the typed streams and dimension loads (without
writing those tables), then aggregates. The two published marts go
through `publish_gated`: the candidate is gated before it replaces the mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.operators import marts
from stratum.operators.current_state import dimension_current_state, fact_current_state
from stratum.operators.publish import publish_gated
from stratum.retail import (
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_GEOLOCATION,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_ORDER_ITEMS,
    FACT_ORDER_PAYMENTS,
    FACT_ORDER_REVIEWS,
    FACT_ORDERS,
    MART_CHECKS,
    RAW_TABLES,
)
from stratum.session import new_run_folder, use_utc
from stratum.sources.tables import read_table
from stratum.sources.versions import read_newest, write_version
from stratum.spec import TableSpec


def typed_fact(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """The typed current state of a fact feed, as its stream leaves it."""
    use_utc(spark)
    return fact_current_state(read_table(spark, data_dir, RAW_TABLES[spec.label]), spec)


def typed_dimension(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """The typed dimension one load of its snapshot leaves."""
    use_utc(spark)
    return dimension_current_state(read_table(spark, data_dir, RAW_TABLES[spec.label]), spec)


def _published(spark: SparkSession, candidate: DataFrame, asset: str) -> DataFrame:
    work = new_run_folder(spark, asset)
    outcome = publish_gated(candidate, MART_CHECKS[asset], asset, f"{work}/{asset}", work, f"{work}/run_log")
    outcome.gate.raise_if_blocked()
    return read_newest(spark, f"{work}/{asset}")


def daily_orders_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders per UTC purchase date and status, gated before it is published."""
    return _published(spark, marts.daily_orders(typed_fact(spark, data_dir, FACT_ORDERS)), "daily_orders")


def delivery_performance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean, exact p95 and count of delivery days, gated before it is published."""
    return _published(spark, marts.delivery_performance(typed_fact(spark, data_dir, FACT_ORDERS)),
                      "delivery_performance")


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly median and p95 delivery days from a bounded-memory sketch."""
    return marts.approx_delivery_percentiles(typed_fact(spark, data_dir, FACT_ORDERS))


def weekly_on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of delivered orders that arrived by their estimated date, per purchase week."""
    return marts.weekly_on_time_rate(typed_fact(spark, data_dir, FACT_ORDERS))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item revenue and freight per UTC purchase date."""
    return marts.daily_revenue(typed_fact(spark, data_dir, FACT_ORDER_ITEMS), typed_fact(spark, data_dir, FACT_ORDERS))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and item revenue per English product category."""
    return marts.revenue_by_category(typed_fact(spark, data_dir, FACT_ORDER_ITEMS),
                                     typed_dimension(spark, data_dir, DIM_PRODUCT),
                                     typed_dimension(spark, data_dir, DIM_CATEGORY))


def revenue_by_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and item revenue per customer state."""
    return marts.revenue_by_customer_state(typed_fact(spark, data_dir, FACT_ORDER_ITEMS),
                                           typed_fact(spark, data_dir, FACT_ORDERS),
                                           typed_dimension(spark, data_dir, DIM_CUSTOMER))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: lines, orders, revenue and mean review score of its orders."""
    return marts.seller_scorecard(typed_fact(spark, data_dir, FACT_ORDER_ITEMS),
                                  typed_fact(spark, data_dir, FACT_ORDER_REVIEWS))


def review_scores_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and mean score per English category of the reviewed orders' lines."""
    return marts.review_scores_by_category(typed_fact(spark, data_dir, FACT_ORDER_REVIEWS),
                                           typed_fact(spark, data_dir, FACT_ORDER_ITEMS),
                                           typed_dimension(spark, data_dir, DIM_PRODUCT),
                                           typed_dimension(spark, data_dir, DIM_CATEGORY))


def payment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and paid value per purchase month and type, with each type's share."""
    return marts.payment_mix_monthly(typed_fact(spark, data_dir, FACT_ORDER_PAYMENTS),
                                     typed_fact(spark, data_dir, FACT_ORDERS))


def customer_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typed customer with its zip prefix's centroid, when one exists."""
    return marts.customer_geolocation(typed_dimension(spark, data_dir, DIM_CUSTOMER),
                                      typed_dimension(spark, data_dir, DIM_GEOLOCATION))


def approx_daily_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and estimated distinct people ordering, per UTC purchase date."""
    return marts.approx_daily_unique_customers(typed_fact(spark, data_dir, FACT_ORDERS),
                                               typed_dimension(spark, data_dir, DIM_CUSTOMER))


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each order's lines cost against what was paid for it; balanced orders included."""
    return marts.order_payment_reconciliation(typed_fact(spark, data_dir, FACT_ORDER_ITEMS),
                                              typed_fact(spark, data_dir, FACT_ORDER_PAYMENTS))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people of each first-purchase month order again, by months since."""
    return marts.customer_cohort_retention(typed_fact(spark, data_dir, FACT_ORDERS),
                                           typed_dimension(spark, data_dir, DIM_CUSTOMER))


def sales_wide_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One wide row per order line for BI tools, written in full as the newest version of the table at `target`."""
    wide = marts.sales_wide_table(
        typed_fact(spark, data_dir, FACT_ORDER_ITEMS), typed_fact(spark, data_dir, FACT_ORDERS),
        *[typed_dimension(spark, data_dir, d) for d in (DIM_CUSTOMER, DIM_SELLER, DIM_PRODUCT, DIM_CATEGORY)])
    target = target or f"{new_run_folder(spark, 'sales')}/sales_wide_table"
    write_version(wide, target)
    return read_newest(spark, target)


def shipping_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far goods travel between two states, what their freight costs and how long they take."""
    return marts.shipping_routes(typed_fact(spark, data_dir, FACT_ORDER_ITEMS), typed_fact(spark, data_dir, FACT_ORDERS),
                                 *[typed_dimension(spark, data_dir, d) for d in (DIM_CUSTOMER, DIM_SELLER, DIM_GEOLOCATION)])
