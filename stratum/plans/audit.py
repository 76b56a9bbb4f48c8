"""Audit reports over the raw feeds and the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.operators import audit
from stratum.operators.conform import ORDER_TIMESTAMPS, PRODUCT_MEASURES, conform_rows
from stratum.operators.current_state import fact_current_state
from stratum.operators.quarantine import count_by_reason, tag_hard_rules
from stratum.plans.marts import typed_fact
from stratum.retail import (
    FACT_ORDER_ITEMS,
    FACT_ORDER_PAYMENTS,
    FACT_ORDER_REVIEWS,
    FACT_ORDERS,
    FEEDS,
    LANDING_EPOCH,
    RAW_TABLES,
)
from stratum.session import use_utc
from stratum.sources.tables import read_table


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and arrival time per landing file of each event feed."""
    return _union([audit.file_row_counts(f, read_table(spark, data_dir, RAW_TABLES[f])) for f in FEEDS])


# Typed columns of the raw tables and how each is parsed.
CAST_COLUMNS = {
    "orders": [(c, "timestamp") for c in ORDER_TIMESTAMPS],
    "order_items": [("shipping_limit_date", "timestamp"), ("price", "decimal"), ("freight_value", "decimal")],
    "order_payments": [("payment_value", "decimal")],
    "order_reviews": [("review_score", "integer"), ("review_creation_date", "timestamp"),
                      ("review_answer_timestamp", "timestamp")],
    "products": [(c, "integer") for c in PRODUCT_MEASURES],
}
CAST_TABLES = {"orders": "raw_orders", "order_items": "raw_order_items", "order_payments": "raw_order_payments",
               "order_reviews": "raw_order_reviews", "products": "raw_products"}


def safe_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table and typed column: non-null texts and how many fail to parse."""
    return _union([audit.cast_failures(name, read_table(spark, data_dir, CAST_TABLES[name]), cols)
                   for name, cols in CAST_COLUMNS.items()])


def latest_item_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest raw version of each order line by arrival, before typing and rules."""
    raw = read_table(spark, data_dir, RAW_TABLES["order_items"])
    return audit.latest_raw_versions(raw, FACT_ORDER_ITEMS.keys, FACT_ORDER_ITEMS.raw_columns)


def order_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw order row labelled with the first hard rule it breaks; rows per label, null included."""
    use_utc(spark)
    raw = read_table(spark, data_dir, RAW_TABLES["orders"]).select(*FACT_ORDERS.raw_columns)
    return count_by_reason(tag_hard_rules(conform_rows(raw, FACT_ORDERS.conformer), FACT_ORDERS.hard_rules))


def orphan_fact_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines, payments and reviews whose order is missing from the typed orders."""
    orders = typed_fact(spark, data_dir, FACT_ORDERS)
    specs = (FACT_ORDER_ITEMS, FACT_ORDER_PAYMENTS, FACT_ORDER_REVIEWS)
    return _union([audit.orphans(s.label, typed_fact(spark, data_dir, s), orders) for s in specs])


def late_review_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reviews per lag between their landing window and their order's purchase window."""
    use_utc(spark)
    reviews = fact_current_state(read_table(spark, data_dir, RAW_TABLES["order_reviews"]), FACT_ORDER_REVIEWS,
                                 with_lineage=True)
    return audit.review_arrival_lag(reviews, typed_fact(spark, data_dir, FACT_ORDERS), LANDING_EPOCH)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the raw tables with its nulls, blanks, lengths and most frequent value, to take rules and thresholds from."""
    use_utc(spark)
    return _union([audit.column_profile(name, read_table(spark, data_dir, name)) for name in RAW_TABLES.values()])
