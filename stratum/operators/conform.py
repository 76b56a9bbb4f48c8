"""Conformers: raw text rows to typed rows, one `select` per table (orders add one for delivery days).

Every conformer keeps the columns whose names start with `_` (lineage such as
`_source_file` and `_ingestion_ts`) so later steps can order by arrival and
audit where a row came from. Geolocation is the one conformer that
aggregates: sampled points collapse to one row per zip prefix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.parse import (
    days_between,
    lower_case,
    safe_decimal,
    safe_int,
    safe_timestamp,
    title_case,
    upper_case,
)

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
)
PRODUCT_MEASURES = (
    "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
    "product_length_cm", "product_height_cm", "product_width_cm",
)


def _lineage(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("_")]


def _orders(df: DataFrame) -> list[Column]:
    cols = [F.col("order_id"), F.col("customer_id"), lower_case("order_status").alias("order_status")]
    return cols + [safe_timestamp(c).alias(c) for c in ORDER_TIMESTAMPS]


def _order_delivery_days(typed: DataFrame) -> DataFrame:
    """Days from purchase to customer delivery, from the already parsed timestamps."""
    days = days_between("order_delivered_customer_date", "order_purchase_timestamp").alias("days_to_delivery")
    lineage = _lineage(typed)
    rest = [c for c in typed.columns if c not in lineage]
    return typed.select(*rest, days, *lineage)


def _order_items(df: DataFrame) -> list[Column]:
    return [
        F.col("order_id"), F.col("order_item_id").cast("int").alias("order_item_id"), F.col("product_id"),
        F.col("seller_id"), safe_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        safe_decimal("price").alias("price"), safe_decimal("freight_value").alias("freight_value"),
    ]


def _order_payments(df: DataFrame) -> list[Column]:
    return [
        F.col("order_id"), F.col("payment_sequential").cast("int").alias("payment_sequential"),
        lower_case("payment_type").alias("payment_type"),
        F.col("payment_installments").cast("int").alias("payment_installments"),
        safe_decimal("payment_value").alias("payment_value"),
    ]


def _order_reviews(df: DataFrame) -> list[Column]:
    return [
        F.col("review_id"), F.col("order_id"), safe_int("review_score").alias("review_score"),
        F.col("review_comment_title"), F.col("review_comment_message"),
        safe_timestamp("review_creation_date").alias("review_creation_date"),
        safe_timestamp("review_answer_timestamp").alias("review_answer_timestamp"),
    ]


def _customer(df: DataFrame) -> list[Column]:
    return [
        F.col("customer_id"), F.col("customer_unique_id"), F.col("customer_zip_code_prefix"),
        title_case("customer_city").alias("customer_city"), upper_case("customer_state").alias("customer_state"),
    ]


def _product(df: DataFrame) -> list[Column]:
    return [F.col("product_id"), F.col("product_category_name")] + [safe_int(c).alias(c) for c in PRODUCT_MEASURES]


def _seller(df: DataFrame) -> list[Column]:
    return [
        F.col("seller_id"), F.col("seller_zip_code_prefix"), title_case("seller_city").alias("seller_city"),
        upper_case("seller_state").alias("seller_state"),
    ]


def _category(df: DataFrame) -> list[Column]:
    return [F.col("product_category_name"), F.col("product_category_name_english")]


ROW_CONFORMERS: dict[str, Callable[[DataFrame], list[Column]]] = {
    "orders": _orders,
    "order_items": _order_items,
    "order_payments": _order_payments,
    "order_reviews": _order_reviews,
    "customer": _customer,
    "product": _product,
    "seller": _seller,
    "category": _category,
}


def conform_rows(df: DataFrame, conformer: str) -> DataFrame:
    """Type one row per input row with the named conformer, keeping `_`-prefixed lineage columns."""
    try:
        build = ROW_CONFORMERS[conformer]
    except KeyError:
        raise KeyError(f"no row conformer named {conformer!r}") from None
    typed = df.select(*build(df), *_lineage(df))
    # Derived from typed columns in a second projection, so each timestamp is parsed once.
    return _order_delivery_days(typed) if conformer == "orders" else typed


def conform_geolocation(df: DataFrame) -> DataFrame:
    """Collapse sampled points to one row per zip prefix text.

    Means ignore nulls (a NaN makes the mean NaN); city and state are the
    least non-null cleaned values, which is deterministic under any row order.
    Null prefixes form one group of their own, for quarantine.
    """
    return df.groupBy("geolocation_zip_code_prefix").agg(
        F.avg("geolocation_lat").alias("geolocation_lat"),
        F.avg("geolocation_lng").alias("geolocation_lng"),
        F.min(title_case("geolocation_city")).alias("geolocation_city"),
        F.min(upper_case("geolocation_state")).alias("geolocation_state"),
    )
