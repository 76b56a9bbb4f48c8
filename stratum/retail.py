"""The marketplace configuration: eleven table contracts over nine raw inputs.

Four event feeds (orders, order lines, payments, reviews) become typed fact
tables; five snapshots become typed dimensions; two marts are built from the
typed orders. Each contract lists its hard rules in evaluation order and the
checks its gate runs.
"""

from __future__ import annotations

import datetime as dt

from stratum.spec import Check, HardRule, TableSpec, null_rule

# The 27 two-letter Brazilian state codes accepted by the state checks.
BRAZIL_STATES = (
    "AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT", "PA",
    "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO",
)

# The eight order statuses the orders gate accepts.
ORDER_STATUSES = (
    "delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved",
)

# The five payment types the payments gate accepts.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

RAW_ORDERS_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
)
RAW_ITEMS_COLUMNS = (
    "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
)
RAW_PAYMENTS_COLUMNS = ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")
RAW_REVIEWS_COLUMNS = (
    "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
    "review_creation_date", "review_answer_timestamp",
)
RAW_CUSTOMERS_COLUMNS = (
    "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
)
RAW_PRODUCTS_COLUMNS = (
    "product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
    "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
)
RAW_SELLERS_COLUMNS = ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")
RAW_GEOLOCATION_COLUMNS = (
    "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state",
)
RAW_CATEGORY_COLUMNS = ("product_category_name", "product_category_name_english")


def _ddl(columns: tuple[str, ...], types: dict[str, str] | None = None) -> str:
    types = types or {}
    return ", ".join(f"`{c}` {types.get(c, 'string')}" for c in columns)


FACT_ORDERS = TableSpec(
    name="fact_orders",
    label="orders",
    raw_columns=RAW_ORDERS_COLUMNS,
    keys=("order_id",),
    conformer="orders",
    columns=RAW_ORDERS_COLUMNS + ("days_to_delivery",),
    hard_rules=(
        null_rule("order_id", "order_id_null"),
        null_rule("customer_id", "customer_id_null"),
        null_rule("order_status", "order_status_null"),
        null_rule("order_purchase_timestamp", "purchase_ts_unparseable"),
    ),
    checks=(
        Check("order_id_unique", "unique", ("order_id",), "critical",
              rationale="An order appears once in the current-state table."),
        Check("order_status_in_set", "in_set", ("order_status",), "critical", value_set=ORDER_STATUSES,
              rationale="Unknown statuses break the daily mart's grouping."),
        Check("days_to_delivery_plausible", "between", ("days_to_delivery",), "warning", mostly=0.99,
              min_value=0, max_value=90, rationale="Deliveries take days to weeks."),
        Check("delivery_after_purchase", "pair_order",
              ("order_delivered_customer_date", "order_purchase_timestamp"), "warning",
              rationale="A delivery cannot precede its purchase."),
        Check("approval_after_purchase", "pair_order", ("order_approved_at", "order_purchase_timestamp"), "warning",
              rationale="An approval cannot precede its purchase."),
        Check("row_count_plausible", "row_count", (), "critical", min_value=1, max_value=10_000_000,
              rationale="An empty or runaway table means a broken load."),
    ),
    raw_ddl=_ddl(RAW_ORDERS_COLUMNS),
)

# Two of the gate's row-level checks as hard rules, for rebuilding the orders without such rows.
STRICTER_ORDER_RULES = (
    HardRule("order_status_unknown", f"order_status NOT IN {ORDER_STATUSES}"),
    HardRule("delivered_before_purchase", "order_delivered_customer_date < order_purchase_timestamp"),
)

FACT_ORDER_ITEMS = TableSpec(
    name="fact_order_items",
    label="order_items",
    raw_columns=RAW_ITEMS_COLUMNS,
    keys=("order_id", "order_item_id"),
    conformer="order_items",
    columns=RAW_ITEMS_COLUMNS,
    hard_rules=(
        null_rule("order_id", "order_id_null"),
        null_rule("order_item_id", "order_item_id_null"),
        null_rule("product_id", "product_id_null"),
        null_rule("price", "price_unparseable"),
    ),
    checks=(
        Check("compound_pk_unique", "compound_unique", ("order_id", "order_item_id"), "critical",
              rationale="A line appears once per order."),
        Check("order_item_id_plausible", "between", ("order_item_id",), "warning", min_value=1, max_value=100,
              rationale="Orders hold a handful of lines."),
        Check("price_plausible", "between", ("price",), "critical", min_value=0, max_value=100000,
              rationale="Prices are positive and bounded."),
        Check("freight_plausible", "between", ("freight_value",), "warning", mostly=0.999,
              min_value=0, max_value=10000, rationale="Freight is rarely negative or huge."),
        Check("seller_id_not_null", "not_null", ("seller_id",), "critical",
              rationale="Every line is sold by someone."),
        Check("shipping_limit_present", "not_null", ("shipping_limit_date",), "warning", mostly=0.99,
              rationale="Most lines carry a shipping deadline."),
    ),
    raw_ddl=_ddl(RAW_ITEMS_COLUMNS, {"order_item_id": "int"}),
)

FACT_ORDER_PAYMENTS = TableSpec(
    name="fact_order_payments",
    label="order_payments",
    raw_columns=RAW_PAYMENTS_COLUMNS,
    keys=("order_id", "payment_sequential"),
    conformer="order_payments",
    columns=RAW_PAYMENTS_COLUMNS,
    hard_rules=(
        null_rule("order_id", "order_id_null"),
        null_rule("payment_sequential", "payment_sequential_null"),
        null_rule("payment_value", "payment_value_unparseable"),
    ),
    checks=(
        Check("compound_pk_unique", "compound_unique", ("order_id", "payment_sequential"), "critical",
              rationale="A payment number appears once per order."),
        Check("payment_type_in_set", "in_set", ("payment_type",), "critical", value_set=PAYMENT_TYPES,
              rationale="Unknown payment types break the payment mix."),
        Check("payment_value_plausible", "between", ("payment_value",), "critical", min_value=0, max_value=100000,
              rationale="Payments are positive and bounded."),
        Check("installments_plausible", "between", ("payment_installments",), "warning", mostly=0.999,
              min_value=0, max_value=24, rationale="Installments rarely exceed two years."),
    ),
    raw_ddl=_ddl(RAW_PAYMENTS_COLUMNS, {"payment_sequential": "int", "payment_installments": "int"}),
)

FACT_ORDER_REVIEWS = TableSpec(
    name="fact_order_reviews",
    label="order_reviews",
    raw_columns=RAW_REVIEWS_COLUMNS,
    keys=("review_id",),
    conformer="order_reviews",
    columns=RAW_REVIEWS_COLUMNS,
    hard_rules=(
        null_rule("review_id", "review_id_null"),
        null_rule("order_id", "order_id_null"),
        null_rule("review_score", "review_score_unparseable"),
    ),
    checks=(
        Check("review_id_unique", "unique", ("review_id",), "critical", rationale="A review appears once."),
        Check("review_score_in_range", "between", ("review_score",), "critical", min_value=1, max_value=5,
              rationale="Scores are one to five stars."),
        Check("answer_after_creation", "pair_order", ("review_answer_timestamp", "review_creation_date"),
              "warning", rationale="A review is answered after it is created."),
    ),
    raw_ddl=_ddl(RAW_REVIEWS_COLUMNS),
)

DIM_CUSTOMER = TableSpec(
    name="dim_customer",
    label="customer",
    raw_columns=RAW_CUSTOMERS_COLUMNS,
    keys=("customer_id",),
    conformer="customer",
    columns=RAW_CUSTOMERS_COLUMNS,
    hard_rules=(null_rule("customer_id", "customer_id_null"),),
    checks=(
        Check("customer_id_unique", "unique", ("customer_id",), "critical", rationale="One row per customer id."),
        Check("row_count_not_empty", "row_count", (), "critical", min_value=1, rationale="The snapshot loaded."),
        Check("customer_state_valid", "in_set", ("customer_state",), "warning", value_set=BRAZIL_STATES,
              rationale="States are Brazilian state codes."),
    ),
    raw_ddl=_ddl(RAW_CUSTOMERS_COLUMNS),
)

DIM_PRODUCT = TableSpec(
    name="dim_product",
    label="product",
    raw_columns=RAW_PRODUCTS_COLUMNS,
    keys=("product_id",),
    conformer="product",
    columns=RAW_PRODUCTS_COLUMNS,
    hard_rules=(null_rule("product_id", "product_id_null"),),
    checks=(
        Check("product_id_unique", "unique", ("product_id",), "critical", rationale="One row per product id."),
        Check("row_count_not_empty", "row_count", (), "critical", min_value=1, rationale="The snapshot loaded."),
        Check("category_mostly_present", "not_null", ("product_category_name",), "warning", mostly=0.99,
              rationale="Most products have a category."),
        Check("weight_plausible", "between", ("product_weight_g",), "warning", mostly=0.99,
              min_value=1, max_value=100000, rationale="Weights are positive and bounded."),
    ),
    raw_ddl=_ddl(RAW_PRODUCTS_COLUMNS),
)

DIM_SELLER = TableSpec(
    name="dim_seller",
    label="seller",
    raw_columns=RAW_SELLERS_COLUMNS,
    keys=("seller_id",),
    conformer="seller",
    columns=RAW_SELLERS_COLUMNS,
    hard_rules=(null_rule("seller_id", "seller_id_null"),),
    checks=(
        Check("seller_id_unique", "unique", ("seller_id",), "critical", rationale="One row per seller id."),
        Check("row_count_not_empty", "row_count", (), "critical", min_value=1, rationale="The snapshot loaded."),
        Check("seller_state_valid", "in_set", ("seller_state",), "warning", value_set=BRAZIL_STATES,
              rationale="States are Brazilian state codes."),
    ),
    raw_ddl=_ddl(RAW_SELLERS_COLUMNS),
)

DIM_GEOLOCATION = TableSpec(
    name="dim_geolocation",
    label="geolocation",
    raw_columns=RAW_GEOLOCATION_COLUMNS,
    keys=("geolocation_zip_code_prefix",),
    conformer="geolocation",
    columns=RAW_GEOLOCATION_COLUMNS,
    hard_rules=(null_rule("geolocation_zip_code_prefix", "zip_prefix_null"),),
    checks=(
        Check("zip_prefix_unique", "unique", ("geolocation_zip_code_prefix",), "critical",
              rationale="One centroid per zip prefix."),
        Check("row_count_not_empty", "row_count", (), "critical", min_value=1, rationale="The snapshot loaded."),
        Check("lat_in_brazil_bbox", "between", ("geolocation_lat",), "warning", mostly=0.99,
              min_value=-34, max_value=5, rationale="Points lie in Brazil."),
        Check("lng_in_brazil_bbox", "between", ("geolocation_lng",), "warning", mostly=0.99,
              min_value=-75, max_value=-33, rationale="Points lie in Brazil."),
    ),
    raw_ddl=_ddl(RAW_GEOLOCATION_COLUMNS, {"geolocation_lat": "double", "geolocation_lng": "double"}),
)

DIM_CATEGORY = TableSpec(
    name="dim_category",
    label="category",
    raw_columns=RAW_CATEGORY_COLUMNS,
    keys=("product_category_name",),
    conformer="category",
    columns=RAW_CATEGORY_COLUMNS,
    hard_rules=(null_rule("product_category_name", "category_name_null"),),
    checks=(
        Check("category_name_unique", "unique", ("product_category_name",), "critical",
              rationale="One translation per category."),
        Check("english_translation_present", "not_null", ("product_category_name_english",), "critical",
              rationale="Every category is translated."),
        Check("row_count_in_range", "row_count", (), "warning", min_value=50, max_value=200,
              rationale="The translation list is about seventy names."),
    ),
    raw_ddl=_ddl(RAW_CATEGORY_COLUMNS),
)

DAILY_ORDERS_CHECKS = (
    Check("row_count_not_empty", "row_count", (), "critical", min_value=1, rationale="The mart has rows."),
    Check("order_date_not_null", "not_null", ("order_date",), "critical", rationale="Every row has a day."),
    Check("order_count_non_negative", "between", ("order_count",), "critical", min_value=0,
          rationale="Counts are not negative."),
    Check("natural_key_unique", "compound_unique", ("order_date", "order_status"), "critical",
          rationale="One row per day and status."),
)

DELIVERY_PERFORMANCE_CHECKS = (
    Check("row_count_not_empty", "row_count", (), "critical", min_value=1, rationale="The mart has rows."),
    Check("week_start_not_null", "not_null", ("week_start",), "critical", rationale="Every row has a week."),
    Check("week_start_unique", "unique", ("week_start",), "critical", rationale="One row per week."),
    Check("delivered_orders_non_negative", "between", ("delivered_orders",), "critical", min_value=0,
          rationale="Counts are not negative."),
    Check("avg_delivery_plausible", "between", ("avg_days_to_delivery",), "warning", mostly=0.99,
          min_value=0, max_value=90, rationale="Mean delivery takes days to weeks."),
    Check("p95_delivery_plausible", "between", ("p95_days_to_delivery",), "warning", mostly=0.99,
          min_value=0, max_value=120, rationale="Slow deliveries stay within four months."),
)

FACTS = (FACT_ORDERS, FACT_ORDER_ITEMS, FACT_ORDER_PAYMENTS, FACT_ORDER_REVIEWS)
DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER, DIM_GEOLOCATION, DIM_CATEGORY)
SPECS = {s.name: s for s in FACTS + DIMENSIONS}
MART_CHECKS = {"daily_orders": DAILY_ORDERS_CHECKS, "delivery_performance": DELIVERY_PERFORMANCE_CHECKS}

# Raw table holding each feed or snapshot, under the data folder.
RAW_TABLES = {
    "orders": "raw_orders",
    "order_items": "raw_order_items",
    "order_payments": "raw_order_payments",
    "order_reviews": "raw_order_reviews",
    "customer": "raw_customers",
    "product": "raw_products",
    "seller": "raw_sellers",
    "geolocation": "raw_geolocation",
    "category": "raw_category_names",
}
FEEDS = ("orders", "order_items", "order_payments", "order_reviews")

# First day of landing window 0: landing folders `batch_NNNN` count 7-day windows from this Monday.
LANDING_EPOCH = dt.date(2022, 1, 3)


def spec_for(label: str) -> TableSpec:
    for s in FACTS + DIMENSIONS:
        if s.label == label:
            return s
    raise KeyError(label)
