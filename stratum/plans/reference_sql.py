"""DuckDB SQL stating what each report returns, for checking the Spark jobs against.

Every statement runs over the raw tables registered as views under their
own names (`raw_orders`, `raw_customers`, ...). The SQL is written from the
contracts in `stratum.retail`, independently of the Spark code paths: window
functions with `row_number()` instead of struct aggregates, `strptime` instead
of `make_timestamp`, and so on.
"""

from __future__ import annotations

from stratum.retail import (
    DAILY_ORDERS_CHECKS,
    DELIVERY_PERFORMANCE_CHECKS,
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_GEOLOCATION,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_ORDER_ITEMS,
    FACT_ORDER_PAYMENTS,
    FACT_ORDER_REVIEWS,
    FACT_ORDERS,
    LANDING_EPOCH,
)
from stratum.spec import Check, TableSpec

DATE_ONLY = r"\d{4}-\d{2}-\d{2}"
DATE_TIME = r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}"
PLAIN_DECIMAL = r"\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*"
PLAIN_INTEGER = r"\s*[+-]?\d+\s*"


def ts(c: str) -> str:
    """Accepted timestamp text to TIMESTAMP (UTC wall time), else NULL."""
    return (f"(CASE WHEN regexp_full_match({c}, '{DATE_ONLY}') THEN try_strptime({c}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({c}, '{DATE_TIME}') THEN try_strptime(replace({c}, 'T', ' '), "
            f"'%Y-%m-%d %H:%M:%S') END)")


def money(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{PLAIN_DECIMAL}') THEN TRY_CAST({c} AS DECIMAL(10,2)) END)"


def integer(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{PLAIN_INTEGER}') THEN TRY_CAST({c} AS INTEGER) END)"


def title(c: str) -> str:
    return f"array_to_string(list_transform(string_split(lower({c}), ' '), lambda w: upper(w[1]) || w[2:]), ' ')"


def window_of(c: str) -> str:
    return rf"CAST(regexp_extract({c}, 'batch[_=](\d+)', 1) AS INTEGER)"


TYPED_EXPRESSIONS = {
    "orders": [
        "order_id", "customer_id", "lower(order_status) AS order_status",
        *[f"{ts(c)} AS {c}" for c in ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                                      "order_delivered_customer_date", "order_estimated_delivery_date")],
        f"CAST(date_diff('day', CAST({ts('order_purchase_timestamp')} AS DATE), "
        f"CAST({ts('order_delivered_customer_date')} AS DATE)) AS INTEGER) AS days_to_delivery",
    ],
    "order_items": ["order_id", "order_item_id", "product_id", "seller_id",
                    f"{ts('shipping_limit_date')} AS shipping_limit_date", f"{money('price')} AS price",
                    f"{money('freight_value')} AS freight_value"],
    "order_payments": ["order_id", "payment_sequential", "lower(payment_type) AS payment_type",
                       "payment_installments", f"{money('payment_value')} AS payment_value"],
    "order_reviews": ["review_id", "order_id", f"{integer('review_score')} AS review_score", "review_comment_title",
                      "review_comment_message", f"{ts('review_creation_date')} AS review_creation_date",
                      f"{ts('review_answer_timestamp')} AS review_answer_timestamp"],
    "customer": ["customer_id", "customer_unique_id", "customer_zip_code_prefix",
                 f"{title('customer_city')} AS customer_city", "upper(customer_state) AS customer_state"],
    "product": ["product_id", "product_category_name",
                *[f"{integer(c)} AS {c}" for c in ("product_name_lenght", "product_description_lenght",
                                                   "product_photos_qty", "product_weight_g", "product_length_cm",
                                                   "product_height_cm", "product_width_cm")]],
    "seller": ["seller_id", "seller_zip_code_prefix", f"{title('seller_city')} AS seller_city",
               "upper(seller_state) AS seller_state"],
    "category": ["product_category_name", "product_category_name_english"],
}


def _reason(spec: TableSpec) -> str:
    whens = " ".join(f"WHEN {r.condition.replace('`', '')} THEN '{r.reason}'" for r in spec.hard_rules)
    return f"CASE {whens} END"


def _keys_present(spec: TableSpec) -> str:
    return " AND ".join(f"{k} IS NOT NULL" for k in spec.keys)


def _desc_as_text(columns) -> str:
    return ", ".join(f"CAST({c} AS VARCHAR) DESC NULLS LAST" for c in columns)


def labelled_fact_sql(spec: TableSpec, raw_table: str) -> str:
    """Typed candidates of every landing file with their first broken rule (`reason`)."""
    keys = ", ".join(spec.keys)
    cols = ", ".join(spec.raw_columns)
    return f"""
    SELECT *, {_reason(spec)} AS reason FROM (
      SELECT {', '.join(TYPED_EXPRESSIONS[spec.conformer])}, _source_file, _ingestion_ts FROM (
        SELECT {cols}, _source_file, _ingestion_ts FROM (
          SELECT *, row_number() OVER (PARTITION BY {keys}, _source_file, _ingestion_ts
                                       ORDER BY {_desc_as_text(spec.payload_columns)}) AS rn
          FROM {raw_table} WHERE {_keys_present(spec)}) WHERE rn = 1
        UNION ALL
        SELECT {cols}, _source_file, _ingestion_ts FROM {raw_table} WHERE NOT ({_keys_present(spec)})))"""


def change_feed_sql(feed: str, spec: TableSpec, raw_table: str) -> str:
    """Passing candidates that differ from the one before, per key in order of arrival."""
    ordered = f"OVER (PARTITION BY {', '.join(spec.keys)} ORDER BY _ingestion_ts, _source_file)"
    before = ", ".join(f"lag({c}) {ordered} AS before_{c}" for c in spec.columns)
    altered = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM before_{c} THEN '{c}' END" for c in spec.columns)
    return f"""
    SELECT '{feed}' AS feed, [{', '.join(f'CAST({k} AS VARCHAR)' for k in spec.keys)}] AS key_values, _source_file AS source_file,
           CASE WHEN place = 1 THEN 'insert' ELSE 'update' END AS change, CASE WHEN place > 1 THEN altered END AS changed_columns
    FROM (SELECT *, list_filter([{altered}], lambda x: x IS NOT NULL) AS altered
          FROM (SELECT *, row_number() {ordered} AS place, {before} FROM ({labelled_fact_sql(spec, raw_table)}) WHERE reason IS NULL))
    WHERE place = 1 OR len(altered) > 0"""


def typed_fact_sql(spec: TableSpec, raw_table: str, lineage: bool = False) -> str:
    """The current-state table: each key's passing candidate from its latest file."""
    extra = ", _source_file, _ingestion_ts" if lineage else ""
    return f"""
    SELECT {', '.join(spec.columns)}{extra} FROM (
      SELECT *, row_number() OVER (PARTITION BY {', '.join(spec.keys)}
                                   ORDER BY _ingestion_ts DESC, _source_file DESC) AS rn
      FROM ({labelled_fact_sql(spec, raw_table)}) WHERE reason IS NULL) WHERE rn = 1"""


def labelled_dimension_sql(spec: TableSpec, raw_table: str) -> str:
    if spec.conformer == "geolocation":
        typed = f"""
        SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS geolocation_lat,
               avg(geolocation_lng) AS geolocation_lng, min({title('geolocation_city')}) AS geolocation_city,
               min(upper(geolocation_state)) AS geolocation_state
        FROM {raw_table} GROUP BY geolocation_zip_code_prefix"""
    else:
        cols = ", ".join(spec.raw_columns)
        typed = f"""
        SELECT {', '.join(TYPED_EXPRESSIONS[spec.conformer])} FROM (
          SELECT {cols} FROM (
            SELECT *, row_number() OVER (PARTITION BY {', '.join(spec.keys)}
                                         ORDER BY {_desc_as_text(spec.payload_columns)}) AS rn
            FROM {raw_table} WHERE {_keys_present(spec)}) WHERE rn = 1
          UNION ALL SELECT {cols} FROM {raw_table} WHERE NOT ({_keys_present(spec)}))"""
    return f"SELECT *, {_reason(spec)} AS reason FROM ({typed})"


def typed_dimension_sql(spec: TableSpec, raw_table: str) -> str:
    return f"SELECT {', '.join(spec.columns)} FROM ({labelled_dimension_sql(spec, raw_table)}) WHERE reason IS NULL"


TYPED_ORDERS_SQL = typed_fact_sql(FACT_ORDERS, "raw_orders")
TYPED_ORDER_ITEMS_SQL = typed_fact_sql(FACT_ORDER_ITEMS, "raw_order_items")
TYPED_ORDER_PAYMENTS_SQL = typed_fact_sql(FACT_ORDER_PAYMENTS, "raw_order_payments")
TYPED_ORDER_REVIEWS_SQL = typed_fact_sql(FACT_ORDER_REVIEWS, "raw_order_reviews")
CUSTOMER_DIMENSION_SQL = typed_dimension_sql(DIM_CUSTOMER, "raw_customers")
PRODUCT_DIMENSION_SQL = typed_dimension_sql(DIM_PRODUCT, "raw_products")
SELLER_DIMENSION_SQL = typed_dimension_sql(DIM_SELLER, "raw_sellers")
GEOLOCATION_DIMENSION_SQL = typed_dimension_sql(DIM_GEOLOCATION, "raw_geolocation")
CATEGORY_DIMENSION_SQL = typed_dimension_sql(DIM_CATEGORY, "raw_category_names")

FEED_TABLES = (("orders", FACT_ORDERS, "raw_orders"), ("order_items", FACT_ORDER_ITEMS, "raw_order_items"),
               ("order_payments", FACT_ORDER_PAYMENTS, "raw_order_payments"),
               ("order_reviews", FACT_ORDER_REVIEWS, "raw_order_reviews"))
DIMENSION_TABLES = (("customer", DIM_CUSTOMER, "raw_customers"), ("product", DIM_PRODUCT, "raw_products"),
                    ("seller", DIM_SELLER, "raw_sellers"), ("geolocation", DIM_GEOLOCATION, "raw_geolocation"),
                    ("category", DIM_CATEGORY, "raw_category_names"))

FACT_QUARANTINE_REASONS_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, reason, count(*) AS rows FROM ({labelled_fact_sql(spec, table)}) "
    f"WHERE reason IS NOT NULL GROUP BY reason" for feed, spec, table in FEED_TABLES)

DIMENSION_QUARANTINE_REASONS_SQL = " UNION ALL ".join(
    f"SELECT '{dim}' AS dimension, reason, count(*) AS rows FROM ({labelled_dimension_sql(spec, table)}) "
    f"WHERE reason IS NOT NULL GROUP BY reason" for dim, spec, table in DIMENSION_TABLES)

DIMENSION_RELOAD_SQL = " UNION ALL ".join(
    f"SELECT '{dim}' AS dimension, count(*) FILTER (WHERE reason IS NULL) AS typed_rows, "
    f"count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined_rows FROM ({labelled_dimension_sql(spec, table)})"
    for dim, spec, table in DIMENSION_TABLES)

DUPLICATE_DIMENSION_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{dim}' AS dimension, c.k AS key_value, c.copies, v.versions FROM
      (SELECT {spec.keys[0]} AS k, count(*) AS copies FROM {table} WHERE {spec.keys[0]} IS NOT NULL
       GROUP BY 1 HAVING count(*) > 1) c
      JOIN (SELECT {spec.keys[0]} AS k, count(*) AS versions
            FROM (SELECT DISTINCT {', '.join(spec.raw_columns)} FROM {table}) GROUP BY 1) v ON c.k = v.k"""
    for dim, spec, table in DIMENSION_TABLES if dim != "geolocation")


def _check_sql(check: Check, table_sql: str, floating: frozenset[str]) -> str:
    """One result row of one check over the table `t`."""
    t = check.check_type
    head = (f"SELECT '{check.check_id}' AS check_id, '{t}' AS check_type, '{check.column_name}' AS column_name, "
            f"'{check.severity}' AS severity, CAST({check.mostly} AS DOUBLE) AS mostly")
    if t in ("unique", "compound_unique"):
        cols = ", ".join(check.columns)
        present = " OR ".join(f"{c} IS NOT NULL" for c in check.columns)
        body = (f"FROM (SELECT {cols}, count(*) AS n FROM ({table_sql}) GROUP BY ALL) g",
                "coalesce(sum(n), 0)", f"coalesce(sum(n) FILTER (WHERE {present}), 0)",
                f"coalesce(sum(n) FILTER (WHERE ({present}) AND n > 1), 0)")
    else:
        src = f"FROM ({table_sql}) t"
        if t == "not_null":
            c = check.columns[0]
            body = (src, "count(*)", "count(*)", f"count(*) FILTER (WHERE {c} IS NULL)")
        elif t == "between":
            c = check.columns[0]
            bad = [f"isnan({c})"] if c in floating else []
            if check.min_value is not None:
                bad.append(f"{c} < {check.min_value}")
            if check.max_value is not None:
                bad.append(f"{c} > {check.max_value}")
            body = (src, "count(*)", f"count({c})", f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({' OR '.join(bad)}))")
        elif t == "in_set":
            c = check.columns[0]
            values = ", ".join(f"'{v}'" for v in check.value_set)
            body = (src, "count(*)", f"count({c})", f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({values}))")
        elif t == "pair_order":
            a, b = check.columns
            op = ">=" if check.or_equal else ">"
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            body = (src, "count(*)", f"count(*) FILTER (WHERE {both})",
                    f"count(*) FILTER (WHERE {both} AND NOT ({a} {op} {b}))")
        else:
            body = (src, "count(*)", "count(*)", "0")
    frm, element, evaluated, unexpected = body
    if t == "row_count":
        lo = "TRUE" if check.min_value is None else f"element_count >= {check.min_value}"
        hi = "TRUE" if check.max_value is None else f"element_count <= {check.max_value}"
        success = f"({lo} AND {hi})"
    else:
        success = ("(evaluated_count = 0 OR (evaluated_count - unexpected_count) / evaluated_count >= mostly)")
    return (f"SELECT *, {success} AS success FROM ({head}, CAST({element} AS BIGINT) AS element_count, "
            f"CAST({evaluated} AS BIGINT) AS evaluated_count, CAST({unexpected} AS BIGINT) AS unexpected_count {frm})")


def gate_sql(checks, table_sql: str, floating: frozenset[str] = frozenset()) -> str:
    return " UNION ALL ".join(_check_sql(c, table_sql, floating) for c in checks)


DAILY_ORDERS_SQL = f"""
    SELECT CAST(order_purchase_timestamp AS DATE) AS order_date, order_status, count(*) AS order_count
    FROM ({TYPED_ORDERS_SQL}) GROUP BY ALL"""

DELIVERY_PERFORMANCE_SQL = f"""
    SELECT date_trunc('week', order_purchase_timestamp) AS week_start, avg(days_to_delivery) AS avg_days_to_delivery,
           quantile_cont(days_to_delivery, 0.95) AS p95_days_to_delivery, count(*) AS delivered_orders
    FROM ({TYPED_ORDERS_SQL}) WHERE days_to_delivery IS NOT NULL GROUP BY 1"""

WEEKLY_ON_TIME_RATE_SQL = f"""
    SELECT week_start, delivered_orders, on_time_orders, on_time_orders / delivered_orders AS on_time_rate FROM (
      SELECT date_trunc('week', order_purchase_timestamp) AS week_start, count(*) AS delivered_orders,
             count(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE)
                                    <= CAST(order_estimated_delivery_date AS DATE)) AS on_time_orders
      FROM ({TYPED_ORDERS_SQL})
      WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
        AND order_estimated_delivery_date IS NOT NULL GROUP BY 1)"""

DAILY_REVENUE_SQL = f"""
    SELECT CAST(o.order_purchase_timestamp AS DATE) AS order_date, count(DISTINCT l.order_id) AS orders,
           count(*) AS lines, CAST(sum(l.price) AS DECIMAL(20,2)) AS revenue,
           CAST(sum(l.freight_value) AS DECIMAL(20,2)) AS freight
    FROM ({TYPED_ORDER_ITEMS_SQL}) l JOIN ({TYPED_ORDERS_SQL}) o ON l.order_id = o.order_id GROUP BY 1"""

PRODUCT_CATEGORIES_SQL = f"""
    SELECT p.product_id, c.product_category_name_english AS category_english
    FROM ({PRODUCT_DIMENSION_SQL}) p LEFT JOIN ({CATEGORY_DIMENSION_SQL}) c
      ON p.product_category_name = c.product_category_name"""

REVENUE_BY_CATEGORY_SQL = f"""
    SELECT pc.category_english, count(*) AS lines, CAST(sum(l.price) AS DECIMAL(20,2)) AS revenue
    FROM ({TYPED_ORDER_ITEMS_SQL}) l LEFT JOIN ({PRODUCT_CATEGORIES_SQL}) pc ON l.product_id = pc.product_id
    GROUP BY 1"""

REVENUE_BY_CUSTOMER_STATE_SQL = f"""
    SELECT c.customer_state, count(DISTINCT l.order_id) AS orders, CAST(sum(l.price) AS DECIMAL(20,2)) AS revenue
    FROM ({TYPED_ORDER_ITEMS_SQL}) l JOIN ({TYPED_ORDERS_SQL}) o ON l.order_id = o.order_id
    LEFT JOIN ({CUSTOMER_DIMENSION_SQL}) c ON o.customer_id = c.customer_id GROUP BY 1"""

SELLER_SCORECARD_SQL = f"""
    WITH l AS ({TYPED_ORDER_ITEMS_SQL}), r AS ({TYPED_ORDER_REVIEWS_SQL}),
    stats AS (SELECT seller_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
                     CAST(sum(price) AS DECIMAL(20,2)) AS revenue FROM l WHERE seller_id IS NOT NULL GROUP BY 1),
    scores AS (SELECT s.seller_id, avg(r.review_score) AS mean_review_score
               FROM (SELECT DISTINCT seller_id, order_id FROM l WHERE seller_id IS NOT NULL) s
               JOIN r ON s.order_id = r.order_id GROUP BY 1)
    SELECT stats.*, CAST(scores.mean_review_score AS DOUBLE) AS mean_review_score
    FROM stats LEFT JOIN scores ON stats.seller_id = scores.seller_id"""

REVIEW_SCORES_BY_CATEGORY_SQL = f"""
    WITH oc AS (SELECT DISTINCT l.order_id, pc.category_english
                FROM ({TYPED_ORDER_ITEMS_SQL}) l LEFT JOIN ({PRODUCT_CATEGORIES_SQL}) pc ON l.product_id = pc.product_id)
    SELECT oc.category_english, count(*) AS reviews, avg(r.review_score) AS mean_score
    FROM ({TYPED_ORDER_REVIEWS_SQL}) r JOIN oc ON r.order_id = oc.order_id GROUP BY 1"""

PAYMENT_MIX_MONTHLY_SQL = f"""
    SELECT month, payment_type, payments, paid,
           CASE WHEN sum(paid) OVER (PARTITION BY month) = 0 THEN NULL
                ELSE CAST(paid AS DOUBLE) / CAST(sum(paid) OVER (PARTITION BY month) AS DOUBLE) END AS share
    FROM (SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, p.payment_type,
                 count(*) AS payments, CAST(sum(p.payment_value) AS DECIMAL(20,2)) AS paid
          FROM ({TYPED_ORDER_PAYMENTS_SQL}) p JOIN ({TYPED_ORDERS_SQL}) o ON p.order_id = o.order_id GROUP BY 1, 2)"""

CUSTOMER_GEOLOCATION_SQL = f"""
    SELECT c.customer_id, c.customer_zip_code_prefix, g.geolocation_lat AS lat, g.geolocation_lng AS lng,
           g.geolocation_zip_code_prefix IS NOT NULL AS matched
    FROM ({CUSTOMER_DIMENSION_SQL}) c LEFT JOIN ({GEOLOCATION_DIMENSION_SQL}) g
      ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix"""

EVENT_DATES_SQL = f"""
    WITH od AS (SELECT order_id, CAST({ts('order_purchase_timestamp')} AS DATE) AS d FROM raw_orders)
    SELECT 'orders' AS feed, d FROM od WHERE d IS NOT NULL
    UNION ALL SELECT 'order_items', od.d FROM raw_order_items i JOIN od ON i.order_id = od.order_id
      WHERE od.d IS NOT NULL
    UNION ALL SELECT 'order_payments', od.d FROM raw_order_payments p JOIN od ON p.order_id = od.order_id
      WHERE od.d IS NOT NULL
    UNION ALL SELECT 'order_reviews', CAST({ts('review_creation_date')} AS DATE) FROM raw_order_reviews
      WHERE {ts('review_creation_date')} IS NOT NULL"""

EVENT_DATE_BOUNDS_SQL = f"""
    WITH e AS ({EVENT_DATES_SQL}), feeds AS (SELECT unnest(['orders', 'order_items', 'order_payments',
                                                           'order_reviews']) AS feed)
    SELECT feeds.feed, min(e.d) AS first_date, max(e.d) AS last_date, count(e.d) AS dated_rows
    FROM feeds LEFT JOIN e ON feeds.feed = e.feed GROUP BY 1
    UNION ALL SELECT 'all', min(d), max(d), count(*) FROM e"""

WINDOW_ROW_COUNTS_SQL = f"""
    WITH e AS ({EVENT_DATES_SQL}), a AS (SELECT min(d) AS anchor FROM e),
    w AS (SELECT feed, CAST(floor(date_diff('day', a.anchor, e.d) / 7) AS INTEGER) AS "window", a.anchor FROM e, a)
    SELECT feed, "window", CAST(anchor + 7 * "window" AS DATE) AS window_start, count(*) AS row_count
    FROM w GROUP BY feed, "window", anchor"""

REPLAY_EVENT_HISTORY_SQL = f"""
    WITH c AS ({WINDOW_ROW_COUNTS_SQL}), feeds AS (SELECT unnest(['orders', 'order_items', 'order_payments',
                                                                 'order_reviews']) AS feed)
    SELECT feeds.feed, coalesce(sum(row_count), 0) AS rows_written, count(c."window") AS windows,
           min(c."window") AS first_window, max(c."window") AS last_window
    FROM feeds LEFT JOIN c ON feeds.feed = c.feed GROUP BY 1"""

LANDING_FILE_INVENTORY_SQL = f"""
    SELECT feed, windows AS window_folders, windows > 0 AS landed FROM ({REPLAY_EVENT_HISTORY_SQL})"""

UNDATED_AND_ORPHAN_ROWS_SQL = f"""
    WITH p AS (SELECT order_id, count(*) AS n, count({ts('order_purchase_timestamp')}) AS nd
               FROM raw_orders WHERE order_id IS NOT NULL GROUP BY 1)
    SELECT 'orders' AS feed, count(*) AS rows, count({ts('order_purchase_timestamp')}) AS dated_rows,
           0 AS orphan_rows, count(*) - count({ts('order_purchase_timestamp')}) AS undated_rows FROM raw_orders
    UNION ALL
    SELECT 'order_reviews', count(*), count({ts('review_creation_date')}), 0,
           count(*) - count({ts('review_creation_date')}) FROM raw_order_reviews
    UNION ALL
    SELECT 'order_items', count(*), coalesce(sum(p.nd), 0), count(*) FILTER (WHERE p.n IS NULL),
           count(*) FILTER (WHERE p.n IS NOT NULL AND p.nd = 0)
    FROM raw_order_items i LEFT JOIN p ON i.order_id = p.order_id
    UNION ALL
    SELECT 'order_payments', count(*), coalesce(sum(p.nd), 0), count(*) FILTER (WHERE p.n IS NULL),
           count(*) FILTER (WHERE p.n IS NOT NULL AND p.nd = 0)
    FROM raw_order_payments x LEFT JOIN p ON x.order_id = p.order_id"""

BRONZE_FILE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, _source_file AS source_file, count(*) AS row_count, min(_ingestion_ts) AS arrived_at, "
    f"{window_of('_source_file')} AS \"window\" FROM {table} GROUP BY _source_file" for feed, _, table in FEED_TABLES)

CAST_CHECKS = (
    ("orders", "raw_orders", [(c, ts) for c in ("order_purchase_timestamp", "order_approved_at",
                                                "order_delivered_carrier_date", "order_delivered_customer_date",
                                                "order_estimated_delivery_date")]),
    ("order_items", "raw_order_items", [("shipping_limit_date", ts), ("price", money), ("freight_value", money)]),
    ("order_payments", "raw_order_payments", [("payment_value", money)]),
    ("order_reviews", "raw_order_reviews", [("review_score", integer), ("review_creation_date", ts),
                                            ("review_answer_timestamp", ts)]),
    ("products", "raw_products", [(c, integer) for c in ("product_name_lenght", "product_description_lenght",
                                                         "product_photos_qty", "product_weight_g", "product_length_cm",
                                                         "product_height_cm", "product_width_cm")]),
)
SAFE_CAST_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{col}' AS column_name, count({col}) AS non_null, "
    f"count(*) FILTER (WHERE {col} IS NOT NULL AND {parse(col)} IS NULL) AS failed FROM {table}"
    for name, table, cols in CAST_CHECKS for col, parse in cols)

LATEST_ITEM_VERSIONS_SQL = f"""
    SELECT {', '.join(FACT_ORDER_ITEMS.raw_columns)}, _source_file AS source_file FROM (
      SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id
                                   ORDER BY _ingestion_ts DESC, _source_file DESC,
                                            {_desc_as_text(FACT_ORDER_ITEMS.payload_columns)}) AS rn
      FROM raw_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL) WHERE rn = 1"""

ORDER_RULE_HITS_SQL = f"""
    SELECT {_reason(FACT_ORDERS)} AS reason, count(*) AS rows FROM (
      SELECT {', '.join(TYPED_EXPRESSIONS['orders'])} FROM raw_orders) GROUP BY 1"""

ORPHAN_FACT_CHILDREN_SQL = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, count(*) AS rows, count(*) FILTER (WHERE o.order_id IS NULL) AS orphan_rows,
           count(DISTINCT CASE WHEN o.order_id IS NULL THEN c.order_id END) AS orphan_orders
    FROM ({typed_fact_sql(spec, table)}) c LEFT JOIN (SELECT order_id FROM ({TYPED_ORDERS_SQL})) o
      ON c.order_id = o.order_id""" for feed, spec, table in FEED_TABLES[1:])

LATE_REVIEW_ARRIVALS_SQL = f"""
    SELECT CAST({window_of('r._source_file')} - floor(date_diff('day', DATE '{LANDING_EPOCH.isoformat()}',
                CAST(o.order_purchase_timestamp AS DATE)) / 7) AS INTEGER) AS lag_windows, count(*) AS reviews
    FROM ({typed_fact_sql(FACT_ORDER_REVIEWS, 'raw_order_reviews', lineage=True)}) r
    JOIN ({TYPED_ORDERS_SQL}) o ON r.order_id = o.order_id GROUP BY 1"""

WINDOWED_STREAM_BACKFILL_SQL = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, w."window", (SELECT count(*) FROM (
             SELECT {', '.join(spec.keys)}, min({window_of('_source_file')}) AS fw
             FROM ({labelled_fact_sql(spec, table)}) WHERE reason IS NULL GROUP BY ALL) k
           WHERE k.fw <= w."window") AS typed_rows
    FROM (SELECT DISTINCT {window_of('_source_file')} AS "window" FROM {table}) w""" for feed, spec, table in FEED_TABLES)

REVIEW_TEXT_ROUND_TRIP_SQL = f"SELECT {', '.join(FACT_ORDER_REVIEWS.raw_columns)} FROM raw_order_reviews"

GEO_FLOATING = frozenset({"geolocation_lat", "geolocation_lng"})
MART_FLOATING = frozenset({"avg_days_to_delivery", "p95_days_to_delivery"})


def blocked_sql(gate: str) -> str:
    """TRUE when the gate has a failed critical check."""
    return f"EXISTS (SELECT 1 FROM ({gate}) WHERE severity = 'critical' AND NOT success)"


GATES = {
    "fact_orders": gate_sql(FACT_ORDERS.checks, TYPED_ORDERS_SQL),
    "fact_order_items": gate_sql(FACT_ORDER_ITEMS.checks, TYPED_ORDER_ITEMS_SQL),
    "fact_order_payments": gate_sql(FACT_ORDER_PAYMENTS.checks, TYPED_ORDER_PAYMENTS_SQL),
    "fact_order_reviews": gate_sql(FACT_ORDER_REVIEWS.checks, TYPED_ORDER_REVIEWS_SQL),
    "dim_customer": gate_sql(DIM_CUSTOMER.checks, CUSTOMER_DIMENSION_SQL),
    "dim_product": gate_sql(DIM_PRODUCT.checks, PRODUCT_DIMENSION_SQL),
    "dim_seller": gate_sql(DIM_SELLER.checks, SELLER_DIMENSION_SQL),
    "dim_geolocation": gate_sql(DIM_GEOLOCATION.checks, GEOLOCATION_DIMENSION_SQL, GEO_FLOATING),
    "dim_category": gate_sql(DIM_CATEGORY.checks, CATEGORY_DIMENSION_SQL),
    "daily_orders": gate_sql(DAILY_ORDERS_CHECKS, DAILY_ORDERS_SQL),
    "delivery_performance": gate_sql(DELIVERY_PERFORMANCE_CHECKS, DELIVERY_PERFORMANCE_SQL, MART_FLOATING),
}
MART_INPUTS = ("fact_orders", "dim_customer", "dim_product", "dim_seller", "dim_geolocation", "dim_category")
INPUTS_PASS_SQL = " AND ".join(f"NOT {blocked_sql(GATES[a])}" for a in MART_INPUTS)

def _run_log_row(asset: str) -> str:
    failed = "count(*) FILTER (WHERE NOT success AND severity = '{}')"
    return (f"SELECT '{asset}' AS asset, bool_and(success) AS overall_success, "
            f"CAST({failed.format('critical')} AS INTEGER) AS n_critical_failed, "
            f"CAST({failed.format('warning')} AS INTEGER) AS n_warning_failed, "
            f"{failed.format('critical')} > 0 AS blocked FROM ({GATES[asset]})")


# Every column of the run log but its payload: the nine table gates, then both marts when the inputs pass.
GATE_RUN_LOG_COUNTS_SQL = " UNION ALL ".join(
    [_run_log_row(a) for a in GATES if a not in ("daily_orders", "delivery_performance")]
    + [f"SELECT * FROM ({_run_log_row(m)}) WHERE {INPUTS_PASS_SQL}" for m in ("daily_orders", "delivery_performance")])

GATED_MART_PUBLISH_SQL = f"""
    SELECT mart, inputs_pass, candidate_pass, inputs_pass AND candidate_pass AS published FROM (
      SELECT 'daily_orders' AS mart, {INPUTS_PASS_SQL} AS inputs_pass,
             ({INPUTS_PASS_SQL}) AND NOT {blocked_sql(GATES['daily_orders'])} AS candidate_pass
      UNION ALL
      SELECT 'delivery_performance', {INPUTS_PASS_SQL},
             ({INPUTS_PASS_SQL}) AND NOT {blocked_sql(GATES['delivery_performance'])})"""

FACT_CHANGE_FEED_SQL = " UNION ALL ".join(change_feed_sql(*table) for table in FEED_TABLES)

SHIPPING_ROUTES_SQL = f"""
    WITH l AS (
      SELECT s.seller_state, c.customer_state, i.freight_value, o.days_to_delivery,
             radians(a.geolocation_lat) AS y1, radians(a.geolocation_lng) AS x1,
             radians(b.geolocation_lat) AS y2, radians(b.geolocation_lng) AS x2,
             coalesce(abs(a.geolocation_lat) <= 90 AND abs(b.geolocation_lat) <= 90
                      AND abs(a.geolocation_lng) <= 180 AND abs(b.geolocation_lng) <= 180, FALSE) AS placed
      FROM ({TYPED_ORDER_ITEMS_SQL}) i LEFT JOIN ({TYPED_ORDERS_SQL}) o USING (order_id)
      LEFT JOIN ({CUSTOMER_DIMENSION_SQL}) c ON c.customer_id = o.customer_id
      LEFT JOIN ({SELLER_DIMENSION_SQL}) s ON s.seller_id = i.seller_id
      LEFT JOIN ({GEOLOCATION_DIMENSION_SQL}) a ON a.geolocation_zip_code_prefix = s.seller_zip_code_prefix
      LEFT JOIN ({GEOLOCATION_DIMENSION_SQL}) b ON b.geolocation_zip_code_prefix = c.customer_zip_code_prefix)
    SELECT seller_state, customer_state, count(*) AS lines, sum(freight_value) AS freight,
           avg(days_to_delivery) AS mean_days_to_delivery,
           avg(6371 * atan2(sqrt((cos(y2) * sin(x2 - x1)) ** 2 + (cos(y1) * sin(y2) - sin(y1) * cos(y2) * cos(x2 - x1)) ** 2),
                            sin(y1) * sin(y2) + cos(y1) * cos(y2) * cos(x2 - x1))) FILTER (WHERE placed) AS mean_distance_km
    FROM l GROUP BY ALL"""


def column_profile_sql(table: str, column: str, is_text: bool) -> str:
    """One row: the profile of a column, each figure by a query of its own."""
    text = f"""count(*) FILTER (WHERE regexp_full_match({column}, '[ \\t\\r\\n]*')) AS blank_values,
        min(length({column})) AS min_length, max(length({column})) AS max_length,
        (SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_value,
        (SELECT count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY 1 DESC LIMIT 1) AS top_count"""
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, count(*) - count({column}) AS nulls,
        count(DISTINCT {column}) AS distinct_values, {text if is_text else 'NULL, NULL, NULL, NULL, NULL'} FROM {table}"""


NOT_TEXT = ("_ingestion_ts", "order_item_id", "payment_sequential", "payment_installments", "geolocation_lat", "geolocation_lng")
RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    column_profile_sql(table, column, column not in NOT_TEXT)
    for tables, lineage in ((FEED_TABLES, ("_source_file", "_ingestion_ts")), (DIMENSION_TABLES, ()))
    for _, spec, table in tables for column in spec.raw_columns + lineage)


def differing_rows_sql(spec: TableSpec) -> str:
    """Whether the typed rows a and b of one key differ; coordinates do from a distance of 1e-9 degrees on."""
    places = [c for c in spec.columns if c.endswith(("_lat", "_lng"))]
    return " OR ".join(f"(a.{c} IS DISTINCT FROM b.{c}" + (f" AND coalesce(abs(a.{c} - b.{c}) >= 1e-9, TRUE))" if c in places else ")")
                       for c in spec.columns if c not in spec.keys)


def key_changes_sql(dimension: str, spec: TableSpec, raw_table: str) -> str:
    """One row: keys that the later snapshot adds, changes, leaves alone and no longer has."""
    a, b, differs = f"a.{spec.keys[0]}", f"b.{spec.keys[0]}", differing_rows_sql(spec)
    return f"""
    SELECT '{dimension}' AS dimension, count(*) FILTER (WHERE {a} IS NULL) AS added,
        count(*) FILTER (WHERE {a} = {b} AND ({differs})) AS changed,
        count(*) FILTER (WHERE {a} = {b} AND NOT ({differs})) AS unchanged, count(*) FILTER (WHERE {b} IS NULL) AS gone
    FROM ({typed_dimension_sql(spec, raw_table)}) a FULL JOIN ({typed_dimension_sql(spec, f"{raw_table}_later")}) b ON {a} = {b}"""


SNAPSHOT_KEY_CHANGES_SQL = " UNION ALL ".join(key_changes_sql(*table) for table in DIMENSION_TABLES)


def history_sql(dimension: str, spec: TableSpec, raw_table: str) -> str:
    """Versions of each key over two snapshots: the first, and the second where it is new or differs."""
    places = [c for c in spec.columns if c.endswith(("_lat", "_lng"))]
    rest = [c for c in spec.columns if c not in spec.keys]
    differs = differing_rows_sql(spec)
    key = spec.keys[0]

    def row(t: str) -> str:
        texts = ", ".join(f"CAST({t}.{c} AS VARCHAR)" for c in rest if c not in places)
        lat, lng = (f"{t}.{c}" for c in places) if places else ("CAST(NULL AS DOUBLE)",) * 2
        return f"SELECT '{dimension}' AS dimension, {t}.{key} AS key_value, [{texts}] AS attributes, {lat} AS lat, {lng} AS lng"

    first, later = typed_dimension_sql(spec, raw_table), typed_dimension_sql(spec, f"{raw_table}_later")
    joined = f"({first}) a {{}} JOIN ({later}) b ON a.{key} = b.{key}"
    return f"""
    {row('a')}, 1 AS version, 1 AS first_snapshot, CASE WHEN b.{key} IS NOT NULL AND ({differs}) THEN 1 END AS last_snapshot
    FROM {joined.format('LEFT')}
    UNION ALL {row('b')}, CASE WHEN a.{key} IS NULL THEN 1 ELSE 2 END, 2, NULL FROM {joined.format('RIGHT')}
    WHERE a.{key} IS NULL OR {differs}"""


DIMENSION_HISTORY_SQL = " UNION ALL ".join(history_sql(*table) for table in DIMENSION_TABLES)

def withdrawn_file_sql(feed: str, spec: TableSpec, raw_table: str) -> str:
    """Typed rows from the file with the most rejects that are gone or differ once that file is left out."""
    worst = (f"(SELECT _source_file FROM ({labelled_fact_sql(spec, raw_table)}) WHERE reason IS NOT NULL "
             "GROUP BY 1 ORDER BY count(*) DESC, 1 DESC LIMIT 1)")
    after = typed_fact_sql(spec, f"(SELECT * FROM {raw_table} WHERE _source_file NOT IN {worst})", lineage=True)
    same_key = " AND ".join(f"a.{k} = b.{k}" for k in spec.keys)
    return f"""
    SELECT '{feed}' AS feed, [{', '.join(f'CAST(a.{k} AS VARCHAR)' for k in spec.keys)}] AS key_values,
           CASE WHEN b._source_file IS NULL THEN 'removed' ELSE 'restored' END AS change, b._source_file AS source_file
    FROM ({typed_fact_sql(spec, raw_table, lineage=True)}) a LEFT JOIN ({after}) b ON {same_key}
    WHERE a._source_file IN {worst} AND (b._source_file IS NULL OR {' OR '.join(f'a.{c} IS DISTINCT FROM b.{c}' for c in spec.columns)})"""


WITHDRAW_BAD_FILES_SQL = " UNION ALL ".join(withdrawn_file_sql(*table) for table in FEED_TABLES)


def recovered_amounts_sql(feed: str, spec: TableSpec, raw_table: str, amount: str) -> str:
    """Each key's latest candidate where that passes only with amounts in Brazilian writing."""
    labelled = labelled_fact_sql(spec, raw_table)
    for c in ("price", "freight_value", "payment_value"):
        bare = f"trim(regexp_replace(trim({c}, ' '), '^R[$]', ''), ' ')"
        brazilian = (f"CASE WHEN regexp_full_match({bare}, '([0-9]+|[0-9]{{1,3}}([.][0-9]{{3}})+)(,[0-9]+)?') "
                     f"THEN TRY_CAST(replace(replace({bare}, '.', ''), ',', '.') AS DECIMAL(10,2)) END")
        labelled = labelled.replace(f"{money(c)} AS {c}", f"coalesce({money(c)}, {brazilian}) AS {c}")
    keys, lineage = ", ".join(spec.keys), "_source_file, _ingestion_ts"
    old_reason = f"(SELECT {keys}, {lineage}, reason AS old_reason FROM ({labelled_fact_sql(spec, raw_table)}))"
    return f"""
    SELECT '{feed}' AS feed, [{', '.join(f'CAST(n.{k} AS VARCHAR)' for k in spec.keys)}] AS key_values, n._source_file AS source_file,
           n.{amount} AS amount, p.{amount} AS previous_amount
    FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY _ingestion_ts DESC, _source_file DESC) AS rn
          FROM ({labelled}) JOIN {old_reason} USING ({keys}, {lineage}) WHERE reason IS NULL) n
    LEFT JOIN ({typed_fact_sql(spec, raw_table)}) p ON {' AND '.join(f'n.{k} = p.{k}' for k in spec.keys)}
    WHERE rn = 1 AND old_reason IS NOT NULL"""


RECOVER_MONEY_REJECTS_SQL = " UNION ALL ".join((
    recovered_amounts_sql("order_items", FACT_ORDER_ITEMS, "raw_order_items", "price"),
    recovered_amounts_sql("order_payments", FACT_ORDER_PAYMENTS, "raw_order_payments", "payment_value")))

ORACLES = {
    "withdraw_bad_files": WITHDRAW_BAD_FILES_SQL,
    "recover_money_rejects": RECOVER_MONEY_REJECTS_SQL,
    "shipping_routes": SHIPPING_ROUTES_SQL,
    "raw_column_profile": RAW_COLUMN_PROFILE_SQL,
    "dimension_history_load": DIMENSION_HISTORY_SQL,
    "snapshot_key_changes": SNAPSHOT_KEY_CHANGES_SQL,
    "fact_change_feed": FACT_CHANGE_FEED_SQL,
    "orders_silver_stream": TYPED_ORDERS_SQL,
    "order_items_silver_stream": TYPED_ORDER_ITEMS_SQL,
    "order_payments_silver_stream": TYPED_ORDER_PAYMENTS_SQL,
    "order_reviews_silver_stream": TYPED_ORDER_REVIEWS_SQL,
    "fact_quarantine_reasons": FACT_QUARANTINE_REASONS_SQL,
    "customer_dimension_load": CUSTOMER_DIMENSION_SQL,
    "product_dimension_load": PRODUCT_DIMENSION_SQL,
    "seller_dimension_load": SELLER_DIMENSION_SQL,
    "geolocation_dimension_load": GEOLOCATION_DIMENSION_SQL,
    "category_dimension_load": CATEGORY_DIMENSION_SQL,
    "dimension_quarantine_reasons": DIMENSION_QUARANTINE_REASONS_SQL,
    "dimension_reload": DIMENSION_RELOAD_SQL,
    "duplicate_dimension_keys": DUPLICATE_DIMENSION_KEYS_SQL,
    "daily_orders_mart": DAILY_ORDERS_SQL,
    "delivery_performance_mart": DELIVERY_PERFORMANCE_SQL,
    "weekly_on_time_rate": WEEKLY_ON_TIME_RATE_SQL,
    "daily_revenue": DAILY_REVENUE_SQL,
    "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
    "revenue_by_customer_state": REVENUE_BY_CUSTOMER_STATE_SQL,
    "seller_scorecard": SELLER_SCORECARD_SQL,
    "review_scores_by_category": REVIEW_SCORES_BY_CATEGORY_SQL,
    "payment_mix_monthly": PAYMENT_MIX_MONTHLY_SQL,
    "customer_geolocation": CUSTOMER_GEOLOCATION_SQL,
    "gate_fact_orders": gate_sql(FACT_ORDERS.checks, TYPED_ORDERS_SQL),
    "gate_fact_order_items": gate_sql(FACT_ORDER_ITEMS.checks, TYPED_ORDER_ITEMS_SQL),
    "gate_fact_order_payments": gate_sql(FACT_ORDER_PAYMENTS.checks, TYPED_ORDER_PAYMENTS_SQL),
    "gate_fact_order_reviews": gate_sql(FACT_ORDER_REVIEWS.checks, TYPED_ORDER_REVIEWS_SQL),
    "gate_dim_customer": gate_sql(DIM_CUSTOMER.checks, CUSTOMER_DIMENSION_SQL),
    "gate_dim_product": gate_sql(DIM_PRODUCT.checks, PRODUCT_DIMENSION_SQL),
    "gate_dim_seller": gate_sql(DIM_SELLER.checks, SELLER_DIMENSION_SQL),
    "gate_dim_geolocation": gate_sql(DIM_GEOLOCATION.checks, GEOLOCATION_DIMENSION_SQL, GEO_FLOATING),
    "gate_dim_category": gate_sql(DIM_CATEGORY.checks, CATEGORY_DIMENSION_SQL),
    "gate_daily_orders": gate_sql(DAILY_ORDERS_CHECKS, DAILY_ORDERS_SQL),
    "gate_delivery_performance": gate_sql(DELIVERY_PERFORMANCE_CHECKS, DELIVERY_PERFORMANCE_SQL, MART_FLOATING),
    "bronze_file_row_counts": BRONZE_FILE_ROW_COUNTS_SQL,
    "safe_cast_failures": SAFE_CAST_FAILURES_SQL,
    "latest_item_versions": LATEST_ITEM_VERSIONS_SQL,
    "order_rule_hits": ORDER_RULE_HITS_SQL,
    "orphan_fact_children": ORPHAN_FACT_CHILDREN_SQL,
    "late_review_arrivals": LATE_REVIEW_ARRIVALS_SQL,
    "windowed_stream_backfill": WINDOWED_STREAM_BACKFILL_SQL,
    "gated_mart_publish": GATED_MART_PUBLISH_SQL,
}
