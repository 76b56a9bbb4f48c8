"""Compare a Spark result with DuckDB SQL over the same raw tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

RAW_TABLES = (
    "raw_orders", "raw_order_items", "raw_order_payments", "raw_order_reviews", "raw_customers",
    "raw_products", "raw_sellers", "raw_geolocation", "raw_category_names", "raw_customers_later",
    "raw_products_later", "raw_sellers_later", "raw_geolocation_later", "raw_category_names_later",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01")) if v.as_tuple().exponent >= -2 else round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalise(rows, columns) -> list[tuple]:
    out = [tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(columns)) for r in rows]
    return sorted(out, key=repr)


def compare(spark_df, data_dir: str, sql: str) -> tuple[bool, str]:
    """(equal, message): the Spark rows, in Spark's column order, against the SQL rows."""
    cols, rows = duckdb_rows(data_dir, sql)
    want_cols = spark_df.columns
    missing = [c for c in want_cols if c not in cols]
    if missing:
        return False, f"SQL lacks columns {missing}"
    idx = [cols.index(c) for c in want_cols]
    expected = normalise([tuple(r[i] for i in idx) for r in rows], want_cols)
    got = normalise([tuple(r) for r in spark_df.collect()], want_cols)
    if got == expected:
        return True, f"{len(got)} rows equal"
    extra = [r for r in got if r not in expected][:5]
    lost = [r for r in expected if r not in got][:5]
    return False, f"spark {len(got)} rows, sql {len(expected)} rows; only spark: {extra}; only sql: {lost}"
