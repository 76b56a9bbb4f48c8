"""Typed fact tables from the four event feeds.

Each `*_silver_stream` job runs the real streaming job: the raw feed table
is read as a file stream, every available micro-batch is applied with the
`foreachBatch` writer (quarantine first, then the keyed upsert), the stream
stops when drained, and the finished table is gated and logged. The result
is the typed current-state table.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.parse import brazilian_amount, safe_decimal
from stratum.operators.change_log import read_latest
from stratum.operators.current_state import ARRIVAL, SOURCE_FILE, fact_candidates, rejected, typed_rows_by_window, unrecovered
from stratum.operators.quarantine import REASON, tag_hard_rules
from stratum.operators.upsert import read_if_exists
from stratum.retail import (
    FACT_ORDER_ITEMS,
    FACT_ORDER_PAYMENTS,
    FACT_ORDER_REVIEWS,
    FACT_ORDERS,
    FACTS,
    RAW_TABLES,
    STRICTER_ORDER_RULES,
)
from stratum.session import new_run_folder, use_utc
from stratum.sources.files import window_of_path
from stratum.sources.tables import read_table, stream_table
from stratum.sources.versions import write_version
from stratum.spec import TableSpec
from stratum.streaming.corrections import repair_rejects, withdraw_files
from stratum.streaming.silver import FactTables, drain_fact_stream, gate_fact_table, quarantine_rows, typed_rows


def run_typed_fact_job(spark: SparkSession, data_dir: str, spec: TableSpec, root: str | None = None) -> FactTables:
    """Stream the raw feed of `spec` into its typed table and quarantine, then gate the result."""
    use_utc(spark)
    tables = FactTables(root or new_run_folder(spark, spec.name))
    drain_fact_stream(stream_table(spark, data_dir, RAW_TABLES[spec.label]), spec, tables)
    gate_fact_table(spark, spec, tables, f"{tables.root}/run_log")
    return tables


def _typed(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return typed_rows(spark, spec, run_typed_fact_job(spark, data_dir, spec))


def orders_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed current-state orders: one row per order id, rejects quarantined."""
    return _typed(spark, data_dir, FACT_ORDERS)


def order_items_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed current-state order lines: one row per (order id, line number)."""
    return _typed(spark, data_dir, FACT_ORDER_ITEMS)


def order_payments_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed current-state payments: one row per (order id, payment number)."""
    return _typed(spark, data_dir, FACT_ORDER_PAYMENTS)


def order_reviews_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed current-state reviews: one row per review id; late reviews apply like any row."""
    return _typed(spark, data_dir, FACT_ORDER_REVIEWS)


def fact_quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per event feed and reason, as the four typed streams leave them.

    Every landing file is judged on its own, so a row re-sent later counts
    again. Computed from the same labelling the streams apply, without
    writing the typed tables.
    """
    use_utc(spark)
    parts = []
    for spec in FACTS:
        raw = read_table(spark, data_dir, RAW_TABLES[spec.label])
        parts.append(rejected(fact_candidates(raw, spec))
                     .groupBy(F.lit(spec.label).alias("feed"), F.col(REASON).alias("reason"))
                     .agg(F.count(F.lit(1)).alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key that a landing file inserted or altered in the typed tables, with the altered columns.

    The typed streams tell changes as they apply each batch, so later jobs can follow a table without comparing copies of it.
    """
    use_utc(spark)
    parts = []
    for spec in FACTS:
        tables = FactTables(new_run_folder(spark, f"{spec.name}_changes"))
        drain_fact_stream(stream_table(spark, data_dir, RAW_TABLES[spec.label]), spec, tables, tell_changes=True)
        if (told := read_if_exists(spark, tables.changes)) is not None:
            parts.append(told.select(F.lit(spec.label).alias("feed"), "key_values", "source_file", "change", "changed_columns"))
    none = spark.createDataFrame([], "feed string, key_values array<string>, source_file string, change string, changed_columns array<string>")
    return reduce(DataFrame.unionByName, parts, none)


def windowed_stream_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed table size of each feed after each landing window, applying windows in order.

    Equal to landing one window at a time and draining each feed's typed
    stream after it, computed in one pass per feed instead of one drain per
    window.
    """
    use_utc(spark)
    parts = [typed_rows_by_window(read_table(spark, data_dir, RAW_TABLES[s.label]), s, window_of_path) for s in FACTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feed", "window", F.col("typed_rows").cast("bigint").alias("typed_rows"))


def _per_feed(spark: SparkSession, data_dir: str, report) -> DataFrame:
    """`report(labelled candidates, spec)` of every event feed, in one table."""
    use_utc(spark)
    parts = [report(fact_candidates(read_table(spark, data_dir, RAW_TABLES[s.label]), s), s) for s in FACTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per event feed, landing file and reason, to trace a bad delivery to its file."""
    return _per_feed(spark, data_dir, lambda tagged, spec: rejected(tagged)
                     .groupBy(F.lit(spec.label).alias("feed"), F.col(SOURCE_FILE).alias("source_file"), F.col(REASON).alias("reason"))
                     .agg(F.count(F.lit(1)).alias("rejected_rows")))


def unrecovered_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected keys that no file delivered in valid form, so the typed tables lack them."""
    return _per_feed(spark, data_dir, unrecovered)


def rebuild_orders_with_new_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild typed orders from the stored raw rows under stricter hard rules; the orders that change.

    The stricter table is built, quarantined and gated in a folder of its own. Only when it
    is complete does it become the typed table's newest copy, after the changes have been stored.
    """
    current = run_typed_fact_job(spark, data_dir, FACT_ORDERS)
    stricter = replace(FACT_ORDERS, hard_rules=FACT_ORDERS.hard_rules + STRICTER_ORDER_RULES)
    rebuilt = run_typed_fact_job(spark, data_dir, stricter, f"{current.root}/rebuilt")

    # A typed row changes exactly if it breaks one of the added rules.
    broken = rejected(tag_hard_rules(typed_rows(spark, FACT_ORDERS, current), STRICTER_ORDER_RULES))
    after = typed_rows(spark, stricter, rebuilt).select("order_id", F.col("order_status").alias("status_after"))
    changes = broken.join(after, "order_id", "left").select(
        "order_id", F.col(REASON).alias("reason"), F.col("order_status").alias("status_before"), "status_after",
        F.col("status_after").isNull().alias("removed"))
    changes.write.parquet(f"{current.root}/changes")
    stored, valid = (read_latest(spark, tables.typed, FACT_ORDERS.keys, ARRIVAL) for tables in (current, rebuilt))
    if stored is not None:
        # If the new rules reject every order, the table is empty from now on.
        write_version(stored.limit(0) if valid is None else valid, current.typed)
    return spark.read.parquet(f"{current.root}/changes")


def withdraw_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take back the landing file with the most rejects of each feed; every key that loses its row or gets an earlier one back."""
    parts = []
    for spec in FACTS:
        tables = run_typed_fact_job(spark, data_dir, spec)
        rejects = quarantine_rows(spark, tables)
        if rejects is None:
            continue
        worst = rejects.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("n")).agg(F.max(F.struct("n", SOURCE_FILE)).alias("worst"))
        changed = withdraw_files(read_table(spark, data_dir, RAW_TABLES[spec.label]),
                                 worst.where("worst is not null").select("worst.*"), spec, tables)
        parts.append(changed.select(F.lit(spec.label).alias("feed"), "*"))
    none = spark.createDataFrame([], "feed string, key_values array<string>, change string, source_file string")
    return reduce(DataFrame.unionByName, parts, none)


def _readable(column: str) -> Column:
    """New text for an amount that the streams can't read."""
    return F.when(safe_decimal(column).isNull(), brazilian_amount(column))


#: Per table with amounts: the reason for rejecting a row without one, that amount, and all amounts to read anew.
UNREAD_AMOUNTS = ((FACT_ORDER_ITEMS, "price_unparseable", "price", ("price", "freight_value")),
                  (FACT_ORDER_PAYMENTS, "payment_value_unparseable", "payment_value", ("payment_value",)))


def recover_money_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read rejected amounts such as `R$ 1.234,50` anew; the typed rows that this adds or replaces."""
    parts = []
    for spec, reason, amount, columns in UNREAD_AMOUNTS:
        tables = run_typed_fact_job(spark, data_dir, spec)
        repaired = repair_rejects(read_table(spark, data_dir, RAW_TABLES[spec.label]), spec, tables, reason,
                                  dict.fromkeys(columns, _readable))
        parts.append(repaired.select(F.lit(spec.label).alias("feed"), F.array(*(F.col(k).cast("string") for k in spec.keys)).alias("key_values"),
                                     F.col(SOURCE_FILE).alias("source_file"), F.col(amount).alias("amount"),
                                     F.col("before")[amount].alias("previous_amount")))
    return reduce(DataFrame.unionByName, parts)
