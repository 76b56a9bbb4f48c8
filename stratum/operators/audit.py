"""Audits of the raw and typed layers: what arrived, what fails to parse, what is missing."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.parse import safe_decimal, safe_int, safe_timestamp, utc_day
from stratum.operators.dedupe import latest_per_key
from stratum.sources.files import window_of_path


def file_row_counts(feed: str, raw: DataFrame) -> DataFrame:
    """Per landing file of a feed: rows (repeats included), earliest arrival and window number."""
    return raw.groupBy(F.col("_source_file").alias("source_file")).agg(
        F.count(F.lit(1)).alias("row_count"), F.min("_ingestion_ts").alias("arrived_at"),
    ).select(F.lit(feed).alias("feed"), "source_file", "row_count", "arrived_at",
             window_of_path("source_file").alias("window"))


# How each typed column of the raw feeds is parsed.
PARSERS = {"timestamp": safe_timestamp, "decimal": safe_decimal, "integer": safe_int}


def cast_failures(table_name: str, raw: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Per column: non-null raw texts and how many of them fail to parse (one scan for all columns)."""
    aggs = []
    for i, (column, kind) in enumerate(columns):
        c = F.col(column)
        aggs += [F.count(c).alias(f"n{i}"), F.count_if(c.isNotNull() & PARSERS[kind](c).isNull()).alias(f"f{i}")]
    rows = [F.struct(F.lit(table_name).alias("table_name"), F.lit(col).alias("column_name"),
                     F.col(f"n{i}").alias("non_null"), F.col(f"f{i}").alias("failed"))
            for i, (col, _) in enumerate(columns)]
    return raw.agg(*aggs).select(F.inline(F.array(*rows)))


def latest_raw_versions(raw: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Newest raw row per key by arrival time, then file, then remaining columns as text."""
    rows = raw.filter(F.col(keys[0]).isNotNull())
    for k in keys[1:]:
        rows = rows.filter(F.col(k).isNotNull())
    rows = rows.select(*columns, "_ingestion_ts", "_source_file")
    latest = latest_per_key(rows, keys, ["_ingestion_ts", "_source_file"])
    return latest.select(*columns, F.col("_source_file").alias("source_file"))


def orphans(feed: str, children: DataFrame, orders: DataFrame) -> DataFrame:
    """Typed child rows, those whose order is not typed, and how many distinct such orders."""
    known = orders.select("order_id").withColumn("__known", F.lit(True))
    joined = children.select("order_id").join(known, "order_id", "left")
    orphan = F.col("__known").isNull()
    return joined.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(orphan).alias("orphan_rows"),
        F.count_distinct(F.when(orphan, F.col("order_id"))).alias("orphan_orders"),
    ).select(F.lit(feed).alias("feed"), "rows", "orphan_rows", "orphan_orders")


def review_arrival_lag(reviews_with_file: DataFrame, orders: DataFrame, epoch: dt.date,
                       window_days: int = 7) -> DataFrame:
    """Reviews per lag: window of the file that supplied the typed review minus the order's purchase window."""
    purchase_window = F.floor(F.datediff(utc_day("order_purchase_timestamp"), F.lit(epoch)) / F.lit(window_days))
    joined = reviews_with_file.select("order_id", window_of_path("_source_file").alias("file_window")).join(
        orders.select("order_id", purchase_window.cast("int").alias("purchase_window")), "order_id")
    return joined.groupBy((F.col("file_window") - F.col("purchase_window")).cast("int").alias("lag_windows")) \
        .agg(F.count(F.lit(1)).alias("reviews"))


def column_profile(table_name: str, raw: DataFrame) -> DataFrame:
    """Per column: rows, nulls and different values; for text also blanks, lengths in characters and the most frequent value.

    NaN equals NaN and 0 equals -0. Of equally frequent values the least by code point is named. The table is read once,
    and each task counts its values before they are shuffled, so a frequent value costs one row per task.
    """
    def as_text(name: str, kind: str) -> Column:
        # Adding 0 turns -0 into 0.
        value = F.col(f"`{name}`")
        return (value + F.lit(0.0) if kind in ("double", "float") else value).cast("string")

    kinds = dict(raw.dtypes)
    cells = F.array(*(F.struct(F.lit(i).alias("i"), as_text(c, kind).alias("value")) for i, (c, kind) in enumerate(kinds.items())))
    counted = raw.select(F.inline(cells)).groupBy("i", "value").agg(F.count(F.lit(1)).alias("n"))
    value, known = F.col("value"), F.col("value").isNotNull()
    found = counted.groupBy("i").agg(
        F.sum("n").alias("rows"), F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("nulls"), F.count("value").alias("distinct_values"),
        F.sum(F.when(value.rlike(r"^[ \t\r\n]*\z"), F.col("n")).otherwise(0)).alias("blank_values"),
        F.min(F.length("value")).alias("min_length"), F.max(F.length("value")).alias("max_length"),
        F.min(F.when(known, F.struct((-F.col("n")).alias("n"), "value"))).alias("top"))
    names = raw.sparkSession.createDataFrame([(i, c, kind == "string") for i, (c, kind) in enumerate(kinds.items())],
                                             "i int, column_name string, is_text boolean")
    text_only = lambda c: F.when(F.col("is_text"), c)
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return names.join(found, "i", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", count("rows"), count("nulls"), count("distinct_values"),
        text_only(F.coalesce("blank_values", F.lit(0))).alias("blank_values"),
        *(text_only(F.col(c)).alias(c) for c in ("min_length", "max_length")),
        text_only(F.col("top")["value"]).alias("top_value"), text_only(-F.col("top")["n"]).alias("top_count"))
