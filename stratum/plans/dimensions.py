"""Typed dimensions from full snapshots (type 1: no history, no deletes).

A load stores the snapshot as the newest raw copy (stamped with load time and
source file), labels rows with the hard rules, writes the rejects to
quarantine under the snapshot's id (so a rerun of the same snapshot
replaces rather than repeats them), upserts the rest by key and gates the
result. Snapshots apply in the order of their loads, or of the times that the
caller states: a later one replaces every column of matched keys, while
reloading the latest snapshot changes no row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.checks import GateOutcome, run_gate
from stratum.operators.current_state import dimension_candidates, dimension_current_state, passing, rejected
from stratum.operators.history import FIRST, LAST, VERSION, add_snapshot, read_history, same_values
from stratum.operators.quarantine import REASON, REJECTED_AT
from stratum.operators.upsert import read_if_exists, upsert_by_key
from stratum.retail import (
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_GEOLOCATION,
    DIM_PRODUCT,
    DIM_SELLER,
    DIMENSIONS,
    RAW_TABLES,
)
from stratum.session import new_run_folder, use_utc
from stratum.sources.storage import remove
from stratum.sources.tables import read_snapshot, read_table, table_path
from stratum.sources.versions import read_newest, write_version
from stratum.spec import TableSpec

SNAPSHOT_ID = "_snapshot_id"
PROCESSED_AT = "_silver_processed_ts"
SNAPSHOT_TS = "_snapshot_ts"


@dataclass(frozen=True)
class DimensionTables:
    """Where one dimension's raw copy, typed rows, rejects and gate output live."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def typed(self) -> str:
        return f"{self.root}/typed"

    @property
    def history(self) -> str:
        return f"{self.root}/history"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    @property
    def gate_results(self) -> str:
        return f"{self.root}/gate_results"


def snapshot_identity(spark: SparkSession, path: str) -> str:
    """A hash of the paths, sizes and modification times of a snapshot's files, which are listed and not read.

    It names the snapshot's quarantine partition, so reloading it replaces its
    rejects, and tells a reload from a new snapshot.
    """
    files = spark.read.format("binaryFile").load(path).select(F.concat_ws("@", "path", "length", "modificationTime").alias("f"))
    return files.agg(F.sha2(F.concat_ws(",", F.sort_array(F.collect_list("f"))), 256)).first()[0][:16]


def load_dimension(spark: SparkSession, data_dir: str, spec: TableSpec, tables: DimensionTables, run_log: str,
                   raw_name: str | None = None, taken_at: dt.datetime | None = None) -> GateOutcome:
    """Load the snapshot of `spec` into its typed table; return the gate's verdict.

    `raw_name` is the stored snapshot, by default the dimension's first one. `taken_at` orders
    snapshots that are loaded out of turn; by default each load is the latest.
    """
    use_utc(spark)
    raw_name = raw_name or RAW_TABLES[spec.label]
    sid = snapshot_identity(spark, table_path(data_dir, raw_name))
    loaded = read_if_exists(spark, tables.typed)
    if loaded is not None and taken_at is None:
        latest = loaded.agg(F.max(F.struct(SNAPSHOT_TS, SNAPSHOT_ID)).alias("s")).select("s.*").first()
        taken_at = latest[SNAPSHOT_TS] if latest[SNAPSHOT_ID] == sid else None
    taken = F.lit(taken_at) if taken_at else F.current_timestamp()
    write_version(read_snapshot(spark, data_dir, raw_name), tables.raw)

    stage = f"{tables.staging}/{SNAPSHOT_ID}={sid}"
    labelled = dimension_candidates(read_newest(spark, tables.raw), spec).withColumn(PROCESSED_AT, F.current_timestamp())
    labelled.write.mode("overwrite").parquet(stage)
    staged = spark.read.parquet(stage)

    rejects = staged.filter(F.col(REASON).isNotNull()).withColumn(REJECTED_AT, F.col(PROCESSED_AT))
    if not rejects.isEmpty():
        (rejects.withColumn(SNAPSHOT_ID, F.lit(sid)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(SNAPSHOT_ID).parquet(tables.quarantine))
    upsert_by_key(spark, passing(staged).select(*spec.columns, PROCESSED_AT, taken.alias(SNAPSHOT_TS), F.lit(sid).alias(SNAPSHOT_ID)),
                  tables.typed, spec.keys, spec.buckets, sequence=(SNAPSHOT_TS,))
    remove(spark, stage)
    return run_gate(typed_dimension(spark, spec, tables), spec.checks, spec.name, tables.gate_results, run_log)


def typed_dimension(spark: SparkSession, spec: TableSpec, tables: DimensionTables) -> DataFrame:
    """The typed table in contract columns; empty if no valid row was ever loaded."""
    df = read_if_exists(spark, tables.typed)
    if df is None:
        df = passing(dimension_candidates(read_newest(spark, tables.raw).limit(0), spec))
    return df.select(*spec.columns)


def _load(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    tables = DimensionTables(new_run_folder(spark, spec.name))
    load_dimension(spark, data_dir, spec, tables, f"{tables.root}/run_log")
    return typed_dimension(spark, spec, tables)


def customer_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: one row per customer id, title-cased city, upper-cased state."""
    return _load(spark, data_dir, DIM_CUSTOMER)


def seller_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller dimension: one row per seller id, title-cased city, upper-cased state."""
    return _load(spark, data_dir, DIM_SELLER)


def product_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: one row per product id, the seven measures as integers."""
    return _load(spark, data_dir, DIM_PRODUCT)


def geolocation_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocation dimension: one centroid row per zip prefix text."""
    return _load(spark, data_dir, DIM_GEOLOCATION)


def category_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category dimension: one translation per category name."""
    return _load(spark, data_dir, DIM_CATEGORY)


def dimension_quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per dimension snapshot and reason after one load."""
    use_utc(spark)
    parts = []
    for spec in DIMENSIONS:
        snap = read_table(spark, data_dir, RAW_TABLES[spec.label])
        parts.append(rejected(dimension_candidates(snap, spec))
                     .groupBy(F.lit(spec.label).alias("dimension"), F.col(REASON).alias("reason"))
                     .agg(F.count(F.lit(1)).alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every dimension twice from the same snapshot; typed and quarantined rows after both loads.

    The second load must change nothing: the typed table keeps one row per
    key, and quarantine holds each snapshot's rejects once.
    """
    use_utc(spark)
    root = new_run_folder(spark, "dimension_reload")
    parts = []
    for spec in DIMENSIONS:
        tables = DimensionTables(f"{root}/{spec.name}")
        for _ in range(2):
            load_dimension(spark, data_dir, spec, tables, f"{root}/run_log")
        typed = spark.read.parquet(tables.typed).agg(F.count(F.lit(1)).alias("typed_rows"))
        quarantine = read_if_exists(spark, tables.quarantine)
        q_rows = (quarantine.agg(F.count(F.lit(1)).alias("quarantined_rows")) if quarantine is not None
                  else spark.range(1).select(F.lit(0).cast("bigint").alias("quarantined_rows")))
        parts.append(typed.select(F.lit(spec.label).alias("dimension"), "typed_rows")
                     .unionByName(q_rows.select(F.lit(spec.label).alias("dimension"),
                                                F.lit(None).cast("bigint").alias("typed_rows"),
                                                "quarantined_rows"), allowMissingColumns=True))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.groupBy("dimension").agg(F.max("typed_rows").alias("typed_rows"),
                                        F.coalesce(F.max("quarantined_rows"), F.lit(0)).alias("quarantined_rows"))


DUPLICATE_KEY_DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER, DIM_CATEGORY)


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys a snapshot holds more than once: copies and distinct versions, before the load picks one."""
    parts = []
    for spec in DUPLICATE_KEY_DIMENSIONS:
        snap = read_table(spark, data_dir, RAW_TABLES[spec.label]).select(*spec.raw_columns)
        key = spec.keys[0]
        parts.append(snap.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value"))
                     .agg(F.count(F.lit(1)).alias("copies"),
                          F.count_distinct(F.struct(*spec.raw_columns)).alias("versions"))
                     .filter(F.col("copies") > 1)
                     .select(F.lit(spec.label).alias("dimension"), "key_value", "copies", "versions"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def later_snapshot(spec: TableSpec) -> str:
    """Name of the stored table that holds a dimension's second snapshot."""
    return f"{RAW_TABLES[spec.label]}_later"


def key_changes(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """One row: keys added, changed, unchanged and gone between two typed dimensions."""
    rest = [c for c in spec.columns if c not in spec.keys]
    joined = before.select(*spec.keys, F.struct(*rest).alias("old")).join(
        after.select(*spec.keys, F.struct(*rest).alias("new")), list(spec.keys), "full")
    same = same_values(F.col("old"), F.col("new"), before.schema, rest)
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    return joined.agg(F.count_if(F.col("old").isNull()).alias("added"), F.count_if(both & ~same).alias("changed"),
                      F.count_if(both & same).alias("unchanged"), F.count_if(F.col("new").isNull()).alias("gone"))


def snapshot_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension, how many keys its later snapshot adds, changes, leaves alone and no longer has."""
    use_utc(spark)
    parts = []
    for spec in DIMENSIONS:
        first, later = (dimension_current_state(read_table(spark, data_dir, name), spec)
                        for name in (RAW_TABLES[spec.label], later_snapshot(spec)))
        parts.append(key_changes(first, later, spec).select(F.lit(spec.label).alias("dimension"), "*"))
    return reduce(DataFrame.unionByName, parts)


COORDINATES = ("geolocation_lat", "geolocation_lng")


def _in_common_columns(typed: DataFrame, spec: TableSpec, *more: str) -> DataFrame:
    """Rows of any dimension in the same columns: attributes as text, and coordinates, which only some have."""
    attributes = [F.col(c).cast("string") for c in spec.columns if c not in spec.keys + COORDINATES]
    lat, lng = (F.col(c) if c in spec.columns else F.lit(None).cast("double") for c in COORDINATES)
    return typed.select(F.lit(spec.label).alias("dimension"), F.col(spec.keys[0]).alias("key_value"),
                        F.array(*attributes).alias("attributes"), lat.alias("lat"), lng.alias("lng"), *more)


def load_later_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each dimension's first snapshot, then its later one; every typed row with its attributes as text."""
    root = new_run_folder(spark, "later_snapshots")
    parts = []
    for spec in DIMENSIONS:
        tables = DimensionTables(f"{root}/{spec.name}")
        for name in (RAW_TABLES[spec.label], later_snapshot(spec)):
            load_dimension(spark, data_dir, spec, tables, f"{root}/run_log", raw_name=name)
        parts.append(_in_common_columns(typed_dimension(spark, spec, tables), spec))
    return reduce(DataFrame.unionByName, parts)


def add_to_history(spark: SparkSession, snapshot: DataFrame, spec: TableSpec, tables: DimensionTables, number: int) -> None:
    """Type a snapshot, put its rejects in quarantine under its number, and apply the rest to the dimension's history."""
    use_utc(spark)
    stage = f"{tables.staging}/{SNAPSHOT_ID}={number}"
    dimension_candidates(snapshot, spec).select(*spec.columns, REASON).write.mode("overwrite").parquet(stage)
    staged = spark.read.parquet(stage)
    rejects = rejected(staged)
    if not rejects.isEmpty():
        (rejects.withColumn(SNAPSHOT_ID, F.lit(number)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(SNAPSHOT_ID).parquet(tables.quarantine))
    add_snapshot(spark, passing(staged), tables.history, spec.keys, number)
    remove(spark, stage)


def dimension_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each dimension row over two snapshots, so that reports can use what was true at the time."""
    root = new_run_folder(spark, "dimension_history")
    parts = []
    for spec in DIMENSIONS:
        tables = DimensionTables(f"{root}/{spec.name}")
        for number, name in enumerate((RAW_TABLES[spec.label], later_snapshot(spec)), 1):
            add_to_history(spark, read_table(spark, data_dir, name), spec, tables, number)
        versions = read_history(spark, tables.history, spec.keys)
        if versions is not None:
            parts.append(_in_common_columns(versions, spec, VERSION, FIRST, LAST))
    none = spark.createDataFrame([], "dimension string, key_value string, attributes array<string>, lat double, lng double, "
                                     f"{VERSION} int, {FIRST} int, {LAST} int")
    return reduce(DataFrame.unionByName, parts, none)
