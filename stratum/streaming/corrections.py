"""Corrections of stored event tables: landing files taken back, and rejected rows repaired.

Both work on what the typed streams left. Rows leave quarantine by being listed: the list is stored in one step, and
`quarantine_rows` no longer shows what is on it. A correction that stopped midway is completed by running it again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.operators.change_log import WHOLE, apply_changes, read_latest
from stratum.operators.conform import conform_rows
from stratum.operators.current_state import ARRIVAL, SOURCE_FILE, fact_candidates, passing
from stratum.operators.dedupe import greatest_per_key, latest_per_key
from stratum.operators.quarantine import REASON, tag_hard_rules
from stratum.sources.versions import read_newest, write_version
from stratum.spec import TableSpec
from stratum.streaming.silver import PROCESSED_AT, FactTables, quarantine_rows, without_withdrawn


KEY_HASH = "__key_hash"


def _key_values(spec: TableSpec) -> Column:
    return F.array(*(F.col(k).cast("string") for k in spec.keys)).alias("key_values")


def _key_hash(spec: TableSpec) -> Column:
    return F.xxhash64(*(F.col(k).cast("string") for k in spec.keys)).alias(KEY_HASH)


def withdraw_files(raw: DataFrame, files: DataFrame, spec: TableSpec, tables: FactTables) -> DataFrame:
    """Take back the landing files named in `files` (_source_file), as if the typed stream had never seen them.

    Every key whose typed row came from such a file gets the row that the other files of `raw` leave it, or vanishes. The
    files' rejects leave quarantine, and the stream skips the files from now on. Returns one row per key that
    vanished or changed: key_values, change (removed or restored) and the source_file of the row that now stands.
    Rows that were repaired by hand before are not restored, since `raw` holds them as they arrived.
    """
    spark, keys = raw.sparkSession, list(spec.keys)
    write_version(files.select(SOURCE_FILE), tables.withdrawn)
    files = read_newest(spark, tables.withdrawn)
    typed = read_latest(spark, tables.typed, keys, ARRIVAL)
    if typed is None:
        return spark.createDataFrame([], "key_values array<string>, change string, source_file string")

    # Both are few rows and stored, so that the whole tables are read for them once, and aren't shuffled to find them.
    write_version(typed.join(files, SOURCE_FILE, "left_semi").withColumn(KEY_HASH, _key_hash(spec)), tables.taken_back)
    taken = read_newest(spark, tables.taken_back)
    # Hashes of many keys still fit a broadcast. Of the rows that they let through, the keys then decide.
    near = without_withdrawn(raw, tables).withColumn(KEY_HASH, _key_hash(spec)).join(taken.select(KEY_HASH), KEY_HASH, "left_semi")
    others = near.join(taken.select(*keys), keys, "left_semi")
    write_version(latest_per_key(passing(fact_candidates(others, spec)), keys, ARRIVAL).withColumn(PROCESSED_AT, F.current_timestamp()),
                  tables.standing)
    standing = read_newest(spark, tables.standing)
    if not taken.isEmpty():
        kept = typed.join(files, SOURCE_FILE, "left_anti")
        write_version(kept.unionByName(standing.select(kept.columns)), tables.typed, WHOLE)

    values = [c for c in spec.columns if c not in keys]
    both = taken.select(*keys, F.struct(*values).alias("before")).join(
        standing.select(*keys, F.struct(*values).alias("after"), SOURCE_FILE), keys, "left")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        _key_values(spec), F.when(F.col("after").isNull(), "removed").otherwise("restored").alias("change"),
        F.col(SOURCE_FILE).alias("source_file"))


def repair_rejects(raw: DataFrame, spec: TableSpec, tables: FactTables, reason: str,
                   repairs: Mapping[str, Callable[[str], Column]]) -> DataFrame:
    """Repair the text of rows rejected for `reason` and apply those that now pass to the typed table, in their place of arrival.

    `repairs` gives raw columns a new text; where that is null, the old one stays. Repaired rows leave quarantine even
    if a later file's row stands for their key. Returns the typed rows that are now repaired ones, each with `before`, the struct that it
    replaced (null if the key is new). A second run finds nothing to repair.
    """
    spark, keys, row = raw.sparkSession, list(spec.keys), [*spec.keys, *ARRIVAL]
    typed, rejects = read_latest(spark, tables.typed, keys, ARRIVAL), quarantine_rows(spark, tables)
    if typed is None:
        typed = passing(fact_candidates(raw.limit(0), spec))
    if rejects is None:
        return typed.limit(0).select(*spec.columns, *ARRIVAL, F.struct(*spec.columns).alias("before"))

    arrived = raw.join(rejects.where(F.col(REASON) == reason).select(*row), row, "left_semi").select(*spec.raw_columns, *ARRIVAL)
    candidates = greatest_per_key(arrived, row, spec.payload_columns)
    mended = candidates.withColumns({c: F.coalesce(repair(c), F.col(c)) for c, repair in repairs.items()})
    passed = passing(tag_hard_rules(conform_rows(mended, spec.conformer), spec.hard_rules))
    write_version(passed.withColumn(PROCESSED_AT, F.current_timestamp()), tables.repaired)
    repaired = read_newest(spark, tables.repaired)
    apply_changes(spark, repaired, tables.typed, keys, ARRIVAL)
    write_version(repaired.select(*row), tables.recovered)

    now = latest_per_key(repaired, keys, ARRIVAL).alias("now").join(
        typed.select(*keys, F.struct(*spec.columns, *ARRIVAL).alias("before")), keys, "left")
    newer = F.col("before").isNull() | (F.struct(*ARRIVAL) > F.struct(*(F.col("before")[c].alias(c) for c in ARRIVAL)))
    return now.where(newer).select(*spec.columns, *ARRIVAL, "before")
