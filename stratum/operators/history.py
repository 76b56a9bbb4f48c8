"""Tables that keep every version of a row over successive snapshots (type 2).

Each key's versions are counted from 1. A version says which snapshot brought it and which was the
last one before it was replaced; the current version has none of the latter. A later snapshot that lacks a key leaves
its current version open.

A snapshot stores only the versions that it closes and opens. Both are one batch of changes, which
appears in one step, so every key has exactly one current version at any time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.change_log import apply_changes, read_latest

VERSION, FIRST, LAST = "version", "first_snapshot", "last_snapshot"


def same_values(old: Column, new: Column, schema, columns: Sequence[str], tolerance: float = 1e-9) -> Column:
    """Whether two structs agree in `columns`: null equals null, NaN equals NaN, and doubles closer than `tolerance` are equal."""
    same = F.lit(True)
    for c in columns:
        equal = old[c].eqNullSafe(new[c])
        if schema[c].dataType.typeName() == "double":
            equal = equal | F.coalesce(F.abs(old[c] - new[c]) < tolerance, F.lit(False))
        same = same & equal
    return same


def read_history(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame | None:
    """Every version of every key; None if no snapshot was ever stored."""
    # A closed version replaces the same one while it was open, because null is the least number.
    return read_latest(spark, path, [*keys, VERSION], [LAST])


def add_snapshot(spark: SparkSession, rows: DataFrame, path: str, keys: Sequence[str], number: int) -> None:
    """Apply snapshot `number`, one row per non-null key, to the history at `path`, which is created if it is missing.

    Snapshots are added in the order of their numbers. Adding the newest one again changes nothing.
    """
    rest = [c for c in rows.columns if c not in keys]
    new = rows.select(*keys, F.struct(*rest).alias("new"))
    stored = read_history(spark, path, keys)
    if stored is None:
        stored = rows.limit(0).selectExpr("*", f"0 AS {VERSION}", f"0 AS {FIRST}", f"int(null) AS {LAST}")
    current = stored.where(F.col(LAST).isNull()).select(*keys, F.struct(*rest, VERSION, FIRST).alias("old"))
    met = new.join(current, list(keys), "left").where(
        F.col("old").isNull() | ~same_values(F.col("old"), F.col("new"), rows.schema, rest))

    def version(values: str, n: Column, first: Column, last: Column) -> Column:
        return F.struct(*(F.col(values)[c].alias(c) for c in rest), n.cast("int").alias(VERSION),
                        first.cast("int").alias(FIRST), last.cast("int").alias(LAST))

    opened = version("new", F.coalesce(F.col("old")[VERSION], F.lit(0)) + 1, F.lit(number), F.lit(None))
    closed = version("old", F.col("old")[VERSION], F.col("old")[FIRST], F.lit(number - 1))
    both = F.when(F.col("old").isNull(), F.array(opened)).otherwise(F.array(closed, opened))
    changes = met.select(*keys, F.explode(both).alias("row")).select(*keys, "row.*")
    apply_changes(spark, changes, path, [*keys, VERSION], [LAST])
