"""Tables kept as numbered folders, of which only complete ones count.

Spark marks a folder as complete by the last thing it writes there. So a new version of a table appears
in one step: readers find the one before it or the new one, also if the writer stops midway,
and those who still read an older one lose no file. Nothing here deletes a version; folders
that are no longer read can be left to the storage's own expiry rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.sources.storage import exists, folders

COMPLETE = "_SUCCESS"
#: Ids, the bulk of most tables, are random hexadecimal text. This halves it, where Spark's default codec leaves it as it is.
PACKED = {"compression": "zstd"}


def versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete versions below `path`, the oldest first."""
    if not exists(spark, path):
        return []
    return sorted(name for name in folders(spark, path) if name[:8].isdigit() and exists(spark, f"{path}/{name}/{COMPLETE}"))


def write_version(df: DataFrame, path: str, kind: str = "whole") -> None:
    """Store `df` as the newest version, named by its number and kind. One writer at a time is assumed."""
    taken = folders(df.sparkSession, path) if exists(df.sparkSession, path) else []
    number = 1 + max((int(name[:8]) for name in taken if name[:8].isdigit()), default=0)
    df.write.options(**PACKED).parquet(f"{path}/{number:08d}-{kind}")


def read_newest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version; None if there is none."""
    found = versions(spark, path)
    return spark.read.parquet(f"{path}/{found[-1]}") if found else None


def read_all(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of all complete versions together, for lists that only grow; None if there is none."""
    found = versions(spark, path)
    return spark.read.parquet(*(f"{path}/{name}" for name in found)) if found else None
