"""Reading stored tables, whole or as a stream of newly added files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A whole stored table `{folder}/{table}.parquet`."""
    return spark.read.parquet(table_path(folder, table))


def read_snapshot(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A snapshot with its lineage: load time and the file each row came from."""
    return read_table(spark, folder, table).select(
        "*", F.current_timestamp().alias("_ingestion_ts"), F.col("_metadata.file_path").alias("_source_file"))


def stream_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The rows of `{folder}/{table}.parquet` as a file stream, so a checkpoint remembers what was read.

    A file stream takes a folder or a pattern, not a single file. The last letter
    stands as a pattern, which matches a table stored as one file as well as one
    stored as a folder of part files.
    """
    schema = read_table(spark, folder, table).schema
    return spark.readStream.schema(schema).parquet(f"{table_path(folder, table)[:-1]}[t]")


def stream_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """Every Parquet file added under `path` (for example a raw table written by a stream)."""
    return spark.readStream.schema(schema).parquet(path)
