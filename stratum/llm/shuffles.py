"""Disk use of jobs that store a result after every step."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_deleted_after_use(spark: SparkSession) -> Iterator[None]:
    """Within this block Spark deletes the shuffle files of a query when it ends, not when its DataFrame is forgotten.

    For steps whose results are written and read back: none of them needs an earlier one's shuffles.
    """
    before = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEAN_UP, before)
