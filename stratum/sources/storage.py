"""Moving and removing folders that a job itself has written, on whatever file system Spark uses."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below `path`."""
    files, folder = _located(spark, path)
    return [s.getPath().getName() for s in files.listStatus(folder) if s.isDirectory()]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; `target` must not exist."""
    files, folder = _located(spark, source)
    if not files.rename(folder, _located(spark, target)[1]):
        raise OSError(f"{source} could not be renamed to {target}")


def exists(spark: SparkSession, path: str) -> bool:
    files, folder = _located(spark, path)
    return files.exists(folder)


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files below `path`."""
    files, folder = _located(spark, path)
    return files.getContentSummary(folder).getLength()


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written and no longer needs."""
    files, folder = _located(spark, path)
    files.delete(folder, True)
