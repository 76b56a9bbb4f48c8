"""CSV landing files: write, read back unchanged, and list.

Writing and reading share one set of options, so text with commas, double
quotes, newlines, tabs and edge blanks survives a round trip, null stays
null and empty text stays empty. Values are read as text, never inferred, so
`05` stays `05`.

Quoted fields may span lines, which makes a CSV file unsplittable; the
landing layout keeps files per window, so parallelism comes from the number
of files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stratum.sources.storage import folders, move

# CSV options shared by landing writes and reads.
CSV_COMMON = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}
# Writers trim edge blanks by default; landing text must stay exactly as given.
CSV_WRITE = {**CSV_COMMON, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# A changed header fails the read instead of binding values to the wrong columns. Writers put
# null as an unquoted empty field and empty text as `""`; the reader's null marker is a NUL
# character so that `""` reads back as empty text instead of null.
CSV_READ = {**CSV_COMMON, "multiLine": "true", "enforceSchema": "false", "mode": "FAILFAST",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "\u0000"}

# The folder that holds a landing file is its window: `batch_NNNN`.
WINDOW_IN_PATH = r"/batch_(\d+)/[^/]*$"


def feed_folder(landing_root: str, feed: str) -> str:
    """Landing files of a feed live under `{root}/landing/{feed}/`, one folder per window.

    Paths relative to the root, such as `landing/orders/batch_0003/part-0.csv`,
    are what the raw tables record as `_source_file`.
    """
    return f"{landing_root.rstrip('/')}/landing/{feed}"


def window_of_path(path) -> F.Column:
    """The window number NNNN of the folder a landing file sits in; null for a file outside a window folder."""
    return F.regexp_extract(path, WINDOW_IN_PATH, 1).try_cast("int")


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    writer = df.write.mode(mode).options(**CSV_WRITE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_windows(df: DataFrame, path: str, window: str) -> None:
    """Write one `batch_NNNN` folder of CSV files per value of the column `window`, replacing what is at `path`.

    A partitioned write names its folders `column=value`; they are renamed once the write is complete.
    """
    write_csv(df, path, partition_by=[window])
    for name in folders(df.sparkSession, path):
        if name.startswith(f"{window}="):
            move(df.sparkSession, f"{path}/{name}", f"{path}/batch_{name.partition('=')[2]}")


def read_csv(spark: SparkSession, path: str, ddl: str, recursive: bool = True) -> DataFrame:
    """CSV files under `path` as text columns of the declared schema (no inference)."""
    reader = spark.read.options(**CSV_READ).schema(ddl)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.csv(path)


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let each task of a file listing take many window folders. By default every folder has a task, which costs more than to list it."""
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(max(8, spark.sparkContext.defaultParallelism)))


def list_files(spark: SparkSession, path: str) -> DataFrame | None:
    """Paths and sizes of the data files under `path` (contents are not read); None when it is missing.

    Any listing error other than a missing path is raised, never read as empty.
    """
    list_in_few_tasks(spark)
    try:
        return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
                .select("path", "length"))
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return None
        raise


def landing_inventory(spark: SparkSession, landing_root: str, feeds: Sequence[str]) -> DataFrame:
    """Per feed: window folders holding at least one data file, and whether the feed has landed."""
    parts = []
    for feed in feeds:
        files = list_files(spark, feed_folder(landing_root, feed))
        if files is None:
            parts.append(spark.range(1).select(F.lit(feed).alias("feed"),
                                               F.lit(0).cast("bigint").alias("window_folders")))
        else:
            parts.append(files.agg(F.count_distinct(window_of_path("path")).alias("window_folders"))
                         .select(F.lit(feed).alias("feed"), "window_folders"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("landed", F.col("window_folders") > 0)


def all_landed(inventory: DataFrame) -> bool:
    """True only when every feed of the inventory has landed files."""
    return bool(inventory.agg(F.bool_and("landed")).first()[0])
