"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A change adds or takes away documents and tokens. Each batch of changes is summed to one row per
group and stored under its batch id, so storing a batch again replaces it and
counts nothing twice. Totals are the sum over all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.byte_bpe import encode_column

GROUP = ("source", "lang", "tokenizer")


def count_tokens(spark: SparkSession, docs: DataFrame, ranks_path: str, tokenizer: str) -> DataFrame:
    """doc_id, source, lang, tokenizer and n_tokens per row of `docs`; a null text has none."""
    coded = encode_column(spark, docs["text"], ranks_path)["ids"]
    return docs.select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), F.size(coded).cast("long").alias("n_tokens"))


def inserts(counted: DataFrame) -> DataFrame:
    """Changes that add documents."""
    return counted.select(*GROUP, F.lit(1).alias("docs"), F.col("n_tokens").alias("tokens"))


def deletes(counted: DataFrame) -> DataFrame:
    """Changes that take documents away, given their former counts."""
    return counted.select(*GROUP, F.lit(-1).alias("docs"), (-F.col("n_tokens")).alias("tokens"))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes for documents whose counts, source or language were corrected: the old row leaves, the new one enters."""
    return deletes(before).unionByName(inserts(after))


def commit_changes(changes: DataFrame, store: str, batch_id: int) -> None:
    """Store the summed changes of one batch. A repeated commit replaces the batch's own rows only."""
    summed = changes.groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    summed.write.mode("overwrite").parquet(f"{store}/batch={batch_id}")


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens per group over all batches. Groups that no document is left in don't appear."""
    stored = spark.read.parquet(store)
    totals = stored.groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    return totals.where("docs != 0 or tokens != 0")
