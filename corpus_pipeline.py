"""Corpus clean-up in five stages, each working on all that the one before it kept.

A stage takes (spark, docs, folder) and returns a DataFrame. `run` writes each result
as Parquet in the shared folder and reads it back for the next stage, so a lost
executor never costs more than the current stage. All stages but the last return
the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.byte_bpe import RANKS_FILE, encode_documents
from stratum.llm.contamination import contaminated, find_benchmark_text
from stratum.llm.personal_data import redact
from stratum.llm.simhash import fingerprint_column, fingerprint_groups
from stratum.llm.toxicity import score_toxicity
from stratum.session import new_run_folder
from stratum.sources.tables import read_table

SHINGLE_WORDS = 3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier doesn't find toxic."""
    scored = score_toxicity(spark, docs, read_table(spark, folder, "labels"))
    return scored.where("scores.toxic <= 0.5").select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each SimHash group: the one with the smallest id, or any one of the group's rows with that id.

    Different texts that share an id are different documents. Documents without an id all stay.
    """
    groups = fingerprint_groups(spark, docs, SHINGLE_WORDS, max_distance=3)
    first = groups.where("doc_id = component_id").groupBy("component", "doc_id").agg(F.min("print").alias("print")).drop("component")
    # One shuffle of the texts serves the join and the choice among copies.
    named = docs.where("doc_id is not null").select(
        "doc_id", fingerprint_column(F.col("text"), SHINGLE_WORDS).alias("print"), F.struct("*").alias("doc"))
    kept = named.join(first, ["doc_id", "print"]).dropDuplicates(["doc_id", "print"])
    return kept.select("doc.*").unionByName(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than 5% repeats benchmark items."""
    found = find_benchmark_text(spark, docs, read_table(spark, folder, "benchmark"))
    return found.where(~contaminated()).select("doc.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the byte offset where each token ends."""
    coded = encode_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return coded.select("doc.doc_id", "doc.lang", "doc.source", F.size("ids").cast("long").alias("n_tokens"), "ids", "ends")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` table of `folder`; returns the last stage's rows."""
    docs, storage = read_table(spark, folder, "documents"), new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{storage}/{name}")
        docs = spark.read.parquet(f"{storage}/{name}")
    return docs
