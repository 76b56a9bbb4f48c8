"""Exact top-k search by inner product over an impact-ordered index of integer vectors.

Vectors are dealt out to blocks. In a block, each dimension lists its vectors by value, cut
into posting segments. A query knows the highest product that a segment can add, its impact,
and takes the segments in order of quantised impact, the highest first. What a vector has
gained so far, and what its unread dimensions could still add, bounds its score. Reading
stops once few vectors can still reach the best scores known; only those are scored
exactly. So the result never depends on where reading stops.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.session import storage_root
from stratum.sources.tables import read_table

#: Rows and queries that one task compares, which bounds its memory.
BLOCK_ROWS, BLOCK_QUERIES = 16384, 1024
#: Posting segments per dimension, and steps into which a query's impacts are quantised.
SEGMENTS, IMPACTS = 32, 64
#: Reading stops when so small a part of the block may still belong to the result.
FEW = 1 / 32
#: Greatest component; beyond it a score might not fit a long.
LARGEST = 1 << 26


class ImpactIndex:
    """Posting segments of integer vectors, given as rows of a matrix."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        by_value = np.argsort(vectors, axis=0, kind="stable")
        self.postings = np.ascontiguousarray(by_value.T.astype(np.int32))
        self.cuts = np.unique(np.linspace(0, len(vectors), SEGMENTS + 1).astype(int))
        ordered = np.take_along_axis(vectors, by_value, axis=0)
        self.lowest, self.highest = ordered[self.cuts[:-1]].T, ordered[self.cuts[1:] - 1].T

    def top(self, query: np.ndarray, k: int, own: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Rows that may be among the k best, all of the k best included, and their exact scores. `own` is left out."""
        rows, dims = self.vectors.shape
        impact = np.maximum(self.lowest * query[:, None], self.highest * query[:, None])
        step = int(impact.max() - impact.min()) // IMPACTS + 1
        level = impact // step
        dimension, segment = np.unravel_index(np.argsort(-level, axis=None, kind="stable"), level.shape)
        levels, first = np.unique(-level[dimension, segment], return_index=True)
        gained, read = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
        possible, best = np.arange(rows), None
        for turn, (now, a, b) in enumerate(zip(-levels, first, [*first[1:], level.size])):
            parts = [self.postings[d, self.cuts[s]:self.cuts[s + 1]] for d, s in zip(dimension[a:b], segment[a:b])]
            found = np.bincount(np.concatenate(parts), minlength=rows)
            gained += (now + 1) * found
            read += found
            if turn % 4 != 3 or rows <= 4 * k:
                continue
            # What is unread has a lower level than `now`, so it adds less than now * step per dimension.
            ceiling = (gained + (dims - read) * now) * step
            leading = np.argpartition(ceiling, -4 * k)[-4 * k:]
            scores = np.sort(self.vectors[leading[leading != own]] @ query)
            best = max(scores[-k], scores[-k] if best is None else best)
            possible = np.flatnonzero(ceiling >= best)
            if len(possible) <= max(4 * k, rows * FEW):
                break
        possible = possible[possible != own]
        return possible, self.vectors[possible] @ query


def top_scores(spark: SparkSession, vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """The k rows of highest inner product for every row of `vectors` that meets the SQL condition `is_query`.

    `vectors` has vec_id and values (array of whole numbers). Returns query_id, rank (from 1), vec_id and
    score; equal scores go by the smaller vec_id. A row is never its own result, but repeated rows are results
    of each other. Vectors that are null or empty, lack an id, hold a null or a component beyond
    LARGEST take no part, and only vectors of equal length are compared. Other columns are ignored.
    """
    storage_root(spark)
    whole = F.expr(f"vec_id is not null and size(values) > 0 and forall(values, x -> x is not null and x between -{LARGEST} and {LARGEST})")
    rows = (vectors.where(whole).select("vec_id", F.col("values").cast("array<bigint>").alias("values"), F.expr(is_query).alias("asks"))
            .withColumn("row", F.monotonically_increasing_id()).withColumn("dims", F.size("values")).checkpoint())
    queries = rows.where("asks")
    blocks, query_blocks = (max(1, -(-x.count() // size)) for x, size in ((rows, BLOCK_ROWS), (queries, BLOCK_QUERIES)))

    def dealt(table: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        """Each row in one block of its own kind, once for every block of the other kind."""
        return (table.select("row", "vec_id", "values", "dims", F.pmod(F.xxhash64("row"), F.lit(count)).alias(own))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))))

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        found = [np.zeros((4, 0), np.int64)]
        if asked.num_rows and block.num_rows:
            matrix = lambda t: t["values"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
            index, names, ids = ImpactIndex(matrix(block)), block["row"].to_numpy(), block["vec_id"].to_numpy()
            at = {row: i for i, row in enumerate(names.tolist())}
            for row, query_id, query in zip(asked["row"].to_pylist(), asked["vec_id"].to_pylist(), matrix(asked)):
                near, scores = index.top(query, k, at.get(row, -1))
                best = np.lexsort((ids[near], -scores))[:k]
                found.append(np.stack([np.full(len(best), row), np.full(len(best), query_id), ids[near[best]], scores[best]]))
        return pa.table(list(np.concatenate(found, axis=1)), ["row", "query_id", "vec_id", "score"])

    keys = ["dims", "block", "query_block"]
    asked = dealt(queries, "query_block", query_blocks, "block", blocks).groupBy(*keys)
    found = (asked.cogroup(dealt(rows, "block", blocks, "query_block", query_blocks).groupBy(*keys))
             .applyInArrow(search, "row bigint, query_id bigint, vec_id bigint, score bigint"))
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_vector_matches(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding its 5 best matches among all others, with components in whole steps of 1/256."""
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    steps = "transform(embedding, x -> floor(256 * double(x)))"
    vectors = read_table(spark, folder, "embeddings").where(finite).select("vec_id", F.expr(steps).alias("values"))
    return top_scores(spark, vectors, "vec_id % 50 = 0", k=5)
