"""Connected components of a graph given as pairs of long node ids.

No task and no driver ever holds a whole component: every step is a keyed
minimum (combined before the shuffle) followed by a join with one row per node,
so a hub with very many links is spread over tasks like any skewed join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import storage_root


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as the pairs (a, b), at most one per node: (node, least node of its group)."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[left], label[right])
        after = label.copy()
        np.minimum.at(after, label[left], least)
        np.minimum.at(after, label[right], least)
        after = after[after]
        if np.array_equal(after, label):
            break
        label = after
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (two long columns), component being the least node id.

    Alternates two rewrites that keep the components: each node's larger
    neighbours move to its least neighbour, then each node's smaller ones do.
    When nothing changes, every node links to its component's least node.
    Nodes without a link to another node don't appear. Links with a null end are
    ignored. The links of each round are checkpointed in the shared folder.
    """
    storage_root(spark)
    a, b = links.columns
    pairs = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct().checkpoint())
    before = None
    while (now := _signature(pairs)) != before:
        before = now
        both = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
        larger = (pairs.select(F.col("other").alias("node"), F.col("node").alias("moved")).join(least, "node")
                  .select(F.col("moved").alias("node"), F.col("m").alias("other")).distinct())
        smallest = larger.groupBy("node").agg(F.min("other").alias("m"))
        moved = (larger.join(smallest, "node").where("other != m").select(F.col("other").alias("node"), F.col("m").alias("other")))
        pairs = moved.unionByName(smallest.withColumnRenamed("m", "other")).distinct().checkpoint()
    return pairs.select("node", F.col("other").alias("component"))


def _signature(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())
