"""Shared beginnings of conversations, as the nodes of a trie.

Conversations may be rebuilt: one takes its first turns from another and goes on with its own.
No rebuilt text is ever written. The fingerprint of a run of turns is a product that composes
(a run's scale and sum, as of a polynomial in the turns), so the head of one conversation and the
rest of another combine from the products of the stored turns. Equal prefixes meet
at equal fingerprints. Each such group is checked against the digests of the stored turns that it refers to:
if two different turns ever meet, all is done again with other fingerprints.

A node belongs to its smallest member, which then owns all nodes below it on its own path. So what a
subtree holds is a sum over its members' own paths, and no step walks the trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.scans import running_products
from stratum.session import storage_root
from stratum.sources.tables import read_table

PRIME = (1 << 31) - 1
#: A fingerprint has four lanes, each a polynomial over a field of its own base.
LANES = range(4)
SUMS, SCALES = [f"sum{i}" for i in LANES], [f"scale{i}" for i in LANES]
NODE = ["depth", "print0", "print1"]
#: Members whose ids are joined in one row before they are digested in order.
IDS_AT_ONCE = 4096


def new_bases() -> Iterator[list[int]]:
    """Ever new bases of the fingerprints, one for each lane."""
    rng = np.random.default_rng(11)
    while True:
        yield rng.integers(1 << 20, PRIME, len(LANES)).tolist()


def _turns(conversations: DataFrame, head: str) -> DataFrame:
    """Each turn's size, its conversation's head length and a digest in two longs of 60 bits; texts go no further."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.sha2(F.concat(F.sha2(role.cast("binary"), 256), text).cast("binary"), 256)
    half = lambda first: F.conv(F.substring(digest, first, 15), 16, 10).cast("long")
    return conversations.where("conv_id is not null").select(
        "conv_id", "turn", half(1).alias("turn0"), half(16).alias("turn1"), F.octet_length(text).cast("long").alias("bytes"),
        F.expr(head).cast("int").alias("head"))


def _fingerprints(spark: SparkSession, turns: DataFrame, longest_head: int, bases: list[int]) -> DataFrame:
    """Turns with their place from 1, the fingerprint of all turns up to them, and the scale of those after the head."""
    def elements(batch: pa.RecordBatch) -> np.ndarray:
        halves = [batch.column(name).to_numpy() for name in ("turn0", "turn1")]
        lanes = [half >> shift & (1 << 30) - 1 for half in halves for shift in (30, 0)]
        return np.stack([np.ones(batch.num_rows, np.int64), *lanes, *(np.full(batch.num_rows, b) for b in bases)], axis=1)

    def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.concatenate([a[:, :1] + b[:, :1], (a[:, 1:5] * b[:, 5:] + b[:, 1:5]) % PRIME, a[:, 5:] * b[:, 5:] % PRIME], axis=1)

    found = running_products(spark, turns, "conv_id", ["turn", "turn0", "turn1"], elements, product, ["place", *SUMS, *SCALES])
    # The scale of the turns after the head is that of all turns, divided by the head's.
    inverses = [F.array(*[F.lit(pow(b, -n, PRIME)).cast("long") for n in range(longest_head + 1)]) for b in bases]
    return found.withColumns({name: F.col(name) * inverse[F.col("head")] % PRIME for name, inverse in zip(SCALES, inverses)})


def _packed(lanes: list) -> list:
    """Four lanes as two longs."""
    return [(lanes[i] * (PRIME + 1) + lanes[i + 1]).alias(f"print{i // 2}") for i in (0, 2)]


def _prefixes(turns: DataFrame, longest_head: int, base: str) -> DataFrame:
    """One row per conversation and prefix of its rebuilt turns: the node's key, and the last turn's size and digest."""
    first = F.when(F.col("place") <= longest_head, F.struct("place", "turn0", "turn1", "bytes", *SUMS))
    convs = turns.groupBy("conv_id", "head").agg(F.max("place").alias("turns"), F.sort_array(F.collect_list(first)).alias("heads"))
    others = convs.select(F.col("conv_id").alias("base"), F.col("heads").alias("others"))
    taken = F.slice(F.coalesce("others", F.array()), 1, F.col("head"))
    rebuilt = convs.withColumn("base", F.expr(base)).join(others, "base", "left").withColumn("taken", taken).withColumn("kept", F.size("taken"))
    # Own turns stand after another head than the one they were stored with.
    reached = lambda heads, n, name: F.coalesce(F.get(heads, F.col(n) - 1)[name], F.lit(0))
    plans = rebuilt.select("conv_id", "taken", "kept", (F.col("kept") + F.greatest(F.col("turns") - F.col("head"), F.lit(0))).alias("length"),
                           *[F.pmod(reached("taken", "kept", s) - reached("heads", "head", s), F.lit(PRIME)).alias(f"change{i}") for i, s in enumerate(SUMS)])

    root = F.struct(*[F.lit(0).cast("long").alias(name) for name in ("place", "turn0", "turn1", "bytes", *SUMS)])
    heads = plans.select("conv_id", "length", F.explode(F.concat(F.array(root), "taken")).alias("t")).select(
        "conv_id", "length", F.col("t.place").alias("depth"), *_packed([F.col(f"t.{s}") for s in SUMS]), "t.turn0", "t.turn1", "t.bytes")
    own = turns.where("place > head").join(plans.drop("taken"), "conv_id").select(
        "conv_id", "length", (F.col("kept") + F.col("place") - F.col("head")).alias("depth"),
        *_packed([(F.col(SUMS[i]) + F.col(SCALES[i]) * F.col(f"change{i}")) % PRIME for i in LANES]), "turn0", "turn1", "bytes")
    return heads.unionByName(own)


def _digests_of_ends(prefixes: DataFrame) -> DataFrame:
    """Per node at which conversations end, the SHA-256 of their ids in ascending order. No row or task holds all ids of a node."""
    ids = (prefixes.where("depth = length").groupBy(*NODE, F.expr(f"conv_id div {IDS_AT_ONCE}").alias("part"))
           .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, node, found = [*NODE, "ends_sha256"], None, None
        for batch in batches:
            done = []
            for *key, members in zip(*(batch.column(name).to_pylist() for name in (*NODE, "ids"))):
                if key == node:
                    found.update(b"," + members.encode())
                    continue
                if node:
                    done.append(dict(zip(names, (*node, found.hexdigest()))))
                node, found = key, hashlib.sha256(members.encode())
            if done:
                yield pa.RecordBatch.from_pylist(done)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*node, found.hexdigest())))])

    return ids.repartition(*NODE).sortWithinPartitions(*NODE, "part").mapInArrow(digest, "depth bigint, print0 bigint, print1 bigint, ends_sha256 string")


def prefix_nodes(spark: SparkSession, conversations: DataFrame, head: str, longest_head: int, base: str,
                 bases: Iterable[list[int]] | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role and text) that any rebuilt conversation starts with.

    `conversations` has conv_id, turn, role and text; other columns are ignored. Conversation c is rebuilt from the
    first `head` turns of conversation `base`, two SQL expressions over conv_id, and its own turns after its
    first `head`, which is at most `longest_head`. Turns go by `turn`, nulls first; equal ones by a digest of their
    content. A null role or text is empty, and rows without conv_id are ignored. Repeated rows are turns of
    their own. The root, of depth 0, has no turn. Without conversations there is no node.

    conv_id is the node's smallest member; parent_conv_id its parent's; n_convs counts members, n_children
    the nodes one turn longer, n_leaves the childless nodes at or below it. saved_tokens sums, at and below
    it, the bytes of each node's last text for all members but one. ends_sha256 digests the ids that end here.
    """
    storage_root(spark)
    turns = _turns(conversations, head)
    for chosen in bases or new_bases():
        prefixes = _prefixes(_fingerprints(spark, turns, longest_head, chosen), longest_head, base).checkpoint()
        nodes = prefixes.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("length").alias("longest"), F.max("bytes").alias("bytes"),
            *[f(turn).alias(f"{name}_{turn}") for turn in ("turn0", "turn1") for name, f in (("least", F.min), ("most", F.max))]).checkpoint()
        # A sum gives back its last turn's share, so prefixes differ if and only if their last turns do, somewhere.
        if nodes.where("least_turn0 != most_turn0 or least_turn1 != most_turn1").isEmpty():
            break

    nodes = nodes.select(*NODE, "conv_id", "n_convs", "longest", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    summed = running_products(spark, nodes, "conv_id", ["depth"], lambda batch: batch.column("saved").to_numpy().reshape(-1, 1).copy(), np.add, ["above"])
    paths = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max("depth").alias("end"), F.sum("saved").alias("path_saved"),
                                         F.count_if(F.col("longest") == F.col("depth")).alias("leaf"))
    # Members whose own path begins further down bring all of it into the node's subtree.
    shared = prefixes.select("conv_id", *NODE).join(paths, "conv_id").where("depth < top")
    below = shared.groupBy(*NODE).agg(F.count_if(F.col("top") == F.col("depth") + 1).alias("branches"), F.sum("leaf").alias("leaves"),
                                      F.sum("path_saved").alias("below_saved"))
    parents = (shared.where("depth = top - 1").select("conv_id", *NODE)
               .join(nodes.select(*NODE, F.col("conv_id").alias("parent")), NODE).select("conv_id", "parent"))
    told = (summed.join(below, NODE, "left").join(_digests_of_ends(prefixes), NODE, "left")
            .join(paths.join(parents, "conv_id", "left"), "conv_id").na.fill(0, ["branches", "leaves", "below_saved"]))
    return told.select(
        "conv_id", "depth", F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("parent")).alias("parent_conv_id"), "n_convs",
        (F.col("branches") + (F.col("end") > F.col("depth")).cast("long")).alias("n_children"), (F.col("leaves") + F.col("leaf")).alias("n_leaves"),
        (F.col("below_saved") + F.col("path_saved") - F.col("above") + F.col("saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Trie of all conversations, each rebuilt with up to 8 first turns of the first of its five neighbours by id."""
    return prefix_nodes(spark, read_table(spark, folder, "conversations"), head="crc32(cast(conv_id AS string)) % 9", longest_head=8,
                        base="conv_id - conv_id % 5")
