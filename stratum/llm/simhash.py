"""Near-duplicate texts by SimHash: fingerprints that differ in a few bits link their documents.

Links are found by meeting in the middle. Every distinct fingerprint is sent to
all variants of itself within half the allowed distance, so two close
fingerprints meet at a common variant and no pair of far ones is ever compared.
An odd distance has no whole half: there one of four 16-bit blocks is left out of
the key in turn, which takes one differing bit aside and leaves an even rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.components import connected_components, spanning_links
from stratum.session import storage_root
from stratum.sources.tables import read_table

HASH_SEED = 42
#: Shingles hashed at once, which bounds the memory that a very long text takes.
SHINGLES_AT_ONCE = 1 << 16
BLOCK_BITS = 16
BLOCKS = 64 // BLOCK_BITS
REST_BITS = 64 - BLOCK_BITS
REST_MASK = np.uint64((1 << REST_BITS) - 1)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """64-bit SimHash of UTF-8 text: a bit is set if over half of its word shingles' hashes have it set.

    A-Z are lower-cased and words end at ASCII white space, which is what
    `bytes` does. A text of fewer words is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    length = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(length))))
    total, ones = len(words) - length + 1, np.zeros(64, np.int64)
    for _ in range(0, total, SHINGLES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in islice(shingles, SHINGLES_AT_ONCE)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint_column(text, shingle_words: int = 3):
    """Column expression: the SimHash of a text column as a signed long; null counts as empty."""

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            prints = np.fromiter((fingerprint(t or b"", shingle_words) for t in texts.cast(pa.binary()).to_pylist()),
                                 np.uint64, len(texts))
            yield pa.array(prints.view(np.int64))

    return simhash(text)


def _rotate(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Left rotation by 0 to 63 bits."""
    return (values << bits) | (values >> ((np.uint64(64) - bits) & np.uint64(63)))


def _variants(prints: np.ndarray, flips: int) -> tuple[np.ndarray, np.ndarray]:
    """(key, fingerprint) rows: per block left out, the other 48 bits with up to `flips` of them flipped."""
    masks = np.array([reduce(lambda m, b: m | 1 << b, bits, 0)
                      for n in range(flips + 1) for bits in combinations(range(REST_BITS), n)], np.uint64)
    keys = [np.uint64(block << REST_BITS) | ((_rotate(prints, np.uint64((REST_BITS - BLOCK_BITS * block) % 64)) & REST_MASK)[:, None] ^ masks)
            for block in range(BLOCKS)]
    return np.concatenate([k.ravel() for k in keys]), np.tile(np.repeat(prints, len(masks)), BLOCKS)


def _close(keys: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints that met at a key; rows are sorted by key.

    Rows of one key differ by at most the even part of the distance outside the
    left-out block. So equal blocks link, and for an odd distance also blocks one
    bit apart. Three bits in the same block are left to rows equal in all others.
    """
    shared = np.zeros(len(keys), bool)
    shared[1:] = keys[1:] == keys[:-1]
    shared[:-1] |= shared[1:]
    keys, prints = keys[shared], prints[shared]
    if not len(keys):
        return prints, prints
    run = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]])).astype(np.uint64)
    turned = _rotate(prints, (np.uint64(REST_BITS) - np.uint64(BLOCK_BITS) * (keys >> np.uint64(REST_BITS))) % np.uint64(64))
    place = (run << np.uint64(BLOCK_BITS)) | (turned >> np.uint64(REST_BITS))
    links = [_matches(place, prints, [0])]
    if max_distance % 2:
        links.append(_matches(place, prints, [1 << i for i in range(BLOCK_BITS)]))
    if max_distance == 3:
        same = (turned & REST_MASK) == (keys & REST_MASK)
        links.append(_matches(place[same], prints[same], [1 << i | 1 << j | 1 << k for i, j, k in combinations(range(BLOCK_BITS), 3)]))
    return spanning_links(*map(np.concatenate, zip(*links)))


def _matches(place: np.ndarray, prints: np.ndarray, changes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Each row with the first row whose place differs from its own by one of the changes, if there is one."""
    places, first, size = np.unique(place, return_index=True, return_counts=True)
    if changes == [0]:
        repeated = np.repeat(size > 1, size)
        order = np.argsort(place, kind="stable")
        return prints[order][repeated], np.repeat(prints[first], size)[repeated]
    runs, together = np.unique(places >> np.uint64(BLOCK_BITS), return_counts=True)
    several = np.repeat(together > 1, together)
    places, first = places[several], first[several]
    found = [(prints[:0], prints[:0])]
    for change in changes if len(places) else []:
        at = np.minimum(np.searchsorted(places, places ^ np.uint64(change)), len(places) - 1)
        hit = places[at] == places ^ np.uint64(change)
        found.append((prints[first[hit]], prints[first[at[hit]]]))
    return tuple(map(np.concatenate, zip(*found)))


def fingerprint_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """(a, b) links that connect all fingerprints (one distinct long column) within `max_distance` of 1 to 3 bits.

    Within a task links are thinned to a spanning set, so a dense cluster
    of near copies yields about one link per fingerprint and key, never all its pairs.
    """
    if not 1 <= max_distance <= 3:
        raise ValueError("fingerprints can be linked at 1 to 3 differing bits")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for i in range(0, len(values), 2000):
                keys, origin = _variants(values[i:i + 2000], max_distance // 2)
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(origin.view(np.int64))], ["key", "print"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((2, 0), np.uint64)
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).view(np.uint64) for c in batch.columns])
            rows = np.concatenate([rest, rows], axis=1)
            whole = np.searchsorted(rows[0].view(np.int64), rows[0, -1:].view(np.int64))[0] if rows.size else 0
            rest = rows[:, whole:]
            yield links(rows[:, :whole])
        yield links(rest)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        a, b = _close(*rows, max_distance)
        return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    met = prints.mapInArrow(emit, "key bigint, print bigint").repartition("key").sortWithinPartitions("key")
    return met.mapInArrow(meet, "a bigint, b bigint")


def fingerprint_groups(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """doc_id, print, component (a fingerprint that names the group) and component_id (its least doc_id) per row of `docs`."""
    storage_root(spark)
    rows = docs.select("doc_id", fingerprint_column(docs["text"], shingle_words).alias("print")).checkpoint()
    classes = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    found = connected_components(spark, fingerprint_links(classes.select("print"), max_distance))
    labelled = classes.join(found.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(labelled.join(least, "component").select("print", "component", "component_id"), "print")


def simhash_groups(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id (least doc_id reachable over links) per row of `docs`.

    `docs` needs doc_id and text; other columns are ignored. Null and wordless texts
    have fingerprint zero and link like any other. Repeated rows and ids each keep
    their row. A null doc_id never names a component unless it has no other id.
    """
    groups = fingerprint_groups(spark, docs, shingle_words, max_distance)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group: 3-word shingles, 3 bits."""
    return simhash_groups(spark, read_table(spark, folder, "documents"), shingle_words=3, max_distance=3)
