"""Passages that repeat across documents, removed from all but the document with the smallest id.

A passage is a run of bytes of a fixed length. Texts are cut so that equal passages meet: every
passage holds an anchor, the short run of bytes with the smallest hash in it, and
equal passages hold the same one. An anchor leaves a passage at least half of its other
bytes on one side, so texts that share only the anchor, by chance, are told apart by a hash
of each side. Texts around the other shared anchors are gathered, by anchor, and
sorted there as suffixes in two stages: suffixes
smaller than their successor are sorted directly, all others follow from them by
scanning the buckets of first bytes in order. Neighbours in that order show how
long their common beginning is, and so which passages are equal.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.shuffles import shuffles_deleted_after_use
from stratum.session import new_run_folder
from stratum.sources.storage import remove
from stratum.sources.tables import read_table

ANCHOR_BYTES = 16
#: Bytes around shared anchors that are sorted together; the texts of one anchor are never split.
SORTED_AT_ONCE = 1 << 20
#: Rows of a batch that leaves the step which cuts texts.
PIECES_AT_ONCE = 100_000


def _sliding(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every run of `width` values."""
    done = 1
    out = values
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out[: len(out) - step], out[step:])
        done += step
    return out


def _anchor_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the anchor at every position."""
    hashes, width = text.astype(np.uint64) + np.uint64(1), 1
    factor = 0x9E3779B97F4A7C15
    while width < ANCHOR_BYTES:
        hashes = hashes[: len(hashes) - width] * np.uint64(factor) + hashes[width:]
        hashes ^= hashes >> np.uint64(29)
        factor = (factor * factor + 2) % (1 << 64)
        width *= 2
    return hashes


def _anchors(text: np.ndarray, length: int) -> np.ndarray:
    """For every position the smallest hash of an anchor within the passage that starts there."""
    return _sliding(_anchor_hashes(text), length - ANCHOR_BYTES + 1)


def _anchors_in_context(text: np.ndarray, length: int) -> np.ndarray:
    """Rows (anchor, hash of the bytes before it, hash of those after it) for the anchors of all passages of `text`.

    Each side has half of a passage's other bytes. Its hash is 0 where the text ends earlier.
    """
    hashes, reach = _anchor_hashes(text), length - ANCHOR_BYTES
    # An anchor counts where it is the smallest of some passage: there the largest of the passages' anchors is itself.
    smallest = np.pad(_sliding(hashes, reach + 1), reach)
    at = np.flatnonzero(~_sliding(~smallest, reach + 1) == hashes)
    side = (reach + 1) // 2
    windows = np.lib.stride_tricks.sliding_window_view(text, side)
    weights = np.cumprod(np.full(side, 0x9E3779B97F4A7C15, np.uint64))
    rows = np.zeros((3, len(at)), np.uint64)
    rows[0] = hashes[at]
    for row, start in ((1, at - side), (2, at + ANCHOR_BYTES)):
        inside = (start >= 0) & (start + side <= len(text))
        rows[row, inside] = ((windows[start[inside]] + np.uint64(1)) @ weights >> np.uint64(32)) | np.uint64(1)
    _, first = np.unique(rows[0] ^ rows[1] * weights[-1] ^ rows[2] << np.uint64(32), return_index=True)
    return rows[:, first]


def suffix_order(text: np.ndarray, depth: int, wanted: np.ndarray) -> np.ndarray:
    """Positions of `text` where `wanted` holds, ordered by the `depth` bytes that follow; bytes past the end count as smallest.

    Other positions are ordered only where a wanted one follows from them, and may appear too.
    """
    size = len(text)
    following = np.append(text[1:], 0)
    # A suffix is smaller than its successor if the next differing byte is larger.
    differs = text != following
    rises = np.append(following > text, False)[np.append(np.flatnonzero(differs), size)[np.cumsum(differs) - differs]]
    # A suffix that doesn't rise follows from its successor, and so on up to the next that does.
    at = np.arange(size)
    last_wanted = np.maximum.accumulate(np.where(wanted, at, -1))
    last_rise = np.maximum.accumulate(np.where(rises, at, -1))
    used = wanted | (last_wanted > np.append(-1, last_rise[:-1])[:size])
    falls = used & ~rises

    first = np.flatnonzero(rises & used)
    padded = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
    words = [np.lib.stride_tricks.sliding_window_view(padded, 8)[first + i].copy().view(">u8").ravel().astype(np.uint64)
             for i in range(0, depth, 8)]
    first = first[np.lexsort(words[::-1])]
    direct = np.split(first, np.searchsorted(text[first], np.arange(1, 256)))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    if size and falls[-1]:
        induced[text[-1]].append(np.array([size - 1]))
    order = []
    for c in range(256):
        found, level = [], np.concatenate([np.zeros(0, np.int64), *induced[c]])
        while len(level):  # runs of the same byte follow from each other
            found.append(level)
            before = level[level > 0] - 1
            level = before[(text[before] == c) & falls[before]]
        bucket = np.concatenate([np.zeros(0, np.int64), *found, direct[c]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(text[before] > c) & falls[before]]
        into = text[before]
        by_byte = np.argsort(into, kind="stable")
        for part in np.split(before[by_byte], np.flatnonzero(np.diff(into[by_byte])) + 1) if len(before) else []:
            induced[text[part[0]]].append(part)
    return np.concatenate(order)


def _equal_runs(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Group number per position in `order`: neighbours whose common beginning has `length` bytes share one."""
    padded = np.concatenate([text, np.zeros(length + 8, np.uint8)])
    view = np.lib.stride_tricks.sliding_window_view(padded, 8)
    differs = np.zeros(max(len(order) - 1, 0), bool)
    for at in [*range(0, length - 7, 8), length - 8]:
        words = view[order + at].copy().view("<u8").ravel()
        differs |= words[1:] != words[:-1]
    return np.concatenate([[0], np.cumsum(differs)])[: len(order)]


def repeated_starts(pieces: pa.Array, owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Passages that a piece with a smaller owner also has, as (number of the piece, start in it). Equal pieces are sorted once."""
    coded = pieces.dictionary_encode()
    which, bounds = coded.indices.to_numpy(), np.frombuffer(coded.dictionary.buffers()[1], np.int32)[: len(coded.dictionary) + 1].astype(np.int64)
    first = np.full(len(coded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(first, which, owners)
    sizes = np.diff(bounds)
    text, piece = np.frombuffer(coded.dictionary.buffers()[2], np.uint8)[: bounds[-1]], np.repeat(np.arange(len(sizes)), sizes)
    whole = np.arange(len(text)) + length <= bounds[1:][piece]
    order = suffix_order(text, length, whole)
    order = order[whole[order]]
    group = _equal_runs(text, order, length)
    least = np.full(len(order), np.iinfo(np.int64).max)
    np.minimum.at(least, group, first[piece[order]])
    smallest = np.full(len(text), np.iinfo(np.int64).max)
    smallest[order] = least[group]
    number, start = _ranges(np.maximum(sizes - length + 1, 0)[which])
    repeated = smallest[bounds[which][number] + start] < owners[number]
    return number[repeated], start[repeated]


def _ranges(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place of ranges of the given sizes, as (number of the range, place in it)."""
    number = np.repeat(np.arange(len(sizes)), sizes)
    return number, np.arange(len(number)) - (np.cumsum(sizes) - sizes)[number]


def _whole_runs(batches: Iterator[pa.RecordBatch], rows_at_least: int) -> Iterator[pa.Table]:
    """Tables of batches sorted by their first column, cut only where it changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < rows_at_least or not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        cut = int(np.flatnonzero(keys == keys[-1])[0])
        if cut:
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
            held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def _as_bytes(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, length: int = 50) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_bytes, n_removed, n_spans, kept (the bytes left over).

    A byte goes if a passage of `length` bytes that covers it also starts in a document with a smaller id.
    Passages never cross documents and are judged on the texts as given. Null texts count as empty.
    Repeated ids are not smaller than each other. A document without an id counts as the last.
    Texts are stored once, bucketed by a hash of their content, and so are their results: later steps
    join either without another shuffle of texts. The first are removed when the second are stored.
    """
    if length <= ANCHOR_BYTES:
        raise ValueError(f"passages need more than {ANCHOR_BYTES} bytes")
    table = f"passages_{uuid.uuid4().hex}"
    text, size = F.coalesce("text", F.lit("")).cast("binary"), F.octet_length("text").cast("long")
    rows = docs.select("doc_id", text.alias("text")).select("doc_id", "text", size.alias("n_bytes"))
    short, long = rows.where(size < length), rows.where(size >= length).withColumn("node", F.xxhash64("text"))
    buckets, last = int(spark.conf.get("spark.sql.shuffle.partitions")), F.lit((1 << 63) - 1)
    distinct = long.groupBy("node").agg(F.coalesce(F.min("doc_id"), last).alias("owner"), F.first("text").alias("text"))
    folder = new_run_folder(spark, "passages")

    def stored(step: DataFrame, name: str) -> DataFrame:
        """The step's rows, bucketed by node; only the catalog's entry is dropped, the files stay in the run's folder."""
        with shuffles_deleted_after_use(spark):
            step.write.option("path", f"{folder}/{name}").bucketBy(buckets, "node").saveAsTable(f"{table}_{name}")
        rows = spark.table(f"{table}_{name}")
        spark.sql(f"DROP TABLE {table}_{name}")
        return rows

    texts = stored(distinct, "texts")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_anchors_in_context(_as_bytes(t), length) for t in batch.column("text").to_pylist()]
            nodes = np.repeat(batch.column("node").to_numpy(), [f.shape[1] for f in found])
            anchor, before, after = np.concatenate([np.zeros((3, 0), np.uint64), *found], axis=1)
            sides = before << np.uint64(32) | after
            yield pa.record_batch([pa.array(anchor.view(np.int64)), pa.array(nodes), pa.array(sides.view(np.int64))], ["anchor", "node", "sides"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_runs(batches, 100_000):
            keys, nodes, sides = (part[c].to_numpy() for c in ("anchor", "node", "sides"))
            same = np.concatenate([[False], keys[1:] == keys[:-1], [False]])[: len(keys) + 1]
            several = np.flatnonzero(same[:-1] | same[1:])
            keys, nodes, sides = keys[several], nodes[several], sides[several].view(np.uint64)
            held = np.zeros(len(keys), bool)
            for side in (sides >> np.uint64(32), sides & np.uint64(0xFFFFFFFF)) if len(keys) else ():
                order = np.lexsort((side, keys))
                k, s, n = keys[order], side[order], nodes[order]
                starts = np.flatnonzero(np.concatenate([[True], (k[1:] != k[:-1]) | (s[1:] != s[:-1])]))
                differ = np.minimum.reduceat(n, starts) != np.maximum.reduceat(n, starts)
                held[order] |= np.repeat(differ, np.diff(np.append(starts, len(n)))) & (s > 0)
            yield pa.record_batch([pa.array(keys[held]), pa.array(nodes[held])], ["anchor", "node"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, contents = [np.zeros((4, 0), np.int64)], [np.zeros(0, np.uint8)]
            for node, owner, content, wanted in zip(*(batch.column(c).to_pylist() for c in ("node", "owner", "text", "anchors"))):
                text = _as_bytes(content)
                least = _anchors(text, length).view(np.int64)
                firsts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
                sizes = np.append(firsts[1:], len(least)) - firsts + length - 1
                held = np.isin(least[firsts], np.array(wanted, np.int64))
                firsts, sizes = firsts[held], sizes[held]
                number, place = _ranges(sizes)
                contents.append(text[firsts[number] + place])
                found.append(np.stack([least[firsts], np.full(len(firsts), node), np.full(len(firsts), owner), firsts << 32 | sizes]))
            anchor, node, owner, place = np.concatenate(found, axis=1)
            bounds = np.append(0, np.cumsum(place & 0xFFFFFFFF)).astype(np.int64)
            pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(place), [None, pa.py_buffer(bounds), pa.py_buffer(np.concatenate(contents))])
            table = pa.table([*map(pa.array, (anchor, node, owner, place >> 32)), pieces], ["anchor", "node", "owner", "start", "piece"])
            for at in range(0, len(place), PIECES_AT_ONCE):
                part = table.slice(at, PIECES_AT_ONCE)
                yield from part.set_column(4, "piece", part["piece"].cast(pa.binary())).to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_runs(batches, SORTED_AT_ONCE // length):
            if not part.num_rows:
                continue
            piece, starts = repeated_starts(pa.concat_arrays(part["piece"].chunks), part["owner"].to_numpy(), length)
            nodes, starts = part["node"].to_numpy()[piece], starts + part["start"].to_numpy()[piece]
            breaks = np.flatnonzero(np.concatenate([[True], (np.diff(starts) != 1) | (np.diff(piece) != 0)])[: len(starts)])
            lasts = np.append(breaks[1:], len(starts))[: len(breaks)] - 1
            yield pa.record_batch([pa.array(nodes[breaks]), pa.array(starts[breaks]), pa.array(starts[lasts] + length)], ["node", "start", "end"])

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, kept = [], [], []
            for content, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
                at, parts, count = 0, [], 0
                for start, end in sorted((r["start"], r["end"]) for r in ranges or []):
                    if start > at or not count:
                        parts.append(content[at:start])
                        count += 1
                    at = max(at, end)
                parts.append(content[at:])
                kept.append(b"".join(parts))
                removed.append(len(content) - len(kept[-1]))
                spans.append(count)
            yield pa.record_batch([batch.column("node"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                  ["node", "n_removed", "n_spans", "kept"])

    meeting = texts.select("node", "text").mapInArrow(anchors, "anchor bigint, node bigint, sides bigint").repartition("anchor").sortWithinPartitions("anchor")
    wanted = stored(meeting.mapInArrow(shared, "anchor bigint, node bigint").groupBy("node").agg(F.collect_list("anchor").alias("anchors")), "anchors")
    pieces = texts.join(wanted, "node").select("node", "owner", "text", "anchors").mapInArrow(
        cut, "anchor bigint, node bigint, owner bigint, start bigint, piece binary")
    ranges = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "node bigint, start bigint, end bigint")
    gathered = ranges.groupBy("node").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    stripped = texts.join(gathered, "node", "left").select("node", "text", "ranges").mapInArrow(
        strip, "node bigint, n_removed bigint, n_spans bigint, kept binary")
    texts.select("node", "owner").write.parquet(f"{folder}/owners")
    kept = stored(stripped, "stripped")
    remove(spark, f"{folder}/texts")

    # Copies are told by their ids alone, so a text with very many copies meets its result once.
    told = long.select("doc_id", "n_bytes", "node").join(spark.read.parquet(f"{folder}/owners"), "node")
    copy = F.coalesce("doc_id", last) > F.col("owner")
    return (told.where(~copy).join(kept, "node").select("doc_id", "n_bytes", "n_removed", "n_spans", "kept")
            .unionByName(told.where(copy).select("doc_id", "n_bytes", F.col("n_bytes").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"), F.lit(b"").alias("kept")))
            .unionByName(short.select("doc_id", "n_bytes", F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), F.col("text").alias("kept"))))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes, those removed as repeats of 50 bytes or more, and a digest of the rest."""
    found = remove_repeated_passages(spark, read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
