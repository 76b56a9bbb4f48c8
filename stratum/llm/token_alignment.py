"""How the tokens of two tokenizers cover the same bytes.

Two token sequences of a text cut it into groups at the bytes where tokens of both end. Within a group every
token of one side is linked to every token of the other. How often two ids are linked, counted over
documents, tells which token of one vocabulary stands for which of the other.

All steps work on whole batches as Arrow columns: token lists are flattened with the index of their
document, running sums of token lengths give the places where tokens end, those of one side are marked to
find the common ones, and each batch counts its own id pairs, which Spark then adds up. The most common
pairs travel to the tasks as a table of bounded size; the rest, of which none is common, meet in a join.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.byte_bpe import Codec
from stratum.session import storage_root
from stratum.sources.tables import read_table

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Characters encoded at once, which bounds the memory that tokens take. A longer text stands alone.
CHARACTERS_AT_ONCE = 1 << 19
#: The split pattern of the byte-level vocabulary. It runs out of stack on blanks by the hundred thousand,
#: so texts of more than PATTERN_CHARACTERS are split without it.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
PATTERN_CHARACTERS = 1 << 16
#: Most id pairs that are sent to every task, at 17 bytes each.
COMMON_PAIRS = 1 << 20
ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<bigint>, times array<bigint>"


def byte_level_ranks(path: str) -> dict[bytes, int]:
    """Id by bytes of a byte-level BPE vocabulary file, without its special tokens.

    The file writes bytes that don't print as the characters from 256 on. Its merges are in the order of the ids.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    file = json.loads(Path(path).read_text(encoding="utf-8"))
    special = {token["content"] for token in file["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, name)): i for name, i in file["model"]["vocab"].items() if name not in special}


def piece_tokens(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of every id of a piece vocabulary: single bytes as they are, and U+2581 for a space."""
    return [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
            for i in range(pieces.get_piece_size())]


def _lists(ids: list) -> pa.ListArray:
    """One list of ids per text."""
    return pa.ListArray.from_arrays(pa.array(_starts(np.fromiter(map(len, ids), int, len(ids))), pa.int32()), pa.array(np.concatenate(ids), pa.int64()))


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes))


class Aligner:
    """Aligns batches of texts by the ids of a byte-level vocabulary and those of a piece model, given as its file's content."""

    def __init__(self, ranks: dict[bytes, int], pieces: bytes):
        self.ranks, self.b = ranks, sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a = tiktoken.Encoding("byte level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        byte_level = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            byte_level[i] = token
        self.tokens = [pa.array(t, pa.binary()) for t in (byte_level, piece_tokens(self.b))]
        self.lengths = [pc.binary_length(t).cast(pa.int64()) for t in self.tokens]
        self.width = len(self.tokens[1])
        most = max(map(len, self.tokens))
        self.written = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(most)])
        self.marks = {mark: at * most for at, mark in enumerate(",|;")}

    @cached_property
    def long_texts(self) -> Codec:
        return Codec(self.ranks)

    def _byte_level(self, text: str) -> np.ndarray:
        if len(text) > PATTERN_CHARACTERS:
            return next(self.long_texts.encode([text]))
        return self.a.encode_to_numpy(text, disallowed_special=())

    def _same(self, lists: pa.ListArray, tokens: pa.Array, texts: list[bytes]) -> list[bool]:
        """Whether each text's tokens join to the text."""
        taken = tokens.take(lists.flatten())
        joined = memoryview(taken.buffers()[2] or b"")
        places = np.frombuffer(taken.buffers()[1], np.int32)[lists.offsets.to_numpy()] if len(taken) else np.zeros(len(texts) + 1, int)
        return [joined[a:b].tobytes() == text for a, b, text in zip(places[:-1].tolist(), places[1:].tolist(), texts)]

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        """Per text the counts, the digest and the distinct linked pairs (a * width + b) with their number of links."""
        spaced = [" " + t for t in texts]
        both = [_lists(list(map(self._byte_level, spaced))), _lists(self.b.encode(texts, num_threads=1))]
        raw = [t.encode() for t in spaced]
        whole = pa.array([bool(text) and a and b for text, a, b in zip(texts, *(self._same(x, t, raw) for x, t in zip(both, self.tokens)))])
        both = [pc.if_else(whole, x, pa.scalar([], x.type)) for x in both]

        ids, docs, sizes = [pc.list_flatten(x) for x in both], pc.list_parent_indices(both[0]), [pc.list_value_length(x).to_numpy() for x in both]
        # Both sides of a text have equally many bytes, and at least one. So running sums over the whole batch agree,
        # and each names a text and a place in it.
        ends = [pc.cumulative_sum(length.take(i)) for length, i in zip(self.lengths, ids)]
        ids, ends = ([x.to_numpy() for x in side] for side in (ids, ends))
        ended = np.zeros(max((int(e[-1]) for e in ends if len(e)), default=0) + 1, bool)
        ended[ends[1]] = True
        common = ended[ends[0]]
        cuts, group_doc = ends[0][common], docs.to_numpy()[common].astype(np.int64)
        n_groups = np.bincount(group_doc, minlength=len(texts))
        # The group of a token is the number of common ends before its own end.
        before = np.zeros(len(ended), np.int32)
        before[cuts[:-1] + 1] = 1
        np.cumsum(before, out=before)
        group = [before[e] for e in ends]
        in_group = [np.bincount(g, minlength=len(cuts)) for g in group]

        pairs = self._pairs(ids, group, in_group, group_doc)
        n_pairs = np.bincount(pairs["doc"].to_numpy(), minlength=len(texts))
        listed = lambda name: pa.ListArray.from_arrays(pa.array(_starts(n_pairs), pa.int32()), pairs[name].combine_chunks())
        links = np.zeros(len(texts), np.int64)
        np.add.at(links, group_doc, in_group[0] * in_group[1])
        return {"n_a": pa.array(sizes[0], pa.int64()), "n_b": pa.array(sizes[1], pa.int64()), "n_groups": pa.array(n_groups), "n_links": pa.array(links),
                "groups_sha256": self._digests(ids, group, in_group, sizes), "pairs": listed("pair"), "times": listed("times")}

    def _pairs(self, ids: list[np.ndarray], group: list[np.ndarray], in_group: list[np.ndarray], group_doc: np.ndarray) -> pa.Table:
        """Distinct linked id pairs of each text, by text. Repeated ids of a group are counted, not paired one by one."""
        all_pairs = len(self.tokens[0]) * self.width
        def counted(keys: np.ndarray, times) -> tuple[np.ndarray, np.ndarray]:
            found = pa.table([pa.array(keys), times], ["key", "times"]).group_by("key", use_threads=False).aggregate([("times", "sum")])
            return found["key"].to_numpy(), found["times_sum"].to_numpy()

        # In most groups one side is a single token, which all tokens of the other side are linked to.
        first = [_starts(n)[:-1] for n in in_group]
        one_b = in_group[1][group[0]] == 1
        one_a = (in_group[0][group[1]] == 1) & (in_group[1][group[1]] > 1)
        alone = [group[0][one_b], group[1][one_a]]
        linked = [group_doc[alone[0]] * all_pairs + ids[0][one_b] * self.width + ids[1][first[1][alone[0]]],
                  group_doc[alone[1]] * all_pairs + ids[0][first[0][alone[1]]] * self.width + ids[1][one_a]]

        sides, several = [], (in_group[0] > 1) & (in_group[1] > 1)
        for g, i, name, width in zip(group, ids, "ab", map(len, self.tokens)):
            rest = several[g]
            key, times = counted(g[rest].astype(np.int64) * width + i[rest], pa.array(np.ones(int(rest.sum()), np.int64)))
            sides.append(pa.table([key // width, key % width, times], ["group", name, f"n_{name}"]))
        met = sides[0].join(sides[1], "group", join_type="inner", use_threads=False)
        linked.append(group_doc[met["group"].to_numpy()] * all_pairs + met["a"].to_numpy() * self.width + met["b"].to_numpy())
        single = np.ones(len(linked[0]) + len(linked[1]), np.int64)
        key, times = counted(np.concatenate(linked), pa.array(np.append(single, pc.multiply(met["n_a"], met["n_b"]).to_numpy())))
        return pa.table([key // all_pairs, key % all_pairs, times], ["doc", "pair", "times"]).sort_by("doc")

    def _digests(self, ids: list[np.ndarray], group: list[np.ndarray], in_group: list[np.ndarray], sizes: list[np.ndarray]) -> pa.Array:
        """SHA-256 of `a1,a2|b1;a3|b2,b3` per text, empty for texts without tokens."""
        before = [_starts(n) for n in in_group]
        written = np.zeros(sum(map(len, ids)), np.int64)
        for side, other, closing in ((0, 1, "|"), (1, 0, ";")):
            own = np.arange(len(ids[side]))
            last = own + 1 == before[side][group[side] + 1]
            # A group's tokens of the first side come before those of the second.
            place = own + before[other][group[side] + side]
            written[place] = ids[side] + np.where(last, self.marks[closing], self.marks[","])
        text = self.written.take(pa.array(written))
        places = np.frombuffer(text.buffers()[1], np.int32)[_starts(sizes[0] + sizes[1])] if len(text) else np.zeros(len(sizes[0]) + 1, int)
        joined = memoryview(text.buffers()[2] or b"")
        return pa.array([hashlib.sha256(joined[a:b - 1]).hexdigest() if b > a else "" for a, b in zip(places[:-1].tolist(), places[1:].tolist())], pa.string())


def _portions(texts: list[str]) -> Iterator[slice]:
    """Runs of texts of at most CHARACTERS_AT_ONCE characters, or of one longer text."""
    first = size = 0
    for at, text in enumerate(texts):
        if at > first and size + len(text) > CHARACTERS_AT_ONCE:
            yield slice(first, at)
            first, size = at, 0
        size += len(text)
    if first < len(texts):
        yield slice(first, len(texts))


def align_tokens(spark: SparkSession, docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Per row of `docs` (doc_id, text; other columns are ignored): how its tokens by two tokenizers are linked.

    n_a and n_b count tokens, n_groups the stretches between common ends and n_links the linked tokens. A pair of
    ids counts the rows of `docs` that hold it linked. n_best counts the links whose pair has the highest count of its first
    id, ties included; count_sum adds up the counts over all links. groups_sha256 digests the ids by group.
    A text that is null or empty, or that a tokenizer can't give back byte for byte, has no tokens: all is 0
    and the digest is empty. Repeated rows each count. Texts of any length are aligned whole.
    """
    storage_root(spark)
    files = spark.sparkContext.broadcast((byte_level_ranks(byte_level_path), Path(piece_path).read_bytes()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files.value)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for part in _portions(texts):
                found = aligner.align(texts[part])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[part], *found.values()], ["doc_id", *found])

    known = docs.schema["doc_id"].dataType.simpleString()
    # Row numbers are given and stored with the results, since a second reading might number the table otherwise.
    aligned = (docs.select("doc_id", "text").mapInArrow(align, f"doc_id {known}, {ALIGNED}")
               .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    counts = _pair_counts(aligned, sentencepiece.SentencePieceProcessor(model_proto=files.value[1]).get_piece_size())
    return aligned.drop("pairs", "times").join(_link_counts(spark, aligned, counts), "row").drop("row")


def _pair_counts(aligned: DataFrame, width: int) -> DataFrame:
    """pair, rows: in how many rows it is linked, and best: whether no pair of the same first id has more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = pa.table([batch.column("pairs").flatten()], ["pair"]).group_by("pair", use_threads=False).aggregate([([], "count_all")])
            yield from counted.rename_columns(["pair", "rows"]).to_batches()

    counts = (aligned.select("pairs").mapInArrow(count, "pair bigint, rows bigint").groupBy("pair").agg(F.sum("rows").alias("rows"))
              .withColumn("a", F.expr(f"pair div {width}")))
    most = counts.groupBy("a").agg(F.max("rows").alias("most"))
    return counts.join(most, "a").select("pair", "rows", (F.col("rows") == F.col("most")).alias("best")).checkpoint()


def _link_counts(spark: SparkSession, aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """row, n_best and count_sum. Pairs found in many rows are looked up where the rows are, the others in a join."""
    # Classes by powers of two: as many of the most common classes as the bound allows.
    classes, least, held = counts.groupBy(F.floor(F.log2("rows")).alias("power")).count().orderBy(F.desc("power")).collect(), None, 0
    for power, pairs in classes:
        if (held := held + pairs) > COMMON_PAIRS:
            break
        least = power
    common = counts.where(F.lit(False) if least is None else F.floor(F.log2("rows")) >= least).toArrow().sort_by("pair")
    table = spark.sparkContext.broadcast([common[name].to_numpy() for name in ("pair", "rows", "best")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rows, best = table.value
        for batch in batches:
            pair, times = (batch.column(name).flatten().to_numpy() for name in ("pairs", "times"))
            own = np.repeat(np.arange(batch.num_rows), batch.column("pairs").value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
            found = known[at] == pair if len(known) else np.zeros(len(pair), bool)
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], own[found], times[found] * best[at[found]])
            np.add.at(sums[1], own[found], times[found] * rows[at[found]])
            row = batch.column("row").to_numpy()
            yield pa.record_batch([pa.array(row), pa.nulls(len(row), pa.int64()), pa.nulls(len(row), pa.int64()), *map(pa.array, sums)], names)
            rest = int((~found).sum())
            none = pa.array(np.zeros(rest, np.int64))
            yield pa.record_batch([pa.array(row[own[~found]]), pa.array(pair[~found]), pa.array(times[~found]), none, none], names)

    names = ["row", "pair", "times", "n_best", "count_sum"]
    looked_up = aligned.select("row", "pairs", "times").mapInArrow(look_up, ", ".join(f"{name} bigint" for name in names))
    if held > COMMON_PAIRS:
        looked_up = looked_up.checkpoint()
        rare = looked_up.where("pair is not null").join(counts, "pair").select(
            "row", (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("rows")).alias("count_sum"))
        looked_up = looked_up.where("pair is null").select("row", "n_best", "count_sum").unionByName(rare)
    return looked_up.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def document_alignments(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's links between its tokens by a byte-level and a piece vocabulary.

    The vocabularies are read from `tokenizer_dir`, by default the folder named by TOKENIZER_DIR.
    """
    own = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(spark, read_table(spark, folder, "documents"), os.path.join(own, BYTE_LEVEL_FILE), os.path.join(own, PIECE_FILE))
