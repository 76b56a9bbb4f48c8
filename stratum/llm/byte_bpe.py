"""Byte-level BPE: texts to token ids and back, split into pieces without regular expressions.

Every character becomes one symbol of a small automaton whose state says what
kind of piece is open. Reading a symbol maps states to states, and such maps
compose associatively, so a whole batch of texts is scanned in vectorised passes
over equal blocks: compose the maps inside each block, carry the state from block
to block, then read off where a new piece begins. Each distinct piece is merged
once and cached. Token offsets are kept, so that any range of tokens can be
traced to its bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Symbols of the automaton. A contraction is an apostrophe followed by s, t, m, d or by re, ve, ll.
LETTER, NUMBER, OTHER, SHORT, LONG, SPACE, LAST, BLANK, BETWEEN = range(9)
# States: the piece that is open. LEAD is a blank that joins the next word; ONE and TWO wait for letters of a contraction.
CLOSED, LETTERS, NUMBERS, OTHERS, BLANKS, LEAD, ONE, TWO = range(8)


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """State after each (symbol, state), and whether the symbol begins a piece there."""
    opened = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SHORT: ONE, LONG: TWO, SPACE: LEAD, LAST: CLOSED, BLANK: BLANKS, BETWEEN: CLOSED}
    after = np.repeat(np.array([opened[s] for s in range(9)], np.uint8)[:, None], 8, axis=1)
    begins = np.ones((9, 8), bool)
    joins = [(LETTER, LETTERS, LETTERS), (LETTER, LEAD, LETTERS), (LETTER, TWO, ONE), (LETTER, ONE, CLOSED),
             (NUMBER, NUMBERS, NUMBERS), (NUMBER, LEAD, NUMBERS), (BLANK, BLANKS, BLANKS)]
    joins += [(s, state, OTHERS) for s in (OTHER, SHORT, LONG) for state in (OTHERS, LEAD)]
    for symbol, state, then in joins:
        after[symbol, state], begins[symbol, state] = then, False
    return after, begins


def character_classes(step: int = 1 << 16) -> np.ndarray:
    """LETTER, NUMBER, BLANK or OTHER per code point, as the tokenizer library itself classes it; `step` of them at a time."""
    classes = np.full(0x110000, OTHER, np.uint8)
    single = {bytes([i]): i for i in range(256)}
    for symbol, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\s+")):
        reader = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        for first in range(0, len(classes), step):
            points = np.arange(first, first + step, dtype="<u4")
            text = points[(points < 0xD800) | (points >= 0xE000)].tobytes().decode("utf-32-le")
            classes[np.frombuffer(bytes(reader.encode_ordinary(text)).decode().encode("utf-32-le"), np.uint32)] = symbol
    return classes


def piece_starts(text: str, between: np.ndarray, classes: np.ndarray, block: int = 256) -> np.ndarray:
    """Whether a piece begins at each character. `between` marks the characters that stand between two texts."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    symbols = classes[points]
    symbols[between] = BLANK
    following = np.append(points[1:], 0), np.append(points[2:], [0, 0])[: len(points)]
    speech = np.flatnonzero(points == ord("'"))
    one, two = following[0][speech], following[1][speech]
    pair = lambda a, b: (one == ord(a)) & (two == ord(b))
    blank, filled = symbols == BLANK, np.append(symbols[1:], BLANK) != BLANK
    symbols[speech[pair("r", "e") | pair("v", "e") | pair("l", "l")]] = LONG
    symbols[speech[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    symbols[blank & filled] = LAST
    symbols[blank & filled & (points == ord(" "))] = SPACE
    symbols[between] = BETWEEN

    after, begins = _transitions()
    rows = -(-len(symbols) // block)
    columns = np.full(rows * block, BETWEEN, np.uint8)
    columns[: len(symbols)] = symbols
    columns = np.ascontiguousarray(columns.reshape(rows, block).T)
    # A map of 8 states to 8 states is one of a few dozen that symbols can compose to: number them once.
    maps, number = [tuple(range(8))], {tuple(range(8)): 0}
    compose = []
    for known in maps:
        compose.append([])
        for symbol in range(9):
            then = tuple(int(after[symbol, state]) for state in known)
            if then not in number:
                number[then] = len(maps)
                maps.append(then)
            compose[-1].append(number[then])
    step, table = np.array(compose, np.uint16), np.array(maps, np.uint8)
    whole = np.zeros(rows, np.uint16)
    prefix = np.empty((block, rows), np.uint16)
    for i, column in enumerate(columns):
        prefix[i] = whole
        whole = step[whole, column]
    entry, state = np.empty(rows, np.uint8), CLOSED
    for i, number_of in enumerate(whole.tolist()):
        entry[i], state = state, maps[number_of][state]
    states = table[prefix, entry]
    return begins[columns, states].T.ravel()[: len(symbols)]


class Pieces(dict):
    """Token ids of each piece, merged when first asked for. Cleared when full; long pieces are not kept."""

    def __init__(self, merge, limit: int = 100_000, longest: int = 64):
        super().__init__()
        self.merge, self.limit, self.longest = merge, limit, longest

    def __missing__(self, piece: str) -> list[int]:
        ids = self.merge(piece)
        if len(piece) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = ids
        return ids


def read_ranks(path: str) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in Path(path).read_bytes().splitlines() if line)}


class Codec:
    """Encodes and decodes batches of texts with one rank table."""

    def __init__(self, ranks: dict[bytes, int]):
        # The pattern takes a whole piece, so the library merges pairs and never splits.
        merger = tiktoken.Encoding("merge", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.pieces = Pieces(merger.encode_ordinary)
        self.classes = character_classes()
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = np.zeros(max(self.tokens, default=0) + 1, np.int32)
        for rank, token in self.tokens.items():
            self.lengths[rank] = len(token)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        joined = "\n".join(texts)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = np.flatnonzero(piece_starts(joined, ends[:-1], self.classes)) if joined else np.zeros(0, int)
        firsts = np.searchsorted(starts, ends - [len(t) for t in texts])
        lasts = np.searchsorted(starts, ends)
        for first, last, end in zip(firsts.tolist(), lasts.tolist(), ends.tolist()):
            at = starts[first:last].tolist()
            found = [self.pieces[joined[a:b]] for a, b in zip(at, [*at[1:], end])]
            yield np.array([i for ids in found for i in ids], np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


ENCODED = "struct<ids:array<int>,ends:array<int>>"
ROUND_TRIP = "struct<ids:array<int>,ends:array<int>,decoded:binary>"


def _groups(texts: Iterable[str], most: int = 1 << 20) -> Iterator[list[str]]:
    """Runs of texts of about `most` characters, so that scanning needs little memory; a longer text stands alone."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > most:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def encode_column(spark: SparkSession, text, ranks_path: str, decode: bool = False):
    """Column of ids and `ends`, the byte offset at which each token ends. Null texts count as empty.

    With `decode`, the same Python process turns the ids back into bytes, as the field `decoded`.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf(ROUND_TRIP if decode else ENCODED)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(ranks.value)
        for batch in batches:
            # Results leave group by group, so memory does not grow with the batch.
            for group in _groups(t.as_py() or "" for t in batch):
                ids = list(codec.encode(group))
                ends = [np.cumsum(codec.lengths[i], dtype=np.int32) for i in ids]
                places = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                fields = {name: pa.ListArray.from_arrays(places, pa.array(np.concatenate(x))) for name, x in (("ids", ids), ("ends", ends))}
                if decode:
                    fields["decoded"] = pa.array(map(codec.decode, ids), pa.binary())
                yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return encode.asNondeterministic()(text)


def decode_column(spark: SparkSession, ids, ranks_path: str):
    """Column of the bytes that token ids stand for; null for null."""
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: token for token, rank in ranks.value.items()}
        for batch in batches:
            yield pa.array([None if x is None else b"".join(map(tokens.__getitem__, x.values.to_numpy(zero_copy_only=False).tolist())) for x in batch], pa.binary())

    return decode(ids)


def encode_documents(spark: SparkSession, docs: DataFrame, ranks_path: str, decode: bool = False) -> DataFrame:
    """Per row of `docs`: `doc` (all its columns), ids, ends and, with `decode`, `decoded`: the bytes read back from the ids."""
    coded = docs.select(F.struct("*").alias("doc"), encode_column(spark, docs["text"], ranks_path, decode).alias("coded"))
    return coded.select("doc", "coded.*")


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count, with digests of its ids and of the bytes they decode to.

    The vocabulary is read from `tokenizer_dir`, by default the folder named by TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    coded = encode_documents(spark, read_table(spark, folder, "documents"), path, decode=True)
    return coded.select("doc.doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
