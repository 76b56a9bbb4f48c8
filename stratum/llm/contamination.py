"""Benchmark decontamination: which words of each document repeat a passage of a benchmark item.

A passage is a window of consecutive item words. The search is a prefix-filtered
set join for full containment: item words are numbered by their rarity in
the corpus, and of each window only the rarest word is looked up, because a
document without it cannot hold the window. Where it occurs, the window must fit
between the ends of the document, and is then compared word by word. Equal windows are filed once, with
all items that have them, so that each place in a text is compared at most once per position of the rarest word, however
often words repeat. Documents are read where they lie and never shuffled.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import storage_root
from stratum.sources.tables import read_table

#: Item text held in memory at once. Larger benchmarks are searched in several passes over the documents.
ITEM_BYTES_AT_ONCE = 32 << 20
#: A-Z in lower case; every other ASCII character but digits and a-z ends a word.
WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())

FOUND = "struct<n_words:bigint,hits:array<int>,items:array<string>>"


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def _documents_with(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """In how many documents each word of a bounded vocabulary occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                seen.update(vocabulary.intersection(words(text)))
        yield pa.record_batch([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counted.collect()}


def _equal(words: np.ndarray, starts: np.ndarray, others: np.ndarray, other_starts: np.ndarray, length: int) -> np.ndarray:
    same = np.ones(len(starts), bool)
    for at in range(length):
        same &= words[starts + at] == others[other_starts + at]
    return same


def _digests(words: np.ndarray, starts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """A number for the words from each start on, as many as there are factors."""
    total = np.zeros(len(starts), np.uint64)
    for at, factor in enumerate(factors):
        total += words[starts + at].astype(np.uint64) * factor
    return total


class Windows:
    """The different windows of one length in a list of items, each with the items that have it.

    Words are numbers from 1, the rarest first; 0 is a word that no item has.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int, n_words: int):
        self.words, self.length = words, length
        for seed in itertools.count():
            # Different windows must have different digests; if two don't, other factors are drawn.
            self.factors = np.random.default_rng(seed).integers(1, 1 << 63, length, np.uint64) * np.uint64(2) + np.uint64(1)
            digests = _digests(words, starts, self.factors)
            order = np.lexsort((owners, digests))
            self.digests, first, window = np.unique(digests[order], return_index=True, return_inverse=True)
            self.starts = starts[order][first]
            if _equal(words, starts[order], words, self.starts[window], length).all():
                break
        owners = owners[order]
        once = np.append(True, (window[1:] != window[:-1]) | (owners[1:] != owners[:-1]))
        self.owners, self.bounds = owners[once], np.searchsorted(window[once], np.arange(len(first) + 1))
        rarest, place = words[self.starts], np.zeros(len(self.starts), np.int64)
        for at in range(1, length):
            rarer = words[self.starts + at] < rarest
            rarest[rarer], place[rarer] = words[self.starts + at][rarer], at
        #: Per position in a window: whether a word is the rarest one of some window there.
        self.asked = np.zeros((length, n_words + 1), bool)
        self.asked[place, rarest] = True
        self.rare = self.asked.any(axis=0)

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows start in a text, and the items that have one of them."""
        here, none = np.flatnonzero(self.rare[text]), np.array([], int)
        if not len(here):
            return none, none
        possible = np.zeros(max(len(text) - self.length + 1, 0), bool)
        for at in range(self.length):
            starts = here[self.asked[at, text[here]]] - at
            possible[starts[(starts >= 0) & (starts < len(possible))]] = True
        starts = np.flatnonzero(possible)
        digests = _digests(text, starts, self.factors)
        window = np.minimum(np.searchsorted(self.digests, digests), len(self.digests) - 1)
        alike = self.digests[window] == digests
        starts, window = starts[alike], window[alike]
        if not len(starts):
            return none, none
        found = _equal(text, starts, self.words, self.starts[window], self.length)
        owners = [self.owners[self.bounds[w]:self.bounds[w + 1]] for w in np.unique(window[found])]
        return starts[found], np.unique(np.concatenate([none, *owners]))


class ItemIndex:
    """The windows of all items; an item with fewer words than a window is one window of its own length."""

    def __init__(self, items: list[list[bytes]], frequency: dict[bytes, int], window: int):
        vocabulary = sorted({w for own in items for w in own}, key=lambda w: (frequency.get(w, 0), w))
        self.numbers = {word: n for n, word in enumerate(vocabulary, 1)}
        words = np.fromiter((self.numbers[w] for own in items for w in own), np.int32)
        sizes = np.array([len(own) for own in items], np.int64)
        begins = np.cumsum(sizes) - sizes
        self.windows = []
        for length in np.unique(np.minimum(sizes[sizes > 0], window)):
            having = np.flatnonzero(np.minimum(sizes, window) == length)
            counts = sizes[having] - length + 1
            owners = np.repeat(having, counts)
            starts = np.arange(counts.sum()) + np.repeat(begins[having] - (np.cumsum(counts) - counts), counts)
            self.windows.append(Windows(words, starts, owners, int(length), len(vocabulary)))

    def find(self, text: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """Positions of text words inside any occurrence of a window, and the items that occur."""
        if self.numbers.keys().isdisjoint(text):
            return np.array([], int), set()
        known = np.fromiter(map(self.numbers.get, text, itertools.repeat(0)), np.int32, len(text))
        change, items = np.zeros(len(text) + 1, np.int64), set()
        for windows in self.windows:
            starts, owners = windows.find(known)
            change[starts] += 1
            change[starts + windows.length] -= 1
            items.update(owners.tolist())
        return np.flatnonzero(np.cumsum(change)[:-1]), items


def find_benchmark_text(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """Per row of `docs`: `doc` (all its columns), n_words, n_hit, item_ids (sorted) of items that occur in it.

    `items` needs item_id and text, `docs` needs text. A word is hit if it lies inside any occurrence of
    `window` consecutive words of an item; an item of fewer words is one window. Null and
    wordless texts have no words and no hits, and a wordless item occurs nowhere. A
    null item_id marks words but isn't listed; a repeated one is listed once. Repeated
    documents each keep their row. Time grows with the length of a text, also if it repeats few words.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // ITEM_BYTES_AT_ONCE + 1
    rows = docs.select(F.struct("*").alias("doc"), F.lit(None).cast(FOUND).alias("found"))
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == n).select("item_id", "text").distinct().collect()
        texts = [words((r.text or "").encode()) for r in part]
        frequency = _documents_with(docs, {w for own in texts for w in own})
        index = spark.sparkContext.broadcast(([r.item_id for r in part], ItemIndex(texts, frequency, window)))
        rows = rows.select("doc", _search(index)("doc.text", "found").alias("found"))
        if n + 1 < passes:  # so that no task holds the items of two passes
            storage_root(spark)
            rows = rows.checkpoint()
    return rows.select("doc", "found.n_words", F.size("found.hits").cast("long").alias("n_hit"),
                       F.array_sort("found.items").alias("item_ids"))


def _search(index):
    @F.arrow_udf(FOUND)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        ids, items = index.value
        for texts, earlier in batches:
            out = []
            for text, known in zip(texts.cast(pa.binary()).to_pylist(), earlier.to_pylist()):
                own, known = words(text), known or {"hits": [], "items": []}
                places, found = items.find(own)
                hits = set(known["hits"]).union(places.tolist())
                listed = set(known["items"]).union(str(ids[n]) for n in found if ids[n] is not None)
                out.append((len(own), list(hits), list(listed)))
            n_words, hits, listed = zip(*out) if out else ((), (), ())
            yield pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(hits, pa.list_(pa.int32())),
                                              pa.array(listed, pa.list_(pa.string()))], ["n_words", "hits", "items"])

    return search.asNondeterministic()  # else a filter on the result would search twice


def contaminated(n_words="n_words", n_hit="n_hit"):
    """Whether repeated benchmark words make up 5% of a document or more."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, words repeated from the benchmark, and a digest of the items they come from."""
    found = find_benchmark_text(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc.doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))
