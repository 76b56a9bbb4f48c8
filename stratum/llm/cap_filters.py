"""Near-duplicate embeddings: vectors close in angle meet at the same spherical caps.

The filter directions are product codes: each half of a randomly rotated vector has its own random
directions, and every pair of one from each half is a filter. Several rotations make up for each other's gaps. A vector is filed under all
filters that it exceeds by a threshold, decoded from its scores per half without
looking at the others. The threshold follows from random pairs at the wanted cosine: nearly all of them must share a filter.
Only filters and ids are shuffled at first. Vectors follow where at least two met, and are verified by their cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.components import connected_components, spanning_links
from stratum.session import storage_root
from stratum.sources.tables import read_table

#: Share of pairs at the least cosine that may have no filter in common; closer pairs are missed less often.
MISSED = 0.002
#: Random pairs that set the threshold.
TRIALS = 4000
#: Vectors of fewer dimensions are not halved: all their directions are filters of their own.
HALVED_FROM = 20
ROTATIONS = 16
#: Vectors placed at once, which bounds the memory for their scores.
PLACED_ROWS = 1024
#: Vectors compared at once. Larger groups are dealt out as pairs of blocks.
BLOCK_ROWS = 2048
#: Groups with more links look for earlier meetings on their own, by a matrix product.
MANY_PAIRS = 1 << 14
#: Scores are whole numbers of this scale, so that they don't depend on the order of summation.
SCALE = 1 << 19
SEED = 20


class CapCode:
    """Filter directions for unit vectors of `dims` dimensions, and the least score that files a vector, found unless given."""

    def __init__(self, dims: int, directions: int, min_cosine: float, least: int | None = None):
        rng = np.random.default_rng(SEED)
        halved = dims >= HALVED_FROM
        ends = [0, dims - dims // 2, dims] if halved else [0, dims]
        # In few dimensions more directions would only repeat each other.
        self.directions = directions if halved else min(ROTATIONS * directions**2, 4 * 8 ** (dims - 1), 4096)
        self.codes = []
        for _ in range(ROTATIONS if halved else 1):
            rotation, _ = np.linalg.qr(rng.normal(size=(dims, dims)))
            parts = [rng.normal(size=(b - a, self.directions)) for a, b in zip(ends, ends[1:])]
            self.codes.append([np.rint(SCALE * (rotation[:, a:b] @ (part / np.linalg.norm(part, axis=0)))) for a, b, part in zip(ends, ends[1:], parts)])
        self.least = self._least_score(rng, dims, min_cosine) if least is None else least

    @staticmethod
    def scores(unit: np.ndarray, parts: list[np.ndarray]) -> list[np.ndarray]:
        whole = np.rint(SCALE * unit)
        return [(whole @ part).astype(np.int64) for part in parts]

    def _least_score(self, rng: np.random.Generator, dims: int, min_cosine: float) -> int:
        """The score that both vectors of nearly all pairs reach at some filter."""
        x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in rng.normal(size=(2, TRIALS, dims)))
        if dims > 1:
            y -= (x * y).sum(axis=1, keepdims=True) * x
            y = min_cosine * x + np.sqrt(1 - min_cosine**2) * y / np.linalg.norm(y, axis=1, keepdims=True)
        else:
            y = x
        best = np.zeros((len(self.codes), TRIALS), np.int64)
        for i, parts in enumerate(self.codes):
            for at in range(0, TRIALS, 500):
                a = b = np.zeros((min(500, TRIALS - at), 1), np.int64)
                for one, two in zip(self.scores(x[at:at + 500], parts), self.scores(y[at:at + 500], parts)):
                    # The best filter that both reach is nearly always among the best of each half.
                    most = min(32, self.directions)
                    top = np.argpartition(-np.minimum(one, two), most - 1, axis=1)[:, :most]
                    a, b = ((s[:, :, None] + np.take_along_axis(t, top, axis=1)[:, None]).reshape(len(s), -1) for s, t in ((a, one), (b, two)))
                best[i, at:at + 500] = np.minimum(a, b).max(axis=1)
        return int(np.quantile(best.max(axis=0), MISSED))

    def exceeded(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, filter) of every filter that a unit vector reaches, sorted by both."""
        found = [self._decoded(unit, parts) for parts in self.codes]
        row = np.concatenate([row for row, _ in found])
        cap = np.concatenate([cap + i * self.directions**2 for i, (_, cap) in enumerate(found)])
        sort = np.lexsort((cap, row))
        return row[sort], cap[sort]

    def _decoded(self, unit: np.ndarray, parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        first, *rest = self.scores(unit, parts)
        if not rest:
            return np.nonzero(first >= self.least)
        second, shift = rest[0], 4 * SCALE * SCALE
        order = np.argsort(second, axis=1)
        ranked = (np.take_along_axis(second, order, axis=1) + np.arange(len(unit))[:, None] * shift).ravel()
        row, one = np.nonzero(first + second.max(axis=1, keepdims=True) >= self.least)
        # For a direction of the first half, those of the second that are good enough end its row's ranking.
        begin = np.searchsorted(ranked, self.least - first[row, one] + row * shift)
        begin = np.maximum(begin, row * self.directions)
        count = (row + 1) * self.directions - begin
        at = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(row, count), np.repeat(one, count) * self.directions + order.ravel()[at]


class CapCodes(dict):
    """The code of each number of dimensions, built where it is first asked for."""

    def __init__(self, directions: int, min_cosine: float, least: dict[int, int]):
        super().__init__()
        self.directions, self.min_cosine, self.least = directions, min_cosine, least

    def __missing__(self, dims: int) -> CapCode:
        self[dims] = CapCode(dims, self.directions, self.min_cosine, self.least[dims])
        return self[dims]


def _units(lists: pa.Array, dims: int) -> np.ndarray:
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)
    scaled = flat / np.abs(flat).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _meet_first_in_group(code: CapCode, unit: np.ndarray, cap: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether `cap` is the first filter that each pair of one group's vectors shares. For groups with many pairs."""
    row, filters = code.exceeded(unit)
    earlier, column = np.unique(filters[filters < cap], return_inverse=True)
    held = np.zeros((len(unit), len(earlier)), np.float32)
    held[row[filters < cap], column] = 1
    return (held @ held.T == 0)[left, right]


def _first_shared(code: CapCode, unit: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The first filter that the vectors of each pair share."""
    row, cap = code.exceeded(unit)
    key, starts = row << 44 | cap, np.searchsorted(row, np.arange(len(unit) + 1))
    count = np.diff(starts)[left]
    pair = np.repeat(np.arange(len(left)), count)
    cap = cap[np.repeat(starts[left] - np.cumsum(count) + count, count) + np.arange(len(pair))]
    wanted = right[pair] << 44 | cap
    shared = key[np.minimum(np.searchsorted(key, wanted), len(key) - 1)] == wanted
    first = np.full(len(left), -1)
    pairs, at = np.unique(pair[shared], return_index=True)
    first[pairs] = cap[shared][at]
    return first


def _counted(node: np.ndarray, copies: np.ndarray, i: np.ndarray, j: np.ndarray) -> pa.RecordBatch:
    """Links per node over the pairs of rows (i, j), and links that join the same nodes as the pairs."""
    ids, at = np.unique(np.concatenate([node[i], node[j]]), return_inverse=True)
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, at, np.concatenate([copies[j], copies[i]]))
    near, far = spanning_links(node[i], node[j])
    return pa.record_batch([pa.array(np.concatenate([ids, near])), pa.array(np.concatenate([links, np.zeros(len(near), np.int64)])),
                            pa.concat_arrays([pa.nulls(len(ids), pa.int64()), pa.array(far, pa.int64())])], ["node", "links", "other"])


def cosine_groups(spark: SparkSession, vectors: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """Per row of `vectors` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Only vectors of equal label, of any type, and equal length are compared. Those with a null label, and vectors that are
    null, empty or zero or hold null or non-finite components, link with nothing and are their own
    component. Equal vectors are compared once and count as linked to each other. Other columns are ignored.
    Of the pairs at `min_cosine` over 99 in 100 are found, of closer ones more; what is found is exact.
    """
    storage_root(spark)
    whole = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
                       & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull(), F.lit(False))
    # Single precision stays as it is, which halves what is shuffled.
    kept = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select("vec_id", "label", F.col("embedding").cast(kept).alias("embedding")).withColumn(
        "node", F.when(whole, F.xxhash64("label", F.size("embedding"), "embedding")))
    distinct = (rows.where("node is not null").groupBy("node", "label", "embedding")
                .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).checkpoint())
    # A few filters for each vector, so that a filter holds few vectors that have nothing to do with each other.
    directions = 1 << int(np.ceil(np.log2(max(distinct.count(), 4096)) / 2 - 1))
    # One number for each length of vectors, of which there are few.
    lengths_found = [row[0] for row in distinct.select(F.size("embedding")).distinct().collect()]
    least = {dims: CapCode(dims, directions, min_cosine).least for dims in lengths_found}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = CapCodes(directions, min_cosine, least)
        for batch in (b.slice(at, PLACED_ROWS) for b in batches for at in range(0, b.num_rows, PLACED_ROWS)):
            lengths = np.diff(batch.column("embedding").offsets.to_numpy())
            for dims in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == dims))
                row, cap = codes[dims].exceeded(_units(part.column("embedding"), dims))
                at = pa.array(row)
                yield pa.record_batch([part.column("node").take(at), part.column("label").take(at), pa.array(np.full(len(row), dims)), pa.array(cap)],
                                      ["node", "label", "dims", "cap"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of all groups, which follow each other. The last group of a batch may go on in the next one."""
        rest, codes = None, CapCodes(directions, min_cosine, least)
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            groups = [table[name].to_numpy() for name in ("place", "left", "right")]
            changes = np.flatnonzero(np.any([g[1:] != g[:-1] for g in groups], axis=0)) + 1
            last = int(changes[-1]) if len(changes) else 0
            rest = table.slice(last)
            yield from linked(table.slice(0, last), changes[:-1], codes)
        if rest is not None:
            yield from linked(rest, np.zeros(0, int), codes)

    def linked(table: pa.Table, changes: np.ndarray, codes: CapCodes) -> Iterator[pa.RecordBatch]:
        if not table.num_rows:
            return
        table = table.combine_chunks()
        node, copies, dims, caps, block, left, right = (table[n].to_numpy() for n in ("node", "copies", "dims", "cap", "block", "left", "right"))
        vectors = table["embedding"].combine_chunks()
        lefts, rights = [], []
        for a, b in zip([0, *changes.tolist()], [*changes.tolist(), table.num_rows]):
            unit = _units(vectors[a:b], int(dims[a]))
            one, two = np.flatnonzero(block[a:b] == left[a]), np.flatnonzero(block[a:b] == right[a])
            i, j = np.nonzero(unit[one] @ unit[two].T >= min_cosine)
            i, j = one[i], two[j]
            if left[a] == right[a]:
                i, j = i[i < j], j[i < j]
            if len(i) > MANY_PAIRS:
                first = _meet_first_in_group(codes[int(dims[a])], unit, caps[a], i, j)
                yield _counted(node, copies, i[first] + a, j[first] + a)
            elif len(i):
                lefts.append(i + a)
                rights.append(j + a)
        if lefts:
            # A pair counts in the first group where it meets. Few vectors have partners, so only theirs are placed again.
            i, j = np.concatenate(lefts), np.concatenate(rights)
            for length in np.unique(dims[i]).tolist():
                for part in np.array_split(np.flatnonzero(dims[i] == length), 1 + len(i) // (4 * MANY_PAIRS)):
                    nodes, row, at = np.unique(node[np.concatenate([i[part], j[part]])], return_index=True, return_inverse=True)
                    unit = _units(vectors.take(pa.array(np.concatenate([i[part], j[part]])[row])), length)
                    first = _first_shared(codes[length], unit, at[:len(part)], at[len(part):]) == caps[i[part]]
                    yield _counted(node, copies, i[part][first], j[part][first])

    label = vectors.schema["label"].dataType.simpleString()
    capped = distinct.select("node", "label", "embedding").mapInArrow(place, f"node bigint, label {label}, dims bigint, cap bigint").checkpoint()
    keys = ["label", "dims", "cap"]
    shared = (capped.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1")
              .select(*keys, F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks"), F.monotonically_increasing_id().alias("place")).checkpoint())
    dealt = (capped.join(shared, keys).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("node", "dims", "cap", "place", "block", F.least("block", "with").alias("left"), F.greatest("block", "with").alias("right"))
             .join(distinct.select("node", "copies", "embedding"), "node"))
    groups = ["place", "left", "right"]
    found = dealt.repartition(*groups).sortWithinPartitions(*groups).mapInArrow(compare, "node bigint, links bigint, other bigint").checkpoint()

    component = connected_components(spark, found.where("other is not null").select("node", "other"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = distinct.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = named.join(least, "component").join(links, "node", "left").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("vec_id", "node").join(classes, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id"))).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with the number of vectors at cosine 0.93 or more and its group."""
    return cosine_groups(spark, read_table(spark, folder, "embeddings"), min_cosine=0.93)
