"""The conversation trie, running products and exact search against brute force. All turns are made up."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest

from stratum.llm import conversation_trie, exact_search
from stratum.llm.scans import running_products

HEAD, BASE = "crc32(cast(conv_id AS string)) % 9", "conv_id - conv_id % 5"
TURNS = "conv_id bigint, turn int, role string, text string"


def brute_force_nodes(rows):
    """{(smallest member, depth): (parent, members, children, leaves, saved bytes, digest of ends)}."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 9
        built = tuple(own.get(c - c % 5, [])[:h] + own[c][h:])
        for d in range(len(built) + 1):
            members[built[:d]].append(c)
        ends[built].append(c)
    told = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        told[convs[0], len(node)] = (members[node[:-1]][0] if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below), len(leaves), saved,
                                     hashlib.sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest())
    return told


def some_turns(seed, convs=60):
    """Short conversations over few texts, so that many share beginnings; some lack a base, a role, a text or a turn number."""
    rng = np.random.default_rng(seed)
    rows = []
    for c in rng.choice(convs * 2, convs, replace=False).tolist():
        same = rng.random() < 0.5
        for turn in range(int(rng.integers(1, 12))):
            text = "é same" if same else str(rng.choice(["a", "b", ""]))
            rows.append((c, turn if turn else None, None if rng.random() < 0.1 else "user", None if text == "" else text))
    return rows


@pytest.mark.parametrize("bases", [None, [[1, 1, 1, 1], [12345, 678901, 23456789, 345678901]]], ids=["usual", "first_ones_clash"])
def test_trie_matches_brute_force(spark, bases):
    rows = some_turns(3) + [(None, 0, "user", "no id"), *[(500, i, "user", f"long {i % 7}") for i in range(300)]]
    table = spark.createDataFrame([(*r, 1) for r in rows], TURNS + ", depth int")
    got = conversation_trie.prefix_nodes(spark, table, HEAD, 8, BASE, bases).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == brute_force_nodes(rows)
    assert len(got) == len(brute_force_nodes(rows))


def test_trie_of_no_conversations(spark):
    assert conversation_trie.prefix_nodes(spark, spark.createDataFrame([], TURNS), HEAD, 8, BASE).count() == 0


def test_products_run_on_across_tasks(spark):
    """One group fills most tasks, others lie within one."""
    rng = np.random.default_rng(0)
    rows = [(1, i, int(rng.integers(9))) for i in range(5)] + [(2, i, int(rng.integers(9))) for i in range(3000)] + [(3, 0, 4)]
    table = spark.createDataFrame([rows[i] for i in rng.permutation(len(rows))], "g bigint, i bigint, v bigint").repartition(4)
    take = lambda batch: batch.column("v").to_numpy().reshape(-1, 1).copy()
    got = {(r.g, r.i): r.total for r in running_products(spark, table, "g", ["i"], take, np.add, ["total"]).collect()}
    total, want = defaultdict(int), {}
    for g, i, v in rows:
        total[g] += v
        want[g, i] = total[g]
    assert got == want


def brute_force_best(vectors, k):
    want = {}
    for at, (q, query) in enumerate(vectors):
        scores = sorted((-int(np.dot(query, v)), i) for n, (i, v) in enumerate(vectors) if n != at)
        want[q] = [(i, -s) for s, i in scores[:k]]
    return want


@pytest.mark.parametrize(("dims", "spread"), [(1, 9), (8, 40), (64, 256), (300, 5)])
def test_search_matches_brute_force(spark, monkeypatch, dims, spread):
    """Over several blocks, with equal vectors and many equal scores."""
    monkeypatch.setattr(exact_search, "BLOCK_ROWS", 300)
    monkeypatch.setattr(exact_search, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(dims)
    rows = [(i, rng.integers(-spread, spread + 1, dims).tolist()) for i in range(700)]
    rows += [(i, rows[7][1]) for i in range(700, 780)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id bigint, values array<bigint>, row int")
    got = defaultdict(list)
    for r in sorted(exact_search.top_scores(spark, table, "vec_id % 10 = 7").collect()):
        got[r.query_id].append((r.vec_id, r.score))
    want = {q: best for q, best in brute_force_best([(i, np.array(v)) for i, v in rows], 5).items() if q % 10 == 7}
    assert got == want


def test_search_leaves_out_odd_vectors(spark):
    rows = [(0, [1, 2]), (1, None), (2, []), (3, [None, 1]), (4, [1, 1]), (5, [1]), (6, [1 << 40, 1]), (None, [9, 9]), (0, [1, 2])]
    table = spark.createDataFrame(rows, "vec_id bigint, values array<bigint>")
    got = sorted(tuple(r) for r in exact_search.top_scores(spark, table, "vec_id = 0").collect())
    assert got == [(0, 1, 0, 5), (0, 1, 0, 5), (0, 2, 4, 3), (0, 2, 4, 3)]
    assert exact_search.top_scores(spark, table.limit(0), "vec_id = 0").count() == 0
