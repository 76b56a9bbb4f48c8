"""Links between embeddings, against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from stratum.llm.cap_filters import CapCode, cosine_groups


@pytest.mark.parametrize(("dims", "directions"), [(2, 32), (3, 32), (8, 32), (12, 64), (20, 64), (64, 32), (64, 1024), (300, 64), (768, 64)])
def test_pairs_at_the_least_cosine_share_a_filter(dims, directions):
    code, rng = CapCode(dims, directions, 0.93), np.random.default_rng(dims)
    x, y = rng.normal(size=(2, 1000, dims))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y = 0.93 * x + np.sqrt(1 - 0.93**2) * y / np.linalg.norm(y, axis=1, keepdims=True)
    filed = [set(zip(*(v.tolist() for v in code.exceeded(vectors)))) for vectors in (x, y)]
    assert len({row for row, _ in filed[0] & filed[1]}) >= 960
    assert len(filed[0]) < 100 * len(x)


@pytest.mark.parametrize("dims", [1, 3, 24])
def test_links_are_counted_once_across_blocks(spark, monkeypatch, dims):
    """A dense group, loose pairs, equal vectors, text labels and a clashing column."""
    from stratum.llm import cap_filters

    monkeypatch.setattr(cap_filters, "BLOCK_ROWS", 16)
    monkeypatch.setattr(cap_filters, "MANY_PAIRS", 60)
    rng = np.random.default_rng(dims)
    centres = rng.normal(size=(12, dims))
    vectors = np.concatenate([centres[0] + 0.02 * rng.normal(size=(90, dims)), *(c + 0.1 * rng.normal(size=(5, dims)) for c in centres)])
    vectors = np.concatenate([vectors, vectors[:7]])
    labels = ["a" if i % 3 else "b" for i in range(len(vectors))]
    table = spark.createDataFrame([(i, v.tolist(), label, i) for i, (v, label) in enumerate(zip(vectors, labels))],
                                  "vec_id bigint, embedding array<double>, label string, node bigint")
    got = {r.vec_id: (r.n_links, r.component_id) for r in cosine_groups(spark, table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(close, False)
    found = sum(n for n, _ in got.values())
    assert 0.98 * close.sum() <= found <= close.sum() and all(n <= close[i].sum() for i, (n, _) in got.items())
    assert len({c for _, c in got.values()}) >= 2


def test_tables_without_vectors(spark):
    table = spark.createDataFrame([(1, None, 0), (2, [0.0], 0), (3, [1.0], None)], "vec_id bigint, embedding array<float>, label int")
    assert sorted(tuple(r) for r in cosine_groups(spark, table).collect()) == [(i, 0, i, True) for i in (1, 2, 3)]
    assert cosine_groups(spark, table.limit(0)).count() == 0
