"""Near vectors against full comparison.  All vectors are random."""

from __future__ import annotations

import numpy as np
import pytest

from burstlens.llm import vectors

SCHEMA = "vec_id long, label int, embedding array<float>, component string, n long"


def clustered(n: int, seed: int, size: int = 16) -> np.ndarray:
    """Random vectors, a third of them in chains and clumps near each other."""
    draw = np.random.default_rng(seed)
    found = draw.normal(size=(n, size))
    for k in range(n // 3):
        found[k] = found[k // 7 * 7] + draw.normal(size=size) * draw.choice([0.05, 0.2, 0.4])
    return found[draw.permutation(n)].astype(np.float32)


def expected_links(rows, threshold=0.93):
    """Links and components by comparing all pairs."""
    usable = [
        (i, label, np.asarray(v, float))
        for i, label, v in rows
        if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)
    ]
    links = {i: 0 for i, *_ in rows}
    component = {i: i for i, *_ in rows}
    pairs = []
    for k, (i, a, x) in enumerate(usable):
        for j, b, y in usable[:k]:
            if a == b and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= threshold:
                pairs.append((i, j))
                links[i] += 1
                links[j] += 1
    changed = True
    while changed:
        changed = False
        for i, j in pairs:
            low = min(component[i], component[j])
            changed |= component[i] != component[j]
            component[i] = component[j] = low
    return links, component


@pytest.mark.parametrize("shard,tile", [(50_000, 4096), (60, 5)])
def test_links_match_a_full_comparison(spark, monkeypatch, shard, tile):
    monkeypatch.setattr(vectors, "SHARD_VECTORS", shard)
    monkeypatch.setattr(vectors, "TASK_QUERIES", 2 * shard)
    monkeypatch.setattr(vectors, "TILE_VECTORS", tile)
    rows = [(k, k % 2, v.tolist()) for k, v in enumerate(clustered(500, 1))]
    same = rows[3][2]
    rows += [(1000 + k, 1, [x * (1 + k % 2) for x in same]) for k in range(40)]
    odd = [None, [], [0.0] * 16, [None, *same[1:]], [float("nan"), *same[1:]], [float("inf"), *same[1:]], same[:5]]
    rows += [(2000 + k, 1, v) for k, v in enumerate(odd)] + [(3000, None, same), (3001, 7, same)]
    table = spark.createDataFrame([(*r, "x", 5) for r in rows], SCHEMA)
    found = vectors.near_vectors(table).collect()
    links, component = expected_links(rows)
    assert len(found) == len(rows)
    assert {r.vec_id: r.n_links for r in found} == links
    assert {r.vec_id: r.component_id for r in found} == component


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None, None, "x", 5), (1, None, None, "x", 5)], SCHEMA)
    assert [tuple(r) for r in vectors.near_vectors(table).collect()] == [(1, 0, 1)] * 2
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_different_vectors_under_one_id(spark):
    a, b = [1.0, 0.0], [0.0, 1.0]
    table = spark.createDataFrame([(k, 1, v, "x", 5) for k, v in ((1, a), (1, b), (2, a), (3, b), (4, [1.0, 1.0]))], SCHEMA)
    found = sorted(tuple(r) for r in vectors.near_vectors(table).collect())
    assert found == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 0, 4)]


def test_a_large_graph_finds_nearest_neighbours():
    found = clustered(6000, 2, 32)
    found /= np.linalg.norm(found, axis=1)[:, None]
    graph = vectors.SmallWorld.build(found)
    queries = found[::40]
    ids, _ = graph._walk(queries, graph._entries(queries), 0, 64)
    nearest = np.argsort(-(queries @ found.T), axis=1)[:, :10]
    recall = np.mean([len(set(a) & set(b)) / 10 for a, b in zip(ids[:, :10], nearest, strict=True)])
    assert recall > 0.9


def test_pairs_at_the_threshold_are_decided_in_double_precision(spark):
    """Single precision can't tell these cosines from 0.93."""
    rows = []
    for label, off in enumerate([-5e-8, -1e-8, -1e-12, 1e-12, 1e-8, 5e-8]):
        cosine = 0.93 + off
        rows += [(10 * label, label, [1.0, 0.0]), (10 * label + 1, label, [3 * cosine, 3 * (1 - cosine**2) ** 0.5])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(table).collect()}
    links, component = expected_links(rows)
    assert found == {i: (links[i], component[i]) for i in links}
    assert sum(links.values()) == 6
