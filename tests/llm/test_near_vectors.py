"""Links of vectors compared with all cosines."""

from __future__ import annotations

import numpy as np

from lienflow.llm.navigable_graph import NavigableGraph
from lienflow.llm.near_vectors import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, key string"


def compared_plainly(ids, vectors):
    v = np.array(vectors, np.float32).astype(np.float64)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    linked = v @ v.T >= 0.95
    root = np.array(ids)
    while True:
        lower = np.array([root[row].min() for row in linked])
        if (lower == root).all():
            return {i: (int(n) - 1, int(r)) for i, n, r in zip(ids, linked.sum(axis=1), root)}
        root = lower


def test_same_as_all_cosines(spark):
    rng = np.random.default_rng(7)
    base = rng.standard_normal((1500, 16))
    near = base[rng.integers(0, 40, 600)] + 0.12 * rng.standard_normal((600, 16))
    crowd = base[0] + 0.1 * rng.standard_normal((700, 16))
    vectors = np.concatenate([base, near, crowd, np.repeat(base[5:6], 50, axis=0), 3 * base[7:9]]).astype(np.float32).tolist()
    ids = rng.permutation(len(vectors)).tolist()
    odd = [(10**6, None), (10**6 + 1, []), (10**6 + 2, [0.0] * 16), (10**6 + 3, [1.0, None]), (10**6 + 4, [float("nan")] * 16), (10**6 + 5, [float("inf"), 1.0]), (None, vectors[0])]
    rows = [(i, v, 0, "") for i, v in [*zip(ids, vectors), *odd, (10**6 + 6, [1.0, 0.0]), (10**6 + 7, [2.0, 0.01])]]
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(rows)
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found}
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)
    want = compared_plainly(ids, vectors) | {i: (0, i) for i, _ in odd} | {10**6 + 6: (1, 10**6 + 6), 10**6 + 7: (1, 10**6 + 6)}
    same = sum(got[i] == w for i, w in want.items()) / len(want)
    assert same >= 0.99
    assert all(got[i][0] <= w[0] for i, w in want.items())


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_beam_widens_until_searches_succeed():
    vectors = np.random.default_rng(2).standard_normal((3000, 48))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = NavigableGraph(vectors)
    graph.beam = 1
    assert graph.audit(0.9, 0.98) >= 0.98 and graph.beam > 1
    found, _ = graph.search(vectors)
    assert (found[:, 0] == np.arange(3000)).mean() >= 0.98
