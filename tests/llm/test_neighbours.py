"""Near vectors against the cosines of all pairs."""

import numpy as np
import pytest

from quarry.llm import neighbours


def brute_force(rows, cosine=0.98):
    ids = [i for i, _, _ in rows]
    vectors = np.array([v for _, v, _ in rows], dtype=np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([x for *_, x in rows])
    linked = (vectors @ vectors.T >= cosine) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    component = np.array(ids)
    while True:
        moved = np.minimum(component, np.where(linked, component, max(ids)).min(axis=1))
        if (moved == component).all():
            return dict(zip(ids, zip(linked.sum(axis=1).tolist(), component.tolist(), strict=True), strict=True))
        component = moved


def _made_up(groups, spread, seed=2):
    """Vectors in groups whose members are about as far from each other as links may be."""
    rng = np.random.default_rng(seed)
    out = [rng.standard_normal(32) for _ in range(1500)]
    for size in groups:
        centre = rng.standard_normal(32)
        centre /= np.linalg.norm(centre)
        out += [centre + spread * rng.standard_normal(32) / np.sqrt(32) for _ in range(size)]
    out += out[-20:]
    order = rng.permutation(len(out))
    return [(int(i) + 1, out[k].astype(np.float32).tolist(), int(i) % 2) for i, k in enumerate(order)]


@pytest.mark.parametrize("block", [8192, 100])
def test_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", block)
    monkeypatch.setattr(neighbours, "CELL_VECTORS", 40)
    rows = _made_up([5] * 40 + [400], spread=0.14)
    want = brute_force(rows)
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in neighbours.near_vectors(df).collect()}
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in want)  # no link that is none
    found, all_links = (sum(n for n, _ in x.values()) for x in (got, want))
    assert all_links > 10_000 and found >= 0.97 * all_links
    assert sum(got[i][1] == want[i][1] for i in want) >= 0.99 * len(want)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [1.0, 0.0, 0.0], 1), (2, [2.0, 0.0, 0.0], 1), (3, [1.0, 0.0, 0.0], 1), (4, [1.0, 0.0, 0.0], 2), (5, [1.0, 0.0, 0.0], None),
        (6, None, 1), (7, [0.0, 0.0, 0.0], 1), (8, [1.0, None, 0.0], 1), (9, [nan, 0.0, 0.0], 1), (10, [inf, 0.0, 0.0], 1),
        (11, [], 1), (12, [1.0, 0.0], 1), (13, [-1.0, 0.0, 0.0], 1), (14, [1e30, 1e28, 0.0], 1), (14, [1e30, 1e28, 0.0], 1),
        (15, [1e-40, 0.0, 0.0], 1), (16, [1.0, -0.2, 0.0], 1), (None, [1.0, 0.0, 0.0], 1),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<float>, label int, node string")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in neighbours.near_vectors(df).collect())
    linked = {1: 6, 2: 6, 3: 6, 14: 5, 15: 6, 16: 4}
    want = [(0, 0, None, None)]
    for i, *_ in rows[:-1]:
        want.append((i, linked.get(i, 0), 1 if i in linked else i, i == 1 or i not in linked))
    assert got == want
    assert neighbours.near_vectors(df.limit(0)).count() == 0
    assert neighbours.near_vectors(df.where("vec_id = 7")).count() == 1
