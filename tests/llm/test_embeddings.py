import numpy as np
import pytest

from hopwatch.llm import embedding_dedup
from hopwatch.llm.embedding_dedup import ROOTS, near_vectors, nearest_point

SCHEMA = "vec_id long, embedding array<float>, label int"


def near_copies(draw, groups, copies, dims, noise):
    base = draw.normal(size=(groups, dims))
    return np.concatenate([base + noise * draw.normal(size=base.shape) for _ in range(copies)])


def brute_force(vectors, labels, least):
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1)[:, None]
    linked = (unit @ unit.T >= least) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    component = np.arange(len(vectors))
    for _ in range(len(vectors)):
        new = np.minimum(component, np.where(linked, component, len(vectors)).min(axis=1))
        if (new == component).all():
            break
        component = new
    return linked.sum(axis=1), component


def test_nearest_lattice_point():
    x = np.random.default_rng(1).normal(size=(500, 8)) * 2
    own = nearest_point(x)
    assert len(ROOTS) == 240
    assert (((2 * own) % 2 == (2 * own[:, :1]) % 2).all(axis=1) & (own.sum(axis=1) % 2 == 0)).all()
    distance = ((x - own) ** 2).sum(axis=1)
    assert (distance[:, None] <= ((x[:, None] - own[:, None] - ROOTS) ** 2).sum(axis=2) + 1e-9).all()
    assert (distance <= 1 + 1e-9).all()


@pytest.mark.parametrize(("dims", "block"), [(64, 1000), (64, 20), (5, 1000)])
def test_equals_brute_force(spark, monkeypatch, dims, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    draw = np.random.default_rng(dims)
    vectors = np.concatenate([near_copies(draw, 150, 4, dims, 0.09), near_copies(draw, 1, 150, dims, 0.05)])
    vectors, labels = vectors.astype(np.float32), draw.integers(0, 2, len(vectors))
    links, component = brute_force(vectors, labels, 0.98)
    table = spark.createDataFrame([(k, v.tolist(), int(labels[k])) for k, v in enumerate(vectors)], SCHEMA)
    rows = near_vectors(table).orderBy("vec_id").collect()
    found = np.array([r["n_links"] for r in rows])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum()
    assert np.mean([r["component_id"] == c for r, c in zip(rows, component, strict=True)]) >= 0.99
    assert all(r["kept"] == (r["component_id"] == r["vec_id"]) for r in rows)


def test_odd_vectors(spark):
    v, nan = [1.0, 2.0, 3.0], float("nan")
    rows = [(0, v, 1), (1, [2.0, 4.0, 6.0], 1), (1, [2.0, 4.0, 6.0], 1), (2, v, None), (3, v, 2), (4, None, 1), (5, [], 1),
            (6, [0.0] * 3, 1), (7, [nan, 2.0, 3.0], 1), (8, [1.0, None, 3.0], 1), (9, [float("inf"), 2.0, 3.0], 1),
            (10, [*v, 0.0], 1), (None, v, 1)]
    out = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {0: (1, 0), 1: (1, 0)} | {k: (0, k) for k in range(2, 11)}
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
