"""Neighbours against all inner products, on vectors that the tests draw."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.llm import neighbours

SCHEMA = "vec_id long, embedding array<double>, id long, code string, score string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, "c", "s") for i, v in rows], SCHEMA)


def plain_search(ids, vectors, k):
    found = {}
    for i in (i for i in ids if i % 20 == 0):
        scores = vectors @ vectors[ids.index(i)]
        found[i] = sorted(((-s, j) for j, s in zip(ids, scores) if j != i))[:k]
    return found


@pytest.mark.parametrize("width, pass_components", [(64, neighbours.PASS_COMPONENTS), (300, 5000), (1, 10)])
def test_neighbours_of_random_vectors(spark, monkeypatch, width, pass_components):
    monkeypatch.setattr(neighbours, "PASS_COMPONENTS", pass_components)
    draw = np.random.default_rng(width)
    centres = draw.standard_normal((10, width))
    vectors = (centres[draw.integers(0, 10, 3000)] + draw.standard_normal((3000, width))) * draw.uniform(0.1, 9, (3000, 1))
    ids = [int(i) for i in draw.permutation(3000)]
    found = {}
    rows = neighbours.nearest_neighbours(table(spark, [(i, v.tolist()) for i, v in zip(ids, vectors)]).repartition(3), F.col("vec_id") % 20 == 0).collect()
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        assert r["rank"] == len(found.setdefault(r.query_id, [])) + 1
        found[r.query_id].append((r.vec_id, r.score))
    wanted = plain_search(ids, vectors, 20)
    assert found.keys() == wanted.keys() and {len(f) for f in found.values()} == {20}
    hits = [len({i for i, _ in found[q]} & {i for _, i in wanted[q]}) for q in wanted]
    assert np.mean(hits) / 20 > 0.99
    assert all(score == pytest.approx(float(vectors[ids.index(q)] @ vectors[ids.index(i)])) for q in (0, 20, 40) for i, score in found[q])


def test_copies_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), *((i, [2.0, 2.0]) for i in range(50, 1, -1)), (1, [0.0, 0.0]), (60, None), (80, []), (61, [1.0, None]), (62, [nan, 1.0])]
    rows += [(63, [inf, 1.0]), (64, [9.0, 9.0, 9.0]), (65, [-1.0, 0.0]), (100, [1e300, 1.0]), (None, [9.0, 9.0])]
    found = neighbours.nearest_neighbours(table(spark, rows), F.col("vec_id") % 20 == 0).collect()
    of = lambda q: [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q]
    assert {r.query_id for r in found} == {0, 20, 40, 100}
    assert of(0) == [100, *range(2, 21)] and of(20) == [100, *(i for i in range(2, 22) if i != 20)]
    few = table(spark, rows[:3])
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in neighbours.nearest_neighbours(few, F.col("vec_id") == 0).collect()} == {(0, 1, 49, 2.0), (0, 2, 50, 2.0)}
    assert neighbours.nearest_neighbours(few.limit(0), F.col("vec_id") == 0).count() == 0
