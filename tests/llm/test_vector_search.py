"""Vector searches against brute force, with ties, odd vectors and repeated rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.llm import multi_index, pivot_search

SCHEMA = "vec_id long, embedding array<float>, score int"


@pytest.fixture(scope="module")
def points():
    x = np.random.default_rng(4).normal(size=(600, 8)).astype("float32")
    x[300:340] = x[0]
    return x


@pytest.fixture(scope="module")
def vectors(spark, points):
    rows = [(i, x.tolist(), 0) for i, x in enumerate(points)]
    odd = [(900, None, 1), (901, [1.0, None] * 4, 1), (902, [float("nan")] * 8, 1), (903, [1.0] * 3, 1), (None, [1.0] * 8, 1)]
    return spark.createDataFrame([*rows, *odd, *rows[:5]], SCHEMA).repartition(4)


def test_inner_products_are_exact(vectors, points):
    whole, want = np.floor(256 * points.astype(float)), []
    for q in range(0, 600, 50):
        scores = whole @ whole[q]
        scores[q] = -np.inf
        want += [(q, r, int(i), int(scores[i])) for r, i in enumerate(np.lexsort((np.arange(600), -scores))[:5], 1)]
    got = pivot_search.top_inner_products(vectors, F.col("vec_id") % 50 == 0, block_rows=128)
    assert sorted(map(tuple, got.collect())) == want


def test_neighbours_reach_the_recall(vectors, points):
    got: dict = {}
    for r in multi_index.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, centroids=8, block_rows=64).collect():
        got.setdefault(r["query_id"], {})[r["vec_id"]] = r["score"]
    found = 0
    for q in range(0, 600, 100):
        distance = np.sqrt(((points.astype(float) - points[q]) ** 2).sum(1))
        assert all(np.isclose(s, distance[i], atol=1e-12) and i != q for i, s in got[q].items())
        distance[q] = np.inf
        found += len(set(np.lexsort((np.arange(600), distance))[:10]) & set(got[q]))
    assert found >= 0.9 * 60


def test_neighbours_of_long_scattered_vectors_reach_the_recall(spark):
    x = np.random.default_rng(6).normal(size=(1000, 64))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["vec_id"]) for r in multi_index.nearest_neighbours(rows, F.col("vec_id") % 10 == 0).collect()}
    distance = ((x[::10, None] - x[None]) ** 2).sum(2)
    near = {(10 * q, int(i)) for q, row in enumerate(distance) for i in np.argsort(row)[1:11]}
    assert len(got & near) >= 0.93 * len(near)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert multi_index.nearest_neighbours(empty, F.lit(True)).count() == 0
    assert pivot_search.top_inner_products(empty, F.lit(True)).count() == 0


def test_each_length_is_searched_among_its_own_rows(spark):
    draw = np.random.default_rng(8)
    x = {i: draw.normal(size=8 if i % 3 else 5) for i in range(300)}
    rows = spark.createDataFrame([*((i, v.tolist()) for i, v in x.items()), (300, [])], "vec_id long, embedding array<double>")
    near = multi_index.nearest_neighbours(rows, F.col("vec_id") % 50 == 0, k=3, share=1.0).collect()
    best = pivot_search.top_inner_products(rows, F.col("vec_id") % 50 == 0, k=3).collect()
    for found, cost in ((near, lambda q, i: ((x[q] - x[i]) ** 2).sum()), (best, lambda q, i: -(np.floor(256 * x[q]) @ np.floor(256 * x[i])))):
        want = {q: sorted((i for i in x if i != q and len(x[i]) == len(x[q])), key=lambda i: (cost(q, i), i))[:3] for q in range(0, 300, 50)}
        assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in found) == [(q, r, i) for q in want for r, i in enumerate(want[q], 1)]
