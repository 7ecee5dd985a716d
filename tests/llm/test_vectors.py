from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from capscope.llm import blocks, nearest, queries, topk


def made_up_vectors() -> list[tuple]:
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + 0.4 * rng.normal(size=12)).tolist()) for i in range(700)]
    rows += [(1000 + i, rows[3][1]) for i in range(40)]                     # ties
    rows += [(2000, None), (2001, []), (2002, [0.0] * 12), (2003, [math.nan] * 12), (2004, [math.inf] + [1.0] * 11),
             (2005, [None] + [1.0] * 11), (None, [1.0] * 12), (2010, [1.0, 2.0]), (2020, [2.0, 2.0]), (10, rows[10][1])]
    return rows


def brute_force(rows, every, k, usable, score, sign):
    rows = [(i, v) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and usable(v)]
    want = {}
    for q, v in {i: v for i, v in rows if i % every == 0}.items():
        near = sorted((sign * score(v, w), i) for i, w in rows if i != q and len(w) == len(v))[:k]
        want[q] = [(r + 1, i, sign * s) for r, (s, i) in enumerate(near)]
    return want


def by_query(found) -> dict:
    got = {}
    for r in sorted(found.collect()):
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return got


@pytest.fixture
def table(spark, monkeypatch):
    monkeypatch.setattr(blocks, "VECTORS", 200)
    monkeypatch.setattr(blocks, "QUERIES", 30)
    return spark.createDataFrame([(*r, 1) for r in made_up_vectors()], "vec_id long, embedding array<double>, block int")


def test_products_equal_brute_force(table):
    def product(v, w):
        return sum(math.floor(256 * a) * math.floor(256 * b) for a, b in zip(v, w))
    want = brute_force(made_up_vectors(), 10, 5, lambda v: True, product, -1)
    assert by_query(topk.largest_products(table, F.col("embedding"), every=10, k=5)) == want


def test_nearest_have_exact_distances_and_high_recall(table):
    want = brute_force(made_up_vectors(), 10, 10, any, math.dist, 1)
    got = by_query(nearest.nearest_neighbours(table, F.col("embedding"), every=10, k=10))
    vectors = dict(r for r in made_up_vectors() if r[0] is not None)
    hits = total = 0
    for q, near in want.items():
        assert [r for r, _, _ in got[q]] == [r for r, _, _ in near]
        assert all(abs(s - math.dist(vectors[q], vectors[i])) < 1e-9 for _, i, s in got[q])
        assert [s for _, _, s in got[q]] == sorted(s for _, _, s in got[q])
        hits += len({i for _, i, _ in near} & {i for _, i, _ in got[q]})
        total += len(near)
    assert hits / total >= 0.97


def test_recall_on_stored_embeddings(spark, sf001):
    rows = [(r.vec_id, [float(x) for x in r.embedding]) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    want = brute_force(rows, 100, 10, any, math.dist, 1)
    got = by_query(queries.nearest_vectors(spark, sf001))
    hits = sum(len({i for _, i, _ in near} & {i for _, i, _ in got[q]}) for q, near in want.items())
    assert hits >= 0.95 * sum(map(len, want.values()))


def test_no_rows(table):
    assert nearest.nearest_neighbours(table.limit(0), F.col("embedding")).collect() == []
    assert topk.largest_products(table.limit(0), F.col("embedding")).collect() == []
