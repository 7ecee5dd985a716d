from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from capscope.llm import codes


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int) -> list[tuple]:
    """The same with loops over every part and entry."""
    kept = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept = [(i, label, [v[p * len(v) // parts:(p + 1) * len(v) // parts] for p in range(parts)]) for i, label, v in kept if len(v) == 8]
    books = [[v[p] for _, _, v in sorted(kept, key=lambda r: r[0])[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (distance(part, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for _, _, v in kept:
                members[nearest(v[p], book)].append(v[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m, strict=True)] if m else e for m, e in zip(members, book, strict=True)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    found, by_label = [], {}
    for i, label, v in kept:
        at = [nearest(part, book) for part, book in zip(v, books, strict=True)]
        error = sum(distance(part, book[a]) for part, book, a in zip(v, books, at, strict=True))
        by_label[label] = by_label.get(label, 0) + error
        found.append((i, "".join(f"{a:02x}" for a in at), error, label))
    return [(i, code, error, by_label[label], digest) for i, code, error, label in found]


@pytest.mark.parametrize("rounds", [0, 2])
def test_codes_equal_plain_loops(spark, monkeypatch, rounds):
    monkeypatch.setattr(codes, "ROWS", 50)
    pick = random.Random(2)
    rows = [(i, [pick.gauss(i % 7, 0.4) / 9 for _ in range(8)], i % 5 or None) for i in range(300)]
    rows += [(400 + i, rows[3][1], 9) for i in range(20)] + [(500, rows[3][1], 1)] * 2
    rows += [(-5, None, 1), (-4, [], 1), (-3, [None] + [1.0] * 7, 1), (-2, [math.nan] * 8, 1), (-1, [math.inf] * 8, 1), (600, [1.0] * 12, 1), (601, [0.0] * 8, 1)]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], "vec_id long, embedding array<double>, label int, code string, error int")
    found = codes.compress(table, F.col("embedding"), parts=4, entries=12, rounds=rounds).drop("label")
    assert sorted(map(tuple, found.collect())) == sorted(plain_codes(rows, 4, 12, rounds))


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 4, None)], "vec_id long, embedding array<float>, label string")
    assert codes.compress(table, F.col("embedding"), parts=2).select("code", "error", "label_error").collect() == [("0000", 0, 0)]
    assert codes.compress(table.limit(0), F.col("embedding"), parts=2).collect() == []
