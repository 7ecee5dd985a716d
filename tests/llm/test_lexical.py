from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from capscope.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs: list[tuple], items: dict, k: int) -> list[tuple]:
    """Every document scored for every item."""
    counted = [(d, len(t), Counter(t)) for d, text in docs if d is not None and (t := plain_terms(text))]
    n, total = len(counted), sum(size for _, size, _ in counted)
    held = Counter(t for _, _, terms in counted for t in terms)
    found = []
    for item, text in items.items():
        scores = []
        for doc_id, size, terms in counted:
            m = 100 - 75 + 75 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 8 * m))
                        for t in plain_terms(text) if t in terms)
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k])]
    return found


@pytest.fixture(scope="module")
def made_up() -> tuple[list, dict]:
    pick = random.Random(4)
    words = [*(f"W{i}" for i in range(300)), "É", "naïve", "über", "x'y", "a_b", "日本"]
    share = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(pick.choices(words, share, k=pick.randrange(1, 90))) for _ in range(900)]
    items = {i: " ".join(pick.choices(words, k=pick.randrange(1, 25))) for i in range(40)}
    texts += [items[3], items[3] + ", " + items[3], *[texts[5]] * 20, None, "", "...", "w1 " * 20_000]
    docs = [(i * 7919 % 100_003, t) for i, t in enumerate(texts)]
    return [*docs, docs[8], (docs[9][0], items[4]), (None, items[5])], items | {90: None, 91: "", 92: "unheard-of", 93: "W0 w0 w0"}


@pytest.mark.parametrize(("shard", "block", "queries"), [(4096, 64, 256), (100, 5, 15)])
def test_search_equals_brute_force(spark, monkeypatch, made_up, shard, block, queries):
    for name, value in (("SHARD", shard), ("BLOCK", block), ("QUERIES", queries)):
        monkeypatch.setattr(lexical, name, value)
    docs, items = made_up
    rows = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, terms string, item_id int").repartition(3)
    asked = spark.createDataFrame([*items.items(), (None, "w1"), (3, "zz")], "item_id long, text string")
    assert sorted(map(tuple, lexical.search(rows, asked, 10).collect())) == sorted(plain_search(docs, items, 10))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.search(docs, items.limit(0)).collect() == lexical.search(docs.limit(0), items).collect() == []
