from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from capscope.llm import simhash
from capscope.llm.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def plain_components(ids: list, prints: list[int], distance: int) -> list:
    root = list(range(len(ids)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                root[find(i)] = find(j)
    return [min((ids[j] for j in range(len(ids)) if find(j) == find(i) and ids[j] is not None), default=None)
            for i in range(len(ids))]


def made_up_texts() -> list[str | None]:
    pick = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(pick.choices(words, k=pick.randrange(1, 300))) for _ in range(60)]
    near = []
    for text in base[:30]:
        for _ in range(4):
            parts = text.split(" ")
            parts[pick.randrange(len(parts))] = pick.choice(words)
            near.append(" ".join(parts))
    return [None, "", "  \t\n", "One", "one", "É Ünï code a b C", "x " * 20_000, *base, *near, *base[:5]]


def test_near_duplicates_equal_brute_force(spark):
    texts = made_up_texts()
    ids = [None if i == 9 else i // 2 * 2 + 7 if i in (20, 21) else i for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, fp string")
    prints = [plain_fingerprint(t) for t in texts]
    want = sorted(zip(map(str, ids), (f"{p:016x}" for p in prints), map(str, plain_components(ids, prints, 4)), strict=True))
    got = sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in simhash.near_duplicates(docs).collect())
    assert got == want


def test_one_row_of_each_group_stays(spark):
    rows = [(3, "a b c d e", 1), (1, "a b c d e", 2), (1, "a b c d e", 2), (2, "quite another text here", 3), (None, "a b c d e", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    assert sorted(simhash.keep_one(docs).collect()) == [rows[1], rows[3]]
    assert simhash.keep_one(docs.limit(0)).collect() == []


def test_no_text_is_lost_with_a_shared_or_missing_id(spark):
    rows = [(7, "first text under this id", "a"), (7, "another one that has no copy at all", "b"), (7, None, "c"), (8, "", "d"),
            (None, "copied without any id", "e"), (None, "copied without any id", "f"), (None, "alone and without an id", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    kept = simhash.keep_one(docs).collect()
    assert sorted(r.text or "" for r in kept) == sorted(["", *{r[1] for r in rows if r[1]}])
    assert all(tuple(r) in rows for r in kept)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4, 7])
def test_links_lose_no_component(spark, distance, monkeypatch):
    pick = np.random.default_rng(distance)
    centres = pick.integers(0, 1 << 63, 12, dtype=np.uint64)
    prints = {0, (1 << 64) - 1}
    for c in centres.tolist():
        for _ in range(25):
            flips = pick.choice(64, pick.integers(0, 7), replace=False)
            prints.add(c ^ sum(1 << int(b) for b in flips))
    monkeypatch.setattr(simhash, "BLOCK", 10)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = connected_components(simhash.links(spark.createDataFrame([(p,) for p in signed], "fp long"), distance)).collect()
    root = {r.node: r.root for r in found}
    unsigned = sorted(prints)
    want = plain_components(unsigned, unsigned, distance)
    groups = {}
    for p, w in zip(unsigned, want, strict=True):
        groups.setdefault(w, set()).add(root.get(s := p - (1 << 64) if p >> 63 else p, s))
    assert all(len(g) == 1 for g in groups.values()) and len({min(g) for g in groups.values()}) == len(groups)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(5, 5), (900, 901)], "x long, y long")
    assert sorted(map(tuple, connected_components(links).collect())) == [*((i, 0) for i in range(1, 201)), (901, 900)]
