from __future__ import annotations

import random
import re

import numpy as np
import pytest

from capscope.llm import minhash


def plain_set(text: str | None) -> set[str]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def plain_result(rows: list[tuple]) -> list[tuple]:
    """Every pair of texts compared, links followed to the smallest id."""
    sets, root = [plain_set(t) for _, t in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return [(d, len(s), c := least.get(find(i)), d is not None and d == c) for i, ((d, _), s) in enumerate(zip(rows, sets, strict=True))]


def made_up_rows() -> list[tuple]:
    """Random texts with chains of edits around the limit of 85 %, and odd rows."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", " \t\n", "One", "one", "one two", "One  two", "one two three", "É Ünï code a b C", "é Ünï code a b c", "x " * 30_000]
    for length in (4, 8, 12, 25, 60, 150, 400):
        for _ in range(4):
            text = pick.choices(words, k=length)
            for _ in range(12):
                texts.append(" ".join(text))
                text = text[:]
                for _ in range(pick.randrange(1, 2 + length // 25)):
                    text[pick.randrange(length)] = pick.choice(words)
    shared = " ".join(pick.choices(words, k=60))
    texts += [f"{shared} {' '.join(pick.choices(words, k=50))}" for _ in range(60)]
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    return [*rows, (rows[30][0], "a text of its own under an id in use"), rows[40], (None, texts[50]), (None, "alone without an id")]


@pytest.mark.parametrize("blocks", [None, (10, 300)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(minhash, "BUCKET_BLOCK", blocks[0])
        monkeypatch.setattr(minhash, "SHINGLE_BLOCK", blocks[1])
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, digest string, n_shingles int")
    found = minhash.near_duplicates(docs)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, plain_result(rows)))


def test_empty_table(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_bins_agree_as_often_as_sets_overlap():
    pick = np.random.default_rng(1)
    for shared, own in ((6, 1), (40, 10), (400, 100), (4000, 100)):
        agree = []
        for _ in range(40):
            both = pick.integers(0, 1 << 63, shared + 2 * own, dtype=np.uint64) * np.uint64(2)
            a, b = np.sort(both[:shared + own]), np.sort(np.r_[both[:shared], both[shared + own:]])
            agree.append((minhash.bins_of(a) == minhash.bins_of(b)).mean())
        assert abs(np.mean(agree) - shared / (shared + 2 * own)) < 0.05
