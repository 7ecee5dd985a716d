from __future__ import annotations

import re
import textwrap
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from capscope.llm import bpe, licenses, spans

PARTS = [["Hello", " wor", "ld"], ["", "a", "", "é\n", "\n\nb"], [], ["x" * 9000, "🙂"], ["word "] * 3, [None, "a b"]]


def plain_counts(codec, parts, rule):
    """Byte by byte: which part owns each byte, and who gets each token."""
    owner = [i for i, p in enumerate(parts) for _ in (p or "").encode()]
    counts, at = [0] * len(parts), 0
    packed = codec.encode("".join(p or "" for p in parts))
    for k in range(0, len(packed), 4):
        size = len(codec.decode(packed[k:k + 4]))
        held = owner[at:at + size]
        counts[{"first": held[0], "last": held[-1], "larger": max(held, key=held.count)}[rule]] += 1
        at += size
    return counts


@pytest.mark.parametrize("rule", spans.RULES)
def test_tokens_go_to_parts_by_the_rule(spark, rule):
    codec = bpe.Codec(bpe.load_ranks())
    df = spark.createDataFrame([(i, p) for i, p in enumerate([*PARTS, None])], "doc_id long, parts array<string>")
    got = {r[0]: r[1] for r in df.select("doc_id", spans.part_tokens(spark, F.col("parts"), rule)).collect()}
    assert got == {**{i: plain_counts(codec, p, rule) for i, p in enumerate(PARTS)}, len(PARTS): None}


def test_a_token_over_several_parts_goes_to_the_largest_share():
    # Tokens of 3, 4 and 2 bytes over parts of 1, 1, 1, 1, 3, 0 and 2 bytes.
    ends = np.cumsum([1, 1, 1, 1, 3, 0, 2])
    told = {"first": [0, 3, 6], "last": [2, 4, 6], "larger": [0, 4, 6]}
    assert {rule: spans.owners(np.array([0, 3, 7]), np.array([2, 6, 8]), ends, rule).tolist() for rule in spans.RULES} == told


def test_lines_add_up_to_whole_documents(spark):
    texts = ["one line", "a\nb\n\nc\n", None, "", "\n", "x\r\ny"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, lines int")
    lines = spans.line_tokens(docs).groupBy("doc_id").agg(F.sum("n_tokens"), F.sum("n_chars"), F.count("*")).collect()
    whole = {r.doc_id: r.n_tokens for r in bpe.round_trip(docs).collect()}
    assert {r[0]: tuple(r[1:]) for r in lines} == {
        i: (whole[i], len(t or ""), (t or "").count("\n") + 1) for i, t in enumerate(texts)}
    assert spans.line_tokens(docs.limit(0)).collect() == []


def test_licences_are_found_in_any_dress(spark):
    mit = licenses.KNOWN["MIT"][0]
    dressed = "Copyright (c) 2020 Some One\n\n" + mit.upper().replace(" ", "\n  ").replace(",", " ,")
    texts = [mit, dressed, mit + " Except on Sundays.", "Prose.\nreleased under the M.I.T. licence\n  Released under the MIT licence!", None, "", "© 2020 X"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, mit, "x")], "doc_id long, text string, license string")
    got = sorted(map(tuple, licenses.scan(docs).collect()), key=str)
    assert got == sorted([(0, 0, "MIT"), (0, 0, "MIT"), (1, 0, "MIT"), (2, 0, None), (3, 0, None), (3, 3, "MIT"), (4, 0, None), (5, 0, None), (6, 0, None)], key=str)
    assert licenses.scan(docs.limit(0)).collect() == []


TEXTS = Path(__file__).parent / "license_texts"
PUBLISHED = {f.stem: f.read_text(encoding="utf-8") for f in TEXTS.glob("*.txt")}


@pytest.mark.parametrize("name", ["Apache-2.0", "BSD-3-Clause", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only",
                                  "MPL-1.1", "MPL-2.0"])
def test_published_texts_are_known(name):
    known = {t if isinstance(t, bytes) else licenses.digest(t): n for n, texts in licenses.KNOWN.items() for t in texts}
    text = PUBLISHED[name]
    assert known.get(licenses.digest(text)) == name
    assert known.get(licenses.digest(text.replace("[yyyy] [name of copyright owner]", "2021 Some One"))) == name
    assert known.get(licenses.digest(text + "\nExcept on Sundays.")) is None


@pytest.mark.parametrize("name", list(PUBLISHED))
def test_line_breaks_do_not_matter_but_every_clause_does(name):
    known = {t if isinstance(t, bytes) else licenses.digest(t): n for n, texts in licenses.KNOWN.items() for t in texts}
    paragraphs = [" ".join(p.split()) for p in re.split(r"\n\s*\n", PUBLISHED[name]) if licenses.WORD.search(p)]
    for width in (10**6, 100, 60, 1):
        assert known.get(licenses.digest("\n\n".join(textwrap.fill(p, width, break_long_words=False) for p in paragraphs))) == name
    for i, paragraph in enumerate(paragraphs):
        # Holders may bear any name, so what follows a copyright notice is no clause.
        if not re.search(r"(?i)copyright \(c\)|\[yyyy]|^GNU .* LICENSE|^Mozilla Public License", paragraph):
            assert known.get(licenses.digest("\n\n".join([*paragraphs[:i], paragraph + " Except on Sundays.", *paragraphs[i + 1:]]))) is None, paragraph


def test_clauses_that_begin_like_notices_stay():
    text = PUBLISHED["Apache-2.0"]
    changed = text.replace("(c) You must retain, in the Source form", "(c) You need not retain, in the Source form")
    assert changed != text and licenses.digest(changed) != licenses.digest(text)


@pytest.mark.parametrize("notice, name", [
    # Made-up holders.
    ("Copyright (c) 2019 Some One\nCopyright (c) 2020-2024, Any One <any@one.example>\n\n", "MIT"), ("© 2020 Some One. All rights reserved. ", "MIT"),
    ("Copyright Some One\nCopyright Any One and the authors\nThe MIT License (MIT)\n", "MIT"), ("(c) 2020 Some One. You must pay. " + "Word " * 40, None)])
def test_notices_may_stand_on_any_line(notice, name):
    assert (licenses.digest(notice + licenses.KNOWN["MIT"][0]) == licenses.digest(licenses.KNOWN["MIT"][0])) == (name == "MIT")


def test_very_long_texts_are_read_whole():
    mit = licenses.KNOWN["MIT"][0]
    assert licenses.digest("Copyright 2020 One\n" * 100_000 + mit) == licenses.digest(mit)
    assert licenses.digest(mit + " word" * 1_000_000) != licenses.digest(mit + " word" * 999_999)


@pytest.mark.parametrize("name, title", [
    ("MIT", "MIT License"), ("MIT", "The MIT License (MIT)"), ("ISC", "ISC License"), ("ISC", "The ISC License"), ("Zlib", "zlib License"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD-3-Clause", "The 3-Clause BSD License")])
def test_titles_and_holders_do_not_matter(spark, name, title):
    # A made-up holder.
    text = f"{title}\n\nCopyright (c) 2020, Some One\nAll rights reserved.\n\n{licenses.KNOWN[name][0]}".replace("COPYRIGHT HOLDERS AND", "SOME ONE AND")
    docs = spark.createDataFrame([(1, text), (2, title)], "doc_id long, text string")
    assert sorted(map(tuple, licenses.scan(docs).collect())) == [(1, 0, name), (2, 0, None)]
