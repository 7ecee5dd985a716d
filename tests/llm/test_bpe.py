from __future__ import annotations

import hashlib
import random

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from capscope.llm import bpe


def encoding():
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.load_ranks(), special_tokens={})


def odd_texts() -> list[str | None]:
    pick = random.Random(5)
    marks = "abc déß \t\n\x0b\x1c  　'sll12½٣漢字🙂‍.,!?_-<|endoftext|>"
    return [None, "", " ", "\n\n  x", "a" * 5000, "ab" * 700 + " " * 300 + "z", "<|endoftext|>",
            *("".join(pick.choices(marks, k=pick.randrange(1, 400))) for _ in range(300))]


def test_round_trip_equals_the_reference_encoder(spark):
    texts, enc = odd_texts(), encoding()
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, texts[3], "clash")]
    got = bpe.round_trip(spark.createDataFrame(rows, "doc_id long, text string, ids string")).collect()
    assert len(got) == len(rows)
    for r in got:
        text = texts[r.doc_id] or ""
        ids = enc.encode_ordinary(text)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_both_folds_agree():
    ranks, pick = bpe.load_ranks(), random.Random(1)
    for _ in range(300):
        word = bytes(pick.choices(b"aabeinst\xc3\xa9", k=pick.randrange(2, bpe.SHORT_WORD)))
        assert bpe.fold_merges(word, ranks) == (bpe._fold_long(word, ranks) if word not in ranks else [word])


def test_columns_encode_and_decode(spark):
    docs = spark.createDataFrame([("tide and time",), (None,)], "text string").withColumn("ids", bpe.encode(spark, F.col("text")))
    assert [bytes(r[0]) for r in docs.select(bpe.decode(spark, F.col("ids"))).collect()] == [b"tide and time", b""]


def test_no_rows(spark):
    assert bpe.round_trip(spark.createDataFrame([], "doc_id long, text string")).collect() == []
