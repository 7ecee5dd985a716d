from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from capscope.llm import mixing


def test_raking_meets_every_marginal(spark):
    pick = random.Random(2)
    cells = [(s, g, t, pick.randrange(5_000, 50_000)) for s in "abc" for g in ("en", "de") for t in ("x", "y")]
    table = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    shares = {"source": {"a": .2, "b": .3, "c": .5}, "lang": {"en": .5, "de": .5}, "topic": {"x": .6, "y": .4}}
    targets = {d: spark.createDataFrame(list(v.items()), f"{d} string, share double") for d, v in shares.items()}
    got = mixing.rake(table, targets, keep=0.2, sweeps=40, tolerance=1e-6).join(table, ["source", "lang", "topic"]).toPandas()
    got["given"] = got.probability * got.tokens
    assert got.probability.between(0, 1).all()
    for d, want in shares.items():
        share = got.groupby(d).given.sum() / (0.2 * got.tokens.sum())
        assert np.allclose([share[k] for k in want], list(want.values()), atol=1e-3)


def test_scarce_values_give_all_they_have(spark):
    table = spark.createDataFrame([("a", "en", "x", 10), ("b", "en", "x", 990)], "source string, lang string, topic string, tokens long")
    half = {"source": spark.createDataFrame([("a", .5), ("b", .5)], "source string, share double")}
    with pytest.warns(mixing.UnmetTargetWarning, match="source 'a' has 4%$"):
        got = {r.source: r.probability for r in mixing.rake(table, half, keep=0.5).collect()}
    assert got["a"] == 1.0 and abs(got["b"] - 250 / 990) < 1e-6


def made_up_docs(spark):
    pick = random.Random(4)
    rows = [(i, "word " * pick.randrange(1, 90), pick.choice(["big"] * 8 + ["small", None, ""]), pick.choice(["en", "de"]), 1.0)
            for i in range(3000)] + [(None, None, None, None, None), (7, "", "big", "en", 0.0), (7, "", "big", "en", 0.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, probability double")


def test_plan_and_sample_agree(spark):
    docs = made_up_docs(spark)
    plan = mixing.sampling_plan(docs).toPandas()
    kept = mixing.sample(docs)
    assert len(plan) == docs.count() and kept.columns == docs.columns
    assert sorted(plan.doc_id[plan.sampled].dropna()) == sorted(r.doc_id for r in kept.collect() if r.doc_id is not None)
    share = plan.groupby("source").apply(lambda g: (g.tokens * g.sampled).sum() / g.tokens.sum(), include_groups=False)
    assert share["small"] > share["big"]
    assert mixing.sample(docs.limit(0)).count() == 0 == mixing.sampling_plan(docs.limit(0)).count()


def test_no_python_runs_in_the_plan(spark):
    plan = mixing.sample(made_up_docs(spark))._jdf.queryExecution().toString()
    assert "Python" not in plan.replace("PythonRDD", "") and "Arrow" not in plan


def test_topics(spark):
    df = spark.createDataFrame([("Released under the MIT License.",), ("me@x.org",), ("plain",), (None,)], "text string")
    assert [r[0] for r in df.select(mixing.topic_of(F.col("text"))).collect()] == ["licensing", "contact", "general", "general"]
