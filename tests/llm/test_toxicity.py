from __future__ import annotations

import random

from capscope.llm import queries, toxicity
from capscope.llm.toxicity import Model

# Made-up insults in made-up sentences.
INSULTS = Model({"grobnik": 4.0, "flurb*": 4.0})


def test_clauses_are_read_by_the_grammar():
    plain = INSULTS.evidence("what a grobnik")
    assert plain == 4.0 and INSULTS.evidence("such flurbish talk") == 4.0
    assert INSULTS.evidence("you grobnik") > plain > INSULTS.evidence("not a grobnik") > 0
    assert INSULTS.evidence("they said, grobnik") == plain > INSULTS.evidence("it said grobnik")
    assert INSULTS.evidence("i will hurt you") > 0 == INSULTS.evidence("you and they will come") == INSULTS.evidence("it can hurt")
    assert INSULTS.evidence("nothing. here") == INSULTS.evidence("") == INSULTS.evidence(None) == 0


def test_harm_counts_only_when_aimed_at_a_person():
    # Made-up long clean text with harmless uses of harm words.
    clean = "The delay will hurt sales. Rain will destroy the crops, and frost will kill weeds. You should beat two eggs. " * 40
    assert INSULTS.evidence(clean) == 0 and INSULTS.score(clean) == INSULTS.score("")
    for threat in ("i will hurt you", "ich werde dich umbringen", "je vais te tuer", "te voy a matar"):
        assert INSULTS.evidence(threat) > 0, threat
    assert INSULTS.evidence("i will hurt you") > INSULTS.evidence("i will not hurt you") > 0


def test_the_weight_of_threats_is_learned(spark):
    # Made-up documents in which threats are as common in clean texts as in toxic ones.
    rows = [(i, f"w{i} x{i} y{i} z{i} they beat them", int(i % 4 == 0)) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic")).threat < 0.5


def test_scores_of_odd_texts_are_probabilities():
    for text in (None, "", "\x00", "grobnik " * 50_000, "😀" * 9):
        assert 0 <= INSULTS.score(text) <= 1
    assert INSULTS.score("grobnik " * 9) > 0.9 > 0.1 > INSULTS.score("")


def made_up_corpus(n: int) -> list[tuple]:
    pick = random.Random(n)
    words = ["".join(pick.choices("aeioumnrst", k=5)) for _ in range(800)]
    rows = []
    for i in range(n):
        text, toxic = pick.choices(words, k=pick.randrange(20, 120)), int(i % 6 == 0)
        for _ in range(3 * toxic):
            text.insert(pick.randrange(len(text)), pick.choice(["grobnik", "zwerpel", "flurbish", "flurbness", "flurbo"]))
        rows.append((i, " ".join(text), toxic))
    return rows


def test_learned_insults_separate_held_out_documents(spark):
    rows = made_up_corpus(900) + [(5000, None, 0), (None, "grobnik", 1), (5001, "", None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, toxic int, sketch int")
    learn = docs.where("doc_id % 5 > 0 or doc_id is null").select("doc_id", "toxic")
    model = toxicity.fit(docs.drop("toxic"), learn.union(learn))
    assert {"grobnik", "zwerpel"} <= set(model.insults) and len(model.insults) < 12
    wrong = sum((model.score(t) >= 0.3) != bool(y) for i, t, y in rows[:900] if i % 5 == 0)
    assert wrong <= 6
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and 740 < kept.count() < 760


def test_without_examples_or_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert toxicity.fit(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int")).insults == {}
    assert toxicity.fit(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int")).insults == {}
    assert toxicity.drop_toxic(docs.limit(0), INSULTS).count() == 0


def test_most_toxic_documents_are_found_and_clean_ones_left(spark, sf001):
    scores = queries.toxicity_scores(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held = scores.where("held_out").join(labels, "doc_id").groupBy("toxic").agg({"predicted": "avg"}).collect()
    share = dict(map(tuple, held))
    assert share[1] > 0.5 and share[0] < 0.05
