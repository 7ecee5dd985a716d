from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents() -> tuple[list[tuple], list[tuple]]:
    """Clean texts, copies of them and labelled texts with made-up insults."""
    pick = random.Random(9)
    words = ["".join(pick.choices("abdeilmnorstu", k=7)) for _ in range(300)]
    text = lambda n=40: " ".join(pick.choices(words, k=n))
    rows = [(i, text(), pick.choice(["en", "de", None]), pick.choice(["web", "books"]), 1) for i in range(200)]
    rows += [(300 + i, f"{text(8)} you are a gromblfitz {text(8)}", "en", "web", 1) for i in range(60)]
    labels = [(i, 1, 0) for i in range(100)] + [(300 + i, 0, 1) for i in range(40)]
    rows += [(400 + i, rows[i][1], "en", "web", 1) for i in range(20)] + [rows[5], rows[6]]
    odd = [(7, "a different text under an id in use", "en", "web", 1), (None, "without an id", None, None, None), (None, "without an id", None, None, None),
           (500, None, None, None, None), (501, "", "", "", 0), (502, "x " * 20_000, "en", "web", 40_000)]
    return rows + odd, labels


def save(spark, folder, rows, labels) -> str:
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_acts_on_what_the_last_one_kept(spark, tmp_path):
    rows, labels = made_up_documents()
    root = save(spark, tmp_path, rows, labels)
    docs, kept = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.store(stage(spark, docs, root), "stage")
        assert docs.columns == [c.split()[0] for c in DOCUMENTS.split(", ")]
        kept[name] = [tuple(r) for r in docs.collect()]
    clean = [r for r in rows if "gromblfitz" not in (r[1] or "")]
    assert sorted(map(str, kept["toxicity"])) == sorted(map(str, clean))
    texts = [r[1] or "" for r in kept["near duplicates"]]
    assert sorted(texts) == sorted({r[1] or "" for r in clean})
    assert set(kept["mixing"]) < set(kept["near duplicates"]) and len(kept["mixing"]) > 60


def test_whole_run_and_empty_tables(spark, tmp_path):
    rows, labels = made_up_documents()
    found = corpus_pipeline.run(spark, save(spark, tmp_path / "some", rows, labels)).collect()
    assert found and all(r.n_tokens >= 0 and len(r.ids_sha256) == 64 for r in found)
    assert corpus_pipeline.run(spark, save(spark, tmp_path / "none", [], [])).collect() == []
