"""The toxicity network on invented texts and on documents it has not seen. Insults are made up."""

import numpy as np
from pyspark.sql import functions as F

from riskframe.llm import toxicity
from riskframe.llm.toxicity import best_cut, document_toxicity, score_toxicity

WORDS = ["stone", "river", "glass", "under", "walked", "seven", "green", "early", "paper", "night", "over", "sugar"]


def texts(n, seed):
    rng = np.random.default_rng(seed)
    for i in range(n):
        words = list(rng.choice(WORDS, 30))
        if i % 3 == 0:
            words[int(rng.integers(30))] = "blorg" + str(rng.choice(["ed", "ing", "s", ""]))
        yield " ".join(words), int(i % 3 == 0)


def test_odd_rows_and_columns(spark):
    known = [(i, t, "en", y) for i, (t, y) in enumerate(texts(400, 1))]
    labels = spark.createDataFrame([(i, y) for i, _, _, y in known] + [(None, 1), (3, None), (900, 1)], "doc_id long, toxic int")
    plain = "stone river " * 40_000
    odd = [(500, None), (501, ""), (502, " \t"), (503, plain), (504, plain + "Blorged! " + plain), (None, "blorgs"),
           (505, "under glass"), (505, "blorgish glass"), (506, "BLORG")]
    docs = spark.createDataFrame([r[:3] for r in known] + [(i, t, None) for i, t in odd], "doc_id long, text string, lang string")
    got = score_toxicity(docs.withColumn("Score", F.lit("kept")), labels, docs)
    assert got.columns == ["doc_id", "text", "lang", "Score", "score_", "predicted"]
    rows = got.collect()
    assert len(rows) == len(known) + len(odd) and all(0 <= r.score_ <= 1 and r.predicted == (r.score_ >= 0.3) for r in rows)
    for r in rows:
        assert r.predicted == ("blorg" in (r.text or "").lower()), r.text and r.text[:80]
    assert len({r.score_ for r in rows if not (r.text or "").strip()}) == 1


def test_every_labelled_text_teaches(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TEXTS_A_TASK", 100)
    # "snarf", made up, is only in toxic texts of 20,000 characters among many short texts.
    known = [(i, t, y) for i, (t, y) in enumerate(texts(600, 2))] + [(600 + i, "stone river glass " * 1200 + "snarf", 1) for i in range(12)]
    docs = spark.createDataFrame([(i, t, "en") for i, t, _ in known], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, y) for i, _, y in known], "doc_id long, toxic int")
    new = spark.createDataFrame([(1, "paper snarf night"), (2, "paper blorg night"), (3, "paper over night")], "doc_id long, text string")
    got = score_toxicity(docs.select("doc_id", "text").union(new.withColumn("doc_id", F.col("doc_id") + 10_000)), labels, docs)
    assert {r.doc_id: r.predicted for r in got.where("doc_id > 10000").collect()} == {10_001: 1, 10_002: 1, 10_003: 0}


def test_small_partitions_learn_together(spark, monkeypatch):
    tasks, merged = [], toxicity._merged

    def counted(lessons, *args, **kwargs):
        tasks.append(lessons.rdd.getNumPartitions())
        return merged(lessons, *args, **kwargs)

    monkeypatch.setattr(toxicity, "_merged", counted)
    known = [(i, t, y, "en") for i, (t, y) in enumerate(texts(300, 3))]
    assert toxicity._fit(spark.createDataFrame(known, "id long, text string, label int, lang string").repartition(40))
    assert set(tasks) == {1}


def test_languages_and_scores_share_a_pass(spark):
    known = [(i, t, y, "en") for i, (t, y) in enumerate(texts(300, 4))]
    docs = spark.createDataFrame(known, "doc_id long, text string, toxic int, lang string")
    plan = score_toxicity(docs.select("doc_id", "text"), docs, docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "one text", "en"), (2, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for some, marks in ((docs, labels), (docs, labels.limit(0)), (docs.limit(0), labels)):
        got = score_toxicity(some, marks, some)
        assert {(r.score, r.predicted) for r in got.collect()} <= {(0.0, 0)} and got.count() == some.count()


def test_cut_between_labels():
    assert best_cut(np.array([0.0, 1.0, 5.0, 6.0]), np.array([0, 0, 1, 1])) == 3.0
    assert best_cut(np.array([2.0, 2.0, 4.0]), np.array([0, 1, 1])) == 3.0


def test_held_out_documents(spark, sf_dir):
    # The smaller tables have too few examples per language to learn from.
    folder = sf_dir.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").where("toxic is not null").collect()
    found = [r.predicted for r in got if r.toxic == 1]
    wrong = [r.predicted for r in got if r.toxic == 0]
    assert len(found) > 50 and np.mean(found) >= 0.85 and np.mean(wrong) <= 0.05
