import os
import random

from pyspark.sql import functions as F

from hopwatch.llm import pipeline
from hopwatch.llm import quality
from hopwatch.llm.quality import fit_for_training, score_quality


def test_held_out_accuracy(spark, documents):
    draw = random.Random(8)
    words, insults = [f"w{k}" for k in range(3000)], ["dunce", "oaf", "lout", "cad"]
    texts, good = [], []
    for k in range(900):
        text = draw.choices(words, k=draw.randrange(40, 300))
        if k % 5 == 0:
            text[::15] = draw.choices(insults, k=len(text[::15]))
        elif k % 5 == 1:
            text = [w.upper() + "!!" for w in text[:20]] * 5
        texts.append(" ".join(text))
        good.append(float(k % 5 > 1))
    docs = documents(texts)
    labels = spark.createDataFrame([(k, good[k]) for k in range(600)], "doc_id long, label double")
    rows = score_quality(docs, labels).filter("doc_id >= 600").collect()
    right = [r["accepted"] == bool(good[r["doc_id"]]) for r in rows]
    assert len(rows) == 300 and sum(right) >= 285


def test_each_view_teaches_the_other(spark, documents, monkeypatch):
    """Words tell insults, sources tell spam: each view learns from the other what it can't see in few labels."""
    draw = random.Random(4)
    words = [f"w{k}" for k in range(800)]
    texts, sources, good = [], [], []
    for k in range(1200):
        bad = k % 3 == 0
        text = draw.choices(words, k=60)
        if bad:
            text[::6] = draw.choices(["dunce", "oaf", "lout", "cad"], k=len(text[::6]))
        texts.append(" ".join(text))
        sources.append(draw.choice(["spam", "junk"] if bad else ["press", "books"]))
        good.append(float(not bad))
    labels = spark.createDataFrame([(k, good[k]) for k in range(300)], "doc_id long, label double")
    taught, plain = [], quality._lessons

    def watched(*args):
        lessons = plain(*args)
        taught.append({view: {(r.label, r.n) for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
                       for view, rows in lessons.items()})
        return lessons
    monkeypatch.setattr(quality, "_lessons", watched)
    rows = score_quality(documents(texts, sources), labels).filter("doc_id >= 300").collect()
    assert len(taught) == quality.ROUNDS
    for lessons in taught:
        assert all({label for label, _ in lessons[view]} == {0.0, 1.0} for view in quality.VIEWS)
    # Every unlabelled document can be a lesson.
    assert sum(n for _, n in taught[-1][quality.VIEWS[0]]) > 600
    right = sum(r["accepted"] == bool(good[r["doc_id"]]) for r in rows)
    monkeypatch.setattr(quality, "ROUNDS", 0)
    alone = score_quality(documents(texts, sources), labels).filter("doc_id >= 300").collect()
    assert right >= sum(r["accepted"] == bool(good[r["doc_id"]]) for r in alone) - 5


def test_without_labels_and_odd_rows(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = documents(["a text", None, ""]).withColumn("lang", F.lit(None).cast("string"))
    rows = score_quality(docs.withColumn("score", F.lit("old")), fit_for_training(labels)).collect()
    assert [(r["score"], r["accepted"]) for r in rows] == [(None, True)] * 3


def test_labels_need_both_marks(spark):
    rows = [(1, 1, 0), (2, 1, 1), (3, 0, 0), (4, 1, None), (5, None, 0)]
    labels = fit_for_training(spark.createDataFrame(rows, "doc_id long, quality int, toxic int"))
    assert {r["doc_id"]: r["label"] for r in labels.collect()} == {1: 1.0, 2: 0.0, 3: 0.0, 4: 1.0, 5: None}


def test_whole_pipeline(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    before = docs
    for name, stage in pipeline.STAGES:
        after = stage(spark, docs, small_dir).persist()
        assert after.columns[:len(docs.columns)] == docs.columns, name
        assert after.select("doc_id").distinct().join(docs, "doc_id", "left_anti").count() == 0, name
        docs = after
    copies = docs.groupBy("doc_id").agg(F.count("*").alias("n"), F.max("copy").alias("last"))
    assert 0 < docs.count() and copies.filter("n > 2 or n <> last").count() == 0
    assert docs.select("doc_id").distinct().count() < before.count()
