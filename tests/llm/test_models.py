"""Classifiers by held-out accuracy, and vector search against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowtally.llm import neighbours
from flowtally.llm.labelled import fetch_texts, fold
from flowtally.llm.language import identify_languages, train_languages
from flowtally.llm.neighbours import nearest
from flowtally.llm.quality import score_quality, train_quality
from flowtally.llm.toxicity import score_toxicity, train_toxicity, without_toxic


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return tuple(spark.read.parquet(f"{sf001}/{name}.parquet").cache() for name in ("documents", "labels"))


@pytest.fixture(scope="module")
def odd_rows(spark):
    rows = [(1, None, None, 1.0), (2, "", None, 1.0), (3, "12 %% 34", None, 1.0), (3, "12 %% 34", None, 1.0), (4, "word " * 50_000, None, 1.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")


def test_languages(tables, odd_rows):
    docs, _ = tables
    model = train_languages(docs)
    found = identify_languages(docs, model).join(docs.select("doc_id", "lang"), "doc_id")
    held_out = found.where(fold(F.col("doc_id"), 3) == 1)
    assert held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(odd_rows, model).collect()}
    assert odd[1] == odd[2] == odd[3] == ("und", 0.0) and odd[4][0] in model.languages
    untrained = train_languages(docs.limit(0))
    assert {r["lang_pred"] for r in identify_languages(odd_rows, untrained).collect()} == {"und"}


def accuracy(scored, labels, label, held_out):
    right = (F.col("score") >= 0.5).cast("int") == F.col(label)
    return scored.join(labels, "doc_id").where(held_out).agg(F.avg(right.cast("int"))).first()[0]


def test_quality(tables, odd_rows):
    docs, labels = tables
    model = train_quality(docs, labels)
    assert accuracy(score_quality(docs, model), labels, "quality", fold(F.col("doc_id"), 3) == 1) > 0.93
    scores = [r["score"] for r in score_quality(odd_rows, model).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert score_quality(odd_rows, train_quality(docs, labels.limit(0))).count() == 5


def test_toxicity(tables, odd_rows):
    docs, labels = tables
    model = train_toxicity(docs, labels)
    assert accuracy(score_toxicity(docs, model), labels, "toxic", fold(F.col("doc_id"), 5) == 0) > 0.93
    assert without_toxic(odd_rows, model).count() == 5 and without_toxic(odd_rows, model).columns == odd_rows.columns
    assert without_toxic(odd_rows, train_toxicity(docs, labels.limit(0))).count() == 5


def test_nearest_vectors(spark):
    rng = np.random.default_rng(8)
    points = rng.standard_normal((3000, 16))
    points[100:140] = points[99]  # copies: ties go to smaller ids
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    rows += [(5000, None, "x"), (5001, [0.0] * 16, "x"), (5002, [float("nan")] * 16, "x"), (5003, [1.0, None] * 8, "x"), (5004, [1.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    got: dict[int, list[int]] = {}
    for r in nearest(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        cosine = (unit @ unit[q]).round(12)
        cosine[q] = -2
        hits += len(set(np.lexsort((np.arange(3000), -cosine))[:5].tolist()) & set(got[q]))
    assert set(got) == set(range(0, 3000, 50)) and hits >= 0.9 * 5 * 60
    assert got[100] == [99, 101, 102, 103, 104]
    few = table.where("vec_id < 3")
    assert nearest(few, few.where("vec_id = 0")).count() == 2 and nearest(table.limit(0), table.limit(0)).count() == 0


def test_search_in_many_blocks_and_parts(spark, monkeypatch):
    points = np.random.default_rng(9).standard_normal((400, 8))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")

    def found():
        rows = nearest(table, table.where("vec_id % 10 = 0"), k=3, breadth=100).collect()
        return sorted((r["query_id"], r["rank"], r["vec_id"]) for r in rows)

    whole = found()
    monkeypatch.setattr(neighbours, "ROWS_IN_BLOCK", 70)
    monkeypatch.setattr(neighbours, "QUERIES_IN_PART", 15)
    assert found() == whole and len(whole) == 120


def test_training_texts_are_bounded(spark):
    rows = [(1, "a" * 900), (2, "b" * 90), (3, None), (4, "c" * 5), (5, "not asked for")] + [(6, f"copy {i}") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ids = spark.createDataFrame([(i, 1.0) for i in (1, 2, 3, 4)], "doc_id long, quality double")
    assert fetch_texts(docs, ids)["text"].tolist() == ["a" * 900, "b" * 90, "", "c" * 5]
    assert fetch_texts(docs, ids, most_bytes=100)["text"].tolist() == ["b" * 90, "", "c" * 5]
    assert len(fetch_texts(docs, spark.createDataFrame([(6,)], "doc_id long"))) == 1
