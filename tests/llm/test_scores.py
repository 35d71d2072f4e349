"""Toxicity scores and importance resampling, on made-up texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm.resampling import BUCKETS, resample
from starmart.llm.toxicity import _fit, score_toxicity, toxic_documents, train
from starmart.llm.wordhash import LETTERS, words_of


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(6)
    plain = [a + b for a in "ba ce di fo gu ka lo mi".split() for b in "la me ni po ru sa te".split()]
    rows = []
    for i in range(900):
        words = rng.choices(plain, k=rng.randrange(5, 80))
        if toxic := int(i % 5 == 0):
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["Grumbag", "zonkhead", "zonkfoot", "zonkears"]) + rng.choice(["", "!", ","]))
        rows.append((i, " ".join(words), toxic, i % 2))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, quality int")


def test_toxic_words_are_tagged(spark, labelled, odd_documents):
    tagger = train(labelled.where("doc_id < 600"), labelled)
    for r in score_toxicity(labelled.where("doc_id >= 600"), tagger).join(labelled, "doc_id").collect():
        assert (r.score >= 0.3) == bool(r.toxic)
        spans = [r.text.encode()[s.start:s.end].decode().lower() for s in r.toxic_spans]
        assert len(spans) == 3 * r.toxic and all(s.startswith(("zonk", "grumbag")) for s in spans)
    odd = score_toxicity(odd_documents, tagger)
    assert odd.count() == odd_documents.count() and odd.where("score is null or score > 0.3").count() == 0


def test_all_sampled_texts_are_learnt_from():
    texts = pa.array(["zonkhead and more " * 200, "grumbag and more " * 80_000], pa.large_string())
    features = np.unique(np.concatenate([w.hashes for w in words_of(pa.array(["zonkhead grumbag"], pa.large_string()), LETTERS)]))
    weights, _, _ = _fit(texts, np.ones(2), features)
    assert len(weights) == 2 and (weights > 1).all()


def test_without_examples_nothing_is_toxic(spark, labelled, no_documents):
    for few in (labelled.where("toxic = 0"), labelled.limit(0)):
        assert score_toxicity(labelled, train(few, few)).where("score >= 0.3").count() == 0
    assert score_toxicity(no_documents, train(no_documents, labelled)).count() == 0


def test_repeated_rows_and_labels_teach_nothing_new(labelled, odd_documents):
    known = labelled.where("doc_id < 600")
    wanted = train(known, labelled)
    twice = train(known.unionByName(known), labelled.unionByName(labelled).unionByName(
        labelled.where("doc_id % 5 = 1").selectExpr("doc_id", "text", "cast(null as int) toxic", "quality")))
    assert (wanted.features == twice.features).all() and (wanted.weights == twice.weights).all()
    assert len(train(odd_documents, labelled.limit(0)).features) == 0


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = toxic_documents(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right = rows.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.97


def test_resampling_prefers_the_target(spark, labelled, odd_documents, no_documents):
    drawn = resample(labelled, labelled.where("toxic = 1"), 0.2).join(labelled, "doc_id").collect()
    assert sum(r.selected for r in drawn) == 180 and sorted(r["rank"] for r in drawn) == list(range(1, 901))
    assert sum(r.selected and r.toxic for r in drawn) > 100
    assert resample(odd_documents, no_documents).count() == odd_documents.count()
    assert resample(no_documents, no_documents).count() == 0


def test_importance_equals_a_plain_count(spark):
    rows = [(1, "Good words, good"), (2, "bad Words"), (3, None), (4, "good"), (4, "good"), (None, "bad bad")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    good = spark.createDataFrame([(1, "x"), (4, "x"), (4, "x"), (None, "x"), (77, "x")], "doc_id bigint, text string")

    def grams(text):
        words = re.findall("[a-z]+", (text or "").lower())
        return words + list(zip(words, words[1:]))

    target = Counter(g for i, t in rows if i in (1, 4) for g in grams(t))
    every = Counter(g for _, t in rows for g in grams(t))
    ratio = {g: math.log((target[g] + 1) / (target.total() + BUCKETS)) - math.log((every[g] + 1) / (every.total() + BUCKETS)) for g in every}
    wanted = sorted((i or 0, round(sum(map(ratio.get, grams(t))) / max(1, len(grams(t))), 9)) for i, t in rows)
    assert sorted((r.doc_id or 0, round(r.log_ratio, 9)) for r in resample(docs, good).collect()) == wanted


def test_target_documents_are_bounded(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 2 = 0, 'even', 'odd') as text")
    few, many = (resample(docs, docs.where("doc_id % 2 = 0"), target_docs=n).groupBy("doc_id").agg(
        F.first("log_ratio").alias("r")).where("doc_id = 0").first().r for n in (10, 5000))
    assert few < many
