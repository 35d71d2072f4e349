from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from starmart.llm import topk
from starmart.llm.topk import top_k


@pytest.mark.parametrize("block", [16_384, 60])
def test_equals_brute_force(spark, monkeypatch, block):
    rng = random.Random(4)
    monkeypatch.setattr(topk, "VECTORS", block)
    monkeypatch.setattr(topk, "QUERIES", block // 4)
    vectors = [[rng.gauss(c, 0.1) for c in (0.1, -0.1, 0.2, 0, 0)] for _ in range(300)]
    rows = [*enumerate(vectors), (300, vectors[3]), (301, None), (302, [1.0, None, 1.0, 1.0, 1.0]), (303, [math.nan] * 5), (304, [math.inf] * 5),
            (305, []), (306, [1.0, 2.0]), (None, vectors[0]), (20, vectors[20]), (20, vectors[7]), (9, vectors[30])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("score", F.lit("clash"))
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if i is not None and (i < 301 or i == 306)]
    wanted = []
    for n, (q, asked) in enumerate(whole):
        if q % 20 == 0:
            best = sorted((-sum(a * b for a, b in zip(asked, v)), i) for m, (i, v) in enumerate(whole) if m != n and len(v) == len(asked))
            wanted += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best[:7])]
    assert sorted(map(tuple, top_k(frame, F.col("vec_id") % 20 == 0, 7).collect())) == sorted(wanted)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [2.0])], "vec_id bigint, embedding array<float>")
    assert [tuple(r) for r in top_k(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 1, 8192), (0, 2, 2, 8192)]
    assert top_k(few.where("vec_id > 5"), F.lit(True)).count() == 0
