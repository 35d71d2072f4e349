from __future__ import annotations

import math
import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starmart.llm.clusters import cluster_vectors

LONGEST = (1 << 63) - 1


def expected(rows, k, rounds, width):
    """The same rounds with plain Python numbers."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: (sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        groups = [[v for (_, v), (_, n) in zip(kept, found) if n == c] for c in range(len(centres))]
        centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    found = assign()
    sums = Counter()
    for d, n in found:
        sums[n] += d
    fits = lambda x: x if x <= LONGEST else None
    return Counter((i, n, fits(d), fits(sums[n]), fits(sums.total()), sha256(",".join(map(str, centres[n])).encode()).hexdigest())
                   for (i, _), (d, n) in zip(kept, found))


@pytest.mark.parametrize("size", [1.0, 3000.0, 1e12])
def test_equals_plain_rounds(spark, size):
    rng = random.Random(3)
    rows = [(i, [size * rng.gauss(i % 4 / 5, 0.2) for _ in range(6)]) for i in range(300)]
    rows += [rows[0], rows[0], (5, rows[9][1]), (None, rows[7][1]), (900, None), (901, []), (902, [1.0] * 5), (903, [1.0] * 5 + [None]),
             (904, [math.nan] * 6), (905, [-math.inf] * 6)] + [(i, rows[3][1]) for i in range(1000, 1150)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("cluster", F.lit("clash"))
    got = cluster_vectors(frame.repartition(5), 9, 4, 6).collect()
    assert Counter(map(tuple, got)) == expected(rows, 9, 4, 6)


def test_few_or_no_vectors(spark):
    rows = [(1, [0.5, 1.0]), (2, [0.5, 1.0]), (3, [-2.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert Counter(map(tuple, cluster_vectors(frame, width=2).collect())) == expected(rows, 40, 5, 2)
    assert cluster_vectors(frame.where("vec_id > 5"), width=2).count() == 0
