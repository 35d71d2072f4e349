from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from starmart.llm.substrings import remove_repeats


def expected(rows, window):
    """Brute force over all windows of all documents."""
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in split:
        for s in range(len(w) - window + 1) if i is not None else ():
            gram = tuple(w[s:s + window])
            first[gram] = min(first.get(gram, i), i)
    out = Counter()
    for i, w in split:
        gone = set()
        for s in range(len(w) - window + 1) if i is not None else ():
            if first[tuple(w[s:s + window])] < i:
                gone.update(range(s, s + window))
        out[i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    return out


def test_equals_brute_force(odd_documents):
    wanted = expected([(r.doc_id, r.text) for r in odd_documents.collect()], 50)
    assert sum(n * k[2] for k, n in wanted.items()) > 500
    assert Counter(map(tuple, remove_repeats(odd_documents).collect())) == wanted


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_shared_by_many_documents(spark, seed):
    rng = random.Random(seed)
    passages = [[f"p{i}w{rng.randrange(9)}" for _ in range(rng.choice([49, 50, 51, 70]))] for i in range(4)]
    rows = []
    for i in rng.sample(range(1000), 150):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([0, 30, 90]))]
        for p in rng.sample(passages, rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = p
        rows.append((i, " ".join(words)))
    got = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(6))
    assert Counter(map(tuple, got.collect())) == expected(rows, 50)


def test_empty_table(no_documents):
    assert remove_repeats(no_documents).count() == 0
