from __future__ import annotations

import random
import re
from collections import Counter

import xxhash

from starmart.llm import simhash
from starmart.llm.components import connected_components
from starmart.llm.simhash import deduplicate, near_duplicates, near_links


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not w:
        return 0
    h = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def components(values, distance):
    """Brute force: the smallest index that each value reaches."""
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= distance and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_equals_brute_force(odd_documents):
    rows = [r for r in odd_documents.collect()]
    prints = [plain_fingerprint(r.text) for r in rows]
    root = components(prints, 3)
    least = {}
    for r, c in zip(rows, root):
        if r.doc_id is not None:
            least[c] = min(least.get(c, r.doc_id), r.doc_id)
    wanted = Counter((r.doc_id, f"{p:016x}", least.get(c)) for r, p, c in zip(rows, prints, root))
    assert Counter(map(tuple, near_duplicates(odd_documents).collect())) == wanted


def test_links_join_what_is_near_in_large_buckets(spark, monkeypatch):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(40)}
    for centre in list(values)[:4]:  # crowded balls around some of them
        values |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 6))) for _ in range(60)}
    values = sorted(v - (v >> 63 << 64) for v in values)
    monkeypatch.setattr(simhash, "TREE_SIZE", 25)
    links = near_links(spark.createDataFrame([(v,) for v in values], "fp bigint"), 3)
    got = {r.node: r.root for r in connected_components(links).collect()}
    root = components([v % (1 << 64) for v in values], 3)
    assert [got.get(v, v) for v in values] == [values[i] for i in root]


def test_one_document_of_each_group_stays(odd_documents):
    groups = {r.component_id for r in near_duplicates(odd_documents).collect()}
    kept = deduplicate(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)


def test_texts_decide_whatever_the_key(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    rows = [(1, one), (5, one), (5, two), (5, three), (None, two), (None, "alone without a key"), (None, "alone without a key")]
    kept = deduplicate(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, one), (5, two), (5, three), (None, "alone without a key")])


def test_long_chain_is_one_component(spark):
    links = spark.range(500).selectExpr("id as a", "id + 1 as b")
    assert {r.root for r in connected_components(links).collect()} == {0}


def test_empty_table(no_documents):
    assert near_duplicates(no_documents).count() == 0
