from __future__ import annotations

import re
from collections import Counter

import pytest

from starmart.llm import decontamination
from starmart.llm.decontamination import decontaminate, find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items, n=10):
    w, hit, found = words(text), set(), set()
    for item, body in items:
        b = words(body)
        k = min(n, len(b))
        grams = {tuple(b[i:i + k]) for i in range(len(b) - k + 1)} if k else set()
        for i in range(len(w) - k + 1) if k else ():
            if tuple(w[i:i + k]) in grams:
                hit.update(range(i, i + k))
                found.add("" if item is None else str(item))
    return len(w), len(hit), tuple(sorted(found)), bool(hit)


@pytest.fixture()
def items(odd_documents):
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    long = max((t for i, t in texts.items() if i is not None and i < 60), key=len)
    w = words(long)
    return [(1, " ".join(w[:10]).upper()), (2, ", ".join(w[5:30])), (10, "bala ceme"), (None, "Ünï"), (4, None), (5, "..."),
            (6, " ".join(w[50:59])), (6, "la la la"), (7, "not there at all")]


def test_equals_brute_force(spark, odd_documents, items, monkeypatch):
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    wanted = Counter((r.doc_id, *expected(r.text, items)) for r in odd_documents.collect())
    for block in (decontamination.BLOCK, 7):  # the second needs several broadcasts
        monkeypatch.setattr(decontamination, "BLOCK", block)
        got = find_contamination(odd_documents, benchmark).collect()
        assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in got) == wanted
        assert all(r.n_items == len(r["items"]) for r in got)


def test_contaminated_documents_go(spark, odd_documents, items):
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    kept = decontaminate(odd_documents, benchmark)
    assert kept.columns == odd_documents.columns
    wanted = Counter(r.doc_id for r in odd_documents.collect() if not expected(r.text, items)[3])
    assert Counter(r.doc_id for r in kept.collect()) == wanted


def test_missing_and_shared_keys(spark):
    passage = " ".join(f"word{i}" for i in range(12))
    docs = spark.createDataFrame([(None, f"See {passage}"), (None, "clean"), (7, passage), (7, "clean too"), (7, None)], "doc_id int, text string")
    kept = decontaminate(docs, spark.createDataFrame([(1, passage)], "item_id int, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(None, "clean"), (7, "clean too"), (7, None)])


def test_empty_tables(spark, odd_documents, no_documents):
    nothing = spark.createDataFrame([], "item_id int, text string")
    some = spark.createDataFrame([(1, "bala ceme")], "item_id int, text string")
    assert find_contamination(no_documents, some).count() == 0
    assert find_contamination(odd_documents, nothing).where("contaminated or n_items > 0").count() == 0
