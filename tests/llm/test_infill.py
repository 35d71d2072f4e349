from __future__ import annotations

from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

from starmart.llm import infill
from starmart.llm.infill import fill_in_middle, restored


def expected(key, text):
    """The same rule, written with slices over code points."""
    text, digest = text or "", sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return key, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return key, n, "spm", a, b - a, "<S>" + text[b:] + "<P>" + text[:a] + "<M>" + text[a:b]
    return key, n, "psm", a, b - a, "<P>" + text[:a] + "<S>" + text[b:] + "<M>" + text[a:b]


def test_equals_slices_and_restores(spark, odd_documents):
    marked = [(2000 + i, t) for i, t in enumerate(["a <P> b", "x<", "<S", "S>", "<<M>>", "é\r\n\U0001f600", "<", "P>"] * 6)]
    docs = odd_documents.select("doc_id", "text", F.lit(1).alias("n"), "size").union(
        spark.createDataFrame([(*r, 1, "x") for r in marked], "doc_id bigint, text string, n int, size string"))
    made = fill_in_middle(docs).select("*", restored(F.col("output"), F.col("form")).alias("back")).collect()
    given = [(r.doc_id, r.text) for r in docs.collect()]
    assert Counter(tuple(r)[:6] for r in made) == Counter(expected(*r) for r in given)
    assert Counter((r.doc_id, r.back) for r in made) == Counter((k, t or "") for k, t in given)
    assert {r.form for r in made} == {"plain", "psm", "spm"}


def test_long_texts_are_matched_in_stretches(monkeypatch):
    monkeypatch.setattr(infill, "STRETCH", 7)
    for n in (0, 1, 6, 7, 8, 14, 30):
        assert infill.unit_ends("é\n" * n).tolist() == list(range(1, 2 * n + 1))


def test_empty_table(no_documents):
    assert fill_in_middle(no_documents).count() == 0
