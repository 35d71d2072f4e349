from __future__ import annotations

import random
import re
import string

from starmart.llm.secrets import find_secrets, redact_secrets

PATTERNS = [  # kind, pattern, group that is measured, its least length
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]


def rows():
    """Made-up credentials in made-up texts; none of them opens anything."""
    rng = random.Random(3)
    key = lambda n, a=string.ascii_letters + string.digits: "".join(rng.choice(a) for _ in range(n))
    texts = [f"é  password = '{key(8)}' and token:{key(5)} x", 'token=token"="abcdefgh', "API_KEY=abc api-key=abcdefg apikey: a.b=c/d",
             "AKIA" + key(16, string.ascii_uppercase) + " AKIA" + key(15, string.ascii_uppercase), key(64, "0123456789abcdef") + "日本" + key(23, "0123456789abcdef"),
             "the first chapter of a-long-file-name-with-many-parts-2024 and some_other_identifier_name_v2", "/usr/share/Documentation/Guides/Part2/index", "x" * 30_000,
             "", None, f"lead {key(40)} tail"]
    texts += [f"word{i} {key(40)} the-number-{i}-of-a-long-list-of-items" for i in range(200)]
    return [(i, t) for i, t in enumerate(texts)] + [(None, texts[0]), (0, texts[0])]


def test_known_forms_equal_a_plain_search(spark):
    for r in find_secrets(spark.createDataFrame(rows(), "doc_id bigint, text string")).join(
            spark.createDataFrame(rows(), "doc_id bigint, text string").dropDuplicates(["doc_id"]), "doc_id").collect():
        wanted = [(m.start(), k, m.end(), kind) for k, (kind, p, group, least) in enumerate(PATTERNS)
                  for m in p.finditer(r.text or "") if len(m[group]) >= least]
        assert [tuple(x) for x in r.secrets if x.kind != "random"] == sorted(wanted)


def test_random_keys_are_told_from_long_names(spark):
    found = find_secrets(spark.createDataFrame(rows(), "doc_id bigint, text string").where("doc_id >= 11")).collect()
    starts = [{x.start for x in r.secrets if x.kind == "random"} for r in found]
    keys = sum(any(s < 10 for s in x) for x in starts)
    names = sum(any(s > 40 for s in x) for x in starts)
    assert keys > 170 and names < 20


def test_redaction_removes_secrets_only(spark):
    docs = spark.createDataFrame(rows(), "doc_id bigint, text string")
    clean = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert clean[1] == 'token=token"="abcdefgh' or "[secret]" in clean[1]
    assert clean[0].startswith("é  [secret]' and token:") and clean[7] == "x" * 30_000 and clean[9] is None
    assert redact_secrets(docs).columns == docs.columns


def test_many_secrets_in_one_text(spark):
    """Made-up keys, more than one stretch of them, some inside an assignment and some at the very end."""
    rng = random.Random(4)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(32))
    parts = [(f"é{i} ", ("token=" if i % 7 == 0 else "") + key()) for i in range(1500)]
    docs = spark.createDataFrame([(1, "".join(a + b for a, b in parts))], "doc_id bigint, text string")
    assert redact_secrets(docs).first().text == "".join(a + "[secret]" for a, _ in parts)
    found = find_secrets(docs).first().secrets
    assert len(found) == 1500 + 1500 // 7 + 1 and {x.kind for x in found} == {"assign", "hex"}


def test_empty_table(no_documents):
    assert find_secrets(no_documents).count() == 0
