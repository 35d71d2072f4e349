"""Small made-up document tables for the text operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, items int, fp string"


def document_rows(count: int = 60, seed: int = 5) -> list[tuple]:
    """Random texts with copies, near copies and odd rows."""
    rng = random.Random(seed)
    vocabulary = [a + b for a in "ba ce di fo gu ka".split() for b in "la me ni po ru sé".split()]
    rows: list[tuple] = []
    for i in range(count):
        words = rng.choices(vocabulary, k=rng.choice([1, 2, 5, 80, 200, 400]))
        if i % 5 == 4:
            words = (rows[rng.randrange(i)][1] or "").split()
            if i % 2 and words:
                words[rng.randrange(len(words))] = "Changed"
        rows.append((i, rng.choice([" ", "  ", "\n"]).join(words)))
    rows += [(900, None), (901, ""), (902, " \t\n"), (903, "x" * 70_000), (904, "la " * 30_000), (905, "Ünï 日本   <|endoftext|> b"),
             (None, rows[3][1]), (None, None), rows[3], rows[3], (906, " lead"), (907, "trail \n ")]
    return rows


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with nulls, empty and very long texts, repeated rows, and columns named like results."""
    rows = [(i, t, "en", None, None, "clash", 1, "clash") for i, t in document_rows()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
