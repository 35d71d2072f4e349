from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starmart.llm.chat import CONTROLS, escaping, format_conversations, read_back, summarised_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, part string"


def made_up_turns() -> list[tuple]:
    """Conversations made up for the test: control strings, odd roles, nulls, repeats and a long one."""
    rng = random.Random(8)
    bits = [*CONTROLS, "\\", "<", "|", "[", "\n", "é", "\U0001f600", "hello ", "<\\|eot_id|>", "[\\\\INST]"]
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "", "a\nb", "<s>"]), "".join(rng.choices(bits, k=rng.randrange(12))))
            for c in range(40) for t in range(rng.randrange(1, 9))]
    rows += [(50, 1, "assistant", None), (None, 0, "user", "no conversation"), (None, None, "assistant", "x")]
    rows += [rows[0], rows[0], (rows[0][0], rows[0][1], "user", "same turn")]
    return rows + [(60, t, "assistant" if t % 2 else "user", f"turn {t} " * 50) for t in range(400)]


def expected(rows):
    first = lambda x: (x is not None, x)  # nulls first
    out = {}
    for c, _, r, t in sorted(rows, key=lambda r: tuple(map(first, r))):
        turns, learnt = out.setdefault(c, ([], []))
        turns.append(f"{r or ''}\n{t or ''}\n")
        if r == "assistant":
            learnt.append(t or "")
    digest = lambda x: sha256("".join(x).encode()).hexdigest()
    return {(c, len(turns), digest(turns), len("".join(learnt)), digest(learnt)) for c, (turns, learnt) in out.items()}


@pytest.mark.parametrize("part", [1 << 20, 300])
def test_messages_come_back_whole(spark, part):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(6)
    formatted = format_conversations(turns, part_chars=part)
    got = read_back(formatted).collect()
    assert {tuple(r)[:5] for r in got} == expected(rows) and len(got) == len(expected(rows))
    sizes = dict(formatted.groupBy("conv_id").agg(F.sum(F.char_length("text"))).collect())
    assert {r.conv_id: r.formatted_chars for r in got} == sizes
    assert formatted.where("conv_id = 60").count() == 1 if part > 300 else formatted.where("conv_id = 60").count() > 100


def test_one_conversation_as_text(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi <s>"), (1, 1, "assistant", "Yes.")], "conv_id int, turn int, role string, text string")
    row = format_conversations(turns).first()
    assert row.text == ("<|begin_of_text|><|start_header_id|>user<|end_header_id|>\n\nHi <\\s><|eot_id|>"
                        "<|start_header_id|>assistant<|end_header_id|>\n\nYes.<|eot_id|>")
    assert [row.text[s.start:s.stop] for s in row.spans] == ["Yes."]


def test_escaping_is_reversible_and_leaves_no_control_string():
    escape, unescape = escaping()
    for bits in (["<", "\\", "s>", "/s>", "[", "INST]", "/"], [*CONTROLS, "\\"]):
        rng = random.Random(1)
        for _ in range(3000):
            text = "".join(rng.choices(bits, k=rng.randrange(9)))
            assert unescape(escape(text)) == text and not any(c in escape(text) for c in CONTROLS)
    with pytest.raises(ValueError):
        escaping(("<a<", "<"))


def test_empty_table(spark):
    assert summarised_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
