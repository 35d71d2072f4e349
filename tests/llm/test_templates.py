from __future__ import annotations

import pytest

from starmart.llm.templates import Compiler, Output, TemplateError, compile_template, parse

TURNS = [{"role": "user", "text": "a"}, {"role": "assistant", "text": "b"}, {"role": "user", "text": ""}]


def render(source, **variables):
    return "".join(text for text, _ in compile_template(source, {"upper": str.upper, "trim": str.strip})(**variables))


@pytest.mark.parametrize("source, wanted", [
    ("plain {braces} 100%", "plain {braces} 100%"),
    ("{% for t in turns %}{{ loop.index }}{{ t.role }}:{{ t['text'] | upper }}{% if not loop.last %}, {% endif %}{% endfor %}",
     "0user:A, 1assistant:B, 2user:"),
    ("{% for t in turns %}{% if t.role == 'system' %}s{% elif t.text and loop.index % 2 == 1 %}odd{% else %}-{% endif %}{% endfor %}",
     "-odd-"),
    ("a  \n {%- if 1 < 2 -%} \n b {% endif %} c", "ab  c"),
    ("{% set x = 'k' + 'l' %}{{ x }}{{ x in 'akl' }}{{ none_given if false_given else 3 - 1 }}", "klTrue2"),
    ("{% for a in turns %}{% for b in more %}{{ loop.index }}{% endfor %}{{ loop.index }}{% endfor %}", "010011012"),
    ("{{ None }}{{ 1 == 1.0 and 'yes' or 'no' }}", "yes"),
])
def test_renders(source, wanted):
    assert render(source, turns=iter(TURNS), more=[1, 2], none_given=None, false_given=False) == wanted


def test_constants_are_worked_out_once():
    tree = parse("a{{ 'b' | upper }}{% if 1 + 1 == 2 %}c{% else %}{{ x }}{% endif %}d")
    assert isinstance(tree[0], Output)
    used = []
    run = Compiler({"upper": lambda x: used.append(x) or x.upper()}).nodes(tree)
    assert [*run({})] == [*run({})] == [("aBcd", False)] and used == ["b"]


def test_generation_is_one_marked_piece():
    pieces = [*compile_template("x{% generation %}{{ a }}-{{ a }}{% endgeneration %}y")(a=1)]
    assert pieces == [("x", False), ("1-1", True), ("y", False)]


def test_loops_read_one_value_ahead_at_most():
    read = []
    values = (read.append(i) or {"n": i} for i in range(5))
    pieces = compile_template("{% for v in values %}{{ v.n }}{% endfor %}")(values=values)
    assert next(pieces) == ("0", False) and read == [0, 1]


@pytest.mark.parametrize("source", [
    "{{ x.__class__ }}", "{{ open('f') }}", "{{ x() }}", "{{ [1] }}", "{{ 2 ** 9 }}", "{{ 'a' * 9 }}", "{{ '%9d' % 1 }}", "{{ x | eval }}",
    "{{ lambda: 1 }}", "{{ 1 +", "{{ a b }}", "{% if x %}", "{% endfor %}", "{% for x %}{% endfor %}", "{% import os %}", "{% else %}"])
def test_anything_else_is_refused(source):
    if source == "{{ 1 +":
        assert render(source) == source  # an unclosed brace is text
        return
    with pytest.raises(TemplateError):
        render(source, x="text", a=1, b=1)
