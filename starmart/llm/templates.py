"""A small template language for chat formats, compiled to Python closures.

``{{ value }}`` writes a value, and ``{% ... %}`` holds one of these tags::

    for NAME in VALUE / endfor      loop.index counts from 0; loop.first and loop.last tell the ends
    if VALUE / elif VALUE / else / endif
    set NAME = VALUE
    generation / endgeneration      what a model should learn to write

A ``-`` beside a tag's percent sign removes the white space on that side. Values
are written like Python's: literals, names, ``+ - %``, comparisons, ``in``,
``and``, ``or``, ``not``, ``a if b else c`` and ``VALUE | FILTER``. ``turn.role``
and ``turn['role']`` read an item of a mapping. That is all: there are no calls,
and no attribute of a Python object can be reached.

A template is parsed into a tree, parts without variables are worked out once,
and what remains becomes nested closures. Loops take their values one at a time,
so a conversation of any length is rendered as it is read.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from typing import Any, NamedTuple

Scope = dict[str, Any]
Piece = tuple[str, bool]  # text, and whether it is for the model to write
TAG = re.compile(r"\{\{(?P<value>.*?)\}\}|(?P<before>\s*)\{%(?P<left>-?)(?P<tag>.*?)(?P<right>-?)%\}", re.DOTALL)
OPERATORS = {ast.Sub: operator.sub, ast.Mod: operator.mod, ast.Eq: operator.eq, ast.NotEq: operator.ne,
             ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt, ast.GtE: operator.ge,
             ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b, ast.Add: operator.add}


class TemplateError(ValueError):
    """The template is not well formed, or asks for something that the language does not offer."""


class Output(NamedTuple):
    value: ast.expr


class Assign(NamedTuple):
    name: str
    value: ast.expr


class Branch(NamedTuple):
    test: ast.expr
    body: list
    orelse: list


class Loop(NamedTuple):
    name: str
    values: ast.expr
    body: list


class Generation(NamedTuple):
    body: list


Node = Output | Assign | Branch | Loop | Generation


# ------------------------------------------------------------------ parsing
def _value(source: str) -> ast.expr:
    try:
        return ast.parse(source.strip(), mode="eval").body
    except SyntaxError as e:
        raise TemplateError(f"cannot read {source.strip()!r}") from e


def _tokens(source: str) -> Iterator[tuple[str, str]]:
    """('text' | 'value' | 'tag', content), with the white space that tags remove gone."""
    at, trim = 0, False
    for m in TAG.finditer(source):
        text = source[at:m.start()] + (m["before"] or "" if m["left"] != "-" else "")
        yield "text", text.lstrip() if trim else text
        yield ("value", m["value"]) if m["tag"] is None else ("tag", m["tag"].strip())
        at, trim = m.end(), m["right"] == "-"
    yield "text", source[at:].lstrip() if trim else source[at:]


def parse(source: str) -> list[Node]:
    """The syntax tree of a template."""
    tokens = _tokens(source)

    def body(*ends: str) -> tuple[list[Node], str]:
        """Nodes up to a tag that begins with one of ``ends``, and that tag."""
        nodes: list[Node] = []
        for kind, content in tokens:
            word, _, rest = content.partition(" ")
            if kind == "text":
                nodes.append(Output(ast.Constant(content)))
            elif kind == "value":
                nodes.append(Output(_value(content)))
            elif word in ends:
                return nodes, content
            elif word == "if":
                nodes.append(branch(rest))
            elif word == "for" and (m := re.fullmatch(r"([A-Za-z_]\w*) in (.+)", rest.strip(), re.DOTALL)):
                nodes.append(Loop(m[1], _value(m[2]), body("endfor")[0]))
            elif word == "set" and (m := re.fullmatch(r"([A-Za-z_]\w*)\s*=(.+)", rest.strip(), re.DOTALL)):
                nodes.append(Assign(m[1], _value(m[2])))
            elif content == "generation":
                nodes.append(Generation(body("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected tag {content!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]!r}")
        return nodes, ""

    def branch(test: str) -> Branch:
        then, end = body("elif", "else", "endif")
        if end.startswith("elif"):
            return Branch(_value(test), then, [branch(end[4:])])
        return Branch(_value(test), then, body("endif")[0] if end == "else" else [])

    return body()[0]


# --------------------------------------------------------- values -> closures
class Compiler:
    """Folds constants and turns a tree into closures; ``filters`` are the functions that templates may name."""

    def __init__(self, filters: Mapping[str, Callable[[Any], Any]]):
        self.filters = filters

    def value(self, node: ast.expr) -> tuple[bool, Any]:
        """(True, the value) of a constant expression, else (False, closure from the scope)."""
        if isinstance(node, ast.Constant) and isinstance(node.value, str | int | float | None):
            return True, node.value
        if isinstance(node, ast.Name):
            name = node.id
            return False, lambda scope: scope[name]
        parts, combine = self._operation(node)
        parts = [self.value(p) for p in parts]
        if all(constant for constant, _ in parts):
            return True, combine(*[lambda v=v: v for _, v in parts])
        closures = [(lambda _, v=v: v) if constant else v for constant, v in parts]
        return False, lambda scope: combine(*[lambda f=f: f(scope) for f in closures])

    def _operation(self, node: ast.expr) -> tuple[list[ast.expr], Callable]:
        """Operands of an expression, and how to combine them; each comes as a function, called only where needed."""
        match node:
            case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in self.filters:
                use = self.filters[name]
                return [left], lambda a: use(a())
            case ast.BinOp(left=left, op=op, right=right) if type(op) in OPERATORS:
                return [left, right], lambda a, b: _arithmetic(type(op), a(), b())
            case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in OPERATORS:
                return [left, right], lambda a, b: OPERATORS[type(op)](a(), b())
            case ast.BoolOp(op=ast.And(), values=[first, *rest]):
                return [first, _rest(node, rest)], lambda a, b: a() and b()
            case ast.BoolOp(op=ast.Or(), values=[first, *rest]):
                return [first, _rest(node, rest)], lambda a, b: a() or b()
            case ast.UnaryOp(op=ast.Not(), operand=operand):
                return [operand], lambda a: not a()
            case ast.IfExp(test=test, body=then, orelse=orelse):
                return [test, then, orelse], lambda t, a, b: a() if t() else b()
            case ast.Attribute(value=owner, attr=name):
                return [owner, ast.Constant(name)], _item
            case ast.Subscript(value=owner, slice=place):
                return [owner, place], _item
        raise TemplateError(f"not part of the language: {ast.unparse(node)}")

    # ---------------------------------------------------- nodes -> closures
    def nodes(self, tree: list[Node]) -> Callable[[Scope], Iterator[Piece]]:
        """One closure for a list of nodes. Neighbouring constant texts become one piece."""
        steps: list[str | Callable[[Scope], Iterator[Piece]]] = []
        for step in (s for node in tree for s in self._steps(node)):
            if isinstance(step, str) and steps and isinstance(steps[-1], str):
                steps[-1] += step
            elif step != "":
                steps.append(step)

        def run(scope: Scope) -> Iterator[Piece]:
            for step in steps:
                if isinstance(step, str):
                    yield step, False
                else:
                    yield from step(scope)
        return run

    def _steps(self, node: Node) -> list:
        match node:
            case Output(value):
                constant, get = self.value(value)
                return [_text(get)] if constant else [lambda scope: iter([(_text(get(scope)), False)])]
            case Branch(test, then, orelse):
                constant, get = self.value(test)
                if constant:
                    return [s for n in (then if get else orelse) for s in self._steps(n)]
                yes, no = self.nodes(then), self.nodes(orelse)
                return [lambda scope: yes(scope) if get(scope) else no(scope)]
            case Assign(name, value):
                constant, get = self.value(value)
                return [lambda scope: scope.update({name: get if constant else get(scope)}) or iter(())]
            case Generation(body):
                inside = self.nodes(body)
                return [lambda scope: iter([("".join(text for text, _ in inside(scope)), True)])]
            case Loop(name, values, body):
                constant, get = self.value(values)
                return [_loop(name, (lambda _: get) if constant else get, self.nodes(body))]


def _loop(name: str, values: Callable[[Scope], Any], body: Callable[[Scope], Iterator[Piece]]):
    def run(scope: Scope) -> Iterator[Piece]:
        outer = {k: scope[k] for k in (name, "loop") if k in scope}
        rest, end = iter(values(scope)), object()
        index, item = 0, next(rest, end)
        while item is not end:
            following = next(rest, end)
            scope |= {name: item, "loop": {"index": index, "first": index == 0, "last": following is end}}
            yield from body(scope)
            index, item = index + 1, following
        for k in (name, "loop"):
            scope.pop(k, None)
        scope.update(outer)
    return run


def _rest(node: ast.BoolOp, values: list[ast.expr]) -> ast.expr:
    return values[0] if len(values) == 1 else ast.BoolOp(op=node.op, values=values)


def _arithmetic(op: type, a: Any, b: Any) -> Any:
    if op is not ast.Add and isinstance(a, str):  # '%' would format text
        raise TemplateError(f"{a!r} is no number")
    return OPERATORS[op](a, b)


def _item(owner: Callable, place: Callable) -> Any:
    value, name = owner(), place()
    if not isinstance(value, Mapping):
        raise TemplateError(f"{name!r} asked of a value that is no mapping")
    return value[name]


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def compile_template(source: str, filters: Mapping[str, Callable[[Any], Any]] | None = None) -> Callable[..., Iterator[Piece]]:
    """A function that renders ``source``: it takes the variables as keywords and yields pieces of text."""
    run = Compiler(filters or {}).nodes(parse(source))
    return lambda **variables: run(dict(variables))
