"""Write conversations as training text, with the stretches that a model learns to write.

The format is a template (``starmart.llm.templates``). Control strings inside a
message would read as the end of a turn, so they are escaped, and reading the
output back gives every message as it was.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.templates import compile_template

# Strings that common chat tokenizers read as control tokens.
CONTROLS = ("<|begin_of_text|>", "<|start_header_id|>", "<|end_header_id|>", "<|eot_id|>", "<|im_start|>", "<|im_end|>",
            "<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = """
{%- for turn in turns -%}
    {%- if loop.first %}<|begin_of_text|>{% endif -%}
    <|start_header_id|>{{ turn.role | escape }}<|end_header_id|>{{ '\\n\\n' }}
    {%- if turn.role == 'assistant' -%}
        {% generation %}{{ turn.text | escape }}{% endgeneration %}
    {%- else -%}
        {{ turn.text | escape }}
    {%- endif -%}
    <|eot_id|>
{%- endfor -%}
"""
# One turn as TEMPLATE writes it.
TURN = re.compile(r"(?:<\|begin_of_text\|>)?<\|start_header_id\|>(.*?)<\|end_header_id\|>\n\n(.*?)<\|eot_id\|>", re.DOTALL)
PART = 1 << 20  # code points of a row
SPAN = pa.struct([("start", pa.int64()), ("stop", pa.int64())])


def escaping(controls: tuple[str, ...] = CONTROLS) -> tuple[Callable[[str | None], str], Callable[[str], str]]:
    """Functions that take control strings out of a text and put them back.

    A backslash goes after the first character of each control string, and one
    more where the text has such backslashes already, so nothing becomes
    ambiguous. First characters must not occur later in a control string; then
    no two of them overlap.
    """
    if any(c[0] in other[1:] or "\\" in c for c in controls for other in controls):
        raise ValueError("control strings may not overlap or hold backslashes")

    def pattern(backslashes: str) -> re.Pattern:
        return re.compile("|".join(re.escape(c[0]) + backslashes + re.escape(c[1:]) for c in controls))

    found, escaped = pattern(r"\\*"), pattern(r"\\+")
    return (lambda text: found.sub(lambda m: m[0][0] + "\\" + m[0][1:], text or ""),
            lambda text: escaped.sub(lambda m: m[0][0] + m[0][2:], text))


def _parts(pieces: Iterator[tuple[str, bool]], longest: int) -> Iterator[tuple[str, list[dict]]]:
    """Text and learnt spans of a rendered conversation, in parts of about ``longest`` code points; spans are never cut."""
    texts: list[str] = []
    spans: list[dict] = []
    size = 0
    for text, learnt in pieces:
        if learnt:
            spans.append({"start": size, "stop": size + len(text)})
        texts.append(text)
        size += len(text)
        if size >= longest:
            yield "".join(texts), spans
            texts, spans, size = [], [], 0
    if texts:
        yield "".join(texts), spans


def _rows(batches: Iterator[pa.RecordBatch]) -> tuple[pa.DataType, Iterator[tuple]]:
    """Type of the first column, and all rows."""
    first = next(batches, None)
    if first is None:
        return pa.null(), iter(())
    return first.schema.types[0], (row for b in chain([first], batches) for row in zip(*[c.to_pylist() for c in b.columns]))


def format_conversations(turns: DataFrame, template: str = TEMPLATE, controls: tuple[str, ...] = CONTROLS,
                         conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                         part_chars: int = PART) -> DataFrame:
    """Render every conversation of ``turns`` (one row per message) with ``template``.

    Returns the conversation, ``part`` (from 0), ``text`` and ``spans``: code
    points from ``start`` up to ``stop`` of this text are for the model to write.
    Most conversations have one part; one of over ``part_chars`` code points goes
    on in further rows, which follow each other in one partition. Messages are read one at a time, so a
    conversation need not fit in memory.

    Messages are taken by turn, then role and text; repeated rows are messages of
    their own. Null roles and texts are empty. Rows without a conversation form
    one together. Other columns are not read. An empty table gives an empty
    result.
    """
    escape = escaping(controls)[0]
    names = [conversation, "part", "text", "spans"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def record(rows: list[tuple]) -> pa.RecordBatch:
            types = [kind, pa.int32(), pa.string(), pa.list_(SPAN)]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        kind, messages = _rows(batches)
        render = compile_template(template, {"escape": escape})
        out: list[tuple] = []
        size = 0
        for key, own in groupby(messages, lambda r: r[0]):
            said = ({"role": r or "", "text": t or ""} for _, _, r, t in own)
            for part, (body, spans) in enumerate(_parts(render(turns=said), part_chars)):
                out.append((key, part, body, spans))
                size += len(body)
                if size >= part_chars:
                    yield record(out)
                    out, size = [], 0
        if out:
            yield record(out)

    columns = [conversation, turn, role, text]
    kind = turns.schema[conversation].dataType.simpleString()
    return (turns.select(*columns).repartition(conversation).sortWithinPartitions(*columns)
            .mapInArrow(write, f"`{conversation}` {kind}, part int, text string, spans array<struct<start: bigint, stop: bigint>>"))


def _numbered(parts: Iterator[tuple]) -> Iterator[tuple[int, tuple]]:
    """Each part with the number of its conversation; a part 0 begins a new one, whatever its key."""
    number = 0
    for part in parts:
        number += part[1] == 0
        yield number, part


def read_back(formatted: DataFrame, controls: tuple[str, ...] = CONTROLS, conversation: str = "conv_id") -> DataFrame:
    """What conversations written with TEMPLATE say, read from their text alone, to compare with a source.

    Returns the conversation, ``n_turns``, ``turns_sha256`` (of role, line
    break, text, line break per message), ``loss_chars`` and ``loss_sha256`` (of
    what the spans hold, unescaped) and ``formatted_chars``. Fails if a text is
    not in the format. Takes the result of ``format_conversations`` as it is,
    since parts must follow each other.
    """
    names = [conversation, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    unescape = escaping(controls)[1]

    def digest(parts: Iterator[tuple]) -> tuple:
        said, learnt = sha256(), sha256()
        turns = learnt_chars = chars = 0
        key, rest = None, ""
        for _, (key, _, text, spans) in parts:
            chars += len(text)
            for span in spans:
                body = unescape(text[span["start"]:span["stop"]])
                learnt.update(body.encode())
                learnt_chars += len(body)
            rest, at = rest + text, 0
            while m := TURN.match(rest, at):
                said.update(f"{unescape(m[1])}\n{unescape(m[2])}\n".encode())
                turns, at = turns + 1, m.end()
            rest = rest[at:]
        if rest:
            raise ValueError(f"conversation {key}: {rest[:80]!r} is not in the format")
        return key, turns, said.hexdigest(), learnt_chars, learnt.hexdigest(), chars

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def record(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [kind, *[None] * 5])], names=names)

        kind, rows = _rows(batches)
        done: list[tuple] = []
        for _, parts in groupby(_numbered(rows), lambda r: r[0]):
            done.append(digest(parts))
            if len(done) == 10_000:
                yield record(done)
                done = []
        if done:
            yield record(done)

    kind = formatted.schema[conversation].dataType.simpleString()
    return formatted.mapInArrow(read, f"`{conversation}` {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                      "loss_sha256 string, formatted_chars bigint")


def summarised_conversations(turns: DataFrame) -> DataFrame:
    """Counts and digests of all conversations, read back from their formatted text."""
    return read_back(format_conversations(turns))
