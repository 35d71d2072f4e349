"""Rearrange documents for fill-in-the-middle training.

A document is cut twice, at random, into prefix, middle and suffix, and written
with the middle last, so that a model learns to fill a gap from both sides. One
match of a repeated group keeps every repetition: their ends give the number of
units of a text and the offset of both cuts.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNITS = regex.compile("(.)*", regex.DOTALL)
STRETCH = 1 << 19  # code points of one match, which takes about 130 bytes for each; only longer texts need several
WRITTEN = 1 << 24  # code points of a batch of results


def unit_ends(text: str) -> np.ndarray:
    """Where each code point of ``text`` ends."""
    return np.concatenate([np.array(UNITS.fullmatch(text, at, at + STRETCH).ends(1), np.int64)
                           for at in range(0, len(text) or 1, STRETCH)])


def rearrange(text: str, draws: tuple[int, ...], plain: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, code points of prefix and middle (null if plain), and the text in that form."""
    ends = unit_ends(text)
    n = len(ends)
    if not n or draws[2] % 100 >= 100 - plain or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    low, high = (int(ends[cut - 1]) if cut else 0 for cut in sorted(draw % (n + 1) for draw in draws[:2]))
    before, middle, after = text[:low], text[low:high], text[high:]
    if draws[3] % 100 < suffix_first:
        return n, "spm", low, high - low, f"{SUFFIX}{after}{PREFIX}{before}{MIDDLE}{middle}"
    return n, "psm", low, high - low, f"{PREFIX}{before}{SUFFIX}{after}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, plain: int = 10, suffix_first: int = 20, seed: int = 1, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Rearrange every row of ``docs``; ``plain`` percent keep their order, and ``suffix_first`` of the rest begin with the suffix.

    Returns the key, ``n`` (code points), ``form`` (``plain``, ``psm`` or
    ``spm``), ``prefix_chars``, ``middle_chars`` and ``output``. The draws depend
    on the key and ``seed`` alone, so repeated rows are cut alike; a null key
    draws as empty text. A null text is empty. Empty texts and those that hold a
    marker stay plain. Other columns are not read. An empty table gives an empty
    result.
    """
    def write(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    kind = docs.schema[key].dataType.simpleString()
    names = [key, "n", "form", "prefix_chars", "middle_chars", "output"]
    types = [None, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            types[0] = batch.schema.types[0]
            rows, size = [], 0
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                digest = sha256(f"{seed}:{'' if name is None else name}".encode()).digest()
                rows.append((name, *rearrange(body.as_py() or "", struct.unpack(">4I", digest[:16]), plain, suffix_first)))
                size += len(rows[-1][-1])
                if size > WRITTEN:
                    yield write(rows)
                    rows, size = [], 0
            if rows:
                yield write(rows)

    return docs.select(key, text).mapInArrow(
        arrange, f"`{key}` {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from. Rearranged texts hold no markers of their own, so there are four parts."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of all documents after rearrangement, and of the texts rebuilt from the results."""
    made = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
