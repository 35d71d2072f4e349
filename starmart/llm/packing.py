"""Pack tokenised documents into training sequences of a fixed length.

Documents meet only as a histogram of lengths, which has at most ``max_length``
entries however large the corpus is. Patterns of two or three lengths that fill
a sequence exactly are fitted to the histogram by non-negative least squares,
their repeat counts are rounded, and what is left is packed best-fit decreasing.
Each document then finds its place from its rank among documents of its length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.ordering import number_within

MAX_LENGTH = 2048
END_OF_TEXT = "<|endoftext|>"
#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS, CACHED_CHARS = 500_000, 40  # about 100 MB a worker
SHORT_LENGTHS = 64  # lengths tried as the smallest part of a three-part pattern
FIT_ROUNDS = 300

_WORD_GAP = re.compile(r"(?<=\S) ")
_SPACE_RUN = re.compile(r"\s ")


class WordIds(dict):
    """Token ids of words as they stand after ``lead`` (a space or nothing), remembered while there is room.

    Plain words are remembered; a word with marks after it, or a line end
    inside, is put together from its parts, which no token spans.
    """

    def __init__(self, bpe: tiktoken.Encoding, lead: str, after_line: WordIds | None = None):
        super().__init__()
        self._encode, self._lead = bpe.encode_ordinary, lead
        self._after_line = self if after_line is None else after_line
        self._marks = lru_cache(maxsize=10_000)(lambda marks: self.ids(marks, ""))

    def ids(self, word: str, lead: str) -> bytes:
        return array("I", self._encode(lead + word)).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            ids = self.ids(word, self._lead)
            if len(self) < CACHED_WORDS and len(word) <= CACHED_CHARS:
                self[word] = ids
            return ids
        plain = word.rstrip(punctuation)
        if plain.isalpha():
            return self[plain] + self._marks(word[len(plain):])
        before, line_end, after = word.partition("\n")
        if before and after and not before[-1].isspace() and not after[0].isspace():
            return self[before] + self._marks(line_end) + self._after_line[after]
        return self.ids(word, self._lead)


class Encoder:
    """Token ids of texts, as bytes of little-endian unsigned 32-bit numbers.

    A token never spans a space that follows a visible character, so texts are
    encoded word by word.
    """

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self._bpe = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks,
                                      special_tokens={END_OF_TEXT: len(ranks)})
        self._first = WordIds(self._bpe, "")
        self._later = WordIds(self._bpe, " ", self._first)

    def encode(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            return array("I", self._bpe.encode(text, allowed_special="all")).tobytes()
        words = _WORD_GAP.split(text) if _SPACE_RUN.search(text) else text.split(" ")
        first = self._first[words[0]] if words[0] else b""  # else the text starts with a space, or is empty
        return first + b"".join(map(self._later.__getitem__, words[1:]))


@lru_cache(maxsize=1)
def encoder(ranks_file: str) -> Encoder:
    return Encoder(ranks_file)


def tokenized_pieces(docs: DataFrame, ranks_file: str, max_length: int, key: str, text: str) -> DataFrame:
    """One row per piece: key, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document is its token ids and a closing 0. One longer than ``max_length``
    is cut so that only its first piece may be shorter than that.
    """
    schema = T.StructType([docs.schema[key], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                           T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_file).encode
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "") + b"\0\0\0\0"
                n = len(ids) // 4
                at, k = 0, 0
                while at < n:
                    to = at + ((n - at) % max_length or max_length)
                    row.append(i), piece.append(k), start.append(at), length.append(to - at)
                    crc.append(zlib.crc32(ids[4 * at:4 * to]))
                    at, k = to, k + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                names=schema.fieldNames())

    return docs.select(key, text).mapInArrow(cut, schema)


class Plan:
    """Where documents of each length go: runs of equal-length documents laid over runs of sequences."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64).copy()  # by length: documents not placed yet
        self.used = np.zeros_like(self.left)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []  # length, first rank, first sequence, offset, documents a sequence

    def place(self, length: int, sequence: int, offset: int, each: int, times: int) -> None:
        self.runs.append((length, int(self.used[length]), sequence, offset, each))
        self.used[length] += each * times
        self.left[length] -= each * times


def patterns(max_length: int) -> np.ndarray:
    """Pairs and triples of lengths, ascending, that add up to ``max_length``; 0 pads a pair."""
    a = np.arange(1, max_length // 2 + 1)
    found = [np.stack([np.zeros_like(a), a, max_length - a], 1)]
    for short in np.unique(np.linspace(1, max_length // 3, SHORT_LENGTHS).astype(int)) if max_length >= 3 else []:
        b = np.arange(short, (max_length - short) // 2 + 1)
        found.append(np.stack([np.full_like(b, short), b, max_length - short - b], 1))
    return np.concatenate(found)


def fit_repeats(parts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative least squares: repeats x of the patterns whose lengths come closest to ``counts``.

    Multiplicative steps keep x non-negative and lower the squared error each time.
    """
    size, used = len(counts), parts > 0

    def lengths(x: np.ndarray) -> np.ndarray:
        return np.bincount(parts.ravel(), np.repeat(x, parts.shape[1]), size) * (np.arange(size) > 0)

    wanted = (counts[parts] * used).sum(1)
    x = np.where((counts[parts] > 0) | ~used, 1.0, 0.0).min(1) * counts.sum() / len(parts)
    for _ in range(FIT_ROUNDS):
        x *= wanted / np.maximum((lengths(x)[parts] * used).sum(1), 1e-12)
    return x


def make_plan(counts: np.ndarray, max_length: int) -> Plan:
    """Place ``counts[length]`` documents of every length in sequences of ``max_length``."""
    plan = Plan(counts)
    parts = patterns(max_length)
    # Rounding the running sum keeps totals right where single repeats are fractions.
    repeats = np.diff(np.floor(np.cumsum(fit_repeats(parts, counts.astype(float))) + 0.5), prepend=0).astype(np.int64)
    for i in np.argsort(-repeats, kind="stable"):
        if repeats[i] <= 0:
            break
        lengths, each = np.unique(parts[i][parts[i] > 0], return_counts=True)
        times = int(min(repeats[i], (plan.left[lengths] // each).min()))
        if times > 0:
            offset = 0
            for length, n in zip(lengths.tolist(), each.tolist()):
                plan.place(length, plan.sequences, offset, n, times)
                offset += n * length
            plan.sequences += times
    _best_fit(plan, max_length)
    return plan


def _best_fit(plan: Plan, max_length: int) -> None:
    """Pack what is left, longest first, each into the open sequences with the least room that holds it."""
    room: list[list[tuple[int, int]]] = [[] for _ in range(max_length + 1)]  # by free length: (first sequence, how many)
    for length in range(max_length, 0, -1):
        free = length
        while (n := int(plan.left[length])) > 0:
            while free <= max_length and not room[free]:
                free += 1
            if free > max_length:
                each = max_length // length
                room[max_length].append((plan.sequences, max(1, n // each)))
                plan.sequences += max(1, n // each)
                free = max_length
            first, many = room[free].pop()
            each = min(free // length, n)
            times = min(many, n // each)
            if times < many:
                room[free].append((first + times, many - times))
            plan.place(length, first, max_length - free, each, times)
            room[free - each * length].append((first, times))
            free = length


def pack_documents(docs: DataFrame, ranks_file: str, max_length: int = MAX_LENGTH, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Pack every document of ``docs`` into sequences of at most ``max_length`` tokens.

    Returns one row per piece: the key, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``; pieces of a sequence follow
    each other without gaps from offset 0. ``ranks_file`` holds the vocabulary as
    base64 token and rank per line. A null or empty text is the closing 0 alone.
    Repeated rows and rows without a key are packed like any other. Other columns
    of ``docs`` are not read. An empty table gives an empty result.
    """
    ranked = number_within(tokenized_pieces(docs, ranks_file, max_length, key, text), ["length"], "rank")
    counts = np.zeros(max_length + 1, np.int64)
    for length, n in ranked.groupBy("length").count().collect():  # max_length rows at most
        counts[length] = n
    runs = np.array(make_plan(counts, max_length).runs, np.int64).reshape(-1, 5)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    first = runs[:, 0] * (1 << 48) + runs[:, 1]
    columns = [key, "piece", "start", "length", "ids_crc32"]
    schema = T.StructType([*[ranked.schema[c] for c in columns], T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(i).to_numpy() for i in (3, 5))
            run = runs[np.searchsorted(first, length * (1 << 48) + rank, "right") - 1]
            nth = rank - run[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(run[:, 2] + nth // run[:, 4]),
                 pa.array(run[:, 3] + nth % run[:, 4] * length)], names=schema.fieldNames())

    return ranked.select(*columns, "rank").mapInArrow(locate, schema)


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with the vocabulary in ``$TOKENIZER_DIR``."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
