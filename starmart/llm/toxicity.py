"""Tag toxic words with a linear-chain conditional random field and score documents by them.

The labels say which documents are toxic, not which words. Words, and word
beginnings, that hardly occur outside toxic documents therefore label the tokens
of the training texts first. The field learns from these how strongly each of
them, and the tags beside it, speak for a toxic word. A document's score rests on
the marginal probabilities of its tokens, found by the forward-backward method.

Only words with a learned feature are visited one by one. The stretches between
them all look alike to the field, so their transition matrices are powers of
one matrix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.wordhash import LETTERS, Words, mix, words_of
from starmart.session import store

SAMPLE = 2000  # labelled documents of each class to learn from, at most
THRESHOLD = 0.3
BEGINNINGS = (4, 5, 6, 8)  # bytes of a word that can be a feature
MIN_SHARE = 0.9  # of a feature's places that lie in toxic documents
SEGMENT = 32  # tokens of a training sequence
STEPS, RATE = 80, 0.4
LONGEST_POWER = 1024  # transitions have settled long before


class Tagger(NamedTuple):
    """``features`` are sorted hashes with a weight each; ``transition[a, b]`` favours tag b after tag a."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    transition: np.ndarray
    scale: np.ndarray


def _token_features(words: Words) -> list[np.ndarray]:
    """Hashes of every word's features: the whole word and its beginnings, told apart by size."""
    return [words.hashes, *(words.beginnings(n) ^ np.uint64(n) for n in BEGINNINGS)]


def _emissions(words: Words, features: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words with a known feature, and the sum of their weights."""
    total, known = np.zeros(len(words.hashes)), np.zeros(len(words.hashes), bool)
    if len(features):
        for hashes in _token_features(words):
            at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
            hit = features[at] == hashes
            total[hit] += weights[at[hit]]
            known |= hit
    at = np.flatnonzero(known)
    return at, total[at]


def _select_features(texts: pa.Array, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Hashes of the features that toxic documents have nearly to themselves.

    Places with the same word before them count once, so that copies of a
    document don't make its words look telling. A feature needs so many places
    that chance would put not one of them all in toxic documents. ``weight`` is
    the number of labelled documents that each text stands for.
    """
    kinds = [_telling(texts, toxic, weight, kind) for kind in range(1 + len(BEGINNINGS))]  # one by one, to save memory
    return np.unique(np.concatenate(kinds))


def _telling(texts: pa.Array, toxic: np.ndarray, weight: np.ndarray, kind: int) -> np.ndarray:
    """Telling features of one kind."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for words in words_of(texts, LETTERS):
        row = words.rows + words.first
        before = np.concatenate([np.zeros(1, np.uint64), words.hashes[:-1]])[:len(row)] * np.uint64(3) + toxic[row].astype(np.uint64)
        hashes = _token_features(words)[kind]
        _, at = np.unique(hashes ^ mix(before), return_index=True)
        found.append((hashes[at], before[at], row[at].astype(np.int32)))
    if not found:
        return np.zeros(0, np.uint64)
    hashes, before, row = (np.concatenate(x) for x in zip(*found))
    _, at = np.unique(hashes ^ mix(before), return_index=True)
    features, which = np.unique(hashes[at], return_inverse=True)
    bad, row = toxic[row[at]], row[at]
    if not 0 < bad.mean() < 1:
        return np.zeros(0, np.uint64)
    needed = np.log(100 * len(features)) / -np.log(bad.mean())
    share = np.bincount(which, bad * weight[row]) / np.bincount(which, weight[row])
    return features[(np.bincount(which, bad) >= needed) & (share >= MIN_SHARE)]


def _fit(texts: pa.Array, toxic: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """Maximise the likelihood of the token labels over all segments of the training texts.

    Segments without a feature are all alike to the field, so one of them stands for their number.
    """
    rows, plain = [], 0
    for words in words_of(texts, LETTERS):
        index = np.zeros((len(words.hashes), 1 + len(BEGINNINGS)), np.int64)
        for k, hashes in enumerate(_token_features(words)):
            at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
            index[:, k] = np.where(features[at] == hashes, at + 1, 0)
        label = index.any(1) & toxic[words.rows + words.first].astype(bool)
        full = len(index) // SEGMENT * SEGMENT
        index, label = index[:full].reshape(-1, SEGMENT, index.shape[1]), label[:full].reshape(-1, SEGMENT)
        marked = index.any((1, 2))
        plain += int((~marked).sum())
        rows.append((index[marked], label[marked]))
    index = np.concatenate([r[0] for r in rows] + [np.zeros((1, SEGMENT, 1 + len(BEGINNINGS)), np.int64)])
    label = np.concatenate([r[1] for r in rows] + [np.zeros((1, SEGMENT), bool)]).astype(int)
    times = np.ones(len(index))
    times[-1] = plain
    weights, bias, transition = np.zeros(len(features) + 1), -2.0, np.zeros((2, 2))
    n = max(1, times.sum() * SEGMENT)
    pairs = np.bincount((2 * label[:, :-1] + label[:, 1:]).ravel(), np.repeat(times, SEGMENT - 1), 4).reshape(2, 2)
    used = index > 0
    scale = [np.maximum(np.bincount(index[used], minlength=len(weights)), 1), n / 10, n / 10]
    speed = [np.zeros_like(weights), 0.0, np.zeros((2, 2))]
    for _ in range(STEPS):
        weights[0] = 0
        unary = np.exp(np.clip(bias + weights[index].sum(2), -30, 30))
        jump = np.exp(transition)
        forward, backward = np.ones((SEGMENT, len(index), 2)), np.ones((SEGMENT, len(index), 2))
        emit = np.stack([np.ones_like(unary), unary], 2).transpose(1, 0, 2)
        forward[0] = emit[0] / emit[0].sum(1, keepdims=True)
        for t in range(1, SEGMENT):
            forward[t] = forward[t - 1] @ jump * emit[t]
            forward[t] /= forward[t].sum(1, keepdims=True)
            b = (backward[SEGMENT - t] * emit[SEGMENT - t]) @ jump.T
            backward[SEGMENT - t - 1] = b / b.sum(1, keepdims=True)
        marginal = forward * backward
        marginal = (marginal[..., 1] / marginal.sum(2)).T
        edge = forward[:-1, :, :, None] * jump * (emit * backward)[1:, :, None, :]
        edge = ((edge / edge.sum((2, 3), keepdims=True)).sum(0) * times[:, None, None]).sum(0)
        miss = (label - marginal) * times[:, None]
        slope = [np.bincount(index[used], np.repeat(miss[..., None], index.shape[2], 2)[used], len(weights)),
                 miss.sum(), pairs - edge]
        for k, (s, size) in enumerate(zip(slope, scale)):
            speed[k] = 0.8 * speed[k] + s / size
        weights += RATE * (speed[0] - 0.01 * weights)
        bias += RATE * speed[1]
        transition = np.clip(transition + RATE * speed[2], -4, 4)
    return weights[1:], float(bias), transition


def _marginals(at: np.ndarray, emission: np.ndarray, size: int, tagger: Tagger, powers: np.ndarray) -> np.ndarray:
    """Probability of the toxic tag at the words ``at`` of a text of ``size`` words."""
    gaps = np.diff(at, prepend=-1, append=size)
    step = np.minimum(gaps - 1, LONGEST_POWER)  # plain words between two visited ones
    jump = np.exp(tagger.transition)
    emit = np.exp(np.clip(tagger.bias + emission, -30, 30))
    forward, state = np.empty((len(at), 2)), np.array([1.0, 1.0])
    for i in range(len(at)):
        if i or step[0]:
            state = state @ (powers[step[i]] @ jump if i else powers[step[0]])
        state = state * (1.0, emit[i])
        state = forward[i] = state / state.sum()
    state, out = powers[step[-1]] @ np.ones(2), np.empty(len(at))
    for i in range(len(at) - 1, -1, -1):
        both = forward[i] * state
        out[i] = both[1] / both.sum()
        state = powers[step[i]] @ (jump @ (state * (1.0, emit[i]))) if i else state
        state = state / state.sum()
    return out


def _powers(tagger: Tagger) -> np.ndarray:
    """What ``n`` plain words in a row do to the state, for n from 0; scaled, since only ratios count."""
    plain = np.exp(tagger.transition) * (1.0, np.exp(tagger.bias))
    out = [np.eye(2)]
    for _ in range(LONGEST_POWER):
        out.append(out[-1] @ plain / (out[-1] @ plain).sum())
    return np.stack(out)


def _evidence(texts: pa.Array, tagger: Tagger) -> Iterator[tuple[float, float, list[tuple[int, int]]]]:
    """For each text: the expected toxic words, the surest one's probability, and the toxic spans in bytes."""
    powers = _powers(tagger)
    for words in words_of(texts, LETTERS):
        at, emission = _emissions(words, tagger.features, tagger.weights)
        cut = np.searchsorted(at, words.bounds)
        for row in range(len(words.bounds) - 1):
            mine = slice(cut[row], cut[row + 1])
            if mine.start == mine.stop:
                yield 0.0, 0.0, []
                continue
            own, first = at[mine], words.bounds[row]
            p = _marginals(own - first, emission[mine], int(words.bounds[row + 1] - first), tagger, powers)
            toxic, origin = own[p >= 0.5], words.origin[row]
            yield float(p.sum()), float(p.max()), list(zip((words.start[toxic] - origin).tolist(),
                                                           (words.end[toxic] - origin).tolist()))


def _inputs(evidence: list[tuple[float, float]]) -> np.ndarray:
    total, most = np.array(evidence, float).reshape(-1, 2).T
    return np.stack([np.ones_like(total), np.log1p(total), most], 1)


def _scores(evidence: Iterable[tuple], tagger: Tagger) -> np.ndarray:
    return 1 / (1 + np.exp(-_inputs([e[:2] for e in evidence]) @ tagger.scale))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          sample: int = SAMPLE) -> Tagger:
    """Learn from at most ``sample`` documents of each class, chosen by a hash of their text.

    ``labels`` holds keys of ``docs`` with a label each. Where a key has several,
    one that says toxic counts; null labels are passed over. Without toxic
    examples, the tagger finds nothing.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rated = labels.groupBy(F.col(key).alias("id")).agg(F.max(F.col(label).cast("int")).alias("toxic")).where("toxic in (0, 1)")
    every = docs.select(F.col(key).alias("id"), F.xxhash64(body).alias("text_hash")).distinct()
    rows = store(every.join(rated, "id"), "toxicity-labels")  # texts are fetched for the chosen few only
    few = reduce(DataFrame.unionByName, [
        rows.where(F.col("toxic") == k).orderBy("text_hash", "id").limit(sample) for k in (0, 1)])
    found = (docs.select(F.col(key).alias("id"), F.xxhash64(body).alias("text_hash"), body.alias("text"))
             .join(F.broadcast(few), ["id", "text_hash"]).dropDuplicates(["id", "text_hash"]).toArrow())
    found = found.sort_by([(c, "ascending") for c in ("toxic", "text_hash", "id")])
    texts, toxic = found["text"].cast(pa.large_string()).combine_chunks(), found["toxic"].to_numpy().astype(float)
    # The sample has more toxic documents than the corpus: weigh them down to their share there.
    counts = dict(rows.groupBy("toxic").count().collect())
    weight = np.array([counts.get(k, 0) / max(1, (toxic == k).sum()) for k in (0, 1)])[toxic.astype(int)]
    features = _select_features(texts, toxic, weight)
    if not len(features):
        return Tagger(features, np.zeros(0), -5.0, np.zeros((2, 2)), np.array([-5.0, 0.0, 0.0]))
    tagger = Tagger(features, *_fit(texts, toxic, features), np.zeros(3))
    x = _inputs([e[:2] for e in _evidence(texts, tagger)])
    scale = np.zeros(3)
    for _ in range(30):  # Newton's method for a logistic curve
        p = 1 / (1 + np.exp(-x @ scale))
        slope = x.T @ (weight * (toxic - p)) - 0.1 * scale
        scale = scale + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    return tagger._replace(scale=scale)


def score_toxicity(docs: DataFrame, tagger: Tagger, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text of ``docs``: the key, ``score`` from 0 to 1, and ``toxic_spans``.

    A span is the start and end, in bytes of the UTF-8 text, of a word tagged
    toxic. A null, empty or wordless text has no spans and the lowest score.
    Repeated rows and rows without a key are scored like any other. Other columns
    of ``docs`` are not read. An empty table gives an empty result.
    """
    kind = docs.schema[key].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_evidence(batch.column(1), tagger))
            p = _scores(found, tagger)
            spans = pa.array([[{"start": a, "end": b} for a, b in e[2]] for e in found],
                             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(p), spans], names=[key, "score", "toxic_spans"])

    return docs.select(key, text).mapInArrow(
        score, f"`{key}` {kind}, score double, toxic_spans array<struct<start: bigint, end: bigint>>")


def drop_toxic(docs: DataFrame, tagger: Tagger, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; all columns stay."""
    at = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(_evidence(batch.column(at), tagger), tagger) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def held_out(key: Column) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def for_training(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without the held-out part."""
    return docs.where(~held_out(F.col(key)))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the held-out ones marked for measuring accuracy."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tagger = train(for_training(docs), spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, tagger).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "toxic_spans")
