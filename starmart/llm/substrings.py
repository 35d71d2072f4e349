"""Remove long passages that an earlier document already holds.

This is a suffix tree over all documents, grown only as far as it is needed. A
passage of ``window`` words is a node at that depth; it is repeated when suffixes
of two documents run through it. Suffixes are first split by a prefix of
``PREFIX`` words, taken at places that equal passages share, and only branches
with two different texts are grown to the full depth. A node is held as the hash
of the words that lead to it with the smallest document below, which Spark can
split over tasks at will, and not as pointers, which one task would have to hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.wordhash import Words, ngrams, words_of
from starmart.session import store

WINDOW, PREFIX = 50, 10
WHOLE = -1  # stands for all windows of a document


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``size`` values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values, done = pick(values[:-step], values[step:]), done + step
    return values


def _in_one_row(words: Words, size: int) -> np.ndarray:
    """Whether ``size`` words from each start on lie in one row."""
    row = words.rows
    return row[:len(row) - size + 1] == row[size - 1:]


def branch_places(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions where suffixes branch off, and the hashes of their prefixes.

    In every window, these are the prefixes with the smallest hash, so that two
    equal windows always have one in common.
    """
    if len(words.hashes) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    prefixes = ngrams(words.hashes, PREFIX)
    span = window - PREFIX + 1
    least = np.where(_in_one_row(words, window), _sliding(prefixes, span, np.minimum), np.uint64(0))
    edge = np.zeros(span - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), span, np.maximum) == prefixes)
    return at, prefixes[at]


def _branches(docs: DataFrame, window: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(2)):
                at, prefix = branch_places(words, window)
                row = words.rows[at]
                source = pa.array(row + words.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(source), batch.column(1).take(source), pa.array(prefix.view(np.int64)),
                     pa.array((at - words.bounds[row]).astype(np.int32))], names=["id", "text_hash", "prefix", "at"])

    return docs.select("id", "text_hash", "text").mapInArrow(find, "id bigint, text_hash bigint, prefix bigint, at int")


def _nodes(docs: DataFrame, window: int) -> DataFrame:
    """Windows around the places ``at`` of each document: ``start``, the two halves of the label, and ``known``.

    A window is ``known`` to be repeated when the same batch holds it in a
    smaller document. Its label is then its own, so that however many documents
    share a passage, few rows meet under one label.
    """
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(3)
            sizes = np.diff(lists.offsets.to_numpy())
            places, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(ids)), sizes)
            for words in words_of(batch.column(2)):
                mine = (owner >= words.first) & (owner < words.first + len(words.bounds) - 1)
                at = places[mine] + words.bounds[owner[mine] - words.first]
                count = len(words.hashes)
                change = np.zeros(count + 1, np.int64)
                np.add.at(change, np.maximum(at - (window - PREFIX), 0), 1)
                np.add.at(change, at + 1, -1)
                start = np.flatnonzero((np.cumsum(change)[:max(0, count - window + 1)] > 0) & _in_one_row(words, window)) \
                    if count >= window else np.zeros(0, np.int64)
                high = ngrams(words.hashes, window)[start].view(np.int64)
                low = ngrams(words.hashes, window, 0xA24BAED4963EE407)[start].view(np.int64)
                row = words.rows[start]
                own = ids[row + words.first]
                order = np.lexsort((own, low, high))
                same = (high[order][1:] == high[order][:-1]) & (low[order][1:] == low[order][:-1])
                group = np.concatenate([[0], np.cumsum(~same)]) if len(order) else order
                first = own[order][np.searchsorted(group, group)]
                known = np.zeros(len(start), bool)
                known[order] = first < own[order]
                at = start - words.bounds[row]
                high, low = np.where(known, own, high), np.where(known, at, low)
                source = pa.array(row + words.first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own), batch.column(1).take(source), pa.array(at.astype(np.int32)), pa.array(high), pa.array(low),
                     pa.array(known)], names=["id", "text_hash", "start", "high", "low", "known"])

    return docs.select("id", "text_hash", "text", "places").mapInArrow(
        grow, "id bigint, text_hash bigint, start int, high bigint, low bigint, known boolean")


def remove_repeats(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every word covered by a run of ``window`` words that also starts in a document with a smaller key.

    Returns one row per row of ``docs``: the key, ``n_words``, ``n_removed`` and
    ``kept``, the other words joined by one space. Words end at ASCII white
    space. Repeats are judged on the texts as given. The key is a whole number.
    A null or empty text has no words. Rows without a key stay whole and are
    nobody's earlier document, and rows that repeat a key are no earlier than
    each other. Other columns of ``docs`` are not read. An empty table gives an
    empty result.
    """
    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    owned = texts.where(F.col("id").isNotNull())
    # Copies of a whole text need no tree: the first of them keeps it.
    twins = owned.select("id", "text_hash", F.hash("text").alias("second"), F.length("text").alias("size"))
    same = ["text_hash", "second", "size"]
    copies = twins.join(twins.groupBy(*same).agg(F.min("id").alias("first")), same).where("first < id")
    copies = store(copies.select("id", "text_hash").distinct(), "repeat-copies")

    branches = store(_branches(owned, window), "repeat-branches")
    shared = branches.groupBy("prefix").agg(F.min("text_hash").alias("a"), F.max("text_hash").alias("b")).where("a != b")
    shared = store(shared.select("prefix"), "repeat-prefixes")  # so that Spark can split the join at frequent ones
    places = (branches.join(shared, "prefix", "left_semi").groupBy("id", "text_hash")
              .agg(F.collect_set("at").alias("places")).join(copies, ["id", "text_hash"], "left_anti"))
    nodes = _nodes(owned.join(places, ["id", "text_hash"]), window)
    first = F.min("id").over(Window.partitionBy("high", "low"))
    repeated = nodes.withColumn("first", first).where("known or first < id").select("id", "text_hash", "start")
    repeated = repeated.unionByName(copies.withColumn("start", F.lit(WHOLE)))
    starts = repeated.groupBy("id", "text_hash").agg(F.collect_set("start").alias("starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for body, starts in zip(batch.column(1), batch.column(2)):
                words = body.as_py().encode().split()
                total.append(len(words))
                if starts.is_valid and len(words) >= window:
                    at = starts.values.to_numpy()
                    change = np.zeros(len(words) + 1, np.int32)
                    if at.min() == WHOLE:
                        change[0] = 1
                    else:
                        change[at] += 1
                        change[at + window] -= 1
                    words = [w for w, gone in zip(words, (np.cumsum(change) > 0).tolist()) if not gone]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=[key, "n_words", "n_removed", "kept"])

    return texts.join(starts, ["id", "text_hash"], "left").select("id", "text", "starts").mapInArrow(
        cut, f"`{key}` bigint, n_words bigint, n_removed bigint, kept string")


def corpus_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 50 words or more of an earlier one, and a digest of what stays."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
