"""Choose documents that look like a target set, by importance resampling.

Two generative models count hashed words and word pairs: one over documents
rated good, one over all documents. A document's importance is the ratio of its
likelihoods under the two, as the mean over its n-grams, so that length alone
neither helps nor harms. Adding a Gumbel draw to the scaled logarithm and taking the top of the list
samples without replacement in proportion to importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.wordhash import LETTERS, Words, ngrams, words_of
from starmart.operators.ordering import number_rows

BUCKETS = 10_000
SHARE = 0.5  # of the documents that are selected
TARGET_DOCS = 100_000  # documents that the target model is fitted on
SHARPNESS = 20.0  # how much importance weighs against chance


def _buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every word and of every pair of neighbours in one row."""
    row = words.rows
    pairs = ngrams(words.hashes, 2)
    inside = row[:-1] == row[1:] if len(pairs) else np.zeros(0, bool)
    hashes = np.concatenate([words.hashes, pairs[inside]])
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([row, row[:-1][inside] if len(pairs) else row[:0]])


def count_ngrams(docs: DataFrame, target: str = "target", text: str = "text") -> np.ndarray:
    """N-grams by bucket: of the texts where ``target`` holds, and of all. One pass; each task adds up its own counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            wanted = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for words in words_of(batch.column(0), LETTERS):
                bucket, row = _buckets(words)
                total[0] += np.bincount(bucket[wanted[words.first + row]], minlength=BUCKETS)
                total[1] += np.bincount(bucket, minlength=BUCKETS)
        model, at = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(model), pa.array(at), pa.array(total[model, at])], names=["model", "bucket", "n"])

    out = np.zeros((2, BUCKETS), np.int64)
    counted = docs.select(text, target).mapInArrow(count, "model bigint, bucket bigint, n bigint")
    for model, bucket, n in counted.groupBy("model", "bucket").sum("n").collect():  # 2 * BUCKETS rows at most
        out[model, bucket] = n
    return out


def importance(docs: DataFrame, target: np.ndarray, every: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and ``log_ratio``: mean log ratio of the two models over a text's n-grams; 0 without words."""
    ratio = np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((every + 1) / (every.sum() + BUCKETS))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(len(batch))
            for words in words_of(batch.column(1), LETTERS):
                bucket, row = _buckets(words)
                n = len(words.bounds) - 1
                out[words.first:words.first + n] = np.bincount(row, ratio[bucket], n) / np.maximum(1, np.bincount(row, minlength=n))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out)], names=[key, "log_ratio"])

    return docs.select(key, text).mapInArrow(weigh, f"`{key}` {docs.schema[key].dataType.simpleString()}, log_ratio double")


def resample(docs: DataFrame, good: DataFrame, share: float = SHARE, target_docs: int = TARGET_DOCS, seed: int = 17,
             key: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``share`` of ``docs`` without replacement, by their likeness to the documents whose keys ``good`` holds.

    The target model is fitted on at most ``target_docs`` keys of ``good``, drawn
    by hash, so only that many keys are sent to the tasks and no text is ever
    shuffled. The other model counts all documents, and all are weighed.

    Returns one row per row of ``docs``: the key, ``log_ratio``, ``draw`` (the
    value that rows are ranked by), ``rank`` from 1 and ``selected``. The draw
    depends on the key, ``seed`` and text alone, so a rerun selects the same
    rows. Null, empty and wordless texts have a ratio of 0. Repeated rows and rows
    without a key are drawn like any other; a null in ``good`` names none. Other columns are not read. An empty
    table gives an empty result, and an empty ``good`` a draw by chance.
    """
    drawn = good.select(F.col(key).alias("_good")).where("_good is not null").distinct().orderBy(
        F.xxhash64("_good", F.lit(seed)), "_good").limit(target_docs)
    target, every = count_ngrams(docs.select(key, text).join(F.broadcast(drawn), F.col(key) == F.col("_good"), "left").select(
        text, F.col("_good").isNotNull().alias("target")), "target", text)
    target = target if target.any() else every
    chance = (F.shiftrightunsigned(F.xxhash64(key, "log_ratio", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    drawn = importance(docs, target, every, key, text).withColumn(
        "draw", F.col("log_ratio") * SHARPNESS - F.log(-F.log(chance)))
    ranked = number_rows(drawn, [F.desc("draw"), F.col(key)], "rank")
    wanted = round(share * docs.count())
    return ranked.select(key, "log_ratio", "draw", "rank", (F.col("rank") <= wanted).alias("selected"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of every document against those rated good, and the half that resampling selects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return resample(spark.read.parquet(f"{folder}/documents.parquet"), labels.where("quality = 1"))
