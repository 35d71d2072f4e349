"""Find benchmark passages in training documents by shared word n-grams.

The benchmark's n-grams are broadcast in a hash table, each under its longest
word, which is seldom a frequent one. One pass over the documents looks every
word up there and compares the n-gram around each hit word by word. Where the
benchmark has more n-grams than ``BLOCK``, it is broadcast and searched one
block after another, so that a broadcast never outgrows an executor.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # between words, once A-Z are lower case
BLOCK = 200_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words of ``text``: runs of digits, ASCII letters in lower case and non-ASCII characters."""
    plain = F.octet_length(text) == F.char_length(text)  # lower() is fast, and right for ASCII only
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, GAP), "")


def benchmark_windows(benchmark: DataFrame, n: int, item: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct n-grams of the items: ``gram``, ``items`` that hold it, ``longest`` word (its place) and that word's ``hash``.

    An item of fewer than ``n`` words, but not none, is one shorter window.
    """
    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), words(F.col(text)).alias("w"))
    rows = rows.where(F.size("w") > 0).withColumn("k", F.least(F.size("w"), F.lit(n)))
    grams = rows.select("item", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("w") - F.col("k") + 1), lambda i: F.slice("w", i, F.col("k")))).alias("gram"))
    longest = F.array_max(F.transform("gram", lambda x, i: F.struct(F.length(x).alias("size"), i.alias("at"))))["at"]
    return (grams.groupBy("gram").agg(F.collect_set("item").alias("items")).withColumn("longest", longest)
            .withColumn("hash", F.xxhash64(F.col("gram")[F.col("longest")])))


def _scan(docs: DataFrame, windows: DataFrame, counting: bool) -> DataFrame:
    """Occurrences of the windows: words ``at`` up to ``past`` and ``items``; if ``counting``, also a row for
    each document without ``items``, where ``at`` is its number of words.

    The latter comes from an empty word behind the last one, which the broadcast table holds too.
    """
    if counting:
        windows = windows.unionByName(windows.sparkSession.range(1).select(F.xxhash64(F.lit("")).alias("hash")), True)
    spelled = docs.select("id", "text_hash", "w", F.posexplode(F.array_append("w", F.lit(""))).alias("place", "word"))
    first = F.col("place") - F.coalesce("longest", F.lit(0))
    same = F.when(first >= 0, F.slice("w", F.greatest(first, F.lit(0)) + 1, F.size("gram")) == F.col("gram"))
    return (spelled.join(F.broadcast(windows), F.xxhash64("word") == F.col("hash"))
            .where(F.col("gram").isNull() | same)
            .select("id", "text_hash", first.alias("at"), (first + F.size("gram")).alias("past"), "items"))


def _covered(spans: Column) -> Column:
    """Number of words in the union of the sorted ``spans``."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(spans, start, lambda done, x: F.struct(
        (done["n"] + F.greatest(F.lit(0), x["past"] - F.greatest(x["at"], done["reach"]))).alias("n"),
        F.greatest(done["reach"], x["past"]).alias("reach")), lambda done: done["n"])


def _measured(docs: DataFrame, benchmark: DataFrame, n: int, key: str, text: str) -> DataFrame:
    """For each distinct key and text: ``id``, ``text_hash``, ``n_words``, ``copies``, ``items`` and the ``spans`` they cover."""
    windows = benchmark_windows(benchmark, n)
    blocks = max(1, -(-windows.count() // BLOCK))
    split = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_hash"),
                        words(F.coalesce(F.col(text), F.lit(""))).alias("w"))
    found = reduce(DataFrame.unionByName, [
        _scan(split, windows if blocks == 1 else windows.where(F.pmod("hash", F.lit(blocks)) == b), b == 0)
        for b in range(blocks)])
    whole, hit = F.col("items").isNull(), F.col("items").isNotNull()
    return found.groupBy("id", "text_hash").agg(
        F.max(F.when(whole, F.col("at"))).cast("long").alias("n_words"), F.count_if(whole).cast("int").alias("copies"),
        F.array_sort(F.collect_set(F.when(hit, F.struct("at", "past")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, n: int = 10, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Measure how much of each document the benchmark's windows of ``n`` words cover.

    Returns one row per row of ``docs``: the key, ``n_words``, ``n_hit`` (words
    inside an occurrence of a window), ``n_items`` (items with such a window),
    ``items`` (their ids as sorted strings) and ``contaminated``. A null or
    wordless text has no words and is clean. Repeated rows get equal results, as
    do rows without a key. Items without words are passed over. Other columns of
    ``docs`` are not read. Empty tables give empty or clean results.
    """
    rows, n_hit = _measured(docs, benchmark, n, key, text), _covered(F.col("spans")).cast("long")
    return (rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(F.col("id").alias(key), "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                    "items", (F.size("spans") > 0).alias("contaminated")))


def decontaminate(docs: DataFrame, benchmark: DataFrame, n: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark window; all columns stay.

    Rows are told apart by key and text, so a missing or shared key neither saves a row nor condemns it.
    """
    bad = _measured(docs, benchmark, n, key, text).where(F.size("spans") > 0).select("id", "text_hash")
    same = docs[key].eqNullSafe(bad["id"]) & (F.xxhash64(docs[text]) == bad["text_hash"])
    return docs.join(bad, same, "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document consists of benchmark passages of ten words or more."""
    found = find_contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                               spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
