"""Spread documents over shards by jump consistent hashing.

A key starts on shard 0 and jumps to later ones; where it lands depends on the
key and the number of shards alone. With one more shard, a row stays or moves to
the new shard. There is no ring table to build, keep or send.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.ordering import number_within

FIRST_JUMPS = 32  # a key jumps about ln(shards) times; the few that need more go on below


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of ``key``, from 0 to ``shards - 1``. Null is a key like any other.

    The draw for each jump is a hash of the key and the shard it stands on, so
    the way is the same for every number of shards and only its end differs.
    """
    def step(at: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, at["next"]), 33) + F.lit(1)
        leap = ((at["next"] + F.lit(1)) * F.lit(float(1 << 31)) / draw).cast("long")
        return F.when(at["next"] < shards, F.struct(at["next"].alias("shard"), leap.alias("next"))).otherwise(at)

    def jump(start: Column, times: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(times)), start, lambda at, _: step(at))

    origin = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    at = jump(origin, min(shards, FIRST_JUMPS))
    if shards > FIRST_JUMPS:
        at = F.when(at["next"] < shards, jump(at, shards)).otherwise(at)
    return at["shard"].cast("int")


def shard_documents(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every row of ``docs`` in a shard and give it a gapless slot there.

    Returns the key, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``law`` (always ``key``), ``shard``, ``slot`` (from 0 in each shard) and
    ``grown_shard``, the shard with one more of them. A null text counts as
    empty. Rows without a key share one shard; repeated rows share a shard and
    have slots of their own. Other columns of ``docs`` are not read. An empty
    table gives an empty result.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    placed = docs.select(F.col(key), (F.octet_length(body).cast("long") + 1).alias("size"),
                         F.crc32(body).alias("text_crc32"), F.lit("key").alias("law"),
                         jump_shard(F.col(key), shards).alias("shard"),
                         jump_shard(F.col(key), shards + 1).alias("grown_shard"))
    return number_within(placed, ["shard"], "slot").select(
        key, "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards that stay put when more are added."""
    return shard_documents(spark.read.parquet(f"{folder}/documents.parquet"))
