from __future__ import annotations

import zlib
from collections import Counter

from pyspark.sql import functions as F

from starmart.llm.sharding import jump_shard, shard_documents


def test_every_row_gets_its_size_and_a_gapless_slot(odd_documents):
    got = shard_documents(odd_documents, 4).collect()
    wanted = Counter((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode()))
                     for r in odd_documents.collect())
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == wanted
    for shard in range(4):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    assert {r.law for r in got} == {"key"}


def test_growth_moves_rows_to_the_new_shard_only(spark):
    keys = spark.range(20_000)
    for shards in (1, 16, 40):
        rows = keys.select(jump_shard(F.col("id"), shards).alias("a"), jump_shard(F.col("id"), shards + 1).alias("b")).collect()
        moved = [r for r in rows if r.a != r.b]
        assert all(r.b == shards for r in moved)
        assert abs(len(moved) / len(rows) - 1 / (shards + 1)) < 0.02
        sizes = Counter(r.a for r in rows)
        assert len(sizes) == shards and max(sizes.values()) < 1.3 * len(rows) / shards


def test_one_key_on_many_rows_keeps_gapless_slots(spark):
    rows = spark.range(0, 9000, 1, 7).select(F.lit(5).alias("doc_id"), F.lit("same").alias("text"))
    got = shard_documents(rows).agg(F.countDistinct("slot"), F.max("slot"), F.countDistinct("shard")).first()
    assert tuple(got) == (9000, 8999, 1)


def test_empty_table(no_documents):
    assert shard_documents(no_documents).count() == 0
