"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints within ``distance`` bits of each other agree in at least two of
``distance + 2`` blocks of bits, so each is sent to one bucket per pair of
blocks. A bucket is searched with a BK-tree: children hang below their parent by
their Hamming distance to it, and only edges within the radius are followed.
Buckets above ``TREE_SIZE`` are split into shards that meet in pairs, so a tree
has a size bound however many fingerprints a bucket holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.session import cut_lineage, store

SHINGLE, DISTANCE, SEED = 3, 3, 42
TREE_SIZE = 2000
COUNTED_AT_ONCE = 1 << 15  # shingles whose bits are added up in one step


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of the word shingles of ``text``, repeats included; 0 without words.

    Words end at ASCII white space and A-Z count as lower case. Fewer than
    ``shingle`` words are one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    rows = zip(*(words[i:] for i in range(min(shingle, len(words)))))
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), map(b" ".join, rows)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, COUNTED_AT_ONCE):
        part = hashes[at:at + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and its text's fingerprint ``fp``, as a signed long."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = np.fromiter((fingerprint(x.as_py(), shingle) for x in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fp.view(np.int64))], names=[key, "fp"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(read, f"`{key}` {kind}, fp bigint")


class BKTree:
    """Distinct 64-bit values under the Hamming distance."""

    def __init__(self, value: int):
        self.root: tuple[int, dict] = (value, {})

    def search_and_add(self, value: int, radius: int) -> list[int]:
        """Values in the tree within ``radius`` of ``value``, which then joins them."""
        near, todo = [], [self.root]
        while todo:
            at, children = todo.pop()
            d = (at ^ value).bit_count()
            if d <= radius:
                near.append(at)
            if len(children) <= 2 * radius:
                todo += [child for edge, child in children.items() if d - radius <= edge <= d + radius]
            else:
                todo += [children[edge] for edge in range(d - radius, d + radius + 1) if edge in children]
        at, children = self.root
        while (d := (at ^ value).bit_count()) in children:
            at, children = children[d]
        children[d] = (value, {})
        return near


def links_in_bucket(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect all ``values`` within ``radius`` of each other, directly or in steps."""
    if len(values) == 2:
        if (values[0] ^ values[1]).bit_count() <= radius:
            yield values[0], values[1]
        return
    tree, root = BKTree(values[0]), {values[0]: values[0]}

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for value in values[1:]:
        root[value] = value
        for other in tree.search_and_add(value, radius):
            a, b = find(value), find(other)
            if a != b:  # already joined values need no further link
                root[a] = b
                yield value, other


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints ``fp`` within ``distance`` bits."""
    blocks = distance + 2
    cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << (cuts[b + 1] - cuts[b])) - 1) << cuts[b] for b in pair) for pair in combinations(range(blocks), 2)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    buckets = prints.select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)
    ])).alias("bucket")).select("fp", "bucket.*")
    sizes = buckets.groupBy("pair", "bits").agg(F.count("*").alias("n")).where("n > 1")
    # A bucket of several shards has each fingerprint once for every pair that its shard is in.
    shards = F.ceil(F.col("n") / TREE_SIZE).cast("int")
    members = (buckets.join(sizes, ["pair", "bits"]).withColumn("shards", shards)
               .withColumn("own", F.pmod(F.xxhash64("fp"), F.col("shards")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
               .select("pair", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fp"))
    place = ["pair", "bits", "low", "high"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((0, 5), np.int64)

        def found(rows: np.ndarray) -> pa.RecordBatch:
            edges = np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(1)) + 1
            a: list[int] = []
            b: list[int] = []
            values = rows[:, 4].view(np.uint64).tolist()
            bounds = [0, *edges.tolist(), len(values)]
            for start, end in zip(bounds, bounds[1:]):
                for x, y in links_in_bucket(values[start:end], distance):
                    a.append(x), b.append(y)
            return pa.RecordBatch.from_arrays([pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)], names=["a", "b"])

        for batch in batches:
            rows = np.concatenate([kept, np.stack([c.to_numpy() for c in batch.columns], 1).astype(np.int64)])
            other = np.flatnonzero((rows[:, :4] != rows[-1:, :4]).any(1))
            last = int(other[-1]) + 1 if len(other) else 0
            kept = rows[last:]  # the last bucket may go on in the next batch
            if last:
                yield found(rows[:last])
        if len(kept):
            yield found(kept)

    return members.repartition(*place).sortWithinPartitions(*place).mapInArrow(search, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Group documents whose fingerprints link at ``distance`` or fewer differing bits.

    Returns one row per row of ``docs``: the key, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest key that links reach, its own included.
    Null, empty and wordless texts have fingerprint zero and link like others. A
    row without a key is grouped too, but never names a group; a group of such
    rows alone has a null id. Repeated rows share a group. Other columns of
    ``docs`` are not read. An empty table gives an empty result.
    """
    prints = cut_lineage(fingerprints(docs, shingle, key, text))
    classes = prints.groupBy("fp").agg(F.min(key).alias("least"))
    roots = connected_components(near_links(classes.select("fp"), distance)).withColumnRenamed("node", "fp")
    rooted = classes.join(roots, "fp", "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return prints.join(groups.select("fp", "component_id"), "fp").select(
        key, F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def deduplicate(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE, key: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest key; all columns stay.

    Texts alone decide what is a duplicate: rows that share a key but not their text stay, and copies without a key go.
    """
    row = "_" * (1 + max(map(len, docs.columns)))  # a name that docs lacks
    place = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.monotonically_increasing_id().alias("id"))
    rows = store(docs.withColumn(row, place), "near-duplicates")  # each row has one id from here on
    others = near_duplicates(rows, shingle, distance, row).where(F.col(row)["id"] != F.col("component_id")["id"])
    others = others.select(F.col(row)["id"].alias("other"))
    return rows.join(others, rows[row]["id"] == others["other"], "left_anti").select(*docs.columns)


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the near-duplicate group that each belongs to."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
