"""Order-dependent computations over a whole table without a single-task window.

Both steps of each computation, the count per partition and the numbering of its
rows, read one stored copy of the partitioned rows. Planning the partitioning
twice could deal the rows out differently and lose or repeat numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import cut_lineage


def _stored(df: DataFrame) -> DataFrame:
    """``df`` stored once, with its partition ``_pid`` and a position ``_mid`` that grows within it."""
    return (cut_lineage(df).withColumn("_mid", F.monotonically_increasing_id())
            .withColumn("_pid", F.shiftright("_mid", 33)))


def _before(value: str) -> Column:
    """Sum of ``value`` over the partitions before this one (one row per partition)."""
    return F.coalesce(F.sum(value).over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def in_order(df: DataFrame, order: list[Column | str]) -> DataFrame:
    """``df`` stored in the total order ``order``, ready for :func:`max_before`."""
    return _stored(df.repartitionByRange(*order).sortWithinPartitions(*order))


def max_before(rows: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` among earlier rows of equal ``keys`` (not null), or null.

    ``rows`` come from :func:`in_order`, ordered by ``keys`` first. A group may
    spread over many partitions: each works out its own maxima, and one row per
    partition tells the next ones what came before.
    """
    earlier = Window.partitionBy("_pid", *keys).orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_here", F.max(value).over(earlier))
    # Only the last group of a partition can go on in the next one.
    ends = rows.groupBy("_pid").agg(F.max_by(F.struct(*keys), "_mid").alias("_group"),
                                    F.max_by(F.greatest("_here", value), "_mid").alias("_top"))
    carried = ends.select(F.lead("_pid").over(Window.orderBy("_pid")).alias("_pid"), "_group.*",
                          F.max("_top").over(Window.partitionBy("_group").orderBy("_pid")).alias("_carried"))
    return (rows.join(F.broadcast(carried), ["_pid", *keys], "left")
            .withColumn(out, F.greatest("_here", "_carried")).drop("_here", "_carried"))


def number_rows(df: DataFrame, order: list[Column | str], out: str) -> DataFrame:
    """Add ``out``: 1, 2, ... in the total order ``order``, each number exactly once."""
    ranged = in_order(df, order)
    parts = ranged.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    parts = parts.select("_pid", "_first", _before("_n").alias("_offset"))
    # parts has one row per partition: a bounded broadcast.
    return (ranged.join(F.broadcast(parts), "_pid")
            .withColumn(out, F.col("_offset") + F.col("_mid") - F.col("_first") + 1)
            .drop("_pid", "_mid", "_first", "_offset"))


def running_total(df: DataFrame, order: list[Column], value: str, out: str) -> DataFrame:
    """Add ``out``: the running sum of ``value`` in the total order ``order`` over the whole table."""
    ranged = in_order(df, order)
    parts = ranged.groupBy("_pid").agg(F.sum(value).alias("_part"))
    parts = parts.select("_pid", _before("_part").alias("_offset"))
    local = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.join(F.broadcast(parts), "_pid")
            .withColumn(out, F.col("_offset") + F.sum(value).over(local))
            .drop("_pid", "_mid", "_offset"))


def number_within(df: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Add ``out``: 0, 1, ... within each group of equal ``keys`` (not null), in no set order.

    Rows are numbered per group and partition, then moved on by the group's
    rows in earlier partitions, so a group of any size stays spread out.
    """
    rows = _stored(df)
    counts = rows.groupBy(*keys, "_pid").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(*keys, "_pid").orderBy("_mid"))
    return (rows.withColumn("_local", local).join(offsets, [*keys, "_pid"])
            .withColumn(out, F.col("_offset") + F.col("_local") - 1)
            .drop("_pid", "_mid", "_local", "_offset"))
