"""The calendar's rates, upserted as rate-file lines stream in, in line order.

Each batch parses its lines as the batch load does, keeps the first line per
date within the batch, and upserts into the calendar table kept below
``<root>/calendar`` (partitioned by year). For a date already present, the
stored row wins unless the new line comes earlier in the file, so the earliest
line keeps precedence and a replayed batch changes nothing. Only the years a
batch touches are read and rewritten; the merged years are checkpointed in
the shared checkpoint folder first, so the rewrite never reads the files it
replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmart import schemas as S
from starmart.operators import calendar as cal
from starmart.session import cut_lineage
from starmart.streaming.store import read_or_empty, write_partitions

CALENDAR_COLUMNS = [f.name for f in S.DIM_TIME.fields]
STORED = T.StructType(S.DIM_TIME.fields + [T.StructField("line_no", T.LongType())])


def _process(root: str):
    path = f"{root}/calendar"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        quotes = cal.first_quote_per_date(cal.parse_rate_lines(batch))
        incoming = quotes.select(*[v.alias(k) for k, v in cal.calendar_columns("date").items()],
                                 F.col("rate").cast(S.RATE).alias("tc_usd_crc"), "line_no")
        years = [r["year"] for r in incoming.select("year").distinct().collect()]
        if not years:
            return
        existing = read_or_empty(spark, path, STORED).where(F.col("year").isin(years))
        both = existing.select(*CALENDAR_COLUMNS, "line_no").unionByName(
            incoming.select(*CALENDAR_COLUMNS, "line_no"))
        first = Window.partitionBy("idDate").orderBy("line_no")
        merged = (both.withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_n"))
        write_partitions(cut_lineage(merged), path, ["year"])

    return run


def start_rate_upsert(spark: SparkSession, rate_lines: DataFrame, root: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start upserting a stream of (line_no, fecha, tipocambio_usd_crc) rows into the calendar below ``root``."""
    writer = (rate_lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_process(root)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_streamed_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The calendar the stream maintains, in the calendar dimension's columns."""
    return read_or_empty(spark, f"{root}/calendar", STORED).select(
        *[F.col(f.name).cast(f.dataType) for f in S.DIM_TIME.fields])
