"""Daily invoiced quantity and amount per currency, kept current as invoice lines stream in.

A line counts once it and its header have both arrived. Headers are unique
per entry, so every line pairs with its header exactly once: in the batch
where the later of the two arrives. Each batch therefore adds

    (its lines x headers received so far)  +  (earlier lines x its headers)

aggregated to (doc_date, currency). Those deltas are tiny (one row per day and
currency touched) and are stored per batch id, so a replayed batch rewrites
its own delta instead of adding it twice. The maintained table is the sum of
all deltas; each batch also writes the new totals of the days it touched
(``<root>/updates``), whatever the age of those days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions import currency_code
from starmart.streaming.store import bucket_of, read_or_empty, write_partitions

DEFAULT_BUCKETS = 64

ENVELOPE = ("kind string, doc_entry long, doc_date date, doc_cur string, line_num int, "
            "quantity decimal(21,6), line_total decimal(21,6)")
STORED = ENVELOPE + ", bucket int, batch_id long"
DELTA = "doc_date date, currency string, lines long, quantity decimal(31,6), amount decimal(31,6)"


def _envelope(df: DataFrame, kind: str) -> DataFrame:
    types = dict(c.split(" ", 1) for c in ENVELOPE.split(", "))
    return df.select(F.lit(kind).alias("kind"), *[
        (F.col(n) if n in df.columns else F.lit(None)).cast(t).alias(n) for n, t in types.items() if n != "kind"])


def _sum(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("doc_date", "currency").agg(
        F.count("*").alias("lines"),
        F.sum("quantity").cast("decimal(31,6)").alias("quantity"),
        F.sum("line_total").cast("decimal(31,6)").alias("amount"))


def _process(root: str, buckets: int):
    received, deltas, updates = f"{root}/received", f"{root}/deltas", f"{root}/updates"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("bucket", bucket_of("doc_entry", buckets)).withColumn(
            "batch_id", F.lit(batch_id).cast("long"))
        write_partitions(rows, received, ["kind", "bucket", "batch_id"])
        store = read_or_empty(spark, received, STORED)
        heads = store.where(F.col("kind") == "header").select(
            "doc_entry", "doc_date", currency_code("doc_cur").alias("currency"), "batch_id")
        lines = store.where(F.col("kind") == "line").select("doc_entry", "quantity", "line_total", "batch_id")
        now = F.col("batch_id") == batch_id
        upto = F.col("batch_id") <= batch_id
        new_lines = lines.where(now).drop("batch_id").join(heads.where(upto).drop("batch_id"), "doc_entry")
        old_lines = (lines.where(F.col("batch_id") < batch_id).drop("batch_id")
                     .join(heads.where(now).drop("batch_id"), "doc_entry"))
        delta = _sum(new_lines.unionByName(old_lines)).withColumn("batch_id", F.lit(batch_id).cast("long"))
        # An empty delta still gets its partition, so a replay with nothing new stays empty.
        marker = spark.createDataFrame([(batch_id,)], "batch_id long").select(
            *[F.lit(None).cast(t).alias(n) for n, t in (c.split(" ", 1) for c in DELTA.split(", "))],
            "batch_id")
        write_partitions(delta.unionByName(marker), deltas, ["batch_id"])
        all_deltas = read_or_empty(spark, deltas, DELTA + ", batch_id long").where(
            F.col("lines").isNotNull() & (F.col("batch_id") <= batch_id))
        touched = delta.select(F.col("doc_date").alias("day"), F.col("currency").alias("code"))
        same = F.col("doc_date").eqNullSafe(F.col("day")) & F.col("currency").eqNullSafe(F.col("code"))  # null is a currency here
        totals = _total(all_deltas.join(touched, same, "left_semi"))
        write_partitions(totals.withColumn("batch_id", F.lit(batch_id).cast("long")), updates, ["batch_id"])

    return run


def _total(deltas: DataFrame) -> DataFrame:
    # Null currencies form their own group: groupBy treats nulls as one key.
    return deltas.groupBy("doc_date", "currency").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("quantity").cast("decimal(31,6)").alias("quantity"),
        F.sum("amount").cast("decimal(31,6)").alias("amount"))


def start_daily_sales(spark: SparkSession, invoices: DataFrame, invoice_lines: DataFrame, root: str,
                      checkpoint: str, buckets: int = DEFAULT_BUCKETS,
                      available_now: bool = True) -> StreamingQuery:
    """Start the job over the invoice header and line streams; state and result live below ``root``."""
    stream = _envelope(invoices, "header").unionByName(_envelope(invoice_lines, "line"))
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_process(root, buckets)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """The maintained daily totals: one row per doc_date and currency."""
    deltas = read_or_empty(spark, f"{root}/deltas", DELTA + ", batch_id long").where(F.col("lines").isNotNull())
    return _total(deltas).select("doc_date", "currency", "lines", "quantity", "amount")
