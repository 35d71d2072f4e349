"""Valuing sales in CRC: the reporting view, the pending set and the backfill.

The calendar holds one row per day, so its size is bounded by the days it
spans (tens of thousands of rows for a century); it is broadcast and the fact
table is never shuffled to be valued.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import currency_code, times_rate


def _rates(calendar: DataFrame) -> DataFrame:
    # One row per idDate by construction: a bounded broadcast.
    return F.broadcast(calendar.select(F.col("idDate").alias("date_key"), F.col("tc_usd_crc").alias("rate")))


def fact_sales_crc(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Reporting view: facts with a calendar row, valued in CRC.

    total_crc_final is the stored CRC total when not null (a stored 0 stays 0),
    else total_usd times that day's rate rounded half-up to 6 places (rate 0
    gives 0), else null. Facts whose date has no calendar row are not shown.
    """
    key = "date_key" if "date_key" in fact.columns else "idDate"
    joined = fact.join(_rates(calendar).withColumnRenamed("date_key", key), key, "inner")
    final = F.coalesce(F.col("total_crc"), times_rate("total_usd", "rate"))
    return joined.withColumn("total_crc_final", final.cast("decimal(21,6)")).drop("rate")


def lacks_crc() -> Column:
    """True for a fact with a USD total and no (or zero) CRC total."""
    return F.col("total_usd").isNotNull() & (F.coalesce("total_crc", F.lit(0)) == 0)


def pending_conversions(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Facts the backfill converts: a USD total, no (or zero) CRC total, and a non-null rate that day."""
    key = "date_key" if "date_key" in fact.columns else "idDate"
    joined = fact.join(_rates(calendar).withColumnRenamed("date_key", key), key, "inner")
    pending = lacks_crc() & F.col("rate").isNotNull()
    return joined.where(pending)


def backfill_crc(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every fact row, with CRC totals filled for pending rows and a ``converted`` flag.

    A left join keeps facts without a calendar row unchanged; no row is added
    or removed.
    """
    key = "date_key" if "date_key" in fact.columns else "idDate"
    joined = fact.join(_rates(calendar).withColumnRenamed("date_key", key), key, "left")
    pending = lacks_crc() & F.col("rate").isNotNull()
    return (joined
            .withColumn("converted", F.coalesce(pending, F.lit(False)))
            .withColumn("total_crc", F.when(F.col("converted"), times_rate("total_usd", "rate"))
                        .otherwise(F.col("total_crc")).cast("decimal(21,6)"))
            .drop("rate")
            .select(*fact.columns, "converted"))


def value_net_rows(net: DataFrame, calendar: DataFrame, how: str = "inner") -> DataFrame:
    """Net ERP rows valued in CRC as the reporting view values them.

    currency: stripped, upper-cased, COL read as CRC. A CRC amount is its own
    value; a USD amount is converted at its doc_date's rate (null without a
    rate); other currencies have no value. ``how='inner'`` drops rows whose
    date has no calendar row.
    """
    cal = F.broadcast(calendar.select(F.col("date").alias("doc_date"), F.col("tc_usd_crc").alias("rate"),
                                      F.lit(True).alias("in_calendar")))
    cur = currency_code("doc_cur")
    return (net.join(cal, "doc_date", how)
            .withColumn("currency", cur)
            .withColumn("crc", F.when(F.col("currency") == "CRC", F.col("amount").cast("decimal(21,6)"))
                        .when(F.col("currency") == "USD", times_rate("amount", "rate"))))
