"""Streaming jobs converge to the batch results, with late headers and a restart between runs."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.operators import calendar as cal
from starmart.streaming import (read_daily_sales, read_streamed_calendar, start_daily_sales,
                                start_rate_upsert)


def D(x):
    return Decimal(str(x))


TS = dt.datetime(2024, 1, 1)
INVOICES = [(1, 101, dt.date(2024, 1, 2), "C1", 7, "USD", TS), (2, 102, dt.date(2019, 5, 3), "C2", None, " col", TS),
            (3, 103, dt.date(2024, 2, 4), "C1", 7, "", TS)]
LINES = [(1, 0, "A", D(10), D(100)), (1, 1, "B", D(1), D(5)), (2, 0, "A", D(3), D(30)), (2, 0, "A", D(3), D(30)),
         (3, 0, None, D(0), D(9)), (9, 0, "A", D(1), D(1))]
CREDITS = [(1, 501, dt.date(2024, 3, 1), "C1", 7, "USD", TS), (2, 502, dt.date(2024, 3, 2), "c2 ", None, "CRC", TS)]
CREDIT_LINES = [(1, 0, "A", D(10), D(100), 1, 0), (2, 0, "A", D(1), D(10), None, None), (2, 1, "B", D(1), D(5), 1, 1)]


def _inbox(spark, base, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{base}/{name}")


def test_daily_sales_stream_counts_each_line_once(spark, scratch):
    inbox = os.path.join(scratch, "in")
    root, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    _inbox(spark, inbox, "lines", LINES[:3], S.INVOICE_LINE)
    _inbox(spark, inbox, "inv", INVOICES[:2], S.DOCUMENT_HEADER)
    for late in (False, True, True):     # the last run has nothing new: a restart must not double count
        if late and not os.path.exists(f"{inbox}/lines/_late"):
            _inbox(spark, inbox, "lines", LINES[3:], S.INVOICE_LINE)
            _inbox(spark, inbox, "inv", INVOICES[2:], S.DOCUMENT_HEADER)
            os.makedirs(f"{inbox}/lines/_late")
        heads = spark.readStream.schema(S.DOCUMENT_HEADER).parquet(f"{inbox}/inv")
        lines = spark.readStream.schema(S.INVOICE_LINE).parquet(f"{inbox}/lines")
        start_daily_sales(spark, heads, lines, root=root, checkpoint=ckpt, buckets=4).awaitTermination()
    got = {(r["doc_date"], r["currency"]): (r["lines"], r["quantity"], r["amount"])
           for r in read_daily_sales(spark, root).collect()}
    assert got == {(dt.date(2024, 1, 2), "USD"): (2, D(11), D(105)),
                   (dt.date(2019, 5, 3), "CRC"): (2, D(6), D(60)),
                   (dt.date(2024, 2, 4), None): (1, D(0), D(9))}


def test_rate_stream_keeps_earliest_line(spark, scratch):
    inbox = os.path.join(scratch, "in")
    root, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    batches = [[(2, "2024-01-01 00:00:00", "500.1"), (3, "2024-01-02", None), (4, "junk", "1")],
               [(5, "2024-01-01", "999"), (6, "2024-01-03", " 501.5 "), (7, "2024-01-02", "777")]]
    for rows in batches:
        _inbox(spark, inbox, "rates", rows, S.RATE_LINES)
        stream = spark.readStream.schema(S.RATE_LINES).parquet(f"{inbox}/rates")
        start_rate_upsert(spark, stream, root=root, checkpoint=ckpt).awaitTermination()
    whole = cal.rates_to_calendar(spark.createDataFrame(batches[0] + batches[1], S.RATE_LINES))
    got = read_streamed_calendar(spark, root)
    assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0
    assert {r["idDate"]: r["tc_usd_crc"] for r in got.collect()} == {
        20240101: D("500.1"), 20240102: None, 20240103: D("501.5")}
    assert got.where(F.col("idDate") == 20240101).count() == 1
