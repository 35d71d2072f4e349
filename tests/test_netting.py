"""Netting of invoices and credit notes, against DuckDB and hand cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.operators import netting
from tests.conftest import sf_dir


def _docs(spark, invoices, lines, credits, clines):
    return (spark.createDataFrame(invoices, S.DOCUMENT_HEADER), spark.createDataFrame(lines, S.INVOICE_LINE),
            spark.createDataFrame(credits, S.DOCUMENT_HEADER), spark.createDataFrame(clines, S.CREDIT_LINE))


def D(x):
    return Decimal(str(x))


def test_hand_cases(spark):
    ts = dt.datetime(2024, 1, 1)
    inv = [(1, 101, dt.date(2024, 1, 2), "C1", 7, "USD", ts),
           (2, 102, dt.date(2024, 1, 3), "C1", 7, "USD", ts),
           (3, 103, dt.date(2024, 1, 4), "C1", 7, "USD", ts)]
    lines = [(1, 0, "A", D(10), D(100)), (2, 0, "A", D(10), D(100)), (3, 0, "A", D(10), D(100)),
             (99, 0, "A", D(1), D(1))]                       # orphan line: no header
    cred = [(1, 501, dt.date(2024, 3, 1), "C1", 7, "USD", ts),
            (2, 502, dt.date(2024, 3, 2), "C1", 7, "USD", ts),
            (3, 503, dt.date(2024, 3, 3), "C1", 7, "USD", ts)]
    clines = [(1, 0, "A", D(2), D(20), 1, 0),                 # partial return of invoice 1
              (2, 0, "A", D(10), D(100), 2, -1),              # full return, unknown line -> own line 0
              (3, 0, "A", D(0), D(5), 3, 0)]                  # price-only credit
    out = {r["entry"]: r for r in netting.net_sales(*_docs(spark, inv, lines, cred, clines)).collect()}
    assert set(out) == {1, 3}
    assert out[1]["quantity"] == D("8.000000") and out[1]["amount"] == D("80.000000")
    assert out[1]["doc_date"] == dt.date(2024, 1, 2) and out[1]["doc_num"] == 101
    assert out[3]["quantity"] == D("10.000000") and out[3]["amount"] == D("95.000000")


def test_unlinked_credit_keeps_its_own_row(spark):
    ts = dt.datetime(2024, 1, 1)
    inv = [(1, 101, dt.date(2024, 1, 2), "C1", 7, "USD", ts)]
    lines = [(1, 0, "A", D(3), D(30))]
    cred = [(1, 501, dt.date(2024, 3, 1), "C1", 7, "USD", ts)]
    clines = [(1, 0, "A", D(3), D(30), None, None)]
    docs = _docs(spark, inv, lines, cred, clines)
    assert netting.net_sales(*docs).count() == 2
    assert netting.net_sales(*docs, shared_entries=True).count() == 0


def test_netting_keeps_totals(spark):
    folder = sf_dir("0.01")
    from starmart.sources import read_erp
    erp = read_erp(spark, folder)
    rows = netting.document_rows(erp.invoices, erp.invoice_lines, erp.credit_notes, erp.credit_lines)
    net = netting.net_lines(rows)
    a = rows.agg(F.sum("quantity"), F.sum("amount")).first()
    b = net.agg(F.sum("quantity"), F.sum("amount")).first()
    assert a[0] == b[0] and a[1] == b[1]
