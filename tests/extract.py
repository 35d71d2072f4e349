"""A small made-up extract, written as the tables that a load reads."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from starmart import schemas as S

D, TS = Decimal, dt.datetime(2024, 3, 1)
JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 10)


def write_extract(spark: SparkSession, folder: str) -> str:
    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")

    put("invoices", [(1, 101, JAN, " c1 ", 7, "usd", TS), (2, 102, FEB, "C2", -1, "COL", TS), (3, 103, dt.date(2024, 1, 2), "C9", 7, "EUR", TS)],
        S.DOCUMENT_HEADER)
    put("invoice_lines", [(1, 0, "a", D(4), D(40)), (1, 1, "zz", D(1), D(5)), (2, 0, "B", D(2), D(1000)), (3, 0, "A", D(1), D(9)), (8, 0, "A", D(1), D(1))],
        S.INVOICE_LINE)
    put("credit_notes", [(1, 501, FEB, " c1 ", 7, "usd", TS)], S.DOCUMENT_HEADER)
    put("credit_lines", [(1, 0, "a", D(1), D(10), 1, 0)], S.CREDIT_LINE)
    put("partners", [("C1", "One ", "z1", "cr", "C"), ("C2", "Two", None, "XX", "C"), ("S1", "Not a customer", None, None, "S")], S.PARTNERS)
    put("products", [("A", "Apple", "m1", D(1), None), ("B", " Pear", "M9", D(1), None), ("C", "Apple", None, D(1), None)], S.PRODUCTS)
    put("salespeople", [(-1, "None", "Y", None), (7, "Ana ", "Y", None)], S.SALESPEOPLE)
    put("countries", [("CR", "Costa Rica")], S.CODE_NAME)
    put("brands", [("M1", "Brand")], S.CODE_NAME)
    put("zones", [("Z1", "North", "CR")], "code string, name string, u_pais string")
    put("fx_rates", [(2, "2024-01-01", "500.5"), (3, "2024-02-10", "510")], "line_no long, fecha string, tipocambio_usd_crc string")
    put("monthly_summaries", [("2024.0", "1", [("a", "2", "1.5"), ("new", "1", "0.3333333333333"), ("a", "x", "1")]), ("2023", "12", [("B", "1", "2")]),
                              ("2024", "13", [("B", "1", "2")])], "anio string, mes string, ventas array<struct<item: string, cantidad: string, precio: string>>")
    return folder
