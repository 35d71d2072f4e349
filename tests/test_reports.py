"""Reports by value: against plain counts over the stored tables, and on lines made up here."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.functions import currency_code, normalize_key
from starmart.plans import credits, reports
from tests.conftest import sf_dir


def test_one_constant_price_has_no_outliers(spark, scratch):
    lines = [(i, 0, "A", Decimal(i % 7 + 1), Decimal(i % 7 + 1) * Decimal("0.1")) for i in range(300)] + [(0, 1, "A", Decimal(3), Decimal("0.3"))]
    lines += [(i, 2, "B", Decimal(1), Decimal(500 if i == 9 else 10)) for i in range(50)]
    spark.createDataFrame(lines, S.INVOICE_LINE).write.parquet(f"{scratch}/invoice_lines.parquet")
    spark.range(300).select(F.col("id").alias("doc_entry"), *[F.lit("USD" if f.name == "doc_cur" else None).cast(f.dataType).alias(f.name)
                            for f in S.DOCUMENT_HEADER.fields[1:]]).write.parquet(f"{scratch}/invoices.parquet")
    for name in ("credit_notes", "credit_lines", "partners", "products", "salespeople", "countries", "brands", "zones"):
        schema = {"credit_notes": S.DOCUMENT_HEADER, "credit_lines": S.CREDIT_LINE, "partners": S.PARTNERS, "products": S.PRODUCTS,
                  "salespeople": S.SALESPEOPLE, "zones": S.ZONES}.get(name, S.CODE_NAME)
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert [(r.doc_entry, r.unit_price) for r in reports.price_outliers(spark, scratch).collect()] == [(9, 500.0)]


def test_heavy_items_are_all_found(spark):
    folder = sf_dir("0.01")
    items = spark.read.parquet(f"{folder}/invoice_lines.parquet").select(normalize_key("item_code")).collect()
    shares = {i: n / len(items) for (i,), n in Counter(map(tuple, items)).items() if i}
    got = dict(map(tuple, reports.approx_heavy_items(spark, folder).collect()))
    assert {i for i, s in shares.items() if s >= 0.01} <= got.keys() <= {i for i, s in shares.items() if s >= 0.009}
    assert all(share == pytest.approx(shares[i], abs=0.001) for i, share in got.items())


def test_audit_sample_has_its_size_in_every_stratum(spark):
    folder = sf_dir("0.01")
    invoices = dict(map(tuple, spark.read.parquet(f"{folder}/invoices.parquet").select("doc_entry", currency_code("doc_cur")).collect()))
    sample = list(map(tuple, reports.audit_sample(spark, folder).collect()))
    assert all(invoices[e] == c for e, c in sample) and len(dict(sample)) == len(sample)
    sizes = Counter(invoices.values())
    assert all(abs(n - 0.01 * sizes[c]) <= 0.5 for c, n in (Counter(dict.fromkeys(sizes, 0)) + Counter(c for _, c in sample)).items())
    assert sorted(sample, key=str) == sorted(map(tuple, reports.audit_sample(spark, folder).collect()), key=str)


def test_matcher_accuracy_equals_a_plain_comparison(spark):
    folder = sf_dir("0.001")
    table = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").collect()
    sold, noted = ({r.doc_entry: r.doc_date for r in table(t)} for t in ("invoices", "credit_notes"))
    matches = {(r.credit_entry, r.credit_line): r for r in credits.match_credits(spark, folder).collect()}
    wanted: dict[int, Counter] = {}
    for c in table("credit_lines"):
        if c.base_entry is None or c.doc_entry not in noted:
            continue
        m, day = matches[c.doc_entry, c.line_num], noted[c.doc_entry]
        booked, sale = m.inv_doc_date or day, sold.get(c.base_entry)
        right = m.inv_entry is not None and m.inv_entry == c.base_entry
        wanted.setdefault(day.year, Counter()).update(
            linked=1, matched=m.inv_entry is not None, right_invoice=right, right_line=right and m.inv_line == c.base_line,
            unknown_line=c.base_line is None or c.base_line < 0, right_month=sale is not None and (booked.year, booked.month) == (sale.year, sale.month))
    got = {r.year: {k: v for k, v in r.asDict().items() if k != "year"} for r in credits.matcher_accuracy(spark, folder).collect()}
    assert got == {y: dict(c) for y, c in wanted.items()}


def test_growth_over_the_year_before_values_sales_once(spark):
    growth = reports.yoy_growth_by_brand(spark, sf_dir("0.001"))
    rows = {(r.brand, r.year): r for r in growth.collect()}
    assert rows
    for (brand, year), r in rows.items():
        before = rows.get((brand, year - 1))
        assert r.prev_crc == (before.crc if before else None)
        assert (r.growth is None) if not r.prev_crc else abs(r.growth - (float(r.crc) / float(r.prev_crc) - 1)) < 1e-9
    assert growth._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [brand") == 1
