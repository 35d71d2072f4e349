"""Load and check queries on a small made-up extract, with the expected rows written out."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest

from starmart import schemas as S
from starmart.plans import checks, loads, reports
from tests.extract import FEB, TS, D, write_extract

LONG_NAME = "x" * 201


@pytest.fixture(scope="module")
def folder(spark):
    """The extract with a sale too large to store, a repeated item code, and a customer with a long name and an unknown zone."""
    path = write_extract(spark, tempfile.mkdtemp(prefix="starmart-test-", dir="/tmp"))
    for name, rows, schema in [
            ("invoices", [(4, 104, FEB, "C1", 7, "USD", TS)], S.DOCUMENT_HEADER),
            ("invoice_lines", [(4, 0, "A", D(1), D(6 * 10 ** 14))] * 2, S.INVOICE_LINE),
            ("products", [("D", "Plum", None, D(1), None), (" d", "Other", None, D(1), None)], S.PRODUCTS),
            ("partners", [("C3", LONG_NAME, "z9", "CR", "C")], S.PARTNERS)]:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{path}/{name}.parquet")
    return path


def plain(value):
    return float(value) if isinstance(value, Decimal) else value


EXPECTED = [
    (loads.country_dimension, [(1, "CR", "Costa Rica")]),
    (loads.salesperson_dimension, [(1, "-1", "None"), (2, "7", "Ana")]),
    # One product per name, and the smallest spelling of a repeated code; an unknown brand keeps its code.
    (loads.product_dimension, [(1, "A", "Apple", "Brand"), (2, "B", "Pear", "M9"), (3, " d", "Other", "")]),
    (loads.customer_dimension, [(1, "AGG_JSON", "Ventas agregadas JSON", "AGG", None), (2, "C1", "One", "North", 1),
                                (3, "C2", "Two", None, None), (4, "C3", LONG_NAME, None, 1)]),
    (loads.build_dimensions, [("country", 1, 1), ("currency", 2, 0), ("customer", 4, 3), ("product", 3, 3),
                              ("salesperson", 2, 2), ("warehouse", 1, 0)]),
    (loads.detect_country_column, [("u_pais",)]),
    (loads.unknown_product_rejects, [("101", 20240101, "ZZ", 1.0, 5.0, None, "unknown_item")]),
    (loads.json_sales_fact, [(20240101, "A", 2.0, 3.0, 1501.5, "2024-01-A"), (20240101, "NEW", 1.0, 0.333333, 166.833333, "2024-01-NEW"),
                             (20231201, "B", 1.0, 2.0, None, "2023-12-B")]),
    (loads.json_new_members, [("product", "NEW"), ("date", "2023-12-01")]),
    (loads.pending_conversions, [(S.SOURCE_ERP, "101", 20240101, 30.0, 500.5), (S.SOURCE_ERP, "101", 20240101, 5.0, 500.5)]),
    (checks.check_unique, [("products", "item_code", "D", 2), ("products", "item_name", "Apple", 2)]),
    (checks.load_with_rejects, [(S.SOURCE_ERP, "103", ["idCustomer_null"]), (S.SOURCE_ERP, "104", ["decimal_overflow"])]),
    (checks.violation_samples, [("length", "customer.name", 1, LONG_NAME), ("unique", "products.item_code", 1, "D"),
                                ("unique", "products.item_name", 1, "Apple")]),
    (checks.duplicate_product_names, [("Apple", 2, "A", 0)]),
    (checks.unresolved_customer_attributes, [("zone", "missing", 1, None), ("zone", "unknown", 1, "z9"), ("country", "unknown", 1, "XX")]),
    (reports.sales_by_zone_country, [("North", "Costa Rica", 2, 4.0, 17517.5), (None, None, 1, 2.0, 1000.0), ("Z_JSON", None, 3, 4.0, 1668.333333)]),
]


@pytest.mark.parametrize("query, rows", EXPECTED, ids=[query.__name__ for query, _ in EXPECTED])
def test_rows(spark, folder, query, rows):
    assert sorted(([plain(x) for x in r] for r in query(spark, folder).collect()), key=repr) == sorted(map(list, rows), key=repr)


@pytest.mark.parametrize("query, size, found", [
    (checks.check_required, 25, {("fact_erp", "idCustomer"): 1}),  # the sale of an unknown customer
    (checks.check_int_range, 6, {}),
    (checks.check_decimal_range, 3, {("total_usd",): 1}),
    (checks.check_foreign_keys, 7, {("fact.idDate",): 1}),  # a sale on a day without a rate
    (checks.check_lengths, len(S.TEXT_WIDTHS), {("customer", "name", 200): 1})])
def test_counts_of_faults(spark, folder, query, size, found):
    counts = {tuple(r)[:-1]: r[-1] for r in query(spark, folder).collect()}
    assert len(counts) == size and {k: n for k, n in counts.items() if n} == found
