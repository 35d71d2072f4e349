"""Loads into a stored warehouse, on a small extract made up here, with the expected rows written out."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.operators import facts as fact_rows
from starmart.plans import checks, model, warehouse
from starmart.plans.store import WarehouseStore
from starmart.sources import read_erp, read_month_table, read_rate_lines
from tests.extract import write_extract


@pytest.fixture()
def folder(spark, scratch):
    return write_extract(spark, scratch)


def facts(store):
    t = store.tables()
    rows = (t.fact.join(t.customer.select("idCustomer", "cardCode"), "idCustomer", "left").join(t.product.select("idProduct", "itemCode"), "idProduct", "left")
            .join(t.salesperson.select("idSalesperson", "spCode"), "idSalesperson", "left"))
    return {(r.source_doc_id, r.idDate, (r.cardCode or "").strip(), r.itemCode, r.spCode, *[None if x is None else float(x) for x in (r.quantity, r.total_usd, r.total_crc)])
            for r in rows.collect()}


ERP = {("101", 20240101, "C1", "A", "7", 3.0, 30.0, 15015.0),      # netted with its credit, valued by the backfill
       ("101", 20240101, "C1", "A", "7", 1.0, 5.0, 2502.5),        # an unknown item is booked to the first product
       ("102", 20240210, "C2", "B", "-1", 2.0, None, 1000.0),      # COL is CRC
       ("103", 20240102, "", "A", "7", 1.0, None, None)}           # unknown customer, and a currency that has no total
JSON = {("2024-01-A", 20240101, "C_JSON", "A", None, 2.0, 3.0, 1501.5),
        ("2024-01-NEW", 20240101, "C_JSON", "NEW", None, 1.0, 0.333333, 166.833333),
        ("2023-12-B", 20231201, "C_JSON", "B", None, 1.0, 2.0, None)}


def test_a_build_its_rerun_and_changed_inputs(spark, folder):
    # The unknown customer fails the check for required ids, so those rows are set aside.
    with pytest.raises(warehouse.CheckFailed, match="idCustomer_null=1"):
        warehouse.build_from_folder(spark, f"{folder}/strict", folder)
    assert WarehouseStore(spark, f"{folder}/strict").fact().count() == 0
    root, kept = f"{folder}/w", ERP - {r for r in ERP if r[0] == "103"}
    inputs = (read_erp(spark, folder), read_rate_lines(spark, folder), read_month_table(spark, folder))
    store = warehouse.build_warehouse(spark, root, *inputs, reset_first=True, reject_bad_rows=True)
    assert facts(store) == kept | JSON
    assert [tuple(r) for r in store.read(f"rejects_{S.SOURCE_ERP}").collect()] == [("103", ["idCustomer_null"])]
    assert store.counts() == {
        "calendar_inserted": 2, "calendar_updated": 0, "rows_before_netting": 5, "net_rows": 4, "unmatched_credits": 0, "erp_rows_written": 3,
        "calendar_added_by_json": 1, "json_rows_rejected": 2, "json_rows_written": 3, "crc_converted": 2}
    ids = [r.id for r in store.fact().collect()]
    assert len(set(ids)) == len(ids)
    members = [set(map(tuple, getattr(store.tables(), d).collect())) for d in ("customer", "product", "calendar")]
    warehouse.build_warehouse(spark, root, *inputs, reject_bad_rows=True)
    assert facts(store) == kept | JSON
    assert members == [set(map(tuple, getattr(store.tables(), d).collect())) for d in ("customer", "product", "calendar")]
    # An empty batch leaves no facts of its source, and all of the other's.
    warehouse.load_json(store, inputs[2].limit(0))
    assert facts(store) == kept


def test_only_changed_inputs_are_loaded_again(spark, folder):
    spark.read.parquet(f"{folder}/invoices.parquet").where("doc_entry < 3").write.parquet(f"{folder}/known.parquet")
    spark.read.parquet(f"{folder}/known.parquet").write.mode("overwrite").parquet(f"{folder}/invoices.parquet")
    store = warehouse.build_from_folder(spark, f"{folder}/w", folder)
    stages = lambda: [v["stage"] for v in store.versions()]
    assert stages() == ["reset", "rates", "erp", "json", "backfill"]
    warehouse.build_from_folder(spark, store.root, folder, reset_first=False)
    assert len(stages()) == 5
    spark.createDataFrame([("2024", "1", [("a", "1", "1")])], S.MONTH_TEXT).write.mode(
        "overwrite").parquet(f"{folder}/monthly_summaries.parquet")
    warehouse.build_from_folder(spark, store.root, folder, reset_first=False)
    assert stages()[5:] == ["json", "backfill"]
    assert {r for r in facts(store) if r[0].startswith("20")} == {("2024-01-A", 20240101, "C_JSON", "A", None, 1.0, 1.0, 500.5)}


def test_checks_read_the_rows_that_the_load_made(spark, folder):
    # Made up: a line sent twice, whose quantities together are too large to store.
    line = (2, 5, "B", Decimal(6 * 10**14), Decimal(1))
    spark.createDataFrame([line, line], S.INVOICE_LINE).write.mode("append").parquet(f"{folder}/invoice_lines.parquet")
    found = checks.check_decimal_range(spark, folder)
    assert {tuple(r) for r in found.collect()} == {("quantity", 1), ("total_usd", 0), ("total_crc", 0)}
    assert {(r.source_doc_id, *r.errors) for r in checks.load_with_rejects(spark, folder).collect()} == {
        ("102", "decimal_overflow"), ("103", "idCustomer_null")}
    # The documents are netted once, by the load.
    assert not [f for f in found.inputFiles() if "invoice_lines" in f]


def test_errors_are_listed_for_bad_rows_only(spark, folder):
    plans = {}

    class Watching(WarehouseStore):
        def write(self, name, rows):
            plans[name] = rows._jdf.queryExecution().optimizedPlan().toString()
            return super().write(name, rows)

    store = Watching(spark, f"{folder}/w")
    warehouse.reset(store)
    warehouse.load_erp(store, read_erp(spark, folder), reject_bad_rows=True)
    # The pass over all rows stops twice to count them, and builds no list of broken rules.
    assert plans[S.SOURCE_ERP].count("CollectMetrics") == 2 and "idCustomer_null" not in plans[S.SOURCE_ERP]
    assert [tuple(r) for r in store.read(f"rejects_{S.SOURCE_ERP}").collect()] == [("103", ["idCustomer_null"])]
    assert {k: store.counts()[k] for k in ("rows_before_netting", "net_rows", "erp_rows_written")} == {
        "rows_before_netting": 5, "net_rows": 4, "erp_rows_written": 3}


def test_facts_look_up_their_ids_without_a_nested_loop(spark):
    t = model.reset(spark)
    erp = spark.createDataFrame([(20240101, "C1", "A", "7", "USD")],
                                "date_key int, customer_code string, item_code string, salesperson_code string, currency string")
    js = spark.createDataFrame([(20240101, "A", 1, 1, 1, "x")],
                               "date_key int, item_code string, quantity int, total_usd int, total_crc int, source_doc_id string")
    found = [fact_rows.lookup_ids(erp, t.customer, t.product, t.salesperson, t.currency, t.warehouse),
             fact_rows.json_fact_with_ids(js, t.product, t.customer, t.currency)]
    assert [r.idProduct for r in found[0].collect()] == [1]  # the fallback
    assert not [f for f in found if "NestedLoop" in f._jdf.queryExecution().executedPlan().toString()]


def test_a_backfill_rewrites_only_sales_without_a_crc_total(spark, folder):
    written = {}

    class Watching(WarehouseStore):
        def write(self, name, rows):
            written[name] = {r.source_doc_id for r in rows.collect()}
            return super().write(name, rows)

    store = warehouse.build_warehouse(spark, f"{folder}/w", read_erp(spark, folder), months=read_month_table(spark, folder),
                                      reset_first=True, reject_bad_rows=True)  # without rates
    # The rates arrive in two deliveries.
    for day, sales, total in (("2023-12-01", "2023-12-B", 1), ("2024-01-01", "101", 4)):
        rates = spark.createDataFrame([(2, day, "500.5")], S.RATE_LINES)
        warehouse.load_rates(store, rates)
        assert warehouse.fill_crc(Watching(spark, store.root)) == total
        assert sales in set().union(*written.values()) and "102" not in set().union(*written.values())
    kept = ERP - {r for r in ERP if r[0] == "103"}
    filled = {"2023-12-B": 1001.0, "2024-01-NEW": 166.833167}  # from the stored USD totals
    assert facts(store) == kept | {(*r[:7], filled.get(r[0], r[7])) for r in JSON}
    assert warehouse.fill_crc(Watching(spark, store.root)) == 0


@pytest.mark.parametrize("table, run", [
    ("calendar", lambda s, f: warehouse.load_rates(s, read_rate_lines(s.spark, f).withColumn("tipocambio_usd_crc", F.lit("1")))),
    (S.SOURCE_ERP, lambda s, f: warehouse.load_erp(s, read_erp(s.spark, f), reject_bad_rows=True)),
    (S.SOURCE_JSON, lambda s, f: warehouse.load_json(s, read_month_table(s.spark, f))),
    (S.SOURCE_ERP, lambda s, f: warehouse.fill_crc(s))])
def test_a_stopped_stage_changes_nothing_for_readers(spark, folder, table, run):
    class Stopping(WarehouseStore):
        def write(self, name, rows):
            super().write(name, rows.limit(1))
            if name == table:
                raise KeyboardInterrupt
            return super().write(name, rows)

    store = WarehouseStore(spark, f"{folder}/w")
    warehouse.build_warehouse(spark, store.root, read_erp(spark, folder), read_rate_lines(spark, folder), read_month_table(spark, folder),
                              reset_first=True, reject_bad_rows=True)
    store.switch("older", {s: f for s, f in store.folders("json").items() if s == S.SOURCE_ERP})  # sales still to be valued
    before = facts(store), sorted(map(tuple, store.tables().calendar.collect()))
    with pytest.raises(KeyboardInterrupt):
        run(Stopping(spark, store.root), folder)
    assert (facts(store), sorted(map(tuple, store.tables().calendar.collect()))) == before
    finished = len(store.versions())
    run(store, folder)
    assert len(store.versions()) == finished + 1
