"""The warehouse loads, as queries over a folder of input tables.

Each function shows what one load produces when the warehouse starts from a
reset; ``plans.warehouse`` runs the same stages against stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.functions import date_key
from starmart.operators import calendar as cal
from starmart.operators import currency, dimensions as dims, facts
from starmart.plans import model, warehouse
from starmart.session import scratch_path
from starmart.sources import read_erp, read_month_table, read_rate_lines
from starmart.sources.erp import read_table


# --------------------------------------------------------------- calendar
def rates_to_time(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar after loading the folder's rate file into an empty calendar."""
    return model.load_rates(model.reset(spark), read_rate_lines(spark, folder)).tables.calendar


def rate_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dates the cleaned rate file gives, its first and last date, and what cleaning dropped."""
    return cal.rate_file_summary(read_rate_lines(spark, folder))


# ------------------------------------------------------------- dimensions
def _dimensions(spark: SparkSession, folder: str) -> model.StageResult:
    return model.load_dimensions(model.reset(spark), read_erp(spark, folder))


def country_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Country dimension after one load into an empty one."""
    return _dimensions(spark, folder).tables.country


def salesperson_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Salesperson dimension after one load into an empty one."""
    return _dimensions(spark, folder).tables.salesperson


def product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension (one product per name, brand names resolved) after one load."""
    return _dimensions(spark, folder).tables.product


def customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension after a reset and one load (the seeded member keeps id 1)."""
    return _dimensions(spark, folder).tables.customer


def warehouse_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse dimension after a reset and one load; the unknown warehouse keeps id 0."""
    masters = dims.warehouse_members(read_table(spark, folder, "warehouses"))
    return dims.insert_new(model.reset(spark).warehouse, masters, dims.WAREHOUSE)[0]


def build_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Members and rows added per dimension for one load after a reset."""
    return _dimensions(spark, folder).extras["counts"]


def detect_country_column(spark: SparkSession, folder: str) -> DataFrame:
    """The zone column that can supply a customer's country, or null."""
    return dims.detect_country_column(read_erp(spark, folder).zones)


# ------------------------------------------------------------------ facts
def _erp_stage(spark: SparkSession, folder: str, erp=None) -> model.StageResult:
    erp = erp or read_erp(spark, folder)
    t = model.load_dimensions(model.load_rates(model.reset(spark), read_rate_lines(spark, folder)).tables,
                              erp).tables
    return model.load_erp_facts(t, erp)


def erp_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """ERP net rows as fact rows, keyed by codes (the stored table holds their ids)."""
    return _erp_stage(spark, folder).extras["coded"].select(*facts.ERP_FACT_COLUMNS)


def unknown_product_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """ERP fact rows that a load rejecting unknown products leaves out, each with the reason."""
    erp = read_erp(spark, folder)
    t = model.load_dimensions(model.reset(spark), erp).tables
    found = model.load_erp_facts(t, erp, unknown_product="reject").extras["unknown_products"]
    return found.select("source_doc_id", "date_key", "item_code", "quantity", "total_usd", "total_crc", "reason")


def erp_sales_fact_from_extract(spark: SparkSession, folder: str, erp) -> DataFrame:
    """Fact rows of a given extract; credits are matched to invoice lines when it has no links."""
    return _erp_stage(spark, folder, erp).extras["coded"].select(*facts.ERP_FACT_COLUMNS)


def json_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly USD summaries as fact rows valued in CRC at the rate of the month's first day."""
    t = model.load_rates(model.reset(spark), read_rate_lines(spark, folder)).tables
    stage = model.load_json_facts(t, read_month_table(spark, folder))
    return stage.extras["rows"].select("date_key", "item_code", "quantity", "total_usd", "total_crc",
                                       "source_doc_id")


def json_new_members(spark: SparkSession, folder: str) -> DataFrame:
    """Items and months of the summaries that the product dimension and calendar lack."""
    t = model.load_rates(model.reset(spark), read_rate_lines(spark, folder)).tables
    t = model.load_dimensions(t, read_erp(spark, folder)).tables
    m = model.json_members(t, read_month_table(spark, folder))
    items = m["new_items"].select(F.lit("product").alias("kind"), F.col("item_code").alias("member"))
    days = m["new_dates"].select(F.lit("date").alias("kind"), F.date_format("date", "yyyy-MM-dd").alias("member"))
    return items.unionByName(days)


# ------------------------------------------------------- valuation in CRC
def _fact_view(fact: DataFrame) -> DataFrame:
    return fact.select("source_system", "source_doc_id", F.col("idDate").alias("date_key"), "quantity",
                       "total_usd", "total_crc", *[c for c in fact.columns if c.startswith("id") and c != "idDate"])


def pending_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows the CRC backfill would convert, with the rate it would use."""
    t = warehouse.shared_warehouse(spark, folder).tables("json")  # before the backfill
    pending = currency.pending_conversions(_fact_view(t.fact), t.calendar)
    return pending.select("source_system", "source_doc_id", "date_key", "total_usd", "rate")


def backfill_crc(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row after the backfill, flagged when it was converted."""
    t = warehouse.shared_warehouse(spark, folder).tables("json")  # before the backfill
    flagged = currency.backfill_crc(_fact_view(t.fact), t.calendar)
    return flagged.select("source_system", "source_doc_id", "date_key", "total_usd", "total_crc", "converted")


def warehouse_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows as a reset-and-full build leaves them (ids included)."""
    return _fact_view(warehouse.shared_warehouse(spark, folder).tables().fact)


def fact_sales_crc(spark: SparkSession, folder: str) -> DataFrame:
    """The reporting view after a full build: facts with a calendar day, valued in CRC.

    The session can then also query it by the name ``FACT_SALES_CRC``.
    """
    t = warehouse.shared_warehouse(spark, folder).tables()
    view = currency.fact_sales_crc(_fact_view(t.fact), t.calendar)
    view = view.select("source_system", "source_doc_id", "date_key", "quantity", "total_usd", "total_crc",
                       "total_crc_final")
    view.createOrReplaceTempView("FACT_SALES_CRC")
    return view


def load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The counts one reset-and-full build produces."""
    counts = warehouse.build_from_folder(spark, scratch_path(spark, "warehouse"), folder).counts()
    return spark.createDataFrame(sorted(counts.items()), "metric string, value long")


# DuckDB SQL over the input tables stating what salesperson_dimension returns.
SALESPERSON_DIMENSION_SQL = """
WITH m AS (
  SELECT CAST(slp_code AS VARCHAR) AS k,
         arg_min(regexp_replace(slp_name, '^[\\s\\pZ\\x{0085}]+|[\\s\\pZ\\x{0085}]+$', '', 'g'), slp_code) AS name
  FROM salespeople GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS idSalesperson, k AS spCode, name FROM m
"""

# DuckDB SQL over the input tables stating what country_dimension returns.
COUNTRY_DIMENSION_SQL = """
WITH m AS (
  SELECT upper(regexp_replace(code, '^[\\s\\pZ\\x{0085}]+|[\\s\\pZ\\x{0085}]+$', '', 'g')) AS k,
         arg_min(regexp_replace(name, '^[\\s\\pZ\\x{0085}]+|[\\s\\pZ\\x{0085}]+$', '', 'g'), code) AS name
  FROM countries GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS idCountry, k AS iso2, name FROM m WHERE k <> ''
"""
