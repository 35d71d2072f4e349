"""Data-quality reports over the sources and the warehouse a full build leaves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.functions import normalize_key, strip_text
from starmart.operators import calendar as cal
from starmart.operators import dimensions as dims
from starmart.operators import quality
from starmart.plans import model, warehouse
from starmart.sources import read_erp, read_rate_lines


def _candidate_facts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, model.Tables]:
    """ERP and JSON fact rows with ids, as the load made them (before checks), and the warehouse's tables."""
    store = warehouse.shared_warehouse(spark, folder)
    return *(warehouse.loaded_rows(store, source) for source in (S.SOURCE_ERP, S.SOURCE_JSON)), store.tables()


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls in the columns each fact source and dimension must fill."""
    erp, js, t = _candidate_facts(spark, folder)
    parts = [
        quality.null_counts(erp, "fact_erp", quality.ERP_REQUIRED),
        quality.null_counts(js, "fact_json", quality.JSON_REQUIRED),
        quality.null_counts(t.calendar, "calendar", ["idDate", "date", "year", "month", "day", "quarter",
                                                      "month_name"]),
        quality.null_counts(t.country, "country", ["iso2", "name"]),
        quality.null_counts(t.customer, "customer", ["cardCode", "name"]),
        quality.null_counts(t.product, "product", ["itemCode", "name"]),
        quality.null_counts(t.salesperson, "salesperson", ["spCode", "name"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_int_range(spark: SparkSession, folder: str) -> DataFrame:
    """Fact id values beyond a 32-bit signed integer, per id column."""
    erp, js, _ = _candidate_facts(spark, folder)
    return quality.int_range_violations(erp.unionByName(js))


def check_decimal_range(spark: SparkSession, folder: str) -> DataFrame:
    """Fact measures that would not fit decimal(21,6), per column, from exact values."""
    erp, js, _ = _candidate_facts(spark, folder)
    return quality.decimal_range_violations(erp.unionByName(js))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Business keys the warehouse needs unique that repeat in the sources."""
    e = read_erp(spark, folder)
    rates = cal.parse_rate_lines(read_rate_lines(spark, folder))
    parts = [
        quality.repeated_keys(rates, "fx_rates", "date", F.date_format("date", "yyyy-MM-dd")),
        quality.repeated_keys(e.partners, "partners", "card_code", normalize_key("card_code")),
        quality.repeated_keys(e.products, "products", "item_code", normalize_key("item_code")),
        quality.repeated_keys(e.products, "products", "item_name",
                              F.when(strip_text("item_name") != "", strip_text("item_name"))),
        quality.repeated_keys(e.salespeople, "salespeople", "slp_code", F.col("slp_code").cast("string")),
        quality.repeated_keys(e.countries, "countries", "code", normalize_key("code")),
        quality.repeated_keys(e.invoices, "invoices", "doc_entry", F.col("doc_entry").cast("string")),
        quality.repeated_keys(e.credit_notes, "credit_notes", "doc_entry", F.col("doc_entry").cast("string")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows and customers whose keys point at no dimension row (nothing is deleted).

    One pass over the fact table: each id is looked up in its dimension (a left
    join adding a found flag), and one aggregate counts the misses.
    """
    t = warehouse.shared_warehouse(spark, folder).tables()
    dims_by_col = {"idDate": t.calendar, "idCustomer": t.customer, "idProduct": t.product,
                   "idSalesperson": t.salesperson, "idWarehouse": t.warehouse, "idCurrency": t.currency}
    fact = t.fact.select(*dims_by_col)
    for col, dim in dims_by_col.items():
        keys = dim.select(F.col(col).alias(f"_{col}")).distinct().withColumn(f"_found_{col}", F.lit(True))
        fact = fact.join(keys, F.col(col) == F.col(f"_{col}"), "left")
    aggs = [F.count_if(F.col(c).isNotNull() & F.col(f"_found_{c}").isNull()).alias(f"fact.{c}")
            for c in dims_by_col]
    countries = t.country.select(F.col("idCountry").alias("_c")).distinct().withColumn("_found", F.lit(True))
    cust = t.customer.join(countries, F.col("idCountry") == F.col("_c"), "left").agg(
        F.count_if(F.col("idCountry").isNotNull() & F.col("_found").isNull()).alias("customer.idCountry"))
    names = [f"fact.{c}" for c in dims_by_col]
    return (quality._stack(fact.agg(*aggs), names, "column", "orphans")
            .unionByName(quality._stack(cust, ["customer.idCountry"], "column", "orphans")))


def _text_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    t = warehouse.shared_warehouse(spark, folder).tables()
    return {"country": t.country, "customer": t.customer, "product": t.product, "salesperson": t.salesperson,
            "warehouse": t.warehouse, "currency": t.currency, "calendar": t.calendar, "fact": t.fact}


def check_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse text values longer than their declared width (in code points)."""
    return quality.text_length_violations(_text_tables(spark, folder))


def violation_samples(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Up to ``n`` offending values per failed length or uniqueness check, smallest first."""
    long_vals = quality.long_values(_text_tables(spark, folder)).select(
        F.lit("length").alias("check"), F.concat_ws(".", "table", "column").alias("column"), "value")
    repeated = check_unique(spark, folder).select(
        F.lit("unique").alias("check"), F.concat_ws(".", "source", "key").alias("column"), "value")
    found = long_vals.unionByName(repeated)
    return quality.first_values(found, ["check", "column"], "value", n).select("check", "column", "rank", "value")


def load_with_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate fact rows that break a rule, with every rule each breaks (in rule order)."""
    erp, js, _ = _candidate_facts(spark, folder)
    flagged = quality.rejected_rows(erp.unionByName(js), F.col("source_system") == S.SOURCE_JSON)
    return flagged.where(F.size("errors") > 0).select("source_system", "source_doc_id", "errors")


def normalized_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Codes distinct as written but equal once stripped and upper-cased."""
    e = read_erp(spark, folder)

    def collisions(df, col, source):
        return (df.select(F.col(col).alias("raw"), normalize_key(col).alias("code"))
                .where(F.col("code").isNotNull()).distinct()
                .groupBy("code").agg(F.count("*").alias("spellings"),
                                     F.sort_array(F.collect_list("raw")).alias("variants"))
                .where("spellings > 1")
                .select(F.lit(source).alias("source"), "code", F.col("spellings").cast("long"), "variants"))
    return collisions(e.partners, "card_code", "partners").unionByName(
        collisions(e.products, "item_code", "products"))


def duplicate_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """Product names shared by several item codes, the item kept, and the sales lines booked elsewhere."""
    e = read_erp(spark, folder)
    items = e.products.select(strip_text("item_name").alias("name"), normalize_key("item_code").alias("item"))
    items = items.where(F.col("name").isNotNull() & (F.col("name") != ""))
    shared = (items.groupBy("name").agg(F.count("*").alias("items"), F.min("item").alias("kept_item"))
              .where("items > 1"))
    losers = items.join(shared, "name").where(F.col("item") != F.col("kept_item")).select("name", "item").distinct()
    lines = e.invoice_lines.select(normalize_key("item_code").alias("item"))
    dropped = lines.join(losers, "item").groupBy("name").agg(F.count("*").alias("dropped_lines"))
    return (shared.join(dropped, "name", "left")
            .select("name", F.col("items").cast("long"), "kept_item",
                    F.coalesce("dropped_lines", F.lit(0)).cast("long").alias("dropped_lines")))


def unresolved_customer_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose zone or country code is missing or unknown to the masters."""
    e = read_erp(spark, folder)
    cust = e.partners.where(F.col("card_type") == "C")
    zones = e.zones.select(normalize_key("code").alias("_code")).distinct()
    countries = e.countries.select(normalize_key("code").alias("_code")).distinct()

    def reasons(attr, col, master):
        # zones and countries are fixed masters of a few rows: bounded broadcasts.
        c = cust.select(F.col(col).alias("raw"), normalize_key(col).alias("_code"))
        flagged = c.join(F.broadcast(master.withColumn("_known", F.lit(True))), "_code", "left")
        reason = (F.when(F.col("_code").isNull(), F.lit("missing"))
                  .when(F.col("_known").isNull(), F.lit("unknown")))
        return (flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
                .groupBy("reason").agg(
                    F.count("*").alias("customers"),
                    F.min_by("raw", F.col("raw").cast("binary")).alias("_example"))
                .select(F.lit(attr).alias("attribute"), "reason", F.col("customers").cast("long"),
                        F.when(F.col("reason") == "unknown", F.col("_example")).alias("example")))
    return reasons("zone", "u_zona", zones).unionByName(reasons("country", "country", countries))


# DuckDB SQL over the input tables stating what normalized_key_collisions returns.
NORMALIZED_KEY_COLLISIONS_SQL = """
WITH raw AS (
  SELECT DISTINCT 'partners' AS source, card_code AS raw FROM partners
  UNION ALL SELECT DISTINCT 'products', item_code FROM products
), normal AS (
  SELECT source, raw, upper(regexp_replace(raw, '^[\\s\\pZ\\x{0085}]+|[\\s\\pZ\\x{0085}]+$', '', 'g')) AS code FROM raw
)
SELECT source, code, count(*) AS spellings, list_sort(list(raw)) AS variants
FROM normal WHERE code IS NOT NULL AND code <> '' GROUP BY source, code HAVING count(*) > 1
"""
