"""The warehouse as a set of lazy DataFrames, and the load stages as pure functions.

Each stage takes the current tables and the stage's input and returns the new
tables. ``plans.warehouse`` writes what the stages return. Rows are counted on
their way into the written tables, so nothing is computed twice for a count.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.functions import normalize_key
from starmart.operators import calendar as cal
from starmart.operators import dimensions as dims
from starmart.operators import facts, matching, netting
from starmart.operators.currency import backfill_crc
from starmart.sources import ErpExtract


@dataclass(frozen=True)
class Tables:
    """The warehouse tables. ``fact`` has the stored fact layout, without ``id``."""

    calendar: DataFrame
    country: DataFrame
    customer: DataFrame
    currency: DataFrame
    product: DataFrame
    salesperson: DataFrame
    warehouse: DataFrame
    fact: DataFrame

    def dimension(self, name: str) -> DataFrame:
        return getattr(self, name)

    def dimensions(self) -> dict[str, DataFrame]:
        return {d.name: self.dimension(d.name) for d in dims.ALL_DIMENSIONS}


@dataclass
class StageResult:
    """New tables, side results, and counts that are known once the tables have been written."""

    tables: Tables
    extras: dict[str, DataFrame] = field(default_factory=dict)
    observed: list[Observation] = field(default_factory=list)

    def counting(self, rows: DataFrame, **counts: Column) -> DataFrame:
        """``rows``, counted when they are first computed."""
        self.observed.append(Observation())
        return rows.observe(self.observed[-1], *[value.alias(name) for name, value in counts.items()])

    def counts(self) -> dict[str, int]:
        """All counts. Call it after the tables were written; it would wait for that forever."""
        return {name: int(value or 0) for o in self.observed for name, value in o.get.items()}


def reset(spark: SparkSession) -> Tables:
    """The warehouse right after a reset: reserved members only."""
    empty_fact = spark.createDataFrame([], S.FACT_SALES).drop("id")
    return Tables(
        calendar=spark.createDataFrame([], S.DIM_TIME),
        fact=empty_fact,
        **{d.name: dims.seeded_dimension(spark, d) for d in dims.ALL_DIMENSIONS},
    )


# ------------------------------------------------------------------- rates
def load_rates(t: Tables, rate_lines: DataFrame) -> StageResult:
    incoming = cal.rates_to_calendar(rate_lines)
    return StageResult(replace(t, calendar=cal.upsert_calendar(t.calendar, incoming)),
                       {"incoming": incoming, "changes": cal.calendar_changes(t.calendar, incoming)})


# -------------------------------------------------------------- dimensions
def load_dimensions(t: Tables, erp: ErpExtract, brand_source: str = "name") -> StageResult:
    """Country, salesperson, product and customer (after country); warehouses when given."""
    country, _ = dims.insert_new(t.country, dims.country_members(erp.countries), dims.COUNTRY)
    salesperson, _ = dims.insert_new(t.salesperson, dims.salesperson_members(erp.salespeople),
                                     dims.SALESPERSON)
    members, dropped = dims.product_members(erp.products, erp.brands, t.product, brand_source)
    product, _ = dims.insert_new(t.product, members, dims.PRODUCT)
    zone_country = dims.detect_country_column(erp.zones).first()[0]  # one row
    customer, _ = dims.insert_new(t.customer, dims.customer_members(erp.partners, erp.zones, country, zone_country),
                                  dims.CUSTOMER)
    warehouse = t.warehouse
    if erp.warehouses is not None:
        warehouse, _ = dims.insert_new(t.warehouse, dims.warehouse_members(erp.warehouses), dims.WAREHOUSE)
    new = replace(t, country=country, salesperson=salesperson, product=product, customer=customer,
                  warehouse=warehouse)
    counts = dims.dimension_counts(t.dimensions(), new.dimensions())
    return StageResult(new, {"counts": counts, "dropped_products": dropped})


# --------------------------------------------------------------- ERP facts
def erp_net(erp: ErpExtract, shared_entries: bool = False, stage: StageResult | None = None) -> DataFrame:
    """Net rows of the extract; credits are matched first when unlinked. ``stage`` gets the counts."""
    count = stage.counting if stage else lambda rows, **_: rows
    credit_lines = erp.credit_lines
    if not erp.credit_links:
        result = count(matching.match_credits(erp.invoices, erp.invoice_lines, erp.credit_notes, credit_lines),
                       unmatched_credits=F.count_if(F.col("inv_entry").isNull()))
        credit_lines = matching.apply_matches(credit_lines, result)
    rows = netting.document_rows(erp.invoices, erp.invoice_lines, erp.credit_notes, credit_lines, shared_entries)
    # Counted in one place: rows are copied wherever they are counted.
    groups = count(netting.net_lines(rows), rows_before_netting=F.sum("document_rows"), net_rows=F.count_if(~netting.nets_to_zero()))
    net = netting.drop_zero_net(groups)
    return netting.with_warehouse(net, erp.invoices) if "whs_code" in erp.invoices.columns else net


def load_erp_facts(t: Tables, erp: ErpExtract, shared_entries: bool = False,
                   unknown_product: str = "fallback") -> StageResult:
    """The new ERP facts, as ``candidates``: rows before they are checked and narrowed.

    ``unknown_product='reject'`` takes rows whose item is no product out and
    returns them as ``unknown_products``.
    """
    stage = StageResult(t)
    coded = facts.erp_fact_rows(erp_net(erp, shared_entries, stage))
    loaded = coded
    if unknown_product == "reject":
        loaded = coded.join(t.product.select(normalize_key("itemCode").alias("item_code")).distinct(), "item_code", "left_semi")
    stage.extras = {
        "coded": facts.narrow(coded),
        "candidates": facts.fact_candidates(facts.lookup_ids(loaded, t.customer, t.product, t.salesperson, t.currency, t.warehouse)),
        "unknown_products": facts.narrow(facts.unknown_products(coded, t.product, erp.products))}
    return stage


# -------------------------------------------------------------- JSON facts
def json_members(t: Tables, months: DataFrame) -> dict[str, DataFrame]:
    """Parsed months and sales, and the products and dates the calendar and dimension lack."""
    parsed = facts.parse_months(months)
    sales = facts.month_sales(parsed)
    items = sales.where(F.col("reject").isNull()).select("item_code").distinct()
    known = t.product.select(normalize_key("itemCode").alias("item_code"))
    new_items = items.join(known, "item_code", "left_anti")
    dates = facts.accepted_months(parsed).select("date").distinct()
    new_dates = dates.join(t.calendar.select("date"), "date", "left_anti")
    return {"parsed": parsed, "sales": sales, "new_items": new_items, "new_dates": new_dates}


def load_json_facts(t: Tables, months: DataFrame) -> StageResult:
    """The new JSON facts, as ``candidates``, and the members and dates they need in the other tables."""
    spark = months.sparkSession
    m = json_members(t, months)
    customer, _ = dims.insert_new(t.customer, dims.json_customer_member(spark), dims.CUSTOMER)
    currency, _ = dims.insert_new(t.currency, dims.currency_members(spark), dims.CURRENCY, fixed_ids=True)
    products_in = m["new_items"].select(F.col("item_code").alias("_key"), F.col("item_code").alias("itemCode"),
                                        F.col("item_code").alias("name"), F.lit(S.JSON_BRAND).alias("brand"))
    product, _ = dims.insert_new(t.product, products_in, dims.PRODUCT)
    added_days = cal.calendar_rows(m["new_dates"].select("date", F.lit(None).cast(S.RATE).alias("rate")))
    stage = StageResult(replace(t, customer=customer, currency=currency, product=product))
    calendar = t.calendar.unionByName(stage.counting(added_days, calendar_added_by_json=F.count(F.lit(1))))
    stage.tables = replace(stage.tables, calendar=calendar)
    rows = facts.json_fact_rows(m["sales"], t.calendar)
    rejects = stage.counting(facts.json_rejects(m["parsed"], m["sales"]), json_rows_rejected=F.count(F.lit(1)))
    stage.extras = {"rows": facts.narrow(rows), "rejects": rejects, **m,
                    "candidates": facts.fact_candidates(facts.json_fact_with_ids(rows, product, customer, currency))}
    return stage


# ---------------------------------------------------------------- backfill
def backfill(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Stored facts with missing CRC totals filled, and ``converted`` telling which."""
    return backfill_crc(fact.withColumnRenamed("idDate", "date_key"), calendar).withColumnRenamed("date_key", "idDate")
