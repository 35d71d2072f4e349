"""Sales reports over the reporting view, the net ERP rows and the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.functions import currency_code, normalize_key, times_rate
from starmart.operators import currency, facts, netting
from starmart.operators.ordering import number_rows, running_total
from starmart.plans import loads, model, warehouse
from starmart.plans.calendar_sql import RATES_TO_TIME_SQL
from starmart.plans.netting import NET_SALES_SQL, calendar_from_rates, erp_net_rows
from starmart.session import deal_out
from starmart.sources import read_erp, read_month_table

MONEY_SUM = "decimal(31,6)"
PRICE_ROUNDING = 1e-12  # relative difference of unit prices that division alone can make


def reporting_view(spark: SparkSession, folder: str) -> tuple[DataFrame, model.Tables]:
    """Rows of the reporting view after a full build, with every id, and the tables."""
    t = warehouse.shared_warehouse(spark, folder).tables()
    fact = t.fact.withColumnRenamed("idDate", "date_key")
    return currency.fact_sales_crc(fact, t.calendar), t


def _ym(key: str = "date_key"):
    return [(F.col(key) / 10000).cast("int").alias("year"), ((F.col(key) % 10000) / 100).cast("int").alias("month")]


def _crc_sum():
    return F.sum("total_crc_final").cast(MONEY_SUM).alias("crc")


# ------------------------------------------------------------ sales cubes
def sales_by_zone_country(spark: SparkSession, folder: str) -> DataFrame:
    """CRC sales and quantity per customer zone and country, both sources."""
    view, t = reporting_view(spark, folder)
    cust = t.customer.select("idCustomer", "zona", "idCountry")
    # The country dimension is a fixed master: a bounded broadcast.
    names = F.broadcast(t.country.select("idCountry", F.col("name").alias("country")))
    rows = view.join(cust, "idCustomer", "left").join(names, "idCountry", "left")
    return rows.groupBy("zona", "country").agg(
        F.count("*").alias("rows"), F.sum("quantity").cast(MONEY_SUM).alias("quantity"), _crc_sum())


def _with_brand(view: DataFrame, t: model.Tables) -> DataFrame:
    return view.join(t.product.select("idProduct", "brand"), "idProduct", "left")


def sales_by_brand_month(spark: SparkSession, folder: str) -> DataFrame:
    """CRC sales and quantity per product brand and month, both sources."""
    view, t = reporting_view(spark, folder)
    return _with_brand(view, t).groupBy(*_ym(), "brand").agg(
        F.count("*").alias("rows"), F.sum("quantity").cast(MONEY_SUM).alias("quantity"), _crc_sum())


def salesperson_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly ERP CRC sales, rows and distinct customers per salesperson (unassigned together)."""
    view, t = reporting_view(spark, folder)
    # Salespeople are a fixed master: a bounded broadcast.
    sp = F.broadcast(t.salesperson.select("idSalesperson", "spCode"))
    rows = view.where(F.col("source_system") == S.SOURCE_ERP).join(sp, "idSalesperson", "left")
    return rows.groupBy(*_ym(), "spCode").agg(
        F.count("*").alias("rows"), F.count_distinct("idCustomer").alias("customers"), _crc_sum())


def _top(df: DataFrame, part: list[str], name: str, n: int) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(F.col("crc").desc(), F.col(name).cast("binary"))
    # rank <= n lets Spark keep only the top rows of each group before the shuffle.
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_products_per_month(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` products with the largest CRC sales in each month (ties: smaller code)."""
    view, t = reporting_view(spark, folder)
    per = (view.join(t.product.select("idProduct", F.col("itemCode").alias("item_code")), "idProduct", "left")
           .groupBy(*_ym(), "item_code").agg(_crc_sum()).where(F.col("crc").isNotNull()))
    return _top(per, ["year", "month"], "item_code", n).select("year", "month", "rank", "item_code", "crc")


def top_customers_per_year(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the largest ERP CRC sales in each year."""
    view, t = reporting_view(spark, folder)
    per = (view.where((F.col("source_system") == S.SOURCE_ERP) & F.col("idCustomer").isNotNull())
           .join(t.customer.select("idCustomer", F.col("cardCode").alias("card_code")), "idCustomer")
           .groupBy((F.col("date_key") / 10000).cast("int").alias("year"), "card_code")
           .agg(_crc_sum()).where(F.col("crc").isNotNull()))
    return _top(per, ["year"], "card_code", n).select("year", "rank", "card_code", "crc")


def running_total_ytd(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly CRC sales with the running total since the start of each year."""
    view, _ = reporting_view(spark, folder)
    monthly = view.groupBy(*_ym()).agg(F.coalesce(F.sum("total_crc_final"), F.lit(0)).cast(MONEY_SUM).alias("crc"))
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("ytd_crc", F.sum("crc").over(w).cast("decimal(38,6)"))


def yoy_growth_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly CRC sales per brand and growth over the brand's previous calendar year."""
    view, t = reporting_view(spark, folder)
    yearly = (_with_brand(view, t).groupBy("brand", (F.col("date_key") / 10000).cast("int").alias("year"))
              .agg(F.coalesce(F.sum("total_crc_final"), F.lit(0)).cast(MONEY_SUM).alias("crc")))
    # A window over a brand's few years; a join would value all sales a second time.
    years = Window.partitionBy("brand").orderBy("year")
    out = yearly.withColumn("prev_crc", F.when(F.lag("year").over(years) == F.col("year") - 1, F.lag("crc").over(years)))
    return out.select(
        "brand", "year", "crc", "prev_crc",
        F.when(F.col("prev_crc") != 0, F.col("crc").cast("double") / F.col("prev_crc").cast("double") - 1)
        .alias("growth"))


def daily_sales_crc(spark: SparkSession, folder: str) -> DataFrame:
    """Daily CRC totals of the reporting view, with the rows that stay unvalued."""
    view, _ = reporting_view(spark, folder)
    return view.groupBy("date_key").agg(
        F.count("*").alias("rows"), F.sum("quantity").cast(MONEY_SUM).alias("quantity"), _crc_sum(),
        F.count_if(F.col("total_crc_final").isNull()).alias("unvalued"))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Products classed A, B or C by their cumulative share of CRC sales, largest first."""
    view, t = reporting_view(spark, folder)
    per = (view.join(t.product.select("idProduct", F.col("itemCode").alias("item_code")), "idProduct", "left")
           .groupBy("item_code").agg(_crc_sum()).where(F.col("crc") > 0))
    total = per.agg(F.sum("crc").alias("_total"))
    ranked = running_total(per, [F.col("crc").desc(), F.col("item_code").cast("binary")], "crc", "_cum")
    out = (ranked.withColumn("_one", F.lit(1))
           .join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
           .withColumn("cum_share", F.col("_cum").cast("double") / F.col("_total").cast("double"))
           .withColumn("_before", (F.col("_cum") - F.col("crc")).cast("double") / F.col("_total").cast("double")))
    cls = F.when(F.col("_before") < 0.80, "A").when(F.col("_before") < 0.95, "B").otherwise("C")
    return out.select("item_code", "crc", "cum_share", cls.alias("class"))


def json_vs_erp_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly USD and CRC totals of the ERP and JSON fact rows, side by side."""
    # As loaded: the backfill would add CRC totals to the ERP's sales in dollars.
    rows = warehouse.shared_warehouse(spark, folder).tables("json").fact.select(
        F.col("idDate").alias("date_key"), "total_usd", "total_crc", (F.col("source_system") == S.SOURCE_ERP).alias("_erp"))
    def s(col, is_erp):
        return F.coalesce(F.sum(F.when(F.col("_erp") == is_erp, F.col(col))), F.lit(0)).cast(MONEY_SUM)
    return rows.groupBy(*_ym()).agg(s("total_usd", True).alias("erp_usd"), s("total_crc", True).alias("erp_crc"),
                                    s("total_usd", False).alias("json_usd"), s("total_crc", False).alias("json_crc"))


# --------------------------------------------------- warehouses and stock
def sales_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Net ERP sales per warehouse, month and currency, from invoices that name a warehouse."""
    e = read_erp(spark, folder, invoices="warehouse_invoices")
    net = netting.with_warehouse(netting.net_sales(e.invoices, e.invoice_lines, e.credit_notes, e.credit_lines), e.invoices)
    warehouses = loads.warehouse_dimension(spark, folder)
    rows = facts.lookup_warehouse(net.withColumn("warehouse_code", normalize_key("whs_code")), warehouses)
    totals = rows.groupBy(F.year("doc_date").alias("year"), F.month("doc_date").alias("month"), "idWarehouse",
                          currency_code("doc_cur").alias("currency")).agg(
        F.count("*").alias("rows"), F.sum("quantity").cast(MONEY_SUM).alias("quantity"), F.sum("amount").cast(MONEY_SUM).alias("amount"))
    return totals.join(warehouses.select("idWarehouse", "whsCode"), "idWarehouse").select(
        "year", "month", "idWarehouse", "currency", "whsCode", "rows", "quantity", "amount")


def stock_cover(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    """Days that each item's stock lasts at the pace of the last ``days`` days, and who supplies it."""
    e = read_erp(spark, folder)
    item = normalize_key("item_code").alias("item_code")
    as_of = e.invoices.agg(F.max(F.to_date(F.to_utc_timestamp("create_ts", F.current_timezone()))).alias("as_of"))
    recent = erp_net_rows(spark, folder).crossJoin(F.broadcast(as_of)).where(  # one row
        F.col("doc_date").between(F.date_sub("as_of", days - 1), F.col("as_of")))
    sold = recent.groupBy(item).agg(F.sum("quantity").alias("sold"))
    stock = e.products.groupBy(item).agg(
        F.sum("on_hand").cast(MONEY_SUM).alias("on_hand"),
        F.min_by(F.struct(normalize_key("card_code").alias("code")), F.col("item_code").cast("binary"))["code"].alias("supplier"))
    left = F.when(F.col("sold") > 0, F.greatest(F.col("on_hand"), F.lit(0)).cast("double") * days / F.col("sold").cast("double"))
    return (stock.where("item_code IS NOT NULL").join(sold, "item_code", "left")
            .withColumn("sold", F.coalesce("sold", F.lit(0)).cast(MONEY_SUM)).withColumn("days_left", left)
            .select("item_code", "on_hand", "sold", "days_left", "supplier"))


# --------------------------------------------------- net ERP rows and rates
def _net_with_rates(spark: SparkSession, folder: str) -> DataFrame:
    net = erp_net_rows(spark, folder)
    return currency.value_net_rows(net, calendar_from_rates(spark, folder), how="left")


def unconvertible_sales(spark: SparkSession, folder: str) -> DataFrame:
    """ERP net sales that cannot be valued in CRC, per month and reason."""
    rows = _net_with_rates(spark, folder)
    reason = (F.when(F.col("currency").isNull() | ~F.col("currency").isin("USD", "CRC"), F.lit("unknown_currency"))
              .when((F.col("currency") == "USD") & F.col("in_calendar").isNull(), F.lit("no_calendar_row"))
              .when((F.col("currency") == "USD") & F.col("rate").isNull(), F.lit("no_rate")))
    return (rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .groupBy(F.year("doc_date").alias("year"), F.month("doc_date").alias("month"), "reason")
            .agg(F.count("*").alias("rows"), F.sum("amount").cast(MONEY_SUM).alias("amount")))


def currency_mix_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """ERP net sales per month and document currency, unrecognised codes included."""
    net = erp_net_rows(spark, folder)
    return (net.groupBy(F.year("doc_date").alias("year"), F.month("doc_date").alias("month"),
                        currency_code("doc_cur").alias("currency"))
            .agg(F.count("*").alias("rows"), F.sum("amount").cast(MONEY_SUM).alias("amount")))


# DuckDB SQL over the input tables stating what currency_mix_monthly returns.
CURRENCY_MIX_MONTHLY_SQL = f"""
WITH net AS ({NET_SALES_SQL}),
coded AS (SELECT doc_date, upper(regexp_replace(doc_cur, '^\\s+|\\s+$', '', 'g')) AS code, amount FROM net)
SELECT CAST(year(doc_date) AS INTEGER) AS year, CAST(month(doc_date) AS INTEGER) AS month,
       CASE WHEN code = 'COL' THEN 'CRC' WHEN code = '' THEN NULL ELSE code END AS currency,
       count(*) AS rows, CAST(sum(amount) AS DECIMAL(31,6)) AS amount
FROM coded GROUP BY 1, 2, 3
"""


def fx_revaluation(spark: SparkSession, folder: str) -> DataFrame:
    """USD sales valued at each sale date's rate and at the latest known rate, per month."""
    cal = calendar_from_rates(spark, folder)
    last = cal.where(F.col("tc_usd_crc").isNotNull()).agg(
        F.max_by("tc_usd_crc", "date").alias("last_rate")).withColumn("_one", F.lit(1))
    rows = (_net_with_rates(spark, folder).where((F.col("currency") == "USD") & F.col("rate").isNotNull())
            .withColumn("_one", F.lit(1)).join(F.broadcast(last), "_one"))
    at_sale, at_last = times_rate("amount", "rate"), times_rate("amount", "last_rate")
    agg = rows.groupBy(F.year("doc_date").alias("year"), F.month("doc_date").alias("month")).agg(
        F.sum("amount").cast(MONEY_SUM).alias("usd"), F.sum(at_sale).cast(MONEY_SUM).alias("crc_at_sale"),
        F.sum(at_last).cast(MONEY_SUM).alias("crc_at_last"))
    return agg.withColumn("difference", (F.col("crc_at_last") - F.col("crc_at_sale")).cast("decimal(32,6)"))


def rate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive days without a usable rate between the first and last calendar dates.

    The day range is bounded by the calendar's span, not by the sales data.
    """
    cal = calendar_from_rates(spark, folder)
    span = cal.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    rated = cal.where(F.col("tc_usd_crc").isNotNull()).select("date", F.lit(True).alias("_rated"))
    gaps = days.join(F.broadcast(rated), "date", "left").where(F.col("_rated").isNull())
    w = Window.orderBy("date")
    island = F.date_sub("date", F.row_number().over(w).cast("int"))
    return (gaps.withColumn("_island", island).groupBy("_island")
            .agg(F.min("date").alias("gap_start"), F.max("date").alias("gap_end"), F.count("*").cast("int").alias("days"))
            .drop("_island"))


def rate_moves(spark: SparkSession, folder: str, threshold: float = 0.005) -> DataFrame:
    """Days on which the rate moved by at least ``threshold`` (relative) from the previous day."""
    cal = calendar_from_rates(spark, folder).select("date", F.col("tc_usd_crc").alias("rate"))
    prev = cal.select(F.date_add("date", 1).alias("date"), F.col("rate").alias("previous"))
    rows = cal.join(prev, "date").where(F.col("rate").isNotNull() & F.col("previous").isNotNull()
                                        & (F.col("previous") != 0))
    change = (F.col("rate") - F.col("previous")).cast("decimal(19,6)")
    pct = change.cast("double") / F.col("previous").cast("double")
    return (rows.select("date", "rate", "previous", change.alias("change"), pct.alias("pct"))
            .where(F.abs("pct") >= threshold))


def monthly_rate_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month: coverage, average, extremes, and the first and last quotes."""
    cal = calendar_from_rates(spark, folder)
    rate = F.col("tc_usd_crc")
    rated_date = F.when(rate.isNotNull(), F.col("date"))
    return cal.groupBy("year", F.col("month").cast("int").alias("month")).agg(
        F.count("*").cast("int").alias("days"), F.count(rate).cast("int").alias("rated_days"),
        F.avg(rate.cast("double")).alias("avg_rate"), F.min(rate).alias("min_rate"), F.max(rate).alias("max_rate"),
        F.min_by(rate, rated_date).alias("first_rate"), F.max_by(rate, rated_date).alias("last_rate"))


def json_month_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Month by month, summary rows and sales the monthly JSON holds, months it lacks included."""
    parsed = facts.accepted_months(facts.parse_months(read_month_table(spark, folder)))
    per = parsed.groupBy("year", "month").agg(
        F.count("*").alias("month_rows"),
        F.count_if(F.col("ventas").isNull() | (F.size("ventas") == 0)).alias("empty_rows"),
        F.coalesce(F.sum(F.size(F.coalesce("ventas", F.array()))), F.lit(0)).cast("long").alias("elements"))
    span = parsed.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("d")).select(
        F.year("d").alias("year"), F.month("d").alias("month"))
    return (months.join(per, ["year", "month"], "left")
            .select("year", "month", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                       for c in ["month_rows", "empty_rows", "elements"]]))


# ------------------------------------------------------------- customers
def _invoice_customers(spark: SparkSession, folder: str) -> DataFrame:
    e = read_erp(spark, folder)
    return e.invoices.select(normalize_key("card_code").alias("customer"), "doc_entry", "doc_date")


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers of each first-invoice-month cohort buying in each later month.

    Invoices are first reduced to distinct (customer, month), so a walk-in
    customer with a tenth of all invoices contributes one row per month.
    """
    inv = _invoice_customers(spark, folder).where(F.col("customer").isNotNull())
    months = inv.select("customer", F.trunc("doc_date", "month").alias("m")).distinct()
    cohort = months.groupBy("customer").agg(F.min("m").alias("c"))
    rows = months.join(cohort, "customer")
    return (rows.groupBy(F.year("c").alias("cohort_year"), F.month("c").alias("cohort_month"),
                         F.months_between("m", "c").cast("int").alias("offset"))
            .agg(F.count("*").alias("customers")))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and net CRC value of every invoicing customer as of the last invoice date."""
    inv = _invoice_customers(spark, folder).where(F.col("customer").isNotNull())
    as_of = inv.agg(F.max("doc_date").alias("as_of")).withColumn("_one", F.lit(1))
    per = inv.groupBy("customer").agg(F.max("doc_date").alias("last_date"),
                                      F.count_distinct("doc_entry").alias("invoices"))
    valued = currency.value_net_rows(erp_net_rows(spark, folder), calendar_from_rates(spark, folder))
    value = (valued.groupBy(normalize_key("card_code").alias("customer"))
             .agg(F.sum("crc").cast(MONEY_SUM).alias("net_crc")))
    return (per.join(value, "customer", "left").withColumn("_one", F.lit(1)).join(F.broadcast(as_of), "_one")
            .select(F.col("customer").alias("card_code"), "last_date",
                    F.datediff("as_of", "last_date").alias("recency_days"), "invoices", "net_crc"))


def inactive_customers(spark: SparkSession, folder: str, days: int = 180) -> DataFrame:
    """Customers with no invoice in the last ``days`` days before the latest invoice date."""
    e = read_erp(spark, folder)
    cust = (e.partners.where(F.col("card_type") == "C").select(normalize_key("card_code").alias("card_code"))
            .where(F.col("card_code").isNotNull()).distinct())
    inv = _invoice_customers(spark, folder)
    as_of = inv.agg(F.max("doc_date").alias("as_of")).withColumn("_one", F.lit(1))
    last = inv.groupBy(F.col("customer").alias("card_code")).agg(F.max("doc_date").alias("last_date"))
    rows = cust.join(last, "card_code", "left").withColumn("_one", F.lit(1)).join(F.broadcast(as_of), "_one")
    active = F.col("last_date") >= F.date_sub("as_of", days - 1)
    return rows.where(F.col("last_date").isNull() | ~active).select("card_code", "last_date")


# ----------------------------------------------------------------- lines
def _lines_with_header(spark: SparkSession, folder: str) -> DataFrame:
    e = read_erp(spark, folder)
    return e.invoice_lines.join(e.invoices.select("doc_entry", "doc_cur", "doc_date"), "doc_entry")


def basket_pairs(spark: SparkSession, folder: str, min_support: float = 0.001, min_invoices: int = 2) -> DataFrame:
    """Item pairs bought on the same invoice, with support, above the support and count floors.

    Exact A-priori pruning: a pair is never more frequent than its rarer item,
    so only items that reach the floors on their own are paired, and pairs are
    formed within invoices only among those.
    """
    e = read_erp(spark, folder)
    # Dealt out by invoice once, which serves the join with the headers, the distinct items and the pairing.
    lines = deal_out(e.invoice_lines.select("doc_entry", normalize_key("item_code").alias("item")).where("item IS NOT NULL"),
                     e.invoice_lines.count(), "doc_entry")
    baskets = lines.join(e.invoices.select("doc_entry"), "doc_entry").distinct()
    n = baskets.agg(F.count_distinct("doc_entry").alias("_baskets")).withColumn("_one", F.lit(1))
    item_counts = baskets.groupBy("item").agg(F.count("*").alias("_k")).withColumn("_one", F.lit(1))
    frequent = (item_counts.join(F.broadcast(n), "_one")
                .where((F.col("_k") >= F.col("_baskets") * min_support) & (F.col("_k") >= min_invoices))
                .select("item"))
    # At most (items per invoice) / min_support items are so frequent: a bounded broadcast, so no item's invoices meet in one task.
    kept = baskets.join(F.broadcast(frequent), "item")
    a, b = kept.alias("a"), kept.alias("b")
    pairs = (a.join(b, (F.col("a.doc_entry") == F.col("b.doc_entry")) & (F.col("a.item") < F.col("b.item")))
             .groupBy(F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b"))
             .agg(F.count("*").alias("invoices")).withColumn("_one", F.lit(1)).join(F.broadcast(n), "_one"))
    return (pairs.withColumn("support", F.col("invoices") / F.col("_baskets"))
            .where((F.col("support") >= min_support) & (F.col("invoices") >= min_invoices))
            .select("item_a", "item_b", "invoices", "support"))


def price_outliers(spark: SparkSession, folder: str, k: float = 3.0) -> DataFrame:
    """Invoice lines priced more than ``k`` population standard deviations from their item's mean.

    Statistics come from an aggregate joined back (not a window), so a hot item
    is reduced map-side rather than held in one task. An item whose lowest and
    highest price agree but for rounding has one price, and no outliers.
    """
    lines = _lines_with_header(spark, folder).where((F.col("quantity") > 0) & F.col("item_code").isNotNull())
    rows = lines.select("doc_entry", "line_num", normalize_key("item_code").alias("item_code"),
                        currency_code("doc_cur").alias("currency"),
                        (F.col("line_total").cast("double") / F.col("quantity").cast("double")).alias("unit_price"))
    stats = rows.groupBy("item_code", "currency").agg(F.avg("unit_price").alias("mean"),
                                                      F.stddev_pop("unit_price").alias("std"),
                                                      F.min("unit_price").alias("_low"), F.max("unit_price").alias("_high"))
    varied = F.col("_high") - F.col("_low") > F.greatest(F.abs("_high"), F.abs("_low")) * PRICE_ROUNDING
    stats = stats.where(varied).select(F.col("item_code").alias("_item"), F.col("currency").alias("_cur"), "mean", "std")
    joined = rows.join(stats, F.col("item_code").eqNullSafe(F.col("_item")) & F.col("currency").eqNullSafe(F.col("_cur")))
    return (joined.where((F.col("std") > 0) & (F.abs(F.col("unit_price") - F.col("mean")) > k * F.col("std")))
            .select("doc_entry", "line_num", "item_code", "currency", "unit_price", "mean", "std"))


# ---------------------------------------------------- approximate answers
def approx_distinct_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate (1% relative standard error) of distinct customers per month."""
    inv = _invoice_customers(spark, folder)
    return inv.groupBy(F.year("doc_date").alias("year"), F.month("doc_date").alias("month")).agg(
        F.approx_count_distinct("customer", rsd=0.01).cast("double").alias("customers"))


def approx_line_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of line amounts per currency (rank error about 1e-4)."""
    lines = _lines_with_header(spark, folder).withColumn("currency", currency_code("doc_cur"))
    q = F.percentile_approx(F.col("line_total").cast("double"), [0.5, 0.9, 0.99], 10000)
    return (lines.where(F.col("currency").isNotNull()).groupBy("currency")
            .agg(F.count("*").alias("rows"), q.alias("_q"))
            .select("currency", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_heavy_items(spark: SparkSession, folder: str, min_share: float = 0.01, tracked: int = 1 << 16) -> DataFrame:
    """Items on at least ``min_share`` of all invoice lines, with their estimated share.

    A heavy-hitter sketch of ``tracked`` counters per task finds them, so memory
    does not grow with the number of items. An estimate is off by less than
    4 / ``tracked`` of all lines; the threshold is lowered by that much, so no
    item at or above ``min_share`` is missed.
    """
    lines = read_erp(spark, folder).invoice_lines.select(normalize_key("item_code").alias("item"))
    error, most = 4 / tracked, int(2 / min_share) + 1  # no more items than that can be so frequent
    found = lines.agg(F.count("*").alias("_n"), F.expr(f"approx_top_k(item, {most}, {tracked})").alias("_top"))
    return found.select("_n", F.inline("_top").alias("item_code", "_k")).where("item_code IS NOT NULL").select(
        "item_code", (F.col("_k") / F.col("_n")).alias("share")).where(F.col("share") >= min_share - error)


def audit_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A repeatable stratified sample of ``fraction`` of the invoices of each currency, to the nearest whole number.

    Each stratum gives the invoices whose doc_entry has the smallest seeded
    hashes: every invoice has the same chance, and the sample does not depend on
    partitioning or on the order of rows. Rows are numbered without bringing a
    stratum into one task.
    """
    drawn = read_erp(spark, folder).invoices.select(
        "doc_entry", F.coalesce(currency_code("doc_cur"), F.lit("")).alias("_stratum"), F.xxhash64(F.lit(seed), "doc_entry").alias("_draw"))
    numbered = number_rows(drawn, ["_stratum", "_draw", "doc_entry"], "_number")
    strata = numbered.groupBy("_stratum").agg(F.min("_number").alias("_first"), F.round(F.count("*") * fraction).alias("_wanted"))
    return (numbered.join(strata, "_stratum").where(F.col("_number") - F.col("_first") < F.col("_wanted"))
            .select("doc_entry", F.when(F.col("_stratum") != "", F.col("_stratum")).alias("currency")))


# DuckDB SQL over the input tables stating what rate_gaps returns.
RATE_GAPS_SQL = f"""
WITH cal AS ({RATES_TO_TIME_SQL}),
span AS (SELECT min(date) AS lo, max(date) AS hi FROM cal),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
rateless AS (
  SELECT d FROM days WHERE NOT EXISTS (SELECT 1 FROM cal WHERE cal.date = days.d AND cal.tc_usd_crc IS NOT NULL)
),
runs AS (SELECT d, d - CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS grp FROM rateless)
SELECT min(d) AS gap_start, max(d) AS gap_end, CAST(count(*) AS INTEGER) AS days FROM runs GROUP BY grp
"""

# DuckDB SQL over the input tables stating what monthly_rate_stats returns.
MONTHLY_RATE_STATS_SQL = f"""
WITH cal AS ({RATES_TO_TIME_SQL})
SELECT year, CAST(month AS INTEGER) AS month, CAST(count(*) AS INTEGER) AS days,
       CAST(count(tc_usd_crc) AS INTEGER) AS rated_days, avg(CAST(tc_usd_crc AS DOUBLE)) AS avg_rate,
       min(tc_usd_crc) AS min_rate, max(tc_usd_crc) AS max_rate,
       arg_min(tc_usd_crc, date) FILTER (WHERE tc_usd_crc IS NOT NULL) AS first_rate,
       arg_max(tc_usd_crc, date) FILTER (WHERE tc_usd_crc IS NOT NULL) AS last_rate
FROM cal GROUP BY year, month
"""

# DuckDB SQL over the input tables stating what customer_cohorts returns.
CUSTOMER_COHORTS_SQL = """
WITH c AS (
  SELECT nullif(upper(regexp_replace(card_code, '^\\s+|\\s+$', '', 'g')), '') AS cust, doc_date FROM invoices
), f AS (SELECT cust, min(doc_date) AS first FROM c WHERE cust IS NOT NULL GROUP BY 1)
SELECT CAST(year(first) AS INTEGER) AS cohort_year, CAST(month(first) AS INTEGER) AS cohort_month,
       CAST((year(doc_date) * 12 + month(doc_date)) - (year(first) * 12 + month(first)) AS INTEGER) AS "offset",
       count(DISTINCT c.cust) AS customers
FROM c JOIN f ON c.cust = f.cust GROUP BY 1, 2, 3
"""
