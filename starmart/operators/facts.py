"""Fact rows of the two sales sources, and their dimension lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.functions import (
    currency_code, date_key, month_start, normalize_key, parse_whole, plain_number, sale_totals, split_by_currency,
)

ERP_FACT_COLUMNS = ["date_key", "customer_code", "item_code", "salesperson_code", "currency",
                    "quantity", "total_usd", "total_crc", "source_system", "source_doc_id"]


def erp_fact_rows(net: DataFrame) -> DataFrame:
    """Net ERP rows -> fact rows keyed by business codes.

    The amount goes to total_usd or total_crc by its currency (COL is CRC); any
    other currency fills neither and leaves the currency null. Measures keep their
    full width, so that checks see what would not fit.
    """
    cur = F.col("_cur")
    known = F.when(cur.isin("USD", "CRC"), cur)
    usd, crc = split_by_currency("amount", cur)
    return net.withColumn("_cur", currency_code("doc_cur")).select(
        date_key("doc_date").alias("date_key"),
        normalize_key("card_code").alias("customer_code"),
        normalize_key("item_code").alias("item_code"),
        F.col("slp_code").cast("string").alias("salesperson_code"),  # a whole number: nothing to strip
        known.alias("currency"),
        "quantity", usd.alias("total_usd"), crc.alias("total_crc"),
        F.lit(S.SOURCE_ERP).alias("source_system"),
        F.col("doc_num").cast("string").alias("source_doc_id"),
        *([normalize_key("whs_code").alias("warehouse_code")] if "whs_code" in net.columns else []),
    )


def _lookup(fact: DataFrame, dim: DataFrame, code_col: str, dim_key: str, id_col: str,
            broadcast: bool = False) -> DataFrame:
    keys = dim.select(normalize_key(dim_key).alias(f"_k_{id_col}"), F.col(id_col))
    keys = F.broadcast(keys) if broadcast else keys
    return fact.join(keys, F.col(code_col) == F.col(f"_k_{id_col}"), "left").drop(f"_k_{id_col}")


def lookup_ids(fact: DataFrame, customer: DataFrame, product: DataFrame, salesperson: DataFrame,
               currency: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Attach dimension ids to fact rows keyed by codes. No row is dropped.

    An unmatched product falls back to the smallest product id (1 when there is
    no product), an unmatched warehouse to 0, as do rows of a source that names none. Customer and product dimensions grow
    with the data, so their joins are left to the planner (AQE broadcasts them
    when small and splits skewed keys such as a walk-in customer); salespeople
    and currencies are fixed small masters and are broadcast.
    """
    out = _lookup(fact, customer, "customer_code", "cardCode", "idCustomer")
    out = _lookup(out, product, "item_code", "itemCode", "idProduct")
    out = _lookup(out, salesperson, "salesperson_code", "spCode", "idSalesperson", broadcast=True)
    out = _lookup(out, currency, "currency", "code", "idCurrency", broadcast=True)
    out = lookup_warehouse(out, warehouse)
    # One value: looked up once as a scalar, since a join with a one-row table costs more per row than all lookups.
    fallback = product.agg(F.coalesce(F.min("idProduct"), F.lit(1))).scalar()
    return out.withColumn("idProduct", F.coalesce("idProduct", fallback)).withColumn("idDate", F.col("date_key"))


def lookup_warehouse(rows: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Add ``idWarehouse``: that of ``warehouse_code``, or 0 without a code, a match or the column."""
    if "warehouse_code" not in rows.columns:
        return rows.withColumn("idWarehouse", F.lit(0))
    found = _lookup(rows, warehouse, "warehouse_code", "whsCode", "idWarehouse")
    return found.withColumn("idWarehouse", F.coalesce("idWarehouse", F.lit(0)))


def unknown_products(rows: DataFrame, product: DataFrame, items: DataFrame) -> DataFrame:
    """Fact rows whose item the product dimension lacks, with the ``reason``.

    'no_item': no item code; 'unknown_item': the item master lacks it too;
    'left_out': in the item master, but without a product of its own.
    """
    known = product.select(normalize_key("itemCode").alias("item_code")).distinct()
    master = items.select(normalize_key("item_code").alias("item_code"), F.lit(True).alias("_listed")).distinct()
    return rows.join(known, "item_code", "left_anti").join(master, "item_code", "left").withColumn(
        "reason", F.when(F.col("item_code").isNull(), F.lit("no_item"))
        .when(F.col("_listed").isNull(), F.lit("unknown_item")).otherwise(F.lit("left_out"))).drop("_listed")


def narrow(rows: DataFrame) -> DataFrame:
    """Rows with the stored type in every column that the fact table has too. Fails at a value that does not fit."""
    return rows.select(*[F.col(c).cast(S.FACT_SALES[c].dataType).alias(c) if c in S.FACT_SALES.names else F.col(c)
                         for c in rows.columns])


def fact_candidates(rows: DataFrame, load_ts=None) -> DataFrame:
    """Fact rows with ids -> the columns of the fact table but ``id``, not yet narrowed to their stored types."""
    ts = F.current_timestamp() if load_ts is None else F.lit(load_ts).cast("timestamp")
    return rows.select(
        "idDate", "idCustomer", "idProduct", "idSalesperson", "idWarehouse", "idCurrency",
        *[F.col(c).cast("decimal(38,6)").alias(c) for c in ("quantity", "total_usd", "total_crc")],
        F.col("source_doc_id").cast("string"), ts.alias("load_ts"),
        F.col("source_system").cast("string"),
    )


# ------------------------------------------------------------ monthly JSON
def parse_months(months: DataFrame) -> DataFrame:
    """Month objects -> (year, month, month_reject, anio, mes, ventas).

    Year and month are stripped and read as whole numbers ('2024.0' is 2024);
    a month object with a missing, fractional or out-of-range value is rejected
    whole. Repeated objects stay separate rows.
    """
    year, month = parse_whole("anio"), parse_whole("mes")
    reason = (F.when(year.isNull(), F.lit("bad_year"))
              .when(month.isNull(), F.lit("bad_month"))
              .when((year < 1) | (year > 9999), F.lit("bad_year"))
              .when((month < 1) | (month > 12), F.lit("bad_month")))
    return months.select(year.alias("year"), month.alias("month"), reason.alias("month_reject"),
                         "anio", "mes", "ventas")


def accepted_months(parsed: DataFrame) -> DataFrame:
    """Accepted month objects with their first day (``date``)."""
    return (parsed.where(F.col("month_reject").isNull())
            .withColumn("date", month_start("year", "month")))


def month_sales(parsed: DataFrame) -> DataFrame:
    """One row per ventas element of accepted months, parsed, with ``reject`` set when unusable.

    item_code: item stripped and upper-cased (null or blank rejects the element);
    qty and price: plain decimal text with '.' and an optional sign, kept with all
    its digits (anything else rejects the element).
    """
    months = accepted_months(parsed)
    sales = months.select("year", "month", "date", F.posexplode("ventas").alias("pos", "sale"))
    item = normalize_key("sale.item")
    qty, price = plain_number("sale.cantidad"), plain_number("sale.precio")
    reject = (F.when(item.isNull(), F.lit("missing_item"))
              .when(qty.isNull(), F.lit("bad_quantity"))
              .when(price.isNull(), F.lit("bad_price")))
    return sales.select("year", "month", "date", "pos", item.alias("item_code"),
                        qty.alias("qty"), price.alias("price"), reject.alias("reject"), "sale")


def json_rejects(parsed: DataFrame, sales: DataFrame) -> DataFrame:
    """Quarantine: rejected month objects and rejected elements, each with a reason."""
    months = parsed.where(F.col("month_reject").isNotNull()).select(
        F.lit("month").alias("kind"), F.col("month_reject").alias("reason"), "anio", "mes",
        F.lit(None).cast(S.SALE_TEXT).alias("sale"))
    elements = sales.where(F.col("reject").isNotNull()).select(
        F.lit("element").alias("kind"), F.col("reject").alias("reason"),
        F.col("year").cast("string").alias("anio"), F.col("month").cast("string").alias("mes"), "sale")
    return months.unionByName(elements)


def json_fact_rows(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Accepted sales -> fact rows keyed by item code, valued in USD and CRC.

    total_usd = quantity x price and total_crc = quantity x price x the rate of
    the month's first day, both exact before one half-up rounding to 6 places;
    total_crc is null when that day's rate is null, 0 or absent. Values too large
    to store stay too large here, so that the range check finds them.
    """
    good = sales.where(F.col("reject").isNull())
    # One calendar row per day: a bounded broadcast.
    rates = F.broadcast(calendar.select("date", F.when(F.col("tc_usd_crc") != 0, F.col("tc_usd_crc")).alias("rate")))
    valued = sale_totals(good.join(rates, "date", "left"), "qty", "price", "rate")
    largest = F.lit("9" * 32).cast("decimal(38,6)")
    return valued.select(
        date_key("date").alias("date_key"),
        "item_code",
        F.coalesce(F.col("qty").try_cast("decimal(38,6)"), largest).alias("quantity"), "total_usd", "total_crc",
        F.format_string("%04d-%02d-%s", F.col("year"), F.col("month"), F.col("item_code")).alias("source_doc_id"),
    )


def json_fact_with_ids(rows: DataFrame, product: DataFrame, customer: DataFrame,
                       currency: DataFrame) -> DataFrame:
    """JSON fact rows with ids: customer C_JSON, currency USD, warehouse 0, no salesperson."""
    json_customer = customer.where(normalize_key("cardCode") == S.JSON_CUSTOMER[0]).agg(F.max("idCustomer")).scalar()
    usd = currency.where(F.col("code") == "USD").agg(F.max("idCurrency")).scalar()
    prods = product.select(normalize_key("itemCode").alias("item_code"), "idProduct")
    out = (rows.join(prods, "item_code", "left")
           .withColumn("idCustomer", json_customer).withColumn("idCurrency", usd))
    return out.select(
        F.col("date_key").alias("idDate"), "idCustomer", "idProduct",
        F.lit(None).cast("int").alias("idSalesperson"), F.lit(0).alias("idWarehouse"), "idCurrency",
        "quantity", "total_usd", "total_crc", "source_doc_id",
        F.lit(S.SOURCE_JSON).alias("source_system"), "date_key", "item_code")
