"""Netting invoices against the credit notes that reverse them.

A linked credit line is booked to the invoice line it names (entry, line, date
and number of the original sale), so a return lowers the period of the sale it
reverses. Rows then collapse on (entry, line, item, customer, salesperson,
currency, unlinked_credit) and groups that net to zero disappear.

Plan shape: invoice lines and credit rows are unioned *before* the one join
with the invoice headers on ``entry``; that join hash-partitions everything by
``entry``, which already clusters the netting keys, so the aggregate runs in
the same stage with no second shuffle of the largest table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import deal_out

NET_KEYS = ["entry", "line", "item_code", "card_code", "slp_code", "doc_cur", "unlinked_credit"]

# Zero tolerances of a net group: both must hold for the group to disappear.
ZERO_QUANTITY = Decimal("1e-9")
ZERO_AMOUNT = Decimal("1e-6")


def credit_rows(credit_notes: DataFrame, credit_lines: DataFrame) -> DataFrame:
    """Credit lines joined to their headers, signed negative, with their booking entry and line.

    A line with a non-null ``base_entry`` is linked: it is booked to that entry,
    and to ``base_line`` when that is >= 0 (else its own line number). A source
    without link columns yields only unlinked credits.
    """
    has_links = "base_entry" in credit_lines.columns and "base_line" in credit_lines.columns
    lines = credit_lines if has_links else credit_lines.select(
        "*", F.lit(None).cast("long").alias("base_entry"), F.lit(None).cast("int").alias("base_line"))
    headers = credit_notes.select("doc_entry", "doc_num", "doc_date", "card_code", "slp_code", "doc_cur")
    linked = F.col("base_entry").isNotNull()
    return lines.join(headers, "doc_entry").select(
        F.coalesce("base_entry", "doc_entry").alias("entry"),
        F.when(linked & (F.col("base_line") >= 0), F.col("base_line")).otherwise(F.col("line_num")).alias("line"),
        "item_code", "card_code", "slp_code", "doc_cur",
        (~linked).alias("unlinked_credit"),
        F.lit(True).alias("is_credit"),
        F.col("doc_entry").alias("src_entry"),
        F.col("line_num").alias("src_line"),
        F.col("doc_date").alias("own_date"),
        F.col("doc_num").alias("own_num"),
        (-F.col("quantity")).alias("quantity"),
        (-F.col("line_total")).alias("amount"),
    )


def document_rows(invoices: DataFrame, invoice_lines: DataFrame, credit_notes: DataFrame,
                  credit_lines: DataFrame, shared_entries: bool = False) -> DataFrame:
    """Signed invoice and credit rows, each with its booking entry, line, date and number.

    Invoice lines without a header and credit lines without a header are dropped.
    A linked credit takes the date and number of the invoice it names when that
    invoice is in the extract, else keeps its own. With ``shared_entries`` an
    unlinked credit nets with an invoice that happens to share its entry number.
    """
    inv_rows = invoice_lines.select(
        F.col("doc_entry").alias("entry"), F.col("line_num").alias("line"), "item_code",
        F.lit(None).cast("string").alias("card_code"), F.lit(None).cast("int").alias("slp_code"),
        F.lit(None).cast("string").alias("doc_cur"),
        F.lit(False).alias("unlinked_credit"), F.lit(False).alias("is_credit"),
        F.col("doc_entry").alias("src_entry"), F.col("line_num").alias("src_line"),
        F.lit(None).cast("date").alias("own_date"), F.lit(None).cast("long").alias("own_num"),
        F.col("quantity").alias("quantity"), F.col("line_total").alias("amount"),
    )
    rows = deal_out(inv_rows.unionByName(credit_rows(credit_notes, credit_lines)), invoice_lines.count(), "entry")
    inv = invoices.select(
        F.col("doc_entry").alias("entry"), F.col("doc_num").alias("inv_num"),
        F.col("doc_date").alias("inv_date"), F.col("card_code").alias("inv_card"),
        F.col("slp_code").alias("inv_slp"), F.col("doc_cur").alias("inv_cur"),
        F.lit(True).alias("inv_found"),
    )
    joined = rows.join(inv, "entry", "left").where(F.col("is_credit") | F.col("inv_found").isNotNull())
    from_invoice = ~F.col("is_credit")
    take_invoice_header = F.col("inv_found").isNotNull() & ~F.col("unlinked_credit")
    out = joined.select(
        "entry", "line", "item_code",
        F.when(from_invoice, F.col("inv_card")).otherwise(F.col("card_code")).alias("card_code"),
        F.when(from_invoice, F.col("inv_slp")).otherwise(F.col("slp_code")).alias("slp_code"),
        F.when(from_invoice, F.col("inv_cur")).otherwise(F.col("doc_cur")).alias("doc_cur"),
        (F.lit(False) if shared_entries else F.col("unlinked_credit")).alias("unlinked_credit"),
        F.when(take_invoice_header, F.col("inv_date")).otherwise(F.col("own_date")).alias("doc_date"),
        F.when(take_invoice_header, F.col("inv_num")).otherwise(F.col("own_num")).alias("doc_num"),
        "is_credit", "src_entry", "src_line", "quantity", "amount",
    )
    return out


def net_lines(rows: DataFrame) -> DataFrame:
    """Collapse document rows on the netting keys (null keys form their own groups).

    doc_date is the earliest date; quantity and amount are sums; doc_num is the
    invoice's when the group holds an invoice row, else that of the credit row
    with the smallest (doc_entry, line_num). ``document_rows`` counts the rows of the group.
    """
    # Invoice rows of a group share one header, so their number wins outright;
    # among credits the smallest source entry decides (lines of one credit
    # share its number). A long ordering keeps the aggregate hash-based.
    order = F.when(F.col("is_credit"), F.col("src_entry")).otherwise(F.lit(-(2 ** 63)))
    first_num = F.min_by("doc_num", order)
    return rows.groupBy(*NET_KEYS).agg(
        F.min("doc_date").alias("doc_date"),
        first_num.alias("doc_num"),
        F.sum("quantity").alias("quantity"),
        F.sum("amount").alias("amount"),
        F.count(F.lit(1)).alias("document_rows"),
    )


def nets_to_zero() -> Column:
    """True for a net group whose quantity and amount are both (practically) zero."""
    return (F.abs("quantity") < F.lit(ZERO_QUANTITY)) & (F.abs("amount") < F.lit(ZERO_AMOUNT))


def drop_zero_net(net: DataFrame) -> DataFrame:
    """Drop groups whose quantity and amount both net to (practically) zero."""
    return net.where(~nets_to_zero())


def net_sales(invoices: DataFrame, invoice_lines: DataFrame, credit_notes: DataFrame,
              credit_lines: DataFrame, shared_entries: bool = False) -> DataFrame:
    """Net rows: one per netting key, zero groups removed."""
    rows = document_rows(invoices, invoice_lines, credit_notes, credit_lines, shared_entries)
    return drop_zero_net(net_lines(rows)).select(
        *NET_KEYS, "doc_date", "doc_num", *[F.col(c).cast("decimal(21,6)").alias(c) for c in ("quantity", "amount")])


def with_warehouse(net: DataFrame, invoices: DataFrame) -> DataFrame:
    """Net rows with ``whs_code``, the warehouse of the invoice that each is booked to.

    Unlinked credits have none. The rows are clustered by ``entry`` already, so
    only the invoice headers are shuffled.
    """
    codes = invoices.select(F.col("doc_entry").alias("entry"), "whs_code")
    return net.join(codes, "entry", "left").withColumn("whs_code", F.when(~F.col("unlinked_credit"), F.col("whs_code")))


def netting_counts(rows: DataFrame, net: DataFrame) -> DataFrame:
    """(metric, value) rows: document rows before netting and net rows after it."""
    before = rows.agg(F.count("*").alias("value")).select(F.lit("rows_before_netting").alias("metric"), "value")
    after = net.agg(F.count("*").alias("value")).select(F.lit("net_rows").alias("metric"), "value")
    return before.unionByName(after)
