"""Reports on documents and the credits that reverse them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import currency_code, normalize_key, shift_years, times_rate
from starmart.operators import matching
from starmart.operators.netting import NET_KEYS, ZERO_AMOUNT, ZERO_QUANTITY, credit_rows, document_rows
from starmart.plans.netting import calendar_from_rates
from starmart.session import deal_out
from starmart.sources import read_erp


def _erp(spark: SparkSession, folder: str):
    return read_erp(spark, folder)


def match_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Each credit line with the invoice line the sequential matcher assigns it (nulls when none)."""
    e = _erp(spark, folder)
    m = matching.match_credits(e.invoices, e.invoice_lines, e.credit_notes, e.credit_lines)
    return m.drop("outcome")


def credit_match_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """How the matcher treated each credit line: skipped, matched before/after, too little left, no candidate."""
    e = _erp(spark, folder)
    m = matching.match_credits(e.invoices, e.invoice_lines, e.credit_notes, e.credit_lines)
    return m.select("credit_entry", "credit_line", "outcome")


def rank_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate invoice line of each credit line, in the order the matcher tries them."""
    e = _erp(spark, folder)
    return matching.rank_candidates(e.invoices, e.invoice_lines, e.credit_notes, e.credit_lines)


def over_credited_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines whose linked credits return more units than were sold.

    Lines and credits are summed side by side in one grouping, without a join.
    """
    e = _erp(spark, folder)
    sold = e.invoice_lines.select("doc_entry", "line_num", F.col("quantity").alias("sold"))
    credited = (e.credit_lines.join(e.credit_notes.select("doc_entry"), "doc_entry", "left_semi")
                .where(F.col("base_entry").isNotNull() & (F.col("base_line") >= 0))
                .select(F.col("base_entry").alias("doc_entry"), F.col("base_line").alias("line_num"), F.col("quantity").alias("credited")))
    rows = deal_out(sold.unionByName(credited, allowMissingColumns=True), e.invoice_lines.count(), "doc_entry", "line_num")
    return (rows.groupBy("doc_entry", "line_num").agg(F.sum("sold").alias("sold"), F.sum("credited").alias("credited"))
            .where(F.col("credited") > F.col("sold") + F.lit(1e-6).cast("decimal(10,6)"))
            .select("doc_entry", "line_num", F.col("sold").cast("decimal(31,6)"),
                    F.col("credited").cast("decimal(31,6)")))


def broken_credit_links(spark: SparkSession, folder: str) -> DataFrame:
    """Linked credit lines whose link leads to no invoice or no invoice line."""
    e = _erp(spark, folder)
    linked = e.credit_lines.where(F.col("base_entry").isNotNull())
    inv = e.invoices.select(F.col("doc_entry").alias("base_entry"), F.lit(True).alias("_inv"))
    lines = e.invoice_lines.select(F.col("doc_entry").alias("base_entry"), F.col("line_num").alias("base_line"),
                                   F.lit(True).alias("_line")).distinct()
    flagged = linked.join(inv, "base_entry", "left").join(lines, ["base_entry", "base_line"], "left")
    problem = (F.when(F.col("_inv").isNull(), F.lit("no_invoice"))
               .when(F.col("base_line").isNull() | (F.col("base_line") < 0), F.lit("line_unknown"))
               .when(F.col("_line").isNull(), F.lit("no_line")))
    return flagged.select(F.col("doc_entry").alias("credit_entry"), F.col("line_num").alias("credit_line"),
                          "base_entry", "base_line", problem.alias("problem")).where(F.col("problem").isNotNull())


def orphan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Document lines whose header is missing, per document, which netting drops."""
    e = _erp(spark, folder)

    def orphans(lines, heads, kind):
        return (lines.join(heads.select("doc_entry"), "doc_entry", "left_anti")
                .groupBy("doc_entry").agg(F.count("*").alias("lines"),
                                          F.sum("quantity").cast("decimal(31,6)").alias("quantity"),
                                          F.sum("line_total").cast("decimal(31,6)").alias("amount"))
                .select(F.lit(kind).alias("doc_type"), "doc_entry", "lines", "quantity", "amount"))
    return orphans(e.invoice_lines, e.invoices, "invoice").unionByName(
        orphans(e.credit_lines, e.credit_notes, "credit"))


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines delivered more than once (same document and line number), and whether the copies are identical."""
    e = _erp(spark, folder)

    def repeats(lines, kind):
        # Copies are identical when the smallest and largest whole row agree
        # (struct ordering is total, with nulls equal to nulls).
        row = F.struct(*lines.columns)
        return (lines.groupBy("doc_entry", "line_num")
                .agg(F.count("*").alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
                .where("copies > 1")
                .select(F.lit(kind).alias("doc_type"), "doc_entry", "line_num", "copies",
                        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))
    return repeats(e.invoice_lines, "invoice").unionByName(repeats(e.credit_lines, "credit"))


def earliest_documents(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The ``n`` earliest invoices and credit notes by document date (ties: smaller entry)."""
    e = _erp(spark, folder)
    docs = (e.invoices.select(F.lit("invoice").alias("doc_type"), "doc_entry", "doc_date")
            .unionByName(e.credit_notes.select(F.lit("credit").alias("doc_type"), "doc_entry", "doc_date")))
    w = Window.partitionBy("doc_type").orderBy("doc_date", "doc_entry")
    # A rank filter per type: Spark keeps only the top rows of each partition before the shuffle.
    return (docs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("doc_type", "rank", "doc_entry", "doc_date"))


def shift_dates(spark: SparkSession, folder: str, years: int = 4) -> DataFrame:
    """Invoices and credit notes with dates moved forward ``years`` calendar years; the source is untouched."""
    e = _erp(spark, folder)
    return (e.invoices.select(F.lit("invoice").alias("doc_type"), "doc_entry",
                              shift_years("doc_date", years).alias("doc_date"))
            .unionByName(e.credit_notes.select(F.lit("credit").alias("doc_type"), "doc_entry",
                                               shift_years("doc_date", years).alias("doc_date"))))


def credit_lag_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Days from a sale to its linked credit notes, per year of the sale."""
    e = _erp(spark, folder)
    credits = e.credit_lines.join(e.credit_notes.select("doc_entry", F.col("doc_date").alias("c_date")),
                                  "doc_entry")
    inv = e.invoices.select(F.col("doc_entry").alias("base_entry"), F.col("doc_date").alias("i_date"))
    lag = credits.join(inv, "base_entry").withColumn("lag", F.datediff("c_date", "i_date"))
    return lag.groupBy(F.year("i_date").alias("year")).agg(
        F.count("*").alias("lines"), F.min("lag").alias("min_lag"), F.max("lag").alias("max_lag"),
        F.avg("lag").alias("avg_lag"), F.count_if(F.col("lag") < 0).alias("before_sale"))


def returns_rate_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold, units returned through credit notes and the share returned, per item."""
    e = _erp(spark, folder)
    sold = (e.invoice_lines.join(e.invoices.select("doc_entry"), "doc_entry", "left_semi")
            .select(normalize_key("item_code").alias("item_code"),
                    F.when(F.col("quantity") > 0, F.col("quantity")).alias("sold"),
                    F.lit(None).cast("decimal(21,6)").alias("returned")))
    back = (e.credit_lines.join(e.credit_notes.select("doc_entry"), "doc_entry", "left_semi")
            .select(normalize_key("item_code").alias("item_code"),
                    F.lit(None).cast("decimal(21,6)").alias("sold"), F.col("quantity").alias("returned")))
    agg = (sold.unionByName(back).where(F.col("item_code").isNotNull()).groupBy("item_code")
           .agg(F.coalesce(F.sum("sold"), F.lit(0)).cast("decimal(31,6)").alias("sold"),
                F.coalesce(F.sum("returned"), F.lit(0)).cast("decimal(31,6)").alias("returned")))
    return (agg.where((F.col("sold") > 0) | (F.col("returned") > 0))
            .withColumn("rate", F.when(F.col("sold") != 0,
                                       F.col("returned").cast("double") / F.col("sold").cast("double"))))


def gross_returns_net_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Gross sales, returns and net per month and currency, returns booked to the sale's month."""
    e = _erp(spark, folder)
    inv = e.invoices.select("doc_entry", "doc_date", "doc_cur")
    gross = e.invoice_lines.join(inv, "doc_entry").select(
        "doc_date", currency_code("doc_cur").alias("currency"),
        F.col("line_total").alias("gross"), F.lit(None).cast("decimal(21,6)").alias("returns"))
    # Booking date of a credit: its invoice's date when linked and the invoice exists.
    credits = credit_rows(e.credit_notes, e.credit_lines)
    inv_dates = e.invoices.select(F.col("doc_entry").alias("entry"), F.col("doc_date").alias("inv_date"))
    back = credits.join(inv_dates, "entry", "left").select(
        F.when(~F.col("unlinked_credit") & F.col("inv_date").isNotNull(), F.col("inv_date"))
        .otherwise(F.col("own_date")).alias("doc_date"),
        currency_code("doc_cur").alias("currency"),
        F.lit(None).cast("decimal(21,6)").alias("gross"), (-F.col("amount")).alias("returns"))
    agg = gross.unionByName(back).groupBy(F.year("doc_date").alias("year"), F.month("doc_date").alias("month"),
                                          "currency").agg(
        F.coalesce(F.sum("gross"), F.lit(0)).cast("decimal(31,6)").alias("gross"),
        F.coalesce(F.sum("returns"), F.lit(0)).cast("decimal(31,6)").alias("returns"))
    return agg.withColumn("net", (F.col("gross") - F.col("returns")).cast("decimal(32,6)"))


def salesperson_returns_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each salesperson's yearly sales, in CRC, that credits returned.

    A linked credit counts for the salesperson and year of its invoice.
    """
    e = _erp(spark, folder)
    header = ["doc_entry", "doc_date", "slp_code", currency_code("doc_cur").alias("currency")]
    sales = e.invoice_lines.join(e.invoices.select(*header), "doc_entry").select(
        "doc_date", "slp_code", "currency", "line_total", F.lit(False).alias("credit"))
    sold = e.invoices.select(F.col("doc_entry").alias("base_entry"), F.struct("doc_date", "slp_code").alias("sale"))
    back = e.credit_lines.join(e.credit_notes.select(*header), "doc_entry").join(sold, "base_entry", "left")
    back = back.withColumn("sale", F.coalesce("sale", F.struct("doc_date", "slp_code"))).select(
        "sale.*", "currency", "line_total", F.lit(True).alias("credit"))
    calendar = calendar_from_rates(spark, folder).select(F.col("date").alias("doc_date"), F.col("tc_usd_crc").alias("rate"))
    value = F.when(F.col("currency") == "CRC", F.col("line_total")).when(
        F.col("currency") == "USD", times_rate("line_total", "rate"))
    rows = sales.unionByName(back).join(F.broadcast(calendar), "doc_date", "left").withColumn("value", value)  # a row a day
    total = lambda side: F.coalesce(F.sum(F.when(side, F.col("value"))), F.lit(0)).cast("decimal(31,6)")
    sums = rows.groupBy(F.year("doc_date").alias("year"), "slp_code").agg(
        total(~F.col("credit")).alias("sold"), total(F.col("credit")).alias("returned"),
        F.count_if(F.col("value").isNull()).alias("unvalued"))
    share = F.when(F.col("sold") > 0, F.col("returned").cast("double") / F.col("sold").cast("double"))
    return sums.select("year", "slp_code", "sold", "returned", share.alias("returns_rate"), "unvalued")


def credit_match_by_customer_item(spark: SparkSession, folder: str) -> DataFrame:
    """How the matcher treated the credits of each customer and item, spellings merged."""
    e = _erp(spark, folder)
    outcomes = credit_match_outcomes(spark, folder).withColumnsRenamed({"credit_entry": "doc_entry", "credit_line": "line_num"})
    lines = e.credit_lines.join(e.credit_notes.select("doc_entry", "card_code"), "doc_entry").dropDuplicates(["doc_entry", "line_num"])
    count = lambda kind: F.count_if(F.col("outcome") == kind).alias(kind)
    failed = F.when(F.col("outcome").isin("too_little_left", "no_candidate"), F.col("quantity"))
    return outcomes.join(lines, ["doc_entry", "line_num"]).groupBy(
        normalize_key("card_code").alias("customer"), normalize_key("item_code").alias("item")).agg(
        F.count("*").alias("credits"),
        *map(count, ("skipped", "matched_prior", "matched_later", "too_little_left", "no_candidate")),
        F.coalesce(F.sum(failed), F.lit(0)).cast("decimal(31,6)").alias("failed_quantity"))


def matcher_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How often the matcher, blind to links, finds the sale that a credit's link names, per year of the credit note."""
    e = _erp(spark, folder)
    found = matching.match_credits(e.invoices, e.invoice_lines, e.credit_notes, e.credit_lines).withColumnsRenamed(
        {"credit_entry": "doc_entry", "credit_line": "line_num"})
    dates = e.credit_notes.select("doc_entry", "doc_date")
    sold = e.invoices.select(F.col("doc_entry").alias("base_entry"), F.col("doc_date").alias("sold"))
    linked = (e.credit_lines.where("base_entry IS NOT NULL").select("doc_entry", "line_num", "base_entry", "base_line")
              .join(dates, "doc_entry").join(found, ["doc_entry", "line_num"]).join(sold, "base_entry", "left"))
    matched = F.col("inv_entry").isNotNull()
    invoice = matched & (F.col("inv_entry") == F.col("base_entry"))
    booked = F.coalesce("inv_doc_date", "doc_date")
    return linked.groupBy(F.year("doc_date").alias("year")).agg(
        F.count("*").alias("linked"), F.count_if(matched).alias("matched"), F.count_if(invoice).alias("right_invoice"),
        F.count_if(invoice & (F.col("inv_line") == F.col("base_line"))).alias("right_line"),
        F.count_if(F.col("base_line").isNull() | (F.col("base_line") < 0)).alias("unknown_line"),
        F.count_if(F.trunc(booked, "month") == F.trunc("sold", "month")).alias("right_month"))


def document_line_fates(spark: SparkSession, folder: str) -> DataFrame:
    """Where every extracted document line ends up on its way to the CRC report, and the amounts lost on the way.

    Lines are summed per netting group, so one shuffle serves the netting and the counts.
    """
    e = _erp(spark, folder)
    sides = [("invoice", ~F.col("is_credit")), ("credit", F.col("is_credit"))]
    part = lambda kind, own: F.struct(F.lit(kind).alias("doc_type"), F.count_if(own).alias("lines"), F.sum(F.when(own, F.col("quantity"))).alias(
        "quantity"), F.sum(F.when(own, F.col("amount"))).alias("amount"))
    groups = document_rows(e.invoices, e.invoice_lines, e.credit_notes, e.credit_lines).groupBy(*NET_KEYS).agg(
        F.min("doc_date").alias("doc_date"), (F.abs(F.sum("quantity")) < F.lit(ZERO_QUANTITY)).alias("_no_quantity"),
        (F.abs(F.sum("amount")) < F.lit(ZERO_AMOUNT)).alias("_no_amount"), F.array(*[part(*s) for s in sides]).alias("_sides"))
    calendar = calendar_from_rates(spark, folder).select(F.col("date").alias("doc_date"), F.col("tc_usd_crc").alias("rate"), F.lit(True).alias("_day"))
    currency = F.col("currency")
    fate = (F.when(F.col("_no_quantity") & F.col("_no_amount"), "netted_out").when(F.col("_day").isNull(), "no_calendar_row")
            .when(currency.isNull() | ~currency.isin("USD", "CRC"), "unknown_currency")
            .when((currency == "USD") & F.col("rate").isNull(), "no_rate").otherwise("reported"))
    netted = (groups.withColumn("currency", currency_code("doc_cur")).join(F.broadcast(calendar), "doc_date", "left")  # a row a day
              .select("currency", fate.alias("fate"), F.inline("_sides")).where("lines > 0"))
    lost = [lines.join(headers.select("doc_entry"), "doc_entry", "left_anti").select(
        F.lit(None).cast("string").alias("currency"), F.lit("no_header").alias("fate"), F.lit(kind).alias("doc_type"), F.lit(1).alias("lines"),
        (F.col("quantity") * sign).alias("quantity"), (F.col("line_total") * sign).alias("amount"))
        for kind, lines, headers, sign in (("invoice", e.invoice_lines, e.invoices, 1), ("credit", e.credit_lines, e.credit_notes, -1))]
    return netted.unionByName(lost[0]).unionByName(lost[1]).groupBy("doc_type", "currency", "fate").agg(
        F.sum("lines").alias("lines"), *[F.sum(c).cast("decimal(31,6)").alias(c) for c in ("quantity", "amount")])


def late_documents(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Documents entered more than ``days`` after their document date, per type and month."""
    e = _erp(spark, folder)
    docs = (e.invoices.select(F.lit("invoice").alias("doc_type"), "doc_date", "create_ts")
            .unionByName(e.credit_notes.select(F.lit("credit").alias("doc_type"), "doc_date", "create_ts")))
    entered = F.to_date(F.to_utc_timestamp("create_ts", F.current_timezone()))  # the date in UTC, whatever the session's zone
    delay = F.datediff(entered, F.col("doc_date"))
    late = delay > days
    return docs.groupBy("doc_type", F.year("doc_date").alias("year"), F.month("doc_date").alias("month")).agg(
        F.count("*").alias("documents"), F.count_if(late).alias("late"),
        F.avg(F.when(late, delay)).alias("avg_late_delay"), F.max(delay).alias("max_delay"))


# DuckDB SQL over the input tables stating what late_documents returns.
LATE_DOCUMENTS_SQL = """
WITH d AS (
  SELECT 'invoice' AS doc_type, doc_date, date_diff('day', doc_date, CAST(create_ts AS DATE)) AS delay FROM invoices
  UNION ALL
  SELECT 'credit', doc_date, date_diff('day', doc_date, CAST(create_ts AS DATE)) FROM credit_notes
)
SELECT doc_type, CAST(year(doc_date) AS INTEGER) AS year, CAST(month(doc_date) AS INTEGER) AS month,
       count(*) AS documents, count(*) FILTER (WHERE delay > 7) AS late,
       avg(delay) FILTER (WHERE delay > 7) AS avg_late_delay, CAST(max(delay) AS INTEGER) AS max_delay
FROM d GROUP BY 1, 2, 3
"""

# DuckDB SQL over the input tables stating what returns_rate_by_item returns.
RETURNS_RATE_BY_ITEM_SQL = """
WITH sold AS (
  SELECT upper(regexp_replace(l.item_code, '^\\s+|\\s+$', '', 'g')) AS item, sum(l.quantity) AS q
  FROM invoice_lines l JOIN invoices h ON l.doc_entry = h.doc_entry WHERE l.quantity > 0 GROUP BY 1
), ret AS (
  SELECT upper(regexp_replace(l.item_code, '^\\s+|\\s+$', '', 'g')) AS item, sum(l.quantity) AS q
  FROM credit_lines l JOIN credit_notes h ON l.doc_entry = h.doc_entry GROUP BY 1
), both_sides AS (
  SELECT coalesce(s.item, r.item) AS item_code, coalesce(s.q, 0) AS sold, coalesce(r.q, 0) AS returned
  FROM sold s FULL JOIN ret r ON s.item = r.item
)
SELECT item_code, CAST(sold AS DECIMAL(31,6)) AS sold, CAST(returned AS DECIMAL(31,6)) AS returned,
       CASE WHEN sold = 0 THEN NULL ELSE CAST(returned AS DOUBLE) / CAST(sold AS DOUBLE) END AS rate
FROM both_sides
WHERE item_code IS NOT NULL AND item_code <> '' AND (sold > 0 OR returned > 0)
"""

# DuckDB SQL over the input tables stating what over_credited_lines returns.
OVER_CREDITED_LINES_SQL = """
WITH sold AS (SELECT doc_entry, line_num, sum(quantity) AS sold FROM invoice_lines GROUP BY 1, 2),
cred AS (
  SELECT base_entry AS doc_entry, base_line AS line_num, sum(quantity) AS credited
  FROM credit_lines l
  WHERE base_entry IS NOT NULL AND base_line IS NOT NULL AND base_line >= 0
    AND EXISTS (SELECT 1 FROM credit_notes h WHERE h.doc_entry = l.doc_entry)
  GROUP BY 1, 2
)
SELECT s.doc_entry, s.line_num, CAST(s.sold AS DECIMAL(31,6)) AS sold, CAST(c.credited AS DECIMAL(31,6)) AS credited
FROM sold s JOIN cred c ON s.doc_entry = c.doc_entry AND s.line_num = c.line_num
WHERE c.credited > s.sold + 0.000001
"""

# DuckDB SQL over the input tables stating what orphan_lines returns.
ORPHAN_LINES_SQL = """
SELECT 'invoice' AS doc_type, doc_entry, count(*) AS lines, CAST(sum(quantity) AS DECIMAL(31,6)) AS quantity,
       CAST(sum(line_total) AS DECIMAL(31,6)) AS amount
FROM invoice_lines l WHERE NOT EXISTS (SELECT 1 FROM invoices h WHERE h.doc_entry = l.doc_entry) GROUP BY doc_entry
UNION ALL
SELECT 'credit', doc_entry, count(*), CAST(sum(quantity) AS DECIMAL(31,6)), CAST(sum(line_total) AS DECIMAL(31,6))
FROM credit_lines l WHERE NOT EXISTS (SELECT 1 FROM credit_notes h WHERE h.doc_entry = l.doc_entry) GROUP BY doc_entry
"""

# DuckDB SQL over the input tables stating what repeated_document_lines returns.
REPEATED_DOCUMENT_LINES_SQL = """
SELECT 'invoice' AS doc_type, doc_entry, line_num, count(*) AS copies,
       count(DISTINCT {'i': item_code, 'q': quantity, 't': line_total}) = 1 AS identical
FROM invoice_lines GROUP BY doc_entry, line_num HAVING count(*) >= 2
UNION ALL
SELECT 'credit', doc_entry, line_num, count(*),
       count(DISTINCT {'i': item_code, 'q': quantity, 't': line_total, 'e': base_entry, 'b': base_line}) = 1
FROM credit_lines GROUP BY doc_entry, line_num HAVING count(*) >= 2
"""

# DuckDB SQL over the input tables stating what gross_returns_net_monthly returns.
GROSS_RETURNS_NET_MONTHLY_SQL = """
WITH rows_ AS (
  SELECT h.doc_date AS d, h.doc_cur AS cur, l.line_total AS g, CAST(0 AS DECIMAL(21,6)) AS r
  FROM invoice_lines l JOIN invoices h ON l.doc_entry = h.doc_entry
  UNION ALL
  SELECT CASE WHEN l.base_entry IS NOT NULL AND i.doc_entry IS NOT NULL THEN i.doc_date ELSE h.doc_date END,
         h.doc_cur, CAST(0 AS DECIMAL(21,6)), l.line_total
  FROM credit_lines l JOIN credit_notes h ON l.doc_entry = h.doc_entry
  LEFT JOIN invoices i ON i.doc_entry = l.base_entry
), coded AS (
  SELECT d, upper(regexp_replace(cur, '^\\s+|\\s+$', '', 'g')) AS code, g, r FROM rows_
)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CASE WHEN code = 'COL' THEN 'CRC' WHEN code = '' THEN NULL ELSE code END AS currency,
       CAST(sum(g) AS DECIMAL(31,6)) AS gross, CAST(sum(r) AS DECIMAL(31,6)) AS returns,
       CAST(sum(g) - sum(r) AS DECIMAL(32,6)) AS net
FROM coded GROUP BY 1, 2, 3
"""

# DuckDB SQL over the input tables stating what broken_credit_links returns.
BROKEN_CREDIT_LINKS_SQL = """
SELECT l.doc_entry AS credit_entry, l.line_num AS credit_line, l.base_entry, l.base_line,
       CASE WHEN NOT EXISTS (SELECT 1 FROM invoices i WHERE i.doc_entry = l.base_entry) THEN 'no_invoice'
            WHEN l.base_line IS NULL OR l.base_line < 0 THEN 'line_unknown'
            WHEN NOT EXISTS (SELECT 1 FROM invoice_lines il WHERE il.doc_entry = l.base_entry
                             AND il.line_num = l.base_line) THEN 'no_line' END AS problem
FROM credit_lines l
WHERE l.base_entry IS NOT NULL AND (
  NOT EXISTS (SELECT 1 FROM invoices i WHERE i.doc_entry = l.base_entry)
  OR l.base_line IS NULL OR l.base_line < 0
  OR NOT EXISTS (SELECT 1 FROM invoice_lines il WHERE il.doc_entry = l.base_entry AND il.line_num = l.base_line))
"""

# DuckDB SQL over the input tables stating what credit_lag_stats returns.
CREDIT_LAG_STATS_SQL = """
WITH lags AS (
  SELECT i.doc_date AS sale_date, date_diff('day', i.doc_date, h.doc_date) AS lag
  FROM credit_lines l JOIN credit_notes h ON l.doc_entry = h.doc_entry JOIN invoices i ON i.doc_entry = l.base_entry
)
SELECT CAST(year(sale_date) AS INTEGER) AS year, count(*) AS lines, CAST(min(lag) AS INTEGER) AS min_lag,
       CAST(max(lag) AS INTEGER) AS max_lag, avg(lag) AS avg_lag, count(*) FILTER (WHERE lag < 0) AS before_sale
FROM lags GROUP BY 1
"""

# DuckDB SQL over the input tables stating what earliest_documents returns.
EARLIEST_DOCUMENTS_SQL = """
SELECT doc_type, CAST(rank AS INTEGER) AS rank, doc_entry, doc_date FROM (
  SELECT 'invoice' AS doc_type, doc_entry, doc_date, row_number() OVER (ORDER BY doc_date, doc_entry) AS rank FROM invoices
  UNION ALL
  SELECT 'credit', doc_entry, doc_date, row_number() OVER (ORDER BY doc_date, doc_entry) FROM credit_notes
) WHERE rank <= 3
"""

# DuckDB SQL over the input tables stating what shift_dates returns.
SHIFT_DATES_SQL = """
SELECT 'invoice' AS doc_type, doc_entry, CAST(doc_date + INTERVAL 4 YEAR AS DATE) AS doc_date FROM invoices
UNION ALL
SELECT 'credit', doc_entry, CAST(doc_date + INTERVAL 4 YEAR AS DATE) FROM credit_notes
"""
