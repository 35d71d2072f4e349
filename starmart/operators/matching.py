"""Finding the invoice line an unlinked credit line reverses.

Rules: a credit line is compared with invoice lines of the same customer,
item and currency (exact; null matches nothing), the same salesperson unless
the credit has none, and a unit price within max(1e-4, 1e-4 x credit price).
Credits are taken one at a time in (doc_entry, line_num) order. If any
candidate is dated on or before the credit, only those count, latest first;
otherwise all, earliest first; ties by (doc_entry, line_num). The first
candidate with enough remaining quantity takes the whole credit, and its
remaining quantity drops. Credits are never split.

Because each match changes what later credits see, the rule is sequential
within a group and no window expresses it. The plan keeps that sequential
part small:

1. Credits whose quantity or amount is (nearly) zero are settled as skipped.
2. Each credit's price band is an interval. Overlapping bands of one (customer,
   item, currency) form a *cluster*, found by a running maximum over the sorted
   bands that needs no group in one task. Credits of different clusters can
   never share a candidate. Where every credit of a cluster names a salesperson,
   each salesperson's credits and lines are matched apart as well.
3. Invoice lines join the clusters by price bucket; lines outside every band are
   dropped there, and no lines are sorted.
4. ``cogroup(...).applyInPandas`` takes the credits of each such unit in turn. An
   index over its invoice lines finds each credit's line in logarithmic time.
   Quantities are whole micro-units, so comparisons are exact. One Python call
   matches many units, since most hold one credit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import unit_price
from starmart.operators.ordering import in_order, max_before
from starmart.operators.stock import Stock
from starmart.session import cut_lineage

GROUP_KEYS = ["card_code", "item_code", "doc_cur"]
MIN_QUANTITY = 1e-6      # a credit or remaining quantity at or below this is nothing
MIN_AMOUNT = 1e-4        # a credit amount at or below this is nothing
PRICE_TOLERANCE = 1e-4   # relative price band, and its absolute floor
_EPOCH = "1970-01-01"
_MICRO = 1_000_000
CREDITS_AT_ONCE = 1_000

MATCH_SCHEMA = ("credit_entry long, credit_line int, inv_entry long, inv_line int, "
                "inv_doc_num long, inv_days int, outcome string")


def _days(c: str):
    return F.datediff(F.col(c), F.lit(_EPOCH).cast("date"))


def _tolerance(price):
    return F.greatest(F.lit(PRICE_TOLERANCE), price * F.lit(PRICE_TOLERANCE))


def invoice_side(invoices: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Invoice lines with header fields and unit price; each row (repeats too) is its own line."""
    heads = invoices.select("doc_entry", "doc_num", "doc_date", "card_code", "slp_code", "doc_cur")
    # Priced before the join, so that one short number travels and not the total.
    lines = invoice_lines.select("doc_entry", "line_num", "item_code", "quantity", unit_price("line_total", "quantity").alias("price"))
    return lines.join(heads, "doc_entry").select(
        *GROUP_KEYS, "slp_code", "doc_entry", "line_num", "doc_num", "doc_date", "quantity", "price")


def credit_side(credit_notes: DataFrame, credit_lines: DataFrame) -> DataFrame:
    """Credit lines with header fields, unit price and eligibility (link columns ignored)."""
    heads = credit_notes.select("doc_entry", "doc_date", "card_code", "slp_code", "doc_cur")
    lines = credit_lines.select("doc_entry", "line_num", "item_code", "quantity", "line_total")
    eligible = (F.col("quantity") > F.lit(MIN_QUANTITY)) & (F.col("line_total") > F.lit(MIN_AMOUNT))
    return lines.join(heads, "doc_entry").select(
        *GROUP_KEYS, "slp_code", "doc_entry", "line_num", "doc_date", "quantity",
        unit_price("line_total", "quantity").alias("price"), eligible.alias("eligible"))


def _price_bucket(price: Column) -> Column:
    """Buckets 1e-4 wide below a price of 1, and 1e-4 wide in log scale above it: a price band spans a handful of them."""
    return F.when(price < 1, F.floor(price / F.lit(PRICE_TOLERANCE))).otherwise(
        F.lit(int(1 / PRICE_TOLERANCE)) + F.floor(F.log(price) / F.lit(float(np.log1p(PRICE_TOLERANCE))))).cast("long")


def price_clusters(credits: DataFrame) -> DataFrame:
    """Add ``cluster``, the bounds ``low`` and ``high`` of each credit's price band, and ``seller``.

    A band opens a new cluster where it starts beyond the reach of all earlier
    ones. Bands are widened by a hair, so that no line is left out that the
    exact test would accept. ``seller`` is the salesperson where all credits of
    the cluster name one, else null.
    """
    tol = _tolerance(F.col("price")) * F.lit(1 + 1e-9) + F.lit(1e-12)
    bands = credits.withColumn("low", F.col("price") - tol).withColumn("high", F.col("price") + tol)
    reached = max_before(in_order(bands, [*GROUP_KEYS, "low", "doc_entry", "line_num"]), GROUP_KEYS, "high", "_reach")
    opens = F.col("_reach").isNull() | (F.col("low") > F.col("_reach"))
    opened = max_before(reached.withColumn("_opened", F.when(opens, F.col("_mid"))), GROUP_KEYS, "_opened", "_before")
    clustered = opened.select(*bands.columns, F.coalesce("_opened", "_before").alias("cluster"))
    shared = clustered.groupBy("cluster").agg(F.bool_or(F.col("slp_code").isNull()).alias("_shared"))
    return clustered.join(shared, "cluster").withColumn("seller", F.when(~F.col("_shared"), F.col("slp_code"))).drop("_shared")


def lines_in_reach(clustered: DataFrame, lines: DataFrame) -> DataFrame:
    """The invoice lines whose price a cluster's bands cover, with its ``cluster`` and ``seller``."""
    bounds = clustered.groupBy("cluster").agg(F.min("low").alias("_low"), F.max("high").alias("_high"))
    places = clustered.select(*GROUP_KEYS, "cluster", "seller",
                              F.explode(F.sequence(_price_bucket(F.col("low")), _price_bucket(F.col("high")))).alias("_b"))
    met = lines.withColumn("_b", _price_bucket(F.col("price"))).join(
        places.distinct().join(bounds, "cluster"), [*GROUP_KEYS, "_b"])
    return met.where(F.col("price").between(F.col("_low"), F.col("_high"))
                     & (F.col("seller").isNull() | (F.col("seller") == F.col("slp_code")))).select(
        # Fresh aliases, so that lines and credits can meet in one cogroup.
        *lines.columns, F.col("cluster").alias("cluster"), F.col("seller").alias("seller"))


def _micros(rows: pd.DataFrame) -> np.ndarray:
    """Quantities in millionths; as Python numbers where they would not fit 64 bits."""
    units = rows["units"].to_numpy(dtype=np.int64)
    large = len(units) and units.max() > 9 * 10**12
    return (units.astype(object) if large else units) * _MICRO + rows["micros"].to_numpy(dtype=np.int64)


def _match_unit(credits: Iterator[tuple], lines: pd.DataFrame, left: np.ndarray) -> Iterator[tuple]:
    """Take credits in turn against their unit's lines, which are sorted by salesperson, day, entry and line."""
    sellers = lines["slp_code"].to_numpy(dtype=float, na_value=np.nan)
    days, price = lines["days"].to_numpy(dtype=np.int64), lines["price"].to_numpy(dtype=float)
    cuts = np.flatnonzero(sellers[1:] != sellers[:-1]) + 1 if len(lines) else []
    shelves = {}
    for begin, end in zip([0, *cuts], [*cuts, len(lines)]) if len(lines) else ():
        shelves[begin] = (sellers[begin], Stock(days[begin:end], left[begin:end], price[begin:end]))
    ids = list(zip(lines["doc_entry"], lines["line_num"]))

    for entry, line, seller, day, need, asked in credits:
        tolerance = max(PRICE_TOLERANCE, asked * PRICE_TOLERANCE)
        open_to = [(at, shelf) for at, (own, shelf) in shelves.items() if seller is None or own == seller]
        any_left, enough = 2, max(2, need - 1)  # more than a millionth, and the credit's quantity but for a millionth
        before = [(at, shelf, shelf.up_to(day)) for at, shelf in open_to]
        prior = any(shelf.find(0, end, any_left, asked, tolerance, False) >= 0 for _, shelf, end in before)
        if not prior and not any(shelf.find(0, shelf.size, any_left, asked, tolerance, False) >= 0 for _, shelf in open_to):
            yield entry, line, None, "no_candidate"
            continue
        fits = []
        for at, shelf, end in before:
            i = shelf.find(0, end if prior else shelf.size, enough, asked, tolerance, prior)
            if i >= 0 and prior:  # of the latest day with a fitting line, the first one
                start, _ = shelf.day_of(i)
                i = shelf.find(start, i + 1, enough, asked, tolerance, False)
            if i >= 0:
                fits.append((-shelf.days[i] if prior else shelf.days[i], ids[at + i], at, i))
        if not fits:
            yield entry, line, None, "too_little_left"
            continue
        _, _, at, i = min(fits)
        shelves[at][1].take(i, need)
        yield entry, line, at + i, "matched_prior" if prior else "matched_later"


def _match_bucket(credits: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
    """Run the sequential matcher for every unit that hashed into one bucket; one row per credit."""
    unit = ["cluster", "seller"]
    credits = credits.sort_values([*unit, "doc_entry", "line_num"], ignore_index=True)
    lines = lines.sort_values([*unit, "slp_code", "days", "doc_entry", "line_num"], ignore_index=True)
    left = _micros(lines)
    starts = {key: (rows[0], rows[-1] + 1) for key, rows in lines.groupby(unit, dropna=False, sort=False).indices.items()}
    starts = {(c, None if pd.isna(s) else s): span for (c, s), span in starts.items()}
    optional = lambda column: [None if pd.isna(x) else x for x in column]
    taken = zip(credits["cluster"], optional(credits["seller"]), credits["doc_entry"], credits["line_num"], optional(credits["slp_code"]),
                credits["days"], _micros(credits).tolist(), credits["price"])
    out = []
    for key, own in groupby(taken, lambda r: r[:2]):
        begin, end = starts.get(key, (0, 0))
        for entry, line, found, outcome in _match_unit((r[2:] for r in own), lines.iloc[begin:end], left[begin:end]):
            out.append((entry, line, -1 if found is None else begin + found, outcome))
    result = pd.DataFrame(out, columns=["credit_entry", "credit_line", "_at", "outcome"])
    invoice = lines.reindex(result["_at"]).reset_index(drop=True)  # nulls where no line was found
    for name, source in [("inv_entry", "doc_entry"), ("inv_line", "line_num"), ("inv_doc_num", "doc_num"), ("inv_days", "days")]:
        result[name] = invoice[source].astype("Int64")
    return result[_RESULT]


_RESULT = ["credit_entry", "credit_line", "inv_entry", "inv_line", "inv_doc_num", "inv_days", "outcome"]


def match_credits(invoices: DataFrame, invoice_lines: DataFrame, credit_notes: DataFrame,
                  credit_lines: DataFrame, credits_at_once: int = CREDITS_AT_ONCE) -> DataFrame:
    """One row per credit line with a header: the invoice line it reverses, or nulls.

    Columns: credit_entry, credit_line, inv_entry, inv_line, inv_doc_num,
    inv_doc_date, outcome ('skipped', 'no_candidate', 'too_little_left',
    'matched_prior', 'matched_later'). A Python call takes about
    ``credits_at_once`` credits, whatever the size of the table.
    """
    credits = credit_side(credit_notes, credit_lines)
    keyed = F.col("card_code").isNotNull() & F.col("item_code").isNotNull() & F.col("doc_cur").isNotNull()
    settled = credits.where(~(F.col("eligible") & keyed)).select(
        F.col("doc_entry").alias("credit_entry"), F.col("line_num").alias("credit_line"),
        *[F.lit(None).cast(t).alias(c) for c, t in
          [("inv_entry", "long"), ("inv_line", "int"), ("inv_doc_num", "long"), ("inv_days", "int")]],
        F.when(F.col("eligible"), F.lit("no_candidate")).otherwise(F.lit("skipped")).alias("outcome"))
    # Stored once: the lines are chosen by these credits and then matched to them.
    active = cut_lineage(price_clusters(credits.where(F.col("eligible") & keyed)))
    lines = lines_in_reach(active, invoice_side(invoices, invoice_lines).where(
        keyed & (F.col("quantity") > F.lit(MIN_QUANTITY)) & F.col("price").isNotNull()))
    buckets = active.count() // credits_at_once + 1

    def unit(rows: DataFrame, *more: str) -> DataFrame:
        whole = F.floor("quantity")
        return rows.select("cluster", "seller", "doc_entry", "line_num", "slp_code", _days("doc_date").alias("days"), "price",
                           whole.cast("long").alias("units"), ((F.col("quantity") - whole) * _MICRO).cast("int").alias("micros"), *more,
                           F.pmod(F.xxhash64("cluster", "seller"), F.lit(buckets)).alias("_bucket")).groupBy("_bucket")

    matched = unit(active).cogroup(unit(lines, "doc_num")).applyInPandas(_match_bucket, MATCH_SCHEMA)
    return matched.unionByName(settled).select(
        "credit_entry", "credit_line", "inv_entry", "inv_line", "inv_doc_num",
        F.date_add(F.lit(_EPOCH).cast("date"), F.col("inv_days")).alias("inv_doc_date"), "outcome")


def apply_matches(credit_lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Credit lines carrying the matched invoice line as their link (null when unmatched)."""
    links = matches.select(F.col("credit_entry").alias("doc_entry"), F.col("credit_line").alias("line_num"),
                           F.col("inv_entry").alias("base_entry"), F.col("inv_line").alias("base_line"))
    base = credit_lines.drop("base_entry", "base_line")
    return base.join(links, ["doc_entry", "line_num"], "left")


def rank_candidates(invoices: DataFrame, invoice_lines: DataFrame, credit_notes: DataFrame,
                    credit_lines: DataFrame) -> DataFrame:
    """Every candidate invoice line of each eligible credit, in the order the matcher tries them.

    Remaining quantities are ignored. Pairs are formed by an equi-join on
    (customer, item, currency, price bucket), never from all pairs of a group.
    """
    credits = credit_side(credit_notes, credit_lines).where("eligible")
    lines = invoice_side(invoices, invoice_lines).where(
        (F.col("quantity") > F.lit(MIN_QUANTITY)) & F.col("price").isNotNull())
    tol = _tolerance(F.col("price"))
    spread = credits.withColumn("_b", F.explode(F.sequence(
        _price_bucket(F.col("price") - tol * F.lit(1 + 1e-9)), _price_bucket(F.col("price") + tol * F.lit(1 + 1e-9)))))
    inv = lines.select(*[F.col(k) for k in GROUP_KEYS], F.col("slp_code").alias("inv_slp"),
                       F.col("doc_entry").alias("inv_entry"), F.col("line_num").alias("inv_line"),
                       F.col("doc_date").alias("inv_doc_date"), F.col("price").alias("inv_price"),
                       _price_bucket(F.col("price")).alias("_b"))
    pairs = spread.join(inv, [*GROUP_KEYS, "_b"]).where(
        (F.col("slp_code").isNull() | (F.col("slp_code") == F.col("inv_slp")))
        & (F.abs(F.col("inv_price") - F.col("price")) <= tol))
    credit = Window.partitionBy("doc_entry", "line_num")
    prior = F.col("inv_doc_date") <= F.col("doc_date")
    ranked = (pairs.withColumn("_has_prior", F.max(prior.cast("int")).over(credit))
              .where((F.col("_has_prior") == 0) | prior))
    order = credit.orderBy(
        F.when(F.col("_has_prior") == 1, -_days("inv_doc_date")).otherwise(_days("inv_doc_date")),
        "inv_entry", "inv_line")
    return ranked.select(
        F.col("doc_entry").alias("credit_entry"), F.col("line_num").alias("credit_line"),
        F.row_number().over(order).alias("rank"), "inv_entry", "inv_line", "inv_doc_date")
