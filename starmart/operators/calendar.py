"""The calendar dimension: one row per day carrying that day's USD->CRC rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.functions import calendar_columns, parse_decimal, parse_rate_date


def parse_rate_lines(lines: DataFrame) -> DataFrame:
    """Rate-file text rows -> (line_no, date, rate); the date is null when unparseable.

    The rate is read with '.' as decimal mark and rounded to 6 places; any other
    text ('n/d', decimal commas, blanks), or a number too large to store, is a
    null rate. A rate of 0 stays 0.
    """
    return lines.select(
        "line_no",
        parse_rate_date("fecha").alias("date"),
        parse_decimal("tipocambio_usd_crc", 30, 12).try_cast(S.RATE).alias("rate"),
    )


def first_quote_per_date(parsed: DataFrame) -> DataFrame:
    """One row per parseable date: the quote on the smallest line number, even if its rate is null."""
    return (parsed.where(F.col("date").isNotNull())
            .groupBy("date")
            .agg(F.min_by("rate", "line_no").alias("rate"), F.min("line_no").alias("line_no")))


def calendar_rows(quotes: DataFrame) -> DataFrame:
    """(date, rate) -> calendar dimension rows."""
    cols = calendar_columns("date")
    return quotes.select(*[v.alias(k) for k, v in cols.items()],
                         F.col("rate").cast(S.RATE).alias("tc_usd_crc"))


def rates_to_calendar(lines: DataFrame) -> DataFrame:
    """Rate-file rows -> the calendar rows they define (one per date, first line wins)."""
    return calendar_rows(first_quote_per_date(parse_rate_lines(lines)))


def upsert_calendar(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert new dates and overwrite every column of existing ones; other dates stay."""
    kept = existing.join(incoming.select("idDate"), "idDate", "left_anti")
    return kept.unionByName(incoming.select(*existing.columns))


def calendar_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """(metric, value): dates the upsert inserts and dates it overwrites."""
    flagged = incoming.select("idDate").join(
        existing.select("idDate", F.lit(True).alias("_old")), "idDate", "left")
    return flagged.agg(
        F.count_if(F.col("_old").isNull()).alias("calendar_inserted"),
        F.count_if(F.col("_old").isNotNull()).alias("calendar_updated"),
    ).select(F.expr("stack(2, 'calendar_inserted', calendar_inserted, 'calendar_updated', calendar_updated)")
             .alias("metric", "value"))


def add_missing_dates(existing: DataFrame, dates: DataFrame) -> DataFrame:
    """Calendar rows (null rate) for the ``date`` values of ``dates`` not yet in the calendar."""
    wanted = dates.select("date").where(F.col("date").isNotNull()).distinct()
    new = wanted.join(existing.select("date"), "date", "left_anti")
    return calendar_rows(new.select("date", F.lit(None).cast(S.RATE).alias("rate")))


def rate_file_summary(lines: DataFrame) -> DataFrame:
    """Dates the cleaned file gives, first and last, and the rows cleaning dropped.

    dropped: rows with a null or unparseable date; repeats: later rows for a date
    already given; null_rates: kept dates whose (first) rate is null.
    """
    parsed = parse_rate_lines(lines)
    per_date = first_quote_per_date(parsed)
    dropped = parsed.agg(F.count_if(F.col("date").isNull()).alias("dropped"),
                         F.count_if(F.col("date").isNotNull()).alias("dated"))
    kept = per_date.agg(F.count("*").alias("dates"), F.min("date").alias("first_date"),
                        F.max("date").alias("last_date"),
                        F.count_if(F.col("rate").isNull()).alias("null_rates"))
    # Both sides are single-row aggregates; a join on a constant key keeps it one row.
    joined = dropped.withColumn("_k", F.lit(1)).join(kept.withColumn("_k", F.lit(1)), "_k")
    return joined.select(
        F.col("dates").cast("long"), "first_date", "last_date", F.col("dropped").cast("long"),
        (F.col("dated") - F.col("dates")).cast("long").alias("repeats"),
        F.col("null_rates").cast("long"))
