"""Date keys, calendar attributes and date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import strip_text


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """Date -> integer YYYYMMDD."""
    d = _c(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(k: Column | str) -> Column:
    """Integer YYYYMMDD -> date (null when not a real day)."""
    return F.try_to_date(_c(k).cast("string"), "yyyyMMdd")


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of a year and month."""
    return F.make_date(_c(year), _c(month), F.lit(1))


def calendar_columns(d: Column | str) -> dict[str, Column]:
    """Calendar attributes of a date, as the calendar dimension stores them."""
    d = _c(d)
    return {
        "idDate": date_key(d),
        "date": d,
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("tinyint"),
        "day": F.dayofmonth(d).cast("tinyint"),
        "quarter": F.quarter(d).cast("tinyint"),
        # Full English month name ('March'); monthname() would give 'Mar'.
        "month_name": F.date_format(d, "MMMM"),
    }


# A rate-file date: YYYY-MM-DD, optionally followed by a space and a time.
_RATE_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})( ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?$"


def parse_rate_date(c: Column | str) -> Column:
    """Rate-file date text -> date; other layouts (DD/MM/YYYY, words) and null give null."""
    text = strip_text(_c(c))
    day = F.regexp_extract(text, _RATE_DATE, 1)
    return F.when(text.rlike(_RATE_DATE), F.try_to_date(day, "yyyy-MM-dd"))


def shift_years(d: Column | str, years: int) -> Column:
    """Move a date forward by whole calendar years; 29 February clamps to the 28th."""
    return F.add_months(_c(d), 12 * years)
