"""Lenient parsing of numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import strip_text

# A plain decimal number: optional sign, digits, '.' as decimal mark.
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def plain_number(c: Column | str) -> Column:
    """The stripped text if it is a plain decimal number, with all its digits, or null."""
    text = strip_text(F.col(c) if isinstance(c, str) else c)
    return F.when(text.rlike(_PLAIN_NUMBER), text)


def parse_decimal(c: Column | str, precision: int = 18, scale: int = 9) -> Column:
    """Text -> decimal, or null when the stripped text is not a plain decimal number.

    Decimal commas, exponents, units and words ('n/a', 'n/d') are unreadable.
    """
    return plain_number(c).try_cast(f"decimal({precision},{scale})")


def parse_whole(c: Column | str) -> Column:
    """Text -> int when it is a plain number with no fractional part ('2024.0' is 2024)."""
    value = parse_decimal(c, 20, 6)
    return F.when(value == F.floor(value), value.try_cast("int"))
