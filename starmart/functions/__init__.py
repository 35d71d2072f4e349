"""Column expressions shared by the operators. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from starmart.functions.dates import (
    calendar_columns, date_key, date_from_key, month_start, parse_rate_date, shift_years,
)
from starmart.functions.money import (
    currency_code, round6, times_rate, sale_totals, split_by_currency, unit_price,
    sum_or_zero,
)
from starmart.functions.text import normalize_key, strip_text
from starmart.functions.numbers import parse_decimal, parse_whole, plain_number

__all__ = [
    "calendar_columns", "date_key", "date_from_key", "month_start", "parse_rate_date",
    "shift_years", "currency_code", "round6", "times_rate", "sale_totals",
    "split_by_currency", "unit_price", "sum_or_zero", "normalize_key", "strip_text",
    "parse_decimal", "parse_whole", "plain_number",
]
