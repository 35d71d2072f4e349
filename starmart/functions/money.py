"""Currency codes, rounding and exact currency conversion."""

from __future__ import annotations

from decimal import MAX_EMAX, MIN_EMIN, ROUND_HALF_UP, Decimal, localcontext
from math import prod

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.text import normalize_key
from starmart.schemas import CURRENCY_ALIASES, SEED_CURRENCIES


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def currency_code(c: Column | str) -> Column:
    """Document currency -> code: stripped, upper-cased, aliases resolved, empty as null."""
    code = normalize_key(c)
    for alias, target in CURRENCY_ALIASES.items():
        code = F.when(code == F.lit(alias), F.lit(target)).otherwise(code)
    # Nearly all documents state a code as it is stored.
    return F.when(_c(c).isin(*[stored for _, stored, _ in SEED_CURRENCIES]), _c(c)).otherwise(code)


def round6(c: Column | str) -> Column:
    """Round half-up (away from zero) to 6 places, as decimal(21,6)."""
    return _c(c).cast("decimal(21,6)")


def times_rate(amount: Column | str, rate: Column | str) -> Column:
    """decimal(21,6) amount x decimal(18,6) rate, rounded once, half-up, to 6 places.

    The product itself has too many digits for a decimal, so the whole part of
    the rate, which needs no rounding, is multiplied apart from its fraction.
    A result too large for decimal(21,6) is null.
    """
    amount, rate = _c(amount).cast("decimal(21,6)"), _c(rate).cast("decimal(18,6)")
    whole = rate.cast("long").cast("decimal(12,0)")  # cut off towards zero
    fraction = (rate - whole).cast("decimal(6,6)")
    return (amount * whole + (amount * fraction).cast("decimal(22,6)")).try_cast("decimal(21,6)")


# Up to so many digits before and after the point, quantity x price x rate fits a decimal without rounding.
SHORT_QUANTITY, SHORT_PRICE, SHORT_RATE = (8, 4), (8, 6), (5, 6)


def _fits(text: Column, digits: tuple[int, int]) -> Column:
    return text.rlike(rf"^[+-]?[0-9]{{0,{digits[0]}}}(\.[0-9]{{0,{digits[1]}}})?$")


def _short(value: Column, digits: tuple[int, int]) -> Column:
    return value.try_cast(f"decimal({sum(digits)},{digits[1]})")


@F.pandas_udf(T.StructType([T.StructField(c, T.DecimalType(38, 6)) for c in ("usd", "crc")]))
def _long_totals(quantity: pd.Series, price: pd.Series, rate: pd.Series) -> pd.DataFrame:
    """Exact totals of numbers of any length, rounded once; a total beyond the type is as large as the type holds."""
    largest = Decimal("9" * 32)

    def total(*factors: Decimal | str | None) -> Decimal | None:
        if any(x is None for x in factors):
            return None
        with localcontext(prec=sum(len(str(x)) for x in factors) + 10, rounding=ROUND_HALF_UP, Emax=MAX_EMAX, Emin=MIN_EMIN):
            product = prod(map(Decimal, factors))
            return max(-largest, min(largest, product)).quantize(Decimal("0.000001"))

    return pd.DataFrame({"usd": list(map(total, quantity, price)), "crc": list(map(total, quantity, price, rate))}, dtype=object)


def sale_totals(sales: DataFrame, quantity: str, price: str, rate: str) -> DataFrame:
    """Add ``total_usd``, quantity x price, and ``total_crc``, that times the rate, as decimal(38,6).

    Quantity and price are plain numbers written as text, of any length. Both
    totals are exact before one half-up rounding. Nearly all numbers are short
    and need one multiplication; only the others are sent to Python.
    """
    long = ~(_fits(F.col(quantity), SHORT_QUANTITY) & _fits(F.col(price), SHORT_PRICE)
             & F.coalesce(F.abs(rate) < 10 ** SHORT_RATE[0], F.lit(True)))
    exact = _long_totals(*[F.when(long, F.col(c)) for c in (quantity, price, rate)])
    usd = _short(F.col(quantity), SHORT_QUANTITY) * _short(F.col(price), SHORT_PRICE)
    return (sales.withColumn("_exact", exact).withColumn("_usd", F.when(~long, usd))
            .withColumn("total_usd", F.coalesce(F.col("_usd").cast("decimal(38,6)"), "_exact.usd"))
            .withColumn("total_crc", F.coalesce((F.col("_usd") * _short(F.col(rate), SHORT_RATE)).cast("decimal(38,6)"), "_exact.crc"))
            .drop("_exact", "_usd"))


def split_by_currency(amount: Column | str, code: Column | str) -> tuple[Column, Column]:
    """(total_usd, total_crc): the amount goes to the column of its currency, else neither."""
    amount, code = _c(amount), _c(code)
    return F.when(code == "USD", amount), F.when(code == "CRC", amount)


def unit_price(amount: Column | str, quantity: Column | str) -> Column:
    """Amount over quantity as a double; null at quantity 0."""
    return F.try_divide(_c(amount).cast("double"), _c(quantity).cast("double"))


def sum_or_zero(c: Column | str) -> Column:
    """Sum that is 0, not null, over no non-null values."""
    return F.coalesce(F.sum(_c(c)), F.lit(0))
