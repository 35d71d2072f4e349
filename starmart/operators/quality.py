"""Data-quality checks. Each returns its findings as a DataFrame; one aggregate
pass per table evaluates every rule of that table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart import schemas as S

ERP_REQUIRED = ["idDate", "idCustomer", "idProduct", "quantity"]
JSON_REQUIRED = ERP_REQUIRED + ["total_usd", "idCurrency"]
ID_COLUMNS = ["idDate", "idCustomer", "idProduct", "idSalesperson", "idWarehouse", "idCurrency"]
MEASURES = ["quantity", "total_usd", "total_crc"]
DECIMAL_LIMIT = 10 ** 15        # decimal(21,6) holds 15 integer digits
RULES = [*[f"{c}_null" for c in JSON_REQUIRED], "id_out_of_range", "decimal_overflow"]  # what rejected_rows finds


def _stack(agg_row: DataFrame, names: list[str], label: str, value: str, extra: dict | None = None) -> DataFrame:
    """Turn a one-row frame of counts into one row per counted column."""
    parts = ", ".join(f"'{n}', `{n}`" for n in names)
    out = agg_row.select(F.expr(f"stack({len(names)}, {parts})").alias(label, value))
    for k, v in (extra or {}).items():
        out = out.withColumn(k, v)
    return out.withColumn(value, F.col(value).cast("long"))


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """(table, column, nulls) for each column; a missing column counts every row as null."""
    aggs = [(F.count_if(F.col(c).isNull()) if c in df.columns else F.count("*")).alias(c) for c in columns]
    return _stack(df.agg(*aggs), columns, "column", "nulls").select(
        F.lit(table).alias("table"), "column", "nulls")


def int_range_violations(df: DataFrame, columns: list[str] = ID_COLUMNS) -> DataFrame:
    """(column, violations): non-null values beyond a 32-bit signed integer."""
    aggs = [F.count_if(int_overflow(F.col(c))).alias(c) for c in columns]
    return _stack(df.agg(*aggs), columns, "column", "violations")


def int_overflow(c: Column) -> Column:
    """True when a non-null id lies beyond a 32-bit signed integer."""
    return F.coalesce((c > S.INT32_MAX) | (c < -S.INT32_MAX), F.lit(False))


def decimal_overflow(c: Column) -> Column:
    """True when a non-null value, rounded half-up to 6 places, reaches 10^15 in magnitude."""
    rounded, limit = c.cast("decimal(38,6)"), F.lit(DECIMAL_LIMIT).cast("decimal(38,6)")
    return F.coalesce((rounded >= limit) | (rounded <= -limit), F.lit(False))


def storable(columns: list[str]) -> Column:
    """True when the ids and measures among ``columns`` fit their stored types."""
    fits = [~decimal_overflow(F.col(c)) for c in MEASURES if c in columns]
    fits += [~int_overflow(F.col(c)) for c in ID_COLUMNS if c in columns]
    return reduce(Column.__and__, fits)


def decimal_range_violations(df: DataFrame, columns: list[str] = MEASURES) -> DataFrame:
    """(column, violations): values that do not fit decimal(21,6)."""
    aggs = [F.count_if(decimal_overflow(F.col(c))).alias(c) for c in columns]
    return _stack(df.agg(*aggs), columns, "column", "violations")


def _broken_rules(json_rows: Column | bool, incomplete: bool) -> dict[str, Column]:
    is_json = json_rows if isinstance(json_rows, Column) else F.lit(json_rows)
    rules = {f"{c}_null": F.col(c).isNull() for c in ERP_REQUIRED}
    rules |= {f"{c}_null": is_json & F.col(c).isNull() for c in ["total_usd", "idCurrency"]}
    rules = rules if incomplete else {}
    rules["id_out_of_range"] = reduce(Column.__or__, [int_overflow(F.col(c)) for c in ID_COLUMNS])
    rules["decimal_overflow"] = reduce(Column.__or__, [decimal_overflow(F.col(c)) for c in MEASURES])
    return rules


def breaks_a_rule(json_rows: Column | bool = False, incomplete: bool = True) -> Column:
    """True for a row in which ``rejected_rows`` finds an error; much cheaper than the list of errors."""
    return reduce(Column.__or__, _broken_rules(json_rows, incomplete).values())


def rejected_rows(df: DataFrame, json_rows: Column | bool = False, incomplete: bool = True) -> DataFrame:
    """Each row with ``errors``: the rules it breaks, in rule order (empty when loadable).

    Without ``incomplete`` a missing value breaks no rule. Nearly all rows are
    good, so the list is only put together for a row that breaks a rule.
    """
    rules = _broken_rules(json_rows, incomplete)
    broken = F.array_compact(F.array(*[F.when(breaks, F.lit(rule)) for rule, breaks in rules.items()]))
    return df.withColumn("errors", F.when(breaks_a_rule(json_rows, incomplete), broken)
                         .otherwise(F.array().cast("array<string>")))


def text_length_violations(tables: dict[str, DataFrame], widths=S.TEXT_WIDTHS) -> DataFrame:
    """(table, column, width, violations): values longer than the declared width in code points."""
    out = None
    for table in dict.fromkeys(t for t, _, _ in widths):
        cols = [(c, w) for t, c, w in widths if t == table]
        df = tables[table]
        aggs = [F.count_if(F.char_length(F.col(c)) > w).alias(c) for c, w in cols]
        part = _stack(df.agg(*aggs), [c for c, _ in cols], "column", "violations")
        wmap = F.create_map(*[x for c, w in cols for x in (F.lit(c), F.lit(w))])
        part = part.select(F.lit(table).alias("table"), "column", wmap[F.col("column")].alias("width"),
                           "violations")
        out = part if out is None else out.unionByName(part)
    return out


def long_values(tables: dict[str, DataFrame], widths=S.TEXT_WIDTHS) -> DataFrame:
    """(table, column, value) for every value longer than its declared width."""
    out = None
    for t, c, w in widths:
        part = tables[t].where(F.char_length(F.col(c)) > w).select(
            F.lit(t).alias("table"), F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


def repeated_keys(df: DataFrame, source: str, key_name: str, key: Column) -> DataFrame:
    """(source, key, value, copies) for key values held by two or more rows."""
    return (df.select(key.alias("value")).where(F.col("value").isNotNull())
            .groupBy("value").agg(F.count("*").alias("copies")).where("copies > 1")
            .select(F.lit(source).alias("source"), F.lit(key_name).alias("key"),
                    F.col("value").cast("string"), F.col("copies").cast("long")))


def orphans(fact_keys: DataFrame, column: str, dim_ids: DataFrame) -> DataFrame:
    """(column, orphans): non-null values of ``column`` absent from ``dim_ids`` (one column, ``_id``)."""
    vals = fact_keys.select(F.col(column).alias("_id")).where(F.col("_id").isNotNull())
    missing = vals.join(dim_ids.select("_id").distinct(), "_id", "left_anti")
    return missing.agg(F.count("*").cast("long").alias("orphans"))


def first_values(found: DataFrame, group: list[str], value: str, n: int = 5) -> DataFrame:
    """Up to ``n`` rows per group with the smallest ``value`` (by code point), ranked from 1."""
    w = Window.partitionBy(*group).orderBy(F.col(value).cast("binary"))
    return found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
