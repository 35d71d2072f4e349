"""The ERP extract read straight from the relational source database over JDBC.

Document tables are read in parallel ranges of ``doc_entry`` (Spark's
partitioned JDBC read: one query per range, run by the executors); the small
masters are read whole. Every table gets its declared column types through
``customSchema``, so decimals and integers arrive exactly as declared whatever
the driver maps them to. Before the credit lines are read, their column list
is looked up (a zero-row query), so a source without the link columns is
read without them and the load falls back to matching.

The database must be reachable from every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas as S
from starmart.sources.erp import ErpExtract, conform

DOCUMENT_TABLES = {"invoices": S.DOCUMENT_HEADER, "invoice_lines": S.INVOICE_LINE,
                   "credit_notes": S.DOCUMENT_HEADER, "credit_lines": S.CREDIT_LINE}
MASTER_TABLES = {"partners": S.PARTNERS, "products": S.PRODUCTS, "salespeople": S.SALESPEOPLE,
                 "countries": S.CODE_NAME, "brands": S.CODE_NAME, "zones": S.ZONES}


def _ddl(schema: T.StructType, columns: list[str] | None = None) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields
                     if columns is None or f.name in columns)


def source_columns(spark: SparkSession, url: str, table: str, props: dict[str, str]) -> list[str]:
    """Column names of a source table, from a query that returns no rows."""
    probe = f"(SELECT * FROM {table} WHERE 1 = 0) probe"
    return [c.lower() for c in spark.read.jdbc(url, probe, properties=props).columns]


def entry_bounds(spark: SparkSession, url: str, table: str, props: dict[str, str]) -> tuple[int, int] | None:
    """(min, max) doc_entry of a table, computed by the database (None for an empty table)."""
    q = f"(SELECT MIN(doc_entry) AS lo, MAX(doc_entry) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=props).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_document_table(spark: SparkSession, url: str, table: str, schema: T.StructType,
                        props: dict[str, str], num_partitions: int, columns: list[str] | None = None) -> DataFrame:
    """One document table read in ``num_partitions`` parallel doc_entry ranges, typed as declared.

    The ranges only split the work: rows outside [min, max] fall in the first
    or last range, so every row is read exactly once whatever the count.
    """
    opts = {**props, "customSchema": _ddl(schema, columns), "fetchsize": props.get("fetchsize", "10000")}
    bounds = entry_bounds(spark, url, table, props)
    cols = ", ".join(f.name for f in schema.fields if columns is None or f.name in columns)
    source = f"(SELECT {cols} FROM {table}) src"
    if bounds is None or num_partitions <= 1:
        return spark.read.jdbc(url, source, properties=opts)
    lo, hi = bounds
    return spark.read.jdbc(url, source, column="doc_entry", lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, min(num_partitions, hi - lo + 1)), properties=opts)


def read_erp_jdbc(spark: SparkSession, url: str, props: dict[str, str], num_partitions: int = 64) -> ErpExtract:
    """The whole ERP extract from the source database, documents in parallel ranges."""
    def master(name: str) -> DataFrame:
        schema = MASTER_TABLES[name]
        opts = {**props, "customSchema": _ddl(schema)}
        return conform(spark.read.jdbc(url, name, properties=opts), schema)

    credit_cols = source_columns(spark, url, "credit_lines", props)
    present = [f.name for f in S.CREDIT_LINE.fields if f.name in credit_cols]
    docs = {name: conform(read_document_table(spark, url, name, schema, props, num_partitions,
                                              present if name == "credit_lines" else None),
                          schema, S.CREDIT_LINK_COLUMNS if name == "credit_lines" else ())
            for name, schema in DOCUMENT_TABLES.items()}
    return ErpExtract(**docs, **{name: master(name) for name in MASTER_TABLES})


def link_columns_present(extract: ErpExtract) -> DataFrame:
    """One row telling whether the credit lines carry base_entry and base_line."""
    spark = extract.credit_lines.sparkSession
    has = {c: c in extract.credit_lines.columns for c in S.CREDIT_LINK_COLUMNS}
    return spark.range(1).select(*[F.lit(v).alias(f"has_{k}") for k, v in has.items()])
