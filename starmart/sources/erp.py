"""The ERP extract: document headers and lines, and the master tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas as S


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One table stored as ``<folder>/<name>.<fmt>`` (a file or a folder of files)."""
    return spark.read.format(fmt).load(f"{folder.rstrip('/')}/{name}.{fmt}")


def conform(df: DataFrame, schema: T.StructType, optional: tuple[str, ...] = ()) -> DataFrame:
    """Select the declared columns with their declared types, in declared order.

    A missing column fails, unless it is ``optional``: optional columns that are
    absent stay absent, so callers can see what the source lacks.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name not in optional:
            raise ValueError(f"source lacks required column {field.name!r}; has {sorted(present)}")
    return df.select(*cols)


@dataclass(frozen=True)
class ErpExtract:
    """The ERP tables one load reads. All frames are lazy."""

    invoices: DataFrame
    invoice_lines: DataFrame
    credit_notes: DataFrame
    credit_lines: DataFrame
    partners: DataFrame
    products: DataFrame
    salespeople: DataFrame
    countries: DataFrame
    brands: DataFrame
    zones: DataFrame
    warehouses: DataFrame | None = None

    @property
    def credit_links(self) -> bool:
        """True when credit lines carry the link to the invoice line they reverse."""
        return all(c in self.credit_lines.columns for c in S.CREDIT_LINK_COLUMNS)


def read_erp(spark: SparkSession, folder: str, fmt: str = "parquet", invoices: str = "invoices",
             warehouses: str | None = None) -> ErpExtract:
    """Read the ERP extract from ``folder``, one table per file, with declared types.

    ``invoices`` names the table of invoice headers, which may have a warehouse
    code, and ``warehouses`` the warehouse master, if the source has one.
    """
    def table(name: str, schema: T.StructType, optional: tuple[str, ...] = ()) -> DataFrame:
        return conform(read_table(spark, folder, name, fmt), schema, optional)

    return ErpExtract(
        invoices=table(invoices, S.INVOICE_HEADER, ("whs_code",)),
        invoice_lines=table("invoice_lines", S.INVOICE_LINE),
        credit_notes=table("credit_notes", S.DOCUMENT_HEADER),
        credit_lines=table("credit_lines", S.CREDIT_LINE, S.CREDIT_LINK_COLUMNS),
        partners=table("partners", S.PARTNERS),
        products=table("products", S.PRODUCTS),
        salespeople=table("salespeople", S.SALESPEOPLE),
        countries=table("countries", S.CODE_NAME),
        brands=table("brands", S.CODE_NAME),
        zones=read_table(spark, folder, "zones", fmt),
        warehouses=table(warehouses, S.WAREHOUSES) if warehouses else None,
    )
