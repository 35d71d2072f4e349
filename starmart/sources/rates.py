"""The daily USD->CRC rate file, as a table or as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.sources.erp import conform, read_table


def read_rate_lines(spark: SparkSession, folder: str, name: str = "fx_rates") -> DataFrame:
    """The rate file stored as a table of (line_no, fecha, tipocambio_usd_crc) text rows."""
    return conform(read_table(spark, folder, name), S.RATE_LINES)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Header names stripped, lower-cased, with spaces as underscores."""
    return df.toDF(*[c.strip().lower().replace(" ", "_") for c in df.columns])


def resolve_rate_columns(df: DataFrame) -> DataFrame:
    """Pick the date column ('date', else 'fecha') and the rate column.

    The rate column may be named ``tipocambio_usd_crc`` or ``tc_usd_crc``; when
    neither exists the rate is null. A file without a date column is an error.
    """
    cols = df.columns
    if "date" in cols:
        date_col = "date"
    elif "fecha" in cols:
        date_col = "fecha"
    else:
        raise ValueError(f"rate file has no 'date' or 'fecha' column: {cols}")
    rate = next((c for c in ("tipocambio_usd_crc", "tc_usd_crc") if c in cols), None)
    keep = [c for c in ("line_no", "file", "row") if c in cols]
    return df.select(
        *keep,
        F.col(date_col).cast("string").alias("fecha"),
        (F.col(rate).cast("string") if rate else F.lit(None).cast("string")).alias("tipocambio_usd_crc"),
    )


def read_rate_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read rate files in CSV form (suffix .csv in any case) as text with line numbers.

    Every field stays text exactly as written; empty fields are null. ``line_no``
    is the line number within its file, the header being line 1. Line numbers
    are computed without funnelling a file through one task: rows are numbered
    within each file split, and splits are offset by the row counts of the
    earlier splits of the same file (a tiny aggregate).
    A missing path fails the read.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    for p in paths:
        if not p.lower().endswith(".csv"):
            raise ValueError(f"not a .csv rate file: {p}")
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("mode", "FAILFAST").option("multiLine", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(paths))
    raw = normalize_headers(raw)
    numbered = raw.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    blocks = numbered.groupBy("_file", "_block").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    out = (numbered.join(F.broadcast(blocks.drop("_n")), ["_file", "_block"])
           .withColumn("line_no", (F.col("_before") + (F.col("_mid") - F.col("_first")) + 2).cast("long")))
    return resolve_rate_columns(out.drop("_block", "_mid", "_first", "_before", "_file"))
