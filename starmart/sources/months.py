"""Monthly USD sales summaries: JSON files of month objects, or a table of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas as S
from starmart.sources.erp import conform, read_table


def read_month_table(spark: SparkSession, folder: str, name: str = "monthly_summaries") -> DataFrame:
    """Month objects stored as a table: anio, mes text and ventas as an array of text structs."""
    return conform(read_table(spark, folder, name), S.MONTH_TEXT)


# A bare JSON number in a leaf position ("key": 12.50), to be quoted as it is written.
_BARE_NUMBER = r'("(?:anio|mes|item|cantidad|precio)"\s*:\s*)(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}\]])'


def read_month_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read JSON files that each hold one top-level array of month objects.

    Every leaf is declared as text. An unquoted number keeps its JSON text
    exactly ("12.50" stays "12.50"): each file is read whole on an executor,
    bare numbers in leaf positions are quoted as written, and the array is
    parsed against the declared nested schema. A malformed file fails the
    whole read (FAILFAST) instead of yielding partial rows.
    """
    files = spark.read.option("wholetext", True).option("encoding", "UTF-8").text(paths)
    quoted = F.regexp_replace("value", _BARE_NUMBER, '$1"$2"')
    months = F.from_json(quoted, T.ArrayType(S.MONTH_TEXT), {"mode": "FAILFAST"})
    return files.select(F.explode(months).alias("m")).select("m.*")
