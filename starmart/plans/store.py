"""Warehouse tables as versions that are switched in one step.

Below the root of a warehouse:

* ``tables/<name>-<id>/`` holds one written state of a table and never changes;
* ``versions/`` gets one small file per switch. Its row names the folder of every
  table as of then, the stage that made it, and what the stage counted. A
  state may be kept in several folders, named one after the other.

Fact rows that have no CRC total for their USD total are kept in files of their
own (``UNVALUED``), so that a backfill rewrites these only.

Readers take the newest row. A stage writes its tables first and adds its row
last, so a stage that stops midway leaves readers with the old tables, and
running it again replaces what it left. One run may write to a warehouse at a
time; any number may read. Folders that no version names, or that only old ones
do, can be deleted when nobody reads them.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart import schemas as S
from starmart.plans.model import Tables

DIMENSION_TABLES = {
    "calendar": S.DIM_TIME, "country": S.DIM_COUNTRY, "customer": S.DIM_CUSTOMER,
    "currency": S.DIM_CURRENCY, "product": S.DIM_PRODUCT, "salesperson": S.DIM_SALESPERSON,
    "warehouse": S.DIM_WAREHOUSE,
}
SOURCES = (S.SOURCE_ERP, S.SOURCE_JSON)  # each has a fact table of its own
UNVALUED = "lacks_crc"  # the column by which fact rows are dealt into files; it is not one of the table's own
VERSION = "version long, stage string, inputs string, tables map<string,string>, counts map<string,long>"


def _missing(error: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error)


@dataclass
class WarehouseStore:
    """The tables of one warehouse, in the folder ``root``."""

    spark: SparkSession
    root: str

    def versions(self) -> list:
        """All switches, oldest first: one small row per finished stage."""
        try:
            rows = self.spark.read.schema(VERSION).parquet(f"{self.root.rstrip('/')}/versions").collect()
        except AnalysisException as e:
            if _missing(e):
                return []
            raise
        return sorted(rows, key=lambda r: r["version"])

    def folders(self, stage: str | None = None) -> dict[str, str]:
        """Folder of every table now, or as the last run of ``stage`` left them."""
        rows = [v for v in self.versions() if stage in (None, v["stage"])]
        return dict(rows[-1]["tables"]) if rows else {}

    def load(self, folder: str | None, schema: StructType) -> DataFrame:
        """The table state in ``folder``; without one, an empty table."""
        if folder is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*self.paths(folder)).select(*schema.fieldNames())

    def paths(self, folder: str) -> list[str]:
        """Where the files of a table state are."""
        return [f"{self.root.rstrip('/')}/{part}" for part in folder.split()]

    def set_apart(self, folder: str) -> tuple[list[str], list[str]]:
        """The folders of a fact table's state whose rows all have their CRC total, and the others."""
        valued, others = [], []
        for part in folder.split():
            rows = self.spark.read.schema(S.FACT_SALES).parquet(*self.paths(part))
            if UNVALUED not in rows.columns:
                (valued if part.endswith(f"/{UNVALUED}=false") else others).append(part)
                continue
            for lacks, found in ((False, valued), (True, others)):
                if not rows.where(F.col(UNVALUED) == lacks).isEmpty():
                    found.append(f"{part}/{UNVALUED}={str(lacks).lower()}")
        return valued, others

    def fact(self, folders: dict[str, str] | None = None, sources: tuple[str, ...] = SOURCES) -> DataFrame:
        """Fact rows of the given sources; other sources' files are not read."""
        folders = self.folders() if folders is None else folders
        return reduce(DataFrame.unionByName, [self.load(folders.get(s), S.FACT_SALES) for s in sources])

    def read(self, name: str) -> DataFrame:
        """One table by name; an empty one if it was never written. Rejects and the like have the columns they were written with."""
        folder = self.folders().get(name)
        if name in DIMENSION_TABLES:
            return self.load(folder, DIMENSION_TABLES[name])
        if folder is None:
            raise KeyError(name)
        return self.spark.read.parquet(*self.paths(folder))

    def tables(self, stage: str | None = None) -> Tables:
        """The warehouse now, or as the last run of ``stage`` left it."""
        folders = self.folders(stage)
        return Tables(fact=self.fact(folders).drop("id"),
                      **{n: self.load(folders.get(n), schema) for n, schema in DIMENSION_TABLES.items()})

    # ---------------------------------------------------------------- writes
    def write(self, name: str, rows: DataFrame) -> str:
        """Write a new state of a table, which readers do not see yet; returns its folder."""
        folder = f"tables/{name}-{uuid.uuid4().hex}"
        rows.write.partitionBy(*[c for c in rows.columns if c == UNVALUED]).parquet(*self.paths(folder))
        return folder

    def switch(self, stage: str, changed: dict[str, str], counts: dict[str, int] | None = None, inputs: str = "",
               anew: bool = False) -> None:
        """Show readers the ``changed`` tables, all at once: one file appears in ``versions``. ``anew`` forgets all other tables."""
        past = [] if anew else self.versions()
        tables = {**(past[-1]["tables"] if past else {}), **changed}
        version = max(time.time_ns(), past[-1]["version"] + 1 if past else 0)
        row = (version, stage, inputs, tables, counts or {})
        self.spark.createDataFrame([row], VERSION).coalesce(1).write.mode("append").parquet(f"{self.root.rstrip('/')}/versions")

    def one_folder_each(self, sources: tuple[str, ...]) -> dict[str, str]:
        """Folder of every table now, once the facts of ``sources`` lie in a single folder each, as tables outside the warehouse need."""
        folders = self.folders()
        spread = [s for s in sources if s in folders and UNVALUED in "".join([
            folders[s], *self.spark.read.schema(S.FACT_SALES).parquet(*self.paths(folders[s])).columns])]
        if spread:
            self.switch("gather", {s: self.write(s, self.load(folders[s], S.FACT_SALES)) for s in spread})
        return self.folders()

    def counts(self) -> dict[str, int]:
        """What the stages since the last reset counted."""
        found: dict[str, int] = {}
        for version in self.versions():
            found = {**({} if version["stage"] == "reset" else found), **version["counts"]}
        return found
