"""The warehouse job: stages that load one source each into a stored warehouse.

Stages: ``rates`` (calendar), ``erp`` (dimensions and ERP facts), ``json``
(monthly facts and the members they need) and ``backfill`` (missing CRC totals).

* A stage writes new versions of its tables and then shows them all at once
  (``plans.store``). One that stops midway changes nothing for readers, and is
  finished by running it again.
* Each source replaces only its own facts. An empty batch leaves none.
* Rows are checked and counted on their way into the new version. If a check
  fails, that version is never shown and the old rows stay.
* A stage remembers the files it read. ``build_from_folder`` leaves out stages
  whose files, and those of the stages before them, are unchanged.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.operators import dimensions as dims
from starmart.operators import currency, facts, quality
from starmart.plans import model
from starmart.plans.store import DIMENSION_TABLES, SOURCES, UNVALUED, WarehouseStore
from starmart.session import checkpoint_root, scratch_path
from starmart.sources import ErpExtract, read_erp, read_month_table, read_rate_lines

log = logging.getLogger(__name__)

RATE_INPUTS = ("fx_rates",)
ERP_INPUTS = ("invoices", "invoice_lines", "credit_notes", "credit_lines", "partners", "products", "salespeople",
              "countries", "brands", "zones")
JSON_INPUTS = ("monthly_summaries",)
_LOADED: set[str] = set()  # shared warehouses that this process has filled


class CheckFailed(RuntimeError):
    """Rows broke a rule; the new version was not shown."""


# ------------------------------------------------------------------ stages
def reset(store: WarehouseStore) -> None:
    """Start over: dimensions hold their reserved members only, and there are no facts."""
    fresh = model.reset(store.spark)
    changed = {name: store.write(name, getattr(fresh, name)) for name in DIMENSION_TABLES}
    none = store.spark.createDataFrame([], S.FACT_SALES)
    store.switch("reset", {**changed, **{source: store.write(source, none) for source in SOURCES}}, anew=True)


def load_rates(store: WarehouseStore, rate_lines: DataFrame, inputs: str = "") -> None:
    """Insert the dates of a rate file into the calendar and overwrite those it holds already."""
    stage = model.load_rates(store.tables(), rate_lines)
    counts = {r["metric"]: r["value"] for r in stage.extras["changes"].collect()}  # two rows
    store.switch("rates", {"calendar": store.write("calendar", stage.tables.calendar)}, counts, inputs)


def load_erp(store: WarehouseStore, erp: ErpExtract, unknown_product: str = "fallback", reject_bad_rows: bool = False,
             inputs: str = "", keep_incomplete: bool = False) -> None:
    """Add new dimension members and replace the ERP facts."""
    t = store.tables()
    loaded = model.load_dimensions(t, erp).tables
    changed = _write_dimensions(store, t, loaded)
    # Read back, so that the facts look up the ids that were written.
    t = replace(t, **{name: store.load(folder, DIMENSION_TABLES[name]) for name, folder in changed.items()})
    stage = model.load_erp_facts(t, erp, unknown_product=unknown_product)
    changed |= _write_facts(store, S.SOURCE_ERP, stage.extras["candidates"], reject_bad_rows, "erp_rows_written", counts := {},
                            keep_incomplete)
    if unknown_product == "reject":
        changed["unknown_products"] = store.write("unknown_products", stage.extras["unknown_products"])
    store.switch("erp", changed, {"unmatched_credits": 0, **stage.counts(), **counts}, inputs)


def load_json(store: WarehouseStore, months: DataFrame, inputs: str = "") -> None:
    """Add the members and dates that the monthly summaries need and replace their facts. Bad sales are set aside, never fatal."""
    t = store.tables()
    stage = model.load_json_facts(t, months)
    changed = _write_dimensions(store, t, stage.tables)
    changed["calendar"] = store.write("calendar", stage.tables.calendar)
    changed["json_quarantine"] = store.write("json_quarantine", stage.extras["rejects"])
    changed |= _write_facts(store, S.SOURCE_JSON, stage.extras["candidates"], True, "json_rows_written", counts := {})
    store.switch("json", changed, {**stage.counts(), **counts}, inputs)


def fill_crc(store: WarehouseStore, inputs: str = "") -> int:
    """Fill missing CRC totals of USD facts on dates that have a rate; returns how many.

    Only files with sales that lack a total are read and written anew. Sources
    without any stay as they are.
    """
    folders, calendar = store.folders(), store.read("calendar")
    changed, converted = {}, 0
    for source in SOURCES:
        valued, others = store.set_apart(folders[source]) if source in folders else ([], [])
        if not others:
            continue
        fact = store.load(" ".join(others), S.FACT_SALES)
        pending = model.backfill(fact.select("idDate", "total_usd", "total_crc"), calendar).where("converted").count()
        if pending:
            filled = model.backfill(fact, calendar).select(*S.FACT_SALES.fieldNames())
            changed[source], converted = " ".join([*valued, store.write(source, filled)]), converted + pending
    store.switch("backfill", changed, {"crc_converted": converted}, inputs)
    return converted


def _write_dimensions(store: WarehouseStore, before: model.Tables, after: model.Tables) -> dict[str, str]:
    return {d.name: store.write(d.name, after.dimension(d.name)) for d in dims.ALL_DIMENSIONS
            if after.dimension(d.name) is not before.dimension(d.name)}


def with_fact_ids(rows: DataFrame, source: str) -> DataFrame:
    """Give a source's fact rows unique ids that no other source uses.

    ``monotonically_increasing_id`` is unique per written file and needs no
    shuffle; ids are therefore unique but not dense, like an identity column.
    """
    return rows.withColumn("id", F.monotonically_increasing_id() * len(SOURCES) + SOURCES.index(source) + 1)


def _write_facts(store: WarehouseStore, source: str, rows: DataFrame, reject_bad_rows: bool, metric: str,
                 counts: dict[str, int], keep_incomplete: bool = False) -> dict[str, str]:
    """Write the loadable rows as the source's new facts, in one pass that also counts them and the others."""
    made, rules = with_fact_ids(rows, source), (source == S.SOURCE_JSON, not keep_incomplete)
    seen = Observation()
    watched = made.withColumn("_bad", quality.breaks_a_rule(*rules)).observe(
        seen, F.count_if(~F.col("_bad")).alias("good"), F.count_if("_bad").alias("bad"))
    good = facts.narrow(watched.where("NOT _bad").select(*S.FACT_SALES.fieldNames()))
    changed = {source: store.write(source, good.withColumn(UNVALUED, currency.lacks_crc()))}
    found = {name: int(n or 0) for name, n in seen.get.items()}
    flagged = quality.rejected_rows(made, *rules)  # only computed if there are bad rows
    if found["bad"] and not reject_bad_rows:
        broken = {r["rule"]: r["count"] for r in flagged.select(F.explode("errors").alias("rule")).groupBy("rule").count().collect()}
        raise CheckFailed("fact checks failed: " + ", ".join(f"{r}={broken[r]}" for r in quality.RULES if r in broken))
    bad = (flagged.where(F.size("errors") > 0) if found["bad"] else flagged.limit(0)).drop("id")
    changed[f"set_aside_{source}"] = store.write(f"set_aside_{source}", bad)
    rejects = store.load(changed[f"set_aside_{source}"], bad.schema).select("source_doc_id", "errors")
    changed[f"rejects_{source}"] = store.write(f"rejects_{source}", rejects)
    counts[metric] = found["good"]
    return changed


def loaded_rows(store: WarehouseStore, source: str) -> DataFrame:
    """Every fact row that the last load of a source made, before the backfill.

    These are the rows it stored and those it set aside, which keep the values
    that did not fit.
    """
    stored = store.fact(store.folders("json"), (source,)).drop("id")
    return stored.unionByName(store.read(f"set_aside_{source}").select(*stored.columns))


# ---------------------------------------------------------------- whole runs
def build_warehouse(spark: SparkSession, root: str, erp: ErpExtract | None = None,
                    rate_lines: DataFrame | None = None, months: DataFrame | None = None,
                    reset_first: bool = False, skip_sql: bool = False, skip_json: bool = False,
                    skip_fx: bool = False, reject_bad_rows: bool = False,
                    unknown_product: str = "fallback", inputs: dict[str, str] | None = None,
                    keep_incomplete: bool = False) -> WarehouseStore:
    """Reset (optionally), then load rates, dimensions and ERP facts, JSON facts and the backfill.

    Inputs are lazy frames: ``erp`` (the ERP extract), ``rate_lines`` (rate-file
    text rows with line numbers, from any reader) and ``months`` (month objects
    with text leaves). A missing rate input skips the rates and the backfill
    with a warning; a missing JSON input fails the run after the earlier stages
    are written. With ``reject_bad_rows`` rows failing a check go to
    ``rejects_<source>`` (in full: ``set_aside_<source>``) instead of failing the run; rows of the monthly JSON
    always do, so that one bad sale never stops a load. With
    ``keep_incomplete`` an ERP row that only lacks a required id is stored. With
    ``unknown_product='reject'`` ERP rows of an item that is no product go to
    ``unknown_products``.

    ``inputs`` maps a stage to a mark of what it reads. A stage that last ran
    with the same mark is left out. Returns the warehouse.
    """
    store, marks = WarehouseStore(spark, root), inputs or {}
    if reset_first:
        reset(store)
    if not skip_fx and rate_lines is None:
        log.warning("no rate input: skipping the calendar load and the CRC backfill")
        skip_fx = True

    def due(stage: str) -> bool:
        versions = store.versions()
        since = max([v["version"] for v in versions if v["stage"] == "reset"], default=0)
        last = [v["inputs"] for v in versions if v["stage"] == stage and v["version"] > since]
        return not (last and marks.get(stage) and last[-1] == marks[stage])

    if not skip_fx and due("rates"):
        load_rates(store, rate_lines, marks.get("rates", ""))
    if not skip_sql and due("erp"):
        if erp is None:
            raise ValueError("ERP load asked for but no extract given")
        load_erp(store, erp, unknown_product, reject_bad_rows, marks.get("erp", ""), keep_incomplete)
    if not skip_json and due("json"):
        if months is None:
            raise FileNotFoundError("monthly JSON input missing")
        load_json(store, months, marks.get("json", ""))
    if not skip_fx and due("backfill"):
        fill_crc(store, marks.get("backfill", ""))
    return store


def file_mark(spark: SparkSession, folder: str, tables: tuple[str, ...]) -> str | None:
    """A digest of the names, sizes and times of the tables' files, or None if one is missing. No content is read."""
    paths = [f"{folder.rstrip('/')}/{t}.parquet" for t in tables]
    try:
        files = spark.read.format("binaryFile").load(paths).select("path", "length", F.unix_micros("modificationTime").alias("time"))
        found = files.agg(F.sum(F.xxhash64("path", "length", "time").cast("decimal(38,0)")), F.count("*")).first()
    except AnalysisException:
        return None
    return f"{found[0]}-{found[1]}"


def build_from_folder(spark: SparkSession, root: str, folder: str, reset_first: bool = True,
                      skip_sql: bool = False, skip_json: bool = False, skip_fx: bool = False,
                      reject_bad_rows: bool = False, keep_incomplete: bool = False) -> WarehouseStore:
    """Run the job on the input tables stored in ``folder`` (rate file and summaries as tables).

    Without a reset, only stages whose input has changed run again, and those after them.
    """
    files = {"rates": file_mark(spark, folder, RATE_INPUTS), "erp": file_mark(spark, folder, ERP_INPUTS),
             "json": file_mark(spark, folder, JSON_INPUTS)}
    # Each stage builds on the ones before it.
    marks = {"rates": files["rates"], "erp": f"{files['rates']} {files['erp']}"}
    marks["json"] = marks["backfill"] = f"{marks['erp']} {files['json']}"
    marks = {stage: hashlib.sha256(mark.encode()).hexdigest() for stage, mark in marks.items() if mark}
    return build_warehouse(
        spark, root, None if skip_sql else read_erp(spark, folder),
        read_rate_lines(spark, folder) if files["rates"] else None,
        read_month_table(spark, folder) if files["json"] else None,
        reset_first, skip_sql, skip_json, skip_fx, reject_bad_rows, inputs=marks, keep_incomplete=keep_incomplete)


def shared_warehouse(spark: SparkSession, folder: str) -> WarehouseStore:
    """The warehouse of a folder's tables, kept below the checkpoint root.

    Reports call this. The first call of a process loads it; later ones find it
    there and load only what has changed in the folder since. Sales of an unknown
    customer are kept, so that reports and checks show them; values too large to
    store are set aside.
    """
    name = hashlib.sha256(folder.encode()).hexdigest()[:16]
    root = f"{checkpoint_root(spark).rstrip('/')}/warehouse-{name}"
    store = build_from_folder(spark, root, folder, reset_first=root not in _LOADED,
                              reject_bad_rows=True, keep_incomplete=True)
    _LOADED.add(root)
    return store


def build_warehouse_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Run a reset-and-full build into a new warehouse below the checkpoint folder; return its facts."""
    store = build_from_folder(spark, scratch_path(spark, "warehouse"), folder)
    return store.fact().select("source_system", "source_doc_id", F.col("idDate").alias("date_key"), "quantity",
                               "total_usd", "total_crc")
