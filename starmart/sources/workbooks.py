"""Rate workbooks (.xlsx): one sheet per workbook read into text rows, on the executors.

The files are loaded with the ``binaryFile`` source, so each workbook is read
and unpacked by an executor task; ``mapInPandas`` turns the chosen sheet of
every workbook into rows of (file, row, fecha, tipocambio_usd_crc). Cells keep
the text they store; empty cells are null. The header row names the columns
(names normalised as in the CSV reader), so column order in the sheet does
not matter.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

SHEET_ROWS = "file string, row int, fecha string, tipocambio_usd_crc string"

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REL_ID = "{%s}id" % _NS["r"]


def _text(node: ET.Element | None) -> str | None:
    if node is None:
        return None
    return "".join(t.text or "" for t in node.iter("{%s}t" % _NS["m"]))


def _sheet_path(z: zipfile.ZipFile, sheet: str | None) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = book.findall("m:sheets/m:sheet", _NS)
    chosen = sheets[0] if sheet is None else next((s for s in sheets if s.get("name") == sheet), None)
    if chosen is None:
        raise ValueError(f"workbook has no sheet named {sheet!r}")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("pr:Relationship", _NS) if r.get("Id") == chosen.get(_REL_ID))
    return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))


def sheet_cells(content: bytes, sheet: str | None = None) -> Iterator[tuple[int, dict[str, str | None]]]:
    """(row number, {column letters: text}) for every row of one sheet of an .xlsx file."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS)]
        root = ET.fromstring(z.read(_sheet_path(z, sheet)))
    for row in root.iterfind("m:sheetData/m:row", _NS):
        cells: dict[str, str | None] = {}
        for c in row.findall("m:c", _NS):
            col = re.sub(r"[0-9]+$", "", c.get("r", ""))
            kind = c.get("t")
            if kind == "inlineStr":
                value = _text(c.find("m:is", _NS))
            else:
                v = c.find("m:v", _NS)
                value = None if v is None else v.text
                if kind == "s" and value is not None:
                    value = shared[int(value)]
            cells[col] = None if value == "" else value
        yield int(row.get("r")), cells


def _normalise(name: str | None) -> str:
    return (name or "").strip().lower().replace(" ", "_")


def _rate_rows(sheet: str | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                rows = sheet_cells(bytes(content), sheet)
                header = next(rows, None)
                if header is None:
                    continue
                names = {_normalise(v): k for k, v in header[1].items()}
                date_col = names.get("fecha", names.get("date"))
                rate_col = names.get("tipocambio_usd_crc", names.get("tc_usd_crc"))
                if date_col is None:
                    raise ValueError(f"{path}: sheet has no 'fecha' or 'date' column")
                name = posixpath.basename(path)
                for number, cells in rows:
                    out.append((name, number, cells.get(date_col), cells.get(rate_col) if rate_col else None))
            yield pd.DataFrame(out, columns=["file", "row", "fecha", "tipocambio_usd_crc"])
    return run


def read_rate_workbooks(spark: SparkSession, paths: str | list[str], sheet: str | None = None) -> DataFrame:
    """Rows of the named sheet (else the first) of every .xlsx workbook under ``paths``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.[xX][lL][sS][xX]")
             .load(paths if isinstance(paths, str) else list(paths)))
    return files.select("path", "content").mapInPandas(_rate_rows(sheet), SHEET_ROWS)
