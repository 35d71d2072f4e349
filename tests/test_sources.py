"""File readers: CSV rate files, rate workbooks and monthly JSON arrays, on small made-up files."""

from __future__ import annotations

import os
import zipfile

import pytest

from starmart.sources import read_month_files, read_rate_csv, read_rate_workbooks


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_keeps_text_and_line_numbers(spark, scratch):
    # Made-up rate file with padding, a decimal comma, junk and empty fields.
    path = _write(os.path.join(scratch, "rates.CSV"),
                  "Fecha ,TipoCambio_USD_CRC\n2024-01-02 00:00:00, 512.30 \n,\n02/01/2024,\"512,4\"\njunk,n/d\n")
    rows = [tuple(r) for r in read_rate_csv(spark, path).orderBy("line_no").collect()]
    assert rows == [(2, "2024-01-02 00:00:00", " 512.30 "), (3, None, None), (4, "02/01/2024", "512,4"),
                    (5, "junk", "n/d")]


def test_csv_missing_file_fails(spark, scratch):
    with pytest.raises(Exception):
        read_rate_csv(spark, os.path.join(scratch, "absent.csv")).collect()


def _workbook(path: str, sheets: dict[str, list[list[str | None]]]) -> None:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    names = list(sheets)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
            + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}">' + "".join(
            f'<Relationship Id="rId{i + 1}" Type="{rel}/worksheet" Target="worksheets/s{i + 1}.xml"/>'
            for i in range(len(names))) + "</Relationships>")
        shared = ["Fecha", "TipoCambio_USD_CRC"]
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">' + "".join(f"<si><t>{s}</t></si>" for s in shared)
                   + "</sst>")
        for i, n in enumerate(names):
            body = []
            for r, row in enumerate(sheets[n], start=1):
                cells = []
                for col, v in zip("AB", row):
                    if v is None:
                        continue
                    if v in shared:
                        cells.append(f'<c r="{col}{r}" t="s"><v>{shared.index(v)}</v></c>')
                    else:
                        cells.append(f'<c r="{col}{r}" t="inlineStr"><is><t>{v}</t></is></c>')
                body.append(f'<row r="{r}">{"".join(cells)}</row>')
            z.writestr(f"xl/worksheets/s{i + 1}.xml",
                       f'<worksheet xmlns="{main}"><sheetData>{"".join(body)}</sheetData></worksheet>')


def test_workbooks_read_named_or_first_sheet(spark, scratch):
    # Made-up workbooks: the rate sheet is second in one of them, columns swapped in the other.
    _workbook(os.path.join(scratch, "a.xlsx"), {
        "Notes": [["x", "y"]],
        "Sheet1": [["Fecha", "TipoCambio_USD_CRC"], ["2024-01-02", "512.3"], [None, None], ["2024-01-04", None]]})
    _workbook(os.path.join(scratch, "b.xlsx"), {
        "Sheet1": [["TipoCambio_USD_CRC", "Fecha"], ["500", "2025-03-01"]]})
    named = sorted(tuple(r) for r in read_rate_workbooks(spark, scratch, sheet="Sheet1").collect())
    assert named == [("a.xlsx", 2, "2024-01-02", "512.3"), ("a.xlsx", 3, None, None),
                     ("a.xlsx", 4, "2024-01-04", None), ("b.xlsx", 2, "2025-03-01", "500")]
    with pytest.raises(Exception):
        read_rate_workbooks(spark, scratch).collect()   # first sheet of a.xlsx has no date column


def test_json_keeps_number_text(spark, scratch):
    # Made-up monthly summary with quoted and bare numbers.
    path = _write(os.path.join(scratch, "m1.json"),
                  '[{"anio": 2024, "mes": "03", "ventas": [{"item": "A1", "cantidad": 10.50, "precio": "2,5"},'
                  ' {"item": null, "cantidad": "n/a"}]}, {"anio": "2024.0", "mes": 4, "ventas": null}]')
    rows = read_month_files(spark, path).collect()
    assert rows[0]["anio"] == "2024" and rows[0]["mes"] == "03"
    assert [tuple(v) for v in rows[0]["ventas"]] == [("A1", "10.50", "2,5"), (None, "n/a", None)]
    assert rows[1]["anio"] == "2024.0" and rows[1]["mes"] == "4" and rows[1]["ventas"] is None


def test_json_malformed_file_fails(spark, scratch):
    _write(os.path.join(scratch, "good.json"), '[{"anio": "2024", "mes": "1", "ventas": []}]')
    _write(os.path.join(scratch, "bad.json"), '[{"anio": "2024", "mes": ')
    with pytest.raises(Exception):
        read_month_files(spark, [os.path.join(scratch, "good.json"), os.path.join(scratch, "bad.json")]).collect()
