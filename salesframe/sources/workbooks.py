"""Workbook source: the rows of every sheet of Excel workbooks held as a table of files.

An ``.xlsx`` file is a zip of XML parts. Files are decoded on the executors, each sheet
streamed row by row, so a sheet is never held whole. Nothing raises: an unreadable workbook
or sheet gives one row with ``error`` set, and the others still load. The older binary
``.xls`` format is reported as unreadable.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from datetime import date, timedelta
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

ROW_SCHEMA = "file_name string, sheet_index int, sheet_name string, sheet_row int, cells array<string>, error string"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_BATCH_ROWS = 5_000
#: Built-in number formats that show a date.
_DATE_FORMATS = {*range(14, 18), 22, *range(27, 37), *range(50, 59)}


def column_index(reference: str) -> int:
    """0-based column of a cell reference (A1 = 0, Z9 = 25, AA1 = 26)."""
    n = 0
    for letter in reference.rstrip("0123456789"):
        n = n * 26 + ord(letter) - 64
    return n - 1


def _text(node: ET.Element) -> str:
    """The text of a string item, formatted runs joined and phonetic hints left out."""
    parts = [node, *node.iterfind(f"{_MAIN}r")]
    return "".join(t.text or "" for p in parts for t in p.iterfind(f"{_MAIN}t"))


class Workbook:
    """An opened workbook: its sheets, shared texts, and which cell styles are dates."""

    def __init__(self, content: bytes):
        self.book = zipfile.ZipFile(io.BytesIO(content))
        if self.book.testzip():
            raise zipfile.BadZipFile("damaged part")
        targets = {r.get("Id"): r.get("Target", "") for r in self._part("xl/_rels/workbook.xml.rels").iter(f"{_PKG_REL}Relationship")}
        main = self._part("xl/workbook.xml")
        self.sheets = [(s.get("name"), targets[s.get(f"{_DOC_REL}id")]) for s in main.iter(f"{_MAIN}sheet")]
        self.start = date(1904, 1, 1) if any(p.get("date1904") in ("1", "true") for p in main.iter(f"{_MAIN}workbookPr")) else date(1899, 12, 30)
        names = self.book.namelist()
        self.shared = [_text(x) for x in self._part("xl/sharedStrings.xml").iterfind(f"{_MAIN}si")] if "xl/sharedStrings.xml" in names else []
        self.dates = self._date_styles() if "xl/styles.xml" in names else set()

    def _part(self, name: str) -> ET.Element:
        return ET.fromstring(self.book.read(name))

    def _date_styles(self) -> set[str]:
        styles, formats = self._part("xl/styles.xml"), set(_DATE_FORMATS)
        for f in styles.iter(f"{_MAIN}numFmt"):
            code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", f.get("formatCode", "")).lower()
            if "y" in code or "d" in code:
                formats.add(int(f.get("numFmtId")))
        cells = styles.find(f"{_MAIN}cellXfs")
        return {str(i) for i, x in enumerate([] if cells is None else cells) if int(x.get("numFmtId", 0)) in formats}

    def value(self, cell: ET.Element) -> str | None:
        """A cell as text: dates as YYYY-MM-DD, and nothing for empty and error cells."""
        kind, stored = cell.get("t", "n"), cell.findtext(f"{_MAIN}v")
        if kind == "inlineStr":
            inline = cell.find(f"{_MAIN}is")
            return _text(inline) or None if inline is not None else None
        if stored is None or kind == "e":
            return None
        if kind == "s":
            return self.shared[int(stored)] or None
        if kind == "b":
            return "TRUE" if stored == "1" else "FALSE"
        if kind == "d":
            return stored[:10]
        if kind == "n" and cell.get("s") in self.dates:
            return (self.start + timedelta(days=int(float(stored)))).isoformat()
        return stored or None

    def rows(self, target: str) -> Iterator[tuple[int, list[str | None]]]:
        """(position from 1, cells) of a sheet's rows; references may be missing, then cells follow each other."""
        first = at = 0
        with self.book.open(target.lstrip("/") if target.startswith("/") else f"xl/{target}") as part:
            for _, node in ET.iterparse(part, events=("end",)):
                if node.tag != f"{_MAIN}row":
                    continue
                at = int(node.get("r", at + 1))
                first = first or at
                cells: list[str | None] = []
                for cell in node.iterfind(f"{_MAIN}c"):
                    column = column_index(cell.get("r")) if cell.get("r") else len(cells)
                    cells += [None] * (column - len(cells)) + [self.value(cell)]
                yield at - first + 1, cells
                node.clear()


def decode_workbook(name: str, content: bytes | None) -> Iterator[tuple]:
    """Rows of one workbook in ``ROW_SCHEMA``; a sheet without rows gives one row without cells."""
    try:
        book = Workbook(content or b"")
    except Exception as err:
        yield name, None, None, None, None, f"unreadable workbook: {type(err).__name__}: {err}"
        return
    for index, (sheet, target) in enumerate(book.sheets, 1):
        found = 0
        try:
            for found, cells in book.rows(target):
                yield name, index, sheet, found, cells, None
            if not found:
                yield name, index, sheet, None, None, None
        except Exception as err:
            yield name, index, sheet, None, None, f"unreadable sheet: {type(err).__name__}: {err}"


def sheet_rows(workbooks: DataFrame) -> DataFrame:
    """The rows of every sheet of a table of workbooks (file_name, content)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in ROW_SCHEMA.split(", ")]
        rows: list[tuple] = []
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                for row in decode_workbook(name, content):
                    rows.append(row)
                    if len(rows) == _BATCH_ROWS:
                        yield pd.DataFrame(rows, columns=names).astype({"sheet_index": "Int32", "sheet_row": "Int32"})
                        rows = []
        yield pd.DataFrame(rows, columns=names).astype({"sheet_index": "Int32", "sheet_row": "Int32"})

    return workbooks.select("file_name", "content").mapInPandas(run, ROW_SCHEMA)


def workbook_files(spark: SparkSession, folder: str, pattern: str = "*.xls*") -> DataFrame:
    """The workbook files of a folder as a table (file_name, content)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.selectExpr("path AS file_name", "content")
