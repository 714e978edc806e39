"""Workbooks made by hand: date and error cells, missing references, line breaks, damaged files."""

import datetime
import io
import zipfile

import pytest

from salesframe.plans import csvfolders, workbooks
from salesframe.sources.workbooks import decode_workbook

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def text(value, ref=""):
    return f'<c{ref} t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'


def book(sheets):
    """The bytes of a workbook with the given sheets (name to rows of cell XML); style 1 is a date."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        names = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="r{i}"/>' for i, n in enumerate(sheets, 1))
        z.writestr("xl/workbook.xml", f'<workbook {NS} xmlns:r="{REL}"><sheets>{names}</sheets></workbook>')
        targets = "".join(f'<Relationship Id="r{i}" Target="worksheets/s{i}.xml"/>' for i in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{targets}</Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {NS}><numFmts><numFmt numFmtId="170" formatCode="dd/mm/yyyy"/></numFmts>'
                                    '<cellXfs><xf numFmtId="0"/><xf numFmtId="170"/></cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}><si><t>Yes</t></si></sst>")
        for i, rows in enumerate(sheets.values(), 1):
            data = "".join(f"<row>{''.join(r)}</row>" for r in rows)
            z.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {NS}><sheetData>{data}</sheetData></worksheet>")
    return out.getvalue()


HEADER = [text("Row ID"), text("Order Date"), text("Product Name"), text("Sales"), text("Sales")]
GOOD = [HEADER, ['<c><v>7</v></c>', '<c s="1"><v>45033</v></c>', text("two\nlines, \"q\" "), '<c t="e"><v>#N/A</v></c>', "<c><v>1.5</v></c>"],
        ['<c r="A9"><v>8.0</v></c>', '<c r="D9"><v>2.5</v></c>']]


@pytest.fixture()
def store(spark, workdir):
    files = [
        ("a.xlsx", book({"Orders ": GOOD, "Notes": [], "Returns": [[text("Returned")], ['<c t="s"><v>0</v></c>']]})),
        ("b.xlsx", book({"ORDERS": [HEADER, ["<c><v>1</v></c>", "<c><v>45033</v></c>"], ["<c><v>2</v></c>", text("TBD")]]})),
        ("c.xlsx", book({"Orders": GOOD})[:300]), ("d.xlsx", None),
    ]
    spark.createDataFrame(files, "file_name string, content binary").write.parquet(f"{workdir}/workbooks.parquet")
    spark.createDataFrame([("orders", "order_date", "DATE")], "table_name string, column_name string, type_name string") \
        .write.parquet(f"{workdir}/type_overrides.parquet")
    return workdir


def test_rows_keep_their_cells_in_place():
    rows = [r[3:5] for r in decode_workbook("a", book({"Orders": GOOD}))]
    assert rows[1] == (2, ["7", "2023-04-17", "two\nlines, \"q\" ", None, "1.5"])
    assert rows[2] == (3, ["8.0", None, None, "2.5"])


def test_orders_load_with_dates_and_error_cells(spark, store):
    found = sorted(workbooks.workbook_orders_load(spark, store).collect(), key=lambda r: r.sheet_row)
    assert [(r.file_name, r.sheet_row, r.row_id, r.order_date, r.product_name, r.sales) for r in found] == [
        ("a.xlsx", 2, 7, datetime.date(2023, 4, 17), "two\nlines, \"q\" ", None), ("a.xlsx", 3, 8, None, None, 2.5)]


def test_damaged_sheets_load_no_row(spark, store, workdir):
    damaged = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(book({"Orders": [HEADER, *GOOD[2:] * 3]}))) as whole, zipfile.ZipFile(damaged, "w") as z:
        for name in whole.namelist():  # the sheet's XML breaks off after its second row
            content = whole.read(name)
            z.writestr(name, content[: content.rindex(b"<row>")] if "sheets/" in name else content)
    spark.createDataFrame([("z.xlsx", damaged.getvalue())], "file_name string, content binary").write.mode("append").parquet(f"{store}/workbooks.parquet")
    assert {r.file_name for r in workbooks.workbook_orders_load(spark, store).collect()} == {"a.xlsx"}
    assert ("z.xlsx", "Orders", "unreadable") in {tuple(r)[:3] for r in workbooks.workbook_load_failures(spark, store).collect()}


def test_failures_have_their_reason(spark, store):
    assert {tuple(r) for r in workbooks.workbook_load_failures(spark, store).collect()} == {
        ("a.xlsx", "Notes", "empty", None, None), ("b.xlsx", "ORDERS", "bad_value", "order_date", 2),
        ("c.xlsx", None, "unreadable", None, None), ("d.xlsx", None, "unreadable", None, None)}


def test_ingest_keeps_line_breaks_and_reports_reasons(spark, store, workdir):
    report = {(r.file_name, r.table_name): (r.status, r.rows_loaded, r.error)
              for r in workbooks.workbook_ingest(spark, store, f"{workdir}/out").collect()}
    assert report[("a.xlsx", "orders")] == ("loaded", 2, None)
    assert report[("b.xlsx", "orders")] == ("failed", None, "order_date is not DATE")
    assert report[("a.xlsx", "notes")][2] == "empty" and report[("c.xlsx", None)][2] == "unreadable"
    stored = spark.read.parquet(f"{workdir}/out/orders").orderBy("_row").collect()
    assert [r.product_name for r in stored] == ["two\nlines, \"q\" ", None]
    assert stored[0].order_date == datetime.date(2023, 4, 17) and stored[0].sales_1 == 1.5


def test_plain_csv_folder_loads(spark, tmp_path):
    # Made-up sheets in the shape of a cleaned export folder.
    (tmp_path / "people.csv").write_text("regional_manager,region\nAnn,West\nBo,East\n")
    (tmp_path / "notes.txt").write_text("not a table\n")
    none = spark.createDataFrame([], "table_name string, column_name string, type_name string")
    report = csvfolders.load_csv_folder(spark, str(tmp_path), str(tmp_path / "tables"), none).collect()
    assert [(r.table_name, r.status, r.rows_loaded) for r in report] == [("people", "loaded", 2)]
