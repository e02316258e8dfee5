"""Loading workbooks into typed tables, with every unreadable cell listed. Workbooks are made up for the test."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from xml.sax.saxutils import escape

from admitledger.plans import workbook_report as wr
from admitledger.sources.extracts import SCHEMAS, read_table

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows: list[list]) -> bytes:
    """A workbook of one sheet: text, numbers, dates as (serial,), '#...' as error cells and None as no cell."""
    lines = []
    for r, row in enumerate(rows, 1):
        cells = []
        for c, value in enumerate(row):
            ref = f'r="{chr(65 + c)}{r}"'
            if isinstance(value, tuple):
                cells.append(f'<c {ref} s="1"><v>{value[0]}</v></c>')
            elif isinstance(value, str) and value.startswith("#"):
                cells.append(f'<c {ref} t="e"><v>{value}</v></c>')
            elif isinstance(value, str):
                cells.append(f'<c {ref} t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>')
            elif value is not None:
                cells.append(f'<c {ref}><v>{value}</v></c>')
        lines.append(f'<row r="{r}">{"".join(cells)}</row>')
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{RELATIONS}"><sheets><sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="r1" Target="sheet.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {MAIN}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/sheet.xml", f'<worksheet {MAIN}><sheetData>{"".join(lines)}</sheetData></worksheet>')
    return out.getvalue()


def test_layouts_meet_in_one_table(spark, tmp_path):
    current = workbook([["ID", " program ", "APPLICATION__DATE", "FACULTY NAME", "id"],
                        [1, 4287, (45139,), "Arts", 99], [None], [2.5, " 1e3 ", "30/2/2024", "NA", 98], ["TBC", True and "#N/A", "5/6/2024", "Law", 97]])
    cohort = workbook([["Program_Code", "Application Date", "Registration_Code", "Agency Code (Banner)"], ["7", 45139, "EN", "AG1"],
                       ["  ", None, None, None], ["9.00000000000001", "2024-02-03", "EN", None]])
    ledger = workbook([["Student ID", "Original Transaction Value", "Fee Type(T)"], ["+3", "-12.5", "Tuition Fees"], [4, "1,000", None]])
    rows = [("a", "r1", "banner_file", "now.xlsx", current), ("b", "r1", "banner_file", "cohort.xlsx", cohort),
            ("c", "r1", "fee04_file", "fees.xlsx", ledger), ("d", "r1", "dynamics_file", "empty.xlsx", workbook([["Banner ID"]])),
            ("e", "r1", "other", "other.xlsx", b"no workbook")]
    uploads = spark.createDataFrame(rows, "upload_id string, request_id string, form_field string, file_name string, content binary")
    listed = {tuple(r) for r in wr.load_workbooks(uploads, str(tmp_path)).select(
        "upload_id", "sheet_row", "column_name", "kind", "value").collect()}
    assert listed == {
        ("a", 4, "id", "number", "2.5"), ("a", 4, "application_date", "text", "30/2/2024"), ("a", 5, "id", "text", "TBC"),
        ("a", 5, "program", "error", None), ("b", 2, "application_date", "number", "45139"),
        ("b", 4, "program", "text", "9.00000000000001"), ("c", 3, "original_transaction_value", "text", "1,000")}
    apps = spark.read.parquet(f"{tmp_path}/applications.parquet")
    assert [(f.name, f.dataType) for f in apps.schema] == [(f.name, f.dataType) for f in SCHEMAS["applications"]]
    found = {(r.source_file, r.source_row): (r.id, r.program, r.application_date, r.faculty_name, r.agency_code) for r in apps.collect()}
    day = dt.datetime(2023, 8, 1)
    assert found == {
        ("now.xlsx", 2): (1, 4287, day, "Arts", None), ("now.xlsx", 3): (None,) * 5, ("now.xlsx", 4): (None, 1000, None, None, None),
        ("now.xlsx", 5): (None, None, dt.datetime(2024, 5, 6), "Law", None), ("cohort.xlsx", 2): (None, 7, None, None, "AG1"),
        ("cohort.xlsx", 3): (None,) * 5, ("cohort.xlsx", 4): (None, None, dt.datetime(2024, 2, 3), None, None)}
    assert spark.read.parquet(f"{tmp_path}/agent_links.parquet").count() == 0
