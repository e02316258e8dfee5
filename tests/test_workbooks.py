"""Workbook reading against a workbook written by hand as XML."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def hand_written_workbook() -> bytes:
    """Two sheets; the first is listed second in the archive to check workbook order."""
    workbook = (f'<workbook {NS} {RNS}><sheets><sheet name="Data" sheetId="1" r:id="rId7"/>'
                f'<sheet name="Other" sheetId="2" r:id="rId1"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId7" Type="worksheet" Target="/xl/worksheets/data.xml"/>'
            '</Relationships>')
    styles = (f'<styleSheet {NS}><numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/>'
              '</numFmts><cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/>'
              '</cellXfs></styleSheet>')
    shared = (f'<sst {NS}><si><t>ID</t></si><si><t>APPLICATION DATE</t></si><si><t>Name</t></si>'
              '<si><r><t>Ri</t></r><r><t>ch</t></r></si><si><t>007</t></si><si><t>NA</t></si></sst>')
    data = (f'<worksheet {NS}><sheetData>'
            '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
            '<c r="C1" t="s"><v>2</v></c><c r="E1" t="s"><v>2</v></c><c r="F1" t="s"><v>2</v></c></row>'
            '<row r="2"><c r="A2"><v>12</v></c><c r="B2" s="1"><v>45139</v></c>'
            '<c r="C2" t="s"><v>3</v></c><c r="D2" t="inlineStr"><is><t>inline</t></is></c>'
            '<c r="G2"><v>2.5</v></c></row>'
            '<row r="4"><c r="A4" t="s"><v>4</v></c><c r="B4" s="2"><v>45139.604166666664</v></c>'
            '<c r="C4" t="e"><v>#N/A</v></c><c r="E4" t="b"><v>1</v></c><c r="F4" t="s"><v>5</v></c></row>'
            '<row r="5"><c r="A5"/><c r="B5" t="str"><v>3/4/2024</v></c></row>'
            '<row r="6"></row>'
            '</sheetData></worksheet>')
    other = f'<worksheet {NS}><sheetData><row r="1"><c r="A1"><v>1</v></c></row></sheetData></worksheet>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/styles.xml", styles)
        z.writestr("xl/sharedStrings.xml", shared)
        z.writestr("xl/worksheets/sheet1.xml", other)
        z.writestr("xl/worksheets/data.xml", data)
    return buf.getvalue()


@pytest.fixture()
def uploads(spark):
    content = hand_written_workbook()
    return spark.createDataFrame(
        [("u1", "r1", "banner_file", "r1/banner.xlsx", dt.datetime(2024, 1, 1), content)],
        "upload_id string, request_id string, form_field string, file_name string, "
        "uploaded_at timestamp_ntz, content binary")


def test_text_dates(spark):
    from admitledger.functions.coerce import parse_text_timestamp
    values = ["2024-03-04", "2024-3-4 5:06:07", " 3/4/2024 ", "03/04/2024", "2024-02-30", "TBC", None,
              "2024-03-04T05:06:07"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_text_timestamp("v")).collect()]
    assert got == [dt.datetime(2024, 3, 4), dt.datetime(2024, 3, 4, 5, 6, 7), dt.datetime(2024, 3, 4),
                   dt.datetime(2024, 3, 4), None, None, None, None]
