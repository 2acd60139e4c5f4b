"""Sheet scanning: framing, decoding, null tokens, workbooks, failures."""

import csv
import io

import pandas as pd
import pyarrow.parquet as pq
import pytest

from examlens.sources import scan_csv_sheets, scan_sheets, scan_xlsx_sheets, sheets
from examlens.sources.tables import read_table
from examlens.sources.workbook import NotAWorkbook, read_first_sheet
from tests.brute import NULLS
from tests.sheets import to_xlsx


def scan_bytes(spark, files):
    df = spark.createDataFrame(list(files.items()), "path string, content binary")
    return {(r.path, r.row_no): r for r in scan_sheets(df).collect()}


def test_quotes_line_breaks_and_code_page(spark):
    text = ('t\r\ns\r\nA,"B,C",D\r\n\r\n"x\ny",ĞİŞğış,"q""z"\r\n,NA,  \r\n').encode("cp1254")
    got = scan_bytes(spark, {"f.csv": text})
    assert got[("f.csv", 2)].width == 3 and got[("f.csv", 2)].cells == ["A", "B,C", "D"]
    assert got[("f.csv", 3)].cells == [None, None, None]
    assert got[("f.csv", 4)].cells == ["x\ny", "ĞİŞğış", 'q"z']
    assert got[("f.csv", 5)].cells == [None, None, "  "]
    assert len(got) == 6 and got[("f.csv", 0)].format == "text"


def test_lf_endings_and_short_rows(spark):
    text = "a\nb\nh1,h2,h3,h4\n1,2\n1,2,3,4,5\n".encode("cp1254")
    got = scan_bytes(spark, {"g.csv": text})
    assert got[("g.csv", 3)].cells == ["1", "2", None, None]
    assert got[("g.csv", 4)].cells == ["1", "2", "3", "4"]


def test_failures(spark):
    undefined = "a\nb\nc\n".encode("cp1254") + b"\x81\n"
    got = scan_bytes(spark, {"empty.csv": b"", "short.csv": b"a\nb\n", "bad.csv": undefined})
    for p in ("empty.csv", "short.csv", "bad.csv"):
        r = got[(p, None)]
        assert r.failed and r.row_no is None and r.format is None and r.cells is None and r.error


def test_workbook_cells(spark):
    rows = [["Title"], [], ["no", "name", "x", "y"], [1, "Ali", 2.5, ("A4+1", 3)], ["", "", "", "NA"]]
    wb = to_xlsx(rows)
    inline = to_xlsx(rows, inline_strings=True)
    got = scan_bytes(spark, {"w.xlsx": wb, "i.csv": inline})
    for p in ("w.xlsx", "i.csv"):
        assert got[(p, 0)].format == "workbook" and got[(p, 0)].width == 4
        assert got[(p, 1)].cells == [None] * 4
        assert got[(p, 3)].cells == ["1", "Ali", "2.5", "3"]
        assert got[(p, 4)].cells == [None] * 4


def test_decoded_workbooks_leave_a_few_at_a_time():
    book = to_xlsx([["a"], ["b"], ["c"]])
    contents = pd.Series([None, book[:40]] + [book] * 50)
    parts = list(sheets._decode_workbooks.func(iter([contents, contents[:1]])))
    assert max(part["rows"].notna().sum() for part in parts) <= sheets.DECODED_AT_ONCE
    opened = [o for part in parts for o in part["opened"]]
    assert opened == [None, False] + [True] * 50 + [None]


def test_truncated_workbook_falls_back_to_text(spark):
    wb = to_xlsx([["a"], ["b"], ["c"]])
    df = spark.createDataFrame([("t.xlsx", wb[:40])], "path string, content binary")
    assert scan_xlsx_sheets(df).count() == 0
    assert scan_csv_sheets(df).count() >= 1


def brute_scan(data_dir):
    out = {}
    for r in pq.read_table(f"{data_dir}/sheet_files.parquet").to_pylist():
        c, grid, fmt = r["content"], None, None
        if c[:4] == b"PK\x03\x04":
            try:
                grid, fmt = read_first_sheet(c), "workbook"
            except NotAWorkbook:
                pass
        if grid is None:
            try:
                grid, fmt = list(csv.reader(io.StringIO(c.decode("cp1254"), newline=""))), "text"
            except UnicodeDecodeError:
                pass
        if grid is None or len(grid) < 3:
            out[(r["path"], None)] = (None, None, None, True)
            continue
        w = len(grid[2])
        for i, row in enumerate(grid):
            cells = [None if x is None or x in NULLS else x for x in (list(row) + [None] * w)[:w]]
            out[(r["path"], i)] = (fmt, w, cells, False)
    return out


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_scan_matches_standard_library_reader(spark, name):
    from tests.conftest import data_dir
    d = data_dir(name)
    got = {(r.path, r.row_no): (r.format, r.width, r.cells, r.failed)
           for r in scan_sheets(read_table(spark, d, "sheet_files")).collect()}
    assert got == brute_scan(d)


def regex_sheet(content):
    """A second, regex-based reading of a workbook's first sheet (cell texts by reference)."""
    import html
    import re
    import zipfile

    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = z.read("xl/sharedStrings.xml").decode()
        shared = [html.unescape("".join(re.findall(r"<t[^>]*>(.*?)</t>", si, re.S)))
                  for si in re.findall(r"<si>(.*?)</si>", sst, re.S)]
    xml = z.read("xl/worksheets/sheet1.xml").decode()
    cells = {}
    for ref, attrs, body in re.findall(r'<c r="([A-Z]+\d+)"([^>]*)>(.*?)</c>', xml, re.S):
        kind = re.search(r't="(\w+)"', attrs)
        kind = kind.group(1) if kind else "n"
        v = re.search(r"<v>(.*?)</v>", body, re.S)
        if kind == "s":
            val = shared[int(v.group(1))]
        elif kind == "inlineStr":
            val = html.unescape("".join(re.findall(r"<t[^>]*>(.*?)</t>", body, re.S)))
        else:
            x = float(v.group(1))
            val = str(int(x)) if x.is_integer() else repr(x)
        m = re.match(r"([A-Z]+)(\d+)", ref)
        col = 0
        for ch in m.group(1):
            col = col * 26 + ord(ch) - 64
        cells[(int(m.group(2)) - 1, col - 1)] = val
    return cells


def test_workbook_reader_agrees_with_regex_reading(odd_dir):
    for r in pq.read_table(f"{odd_dir}/sheet_files.parquet").to_pylist():
        if r["content"][:4] != b"PK\x03\x04":
            continue
        rows = read_first_sheet(r["content"])
        got = {(i, j): v for i, row in enumerate(rows) for j, v in enumerate(row) if v not in (None, "")}
        want = {k: v for k, v in regex_sheet(r["content"]).items() if v != ""}
        assert got == want, r["path"]


def test_rich_and_phonetic_strings():
    import zipfile
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    sst = (f'<sst {ns}><si><r><t>Ali </t></r><r><t>Kaya</t></r></si>'
           f'<si><t>Ece</t><rPh sb="0" eb="1"><t>e</t></rPh></si></sst>')
    sheet = (f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
             f'</row></sheetData></worksheet>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns}><sheets><sheet name="S" sheetId="1"/></sheets></workbook>')
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", sst)
    assert read_first_sheet(buf.getvalue()) == [["Ali Kaya", "Ece"]]
