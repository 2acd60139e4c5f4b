"""Builders of result files and input tables for tests.

All names, numbers and scores here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from examlens import layouts as L


def sheet_rows(grade: int, students: list[list]) -> list[list]:
    """Five framing rows (title, school, header, counts, key) followed by the student rows."""
    width = L.grade_width(grade)
    header = L.grade_headers(grade)

    def pad(r):
        return (list(r) + [""] * width)[:width]

    return [pad(["2025-2026 DENEME SINAVI"]), pad(["Okul - Sonuç Listesi"]), header,
            pad(["", "Soru Sayısı", "", "20"]), pad(["", "Cevap Anahtarı", "", "ABCD"])] + [pad(r) for r in students]


def to_csv(rows: list[list], newline: str = "\r\n", encoding: str = "cp1254") -> bytes:
    def cell(v):
        s = "" if v is None else str(v)
        if any(ch in s for ch in ',"\r\n'):
            s = '"' + s.replace('"', '""') + '"'
        return s
    return newline.join(",".join(cell(v) for v in r) for r in rows).encode(encoding) + newline.encode()


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def to_xlsx(rows: list[list], inline_strings: bool = False) -> bytes:
    """A minimal workbook: shared (or inline) strings, numbers as numbers, blanks omitted."""
    shared: list[str] = []
    xml_rows = []
    for r, row in enumerate(rows):
        cells = []
        for c, v in enumerate(row):
            if v is None or v == "":
                continue
            ref = f"{_col(c)}{r + 1}"
            if isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            elif isinstance(v, tuple):  # (formula, cached value)
                cells.append(f'<c r="{ref}"><f>{escape(v[0])}</f><v>{v[1]}</v></c>')
            elif inline_strings:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
            else:
                shared.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
        if cells:
            xml_rows.append(f'<row r="{r + 1}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheet = f'<?xml version="1.0" encoding="UTF-8"?><worksheet {ns}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
    return buf.getvalue()


def write_tables(folder: str, files: dict[str, bytes], uploads: list[dict]) -> str:
    """Write sheet_files, uploads and schools Parquet tables into `folder`."""
    os.makedirs(folder, exist_ok=True)
    t0 = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    pq.write_table(pa.table({
        "path": pa.array(files, pa.string()), "modification_time": pa.array([t0] * len(files), pa.timestamp("us", tz="UTC")),
        "length": pa.array(map(len, files.values()), pa.int64()), "content": pa.array(files.values(), pa.binary()),
        "school_code": pa.array(["K100000"] * len(files), pa.string()),
    }), os.path.join(folder, "sheet_files.parquet"))
    cols = ["upload_id", "load_id", "school_id", "grade", "file_pos", "source_file", "exam_label", "loaded_at",
            "replaces_load_id"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string(),
             pa.timestamp("us", tz="UTC"), pa.int64()]
    data = {c: [u.get(c, t0 if c == "loaded_at" else None) for u in uploads] for c in cols}
    pq.write_table(pa.table({c: pa.array(data[c], type=t) for c, t in zip(cols, types)}),
                   os.path.join(folder, "uploads.parquet"))
    pq.write_table(pa.table({"school_id": [100000], "school_code": ["K100000"], "school_name": ["Test Okulu"],
                             "district": [None], "province": ["Test"]}), os.path.join(folder, "schools.parquet"))
    return folder


def golden_rows():
    """Two grade-2 exams: (exam 1 rows, exam 2 rows).  Cells: no, name, class, then
    TÜRKÇE c/w/n, MATEMATİK c/w/n, HAYAT c/w/n, İNGİLİZCE c/w/n, TOPLAM c/w/n."""
    def r(no, name, cls, t, m, tot):
        return [no, name, cls, t[0], t[1], "", m[0], m[1], "", "", "", "", "", "", "", tot[0], tot[1], ""]
    exam1 = [
        r(101, "Ali Kaya", "2-A", (10, 2), (8, 4), (18, 6)),
        r(102, "Ayşe Demir", "2-A", (12, 1), (10, 2), (22, 3)),
        r("", " can öz ", "2-B", (6, 6), (5, 5), (11, 11)),
        r(101, "Ali Kaya", "2-A", (15, 0), (15, 0), (30, 0)),
        r(104, "Ece Tan", "2-B", (11, 3), (11, 1), (22, 4)),
        r(105, "", "2-B", (9, 1), (9, 1), (18, 2)),
        r(106, "Efe Su", "2A", (7, 7), (7, 7), (14, 14)),
        r(107, "Naz Ak", "2-B", (9, 2), ("G", "G"), (9, 2)),
        r("", "Genel Ortalama", "", (9.5, 3), (8.5, 3), (18, 6)),
    ]
    exam2 = [
        r(101, "Ali KAYA", "2-B", (13, 1), (11, 2), (24, 3)),
        r(102, "Ayşe Demir", "2-A", (10, 3), (9, 3), (19, 6)),
        r(0, "Can Öz", "2-B", (8, 4), (7, 3), (15, 7)),
        r(104, "Ece Tan", "2-B", (12, 2), (10, 2), (22, 4)),
        r(108, "Ömer Er", "2-A", (5, 5), (4, 6), (9, 11)),
    ]
    return exam1, exam2


def golden_dir(folder: str) -> str:
    """The golden two-exam load: exam 1 as windows-1254 text, exam 2 as a workbook."""
    exam1, exam2 = golden_rows()
    base = "exams/school_code=K100000/grade=2/load_1"
    files = {f"{base}/01_a.csv": to_csv(sheet_rows(2, exam1)), f"{base}/02_b.xlsx": to_xlsx(sheet_rows(2, exam2))}
    uploads = [
        dict(upload_id=1, load_id=1, school_id=100000, grade=2, file_pos=1, source_file=f"{base}/01_a.csv",
             exam_label="1. Sınav"),
        dict(upload_id=2, load_id=1, school_id=100000, grade=2, file_pos=2, source_file=f"{base}/02_b.xlsx",
             exam_label="2. Sınav"),
    ]
    return write_tables(folder, files, uploads)
