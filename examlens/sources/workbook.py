"""Decode the first worksheet of an Office Open XML workbook into rows of text.

Runs inside Spark tasks (see :func:`examlens.sources.sheets.scan_xlsx_sheets`);
it only uses the standard library, since no workbook package is assumed on the
executors.  Cell positions come from the cell references, so omitted cells and
rows become None.  Numbers are written as their shortest decimal text,
formulas as their cached value, shared and inline strings as their text.
"""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
from xml.etree import ElementTree as ET

ZIP_MAGIC = b"PK\x03\x04"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")


class NotAWorkbook(Exception):
    """The bytes do not open as a workbook with a first worksheet."""


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """Text of an <si> or <is> node: its own <t>, or the <t> of each rich-text run.

    Phonetic runs (<rPh>) are reading aids, not cell text, and are skipped.
    """
    parts = []
    for child in node:
        if child.tag == f"{_MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{_MAIN}r":
            t = child.find(f"{_MAIN}t")
            parts.append("" if t is None else (t.text or ""))
    return "".join(parts)


def number_text(raw: str) -> str | None:
    """Shortest decimal text of a stored number, without a trailing `.0`."""
    try:
        value = float(raw)
    except ValueError:
        return raw
    if math.isnan(value) or math.isinf(value):
        return None
    if value.is_integer() and abs(value) < 1e16:
        return str(int(value))
    return repr(value)


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    names = set(z.namelist())
    if "xl/workbook.xml" not in names:
        raise NotAWorkbook("no xl/workbook.xml")
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = book.find(f"{_MAIN}sheets")
    first = None if sheets is None else sheets.find(f"{_MAIN}sheet")
    if first is not None and "xl/_rels/workbook.xml.rels" in names:
        rid = first.get(f"{_REL}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{_PKG_REL}Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target", "")
                path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
                if path in names:
                    return path
    candidates = sorted(n for n in names if n.startswith("xl/worksheets/") and n.endswith(".xml"))
    if not candidates:
        raise NotAWorkbook("no worksheet")
    return candidates[0]


def read_first_sheet(content: bytes) -> list[list[str | None]]:
    """Rows of the first worksheet, each a list of cell texts (None when empty).

    Raises :class:`NotAWorkbook` when the bytes are not a readable workbook.
    """
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        sheet_path = _first_sheet_path(z)
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst.iter(f"{_MAIN}si")]
        return _sheet_rows(ET.fromstring(z.read(sheet_path)), shared)
    except NotAWorkbook:
        raise
    except Exception as exc:  # corrupt zip, truncated member, bad XML
        raise NotAWorkbook(f"{type(exc).__name__}: {exc}") from exc


_V = f"{_MAIN}v"
_IS = f"{_MAIN}is"
_ROW = f"{_MAIN}row"
_DIGITS = "0123456789"


def _cell_value(c, kind: str, shared: list[str]) -> str | None:
    if kind == "inlineStr":
        node = c.find(_IS)
        return _text_of(node) if node is not None else None
    raw = c.findtext(_V)
    if raw is None:
        return None
    if kind == "s":
        try:
            return shared[int(raw)]
        except (ValueError, IndexError):
            return None
    if kind in ("str", "e"):
        return raw
    if kind == "b":
        return "TRUE" if raw.strip() == "1" else "FALSE"
    if raw.isascii() and raw.isdigit():
        return str(int(raw))
    return number_text(raw)


def _sheet_rows(root, shared: list[str]) -> list[list[str | None]]:
    """Rows of a parsed worksheet, positioned by their cell references."""
    columns: dict[str, int] = {}
    rows: dict[int, dict[int, str | None]] = {}
    data = root.find(f"{_MAIN}sheetData")
    next_row = 0
    for row in [] if data is None else data.iter(_ROW):
        r_attr = row.get("r")
        r = int(r_attr) - 1 if r_attr and r_attr.isdigit() else next_row
        next_row = r + 1
        cells: dict[int, str | None] = {}
        next_col = 0
        for c in row:
            ref = c.get("r")
            if ref:
                letters = ref.rstrip(_DIGITS)
                col = columns.get(letters)
                if col is None:
                    col = _column_index(letters) if _CELL_REF.match(ref) else next_col
                    columns[letters] = col
            else:
                col = next_col
            next_col = col + 1
            cells[col] = _cell_value(c, c.get("t", "n"), shared)
        rows[r] = cells
    if not rows:
        return []
    out: list[list[str | None]] = []
    for r in range(max(rows) + 1):
        cells = rows.get(r, {})
        present = [k for k, val in cells.items() if val is not None and val != ""]
        width = max(present) + 1 if present else 0
        out.append([cells.get(k) for k in range(width)])
    return out
