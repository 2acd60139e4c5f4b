"""Scanning uploaded result files into sheet grids.

A stored file is either an Office Open XML workbook or comma-separated text in
the Windows Turkish code page (windows-1254).  The format is chosen by content,
never by name: a file that opens as a workbook is read from its first
worksheet, anything else is decoded as text.

Output grain: one row per physical row of a file, ``row_no`` counted from 0,
with ``cells`` holding as many text cells as the header row (row 2) has fields.
Empty fields and the usual missing-value tokens become null.  A file that
cannot be read either way, or has fewer than three rows, gives a single row
with ``failed`` true.

Text files are decoded and framed entirely on the JVM: the bytes are decoded as
ISO-8859-1 and the characters where windows-1254 differs are translated, then
records are cut with a regular expression that keeps quoted line breaks inside
their field.  Only workbooks cross into Python, where the zip container and its
XML are decoded inside the task that holds the file (Arrow-batched).
"""

from __future__ import annotations

import gc
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examlens.sources.workbook import ZIP_MAGIC, NotAWorkbook, read_first_sheet

# Field texts read as missing, as spreadsheet exports write them.
NULL_TOKENS = ["", "NA", "N/A", "NaN", "null", "NULL", "None", "#N/A"]

# A field is quoted only if a quote is its first character; commas, line breaks and
# doubled quotes may follow, and text after the closing quote still belongs to it.
# A quote that is never closed runs to the end of the file.
_QUOTED = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_QUOTED}(?:"[^,\r\n]*+|\z)|[^",\r\n][^,\r\n]*+|)'
RECORD_PATTERN = rf'(?!\z)({_FIELD}(?:,{_FIELD})*+)(?:\r\n|\n|\r|\z)'

# One field of a record, matched after a leading comma so that every match is
# non-empty (the record is prefixed with one comma).
FIELD_PATTERN = rf',({_FIELD})'
CLOSED_FIELD = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'
UNCLOSED_FIELD = rf'^{_QUOTED}\z'

SCAN_COLUMNS = ["path", "row_no", "format", "width", "cells", "failed", "error"]

# Physical row (from 0) of the header; its field count is the sheet's width.
HEADER_ROW = 2

_GRID = T.StructType(
    [
        T.StructField("opened", T.BooleanType()),
        T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)


def _cp1254_tables() -> tuple[str, str, str]:
    """Characters where windows-1254 and ISO-8859-1 differ, derived from Python's codec.

    Returns (from_chars, to_chars, undefined_chars): ISO-8859-1 decodes byte b to
    chr(b); windows-1254 maps some of those bytes to other characters and leaves a
    few undefined.
    """
    src, dst, undefined = [], [], []
    for b in range(0x80, 0x100):
        try:
            ch = bytes([b]).decode("cp1254")
        except UnicodeDecodeError:
            undefined.append(chr(b))
            continue
        if ch != chr(b):
            src.append(chr(b))
            dst.append(ch)
    return "".join(src), "".join(dst), "".join(undefined)


_CP1254_FROM, _CP1254_TO, _CP1254_UNDEFINED = _cp1254_tables()


def _undefined_class() -> str:
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in _CP1254_UNDEFINED) + "]"


# Files that one task decodes, about.
FILES_PER_TASK = 100

# Workbooks whose decoded cells a Python worker holds at once.
DECODED_AT_ONCE = 16


@F.pandas_udf(_GRID)
def _decode_workbooks(contents: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Decode each workbook's first sheet; null content (text files) passes as null.

    Decoded sheets take far more memory than their files, so they leave a few at a time.
    """
    for content in contents:
        opened, grids = [], []
        for blob in content:
            grid, opens = None, None if blob is None else True
            if blob is not None:
                # A parsed sheet has no reference cycles, and looking for some takes a quarter of the time.
                gc.disable()
                try:
                    grid = read_first_sheet(bytes(blob))
                except NotAWorkbook:
                    opens = False
                finally:
                    gc.enable()
            opened.append(opens)
            grids.append(grid)
            if sum(g is not None for g in grids) == DECODED_AT_ONCE:
                yield pd.DataFrame({"opened": opened, "rows": grids})
                opened, grids = [], []
        if opened:
            yield pd.DataFrame({"opened": opened, "rows": grids})


def _unquote(field: Column) -> Column:
    inner = F.replace(F.regexp_extract(field, CLOSED_FIELD, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, CLOSED_FIELD, 2))).otherwise(field)


def _cut(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def _with_text_grid(files: DataFrame) -> DataFrame:
    """`files` with `_text`, comma-separated windows-1254 text, as `_grid` and `_error`, null for a readable file.

    Each step is a column of its own, so that it runs once.  Text without a
    quote is cut at its line breaks and commas; only the rest needs the patterns.
    """
    text, records = F.col("_text"), F.col("_records")
    lines = F.when(~text.contains('"'), F.split(text, "\r\n|\n|\r"))
    files = files.withColumn("_lines", lines)
    whole = F.when(F.element_at("_lines", -1) == "", F.slice("_lines", 1, F.size("_lines") - 1)).otherwise(F.col("_lines"))
    files = files.withColumn("_records", F.when(F.col("_lines").isNotNull(), whole).otherwise(F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)))
    last = F.try_element_at(_cut(F.try_element_at(records, F.lit(-1))), F.lit(-1))
    unclosed = F.when(F.col("_lines").isNull(), last.rlike(UNCLOSED_FIELD))
    error = F.when(F.col("_undefined"), F.lit("bytes undefined in windows-1254")).when(unclosed, F.lit("a quote is never closed"))
    cells = lambda r: F.when(r == "", F.array().cast("array<string>")).when(r.contains('"'), F.transform(_cut(r), _unquote)).otherwise(F.split(r, ","))
    return files.withColumn("_error", error).withColumn("_grid", F.when(F.col("_error").isNull(), F.transform(records, cells)))


def fit_cells(row: Column, width: Column) -> Column:
    """Pad or cut a row to `width` cells and turn missing-value tokens into null."""
    padded = F.slice(F.concat(row, F.array_repeat(F.lit(None).cast("string"), width)), 1, width)
    return F.transform(padded, lambda c: F.when(~c.isin(*NULL_TOKENS), c))


def scan_grids(sheet_files: DataFrame) -> DataFrame:
    """One row per file: (path, opened_workbook, format, failed, error, width, grid).

    `grid` is the file's rows as arrays of raw text cells; the exploded form is
    :func:`scan_sheets`.  Files are dealt to tasks before they are decoded, since
    a stored table may hold them all in one piece, which a single task reads.
    """
    files = sheet_files.select("path", "content").repartition(1 + sheet_files.count() // FILES_PER_TASK, "path")
    is_zip = F.substring("content", 1, 4) == F.lit(ZIP_MAGIC)
    files = files.withColumn("_wb", _decode_workbooks(F.when(is_zip, F.col("content"))))
    files = files.select("path", F.coalesce("_wb.opened", F.lit(False)).alias("_opened"), F.col("_wb.rows").alias("_rows"), "content")
    latin = F.when(~F.col("_opened"), F.decode("content", "ISO-8859-1"))
    files = files.select("path", "_opened", "_rows", latin.alias("_latin"))
    files = files.select("path", "_opened", "_rows", F.col("_latin").rlike(_undefined_class()).alias("_undefined"),
                         F.translate("_latin", _CP1254_FROM, _CP1254_TO).alias("_text"))
    opened = F.col("_opened")
    out = _with_text_grid(files).select(
        "path",
        opened.alias("opened_workbook"),
        F.when(opened, F.lit("workbook")).when(F.col("_error").isNull(), F.lit("text")).alias("_format"),
        F.when(opened, F.col("_rows")).otherwise(F.col("_grid")).alias("_grid"),
        F.col("_error").alias("_decode_error"),
    )
    short = F.coalesce(F.size("_grid"), F.lit(0)) < HEADER_ROW + 1
    failed = F.col("_grid").isNull() | short
    error = (
        F.when(F.col("_grid").isNull(), F.coalesce("_decode_error", F.lit("unreadable")))
        .when(short, F.lit("fewer than three rows"))
    )
    return out.select(
        "path",
        "opened_workbook",
        F.when(~failed, F.col("_format")).alias("format"),
        failed.alias("failed"),
        error.alias("error"),
        F.when(~failed, F.size(F.col("_grid")[HEADER_ROW])).cast("int").alias("width"),
        F.when(~failed, F.col("_grid")).alias("grid"),
    )


def explode_grids(grids: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Explode per-file grids to one row per physical row (one null row for a failed file)."""
    keep = keep or []
    rows = grids.select(
        *keep, "path", "format", "width", "failed", "error",
        F.posexplode_outer("grid").alias("row_no", "_row"),
    )
    return rows.select(
        *keep,
        "path",
        F.col("row_no").cast("int").alias("row_no"),
        "format",
        "width",
        F.when(F.col("_row").isNotNull(), fit_cells(F.col("_row"), F.col("width"))).alias("cells"),
        "failed",
        "error",
    )


def scan_sheets(sheet_files: DataFrame) -> DataFrame:
    """Every stored file as a sheet grid, picking workbook or text by content."""
    return explode_grids(scan_grids(sheet_files)).select(*SCAN_COLUMNS)


def scan_xlsx_sheets(sheet_files: DataFrame) -> DataFrame:
    """Rows of the files that open as workbooks (first worksheet)."""
    grids = scan_grids(sheet_files).where("opened_workbook")
    return explode_grids(grids).select(*SCAN_COLUMNS)


def scan_csv_sheets(sheet_files: DataFrame) -> DataFrame:
    """Rows of the files that do not open as workbooks, framed as windows-1254 text."""
    grids = scan_grids(sheet_files).where("NOT opened_workbook")
    return explode_grids(grids).select(*SCAN_COLUMNS)
