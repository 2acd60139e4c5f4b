"""Plain-Python restatement of the load rules, used as the oracle in tests.

It reads the same Parquet tables with pyarrow, decodes files with the
standard library (csv, zipfile), and applies the cleaning rules row by row.
It is deliberately simple and slow; it only runs on small test folders.
"""

from __future__ import annotations

import csv
import io
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

from examlens import layouts as L
from examlens.sources.workbook import NotAWorkbook, read_first_sheet

NULLS = {"", "NA", "N/A", "NaN", "null", "NULL", "None", "#N/A"}
NUM = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$", re.ASCII)
WS = re.compile(r"^\s+|\s+$", re.UNICODE)


def num(x):
    if x is None or not NUM.match(x):
        return None
    return float(x.strip())


def trunc(x):
    v = num(x)
    return 0 if v is None else int(v)


def norm(name):
    return WS.sub("", name).upper()


def grid_of(content):
    if content[:4] == b"PK\x03\x04":
        try:
            return "workbook", read_first_sheet(content)
        except NotAWorkbook:
            pass
    try:
        text = content.decode("cp1254")
    except UnicodeDecodeError:
        return None, None
    return "text", list(csv.reader(io.StringIO(text, newline="")))


def fit(row, w):
    cells = (list(row) + [None] * w)[:w]
    return [None if c is None or c in NULLS else c for c in cells]


def load(data_dir):
    uploads = pq.read_table(f"{data_dir}/uploads.parquet").to_pylist()
    files = {r["path"]: r["content"] for r in pq.read_table(f"{data_dir}/sheet_files.parquet").to_pylist()}
    seen, listed = set(), {}
    for u in sorted(uploads, key=lambda r: (r["file_pos"], r["upload_id"])):
        if u["upload_id"] in seen:
            continue
        seen.add(u["upload_id"])
        listed.setdefault((u["load_id"], u["source_file"]), u)
    facts, strict, status = [], [], {}
    for (load_id, src), u in sorted(listed.items()):
        seq = int(re.match(r"\s*(\d+)", u["exam_label"]).group(1))
        base = dict(load_id=load_id, school_id=u["school_id"], exam_seq=seq, exam_label=u["exam_label"], source_file=src)
        st = dict(load_id=load_id, source_file=src, exam_seq=seq, width=None, data_rows=None, fact_rows=0)
        status[(load_id, src)] = st
        if src not in files:
            st["status"] = "missing"; continue
        if u["grade"] not in L.GRADE_SUBJECTS:
            st["status"] = "bad_grade"; continue
        fmt, grid = grid_of(files[src])
        if grid is None or len(grid) < 3:
            st["status"] = "unreadable"; continue
        width = len(grid[2])
        st["width"], st["data_rows"] = width, max(len(grid) - 5, 0)
        if width != L.grade_width(u["grade"]):
            st["status"] = "wrong_width"; continue
        pos = L.position_map(u["grade"])
        rows = []
        for i, raw in enumerate(grid[5:], start=5):
            cells = fit(raw, width)
            b = {name: cells[p] for name, p in pos.items()}
            b["row_no"] = i
            rows.append(b)

        def subjects(b):
            out = []
            for subject in L.GRADE_SUBJECTS[u["grade"]]:
                slug = L.SUBJECT_SLUGS[subject]
                vals = [num(b[f"{slug}_{m}"]) for m in L.MEASURE_NAMES]
                if any(v is not None for v in vals):
                    out.append((subject, *vals))
            return out

        # lenient
        keyed, first = [], set()
        for b in rows:
            if b["student_name"] is None:
                continue
            no = trunc(b["no_text"])
            key = str(no) if no > 0 else norm(b["student_name"])
            if key in first:
                continue
            first.add(key)
            keyed.append((b, no, key, subjects(b)))
        bad = any(s and b["class_label"] is not None and b["class_label"].count("-") >= 2 for b, _, _, s in keyed)
        n = 0
        for b, no, key, subs in keyed if not bad else []:
            cl = b["class_label"]
            if cl is None or "-" not in cl:
                continue
            parts = cl.split("-")
            for subject, c, w, nt in subs:
                facts.append(dict(base, student_key=key, student_no=no, student_name=b["student_name"], class_label=cl,
                                  grade=parts[0], section=parts[1], subject=subject, correct=c, wrong=w, net=nt))
                n += 1
        st["status"] = "bad_class" if bad else "loaded" if n else "empty"
        st["fact_rows"] = n
        # strict
        groups = defaultdict(list)
        for b in rows:
            if num(b["no_text"]) is None or b["student_name"] is None or b["class_label"] is None:
                continue
            for subject in L.GRADE_SUBJECTS[u["grade"]]:
                slug = L.SUBJECT_SLUGS[subject]
                vals = [num(b[f"{slug}_{m}"]) for m in L.MEASURE_NAMES]
                groups[(trunc(b["no_text"]), b["student_name"], b["class_label"], subject)].append(vals)
        merged = []
        for (no, name, cl, subject), vals in groups.items():
            means = []
            for k in range(3):
                xs = [v[k] for v in vals if v[k] is not None]
                means.append(sum(xs) / len(xs) if xs else None)
            if any(m is not None for m in means):
                merged.append((no, name, cl, subject, means))
        if any(cl.count("-") > 1 for _, _, cl, _, _ in merged):
            continue
        for no, name, cl, subject, means in merged:
            if "-" not in cl:
                continue
            parts = cl.split("-")
            grade, section = parts[0], parts[1]
            if num(grade) is None or means[0] is None or means[1] is None:
                continue
            strict.append(dict(base, student_key=str(no), student_no=no, student_name=name, class_label=cl,
                               grade=grade, section=section, subject=subject, correct=means[0], wrong=means[1],
                               net=means[2]))
    return facts, strict, list(status.values())


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
