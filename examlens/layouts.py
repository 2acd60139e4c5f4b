"""Grade layouts of the result sheets.

A sheet has three identity columns, then a correct / wrong / net triple for
each subject of the grade (the sender's TOPLAM total last), then six trailing
columns that are never analysed.  Columns bind by position only; header text
in the files varies and is ignored.
"""

from __future__ import annotations

# Identity column headers, in sheet order.
IDENTITY_HEADERS = ["Öğr.No", "Ad, Soyad", "Sınıf"]

# Subjects of each grade's sheet, in sheet order; TOPLAM is the sender's total.
GRADE_SUBJECTS = {
    2: ["TÜRKÇE", "MATEMATİK", "HAYAT BİLGİSİ", "İNGİLİZCE", "TOPLAM"],
    3: ["TÜRKÇE", "MATEMATİK", "HAYAT BİLGİSİ", "FEN", "İNGİLİZCE", "TOPLAM"],
    4: ["TÜRKÇE", "MATEMATİK", "FEN", "SOSYAL BİLGİLER", "Din K.ve A.B.", "İNGİLİZCE", "TOPLAM"],
}

# Header suffixes of a subject's three columns, in sheet order: correct, wrong, net.
MEASURE_HEADERS = ["DOĞRU", "YANLIŞ", "NET"]

# The six trailing headers (score and five ranks), never analysed.
TRAILING_HEADERS = ["LGS PUAN", "Sınıf derece", "Kurum", "İlçe", "İl", "Genel"]

# ASCII column names used for each subject once a sheet is bound.
SUBJECT_SLUGS = {
    "TÜRKÇE": "turkish",
    "MATEMATİK": "math",
    "HAYAT BİLGİSİ": "life",
    "FEN": "science",
    "SOSYAL BİLGİLER": "social",
    "Din K.ve A.B.": "religion",
    "İNGİLİZCE": "english",
    "TOPLAM": "total",
}

# Names of the measures in the fact table, matching MEASURE_HEADERS.
MEASURE_NAMES = ["correct", "wrong", "net"]

# Names of the trailing columns once bound, matching TRAILING_HEADERS.
TRAILING_NAMES = ["exam_score", "rank_class", "rank_school", "rank_district", "rank_province", "rank_overall"]

TOTAL_SUBJECT = "TOPLAM"


def grade_headers(grade: int) -> list[str]:
    """Full header list of a grade's sheet, as the school software writes it."""
    measures = [f"{s} {m}" for s in GRADE_SUBJECTS[grade] for m in MEASURE_HEADERS]
    return IDENTITY_HEADERS + measures + TRAILING_HEADERS


def grade_width(grade: int) -> int:
    """Column count of a grade's sheet: 24, 27 or 30."""
    return len(grade_headers(grade))


def split_header(header: str) -> tuple[str, str]:
    """Split a measure header at its last space into (subject, measure)."""
    subject, _, measure = header.strip().rpartition(" ")
    return subject.strip(), measure.strip()


def bound_columns() -> list[str]:
    """Column names of a bound sheet row: identity, every subject triple, trailing."""
    cols = ["no_text", "student_name", "class_label"]
    for subject, slug in SUBJECT_SLUGS.items():
        cols += [f"{slug}_{m}" for m in MEASURE_NAMES]
    return cols + TRAILING_NAMES


def position_map(grade: int) -> dict[str, int]:
    """Bound column name -> 0-based cell position in a sheet of this grade."""
    pos = {"no_text": 0, "student_name": 1, "class_label": 2}
    i = 3
    for subject in GRADE_SUBJECTS[grade]:
        slug = SUBJECT_SLUGS[subject]
        for m in MEASURE_NAMES:
            pos[f"{slug}_{m}"] = i
            i += 1
    for name in TRAILING_NAMES:
        pos[name] = i
        i += 1
    return pos
