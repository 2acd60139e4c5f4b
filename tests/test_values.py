"""Load steps and summaries restated in plain Python over the same files (odd tables)."""

from collections import defaultdict
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from examlens import layouts as L
from examlens.plans import jobs
from tests import brute
from tests.conftest import data_dir

D = data_dir("odd")


@pytest.fixture(scope="module")
def loaded():
    facts, strict, _ = brute.load(D)
    return facts, strict


@pytest.fixture(scope="module")
def grids():
    """(load, file) -> (grade, exam number, rows) of every listed file that reads and has a grade layout."""
    files = {r["path"]: r["content"] for r in pq.read_table(f"{D}/sheet_files.parquet").to_pylist()}
    found = {}
    for u in pq.read_table(f"{D}/uploads.parquet").to_pylist():
        grid = brute.grid_of(files[u["source_file"]])[1] if u["source_file"] in files else None
        if grid is not None and len(grid) > 2 and u["grade"] in L.GRADE_SUBJECTS:
            found[u["load_id"], u["source_file"]] = (u["grade"], grid)
    return found


def rows(df):
    """Rows with rounded figures, in a fixed order, so that repeats show."""
    return listed(tuple(r) for r in df.collect())


def listed(made):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in made), key=repr)


def grouped(facts, *keys):
    groups = defaultdict(list)
    for f in facts:
        groups[tuple(f[k] for k in keys)].append(f)
    return groups


def values(group, column):
    return [f[column] for f in group if f[column] is not None]


def test_sheet_width(spark, grids):
    want = [(*k, grade, len(grid[2]), L.grade_width(grade), len(grid[2]) == L.grade_width(grade)) for k, (grade, grid) in grids.items()]
    assert rows(jobs.validate_sheet_width_job(spark, D)) == listed(want)


def test_numbers_and_keys(spark, grids):
    numbers, keys = [], []
    for k, (grade, grid) in grids.items():
        if len(grid[2]) != L.grade_width(grade):
            continue
        for i, row in enumerate(grid[5:], 5):
            text, name = brute.fit(row, len(grid[2]))[:2]
            no = brute.trunc(text)
            numbers.append((*k, i, text, no, brute.num(text) is not None))
            if name is not None:
                keys.append((*k, i, no, brute.norm(name), str(no) if no > 0 else brute.norm(name)))
    assert rows(jobs.coerce_student_no_job(spark, D)) == listed(numbers)
    assert rows(jobs.resolve_student_keys_job(spark, D)) == listed(keys)


def test_overview_and_maxima(spark, loaded):
    overview, maxima = [], []
    for key, group in grouped(loaded[0], "load_id", "exam_seq", "subject").items():
        correct, wrong = values(group, "correct"), values(group, "wrong")
        top = (max(correct, default=None), max(wrong, default=None))
        counts = len({f["student_key"] for f in group}), len({f["section"] for f in group})
        overview.append((*key, *counts, fmean(correct) if correct else None, fmean(wrong) if wrong else None, *top))
        maxima.append((*key, *top))
    assert rows(jobs.exam_overview_job(spark, D)) == listed(overview)
    assert rows(jobs.max_scores_job(spark, D)) == listed(maxima)


def test_sections(spark, loaded):
    catalog = [(load, section, i) for (load,), group in grouped(loaded[0], "load_id").items()
               for i, section in enumerate(sorted({f["section"] for f in group}, key=str.encode), 1)]
    assert rows(jobs.section_catalog_job(spark, D)) == listed(catalog)
    means = [(*key, len(group), fmean(values(group, "correct"))) for key, group in grouped(loaded[1], "load_id", "exam_seq", "section", "subject").items()]
    assert rows(jobs.section_subject_means_job(spark, D)) == listed(means)


def test_grade_mismatches(spark, loaded, grids):
    groups = grouped(loaded[0], "load_id", "source_file", "grade")
    want = [(load, file, grids[load, file][0], grade, len({f["student_key"] for f in group}))
            for (load, file, grade), group in groups.items() if grade.strip(" ") != str(grids[load, file][0])]
    assert rows(jobs.grade_layout_mismatch_job(spark, D)) == listed(want)


def test_students_of_one_endpoint(spark, loaded):
    exams = defaultdict(set)
    for u in pq.read_table(f"{D}/uploads.parquet").to_pylist():
        exams[u["load_id"]].add(int(u["exam_label"].split(".")[0]))
    want = []
    for (load, subject), group in grouped(loaded[0], "load_id", "subject").items():
        first, last = ({f["student_key"] for f in group if f["exam_seq"] == end(exams[load])} for end in (min, max))
        if len(exams[load]) > 1:
            want += [(load, subject, key, "first_only") for key in first - last] + [(load, subject, key, "last_only") for key in last - first]
    assert rows(jobs.unmatched_endpoint_students_job(spark, D)) == listed(want)


def test_subject_series(spark, loaded):
    order = {}
    for (load,), group in grouped(loaded[0], "load_id").items():
        taken = {f["subject"] for f in group}
        names = sorted(taken - {L.TOTAL_SUBJECT}, key=str.encode) + [L.TOTAL_SUBJECT] * (L.TOTAL_SUBJECT in taken)
        order |= {(load, name): i for i, name in enumerate(names, 1)}
    got = rows(jobs.student_subject_series_job(spark, D))
    columns = ("exam_seq", "source_file", "correct", "wrong")
    want = listed((f["load_id"], f["student_key"], f["subject"], order[f["load_id"], f["subject"]], *(f[c] for c in columns)) for f in loaded[0])
    assert got == want
