"""File-level edge cases through the whole load (all files and students are made up for the test)."""

import pytest

from examlens.plans import jobs
from tests.sheets import sheet_rows, to_csv, to_xlsx, write_tables


def student(no, name, cls, correct, wrong):
    return [no, name, cls, correct, wrong, "", correct, wrong, "", "", "", "", "", "", "", correct * 2, wrong * 2, ""]


@pytest.fixture(scope="module")
def edge_dir(tmp_path_factory):
    base = "exams/school_code=K100000/grade=2/load_7"
    good = sheet_rows(2, [student(1, "Ali", "2-A", 5, 1), student(2, "Can", "2-B", 6, 2)])
    files, uploads = {}, []

    def add(name, content, label, pos, load=7, grade=2):
        path = f"{base}/{name}"
        if content is not None:
            files[path] = content
        uploads.append(dict(upload_id=100 + len(uploads), load_id=load, school_id=100000, grade=grade,
                            file_pos=pos, source_file=path, exam_label=label))

    for k in range(1, 11):
        add(f"{k:02d}_exam.csv", to_csv(good), f"{k}. Sınav", k)
    # Made-up damaged inputs: a 27-column sheet, a two-hyphen class, UTF-8 bytes that windows-1254
    # cannot decode, a cut-off workbook and an empty file.
    add("11_wide.csv", to_csv(sheet_rows(3, [student(1, "Ali", "2-A", 5, 1)])), "3. Sınav", 11)
    add("12_hyphen.csv", to_csv(sheet_rows(2, [student(3, "Ece", "2-A-1", 4, 4)])), "4. Sınav", 12)
    add("13_utf8.csv", to_csv(sheet_rows(2, [student(4, "ŞULE", "2-A", 4, 4)]), encoding="utf-8"), "5. Sınav", 13)
    add("14_cut.xlsx", to_xlsx(good)[:60], "6. Sınav", 14)
    add("15_empty.csv", b"", "7. Sınav", 15)
    add("16_gone.csv", None, "8. Sınav", 16)
    add("01_exam.csv", files[f"{base}/01_exam.csv"], "1. Sınav", 1, load=8, grade=5)
    uploads.append(dict(uploads[0]))
    return write_tables(str(tmp_path_factory.mktemp("edge")), files, uploads)


def test_statuses(spark, edge_dir):
    got = {(r.load_id, r.source_file.rsplit("/", 1)[1]): r.status for r in jobs.ingest_status_job(spark, edge_dir).collect()}
    assert got[(7, "11_wide.csv")] == "wrong_width"
    assert got[(7, "12_hyphen.csv")] == "bad_class"
    assert got[(7, "13_utf8.csv")] == "unreadable"
    assert got[(7, "15_empty.csv")] == "unreadable"
    assert got[(7, "16_gone.csv")] == "missing"
    assert got[(8, "01_exam.csv")] == "bad_grade"
    assert got[(7, "14_cut.xlsx")] in ("unreadable", "wrong_width")
    assert sum(1 for s in got.values() if s == "loaded") == 10
    assert len(got) == 17


def test_ten_exams_order_by_number(spark, edge_dir):
    cat = {r.exam_seq: r for r in jobs.exam_catalog_job(spark, edge_dir).where("load_id = 7").collect()}
    assert sorted(cat) == list(range(1, 11))
    assert cat[10].is_last and cat[1].is_first and cat[10].n_exams == 10
    assert cat[3].n_files == 2
    p = jobs.progress_first_last_job(spark, edge_dir).where("load_id = 7")
    assert {(r.first_file.rsplit("/", 1)[1], r.last_file.rsplit("/", 1)[1]) for r in p.collect()} == {
        ("01_exam.csv", "10_exam.csv")}


def test_rejected_files_load_nothing(spark, edge_dir):
    files = {r.source_file.rsplit("/", 1)[1] for r in jobs.load_exam_facts_job(spark, edge_dir).collect()}
    assert files == {f"{k:02d}_exam.csv" for k in range(1, 11)}
    hist = {r.load_id: r for r in jobs.load_history_job(spark, edge_dir).collect()}
    assert (hist[7].files, hist[7].loaded, hist[7].exams) == (16, 10, 10)
    assert (hist[8].files, hist[8].loaded) == (1, 0)
