"""The two-exam golden load (made-up students) checked against hand-derived results."""

import pytest
from pyspark.sql import functions as F

from examlens.plans import jobs
from tests.sheets import golden_dir


@pytest.fixture(scope="module")
def gold(tmp_path_factory):
    return golden_dir(str(tmp_path_factory.mktemp("golden")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_fact_counts_per_profile(spark, gold):
    facts = jobs.load_exam_facts_job(spark, gold)
    strict = jobs.load_exam_facts_strict_job(spark, gold)
    assert rows(facts.groupBy("exam_seq").count(), "exam_seq", "count") == [(1, 14), (2, 15)]
    assert rows(strict.groupBy("exam_seq").count(), "exam_seq", "count") == [(1, 11), (2, 15)]


def test_first_row_wins_lenient_and_average_strict(spark, gold):
    f = jobs.load_exam_facts_job(spark, gold).where("exam_seq = 1 AND student_key = '101' AND subject = 'TOPLAM'")
    assert rows(f, "correct", "wrong") == [(18.0, 6.0)]
    s = jobs.load_exam_facts_strict_job(spark, gold).where("exam_seq = 1 AND student_no = 101 AND subject = 'TOPLAM'")
    assert rows(s, "correct", "wrong") == [(24.0, 3.0)]


def test_name_key_and_dropped_rows(spark, gold):
    keys = {r.student_key for r in jobs.load_exam_facts_job(spark, gold).where("exam_seq = 1").collect()}
    assert keys == {"101", "102", "CAN ÖZ", "104", "107"}


def test_strict_count_and_mean(spark, gold):
    s = jobs.load_exam_facts_strict_job(spark, gold).where("exam_seq = 1 AND subject = 'TOPLAM'")
    agg = s.agg(F.count_distinct("student_no").alias("n"), F.avg("correct").alias("m")).first()
    assert (agg.n, agg.m) == (4, 19.25)
    mean = jobs.mean_correct_job(spark, gold).where("exam_seq = 1").first()
    assert (mean.rows, mean.mean_correct, mean.mean_text) == (11, 154 / 11, "14.00")


def test_leaders(spark, gold):
    top = jobs.top_correct_job(spark, gold).where("exam_seq = 1 AND subject = 'TOPLAM'")
    assert rows(top, "student_key", "correct") == [("102", 22), ("104", 22)]
    worst = jobs.top_wrong_job(spark, gold).where("exam_seq = 1 AND subject = 'TOPLAM'")
    assert rows(worst, "student_key", "wrong") == [("CAN ÖZ", 11)]
    strict_top = jobs.top_correct_strict_job(spark, gold).where("exam_seq = 1")
    assert rows(strict_top, "student_no", "correct") == [(101, 24.0)]


def test_section_means_and_extremes(spark, gold):
    m = jobs.section_means_job(spark, gold).where("exam_seq = 1 AND subject = 'TOPLAM'")
    got = rows(m, "section", "mean_correct", "mean_wrong", "mean_text")
    assert [g[:2] for g in got] == [("A", 20.0), ("B", 14.0)]
    assert got[0][2] == 4.5 and abs(got[1][2] - 17 / 3) < 1e-12 and [g[3] for g in got] == ["20.0", "14.0"]
    bw = jobs.best_worst_section_job(spark, gold).where("exam_seq = 1 AND subject = 'TOPLAM'").first()
    assert (bw.best_section, bw.worst_section) == ("A", "B")


def test_trend(spark, gold):
    t = jobs.section_trend_job(spark, gold).where("subject = 'TOPLAM'")
    got = {(r.section, r.exam_seq): r.mean_correct for r in t.collect()}
    assert got[("A", 1)] == 20.0 and got[("A", 2)] == 14.0
    assert got[("B", 1)] == 14.0 and abs(got[("B", 2)] - 61 / 3) < 1e-12


def test_progress_lenient(spark, gold):
    p = jobs.progress_first_last_job(spark, gold).where("subject = 'TOPLAM'")
    assert rows(p, "student_key", "delta") == [("101", 6.0), ("102", -3.0), ("104", 0.0), ("CAN ÖZ", 4.0)]
    up = jobs.top_improvers_job(spark, gold).where("subject = 'TOPLAM'")
    assert rows(up, "rank", "student_name", "class_label", "first_correct", "last_correct", "delta") == [
        (1, "Ali KAYA", "2-A", 18, 24, 6), (2, "Can Öz", "2-B", 11, 15, 4)]
    down = jobs.top_decliners_job(spark, gold).where("subject = 'TOPLAM'")
    assert rows(down, "student_name", "class_label", "first_correct", "last_correct", "delta") == [
        ("Ayşe Demir", "2-A", 22, 19, -3)]


def test_progress_strict(spark, gold):
    p = jobs.progress_by_subject_job(spark, gold).where("subject = 'TOPLAM'")
    assert rows(p, "student_no", "delta") == [(101, 0.0), (102, -3.0), (104, 0.0)]
    assert jobs.strict_top_improvers_job(spark, gold).where("subject = 'TOPLAM'").count() == 0
    comp = jobs.section_comparison_job(spark, gold).where("subject = 'TOPLAM'")
    got = {(r.exam_tag, r.section): r.mean_correct for r in comp.collect()}
    assert got[("1. Sınav", "A")] == 23.0 and got[("1. Sınav", "B")] == 15.5
    assert got[("2. Sınav", "A")] == 14.0 and abs(got[("2. Sınav", "B")] - 61 / 3) < 1e-12


def test_roster_labels(spark, gold):
    labels = sorted(r.label for r in jobs.latest_roster_job(spark, gold).collect())
    assert labels == ["Ali KAYA (No: 101)", "Ayşe Demir (No: 102)", "Can Öz (No Yok)", "Ece Tan (No: 104)",
                      "Naz Ak (No: 107)", "Ömer Er (No: 108)"]


def test_single_card_of_absent_student(spark, gold):
    cards = jobs.student_report_cards_job(spark, gold).where("student_key = '107'")
    got = {(r.subject, r.exam_seq): (r.correct, r.wrong) for r in cards.collect()}
    assert got == {("TÜRKÇE", 1): (9, 2), ("TÜRKÇE", 2): (0, 0), ("TOPLAM", 1): (9, 2), ("TOPLAM", 2): (0, 0)}


def test_batch_and_section_cards(spark, gold):
    batch = jobs.batch_report_cards_job(spark, gold).where("student_key = '101' AND subject = 'TOPLAM'")
    assert rows(batch, "exam_seq", "correct_text", "wrong_text") == [(1, "18", "6"), (2, "24", "3")]
    sec = jobs.section_cards_every_section_job(spark, gold).where(
        "section = 'A' AND student_key = '101' AND subject = 'TOPLAM'")
    assert rows(sec, "exam_seq", "correct_text", "wrong_text") == [(1, "18", "6"), (2, "-", "-")]


def test_status(spark, gold):
    st = jobs.ingest_status_job(spark, gold)
    assert rows(st, "exam_seq", "status", "width", "data_rows", "fact_rows") == [
        (1, "loaded", 24, 9, 14), (2, "loaded", 24, 5, 15)]


def test_headings_and_print_order(spark, gold):
    cards = jobs.batch_report_cards_job(spark, gold)
    headings = {r.student_key: (r.roster_pos, r.heading) for r in cards.collect()}
    assert headings["101"] == (3, "Ali KAYA (B - No: 101)")
    assert headings["CAN ÖZ"] == (4, "Can Öz (B - No: Yok)")
    order = jobs.sorted_roster_job(spark, gold).where("scope_section IS NULL").orderBy("roster_pos")
    assert [r.student_name for r in order.collect()] == [
        "Ayşe Demir", "Ömer Er", "Ali KAYA", "Can Öz", "Ece Tan", "Naz Ak"]
    section_a = jobs.sorted_roster_job(spark, gold).where("scope_section = 'A'").orderBy("roster_pos")
    assert [(r.student_key, r.student_name, r.roster_pos, r.students) for r in section_a.collect()] == [
        ("101", "Ali Kaya", 1, 3), ("102", "Ayşe Demir", 2, 3), ("108", "Ömer Er", 3, 3)]
