"""Comparisons between loads and schools, student lookup and requested reports, on small rows made up for the tests."""

from pyspark.sql import functions as F

from examlens.operators import cleaning, comparisons, exam_reports


def facts_of(spark, rows):
    """Facts from (load, school, exam, key, subject, correct, wrong), one file per exam, section A."""
    full = [
        (load, school, exam, f"{exam}. Sınav", f"f{exam}", key, None, f"Name {key}", "4-A", "4", "A", subject, correct, wrong, None)
        for load, school, exam, key, subject, correct, wrong in rows
    ]
    return spark.createDataFrame(full, cleaning.FACT_SCHEMA)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_reload_changes(spark):
    facts = facts_of(spark, [
        (1, 9, 1, "a", "FEN", 5.0, 1.0), (1, 9, 1, "b", "FEN", 6.0, None), (1, 9, 1, "c", "FEN", 7.0, 1.0),
        (2, 9, 1, "a", "FEN", 5.0, 2.0), (2, 9, 1, "b", "FEN", 6.0, None), (2, 9, 1, "d", "FEN", 7.0, 1.0),
        (2, 9, 2, "a", "FEN", 5.0, 1.0),
    ])
    uploads = spark.createDataFrame([(1, None), (2, 1), (2, 1), (3, 8)], "load_id long, replaces_load_id long")
    got = comparisons.reload_changes(facts.withColumn("file_pos", F.lit(1)), uploads)
    assert rows_of(got) == [(2, 1, 2, 1, 1, 1), (3, 8, 0, 0, 0, 0)]


def test_total_mismatches(spark):
    facts = facts_of(spark, [
        (1, 9, 1, "right", "FEN", 5.0, 1.0), (1, 9, 1, "right", "TÜRKÇE", 4.0, None), (1, 9, 1, "right", "TOPLAM", 9.0, 1.0),
        (1, 9, 1, "off", "FEN", 5.0, 1.0), (1, 9, 1, "off", "TOPLAM", 6.0, None),
        (1, 9, 1, "no total", "FEN", 5.0, 1.0), (1, 9, 1, "only total", "TOPLAM", 0.0, 2.0),
    ])
    got = rows_of(comparisons.total_mismatches(facts).drop("load_id", "source_file"))
    assert got == [("off", 6.0, 5.0, None, 1.0), ("only total", 0.0, 0.0, 2.0, 0.0)]


def test_school_summary_and_ranks(spark):
    facts = facts_of(spark, [
        (1, 7, 1, "a", "TOPLAM", 9.0, 0.0), (1, 7, 1, "b", "TOPLAM", 9.0, 0.0), (1, 7, 2, "a", "TOPLAM", 3.0, 0.0),
        (2, 8, 1, "c", "TOPLAM", 10.0, 0.0), (3, 99, 1, "d", "TOPLAM", 1.0, 0.0), (3, 99, 1, "e", "TOPLAM", None, 0.0),
    ])
    grades = spark.createDataFrame([(1, 4), (2, 4), (3, 4)], "load_id long, grade int")
    schools = spark.createDataFrame([(7, "S7", None, "IZMIR "), (8, "S8", "Konak", "İzmir")],
                                    "school_id long, school_name string, district string, province string")
    summary = {(r.school_id, r.exam_seq): r for r in comparisons.school_subject_summary(facts, grades, schools).collect()}
    assert summary[7, None][4:] == ("S7", 1, 2, 7.0)
    assert summary[7, 2][4:] == ("S7", 1, 1, 3.0)
    assert summary[99, 1][4:] == (None, 1, 2, 1.0)
    ranks = {(r.student_key, r.exam_seq): r[8:] for r in comparisons.student_ranks(facts, grades, schools).collect()}
    assert ranks == {
        ("a", 1): (1, 1, None, 2, 2, 4), ("b", 1): (1, 1, None, 2, 2, 4), ("a", 2): (1, 1, None, 1, 1, 1),
        ("c", 1): (1, 1, 1, 1, 1, 4), ("d", 1): (1, 1, None, None, 4, 4),
    }


def test_requested_reports_follow_the_chosen_subject(spark):
    facts = facts_of(spark, [
        (1, 9, 1, "a", "MATEMATİK", 5.0, 1.0), (1, 9, 1, "b", "MATEMATİK", 7.0, 2.0), (1, 9, 1, "a", "TOPLAM", 9.0, 1.0),
        (2, 9, 1, "a", "MATEMATİK", 5.0, 1.0), (2, 9, 2, "a", "MATEMATİK", 8.0, 1.0),
    ])
    exams = spark.createDataFrame([(1, 1, 1), (2, 1, 2), (2, 2, 2)], "load_id long, exam_seq int, n_exams long")
    catalog = spark.createDataFrame([(1, "TOPLAM", True), (1, "MATEMATİK", False), (2, "MATEMATİK", True)],
                                    "load_id long, subject string, is_default boolean")
    requests = spark.createDataFrame([(70, 1, "MATEMATİK"), (71, 1, None), (72, 2, None), (73, 2, "FEN")],
                                     "request_id long, load_id long, subject string")
    got = exam_reports.requested_reports(requests, facts, exams, catalog)
    assert rows_of(got.select("request_id", "part", "exam_seq", "student_key", "score")) == [
        (70, "section_means", 1, None, 6.0), (70, "top_correct", 1, "b", 7.0), (70, "top_wrong", 1, "b", 2.0),
        (71, "section_means", 1, None, 9.0), (71, "top_correct", 1, "a", 9.0), (71, "top_wrong", 1, "a", 1.0),
        (72, "section_trend", 1, None, 5.0), (72, "section_trend", 2, None, 8.0), (72, "top_improvers", None, "a", 3.0),
    ]
