"""The composite exam reports agree with the queries they gather."""

import pytest
from pyspark.sql import functions as F

from examlens.operators import filters
from examlens.plans import jobs


@pytest.fixture(scope="module")
def default_subjects(spark, odd_dir):
    return {r.load_id: r.subject for r in jobs.subject_catalog_job(spark, odd_dir).where("is_default").collect()}


def test_single_exam_report_parts(spark, odd_dir, default_subjects):
    rep = jobs.single_exam_report_job(spark, odd_dir)
    assert set(rep.columns) == {"load_id", "exam_seq", "subject", "part", "item", "value", "text"}
    maxima = {(r.load_id, r.exam_seq, r.subject): r.max_correct for r in jobs.max_scores_job(spark, odd_dir).collect()
              if default_subjects.get(r.load_id) == r.subject}
    got = {(r.load_id, r.exam_seq, r.subject): r.value for r in rep.where("part = 'max_correct'").collect()}
    assert got == maxima
    leaders = jobs.top_correct_job(spark, odd_dir).collect()
    want = {(r.load_id, r.exam_seq, r.student_key) for r in leaders if default_subjects.get(r.load_id) == r.subject}
    got = {(r.load_id, r.exam_seq, r.item) for r in rep.where("part = 'top_correct'").collect()}
    assert got == want


def test_multi_exam_report_top_tens(spark, odd_dir, default_subjects):
    rep = jobs.multi_exam_report_job(spark, odd_dir)
    up = jobs.top_improvers_job(spark, odd_dir).collect()
    want = {(r.load_id, f"{r['rank']} {r.student_key}", float(r.delta)) for r in up
            if default_subjects.get(r.load_id) == r.subject}
    got = {(r.load_id, r.item, r.value) for r in rep.where("part = 'top_improver'").collect()}
    assert got == want
    cards = rep.where("part = 'card'").count()
    multi = jobs.exam_catalog_job(spark, odd_dir).where("n_exams > 1").select("load_id").distinct()
    assert cards == jobs.batch_report_cards_job(spark, odd_dir).join(multi, "load_id", "left_semi").count()


def test_strict_exam_report_parts(spark, odd_dir):
    rep = jobs.strict_exam_report_job(spark, odd_dir)
    counts = {(r.load_id, r.exam_seq): r.students_strict for r in jobs.student_count_job(spark, odd_dir).collect()
              if r.students_strict}
    got = {(r.load_id, r.exam_seq): int(r.value) for r in rep.where("part = 'students'").collect()}
    assert got == counts
    n = rep.where("part = 'section_comparison'").count()
    assert n == jobs.section_comparison_job(spark, odd_dir).count()


def test_default_subject_selection(spark, odd_dir, default_subjects):
    facts = jobs.load_exam_facts_job(spark, odd_dir)
    some_load = sorted(default_subjects)[0]
    one = filters.filter_subject(facts.where(F.col("load_id") == some_load), default_subjects[some_load])
    assert {r.subject for r in one.collect()} == {default_subjects[some_load]}
