"""The composite exam reports, stacked into one long table per report.

Each report gathers the parts a school looks at together, for the load's
default subject (TOPLAM when present).  Parts are stacked as
``(load_id, exam_seq, subject, part, item, value, text)`` rows so one table
holds tables of different shapes:

* ``single_exam_report`` (lenient, per exam): maxima, leaders by correct and
  by wrong, section means, best and worst section;
* ``multi_exam_report`` (lenient, loads with two or more exams): section
  trend, top improvers and decliners, and every report card cell;
* ``strict_exam_report`` (strict): student count, mean, leaders and
  section-subject means for each exam, and for loads with two exams the
  section comparison and the strict top tens.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlens.operators import progress, summaries

REPORT_COLUMNS = ["load_id", "exam_seq", "subject", "part", "item", "value", "text"]


def _part(df: DataFrame, part: str, exam: Column | None, subject: Column | None, item: Column,
          value: Column | None, text: Column | None) -> DataFrame:
    return df.select(
        "load_id",
        (exam if exam is not None else F.lit(None)).cast("int").alias("exam_seq"),
        (subject if subject is not None else F.lit(None)).cast("string").alias("subject"),
        F.lit(part).alias("part"),
        item.cast("string").alias("item"),
        (value if value is not None else F.lit(None)).cast("double").alias("value"),
        (text if text is not None else F.lit(None)).cast("string").alias("text"),
    )


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*REPORT_COLUMNS)


def chosen_subject_facts(facts: DataFrame, catalog: DataFrame, subject: str | None = None) -> DataFrame:
    """Facts of `subject`, or of each load's default subject."""
    if subject is not None:
        return facts.where(F.col("subject") == subject)
    default = catalog.where("is_default").select("load_id", "subject")
    return facts.join(default, ["load_id", "subject"], "left_semi")


def single_exam_report(facts: DataFrame, catalog: DataFrame, subject: str | None = None) -> DataFrame:
    """Lenient one-exam report for every exam, on `subject` or the load's default subject."""
    f = chosen_subject_facts(facts, catalog, subject)
    maxima = summaries.max_scores(f)
    means = summaries.section_means(f)
    bw = summaries.best_worst_section(means)
    tc = summaries.top_correct(f)
    tw = summaries.top_wrong(f)
    leader_text = F.concat_ws(" | ", "student_name", "class_label", F.col("wrong").cast("string"))
    return _stack([
        _part(maxima, "max_correct", F.col("exam_seq"), F.col("subject"), F.lit(None), F.col("max_correct"), None),
        _part(maxima, "max_wrong", F.col("exam_seq"), F.col("subject"), F.lit(None), F.col("max_wrong"), None),
        _part(tc, "top_correct", F.col("exam_seq"), F.col("subject"), F.col("student_key"), F.col("correct"),
              leader_text),
        _part(tw, "top_wrong", F.col("exam_seq"), F.col("subject"), F.col("student_key"), F.col("wrong"),
              F.concat_ws(" | ", "student_name", "class_label", F.col("correct").cast("string"))),
        _part(means, "section_mean", F.col("exam_seq"), F.col("subject"), F.col("section"), F.col("mean_correct"),
              F.col("mean_text")),
        _part(bw, "best_section", F.col("exam_seq"), F.col("subject"), F.col("best_section"), F.col("best_mean"),
              F.col("best_text")),
        _part(bw, "worst_section", F.col("exam_seq"), F.col("subject"), F.col("worst_section"), F.col("worst_mean"),
              F.col("worst_text")),
    ])


def multi_exam_report(facts: DataFrame, exams: DataFrame, catalog: DataFrame, cards: DataFrame,
                      subject: str | None = None) -> DataFrame:
    """Lenient several-exam report on `subject` or the default subject, with every card cell of the load."""
    multi = progress.endpoints(exams).select("load_id")
    f = chosen_subject_facts(facts, catalog, subject).join(multi, "load_id", "left_semi")
    trend = summaries.section_trend(f)
    prog = progress.progress_first_last(f, exams)
    up = progress.top_improvers(prog)
    down = progress.top_decliners(prog)
    c = cards.join(multi, "load_id", "left_semi")
    rank_item = F.concat_ws(" ", F.col("rank").cast("string"), F.col("student_key"))
    rank_text = F.concat_ws(" | ", "student_name", "class_label", F.col("first_correct").cast("string"),
                            F.col("last_correct").cast("string"))
    return _stack([
        _part(trend, "section_trend", F.col("exam_seq"), F.col("subject"), F.col("section"), F.col("mean_correct"),
              None),
        _part(up, "top_improver", None, F.col("subject"), rank_item, F.col("delta"), rank_text),
        _part(down, "top_decliner", None, F.col("subject"), rank_item, F.col("delta"), rank_text),
        _part(c, "card", F.col("exam_seq"), F.col("subject"), F.col("student_key"), F.col("roster_pos"),
              F.concat_ws(" / ", "correct_text", "wrong_text")),
    ])


def requested_reports(requests: DataFrame, facts: DataFrame, exams: DataFrame, catalog: DataFrame) -> DataFrame:
    """The report of every request, on its subject or, if it names none, the load's default subject.

    Loads with one exam get leaders and section means, others the section trend
    and the largest gains and drops.  Each choice of load and subject is worked
    out once, however often it is asked for.
    """
    default = catalog.where("is_default").select("load_id", F.col("subject").alias("_default"))
    asked = requests.select("request_id", "load_id", "subject").join(default, "load_id", "left")
    asked = asked.select("request_id", "load_id", F.coalesce("subject", "_default").alias("subject"))
    chosen = facts.join(asked.select("load_id", "subject").distinct(), ["load_id", "subject"], "left_semi")
    one_exam = exams.where("n_exams = 1").select("load_id").distinct()
    single, several = chosen.join(one_exam, "load_id", "left_semi"), chosen.join(one_exam, "load_id", "left_anti")
    pairs = progress.progress_first_last(several, exams)
    parts = {
        "top_correct": (summaries.top_correct(single), "correct"),
        "top_wrong": (summaries.top_wrong(single), "wrong"),
        "section_means": (summaries.section_means(single), "mean_correct"),
        "section_trend": (summaries.section_trend(several), "mean_correct"),
        "top_improvers": (progress.top_improvers(pairs), "delta"),
        "top_decliners": (progress.top_decliners(pairs), "delta"),
    }
    details = {"exam_seq": "int", "section": "string", "rank": "int", "source_file": "string", "student_key": "string",
               "student_name": "string", "class_label": "string"}
    rows = reduce(DataFrame.unionByName, [
        table.select(
            "load_id", "subject", F.lit(part).alias("part"),
            *[(F.col(c) if c in table.columns else F.lit(None)).cast(t).alias(c) for c, t in details.items()],
            F.col(score).cast("double").alias("score"),
        )
        for part, (table, score) in parts.items()
    ])
    return asked.join(rows, ["load_id", "subject"]).select("request_id", "load_id", "subject", "part", *details, "score")


def strict_exam_report(strict: DataFrame, exams: DataFrame, subject: str | None = None) -> DataFrame:
    """Strict report: per-exam counts, mean, leaders, section-subject means; two-exam comparison.

    It covers all subjects unless `subject` names one.
    """
    if subject is not None:
        strict = strict.where(F.col("subject") == subject)
    counts = strict.groupBy("load_id", "exam_seq").agg(F.count_distinct("student_no").alias("n"))
    mean = summaries.mean_correct(strict)
    leaders = summaries.top_correct_strict(strict)
    ssm = summaries.section_subject_means(strict)
    comp = progress.section_comparison(strict, exams)
    prog = progress.progress_by_subject(strict, exams)
    up = progress.strict_top_improvers(prog)
    down = progress.strict_top_decliners(prog)
    rank_item = F.concat_ws(" ", F.col("rank").cast("string"), F.col("student_no").cast("string"))
    rank_text = F.concat_ws(" | ", "student_name", "class_label", F.col("first_correct").cast("string"),
                            F.col("second_correct").cast("string"))
    return _stack([
        _part(counts, "students", F.col("exam_seq"), None, F.lit(None), F.col("n"), None),
        _part(mean, "mean_correct", F.col("exam_seq"), None, F.lit(None), F.col("mean_correct"), F.col("mean_text")),
        _part(leaders, "top_correct", F.col("exam_seq"), F.col("subject"), F.col("student_no"), F.col("correct"),
              F.concat_ws(" | ", "student_name", "class_label")),
        _part(ssm, "section_subject_mean", F.col("exam_seq"), F.col("subject"), F.col("section"),
              F.col("mean_correct"), None),
        _part(comp, "section_comparison", F.col("exam_seq"), F.col("subject"), F.col("section"),
              F.col("mean_correct"), F.col("exam_tag")),
        _part(up, "top_improver", None, F.col("subject"), rank_item, F.col("delta"), rank_text),
        _part(down, "top_decliner", None, F.col("subject"), rank_item, F.col("delta"), rank_text),
    ])
