"""Comparisons over all schools that allow for who sat an exam: adjusted means, percentiles, growth and predictions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlens import layouts as L
from examlens.operators.progress import endpoints

# Loads are dealt to this many parts; a prediction for one part learns from the others.
PARTS = 10
# Fewer students than this elsewhere teach nothing about an exam.
LEAST_TAUGHT = 30
PERCENTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
ADJUSTED_SCHEMA = "grade int, subject string, exam_seq int, group_exam int, students long, mean_correct double, adjusted_mean double"


def _graded(facts: DataFrame, load_grades: DataFrame) -> DataFrame:
    """Scores with the grade of their load instead of the one written in the class."""
    return facts.where("correct is not null").drop("grade").join(load_grades, "load_id")


def _solve(sums: pd.DataFrame) -> pd.DataFrame:
    """Exam numbers of one grade and subject, from the sums over its students for each pair of exams."""
    exams = np.sort(sums["exam_seq"].unique())
    size = len(exams)
    at, to = np.searchsorted(exams, sums["exam_seq"]), np.searchsorted(exams, sums["other_seq"])
    shared = np.zeros((size, size))
    shared[at, to] = sums["shared"]
    own = sums[sums["exam_seq"] == sums["other_seq"]].sort_values("exam_seq")
    facts, total, means, share, mean_share, students = (
        own[c].to_numpy(float) for c in ("facts", "total", "means", "share", "mean_share", "students"))

    group = np.arange(size)
    while True:
        least = np.where(shared > 0, group, size).min(axis=1)
        if (least == group).all():
            break
        group = least
    # With the students' numbers put in as their means, only the exams' numbers are left to solve for.
    number = np.linalg.lstsq(np.diag(facts) - shared, total - means, rcond=None)[0]
    adjusted = np.zeros(size)
    for g in np.unique(group):
        own_group = group == g
        # A student's shares add up to one, so these sums count each student once.
        numbers = (mean_share - share * number)[own_group].sum()
        adjusted[own_group] = number[own_group] + numbers / share[own_group].sum()
    return pd.DataFrame({
        "grade": sums["grade"].iloc[0], "subject": sums["subject"].iloc[0], "exam_seq": exams, "group_exam": exams[group],
        "students": students.astype(np.int64), "mean_correct": total / facts, "adjusted_mean": adjusted,
    })


def adjusted_exam_means(facts: DataFrame, load_grades: DataFrame) -> DataFrame:
    """Each exam's mean correct count as if every student had sat it.

    Exam k of a grade is the same exam in every school.  Within a grade and
    subject, every student and every exam has a number, so that their sums come
    closest to the scores (least squares).  Exams that share students, directly
    or through others, form a group, named by its smallest exam; only exams of
    one group compare.  `adjusted_mean` is the exam's number plus the mean
    number of the group's students.

    A student's number follows from the exams' numbers, so Spark sums students
    up to one row per pair of exams, and each grade and subject leaves a small
    system to solve, with one unknown per exam.
    """
    student = ["grade", "subject", "load_id", "student_key"]
    sat = _graded(facts, load_grades).groupBy(*student, "exam_seq").agg(F.count("*").alias("n"), F.sum("correct").alias("sum"))
    whole = sat.groupBy(*student).agg(
        F.sum("n").alias("all"), F.sum("sum").alias("all_sum"), F.collect_list(F.struct("exam_seq", "n", "sum")).alias("exams"))
    pairs = whole.select("*", F.explode("exams").alias("a")).select("*", F.explode("exams").alias("b"))
    share, mean = F.col("a.n") / F.col("all"), F.col("all_sum") / F.col("all")
    sums = pairs.groupBy("grade", "subject", F.col("a.exam_seq").alias("exam_seq"), F.col("b.exam_seq").alias("other_seq")).agg(
        F.sum(share * F.col("b.n")).alias("shared"),
        F.sum("a.n").alias("facts"), F.sum("a.sum").alias("total"), F.sum(F.col("a.n") * mean).alias("means"),
        F.sum(share).alias("share"), F.sum(share * mean).alias("mean_share"), F.count("*").alias("students"),
    )
    return sums.groupBy("grade", "subject").applyInPandas(_solve, ADJUSTED_SCHEMA)


def score_percentiles(facts: DataFrame, load_grades: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Percentiles of correct counts per exam and subject: for each section, each school and all schools.

    Section and school are null where a row covers all of them.  Every
    percentile is a score that occurs; its rank is off by at most one part in
    `accuracy` of the row's scores.  Tasks summarise their scores before the
    shuffle, so the row of all schools is no heavier than any other.
    """
    scores = _graded(facts, load_grades)
    # An own flag for each level, because a section's text may be missing too.
    levels = F.explode(F.array(*[
        F.struct(F.lit(i).alias("level"), school.alias("of_school"), section.alias("of_section"))
        for i, (school, section) in enumerate([
            (F.col("school_id"), F.col("section")), (F.col("school_id"), F.lit(None).cast("string")),
            (F.lit(None).cast("long"), F.lit(None).cast("string"))])
    ])).alias("row")
    rows = scores.select("grade", "exam_seq", "subject", "correct", levels)
    found = rows.groupBy("grade", "exam_seq", "subject", "row").agg(
        F.count("*").alias("scores"), F.percentile_approx("correct", list(PERCENTILES.values()), accuracy).alias("p"))
    return found.select(
        "grade", "exam_seq", "subject", F.col("row.of_school").alias("school_id"), F.col("row.of_section").alias("section"), "scores",
        *[F.col("p")[i].alias(name) for i, name in enumerate(PERCENTILES)],
    )


def section_growth(progress: DataFrame, exams: DataFrame, load_grades: DataFrame) -> DataFrame:
    """Where each section's students ended, against students of all schools with the same first score.

    `progress` pairs first and last scores.  Pairs compare if subject, grade and
    the numbers of both exams agree; over them, a straight line gives the last
    score to expect after a first one (its mean if all first scores are equal).
    A row with section null covers the whole load.  Only sums per section meet
    the lines, so the join stays small however many students there are.
    """
    compared = ["subject", "load_grade", "first_seq", "last_seq"]
    grades = load_grades.select("load_id", F.col("grade").alias("load_grade"))
    pairs = progress.where("delta is not null").join(endpoints(exams), "load_id").join(grades, "load_id")
    section = F.struct(F.substring_index("class_label", "-", -1).alias("section"))
    whole = F.struct(F.lit(None).cast("string").alias("section"))
    sums = pairs.withColumn("row", F.explode(F.array(section, whole))).groupBy("load_id", *compared, "row").agg(F.count("*").alias("pairs"), F.avg("first_correct").alias("mean_first"), F.avg("last_correct").alias("mean_last"))
    lines = pairs.groupBy(*compared).agg(
        F.avg("first_correct").alias("x"), F.avg("last_correct").alias("y"), F.covar_pop("first_correct", "last_correct").alias("xy"),
        F.when(F.min("first_correct") < F.max("first_correct"), F.var_pop("first_correct")).alias("xx"))
    # Loads are counted from the sums, where each has one row for the whole of it.
    loads = sums.where("row.section is null").groupBy(*compared).agg(F.countDistinct("load_id").alias("compared_loads"))
    return sums.join(lines, compared).join(loads, compared).select(
        "load_id", "subject", F.col("row.section").alias("section"), "pairs", "mean_first", "mean_last",
        (F.col("y") + F.coalesce(F.col("xy") / F.col("xx"), F.lit(0.0)) * (F.col("mean_first") - F.col("x"))).alias("mean_expected"), "compared_loads")


def predicted_totals(facts: DataFrame, exams: DataFrame, load_grades: DataFrame) -> DataFrame:
    """The total each student can be expected to reach, in past exams and in the coming one.

    Covers every exam after a student's first, and one beyond the load's last.
    Exam k of a grade is the same in every school, so a straight line from the
    mean of a student's two latest totals to the total in exam k is fitted over
    loads of other parts (see PARTS).  The load's own scores in that exam and
    later ones thus play no part.  Where other loads hold too few such
    students, that mean is the prediction.
    """
    student = ["load_id", "student_key"]
    scores = facts.where((F.col("subject") == L.TOTAL_SUBJECT) & F.col("correct").isNotNull()).groupBy(*student, "exam_seq").agg(F.avg("correct").alias("actual"))
    listed = exams.groupBy("load_id").agg(F.collect_set("exam_seq").alias("seqs"))
    slots = scores.groupBy(*student).agg(F.min("exam_seq").alias("first")).join(listed, "load_id").select(
        *student, "first", F.explode(F.concat("seqs", F.array(F.array_max("seqs") + 1))).alias("exam_seq")).where("exam_seq >= first")
    earlier = Window.partitionBy(*student).orderBy("exam_seq").rowsBetween(Window.unboundedPreceding, -1)
    rows = slots.join(scores, [*student, "exam_seq"], "left").withColumn("known", F.collect_list("actual").over(earlier)).where("exam_seq > first")
    latest = F.element_at("known", -1)
    rows = rows.withColumn("level", (latest + F.coalesce(F.try_element_at("known", F.lit(-2)), latest)) / 2).drop("known")
    rows = rows.join(load_grades, "load_id").withColumn("part", F.pmod(F.xxhash64("load_id"), F.lit(PARTS)))

    x, y = F.col("level"), F.col("actual")
    sums = rows.where("actual is not null").groupBy("grade", "exam_seq", "part").agg(
        F.count("*").alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"), F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy"))
    others = sums.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))).where("other != part")
    n, sx, sy, sxx, sxy = (F.sum(c) for c in ("n", "x", "y", "xx", "xy"))
    spread = n * sxx - sx * sx
    slope = F.when(spread > 1e-6 * n * n, (n * sxy - sx * sy) / spread).otherwise(0.0)
    lines = others.groupBy("grade", "exam_seq", F.col("other").cast("long").alias("part")).agg(
        n.alias("taught"), slope.alias("slope"), ((sy - slope * sx) / n).alias("start")).where(F.col("taught") >= LEAST_TAUGHT)
    found = rows.join(lines, ["grade", "exam_seq", "part"], "left")
    return found.select(*student, "exam_seq", "actual", F.greatest(F.coalesce(F.col("start") + F.col("slope") * x, x), F.lit(0.0)).alias("predicted"))
