"""Progress between exams: pair a student's endpoint scores and rank the changes.

The lenient profile pairs the load's first and last exam on the student key,
per subject; the strict profile pairs its first two exams on the student
number and subject.  Pairing is an equi-join on the student, so work spreads
by student; top-k lists use ``row_number() <= k`` filters, which Spark plans
as a per-partition group limit before the shuffle, so a hot load only sends
k candidates per task to the final ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlens.functions import display_int
from examlens.operators.filters import score_delta

TOP_K = 10


def endpoints(exams: DataFrame) -> DataFrame:
    """(load_id, first_seq, last_seq) for loads whose catalog lists two or more exams."""
    e = exams.groupBy("load_id").agg(F.min("exam_seq").alias("first_seq"), F.max("exam_seq").alias("last_seq"))
    return e.where(F.col("first_seq") < F.col("last_seq"))


def progress_first_last(facts: DataFrame, exams: DataFrame) -> DataFrame:
    """Each student's first-exam row paired with their last-exam row, per subject."""
    ends = endpoints(exams)
    f = facts.join(ends, "load_id")
    first = f.where(F.col("exam_seq") == F.col("first_seq")).select(
        "load_id", "subject", "student_key", F.col("source_file").alias("first_file"), "class_label",
        F.col("correct").alias("first_correct"),
    )
    last = f.where(F.col("exam_seq") == F.col("last_seq")).select(
        "load_id", "subject", "student_key", F.col("source_file").alias("last_file"), "student_name",
        F.col("correct").alias("last_correct"), F.col("wrong").alias("last_wrong"),
    )
    pairs = first.join(last, ["load_id", "subject", "student_key"])
    return pairs.select(
        "load_id", "subject", "student_key", "first_file", "last_file", "class_label", "student_name",
        "first_correct", "last_correct", "last_wrong", score_delta("first_correct", "last_correct").alias("delta"),
    )


def _ranked(progress: DataFrame, gain: bool, k: int) -> DataFrame:
    rows = progress.where(F.col("delta") > 0 if gain else F.col("delta") < 0)
    order = [F.col("delta").desc() if gain else F.col("delta").asc(), "student_key", "first_file", "last_file"]
    w = Window.partitionBy("load_id", "subject").orderBy(*order)
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "load_id", "subject", F.col("rank").cast("int").alias("rank"), "student_key", "student_name", "class_label",
        display_int("first_correct").alias("first_correct"), display_int("last_correct").alias("last_correct"),
        display_int("delta").alias("delta"),
    )


def top_improvers(progress: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k largest gains in correct answers per load and subject."""
    return _ranked(progress, True, k)


def top_decliners(progress: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k largest drops in correct answers per load and subject."""
    return _ranked(progress, False, k)


def unmatched_endpoint_students(facts: DataFrame, exams: DataFrame) -> DataFrame:
    """Students with a first-exam row but no last-exam row in a subject, or the reverse."""
    f = facts.join(endpoints(exams), "load_id")
    keys = ["load_id", "subject", "student_key"]
    first = f.where(F.col("exam_seq") == F.col("first_seq")).select(*keys).distinct().withColumn("_f", F.lit(True))
    last = f.where(F.col("exam_seq") == F.col("last_seq")).select(*keys).distinct().withColumn("_l", F.lit(True))
    both = first.join(last, keys, "full")
    side = F.when(F.col("_l").isNull(), F.lit("first_only")).when(F.col("_f").isNull(), F.lit("last_only"))
    return both.select(*keys, side.alias("side")).where(F.col("side").isNotNull())


def strict_pair(exams: DataFrame) -> DataFrame:
    """(load_id, first_seq, second_seq): the two smallest exams of loads with two or more."""
    seqs = exams.select("load_id", "exam_seq").distinct()
    w = Window.partitionBy("load_id").orderBy("exam_seq")
    ranked = seqs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
    pair = ranked.groupBy("load_id").agg(F.min("exam_seq").alias("first_seq"), F.max("exam_seq").alias("second_seq"))
    return pair.where(F.col("first_seq") < F.col("second_seq"))


def progress_by_subject(strict: DataFrame, exams: DataFrame) -> DataFrame:
    """Strict pairing of the first two exams on student number and subject."""
    s = strict.join(strict_pair(exams), "load_id")
    first = s.where(F.col("exam_seq") == F.col("first_seq")).select(
        "load_id", "subject", "student_no", "student_name", "class_label", F.col("correct").alias("first_correct")
    )
    second = s.where(F.col("exam_seq") == F.col("second_seq")).select(
        "load_id", "subject", "student_no", F.col("correct").alias("second_correct")
    )
    pairs = first.join(second, ["load_id", "subject", "student_no"])
    return pairs.select(
        "load_id", "subject", "student_no", "student_name", "class_label", "first_correct", "second_correct",
        score_delta("first_correct", "second_correct").alias("delta"),
    )


def _strict_ranked(progress: DataFrame, gain: bool, k: int) -> DataFrame:
    rows = progress.where(F.col("delta") > 0 if gain else F.col("delta") < 0)
    order = [F.col("delta").desc() if gain else F.col("delta").asc(), "student_no", "subject", "student_name",
             "class_label"]
    w = Window.partitionBy("load_id").orderBy(*order)
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "load_id", F.col("rank").cast("int").alias("rank"), "student_no", "student_name", "class_label", "subject",
        "first_correct", "second_correct", "delta",
    )


def strict_top_improvers(progress: DataFrame, k: int = TOP_K) -> DataFrame:
    """Strict profile's k largest gains per load, all subjects together, unrounded."""
    return _strict_ranked(progress, True, k)


def strict_top_decliners(progress: DataFrame, k: int = TOP_K) -> DataFrame:
    """Strict profile's k largest drops per load, all subjects together, unrounded."""
    return _strict_ranked(progress, False, k)


def section_comparison(strict: DataFrame, exams: DataFrame) -> DataFrame:
    """Strict section means of the first two exams, per subject and for all subjects, tagged and stacked."""
    pair = strict_pair(exams)
    s = strict.join(pair, "load_id").where(F.col("exam_seq").isin(F.col("first_seq"), F.col("second_seq")))
    tag = F.when(F.col("exam_seq") == F.col("first_seq"), F.lit("1. Sınav")).otherwise(F.lit("2. Sınav"))
    s = s.withColumn("exam_tag", tag)
    keys = ["load_id", "exam_seq", "exam_tag", "section"]
    per_subject = s.groupBy(*keys, "subject").agg(F.count(F.lit(1)).alias("rows"), F.avg("correct").alias("mean_correct"))
    overall = s.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.avg("correct").alias("mean_correct")).withColumn(
        "subject", F.lit(None).cast("string")
    )
    cols = ["load_id", "exam_seq", "exam_tag", "section", "subject", "rows", "mean_correct"]
    return per_subject.select(*cols).unionByName(overall.select(*cols))


def net_progress(facts: DataFrame, exams: DataFrame) -> DataFrame:
    """Change in NET score between each load's first and last exam, per student and subject.

    Pairs rows like :func:`progress_first_last`; `net_delta` is the last net
    minus the first, null when either is missing.
    """
    ends = endpoints(exams)
    f = facts.join(ends, "load_id")
    first = f.where(F.col("exam_seq") == F.col("first_seq")).select(
        "load_id", "subject", "student_key", F.col("source_file").alias("first_file"), F.col("net").alias("first_net")
    )
    last = f.where(F.col("exam_seq") == F.col("last_seq")).select(
        "load_id", "subject", "student_key", F.col("source_file").alias("last_file"), "student_name",
        F.col("net").alias("last_net"),
    )
    pairs = first.join(last, ["load_id", "subject", "student_key"])
    return pairs.select(
        "load_id", "subject", "student_key", "first_file", "last_file", "student_name", "first_net", "last_net",
        score_delta("first_net", "last_net").alias("net_delta"),
    )
