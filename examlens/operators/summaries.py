"""Per-exam summaries over the fact tables: counts, means, maxima, leaders, coverage.

All groupings are plain aggregations (partial aggregation before the shuffle).
Leader tables compute each group's maximum by aggregation and join it back;
adaptive execution broadcasts the small maximum table or splits a skewed
group, so no group is ever gathered into a single window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens import layouts as L
from examlens.functions import display_int, format_mean, normalize_name, plain_number

EXAM = ["load_id", "exam_seq"]
EXAM_SUBJECT = ["load_id", "exam_seq", "subject"]


def student_count(facts: DataFrame, strict: DataFrame) -> DataFrame:
    """Distinct students per exam: by key in the lenient facts, by number in the strict ones."""
    lenient = facts.groupBy(*EXAM).agg(F.count_distinct("student_key").alias("students"))
    by_number = strict.groupBy(*EXAM).agg(F.count_distinct("student_no").alias("students_strict"))
    both = lenient.join(by_number, EXAM, "full")
    return both.select(
        *EXAM, F.coalesce("students", F.lit(0)).alias("students"),
        F.coalesce("students_strict", F.lit(0)).alias("students_strict"),
    )


def mean_correct(strict: DataFrame) -> DataFrame:
    """Overall mean correct count per exam over all subject rows (TOPLAM included)."""
    m = strict.groupBy(*EXAM).agg(F.count(F.lit(1)).alias("rows"), F.avg("correct").alias("mean_correct"))
    return m.select(*EXAM, "rows", "mean_correct", format_mean("mean_correct", 2).alias("mean_text"))


def max_scores(facts: DataFrame) -> DataFrame:
    """Highest correct and highest wrong count per exam and subject."""
    return facts.groupBy(*EXAM_SUBJECT).agg(F.max("correct").alias("max_correct"), F.max("wrong").alias("max_wrong"))


def section_means(facts: DataFrame) -> DataFrame:
    """Mean correct and wrong per section, exam and subject (section text as stored)."""
    m = facts.groupBy(*EXAM_SUBJECT, "section").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("correct").alias("mean_correct"), F.avg("wrong").alias("mean_wrong")
    )
    return m.select(
        *EXAM_SUBJECT, "section", "rows", "mean_correct", "mean_wrong",
        F.when(F.col("mean_correct").isNotNull(), format_mean("mean_correct", 1)).alias("mean_text"),
    )


def section_subject_means(strict: DataFrame) -> DataFrame:
    """Strict mean correct per section and subject in every exam."""
    return strict.groupBy(*EXAM, "section", "subject").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("correct").alias("mean_correct")
    )


def best_worst_section(means: DataFrame) -> DataFrame:
    """Highest and lowest section mean per exam and subject; ties go to the first section text."""
    m = means.where(F.col("mean_correct").isNotNull())
    best = F.min_by(F.struct("section", "mean_correct"), F.struct(-F.col("mean_correct"), F.col("section")))
    worst = F.min_by(F.struct("section", "mean_correct"), F.struct(F.col("mean_correct"), F.col("section")))
    agg = m.groupBy(*EXAM_SUBJECT).agg(best.alias("b"), worst.alias("w"))
    return agg.select(
        *EXAM_SUBJECT,
        F.col("b.section").alias("best_section"), F.col("b.mean_correct").alias("best_mean"),
        format_mean("b.mean_correct", 1).alias("best_text"),
        F.col("w.section").alias("worst_section"), F.col("w.mean_correct").alias("worst_mean"),
        format_mean("w.mean_correct", 1).alias("worst_text"),
    )


def _tied_at_max(facts: DataFrame, keys: list[str], measure: str) -> DataFrame:
    top = facts.groupBy(*keys).agg(F.max(measure).alias("_top")).where(F.col("_top").isNotNull())
    return facts.join(top, keys).where(F.col(measure) == F.col("_top")).drop("_top")


LEADER_COLUMNS = ["load_id", "exam_seq", "subject", "source_file", "student_key", "student_name", "class_label"]


def top_correct(facts: DataFrame) -> DataFrame:
    """Every fact row tied at the highest correct count of its exam and subject."""
    rows = _tied_at_max(facts, EXAM_SUBJECT, "correct")
    return rows.select(*LEADER_COLUMNS, display_int("correct").alias("correct"), display_int("wrong").alias("wrong"))


def top_wrong(facts: DataFrame) -> DataFrame:
    """Every fact row tied at the highest wrong count of its exam and subject."""
    rows = _tied_at_max(facts, EXAM_SUBJECT, "wrong")
    return rows.select(*LEADER_COLUMNS, display_int("correct").alias("correct"), display_int("wrong").alias("wrong"))


def top_correct_strict(strict: DataFrame) -> DataFrame:
    """Strict leaders: rows tied at an exam's highest correct count across all subjects."""
    rows = _tied_at_max(strict, EXAM, "correct")
    return rows.select(*EXAM, "source_file", "student_no", "student_name", "class_label", "subject", "correct")


def exam_overview(facts: DataFrame) -> DataFrame:
    """One summary line per exam and subject."""
    return facts.groupBy(*EXAM_SUBJECT).agg(
        F.count_distinct("student_key").alias("students"), F.count_distinct("section").alias("sections"),
        F.avg("correct").alias("mean_correct"), F.avg("wrong").alias("mean_wrong"),
        F.max("correct").alias("max_correct"), F.max("wrong").alias("max_wrong"),
    )


def section_trend(facts: DataFrame) -> DataFrame:
    """Mean correct per section across the exams of each load, per subject."""
    return facts.groupBy("load_id", "subject", "section", "exam_seq").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("correct").alias("mean_correct")
    )


def layout_subjects(spark: SparkSession) -> DataFrame:
    """(grade, subject) for every grade layout: a fixed table of 18 rows."""
    rows = [(g, s) for g, subjects in L.GRADE_SUBJECTS.items() for s in subjects]
    return spark.createDataFrame(rows, "grade int, subject string")


def subject_coverage(facts: DataFrame, exams: DataFrame, load_grades: DataFrame) -> DataFrame:
    """Usable scores per exam and layout subject, zero where a subject was left blank."""
    spark = facts.sparkSession
    cells = (
        load_grades.join(F.broadcast(layout_subjects(spark)), "grade")
        .join(exams.select("load_id", "exam_seq"), "load_id")
        .select("load_id", "exam_seq", "subject")
    )
    counts = facts.groupBy(*EXAM_SUBJECT).agg(
        F.count(F.lit(1)).alias("rows"), F.count("correct").alias("with_correct"), F.count("wrong").alias("with_wrong")
    )
    out = cells.join(counts, EXAM_SUBJECT, "left")
    return out.select(*EXAM_SUBJECT, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                        for c in ("rows", "with_correct", "with_wrong")])


def student_sketches(facts: DataFrame, precision: int = 14) -> DataFrame:
    """(load_id, school_id, sketch): a small summary of each load's students that can be merged with others.

    `precision` is the base-2 logarithm of the summary's registers; 14 keeps
    counts within about 1 % in two of three cases.
    """
    return facts.groupBy("load_id", "school_id").agg(F.hll_sketch_agg("student_key", precision).alias("sketch"))


def approx_student_count(sketches: DataFrame) -> DataFrame:
    """Approximate distinct students per school over all its loads, from the sketches of :func:`student_sketches` alone."""
    merged = sketches.groupBy("school_id").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n"))
    return merged.select("school_id", F.col("n").cast("double").alias("students_approx"))


def grade_layout_mismatch(facts: DataFrame, load_grades: DataFrame) -> DataFrame:
    """Loaded files whose class grade text differs from the layout grade chosen for the load."""
    f = facts.join(load_grades.withColumnRenamed("grade", "load_grade"), "load_id")
    bad = f.where(F.coalesce(F.trim("grade") != F.col("load_grade").cast("string"), F.lit(True)))
    return bad.groupBy("load_id", "source_file", "load_grade", "grade").agg(
        F.count_distinct("student_key").alias("students")
    ).select("load_id", "source_file", F.col("load_grade").cast("int").alias("load_grade"), "grade", "students")


def name_number_conflicts(facts: DataFrame) -> DataFrame:
    """Student numbers seen under two or more normalised names within a load."""
    names = facts.where(F.col("student_no") > 0).select(
        "load_id", "student_no", normalize_name("student_name").alias("name_norm")
    ).distinct()
    agg = names.groupBy("load_id", "student_no").agg(
        F.count(F.lit(1)).alias("names"), F.array_sort(F.collect_list("name_norm")).alias("name_list")
    )
    return agg.where(F.col("names") >= 2)


def section_changes(facts: DataFrame) -> DataFrame:
    """Students whose section differs between exams of a load."""
    per = facts.select("load_id", "student_key", "exam_seq", "section").distinct()
    agg = per.groupBy("load_id", "student_key").agg(
        F.count_distinct("section").alias("sections"),
        F.min_by("section", F.struct("exam_seq", "section")).alias("first_section"),
        F.max_by("section", F.struct("exam_seq", "section")).alias("last_section"),
    )
    return agg.where(F.col("sections") >= 2)


def unparsed_measures(kept: DataFrame) -> DataFrame:
    """Score cells present but not numbers, per file: absence marks (`G`) and other text."""
    cells = F.array(*[F.col(f"{slug}_{m}") for slug in L.SUBJECT_SLUGS.values() for m in L.MEASURE_NAMES])
    each = kept.select("load_id", "source_file", F.explode(cells).alias("cell"))
    absent = F.trim("cell") == "G"
    other = ~absent & plain_number("cell").isNull()
    return each.groupBy("load_id", "source_file").agg(
        F.count("cell").alias("cells"),
        F.count(F.when(absent, 1)).alias("absent"),
        F.count(F.when(other, 1)).alias("other_text"),
    )


def exam_participation(facts: DataFrame, exams: DataFrame, roster: DataFrame) -> DataFrame:
    """Students who sat each exam, per section and for the whole school, against the roster."""
    sat_section = facts.groupBy("load_id", "exam_seq", "section").agg(F.count_distinct("student_key").alias("sat"))
    sat_school = facts.groupBy("load_id", "exam_seq").agg(F.count_distinct("student_key").alias("sat"))
    roster_section = roster.groupBy("load_id", "section").agg(F.count(F.lit(1)).alias("roster"))
    roster_school = roster.groupBy("load_id").agg(F.count(F.lit(1)).alias("roster"))
    per_section = sat_section.join(roster_section, ["load_id", "section"], "left")
    school = exams.select("load_id", "exam_seq").join(sat_school, EXAM, "left").join(roster_school, "load_id", "left")
    school = school.select(*EXAM, F.lit(None).cast("string").alias("section"), "sat", "roster")
    out = per_section.select(*EXAM, "section", "sat", "roster").unionByName(school)
    return out.select(*EXAM, "section", F.coalesce("sat", F.lit(0)).alias("sat"),
                      F.coalesce("roster", F.lit(0)).alias("roster"))
