"""Comparisons beyond one load: re-loads with what they replace, schools with each other, totals with their parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlens import layouts as L
from examlens.functions import plain_number


def reload_changes(facts_pos: DataFrame, uploads: DataFrame) -> DataFrame:
    """How many facts each corrected re-load adds, removes, changes or keeps.

    A fact is told by exam, student and subject; of several files of one exam,
    the one listed first counts.  A replaced load without facts is empty.
    """
    pair, fact = ["load_id", "replaces_load_id"], ["exam_seq", "student_key", "subject"]
    pairs = uploads.where("replaces_load_id is not null").select(*pair).distinct()
    scores = facts_pos.groupBy("load_id", *fact).agg(
        F.min_by(F.struct("correct", "wrong", "net"), F.struct("file_pos", "source_file")).alias("new")
    )
    new = pairs.join(scores, "load_id")
    old = pairs.join(scores.withColumnsRenamed({"load_id": "replaces_load_id", "new": "old"}), "replaces_load_id")
    both = new.join(old, [*pair, *fact], "full")
    counts = both.groupBy(*pair).agg(
        F.count_if(F.col("old").isNull()).alias("added"),
        F.count_if(F.col("new").isNull()).alias("removed"),
        F.count_if(F.col("new").isNotNull() & F.col("old").isNotNull() & (F.col("new") != F.col("old"))).alias("changed"),
        F.count_if(F.col("new") == F.col("old")).alias("unchanged"),
    )
    out = pairs.join(counts, pair, "left")
    return out.select(*pair, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("added", "removed", "changed", "unchanged")])


def total_mismatches(facts: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Students whose TOPLAM differs from the sum of their subjects in the same sheet."""
    total = F.col("subject") == L.TOTAL_SUBJECT
    sums = facts.groupBy("load_id", "source_file", "student_key").agg(*[
        column
        for m in ("correct", "wrong")
        for column in (F.max(F.when(total, F.col(m))).alias(f"total_{m}"),
                       F.coalesce(F.sum(F.when(~total, F.col(m))), F.lit(0.0)).alias(f"sum_{m}"))
    ])
    apart = [F.coalesce(F.abs(F.col(f"total_{m}") - F.col(f"sum_{m}")) > tolerance, F.lit(False)) for m in ("correct", "wrong")]
    return sums.where(apart[0] | apart[1])


def answer_key_coverage(files: DataFrame) -> DataFrame:
    """Questions in each subject's answer key against the sheet's own question count.

    `files` are the verdict rows of the load, which keep both rows.  A key has a
    letter for each question.  TOPLAM has no key.
    """
    columns = []
    for grade in L.GRADE_SUBJECTS:
        places = L.position_map(grade)
        columns.append(F.when(F.col("grade") == grade, F.array(*[
            F.struct(F.lit(subject).alias("subject"), F.get("question_cells", F.lit(at)).alias("count"), F.get("key_cells", F.lit(at)).alias("key"))
            for subject in L.GRADE_SUBJECTS[grade] if subject != L.TOTAL_SUBJECT
            for at in [places[f"{L.SUBJECT_SLUGS[subject]}_correct"]]
        ])))
    cells = files.where("precheck is null").select("load_id", "source_file", F.inline(F.coalesce(*columns)))
    letters = F.length(F.regexp_replace(F.coalesce("key", F.lit("")), r"\P{L}", "")).cast("long")
    counted = cells.select("load_id", "source_file", "subject", plain_number("count").alias("questions"), letters.alias("key_questions"))
    return counted.withColumn("agrees", F.col("questions") == F.col("key_questions"))


def school_subject_summary(facts: DataFrame, load_grades: DataFrame, schools: DataFrame) -> DataFrame:
    """Mean correct count per school, grade and subject: over all exams (`exam_seq` null) and exam by exam."""
    graded = facts.drop("grade").join(load_grades, "load_id")
    each = graded.withColumn("exam_seq", F.explode(F.array(F.lit(None).cast("int"), F.col("exam_seq"))))
    means = each.groupBy("school_id", "grade", "subject", "exam_seq").agg(
        F.count_distinct("load_id").alias("loads"), F.count_distinct("student_key").alias("students"),
        F.avg("correct").alias("mean_correct"),
    )
    return means.join(schools.select("school_id", "school_name"), "school_id", "left").select(
        "school_id", "grade", "subject", "exam_seq", "school_name", "loads", "students", "mean_correct"
    )


def place_name(name: str) -> Column:
    """A place name without case or outer white space; i, ı, I and İ count as one letter."""
    return F.lower(F.translate(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""), "ıIİ", "iii"))


def student_ranks(facts: DataFrame, load_grades: DataFrame, schools: DataFrame) -> DataFrame:
    """Rank of every TOPLAM score within class, school, district, province and overall.

    Students of equal grade and exam number are compared; ties share a rank.
    Scores are counted per value first, so the windows see one row for each
    distinct score and not one for each student.
    """
    scores = facts.where((F.col("subject") == L.TOTAL_SUBJECT) & F.col("correct").isNotNull()).drop("grade")
    places = schools.select("school_id", place_name("district").alias("district"), place_name("province").alias("province"))
    ranked = scores.join(load_grades, "load_id").join(places, "school_id", "left")
    exam = ["grade", "exam_seq"]
    scopes = {"class": ["school_id", "section"], "school": ["school_id"], "district": ["province", "district"],
              "province": ["province"], "overall": []}
    for scope, columns in scopes.items():
        keys = [*exam, *columns]
        counts = scores.join(load_grades, "load_id").join(places, "school_id", "left").groupBy(*keys, "correct").count()
        higher = Window.partitionBy(*keys).orderBy(F.col("correct").desc()).rowsBetween(Window.unboundedPreceding, -1)
        rank = (F.coalesce(F.sum("count").over(higher), F.lit(0)) + 1).alias(f"rank_{scope}")
        ranked = ranked.join(counts.select(*keys, "correct", rank), [*keys, "correct"], "left")
    students = scores.join(load_grades, "load_id").groupBy(*exam).agg(F.count("*").alias("students"))
    return ranked.join(students, exam).select(
        "load_id", "source_file", "student_key", "school_id", "grade", "exam_seq", "section", "correct",
        *[f"rank_{scope}" for scope in scopes], "students",
    )
