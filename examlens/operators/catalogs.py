"""Small per-load lists: exams, subjects, sections, and the load history.

Each is aggregated to one row per (load, item) before any window, so windows
per load only ever see a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlens import layouts as L
from examlens.functions import exam_seq_of_label


def exam_catalog(uploads: DataFrame) -> DataFrame:
    """Ordered exam list of each load, rejected files included, first and last marked."""
    u = uploads.dropDuplicates(["upload_id"])
    exams = u.groupBy("load_id", "exam_label").agg(
        F.first("school_id").alias("school_id"), F.count_distinct("source_file").alias("n_files")
    ).withColumn("exam_seq", exam_seq_of_label("exam_label"))
    per_load = Window.partitionBy("load_id")
    return exams.select(
        "load_id", "school_id", "exam_seq", "exam_label", "n_files",
        F.count(F.lit(1)).over(per_load).alias("n_exams"),
        (F.col("exam_seq") == F.min("exam_seq").over(per_load)).alias("is_first"),
        (F.col("exam_seq") == F.max("exam_seq").over(per_load)).alias("is_last"),
    )


def subject_catalog(facts: DataFrame) -> DataFrame:
    """Subjects of each load in display order (code-point order, TOPLAM last), default marked."""
    subjects = facts.select("load_id", "subject").distinct().where(
        F.col("subject").isNotNull() & (F.trim("subject") != "")
    )
    is_total = F.upper(F.trim("subject")) == L.TOTAL_SUBJECT
    order = Window.partitionBy("load_id").orderBy(is_total.asc(), F.col("subject").asc())
    ranked = subjects.withColumn("subject_pos", F.row_number().over(order).cast("int"))
    has_total = F.max(F.col("subject") == L.TOTAL_SUBJECT).over(Window.partitionBy("load_id"))
    default = F.when(has_total, F.col("subject") == L.TOTAL_SUBJECT).otherwise(F.col("subject_pos") == 1)
    return ranked.select("load_id", "subject", "subject_pos", default.alias("is_default"))


def section_catalog(facts: DataFrame) -> DataFrame:
    """Distinct sections of each load in code-point order."""
    sections = facts.select("load_id", "section").distinct()
    order = Window.partitionBy("load_id").orderBy(F.col("section").asc())
    return sections.select("load_id", "section", F.row_number().over(order).cast("int").alias("section_pos"))


def load_history(uploads: DataFrame, status: DataFrame) -> DataFrame:
    """One line per load: school, grade, time, files listed and loaded, supersession."""
    u = uploads.dropDuplicates(["upload_id"])
    loads = u.groupBy("load_id").agg(
        F.first("school_id").alias("school_id"), F.first("grade").cast("int").alias("grade"),
        F.first("loaded_at").alias("loaded_at"), F.count_distinct("source_file").alias("files"),
        F.count_distinct("exam_label").alias("exams"),
    )
    loaded = status.where(F.col("status") == "loaded").groupBy("load_id").agg(
        F.count_distinct("source_file").alias("loaded")
    )
    successors = u.where(F.col("replaces_load_id").isNotNull()).groupBy(
        F.col("replaces_load_id").alias("load_id")
    ).agg(F.min("load_id").alias("superseded_by"))
    out = loads.join(loaded, "load_id", "left").join(successors, "load_id", "left")
    return out.select(
        "load_id", "school_id", "grade", "loaded_at", "files",
        F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"), "exams", "superseded_by",
        F.col("superseded_by").isNull().alias("is_current"),
    )


def load_quality(status: DataFrame, quarantine: DataFrame) -> DataFrame:
    """One line per load: files by status and quarantined data rows by reason.

    A data team's rollup of the load's health: how many listed files loaded,
    how many were rejected and why, and how many data rows of loaded files
    became no fact and why.
    """
    files = status.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("files"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(f"files_{s}")
          for s in ("loaded", "missing", "bad_grade", "unreadable", "wrong_width", "bad_class", "empty")],
        F.sum("data_rows").alias("data_rows"), F.sum("fact_rows").alias("fact_rows"),
    )
    rows = quarantine.groupBy("load_id").agg(
        *[F.count(F.when(F.col("reason") == r, 1)).alias(f"rows_{r}")
          for r in ("nameless", "duplicate_key", "no_scores", "bad_class")]
    )
    out = files.join(rows, "load_id", "left")
    counts = [c for c in out.columns if c.startswith("rows_")]
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in counts else F.col(c) for c in out.columns])


def current_loads(uploads: DataFrame) -> DataFrame:
    """Load ids that no uploads row names as replaced."""
    u = uploads.select("load_id", "replaces_load_id")
    replaced = u.where(F.col("replaces_load_id").isNotNull()).select(F.col("replaces_load_id").alias("load_id"))
    return u.select("load_id").distinct().join(replaced.distinct(), "load_id", "left_anti")


# The exam list of every load in SQL over `uploads`, as a cross-check of exam_catalog.
EXAM_CATALOG_SQL = r"""
WITH u AS (
  SELECT DISTINCT upload_id, load_id, school_id, source_file, exam_label FROM uploads
), e AS (
  SELECT load_id, exam_label, min(school_id) AS school_id,
         CAST(regexp_extract(exam_label, '^\s*(\d+)', 1) AS INTEGER) AS exam_seq,
         count(DISTINCT source_file) AS n_files
  FROM u GROUP BY load_id, exam_label
)
SELECT load_id, school_id, exam_seq, exam_label, n_files,
       count(*) OVER (PARTITION BY load_id) AS n_exams,
       exam_seq = min(exam_seq) OVER (PARTITION BY load_id) AS is_first,
       exam_seq = max(exam_seq) OVER (PARTITION BY load_id) AS is_last
FROM e
"""
