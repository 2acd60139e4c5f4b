"""From listed files to the fact table: file checks, binding, keys, dedup, melt.

Grain of the fact table: one row per (load, file, student, subject) with the
student's correct, wrong and net counts.  Two cleaning profiles exist:

* ``lenient`` matches students by number, or by normalised name when the
  number is missing, keeps a file's first row per student and drops rows
  without a name;
* ``strict`` keeps only rows with a numeric student number, averages rows
  repeated under one number, name and class, and keeps complete rows only.

The file is the unit of rejection: a missing, unreadable or mis-sized file, or
one with a malformed class, loads nothing and is reported by
:func:`ingest_status`.  Windows are partitioned by file (bounded size), never
by load or school, so a hot school does not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlens import layouts as L
from examlens.functions import (
    exam_seq_of_label,
    is_plain_number,
    normalize_name,
    plain_number,
    split_class,
    truncate_number,
)
from examlens.sources.sheets import fit_cells

FACT_SCHEMA = ("load_id long, school_id long, exam_seq int, exam_label string, source_file string, "
               "student_key string, student_no long, student_name string, class_label string, grade string, "
               "section string, subject string, correct double, wrong double, net double")
FACT_COLUMNS = [column.split()[0] for column in FACT_SCHEMA.split(", ")]

STATUS_SCHEMA = ("load_id long, source_file string, exam_seq int, status string, width int, data_rows long, "
                 "fact_rows long")
STATUS_COLUMNS = [column.split()[0] for column in STATUS_SCHEMA.split(", ")]

FIRST_DATA_ROW = 5


def listed_files(uploads: DataFrame) -> DataFrame:
    """One row per (load_id, source_file) listed in uploads, copies counted once."""
    u = uploads.dropDuplicates(["upload_id"])
    attrs = F.struct("file_pos", "upload_id", "school_id", "grade", "exam_label", "loaded_at", "replaces_load_id")
    per_file = u.groupBy("load_id", "source_file").agg(F.min_by(attrs, F.struct("file_pos", "upload_id")).alias("a"))
    return per_file.select(
        "load_id", "source_file", "a.school_id", "a.grade", "a.file_pos", "a.exam_label",
        exam_seq_of_label("a.exam_label").alias("exam_seq"), "a.loaded_at", "a.replaces_load_id",
    )


def expected_width(grade: Column) -> Column:
    """Column count of the grade's layout, null for a grade without a layout."""
    expr = None
    for g in sorted(L.GRADE_SUBJECTS):
        expr = (F.when(grade == g, F.lit(L.grade_width(g))) if expr is None
                else expr.when(grade == g, F.lit(L.grade_width(g))))
    return expr


def attach_grids(listed: DataFrame, grids: DataFrame) -> DataFrame:
    """Listed files with their scanned grid and the file-level checks before binding.

    `precheck` is the first failing check among missing, bad_grade, unreadable
    and wrong_width, or null when the file can be bound.  Found files are an
    inner join of the file list onto the scanned grids, so the grids stay where
    they were decoded whenever the list is small enough to broadcast; missing
    files come from an anti-join on paths alone.
    """
    g = grids.select(F.col("path").alias("source_file"), "failed", "width", "format", "grid")
    found = g.join(listed, "source_file").withColumn("found", F.lit(True))
    missing = listed.join(grids.select(F.col("path").alias("source_file")), "source_file", "left_anti").select(
        *listed.columns, F.lit(None).cast("boolean").alias("failed"), F.lit(None).cast("int").alias("width"),
        F.lit(None).cast("string").alias("format"), F.lit(None).cast("array<array<string>>").alias("grid"),
        F.lit(None).cast("boolean").alias("found"),
    )
    files = found.unionByName(missing)
    exp = expected_width(F.col("grade"))
    precheck = (
        F.when(F.col("found").isNull(), F.lit("missing"))
        .when(exp.isNull(), F.lit("bad_grade"))
        .when(F.col("failed"), F.lit("unreadable"))
        .when(F.col("width") != exp, F.lit("wrong_width"))
    )
    read = F.col("found").isNotNull() & exp.isNotNull() & ~F.col("failed")
    return files.select(
        *listed.columns,
        F.when(read, F.col("width")).alias("width"),
        exp.alias("expected"),
        precheck.alias("precheck"),
        F.when(read, F.greatest(F.size("grid") - F.lit(FIRST_DATA_ROW), F.lit(0))).cast("bigint").alias("data_rows"),
        F.when(read, F.col("grid")).alias("grid"),
    )


def validate_sheet_width(files: DataFrame) -> DataFrame:
    """Header width against the grade layout for every present, readable file of a known grade."""
    checked = files.where(F.col("precheck").isNull() | (F.col("precheck") == "wrong_width"))
    return checked.select(
        "load_id", "source_file", F.col("grade").cast("int").alias("grade"), F.col("width").cast("int").alias("width"),
        F.col("expected").cast("int").alias("expected"), (F.col("width") == F.col("expected")).alias("ok"),
    )


def _bind(cells: Column, grade: Column, name: str) -> Column:
    """Cell of bound column `name` for the row's grade layout (null if the grade lacks it)."""
    expr = None
    for g in sorted(L.GRADE_SUBJECTS):
        pos = L.position_map(g).get(name)
        if pos is None:
            continue
        value = cells[pos]
        expr = F.when(grade == g, value) if expr is None else expr.when(grade == g, value)
    return expr.alias(name)


FILE_COLUMNS = ["load_id", "source_file", "school_id", "grade", "file_pos", "exam_label", "exam_seq", "loaded_at",
                "replaces_load_id", "width", "expected", "precheck", "data_rows"]

# Physical rows above the data that a file's verdict row keeps: question counts and the answer key.
HEAD_ROWS = {"question_cells": 3, "key_cells": 4}


def sheet_rows(files: DataFrame) -> DataFrame:
    """One pass over the files: a verdict row per file (`is_file` true) and its bound data rows.

    Each file's grid is exploded once with a leading empty slot: slot 0 carries
    the file-level columns and the cells of the rows in `HEAD_ROWS`, the others
    the physical rows.  Only data rows (physical row 5 on) of files that can be
    bound get cells, named by the grade layout.
    """
    bindable = F.col("precheck").isNull()
    heads = [F.when(bindable, fit_cells(F.get("grid", F.lit(row)), F.col("width"))).alias(name) for name, row in HEAD_ROWS.items()]
    slots = F.concat(F.array(F.lit(None).cast("array<string>")),
                     F.coalesce(F.when(F.col("precheck").isNull(), F.col("grid")),
                                F.array().cast("array<array<string>>")))
    # What stands beside a generator is computed for each of its rows, so the heads come first.
    files = files.select(*FILE_COLUMNS, *heads, slots.alias("_slots"))
    exploded = files.select(*FILE_COLUMNS, *HEAD_ROWS, F.posexplode("_slots").alias("_slot", "_row"))
    exploded = exploded.where((F.col("_slot") == 0) | (F.col("_slot") > FIRST_DATA_ROW))
    cells = fit_cells(F.col("_row"), F.col("width"))
    exploded = exploded.select("*", cells.alias("_cells"))
    bound = [_bind(F.col("_cells"), F.col("grade"), name) for name in L.bound_columns()]
    return exploded.select(
        *FILE_COLUMNS, (F.col("_slot") == 0).alias("is_file"),
        *[F.when(F.col("_slot") == 0, F.col(name)).alias(name) for name in HEAD_ROWS],
        F.when(F.col("_slot") > 0, F.col("_slot") - 1).cast("int").alias("row_no"), *bound,
    )


def file_checks(rows: DataFrame) -> DataFrame:
    """The file-level rows of :func:`sheet_rows`."""
    return rows.where("is_file").select(*FILE_COLUMNS, *HEAD_ROWS)


def bound_rows(rows: DataFrame, keep: tuple[str, ...] = ("school_id", "exam_label")) -> DataFrame:
    """The data rows of :func:`sheet_rows`, cells named by the grade layout."""
    return rows.where(~F.col("is_file")).select(
        "load_id", "source_file", "exam_seq", "row_no", *keep, *L.bound_columns()
    )


def coerce_student_no(bound: DataFrame) -> DataFrame:
    """Integer student number (0 when not a plain number) and the strict keep flag."""
    return bound.select(
        "load_id", "source_file", "row_no", "no_text",
        F.coalesce(truncate_number("no_text"), F.lit(0)).alias("student_no"),
        is_plain_number("no_text").alias("strict_kept"),
    )


def measure_structs(numeric: bool = True) -> Column:
    """Array of (subject, correct, wrong, net) for every subject of any layout."""
    items = []
    for subject, slug in L.SUBJECT_SLUGS.items():
        vals = [F.col(f"{slug}_{m}") for m in L.MEASURE_NAMES]
        if numeric:
            vals = [plain_number(v) for v in vals]
        items.append(
            F.struct(F.lit(subject).alias("subject"), *[v.alias(m) for v, m in zip(vals, L.MEASURE_NAMES)])
        )
    return F.array(*items)


def scored_subjects() -> Column:
    """Subjects of the row with at least one numeric measure."""
    return F.filter(
        measure_structs(), lambda s: s["correct"].isNotNull() | s["wrong"].isNotNull() | s["net"].isNotNull()
    )


def long_measures(kept: DataFrame) -> DataFrame:
    """One numeric value per kept row, subject and measure (headers split at their last space)."""
    items = []
    for subject, slug in L.SUBJECT_SLUGS.items():
        for header, m in zip(L.MEASURE_HEADERS, L.MEASURE_NAMES):
            subj, meas = L.split_header(f"{subject} {header}")
            items.append(F.struct(F.lit(subj).alias("subject"), F.lit(meas).alias("measure"),
                                  plain_number(f"{slug}_{m}").alias("value")))
    melted = kept.select("load_id", "source_file", "row_no", "student_key", F.inline(F.array(*items)))
    return melted.where(F.col("value").isNotNull())


def _two_hyphens(c: Column) -> Column:
    return F.coalesce(c.rlike("-[^-]*-"), F.lit(False))


def keyed_rows(rows: DataFrame) -> DataFrame:
    """Sheet rows with their keys and the per-file verdicts of the lenient profile.

    Adds `student_no`, `name_norm` and `student_key` (null for nameless rows),
    `first` (the file's first row of its key), `dropped` (other rows of that key
    in the file), `_subjects` (subjects with a numeric measure) and
    `bad_class_file`: true when any first row with a score has two hyphens in
    its class, which rejects the whole file.

    Every window is partitioned by file alone; per-key facts come from the order
    inside the file (the previous row's key, the count of rows sharing the key).
    So all windows need one clustering by file, which the join that brought
    the file's rows together usually provides already, and a file's size is
    bounded.
    """
    named = F.col("student_name").isNotNull()
    no = F.coalesce(truncate_number("no_text"), F.lit(0))
    norm = F.when(named, normalize_name("student_name"))
    rows = rows.select("*", no.alias("student_no"), norm.alias("name_norm"))
    key = F.when(named, F.when(F.col("student_no") > 0, F.col("student_no").cast("string")).otherwise(F.col("name_norm")))
    rows = rows.withColumn("student_key", key)
    per_file = Window.partitionBy("load_id", "source_file")
    in_key_order = per_file.orderBy("student_key", "row_no")
    same_key = per_file.orderBy("student_key").rangeBetween(Window.currentRow, Window.currentRow)
    previous_key = F.lag("student_key").over(in_key_order)
    rows = rows.select(
        "*",
        (named & ~previous_key.eqNullSafe(F.col("student_key"))).alias("first"),
        F.when(named, F.count(F.lit(1)).over(same_key) - 1).alias("dropped"),
        scored_subjects().alias("_subjects"),
    )
    reaching = F.col("first") & (F.size("_subjects") > 0)
    return rows.withColumn("bad_class_file", F.max(reaching & _two_hyphens(F.col("class_label"))).over(per_file))


def lenient_facts(rows: DataFrame) -> DataFrame:
    """The lenient fact table from the first rows of :func:`keyed_rows`."""
    good = rows.where(~F.col("bad_class_file") & F.col("class_label").contains("-"))
    grade, section = split_class(F.col("class_label"))
    facts = good.select(
        "load_id", "school_id", "exam_seq", "exam_label", "source_file", "student_key", "student_no",
        "student_name", "class_label", grade.alias("grade"), section.alias("section"), F.inline("_subjects"),
    )
    return facts.select(*FACT_COLUMNS)


def file_flags(rows: DataFrame) -> DataFrame:
    """(load_id, source_file, bad_class) for every bound file with keyed rows."""
    return rows.groupBy("load_id", "source_file").agg(F.max("bad_class_file").alias("bad_class"))


def strict_facts(keyed: DataFrame) -> DataFrame:
    """The strict fact table from all data rows: numeric numbers only, repeats averaged, complete rows only.

    A file gives nothing if a numbered, named row with a score has two hyphens
    in its class.  Rows that only the lenient profile keeps have no say in that.
    """
    rows = keyed.where(is_plain_number("no_text") & F.col("student_name").isNotNull() & F.col("class_label").isNotNull())
    rejected = rows.where(_two_hyphens(F.col("class_label")) & (F.size("_subjects") > 0))
    rows = rows.join(rejected.select("load_id", "source_file").distinct(), ["load_id", "source_file"], "left_anti")
    group = ["load_id", "school_id", "source_file", "exam_seq", "exam_label", "student_no", "student_name", "class_label", "subject"]
    number = F.coalesce(truncate_number("no_text"), F.lit(0)).alias("student_no")
    melted = [number if c == "student_no" else c for c in group[:-1]] + [F.inline("_subjects")]
    # Equal numbers and names have equal keys, so a row that is alone with its key is its own average.
    # Adding 0 turns -0 into 0, as an average does.
    alone = rows.where("dropped = 0").select(*melted).select(*group, *[(F.col(m) + F.lit(0.0)).alias(m) for m in L.MEASURE_NAMES])
    repeats = rows.where("dropped > 0").select(*melted).groupBy(*group).agg(*[F.avg(m).alias(m) for m in L.MEASURE_NAMES])
    merged = alone.unionByName(repeats)
    grade, section = split_class(F.col("class_label"))
    merged = merged.where(F.col("class_label").contains("-")).select("*", grade.alias("grade"), section.alias("section"))
    complete = merged.where(
        is_plain_number("grade") & F.col("section").isNotNull() & F.col("correct").isNotNull() & F.col("wrong").isNotNull()
    )
    return complete.select(
        *[F.col("student_no").cast("string").alias("student_key") if c == "student_key" else F.col(c) for c in FACT_COLUMNS]
    )


def ingest_status(files: DataFrame, flags: DataFrame, facts: DataFrame) -> DataFrame:
    """One status row per listed file: loaded, or the first reason it did not load."""
    counts = facts.groupBy("load_id", "source_file").agg(F.count(F.lit(1)).alias("_facts"))
    s = files.join(flags, ["load_id", "source_file"], "left").join(counts, ["load_id", "source_file"], "left")
    status = (
        F.when(F.col("precheck").isNotNull(), F.col("precheck"))
        .when(F.coalesce(F.col("bad_class"), F.lit(False)), F.lit("bad_class"))
        .when(F.coalesce(F.col("_facts"), F.lit(0)) == 0, F.lit("empty"))
        .otherwise(F.lit("loaded"))
    )
    return s.select(
        "load_id", "source_file", "exam_seq", status.alias("status"), F.col("width").cast("int").alias("width"),
        "data_rows",
        F.when(status == "loaded", F.col("_facts")).otherwise(F.lit(0)).cast("bigint").alias("fact_rows"),
    )


def quarantine_rows(keyed: DataFrame, status: DataFrame) -> DataFrame:
    """Data rows of loaded files that became no fact, with the first reason they were dropped."""
    loaded = status.where(F.col("status") == "loaded").select("load_id", "source_file")
    rows = keyed.join(loaded, ["load_id", "source_file"], "left_semi")
    reason = (
        F.when(F.col("student_name").isNull(), F.lit("nameless"))
        .when(~F.col("first"), F.lit("duplicate_key"))
        .when(F.size("_subjects") == 0, F.lit("no_scores"))
        .when(~F.coalesce(F.col("class_label").contains("-"), F.lit(False)), F.lit("bad_class"))
    )
    return rows.select("load_id", "source_file", "row_no", "student_key", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
