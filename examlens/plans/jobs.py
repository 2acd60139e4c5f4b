"""Query jobs: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` holds the input tables (uploads, sheet_files, schools as Parquet).
The first job run for a folder in an application stages its files
(:func:`examlens.plans.load.store_for`) in the shared work folder, where the
first job that needs a fact table writes it; every job then reads those stored tables, so partition
pruning on load and exam applies and no job re-decodes the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens import layouts as L
from examlens.operators import catalogs, cleaning, comparisons, exam_reports, fairness, identities, printing, progress, reports, summaries
from examlens.operators.cleaning import FACT_COLUMNS
from examlens.plans.load import LoadStore, store_for
from examlens.session import tune_session
from examlens.sources import scan_csv_sheets, scan_sheets, scan_xlsx_sheets
from examlens.sources.tables import read_table


def _store(spark: SparkSession, data_dir: str) -> LoadStore:
    tune_session(spark)
    return store_for(spark, data_dir)


def stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lenient fact table of `data_dir`."""
    return _store(spark, data_dir).read(spark, "facts").select(*FACT_COLUMNS)


def stored_strict_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict fact table of `data_dir`."""
    return _store(spark, data_dir).read(spark, "facts_strict").select(*FACT_COLUMNS)


def _current_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored facts of the loads that no later load replaces."""
    current = catalogs.current_loads(_table(spark, data_dir, "uploads"))
    return stored_facts(spark, data_dir).join(current, "load_id", "left_semi")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _store(spark, data_dir).read(spark, name)


def _exams(spark, data_dir):
    return _table(spark, data_dir, "exams")


def _facts_pos(spark, data_dir):
    return reports.with_file_pos(stored_facts(spark, data_dir), _table(spark, data_dir, "file_checks"))


def _catalog(spark, data_dir):
    return catalogs.subject_catalog(stored_facts(spark, data_dir))


def _load_grades(spark, data_dir):
    return _table(spark, data_dir, "file_checks").select("load_id", F.col("grade").cast("int")).distinct()


def _kept_rows(spark, data_dir):
    return _table(spark, data_dir, "data_rows").where("first")


# --- scans and load steps -------------------------------------------------

def scan_sheets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_sheets(read_table(tune_session(spark), data_dir, "sheet_files"))


def scan_csv_sheets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_csv_sheets(read_table(tune_session(spark), data_dir, "sheet_files"))


def scan_xlsx_sheets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_xlsx_sheets(read_table(tune_session(spark), data_dir, "sheet_files"))


def validate_sheet_width_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.validate_sheet_width(_table(spark, data_dir, "file_checks"))


def bind_grade_layout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    bound = _table(spark, data_dir, "bound_rows")
    return bound.select("load_id", "source_file", "exam_seq", "row_no", *L.bound_columns())


def coerce_student_no_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.coerce_student_no(_table(spark, data_dir, "bound_rows"))


def resolve_student_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = _table(spark, data_dir, "data_rows").where(F.col("student_name").isNotNull())
    return keyed.select("load_id", "source_file", "row_no", "student_no", "name_norm", "student_key")


def dedup_first_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = _kept_rows(spark, data_dir)
    return kept.select("load_id", "source_file", "student_key", "row_no", "dropped")


def long_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.long_measures(_kept_rows(spark, data_dir))


def unparsed_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.unparsed_measures(_kept_rows(spark, data_dir))


def load_exam_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_facts(spark, data_dir)


def load_exam_facts_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_strict_facts(spark, data_dir)


def ingest_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "status").select(*cleaning.STATUS_COLUMNS)


def quarantine_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "quarantine")


def exam_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogs.exam_catalog(read_table(spark, data_dir, "uploads").dropDuplicates(["upload_id"]))


def load_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogs.load_quality(_table(spark, data_dir, "status"), _table(spark, data_dir, "quarantine"))


def load_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogs.load_history(_table(spark, data_dir, "uploads"), _table(spark, data_dir, "status"))


# --- catalogs and summaries -----------------------------------------------

def subject_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _catalog(spark, data_dir)


def section_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogs.section_catalog(stored_facts(spark, data_dir))


def student_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.student_count(stored_facts(spark, data_dir), stored_strict_facts(spark, data_dir))


def mean_correct_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.mean_correct(stored_strict_facts(spark, data_dir))


def max_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.max_scores(stored_facts(spark, data_dir))


def section_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.section_means(stored_facts(spark, data_dir))


def section_subject_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.section_subject_means(stored_strict_facts(spark, data_dir))


def best_worst_section_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.best_worst_section(summaries.section_means(stored_facts(spark, data_dir)))


def top_correct_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_correct(stored_facts(spark, data_dir))


def top_wrong_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_wrong(stored_facts(spark, data_dir))


def top_correct_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_correct_strict(stored_strict_facts(spark, data_dir))


def exam_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.exam_overview(stored_facts(spark, data_dir))


def section_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.section_trend(stored_facts(spark, data_dir))


def subject_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.subject_coverage(stored_facts(spark, data_dir), _exams(spark, data_dir),
                                      _load_grades(spark, data_dir))


def approx_student_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.approx_student_count(_table(spark, data_dir, "student_sketches"))


def grade_layout_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.grade_layout_mismatch(stored_facts(spark, data_dir), _load_grades(spark, data_dir))


def name_number_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.name_number_conflicts(stored_facts(spark, data_dir))


def section_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.section_changes(stored_facts(spark, data_dir))


def exam_participation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    roster = reports.latest_roster(_facts_pos(spark, data_dir))
    return summaries.exam_participation(stored_facts(spark, data_dir), _exams(spark, data_dir), roster)


# --- progress ---------------------------------------------------------------

def progress_first_last_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress.progress_first_last(stored_facts(spark, data_dir), _exams(spark, data_dir))


def top_improvers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress.top_improvers(progress_first_last_job(spark, data_dir))


def top_decliners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress.top_decliners(progress_first_last_job(spark, data_dir))


def net_progress_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress.net_progress(stored_facts(spark, data_dir), _exams(spark, data_dir))


def unmatched_endpoint_students_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress.unmatched_endpoint_students(stored_facts(spark, data_dir), _exams(spark, data_dir))


def progress_by_subject_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress.progress_by_subject(stored_strict_facts(spark, data_dir), _exams(spark, data_dir))


def strict_top_improvers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress.strict_top_improvers(progress_by_subject_job(spark, data_dir))


def strict_top_decliners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress.strict_top_decliners(progress_by_subject_job(spark, data_dir))


def section_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress.section_comparison(stored_strict_facts(spark, data_dir), _exams(spark, data_dir))


# --- rosters and cards ------------------------------------------------------

def latest_roster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_roster(_facts_pos(spark, data_dir))


def sorted_roster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    r = reports.sorted_roster(_facts_pos(spark, data_dir))
    return r.select("load_id", "scope_section", "student_key", "student_name", "section", "roster_pos", "students")


def lookup_student_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "report_requests")
    return reports.lookup_student_facts(stored_facts(spark, data_dir), latest_roster_job(spark, data_dir), requests)


def student_picker_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.student_picker(latest_roster_job(spark, data_dir))


def report_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_grid(_facts_pos(spark, data_dir), _exams(spark, data_dir), _catalog(spark, data_dir))


def student_report_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fp = _facts_pos(spark, data_dir)
    return reports.student_report_cards(fp, _exams(spark, data_dir), _catalog(spark, data_dir),
                                        reports.latest_roster(fp))


def batch_report_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-school cards, written with one folder per load under the load store."""
    store = _store(spark, data_dir)
    fp = _facts_pos(spark, data_dir)
    cards = reports.batch_report_cards(fp, _exams(spark, data_dir), _catalog(spark, data_dir),
                                       reports.sorted_roster(fp))
    path = store.path("cards_school")
    reports.write_cards(cards, path, ["load_id"])
    return reports.read_cards(spark, path, cards.schema)


def section_cards_every_section_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards of every section, written with one folder per load and section under the load store."""
    store = _store(spark, data_dir)
    fp = _facts_pos(spark, data_dir)
    cards = reports.section_cards_every_section(fp, _exams(spark, data_dir), _catalog(spark, data_dir),
                                                reports.sorted_roster(fp))
    path = store.path("cards_section")
    reports.write_cards(cards, path, ["load_id", "section"])
    return reports.read_cards(spark, path, cards.schema)


def printed_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards of every section as HTML documents, a file each under the load store."""
    store = _store(spark, data_dir)
    fp, exams = _facts_pos(spark, data_dir), _exams(spark, data_dir)
    cards = reports.section_cards_every_section(fp, exams, _catalog(spark, data_dir), reports.sorted_roster(fp))
    path = store.path("cards_printed")
    printing.write_documents(printing.section_documents(cards, exams), path)
    return printing.read_documents(spark, path)


def student_subject_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.student_subject_series(stored_facts(spark, data_dir), _catalog(spark, data_dir))


def single_exam_report_job(spark: SparkSession, data_dir: str, subject: str | None = None) -> DataFrame:
    return exam_reports.single_exam_report(stored_facts(spark, data_dir), _catalog(spark, data_dir), subject)


def multi_exam_report_job(spark: SparkSession, data_dir: str, subject: str | None = None) -> DataFrame:
    fp = _facts_pos(spark, data_dir)
    exams, catalog = _exams(spark, data_dir), _catalog(spark, data_dir)
    cards = reports.batch_report_cards(fp, exams, catalog, reports.sorted_roster(fp))
    return exam_reports.multi_exam_report(stored_facts(spark, data_dir), exams, catalog, cards, subject)


def strict_exam_report_job(spark: SparkSession, data_dir: str, subject: str | None = None) -> DataFrame:
    return exam_reports.strict_exam_report(stored_strict_facts(spark, data_dir), _exams(spark, data_dir), subject)


def requested_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "report_requests")
    return exam_reports.requested_reports(requests, stored_facts(spark, data_dir), _exams(spark, data_dir),
                                          _catalog(spark, data_dir))


# --- comparisons beyond one load ----------------------------------------------

def reload_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.reload_changes(_facts_pos(spark, data_dir), _table(spark, data_dir, "uploads"))


def total_mismatches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.total_mismatches(stored_facts(spark, data_dir))


def school_subject_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.school_subject_summary(_current_facts(spark, data_dir), _load_grades(spark, data_dir),
                                              read_table(spark, data_dir, "schools"))


def student_ranks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.student_ranks(_current_facts(spark, data_dir), _load_grades(spark, data_dir),
                                     read_table(spark, data_dir, "schools"))


def answer_key_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.answer_key_coverage(_table(spark, data_dir, "file_checks"))


def adjusted_exam_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fairness.adjusted_exam_means(_current_facts(spark, data_dir), _load_grades(spark, data_dir))


def score_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fairness.score_percentiles(_current_facts(spark, data_dir), _load_grades(spark, data_dir))


def section_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    exams = _exams(spark, data_dir)
    return fairness.section_growth(progress.progress_first_last(_current_facts(spark, data_dir), exams), exams, _load_grades(spark, data_dir))


def predicted_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fairness.predicted_totals(_current_facts(spark, data_dir), _exams(spark, data_dir), _load_grades(spark, data_dir))


# --- split students -----------------------------------------------------------

def relink_split_students_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return identities.relink_split_students(stored_facts(spark, data_dir))


def misspelled_students_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return identities.misspelled_students(stored_facts(spark, data_dir), latest_roster_job(spark, data_dir))
