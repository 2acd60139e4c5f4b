"""Fact tables and file status against the plain-Python restatement of the rules."""

import os

import pytest

from examlens.plans import jobs
from tests import brute
from tests.conftest import data_dir


def index(rows, key):
    return {tuple(r[k] for k in key): r for r in rows}


def same(got, exp, key):
    g, e = index(got, key), index(exp, key)
    assert len(g) == len(got) and set(g) == set(e)
    for k, row in e.items():
        for c, v in row.items():
            assert brute.close(v, g[k][c]), (k, c, v, g[k][c])


@pytest.fixture(scope="module")
def expected():
    return {name: brute.load(data_dir(name)) for name in ("odd", "sf0.001")}


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_lenient_facts(spark, expected, name):
    got = [r.asDict() for r in jobs.load_exam_facts_job(spark, data_dir(name)).collect()]
    same(got, expected[name][0], ["load_id", "source_file", "student_key", "subject"])


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_strict_facts(spark, expected, name):
    got = [r.asDict() for r in jobs.load_exam_facts_strict_job(spark, data_dir(name)).collect()]
    same(got, expected[name][1], ["load_id", "source_file", "student_no", "student_name", "class_label", "subject"])


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_status(spark, expected, name):
    got = [r.asDict() for r in jobs.ingest_status_job(spark, data_dir(name)).collect()]
    same(got, expected[name][2], ["load_id", "source_file"])


def test_quarantine_accounts_for_every_row(spark, odd_dir):
    status = jobs.ingest_status_job(spark, odd_dir).where("status = 'loaded'")
    bound = jobs.bind_grade_layout_job(spark, odd_dir).join(status.select("load_id", "source_file"),
                                                              ["load_id", "source_file"], "left_semi")
    facts = jobs.load_exam_facts_job(spark, odd_dir)
    q = jobs.quarantine_rows_job(spark, odd_dir)
    kept = facts.select("load_id", "source_file", "student_key").distinct().count()
    assert bound.count() == kept + q.count()
    reasons = {r.reason for r in q.select("reason").distinct().collect()}
    assert reasons <= {"nameless", "duplicate_key", "no_scores", "bad_class"}


def test_rerun_replaces_output(spark, small_dir):
    from examlens.plans.load import run_load, store_for
    from examlens.sources.tables import read_table
    store = store_for(spark, small_dir)
    before = store.read(spark, "facts").count()
    run_load(spark, read_table(spark, small_dir, "uploads"), read_table(spark, small_dir, "sheet_files"), store)
    assert store.read(spark, "facts").count() == before


def test_tables_are_made_when_first_read(spark, small_dir, tmp_path):
    import shutil
    from examlens.plans import load
    for name in ("uploads", "sheet_files"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), tmp_path)
    whole = load.store_for(spark, small_dir)
    store = load.store_for(spark, str(tmp_path))
    assert store.pending == set(load.DERIVED_TABLES)
    assert jobs.max_scores_job(spark, str(tmp_path)).exceptAll(jobs.max_scores_job(spark, small_dir)).isEmpty()
    assert store.pending == set(load.DERIVED_TABLES) - {"facts"}
    # Another application finds the finished tables and makes the others.
    later = load.LoadStore(store.root)
    later.pending = set(load.DERIVED_TABLES) - later.finished(spark)
    assert later.pending == store.pending
    for table in load.DERIVED_TABLES[::-1]:
        if table != "student_sketches":
            got, want = later.read(spark, table), whole.read(spark, table)
            assert got.count() == want.count() and sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert later.pending == {"student_sketches"}


@pytest.mark.parametrize("table", ["facts", "facts_strict"])
def test_folders_do_not_grow_with_loads(spark, tmp_path, table):
    from examlens.operators.cleaning import FACT_COLUMNS, FACT_SCHEMA
    from examlens.plans.load import LOAD_PARTS, LoadStore
    store = LoadStore(str(tmp_path))
    facts = spark.range(300).selectExpr("id div 3 load_id", "cast(id % 3 as int) exam_seq")
    whole = spark.createDataFrame([], FACT_SCHEMA).unionByName(facts, allowMissingColumns=True)
    store.write_facts(whole, table)
    folders = {folder for folder, _, files in os.walk(store.path(table)) if any(f.endswith(".parquet") for f in files)}
    assert len(folders) <= 3 * LOAD_PARTS
    assert all("exam_seq=" in f for f in folders)
    assert store.read(spark, table).select(*FACT_COLUMNS).exceptAll(whole).isEmpty() and store.read(spark, table).count() == 300


def test_strict_facts_use_the_numbers_already_read(spark, small_dir):
    from examlens import layouts
    from examlens.operators import cleaning
    cells = [c for c in layouts.bound_columns() if c not in ("no_text", "student_name", "class_label")]
    rows = jobs._table(spark, small_dir, "data_rows").drop(*cells)
    assert cleaning.strict_facts(rows).exceptAll(jobs.load_exam_facts_strict_job(spark, small_dir)).isEmpty()
