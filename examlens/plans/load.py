"""The load job: listed files -> scanned sheets -> bound rows -> fact tables.

Stage 1 decodes every stored file once and writes the flat ``keyed_rows``
staging table into the shared work folder: a verdict row per listed file and
its data rows with cells named by the grade layout, student keys and the
per-file lenient verdicts.  The verdict rows are also written as the small
``file_checks`` table; the data rows are read as ``bound_rows``.  Writing them cuts the lineage back to the raw bytes, so a
lost executor re-reads a staged table instead of re-decoding files.

Stage 2 derives, from the data rows, the lenient and strict fact tables
(partitioned by load and exam), the status of every listed file, the exam list
of every load, the quarantined rows and a sketch of each load's students.
:func:`store_for` leaves each of these tables to the first query that reads it,
so a query waits only for what it needs.

The tables lie under a name made from the input folder and a hash of its upload
rows and files.  So another application finds a finished load of the same inputs
and reads it, and one cut short is overwritten.
"""

from __future__ import annotations

import hashlib
import os
import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens.operators import catalogs, cleaning, summaries
from examlens.session import job_dir, tune_session, write_partitioned
from examlens.sources.sheets import scan_grids
from examlens.sources.tables import folder_key, load_signatures, read_table

# Tables of stage 2, each after those it is made from.
DERIVED_TABLES = ("facts", "file_flags", "student_sketches", "facts_strict", "status", "quarantine")
STORE_TABLES = ("uploads", "exams", "keyed_rows", "file_checks", *DERIVED_TABLES)

# Parts that the loads of a fact table are dealt into, each with a folder for every exam.
LOAD_PARTS = 16


@dataclass
class LoadStore:
    """Locations of the tables written by :func:`run_load`; those in `pending` are written when they are first read."""

    root: str
    pending: set[str] = field(default_factory=set, compare=False)
    _lock: threading.RLock = field(default_factory=threading.RLock, repr=False, compare=False)
    _frames: dict = field(default_factory=dict, repr=False, compare=False)

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """The stored table; its file listing is done once per store and reused.

        ``data_rows`` are the data rows of ``keyed_rows`` and ``bound_rows`` their
        cells named by the grade layout.
        """
        with self._lock:
            if table in self.pending:
                derive_table(spark, self, table)
                self.mark_finished(spark, table)
                self.pending.discard(table)
        key = (id(spark), table)
        if key not in self._frames:
            if table == "data_rows":
                self._frames[key] = self.read(spark, "keyed_rows").where(~F.col("is_file"))
            elif table == "bound_rows":
                self._frames[key] = cleaning.bound_rows(self.read(spark, "keyed_rows"))
            else:
                # A partitioned table without rows has no file to tell its columns.
                reader = spark.read.schema(cleaning.FACT_SCHEMA) if table in ("facts", "facts_strict") else spark.read
                self._frames[key] = reader.parquet(self.path(table))
        return self._frames[key]

    def write_facts(self, facts: DataFrame, table: str) -> None:
        """Write a fact table partitioned by load and exam.

        Loads share `LOAD_PARTS` parts, so the number of folders doesn't grow with
        the number of loads.
        """
        part = F.pmod(F.xxhash64("load_id"), F.lit(LOAD_PARTS)).cast("int")
        write_partitioned(facts.withColumn("load_part", part), self.path(table), ["load_part", "exam_seq"])

    def finished(self, spark: SparkSession) -> set[str]:
        """Names of the tables that are complete, here or by an earlier application."""
        spark.range(0).select(F.lit("").alias("name")).write.mode("ignore").parquet(self.path("finished"))
        return {r.name for r in spark.read.schema("name string").parquet(self.path("finished")).collect()}

    def mark_finished(self, spark: SparkSession, table: str) -> None:
        spark.range(1).select(F.lit(table).alias("name")).coalesce(1).write.mode("append").parquet(self.path("finished"))

    def forget(self) -> None:
        """Drop remembered file listings (after the tables were rewritten)."""
        self._frames.clear()


def stage_files(spark: SparkSession, uploads: DataFrame, sheet_files: DataFrame, store: LoadStore) -> None:
    """Stage 1: decode every listed file once and write the flat ``keyed_rows`` table.

    It holds one verdict row per listed file and every data row of a file that
    can be bound, with its key and the per-file lenient verdicts.  The join that
    brings a file's rows together already clusters them by file, so the
    per-file windows add no second shuffle.  The verdict rows are also written
    on their own as the small ``file_checks`` table.
    """
    listed = cleaning.listed_files(uploads)
    grids = scan_grids(sheet_files)
    rows = cleaning.keyed_rows(cleaning.sheet_rows(cleaning.attach_grids(listed, grids)))
    rows.write.mode("overwrite").parquet(store.path("keyed_rows"))
    files = cleaning.file_checks(store.read(spark, "keyed_rows"))
    files.write.mode("overwrite").parquet(store.path("file_checks"))


def derive_table(spark: SparkSession, store: LoadStore, table: str) -> None:
    """Stage 2 for one table: write it from the staged rows and the tables it needs."""
    read = lambda name: store.read(spark, name)
    if table == "facts":
        store.write_facts(cleaning.lenient_facts(read("data_rows").where("first")), table)
    elif table == "facts_strict":
        store.write_facts(cleaning.strict_facts(read("data_rows")), table)
    else:
        if table == "file_flags":
            rows = cleaning.file_flags(read("data_rows"))
        elif table == "student_sketches":
            rows = summaries.student_sketches(read("facts"))
        elif table == "status":
            rows = cleaning.ingest_status(read("file_checks"), read("file_flags"), read("facts"))
        else:
            rows = cleaning.quarantine_rows(read("data_rows"), read("status"))
        rows.write.mode("overwrite").parquet(store.path(table))


def stage_load(spark: SparkSession, uploads: DataFrame, sheet_files: DataFrame, store: LoadStore) -> None:
    """Write the upload rows, the exam list and the staged rows."""
    store.forget()
    uploads.dropDuplicates(["upload_id"]).write.mode("overwrite").parquet(store.path("uploads"))
    uploads = store.read(spark, "uploads")
    catalogs.exam_catalog(uploads).write.mode("overwrite").parquet(store.path("exams"))
    stage_files(spark, uploads, sheet_files, store)


def run_load(spark: SparkSession, uploads: DataFrame, sheet_files: DataFrame, store: LoadStore) -> LoadStore:
    """Run both stages of the load and write every table; returns the store."""
    store.pending.clear()
    stage_load(spark, uploads, sheet_files, store)
    for table in DERIVED_TABLES:
        derive_table(spark, store, table)
    return store


# Part of the folder name; a new number leaves loads with other tables alone.
LAYOUT_VERSION = 6

_BUILT: dict[tuple[str, str], LoadStore] = {}


def store_for(spark: SparkSession, data_dir: str, look_again: bool = False) -> LoadStore:
    """The load store of `data_dir`, staging its files unless that was done for the same inputs.

    An application looks at the inputs once; `look_again` makes it take in
    uploads and files that arrived since.
    """
    tune_session(spark)
    app = spark.sparkContext.applicationId
    key = (app, folder_key(data_dir))
    if key not in _BUILT or look_again:
        uploads, sheet_files = read_table(spark, data_dir, "uploads"), read_table(spark, data_dir, "sheet_files")
        inputs = load_signatures(uploads, sheet_files).agg(F.hex(F.bit_xor(F.xxhash64("load_id", "signature")))).first()[0]
        digest = hashlib.sha1(key[1].encode()).hexdigest()[:12]
        store = LoadStore(job_dir(spark, f"load-{LAYOUT_VERSION}", f"{digest}-{inputs}"))
        finished = store.finished(spark)
        if "keyed_rows" not in finished:
            stage_load(spark, uploads, sheet_files, store)
            store.mark_finished(spark, "keyed_rows")
        store.pending = set(DERIVED_TABLES) - finished
        _BUILT[key] = store
    return _BUILT[key]
