"""Keeping the fact table current as uploads and files arrive.

A *maintained store* holds these tables under one root folder:

``uploads``       every upload row received;
``arrived``       paths of files whose arrival was announced, where files are a stream too;
``replaced``      loads that a corrected re-load names as replaced;
``facts``, ``trend``, ``status``
                  lenient facts, section trend and file status;
``applied``       the inputs each load was last built from, as one hash.

Every table lies in a fixed number of buckets, by a hash of the load.  So the
store has the same number of folders however many loads it holds, and a batch
reads and rewrites only the buckets of the loads it touches.

Applying a batch (:func:`apply_uploads`) rebuilds the loads it concerns from
every upload row seen so far for them.  So a late or repeated upload row changes
nothing beyond the loads concerned, and applying rows twice leaves the store
unchanged.  The new contents of all buckets are complete under ``pending``
before the first one is replaced; a job that stops halfway is finished by the
next.  :func:`apply_changes` finds the loads whose upload rows or files differ
from what the store was built from, such as files that arrived late.

A corrected re-load supersedes an earlier load, whose facts and trend are then
removed, in whatever order the two arrive.

The streaming job reads ``uploads``, and if asked ``sheet_files`` as well, with
Structured Streaming and applies each micro-batch through ``foreachBatch``.
Store and checkpoint lie in the shared work folder under a name made from the
input folder, so another application resumes where the last one stopped.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens import layouts
from examlens.operators import cleaning, summaries
from examlens.session import job_dir, tune_session, write_partitioned
from examlens.sources.sheets import scan_grids
from examlens.sources.tables import UPLOAD_COLUMNS, UPLOAD_SCHEMA, folder_key, load_signatures, read_table, table_path

SCHEMAS = {
    "uploads": UPLOAD_SCHEMA,
    "arrived": "path string",
    "replaced": "load_id long",
    "facts": cleaning.FACT_SCHEMA,
    "trend": "load_id long, subject string, section string, exam_seq int, rows long, mean_correct double",
    "status": cleaning.STATUS_SCHEMA,
    "applied": "load_id long, signature long",
}

# Cells that facts and status no longer need once a row's key and numbers are known.
SPENT_CELLS = [name for name in layouts.bound_columns() if name not in ("student_name", "class_label")]

# Part of the store's folder name; a new number leaves stores with other tables alone.
LAYOUT_VERSION = 3


@dataclass
class MaintainedStore:
    """A maintained fact store under `root`; `buckets` stays the same for its lifetime."""

    root: str
    buckets: int = 32

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def bucket(self, key: str) -> Column:
        """The bucket of a load (or of a path, where there is no load)."""
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def buckets_of(self, df: DataFrame, key: str) -> list[int]:
        """The buckets that the rows of `df` belong to, at most `buckets` numbers."""
        return [r[0] for r in df.select(self.bucket(key)).distinct().collect()]

    def read(self, spark: SparkSession, table: str, buckets: list[int] | None = None) -> DataFrame:
        """A table, or only some of its buckets, whose folders alone are then read."""
        columns = [column.split()[0] for column in SCHEMAS[table].split(", ")]
        rows = spark.read.schema(f"{SCHEMAS[table]}, bucket int").parquet(self.path(table))
        if buckets is not None:
            rows = rows.where(F.col("bucket").isin(buckets))
        return rows.where(F.col(columns[0]).isNotNull()).select(*columns)

    def replace(self, spark: SparkSession, tables: dict[str, DataFrame], buckets: list[int]) -> None:
        """Put the rows of `tables` in place of all that these tables have in `buckets`.

        A row without values stands in every bucket, so that one which loses its
        last row is replaced too; readers skip it.
        """
        every = spark.createDataFrame([(b,) for b in buckets], "bucket int")
        for table, rows in tables.items():
            key = "load_id" if "load_id" in rows.columns else "path"
            rows = rows.withColumn("bucket", self.bucket(key)).unionByName(every, allowMissingColumns=True)
            write_partitioned(rows, self.path("pending", table), ["bucket"])
        self._set_pending(spark, list(tables))
        self.finish(spark)

    def _set_pending(self, spark: SparkSession, tables: list[str]) -> None:
        spark.createDataFrame([(t,) for t in tables], "name string").coalesce(1).write.mode("overwrite").parquet(self.path("to_apply"))

    def finish(self, spark: SparkSession) -> None:
        """Move pending buckets into their tables, also those that an earlier job left behind."""
        pending = [r.name for r in spark.read.schema("name string").parquet(self.path("to_apply")).collect()]
        for table in pending:
            rows = spark.read.schema(f"{SCHEMAS[table]}, bucket int").parquet(self.path("pending", table))
            write_partitioned(rows, self.path(table), ["bucket"], replace_only_written=True)
        if pending:
            self._set_pending(spark, [])

    def create(self, spark: SparkSession) -> None:
        """Make the tables that do not exist yet, without rows."""
        for table, schema in SCHEMAS.items():
            spark.createDataFrame([], f"{schema}, bucket int").write.mode("ignore").partitionBy("bucket").parquet(self.path(table))
        spark.createDataFrame([], "name string").write.mode("ignore").parquet(self.path("to_apply"))


def listed_contents(listed: DataFrame, sheet_files: DataFrame) -> DataFrame:
    """Path and content of the stored files that `listed` names.

    The school is part of the path, so a file table partitioned by school is
    read only for the schools concerned.
    """
    school = F.regexp_extract("source_file", "school_code=([^/]+)/", 1)
    wanted = listed.select(F.col("source_file").alias("path"), school.alias("school_code")).distinct()
    return sheet_files.join(wanted, ["path", "school_code"], "left_semi").select("path", "content")


def load_tables(spark: SparkSession, uploads: DataFrame, sheet_files: DataFrame,
                staging: str) -> tuple[DataFrame, DataFrame]:
    """(facts, status) of the loads listed in `uploads`.

    The files are decoded once and their keyed rows staged as Parquet at
    `staging`, which both outputs read; the staged copy also cuts the lineage
    back to the raw bytes.
    """
    listed = cleaning.listed_files(uploads)
    rows = cleaning.sheet_rows(cleaning.attach_grids(listed, scan_grids(listed_contents(listed, sheet_files))))
    keyed = cleaning.keyed_rows(rows).drop(*SPENT_CELLS)
    keyed.write.mode("overwrite").parquet(staging)
    rows = spark.read.schema(keyed.schema).parquet(staging)
    files, keyed = cleaning.file_checks(rows), rows.where(~F.col("is_file"))
    facts = cleaning.lenient_facts(keyed.where("first"))
    status = cleaning.ingest_status(files, cleaning.file_flags(keyed), facts)
    return facts, status


def _kept(df: DataFrame, path: str) -> DataFrame:
    """`df` written to `path` and read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def apply_uploads(spark: SparkSession, batch: DataFrame, sheet_files: DataFrame, store: MaintainedStore,
                  arrived: DataFrame | None = None) -> None:
    """Merge upload rows into the store, and rebuild the loads that they or newly arrived files concern.

    `arrived` has the paths of files that arrived with this batch.  Files are
    then used once their arrival was announced; without it, as soon as
    `sheet_files` has them.
    """
    tune_session(spark)
    store.create(spark)
    store.finish(spark)
    batch = _kept(batch.select(*UPLOAD_COLUMNS).distinct(), store.path("batch"))
    rebuilt = batch.select("load_id")
    if arrived is not None:
        arrived = _kept(arrived.select("path").distinct(), store.path("batch_files"))
        buckets = store.buckets_of(arrived, "path")
        known = store.read(spark, "arrived", buckets).unionByName(arrived).distinct()
        sheet_files = sheet_files.join(store.read(spark, "arrived").unionByName(arrived).distinct(), "path", "left_semi")
        listing = store.read(spark, "uploads").select("load_id", F.col("source_file").alias("path"))
        rebuilt = rebuilt.unionByName(listing.join(arrived, "path", "left_semi").select("load_id"))
    rebuilt = _kept(rebuilt.distinct(), store.path("rebuilt"))
    named = batch.select(F.col("replaces_load_id").alias("load_id")).where("load_id is not null")
    touched = store.buckets_of(rebuilt.unionByName(named), "load_id")

    uploads = store.read(spark, "uploads", touched).unionByName(batch).distinct()
    replaced = store.read(spark, "replaced", touched).unionByName(named).distinct()
    own = uploads.join(rebuilt, "load_id", "left_semi")
    facts, status = load_tables(spark, own, sheet_files, store.path("staging"))
    live = facts.join(replaced, "load_id", "left_anti")

    def others(table: str, gone: DataFrame) -> DataFrame:
        return store.read(spark, table, touched).join(gone, "load_id", "left_anti")

    outdated = rebuilt.unionByName(replaced).distinct()
    trend = summaries.section_trend(live)
    store.replace(spark, {
        "uploads": uploads,
        "replaced": replaced,
        "facts": others("facts", outdated).unionByName(live),
        "trend": others("trend", outdated).unionByName(trend),
        "status": others("status", rebuilt).unionByName(status.select(*cleaning.STATUS_COLUMNS)),
        "applied": others("applied", rebuilt).unionByName(load_signatures(own, sheet_files)),
    }, touched)
    # Last, so that a batch cut short before finds its files new again.
    if arrived is not None:
        store.replace(spark, {"arrived": known}, buckets)


def apply_changes(spark: SparkSession, uploads: DataFrame, sheet_files: DataFrame, store: MaintainedStore) -> None:
    """Apply the loads of `uploads` whose upload rows or files are not those the store was built from."""
    tune_session(spark)
    store.create(spark)
    store.finish(spark)
    changed = load_signatures(uploads, sheet_files).join(store.read(spark, "applied"), ["load_id", "signature"], "left_anti")
    changed = _kept(changed.select("load_id"), store.path("changed"))
    if not changed.isEmpty():
        apply_uploads(spark, uploads.join(changed, "load_id", "left_semi"), sheet_files, store)


def current_facts(spark: SparkSession, store: MaintainedStore) -> DataFrame:
    """The maintained fact table: facts of every load not superseded."""
    return store.read(spark, "facts")


def current_status(spark: SparkSession, store: MaintainedStore) -> DataFrame:
    """The maintained status table: every listed file of every load applied, superseded or not."""
    return store.read(spark, "status")


def current_trend(spark: SparkSession, store: MaintainedStore) -> DataFrame:
    """The maintained section trend over current loads."""
    return store.read(spark, "trend")


def table_stream(spark: SparkSession, path: str, columns: list[str], max_files_per_trigger: int | None = None) -> DataFrame:
    """Columns of the Parquet file or folder at `path` as a stream."""
    reader = spark.readStream.schema(spark.read.parquet(path).select(*columns).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, because a stream takes a single file only from a pattern.
    folder, name = os.path.split(path.rstrip("/"))
    return reader.parquet(os.path.join(folder, f"{{{name}}}"))


def uploads_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Upload rows as a stream from the Parquet file or folder at `path`."""
    return table_stream(spark, path, UPLOAD_COLUMNS, max_files_per_trigger)


def run_stream(spark: SparkSession, uploads: DataFrame, sheet_files: DataFrame, store: MaintainedStore,
               checkpoint: str, available_now: bool = True, arrivals: DataFrame | None = None):
    """Start the streaming load: every micro-batch is applied to the store.

    `arrivals` is a stream of the paths of files that reach storage.  Both
    streams then form one, so that a single checkpoint covers them; the contents
    are looked up in `sheet_files` once a file and its listing have arrived,
    however long that takes.
    """
    stream = uploads
    if arrivals is not None:
        stream = uploads.select(*UPLOAD_COLUMNS).unionByName(arrivals.select("path"), allowMissingColumns=True)

    def each_batch(batch: DataFrame, _: int) -> None:
        if arrivals is None:
            apply_uploads(spark, batch, sheet_files, store)
        else:
            apply_uploads(spark, batch.where("load_id is not null"), sheet_files, store, batch.where("path is not null"))

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _root(spark: SparkSession, data_dir: str, kind: str) -> str:
    digest = hashlib.sha1(folder_key(data_dir).encode()).hexdigest()[:12]
    return job_dir(spark, f"maintained-{LAYOUT_VERSION}", f"{kind}-{digest}")


def replace_superseded_loads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new and changed loads of `data_dir` into its maintained store; return the current facts."""
    store = MaintainedStore(os.path.join(_root(spark, data_dir, "upsert"), "store"))
    apply_changes(spark, read_table(spark, data_dir, "uploads"), read_table(spark, data_dir, "sheet_files"), store)
    return current_facts(spark, store)


def _streamed(spark: SparkSession, data_dir: str) -> MaintainedStore:
    """Stream what is new in `data_dir` into its store, then take in files that came after their upload rows."""
    tune_session(spark)
    root = _root(spark, data_dir, "stream")
    store = MaintainedStore(os.path.join(root, "store"))
    files = read_table(spark, data_dir, "sheet_files")
    stream = uploads_stream(spark, table_path(data_dir, "uploads"))
    run_stream(spark, stream, files, store, os.path.join(root, "checkpoint")).awaitTermination()
    apply_changes(spark, store.read(spark, "uploads"), files, store)
    return store


def stream_ingest_loads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the uploads of `data_dir` through the maintained store; return its current facts."""
    return current_facts(spark, _streamed(spark, data_dir))


def stream_section_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the uploads of `data_dir`; return the maintained section trend over current loads."""
    return current_trend(spark, _streamed(spark, data_dir))


def stream_late_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both the uploads and the files of `data_dir`, in any order of arrival; return the current facts."""
    tune_session(spark)
    root = _root(spark, data_dir, "both-streams")
    store = MaintainedStore(os.path.join(root, "store"))
    store.create(spark)
    run_stream(spark, uploads_stream(spark, table_path(data_dir, "uploads")), read_table(spark, data_dir, "sheet_files"), store,
               os.path.join(root, "checkpoint"), arrivals=table_stream(spark, table_path(data_dir, "sheet_files"), ["path"])).awaitTermination()
    return current_facts(spark, store)
