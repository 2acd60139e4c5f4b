"""Reading the input tables, each a Parquet file or folder, and telling what changed in them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UPLOAD_SCHEMA = ("upload_id long, load_id long, school_id long, grade int, file_pos int, source_file string, "
                 "exam_label string, loaded_at timestamp, replaces_load_id long")
UPLOAD_COLUMNS = [column.split()[0] for column in UPLOAD_SCHEMA.split(", ")]


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` under `data_dir` (a `<name>.parquet` file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def folder_key(data_dir: str) -> str:
    """A stable key for an input folder: local paths made absolute, URIs kept as given."""
    return data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)


def load_signatures(uploads: DataFrame, sheet_files: DataFrame) -> DataFrame:
    """(load_id, signature): a hash of each load's upload rows and of the size and time of its files.

    It changes when a file arrives late or is stored again; repeated upload rows leave it as it is.
    """
    files = sheet_files.select(F.col("path").alias("source_file"), "length", "modification_time")
    typed = [F.col(name).cast(type_).alias(name) for name, type_ in (c.split() for c in UPLOAD_SCHEMA.split(", "))]
    rows = uploads.select(*typed).distinct().join(files, "source_file", "left")
    return rows.groupBy("load_id").agg(F.bit_xor(F.xxhash64(*UPLOAD_COLUMNS, "length", "modification_time")).alias("signature"))
