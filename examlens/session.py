"""Spark session settings and the shared working folder.

The library never creates a session behind the caller's back; jobs take the
session they are given.  :func:`tune_session` sets the runtime SQL options the
plans rely on (adaptive execution with skew-join splitting and runtime
broadcast conversion), and :func:`work_dir` returns the shared folder where
jobs write their tables: the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

# Runtime options the plans are written for.  Adaptive execution re-plans joins
# from measured stage sizes: a side that turns out small becomes a broadcast,
# and a skewed partition (one hot school or load) is split across tasks.
RUNTIME_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Batches for Python workers hold whole texts and files; small ones bound the memory on both sides.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL options the library's plans expect."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable by Python workers of a local session.

    Workbook decoding runs in Python workers, which import this package.  On a
    cluster the package is installed on every node; a local session gets a zip
    of it through ``addPyFile`` once per application.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="examlens-py-")
    archive = shutil.make_archive(os.path.join(folder, "examlens"), "zip", os.path.dirname(package), "examlens")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def local_session(app: str = "examlens", cpus: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and timing runs (UI off, small shuffle width)."""
    spark = (
        SparkSession.builder.master(f"local[{cpus}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return tune_session(spark)


def work_dir(spark: SparkSession) -> str:
    """The shared folder jobs write into: the session's checkpoint directory.

    On a cluster this is the folder named by ``spark.checkpoint.dir``.  Only a
    local session that has none gets a fresh local folder, registered as its
    checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all nodes share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="examlens-"))
        configured = spark.sparkContext.getCheckpointDir()
    return configured.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of :func:`work_dir` for one job's tables."""
    return os.path.join(work_dir(spark), "examlens", *parts)


def write_partitioned(df, path: str, columns: list[str], replace_only_written: bool = False) -> None:
    """Overwrite Parquet at `path` partitioned by `columns`, about one file per partition.

    The rebalance hint shuffles rows by the partition columns so each output
    folder is written by few tasks instead of every task writing a small file
    into every folder; adaptive execution splits an oversized (hot) partition
    into several files and coalesces small ones.

    By default the whole table is replaced.  With `replace_only_written`, only
    the partitions present in `df` are replaced (dynamic partition overwrite),
    which is how a maintained table takes an upsert.
    """
    mode = "dynamic" if replace_only_written else "static"
    (df.hint("rebalance", *columns).write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy(*columns).parquet(path))
