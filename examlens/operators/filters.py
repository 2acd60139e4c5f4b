"""Small composable selections over fact tables.

The jobs apply these selections inside their plans; they are exposed so a
caller can compose their own analysis (one subject, one section, the two
endpoint exams) on any fact table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_subject(facts: DataFrame, subject: str | None = None) -> DataFrame:
    """Facts of one subject, or all subjects when `subject` is None."""
    return facts if subject is None else facts.where(F.col("subject") == F.lit(subject))


def filter_section(facts: DataFrame, section: str | None = None) -> DataFrame:
    """Facts sat in one section (exact text), or the whole school when `section` is None."""
    return facts if section is None else facts.where(F.col("section") == F.lit(section))


def filter_endpoint_exams(facts: DataFrame, exams: DataFrame) -> DataFrame:
    """Facts of each load's first and last listed exam (rejected files count as listed)."""
    ends = exams.groupBy("load_id").agg(F.min("exam_seq").alias("_first"), F.max("exam_seq").alias("_last"))
    f = facts.join(ends, "load_id")
    return f.where(F.col("exam_seq").isin(F.col("_first"), F.col("_last"))).drop("_first", "_last")


def union_exams(*facts: DataFrame) -> DataFrame:
    """UNION ALL of fact tables aligned by column name (missing columns null)."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)


def score_delta(first: Column | str, last: Column | str) -> Column:
    """Last correct count minus first; null when either is null."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return last - first
