"""Turns the stored documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
stored before the next stage reads it.  All but the last return documents with
the columns they came with.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from examlens.llm import exact_dedup, mixing, packing, simhash, toxicity
from examlens.llm.common import stage
from examlens.session import tune_session
from examlens.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents predicted toxic, by a model learned from the labelled ones."""
    tune_session(spark)
    labels = read_table(spark, data_dir, "labels").where(~toxicity.is_held_out())
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    tune_session(spark)
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with close SimHash fingerprints."""
    tune_session(spark)
    return simhash.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources come near their target weights."""
    tune_session(spark)
    return mixing.take_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack their token ids into sequences."""
    tune_session(spark)
    return packing.pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("simhash near-dedup", without_near_copies),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(tune_session(spark), data_dir, "documents")
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
