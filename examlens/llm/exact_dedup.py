"""Exact duplicates found through a minimal perfect hash over repeated digests.

The index holds one slot for each digest known to repeat.  Keys are dealt to
shards of about 500; each shard picks a *pilot* number for every bucket of
keys so that all its keys land on different slots 0..n-1.  A slot stores the
full digest and the document that stays.  A lookup fetches its bucket's pilot,
computes the slot and compares the stored digest byte for byte, so a text the
index never saw is recognised as such; those group among themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens.llm.common import stage
from examlens.session import tune_session
from examlens.sources.tables import read_table

KEYS_PER_SHARD = 500
BUCKETS = 256
PILOTS = 1 << 16
PRIME = (1 << 31) - 1
FOLD = 65_521


def text_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, sha): the SHA-256 of each whole text in UTF-8; a null text counts as empty."""
    return docs.select("doc_id", F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256).alias("sha"))


def _part(first: int) -> F.Column:
    """28 bits of the digest, from hex digit `first`."""
    return F.conv(F.substring("sha", first, 7), 16, 10).cast("long")


def _addressed(digests: DataFrame, shards: int) -> DataFrame:
    """Add the numbers that place a digest: its shard, its bucket and the two parts of its slot."""
    return digests.select(
        "*",
        F.pmod(_part(1) * (1 << 28) + _part(8), F.lit(shards)).alias("shard"),
        F.pmod(_part(15), F.lit(BUCKETS)).alias("bucket"),
        _part(22).alias("x"), (_part(29) + 1).alias("y"),
    )


def _slots(x: np.ndarray, y: np.ndarray, pilot, width: int) -> np.ndarray:
    """The slots of keys under a pilot; :func:`find_repeats` states the same sum in SQL."""
    mixed = (x + pilot * y) % PRIME
    return mixed * (mixed % FOLD + 1) % PRIME % width


def place_shard(keys: pd.DataFrame) -> pd.DataFrame:
    """Choose the pilots of one shard, fullest buckets first, and give each key its slot."""
    width = len(keys)
    taken = np.zeros(width, bool)
    pilots = np.arange(PILOTS, dtype=np.int64)
    slot, pilot = np.zeros(width, np.int64), np.zeros(width, np.int64)
    x, y = keys["x"].to_numpy(), keys["y"].to_numpy()
    buckets = keys.groupby("bucket").indices
    for rows in sorted(buckets.values(), key=len, reverse=True):
        for start in range(0, PILOTS, 2048):
            p = pilots[start : start + 2048, None]
            to = np.sort(_slots(x[rows], y[rows], p, width), axis=1)
            free = ~taken[to].any(axis=1) & (to[:, 1:] != to[:, :-1]).all(axis=1)
            if free.any():
                pilot[rows] = start + int(free.argmax())
                break
        else:
            raise ValueError("no pilot places these digests; rebuild with fewer keys per shard")
        slot[rows] = _slots(x[rows], y[rows], pilot[rows], width)
        taken[slot[rows]] = True
    return keys.assign(width=width, pilot=pilot, slot=slot)[["shard", "bucket", "pilot", "width", "slot", "sha", "keep_id", "group_size"]]


def build_index(repeated: DataFrame) -> tuple[DataFrame, int]:
    """The hash index over distinct digests: one row per slot, with its bucket's pilot; and its number of shards.

    `repeated` has (sha, keep_id, group_size), a row per digest.
    """
    repeated = stage(repeated, "repeated")
    shards = repeated.count() // KEYS_PER_SHARD + 1
    schema = "shard long, bucket long, pilot long, width long, slot long, sha string, keep_id long, group_size long"
    return stage(_addressed(repeated, shards).groupBy("shard").applyInPandas(place_shard, schema), "index"), shards


def find_repeats(digests: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """Look every document's digest up: (doc_id, sha, keep_id, group_size), the last two null for texts not in the index."""
    pilots = index.select("shard", "bucket", "pilot", "width").distinct()
    slots = index.select("shard", "slot", F.col("sha").alias("stored"), "keep_id", "group_size")
    found = (
        _addressed(digests, shards)
        .join(pilots, ["shard", "bucket"], "left")
        .withColumn("mixed", F.expr(f"(x + pilot * y) % {PRIME}"))
        .withColumn("slot", F.expr(f"mixed * (mixed % {FOLD} + 1) % {PRIME} % width"))
        .join(slots, ["shard", "slot"], "left")
    )
    same = F.col("stored") == F.col("sha")
    return found.select("doc_id", "sha", F.when(same, F.col("keep_id")).alias("keep_id"), F.when(same, F.col("group_size")).alias("group_size"))


def group_copies(docs: DataFrame) -> DataFrame:
    """Group the documents whose texts are identical; of each group the largest doc_id stays.

    Returns a row per row of `docs`: doc_id, keep_id, group_size, kept,
    text_sha256.  Null and empty texts are one group.  Other columns are never
    looked at.  Rows that repeat a doc_id count separately and share their fate.
    """
    digests = stage(text_digests(docs), "digests")
    sizes = digests.groupBy("sha").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    index, shards = build_index(sizes.where("group_size > 1"))
    looked_up = stage(find_repeats(digests, index, shards), "lookups")
    new = looked_up.where("group_size is null").select("doc_id", "sha")
    alone = new.join(new.groupBy("sha").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "sha")
    return (
        looked_up.where("group_size is not null").unionByName(alone)
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256"))
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that stay, with all their columns."""
    dropped = group_copies(docs).where("not kept").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")


def exact_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all stored documents."""
    return group_copies(read_table(tune_session(spark), data_dir, "documents"))
