"""Mixing sources to target weights in whole blocks of words.

Every source gets a target number of words.  Sainte-Laguë apportionment turns
targets into integer numbers of equal blocks: the next block always goes to
whoever has the highest quotient target / (2 * blocks + 1).  The same rule then
deals a source's blocks to its shards.  Inside a shard documents lie in a
seeded random order, and its quota is taken from the front, going round again
when the quota is larger than the shard.
"""

from __future__ import annotations

import heapq
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlens.llm.common import stage
from examlens.session import tune_session
from examlens.sources.tables import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 64
SHARD_DOCS = 4000
SEED = 7


def apportion(shares: list[float], seats: int) -> list[int]:
    """Deal `seats` by Sainte-Laguë: always to the highest share / (2 * seats held + 1); ties go to the first."""
    total = sum(shares)
    if not total or seats <= 0:
        return [0] * len(shares)
    # Nobody can end below this: together these seats are no more than there are.
    sure = max(0.0, seats - len(shares) / 2) / total
    held = [max(0, ceil(s * sure - 0.5)) for s in shares]
    queue = [(-s / (2 * h + 1), i) for i, (s, h) in enumerate(zip(shares, held, strict=True)) if s > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(held)):
        _, i = queue[0]
        held[i] += 1
        heapq.heapreplace(queue, (-shares[i] / (2 * held[i] + 1), i))
    return held


def target_words(sizes: list[int], weights: list[float], share: float = SHARE, most: float = MOST_REPEATS) -> list[float]:
    """Split `share` times all words by weight; a source stops at `most` times its size and the others share the excess."""
    targets = [0.0] * len(sizes)
    left, open_ = share * sum(sizes), [i for i, s in enumerate(sizes) if s]
    while open_:
        each = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if each * weights[i] > most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else each * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def _shard_quotas(shards: pd.DataFrame) -> pd.DataFrame:
    """Deal one source's blocks to its shards by their numbers of words."""
    shards = shards.sort_values("shard")
    return shards.assign(quota=apportion(shards["words"].tolist(), int(shards["blocks"].iloc[0])))[["source", "shard", "words", "quota"]]


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, seed: int = SEED) -> DataFrame:
    """How many words of each document the mix takes.

    Sources, sorted by code point with null last, weigh `weights`, repeating;
    the mix has `share` times all words, and no source is taken more than
    twice.  Returns a row per row of `docs`: doc_id, size (words), source_size,
    target (of the source) and taken.  In each shard at most one document is
    taken in part.  Texts without words take nothing.  The same input always
    gives the same mix.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")
    sized = stage(docs.select("doc_id", "source", size.alias("size")), "sizes")
    # One row a source reaches the driver.
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    words = [r["words"] for r in sources]
    targets = target_words(words, [weights[i % len(weights)] for i in range(len(sources))], share)
    blocks = apportion(targets, round(sum(targets) / BLOCK_WORDS))
    rows = [(r["source"], r["words"], t, b, ceil(r["n"] / SHARD_DOCS)) for r, t, b in zip(sources, targets, blocks, strict=True)]
    plan = spark.createDataFrame(rows, "source string, source_size long, target double, blocks long, shards long")

    order = F.xxhash64("doc_id", F.lit(seed))
    dealt = sized.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source")).select("doc_id", "d.source", "size", "source_size", "target", "blocks", order.alias("at"), F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), "shards").alias("shard"))
    totals = dealt.groupBy("source", "shard").agg(F.sum("size").alias("words"), F.first("blocks").alias("blocks"))
    quotas = totals.groupBy("source").applyInPandas(_shard_quotas, "source string, shard long, words long, quota long")
    before = F.sum("size").over(Window.partitionBy("d.source", "d.shard").orderBy("at", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1))
    placed = dealt.alias("d").join(quotas.alias("q"), F.expr("d.source <=> q.source and d.shard = q.shard")).withColumn("before", F.coalesce(before, F.lit(0)))
    # Whole rounds of the shard first, then what is left of the quota from its front.
    rounds = F.expr("quota div greatest(1, ceil(words / %d))" % BLOCK_WORDS)
    rest = F.expr("(quota %% greatest(1, ceil(words / %d))) * %d" % (BLOCK_WORDS, BLOCK_WORDS))
    taken = F.least(F.lit(MOST_REPEATS) * F.col("size"), rounds * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - F.col("before"))))
    return placed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def take_mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, rounded to whole copies, with all its columns."""
    copies = mix_sources(docs).where("size > 0").select(F.col("doc_id").alias("_mixed"), F.expr("cast(round(taken / size) as int)").alias("_copies")).where("_copies > 0")
    return docs.join(copies, docs["doc_id"] == copies["_mixed"]).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_mixed", "_copies", "_copy")


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix over all stored documents."""
    return mix_sources(read_table(tune_session(spark), data_dir, "documents"))
