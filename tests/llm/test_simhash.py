"""Close fingerprints: no link is lost, and chance hardly brings others together."""

import numpy as np
from pyspark.sql import functions as F

from examlens.llm import simhash


def test_links_join_all_close_fingerprints_and_few_meet_by_chance(spark):
    rng = np.random.default_rng(5)
    lone = rng.integers(0, 1 << 64, 20_000, np.uint64)
    near = lone[:300].copy()
    for i in range(300):  # made-up near copies, 1 to 5 bits apart
        for bit in rng.choice(64, 1 + i % 5, replace=False):
            near[i] ^= np.uint64(1) << np.uint64(bit)
    fps = spark.createDataFrame([(int(x),) for x in np.concatenate([lone, near]).view(np.int64)], "fp long")
    links = {frozenset((r.a, r.b)) for r in simhash.close_links(fps).collect()}
    signed = [a.view(np.int64).tolist() for a in (lone[:300], near)]
    assert links == {frozenset(p) for i, p in enumerate(zip(*signed, strict=True)) if i % 5 < 4}
    met = simhash.block_balls(fps, 4).groupBy("key").agg(F.count("*").alias("n")).where("n > 2").count()
    assert met == 0


def test_keys_are_made_once(spark, monkeypatch):
    """Also where more than two fingerprints share a key."""
    made, keys = spark.sparkContext.accumulator(0), simhash.block_balls

    def counted(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(simhash, "block_balls", lambda fps, distance: keys(fps, distance).mapInArrow(counted, "key long, fp long"))
    fps = spark.createDataFrame([(0,), (1,), (2,), (4,), (1 << 40,)], "fp long")
    assert simhash.close_links(fps).count() >= 4
    assert made.value == keys(fps, 4).count()
