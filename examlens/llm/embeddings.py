"""Near-duplicate vectors found with a forest of random-projection trees.

Every tree splits the vectors of a label again and again at the median of a
random projection, until no part exceeds the leaf size.  Vectors close to a cut
go to both sides, and each tree cuts differently, so close vectors meet in some
leaf.  A part so tight that any cut would separate close vectors stays whole,
whatever its size.  Inside a leaf all cosines are computed, in large leaves
block against block.  A pair that meets in several leaves counts in the first
one only, which each vector can tell from the list of leaves it belongs to; so
links are counted without ever listing them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens.llm.common import stage
from examlens.llm.components import connected_components
from examlens.session import tune_session
from examlens.sources.tables import read_table

THRESHOLD = 0.93
TREES = 6
LEAF = 1000
SPILL, MOST_SPILL = 0.1, 0.25
REACH = 1.5
BLOCK = 4096
LEVELS = 40
SEED = 11


@lru_cache(maxsize=64)
def _directions(dimensions: int, tree: int, seed: int) -> np.ndarray:
    """The random directions of one tree, one for each level."""
    return np.random.default_rng([seed, tree, dimensions]).standard_normal((LEVELS, dimensions))


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, unit): vectors that can link to others, scaled to length 1 in double precision.

    Null labels, null or zero vectors and those with a null or non-finite
    component drop out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, units = [], [], []
            for vec_id, label, values in zip(batch.column("vec_id").to_pylist(), batch.column("label").to_pylist(), batch.column("embedding").to_pylist(), strict=True):
                if not values or None in values:
                    continue
                vector = np.array(values, np.float64)
                largest = np.abs(vector).max()
                if not np.isfinite(vector).all() or not largest:
                    continue
                vector /= largest
                ids.append(vec_id)
                labels.append(label)
                units.append((vector / np.sqrt(vector @ vector)).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(labels, pa.int64()), pa.array(units, pa.binary())], ["vec_id", "label", "unit"])

    chosen = vectors.where("label is not null and embedding is not null").selectExpr("vec_id", "cast(label as long) label", "embedding")
    return chosen.mapInArrow(run, "vec_id long, label long, unit binary")


def grow_forest(units: DataFrame, threshold: float = THRESHOLD, trees: int = TREES, leaf: int = LEAF, seed: int = SEED) -> DataFrame:
    """(tree, leaf, n, id): the leaves of every vector in every tree, with their sizes.

    `units` has id, label and unit; vectors of different labels or dimensions
    never share a leaf.  All parts of one level are cut together: their cuts
    are quantiles, found by aggregation.  The heights along each level's
    direction form a column of their own, so a level reads only its own.

    The heights of two vectors differ by about their distance.  The strip that
    goes to both sides is therefore at least `REACH` times as wide as the
    distance of the farthest vectors that link.  Where such a strip reaches
    beyond the middle half of a part, the part becomes a leaf.
    """
    strip = REACH * float(np.sqrt(max(0, 2 - 2 * threshold)))
    columns = [f"height_{level}" for level in range(LEVELS)]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            units_ = [np.frombuffer(u, np.float64) for u in batch.column("unit").to_pylist()]
            for tree in range(trees):
                heights = np.array([_directions(len(u), tree, seed) @ u for u in units_], np.float32)
                size = pa.array([len(u) for u in units_], pa.int64())
                where = [pa.array([tree] * len(units_), pa.int32()), batch.column("label"), size, batch.column("id")]
                yield pa.RecordBatch.from_arrays(where + [pa.array(h) for h in heights.T.copy()], ["tree", "label", "size", "id", *columns])

    schema = "tree int, label long, size long, id long, " + ", ".join(f"{c} float" for c in columns)
    heights = stage(units.select("id", "label", "unit").mapInArrow(project, schema), "heights")
    parts = heights.select("tree", F.xxhash64("label", "size").alias("part"), "id")
    done = None
    for column in columns:
        parts = stage(parts.join(heights.select("tree", "id", F.col(column).alias("height")), ["tree", "id"]), "parts")
        quantiles = F.percentile_approx("height", [0.5 - MOST_SPILL, 0.5 - SPILL, 0.5, 0.5 + SPILL, 0.5 + MOST_SPILL], 1000)
        cuts = parts.groupBy("tree", "part").agg(F.count("*").alias("n"), quantiles.alias("q"))
        cuts = cuts.select("tree", "part", "n", "q", F.least(F.expr("q[1]"), F.expr("q[2]") - strip / 2).alias("low"), F.greatest(F.expr("q[3]"), F.expr("q[2]") + strip / 2).alias("high"))
        whole = (F.col("n") <= leaf) | F.expr("low < q[0] or high > q[4]") | F.lit(column == columns[-1])
        cuts = stage(cuts.select("tree", "part", "n", "low", "high", whole.alias("whole")), "cuts")
        placed = parts.join(cuts, ["tree", "part"])
        leaves = placed.where("whole").select("tree", "part", "n", "id")
        done = leaves if done is None else done.unionByName(leaves)
        if cuts.where("not whole").isEmpty():
            break
        sides = F.expr("filter(array(if(height <= high, 0, null), if(height > low, 1, null)), s -> s is not null)")
        halves = placed.where("not whole").withColumn("side", F.explode(sides))
        parts = halves.select("tree", F.xxhash64("part", "side").alias("part"), "id")
    return done.select("tree", F.xxhash64("tree", "part").alias("leaf"), "n", "id")


def meet_in_blocks(members: DataFrame, block: int = BLOCK) -> DataFrame:
    """Deal every leaf into blocks of about `block` vectors and bring each two blocks together.

    Adds block (the vector's own), one and other (the two blocks that meet).
    """
    blocks = F.ceil(F.col("n") / block)
    dealt = members.withColumn("block", F.pmod(F.xxhash64("id"), blocks)).withColumn("_met", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    return dealt.withColumn("one", F.least("block", "_met")).withColumn("other", F.greatest("block", "_met")).drop("_met", "n")


def compare_blocks(members: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between two blocks of a leaf, or within one: for each vector how many new links it has here, counting copies, and the smallest id that these links reach."""
    # In the order of ids, so the first vector of a group has its smallest id.
    members = members.sort_values("id", ignore_index=True)
    vectors = np.stack([np.frombuffer(u, np.float64) for u in members["unit"]])
    ids, copies, block = members["id"].to_numpy(), members["copies"].to_numpy(np.float64), members["block"].to_numpy()
    links, first_reached = np.zeros(len(ids), np.int64), np.arange(len(ids))

    # The leaves of earlier trees, and earlier ones of this tree, where a pair may have met before.
    earlier = [own[own < members["leaf"].iloc[0]] for own in map(np.asarray, members["leaves"])]
    _, column, times = np.unique(np.concatenate(earlier), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times > 1)
    owner = np.repeat(np.arange(len(ids)), [len(own) for own in earlier])
    inside = np.isin(column, shared)
    before = np.zeros((len(ids), max(1, len(shared))), np.float32)
    before[owner[inside], np.searchsorted(shared, column[inside])] = 1
    # Vectors of the most common earlier leaf have all met there.
    together = before[:, before.sum(axis=0).argmax()] > 0

    def compare(rows: np.ndarray, columns: np.ndarray) -> None:
        for first in range(0, len(rows) if len(columns) else 0, 256):
            some = rows[first : first + 256]
            new = (vectors[some] @ vectors[columns].T >= threshold) & (some[:, None] != columns)
            if new.any():
                new &= before[some] @ before[columns].T == 0
                links[some] += (new @ copies[columns]).astype(np.int64)
                apart = new & (first_reached[columns] != first_reached[some][:, None])
                for row in np.flatnonzero(apart.any(axis=1)):
                    joined = np.zeros(len(ids), bool)
                    joined[first_reached[columns[new[row]]]] = joined[first_reached[some[row]]] = True
                    first_reached[joined[first_reached]] = joined.argmax()

    one, other = block == members["one"].iloc[0], block == members["other"].iloc[0]
    for rows, columns in [(one, other)] if (one == other).all() else [(one, other), (other, one)]:
        compare(np.flatnonzero(rows & ~together), np.flatnonzero(columns))
        compare(np.flatnonzero(rows & together), np.flatnonzero(columns & ~together))
    return pd.DataFrame({"id": ids, "links": links, "smallest": ids[first_reached]})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD, trees: int = TREES, leaf: int = LEAF) -> DataFrame:
    """Link vectors of equal label whose cosine reaches `threshold`, and group them.

    Returns a row per row of `vectors`: vec_id, n_links, component_id (the
    smallest vec_id reachable) and kept (it is the row's own).  Vectors that
    can't be compared (see :func:`unit_vectors`) have no links.  Vectors of the
    same direction are compared once and counted as often as they occur.
    """
    units = stage(unit_vectors(vectors), "units")
    classes = stage(units.groupBy("label", "unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "directions")
    forest = stage(grow_forest(classes, threshold, trees, leaf), "leaves")
    carried = classes.join(forest.groupBy("id").agg(F.sort_array(F.collect_list("leaf")).alias("leaves")), "id").select("id", "copies", "unit", "leaves")
    members = meet_in_blocks(forest.select("leaf", "n", "id").join(carried, "id"))
    met = members.groupBy("leaf", "one", "other").applyInPandas(lambda m: compare_blocks(m, threshold), "id long, links long, smallest long")
    met = stage(met.where("links > 0 or smallest <> id"), "met")
    groups = connected_components(met.select(F.col("id").alias("a"), F.col("smallest").alias("b")))
    counted = classes.join(met.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    members = units.join(counted.select("label", "unit", "id", "copies", "links", "component"), ["label", "unit"])
    found = members.select(F.col("vec_id").alias("_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    out = vectors.select("vec_id").join(found, F.col("vec_id") == F.col("_id"), "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all stored embeddings."""
    return near_duplicate_vectors(read_table(tune_session(spark), data_dir, "embeddings"))
