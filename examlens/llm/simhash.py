"""Near-duplicates by SimHash fingerprints that differ in few bits.

Fingerprints within `distance` bits are found by meeting in the middle: if two
of them differ in at most 4 bits, some value lies within 2 bits of both.  One
ball of radius 2 around 64 bits holds 2,081 values, so the search first narrows
down who needs one.  Cut the 64 bits into three blocks: of up to 4 differing
bits at least 2 fall into one block, so the other two blocks together differ in
at most 2.  Balls of radius 1 around each pair of blocks (131 values of 42 or 43
bits) therefore already bring every close pair together, and hardly any others.
A value shared by just two fingerprints is settled by comparing them.  Only
fingerprints that meet in larger groups send out their full ball, and there no
comparison of pairs is needed: all that share a value lie within `distance` of
each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlens.llm.common import stage, worker_state
from examlens.llm.components import connected_components
from examlens.session import tune_session
from examlens.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BLOCKS = (range(22), range(22, 43), range(43, 64))
# Letters A-Z become lower case, white space becomes a space.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))


def joined_words(text: bytes) -> bytes:
    """The lower-case words of a UTF-8 text with one space between them, without a list of words in memory."""
    data = np.frombuffer(text.translate(PLAIN), np.uint8)
    kept = data != 32
    kept[1:] |= kept[:-1].copy()
    return data[kept].tobytes().rstrip(b" ")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text's word shingles, as a signed number; 0 without words."""
    joined = joined_words(text)
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.append(0, gaps + 1)
    ends = np.append(gaps, len(joined))[min(shingle_words - 1, len(gaps)) :]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    # Very long texts are hashed in blocks, which bounds the memory they take.
    for first in range(0, len(ends), 10_000):
        spans = zip(starts[first : first + 10_000].tolist(), ends[first : first + 10_000].tolist())
        hashes = np.array([digest(joined[s:e], SEED) for s, e in spans], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(ends), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_state("fingerprints")
        for batch in batches:
            fps = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps, pa.int64())], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fp long")


def flips(places: Iterable[int], radius: int) -> np.ndarray:
    """All masks that flip at most `radius` of the bits at these places."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(places, r)]
    return np.array(masks, np.uint64).view(np.int64)


def _spread(fps: DataFrame, keys, rows: int) -> DataFrame:
    """(key, fp) for every key that `keys` makes of a column of fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_fps = batch.column("fp").to_numpy(zero_copy_only=False)
            for i in range(0, len(all_fps), rows):
                key = keys(all_fps[i : i + rows])
                yield pa.RecordBatch.from_arrays([pa.array(key.ravel()), pa.array(np.repeat(all_fps[i : i + rows], key.shape[1]))], ["key", "fp"])

    return fps.mapInArrow(run, "key long, fp long")


def block_balls(fps: DataFrame, distance: int) -> DataFrame:
    """Every value near each pair of blocks: within half the bits that may differ there."""
    radius = -(-(distance - -(-distance // 3)) // 2)
    pairs = [[*a, *b] for a, b in combinations(BLOCKS, 2)]
    areas = [(np.bitwise_or.reduce(flips(places, 1)), flips(places, radius)) for places in pairs]
    return _spread(fps, lambda fp: np.hstack([(fp & area)[:, None] ^ masks for area, masks in areas]), 4096)


def balls(fps: DataFrame, distance: int) -> DataFrame:
    """Every value within half the distance of each fingerprint."""
    masks = flips(range(64), distance // 2)
    return _spread(fps, lambda fp: fp[:, None] ^ masks, 64)


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie fingerprints that share a key to the first of them; rows come sorted by key, in batches that may cut a group."""
    last_key, last_first = None, None
    for batch in batches:
        key, fp = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "fp"))
        if not len(key):
            continue
        new = np.append(True, key[1:] != key[:-1])
        first = fp[np.flatnonzero(new)][np.cumsum(new) - 1]
        if key[0] == last_key:
            first[key == last_key] = last_first
        last_key, last_first = key[-1], first[-1]
        linked = np.unique(np.stack([fp, first])[:, fp != first], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(linked[0]), pa.array(linked[1])], ["a", "b"])


def close_links(fps: DataFrame, distance: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within `distance` bits; every link is a true one.

    `fps` has distinct fingerprints.  Not every close pair gets its own link,
    but any two are connected through links.
    """
    # One shuffle of the keys serves both groups of two and larger ones.
    sharing = F.count("*").over(Window.partitionBy("key"))
    met = stage(block_balls(fps, distance).withColumn("n", sharing).where("n > 1"), "met")
    pairs = met.where("n = 2").groupBy("key").agg(F.min("fp").alias("a"), F.max("fp").alias("b")).select("a", "b")
    pairs = pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    crowded = met.where("n > 2").select("fp").distinct()
    stars = balls(crowded, distance).repartition("key").sortWithinPartitions("key", "fp").mapInArrow(_stars, "a long, b long")
    return pairs.unionByName(stars).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Words are runs of anything but ASCII white space, with A-Z lowered.
    Returns a row per row of `docs`: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id of the group.  Texts without words
    (null, empty) have fingerprint zero and are linked like any other.
    `distance` is a multiple of 4.
    """
    if distance % 4:
        raise ValueError("distance must be a multiple of 4")
    prints = stage(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stage(prints.groupBy("fp").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    groups = connected_components(close_links(distinct.select("fp"), distance)).withColumnRenamed("node", "fp")
    placed = distinct.join(groups, "fp", "left").select("fp", "first_doc", F.coalesce("component", "fp").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    placed = placed.join(smallest, "component").select("fp", "component_id")
    return prints.join(placed, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group stays, the one with the smallest doc_id, with all its columns."""
    dropped = near_duplicates(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")


def simhash_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return near_duplicates(read_table(tune_session(spark), data_dir, "documents"))
