"""Removing passages that an earlier document already has.

Documents meet on seeds and matches grow from there:

1. Texts are cut into long passages at places that their words choose.  A
   passage that an earlier document has too is a match as it stands.
2. Two documents that share `window` words also share their anchor, the lowest
   of the hashes of the short word groups in them.  Around every shared anchor
   outside the matches of step 1, the match is extended to both sides, one
   window at a time, as far as an earlier document goes along.
3. Overlapping matches merge into maximal repeats, whose words are removed.

Keys are dealt to tasks in sorted ranges of (key, document), so the holders of a
very common passage spread over many tasks.  Passages and windows count as equal
when 96 bits of two hashes agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlens.llm.common import stage, text_blocks
from examlens.session import tune_session
from examlens.sources.tables import read_table

WINDOW_WORDS = 13
SEED_WORDS = 4
PASSAGE_WINDOWS = 32  # windows that start in a passage, on average

BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
PAIRS = "key long, proof int, doc_id long"
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Powers:
    """The powers of an odd number modulo 2^64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.factors = [np.uint64(base), np.uint64(pow(base, -1, 1 << 64))]
        self.tables = [np.ones(1, np.uint64)] * 2

    def get(self, n: int) -> list[np.ndarray]:
        if len(self.tables[0]) < n:
            self.tables = [np.multiply.accumulate(np.append(np.uint64(1), np.full(n, f))) for f in self.factors]
        return self.tables


BYTE_POWERS, WORD_POWERS = Powers(BYTE_BASE), Powers(WORD_BASE)


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """A hash of values[start:end] for every span, from one running sum."""
    up, down = powers.get(len(values) + 1)
    total = np.append(np.uint64(0), np.cumsum(values * up[: len(values)]))
    mixed = (total[ends] - total[starts]) * down[starts]
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


class Words:
    """The words of a block of texts: where they lie, whose they are, and hashes of groups of them."""

    def __init__(self, offsets: np.ndarray, data: np.ndarray):
        inside = ~IS_SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        self.starts = np.flatnonzero(inside & (edge[:-1] | np.append(True, ~inside[:-1])))
        self.ends = np.flatnonzero(inside & (edge[1:] | np.append(~inside[1:], True))) + 1
        self.first = np.searchsorted(self.starts, offsets)  # of each text
        self.hashes = _span_hashes(data.astype(np.uint64) + np.uint64(1), self.starts, self.ends, BYTE_POWERS)

    def groups(self, size: int) -> np.ndarray:
        """The hash of the `size` words from each word on, whether or not they belong to one text."""
        at = np.arange(max(0, len(self.hashes) - size + 1))
        return _span_hashes(self.hashes, at, at + size, WORD_POWERS)

    def proofs(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """32 bits of a second hash of words[begin:end]."""
        other = (self.hashes ^ (self.hashes >> np.uint64(32))) * np.uint64(BYTE_BASE)
        return (_span_hashes(other, begin, end, BYTE_POWERS) >> np.uint64(32)).astype(np.uint32).view(np.int32)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first words of all windows that lie in one text, and the number of that text."""
        owner = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        at = np.arange(max(0, len(owner) - size + 1))
        at = at[owner[at] == owner[at + size - 1]]
        return at, owner[at]


def lowest_of(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbours, from minima of twice the width at each step."""
    have = 1
    while have < width and len(values):
        step = min(have, width - have)
        values = np.minimum(values[: len(values) - step], values[step:])
        have += step
    return values


def _anchors(words: Words, at: np.ndarray, window: int, seed: int) -> np.ndarray:
    """The anchor of each window."""
    return lowest_of(words.groups(seed), window - seed + 1)[at].view(np.int64)


class Passages:
    """Long runs of windows, cut where the hash of the first word group of a window says so."""

    def __init__(self, words: Words, at: np.ndarray, owner: np.ndarray, window: int, seed: int):
        cut = words.groups(seed)[at] % np.uint64(PASSAGE_WINDOWS) == 0
        cut[1:] |= owner[1:] != owner[:-1]
        cut[:1] = True
        first = np.flatnonzero(cut)
        self.begin, self.end = at[first], at[np.append(first[1:], len(at))[: len(first)] - 1] + window
        self.owner = owner[first]
        self.keys = _span_hashes(words.hashes, self.begin, self.end, WORD_POWERS).view(np.int64)
        self.of_window = np.cumsum(cut) - 1

    def held(self, held: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Whether each window starts in a passage of its text's list."""
        return _is_held(self.owner, self.keys, held)[self.of_window]


def _rows(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "proof", "doc_id", "edge"][: len(columns)])


def _distinct(owner: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each distinct (text, key) pair comes first in sorted order."""
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    return order[np.append(True, (owner[1:] != owner[:-1]) | (keys[1:] != keys[:-1]))[: len(keys)]]


def anchor_table(docs: DataFrame, window: int, seed: int) -> DataFrame:
    """(key, proof, doc_id): the distinct anchors of every document; they need no proof."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for rows, offsets, data in text_blocks(batch):
                words = Words(offsets, data)
                at, owner = words.windows(window)
                anchors = _anchors(words, at, window, seed)
                one = _distinct(owner, anchors)
                yield _rows(anchors[one], np.zeros(len(one), np.int32), ids[rows][owner[one]])

    return docs.mapInArrow(run, PAIRS)


def passage_table(docs: DataFrame, window: int, seed: int) -> DataFrame:
    """(key, proof, doc_id): the passages of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for rows, offsets, data in text_blocks(batch):
                words = Words(offsets, data)
                passages = Passages(words, *words.windows(window), window, seed)
                yield _rows(passages.keys, words.proofs(passages.begin, passages.end), ids[rows][passages.owner])

    return docs.mapInArrow(run, PAIRS)


def _in_ranges(pairs: DataFrame) -> DataFrame:
    """Sorted by key and document, in ranges that may cut the holders of one key."""
    order = ["key", "proof", "doc_id"]
    return pairs.repartitionByRange(*order).sortWithinPartitions(*order)


def _holders(batches: Iterator[pa.RecordBatch], with_first: bool) -> Iterator[pa.RecordBatch]:
    """The rows of a sorted range whose key a smaller doc_id in the range has, if asked with that first holder.

    The range's first and last rows follow as edges: their keys may have holders in other ranges.
    """
    group = None  # key, proof and first holder of the last row's group
    for batch in batches:
        key, proof, doc = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "proof", "doc_id"))
        if not len(key):
            continue
        starts = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (proof[1:] != proof[:-1])))
        first, size = doc[starts], np.diff(np.append(starts, len(key)))
        if group is None:
            yield _rows(key[:1], proof[:1], doc[:1], np.array([True]))
        elif group[:2] == (key[0], proof[0]):
            first[0] = group[2]
        later = doc > np.repeat(first, size)
        yield _rows(key[later], proof[later], doc[later], np.zeros(later.sum(), bool))
        if with_first:
            met = np.logical_or.reduceat(later, starts)
            yield _rows(key[starts][met], proof[starts][met], first[met], np.zeros(met.sum(), bool))
        group, last = (key[-1], proof[-1], first[-1]), _rows(key[-1:], proof[-1:], doc[-1:], np.array([True]))
    if group is not None:
        yield last


def shared_keys(pairs: DataFrame) -> DataFrame:
    """(doc_id, key) of all keys with several holders, and of a few others at the edges of ranges."""
    return _in_ranges(pairs).mapInArrow(lambda batches: _holders(batches, True), f"{PAIRS}, edge boolean").select("doc_id", "key")


def repeated_keys(pairs: DataFrame, name: str) -> DataFrame:
    """(doc_id, key) of all keys that a smaller doc_id has too."""
    found = stage(_in_ranges(pairs).mapInArrow(lambda batches: _holders(batches, False), f"{PAIRS}, edge boolean"), name)
    # Two edges a range: whatever precedes the first row of a range under its key ends at another edge.
    edges = found.where("edge").withColumn("_first", F.min("doc_id").over(Window.partitionBy("key", "proof")))
    return found.where("not edge").select("doc_id", "key").unionByName(edges.where("doc_id > _first").select("doc_id", "key"))


def _held(batch: pa.RecordBatch, rows: slice) -> tuple[np.ndarray, np.ndarray]:
    """The lists of keys that came with a block of texts, as (text, key) columns."""
    lists = batch.column("keys").slice(rows.start, rows.stop - rows.start)
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lengths)), lengths), lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def _is_held(owner: np.ndarray, keys: np.ndarray, held: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Whether each text's key is in that text's own list."""
    mixed = [(o.astype(np.uint64) * np.uint64(BYTE_BASE)) ^ k.view(np.uint64) for o, k in ((owner, keys), held)]
    return np.isin(*mixed)


def window_table(docs: DataFrame, window: int, seed: int) -> DataFrame:
    """(key, proof, doc_id): the distinct windows around the anchors in each document's `keys`, but for passages in `keys`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for rows, offsets, data in text_blocks(batch):
                words, held = Words(offsets, data), _held(batch, rows)
                at, owner = words.windows(window)
                near = _is_held(owner, _anchors(words, at, window, seed), held)
                near &= ~Passages(words, at, owner, window, seed).held(held)
                at, owner = at[near], owner[near]
                windows = words.groups(window)[at].view(np.int64)
                one = _distinct(owner, windows)
                yield _rows(windows[one], words.proofs(at[one], at[one] + window), ids[rows][owner[one]])

    return docs.mapInArrow(run, PAIRS)


def cut_repeats(docs: DataFrame, window: int, seed: int) -> DataFrame:
    """Cut the windows and passages in each document's `keys`: (doc_id, n_words, n_removed, kept_text), the words left joined by spaces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, offsets, data in text_blocks(batch):
                words, held = Words(offsets, data), _held(batch, rows)
                at, owner = words.windows(window)
                hit = _is_held(owner, words.groups(window)[at].view(np.int64), held)
                hit = at[hit | Passages(words, at, owner, window, seed).held(held)]
                depth = np.zeros(len(words.starts) + 1, np.int64)
                depth[hit] += 1
                np.subtract.at(depth, hit + window, 1)
                covered = np.cumsum(depth[:-1]) > 0
                removed = np.append(0, np.cumsum(covered))[words.first]
                texts, raw = [], data.tobytes()
                for first, last, begin, end in zip(words.first, words.first[1:], offsets, offsets[1:], strict=False):
                    own = raw[begin:end].split()
                    if covered[first:last].any():
                        own = [own[i] for i in np.flatnonzero(~covered[first:last])]
                    texts.append(b" ".join(own))
                counts = pa.array(np.diff(words.first).astype(np.int64)), pa.array(np.diff(removed).astype(np.int64))
                ids = batch.column("doc_id").slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays([ids, *counts, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    return docs.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_text string")


def _with_keys(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Hand each document the list of its keys; a document has no more of them than words."""
    lists = pairs.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("key").alias("keys"))
    return docs.join(lists, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "keys")


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """Remove each word covered by a window of words that also starts in a document with a smaller doc_id.

    Words are runs of anything but ASCII white space.  Windows are judged on
    the input, so what is removed elsewhere doesn't matter.  Returns a row per
    row of `docs`: doc_id, n_words, n_removed and kept_text.  Null and empty
    texts, and those shorter than a window, lose nothing.
    """
    docs = docs.select("doc_id", "text")
    passages = repeated_keys(passage_table(docs, window, seed), "passages")
    anchors = shared_keys(anchor_table(docs, window, seed))
    windows = repeated_keys(window_table(_with_keys(docs, anchors.unionByName(passages)), window, seed), "windows")
    return cut_repeats(_with_keys(docs, windows.unionByName(passages)), window, seed)


def substring_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages removed from all stored documents."""
    cleaned = remove_repeats(read_table(tune_session(spark), data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
