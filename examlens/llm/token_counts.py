"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts fall into pre-tokens, which a worker merges once and remembers.  New
ones are merged together: all their symbols lie in one flat array, and every
round applies, in each sequence at the same time, that sequence's lowest-rank
pair.  A sequence leaves the array when none of its pairs is in the merge
table; the symbols it has left are its tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from examlens.llm.common import worker_state
from examlens.session import tune_session
from examlens.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
MAX_TOKENS = 1024
NO_RANK = np.iinfo(np.int64).max

# The split pattern of the byte-level vocabulary.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space before a visible character always begins a pre-token.
SEGMENTS = re.compile(r" (?=\S)")

REMEMBERED = 800_000
MERGED_AT_ONCE = 100_000


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in vocabulary files: itself if printable, else the next free one from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class MergeTable:
    """A vocabulary file's merges as sorted arrays: the pair's key, its rank and the symbol it becomes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocab = content["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        self.special = [t["content"] for t in content["added_tokens"]]
        self.size = 1 + max(vocab.values())
        self.of_byte = np.array([vocab[c] for _, c in sorted(byte_characters().items())], np.int64)
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.results = np.array([vocab[a + b] for a, b in pairs], np.int64)

    def _pair_ranks(self, symbol: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The ranks of the pairs that begin at `at`; NO_RANK where the table has no such pair or the sequence ends."""
        following = np.minimum(at + 1, len(symbol) - 1)
        key = symbol[at] * self.size + symbol[following]
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = (self.keys[found] == key) & (owner[at] == owner[following]) & (following > at)
        return np.where(known, self.ranks[found], NO_RANK)

    def count(self, sequences: list[bytes]) -> np.ndarray:
        """How many symbols each byte sequence (none empty) has left after all merges."""
        lengths = np.array([len(s) for s in sequences])
        counts = lengths.copy()
        symbol = self.of_byte[np.frombuffer(b"".join(sequences), np.uint8)]
        owner = np.repeat(np.arange(len(sequences)), lengths)
        rank = self._pair_ranks(symbol, owner, np.arange(len(symbol)))
        while len(symbol):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            spans = np.diff(np.append(starts, len(owner)))
            counts[owner[starts]] = spans
            best = np.repeat(np.minimum.reduceat(rank, starts), spans)
            merge = (rank == best) & (rank != NO_RANK)
            # In a run like "aaa" the pairs overlap: every other one merges, from the left.
            if (merge[1:] & merge[:-1]).any():
                place = np.arange(len(merge))
                run_start = np.maximum.accumulate(np.where(merge, -1, place)) + 1
                merge &= (place - run_start) % 2 == 0
            symbol[merge] = self.results[rank[merge]]
            changed = merge.copy()
            changed[:-1] |= merge[1:]
            changed[:-2] |= merge[2:]
            stays = (best != NO_RANK) & ~np.append(False, merge[:-1])
            symbol, owner, rank = symbol[stays], owner[stays], rank[stays]
            at = np.flatnonzero(changed[stays])
            rank[at] = self._pair_ranks(symbol, owner, at)
        return counts


class TokenCounter:
    """Counts tokens of texts, remembering the segments it has seen."""

    def __init__(self, path: str):
        self.table = MergeTable(path)
        self.special = re.compile("|".join(map(re.escape, self.table.special)) or r"(?!)")
        self.seen: dict[str, int] = {}

    def _learn(self, segments: list[str]) -> None:
        for first in range(0, len(segments), MERGED_AT_ONCE):
            some = segments[first : first + MERGED_AT_ONCE]
            # A space and letters are one pre-token as they stand.
            mixed = {s: PRE_TOKENS.findall(s) for s in some if not s[1:].isalpha() or s[0] != " "}
            distinct = list({t for own in mixed.values() for t in own}.union(s for s in some if s not in mixed))
            counts = dict(zip(distinct, self.table.count([t.encode() for t in distinct]).tolist(), strict=True))
            counts.update({s: sum(map(counts.__getitem__, own)) for s, own in mixed.items()})
            self.seen.update((s, counts[s]) for s in some)

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text; a special token's string counts as that one token."""
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        parts = []
        for text in texts:
            plain = self.special.split(text)
            own = []
            for part in plain:
                head, *rest = SEGMENTS.split(part)
                own += ([head] if head else []) + [" " + s for s in rest]
            parts.append((len(plain) - 1, own))
        new = {s for _, own in parts for s in own if s not in self.seen}
        if new:
            self._learn(list(new))
        return [specials + sum(map(self.seen.__getitem__, own)) for specials, own in parts]


def counter(path: str) -> TokenCounter:
    """The worker's counter for a vocabulary file."""
    return worker_state(("token counts", path), lambda: TokenCounter(path))


def count_tokens(docs: DataFrame, vocabulary: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Bytes and tokens of every row's whole text; null counts as empty.

    `vocabulary` is the path of a tokenizer file that every node can read.
    Returns doc_id, n_bytes, n_tokens and over_limit (more than `max_tokens`).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                texts = [t or "" for t in part.column("text").to_pylist()]
                n = pa.array(counter(vocabulary).count(texts), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_bytes"), n], ["doc_id", "n_bytes", "n_tokens"])

    counted = docs.selectExpr("doc_id", "text", "cast(coalesce(octet_length(text), 0) as long) n_bytes").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.selectExpr("*", f"n_tokens > {int(max_tokens)} as over_limit")


def token_counts_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all stored documents; the folder defaults to TOKENIZER_DIR."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(read_table(tune_session(spark), data_dir, "documents"), vocabulary)
