"""Packing tokenized documents into sequences of a fixed length.

Best-fit packing is planned over the histogram of piece lengths, which has one
entry per length however many documents there are: all pieces of one length are
placed at once, into groups of alike sequences.  The plan says which ranks
within a length go where, and each piece then takes the place of its rank.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlens.llm.common import stage, worker_state
from examlens.session import tune_session
from examlens.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0
REMEMBERED = 600_000
# Letters without combining marks, then punctuation that the vocabulary treats as one word of its own.
PLAIN_CHUNK = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?()\"%#$&*+/=-]*)")
SHARDS, SHARD_PIECES = 256, 100_000


class ChunkEncoder:
    """Token ids of texts, as little-endian 32-bit bytes.

    The vocabulary never joins anything across ASCII white space, so a text's
    ids are those of its chunks in a row.  A chunk is encoded once: as a word
    and its closing punctuation where it is no more than that, else as it stands.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(1 + max(vocabulary.values()), bool)
        self.ends[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn_words(self, words: list[str]) -> None:
        """Encode many words as one text; each ends with the only token that closes a word."""
        for first in range(0, len(words), 5000):
            some = words[first : first + 5000]
            ids = self._ids(" ".join(some))
            ids_end = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            data = ids.tobytes()
            self.words.update((w, data[s:e]) for w, s, e in zip(some, [0, *ids_end], ids_end, strict=False))

    def encode(self, texts: list[str]) -> list[bytes]:
        for seen in (self.chunks, self.words):
            if len(seen) > REMEMBERED:
                seen.clear()
        split = [t.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for t in texts]
        plain = {}
        for chunk in set().union(*split):
            if chunk in self.chunks:
                continue
            if match := PLAIN_CHUNK.fullmatch(chunk):
                plain[chunk] = (match[1].lower(), match[2])
            else:
                self.chunks[chunk] = self._ids(chunk).tobytes() if chunk else b""
        self._learn_words(list({part for parts in plain.values() for part in parts if part and part not in self.words}))
        words = self.words
        self.chunks.update((chunk, words[word] + words[mark] if mark else words[word]) for chunk, (word, mark) in plain.items())
        return [b"".join(map(self.chunks.__getitem__, own)) for own in split]


def encoder(path: str) -> ChunkEncoder:
    """The worker's encoder for a vocabulary file."""
    return worker_state(("packing", path), lambda: ChunkEncoder(path))


def token_pieces(docs: DataFrame, vocabulary: str, longest: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenize every whole text, close it with the end id and cut it only where it exceeds `longest`.

    Returns a row per piece: doc_id, piece (from 0), start (tokens before it),
    length, ids_crc32 and, if wanted, the ids themselves.  A null text counts
    as empty and gives one piece with the end id alone.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids binary" if with_ids else "")
    end, width = np.array([END_ID], "<u4").tobytes(), 4 * longest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                rows = []
                texts = [t or "" for t in part.column("text").to_pylist()]
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder(vocabulary).encode(texts), strict=True):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), width)):
                        own = ids[at : at + width]
                        rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)) + ((own,) if with_ids else ()))
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=False)], names[: len(rows[0])])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def plan_sequences(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Best-fit decreasing over counts.

    `histogram` has the number of pieces of each length.  Returns one row per
    placement: pieces of `length` with ranks from `rank` on fill `sequences`
    sequences from `sequence` on, `each` pieces in each, from `offset` on.
    """
    free: dict[int, list[tuple[int, int]]] = {}  # room left: ranges (first sequence, how many)
    rooms: list[int] = []
    plan, opened = [], 0

    def keep(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in free:
                free[room] = []
                insort(rooms, room)
            free[room].append((first, count))

    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = free[room].pop()
                if not free[room]:
                    del free[room], rooms[at]
            else:
                room, first, count = capacity, opened, -(-left // (capacity // length))
                opened += count
            each = min(room // length, left)
            used = min(count, left // each)
            plan.append((length, rank, first, used, each, capacity - room))
            keep(room - each * length, first, used)
            keep(room, first + used, count - used)
            left -= used * each
            rank += used * each
    return pd.DataFrame(plan, columns=["length", "rank", "sequence", "sequences", "each", "offset"])


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece its place: adds sequence_id and offset.

    `pieces` has doc_id, piece and length (1 to `capacity`); its other columns
    are kept.  Pieces fill each sequence from 0 without gaps.
    """
    counted = pieces.groupBy("length").count().collect()  # a row for each length, `capacity` at most
    plan = plan_sequences({r["length"]: r["count"] for r in counted}, capacity)
    shards = max(SHARDS, sum(r["count"] for r in counted) // SHARD_PIECES)
    keyed = pieces.withColumn("_shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    # A rank within a length: the pieces in earlier shards, then the place in the own shard.
    earlier = Window.partitionBy("length").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy("length", "_shard").count().select("length", "_shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_earlier"))
    own = F.row_number().over(Window.partitionBy("length", "_shard").orderBy("doc_id", "piece"))
    ranked = keyed.withColumn("_own", own - 1).join(offsets, ["length", "_shard"]).withColumn("_rank", F.col("_earlier") + F.col("_own"))

    lengths, firsts = plan["length"].to_numpy(), plan["rank"].to_numpy()
    order = np.lexsort((firsts, lengths))
    table = {c: plan[c].to_numpy()[order] for c in plan.columns}
    bound = np.searchsorted(table["length"], np.arange(capacity + 2))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.empty(len(length), np.int64)
        for own_length, rows in length.groupby(length).indices.items():
            low, high = bound[own_length], bound[own_length + 1]
            at[rows] = low + np.searchsorted(table["rank"][low:high], rank.to_numpy()[rows], side="right") - 1
        within = rank.to_numpy() - table["rank"][at]
        sequence, turn = np.divmod(within, table["each"][at])
        return pd.DataFrame({"sequence_id": table["sequence"][at] + sequence, "offset": table["offset"][at] + turn * length.to_numpy()})

    return ranked.withColumn("_place", place("length", "_rank")).select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = True) -> DataFrame:
    """Tokenize and pack all documents, with the token ids of every piece; the tokenizer folder defaults to TOKENIZER_DIR."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(stage(token_pieces(docs, vocabulary, with_ids=with_ids), "pieces"))


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where all stored documents go in sequences of 2,048 tokens, with a checksum of each piece's ids."""
    return pack_documents(read_table(tune_session(spark), data_dir, "documents"), with_ids=False)
