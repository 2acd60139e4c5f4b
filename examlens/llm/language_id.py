"""Language identification by cross-parsing against labelled text.

A sample of labelled text of every language becomes a suffix automaton, which
knows all its substrings.  A text is parsed from left to right into the longest
phrases that occur in the sample: text in the sample's language needs few long
phrases, other text many short ones.  The language with the fewest phrases,
each weighed by the bits it takes to point into the sample, wins.

Automata are tables of next states, so many pieces of text advance together,
one letter at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlens.llm.common import text_blocks, worker_state
from examlens.session import tune_session
from examlens.sources.tables import read_table

SAMPLE_DOCS, SAMPLE_CHARS, SAMPLE_PIECES = 80, 800, 4
PIECE = 1024
UNKNOWN = "und"
NEW_PHRASE = np.int32(1 << 30)


def letters(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case the letters of UTF-8 texts and turn each run of anything else into one space.

    ASCII and Latin-1 letters are lowered; all other bytes above 127 count as
    letters.  Returns the new bytes and the new starts.
    """
    if not len(data):
        return data, starts
    code = np.full(256, 32, np.uint8)
    code[97:123] = np.arange(97, 123)
    code[65:91] = np.arange(97, 123)
    code[128:] = np.arange(128, 256)
    out = code[data]
    accented = np.append(False, data[:-1] == 0xC3) & (data >= 0x80) & (data <= 0x9E) & (data != 0x97)
    out[accented] += 0x20
    keep = (out != 32) | np.append(True, out[:-1] != 32)
    before = np.append(0, np.cumsum(keep))
    return out[keep], before[starts]


def suffix_automaton(text: bytes, symbols: int) -> np.ndarray:
    """Next states by state and symbol, -1 where the text has no such substring; state 0 is the start."""
    step = np.full((2 * len(text) + 1, symbols), -1, np.int32)
    link, length, last, size = [-1], [0], 0, 1
    for c in text:
        new, size = size, size + 1
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p != -1 and step[p, c] < 0:
            step[p, c] = new
            p = link[p]
        if p != -1:
            q = int(step[p, c])
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy, size = size, size + 1
                length.append(length[p] + 1)
                link.append(link[q])
                step[copy] = step[q]
                while p != -1 and step[p, c] == q:
                    step[p, c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return step[:size]


class CrossParser:
    """Counts the phrases that texts need against each language's sample."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [language for language, _ in samples]
        texts = []
        for _, text in samples:
            data = np.frombuffer(text.encode(), np.uint8)
            texts.append(letters(data, np.array([0]))[0])
        seen = np.unique(np.concatenate(texts)) if texts else np.array([], np.uint8)
        # Symbol 0 pads; the last one stands for bytes that no sample has.
        self.code = np.full(256, len(seen) + 1, np.int32)
        self.code[seen] = np.arange(1, len(seen) + 1)
        self.symbols = len(seen) + 2
        self.bits = np.array([np.log2(max(2, len(t))) for t in texts])
        tables, self.roots, base = [], [], 0
        for text in texts:
            step = suffix_automaton(self.code[text].tolist(), self.symbols)
            known = step >= 0
            # A missing step closes the phrase and starts the next one with this very letter.
            restart = np.where(step[0] >= 0, step[0], 0) | NEW_PHRASE
            target = np.where(known, step, restart & ~NEW_PHRASE) * self.symbols + base
            table = np.where(known, target, target | NEW_PHRASE)
            table[:, 0] = base
            tables.append(table.astype(np.int32).ravel())
            self.roots.append(base)
            base += step.size
        self.table = np.concatenate(tables) if tables else np.array([], np.int32)

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases by text and language; texts are parsed in pieces of PIECE bytes side by side."""
        data, offsets = letters(data, offsets)
        lengths = np.diff(offsets)
        pieces = -(-lengths // PIECE)
        owner = np.repeat(np.arange(len(lengths)), pieces)
        begin = offsets[:-1][owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PIECE
        size = np.minimum(PIECE, offsets[1:][owner] - begin)
        order = np.argsort(-size, kind="stable")
        owner, begin, size = owner[order], begin[order], size[order]
        symbols = self.code[data]
        state = np.tile(np.array(self.roots, np.int32), (len(owner), 1))
        count = np.zeros(state.shape, np.int32)
        active = np.searchsorted(-size, -np.arange(PIECE), side="left")  # pieces longer than each position
        for at in range(int(size[0]) if len(size) else 0):
            n = active[at]
            step = self.table[state[:n] + symbols[begin[:n] + at][:, None]]
            count[:n] += step >> 30
            state[:n] = step & ~NEW_PHRASE
        total = np.zeros((len(lengths), len(self.languages)), np.int64)
        np.add.at(total, owner, count)
        return total + 1


def parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    """The worker's parser for a set of samples."""
    return worker_state(("languages", samples), lambda: CrossParser(samples))


def spread_pieces(chars: int, pieces: int = SAMPLE_PIECES) -> F.Column:
    """About `chars` characters of a text, from one place in each of its `pieces` equal parts, drawn by a hash; short texts whole."""
    size, length = chars // pieces, F.length("text")
    room = F.greatest(F.lit(1), F.floor(length / pieces) - size + 1)
    places = [F.floor(length * i / pieces) + F.pmod(F.xxhash64("doc_id", F.lit(i)), room) + 1 for i in range(pieces)]
    return F.when(length <= chars, F.col("text")).otherwise(F.concat_ws(" ", *[F.substring("text", at.cast("int"), F.lit(size)) for at in places]))


def labelled_samples(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> tuple[tuple[str, str], ...]:
    """A bounded sample of every language: pieces from all over documents drawn by a hash of their id."""
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = (
        docs.where("lang is not null and text is not null").select("lang", "doc_id", spread_pieces(sample_chars).alias("text"))
        .withColumn("_n", F.row_number().over(drawn)).where(F.col("_n") <= sample_docs)
        .groupBy("lang").agg(F.concat_ws(" ", F.expr("transform(array_sort(collect_list(struct(_n, text))), r -> r.text)")).alias("text"))
    ).collect()
    return tuple(sorted((r["lang"], r["text"]) for r in rows))


def identify_languages(docs: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """The language of every row's whole text.

    Returns doc_id, lang_pred and score, the winner's share of belief between
    0 and 1.  Texts without a letter (null and empty ones too) are `und` with
    score 0, as are all texts if there are no samples.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = parser(samples)
        for batch in batches:
            for rows, offsets, data in text_blocks(batch):
                part = batch.slice(rows.start, rows.stop - rows.start)
                cost = known.phrases(data, offsets) * known.bits
                belief = np.exp2(np.maximum(cost.min(axis=1, keepdims=True) - cost, -1000))
                best = cost.argmin(axis=1)
                score = 1 / belief.sum(axis=1)
                spoken = part.column("spoken").to_numpy(zero_copy_only=False)
                names = [known.languages[b] if s else UNKNOWN for b, s in zip(best, spoken, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names), pa.array(np.where(spoken, score, 0.0))], ["doc_id", "lang_pred", "score"])

    if not samples:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    spoken = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("spoken")
    return docs.select("doc_id", "text", spoken).mapInArrow(run, "doc_id long, lang_pred string, score double")


def is_held_out(of: int, remainder: int) -> F.Column:
    """Whether a document belongs to the part that is never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % of == remainder


def language_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all stored documents; a fifth of them is kept out of the samples."""
    docs = read_table(tune_session(spark), data_dir, "documents")
    found = identify_languages(docs, labelled_samples(docs.where(~is_held_out(5, 0))))
    return found.select("doc_id", is_held_out(5, 0).alias("held_out"), "lang_pred", "score")
