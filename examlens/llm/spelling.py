"""Groups spelling variants: words one edit apart, the rarer tied to the more frequent.

The vocabulary is a set of finite-state acceptors.  Composing an acceptor with
a transducer that makes one edit, and the result with the acceptor again,
accepts exactly the pairs of words one edit apart.  The edit leaves one half of
the longer word as it is, so every word is filed under its halves: a half is
the first transition out of the initial state, the same in both words of a
pair.  Spark deals words by that transition, and each task composes the small
acceptors behind its own transitions.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.llm.common import stage

LEAST_LENGTH = 6
LEAST_COUNT = 5
# A near word is the form of a word when it occurs at least so many times as often.
FORM_RATIO = 5
LETTERS = "A-Za-zÀ-ÿ"
HELD_WORDS = 300_000


def count_words(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """(word, n): runs of Latin letters in whole texts, A-Z lowered, with at least `least_length` letters."""
    runs = re.compile(f"[{LETTERS}]{{{least_length},}}")
    lower = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                if text.is_valid:
                    counts.update(runs.findall(text.as_buffer().to_pybytes().translate(lower).decode()))
                if len(counts) > HELD_WORDS:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class State(NamedTuple):
    """A state of a minimised acceptor; equal states are one object.

    `moves` has (letter, next state, words of this state that come before those
    of the move), so following a word adds up to its place in sorted order.
    """

    final: bool
    moves: tuple
    words: int


class Acceptor:
    """The minimised acceptor of sorted, distinct words, and its composition with one edit."""

    def __init__(self, words: list[str]):
        self.states: list[State] = []
        self.known: dict[tuple, int] = {}
        self._common: dict[tuple[int, int], list[tuple[int, int]]] = {}
        # The states along the last word, still open: (final, moves so far).
        path: list[list] = [[False, []]]
        last = ""
        for word in words:
            shared = 0
            while shared < min(len(last), len(word)) and last[shared] == word[shared]:
                shared += 1
            self._close(path, shared)
            for letter in word[shared:]:
                path[-1][1].append([letter, None])
                path.append([False, []])
            path[-1][0] = True
            last = word
        self._close(path, 0)
        self.start = self._add(path[0])

    def _close(self, path: list[list], depth: int) -> None:
        while len(path) > depth + 1:
            state = self._add(path.pop())
            path[-1][1][-1][1] = state

    def _add(self, open_state: list) -> int:
        """The number of the state with this finality and these moves; states are numbered after those they lead to."""
        final, moves = open_state
        key = (final, tuple(map(tuple, moves)))
        if key not in self.known:
            before, placed = int(final), []
            for letter, target in moves:
                placed.append((letter, target, before))
                before += self.states[target].words
            self.known[key] = len(self.states)
            self.states.append(State(final, tuple(placed), before))
        return self.known[key]

    def common(self, a: int, b: int) -> list[tuple[int, int]]:
        """The places, below state a and below state b, of every word that both accept."""
        if a == b:
            return [(i, i) for i in range(self.states[a].words)]
        todo = [(a, b)]
        while todo:
            left, right = todo[-1]
            if (left, right) in self._common:
                todo.pop()
                continue
            there = {letter: (state, before) for letter, state, before in self.states[right].moves}
            shared = [(s, n, *there[letter]) for letter, s, n in self.states[left].moves if letter in there]
            missing = [(s, t) for s, _, t, _ in shared if s != t and (s, t) not in self._common]
            if missing:
                todo += missing
                continue
            found = [(0, 0)] if self.states[left].final and self.states[right].final else []
            for s, n, t, m in shared:
                below = [(i, i) for i in range(self.states[s].words)] if s == t else self._common[s, t]
                found += [(n + i, m + j) for i, j in below]
            self._common[left, right] = found
            todo.pop()
        return self._common[a, b]

    def _edited_here(self, state: int) -> list[tuple[int, int]]:
        """Pairs below `state` whose edit is at the next letter: replaced, or left out of the second word."""
        final, moves, _ = self.states[state]
        found = []
        for at, (_, a, n) in enumerate(moves):
            for _, b, m in moves[at + 1 :]:
                found += [(n + i, m + j) for i, j in self.common(a, b)]
            found += [(n + i, j) for i, j in self.common(a, state)]
        return found

    def one_edit_apart(self) -> set[tuple[int, int]]:
        """All pairs of word places one edit apart: the path of the start state through acceptor, edit and acceptor."""
        near: list[list[tuple[int, int]]] = []
        for state, (_, moves, _) in enumerate(self.states):
            found = self._edited_here(state)
            for _, target, before in moves:
                found += [(before + i, before + j) for i, j in near[target]]
            near.append(found)
        return set(near[self.start])


def _filed(words: DataFrame) -> DataFrame:
    """Each word under the halves that an edit may leave alone.

    A pair is looked for under the length of its longer word, so a word is filed
    for its own length and the next one.  Returns the fixed half as `move`, the
    other half as `rest`.
    """
    size = F.length("word")
    entries = []
    for longer in (size, size + 1):
        half = F.floor(longer / 2).cast("int")
        kept = longer - half
        entries += [
            F.struct(F.concat_ws(" ", F.lit("<"), longer, F.substr("word", F.lit(1), half)).alias("move"),
                     F.substr("word", half + 1).alias("rest")),
            F.struct(F.concat_ws(" ", F.lit(">"), longer, F.substr("word", size - kept + 1)).alias("move"),
                     F.substr("word", F.lit(1), size - kept).alias("rest")),
        ]
    return words.select("word", "n", F.inline(F.array(*entries)))


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of all words behind each move; rows come sorted by move and rest."""

    def rows():
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("move", "rest", "word", "n")), strict=True)

    found: list[tuple] = []
    for _, group in groupby(rows(), key=lambda row: row[0]):
        own = list(group)
        if len(own) > 1:
            pairs = Acceptor([rest for _, rest, _, _ in own]).one_edit_apart()
            found += [(*own[i][2:], *own[j][2:]) for i, j in pairs]
        if len(found) > 50_000:
            yield _pairs(found)
            found = []
    yield _pairs(found)


def _pairs(found: list[tuple]) -> pa.RecordBatch:
    columns = zip(*found, strict=True) if found else [()] * 4
    types = [pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["word", "n", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every ordered pair of words that differ by one letter added, left out or replaced."""
    filed = _filed(words).repartition("move").sortWithinPartitions("move", "rest")
    pairs = filed.select("move", "rest", "word", "n").mapInArrow(_compose, "word string, n long, near string, near_n long")
    pairs = stage(pairs, "near-words")
    return pairs.unionByName(pairs.selectExpr("near word", "near_n n", "word near", "n near_n")).distinct()


def _roots(forms: DataFrame, most: int, ratio: int) -> DataFrame:
    """(word, root): where following forms ends.  Each step multiplies the count, so paths are short; every round doubles the steps taken."""
    roots = stage(forms.select("word", F.col("form").alias("root")), "roots")
    steps = 1
    while steps < math.log(max(most, 1), ratio):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = stage(roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "roots")
        steps *= 2
    return roots


def group_variants(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """Every word of the corpus with its likely right spelling.

    Words are runs of Latin letters, A-Z lowered, of `least_length` letters and
    `least_count` occurrences or more.  A word's form is its most frequent near
    word (of equals, the first in code-point order), if that occurs at least
    `ratio` times as often; its root is where following forms ends, itself
    without one.  Null and empty texts have no words; an empty table gives no
    rows.  Returns word, form, root, n, n_near (number of near words) and form_n.
    """
    words = stage(count_words(docs, least_length).where(F.col("n") >= least_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    nearest = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    nearest = stage(nearest.select("word", "n_near", F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    most = words.agg(F.max("n")).first()[0] or 1
    roots = _roots(nearest.where("form is not null"), most, ratio)
    return words.join(nearest, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
