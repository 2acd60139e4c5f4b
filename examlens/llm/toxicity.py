"""Toxicity scores from a learned word list, misspellings included.

Training documents that people labelled give a lexicon: words that turn up in
toxic texts, in many different contexts, and hardly ever in clean ones.  The
lexicon is a trie; a Levenshtein automaton walks it to recognise words one edit
away, long ones two.  A letter too many, missing or wrong is an edit, and so are
two neighbours that changed places.  The walk's states are sets of (trie node,
edits so far), worked out once and remembered.

A window around each hit tells whether the word is thrown at someone or
quoted.  A document's score is the share of toxic documents among the training
documents with as many hits of each kind.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens.llm.common import stage, worker_state
from examlens.session import tune_session
from examlens.sources.tables import read_table

TRAIN_PER_CLASS = 6000
LEAST_EVIDENCE, LEAST_CONTEXTS, LEAST_PRECISION = 30, 3, 0.9
WINDOW_CHARS = 80
THRESHOLD = 0.7
REMEMBERED = 150_000

WORD = re.compile(r"[^\W\d_]+")
OPENING, CLOSING = "\"“„«‹‘'", "\"”“»›’'"
# Words that report what somebody else said, in the four languages of the corpus.
REPORTING = frozenset("said wrote called quote quoted word term sagte schrieb nannte zitat wort dit écrit appelé citation mot dijo escribió llamó cita palabra".split())


def edits_allowed(word: str) -> int:
    """Misspellings accepted for a lexicon word: none up to 4 letters, one beyond, two from 9."""
    return (len(word) > 4) + (len(word) > 8)


class FuzzyLexicon:
    """A trie of words walked by a Levenshtein automaton."""

    def __init__(self, words: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.most = [0]
        for word in words:
            node, allowed = 0, edits_allowed(word)
            self.most[0] = max(self.most[0], allowed)
            for c in word:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.most.append(0)
                node = self.children[node][c]
                self.most[node] = max(self.most[node], allowed)
            self.ends[node] = allowed
        # A state's members are (node, awaited letter); the letter is empty but for half of a swap.
        self.states: dict[tuple, int] = {}
        self.members: list[tuple] = []
        self.steps: list[dict[str, int]] = []
        self.distance: list[int | None] = []
        self.start = self._state({(0, ""): 0})

    def _state(self, edits: dict[tuple[int, str], int]) -> int:
        """The number of a set of members with their fewest edits; letters missing from the text are skipped here."""
        reached = {m: e for m, e in edits.items() if e <= self.most[m[0]]}
        queue = [m for m in reached if not m[1]]
        while queue:
            member = queue.pop()
            for child in self.children[member[0]].values():
                e = reached[member] + 1
                if e <= self.most[child] and e < reached.get((child, ""), 9):
                    reached[child, ""] = e
                    queue.append((child, ""))
        key = tuple(sorted(reached.items()))
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.steps.append({})
            self.distance.append(min((e for (n, awaited), e in key if not awaited and e <= self.ends.get(n, -1)), default=None))
        return self.states[key]

    def _step(self, state: int, c: str) -> int:
        edits: dict[tuple[int, str], int] = {}

        def reach(node: int, e: int, awaited: str = "") -> None:
            edits[node, awaited] = min(edits.get((node, awaited), 9), e)

        for (node, awaited), e in self.members[state]:
            if awaited:
                if awaited == c:
                    reach(node, e)
                continue
            reach(node, e + 1)  # a letter too many
            for letter, child in self.children[node].items():
                reach(child, e + (letter != c))
                if letter != c and c in self.children[child]:
                    reach(self.children[child][c], e + 1, letter)
        self.steps[state][c] = new = self._state(edits)
        return new

    def match(self, word: str) -> int | None:
        """Edits to the nearest lexicon word, or None if all are too far."""
        state = self.start
        for c in word:
            known = self.steps[state].get(c)
            state = self._step(state, c) if known is None else known
            if not self.members[state]:
                return None
        return self.distance[state]


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether the window around a word holds it in quotation marks or reports it as said by somebody."""
    before, after = text[max(0, start - WINDOW_CHARS) : start], text[end : end + WINDOW_CHARS]
    opened = max((before.rfind(c) for c in OPENING), default=-1)
    in_marks = opened >= 0 and (opened == 0 or not before[opened - 1].isalnum()) and any(c in after for c in CLOSING)
    return in_marks or not REPORTING.isdisjoint(WORD.findall(before)[-4:])


@dataclass
class ToxicityModel:
    """A lexicon and, by numbers of (exact, misspelled, quoted) hits, training documents: toxic ones and all."""

    words: list[str]
    outcomes: dict[tuple[int, int, int], tuple[int, int]] = field(default_factory=dict)

    def score(self, hits: tuple[int, int, int]) -> float:
        """The share of toxic documents among those with such hits, leaning on a prior of two documents."""
        exact, near, quoted = hits
        toxic, seen = self.outcomes.get(hits, (0, 0))
        prior = 0.9 if exact else 0.5 if near else 0.2 if quoted else 0.05
        return (toxic + 2 * prior) / (seen + 2)


class HitCounter:
    """Counts a text's lexicon hits; remembers the words it has judged."""

    def __init__(self, words: list[str]):
        self.lexicon = FuzzyLexicon(words)
        self.seen: dict[str, int | None] = {}

    def hits(self, text: str) -> tuple[int, int, int]:
        """Hits as the words stand, misspelled ones and quoted ones, each counted up to 3, 2 and 1."""
        text = text.lower()
        words, seen = set(WORD.findall(text)), self.seen
        for word in words:
            if word not in seen:
                seen[word] = self.lexicon.match(word)
        found = {w for w in words if seen[w] is not None}
        counts: Counter[str] = Counter()
        if found:
            for match in WORD.finditer(text):
                if match[0] in found:
                    kind = "quoted" if is_quoted(text, *match.span()) else "near" if seen[match[0]] else "exact"
                    counts[kind] += 1
        if len(seen) > REMEMBERED:
            seen.clear()
        return min(counts["exact"], 3), min(counts["near"], 2), min(counts["quoted"], 1)


def hit_counter(words: list[str]) -> HitCounter:
    """The worker's counter for a lexicon."""
    return worker_state(("toxicity", *words), lambda: HitCounter(words))


def _texts(batch: pa.RecordBatch) -> Iterator[str]:
    for text in batch.column("text"):
        yield text.as_py() or ""


def train(docs: DataFrame, labels: DataFrame, per_class: int = TRAIN_PER_CLASS) -> ToxicityModel:
    """Learn from at most `per_class` toxic and as many clean documents, drawn by a hash of their id.

    `labels` has doc_id and toxic (0 or 1; rows with null are ignored).  Copies
    of a text with the same label count as one document.  Without
    toxic documents the lexicon is empty and every text gets the prior score.
    """
    chosen = None
    for toxic in (1, 0):
        some = labels.where(F.col("toxic") == toxic).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = some if chosen is None else chosen.unionByName(some)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("digest", F.sha2("text", 256))
    sample = stage(labelled.dropDuplicates(["digest", "toxic"]).drop("digest"), "toxicity-sample")

    toxic, n = F.col("toxic"), F.col("n")
    share = sample.agg(F.avg("toxic")).first()[0]
    if not share or share == 1:
        return ToxicityModel([])
    # The log-likelihood ratio against a word that turns up in toxic and clean documents alike.
    evidence = 2 * (toxic * F.log(toxic / (n * share)) + F.when(n > toxic, (n - toxic) * F.log((n - toxic) / (n * (1 - share)))).otherwise(0))
    words = F.expr("regexp_extract_all(lower(text), '\\\\p{L}+', 0)")
    pairs = sample.select("doc_id", "toxic", words.alias("w")).select("doc_id", "toxic", F.posexplode("w").alias("i", "word"), F.expr("w").alias("w"))
    pairs = pairs.where("length(word) > 2").select("doc_id", "toxic", "word", F.expr("case when i > 0 then w[i - 1] end").alias("previous"))
    by_doc = pairs.groupBy("word", "doc_id").agg(F.max("toxic").alias("toxic"), F.min("previous").alias("previous"))
    # Slightly changed copies of one toxic text repeat its words, but nearly always after the same word.
    found = (
        by_doc.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"), F.approx_count_distinct(F.expr("if(toxic = 1, previous, null)")).alias("contexts"))
        .where((toxic >= LEAST_PRECISION * n) & (evidence >= LEAST_EVIDENCE) & (F.col("contexts") >= LEAST_CONTEXTS))
        .select("word").collect()  # the bounded sample bounds their number
    )
    lexicon = sorted(r["word"] for r in found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = hit_counter(lexicon)
        for batch in batches:
            hits = [count.hits(t) for t in _texts(batch)]
            yield pa.RecordBatch.from_arrays([pa.array([h[i] for h in hits], pa.int32()) for i in range(3)] + [batch.column("toxic").cast(pa.int32())], ["exact", "near", "quoted", "toxic"])

    seen = sample.select("text", "toxic").mapInArrow(run, "exact int, near int, quoted int, toxic int")
    outcomes = seen.groupBy("exact", "near", "quoted").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()
    return ToxicityModel(lexicon, {(r["exact"], r["near"], r["quoted"]): (r["toxic"], r["n"]) for r in outcomes})


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from a score of 0.7) for every row's whole text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = hit_counter(model.words)
        for batch in batches:
            scores = [model.score(count.hits(t)) for t in _texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double").withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of `docs` that aren't predicted toxic, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = hit_counter(model.words)
        for batch in batches:
            yield batch.filter(pa.array([model.score(count.hits(t)) < THRESHOLD for t in _texts(batch)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def is_held_out() -> F.Column:
    """The third of all documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def trained_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """The model learned from the stored documents and labels."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return train(read_table(spark, data_dir, "documents"), labels)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all stored documents."""
    docs = read_table(tune_session(spark), data_dir, "documents")
    return score_toxicity(docs, trained_model(spark, data_dir)).select("doc_id", is_held_out().alias("held_out"), "score", "predicted")
