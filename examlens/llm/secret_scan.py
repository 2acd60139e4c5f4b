"""Finds secrets in texts: by fixed patterns, and by a tagger that knows what secrets look like.

The tagger is a linear-chain conditional random field.  It tags every token as
the beginning of a secret, as inside one or as outside, from the token's shape,
the words and shapes around it and what kind of file the text seems to be.  It
learns from the places where the patterns match and finds secrets that they
miss: other cues, other alphabets.  Tags are decoded by Viterbi's algorithm.
Most tokens can't be part of a secret whatever their neighbours' tags are;
these are told by one comparison, and only the stretches between are decoded.
"""

from __future__ import annotations

import math
import random
import re
import string
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens.llm.common import stage, worker_state
from examlens.session import tune_session
from examlens.sources.tables import read_table

# Assignments to a telling name, access key ids and long hexadecimal numbers.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
LEAST_VALUE, LEAST_ACCESS = 6, 20
CUES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
KINDS = ("assign", "access", "hex", "tagged")
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

TOKENS = re.compile(r"\w+|[^\w\s]")
OUTSIDE, BEGIN, INSIDE = range(3)

# The tagger learns from at most so many stretches with a secret, and as many without.
TRAINING_WINDOWS = 1500
WINDOW = 15
# Where a token stands relative to the one it helps to tag.
PLACES = (0, -1, -2, -3, 1)
WORD_SLOTS = 4096
SHAPES = 64
FEATURES = SHAPES * 3 + WORD_SLOTS
FILE_LEVELS = 5
REMEMBERED = 400_000


class Span(NamedTuple):
    """A secret's place in code points, end exclusive; `value` is where the secret itself begins."""

    start: int
    kind: int
    end: int
    value: int


def pattern_spans(text: str, data: bytes) -> list[Span]:
    """What the fixed patterns match in a text; `data` is its UTF-8 form with A-Z lowered."""
    found = [Span(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    if any(cue in data for cue in CUES):
        found += [Span(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if b"akia" in data:
        found += [Span(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    return sorted(found)


def token_features(token: str) -> tuple[int, int, int, int]:
    """A token's length and make-up, how often letters and digits take turns, and its word."""
    digits = sum(map(str.isdigit, token))
    upper, lower = token.upper() != token and not token.islower(), token.islower()
    makeup = (digits > 0) + 2 * (digits == len(token)) + 4 * upper + 8 * lower + 16 * (not token.isascii()) + 32 * (not token.isalnum())
    turns = len(re.findall(r"\d+", token)) if digits else 0
    word = zlib.crc32(token.lower().encode()) % WORD_SLOTS if len(token) < 16 else 0
    return min(int(2 * math.log2(len(token))), SHAPES - 1), SHAPES + makeup, SHAPES * 2 + min(turns, 9) + 10 * min(5, 6 * digits // len(token)), SHAPES * 3 + word


def file_level(share: float) -> int:
    """How full of digits a text is."""
    return int(np.searchsorted([0.01, 0.05, 0.15, 0.4], share))


class Tagger(NamedTuple):
    """Weights of a feature at each place for each tag, of the file's level, and of neighbouring tags."""

    features: np.ndarray  # place, feature, tag
    files: np.ndarray  # level, tag
    moves: np.ndarray  # tag, next tag

    def scores(self, token: str) -> np.ndarray:
        """What a token adds to the tags at each place."""
        own = token_features(token)
        total = self.features[:, own[:3]].sum(axis=1)
        total[1:] += self.features[1:, own[3]]
        return total

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best tags for the tag scores of one text's tokens."""
        moves = self.moves
        # The most that a tag can gain over OUTSIDE through the tags next to it.
        gain = (moves - moves[:, [OUTSIDE]]).max(axis=0) + (moves - moves[OUTSIDE]).max(axis=1)
        tags = np.full(len(scores), OUTSIDE)
        open_at = np.flatnonzero((scores + gain)[:, 1:].max(axis=1) >= scores[:, OUTSIDE])
        for run in np.split(open_at, np.flatnonzero(np.diff(open_at) > 1) + 1):
            if len(run):
                tags[run] = self._best_path(scores[run])
        return tags

    def _best_path(self, scores: np.ndarray) -> list[int]:
        """Viterbi's algorithm between two tokens that are outside."""
        total, came = self.moves[OUTSIDE] + scores[0], []
        for own in scores[1:]:
            ways = total[:, None] + self.moves
            came.append(ways.argmax(axis=0))
            total = ways.max(axis=0) + own
        path = [int((total + self.moves[:, OUTSIDE]).argmax())]
        for step in reversed(came):
            path.append(int(step[path[-1]]))
        return path[::-1]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def fit(windows: list[tuple[list[str], list[int], int]], rounds: int = 60, rate: float = 0.15, decay: float = 1e-4) -> Tagger:
    """A tagger from (tokens, tags, file level), by steps along the averaged gradient of the tags' likelihood."""
    size = max((len(tokens) for tokens, _, _ in windows), default=1)
    # Feature number FEATURES * len(PLACES) is a place outside the text; its weight stays 0.
    none = FEATURES * len(PLACES)
    use = np.full((len(windows), size, len(PLACES) * 4), none)
    tags, levels = np.zeros((len(windows), size), int), np.zeros(len(windows), int)
    for w, (tokens, own_tags, level) in enumerate(windows):
        own = np.array([token_features(t) for t in tokens])
        tags[w, : len(tokens)], levels[w] = own_tags, level
        for p, place in enumerate(PLACES):
            there = np.arange(max(0, -place), min(len(tokens), len(tokens) - place))
            use[w, there, p * 4 : p * 4 + 4] = own[there + place] + FEATURES * p
            if place == 0:
                use[w, :, 3] = none
    inside = np.arange(size) < np.array([len(tokens) for tokens, _, _ in windows], int).reshape(-1, 1)
    gold = np.eye(3)[tags] * inside[..., None]
    gold_moves = np.einsum("wti,wtj->ij", gold[:, :-1], gold[:, 1:])
    weights = [np.zeros((none + 1, 3)), np.zeros((FILE_LEVELS, 3)), np.zeros((3, 3))]
    drift, speed = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, rounds + 1 if windows else 1):
        scores = (weights[0][use].sum(axis=2) + weights[1][levels][:, None]) * inside[..., None]
        moves = weights[2]
        ahead, back = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
        for t in range(1, size):
            further = _log_sum(ahead[-1][:, :, None] + moves, 1) + scores[:, t]
            ahead.append(np.where(inside[:, [t]], further, ahead[-1]))
        for t in range(size - 1, 0, -1):
            further = _log_sum(moves + (scores[:, t] + back[-1])[:, None, :], 2)
            back.append(np.where(inside[:, [t]], further, back[-1]))
        ahead, back = np.stack(ahead, 1), np.stack(back[::-1], 1)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        likely = np.exp(ahead + back - total) * inside[..., None]
        pairs = ahead[:, :-1, :, None] + moves + (scores[:, 1:] + back[:, 1:])[:, :, None, :] - total[..., None]
        pairs = np.exp(np.where(inside[:, 1:, None, None], pairs, -np.inf))
        off = (gold - likely).reshape(-1, 3)
        slopes = [
            np.stack([np.bincount(use.ravel(), np.repeat(off[:, k], use.shape[2]), none + 1) for k in range(3)], 1),
            np.stack([np.bincount(levels, off[:, k].reshape(len(windows), -1).sum(1), FILE_LEVELS) for k in range(3)], 1),
            gold_moves - pairs.sum(axis=(0, 1)),
        ]
        slopes[0][none] = 0
        for w, slope, d, v in zip(weights, slopes, drift, speed, strict=True):
            slope = slope / len(windows) - decay * w
            d += 0.1 * (slope - d)
            v += 0.01 * (slope * slope - v)
            w += rate * (d / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    features = weights[0][:none].reshape(len(PLACES), FEATURES, 3).astype(np.float32)
    return Tagger(features, weights[1].astype(np.float32), weights[2].astype(np.float32))


def _windows(text: str, spans: list[Span], doc_id: int) -> Iterator[tuple[list[str], list[int], bool]]:
    """Stretches of a text with their tags: around each secret, or one of a text without any."""
    places = [m.span() for m in TOKENS.finditer(text)]
    if not places:
        return
    starts = np.array([s for s, _ in places])
    tags = np.zeros(len(places), int)
    for span in spans:
        first, last = np.searchsorted(starts, [span.value, span.end])
        if last > first and not tags[first:last].any():
            tags[first:last] = INSIDE
            tags[first] = BEGIN
    middles = np.flatnonzero(tags == BEGIN) if spans else [zlib.crc32(str(doc_id).encode()) % len(places)]
    for middle in middles:
        part = slice(max(0, middle - WINDOW), middle + WINDOW)
        yield [text[s:e] for s, e in places[part]], tags[part].tolist(), bool(spans)


def _respelled(windows: list[tuple[list[str], list[int], int]]) -> list[tuple[list[str], list[int], int]]:
    """The stretches, and two more for each with a secret.

    The patterns know few alphabets and names.  So that the tagger doesn't
    learn just those, both new stretches hold random letters and digits in the
    secret's place, and in one the words around it give way to a stretch
    without secrets.
    """
    rng = random.Random(7)
    plain = [tokens for tokens, tags, _ in windows if not any(tags) and len(tokens) > 3]
    made = list(windows)
    for tokens, tags, level in windows:
        for keep_words in (True, False) if any(tags) else ():
            own = list(tokens)
            for at in (i for i, tag in enumerate(tags) if tag != OUTSIDE and len(tokens[i]) > 5):
                letters = string.digits * 2 + rng.choice([string.ascii_letters, string.ascii_uppercase, string.ascii_lowercase])
                own[at] = "".join(rng.choices(letters, k=rng.randint(14, 44)))
            if not keep_words and plain:
                other = rng.choice(plain)
                own = [other[i % len(other)] if tag == OUTSIDE else token for i, (token, tag) in enumerate(zip(own, tags, strict=True))]
            made.append((own, tags, level))
    return made


def _lowered(text: pa.Scalar) -> bytes:
    return text.as_buffer().to_pybytes().translate(LOWER) if text.is_valid else b""


def train(docs: DataFrame, windows: int = TRAINING_WINDOWS) -> Tagger:
    """Learn from stretches of texts tagged by the fixed patterns.

    All texts are searched; of the distinct stretches with a secret, and of
    those without, the `windows` with the smallest hash are used.  So copies
    count once and the choice doesn't depend on the order of rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                plain = text.as_py() or ""
                spans = pattern_spans(plain, _lowered(text))
                # A fixed part of the texts without secrets is plenty.
                if spans or zlib.crc32(str(doc_id).encode()) % 16 == 0:
                    level = file_level(sum(map(str.isdigit, plain)) / max(1, len(plain)))
                    rows += [(*w, level) for w in _windows(plain, spans, doc_id)]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            types = [pa.list_(pa.string()), pa.list_(pa.int64()), pa.bool_(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["tokens", "tags", "secret", "level"])

    found = docs.select("doc_id", "text").mapInArrow(run, "tokens array<string>, tags array<long>, secret boolean, level int")
    found = stage(found.withColumn("place", F.xxhash64("tokens")).dropDuplicates(["place"]), "tagged-windows")
    chosen = [r for secret in (True, False) for r in found.where(F.col("secret") == secret).orderBy("place").limit(windows).collect()]
    return fit(_respelled([(r.tokens, r.tags, r.level) for r in chosen]))


class Reader:
    """Tags the tokens of texts, remembering what each token adds to the scores."""

    def __init__(self, tagger: Tagger):
        self.tagger = tagger
        self._forget()

    def _forget(self) -> None:
        # Entry 0 stands for places outside the text.
        self.known: dict[str, int] = {}
        self.scores = np.zeros((1024, len(PLACES), 3), np.float32)

    def _learn(self, tokens: set[str]) -> None:
        for token in tokens:
            at = len(self.known) + 1
            if at == len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
            self.scores[at] = self.tagger.scores(token)
            self.known[token] = at

    def spans(self, text: str) -> list[tuple[int, int]]:
        """(start, end) of every secret that the tagger sees in a text."""
        tokens = TOKENS.findall(text)
        if not tokens:
            return []
        new = set(tokens).difference(self.known)
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self._forget()
                new = set(tokens)
            self._learn(new)
        ids = np.fromiter(map(self.known.__getitem__, tokens), np.int64, len(tokens))
        level = file_level(sum(map(text.count, "0123456789")) / len(text))
        total = self.scores[ids, 0] + self.tagger.files[level]
        for p, place in enumerate(PLACES[1:], 1):
            if place < 0:
                total[-place:] += self.scores[ids[:place], p]
            else:
                total[:-place] += self.scores[ids[place:], p]
        tags = self.tagger.decode(total)
        if not tags.any():
            return []
        found: list[list[int]] = []
        for tag, before, token in zip(tags.tolist(), [OUTSIDE, *tags[:-1].tolist()], TOKENS.finditer(text), strict=True):
            if tag == BEGIN or (tag == INSIDE and before == OUTSIDE):
                found.append([token.start(), token.end()])
            elif tag == INSIDE:
                found[-1][1] = token.end()
        return [(start, end) for start, end in found]


def find_secrets(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """(doc_id, secrets) for every row: an array of kind, start and end in code points, end exclusive.

    Kinds are `assign`, `access` and `hex` for the fixed patterns and `tagged`
    for what the tagger adds; it never adds a span that touches one of theirs.
    Null and empty texts have no secrets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = worker_state(("secrets", tagger.features.tobytes()), lambda: Reader(tagger))
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                plain = text.as_py() or ""
                spans = pattern_spans(plain, _lowered(text))
                added = [Span(s, 3, e, s) for s, e in reader.spans(plain) if all(e <= b.start or s >= b.end for b in spans)]
                rows.append([{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in sorted(spans + added)])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, secrets array<struct<kind:string,start:long,end:long>>")


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all stored documents: counts of each pattern, a digest of their spans, and all spans as text."""
    docs = read_table(tune_session(spark), data_dir, "documents")
    found = find_secrets(docs, train(docs))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(joined(of(*KINDS[:3])).cast("binary"), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
