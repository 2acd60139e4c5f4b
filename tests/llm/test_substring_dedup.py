"""Repeated passages: equal to a plain search for windows, however the holders of a key are dealt to tasks."""

import random

import pytest

from examlens.llm import substring_dedup

SCHEMA = "doc_id long, text string"


def plain_search(docs: list[tuple[int, str | None]], window: int = 13) -> dict[int, tuple[int, int, str]]:
    words, first = [(i, (text or "").split()) for i, text in docs], {}
    for i, own in words:
        for at in range(len(own) - window + 1):
            key = tuple(own[at : at + window])
            first[key] = min(i, first.get(key, i))
    found = {}
    for i, own in words:
        cut = {k for at in range(len(own) - window + 1) if first[tuple(own[at : at + window])] < i for k in range(at, at + window)}
        found[i] = (len(own), len(cut), " ".join(w for k, w in enumerate(own) if k not in cut))
    return found


@pytest.fixture
def many_ranges(spark):
    """Small ranges stay apart, so that keys are cut by their edges."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_near_copies_and_shared_passages(many_ranges):
    rng = random.Random(3)
    text = [f"w{rng.randrange(3000)}" for _ in range(400)]
    docs = [(0, None), (1, ""), (2, "too short"), (3, " ".join(text[:60] * 5))]
    for i in range(4, 120):  # made-up texts: pieces of one long text in any order, with single words changed
        pieces = [text[a : a + rng.randrange(5, 120)] for a in (rng.randrange(380) for _ in range(rng.randrange(1, 5)))]
        own = [w if rng.random() > 0.02 else f"new{rng.randrange(50)}" for piece in pieces for w in piece]
        docs.append((i, " ".join(own)))
    docs += [(i, " ".join(text)) for i in range(120, 160)]
    rng.shuffle(docs)
    found = substring_dedup.remove_repeats(many_ranges.createDataFrame(docs, SCHEMA)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == plain_search(docs)


def test_holders_of_one_key_in_many_ranges(many_ranges):
    pairs = [(7, 0, i) for i in range(500)] + [(k, 0, k) for k in range(100, 200)] + [(7, 1, 3), (9, 0, 5), (9, 0, 5), (9, 0, 6)]
    rows = many_ranges.createDataFrame(pairs, substring_dedup.PAIRS)
    repeated = {(r.key, r.doc_id) for r in substring_dedup.repeated_keys(rows, "test").collect()}
    assert repeated == {(7, i) for i in range(1, 500)} | {(9, 6)}
    shared = {(r.key, r.doc_id) for r in substring_dedup.shared_keys(rows).collect()}
    assert shared >= {(7, i) for i in range(500)} | {(9, 5), (9, 6)}
