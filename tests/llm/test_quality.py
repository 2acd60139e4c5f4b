"""Perplexities against a plain Kneser-Ney model over dictionaries, on texts made up for these tests."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from examlens.llm import quality
from examlens.llm.common import stage

SCHEMA = "doc_id long, text string, lang string"


def padded(text):
    return "\n" * (quality.ORDER - 1) + re.sub(r"[\x00-\x20\xa0]+", " ", text or "")


def grams(text, n):
    line = padded(text)
    return [line[i : i + n] for i in range(quality.ORDER - n, len(line) - n + 1)]


def plain_model(training, judged):
    """A function that gives the chance of an n-gram's last character after the others."""
    counts = {quality.ORDER: Counter(g for t in training for g in grams(t, quality.ORDER))}
    for n in range(quality.ORDER - 1, 0, -1):
        counts[n] = Counter(g[1:] for g in counts[n + 1])
    characters = len({c for t in judged for c in grams(t, 1)})
    less, followers = {}, defaultdict(list)
    for n, own in counts.items():
        n1, n2, n3, n4 = (max(1, sum(c == k for c in own.values())) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        less[n] = [0, *(min(max(d, 0), k) for k, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3)))]
        for g, c in own.items():
            followers[n, g[:-1]].append(c)

    def chance(gram):
        n = len(gram)
        below = chance(gram[1:]) if n > 1 else 1 / characters
        after = followers.get((n, gram[:-1]))
        if not after:
            return below
        count = counts[n][gram]
        return (count - less[n][min(count, 3)] + sum(less[n][min(c, 3)] for c in after) * below) / sum(after)

    return chance


@pytest.mark.parametrize("common", [1 << 20, 40])
def test_perplexities_equal_a_plain_model(spark, monkeypatch, common):
    """Also where most or all n-grams are looked up by the join."""
    monkeypatch.setattr(quality, "COMMON", common)
    rng = random.Random(common)
    texts = [" ".join(rng.choices(["kara", "lomi", "ter", "süne", "дом", "家𝒳"], k=rng.randint(1, 30))) for _ in range(40)]
    texts += [None, "", " ", "x", "\x00\x01", "a \t\n b", "###", "日本 é", "kara " * 20_000]
    rows = [(i, t, "a") for i, t in enumerate(texts)] + [(0, texts[0], "a")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("trains", F.col("doc_id") < 25)
    counts = stage(quality.count_grams(docs), "grams")
    model = stage(quality.kneser_ney(counts).select("gram", "seen", (-F.log2("chance")).alias("bits")), "model")
    chance = plain_model([*texts[:25], texts[0]], texts)
    found = quality.perplexities(docs, model).collect()
    assert len(found) == len(rows)
    for r in found:
        own = Counter(grams(texts[r.doc_id], quality.ORDER))
        if own:
            assert r.perplexity == pytest.approx(2 ** (-sum(math.log2(chance(g)) * k for g, k in own.items()) / own.total()), rel=1e-4)
        else:
            assert r.perplexity is None


def test_scripts_beyond_ascii_are_told_apart(spark):
    """Real words of any alphabet stay; the same characters at random don't."""
    rng = random.Random(5)
    words = ["дорога", "ведёт", "через", "тёмный", "лес", "к", "старому", "дому"]
    letters = "".join(words)
    good = [(i, " ".join(rng.choices(words, k=50)), "ru") for i in range(200)]
    bad = [(1000 + i, "".join(rng.choices(letters + " ", k=300)), "ru") for i in range(10)]
    docs = spark.createDataFrame(good + bad, SCHEMA)
    found = {r.doc_id: r.kept for r in quality.judge_quality(docs, docs.where("doc_id < 150")).collect()}
    assert not any(found[i] for i, *_ in bad)
    assert sum(found[i] for i, *_ in good) >= 190


def test_without_trusted_text_all_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en"), (2, None, "en")], SCHEMA)
    assert [r.kept for r in quality.judge_quality(docs, docs.limit(0)).collect()] == [True] * 3
