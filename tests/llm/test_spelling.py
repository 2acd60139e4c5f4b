"""Spelling variants against a comparison of all words, on words made up for these tests."""

import random

from examlens.llm import spelling

SCHEMA = "doc_id long, text string, word string, n int"


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_acceptor_finds_all_words_one_edit_apart():
    rng = random.Random(1)
    for _ in range(200):
        words = sorted({"".join(rng.choices("abc", k=rng.randint(0, 6))) for _ in range(rng.randint(1, 60))})
        found = {tuple(sorted(p)) for p in spelling.Acceptor(words).one_edit_apart()}
        assert found == {(i, j) for j in range(len(words)) for i in range(j) if near(words[i], words[j])}


def test_equal_endings_share_states():
    assert len(spelling.Acceptor(["walked", "walking", "worked", "working"]).states) < 12


def test_groups(spark):
    rng = random.Random(4)
    counts = {"".join(rng.choices("abñé", k=rng.randint(5, 9))): rng.choice([1, 4, 5, 9, 30, 200, 2000]) for _ in range(900)}
    counts["x" * 30_000] = 6
    counts["x" * 29_999] = 31
    words = [word for word, n in counts.items() for _ in range(n)]
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 500]).replace("a", "A") for i in range(0, len(words), 500)] + [None, "", "12 .", "abc"]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA)

    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    neighbours = {w: sorted((v for v in kept if abs(len(v) - len(w)) < 2 and near(v, w)), key=lambda v: (-kept[v], v)) for w in kept}
    forms = {w: vs[0] if vs and kept[vs[0]] >= 5 * kept[w] else None for w, vs in neighbours.items()}
    rows = spelling.group_variants(docs).collect()
    assert len(rows) == len(kept)
    longest = 0
    for r in rows:
        root, steps = r.word, 0
        while forms[root]:
            root, steps = forms[root], steps + 1
        longest = max(longest, steps)
        form = forms[r.word]
        assert tuple(r) == (r.word, form, root, kept[r.word], len(neighbours[r.word]), kept.get(form))
    assert longest > 1


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], SCHEMA)).count() == 0
