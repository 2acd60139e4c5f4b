"""The secret scanner on texts made up for these tests; no credential here is a real one."""

import random
import re
import string

import pytest

from examlens.llm import secret_scan

SCHEMA = "doc_id long, text string, kind string, secrets int"
PATTERNS = [
    ("assign", re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]
ODD = [
    None, "", " ", "É password: hunter2", "PASSWORD='abc' Api_Key = \"abcdef\"", "toKen: ſecret", "token=" + "ab" * 20, "AKIA" + "Q7" * 9,
    "AKIA" + "Q7" * 7, "secret: secret: passwd=abcdefg", "f" * 23 + " " + "0a" * 12, "token:\n abcdefgh", "password " * 40_000 + "= 1234567",
]


def sentence(rng, size):
    return ["".join(rng.choices("aeinorstlu", k=rng.randint(2, 9))) for _ in range(size)]


def made_up(rng, size=1200):
    """Prose, one text in six with an assigned hexadecimal secret, some with numbers."""
    texts = []
    for i in range(size):
        words = sentence(rng, 40)
        if i % 6 == 0:
            words.insert(rng.randrange(30), f'token = "{"".join(rng.choices("0123456789abcdef", k=40))}"')
        if i % 5 == 0:
            words.insert(rng.randrange(30), str(rng.randrange(10**9, 10**16)))
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(made_up(random.Random(3)))]
    return secret_scan.train(spark.createDataFrame(rows, SCHEMA))


def test_patterns(spark, tagger):
    rows = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(ODD)], SCHEMA)
    found = {r.doc_id: r.secrets for r in secret_scan.find_secrets(rows, tagger).collect()}
    assert len(found) == len(ODD)
    for i, text in enumerate(ODD):
        want = [(m.start(), k, kind, m.end()) for k, (kind, pattern, group, least) in enumerate(PATTERNS) for m in pattern.finditer(text or "") if len(m[group]) >= least]
        assert [(s.kind, s.start, s.end) for s in found[i] if s.kind != "tagged"] == [(kind, start, end) for start, _, kind, end in sorted(want)]


def test_tagger_finds_unseen_kinds_and_leaves_prose_alone(tagger):
    rng = random.Random(8)
    reader = secret_scan.Reader(tagger)
    found = 0
    for _ in range(300):
        words = sentence(rng, 30)
        assert reader.spans(" ".join(words)) == []
        secret = "".join(rng.choices(string.ascii_letters + string.digits * 2, k=rng.randint(20, 40)))
        text = " ".join([*words[:12], "credential", secret, *words[12:]])
        found += any(text[s:e] == secret for s, e in reader.spans(text))
    assert found > 240


def test_decoding_equals_the_best_of_all_paths(tagger):
    rng = random.Random(5)
    for _ in range(100):
        size = rng.randint(1, 6)
        scores = secret_scan.np.array([[rng.uniform(-2, 2) for _ in range(3)] for _ in range(size)])

        def total(path):
            ends = [0, *path, 0]
            return sum(scores[i, t] for i, t in enumerate(path)) + sum(tagger.moves[a, b] for a, b in zip(ends, ends[1:]))

        paths = [[]]
        for _ in range(size):
            paths = [[*p, t] for p in paths for t in range(3)]
        assert total(tagger.decode(scores).tolist()) == pytest.approx(max(map(total, paths)))


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert secret_scan.find_secrets(empty, secret_scan.train(empty)).count() == 0
