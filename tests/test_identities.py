"""Split students, against a comparison of all pairs; names are made up for these tests."""

import random
import re
from collections import defaultdict
from itertools import combinations, permutations

import pytest

from examlens.operators import cleaning, identities
from examlens.plans import jobs
from tests import brute
from tests.conftest import data_dir


def comparable(name):
    return re.sub(r"\s+", " ", brute.norm(name).replace("İ", "I"))


def people(facts):
    """(load, key) -> (numbered, names, exams) of plain fact rows."""
    keys = defaultdict(lambda: [False, set(), set()])
    for f in facts:
        k = keys[f["load_id"], f["student_key"]]
        k[0] |= f["student_no"] > 0
        k[1].add(comparable(f["student_name"]))
        k[2].add(f["exam_seq"])
    return keys


def expected_people(facts):
    keys, bearers, person = people(facts), defaultdict(list), {}
    for (load, key), (_, names, _) in keys.items():
        for name in names:
            bearers[load, name].append(key)
    for (load, _), own in bearers.items():
        numbers = [k for k in own if keys[load, k][0]]
        exams = [e for k in own for e in keys[load, k][2]]
        if len(numbers) < 2 and len(exams) == len(set(exams)):
            for k in own:
                if k not in numbers:
                    person[load, k] = (numbers or [min(own, key=str.encode)])[0]
    sat = defaultdict(set)
    for (load, key), (_, _, exams) in keys.items():
        sat[load, person.get((load, key), key)] |= exams
    return {(load, key, p, len(sat[load, p])) for load, key in keys for p in [person.get((load, key), key)]}


def one_edit(a, b):
    if a == b:
        return True
    if len(a) == len(b):
        apart = [i for i in range(len(a)) if a[i] != b[i]]
        return len(apart) == 1 or (len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def alike(a, b):
    return any(one_edit(" ".join(x), " ".join(y)) for x in permutations(a.split()) for y in permutations(b.split()))


def test_names_alike_equals_every_order_of_words():
    rng = random.Random(3)
    found = 0
    for _ in range(4000):
        a, b = (" ".join("".join(rng.choices("ab", k=rng.randint(1, 3))) for _ in range(rng.randint(1, 3))) for _ in range(2))
        assert identities.names_alike(a, b) == alike(a, b), (a, b)
        found += alike(a, b)
    assert 200 < found < 3800
    for a, b in [("BC ABC", "BCA BC"), ("ALI KAYA", "KAYA ALI"), ("ALIKAYA", "KAYA ALI"), ("AL IKAYA", "ALI KAYA"), ("ALIXKAYA", "KAYA ALI")]:
        assert identities.names_alike(a, b) and alike(a, b)


@pytest.mark.parametrize("name", ["odd", "sf0.001", "sf0.01"])
def test_relinked_students(spark, name):
    facts = brute.load(data_dir(name))[0]
    assert {tuple(r) for r in jobs.relink_split_students_job(spark, data_dir(name)).collect()} == expected_people(facts)


def made_up_facts(spark):
    """(load, exam, number, name): typing errors, other orders and casings, and pairs that must stay apart."""
    rows = [
        (1, 1, 7, "Ali Kaya"), (1, 2, 0, "ali  kaya"), (1, 3, 0, "Ali Kayaa"), (1, 2, 9, "Can Öz"), (1, 3, 0, "Öz, Can"), (1, 4, 8, "Can Öz"),
        (1, 1, 0, "Nil Ak"), (1, 1, 0, "Nil Aks"), (1, 2, 0, "Nli Ak"), (1, 4, 0, "NilAk"), (1, 5, 5, "x"), (1, 6, 0, "y"), (1, 7, 0, "ab"),
        (2, 1, 0, "İpek Su"), (2, 2, 0, "IPEK SU"), (2, 3, 0, "Su İpekk"), (3, 3, 0, "Ali Kaya"), (3, 1, 0, ","), (3, 2, 0, "z"),
    ]
    full = [(load, 1, exam, f"{exam}. Sınav", f"f{exam}", str(no) if no else brute.norm(name), no, name, "4-A", "4", "A", "FEN", 1.0, 1.0, None)
            for load, exam, no, name in rows]
    return spark.createDataFrame(full, cleaning.FACT_SCHEMA)


def expected_pairs(facts):
    keys, found = people(facts), set()
    for (load, a), (other, b) in combinations(sorted(keys), 2):
        (num_a, names_a, exams_a), (num_b, names_b, exams_b) = keys[load, a], keys[other, b]
        if load != other or names_a & names_b or exams_a & exams_b or (num_a and num_b):
            continue
        plain = [{" ".join(n.replace(",", " ").split(" ")).strip() for n in names} for names in (names_a, names_b)]
        if any(abs(len(x) - len(y)) < 4 and alike(x, y) for x in plain[0] for y in plain[1]):
            found.add((load, b, a) if num_b else (load, a, b))
    return found
