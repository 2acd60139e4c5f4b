"""Growth, predictions and printed cards against plain restatements, on scores made up for these tests."""

import random
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pytest
from pyspark.sql import functions as F

from examlens.operators import cleaning, fairness
from examlens.operators.progress import progress_first_last
from examlens.plans import jobs
from tests.conftest import data_dir

EXAM_SCHEMA = "load_id long, exam_seq int, exam_label string"


def made_up(spark, subject, change=None):
    """Facts of 40 loads with one to four exams, their exams and grades; `change` alters a score."""
    rng, rows, exams = random.Random(4), [], []
    for load in range(40):
        last = 4 if load == 7 else rng.randint(1, 3)
        exams += [(load, k, f"{k}. Sınav") for k in range(1, last + 1)]
        for i in range(12):
            level = rng.randint(10, 60)
            for k in range(1, last + 1):
                correct = float(level + 3 * k + rng.randint(-5, 5))
                if rng.random() < 0.85:
                    rows.append((load, k, f"s{i}", "AB"[i % 2], change(load, k, correct) if change else correct))
    full = [(load, 1, k, f"{k}. Sınav", f"f{k}", key, 0, key, f"4-{section}", "4", section, subject, correct, None, None) for load, k, key, section, correct in rows]
    grades = spark.createDataFrame([(i, 4) for i in range(40)], "load_id long, grade int")
    return rows, spark.createDataFrame(full, cleaning.FACT_SCHEMA), spark.createDataFrame(exams, EXAM_SCHEMA), exams, grades


def test_section_growth(spark):
    rows, facts, exams, listed, grades = made_up(spark, "FEN")
    last = {load: max(k for own, k, _ in listed if own == load) for load, *_ in listed}
    score = {(load, key, k): correct for load, k, key, _, correct in rows}
    pairs = defaultdict(list)
    for load, k, key, section, correct in rows:
        if k == 1 < last[load] and (load, key, last[load]) in score:
            pairs[last[load]].append((load, section, correct, score[load, key, last[load]]))
    want = defaultdict(list)
    for own in pairs.values():
        slope, start = np.polyfit([p[2] for p in own], [p[3] for p in own], 1) if len({p[2] for p in own}) > 1 else (0, np.mean([p[3] for p in own]))
        for load, section, x, y in own:
            for place in (section, None):
                want[load, place].append((x, y, start + slope * x, len({p[0] for p in own})))
    got = fairness.section_growth(progress_first_last(facts, exams), exams, grades).collect()
    assert {(r.load_id, r.section) for r in got} == want.keys() and len(got) == len(want)
    for r in got:
        own = want[r.load_id, r.section]
        assert r.pairs == len(own)
        assert (r.mean_first, r.mean_last, r.mean_expected, r.compared_loads) == pytest.approx(tuple(np.mean(own, axis=0)))
        if r.compared_loads == 1 and r.section is None:
            assert r.mean_expected == pytest.approx(r.mean_last)


def test_predicted_totals(spark):
    rows, facts, exams, listed, grades = made_up(spark, "TOPLAM")
    part = {r.load_id: r.part for r in grades.select("load_id", F.pmod(F.xxhash64("load_id"), F.lit(fairness.PARTS)).alias("part")).collect()}
    own = defaultdict(dict)
    for load, k, key, _, correct in rows:
        own[load, key][k] = correct
    want = {}
    for (load, key), scores in own.items():
        seqs = [k for other, k, _ in listed if other == load]
        for k in [*seqs, max(seqs) + 1]:
            before = [scores[e] for e in sorted(scores) if e < k]
            if before:
                want[load, key, k] = (np.mean(before[-2:]), scores.get(k))
    got = {(r.load_id, r.student_key, r.exam_seq): r for r in fairness.predicted_totals(facts, exams, grades).collect()}
    assert got.keys() == want.keys()
    for (load, key, k), (level, actual) in want.items():
        taught = [v for (other, _, e), v in want.items() if e == k and part[other] != part[load] and v[1] is not None]
        expected = level if len(taught) < fairness.LEAST_TAUGHT else np.polyval(np.polyfit(*zip(*taught, strict=True), 1), level)
        assert got[load, key, k].actual == actual and got[load, key, k].predicted == pytest.approx(expected)

    # A load's scores from an exam on have no influence on its predictions there.
    _, changed, *_ = made_up(spark, "TOPLAM", lambda load, k, correct: 1.0 if load == 7 and k >= 3 else correct)
    for r in fairness.predicted_totals(changed, exams, grades).where("load_id = 7 and exam_seq <= 3").collect():
        assert r.predicted == pytest.approx(got[7, r.student_key, r.exam_seq].predicted)


class Pages(HTMLParser):
    """The text of each heading and cell, page by page."""

    def __init__(self, html):
        super().__init__()
        self.pages, self.open = [], False
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        if tag == "article":
            self.pages.append([])
        self.open = tag in ("h2", "th", "td")
        if self.open:
            self.pages[-1].append("")

    def handle_endtag(self, tag):
        self.open = False

    def handle_data(self, data):
        if self.open:
            self.pages[-1][-1] += data


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_stored_loads_are_printed(spark, name):
    found = jobs.printed_cards_job(spark, data_dir(name)).collect()
    sections = jobs.section_catalog_job(spark, data_dir(name)).select("load_id", "section").collect()
    assert sorted((r.load_id, r.section) for r in found) == sorted(map(tuple, sections))
    cards = jobs.section_cards_every_section_job(spark, data_dir(name))
    assert sum(r.students for r in found) == cards.select("load_id", "section", "student_key").distinct().count()
