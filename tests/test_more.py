"""Further queries checked against plain Python over the fact rows and bound rows (odd tables)."""

from collections import defaultdict

import pytest

from examlens import layouts as L
from examlens.plans import jobs
from tests import brute
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd(spark):
    d = data_dir("odd")
    facts, strict, status = brute.load(d)
    exams = defaultdict(set)
    for r in jobs.exam_catalog_job(spark, d).collect():
        exams[r.load_id].add(r.exam_seq)
    bound = [r.asDict() for r in jobs.bind_grade_layout_job(spark, d).collect()]
    return d, facts, strict, status, exams, bound


def as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def approx_set(rows):
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows}


def test_strict_comparison(spark, odd):
    d, _, strict, _, exams, _ = odd
    pairs = []
    for load, ex in exams.items():
        seqs = sorted(ex)[:2]
        if len(seqs) < 2:
            continue
        a_rows = [s for s in strict if s["load_id"] == load and s["exam_seq"] == seqs[0]]
        b_rows = [s for s in strict if s["load_id"] == load and s["exam_seq"] == seqs[1]]
        for a in a_rows:
            for b in b_rows:
                if a["student_no"] == b["student_no"] and a["subject"] == b["subject"]:
                    pairs.append((load, a["subject"], a["student_no"], a["student_name"], a["class_label"],
                                  a["correct"], b["correct"], b["correct"] - a["correct"]))
    cols = ["load_id", "subject", "student_no", "student_name", "class_label", "first_correct", "second_correct",
            "delta"]
    got = sorted(tuple(r[c] for c in cols) for r in jobs.progress_by_subject_job(spark, d).collect())
    assert approx_set(got) == approx_set(pairs) and len(got) == len(pairs)
    for gain, job in ((True, jobs.strict_top_improvers_job), (False, jobs.strict_top_decliners_job)):
        per_load = defaultdict(list)
        for p in pairs:
            if (p[7] > 0) if gain else (p[7] < 0):
                per_load[p[0]].append(p)
        want = set()
        for load, ps in per_load.items():
            ps.sort(key=lambda p: (-p[7] if gain else p[7], p[2], p[1].encode(), p[3].encode(), p[4].encode()))
            want |= {(load, i, p[2], p[1], p[7]) for i, p in enumerate(ps[:10], 1)}
        got = as_set(job(spark, d), ["load_id", "rank", "student_no", "subject", "delta"])
        assert approx_set(got) == approx_set(want)


def test_section_comparison(spark, odd):
    d, _, strict, _, exams, _ = odd
    groups = defaultdict(list)
    for load, ex in exams.items():
        seqs = sorted(ex)[:2]
        if len(seqs) < 2:
            continue
        for s in strict:
            if s["load_id"] == load and s["exam_seq"] in seqs:
                tag = "1. Sınav" if s["exam_seq"] == seqs[0] else "2. Sınav"
                for subject in (s["subject"], None):
                    groups[(load, s["exam_seq"], tag, s["section"], subject)].append(s["correct"])
    want = {k + (len(v), sum(v) / len(v)) for k, v in groups.items()}
    got = as_set(jobs.section_comparison_job(spark, d),
                 ["load_id", "exam_seq", "exam_tag", "section", "subject", "rows", "mean_correct"])
    assert approx_set(got) == approx_set(want)


def test_load_history(spark, odd):
    d, _, _, status, _, _ = odd
    import pyarrow.parquet as pq
    uploads = {u["upload_id"]: u for u in pq.read_table(f"{d}/uploads.parquet").to_pylist()}.values()
    loads = defaultdict(list)
    for u in uploads:
        loads[u["load_id"]].append(u)
    loaded = defaultdict(set)
    for s in status:
        if s["status"] == "loaded":
            loaded[s["load_id"]].add(s["source_file"])
    succ = defaultdict(list)
    for u in uploads:
        if u["replaces_load_id"] is not None:
            succ[u["replaces_load_id"]].append(u["load_id"])
    want = set()
    for load, us in loads.items():
        by = min(succ[load]) if succ[load] else None
        want.add((load, us[0]["school_id"], us[0]["grade"], len({u["source_file"] for u in us}), len(loaded[load]),
                  len({u["exam_label"] for u in us}), by, by is None))
    got = as_set(jobs.load_history_job(spark, d), ["load_id", "school_id", "grade", "files", "loaded", "exams",
                                                   "superseded_by", "is_current"])
    assert got == want


def test_coverage_and_participation(spark, odd):
    d, facts, _, _, exams, _ = odd
    grades = {r.load_id: r.grade for r in jobs._load_grades(spark, d).collect()}
    want = set()
    for load, ex in exams.items():
        for subject in L.GRADE_SUBJECTS.get(grades.get(load), []):
            for e in ex:
                rows = [f for f in facts if f["load_id"] == load and f["exam_seq"] == e and f["subject"] == subject]
                want.add((load, e, subject, len(rows), sum(f["correct"] is not None for f in rows),
                          sum(f["wrong"] is not None for f in rows)))
    got = as_set(jobs.subject_coverage_job(spark, d),
                 ["load_id", "exam_seq", "subject", "rows", "with_correct", "with_wrong"])
    assert got == want
    roster = {(r.load_id, r.student_key): r.section for r in jobs.latest_roster_job(spark, d).collect()}
    sat = defaultdict(set)
    for f in facts:
        sat[(f["load_id"], f["exam_seq"], f["section"])].add(f["student_key"])
        sat[(f["load_id"], f["exam_seq"], None)].add(f["student_key"])
    want = set()
    for (load, e, section), keys in sat.items():
        size = sum(1 for (l, _), s in roster.items() if l == load and (section is None or s == section))
        want.add((load, e, section, len(keys), size))
    for load, ex in exams.items():
        for e in ex:
            if (load, e, None) not in sat:
                want.add((load, e, None, 0, sum(1 for (l, _) in roster if l == load)))
    got = as_set(jobs.exam_participation_job(spark, d), ["load_id", "exam_seq", "section", "sat", "roster"])
    assert got == want


def test_student_level_checks(spark, odd):
    d, facts, _, _, _, _ = odd
    sections = defaultdict(set)
    per_exam = defaultdict(lambda: defaultdict(set))
    names = defaultdict(set)
    for f in facts:
        sections[(f["load_id"], f["student_key"])].add(f["section"])
        per_exam[(f["load_id"], f["student_key"])][f["exam_seq"]].add(f["section"])
        if f["student_no"] > 0:
            names[(f["load_id"], f["student_no"])].add(brute.norm(f["student_name"]))
    want = set()
    for k, secs in sections.items():
        if len(secs) >= 2:
            ex = per_exam[k]
            want.add(k + (len(secs), min(ex[min(ex)], key=str.encode), max(ex[max(ex)], key=str.encode)))
    got = as_set(jobs.section_changes_job(spark, d),
                 ["load_id", "student_key", "sections", "first_section", "last_section"])
    assert got == want
    want = {k + (len(v), tuple(sorted(v, key=str.encode))) for k, v in names.items() if len(v) >= 2}
    got = {(r.load_id, r.student_no, r.names, tuple(r.name_list)) for r in jobs.name_number_conflicts_job(spark, d).collect()}
    assert got == want


def test_measure_views(spark, odd):
    d, _, _, _, _, bound = odd
    first, dropped = {}, defaultdict(int)
    for b in sorted(bound, key=lambda b: b["row_no"]):
        if b["student_name"] is None:
            continue
        no = brute.trunc(b["no_text"])
        key = str(no) if no > 0 else brute.norm(b["student_name"])
        k = (b["load_id"], b["source_file"], key)
        if k in first:
            dropped[k] += 1
        else:
            first[k] = b
    got = as_set(jobs.dedup_first_rows_job(spark, d), ["load_id", "source_file", "student_key", "row_no", "dropped"])
    assert got == {k + (b["row_no"], dropped[k]) for k, b in first.items()}
    longs, cells = set(), defaultdict(lambda: [0, 0, 0])
    for (load, src, key), b in first.items():
        for subject, slug in L.SUBJECT_SLUGS.items():
            for header, m in zip(L.MEASURE_HEADERS, L.MEASURE_NAMES):
                v = b[f"{slug}_{m}"]
                if v is None:
                    continue
                c = cells[(load, src)]
                c[0] += 1
                if v.strip() == "G":
                    c[1] += 1
                elif brute.num(v) is None:
                    c[2] += 1
                else:
                    longs.add((load, src, b["row_no"], key, subject, header, brute.num(v)))
    got = as_set(jobs.long_measures_job(spark, d),
                 ["load_id", "source_file", "row_no", "student_key", "subject", "measure", "value"])
    assert got == longs
    got = {(r.load_id, r.source_file): [r.cells, r.absent, r.other_text]
           for r in jobs.unparsed_measures_job(spark, d).collect()}
    assert {k: v for k, v in got.items() if v[0]} == dict(cells)
