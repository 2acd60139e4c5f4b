"""Framing of comma-separated text, compared with Python's csv reader on made-up files."""

import csv
import io
import random

from examlens.sources.sheets import scan_grids


def grids(spark, texts):
    rows = [(str(i), bytearray(t.encode("cp1254"))) for i, t in enumerate(texts)]
    found = {r.path: r for r in scan_grids(spark.createDataFrame(rows, "path string, content binary")).collect()}
    return [found[str(i)] for i in range(len(texts))]


def is_closed(text):
    """Whether a line added at the end would be read as a line of its own."""
    return list(csv.reader(io.StringIO(text + "\nPROBE", newline="")))[-1] == ["PROBE"]


def test_random_quotes_read_as_the_csv_module_reads_them(spark):
    rng = random.Random(1)
    texts = ["h\nh\nh\n" + "".join(rng.choices('ab7", \n"', k=rng.randint(1, 25))) for _ in range(400)]
    for text, found in zip(texts, grids(spark, texts), strict=True):
        if is_closed(text):
            assert not found.failed, text
            assert found.grid == list(csv.reader(io.StringIO(text, newline=""))), text
        else:
            assert found.failed and found.error == "a quote is never closed", text


def test_a_stray_quote_keeps_all_students(spark):
    [found] = grids(spark, ['t\ns\nno,name,class\n7,Ali "K,2-A\n8,"Ay"şe,2-B\n9,Can "M,2-A\n'])
    assert found.grid[3:] == [["7", 'Ali "K', "2-A"], ["8", "Ayşe", "2-B"], ["9", 'Can "M', "2-A"]]
