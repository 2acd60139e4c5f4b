"""Column helpers against their Python meaning, with property-based inputs."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from examlens.functions import (
    card_heading, display_int, display_text, exam_seq_of_label, format_mean, is_plain_number, normalize_name,
    split_class, student_label, truncate_number,
)

NUM = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$", re.ASCII)


def one(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_student_numbers(spark):
    vals = ["00417", "417.7", "-3", "yok", None, " 12 ", "1e2", "12,75", "inf", "NaN", "1d", "+5", ".5", "5."]
    assert one(spark, vals, lambda c: F.coalesce(truncate_number(c), F.lit(0))) == [
        417, 417, -3, 0, 0, 12, 100, 0, 0, 0, 0, 5, 0, 5]
    assert one(spark, vals, is_plain_number) == [
        True, True, True, False, False, True, True, False, False, False, False, True, True, True]


def test_names_and_classes(spark):
    assert one(spark, ["  ali veli ", "ALİ", "ıi", "a\nb "], normalize_name) == ["ALI VELI", "ALİ", "II", "A\nB"]
    df = spark.createDataFrame([("4-A",), ("4 - B",), ("2-",), ("X-A",)], "c string")
    g, s = split_class(F.col("c"))
    assert [tuple(r) for r in df.select(g, s).collect()] == [("4", "A"), ("4 ", " B"), ("2", ""), ("X", "A")]


def test_labels_and_display(spark):
    df = spark.createDataFrame([("Ali", 101, "A"), ("Can", 0, "B")], "n string, no bigint, s string")
    assert [r[0] for r in df.select(student_label("n", "no")).collect()] == ["Ali (No: 101)", "Can (No Yok)"]
    assert [r[0] for r in df.select(card_heading("n", "s", "no")).collect()] == ["Ali (A - No: 101)",
                                                                                  "Can (B - No: Yok)"]
    assert one(spark, [None, 3.9, -2.5], display_int, "double") == [0, 3, -2]
    assert one(spark, [None, 3.9, -2.5], display_text, "double") == ["-", "3", "-2"]
    assert one(spark, ["1. Sınav", "10. Sınav"], exam_seq_of_label) == [1, 10]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" \t aiıİAZ.,-0123456789eE+", max_size=8), min_size=1, max_size=20))
def test_text_rules_match_python(spark, values):
    got_norm = one(spark, values, normalize_name)
    assert got_norm == [v.strip().upper() for v in values]
    got_num = one(spark, values, is_plain_number)
    assert got_num == [bool(NUM.match(v)) for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(min_value=-1000, max_value=1000, allow_nan=False), min_size=1, max_size=30))
def test_mean_text_matches_python_rounding(spark, values):
    assert one(spark, values, lambda c: format_mean(c, 1), "double") == [f"{v:.1f}" for v in values]
    assert one(spark, values, lambda c: format_mean(c, 2), "double") == [f"{v:.2f}" for v in values]
