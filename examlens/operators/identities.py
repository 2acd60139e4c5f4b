"""Students who fall apart into several keys: the same person under a number and a name, or under two spellings.

Within a load a student is their number, or else their normalised name.  A
missing number, other casing or a typing error in one exam therefore splits a
student in two.  :func:`relink_split_students` joins keys that surely belong
together; :func:`misspelled_students` lists pairs that a person should look at.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from examlens.functions import normalize_name

KEY = ["load_id", "student_key"]


def comparable_name(name: Column | str) -> Column:
    """A name as it is compared between exams: normalised, İ read as I, white space runs as one space."""
    return F.regexp_replace(F.translate(normalize_name(name), "İ", "I"), r"(?U)\s+", " ")


def _numbered(facts: DataFrame) -> DataFrame:
    """Whether each key has facts with a student number."""
    return facts.groupBy(*KEY).agg(F.max(F.coalesce(F.col("student_no") > 0, F.lit(False))).alias("numbered"))


def relink_split_students(facts: DataFrame) -> DataFrame:
    """(load_id, student_key, person_key, exams): the person each key belongs to and how many exams they sat.

    Keys with one name are one person unless two of them are numbered or sat the
    same exam.  The person goes by the numbered key, or by the smallest as text.
    A numbered key stays itself, also when it bears several names.
    """
    sat = facts.select(*KEY, "exam_seq").distinct()
    names = facts.select(*KEY, comparable_name("student_name").alias("name")).distinct()
    bearers = names.join(_numbered(facts), KEY)
    # Counted exam by exam, so that a name borne by many keys never gathers in one row.
    per_exam = names.join(sat, KEY).groupBy("load_id", "name", "exam_seq").agg(F.count("*").alias("keys"))
    clashes = per_exam.groupBy("load_id", "name").agg(F.max("keys").alias("at_once"))
    people = bearers.groupBy("load_id", "name").agg(
        F.count_if("numbered").alias("numbers"),
        F.coalesce(F.min(F.when(F.col("numbered"), F.col("student_key"))), F.min("student_key")).alias("joined_key"),
    ).join(clashes, ["load_id", "name"]).where("numbers <= 1 and at_once = 1")
    # A key without a number is made of its name, so it bears just that one.
    joined = bearers.where(~F.col("numbered")).join(people, ["load_id", "name"]).groupBy(*KEY).agg(F.min("joined_key").alias("joined_key"))
    person = sat.join(joined, KEY, "left").withColumn("person_key", F.coalesce("joined_key", "student_key"))
    exams = person.groupBy("load_id", "person_key").agg(F.count_distinct("exam_seq").alias("exams"))
    return person.select(*KEY, "person_key").distinct().join(exams, ["load_id", "person_key"]).select(*KEY, "person_key", "exams")


def one_edit_at_most(a: str, b: str) -> bool:
    """Whether two texts are equal or one character apart: added, left out, replaced, or swapped with its neighbour."""
    if abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[start:], b[start:]
    if len(a) != len(b):
        return a[1:] == b or a == b[1:]
    return a[1:] == b[1:] or (a[:2] == b[1::-1] and a[2:] == b[2:])


def names_alike(a: str, b: str) -> bool:
    """Whether the words of two names can be ordered so that the names are one edit apart at most.

    One edit changes two words at most, where it adds, moves or takes away the
    space between them; all others must be the same on both sides.
    """
    words, others = Counter(a.split(" ")), Counter(b.split(" "))
    if words == others:
        return True

    def changed(own: Counter) -> Iterator[tuple[Counter, set[str]]]:
        every = list(own.elements())
        for size in (1, 2):
            for some in set(combinations(every, size)):
                yield own - Counter(some), {" ".join(some), " ".join(some[::-1])}

    right = list(changed(others))
    return any(
        one_edit_at_most(x, y) for rest, texts in changed(words) for other_rest, other_texts in right if rest == other_rest
        for x in texts for y in other_texts
    )


@F.pandas_udf(BooleanType())
def _alike(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([names_alike(x, y) for x, y in zip(a, b)], dtype=bool)


def _letter_sets(name: Column) -> Column:
    """A name's letters in order of the alphabet, whole and with each one left out.

    Names one edit apart share at least one of these, whatever the order of
    their words and wherever their spaces are.
    """
    letters = F.array_sort(F.split(F.replace(name, F.lit(" "), F.lit("")), ""))
    whole = F.array_join(letters, "")
    places = F.sequence(F.lit(1), F.greatest(F.length(whole), F.lit(1)))
    shorter = F.transform(places, lambda i: F.concat(F.substr(whole, F.lit(1), i - 1), F.substr(whole, i + 1)))
    return F.array_distinct(F.concat(F.array(whole), shorter))


def misspelled_students(facts: DataFrame, roster: DataFrame) -> DataFrame:
    """Pairs of a load's keys that may be one student with a misspelled or reordered name.

    A pair has alike names but none in common, at most one number, and no exam
    that both sat.  Names meet by their letters (:func:`_letter_sets`), so no
    load compares all of its students.  `roster` has each key's latest name.
    """
    named = facts.select(*KEY, "exam_seq", comparable_name("student_name").alias("name"))
    keys = named.groupBy(*KEY).agg(F.collect_set("exam_seq").alias("exams"), F.collect_set("name").alias("names")).join(_numbered(facts), KEY)
    plain = F.trim(F.regexp_replace(F.translate("name", ",", " "), " +", " "))
    names = named.select(*KEY, plain.alias("name")).distinct()
    filed = names.select("*", F.explode(_letter_sets(F.col("name"))).alias("letters"))
    other = filed.withColumnsRenamed({"student_key": "other_key", "name": "other_name"})
    met = filed.join(other, ["load_id", "letters"]).where("student_key < other_key")
    met = met.select("load_id", "student_key", "other_key", "name", "other_name").distinct()
    sides = [keys.select("load_id", *[F.col(c).alias(f"{side}_{c}") for c in keys.columns if c != "load_id"]) for side in ("a", "b")]
    pairs = met.withColumnsRenamed({"student_key": "a_student_key", "other_key": "b_student_key"})
    pairs = pairs.join(sides[0], ["load_id", "a_student_key"]).join(sides[1], ["load_id", "b_student_key"])
    apart = ~F.arrays_overlap("a_exams", "b_exams") & ~F.arrays_overlap("a_names", "b_names")
    pairs = pairs.where(apart & ~(F.col("a_numbered") & F.col("b_numbered"))).where(_alike("name", "other_name"))
    # The numbered key comes first; without one, the smaller as text, which already does.
    swap = F.col("b_numbered")
    pairs = pairs.select(
        "load_id", F.when(swap, F.col("b_student_key")).otherwise(F.col("a_student_key")).alias("student_key"),
        F.when(swap, F.col("a_student_key")).otherwise(F.col("b_student_key")).alias("other_key"),
    ).distinct()
    latest = roster.select(*KEY, "student_name")
    others = latest.withColumnsRenamed({"student_key": "other_key", "student_name": "other_name"})
    return pairs.join(latest, KEY).join(others, ["load_id", "other_key"]).select("load_id", "student_key", "other_key", "student_name", "other_name")
