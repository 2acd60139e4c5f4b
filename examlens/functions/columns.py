"""Column expressions for cleaning and display.

All builders return :class:`pyspark.sql.Column` objects made of built-in Spark
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional surrounding spaces, optional sign, digits with
# an optional fraction, optional exponent.  Infinities, NaN, decimal commas and
# type suffixes such as 1d are not numbers.
PLAIN_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_number(c: Column | str) -> Column:
    """True when the text is a plain decimal number; null input gives false."""
    c = _col(c)
    return F.coalesce(c.rlike(PLAIN_NUMBER_PATTERN), F.lit(False))


def plain_number(c: Column | str) -> Column:
    """The text as a double when it is a plain decimal number, else null."""
    c = _col(c)
    return F.when(is_plain_number(c), F.trim(c).try_cast("double"))


def truncate_number(c: Column | str) -> Column:
    """A plain number truncated toward zero as bigint, else null."""
    return plain_number(c).try_cast("bigint")


def normalize_name(c: Column | str) -> Column:
    """Outer Unicode white space removed, then upper-cased (i becomes I, not İ).

    Inner spaces and line breaks stay, so two spellings of one name only match
    when they differ in outer spacing or in case.
    """
    c = _col(c)
    stripped = F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+", ""), r"(?U)\s+$", "")
    # In some languages a JVM upper-cases i to İ, so that letter goes first.
    return F.upper(F.translate(stripped, "i", "I"))


def split_class(c: Column | str) -> tuple[Column, Column]:
    """`4-A` -> grade `4`, section `A`: the untrimmed parts around the first hyphen."""
    c = _col(c)
    return F.split_part(c, F.lit("-"), F.lit(1)), F.split_part(c, F.lit("-"), F.lit(2))


def exam_seq_of_label(c: Column | str) -> Column:
    """The integer k of an exam label `k. Sınav`, so that 10 follows 9."""
    c = _col(c)
    return F.regexp_extract(c, r"^\s*(\d+)", 1).try_cast("int")


def student_label(name: Column | str, no: Column | str) -> Column:
    """Display label `Name (No: 101)`, or `Name (No Yok)` without a positive number."""
    name, no = _col(name), _col(no)
    return F.when(no > 0, F.concat(name, F.lit(" (No: "), no.cast("string"), F.lit(")"))).otherwise(
        F.concat(name, F.lit(" (No Yok)"))
    )


def card_heading(name: Column | str, section: Column | str, no: Column | str) -> Column:
    """Report card heading `Name (A - No: 101)`, with `Yok` for a missing number."""
    name, section, no = _col(name), _col(section), _col(no)
    shown = F.when(no > 0, no.cast("string")).otherwise(F.lit("Yok"))
    return F.concat(name, F.lit(" ("), section, F.lit(" - No: "), shown, F.lit(")"))


def display_int(c: Column | str) -> Column:
    """Shown count: null becomes 0, then truncated toward zero."""
    return F.coalesce(_col(c), F.lit(0.0)).cast("bigint")


def display_text(c: Column | str) -> Column:
    """Card cell: the count truncated toward zero as text, or `-` for a gap."""
    c = _col(c)
    return F.coalesce(c.cast("bigint").cast("string"), F.lit("-"))


def format_mean(c: Column | str, digits: int) -> Column:
    """A mean as text with exactly `digits` decimals, rounded from the double value."""
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return F.call_function("format_number", _col(c), F.lit(pattern))
