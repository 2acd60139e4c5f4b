"""Scalar Column builders shared by the operators (all JVM-side expressions)."""

from examlens.functions.columns import (
    card_heading,
    display_int,
    display_text,
    exam_seq_of_label,
    format_mean,
    is_plain_number,
    normalize_name,
    plain_number,
    split_class,
    student_label,
    truncate_number,
)

__all__ = [
    "card_heading",
    "display_int",
    "display_text",
    "exam_seq_of_label",
    "format_mean",
    "is_plain_number",
    "normalize_name",
    "plain_number",
    "split_class",
    "student_label",
    "truncate_number",
]
