"""examlens: school exam result sheets turned into analysable Spark tables.

Schools upload one result sheet per exam (comma-separated text in the Turkish
code page, or a workbook).  This package reads those files on the executors,
cleans them under two profiles (``lenient`` matches students by number or
name, ``strict`` by number only), reshapes them into one fact row per exam,
student and subject, and derives leader tables, section means, progress
between exams and report cards from that fact table.

Every operator is a function from DataFrames to a DataFrame; the jobs in
:mod:`examlens.plans.jobs` wire them to the stored tables.
"""

__version__ = "0.1.0"
