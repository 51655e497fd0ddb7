"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed(text: Column | str) -> Column:
    """A text without the white space around it, of whatever kind."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def with_label(labels: Column, label: str, when: Column) -> Column:
    """``labels`` plus ``label`` where ``when`` holds; distinct and sorted ascending."""
    extra = F.when(when, F.array(F.lit(label))).otherwise(F.array().cast("array<string>"))
    return F.array_sort(F.array_distinct(F.concat(F.coalesce(labels, F.array().cast("array<string>")), extra)))


def clean_labels(labels: Column) -> Column:
    return F.array_sort(F.array_distinct(F.coalesce(labels, F.array().cast("array<string>"))))


def rounded_ratio(part: Column, total: Column, digits: int = 3) -> Column:
    """``round(part / total, digits)`` as DOUBLE; NULL when ``total`` is 0 or NULL."""
    return F.round(F.try_divide(part, total), digits).cast("double")


def size_band(size: Column) -> Column:
    """Entity-size bands; the leading spaces make the labels sort in size order."""
    return (
        F.when(size == 1, F.lit(" 1"))
        .when(size == 2, F.lit(" 2"))
        .when(size == 3, F.lit(" 3"))
        .when(size <= 10, F.lit(" 4-10"))
        .when(size <= 50, F.lit("11-50"))
        .otherwise(F.lit(">50"))
    )


def unit_hash(*parts: Column | str) -> Column:
    """A uniform number in [0, 1) from the first 8 hex digits of md5 of ``a:b:c``.

    The same value can be computed by any engine with md5, which keeps seeded
    random choices reproducible and independent of partitioning.
    """
    text = F.concat_ws(":", *[F.col(p) if isinstance(p, str) else p for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
