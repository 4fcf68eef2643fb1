"""Numeric helpers for scores."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

SCORE_DIGITS = 9


def significant(value: Column | str, digits: int = SCORE_DIGITS) -> Column:
    """Round ``value`` to ``digits`` significant digits.

    Distributed sums differ in their low-order bits between runs. Sorting by the rounded score
    preserves true ties, so the tie-break applies and rankings are deterministic.
    """
    value = F.col(value) if isinstance(value, str) else value
    scale = F.pow(10.0, digits - 1 - F.floor(F.log10(F.abs(value))))
    return F.coalesce(F.nanvl(F.try_divide(F.rint(value * scale), scale), value), value)


def order_by_score_desc(score: Column | str, tie_break: str) -> list[Column]:
    """Return the sort order for all rankings: score descending with nulls last, then id ascending."""
    return [significant(score).desc(), F.asc(tie_break)]


def enforce_non_increasing(score_col: str, partition_key: str) -> Column:
    """Apply a running minimum to short ranked lists so that tied scores never increase with position."""
    return F.when(
        F.col(score_col).isNotNull(),
        F.min(score_col).over(Window.partitionBy(partition_key).orderBy("position")),
    )


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_non_null(*terms: Column) -> Column:
    """Add columns with SQL ``sum`` semantics: ignore nulls, and return null if all terms are null."""
    total = sum(zero_if_null(term) for term in terms)
    return F.when(F.coalesce(*terms).isNotNull(), total)
