"""Helpfulness votes: the ``helpful`` array holds ``[helpful votes, total votes]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def helpful_votes(helpful: str | Column = "helpful") -> Column:
    """First element of the vote array; null when the array is null or empty."""
    return F.get(_col(helpful), 0).cast("bigint")


def total_votes(helpful: str | Column = "helpful") -> Column:
    """Second element of the vote array; null when the array has fewer than two."""
    return F.get(_col(helpful), 1).cast("bigint")


def helpfulness(helpful_v: str | Column = "helpful_votes", total_v: str | Column = "total_votes") -> Column:
    """Helpful votes over total votes.

    Zero when nobody voted, null when either count is missing, and not clamped:
    a malformed array with more helpful than total votes gives a ratio above 1.
    """
    h, t = _col(helpful_v), _col(total_v)
    return (
        F.when(h.isNull() | t.isNull(), F.lit(None).cast("double"))
        .when(t == 0, F.lit(0.0))
        .otherwise(h / t)
    )
