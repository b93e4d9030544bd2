"""Helpers for small lookup tables: size-checked broadcast and one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup larger than this is joined by shuffle instead of being broadcast.
MAX_BROADCAST_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, copies: int = 1, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df``, each row taken up to ``copies`` times, is small enough to send to every task.

    The count is taken on every call, as tables may have grown since the last.
    """
    return df.count() * copies <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it; larger tables are left to a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df, max_rows=max_rows) else df


def first_per_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """One row per ``key`` with the smallest ``value`` (by code point) among its rows."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(value).alias(value))


def compute_once(df: DataFrame, **columns) -> DataFrame:
    """Add columns computed exactly once per row.

    The optimizer copies a column's defining expression into every filter that reads it when it
    pushes the filter down; for costly expressions (a quote-aware split of a text line) read by
    many conditions that multiplies the work. Producing the columns through a one-row generator
    (``inline`` of a one-element array) evaluates them once and lets filters run on the result.
    """
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select("*", F.inline(packed))
