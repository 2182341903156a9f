"""Tolerant readers that turn meter text into typed values, unreadable text into NULL.

Spaces around a value are ignored. Each reader first checks the text against the
shape it accepts, then casts with ``try_cast``; the shape check keeps Spark's more
lenient parsers (``2025-03`` as a time, ``1e2`` as a decimal) from accepting text
the warehouse treats as unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
ANY_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
WALL_CLOCK = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_int(c: str | Column) -> Column:
    """Whole-number text as int; ``1.0``, ``V2`` and out-of-range values give NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast(T.IntegerType()))


def try_int_via_number(c: str | Column) -> Column:
    """Any decimal number as int, truncated toward zero (``1.9`` gives 1, ``1.0`` gives 1)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(ANY_NUMBER), t.try_cast(T.DoubleType()).try_cast(T.IntegerType()))


def try_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Plain decimal text rounded half away from zero to ``scale`` places; NULL on overflow."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(T.DecimalType(precision, scale)))


def try_timestamp(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` naming a real calendar time, as a zone-less wall-clock value."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WALL_CLOCK), t.try_cast(T.TimestampNTZType()))


def read_field(c: str | Column, rule: str) -> Column:
    """Apply a reading rule of ``schemas.TRIP_CAST_SPEC`` to a raw text column."""
    if rule == "whole":
        return try_int(c)
    if rule == "number_to_int":
        return try_int_via_number(c)
    if rule == "timestamp":
        return try_timestamp(c)
    if rule == "text":
        return _col(c)
    if rule.startswith("decimal("):
        p, s = rule[len("decimal(") : -1].split(",")
        return try_decimal(c, int(p), int(s))
    raise ValueError(f"unknown reading rule {rule!r}")
