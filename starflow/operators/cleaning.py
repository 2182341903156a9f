"""Typing and validation of landed trip lines.

One narrow ``select`` reads every raw field (see ``functions.parsing``), a second
derives the validity flags, and a ``where`` keeps the valid rows. None of it
shuffles; all of it runs inside whole-stage codegen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow import schemas
from starflow.functions import business_key, read_field

DEFAULT_YEAR = 2025

# Validity rules in the order they are reported, each with the reason a failing row gets.
VALIDITY_RULES = [
    ("has_times", "unreadable_time"),
    ("distance_ok", "bad_distance"),
    ("total_ok", "bad_total"),
    ("chronological", "not_chronological"),
    ("in_year", "outside_year"),
]


def typed_projection(raw: DataFrame, keep: list[str] | None = None, with_key: bool = False) -> DataFrame:
    """Read the 20 meter fields under their warehouse names and types, unreadable values as NULL.

    ``keep`` lists raw columns passed through in front (for example the file name);
    ``with_key`` adds the business key built from the raw text.
    """
    cols: list[Column] = [F.col(c) for c in (keep or [])]
    cols += [read_field(raw_name, rule).alias(name) for raw_name, name, rule in schemas.TRIP_CAST_SPEC]
    if with_key:
        cols.append(business_key().alias("trip_key"))
    return raw.select(*cols)


def validity_flags(typed: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Add one boolean per cleaning rule and ``valid`` = all of them (NULL never passes)."""
    p, d = F.col("pickup_datetime"), F.col("dropoff_datetime")
    return (
        typed.withColumn("has_times", p.isNotNull() & d.isNotNull())
        .withColumn("distance_ok", F.coalesce(F.col("trip_distance") >= 0, F.lit(False)))
        .withColumn("total_ok", F.coalesce(F.col("total_amount") >= 0, F.lit(False)))
        .withColumn("chronological", F.coalesce(p < d, F.lit(False)))
        .withColumn("in_year", F.coalesce(F.year(p) == F.lit(year), F.lit(False)))
        .withColumn("valid", F.col("has_times") & F.col("distance_ok") & F.col("total_ok") & F.col("chronological") & F.col("in_year"))
    )


def first_failed_rule() -> Column:
    """The reason of the first rule a row breaks, in ``VALIDITY_RULES`` order; NULL if valid."""
    expr = F.lit(None).cast("string")
    for flag, reason in reversed(VALIDITY_RULES):
        expr = F.when(~F.col(flag), F.lit(reason)).otherwise(expr)
    return expr


def not_null(*cols: str) -> Column:
    """Every column present."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def non_negative(*cols: str) -> Column:
    """Every column at least 0 (a NULL fails)."""
    return reduce(lambda a, b: a & b, [F.col(c) >= 0 for c in cols])


def chronological(start: str, end: str) -> Column:
    """``start`` strictly before ``end``."""
    return F.col(start) < F.col(end)


def in_year(ts: str, year: int) -> Column:
    return F.year(F.col(ts)) == F.lit(year)


def equals(**values) -> Column:
    """A conjunction of equalities between columns and values."""
    return reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in values.items()])


def valid_rows_predicate(year: int = DEFAULT_YEAR) -> Column:
    """The cleaning rules as one predicate over typed columns: both times present, pickup
    before dropoff, pickup in ``year``, distance and total at least 0."""
    return (
        not_null("pickup_datetime", "dropoff_datetime")
        & non_negative("trip_distance", "total_amount")
        & chronological("pickup_datetime", "dropoff_datetime")
        & in_year("pickup_datetime", year)
    )


def clean_trips(raw: DataFrame, year: int = DEFAULT_YEAR, keep: list[str] | None = None) -> DataFrame:
    """Silver rows: typed, keyed and filtered to readable ordered times, non-negative distance
    and total, and pickups in ``year``. Duplicates stay; dropoff year and file month are not checked."""
    typed = typed_projection(raw, keep=keep, with_key=True)
    return typed.where(valid_rows_predicate(year))


def rejected_rows(raw: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every raw line the cleaning step drops, as it arrived, with the first rule it breaks."""
    packed = raw.withColumn("_raw", F.struct(*raw.columns))
    flagged = validity_flags(typed_projection(packed, keep=["_raw"]), year)
    return flagged.where(~F.col("valid")).select("_raw.*", first_failed_rule().alias("reason"))
