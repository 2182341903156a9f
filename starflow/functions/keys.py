"""Trip business keys built from raw text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starflow.functions.parsing import try_timestamp
from starflow.schemas import BUSINESS_KEY_FIELDS, BUSINESS_KEY_SEPARATOR


def concat_null_safe(*parts: str | Column, sep: str = "") -> Column:
    """Concatenate with a separator, a NULL part counting as empty text.

    ``concat`` would return NULL and ``concat_ws`` would drop the slot, so two
    different trips could share a key; coalescing each part keeps every slot.
    """
    cols = [F.coalesce(F.col(p) if isinstance(p, str) else p, F.lit("")) for p in parts]
    return F.concat_ws(sep, *cols)


def business_key(fields: list[str] | None = None) -> Column:
    """The trip key: raw pickup, dropoff, both zones, vendor, distance and total, joined by '|'.

    Built from the text as it arrived, before any cast, so ``2.5`` and ``2.50``
    are different trips.
    """
    return concat_null_safe(*(fields or BUSINESS_KEY_FIELDS), sep=BUSINESS_KEY_SEPARATOR)


def version_hashes(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes, ``hash_a`` and ``hash_b``, which together tell apart rows that differ in any of ``columns``."""
    # A hash skips NULLs, so it also takes in which values are missing.
    values = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return [F.xxhash64(*values).alias("hash_a"), F.xxhash64(F.lit("b"), *reversed(values)).alias("hash_b")]


def key_times(key: str = "trip_key") -> tuple[Column, Column]:
    """Pickup and dropoff to the second, read back from a trip key."""
    parts = F.split(key, r"\|")
    return try_timestamp(parts[0]), try_timestamp(parts[1])
