"""One survivor per trip business key, independent of input order and partitioning.

The survivor is the smallest row under a fixed order: pickup, dropoff, then the
remaining typed columns, each ascending with NULL last (text by code point).
It is picked with ``row_number() = 1`` over the key; Spark plans this top-1 as a
partial group limit before the shuffle and a final one after it, so each map
partition sends at most one row per key and a key holding a third of all rows
cannot overload one task.

``order_struct`` gives the same order as a single comparable value, for comparing a
new survivor with a stored one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow.schemas import DEDUP_ORDER, TYPED_TRIP_COLUMNS

# Rows of one trip key that a task can take along with those of other keys.
ROWS_PER_KEY = 1_000_000


def order_struct(columns: list[str], of: str | None = None) -> Column:
    """A struct that compares like ``ORDER BY c1 NULLS LAST, c2 NULLS LAST, ...``, for columns of the row
    or fields of its struct ``of``."""
    fields: list[Column] = []
    for c in columns:
        value = F.col(f"{of}.{c}" if of else c)
        fields.append(value.isNull().alias(f"{c}__isnull"))
        fields.append(value.alias(c))
    return F.struct(*fields)


def keep_first_per_key(
    df: DataFrame,
    key: str | list[str],
    order: list[str],
    carry: list[str] | None = None,
) -> DataFrame:
    """Top-1 per key under ``order`` (NULLs last), returning key, ordered and carried columns.

    ``carry`` columns ride along in the struct after the ordering columns, so they only
    break ties that the ordering leaves.
    """
    keys = [key] if isinstance(key, str) else list(key)
    tail = [c for c in (carry or []) if c not in order]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order + tail])
    ranked = df.select(*keys, *order, *tail).withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def gather_keys(trips: DataFrame, lines: DataFrame) -> DataFrame:
    """``trips`` with equal trip keys brought together, which spares later steps by key a sort before their shuffle.

    A key holds its pickup time, so none has more rows than its minute has among the landed ``lines``. If a minute
    has very many, the trips stay as they are, and each step thins them out first.
    """
    minutes = lines.groupBy(F.substring(F.trim("tpep_pickup_datetime"), 1, 16)).count()
    busiest = minutes.agg(F.max("count")).first()[0] or 0
    return trips if busiest > ROWS_PER_KEY else trips.repartition("trip_key")


def repeated_only(df: DataFrame, key: str) -> DataFrame:
    """The rows whose key may occur again: the short hash of it does. Most keys are unique, so few rows are left."""
    hashed = df.withColumn("_hash", F.xxhash64(key))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    return hashed.join(repeated, "_hash", "left_semi").drop("_hash")


def dedup_trips(silver: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Keep one silver row per ``trip_key`` by the warehouse's survivor order."""
    out = keep_first_per_key(silver, "trip_key", DEDUP_ORDER, carry=carry)
    return out.select(*TYPED_TRIP_COLUMNS, "trip_key", *[c for c in (carry or []) if c not in DEDUP_ORDER])
