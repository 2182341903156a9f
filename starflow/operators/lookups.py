"""Resolving trips against the zone, payment-type and rate-code dimensions.

The dimensions are small and bounded (hundreds of rows), so every join here is a
broadcast hash join behind a row-count check (``session.bounded_lookup``):
the trips never shuffle for a lookup. A trip whose code is NULL or unknown does
not resolve and is left out of the fact, as in the warehouse's inner joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.session import bounded_lookup

# The dimension member that stands for missing and unknown codes. No trip is loaded under it.
UNKNOWN_ID = -1


@dataclass
class Lookups:
    """The three code dimensions as DataFrames: zones, payment types and rate codes."""

    zones: DataFrame
    payment_types: DataFrame
    rate_codes: DataFrame

    def bounded(self) -> "Lookups":
        """The same lookups, each fetched once after its size is checked and broadcast."""
        return Lookups(bounded_lookup(self.zones), bounded_lookup(self.payment_types), bounded_lookup(self.rate_codes))


def _ids(df: DataFrame, id_col: str, as_col: str) -> DataFrame:
    # Semi-joins only test existence, so the ids need no de-duplication (and no shuffle).
    return df.select(F.col(id_col).alias(as_col)).where(F.col(as_col) != UNKNOWN_ID)


def resolve_codes(trips: DataFrame, lookups: Lookups) -> DataFrame:
    """Keep trips whose both zones, payment type and rate code exist in the dimensions."""
    zones = lookups.zones
    out = trips.join(_ids(zones, "location_id", "pickup_location_id"), "pickup_location_id", "left_semi")
    out = out.join(_ids(zones, "location_id", "dropoff_location_id"), "dropoff_location_id", "left_semi")
    out = out.join(_ids(lookups.payment_types, "payment_type_id", "payment_type"), "payment_type", "left_semi")
    out = out.join(_ids(lookups.rate_codes, "rate_code_id", "rate_code_id"), "rate_code_id", "left_semi")
    return out


def code_problems(trips: DataFrame, lookups: Lookups) -> DataFrame:
    """Add ``bad_pickup_zone``, ``bad_dropoff_zone``, ``bad_payment`` and ``bad_rate`` flags:
    true when the code is NULL or absent from its dimension."""

    def flag(df: DataFrame, dim: DataFrame, dim_id: str, col: str, name: str) -> DataFrame:
        known = _ids(dim, dim_id, f"_{name}_id").distinct().withColumn(f"_{name}_hit", F.lit(True))
        joined = df.join(known, F.col(col) == F.col(f"_{name}_id"), "left")
        return joined.withColumn(name, F.col(f"_{name}_hit").isNull()).drop(f"_{name}_id", f"_{name}_hit")

    out = flag(trips, lookups.zones, "location_id", "pickup_location_id", "bad_pickup_zone")
    out = flag(out, lookups.zones, "location_id", "dropoff_location_id", "bad_dropoff_zone")
    out = flag(out, lookups.payment_types, "payment_type_id", "payment_type", "bad_payment")
    out = flag(out, lookups.rate_codes, "rate_code_id", "rate_code_id", "bad_rate")
    return out


def with_unknown_codes(trips: DataFrame, lookups: Lookups) -> DataFrame:
    """``trips`` with each missing or unknown code replaced by the id of the 'Unknown' member."""
    codes = {
        "pickup_location_id": "bad_pickup_zone",
        "dropoff_location_id": "bad_dropoff_zone",
        "payment_type": "bad_payment",
        "rate_code_id": "bad_rate",
    }
    known = {c: F.when(F.col(bad), UNKNOWN_ID).otherwise(F.col(c)) for c, bad in codes.items()}
    return code_problems(trips, lookups).withColumns(known).drop(*codes.values())


def any_code_problem() -> Column:
    return F.col("bad_pickup_zone") | F.col("bad_dropoff_zone") | F.col("bad_payment") | F.col("bad_rate")


def attach_zone_labels(
    df: DataFrame,
    zones: DataFrame,
    roles: dict[str, str],
    labels: tuple[str, ...] = ("borough", "zone", "service_zone"),
    how: str = "inner",
) -> DataFrame:
    """Join the zone dimension once per role (e.g. pickup and dropoff), prefixing its labels.

    ``roles`` maps a zone-id column of ``df`` to the prefix of its labels.
    """
    out = df
    for id_col, prefix in roles.items():
        dim = zones.select(
            F.col("location_id").alias(f"_{prefix}_loc"),
            *[F.col(l).alias(f"{prefix}_{l}") for l in labels],
        )
        out = out.join(dim, F.col(id_col) == F.col(f"_{prefix}_loc"), how).drop(f"_{prefix}_loc")
    return out


def attach_label(df: DataFrame, dim: DataFrame, dim_id: str, label: str, col: str, as_col: str, how: str = "inner") -> DataFrame:
    """Join one dimension's label onto ``df`` where ``df[col]`` equals the dimension id."""
    d = dim.select(F.col(dim_id).alias(f"_{as_col}_id"), F.col(label).alias(as_col))
    return df.join(d, F.col(col) == F.col(f"_{as_col}_id"), how).drop(f"_{as_col}_id")
