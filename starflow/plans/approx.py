"""Cheap estimates over all landed lines, each with a stated error bound.

* Distinct business keys per pickup month come from HyperLogLog++ sketches
  (``approx_count_distinct``), which merge partition by partition and never hold the
  keys themselves.
* Heavy zone pairs are found from per-pair counts: there are at most as many pairs as
  zones squared, so partial aggregation shrinks each partition to that bound before the
  shuffle, whatever the skew. The counts are exact, which meets any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starflow.operators.cleaning import DEFAULT_YEAR
from starflow.operators.dedup import dedup_trips
from starflow.plans.batch import DEDUP_TRIPS_SQL, clean_batch
from starflow.sources.tables import InputTables

# Relative standard deviation of the distinct-count sketch: 1%, so a 5% error is five
# standard deviations away.
DISTINCT_KEYS_RSD = 0.01


def approx_distinct_trip_keys(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per pickup month: exact valid rows and an estimate of their distinct business keys."""
    clean = clean_batch(InputTables(spark, source_dir), year)
    return clean.groupBy(F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("trip_key", DISTINCT_KEYS_RSD).cast("double").alias("approx_keys"),
    )


HEAVY_PAIR_SHARE = 0.01

APPROX_TOP_ZONE_PAIRS_SQL = f"""
WITH d AS (SELECT * FROM ({DEDUP_TRIPS_SQL}) x WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL),
c AS (SELECT pickup_location_id, dropoff_location_id, count(*) AS n FROM d GROUP BY 1, 2)
SELECT pickup_location_id, dropoff_location_id, CAST(n AS BIGINT) AS approx_trips
FROM c WHERE n >= 0.01 * (SELECT count(*) FROM d)
"""


def approx_top_zone_pairs(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR, min_share: float = HEAVY_PAIR_SHARE) -> DataFrame:
    """Pickup-to-dropoff zone pairs holding at least ``min_share`` of deduplicated valid trips
    with both zones known, with their trip counts."""
    trips = dedup_trips(clean_batch(InputTables(spark, source_dir), year)).where(
        F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull()
    )
    pairs = trips.groupBy("pickup_location_id", "dropoff_location_id").agg(F.count(F.lit(1)).alias("approx_trips"))
    # At most zones-squared rows remain, so the total over all of them is a small window.
    total = F.sum("approx_trips").over(Window.partitionBy(F.lit(1)))
    return (
        pairs.withColumn("_all", total)
        .where(F.col("approx_trips") >= F.lit(min_share) * F.col("_all"))
        .select("pickup_location_id", "dropoff_location_id", "approx_trips")
    )
