"""Batch jobs over all landed trip lines, with nothing stored in the warehouse.

These explain and summarise a whole delivery at once: typed fields, business
keys, rule flags, rejected lines, deduplicated trips, duplicate keys, trips the
fact would drop, and the flagship rollup computed straight from raw lines.

Each module-level ``*_SQL`` constant states in DuckDB SQL, over the input tables
registered as views under their names, what the job of the same name returns; the
tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow import schemas
from starflow.functions.keys import version_hashes
from starflow.operators.cleaning import (
    DEFAULT_YEAR,
    clean_trips as clean_rows,
    rejected_rows,
    typed_projection,
    validity_flags,
)
from starflow.operators.dedup import dedup_trips, gather_keys, keep_first_per_key, repeated_only
from starflow.operators.lookups import (
    Lookups,
    any_code_problem,
    attach_zone_labels,
    code_problems,
    resolve_codes,
)
from starflow.operators.modeling import fact_rows, summarize_fact
from starflow.session import new_work_dir
from starflow.sources.tables import InputTables

# ---------------------------------------------------------------------------------------------
# SQL shared by the statements below: reading raw text, the rules, the survivor.
# ---------------------------------------------------------------------------------------------

TYPED_TRIP_LINES_SQL = r"""
SELECT
  source_file, line_number,
  CASE WHEN regexp_full_match(trim(VendorID), '[+-]?[0-9]+') THEN TRY_CAST(trim(VendorID) AS INTEGER) END AS vendor_id,
  CASE WHEN regexp_full_match(trim(tpep_pickup_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN TRY_CAST(trim(tpep_pickup_datetime) AS TIMESTAMP) END AS pickup_datetime,
  CASE WHEN regexp_full_match(trim(tpep_dropoff_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN TRY_CAST(trim(tpep_dropoff_datetime) AS TIMESTAMP) END AS dropoff_datetime,
  CASE WHEN regexp_full_match(trim(passenger_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trunc(TRY_CAST(trim(passenger_count) AS DOUBLE)) AS INTEGER) END AS passenger_count,
  CASE WHEN regexp_full_match(trim(trip_distance), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(trip_distance) AS DECIMAL(8,2)) END AS trip_distance,
  CASE WHEN regexp_full_match(trim(RatecodeID), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trunc(TRY_CAST(trim(RatecodeID) AS DOUBLE)) AS INTEGER) END AS rate_code_id,
  store_and_fwd_flag,
  CASE WHEN regexp_full_match(trim(PULocationID), '[+-]?[0-9]+') THEN TRY_CAST(trim(PULocationID) AS INTEGER) END AS pickup_location_id,
  CASE WHEN regexp_full_match(trim(DOLocationID), '[+-]?[0-9]+') THEN TRY_CAST(trim(DOLocationID) AS INTEGER) END AS dropoff_location_id,
  CASE WHEN regexp_full_match(trim(payment_type), '[+-]?[0-9]+') THEN TRY_CAST(trim(payment_type) AS INTEGER) END AS payment_type,
  CASE WHEN regexp_full_match(trim(fare_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(fare_amount) AS DECIMAL(10,2)) END AS fare_amount,
  CASE WHEN regexp_full_match(trim(extra), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(extra) AS DECIMAL(10,2)) END AS extra,
  CASE WHEN regexp_full_match(trim(mta_tax), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(mta_tax) AS DECIMAL(10,2)) END AS mta_tax,
  CASE WHEN regexp_full_match(trim(tip_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(tip_amount) AS DECIMAL(10,2)) END AS tip_amount,
  CASE WHEN regexp_full_match(trim(tolls_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(tolls_amount) AS DECIMAL(10,2)) END AS tolls_amount,
  CASE WHEN regexp_full_match(trim(improvement_surcharge), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(improvement_surcharge) AS DECIMAL(10,2)) END AS improvement_surcharge,
  CASE WHEN regexp_full_match(trim(total_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(total_amount) AS DECIMAL(10,2)) END AS total_amount,
  CASE WHEN regexp_full_match(trim(congestion_surcharge), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(congestion_surcharge) AS DECIMAL(10,2)) END AS congestion_surcharge,
  CASE WHEN regexp_full_match(trim(Airport_fee), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(Airport_fee) AS DECIMAL(10,2)) END AS airport_fee,
  CASE WHEN regexp_full_match(trim(cbd_congestion_fee), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(cbd_congestion_fee) AS DECIMAL(10,2)) END AS cbd_congestion_fee,
  concat_ws('|', coalesce(tpep_pickup_datetime, ''), coalesce(tpep_dropoff_datetime, ''), coalesce(PULocationID, ''),
            coalesce(DOLocationID, ''), coalesce(VendorID, ''), coalesce(trip_distance, ''), coalesce(total_amount, '')) AS trip_key
FROM trip_records
"""

VALIDITY_FLAGS_SQL = f"""
SELECT *,
  has_times AND distance_ok AND total_ok AND chronological AND in_year AS valid
FROM (
  SELECT *,
    pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AS has_times,
    coalesce(trip_distance >= 0, false) AS distance_ok,
    coalesce(total_amount >= 0, false) AS total_ok,
    coalesce(pickup_datetime < dropoff_datetime, false) AS chronological,
    coalesce(year(pickup_datetime) = 2025, false) AS in_year
  FROM ({TYPED_TRIP_LINES_SQL}) typed
) flagged
"""

CLEAN_TRIP_ROWS_SQL = f"SELECT * FROM ({VALIDITY_FLAGS_SQL}) v WHERE valid"

DEDUP_TRIPS_SQL = f"""
SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code_id,
       store_and_fwd_flag, pickup_location_id, dropoff_location_id, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       airport_fee, cbd_congestion_fee, trip_key
FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_key ORDER BY
      pickup_datetime NULLS LAST, dropoff_datetime NULLS LAST, vendor_id NULLS LAST, passenger_count NULLS LAST,
      trip_distance NULLS LAST, rate_code_id NULLS LAST, store_and_fwd_flag NULLS LAST,
      pickup_location_id NULLS LAST, dropoff_location_id NULLS LAST, payment_type NULLS LAST,
      fare_amount NULLS LAST, extra NULLS LAST, mta_tax NULLS LAST, tip_amount NULLS LAST, tolls_amount NULLS LAST,
      improvement_surcharge NULLS LAST, total_amount NULLS LAST, congestion_surcharge NULLS LAST,
      airport_fee NULLS LAST, cbd_congestion_fee NULLS LAST) AS rn
  FROM ({CLEAN_TRIP_ROWS_SQL}) c
) ranked
WHERE rn = 1
"""

RESOLVED_TRIPS_SQL = f"""
SELECT d.* FROM ({DEDUP_TRIPS_SQL}) d
WHERE d.pickup_location_id IN (SELECT location_id FROM zone_lookup)
  AND d.dropoff_location_id IN (SELECT location_id FROM zone_lookup)
  AND d.payment_type IN (SELECT payment_type_id FROM payment_types)
  AND d.rate_code_id IN (SELECT rate_code_id FROM rate_codes)
"""

# ---------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------


def lookups_from_inputs(tables: InputTables) -> Lookups:
    """The three code dimensions as loading them into an empty warehouse gives them:
    one row per id (the first by label order if an id were repeated)."""
    zones = keep_first_per_key(tables.zone_lookup, "location_id", ["borough", "zone", "service_zone"])
    pays = keep_first_per_key(tables.payment_types, "payment_type_id", ["payment_type_name"])
    rates = keep_first_per_key(tables.rate_codes, "rate_code_id", ["rate_code_name"])
    return Lookups(zones, pays, rates).bounded()


CAST_TRIP_FIELDS_SQL = f"""
SELECT source_file, line_number, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
       rate_code_id, store_and_fwd_flag, pickup_location_id, dropoff_location_id, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
       cbd_congestion_fee
FROM ({TYPED_TRIP_LINES_SQL}) t
"""


def cast_trip_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed line with its meter fields typed under warehouse names; no rule, no row removed."""
    raw = InputTables(spark, source_dir).trip_records
    return typed_projection(raw, keep=["source_file", "line_number"])


TRIP_BUSINESS_KEYS_SQL = f"SELECT source_file, line_number, trip_key FROM ({TYPED_TRIP_LINES_SQL}) t"


def trip_business_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each landed line's business key, built from the raw text of seven fields."""
    from starflow.functions import business_key

    raw = InputTables(spark, source_dir).trip_records
    return raw.select("source_file", "line_number", business_key().alias("trip_key"))


TRIP_VALIDITY_FLAGS_SQL = f"""
SELECT source_file, line_number, has_times, distance_ok, total_ok, chronological, in_year, valid
FROM ({VALIDITY_FLAGS_SQL}) v
"""


def trip_validity_flags(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each landed line flagged against every cleaning rule, so kept and dropped rows can be explained."""
    raw = InputTables(spark, source_dir).trip_records
    flagged = validity_flags(typed_projection(raw, keep=["source_file", "line_number"]), year)
    return flagged.select("source_file", "line_number", "has_times", "distance_ok", "total_ok", "chronological", "in_year", "valid")


REJECTED_TRIP_ROWS_SQL = r"""
SELECT source_file, line_number, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
       trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, Airport_fee, cbd_congestion_fee,
       CASE WHEN t_pickup IS NULL OR t_dropoff IS NULL THEN 'unreadable_time'
            WHEN NOT coalesce(t_distance >= 0, false) THEN 'bad_distance'
            WHEN NOT coalesce(t_total >= 0, false) THEN 'bad_total'
            WHEN NOT coalesce(t_pickup < t_dropoff, false) THEN 'not_chronological'
            ELSE 'outside_year' END AS reason
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(trim(tpep_pickup_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(trim(tpep_pickup_datetime) AS TIMESTAMP) END AS t_pickup,
    CASE WHEN regexp_full_match(trim(tpep_dropoff_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(trim(tpep_dropoff_datetime) AS TIMESTAMP) END AS t_dropoff,
    CASE WHEN regexp_full_match(trim(trip_distance), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(trip_distance) AS DECIMAL(8,2)) END AS t_distance,
    CASE WHEN regexp_full_match(trim(total_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(total_amount) AS DECIMAL(10,2)) END AS t_total
  FROM trip_records
) r
WHERE NOT (t_pickup IS NOT NULL AND t_dropoff IS NOT NULL AND coalesce(t_distance >= 0, false)
           AND coalesce(t_total >= 0, false) AND coalesce(t_pickup < t_dropoff, false)
           AND coalesce(year(t_pickup) = 2025, false))
"""


def rejected_trip_rows(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Quarantine every landed line the cleaning step drops, as it arrived, with the first rule it breaks.

    The rows are written to a quarantine table in a fresh folder under the shared work
    root and returned as read back from it.
    """
    raw = InputTables(spark, source_dir).trip_records
    path = new_work_dir(spark, "quarantine") + "/rejected_trip_rows"
    rejected_rows(raw, year).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clean_batch(tables: InputTables, year: int = DEFAULT_YEAR, keep: list[str] | None = None) -> DataFrame:
    """Silver rows of every landed line treated as one batch."""
    return clean_rows(tables.trip_records, year, keep=keep)


DEDUP_TRIPS_BY_KEY_SQL = DEDUP_TRIPS_SQL


def dedup_trips_by_key(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """One valid row per business key, the survivor chosen by the fixed survivor order."""
    tables = InputTables(spark, source_dir)
    return dedup_trips(gather_keys(clean_batch(tables, year), tables.trip_records))


DUPLICATE_TRIP_KEYS_SQL = f"""
SELECT trip_key, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT source_file) AS INTEGER) AS files,
       CAST(count(DISTINCT (vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code_id,
            store_and_fwd_flag, pickup_location_id, dropoff_location_id, payment_type, fare_amount, extra, mta_tax,
            tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
            cbd_congestion_fee)) AS INTEGER) AS versions,
       min(source_file) AS first_file
FROM ({CLEAN_TRIP_ROWS_SQL}) c
GROUP BY trip_key
HAVING count(*) > 1
"""


def duplicate_trip_keys(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Business keys held by more than one valid row: rows, files, differing versions, first file.

    Repeated keys are found first, from the keys alone, so only their rows are compared.
    """
    clean = clean_batch(InputTables(spark, source_dir), year, keep=["source_file"])
    versions = clean.select("trip_key", "source_file", *version_hashes(schemas.TYPED_TRIP_COLUMNS))
    return (
        repeated_only(versions, "trip_key")
        .groupBy("trip_key")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("source_file").cast("int").alias("files"),
            F.count_distinct("hash_a", "hash_b").cast("int").alias("versions"),
            F.min("source_file").alias("first_file"),
        )
    )


UNRESOLVED_DIMENSION_TRIPS_SQL = f"""
SELECT trip_key, pickup_location_id, dropoff_location_id, payment_type, rate_code_id,
       bad_pickup_zone, bad_dropoff_zone, bad_payment, bad_rate
FROM (
  SELECT d.*,
    coalesce(d.pickup_location_id NOT IN (SELECT location_id FROM zone_lookup WHERE location_id IS NOT NULL), true) AS bad_pickup_zone,
    coalesce(d.dropoff_location_id NOT IN (SELECT location_id FROM zone_lookup WHERE location_id IS NOT NULL), true) AS bad_dropoff_zone,
    coalesce(d.payment_type NOT IN (SELECT payment_type_id FROM payment_types), true) AS bad_payment,
    coalesce(d.rate_code_id NOT IN (SELECT rate_code_id FROM rate_codes), true) AS bad_rate
  FROM ({DEDUP_TRIPS_SQL}) d
) x
WHERE bad_pickup_zone OR bad_dropoff_zone OR bad_payment OR bad_rate
"""


def unresolved_dimension_trips(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Deduplicated valid trips the fact load drops, with which code is missing or unknown."""
    tables = InputTables(spark, source_dir)
    trips = dedup_trips(clean_batch(tables, year))
    flagged = code_problems(trips, lookups_from_inputs(tables))
    return flagged.where(any_code_problem()).select(
        "trip_key",
        "pickup_location_id",
        "dropoff_location_id",
        "payment_type",
        "rate_code_id",
        "bad_pickup_zone",
        "bad_dropoff_zone",
        "bad_payment",
        "bad_rate",
    )


TRIPS_WITH_ZONE_LABELS_SQL = f"""
SELECT d.trip_key, d.pickup_datetime, d.pickup_location_id, d.dropoff_location_id,
       pz.borough AS pickup_borough, pz.zone AS pickup_zone, pz.service_zone AS pickup_service_zone,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, dz.service_zone AS dropoff_service_zone
FROM ({DEDUP_TRIPS_SQL}) d
JOIN zone_lookup pz ON d.pickup_location_id = pz.location_id
JOIN zone_lookup dz ON d.dropoff_location_id = dz.location_id
"""


def trips_with_zone_labels(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Deduplicated valid trips with borough, zone and service-zone labels for both roles."""
    tables = InputTables(spark, source_dir)
    trips = dedup_trips(clean_batch(tables, year)).select(
        "trip_key", "pickup_datetime", "pickup_location_id", "dropoff_location_id"
    )
    zones = lookups_from_inputs(tables).zones
    labelled = attach_zone_labels(trips, zones, {"pickup_location_id": "pickup", "dropoff_location_id": "dropoff"})
    return labelled.select(
        "trip_key",
        "pickup_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        "pickup_borough",
        "pickup_zone",
        "pickup_service_zone",
        "dropoff_borough",
        "dropoff_zone",
        "dropoff_service_zone",
    )


def batch_fact(tables: InputTables, year: int = DEFAULT_YEAR, lookups: Lookups | None = None) -> DataFrame:
    """The fact rows (without ids) that one load of every landed line into an empty warehouse stores."""
    lk = lookups or lookups_from_inputs(tables)
    trips = dedup_trips(clean_batch(tables, year))
    return fact_rows(resolve_codes(trips, lk))


TRIP_SUMMARY_FROM_RAW_SQL = f"""
SELECT CAST(year(r.pickup_datetime) AS INTEGER) AS year, CAST(quarter(r.pickup_datetime) AS INTEGER) AS quarter,
       CAST(month(r.pickup_datetime) AS INTEGER) AS month,
       pz.borough AS pickup_borough, dz.borough AS dropoff_borough, p.payment_type_name AS payment_type,
       CAST(count(*) AS INTEGER) AS total_trips,
       CAST(sum(r.total_amount) AS DECIMAL(15,2)) AS total_revenue,
       CAST(sum(r.tip_amount) AS DECIMAL(15,2)) AS total_tip,
       CAST(sum(r.trip_distance) AS DECIMAL(15,2)) AS total_distance
FROM ({RESOLVED_TRIPS_SQL}) r
JOIN zone_lookup pz ON r.pickup_location_id = pz.location_id
JOIN zone_lookup dz ON r.dropoff_location_id = dz.location_id
JOIN payment_types p ON r.payment_type = p.payment_type_id
GROUP BY 1, 2, 3, 4, 5, 6
"""


def trip_summary_from_raw(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Trips, revenue, tips and distance by month, borough pair and payment type, straight from
    every landed line treated as one batch against an empty warehouse; nothing is written."""
    tables = InputTables(spark, source_dir)
    lk = lookups_from_inputs(tables)
    return summarize_fact(batch_fact(tables, year, lk), lk)
