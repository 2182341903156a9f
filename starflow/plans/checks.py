"""Data-quality jobs: the warehouse's key, reference, domain and width rules, each as a job
that returns the offending rows (Parquet tables enforce none of them), plus delivery
diagnostics that explain what landed.

All of them are grouped aggregates or broadcast anti-joins: the checks shuffle only
the columns they test, and a hot key is reduced before its shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow import schemas
from starflow.functions import business_key, month_of_minute_key, try_timestamp, year_of_minute_key
from starflow.functions.keys import version_hashes
from starflow.operators.cleaning import DEFAULT_YEAR
from starflow.operators.dedup import repeated_only
from starflow.plans import audit
from starflow.plans.batch import CLEAN_TRIP_ROWS_SQL, clean_batch
from starflow.plans.loads import BACKFILL_FACT_SQL, BUILD_TRIP_SUMMARY_SQL, full_warehouse
from starflow.session import broadcast_if_bounded
from starflow.sources.tables import InputTables


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --------------------------------------------------------------------------------------------- keys


def duplicated_values(df: DataFrame, check_name: str, key: Column) -> DataFrame:
    """Key values (as text) held by more than one row; NULL keys are not counted."""
    return (
        repeated_only(df.select(key.cast("string").alias("key_value")).where(F.col("key_value").isNotNull()), "key_value")
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(check_name).alias("check_name"), "key_value", "occurrences")
    )


CHECK_UNIQUE_KEYS_SQL = f"""
SELECT 'zone_lookup.location_id' AS check_name, CAST(location_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM zone_lookup WHERE location_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'payment_types.payment_type_id', CAST(payment_type_id AS VARCHAR), count(*) FROM payment_types
WHERE payment_type_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'rate_codes.rate_code_id', CAST(rate_code_id AS VARCHAR), count(*) FROM rate_codes
WHERE rate_code_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'file_manifest.delivery_id', CAST(delivery_id AS VARCHAR), count(*) FROM file_manifest
WHERE delivery_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'load_events.event_id', CAST(event_id AS VARCHAR), count(*) FROM load_events
WHERE event_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'trip_records.line', source_file || ':' || CAST(line_number AS VARCHAR), count(*) FROM trip_records
WHERE source_file IS NOT NULL AND line_number IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'silver.trip_key', trip_key, count(*) FROM ({CLEAN_TRIP_ROWS_SQL}) c GROUP BY 2 HAVING count(*) > 1
"""


def check_unique_keys(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Key values occurring more than once where the warehouse needs them unique."""
    t = InputTables(spark, source_dir)
    line = F.when(
        F.col("source_file").isNotNull() & F.col("line_number").isNotNull(),
        F.concat(F.col("source_file"), F.lit(":"), F.col("line_number").cast("string")),
    )
    return _union_all(
        [
            duplicated_values(t.zone_lookup, "zone_lookup.location_id", F.col("location_id")),
            duplicated_values(t.payment_types, "payment_types.payment_type_id", F.col("payment_type_id")),
            duplicated_values(t.rate_codes, "rate_codes.rate_code_id", F.col("rate_code_id")),
            duplicated_values(t.file_manifest, "file_manifest.delivery_id", F.col("delivery_id")),
            duplicated_values(t.load_events, "load_events.event_id", F.col("event_id")),
            duplicated_values(t.trip_records, "trip_records.line", line),
            duplicated_values(clean_batch(t, year), "silver.trip_key", F.col("trip_key")),
        ]
    )


def check_required_keys(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Missing values in the columns the warehouse requires, one row per column even when clean."""
    wh = full_warehouse(spark, source_dir, year)
    checks = [
        ("gold.dim_datetime", "datetime_id", wh.read("dim_datetime")),
        ("gold.dim_location", "location_id", wh.read("dim_location")),
        ("gold.dim_payment_type", "payment_type_id", wh.read("dim_payment_type")),
        ("gold.dim_rate_code", "rate_code_id", wh.read("dim_rate_code")),
        ("gold.fact_trip", "trip_id", wh.read("fact_trip")),
        ("gold.fact_trip", "trip_key", wh.read("fact_trip")),
        ("control.etl_loads", "load_id", audit.load_entries(wh.read("etl_load_events"))),
    ]
    return _union_all(
        [
            df.agg(
                F.count(F.when(F.col(col).isNull(), 1)).alias("null_rows"),
                F.count(F.lit(1)).alias("row_count"),
            ).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "null_rows", "row_count")
            for table, col, df in checks
        ]
    )


def check_fact_foreign_keys(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Fact rows whose non-NULL dimension reference matches no stored dimension row, per reference."""
    wh = full_warehouse(spark, source_dir, year)
    fact = wh.read("fact_trip")
    refs = [
        ("pickup_datetime_id", wh.read("dim_datetime"), "datetime_id"),
        ("dropoff_datetime_id", wh.read("dim_datetime"), "datetime_id"),
        ("pickup_location_id", wh.read("dim_location"), "location_id"),
        ("dropoff_location_id", wh.read("dim_location"), "location_id"),
        ("payment_type_id", wh.read("dim_payment_type"), "payment_type_id"),
        ("rate_code_id", wh.read("dim_rate_code"), "rate_code_id"),
    ]
    out = []
    for col, dim, dim_id in refs:
        ids = dim.select(F.col(dim_id).alias(col)).distinct()
        if dim_id != "datetime_id":
            ids = broadcast_if_bounded(ids)
        # Rows are counted per id first, so a busy id is one row of the join.
        used = fact.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
        orphans = used.join(ids, col, "left_anti")
        out.append(orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphan_rows")).select(F.lit(col).alias("reference"), "orphan_rows"))
    return _union_all(out)


CHECK_FIELD_WIDTHS_SQL = """
WITH raw AS (
  SELECT source_file || ':' || CAST(line_number AS VARCHAR) AS row_ref, f.name AS column_name, f.value AS value
  FROM trip_records, LATERAL (VALUES
    ('VendorID', VendorID), ('tpep_pickup_datetime', tpep_pickup_datetime), ('tpep_dropoff_datetime', tpep_dropoff_datetime),
    ('passenger_count', passenger_count), ('trip_distance', trip_distance), ('RatecodeID', RatecodeID),
    ('store_and_fwd_flag', store_and_fwd_flag), ('PULocationID', PULocationID), ('DOLocationID', DOLocationID),
    ('payment_type', payment_type), ('fare_amount', fare_amount), ('extra', extra), ('mta_tax', mta_tax),
    ('tip_amount', tip_amount), ('tolls_amount', tolls_amount), ('improvement_surcharge', improvement_surcharge),
    ('total_amount', total_amount), ('congestion_surcharge', congestion_surcharge), ('Airport_fee', Airport_fee),
    ('cbd_congestion_fee', cbd_congestion_fee),
    ('trip_key', concat_ws('|', coalesce(tpep_pickup_datetime, ''), coalesce(tpep_dropoff_datetime, ''), coalesce(PULocationID, ''),
            coalesce(DOLocationID, ''), coalesce(VendorID, ''), coalesce(trip_distance, ''), coalesce(total_amount, '')))
  ) AS f(name, value)
)
SELECT 'trip_records' AS table_name, column_name, row_ref, CAST(length(value) AS INTEGER) AS length FROM raw
WHERE length(value) > CASE WHEN column_name = 'trip_key' THEN 200 ELSE 50 END
UNION ALL
SELECT 'zone_lookup', f.name, CAST(location_id AS VARCHAR), CAST(length(f.value) AS INTEGER)
FROM zone_lookup, LATERAL (VALUES ('borough', borough), ('zone', zone), ('service_zone', service_zone)) AS f(name, value)
WHERE length(f.value) > 100
UNION ALL
SELECT 'payment_types', 'payment_type_name', CAST(payment_type_id AS VARCHAR), CAST(length(payment_type_name) AS INTEGER)
FROM payment_types WHERE length(payment_type_name) > 100
UNION ALL
SELECT 'rate_codes', 'rate_code_name', CAST(rate_code_id AS VARCHAR), CAST(length(rate_code_name) AS INTEGER)
FROM rate_codes WHERE length(rate_code_name) > 100
"""


def _too_long(df: DataFrame, table: str, ref: Column, columns: dict[str, Column], width_of) -> DataFrame:
    """Unpivot the text columns into (column, value) pairs and keep values over their width."""
    pairs = F.array(*[F.struct(F.lit(name).alias("column_name"), F.length(value).alias("length")) for name, value in columns.items()])
    long = F.filter(pairs, lambda p: p["length"] > width_of(p["column_name"]))
    return df.select(ref.alias("row_ref"), F.inline(long)).select(
        F.lit(table).alias("table_name"), "column_name", "row_ref", F.col("length").cast("int")
    )


def check_field_widths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text values too long for their warehouse column: raw fields over 50 characters, labels
    over 100, business keys over 200. Length counts Unicode characters."""
    t = InputTables(spark, source_dir)
    raw_cols = {c: F.col(c) for c in schemas.RAW_TRIP_FIELDS}
    raw_cols["trip_key"] = business_key()
    raw_ref = F.concat(F.col("source_file"), F.lit(":"), F.col("line_number").cast("string"))

    def raw_width(c: Column) -> Column:
        return F.when(c == "trip_key", F.lit(schemas.BUSINESS_KEY_WIDTH)).otherwise(F.lit(schemas.RAW_FIELD_WIDTH))

    def label_width(c: Column) -> Column:
        return F.lit(schemas.LABEL_WIDTH)

    return _union_all(
        [
            _too_long(t.trip_records, "trip_records", raw_ref, raw_cols, raw_width),
            _too_long(t.zone_lookup, "zone_lookup", F.col("location_id").cast("string"),
                      {c: F.col(c) for c in ("borough", "zone", "service_zone")}, label_width),
            _too_long(t.payment_types, "payment_types", F.col("payment_type_id").cast("string"),
                      {"payment_type_name": F.col("payment_type_name")}, label_width),
            _too_long(t.rate_codes, "rate_codes", F.col("rate_code_id").cast("string"),
                      {"rate_code_name": F.col("rate_code_name")}, label_width),
        ]
    )


CHECK_ZONE_LOOKUP_LABELS_SQL = """
WITH v AS (
  SELECT location_id, f.name AS column_name, f.value AS value
  FROM zone_lookup, LATERAL (VALUES ('borough', borough), ('zone', zone), ('service_zone', service_zone)) AS f(name, value)
),
norm AS (SELECT column_name, lower(trim(value)) AS k, count(DISTINCT value) AS spellings FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT location_id, column_name, value, 'missing' AS issue FROM v WHERE value IS NULL OR value = ''
UNION ALL
SELECT location_id, column_name, value, 'padded' FROM v
WHERE value IS NOT NULL AND regexp_matches(value, '^\\s|\\s$')
UNION ALL
SELECT v.location_id, v.column_name, v.value, 'case_variant' FROM v JOIN norm n
  ON v.column_name = n.column_name AND lower(trim(v.value)) = n.k WHERE n.spellings > 1
"""


def check_zone_lookup_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone labels that are missing, padded with white space, or equal to another row's label of
    the same column after trimming and lower-casing while written differently."""
    z = InputTables(spark, source_dir).zone_lookup
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in ("borough", "zone", "service_zone")])
    )
    v = z.select("location_id", pairs.alias("p")).select("location_id", "p.column_name", "p.value")
    missing = v.where(F.col("value").isNull() | (F.col("value") == "")).withColumn("issue", F.lit("missing"))
    padded = v.where(F.col("value").rlike(r"^\s|\s$")).withColumn("issue", F.lit("padded"))
    norm = F.lower(F.regexp_replace("value", r"^\s+|\s+$", ""))
    spellings = (
        v.where(F.col("value").isNotNull())
        .groupBy("column_name", norm.alias("_k"))
        .agg(F.count_distinct("value").alias("_n"))
        .where(F.col("_n") > 1)
    )
    variants = (
        v.where(F.col("value").isNotNull())
        .withColumn("_k", norm)
        .join(spellings, ["column_name", "_k"])
        .select("location_id", "column_name", "value", F.lit("case_variant").alias("issue"))
    )
    return missing.unionByName(padded).unionByName(variants)


CHECK_AMOUNT_CONSISTENCY_SQL = f"""
SELECT trip_key, components_sum, total_amount, CAST(total_amount - components_sum AS DECIMAL(14,2)) AS difference, has_negative
FROM (
  SELECT trip_key, total_amount,
    CAST(coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0)
       + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0)
       + coalesce(cbd_congestion_fee, 0) AS DECIMAL(13,2)) AS components_sum,
    coalesce(fare_amount < 0 OR extra < 0 OR mta_tax < 0 OR tip_amount < 0 OR tolls_amount < 0 OR improvement_surcharge < 0
       OR congestion_surcharge < 0 OR airport_fee < 0 OR cbd_congestion_fee < 0, false) AS has_negative
  FROM ({BACKFILL_FACT_SQL}) f
) x
WHERE total_amount IS NULL OR total_amount <> components_sum OR has_negative
"""

CHARGE_COMPONENTS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "congestion_surcharge", "airport_fee", "cbd_congestion_fee",
]


def check_amount_consistency(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Fact trips whose charges do not add up to the total, whose total is missing, or that
    carry a negative charge."""
    fact = full_warehouse(spark, source_dir, year).read("fact_trip")
    total = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)) for c in CHARGE_COMPONENTS])
    negative = F.coalesce(reduce(lambda a, b: a | b, [F.col(c) < 0 for c in CHARGE_COMPONENTS]), F.lit(False))
    out = fact.select(
        "trip_key",
        total.cast(T.DecimalType(13, 2)).alias("components_sum"),
        "total_amount",
        negative.alias("has_negative"),
    )
    out = out.withColumn("difference", (F.col("total_amount") - F.col("components_sum")).cast(T.DecimalType(14, 2)))
    return out.where(
        F.col("total_amount").isNull() | (F.col("total_amount") != F.col("components_sum")) | F.col("has_negative")
    ).select("trip_key", "components_sum", "total_amount", "difference", "has_negative")


CHECK_SUMMARY_RECONCILES_SQL = f"""
WITH f AS (
  SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
         CAST(count(*) AS BIGINT) AS fact_trips, CAST(sum(total_amount) AS DECIMAL(15,2)) AS fact_revenue,
         CAST(sum(tip_amount) AS DECIMAL(15,2)) AS fact_tip, CAST(sum(trip_distance) AS DECIMAL(15,2)) AS fact_distance
  FROM ({BACKFILL_FACT_SQL}) x GROUP BY 1, 2
),
s AS (
  SELECT year, month, CAST(sum(total_trips) AS BIGINT) AS summary_trips, CAST(sum(total_revenue) AS DECIMAL(15,2)) AS summary_revenue,
         CAST(sum(total_tip) AS DECIMAL(15,2)) AS summary_tip, CAST(sum(total_distance) AS DECIMAL(15,2)) AS summary_distance
  FROM ({BUILD_TRIP_SUMMARY_SQL}) y GROUP BY 1, 2
)
SELECT coalesce(f.year, s.year) AS year, coalesce(f.month, s.month) AS month, fact_trips, summary_trips, fact_revenue, summary_revenue,
       fact_tip, summary_tip, fact_distance, summary_distance,
       fact_trips IS NOT DISTINCT FROM summary_trips AND fact_revenue IS NOT DISTINCT FROM summary_revenue
       AND fact_tip IS NOT DISTINCT FROM summary_tip AND fact_distance IS NOT DISTINCT FROM summary_distance AS matches
FROM f FULL OUTER JOIN s ON f.year = s.year AND f.month = s.month
"""


def check_summary_reconciles(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per pickup month: trips and sums of the fact against those of the stored summary."""
    wh = full_warehouse(spark, source_dir, year)
    d15 = T.DecimalType(15, 2)
    f = (
        wh.read("fact_trip")
        .groupBy(year_of_minute_key("pickup_datetime_id").alias("year"), month_of_minute_key("pickup_datetime_id").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("fact_trips"),
            F.sum("total_amount").cast(d15).alias("fact_revenue"),
            F.sum("tip_amount").cast(d15).alias("fact_tip"),
            F.sum("trip_distance").cast(d15).alias("fact_distance"),
        )
    )
    s = wh.read("fact_trip_summary").groupBy("year", "month").agg(
        F.sum("total_trips").cast("bigint").alias("summary_trips"),
        F.sum("total_revenue").cast(d15).alias("summary_revenue"),
        F.sum("total_tip").cast(d15).alias("summary_tip"),
        F.sum("total_distance").cast(d15).alias("summary_distance"),
    )
    j = f.join(s, ["year", "month"], "full")
    pairs = [("fact_trips", "summary_trips"), ("fact_revenue", "summary_revenue"), ("fact_tip", "summary_tip"), ("fact_distance", "summary_distance")]
    matches = reduce(lambda a, b: a & b, [F.col(a).eqNullSafe(F.col(b)) for a, b in pairs])
    return j.select(
        "year", "month", "fact_trips", "summary_trips", "fact_revenue", "summary_revenue", "fact_tip", "summary_tip",
        "fact_distance", "summary_distance", matches.alias("matches"),
    )


# --------------------------------------------------------------------------------------------- deliveries

MANIFEST_RECONCILIATION_SQL = """
WITH m AS (
  SELECT source_file, count(*) AS deliveries,
         arg_max(declared_lines, (arrived_at, delivery_id)) AS declared_lines
  FROM file_manifest GROUP BY source_file
),
l AS (SELECT source_file, count(*) AS landed_rows, count(DISTINCT line_number) AS distinct_lines FROM trip_records GROUP BY source_file)
SELECT coalesce(m.source_file, l.source_file) AS source_file, CAST(coalesce(m.deliveries, 0) AS INTEGER) AS deliveries,
       m.declared_lines, CAST(coalesce(l.landed_rows, 0) AS BIGINT) AS landed_rows,
       CAST(coalesce(l.distinct_lines, 0) AS BIGINT) AS distinct_lines,
       CAST(coalesce(l.landed_rows, 0) - coalesce(l.distinct_lines, 0) AS BIGINT) AS repeated_lines,
       CASE WHEN m.source_file IS NULL THEN 'unlisted'
            WHEN m.declared_lines IS NULL THEN 'undeclared'
            WHEN m.declared_lines > 0 AND coalesce(l.landed_rows, 0) = 0 THEN 'missing'
            WHEN m.declared_lines = 0 AND coalesce(l.landed_rows, 0) = 0 THEN 'empty'
            WHEN coalesce(l.distinct_lines, 0) < m.declared_lines THEN 'short'
            WHEN coalesce(l.distinct_lines, 0) > m.declared_lines THEN 'over'
            ELSE 'complete' END AS state
FROM m FULL OUTER JOIN l ON m.source_file = l.source_file
"""


def manifest_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each delivered or landed file: deliveries, declared and landed lines, and its state."""
    t = InputTables(spark, source_dir)
    latest = F.max(F.struct(F.col("arrived_at").isNotNull(), "arrived_at", "delivery_id", "declared_lines"))
    m = t.file_manifest.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("deliveries"), latest.alias("_l")
    ).select("source_file", "deliveries", F.col("_l.declared_lines").alias("declared_lines"))
    lines = t.trip_records.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.count_distinct("line_number").alias("distinct_lines")
    )
    j = m.withColumn("_listed", F.lit(True)).join(lines, "source_file", "full")
    landed = F.coalesce(F.col("landed_rows"), F.lit(0))
    distinct = F.coalesce(F.col("distinct_lines"), F.lit(0))
    declared = F.col("declared_lines")
    state = (
        F.when(F.col("_listed").isNull(), "unlisted")
        .when(declared.isNull(), "undeclared")
        .when((declared > 0) & (landed == 0), "missing")
        .when((declared == 0) & (landed == 0), "empty")
        .when(distinct < declared, "short")
        .when(distinct > declared, "over")
        .otherwise("complete")
    )
    return j.select(
        "source_file",
        F.coalesce(F.col("deliveries"), F.lit(0)).cast("int").alias("deliveries"),
        "declared_lines",
        landed.cast("bigint").alias("landed_rows"),
        distinct.cast("bigint").alias("distinct_lines"),
        (landed - distinct).cast("bigint").alias("repeated_lines"),
        state.alias("state"),
    )


REDELIVERED_LINES_SQL = """
SELECT source_file, line_number, CAST(count(*) AS INTEGER) AS copies,
       count(DISTINCT (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
             store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
             tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee)) = 1 AS identical
FROM trip_records GROUP BY source_file, line_number HAVING count(*) > 1
"""


def redelivered_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """File lines that landed more than once, and whether all copies agree in all 20 fields."""
    lines = InputTables(spark, source_dir).trip_records
    same = (F.min("hash_a") == F.max("hash_a")) & (F.min("hash_b") == F.max("hash_b"))
    return (
        lines.select("source_file", "line_number", *version_hashes(schemas.RAW_TRIP_FIELDS))
        .groupBy("source_file", "line_number")
        .agg(F.count(F.lit(1)).cast("int").alias("copies"), same.alias("identical"))
        .where(F.col("copies") > 1)
    )


FILE_LABEL_PATTERN = r"trips_([0-9]{4})-([0-9]{2})"

LATE_TRIPS_BY_FILE_SQL = r"""
WITH t AS (
  SELECT source_file,
         CAST(regexp_extract(source_file, 'trips_([0-9]{4})-([0-9]{2})', 1) AS INTEGER) AS label_year,
         CAST(regexp_extract(source_file, 'trips_([0-9]{4})-([0-9]{2})', 2) AS INTEGER) AS label_month,
         CASE WHEN regexp_full_match(trim(tpep_pickup_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(trim(tpep_pickup_datetime) AS TIMESTAMP) END AS p
  FROM trip_records
)
SELECT source_file, any_value(label_year) AS label_year, any_value(label_month) AS label_month,
       CAST(year(p) AS INTEGER) AS pickup_year, CAST(month(p) AS INTEGER) AS pickup_month, CAST(count(*) AS BIGINT) AS trips,
       year(p) = 2025 AS in_load_year
FROM t WHERE p IS NOT NULL AND (label_year IS NULL OR year(p) <> label_year OR month(p) <> label_month)
GROUP BY source_file, year(p), month(p)
"""


def late_trips_by_file(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per file and pickup month outside the file's labelled month: how many readable pickups."""
    lines = InputTables(spark, source_dir).trip_records
    p = try_timestamp("tpep_pickup_datetime")
    ly = F.regexp_extract("source_file", FILE_LABEL_PATTERN, 1)
    lm = F.regexp_extract("source_file", FILE_LABEL_PATTERN, 2)
    t = lines.select(
        "source_file",
        F.when(ly != "", ly.cast("int")).alias("label_year"),
        F.when(lm != "", lm.cast("int")).alias("label_month"),
        F.year(p).alias("pickup_year"),
        F.month(p).alias("pickup_month"),
    ).where(F.col("pickup_year").isNotNull())
    off = t.where(
        F.col("label_year").isNull()
        | (F.col("pickup_year") != F.col("label_year"))
        | (F.col("pickup_month") != F.col("label_month"))
    )
    return off.groupBy("source_file", "label_year", "label_month", "pickup_year", "pickup_month").agg(
        F.count(F.lit(1)).alias("trips")
    ).withColumn("in_load_year", F.col("pickup_year") == year)
