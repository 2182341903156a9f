"""Reports over the full warehouse: rollups of the stored summary and of the labelled fact.

The summary exists so reports need not scan the fact; reports that need finer grain
(hour, day, zone, vendor, fees) read the fact with its dimensions attached by
broadcast joins. Every ratio is a ratio of sums, never a mean of ratios. Reports take
the warehouse a backfill of every delivered file leaves (``loads.full_warehouse``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.functions import month_of_minute_key, quarter_of_month, year_of_minute_key
from starflow.functions.calendar import wall_seconds_between
from starflow.functions.keys import key_times
from starflow.operators.cleaning import DEFAULT_YEAR
from starflow.plans.loads import BACKFILL_FACT_SQL, BUILD_TRIP_SUMMARY_SQL, full_warehouse, warehouse_lookups
from starflow.sources.warehouse import Warehouse

D17 = T.DecimalType(17, 2)


def _ratio(num, den) -> F.Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den).cast("double"))


def _summary(spark: SparkSession, source_dir: str, year: int) -> DataFrame:
    return full_warehouse(spark, source_dir, year).read("fact_trip_summary")


def minute_id_timestamp(key: str) -> F.Column:
    """The wall-clock minute a ``yyyyMMddHHmm`` key names."""
    k = F.col(key)
    return F.make_timestamp_ntz(
        year_of_minute_key(k),
        month_of_minute_key(k),
        F.pmod((k / 10000).cast("bigint"), F.lit(100)).cast("int"),
        F.pmod((k / 100).cast("bigint"), F.lit(100)).cast("int"),
        F.pmod(k, F.lit(100)).cast("int"),
        F.lit(0),
    )


def enriched_fact(wh: Warehouse) -> DataFrame:
    """The fact with its pickup-minute attributes and dimension labels attached."""
    lk = warehouse_lookups(wh, require_rows=False)
    fact = wh.read("fact_trip")
    ts = minute_id_timestamp("pickup_datetime_id")
    out = fact.select(
        "*",
        ts.cast("date").alias("date"),
        year_of_minute_key("pickup_datetime_id").alias("year"),
        quarter_of_month(month_of_minute_key("pickup_datetime_id")).alias("quarter"),
        month_of_minute_key("pickup_datetime_id").alias("month"),
        F.hour(ts).alias("hour"),
        F.dayofweek(ts).alias("day_of_week"),
        F.dayofweek(ts).isin(1, 7).alias("is_weekend"),
    )
    pz = lk.zones.select(F.col("location_id").alias("_pl"), F.col("borough").alias("pickup_borough"), F.col("service_zone").alias("pickup_service_zone"))
    dz = lk.zones.select(F.col("location_id").alias("_dl"), F.col("borough").alias("dropoff_borough"), F.col("service_zone").alias("dropoff_service_zone"))
    pt = lk.payment_types.select(F.col("payment_type_id").alias("_pt"), "payment_type_name")
    rc = lk.rate_codes.select(F.col("rate_code_id").alias("_rc"), "rate_code_name")
    out = out.join(pz, out.pickup_location_id == pz._pl, "left").join(dz, out.dropoff_location_id == dz._dl, "left")
    out = out.join(pt, out.payment_type_id == pt._pt, "left").join(rc, out.rate_code_id == rc._rc, "left")
    return out.drop("_pl", "_dl", "_pt", "_rc")


ENRICHED_COLUMNS = [
    "trip_key", "date", "year", "quarter", "month", "hour", "day_of_week", "is_weekend", "pickup_borough",
    "dropoff_borough", "payment_type_name", "rate_code_name", "trip_distance", "fare_amount", "tip_amount", "total_amount",
]

FACT_ENRICHED_SQL = f"""
SELECT f.*, CAST(date_trunc('minute', f.pickup_datetime) AS DATE) AS date,
       CAST(year(f.pickup_datetime) AS INTEGER) AS year, CAST(quarter(f.pickup_datetime) AS INTEGER) AS quarter,
       CAST(month(f.pickup_datetime) AS INTEGER) AS month, CAST(hour(f.pickup_datetime) AS INTEGER) AS hour,
       CAST(dayofweek(f.pickup_datetime) + 1 AS INTEGER) AS day_of_week, dayofweek(f.pickup_datetime) IN (0, 6) AS is_weekend,
       pz.borough AS pickup_borough, dz.borough AS dropoff_borough, pz.service_zone AS pickup_service_zone,
       dz.service_zone AS dropoff_service_zone, pz.zone AS pickup_zone,
       p.payment_type_name, r.rate_code_name,
       date_diff('minute', date_trunc('minute', f.pickup_datetime), date_trunc('minute', f.dropoff_datetime)) AS duration_minutes
FROM ({BACKFILL_FACT_SQL}) f
LEFT JOIN zone_lookup pz ON f.pickup_location_id = pz.location_id
LEFT JOIN zone_lookup dz ON f.dropoff_location_id = dz.location_id
LEFT JOIN payment_types p ON f.payment_type_id = p.payment_type_id
LEFT JOIN rate_codes r ON f.rate_code_id = r.rate_code_id
"""

FACT_TRIP_ENRICHED_SQL = f"SELECT {', '.join(ENRICHED_COLUMNS)} FROM ({FACT_ENRICHED_SQL}) e"


def fact_trip_enriched(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The full fact as a reporting view: pickup date parts, borough labels, payment and rate names."""
    return enriched_fact(full_warehouse(spark, source_dir, year)).select(*ENRICHED_COLUMNS)


# --------------------------------------------------------------------------------------------- summary-based

BOROUGH_ACTIVITY_SQL = f"""
WITH s AS ({BUILD_TRIP_SUMMARY_SQL}),
r AS (
  SELECT 'pickup' AS role, pickup_borough AS borough, total_trips FROM s
  UNION ALL SELECT 'dropoff', dropoff_borough, total_trips FROM s
)
SELECT role, borough, CAST(sum(total_trips) AS BIGINT) AS trips,
       CAST(sum(total_trips) AS DOUBLE) / sum(sum(total_trips)) OVER (PARTITION BY role) AS share
FROM r GROUP BY role, borough
"""


def borough_activity(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Trips and share of trips per borough, as pickup and as dropoff borough."""
    s = _summary(spark, source_dir, year)
    roles = s.select(F.lit("pickup").alias("role"), F.col("pickup_borough").alias("borough"), "total_trips").unionByName(
        s.select(F.lit("dropoff").alias("role"), F.col("dropoff_borough").alias("borough"), "total_trips")
    )
    agg = roles.groupBy("role", "borough").agg(F.sum("total_trips").cast("bigint").alias("trips"))
    return agg.withColumn("share", _ratio(F.col("trips"), F.sum("trips").over(Window.partitionBy("role"))))


PAYMENT_MIX_SQL = f"""
WITH s AS ({BUILD_TRIP_SUMMARY_SQL})
SELECT payment_type, CAST(sum(total_trips) AS BIGINT) AS trips, CAST(sum(total_revenue) AS DECIMAL(17,2)) AS revenue,
       CAST(sum(total_trips) AS DOUBLE) / sum(sum(total_trips)) OVER () AS share
FROM s GROUP BY payment_type
"""


def payment_mix(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Trips, revenue and share of trips per payment type."""
    s = _summary(spark, source_dir, year)
    agg = s.groupBy("payment_type").agg(
        F.sum("total_trips").cast("bigint").alias("trips"), F.sum("total_revenue").cast(D17).alias("revenue")
    )
    # The aggregate holds one row per payment label, so a window over all of it is small.
    return agg.withColumn("share", _ratio(F.col("trips"), F.sum("trips").over(Window.partitionBy(F.lit(1)))))


BOROUGH_DISTANCE_AND_TIPS_SQL = f"""
WITH s AS ({BUILD_TRIP_SUMMARY_SQL})
SELECT pickup_borough, CAST(sum(total_trips) AS BIGINT) AS trips,
       CAST(sum(total_distance) AS DOUBLE) / sum(total_trips) AS distance_per_trip,
       CAST(sum(total_tip) AS DOUBLE) / sum(total_trips) AS tip_per_trip,
       CASE WHEN sum(total_revenue) = 0 THEN NULL ELSE CAST(sum(total_tip) AS DOUBLE) / CAST(sum(total_revenue) AS DOUBLE) END AS tip_share
FROM s GROUP BY pickup_borough
"""


def borough_distance_and_tips(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Distance per trip, tip per trip and tip share of revenue, by pickup borough."""
    s = _summary(spark, source_dir, year)
    agg = s.groupBy("pickup_borough").agg(
        F.sum("total_trips").cast("bigint").alias("trips"),
        F.sum("total_distance").alias("d"),
        F.sum("total_tip").alias("t"),
        F.sum("total_revenue").alias("r"),
    )
    return agg.select(
        "pickup_borough",
        "trips",
        _ratio(F.col("d"), F.col("trips")).alias("distance_per_trip"),
        _ratio(F.col("t"), F.col("trips")).alias("tip_per_trip"),
        _ratio(F.col("t"), F.col("r")).alias("tip_share"),
    )


MONTHLY_REVENUE_TREND_SQL = f"""
WITH s AS ({BUILD_TRIP_SUMMARY_SQL}),
m AS (SELECT year, month, CAST(sum(total_trips) AS BIGINT) AS trips, CAST(sum(total_revenue) AS DECIMAL(17,2)) AS revenue
      FROM s GROUP BY year, month)
SELECT a.year, a.month, a.trips, a.revenue, CAST(a.revenue AS DOUBLE) / a.trips AS revenue_per_trip,
       CAST(a.revenue - b.revenue AS DECIMAL(18,2)) AS revenue_change
FROM m a LEFT JOIN m b ON b.year * 12 + b.month = a.year * 12 + a.month - 1
"""


def monthly_revenue_trend(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Trips, revenue and revenue per trip by pickup month, with the change from the month before."""
    s = _summary(spark, source_dir, year)
    m = s.groupBy("year", "month").agg(
        F.sum("total_trips").cast("bigint").alias("trips"), F.sum("total_revenue").cast(D17).alias("revenue")
    ).withColumn("_idx", F.col("year") * 12 + F.col("month"))
    prev = m.select((F.col("_idx") + 1).alias("_idx"), F.col("revenue").alias("_prev"))
    out = m.join(prev, "_idx", "left")
    return out.select(
        "year",
        "month",
        "trips",
        "revenue",
        _ratio(F.col("revenue"), F.col("trips")).alias("revenue_per_trip"),
        (F.col("revenue") - F.col("_prev")).cast(T.DecimalType(18, 2)).alias("revenue_change"),
    )


BOROUGH_FLOW_MATRIX_SQL = f"""
WITH s AS ({BUILD_TRIP_SUMMARY_SQL})
SELECT pickup_borough, dropoff_borough, CAST(sum(total_trips) AS BIGINT) AS trips,
       CAST(sum(total_trips) AS DOUBLE) / sum(sum(total_trips)) OVER (PARTITION BY pickup_borough) AS share_of_origin
FROM s GROUP BY pickup_borough, dropoff_borough
"""


def borough_flow_matrix(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Trips between pickup and dropoff boroughs, with each flow's share of its origin's trips."""
    s = _summary(spark, source_dir, year)
    agg = s.groupBy("pickup_borough", "dropoff_borough").agg(F.sum("total_trips").cast("bigint").alias("trips"))
    return agg.withColumn("share_of_origin", _ratio(F.col("trips"), F.sum("trips").over(Window.partitionBy("pickup_borough"))))


# --------------------------------------------------------------------------------------------- fact-based

HOURLY_DEMAND_PROFILE_SQL = f"""
SELECT day_of_week, hour, CAST(count(*) AS BIGINT) AS trips, CAST(sum(total_amount) AS DECIMAL(17,2)) AS revenue,
       CAST(sum(tip_amount) AS DECIMAL(17,2)) AS tips,
       CASE WHEN sum(total_amount) = 0 THEN NULL ELSE CAST(sum(tip_amount) AS DOUBLE) / CAST(sum(total_amount) AS DOUBLE) END AS tip_share
FROM ({FACT_ENRICHED_SQL}) e GROUP BY day_of_week, hour
"""


def hourly_demand_profile(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Trips, revenue and tip share by weekday (1 = Sunday) and hour of pickup."""
    e = enriched_fact(full_warehouse(spark, source_dir, year))
    agg = e.groupBy("day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").cast(D17).alias("revenue"),
        F.sum("tip_amount").cast(D17).alias("tips"),
    )
    return agg.withColumn("tip_share", _ratio(F.col("tips"), F.col("revenue")))


WEEKEND_WEEKDAY_COMPARISON_SQL = f"""
WITH e AS ({FACT_ENRICHED_SQL}),
days AS (SELECT is_weekend, CAST(count(DISTINCT date) AS INTEGER) AS days FROM e GROUP BY is_weekend)
SELECT e.is_weekend, e.pickup_borough, CAST(count(*) AS BIGINT) AS trips, any_value(days.days) AS days,
       CAST(count(*) AS DOUBLE) / any_value(days.days) AS trips_per_day,
       CAST(sum(e.trip_distance) AS DOUBLE) / count(*) AS distance_per_trip
FROM e JOIN days USING (is_weekend)
GROUP BY e.is_weekend, e.pickup_borough
"""


def weekend_weekday_comparison(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Weekend against weekday trips per pickup borough: trips per active day, distance per trip."""
    e = enriched_fact(full_warehouse(spark, source_dir, year))
    days = e.groupBy("is_weekend").agg(F.count_distinct("date").cast("int").alias("days"))
    agg = e.groupBy("is_weekend", "pickup_borough").agg(F.count(F.lit(1)).alias("trips"), F.sum("trip_distance").alias("d"))
    out = agg.join(F.broadcast(days), "is_weekend")
    return out.select(
        "is_weekend",
        "pickup_borough",
        "trips",
        "days",
        _ratio(F.col("trips"), F.col("days")).alias("trips_per_day"),
        _ratio(F.col("d"), F.col("trips")).alias("distance_per_trip"),
    )


DAILY_TRIP_COUNTS_SQL = f"""
SELECT date, pickup_borough, CAST(count(*) AS BIGINT) AS trips, CAST(sum(total_amount) AS DECIMAL(17,2)) AS revenue
FROM ({FACT_ENRICHED_SQL}) e GROUP BY date, pickup_borough
"""


def daily_trip_counts(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Daily trips and revenue per pickup borough."""
    e = enriched_fact(full_warehouse(spark, source_dir, year))
    return e.groupBy("date", "pickup_borough").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").cast(D17).alias("revenue")
    )


TOP_PICKUP_ZONES_SQL = f"""
WITH c AS (
  SELECT year, month, pickup_location_id AS location_id, count(*) AS trips FROM ({FACT_ENRICHED_SQL}) e
  GROUP BY year, month, pickup_location_id
),
r AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY trips DESC, location_id) AS zone_rank FROM c)
SELECT r.year, r.month, CAST(r.zone_rank AS INTEGER) AS zone_rank, r.location_id, z.zone, z.borough, CAST(r.trips AS BIGINT) AS trips
FROM r LEFT JOIN zone_lookup z ON r.location_id = z.location_id
WHERE r.zone_rank <= 10
"""


def top_pickup_zones(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR, top: int = 10) -> DataFrame:
    """The ``top`` busiest pickup zones of each pickup month, ties to the smaller zone id."""
    wh = full_warehouse(spark, source_dir, year)
    fact = wh.read("fact_trip")
    counts = fact.groupBy(
        year_of_minute_key("pickup_datetime_id").alias("year"),
        month_of_minute_key("pickup_datetime_id").alias("month"),
        F.col("pickup_location_id").alias("location_id"),
    ).agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("year", "month").orderBy(F.col("trips").desc(), F.col("location_id"))
    ranked = counts.withColumn("zone_rank", F.row_number().over(w)).where(F.col("zone_rank") <= top)
    zones = warehouse_lookups(wh, require_rows=False).zones.select("location_id", "zone", "borough")
    return ranked.join(zones, "location_id", "left").select(
        "year", "month", F.col("zone_rank").cast("int"), "location_id", "zone", "borough", "trips"
    )


VENDOR_MONTH_ACTIVITY_SQL = f"""
SELECT year, month, vendor_id, CAST(count(*) AS BIGINT) AS trips, CAST(sum(total_amount) AS DECIMAL(17,2)) AS revenue,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY year, month) AS share
FROM ({FACT_ENRICHED_SQL}) e GROUP BY year, month, vendor_id
"""


def _fact_by_month(wh: Warehouse) -> DataFrame:
    fact = wh.read("fact_trip")
    return fact.select(
        "*",
        year_of_minute_key("pickup_datetime_id").alias("year"),
        month_of_minute_key("pickup_datetime_id").alias("month"),
    )


def vendor_month_activity(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Trips, revenue and share of the month's trips per meter vendor and pickup month."""
    f = _fact_by_month(full_warehouse(spark, source_dir, year))
    agg = f.groupBy("year", "month", "vendor_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").cast(D17).alias("revenue")
    )
    return agg.withColumn("share", _ratio(F.col("trips"), F.sum("trips").over(Window.partitionBy("year", "month"))))


FEE_REVENUE_BY_MONTH_SQL = f"""
SELECT year, month,
  CAST(sum(congestion_surcharge) AS DECIMAL(17,2)) AS congestion_surcharge, CAST(sum(airport_fee) AS DECIMAL(17,2)) AS airport_fee,
  CAST(sum(cbd_congestion_fee) AS DECIMAL(17,2)) AS cbd_congestion_fee, CAST(sum(tolls_amount) AS DECIMAL(17,2)) AS tolls_amount,
  CAST(sum(improvement_surcharge) AS DECIMAL(17,2)) AS improvement_surcharge, CAST(sum(mta_tax) AS DECIMAL(17,2)) AS mta_tax,
  CAST(count(*) FILTER (WHERE airport_fee > 0) AS BIGINT) AS airport_trips,
  CAST(count(*) FILTER (WHERE cbd_congestion_fee > 0) AS BIGINT) AS cbd_trips
FROM ({FACT_ENRICHED_SQL}) e GROUP BY year, month
"""


def fee_revenue_by_month(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Surcharge and fee revenue by pickup month, with trips paying airport and district fees."""
    f = _fact_by_month(full_warehouse(spark, source_dir, year))
    fees = ["congestion_surcharge", "airport_fee", "cbd_congestion_fee", "tolls_amount", "improvement_surcharge", "mta_tax"]
    return f.groupBy("year", "month").agg(
        *[F.sum(c).cast(D17).alias(c) for c in fees],
        F.count(F.when(F.col("airport_fee") > 0, 1)).alias("airport_trips"),
        F.count(F.when(F.col("cbd_congestion_fee") > 0, 1)).alias("cbd_trips"),
    )


TRIP_DURATION_BY_BOROUGH_SQL = f"""
SELECT pickup_borough, CAST(count(*) AS BIGINT) AS trips, avg(duration_minutes) AS mean_minutes,
       CAST(min(duration_minutes) AS BIGINT) AS min_minutes, CAST(max(duration_minutes) AS BIGINT) AS max_minutes
FROM ({FACT_ENRICHED_SQL}) e GROUP BY pickup_borough
"""


def trip_duration_by_borough(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Whole minutes from pickup minute to dropoff minute, by pickup borough: count, mean, min, max."""
    e = enriched_fact(full_warehouse(spark, source_dir, year))
    dur = (wall_seconds_between(minute_id_timestamp("pickup_datetime_id"), minute_id_timestamp("dropoff_datetime_id")) / 60).cast("bigint")
    return e.withColumn("_d", dur).groupBy("pickup_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("_d").alias("mean_minutes"),
        F.min("_d").cast("bigint").alias("min_minutes"),
        F.max("_d").cast("bigint").alias("max_minutes"),
    )


PASSENGER_COUNT_DISTRIBUTION_SQL = f"""
SELECT passenger_count, CAST(count(*) AS BIGINT) AS trips, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM ({BACKFILL_FACT_SQL}) f GROUP BY passenger_count
"""


def passenger_count_distribution(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Trips per passenger count (NULL its own row) and their share of all trips."""
    f = full_warehouse(spark, source_dir, year).read("fact_trip")
    agg = f.groupBy("passenger_count").agg(F.count(F.lit(1)).alias("trips"))
    # One row per passenger count, so a window over all of it is small.
    return agg.withColumn("share", _ratio(F.col("trips"), F.sum("trips").over(Window.partitionBy(F.lit(1)))))


RATE_CODE_MIX_SQL = f"""
SELECT rate_code_name, CAST(count(*) AS BIGINT) AS trips, CAST(sum(total_amount) AS DECIMAL(17,2)) AS revenue,
       avg(CAST(fare_amount AS DOUBLE)) AS mean_fare
FROM ({FACT_ENRICHED_SQL}) e GROUP BY rate_code_name
"""


def rate_code_mix(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Trips, revenue and mean fare per rate code name."""
    e = enriched_fact(full_warehouse(spark, source_dir, year))
    return e.groupBy("rate_code_name").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").cast(D17).alias("revenue"),
        F.avg(F.col("fare_amount").cast("double")).alias("mean_fare"),
    )


AIRPORT_TRIP_REPORT_SQL = f"""
SELECT year, month, direction, CAST(count(*) AS BIGINT) AS trips, CAST(sum(total_amount) AS DECIMAL(17,2)) AS revenue,
       avg(CAST(fare_amount AS DOUBLE)) AS mean_fare
FROM (
  SELECT *, CASE WHEN coalesce(pickup_service_zone = 'Airports', false) AND coalesce(dropoff_service_zone = 'Airports', false) THEN 'both'
                 WHEN coalesce(pickup_service_zone = 'Airports', false) THEN 'from_airport'
                 WHEN coalesce(dropoff_service_zone = 'Airports', false) THEN 'to_airport' END AS direction
  FROM ({FACT_ENRICHED_SQL}) e
) a
WHERE direction IS NOT NULL
GROUP BY year, month, direction
"""


def airport_trip_report(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Monthly trips, revenue and mean fare of trips starting or ending in an airport service zone."""
    e = enriched_fact(full_warehouse(spark, source_dir, year))
    from_ap = F.coalesce(F.col("pickup_service_zone") == "Airports", F.lit(False))
    to_ap = F.coalesce(F.col("dropoff_service_zone") == "Airports", F.lit(False))
    direction = (
        F.when(from_ap & to_ap, "both").when(from_ap, "from_airport").when(to_ap, "to_airport")
    )
    return (
        e.withColumn("direction", direction)
        .where(F.col("direction").isNotNull())
        .groupBy("year", "month", "direction")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").cast(D17).alias("revenue"),
            F.avg(F.col("fare_amount").cast("double")).alias("mean_fare"),
        )
    )


APPROX_FARE_QUANTILES_ACCURACY = 10000


def approx_fare_quantiles(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Approximate median, 90th and 99th percentile fares per pickup borough.

    ``percentile_approx`` keeps a mergeable quantile summary per borough and returns fares
    that occur in the data; with accuracy 10000 its rank error is at most 0.0001 of the
    borough's fares, well inside the 0.01 this report promises.
    """
    e = enriched_fact(full_warehouse(spark, source_dir, year))
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], APPROX_FARE_QUANTILES_ACCURACY)
    agg = e.groupBy("pickup_borough").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    dec = T.DecimalType(10, 2)
    return agg.select(
        "pickup_borough",
        "trips",
        F.col("_q")[0].cast(dec).alias("p50"),
        F.col("_q")[1].cast(dec).alias("p90"),
        F.col("_q")[2].cast(dec).alias("p99"),
    )


def dashboard_findings(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The dashboard's narrative findings, one row each, computed from the summary.

    ``finding`` names the question, ``subject`` the borough or payment type it is about,
    ``value`` the figure behind it and ``detail`` a sentence for the dashboard.
    """
    act = borough_activity(spark, source_dir, year)
    w_role = Window.partitionBy("role").orderBy(F.col("trips").desc(), F.col("borough").asc_nulls_last())
    dominant = act.withColumn("_r", F.row_number().over(w_role)).where(F.col("_r") == 1).select(
        F.concat(F.lit("dominant_"), F.col("role"), F.lit("_borough")).alias("finding"),
        F.col("borough").alias("subject"),
        F.col("share").alias("value"),
        F.format_string("%s has %.1f%% of %s trips", F.coalesce(F.col("borough"), F.lit("(no borough)")), F.col("share") * 100, F.col("role")).alias("detail"),
    )
    pay = payment_mix(spark, source_dir, year)
    main_pay = pay.withColumn(
        "_r", F.row_number().over(Window.orderBy(F.col("trips").desc(), F.col("payment_type").asc_nulls_last()))
    ).where(F.col("_r") == 1).select(
        F.lit("main_payment_type").alias("finding"),
        F.col("payment_type").alias("subject"),
        F.col("share").alias("value"),
        F.format_string("%s pays for %.1f%% of trips", F.coalesce(F.col("payment_type"), F.lit("(unknown)")), F.col("share") * 100).alias("detail"),
    )
    dt = borough_distance_and_tips(spark, source_dir, year)
    dist = dt.select(
        F.lit("distance_per_trip").alias("finding"),
        F.col("pickup_borough").alias("subject"),
        F.col("distance_per_trip").alias("value"),
        F.format_string("trips from %s average %.2f miles", F.coalesce(F.col("pickup_borough"), F.lit("(no borough)")), F.col("distance_per_trip")).alias("detail"),
    )
    # Without revenue there is no share to speak of.
    tips = dt.where("tip_share is not null").select(
        F.lit("tip_share").alias("finding"),
        F.col("pickup_borough").alias("subject"),
        F.col("tip_share").alias("value"),
        F.format_string("tips are %.1f%% of revenue for trips from %s", F.col("tip_share") * 100, F.coalesce(F.col("pickup_borough"), F.lit("(no borough)"))).alias("detail"),
    )
    return dominant.unionByName(main_pay).unionByName(dist).unionByName(tips)


def calendar_gaps(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per month from the first to the last pickup: its minutes in that span, and how many the calendar has and lacks."""
    wh = full_warehouse(spark, source_dir, year)
    return calendar_gaps_of(wh.read("fact_trip"), wh.read("dim_datetime"))


def calendar_gaps_of(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """``calendar_gaps`` of a fact and a calendar. An empty fact gives no row."""
    span = fact.agg(F.min("pickup_datetime_id").alias("first_id"), F.max("pickup_datetime_id").alias("last_id")).where("first_id is not null")
    first, last = minute_id_timestamp("first_id"), minute_id_timestamp("last_id")
    starts = F.explode(F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month")))
    months = span.select("first_id", "last_id", starts.alias("start"))
    begin = F.greatest(first, F.col("start").cast("timestamp_ntz"))
    end = F.least(last + F.expr("interval 1 minute"), F.add_months("start", 1).cast("timestamp_ntz"))
    months = months.select(
        F.year("start").alias("year"), F.month("start").alias("month"), (wall_seconds_between(begin, end) / 60).cast("bigint").alias("span_minutes")
    )
    minute = F.col("datetime_id")
    held = (
        calendar.select("datetime_id").join(F.broadcast(span), (minute >= F.col("first_id")) & (minute <= F.col("last_id")))
        .groupBy(year_of_minute_key(minute).alias("year"), month_of_minute_key(minute).alias("month")).agg(F.count("*").alias("n"))
    )
    have = F.coalesce("n", F.lit(0)).cast("bigint")
    return months.join(held, ["year", "month"], "left").select(
        "year", "month", "span_minutes", have.alias("calendar_minutes"), (F.col("span_minutes") - have).alias("missing_minutes")
    )


def double_counted_trips(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rides the fact holds more than once, and the revenue that would be too much if each was one ride."""
    return double_counted_trips_of(full_warehouse(spark, source_dir, year).read("fact_trip"))


def double_counted_trips_of(fact: DataFrame) -> DataFrame:
    """``double_counted_trips`` of a fact.

    A ride sent again with a corrected total, or with a distance of ``2.5`` for ``2.50``, has
    another trip key. Such rows agree in vendor, both zones and both times to the second.
    """
    pickup, dropoff = key_times()
    ride = ["vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id"]
    rides = fact.select(
        "vendor_id", pickup.alias("pickup_datetime"), dropoff.alias("dropoff_datetime"),
        "pickup_location_id", "dropoff_location_id", "trip_distance", "total_amount",
    )
    distance, total = F.col("trip_distance"), F.col("total_amount")
    groups = rides.groupBy(*ride).agg(
        F.count("*").alias("trips"),
        F.sum(total).cast("decimal(17,2)").alias("total_revenue"),
        F.max(total).alias("highest_total"),
        ((F.min(distance) == F.max(distance)) & (F.min(total) == F.max(total))).alias("same_values"),
    )
    excess = (F.col("total_revenue") - F.col("highest_total")).cast("decimal(18,2)")
    return groups.where("trips > 1").select(*ride, "trips", "total_revenue", "highest_total", excess.alias("excess_revenue"), "same_values")
