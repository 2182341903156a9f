"""Star-schema building blocks: calendar minutes, fact rows, surrogate ids and the summary rollup."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow import schemas
from starflow.functions import (
    date_parts,
    minute_floor,
    minute_key,
    minute_key_month,
    month_of_minute_key,
    quarter_of_month,
    year_of_minute_key,
)
from starflow.operators.lookups import Lookups, attach_label, attach_zone_labels

# Buckets used to number new rows in parallel; fixed so that reruns give the same ids.
ID_BUCKETS = 4096


def trip_minutes(silver: DataFrame) -> DataFrame:
    """Distinct minutes at which trips start or end (a set union of both roles)."""
    starts = silver.select(minute_floor("pickup_datetime").alias("full_datetime"))
    ends = silver.select(minute_floor("dropoff_datetime").alias("full_datetime"))
    return starts.union(ends).where(F.col("full_datetime").isNotNull()).distinct()


def calendar_rows(minutes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The calendar dimension's eleven attributes for each minute, plus its month partition and any ``keep`` columns."""
    parts = date_parts("full_datetime")
    cols = [parts[name].cast(field.dataType).alias(name) for name, field in ((f.name, f) for f in schemas.DIM_DATETIME.fields)]
    out = minutes.select(*(keep or []), *cols)
    return out.withColumn("month_key", minute_key_month("datetime_id"))


def fact_rows(trips: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Fact columns of deduplicated, resolved trips (without ``trip_id``), plus the pickup month
    and any ``keep`` columns.

    Datetime ids are computed as minute keys instead of being looked up: the calendar
    load stores every minute of the batch first, so the lookup could only return the
    same number.
    """
    out = trips.select(
        *(keep or []),
        "trip_key",
        minute_key("pickup_datetime").alias("pickup_datetime_id"),
        minute_key("dropoff_datetime").alias("dropoff_datetime_id"),
        "pickup_location_id",
        "dropoff_location_id",
        F.col("payment_type").alias("payment_type_id"),
        "rate_code_id",
        "vendor_id",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "extra",
        "mta_tax",
        "tolls_amount",
        "improvement_surcharge",
        "congestion_surcharge",
        "airport_fee",
        "cbd_congestion_fee",
        "total_amount",
    )
    return out.withColumn("pickup_month", minute_key_month("pickup_datetime_id"))


def _with_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))


def bucket_offsets(
    df: DataFrame, key: str, buckets: int = ID_BUCKETS, group: str | None = None
) -> tuple[DataFrame, int, list]:
    """Per hash bucket of ``key``, the number of rows in lower buckets; the total row count;
    and the distinct values of the optional ``group`` column among the rows.

    Only the per-bucket (and per-group) counts, at most ``buckets`` times the groups, reach
    the driver.
    """
    keys = ["_bucket"] + ([group] if group else [])
    rows = _with_bucket(df, key, buckets).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).collect()
    per_bucket: dict[int, int] = {}
    groups = set()
    for r in rows:
        per_bucket[int(r["_bucket"])] = per_bucket.get(int(r["_bucket"]), 0) + int(r["_n"])
        if group:
            groups.add(r[group])
    buckets_seen, offsets, running = [], [], 0
    for bucket in sorted(per_bucket):
        buckets_seen.append(bucket)
        offsets.append(running)
        running += per_bucket[bucket]
    table = pa.table({"_bucket": pa.array(buckets_seen, pa.int32()), "_offset": pa.array(offsets, pa.int64())})
    frame = df.sparkSession.createDataFrame(table)
    return frame, running, sorted(g for g in groups if g is not None)


def number_rows(df: DataFrame, key: str, id_col: str, start_after: int, offsets: DataFrame, buckets: int = ID_BUCKETS) -> DataFrame:
    """Give rows with distinct ``key`` values the ids ``start_after + 1`` onward, using
    offsets from ``bucket_offsets``: each bucket is numbered by key in its own task."""
    numbered = _with_bucket(df, key, buckets).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(key))
    )
    out = numbered.join(F.broadcast(offsets), "_bucket")
    return out.withColumn(id_col, (F.lit(start_after) + F.col("_offset") + F.col("_rn")).cast(T.LongType())).drop(
        "_bucket", "_rn", "_offset"
    )


def summarize_fact(fact: DataFrame, lookups: Lookups) -> DataFrame:
    """Trips, revenue, tips and distance by pickup year, quarter and month, both boroughs
    and payment name, over the given fact rows.

    The pickup month comes from the pickup minute key. Labels come from the dimensions
    as written, so zones sharing a label merge and NULL labels form one group. Sums are
    exact decimals; a group whose values are all NULL sums to NULL. Rate codes play no
    part. Rows whose zone or payment id is unknown to the dimensions drop out, as in an
    inner join.
    """
    lk = lookups
    with_month = fact.select(
        year_of_minute_key("pickup_datetime_id").alias("year"),
        month_of_minute_key("pickup_datetime_id").alias("month"),
        "pickup_location_id",
        "dropoff_location_id",
        "payment_type_id",
        "total_amount",
        "tip_amount",
        "trip_distance",
    )
    labelled = attach_zone_labels(
        with_month, lk.zones, {"pickup_location_id": "pickup", "dropoff_location_id": "dropoff"}, labels=("borough",)
    )
    labelled = attach_label(labelled, lk.payment_types, "payment_type_id", "payment_type_name", "payment_type_id", "payment_type")
    agg = labelled.groupBy("year", "month", "pickup_borough", "dropoff_borough", "payment_type").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.sum("tip_amount").alias("total_tip"),
        F.sum("trip_distance").alias("total_distance"),
    )
    return agg.select(
        "year",
        quarter_of_month("month").alias("quarter"),
        "month",
        "pickup_borough",
        "dropoff_borough",
        "payment_type",
        F.col("total_trips").cast(T.IntegerType()).alias("total_trips"),
        F.col("total_revenue").cast(T.DecimalType(15, 2)).alias("total_revenue"),
        F.col("total_tip").cast(T.DecimalType(15, 2)).alias("total_tip"),
        F.col("total_distance").cast(T.DecimalType(15, 2)).alias("total_distance"),
    )
