"""Forecasts of trips per pickup zone and hour, so that cars can be sent where they will be needed.

Most zones see few trips in any one hour, so an average of that zone and hour alone is mostly
chance. The forecast therefore also spreads the city's usual daily trips over zones and hours by
their shares of all earlier trips. How far to trust either is learnt from the last known week.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starflow.operators.cleaning import DEFAULT_YEAR
from starflow.plans.loads import full_warehouse
from starflow.session import work_root
from starflow.sources.tables import InputTables

FIRST_DAY = date(2025, 12, 25)
# The days forecast, and the days before them that tell how many trips are usual now.
AHEAD, RECENT = 7, 28


def usual_day(daily: DataFrame, end: date) -> float:
    """The median of all trips a day over the recent days before ``end``.

    Days without trips count, but a few days lost with a failed file do not lower the median.
    """
    rows = daily.where((F.col("day") < F.lit(end)) & (F.col("day") >= F.lit(end - timedelta(RECENT)))).collect()
    counts = sorted([r["trips"] for r in rows] + [0] * (RECENT - len(rows)))
    return (counts[RECENT // 2 - 1] + counts[RECENT // 2]) / 2


def forecast_trips(fact: DataFrame, zones: DataFrame, first_day: date = FIRST_DAY) -> DataFrame:
    """Trips expected and made in each zone of ``zones`` (location_id) in each hour of the week from ``first_day``.

    ``fact`` needs pickup_location_id and pickup_datetime_id. Only trips before ``first_day`` count
    for the forecast. A zone without any is expected to have none.
    """
    work_root(fact.sparkSession)
    minute = F.col("pickup_datetime_id")
    hourly = fact.groupBy(
        F.col("pickup_location_id").alias("location_id"),
        F.to_date(F.expr("cast(pickup_datetime_id div 10000 as string)"), "yyyyMMdd").alias("day"),
        (F.floor(minute / 100) % 100).cast("int").alias("hour"),
    ).agg(F.count("*").alias("trips")).where(F.col("day") < F.lit(first_day + timedelta(AHEAD))).checkpoint()
    daily = hourly.groupBy("day").agg(F.sum("trips").alias("trips"))
    known_week = first_day - timedelta(AHEAD)

    def total(start: date | None, end: date, name: str):
        of_time = F.col("day") < F.lit(end)
        if start is not None:
            of_time &= F.col("day") >= F.lit(start)
        return F.coalesce(F.sum(F.when(of_time, F.col("trips"))), F.lit(0)).alias(name)

    ends = {"then": known_week, "now": first_day}
    hours = zones.select("location_id").distinct().withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    cells = hours.join(hourly, ["location_id", "hour"], "left").groupBy("location_id", "hour").agg(
        total(known_week, first_day, "known"),
        *[total(None, end, f"all_{k}") for k, end in ends.items()],
        *[total(end - timedelta(RECENT), end, f"recent_{k}") for k, end in ends.items()],
    )
    in_zone, in_hour = Window.partitionBy("location_id"), Window.partitionBy("hour")
    sums = cells.agg(*[F.sum(f"all_{k}").alias(k) for k in ends]).first()
    for k, end in ends.items():
        spread = usual_day(daily, end) / max(sums[k] or 0, 1) ** 2
        cells = cells.withColumn(f"plain_{k}", F.col(f"recent_{k}") / RECENT).withColumn(
            f"shared_{k}", F.sum(f"all_{k}").over(in_zone) * F.sum(f"all_{k}").over(in_hour) * F.lit(spread)
        )
    # The mixture of both averages that would have had the least squared error in the known week.
    gap = F.col("shared_then") - F.col("plain_then")
    fit = cells.agg(
        F.sum((F.col("known") - AHEAD * F.col("plain_then")) * gap).alias("gain"), F.sum(AHEAD * gap * gap).alias("gaps")
    ).first()
    trust = min(max(fit["gain"] / fit["gaps"], 0.0), 1.0) if fit["gaps"] else 1.0
    expected = cells.select(
        "location_id", "hour", (F.lit(trust) * F.col("shared_now") + F.lit(1 - trust) * F.col("plain_now")).alias("forecast_trips")
    )
    days = F.sequence(F.lit(first_day), F.lit(first_day + timedelta(AHEAD - 1)))
    made = hourly.where(F.col("day") >= F.lit(first_day))
    return expected.withColumn("day", F.explode(days)).join(made, ["location_id", "day", "hour"], "left").select(
        "location_id",
        (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("hour"))).alias("hour_start"),
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("actual_trips"),
        "forecast_trips",
    )


def forecast_zone_demand(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR, first_day: date = FIRST_DAY) -> DataFrame:
    """A week's expected trips per pickup zone and hour, beside the trips that were made."""
    zones = InputTables(spark, source_dir).zone_lookup
    return forecast_trips(full_warehouse(spark, source_dir, year).read("fact_trip"), zones, first_day)
