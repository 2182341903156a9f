"""Column functions on small made-up values, including odd text."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from starflow.functions import (
    business_key,
    minute_floor,
    minute_key,
    period_label,
    try_decimal,
    try_int,
    try_int_via_number,
    try_timestamp,
    zero_pad,
)

D = decimal.Decimal


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_whole_number_reader(spark):
    got = [r[0] for r in _one_column(spark, ["1", " 7 ", "+2", "1.0", "V2", "", None, "99999999999"]).select(try_int("s")).collect()]
    assert got == [1, 7, 2, None, None, None, None, None]


def test_number_to_int_truncates_toward_zero(spark):
    got = [r[0] for r in _one_column(spark, ["1.0", "1.9", "-1.9", "2", "1e1", "x", None]).select(try_int_via_number("s")).collect()]
    assert got == [1, 1, -1, 2, 10, None, None]


def test_decimal_rounds_half_away_from_zero(spark):
    vals = ["1.005", "-1.005", "-0.004", "2.5", " 3.10 ", "12,50", "n/a", "1234567.89", "1e2"]
    got = [r[0] for r in _one_column(spark, vals).select(try_decimal("s", 8, 2)).collect()]
    assert got == [D("1.01"), D("-1.01"), D("0.00"), D("2.50"), D("3.10"), None, None, None, None]


def test_timestamp_reader_accepts_only_real_wall_clock_times(spark):
    vals = ["2025-03-09 02:30:45", "2025-02-30 10:00:00", "2025-03", "03/01/2025 10:00:00", "2025-01-01 24:00:00", " 2025-01-01 10:00:00 ", ""]
    got = [r[0] for r in _one_column(spark, vals).select(try_timestamp("s")).collect()]
    assert got == [dt.datetime(2025, 3, 9, 2, 30, 45), None, None, None, None, dt.datetime(2025, 1, 1, 10, 0), None]


def test_minute_key_ignores_the_session_zone(spark):
    # The session zone in the tests has a daylight-saving gap at 02:30 on this day.
    df = _one_column(spark, ["2025-03-09 02:30:45"]).select(try_timestamp("s").alias("t"))
    row = df.select(minute_key("t"), minute_floor("t")).first()
    assert row[0] == 202503090230 and row[1] == dt.datetime(2025, 3, 9, 2, 30)


def test_business_key_keeps_empty_slots(spark):
    cols = "tpep_pickup_datetime string, tpep_dropoff_datetime string, PULocationID string, DOLocationID string, VendorID string, trip_distance string, total_amount string"
    df = spark.createDataFrame([("a", "b", "1", "2", None, "2.50", "9.00")], cols)
    assert df.select(business_key()).first()[0] == "a|b|1|2||2.50|9.00"


def test_zero_pad_and_period_label(spark):
    row = spark.range(1).select(zero_pad(F.lit(3)), period_label(F.lit(2025), F.lit(7))).first()
    assert tuple(row) == ("03", "2025-07")
