"""Warehouse loads on small hand-written batches whose every row's fate is known.

The trips, zones and code labels below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starflow import schemas
from starflow.plans import audit, loads
from starflow.session import new_work_dir
from starflow.sources.warehouse import Warehouse

BATCH_A = """\
1,2025-01-04 10:00:30,2025-01-04 10:15:10,1.0,2.50,1.0,N,1,3,1,12.00,0,0.5,3.00,0,1,16.50,0,0,0
1,2025-01-04 10:00:30,2025-01-04 10:15:10,1.0,2.50,1.0,N,1,3,1,12.00,0,0.5,3.00,0,1,16.50,0,0,0
1,2025-01-04 10:00:30,2025-01-04 10:15:10,1.0,2.5,1.0,N,1,3,1,12.00,0,0.5,3.00,0,1,16.50,0,0,0
2,2025-01-06 08:00:05,2025-01-06 08:00:50,1.9,0,1.0,N,2,2,2,3.00,0,0.5,0,0,1,4.50,0,0,0
1,2025-01-07 09:00:00,2025-01-07 09:10:00,1.0,-1.00,1.0,N,1,2,1,7.50,0,0.5,0,0,1,9.00,0,0,0
1,2025-01-07 10:00:00,2025-01-07 10:10:00,1.0,1.00,1.0,N,1,2,1,-7.50,0,-0.5,0,0,-1,-9.00,0,0,0
1,2025-01-07 11:00:00,2025-01-07 11:00:00,1.0,1.00,1.0,N,1,2,1,7.50,0,0.5,0,0,1,9.00,0,0,0
1,not-a-date,2025-01-07 12:10:00,1.0,1.00,1.0,N,1,2,1,7.50,0,0.5,0,0,1,9.00,0,0,0
1,2024-12-31 23:55:00,2025-01-01 00:05:00,1.0,1.00,1.0,N,1,2,1,7.50,0,0.5,0,0,1,9.00,0,0,0
2,2025-12-31 23:50:00,2026-01-01 00:10:00,2.0,5.00,2.0,Y,3,1,1,20.00,0,0.5,4.00,0,1,25.50,0,0,0
,2025-01-08 07:00:00,2025-01-08 07:05:00,,0.80,1.0,N,3,3,2,-1.50,0,0.5,,0,1,0.00,0,0,0
1,2025-01-09 13:00:00,2025-01-09 13:20:00,1.0,3.00,,N,1,2,1,14.00,0,0.5,0,0,1,15.50,0,0,0
1,2025-01-09 14:00:00,2025-01-09 14:20:00,1.0,3.00,1.0,N,999,2,1,14.00,0,0.5,0,0,1,15.50,0,0,0
2,2025-03-09 02:30:45,2025-03-09 02:40:00,1.0,1.005,1.0,N,2,3,1,6.00,0,0.5,1.00,0,1,8.50,0,0,0
"""

BATCH_B = """\
1,2025-01-04 10:00:30,2025-01-04 10:15:10,1.0,2.50,1.0,N,1,3,1,12.00,0,0.5,3.00,0,1,16.50,0,0,0
1,2025-02-02 18:00:00,2025-02-02 18:30:00,3.0,7.25,1.0,N,1,3,2,30.00,0,0.5,0,0,1,31.50,0,0,0
2,2025-01-31 23:59:59,2025-02-01 00:09:00,1.0,1.50,1.0,N,2,3,1,8.00,0,0.5,2.00,0,1,11.50,0,0,0
"""


def lines_frame(spark, source_file: str, text: str):
    rows = []
    for i, line in enumerate(text.strip("\n").split("\n"), start=2):
        fields = [None if f == "" else f for f in line.split(",")]
        rows.append((source_file, i, *fields))
    return spark.createDataFrame(rows, schemas.TRIP_RECORDS)


@pytest.fixture()
def golden(spark):
    landing = lines_frame(spark, "a.csv", BATCH_A).unionByName(lines_frame(spark, "b.csv", BATCH_B))
    arrived = dt.datetime(2025, 2, 1)
    manifest = spark.createDataFrame(
        [(1, "a.csv", 2025, 1, "a.csv", arrived, 14), (2, "b.csv", 2025, 2, "b.csv", arrived, 3),
         (3, "gone.csv", 2025, 3, "gone.csv", arrived, 5), (4, "empty.csv", 2025, 3, "empty.csv", arrived, 0)],
        schemas.FILE_MANIFEST,
    )
    wh = Warehouse(spark, new_work_dir(spark, "golden"))
    wh.init()
    loads.load_zone_lookup(
        wh, spark.createDataFrame([(1, "North", "N1", "Core"), (2, "North", "N2", "Core"), (3, "South", "S1", "Outer")], schemas.ZONE_LOOKUP)
    )
    loads.load_code_lookups(
        wh,
        spark.createDataFrame([(1, "Card"), (2, "Cash")], schemas.PAYMENT_TYPES),
        spark.createDataFrame([(1, "Standard"), (2, "Flat")], schemas.RATE_CODES),
    )
    return wh, landing, manifest


def _counts(wh):
    return wh.read("stage").count(), wh.read("silver").count(), wh.read("dim_datetime").count()


def test_golden_batches_load_then_reload(golden):
    wh, landing, manifest = golden
    a = loads.load_month(wh, landing, manifest, 2025, 1, "a.csv")
    assert (a["status"], a["rows_inserted"], a["rows_loaded"]) == ("SUCCESS", 6, 6)
    assert _counts(wh) == (14, 9, 13)
    b = loads.load_month(wh, landing, manifest, 2025, 2, "b.csv")
    assert (b["status"], b["rows_inserted"], b["rows_loaded"]) == ("SUCCESS", 2, 8)
    assert _counts(wh) == (3, 3, 17)
    again = loads.load_month(wh, landing, manifest, 2025, 1, "a.csv")
    assert (again["status"], again["rows_inserted"], again["rows_loaded"]) == ("SUCCESS", 0, 8)
    assert _counts(wh) == (14, 9, 17)
    assert a["load_id"] < b["load_id"] < again["load_id"]

    summary = {
        tuple(r[:6]): (r["total_trips"], r["total_revenue"], r["total_tip"], r["total_distance"])
        for r in loads.build_summary(wh).collect()
    }
    D = __import__("decimal").Decimal
    assert summary == {
        (2025, 1, 1, "North", "North", "Cash"): (1, D("4.50"), D("0.00"), D("0.00")),
        (2025, 1, 1, "North", "South", "Card"): (3, D("44.50"), D("8.00"), D("6.50")),
        (2025, 1, 1, "South", "South", "Cash"): (1, D("0.00"), None, D("0.80")),
        (2025, 1, 2, "North", "South", "Cash"): (1, D("31.50"), D("0.00"), D("7.25")),
        (2025, 1, 3, "North", "South", "Card"): (1, D("8.50"), D("1.00"), D("1.01")),
        (2025, 4, 12, "South", "North", "Card"): (1, D("25.50"), D("4.00"), D("5.00")),
    }
    ids = [r["trip_id"] for r in wh.read("fact_trip").collect()]
    assert sorted(ids) == list(range(1, 9))


def test_daylight_saving_minute_keeps_its_wall_clock(golden):
    wh, landing, manifest = golden
    loads.load_month(wh, landing, manifest, 2025, 1, "a.csv")
    keys = {r["datetime_id"] for r in wh.read("dim_datetime").collect()}
    assert 202503090230 in keys and 202501041000 in keys
    saturday = wh.read("dim_datetime").where(F.col("datetime_id") == 202501041000).first()
    assert (saturday["day_of_week"], saturday["is_weekend"]) == (7, True)


def test_missing_and_header_only_files(golden):
    wh, landing, manifest = golden
    gone = loads.load_month(wh, landing, manifest, 2025, 3, "gone.csv")
    assert gone["status"] == "FAILED" and gone["error_message"] and gone["rows_inserted"] == 0
    empty = loads.load_month(wh, landing, manifest, 2025, 3, "empty.csv")
    assert (empty["status"], empty["rows_inserted"]) == ("SUCCESS", 0)
    assert wh.read("fact_trip").count() == 0 and wh.read("dim_datetime").count() == 0
    states = {r["source_file_name"]: r["status"] for r in audit.latest_state(wh.read("etl_load_events")).collect()}
    assert states == {"gone.csv": "FAILED", "empty.csv": "SUCCESS"}


def test_over_wide_field_fails_without_writing(golden, spark):
    wh, landing, manifest = golden
    # A made-up store-and-forward note longer than stage's 50 characters.
    wide = BATCH_B.replace(",N,1,3,2,", "," + "N" * 60 + ",1,3,2,")
    landing = landing.unionByName(lines_frame(spark, "wide.csv", wide))
    entry = loads.load_month(wh, landing, manifest, 2025, 2, "wide.csv")
    assert entry["status"] == "FAILED" and "50" in entry["error_message"]
    assert wh.read("stage").count() == 0
    assert wh.read("fact_trip").count() == 0 and wh.read("dim_datetime").count() == 0


def test_tie_between_copies_keeps_smaller_tip(golden, spark):
    wh, landing, manifest = golden
    one = "1,2025-05-01 10:00:00,2025-05-01 10:10:00,1.0,1.00,1.0,N,1,2,1,7.00,0,0.5,2.00,0,1,9.00,0,0,0\n"
    other = one.replace(",0.5,2.00,", ",0.5,1.00,")
    landing = lines_frame(spark, "t.csv", other + one)
    loads.load_month(wh, landing, manifest, 2025, 5, "t.csv")
    assert [r["tip_amount"] for r in wh.read("fact_trip").collect()] == [__import__("decimal").Decimal("1.00")]


def test_surrogate_ids_do_not_depend_on_partitioning(spark):
    from starflow.operators.modeling import bucket_offsets, number_rows

    def ids(rows):
        offsets, total, _ = bucket_offsets(rows, "trip_key")
        assert total == 5000
        return {r["trip_key"]: r["trip_id"] for r in number_rows(rows, "trip_key", "trip_id", 100, offsets).collect()}

    keys = spark.range(0, 5000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("trip_key"))
    a, b = ids(keys.repartition(3)), ids(keys.repartition(17))
    assert a == b
    assert sorted(a.values()) == list(range(101, 5101))


def test_monthly_load_of_each_file(spark, data_root):
    entries = loads.load_month_each_file(spark, str(data_root / "sf0.001")).toPandas()
    by_file = {r.source_file_name: r for r in entries.itertuples()}
    assert by_file["trips_2025-08_p000.csv"].status == "FAILED"
    assert by_file["trips_2025-11_p000_late.csv"].status == "FAILED"
    assert (by_file["trips_2025-07_p000_supplement.csv"].status, by_file["trips_2025-07_p000_supplement.csv"].rows_inserted) == ("SUCCESS", 0)
    ok = entries[entries.status == "SUCCESS"].sort_values("load_id")
    assert list(ok.rows_loaded) == list(ok.rows_inserted.cumsum())
    assert list(entries.load_id) == sorted(entries.load_id) and entries.load_id.is_unique


def test_reset_empties_every_table(golden):
    from starflow.sources.warehouse import TABLES

    wh, landing, manifest = golden
    loads.load_month(wh, landing, manifest, 2025, 1, "a.csv")
    assert wh.read("fact_trip").count() > 0
    wh.init(reset=True)
    assert {t: wh.read(t).count() for t in TABLES} == {t: 0 for t in TABLES}
