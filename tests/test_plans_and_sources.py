"""Physical plans stay JVM-side and shuffle-lean; CSV sources read what was written."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starflow import schemas
from starflow.plans import approx, batch, checks, reports
from starflow.session import new_work_dir
from starflow.sources import csv_lookup_scan, csv_raw_scan, write_trip_csv
from starflow.sources.tables import InputTables


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PLANNED = [
    batch.trip_summary_from_raw,
    batch.dedup_trips_by_key,
    batch.duplicate_trip_keys,
    batch.unresolved_dimension_trips,
    checks.check_field_widths,
    checks.manifest_reconciliation,
    approx.approx_top_zone_pairs,
    approx.approx_distinct_trip_keys,
]


@pytest.mark.parametrize("job", PLANNED, ids=[j.__name__ for j in PLANNED])
def test_no_python_udf_and_no_cartesian_join(spark, data_root, job):
    plan = physical_plan(job(spark, str(data_root / "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_report_plans_have_no_cartesian_join(spark, data_root):
    source = str(data_root / "sf0.001")
    for job in (reports.payment_mix, reports.passenger_count_distribution, reports.hourly_demand_profile):
        plan = physical_plan(job(spark, source))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_lookups_are_broadcast_and_trips_not_shuffled_for_them(spark, data_root):
    plan = physical_plan(batch.trip_summary_from_raw(spark, str(data_root / "sf0.001")))
    assert plan.count("BroadcastHashJoin") >= 4


def test_scan_reads_only_needed_columns(spark, data_root):
    df = batch.trip_business_keys(spark, str(data_root / "sf0.001"))
    plan = physical_plan(df)
    assert "fare_amount" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_csv_round_trip_keeps_text_exactly(spark, data_root):
    lines = InputTables(spark, str(data_root / "sf0.001")).trip_records.where(F.col("source_file") == "trips_2025-03_p000.csv")
    folder = new_work_dir(spark, "csv-round-trip")
    write_trip_csv(lines, folder)
    back = csv_raw_scan(spark, folder)
    assert back.columns == ["source_file", "line_number", *schemas.RAW_TRIP_FIELDS]
    a = lines.select(*schemas.RAW_TRIP_FIELDS).exceptAll(back.select(*schemas.RAW_TRIP_FIELDS))
    b = back.select(*schemas.RAW_TRIP_FIELDS).exceptAll(lines.select(*schemas.RAW_TRIP_FIELDS))
    assert a.count() == 0 and b.count() == 0


def test_ragged_csv_line_fails_the_read(spark, tmp_path):
    header = ",".join(schemas.RAW_TRIP_FIELDS)
    good = "1,2025-01-04 10:00:30,2025-01-04 10:15:10,1.0,2.50,1.0,N,1,3,1,12.00,0,0.5,3.00,0,1,16.50,0,0,0"
    path = tmp_path / "ragged.csv"
    path.write_text(header + "\n" + good + "\n" + good.rsplit(",", 1)[0] + "\n")
    with pytest.raises(Exception):
        csv_raw_scan(spark, str(path)).select(*schemas.RAW_TRIP_FIELDS).collect()


def test_zone_file_with_crlf_and_quoted_comma(spark, tmp_path):
    # A made-up zone file with Windows line ends and a comma inside a quoted label.
    path = tmp_path / "zones.csv"
    path.write_bytes(b'LocationID,Borough,Zone,service_zone\r\n1,North," Dock, East ",Core\r\n2,South,S1,Outer\r\n')
    rows = {r[0]: r for r in csv_lookup_scan(spark, str(path), schemas.ZONE_LOOKUP).collect()}
    assert rows[1]["zone"] == " Dock, East " and rows[2]["service_zone"] == "Outer"


def test_script_runs_from_delivered_csv_files(spark, data_root):
    from frames import frame_diff

    from starflow.plans import loads
    from starflow.sources.warehouse import Warehouse

    tables = InputTables(spark, str(data_root / "sf0.001"))
    name = "trips_2025-05_p000.csv"
    folder = new_work_dir(spark, "csv-delivery")
    write_trip_csv(tables.trip_records.where(F.col("source_file") == name), f"{folder}/trips")
    (
        tables.zone_lookup.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(f"{folder}/zones")
    )
    from_csv = Warehouse(spark, new_work_dir(spark, "from-csv"))
    got = loads.run_script_on(
        from_csv,
        csv_raw_scan(spark, f"{folder}/trips"),
        csv_lookup_scan(spark, f"{folder}/zones", schemas.ZONE_LOOKUP),
        tables.payment_types,
        tables.rate_codes,
        name,
    ).toPandas()
    from_tables = Warehouse(spark, new_work_dir(spark, "from-tables"))
    want = loads.run_script(from_tables, tables, name).toPandas()
    assert len(want) > 0
    assert frame_diff(got, want) is None
