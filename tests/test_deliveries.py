"""CSV deliveries: quoting, broken files, headers and logged loads. All files here are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from starflow import schemas
from starflow.plans import deliveries, reports
from starflow.plans.loads import new_warehouse
from starflow.session import new_work_dir

HEADER = ",".join(schemas.RAW_TRIP_FIELDS)


def trip(flag: str = "N", total: str = "12.50") -> str:
    return f"1,2025-03-01 10:00:00,2025-03-01 10:20:00,1,2.5,1,{flag},161,236,1,10,0,0.5,1,0,1,{total},0,0,"


def delivered(spark, contents):
    rows = [(i, f"{i}.csv", 2025, 3, f"in/{i}.csv", text) for i, text in enumerate(contents, 1)]
    return spark.createDataFrame(rows, schemas.TRIP_FILES)


def test_files_land_whole_or_not_at_all(spark):
    flags = ['"N, ""resent"""', "back\\", '"back\\"', '""', "  N ", 'a"b']
    files = delivered(spark, [
        HEADER + "\r\n" + "\r\n".join(trip(f) for f in flags) + "\r\n\r\n" + trip("last"),
        HEADER + "\n" + trip() + "\n" + trip()[:30],
        HEADER + "\n" + trip() + ",21st",
        HEADER + "\n" + trip("x" * 51),
        None, "", HEADER,
    ])
    lines, failed = deliveries.land_files(files, new_work_dir(spark, "csv-test"))
    got = [(r.file_id, r.line_number, r.store_and_fwd_flag, r.cbd_congestion_fee) for r in lines.orderBy("line_number").collect()]
    read = ['N, "resent"', "back\\", "back\\", None, "  N ", 'a"b']
    assert got == [(1, i, f, None) for i, f in enumerate(read, 2)] + [(1, 9, "last", None)]
    reasons = {r.file_id: r.reason for r in failed.collect()}
    assert reasons == {
        2: "line 3 has not 20 fields", 3: "line 2 has not 20 fields",
        4: "a field has 51 characters, more than 50", 5: "the file never landed",
    }


def test_header_differences(spark):
    names = schemas.RAW_TRIP_FIELDS
    swapped = [names[0].lower(), names[2], names[1], "", "miles", *names[5:], "more"]
    files = delivered(spark, [HEADER + "\r\n", ",".join(swapped) + "\n" + trip(), ",".join(f'"{n}"' for n in names[:19]), None, ""])
    got = [(r.file_id, r.position, r.found, r.difference) for r in deliveries.header_differences(files).orderBy("file_id", "position").collect()]
    assert got == [
        (2, 1, "vendorid", "case"), (2, 2, names[2], "moved"), (2, 3, names[1], "moved"),
        (2, 4, None, "missing"), (2, 5, "miles", "unknown"), (2, 21, "more", "extra"), (3, 20, None, "missing"),
    ]


def test_a_broken_file_is_logged_and_later_files_load(spark, data_root):
    from starflow.sources.tables import InputTables

    class Deliveries(InputTables):
        trip_files = delivered(spark, [None, HEADER + "\n" + trip() + "\n" + trip(), HEADER, HEADER + "\n" + trip() + "\n" + trip(total="12.5")])

    wh = new_warehouse(spark)
    entries = deliveries.backfill_files(wh, Deliveries(spark, str(data_root / "sf0.001")))
    assert [(e["file_id"], e["status"], e["rows_inserted"], e["rows_loaded"]) for e in entries] == [
        (1, "FAILED", 0, 0), (2, "SUCCESS", 1, 1), (3, "SUCCESS", 0, 1), (4, "SUCCESS", 1, 2),
    ]
    assert "never landed" in entries[0]["error_message"]
    assert wh.read("etl_load_events").where("status = 'RUNNING'").count() == 4
    twice = reports.double_counted_trips_of(wh.read("fact_trip")).collect()
    assert [(r.trips, r.total_revenue, r.excess_revenue, r.same_values) for r in twice] == [(2, Decimal("25.00"), Decimal("12.50"), True)]
