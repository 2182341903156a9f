"""Data-quality jobs find seeded violations in small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from starflow import schemas
from starflow.plans import audit, checks
from starflow.session import new_work_dir

LINE = "1,2025-01-04 10:00:30,2025-01-04 10:15:10,1.0,2.50,1.0,N,1,3,1,12.00,0,0.5,3.00,0,1,16.50,0,0,0"


@pytest.fixture(scope="module")
def seeded(spark):
    """A source folder whose tables each carry one violation (all rows made up for the test)."""
    folder = new_work_dir(spark, "seeded")
    fields = LINE.split(",")
    wide = list(fields)
    wide[6] = "Y" * 51
    trips = [
        ("f1.csv", 2, *fields),
        ("f1.csv", 2, *fields),  # the same line landed twice
        ("f1.csv", 3, *wide),
    ]
    at = dt.datetime(2025, 2, 1, 10, 0, 0)
    tables = {
        "trip_records": (trips, schemas.TRIP_RECORDS),
        "zone_lookup": ([(1, "North", "N1", "Core"), (1, "north ", "N1b", None), (2, "NORTH", "x" * 101, "Core")], schemas.ZONE_LOOKUP),
        "payment_types": ([(1, "Card"), (2, "Cash")], schemas.PAYMENT_TYPES),
        "rate_codes": ([(1, "Standard")], schemas.RATE_CODES),
        "file_manifest": ([(1, "f1.csv", 2025, 1, "f1.csv", at, 2)], schemas.FILE_MANIFEST),
        "load_events": (
            [
                (1, 7, 1, 2025, 1, "RUNNING", 0, at, "f1.csv", None),
                (2, 7, 2, 2025, 1, "Success", 3, at + dt.timedelta(seconds=90), "f1.csv", None),
                (2, 8, 1, 2025, 1, "RUNNING", 0, at + dt.timedelta(hours=1), "f1.csv", None),
            ],
            schemas.INPUT_LOAD_EVENTS,
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_unique_keys(spark, seeded):
    found = {(r["check_name"], r["key_value"], r["occurrences"]) for r in checks.check_unique_keys(spark, seeded).collect()}
    assert ("zone_lookup.location_id", "1", 2) in found
    assert ("load_events.event_id", "2", 2) in found
    assert ("trip_records.line", "f1.csv:2", 2) in found
    assert ("silver.trip_key", "2025-01-04 10:00:30|2025-01-04 10:15:10|1|3|1|2.50|16.50", 3) in found


def test_field_widths(spark, seeded):
    found = {(r["table_name"], r["column_name"], r["row_ref"], r["length"]) for r in checks.check_field_widths(spark, seeded).collect()}
    assert found == {("trip_records", "store_and_fwd_flag", "f1.csv:3", 51), ("zone_lookup", "zone", "2", 101)}


def test_status_domain(spark, seeded):
    rows = [tuple(r) for r in audit.check_load_status_domain(spark, seeded).collect()]
    assert rows == [(2, 7, "Success")]


def test_zone_labels(spark, seeded):
    found = {(r["location_id"], r["column_name"], r["issue"]) for r in checks.check_zone_lookup_labels(spark, seeded).collect()}
    assert (1, "service_zone", "missing") in found
    assert (1, "borough", "padded") in found
    assert {(1, "borough", "case_variant"), (2, "borough", "case_variant")} <= found


def test_redelivered_lines_and_manifest(spark, seeded):
    red = [tuple(r) for r in checks.redelivered_lines(spark, seeded).collect()]
    assert red == [("f1.csv", 2, 2, True)]
    man = {r["source_file"]: r["state"] for r in checks.manifest_reconciliation(spark, seeded).collect()}
    assert man == {"f1.csv": "complete"}


def test_attempt_summary_counts_crashes(spark, seeded):
    row = audit.load_attempt_summary(spark, seeded).first()
    assert (row["attempts"], row["succeeded"], row["crashed"], row["last_outcome"], row["busy_seconds"]) == (2, 1, 1, "CRASHED", 90)
