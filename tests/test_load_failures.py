"""Loads under failure, changed sources, clock changes and hand-written CSV files.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starflow import schemas
from starflow.functions.calendar import wall_seconds_between
from starflow.functions.parsing import try_int
from starflow.plans import audit, loads, reports
from starflow.session import files_state, new_work_dir
from starflow.sources import csv_lookup_scan
from starflow.sources.tables import InputTables
from starflow.sources.warehouse import Warehouse


def test_backfill_logs_attempts_before_it_works_and_isolates_an_error(spark, data_root, monkeypatch):
    tables = InputTables(spark, str(data_root / "sf0.001"))
    wh = Warehouse(spark, new_work_dir(spark, "isolated"))
    bad = sorted(f for _, f in loads.load_order(tables.file_manifest, 2025))[0]
    seen = []

    def broken_pass(*_args):
        seen.append(wh.read("etl_load_events").where("status = 'RUNNING'").count())
        raise RuntimeError("made-up failure of the shared pass")

    stage = loads.stage_lines

    def broken_stage(wh_, lines, label):
        if label == bad:
            raise RuntimeError("made-up failure of one file")
        return stage(wh_, lines, label)

    monkeypatch.setattr(loads, "_store_first_copies", broken_pass)
    monkeypatch.setattr(loads, "stage_lines", broken_stage)
    monkeypatch.setattr(loads, "load_order", lambda m, y, months=None, f=loads.load_order: f(m, y, months)[:3])
    entries = loads.backfill_at_once(wh, tables)
    assert seen == [3]
    failed = {e["source_file_name"]: e["error_message"] for e in entries if e["status"] == "FAILED"}
    assert failed == {bad: "made-up failure of one file"}
    # The shared attempts failed; each file was then loaded by an attempt of its own.
    assert [e["load_id"] for e in entries] == [4, 5, 6]
    log = {r.load_id: r for r in audit.latest_state(wh.read("etl_load_events")).collect()}
    assert [log[i].status for i in (1, 2, 3)] == ["FAILED"] * 3
    stored = trips_per_load(wh)
    assert sum(stored.values()) > 0
    assert {e["load_id"]: e["rows_inserted"] for e in entries if e["rows_inserted"]} == stored


def trips_per_load(wh):
    return {r.load_id: r["count"] for r in wh.read("fact_trip", with_partition=True).groupBy("load_id").count().collect()}


def test_trips_stored_before_the_shared_load_fails_are_not_seen(spark, data_root, monkeypatch):
    tables = InputTables(spark, str(data_root / "sf0.001"))
    wh = Warehouse(spark, new_work_dir(spark, "half-shared"))
    monkeypatch.setattr(loads, "load_order", lambda m, y, months=None, f=loads.load_order: f(m, y, months)[:2])

    def broken_calendar(*_args):
        raise RuntimeError("made-up failure of the calendar")

    monkeypatch.setattr(loads, "load_calendar_from", broken_calendar)
    entries = loads.backfill_at_once(wh, tables)
    assert [e["status"] for e in entries] == ["SUCCESS"] * 2
    assert {e["load_id"]: e["rows_inserted"] for e in entries} == trips_per_load(wh)
    fact = wh.read("fact_trip")
    assert fact.count() == fact.select("trip_key").distinct().count() == entries[-1]["rows_loaded"]


@pytest.mark.parametrize("step", ["load_fact", "load_calendar", "log"])
def test_an_error_after_any_step_leaves_no_trip_or_minute(spark, data_root, monkeypatch, step):
    tables = InputTables(spark, str(data_root / "sf0.001"))
    wh = Warehouse(spark, new_work_dir(spark, "all-or-nothing"))
    wh.init()
    lookups = loads.load_lookups(wh, tables)
    month, name = loads.load_order(tables.file_manifest, 2025)[0]
    load = lambda: loads.load_month(wh, tables.trip_records, tables.file_manifest, 2025, month, name, lookups=lookups)
    module, attribute = (audit, "append_event") if step == "log" else (loads, step)
    real = getattr(module, attribute)

    def breaks_afterwards(*args):
        if step != "log" or args[5] == "SUCCESS":
            if step != "log":
                real(*args)
            raise RuntimeError("made-up failure")
        return real(*args)

    with monkeypatch.context() as patch:
        patch.setattr(module, attribute, breaks_afterwards)
        if step == "log":
            with pytest.raises(RuntimeError):
                load()
        else:
            assert load()["status"] == "FAILED"
    # Neither this session's warehouse nor one opened later sees anything of the load.
    for seen in (wh, Warehouse(spark, wh.root)):
        assert seen.read("fact_trip").isEmpty() and seen.read("dim_datetime").isEmpty()
    entry = load()
    assert entry["status"] == "SUCCESS" and trips_per_load(wh) == {2: entry["rows_inserted"]}
    assert not wh.read("dim_datetime").isEmpty()


def test_an_empty_lookup_fails_each_load_in_the_log(spark, data_root):
    tables = InputTables(spark, str(data_root / "sf0.001"))
    wh = Warehouse(spark, new_work_dir(spark, "no-zones"))
    wh.init()
    month, name = loads.load_order(tables.file_manifest, 2025)[0]
    entry = loads.load_month(wh, tables.trip_records, tables.file_manifest, 2025, month, name)
    assert entry["status"] == "FAILED" and entry["error_message"]
    assert wh.read("dim_datetime").count() == wh.read("fact_trip").count() == 0


def test_a_new_file_changes_the_state_of_a_source(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "t"))
    before = files_state(spark, str(tmp_path))
    assert before == files_state(spark, str(tmp_path))
    spark.range(2).write.mode("append").parquet(str(tmp_path / "t"))
    assert before != files_state(spark, str(tmp_path))


def test_durations_ignore_clock_changes(spark):
    row = spark.sql("select timestamp_ntz'2025-03-09 02:50:00' a, timestamp_ntz'2025-03-09 03:05:00' b, timestamp_ntz'2025-03-10 01:00:00' c")
    got = row.select(wall_seconds_between(F.col("a"), F.col("b")), wall_seconds_between(F.col("b"), F.col("c"))).first()
    assert tuple(got) == (15 * 60, (21 * 60 + 55) * 60)


def test_standard_quoting_of_hand_written_csv(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text('id,borough,zone,service\r\n1,"Upper, East","The ""Old"" Mill","ends in \\"\r\n2,,Quay,x\r\n', newline="")
    rows = [tuple(r) for r in csv_lookup_scan(spark, str(path), schemas.ZONE_LOOKUP).collect()]
    assert rows == [(1, "Upper, East", 'The "Old" Mill', "ends in \\"), (2, None, "Quay", "x")]


def test_a_number_with_a_line_end_is_unreadable(spark):
    rows = spark.createDataFrame([("1\n",), ("\t1",), (" 1 ",)], "v string").select(try_int("v")).collect()
    assert [r[0] for r in rows] == [None, None, 1]


def test_calendar_gaps_by_hand(spark):
    fact = spark.createDataFrame([(202501312358,), (202503010001,)], "pickup_datetime_id long")
    calendar = spark.createDataFrame([(202501312358,), (202502010000,), (202503010001,), (202503010002,)], "datetime_id long")
    got = sorted(tuple(r) for r in reports.calendar_gaps_of(fact, calendar).collect())
    assert got == [(2025, 1, 2, 1, 1), (2025, 2, 28 * 1440, 1, 28 * 1440 - 1), (2025, 3, 2, 1, 1)]
    assert reports.calendar_gaps_of(fact.limit(0), calendar).count() == 0
