"""Steps that bring the rows of equal trip keys together. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from starflow import schemas
from starflow.operators import dedup
from starflow.operators.lookups import Lookups
from starflow.plans import batch, checks, loads
from starflow.sources.tables import INPUT_SCHEMAS, InputTables


def trip_line(number, file="a.csv", **changed):
    values = dict.fromkeys(schemas.RAW_TRIP_FIELDS) | {
        "tpep_pickup_datetime": "2025-03-01 10:00:00", "tpep_dropoff_datetime": "2025-03-01 10:20:00",
        "trip_distance": "2.5", "total_amount": "20", "PULocationID": "1", "DOLocationID": "2", "VendorID": "1",
    }
    return {"source_file": file, "line_number": number} | values | changed


def landed(spark, folder, lines):
    """A source folder with the given trip lines; its other tables are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        rows = [tuple(line[f] for f in schema.fieldNames()) for line in lines] if name == "trip_records" else []
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_trips_are_sorted_once_to_drop_copies(spark, tmp_path, monkeypatch):
    source = landed(spark, tmp_path / "t", [trip_line(1, tip_amount="3"), trip_line(2, tip_amount="1"), trip_line(3, VendorID="2")])
    once = batch.dedup_trips_by_key(spark, source)
    assert plan(once).count("Sort [") == 1
    monkeypatch.setattr(dedup, "ROWS_PER_KEY", 1)
    thinned_out_first = batch.dedup_trips_by_key(spark, source)
    assert plan(thinned_out_first).count("Sort [") == 2
    assert sorted(once.collect()) == sorted(thinned_out_first.collect())
    assert once.count() == 2


def test_resent_lines_are_compared_by_hashes(spark, tmp_path):
    moved = {"extra": "1", "mta_tax": None}, {"extra": None, "mta_tax": "1"}
    lines = [trip_line(1), trip_line(1), trip_line(2, **moved[0]), trip_line(2, **moved[1]), trip_line(3)]
    found = checks.redelivered_lines(spark, landed(spark, tmp_path / "t", lines))
    assert {(r.line_number, r.copies, r.identical) for r in found.collect()} == {(1, 2, True), (2, 2, False)}
    assert "distinct" not in plan(found) and "keys=[source_file" in plan(found)
    assert "mta_tax" not in plan(found).split("Exchange")[0]


def test_only_repeated_keys_are_counted_as_text(spark, tmp_path):
    source = landed(spark, tmp_path / "t", [trip_line(1), trip_line(1, VendorID="2"), trip_line(2, "b.csv", extra="1"), trip_line(3, VendorID="3")])
    found = checks.check_unique_keys(spark, source)
    assert {(r.check_name, r.occurrences) for r in found.collect()} == {("trip_records.line", 2), ("silver.trip_key", 2)}
    assert "xxhash64" in plan(found)


def test_duplicate_keys_are_compared_by_hashes(spark, tmp_path):
    source = landed(spark, tmp_path / "t", [trip_line(1), trip_line(2, "b.csv", extra="1"), trip_line(3, VendorID="3")])
    repeated = batch.duplicate_trip_keys(spark, source)
    assert [(r.row_count, r.files, r.versions, r.first_file) for r in repeated.collect()] == [(2, 2, 2, "a.csv")]
    assert "xxhash64" in plan(repeated)


@pytest.mark.parametrize("hot_keys", [False, True])
def test_the_first_load_that_resolves_a_key_stores_it(spark, hot_keys):
    start = dt.datetime(2025, 3, 1, 10)
    base = {"pickup_datetime": start, "dropoff_datetime": start + dt.timedelta(minutes=9), "pickup_location_id": 1, "dropoff_location_id": 1, "rate_code_id": 1}
    # Key, load position, payment type (9 is unknown) and passengers.
    rows = [("a", 0, 9, 1), ("a", 0, 1, 2), ("a", 1, 1, 4), ("a", 1, 1, 3), ("b", 2, 1, 1), ("b", 2, 1, 1), ("c", 0, 1, 1), ("d", 0, 9, 1)]
    names = schemas.SILVER_TRIPS.fieldNames()
    made = [dict.fromkeys(names) | base | {"trip_key": k, "payment_type": pay, "passenger_count": n} for k, _, pay, n in rows]
    clean = spark.createDataFrame([(*[m[n] for n in names], r[1]) for m, r in zip(made, rows)], f"{ddl(schemas.SILVER_TRIPS)}, _seq int")
    lookups = Lookups(
        spark.createDataFrame([(1, "x", "x", "x")], schemas.ZONE_LOOKUP), spark.createDataFrame([(1, "x")], schemas.PAYMENT_TYPES),
        spark.createDataFrame([(1, "x")], schemas.RATE_CODES),
    ).bounded()
    first = loads.first_copies(clean, lookups, spark.createDataFrame([("c",)], "trip_key string"), hot_keys)
    assert plan(first).count("hashpartitioning(_bucket") == 1
    assert sorted((r.trip_key, r["_seq"], r.passenger_count) for r in first.collect()) == [("a", 1, 3), ("b", 2, 1)]


def test_new_trips_are_numbered_without_another_shuffle(spark, tmp_path, monkeypatch):
    staged = []

    def store(_wh, new, _first_id, _top):
        staged.append(new)
        return {0: new.count()}, {0: [202503]}

    monkeypatch.setattr(loads, "store_numbered", store)
    wh = loads.new_warehouse(spark)
    wh.overwrite("silver", batch.clean_batch(InputTables(spark, landed(spark, tmp_path / "t", [trip_line(1), trip_line(2)]))))
    lookups = loads.warehouse_lookups(wh, require_rows=False)
    assert loads.load_fact(wh, lookups).inserted == 0
    assert "_bucket" in staged[0].columns and plan(staged[0]).count("hashpartitioning(_bucket") == 1


def ddl(schema):
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
