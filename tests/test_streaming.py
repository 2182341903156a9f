"""Streaming ingestion: results equal the batch jobs, and a stop and restart loses and repeats nothing."""

from __future__ import annotations

from conftest import duck_with_tables
from frames import frame_diff
from pyspark.sql import functions as F

from starflow.operators.lookups import Lookups
from starflow.plans import batch
from starflow.schemas import RAW_TRIP_FIELDS
from starflow.session import new_work_dir
from starflow.sources.tables import InputTables
from starflow.streaming.trips import TripStream, batch_size, land_trip_lines


def test_stream_with_restart_matches_batch(spark, data_root):
    source = str(data_root / "sf0.001")
    tables = InputTables(spark, source)
    files = sorted(r[0] for r in tables.trip_records.select("source_file").distinct().collect())
    root = new_work_dir(spark, "stream-test")
    landing = f"{root}/landing"
    lookups = batch.lookups_from_inputs(tables)

    # Files land in two waves, in reverse name order; the stream stops between them.
    first, second = files[len(files) // 2 :], files[: len(files) // 2]
    land_trip_lines(tables.trip_records.where(F.col("source_file").isin(*first)), landing)
    TripStream(spark, landing, f"{root}/state", lookups, max_files_per_trigger=3).run_until_caught_up()
    land_trip_lines(tables.trip_records.where(F.col("source_file").isin(*second)), landing, mode="append")
    stream = TripStream(spark, landing, f"{root}/state", lookups, max_files_per_trigger=2)
    stream.run_until_caught_up()

    con = duck_with_tables(source)
    got = stream.summary().toPandas()
    assert frame_diff(got, con.execute(batch.TRIP_SUMMARY_FROM_RAW_SQL).df()) is None
    quarantined = stream.quarantine().toPandas()
    assert frame_diff(quarantined, con.execute(batch.REJECTED_TRIP_ROWS_SQL).df()) is None
    fact = stream.fact()
    expected_fact = batch.batch_fact(tables).select(*fact.columns)
    assert frame_diff(fact.toPandas(), expected_fact.toPandas()) is None
    progress = {r["source_file"]: r for r in stream.progress().collect()}
    raw = {r[0]: r[1] for r in tables.trip_records.groupBy("source_file").count().collect()}
    assert {k: v["received_rows"] for k, v in progress.items()} == raw


def test_replayed_batch_rewrites_the_same_rows(spark, data_root):
    source = str(data_root / "sf0.001")
    tables = InputTables(spark, source)
    root = new_work_dir(spark, "stream-replay")
    stream = TripStream(spark, f"{root}/landing", f"{root}/state", batch.lookups_from_inputs(tables))
    lines = tables.trip_records
    stream.process_batch(lines, 0)
    before = stream.summary().toPandas()
    stream.process_batch(lines, 0)  # the same batch again, as after a crash before its commit
    assert frame_diff(stream.summary().toPandas(), before) is None
    assert stream.quarantine().count() == batch.rejected_rows(lines).count()


def test_a_long_backlog_takes_few_batches(spark):
    # 40 source files and one of 2.5 million line numbers, made up for this test.
    lines = spark.range(40).selectExpr("concat('trips_', id, '.csv') as source_file", "2L as line_number")
    lines = lines.union(spark.range(3).selectExpr("'large.csv'", "id * 1000000 + 2"))
    landing = f"{new_work_dir(spark, 'stream-backlog')}/landing"
    land_trip_lines(lines, landing)
    files = len(spark.read.parquet(landing).inputFiles())
    assert 41 <= files <= 43
    assert batch_size(spark, landing, 4) == -(-files // 4)
    assert batch_size(spark, landing, 50) == 50


def test_a_batch_is_stored_in_few_files_and_keeps_what_it_replaces(spark):
    # 500 trips sent twice, made up for this test; the second file has lower tips, so its copies win.
    trip = {
        "VendorID": "1", "tpep_pickup_datetime": "2025-03-01 10:00:00", "tpep_dropoff_datetime": "2025-03-01 10:20:00",
        "PULocationID": "1", "DOLocationID": "1", "payment_type": "1", "RatecodeID": "1", "total_amount": "9.50",
    }

    def landed(file: str, tip: str):
        lines = spark.range(500).select(F.lit(file).alias("source_file"), F.col("id").alias("line_number"))
        fields = {c: F.lit(trip.get(c)).cast("string") for c in RAW_TRIP_FIELDS}
        return lines.select("*", *[v.alias(c) for c, v in fields.items()]).withColumns(
            {"trip_distance": F.col("line_number").cast("string"), "tip_amount": F.lit(tip)}
        )

    root = new_work_dir(spark, "stream-files")
    zones = spark.createDataFrame([(1, "A", "a", "x")], "location_id int, borough string, zone string, service_zone string")
    pays = spark.createDataFrame([(1, "Cash")], "payment_type_id int, payment_type_name string")
    rates = spark.createDataFrame([(1, "Standard")], "rate_code_id int, rate_code_name string")
    stream = TripStream(spark, f"{root}/landing", f"{root}/state", Lookups(zones, pays, rates))
    for file, tip in (("first.csv", "2.00"), ("second.csv", "1.00")):
        land_trip_lines(landed(file, tip), stream.landing_dir, mode="append")
        stream.run_until_caught_up()
    assert len(spark.read.parquet(stream.path("versions")).inputFiles()) == 2
    assert [(r["total_trips"], r["total_tip"]) for r in stream.summary().collect()] == [(500, 500)]
    assert {(r["received_rows"], r["valid_rows"]) for r in stream.progress().collect()} == {(500, 500)}
