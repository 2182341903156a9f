"""Batch queries over landed lines against their DuckDB statements, on the small and odd tables."""

from __future__ import annotations

import pytest
from conftest import duck_with_tables
from frames import frame_diff

from starflow.plans import batch

CASES = [
    ("trip_summary_from_raw", batch.trip_summary_from_raw, batch.TRIP_SUMMARY_FROM_RAW_SQL),
    ("cast_trip_fields", batch.cast_trip_fields, batch.CAST_TRIP_FIELDS_SQL),
    ("trip_business_keys", batch.trip_business_keys, batch.TRIP_BUSINESS_KEYS_SQL),
    ("trip_validity_flags", batch.trip_validity_flags, batch.TRIP_VALIDITY_FLAGS_SQL),
    ("rejected_trip_rows", batch.rejected_trip_rows, batch.REJECTED_TRIP_ROWS_SQL),
    ("dedup_trips_by_key", batch.dedup_trips_by_key, batch.DEDUP_TRIPS_BY_KEY_SQL),
    ("duplicate_trip_keys", batch.duplicate_trip_keys, batch.DUPLICATE_TRIP_KEYS_SQL),
    ("unresolved_dimension_trips", batch.unresolved_dimension_trips, batch.UNRESOLVED_DIMENSION_TRIPS_SQL),
    ("trips_with_zone_labels", batch.trips_with_zone_labels, batch.TRIPS_WITH_ZONE_LABELS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_defining_sql(spark, data_root, folder, name, job, sql):
    source = str(data_root / folder)
    got = job(spark, source).toPandas()
    expected = duck_with_tables(source).execute(sql).df()
    assert frame_diff(got, expected) is None, frame_diff(got, expected)


def test_rejected_and_clean_rows_cover_every_line(spark, data_root):
    source = str(data_root / "odd")
    raw = batch.InputTables(spark, source).trip_records.count()
    rejected = batch.rejected_trip_rows(spark, source).count()
    clean = batch.clean_batch(batch.InputTables(spark, source)).count()
    assert rejected + clean == raw


def test_flagship_totals_agree_with_fact(spark, data_root):
    source = str(data_root / "sf0.001")
    tables = batch.InputTables(spark, source)
    fact = batch.batch_fact(tables)
    summary = batch.trip_summary_from_raw(spark, source)
    trips = summary.agg({"total_trips": "sum"}).first()[0]
    assert trips == fact.count()
