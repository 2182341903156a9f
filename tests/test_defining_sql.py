"""Warehouse, log, check and report jobs against the DuckDB statements that define them."""

from __future__ import annotations

import pytest
from conftest import duck_with_tables

from starflow.plans import approx, loads, reports


def test_fact_ids_run_from_one_without_gaps(spark, data_root):
    ids = loads.assign_trip_ids(spark, str(data_root / "sf0.001")).toPandas()
    assert sorted(ids.trip_id) == list(range(1, len(ids) + 1))
    blocks = ids.groupby("source_file").trip_id.agg(["min", "max", "count"]).sort_values("min")
    assert (blocks["max"] - blocks["min"] + 1 == blocks["count"]).all()


def test_second_backfill_adds_nothing(spark, data_root):
    from starflow.sources.tables import InputTables

    wh = loads.full_warehouse(spark, str(data_root / "sf0.001"))
    before = wh.read("fact_trip").count()
    again = loads.backfill(wh, InputTables(spark, str(data_root / "sf0.001")))
    assert all(e["rows_inserted"] == 0 for e in again if e["status"] == "SUCCESS")
    assert wh.read("fact_trip").count() == before


def test_approximations_hold_their_bounds(spark, data_root):
    source = str(data_root / "sf0.001")
    est = approx.approx_distinct_trip_keys(spark, source).toPandas()
    from starflow.plans.batch import CLEAN_TRIP_ROWS_SQL

    exact = duck_with_tables(source).execute(
        f"SELECT year(pickup_datetime) AS year, month(pickup_datetime) AS month, count(*) AS n, count(DISTINCT trip_key) AS k "
        f"FROM ({CLEAN_TRIP_ROWS_SQL}) c GROUP BY 1, 2"
    ).df()
    merged = est.merge(exact, on=["year", "month"])
    assert len(merged) == len(exact) == len(est)
    assert (merged.row_count == merged.n).all()
    assert ((merged.approx_keys - merged.k).abs() <= 0.05 * merged.k).all()

    q = reports.approx_fare_quantiles(spark, source).toPandas()
    fares = reports.fact_trip_enriched(spark, source).toPandas()
    for _, row in q.iterrows():
        sub = fares[fares.pickup_borough.eq(row.pickup_borough) if row.pickup_borough is not None else fares.pickup_borough.isna()]
        vals = sorted(float(v) for v in sub.fare_amount.dropna())
        n = len(vals)
        assert row.trips == len(sub)
        for qq, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            if n == 0:
                assert got is None
                continue
            lo = sum(1 for v in vals if v < float(got))
            hi = sum(1 for v in vals if v <= float(got))
            assert lo - 0.01 * n <= qq * n <= hi + 0.01 * n + 1


def test_dashboard_findings_agree_with_the_reports(spark, data_root):
    source = str(data_root / "sf0.001")
    findings = {(r["finding"], r["subject"]): r for r in reports.dashboard_findings(spark, source).collect()}
    activity = reports.borough_activity(spark, source).toPandas()
    for role in ("pickup", "dropoff"):
        top = activity[activity.role == role].sort_values(["trips", "borough"], ascending=[False, True]).iloc[0]
        row = findings[(f"dominant_{role}_borough", top.borough)]
        assert abs(row["value"] - top.share) < 1e-12 and row["detail"]
    mix = reports.payment_mix(spark, source).toPandas().sort_values("trips", ascending=False).iloc[0]
    assert ("main_payment_type", mix.payment_type) in findings
    boroughs = set(reports.borough_distance_and_tips(spark, source).toPandas().pickup_borough)
    assert {s for f, s in findings if f == "tip_share"} == boroughs
