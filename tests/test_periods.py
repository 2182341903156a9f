"""Subtotals and period estimates over small made-up tables, and what became of each file's trips."""

from __future__ import annotations

from decimal import Decimal

from starflow import schemas
from starflow.plans import periods


def test_subtotals_keep_missing_labels_apart_from_totals(spark):
    row = lambda month, pickup, trips, revenue: (2025, (month + 2) // 3, month, pickup, "B", "Card", trips, revenue, None, Decimal("1.50"))
    rows = [row(1, None, 2, Decimal("10.00")), row(1, "A", 3, None), row(4, "A", 5, Decimal("7.25"))]
    got = periods.subtotals(spark.createDataFrame(rows, schemas.TRIP_SUMMARY)).collect()
    keys = [tuple(r)[:10] for r in got]
    assert len(keys) == len(set(keys))
    find = lambda level, *by: {tuple(r)[4:8] + (r.total_trips, r.total_revenue, r.total_tip) for r in got if tuple(r)[:4] == (level, *by)}
    assert find("all", False, False, False) == {(None, None, None, None, 10, Decimal("17.25"), None)}
    assert find("all", True, False, False) == {(None, None, None, None, 2, Decimal("10.00"), None), (None, None, None, "A", 8, Decimal("7.25"), None)}
    assert find("quarter", False, False, False) == {(2025, 1, None, None, 5, Decimal("10.00"), None), (2025, 2, None, None, 5, Decimal("7.25"), None)}
    for level in {k[:4] for k in keys}:
        assert sum(r.total_trips for r in got if tuple(r)[:4] == level) == 10
    assert len({k[:4] for k in keys}) == 32
    assert periods.subtotals(spark.createDataFrame([], schemas.TRIP_SUMMARY)).isEmpty()
