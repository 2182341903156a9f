"""Forecasts of zone demand on a made-up fact."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from starflow.plans.demand import forecast_trips

FACT = "pickup_location_id int, pickup_datetime_id long"
START = date(2025, 3, 31)


def made_up_trips() -> list[tuple[int, int]]:
    """Ten weeks in which zone 1 is busier than zone 2 and evenings are busier than nights; a few days are lost."""
    rng, rows = random.Random(5), []
    for n in range(-63, 7):
        day = START + timedelta(n)
        for _ in range(0 if -28 <= n < -24 else 60):
            hour = rng.choice([*range(24), *range(16, 22), *range(16, 22)])
            rows.append((rng.choice([1, 1, 1, 2]), int(f"{day:%Y%m%d}{hour:02}{rng.randrange(60):02}")))
    return rows


def test_a_forecast_beats_the_plain_average_and_knows_no_later_trip(spark):
    rows = made_up_trips()
    zones = spark.createDataFrame([(1,), (2,), (3,)], "location_id int")
    got = forecast_trips(spark.createDataFrame(rows, FACT), zones, START).collect()
    first = datetime(START.year, START.month, START.day)
    assert sorted((r.location_id, r.hour_start) for r in got) == [(z, first + timedelta(hours=h)) for z in (1, 2, 3) for h in range(168)]
    began = int(f"{START:%Y%m%d}0000")
    assert sum(r.actual_trips for r in got) == sum(t >= began for _, t in rows) == 420
    since = int(f"{START - timedelta(28):%Y%m%d}0000")

    def plain(zone, hour):
        return sum(z == zone and since <= t < began and t // 100 % 100 == hour for z, t in rows) / 28

    error = sum((r.forecast_trips - r.actual_trips) ** 2 for r in got)
    assert error < sum((plain(r.location_id, r.hour_start.hour) - r.actual_trips) ** 2 for r in got)
    assert all(r.forecast_trips >= 0 and (r.location_id < 3 or r.forecast_trips == 0) for r in got)
    # Lost days do not lower what is expected of a day.
    assert 54 < sum(r.forecast_trips for r in got) / 7 < 66

    earlier = spark.createDataFrame([r for r in rows if r[1] < began], FACT)
    again = {(r.location_id, r.hour_start): r.forecast_trips for r in forecast_trips(earlier, zones, START).collect()}
    assert all(abs(again[r.location_id, r.hour_start] - r.forecast_trips) < 1e-9 for r in got)


def test_without_trips_none_are_expected(spark):
    zones = spark.createDataFrame([(7,)], "location_id int")
    got = forecast_trips(spark.createDataFrame([], FACT), zones, START).collect()
    assert len(got) == 168 and {(r.actual_trips, r.forecast_trips) for r in got} == {(0, 0.0)}
