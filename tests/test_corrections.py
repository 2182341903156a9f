"""Zone editions, withdrawn files and recovered trips, worked out by hand.

All files, trips and zones here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from starflow import schemas
from starflow.plans import loads, zones
from starflow.session import new_work_dir
from starflow.sources.warehouse import Warehouse

HEADER = "LocationID,Borough,Zone,service_zone\n"


def test_editions_add_zones_once_and_faulty_ones_add_nothing(spark):
    wh = Warehouse(spark, new_work_dir(spark, "editions"))
    wh.init()
    loads.load_zone_lookup(wh, spark.createDataFrame([(1, "Old", "Mill", None)], schemas.ZONE_LOOKUP))
    texts = {
        1: HEADER + '1,New,Label,x\r\n2," East ","A ""b"", c",\r\n',
        2: HEADER + "3,a,b,c\n3,a,b,c\n",
        3: HEADER + "4,a,b\n",
        4: HEADER + "5,a,b,c\n,a,b,c\n",
        5: HEADER + "6,a," + "z" * 101 + ",c\n",
        6: None,
        7: "",
        8: HEADER + "2,Later,Label,x\n7,a," + "z" * 100 + ",c",
    }
    editions = spark.createDataFrame([(i, f"zones_{i}.csv", t) for i, t in texts.items()], schemas.ZONE_FILES)
    for _ in range(2):
        zones.load_editions(wh, editions)
        got = sorted(map(tuple, wh.read("dim_location", with_partition=True).collect()))
        assert got == [(1, "Old", "Mill", None, None), (2, " East ", 'A "b", c', None, 1), (7, "a", "z" * 100, "c", 8)]
        faults = {r.edition_id: r.reason for r in wh.read("failed_zone_editions").collect()}
        assert sorted(faults) == [2, 3, 4, 5, 6] and wh.read("failed_zone_editions").count() == 5
    assert faults[2] == "zone 3 occurs more than once" and faults[4] == "line 3 has no whole number as its zone"


def trip(file: str, day: str, tip: str = "1.00", pay: str = "1", zone: str = "1", rate: str = "1.0") -> tuple:
    line = {
        "VendorID": "1", "tpep_pickup_datetime": f"{day} 10:00:00", "tpep_dropoff_datetime": f"{day} 10:09:00",
        "trip_distance": "2.50", "RatecodeID": rate, "PULocationID": zone, "DOLocationID": "2", "payment_type": pay,
        "tip_amount": tip, "total_amount": "9.00",
    }
    return (file, None, *[line.get(c) for c in schemas.RAW_TRIP_FIELDS])


def made_up_tables(spark) -> SimpleNamespace:
    """Three files. February's and March's repeat trips of January's with other tips; some codes are unknown."""
    lines = [
        trip("jan", "2025-01-05"), trip("jan", "2025-01-06"), trip("jan", "2025-01-07", pay="0"), trip("jan", "2025-02-01"),
        trip("feb", "2025-01-05", tip="2.00", pay="9"), trip("feb", "2025-01-07", tip="5.00"), trip("feb", "2025-02-02", zone="77", rate=""),
        trip("mar", "2025-01-05", tip="3.00"), trip("mar", "2025-02-02", zone="77", tip="4.00"), trip("mar", "2025-03-01"),
    ]
    arrived = dt.datetime(2025, 4, 1)
    manifest = [(i, f, 2025, i, f, arrived, sum(t[0] == f for t in lines)) for i, f in enumerate(("jan", "feb", "mar"), 1)]
    return SimpleNamespace(
        trip_records=spark.createDataFrame(lines, schemas.TRIP_RECORDS).repartition(3),
        file_manifest=spark.createDataFrame(manifest, schemas.FILE_MANIFEST),
        zone_lookup=spark.createDataFrame([(1, "A", "a", "s"), (2, "B", "b", "s")], schemas.ZONE_LOOKUP),
        payment_types=spark.createDataFrame([(1, "Card")], schemas.PAYMENT_TYPES),
        rate_codes=spark.createDataFrame([(1, "Standard")], schemas.RATE_CODES),
    )


def stored(wh: Warehouse) -> dict:
    """Day, tip and codes of each trip by its id."""
    rows = wh.read("fact_trip").collect()
    assert len({r.trip_key for r in rows}) == len({r.trip_id for r in rows}) == len(rows)
    return {
        r.trip_id: (r.pickup_datetime_id // 10_000 % 10_000, int(r.tip_amount), r.pickup_location_id, r.payment_type_id, r.rate_code_id)
        for r in rows
    }


def check_summary(wh: Warehouse) -> None:
    kept = sorted(map(str, wh.read("fact_trip_summary").collect()))
    assert kept == sorted(map(str, loads.build_summary(wh).collect()))
