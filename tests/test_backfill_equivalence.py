"""The one-pass backfill leaves exactly the warehouse and log of the file-by-file backfill."""

from __future__ import annotations

import pytest
from frames import frame_diff

from starflow.plans import audit, loads
from starflow.session import new_work_dir
from starflow.sources.tables import InputTables
from starflow.sources.warehouse import Warehouse

TABLES = ["fact_trip", "dim_datetime", "dim_location", "dim_payment_type", "dim_rate_code", "stage", "silver", "fact_trip_summary"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_pass_equals_file_by_file(spark, data_root, folder):
    tables = InputTables(spark, str(data_root / folder))
    one = Warehouse(spark, new_work_dir(spark, "one-pass"))
    seq = Warehouse(spark, new_work_dir(spark, "file-by-file"))
    a = loads.backfill_at_once(one, tables)
    b = loads.backfill(seq, tables)
    keep = ["load_id", "load_year", "load_month", "status", "rows_loaded", "rows_inserted", "source_file_name", "error_message"]
    assert [{k: e[k] for k in keep} for e in a] == [{k: e[k] for k in keep} for e in b]
    for t in TABLES:
        got = one.read(t, with_partition=True).toPandas()
        want = seq.read(t, with_partition=True).toPandas()
        assert frame_diff(got, want) is None, (t, frame_diff(got, want))
    cols = ["load_id", "status", "rows_loaded", "rows_inserted", "source_file_name", "error_message"]
    ea = audit.latest_state(one.read("etl_load_events")).select(*cols).toPandas()
    eb = audit.latest_state(seq.read("etl_load_events")).select(*cols).toPandas()
    assert frame_diff(ea, eb) is None

    # A second run adds nothing, and says so per file.
    again = loads.backfill_at_once(one, tables)
    assert all(e["rows_inserted"] == 0 for e in again)
    assert one.read("fact_trip").count() == seq.read("fact_trip").count()
