"""Jobs over many files load them together: what they write does not grow with the number of files."""

from __future__ import annotations

import pytest

from starflow.plans import deliveries, loads
from starflow.sources.warehouse import Warehouse


@pytest.fixture
def fact_appends(monkeypatch) -> list[str]:
    """The appends to the fact made during a test."""
    made, append = [], Warehouse.append

    def counted(self, table, df):
        if table == "fact_trip":
            made.append(table)
        append(self, table, df)

    monkeypatch.setattr(Warehouse, "append", counted)
    return made


@pytest.mark.parametrize(
    "job", [loads.load_month_each_file, loads.run_warehouse_script, deliveries.backfill_csv_folder]
)
def test_files_are_stored_in_one_step(spark, data_root, fact_appends, job):
    assert job(spark, str(data_root / "sf0.001")).count() > 1
    assert len(fact_appends) == 1
