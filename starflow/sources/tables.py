"""Input tables of the warehouse: landed trip lines, code lookups, the delivery manifest and
the event log of earlier loads, and trip files kept as CSV text, each one Parquet table in a source folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starflow import schemas

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "trip_records": schemas.TRIP_RECORDS,
    "zone_lookup": schemas.ZONE_LOOKUP,
    "payment_types": schemas.PAYMENT_TYPES,
    "rate_codes": schemas.RATE_CODES,
    "file_manifest": schemas.FILE_MANIFEST,
    "load_events": schemas.INPUT_LOAD_EVENTS,
    "trip_files": schemas.TRIP_FILES,
    "zone_files": schemas.ZONE_FILES,
}


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass
class InputTables:
    """The input tables of one source folder, read lazily."""

    spark: SparkSession
    source_dir: str

    def read(self, name: str) -> DataFrame:
        return read_input(self.spark, self.source_dir, name)

    @property
    def trip_records(self) -> DataFrame:
        return self.read("trip_records")

    @property
    def zone_lookup(self) -> DataFrame:
        return self.read("zone_lookup")

    @property
    def payment_types(self) -> DataFrame:
        return self.read("payment_types")

    @property
    def rate_codes(self) -> DataFrame:
        return self.read("rate_codes")

    @property
    def file_manifest(self) -> DataFrame:
        return self.read("file_manifest")

    @property
    def load_events(self) -> DataFrame:
        return self.read("load_events")

    @property
    def trip_files(self) -> DataFrame:
        return self.read("trip_files")

    @property
    def zone_files(self) -> DataFrame:
        return self.read("zone_files")
