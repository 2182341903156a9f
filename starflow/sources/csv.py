"""Delimited-text sources: landed trip files and the zone lookup file.

Both are read with a declared schema and ``FAILFAST``, so a line with too few or
too many fields fails the read instead of being padded or cut silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow import schemas


def csv_raw_scan(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read trip files as landed trip lines: the file name and 20 untouched text fields.

    The header line is skipped, fields are read by position, standard CSV quoting
    applies and lines may end in LF or CRLF. Spark's CSV reader does not expose line
    positions, so ``line_number`` is NULL for lines read this way.
    """
    raw = (
        spark.read.schema(schemas.STAGE_TRIPS)
        .option("header", True)
        .option("escape", '"')
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .csv(path)
    )
    return raw.select(
        F.col("_metadata.file_name").alias("source_file"),
        F.lit(None).cast(T.LongType()).alias("line_number"),
        *schemas.RAW_TRIP_FIELDS,
    )


def csv_lookup_scan(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read a lookup file straight into typed columns; labels keep their spaces and case."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_trip_csv(df: DataFrame, path: str) -> None:
    """Write landed trip lines back out as one headed CSV folder (used for round trips).

    Spaces are kept, NULL is written as an empty field and empty text as a quoted empty
    field, so reading the folder back gives the same text.
    """
    (
        df.select(*schemas.RAW_TRIP_FIELDS)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
