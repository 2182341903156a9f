"""Loads from delivered CSV trip files, each held as one row with its whole text.

A file is taken whole or not at all: one that never landed, has a line with too few or too many
fields, or a field wider than stage allows gives no lines, and its load is logged as failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow import schemas
from starflow.operators.cleaning import DEFAULT_YEAR
from starflow.plans.loads import (
    Delivery,
    LoadError,
    build_summary,
    load_lookups,
    load_month,
    load_together,
    new_warehouse,
    warehouse_lookups,
)
from starflow.session import new_work_dir
from starflow.sources.tables import InputTables
from starflow.sources.warehouse import Warehouse

FIELDS = len(schemas.RAW_TRIP_FIELDS)
FILE_ENTRY = T.StructType([T.StructField("file_id", T.LongType()), *schemas.LOAD_ENTRY.fields])
LINE_END = r"\r?\n"
# A field with the comma that ends it: quoted, with quotes inside doubled, or bare.
CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*),'


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line as text; empty ones are NULL, a backslash is ordinary text."""
    found = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(CSV_FIELD), F.lit(1))
    quoted = r'(?s)^"(.*)"$'

    def plain(field: Column) -> Column:
        inner = F.replace(F.regexp_extract(field, quoted, 1), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(field.rlike(quoted), inner).otherwise(field), F.lit(""))

    return F.transform(found, plain)


def split_lines(files: DataFrame) -> DataFrame:
    """Every data line of ``files`` with its number (the header is 1) and its array of ``fields``.

    Lines are dealt out by number before they are parsed, so one large file is not one task's work.
    """
    lines = files.select("file_id", "source_file", F.posexplode(F.split("content", LINE_END)).alias("at", "line"))
    lines = lines.where("at > 0 and line != ''").repartition("file_id", "at")
    return lines.select("file_id", "source_file", (F.col("at") + 1).cast("bigint").alias("line_number"), csv_fields(F.col("line")).alias("fields"))


def failed_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The files that can't be taken: file_id, source_file and the reason."""
    widest = F.array_max(F.transform("fields", lambda f: F.coalesce(F.length(f), F.lit(0))))
    per_file = lines.groupBy("file_id").agg(
        F.min(F.when(F.size("fields") != FIELDS, F.col("line_number"))).alias("ragged"), F.max(widest).alias("widest")
    )
    reason = (
        F.when(F.col("content").isNull(), "the file never landed")
        .when(F.col("ragged").isNotNull(), F.format_string(f"line %d has not {FIELDS} fields", "ragged"))
        .when(F.col("widest") > schemas.RAW_FIELD_WIDTH, F.format_string(f"a field has %d characters, more than {schemas.RAW_FIELD_WIDTH}", "widest"))
    )
    return files.join(per_file, "file_id", "left").select("file_id", "source_file", reason.alias("reason")).where("reason is not null")


def land_files(files: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Store the lines of ``files`` and the list of failed files below ``folder``; return both.

    The lines returned are those of whole files only, as untouched text columns.
    """
    spark = files.sparkSession
    split_lines(files).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    failed_files(files, lines).write.parquet(f"{folder}/failed_files")
    failed = spark.read.parquet(f"{folder}/failed_files")
    columns = [F.col("fields")[i].alias(name) for i, name in enumerate(schemas.RAW_TRIP_FIELDS)]
    whole = lines.join(failed, "file_id", "left_anti")
    return whole.select("file_id", "source_file", "line_number", *columns), failed


def land_csv_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line of every whole CSV file as untouched text; failed files are listed beside them with the reason."""
    return land_files(InputTables(spark, source_dir).trip_files, new_work_dir(spark, "landed-csv"))[0]


def check_csv_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header names that differ from the agreed columns, by file and position, and how they differ."""
    return header_differences(InputTables(spark, source_dir).trip_files)


def header_differences(files: DataFrame) -> DataFrame:
    """``check_csv_headers`` of ``files``. Files without any text give no row."""
    agreed = F.array(*[F.lit(c) for c in schemas.RAW_TRIP_FIELDS])
    headers = files.where("content != ''").select(
        "file_id", "source_file", csv_fields(F.split("content", LINE_END, 2)[0]).alias("names")
    )
    places = headers.withColumn("position", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(FIELDS), F.size("names")))))
    rows = places.select(
        "file_id", "source_file", "position", F.get(agreed, F.col("position") - 1).alias("expected"), F.get("names", F.col("position") - 1).alias("found")
    )
    difference = (
        F.when(F.col("found").isNull(), "missing")
        .when(F.col("expected").isNull(), "extra")
        .when(F.lower("found") == F.lower("expected"), "case")
        .when(F.lower("found").isin(*[c.lower() for c in schemas.RAW_TRIP_FIELDS]), "moved")
        .otherwise("unknown")
    )
    return rows.where(~F.col("expected").eqNullSafe(F.col("found"))).withColumn("difference", difference)


def load_file(wh: Warehouse, files: DataFrame, file_id: int, year: int = DEFAULT_YEAR, **options) -> dict:
    """One logged load of one of ``files``; ``options`` are those of ``load_month``."""
    file = files.where(F.col("file_id") == file_id)
    about = file.select("load_year", "load_month", "source_file").first()

    def lines() -> DataFrame:
        landed, failed = land_files(file, new_work_dir(wh.spark, "landed-csv"))
        fault = failed.first()
        if fault:
            raise LoadError(f"{fault['source_file']}: {fault['reason']}")
        return landed

    label = {"label_year": about["load_year"]} | options
    entry = load_month(wh, lines, None, year, about["load_month"], about["source_file"], **label)
    return entry | {"file_id": file_id}


def _entries(spark: SparkSession, entries: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(e[n] for n in FILE_ENTRY.fieldNames()) for e in entries], FILE_ENTRY)


def load_month_csv(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR, file_id: int | None = None) -> DataFrame:
    """Load one delivered CSV file (the first by default) into an empty warehouse; return its log entry."""
    tables, wh = InputTables(spark, source_dir), new_warehouse(spark)
    if file_id is None:
        file_id = tables.trip_files.agg(F.min("file_id")).first()[0]
    lookups = load_lookups(wh, tables)
    return _entries(spark, [] if file_id is None else [load_file(wh, tables.trip_files, file_id, year, lookups=lookups)])


def backfill_files(wh: Warehouse, tables: InputTables, year: int = DEFAULT_YEAR) -> list[dict]:
    """Load every CSV file of the year in order, one logged load each, done together; then rebuild the summary once."""
    lookups = load_lookups(wh, tables)
    files = tables.trip_files.where(F.col("load_year") == year)
    rows = files.select("load_month", "source_file", "file_id").orderBy("load_month", "source_file", "file_id").collect()
    order = [Delivery(year, r["load_month"], r["source_file"], str(r["file_id"])) for r in rows]

    def land() -> tuple[DataFrame, dict[str, str]]:
        landed, failed = land_files(files, new_work_dir(wh.spark, "landed-csv"))
        faults = {str(r["file_id"]): f"{r['source_file']}: {r['reason']}" for r in failed.collect()}
        return landed.withColumn("source_file", F.col("file_id").cast("string")), faults

    def alone(file: Delivery, load_id: int) -> dict:
        return load_file(wh, files, int(file.source_file), year, load_id=load_id)

    entries = load_together(wh, land, order, year, lambda: lookups or warehouse_lookups(wh), alone)
    build_summary(wh)
    return [entry | {"file_id": int(file.source_file)} for file, entry in zip(order, entries)]


def backfill_csv_folder(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Backfill an empty warehouse from a year's delivered CSV files; one log entry per file."""
    return _entries(spark, backfill_files(new_warehouse(spark), InputTables(spark, source_dir), year))
