"""Later editions of the zone list, each held as one row with the text of its CSV file.

An edition is taken whole or not at all, and only ever adds zones: a stored zone keeps its
labels. Rejected editions are listed with the reason, and the ones after them still load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow import schemas
from starflow.functions.parsing import try_int
from starflow.operators.dedup import keep_first_per_key
from starflow.plans.deliveries import split_lines
from starflow.plans.loads import load_zone_lookup, new_warehouse
from starflow.sources.tables import InputTables
from starflow.sources.warehouse import Warehouse

FIELDS = schemas.ZONE_LOOKUP.fieldNames()
LABEL_WIDTH = 100


def edition_lines(editions: DataFrame) -> DataFrame:
    """Every data line of ``editions``: edition_id, line_number, its ``fields`` and the zone id, if readable."""
    files = editions.select(F.col("edition_id").alias("file_id"), "source_file", "content")
    lines = split_lines(files).withColumnRenamed("file_id", "edition_id")
    return lines.withColumn("location_id", try_int(F.get("fields", F.lit(0))))


def rejected_editions(editions: DataFrame, lines: DataFrame) -> DataFrame:
    """The editions that can't be taken: edition_id, source_file and the first fault found."""
    fields = F.size("fields")
    widest = F.array_max(F.transform(F.slice("fields", 2, len(FIELDS)), lambda f: F.coalesce(F.length(f), F.lit(0))))
    faults = lines.groupBy("edition_id").agg(
        F.min(F.when(fields != len(FIELDS), F.col("line_number"))).alias("ragged"),
        F.min(F.when(F.col("location_id").isNull(), F.col("line_number"))).alias("unnumbered"),
        F.max(widest).alias("widest"),
    )
    repeated = lines.where("location_id is not null").groupBy("edition_id", "location_id").count().where("count > 1")
    repeated = repeated.groupBy("edition_id").agg(F.min("location_id").alias("repeated"))
    reason = (
        F.when(F.col("content").isNull(), "the file never landed")
        .when(F.col("ragged").isNotNull(), F.format_string(f"line %d has not {len(FIELDS)} fields", "ragged"))
        .when(F.col("unnumbered").isNotNull(), F.format_string("line %d has no whole number as its zone", "unnumbered"))
        .when(F.col("repeated").isNotNull(), F.format_string("zone %d occurs more than once", "repeated"))
        .when(F.col("widest") > LABEL_WIDTH, F.format_string(f"a label has %d characters, more than {LABEL_WIDTH}", "widest"))
    )
    checked = editions.join(faults, "edition_id", "left").join(repeated, "edition_id", "left")
    return checked.select("edition_id", "source_file", reason.alias("reason")).where("reason is not null")


def load_editions(wh: Warehouse, editions: DataFrame) -> None:
    """Add the zones that ``editions`` bring, each from the first good edition that has it.

    The outcome is that of loading the editions one after another. Faulty ones are recorded
    once; loading the same editions again changes nothing.
    """
    lines = edition_lines(editions)
    known = wh.read("failed_zone_editions").select("edition_id")
    wh.append("failed_zone_editions", rejected_editions(editions, lines).join(known, "edition_id", "left_anti"))
    labels = [F.col("fields")[i].alias(name) for i, name in enumerate(FIELDS) if i]
    good = lines.join(wh.read("failed_zone_editions").select("edition_id"), "edition_id", "left_anti")
    zones = keep_first_per_key(good.select("edition_id", "location_id", *labels), "location_id", ["edition_id"], carry=FIELDS[1:])
    wh.append("dim_location", zones.join(wh.read("dim_location").select("location_id"), "location_id", "left_anti"))


def load_zone_editions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored zones after all editions, each with the edition that added it (NULL for the first list)."""
    wh, tables = new_warehouse(spark), InputTables(spark, source_dir)
    load_zone_lookup(wh, tables.zone_lookup)
    load_editions(wh, tables.zone_files)
    return wh.read("dim_location", with_partition=True)
