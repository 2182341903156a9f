"""Loading landed trip files into the warehouse, file by file, and rebuilding the summary.

A monthly load stages one file, cleans it into silver, adds its unseen minutes to
the calendar, appends its new trips to the fact and logs the attempt. Loads only
ever insert what is absent, so repeating one adds nothing, and every step reads
only the months present in its batch:

* calendar and fact are partitioned by month, and the anti-joins that skip stored
  minutes and stored trips scan only the partitions of the batch's months;
* a trip key contains the raw pickup text, so equal keys always share a pickup month;
* new trips are staged, counted and numbered before they are appended, so the rows
  written are exactly the rows counted, and a retry recomputes the same ones.

Checks that make a load fail (an empty lookup, a file that did not land while the
manifest declares lines, a field too wide for stage) all run before anything is
written to the calendar or the fact. What a load writes there is seen only once it is
logged as a success, so an error or a stop at any later step leaves no trip or minute either.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starflow import schemas
from starflow.functions import minute_floor, minute_key, minute_key_month
from starflow.operators.cleaning import DEFAULT_YEAR, clean_trips as clean_rows
from starflow.operators.dedup import ROWS_PER_KEY, keep_first_per_key
from starflow.operators.lookups import Lookups, any_code_problem, code_problems
from starflow.operators.modeling import (
    ID_BUCKETS,
    calendar_rows,
    fact_rows,
    summarize_fact,
    trip_minutes,
)
from starflow.plans import audit
from starflow.plans.batch import CLEAN_TRIP_ROWS_SQL
from starflow.session import broadcast_if_bounded, delete_own_path, new_work_dir
from starflow.sources.tables import InputTables
from starflow.sources.warehouse import FACT_PARTITION, MONTH_PARTITION, Warehouse


# Loads of up to this many trips write one fact file per month.
ROWS_PER_FILE = 2_000_000
# The load position of trips stored before.
BEFORE_ALL = -1


class LoadError(RuntimeError):
    """A load that must not write: its message goes to the load log."""


@dataclass
class FactLoadResult:
    inserted: int
    fact_rows: int
    months: list[int]
    gained_months: list[int]


# ---------------------------------------------------------------------------------------------
# Steps
# ---------------------------------------------------------------------------------------------


def file_lines(landing: DataFrame, source_files: list[str] | None) -> DataFrame:
    """Landed lines of the given files (all lines when ``source_files`` is None)."""
    if source_files is None:
        return landing
    if not source_files:
        return landing.where(F.lit(False))
    return landing.where(F.col("source_file").isin(*source_files))


def widest_field(lines: DataFrame) -> DataFrame:
    """One row: the line count and the length of the longest of the 20 meter fields."""
    longest = F.greatest(*[F.coalesce(F.length(c), F.lit(0)) for c in schemas.RAW_TRIP_FIELDS])
    return lines.agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.max(longest), F.lit(0)).alias("widest"))


def stage_lines(wh: Warehouse, lines: DataFrame, label: str) -> int:
    """Replace stage with the 20 untouched text fields of ``lines``; return the line count.

    A field longer than stage's width fails the step and leaves stage empty.
    """
    stats = widest_field(lines).first()
    if stats["widest"] > schemas.RAW_FIELD_WIDTH:
        wh.overwrite("stage", wh.spark.createDataFrame([], schemas.STAGE_TRIPS))
        raise LoadError(
            f"stage load of {label} aborted: a field is {stats['widest']} characters long, "
            f"more than the {schemas.RAW_FIELD_WIDTH} stage allows"
        )
    wh.overwrite("stage", lines.select(*schemas.RAW_TRIP_FIELDS))
    return int(stats["lines"])


def clean_stage(wh: Warehouse, year: int = DEFAULT_YEAR) -> None:
    """Replace silver with stage's valid rows, typed and keyed."""
    wh.overwrite("silver", clean_rows(wh.read("stage"), year))


def load_zone_lookup(wh: Warehouse, zones: DataFrame) -> DataFrame:
    """Insert zones whose id is not stored yet; stored rows never change."""
    incoming = keep_first_per_key(zones.where(F.col("location_id").isNotNull()), "location_id", ["borough", "zone", "service_zone"])
    new = incoming.join(wh.read("dim_location").select("location_id"), "location_id", "left_anti")
    wh.append("dim_location", new)
    return wh.read("dim_location")


def load_code_lookups(wh: Warehouse, payment_types: DataFrame, rate_codes: DataFrame) -> DataFrame:
    """Insert payment types and rate codes whose id is not stored yet; an empty source fails
    the job before either dimension is written."""
    if payment_types.limit(1).count() == 0:
        raise LoadError("payment type source is empty")
    if rate_codes.limit(1).count() == 0:
        raise LoadError("rate code source is empty")
    pays = keep_first_per_key(payment_types.where(F.col("payment_type_id").isNotNull()), "payment_type_id", ["payment_type_name"])
    rates = keep_first_per_key(rate_codes.where(F.col("rate_code_id").isNotNull()), "rate_code_id", ["rate_code_name"])
    wh.append("dim_payment_type", pays.join(wh.read("dim_payment_type").select("payment_type_id"), "payment_type_id", "left_anti"))
    wh.append("dim_rate_code", rates.join(wh.read("dim_rate_code").select("rate_code_id"), "rate_code_id", "left_anti"))
    return stored_code_lookups(wh)


def stored_code_lookups(wh: Warehouse) -> DataFrame:
    pays = wh.read("dim_payment_type").select(
        F.lit("payment_type").alias("dimension"), F.col("payment_type_id").alias("code_id"), F.col("payment_type_name").alias("code_name")
    )
    rates = wh.read("dim_rate_code").select(
        F.lit("rate_code").alias("dimension"), F.col("rate_code_id").alias("code_id"), F.col("rate_code_name").alias("code_name")
    )
    return pays.unionByName(rates)


def warehouse_lookups(wh: Warehouse, require_rows: bool = True) -> Lookups:
    """The stored dimensions, broadcast after their sizes are checked; empty ones fail the load."""
    lk = Lookups(wh.read("dim_location"), wh.read("dim_payment_type"), wh.read("dim_rate_code"))
    if require_rows:
        for name, df in (("location", lk.zones), ("payment type", lk.payment_types), ("rate code", lk.rate_codes)):
            if df.limit(1).count() == 0:
                raise LoadError(f"the {name} dimension is empty")
    return lk.bounded()


def silver_months(wh: Warehouse) -> tuple[list[int], list[int]]:
    """``yyyyMM`` months of silver's pickups, and of its pickups and dropoffs together."""
    silver = wh.read("silver")
    pairs = (
        silver.select(
            minute_key_month(minute_key("pickup_datetime")).alias("p"),
            minute_key_month(minute_key("dropoff_datetime")).alias("d"),
        )
        .distinct()
        .collect()
    )
    pickups = sorted({int(r["p"]) for r in pairs if r["p"] is not None})
    both = sorted(set(pickups) | {int(r["d"]) for r in pairs if r["d"] is not None})
    return pickups, both


def load_calendar(wh: Warehouse, months: list[int] | None = None, load_id: int | None = None) -> None:
    """Add every minute at which a silver trip starts or ends, unless stored.

    ``months`` (``yyyyMM``), when given, bounds the stored partitions the anti-join reads
    and must cover every minute of silver; without it the whole calendar is read, which is
    cheap because the calendar holds at most one row per minute. The new rows are appended
    in the same job: the stored files are listed when the job is planned, so the job never
    reads what it writes.
    """
    minutes = calendar_rows(trip_minutes(wh.read("silver")))
    stored_all = wh.read("dim_datetime", with_partition=True)
    stored = (stored_all if months is None else wh.read_months("dim_datetime", months)).select("datetime_id", MONTH_PARTITION)
    new = minutes.join(stored, ["datetime_id", MONTH_PARTITION], "left_anti")
    # A month holds at most 44,640 minutes, so each load writes one file per month touched.
    wh.append("dim_datetime", new.repartition(MONTH_PARTITION).withColumn("load_id", F.lit(load_id).cast("long")))


def fact_totals(wh: Warehouse) -> tuple[int, int]:
    """The highest trip id ever given, and the number of trips in the fact."""
    seen = wh.read("fact_trip").agg(F.max("trip_id").alias("top"), F.count(F.lit(1)).alias("rows")).first()
    top = seen["top"]
    if wh.replaced_loads() or wh.rewritten_months():
        top = wh.read("fact_trip", with_replaced=True).agg(F.max("trip_id")).first()[0]
    return int(top or 0), int(seen["rows"])


def load_fact(wh: Warehouse, lookups: Lookups, load_id: int | None = None, months: list[int] | None = None) -> FactLoadResult:
    """Deduplicate silver by business key, keep trips that resolve all four codes and whose key
    the fact lacks, number them after the largest stored id and append them.

    The new trips are staged once (deduplication runs a single time), counted per id bucket,
    then numbered and appended from the staged files.
    """
    if months is None:
        months = silver_months(wh)[0]
    silver = wh.read("silver").withColumn("_seq", F.lit(0))
    busiest = silver.groupBy(minute_floor("pickup_datetime")).count().agg(F.max("count")).first()[0] or 0
    top, rows = fact_totals(wh)
    stored = wh.read_months("fact_trip", months).select("trip_key")
    new = first_copies(silver, lookups, stored, hot_keys=busiest > ROWS_PER_KEY)
    added, gained_months = store_numbered(wh, new, load_id, top)
    inserted, gained = added.get(0, 0), gained_months.get(0, [])
    return FactLoadResult(inserted, rows + inserted, months, gained)


def build_summary(wh: Warehouse) -> DataFrame:
    """Replace the summary with the rollup of the whole fact."""
    lk = warehouse_lookups(wh, require_rows=False)
    # The rollup is bounded by months x borough pairs x payment labels: one file per month.
    wh.overwrite("fact_trip_summary", summarize_fact(wh.read("fact_trip"), lk).repartition("year", "month"))
    return wh.read("fact_trip_summary")


def refresh_summary_months(wh: Warehouse, months: list[int]) -> DataFrame:
    """Recompute the summary rows of the given ``yyyyMM`` pickup months only, from those fact
    partitions alone; every other month stays as stored."""
    if months:
        lk = warehouse_lookups(wh, require_rows=False)
        fresh = summarize_fact(wh.read_months("fact_trip", months), lk).repartition("year", "month")
        # A dynamic overwrite replaces exactly the (year, month) partitions present in
        # ``fresh``; the fact only gains rows, so every touched month is present.
        wh.overwrite_partitions("fact_trip_summary", fresh)
    return wh.read("fact_trip_summary")


# ---------------------------------------------------------------------------------------------
# Logged monthly load
# ---------------------------------------------------------------------------------------------


def declared_lines(manifest: DataFrame, source_file: str) -> int | None:
    """Declared line count of the file's latest delivery (arrival time, then delivery id)."""
    rows = (
        manifest.where(F.col("source_file") == source_file)
        .agg(F.max(F.struct("arrived_at", "delivery_id", "declared_lines")).alias("d"))
        .first()
    )
    return None if rows["d"] is None else rows["d"]["declared_lines"]


def load_month(
    wh: Warehouse,
    landing: DataFrame | Callable[[], DataFrame],
    manifest: DataFrame | None,
    year: int,
    month: int,
    source_file: str,
    clock: audit.Clock = audit.wall_clock,
    lookups: Lookups | None = None,
    load_id: int | None = None,
    label_year: int | None = None,
) -> dict:
    """One logged incremental load of one landed file. Errors are recorded, not raised.

    ``landing`` may be a function that reads the lines, called once the attempt is logged, so a
    file that can't be read is a failed load. Without a ``manifest`` a file may be empty.
    ``lookups`` may pass dimensions already checked in the same run, and ``load_id`` an id
    the caller knows to be above every logged one (a run that logs loads one after another).
    ``label_year`` is the year the file is labelled with, if trips of another ``year`` are loaded.
    Returns the attempt's log entry as a dict with the columns of ``schemas.LOAD_ENTRY``.
    """
    load_id = load_id or audit.next_load_id(wh)
    label_year = label_year or year
    audit.append_event(wh, load_id, 1, label_year, month, "RUNNING", 0, 0, clock(), source_file, None)
    try:
        lookups = lookups or warehouse_lookups(wh)
        lines = file_lines(landing() if callable(landing) else landing, [source_file])
        staged = stage_lines(wh, lines, source_file)
        if staged == 0 and manifest is not None:
            declared = declared_lines(manifest, source_file)
            if declared:
                raise LoadError(f"{source_file} has no landed lines but its delivery declares {declared}")
        clean_stage(wh, year)
        pickup_months, all_months = silver_months(wh)
        wh.hide([load_id])
        result = load_fact(wh, lookups, load_id, pickup_months)
        load_calendar(wh, all_months, load_id)
        status, rows_loaded, inserted, error = "SUCCESS", result.fact_rows, result.inserted, None
        gained = result.gained_months
    except Exception as exc:  # the log records any failure of the load
        status, rows_loaded, inserted, error = "FAILED", 0, 0, (str(exc).strip() or type(exc).__name__)
        gained = []
    closed_at = clock()
    audit.append_event(wh, load_id, 2, label_year, month, status, rows_loaded, inserted, closed_at, source_file, error)
    if status == "SUCCESS":
        wh.publish([load_id])
    return {
        "load_id": load_id,
        "load_year": label_year,
        "load_month": month,
        "status": status,
        "rows_loaded": int(rows_loaded),
        "rows_inserted": int(inserted),
        "load_date": closed_at,
        "source_file_name": source_file,
        "error_message": error,
        "gained_months": gained,
    }


def load_lookups(wh: Warehouse, tables: InputTables) -> Lookups | None:
    """Load the zone and code lookups; None if one is empty, which then fails each logged load."""
    try:
        load_zone_lookup(wh, tables.zone_lookup)
        load_code_lookups(wh, tables.payment_types, tables.rate_codes)
        return warehouse_lookups(wh)
    except LoadError:
        return None


def load_order(manifest: DataFrame, year: int, months: list[int] | None = None) -> list[tuple[int, str]]:
    """(month, file) pairs to load: months ascending, each month's distinct files by name."""
    m = manifest.where(F.col("load_year") == year)
    if months is not None:
        m = m.where(F.col("load_month").isin(*months))
    rows = m.select("load_month", "source_file").distinct().orderBy("load_month", "source_file").collect()
    return [(int(r[0]), r[1]) for r in rows]


def entries_frame(spark: SparkSession, entries: list[dict]) -> DataFrame:
    names = schemas.LOAD_ENTRY.fieldNames()
    return spark.createDataFrame([tuple(e[n] for n in names) for e in entries], schemas.LOAD_ENTRY)


def backfill(
    wh: Warehouse,
    tables: InputTables,
    year: int = DEFAULT_YEAR,
    months: list[int] | None = None,
    clock: audit.Clock = audit.wall_clock,
) -> list[dict]:
    """Load the lookups, then every delivered file of the year in order, one logged load each,
    carrying on after failures; then rebuild the summary once."""
    wh.init()
    lookups = load_lookups(wh, tables)
    landing, manifest = tables.trip_records, tables.file_manifest
    first_id = audit.next_load_id(wh)
    entries = [
        load_month(wh, landing, manifest, year, m, f, clock, lookups, first_id + i)
        for i, (m, f) in enumerate(load_order(manifest, year, months))
    ]
    build_summary(wh)
    return entries


def run_script(wh: Warehouse, tables: InputTables, source_file: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The one-file script without logging for one landed file of a source folder."""
    lines = file_lines(tables.trip_records, [source_file])
    return run_script_on(wh, lines, tables.zone_lookup, tables.payment_types, tables.rate_codes, source_file, year)


def run_script_on(
    wh: Warehouse,
    lines: DataFrame,
    zones: DataFrame,
    payment_types: DataFrame,
    rate_codes: DataFrame,
    label: str = "trip file",
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """The one-file script without logging: stage, clean, zones, calendar, fact, summary.

    ``lines`` are one file's landed lines, for example ``sources.csv_raw_scan`` of a
    delivered CSV file; the lookups may come from CSV too (``sources.csv_lookup_scan``).
    An error stops the run and is raised.
    """
    wh.init()
    stage_lines(wh, lines, label)
    clean_stage(wh, year)
    load_zone_lookup(wh, zones)
    load_code_lookups(wh, payment_types, rate_codes)
    lookups = warehouse_lookups(wh)
    pickup_months, all_months = silver_months(wh)
    with ThreadPoolExecutor(max_workers=2) as pool:
        calendar_done = pool.submit(load_calendar, wh, all_months)
        fact_done = pool.submit(load_fact, wh, lookups, None, pickup_months)
        calendar_done.result()
        fact_done.result()
    return build_summary(wh)


# ---------------------------------------------------------------------------------------------
# Jobs over a source folder
# ---------------------------------------------------------------------------------------------

_BUILT: dict[tuple[str, str, int, int], str] = {}


def new_warehouse(spark: SparkSession, name: str = "warehouse") -> Warehouse:
    """An empty warehouse in a fresh folder under the shared work root."""
    wh = Warehouse(spark, new_work_dir(spark, name))
    wh.init()
    return wh


def full_warehouse(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> Warehouse:
    """The warehouse a backfill of every delivered file leaves.

    It is built once per application and built again when a file of the source has changed.
    """
    from starflow.session import files_state, path_exists, write_marker

    key = (spark.sparkContext.applicationId, str(source_dir), year, files_state(spark, str(source_dir)))
    root = _BUILT.get(key)
    if root and path_exists(spark, f"{root}/_BUILT"):
        return Warehouse(spark, root)
    wh = new_warehouse(spark, "full-warehouse")
    backfill_at_once(wh, InputTables(spark, source_dir), year)
    write_marker(spark, f"{wh.root}/_BUILT")
    _BUILT[key] = wh.root
    return wh


def backfill_year(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Backfill a fresh warehouse with every delivered file of the year; one log entry per file.

    The warehouse it leaves is the full warehouse later reports of the same source read.
    """
    from starflow.session import files_state, write_marker

    state = files_state(spark, str(source_dir))
    wh = new_warehouse(spark, "full-warehouse")
    entries = backfill_at_once(wh, InputTables(spark, source_dir), year)
    write_marker(spark, f"{wh.root}/_BUILT")
    _BUILT[(spark.sparkContext.applicationId, str(source_dir), year, state)] = wh.root
    return entries_frame(spark, entries)


def _only(order: list[tuple[int, str]], source_file: str | None) -> list[tuple[int, str]]:
    """The loads of one file, or all of them when no file is named."""
    return [(m, f) for m, f in order if source_file in (None, f)]


def _lines_of(tables: InputTables, source_file: str | None) -> DataFrame:
    return file_lines(tables.trip_records, None if source_file is None else [source_file])


def load_month_each_file(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR, source_file: str | None = None) -> DataFrame:
    """Run the logged monthly load once per delivered file (or for ``source_file`` only), in load order,
    into a fresh warehouse with its lookups loaded; return each attempt's log entry."""
    wh = new_warehouse(spark)
    tables = InputTables(spark, source_dir)
    lookups = load_lookups(wh, tables)
    order = _only(load_order(tables.file_manifest, year), source_file)
    return entries_frame(spark, load_landed(wh, tables, order, year, lambda: lookups or warehouse_lookups(wh)))


def stage_trip_file(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR, source_file: str | None = None) -> DataFrame:
    """Stage each delivered file (or ``source_file`` only) in load order, each replacing stage; a file with a field too
    wide for stage fails and leaves stage empty. Returns stage after the last file."""
    wh = new_warehouse(spark)
    tables = InputTables(spark, source_dir)
    for _, file in _only(load_order(tables.file_manifest, year), source_file):
        try:
            stage_lines(wh, file_lines(tables.trip_records, [file]), file)
        except LoadError:
            continue
    return wh.read("stage")


def clean_trips(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR, source_file: str | None = None) -> DataFrame:
    """Clean every landed line (or those of ``source_file``) as one batch into silver (replacing it) and return silver."""
    wh = new_warehouse(spark)
    wh.overwrite("silver", clean_rows(_lines_of(InputTables(spark, source_dir), source_file), year))
    return wh.read("silver")


def load_zone_lookup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the zone lookup into an empty location dimension (a rerun adds nothing)."""
    wh = new_warehouse(spark)
    zones = InputTables(spark, source_dir).zone_lookup
    load_zone_lookup(wh, zones)
    return load_zone_lookup(wh, zones)


def load_code_lookups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load payment types and rate codes into empty dimensions; one row per stored code."""
    wh = new_warehouse(spark)
    tables = InputTables(spark, source_dir)
    return load_code_lookups(wh, tables.payment_types, tables.rate_codes)


def load_calendar_job(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR, source_file: str | None = None) -> DataFrame:
    """Extend an empty calendar with every minute of all valid landed lines, or those of ``source_file``, taken as one batch."""
    wh = new_warehouse(spark)
    wh.overwrite("silver", clean_rows(_lines_of(InputTables(spark, source_dir), source_file), year))
    load_calendar(wh)
    return wh.read("dim_datetime")


def load_fact_job(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR, source_file: str | None = None) -> DataFrame:
    """Load all landed lines (or those of ``source_file``) as one batch into an empty fact, then load them again (adding
    nothing); return the fact."""
    wh = new_warehouse(spark)
    tables = InputTables(spark, source_dir)
    load_zone_lookup(wh, tables.zone_lookup)
    load_code_lookups(wh, tables.payment_types, tables.rate_codes)
    wh.overwrite("silver", clean_rows(_lines_of(tables, source_file), year))
    lookups = warehouse_lookups(wh)
    load_calendar(wh)
    load_fact(wh, lookups)
    load_fact(wh, lookups)
    return wh.read("fact_trip")


def run_scripts(wh: Warehouse, tables: InputTables, files: list[str], year: int = DEFAULT_YEAR) -> DataFrame:
    """What ``run_script`` leaves after it ran for each of ``files`` in turn, computed for all of them together.

    A file with a field too wide for stage stops only its own run; an empty lookup stops all.
    """
    wh.init()
    landing, files = tables.trip_records, list(dict.fromkeys(files))
    errors = load_errors(landing, files)
    _restore_stage_and_silver(wh, landing, files, errors, year)
    positions = {f: i for i, f in enumerate(files) if errors[f] is None}
    if not positions:
        return wh.read("fact_trip_summary")
    load_zone_lookup(wh, tables.zone_lookup)
    load_code_lookups(wh, tables.payment_types, tables.rate_codes)
    store_files(wh, landing, positions, warehouse_lookups(wh), year, None, fact_totals(wh)[0])
    return build_summary(wh)


def run_warehouse_script(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Run the one-file script for each delivered file in load order on one warehouse; a file
    whose run fails stops only its own run. Returns the summary after the last run."""
    wh = new_warehouse(spark)
    tables = InputTables(spark, source_dir)
    try:
        return run_scripts(wh, tables, [f for _, f in load_order(tables.file_manifest, year)], year)
    except LoadError:
        return wh.read("fact_trip_summary")


def build_trip_summary(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rebuild the summary of the full fact (the backfill of every delivered file)."""
    return build_summary(full_warehouse(spark, source_dir, year))


def assign_trip_ids(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each fact trip's id with the file of the load that added it."""
    wh = full_warehouse(spark, source_dir, year)
    fact = wh.read("fact_trip", with_partition=True).select("trip_key", "trip_id", "load_id")
    loads = audit.latest_state(wh.read("etl_load_events")).select("load_id", F.col("source_file_name").alias("source_file"))
    return fact.join(broadcast_if_bounded(loads), "load_id", "left").select("trip_key", "trip_id", "source_file")


# ---------------------------------------------------------------------------------------------
# Defining SQL (DuckDB, over the input tables registered as views under their names)
# ---------------------------------------------------------------------------------------------

CLEAN_TRIPS_SQL = f"""
SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code_id,
       store_and_fwd_flag, pickup_location_id, dropoff_location_id, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       airport_fee, cbd_congestion_fee, trip_key
FROM ({CLEAN_TRIP_ROWS_SQL}) c
"""

LOAD_CALENDAR_SQL = f"""
SELECT CAST(strftime(m, '%Y%m%d%H%M') AS BIGINT) AS datetime_id, m AS full_datetime, CAST(m AS DATE) AS date,
       CAST(year(m) AS INTEGER) AS year, CAST(quarter(m) AS INTEGER) AS quarter, CAST(month(m) AS INTEGER) AS month,
       CAST(day(m) AS INTEGER) AS day, CAST(hour(m) AS INTEGER) AS hour, CAST(minute(m) AS INTEGER) AS minute,
       CAST(dayofweek(m) + 1 AS INTEGER) AS day_of_week, dayofweek(m) IN (0, 6) AS is_weekend
FROM (
  SELECT date_trunc('minute', pickup_datetime) AS m FROM ({CLEAN_TRIP_ROWS_SQL}) a
  UNION
  SELECT date_trunc('minute', dropoff_datetime) AS m FROM ({CLEAN_TRIP_ROWS_SQL}) b
) t
"""

LOAD_ZONE_LOOKUP_SQL = "SELECT location_id, borough, zone, service_zone FROM zone_lookup WHERE location_id IS NOT NULL"

LOAD_CODE_LOOKUPS_SQL = """
SELECT 'payment_type' AS dimension, payment_type_id AS code_id, payment_type_name AS code_name FROM payment_types
UNION ALL
SELECT 'rate_code', rate_code_id, rate_code_name FROM rate_codes
"""

# The fact a backfill leaves: files one at a time in load order (month, then name), each
# file's survivors resolved against the lookups, the first stored copy of a key winning.
# A file with a field wider than stage fails and stores nothing.
BACKFILL_FACT_SQL = f"""
WITH file_order AS (
  SELECT source_file, row_number() OVER (ORDER BY min_month, source_file) AS load_seq
  FROM (SELECT source_file, min(load_month) AS min_month FROM file_manifest WHERE load_year = 2025 GROUP BY source_file) f
),
bad_files AS (
  SELECT DISTINCT source_file FROM trip_records
  WHERE greatest(length(coalesce(VendorID, '')), length(coalesce(tpep_pickup_datetime, '')), length(coalesce(tpep_dropoff_datetime, '')),
                 length(coalesce(passenger_count, '')), length(coalesce(trip_distance, '')), length(coalesce(RatecodeID, '')),
                 length(coalesce(store_and_fwd_flag, '')), length(coalesce(PULocationID, '')), length(coalesce(DOLocationID, '')),
                 length(coalesce(payment_type, '')), length(coalesce(fare_amount, '')), length(coalesce(extra, '')),
                 length(coalesce(mta_tax, '')), length(coalesce(tip_amount, '')), length(coalesce(tolls_amount, '')),
                 length(coalesce(improvement_surcharge, '')), length(coalesce(total_amount, '')),
                 length(coalesce(congestion_surcharge, '')), length(coalesce(Airport_fee, '')), length(coalesce(cbd_congestion_fee, ''))) > 50
),
survivors AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY source_file, trip_key ORDER BY
        pickup_datetime NULLS LAST, dropoff_datetime NULLS LAST, vendor_id NULLS LAST, passenger_count NULLS LAST,
        trip_distance NULLS LAST, rate_code_id NULLS LAST, store_and_fwd_flag NULLS LAST,
        pickup_location_id NULLS LAST, dropoff_location_id NULLS LAST, payment_type NULLS LAST,
        fare_amount NULLS LAST, extra NULLS LAST, mta_tax NULLS LAST, tip_amount NULLS LAST, tolls_amount NULLS LAST,
        improvement_surcharge NULLS LAST, total_amount NULLS LAST, congestion_surcharge NULLS LAST,
        airport_fee NULLS LAST, cbd_congestion_fee NULLS LAST) AS rn
    FROM ({CLEAN_TRIP_ROWS_SQL}) c
  ) x WHERE rn = 1
),
resolved AS (
  SELECT s.*, o.load_seq FROM survivors s JOIN file_order o USING (source_file)
  WHERE s.source_file NOT IN (SELECT source_file FROM bad_files)
    AND s.pickup_location_id IN (SELECT location_id FROM zone_lookup)
    AND s.dropoff_location_id IN (SELECT location_id FROM zone_lookup)
    AND s.payment_type IN (SELECT payment_type_id FROM payment_types)
    AND s.rate_code_id IN (SELECT rate_code_id FROM rate_codes)
),
firsts AS (
  SELECT * FROM (SELECT r.*, row_number() OVER (PARTITION BY trip_key ORDER BY load_seq) AS k FROM resolved r) y WHERE k = 1
)
SELECT trip_key,
       CAST(strftime(pickup_datetime, '%Y%m%d%H%M') AS BIGINT) AS pickup_datetime_id,
       CAST(strftime(dropoff_datetime, '%Y%m%d%H%M') AS BIGINT) AS dropoff_datetime_id,
       pickup_location_id, dropoff_location_id, payment_type AS payment_type_id, rate_code_id, vendor_id, passenger_count,
       trip_distance, fare_amount, tip_amount, extra, mta_tax, tolls_amount, improvement_surcharge, congestion_surcharge,
       airport_fee, cbd_congestion_fee, total_amount, source_file, pickup_datetime, dropoff_datetime
FROM firsts
"""

BUILD_TRIP_SUMMARY_SQL = f"""
SELECT CAST(year(f.pickup_datetime) AS INTEGER) AS year, CAST(quarter(f.pickup_datetime) AS INTEGER) AS quarter,
       CAST(month(f.pickup_datetime) AS INTEGER) AS month,
       pz.borough AS pickup_borough, dz.borough AS dropoff_borough, p.payment_type_name AS payment_type,
       CAST(count(*) AS INTEGER) AS total_trips,
       CAST(sum(f.total_amount) AS DECIMAL(15,2)) AS total_revenue,
       CAST(sum(f.tip_amount) AS DECIMAL(15,2)) AS total_tip,
       CAST(sum(f.trip_distance) AS DECIMAL(15,2)) AS total_distance
FROM ({BACKFILL_FACT_SQL}) f
JOIN zone_lookup pz ON f.pickup_location_id = pz.location_id
JOIN zone_lookup dz ON f.dropoff_location_id = dz.location_id
JOIN payment_types p ON f.payment_type_id = p.payment_type_id
GROUP BY 1, 2, 3, 4, 5, 6
"""

RUN_WAREHOUSE_SCRIPT_SQL = BUILD_TRIP_SUMMARY_SQL


# ---------------------------------------------------------------------------------------------
# Backfill in one pass
# ---------------------------------------------------------------------------------------------


def backfill_at_once(
    wh: Warehouse,
    tables: InputTables,
    year: int = DEFAULT_YEAR,
    months: list[int] | None = None,
    clock: audit.Clock = audit.wall_clock,
) -> list[dict]:
    """The warehouse and log entries of ``backfill``, with all files loaded together."""
    wh.init()

    def lookups() -> Lookups:
        load_zone_lookup(wh, tables.zone_lookup)
        load_code_lookups(wh, tables.payment_types, tables.rate_codes)
        return warehouse_lookups(wh)

    entries = load_landed(wh, tables, load_order(tables.file_manifest, year, months), year, lookups, clock)
    build_summary(wh)
    return entries


@dataclass(frozen=True)
class Delivery:
    """A file to load: the year and month of its label, its name, and the ``source_file`` of its landed lines."""

    year: int
    month: int
    name: str
    source_file: str


def load_landed(
    wh: Warehouse,
    tables: InputTables,
    order: list[tuple[int, str]],
    year: int,
    lookups: Callable[[], Lookups],
    clock: audit.Clock = audit.wall_clock,
) -> list[dict]:
    """``load_month`` for each (month, file) of ``order``, done together."""
    landing, manifest = tables.trip_records, tables.file_manifest

    def alone(file: Delivery, load_id: int) -> dict:
        return load_month(wh, landing, manifest, year, file.month, file.name, clock, None, load_id)

    files = [Delivery(year, month, name, name) for month, name in order]
    return load_together(wh, lambda: (landing, {}), files, year, lookups, alone, manifest, clock)


def load_together(
    wh: Warehouse,
    land: Callable[[], tuple[DataFrame, dict[str, str]]],
    order: list[Delivery],
    year: int,
    lookups: Callable[[], Lookups],
    alone: Callable[[Delivery, int], dict],
    manifest: DataFrame | None = None,
    clock: audit.Clock = audit.wall_clock,
) -> list[dict]:
    """One logged load per file of ``order``, computed set-wise: the number of jobs does not grow with the files.

    Loading files one at a time stores, for each business key, the survivor of the first
    file in load order whose survivor resolves every lookup (unless the key was stored
    before), and numbers each load's new trips as one block after the previous maximum.
    Both are computed here for all files at once: one pass types and deduplicates every
    file's lines, a top-1 per key over the load position picks the storing file, and
    per-(load, bucket) counts give every id block. Calendar, stage, silver and log
    end in the same state as after loading one file after the other.

    ``land`` gives the landed lines, and the faults of files that can't be taken, by ``source_file``.
    All attempts are logged as RUNNING before any work, which also keeps their ids from
    being used again after a stop. If the shared pass fails, its attempts are logged as failed and
    the files are loaded one by one with ``alone``, so an error fails only its own file.
    """
    spark = wh.spark
    first_id = audit.next_load_id(wh)
    first_seq: dict[str, int] = {}
    for i, file in enumerate(order):
        first_seq.setdefault(file.source_file, i)

    def log(seq: int, outcomes: list[tuple[str, int, int, str | None]]) -> dt.datetime:
        at = clock()
        rows = [
            (first_id + i, seq, f.year, f.month, status, stored, added, at, f.name, error)
            for i, (f, (status, stored, added, error)) in enumerate(zip(order, outcomes))
        ]
        if rows:
            wh.append("etl_load_events", spark.createDataFrame(rows, schemas.LOAD_EVENTS))
        return at

    log(1, [("RUNNING", 0, 0, None)] * len(order))
    try:
        known, lookup_error = lookups(), None
    except LoadError as exc:
        known, lookup_error = None, str(exc)
    inserted: dict[int, int] = {}
    gained: dict[int, list[int]] = {}
    try:
        landing, faults = (None, {}) if lookup_error else land()
        if lookup_error:
            errors = dict.fromkeys(first_seq, lookup_error)
        else:
            errors = load_errors(landing, list(first_seq), manifest) | faults
        ok = {f: i for f, i in first_seq.items() if errors.get(f) is None}
        top, rows_before = fact_totals(wh)
        shared_ids = [first_id + i for i, f in enumerate(order) if f.source_file in ok]
        if ok:
            wh.hide(shared_ids)
            inserted, gained = store_files(wh, landing, ok, known, year, first_id, top)
    except Exception as exc:  # which file is at fault shows when each is loaded by itself
        log(2, [("FAILED", 0, 0, f"the shared load failed: {exc}")] * len(order))
        return [alone(file, first_id + len(order) + i) for i, file in enumerate(order)]
    if not lookup_error:
        _restore_stage_and_silver(wh, landing, [f.source_file for f in order if f.source_file not in faults], errors, year)

    outcomes, running = [], rows_before
    for i, file in enumerate(order):
        error = errors.get(file.source_file)
        running += inserted.get(i, 0)
        outcomes.append(("SUCCESS", running, inserted.get(i, 0), None) if error is None else ("FAILED", 0, 0, error))
    closed = log(2, outcomes)
    wh.publish(shared_ids)
    return [
        {
            "load_id": first_id + i, "load_year": file.year, "load_month": file.month, "status": status,
            "rows_loaded": stored, "rows_inserted": added, "load_date": closed,
            "source_file_name": file.name, "error_message": error, "gained_months": gained.get(i, []),
        }
        for i, (file, (status, stored, added, error)) in enumerate(zip(order, outcomes))
    ]


def load_errors(landing: DataFrame, files: list[str], manifest: DataFrame | None = None) -> dict[str, str | None]:
    """Why each of ``files`` can't be loaded: a field too wide for stage, or no lines although its delivery
    declares some; None for the others."""
    stats = {r["source_file"]: (r["lines"], r["widest"]) for r in widest_field_per_file(file_lines(landing, files)).collect()}
    declared = {}
    if manifest is not None:
        latest = F.max(F.struct("arrived_at", "delivery_id", "declared_lines")).alias("d")
        declared = {r["source_file"]: r["d"]["declared_lines"] for r in file_lines(manifest, files).groupBy("source_file").agg(latest).collect()}
    errors: dict[str, str | None] = dict.fromkeys(files)
    for f in files:
        lines, widest = stats.get(f, (0, 0))
        if widest > schemas.RAW_FIELD_WIDTH:
            errors[f] = TooWide(_width_message(f, widest))
        elif lines == 0 and declared.get(f):
            errors[f] = f"{f} has no landed lines but its delivery declares {declared[f]}"
    return errors


class TooWide(str):
    """The message of a file with a field wider than stage, which leaves stage empty."""


def store_files(
    wh: Warehouse, landing: DataFrame, positions: dict[str, int], lookups: Lookups, year: int, first_id: int | None, top: int
) -> tuple[dict[int, int], dict[int, list[int]]]:
    """Add the minutes and new trips of the files at the given load positions, under load ``first_id`` plus position;
    return trips added and pickup months gained per position."""
    of_files = file_lines(landing, list(positions)).join(broadcast_if_bounded(load_positions(wh.spark, positions)), "source_file")
    clean = clean_rows(of_files, year, keep=["_seq"])
    months, busiest = load_calendar_from(wh, clean, first_id)
    return _store_first_copies(wh, clean, lookups, months, busiest, first_id, top)


def widest_field_per_file(lines: DataFrame) -> DataFrame:
    """Per file: line count and the length of its longest meter field."""
    longest = F.greatest(*[F.coalesce(F.length(c), F.lit(0)) for c in schemas.RAW_TRIP_FIELDS])
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.max(longest), F.lit(0)).alias("widest")
    )


def _width_message(label: str, widest: int) -> str:
    return (
        f"stage load of {label} aborted: a field is {widest} characters long, "
        f"more than the {schemas.RAW_FIELD_WIDTH} stage allows"
    )


def load_calendar_from(wh: Warehouse, clean: DataFrame, first_id: int | None) -> tuple[list[int], int]:
    """Add the minutes of ``clean`` rows that the calendar lacks, each under the first load (``_seq``) that has it;
    return the months of all minutes and the most trips that start in one minute."""
    start, end = (F.struct(minute_floor(f"{e}_datetime").alias("full_datetime"), F.lit(n).alias("starts")) for e, n in (("pickup", 1), ("dropoff", 0)))
    minutes = (
        clean.select("_seq", F.inline(F.array(start, end))).groupBy("full_datetime")
        .agg(F.min("_seq").alias("_seq"), F.sum("starts").alias("starts")).persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        seen = minutes.agg(F.max("starts").alias("most"), F.collect_set(minute_key_month(minute_key("full_datetime"))).alias("months")).first()
        stored = wh.read("dim_datetime", with_partition=True).select("datetime_id", MONTH_PARTITION)
        new = calendar_rows(minutes, keep=["_seq"]).join(stored, ["datetime_id", MONTH_PARTITION], "left_anti").repartition(MONTH_PARTITION)
        wh.append("dim_datetime", new.withColumn("load_id", (F.lit(first_id) + F.col("_seq")).cast("long")))
    finally:
        minutes.unpersist()
    return sorted(seen["months"]), seen["most"] or 0


def _store_first_copies(
    wh: Warehouse, clean: DataFrame, lookups: Lookups, months: list[int], busiest: int, first_id: int | None, top: int
) -> tuple[dict[int, int], dict[int, list[int]]]:
    """Append, for every key not stored yet, the resolved survivor of the first load that has one; return trips added
    and pickup months gained per load position. No pickup time, and so no key, has more than ``busiest`` rows."""
    stored = wh.read_months("fact_trip", months).select("trip_key")
    return store_numbered(wh, first_copies(clean, lookups, stored, hot_keys=busiest > ROWS_PER_KEY), first_id, top)


def load_positions(spark: SparkSession, first_seq: dict[str, int]) -> DataFrame:
    """The position ``_seq`` of each ``source_file`` in the order of loads."""
    return spark.createDataFrame(
        pa.table({"source_file": pa.array(list(first_seq), pa.string()), "_seq": pa.array(list(first_seq.values()), pa.int32())})
    )


def first_copies(clean: DataFrame, lookups: Lookups, stored: DataFrame | None = None, hot_keys: bool = True) -> DataFrame:
    """Per trip key, the fact row of the first load (``_seq``) whose survivor resolves every lookup, with its ``_bucket``.

    Keys of ``stored`` are left out; they travel with the trips, so that all is sorted out in one shuffle by bucket.
    ``hot_keys`` says that a key may have very many rows, which are then thinned out before they meet in one task.
    """
    if hot_keys:
        clean = keep_first_per_key(clean, ["_seq", "trip_key"], schemas.DEDUP_ORDER)
    if stored is not None:
        clean = clean.unionByName(stored.select("trip_key", F.lit(BEFORE_ALL).alias("_seq")), allowMissingColumns=True)
    bucketed = clean.withColumn("_bucket", id_bucket()).repartition("_bucket")
    survivors = keep_first_per_key(bucketed, ["_bucket", "trip_key", "_seq"], schemas.DEDUP_ORDER)
    known = code_problems(survivors, lookups).where(~any_code_problem() | (F.col("_seq") == BEFORE_ALL))
    in_order = Window.partitionBy("_bucket", "trip_key").orderBy("_seq")
    first = known.withColumn("_rank", F.row_number().over(in_order)).where((F.col("_rank") == 1) & (F.col("_seq") != BEFORE_ALL))
    return fact_rows(first, keep=["_seq", "_bucket"])


def id_bucket() -> Column:
    """The bucket of a trip key, within which the trips of a load are numbered by key."""
    return F.pmod(F.xxhash64("trip_key"), F.lit(ID_BUCKETS)).cast("int")


def store_numbered(wh: Warehouse, new: DataFrame, first_id: int | None, top: int) -> tuple[dict[int, int], dict[int, list[int]]]:
    """Append ``new`` fact rows under load ``first_id + _seq``, numbered load by load after ``top``;
    return trips added and pickup months gained per ``_seq``."""
    spark = wh.spark
    path = new_work_dir(spark, "fact-new")
    # Rows are numbered within their load and bucket before they are staged, so that they need not
    # be sorted out once more when the counts of all buckets are known.
    in_bucket = Window.partitionBy("_seq", "_bucket").orderBy("trip_key")
    if "_bucket" not in new.columns:
        new = new.withColumn("_bucket", id_bucket())
    new = new.withColumn("_rn", F.row_number().over(in_bucket))
    new.write.parquet(path)
    staged = spark.read.schema(new.schema).parquet(path)
    loaded = staged.groupBy("_seq").agg(F.count(F.lit(1)).alias("_n"), F.collect_set(FACT_PARTITION).alias("_months")).orderBy("_seq").collect()
    inserted = {r["_seq"]: r["_n"] for r in loaded}
    gained = {r["_seq"]: set(r["_months"]) for r in loaded}
    if inserted:
        # A load's ids follow those of the loads before it, a bucket's those of its load's lower buckets.
        bases = list(zip(inserted, accumulate(list(inserted.values())[:-1], initial=top)))
        lower = Window.partitionBy("_seq").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        buckets = spark.createDataFrame(bases, "_seq int, _base long").crossJoin(spark.range(ID_BUCKETS).select(F.col("id").cast("int").alias("_bucket")))
        offsets = (
            buckets.join(staged.groupBy("_seq", "_bucket").agg(F.count(F.lit(1)).alias("_n")), ["_seq", "_bucket"], "left")
            .select("_seq", F.struct("_bucket", (F.col("_base") + F.coalesce(F.sum("_n").over(lower), F.lit(0))).alias("_offset")).alias("_at"))
            .groupBy("_seq").agg(F.sort_array(F.collect_list("_at"))["_offset"].alias("_offsets"))
        )
        shaped = staged.join(F.broadcast(offsets), "_seq").select(
            "*",
            (F.get("_offsets", F.col("_bucket")) + F.col("_rn")).cast("long").alias("trip_id"),
            (F.lit(first_id) + F.col("_seq")).cast("long").alias("load_id"),
        ).drop("_offsets")
        if sum(inserted.values()) <= ROWS_PER_FILE:
            # Few rows are gathered into one file per month; more fill the files of every task.
            shaped = shaped.repartition(len({m for g in gained.values() for m in g}), FACT_PARTITION)
        wh.append("fact_trip", shaped)
    delete_own_path(spark, path)
    return inserted, {k: sorted(v) for k, v in gained.items()}


def _restore_stage_and_silver(wh: Warehouse, landing: DataFrame, order: list[str], errors: dict[str, str | None], year: int) -> None:
    """Leave stage and silver as the last load of a file-by-file run would: stage holds the last
    file (nothing if that one was too wide), silver the last file loaded."""
    if not order:
        return
    if isinstance(errors[order[-1]], TooWide):
        wh.overwrite("stage", wh.spark.createDataFrame([], schemas.STAGE_TRIPS))
    else:
        wh.overwrite("stage", file_lines(landing, order[-1:]).select(*schemas.RAW_TRIP_FIELDS))
    loaded = [f for f in order if errors[f] is None]
    if loaded:
        wh.overwrite("silver", clean_rows(file_lines(landing, loaded[-1:]).select(*schemas.RAW_TRIP_FIELDS), year))
