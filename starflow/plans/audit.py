"""The load log: one append-only event per state change of a load attempt, and views over it.

A load attempt opens with a ``RUNNING`` event (sequence 1) and closes with a
``SUCCESS`` or ``FAILED`` event (sequence 2). Files do not support updates, so the
current state of an attempt is its last event, found with a grouped aggregate; an
attempt that crashed keeps only its opening event and so stays ``RUNNING``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow import schemas
from starflow.functions.calendar import wall_seconds_between
from starflow.sources.tables import InputTables
from starflow.sources.warehouse import Warehouse

Clock = Callable[[], dt.datetime]


def wall_clock() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def next_load_id(wh: Warehouse) -> int:
    """One more than every load id the log holds (1 for an empty log)."""
    top = wh.read("etl_load_events").agg(F.max("load_id")).first()[0]
    return int(top or 0) + 1


def append_event(
    wh: Warehouse,
    load_id: int,
    seq: int,
    year: int,
    month: int,
    status: str,
    rows_loaded: int,
    rows_inserted: int | None,
    at: dt.datetime,
    source_file: str,
    error: str | None,
) -> None:
    """Add one event row to the log (a row made of parameters, appended)."""
    row = [(load_id, seq, year, month, status, rows_loaded, rows_inserted, at, source_file, error)]
    wh.append("etl_load_events", wh.spark.createDataFrame(row, schemas.LOAD_EVENTS))


def import_events(wh: Warehouse, events: DataFrame) -> None:
    """Seed the warehouse log with events recorded elsewhere (for example before a restart)."""
    wh.append(
        "etl_load_events",
        events.select(
            "load_id",
            "event_seq",
            "load_year",
            "load_month",
            "status",
            "rows_loaded",
            F.lit(None).cast(T.LongType()).alias("rows_inserted"),
            "event_at",
            "source_file_name",
            "error_message",
        ),
    )


def latest_state(events: DataFrame) -> DataFrame:
    """One row per load attempt: its last event's status (upper case), counts and error, with
    the opening time as ``started_at`` and the closing time as ``ended_at`` (NULL while open).

    The last event is the one with the highest sequence number; repeated copies of it agree,
    and the event id (if any) only makes the pick deterministic.
    """
    has_rows_inserted = "rows_inserted" in events.columns
    tie = F.col("event_id") if "event_id" in events.columns else F.lit(0).cast("bigint")
    last = F.struct(
        F.col("event_seq").alias("seq"),
        tie.alias("tie"),
        F.upper(F.col("status")).alias("status"),
        F.col("rows_loaded").alias("rows_loaded"),
        (F.col("rows_inserted") if has_rows_inserted else F.lit(None).cast("bigint")).alias("rows_inserted"),
        F.col("event_at").alias("event_at"),
        F.col("error_message").alias("error_message"),
    )
    per_load = events.groupBy("load_id").agg(
        F.max(last).alias("last"),
        F.min(F.when(F.col("event_seq") == 1, F.col("event_at"))).alias("started_at"),
        F.min("load_year").alias("load_year"),
        F.min("load_month").alias("load_month"),
        F.min("source_file_name").alias("source_file_name"),
    )
    return per_load.select(
        "load_id",
        "load_year",
        "load_month",
        "source_file_name",
        F.col("last.status").alias("status"),
        F.col("last.rows_loaded").alias("rows_loaded"),
        F.col("last.rows_inserted").alias("rows_inserted"),
        "started_at",
        F.when(F.col("last.seq") > 1, F.col("last.event_at")).alias("ended_at"),
        F.col("last.error_message").alias("error_message"),
    )


def load_entries(events: DataFrame) -> DataFrame:
    """The log as one entry per attempt, in the layout of the warehouse's ``etl_loads`` table:
    ``load_date`` is the closing time, or the opening time while the attempt runs."""
    st = latest_state(events)
    return st.select(
        "load_id",
        "load_year",
        "load_month",
        "status",
        F.col("rows_loaded").cast("int").alias("rows_loaded"),
        F.col("rows_inserted").cast("int").alias("rows_inserted"),
        F.coalesce("ended_at", "started_at").alias("load_date"),
        "source_file_name",
        "error_message",
    )


LATEST_LOAD_STATUS_SQL = """
SELECT l.load_id, l.load_year, l.load_month, l.source_file_name, upper(l.status) AS status, l.rows_loaded,
       s.started_at, CASE WHEN l.event_seq > 1 THEN l.event_at END AS ended_at, l.error_message
FROM (
  SELECT *, row_number() OVER (PARTITION BY load_id ORDER BY event_seq DESC, event_id DESC) AS rn FROM load_events
) l
LEFT JOIN (SELECT load_id, min(event_at) AS started_at FROM load_events WHERE event_seq = 1 GROUP BY load_id) s
  ON l.load_id = s.load_id
WHERE l.rn = 1
"""


def latest_load_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per load attempt of the recorded event log."""
    st = latest_state(InputTables(spark, source_dir).load_events)
    return st.select(
        "load_id", "load_year", "load_month", "source_file_name", "status", "rows_loaded", "started_at", "ended_at", "error_message"
    )


def file_states(attempts: DataFrame) -> DataFrame:
    """Per file, the state of its attempt with the latest start, ties to the higher load id."""
    pick = F.max(F.struct(F.col("started_at").isNotNull().alias("has_start"), "started_at", "load_id", "status"))
    return attempts.groupBy("source_file_name").agg(pick.alias("p")).select(
        "source_file_name", F.col("p.status").alias("state"), F.col("p.load_id").alias("load_id")
    )


LOAD_ATTEMPT_SUMMARY_SQL = f"""
WITH st AS ({LATEST_LOAD_STATUS_SQL}),
o AS (SELECT *, CASE WHEN status = 'RUNNING' THEN 'CRASHED' ELSE status END AS outcome FROM st),
last AS (
  SELECT source_file_name, outcome AS last_outcome FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file_name ORDER BY started_at DESC NULLS LAST, load_id DESC) AS rn FROM o
  ) x WHERE rn = 1
)
SELECT o.source_file_name,
       CAST(count(*) AS INTEGER) AS attempts,
       CAST(count(*) FILTER (WHERE outcome = 'SUCCESS') AS INTEGER) AS succeeded,
       CAST(count(*) FILTER (WHERE outcome = 'FAILED') AS INTEGER) AS failed,
       CAST(count(*) FILTER (WHERE outcome = 'CRASHED') AS INTEGER) AS crashed,
       any_value(last.last_outcome) AS last_outcome,
       CAST(coalesce(sum(CASE WHEN ended_at IS NOT NULL THEN date_diff('second', started_at, ended_at) END), 0) AS BIGINT) AS busy_seconds
FROM o JOIN last USING (source_file_name)
GROUP BY o.source_file_name
"""


def load_attempt_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file: attempts, how many succeeded, failed or crashed, the last outcome and the
    whole seconds spent by attempts that ended."""
    st = latest_state(InputTables(spark, source_dir).load_events)
    outcome = F.when(F.col("status") == "RUNNING", F.lit("CRASHED")).otherwise(F.col("status"))
    o = st.withColumn("outcome", outcome)
    busy = F.when(F.col("ended_at").isNotNull(), wall_seconds_between(F.col("started_at"), F.col("ended_at")))
    last = F.max(F.struct(F.col("started_at").isNotNull().alias("h"), "started_at", "load_id", "outcome"))
    agg = o.groupBy("source_file_name").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.sum(F.when(F.col("outcome") == "SUCCESS", 1).otherwise(0)).cast("int").alias("succeeded"),
        F.sum(F.when(F.col("outcome") == "FAILED", 1).otherwise(0)).cast("int").alias("failed"),
        F.sum(F.when(F.col("outcome") == "CRASHED", 1).otherwise(0)).cast("int").alias("crashed"),
        last.alias("last"),
        F.coalesce(F.sum(busy), F.lit(0)).cast("bigint").alias("busy_seconds"),
    )
    return agg.select(
        "source_file_name", "attempts", "succeeded", "failed", "crashed", F.col("last.outcome").alias("last_outcome"), "busy_seconds"
    )


CHECK_LOAD_STATUS_DOMAIN_SQL = """
SELECT event_id, load_id, status FROM load_events
WHERE status IS NOT NULL AND status NOT IN ('RUNNING', 'SUCCESS', 'FAILED')
"""


def check_load_status_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log events whose status, compared exactly, is not RUNNING, SUCCESS or FAILED (NULL passes)."""
    ev = InputTables(spark, source_dir).load_events
    return ev.where(F.col("status").isNotNull() & ~F.col("status").isin(*schemas.LOAD_STATUSES)).select(
        "event_id", "load_id", "status"
    )
