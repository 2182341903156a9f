"""Continuous ingestion of landed trip lines with Structured Streaming.

One streaming query reads trip lines as files land (any order, any grouping) and, in
``foreachBatch``, writes four outputs for each micro-batch:

* ``quarantine``: the batch's invalid lines with the first rule each breaks;
* ``progress``: per file, lines received, valid lines and the largest line number;
* ``versions``: for each business key of the batch, its best row so far when that row
  is new or beats the stored survivor (smaller under the survivor order), with the
  survivor that it replaces;
* ``summary_deltas``: the change the batch makes to the monthly borough-pair rollup,
  +1 row for each new survivor and -1 row for each survivor it replaces.

Every output of batch ``b`` is written to its own ``batch_id=b`` partition with a
dynamic partition overwrite, and a batch reads stored survivors only from batches
before ``b``. A batch replayed after a restart therefore rewrites exactly what it wrote
before, and the checkpoint's offsets make sure each landed file belongs to exactly one
batch: nothing is lost or counted twice.

The current fact, rollup, quarantine and progress are views over these tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow import schemas
from starflow.functions import minute_key, minute_key_month, quarter_of_month
from starflow.operators.cleaning import DEFAULT_YEAR, in_year, rejected_rows, typed_projection, valid_rows_predicate
from starflow.operators.dedup import keep_first_per_key, order_struct
from starflow.operators.lookups import Lookups, attach_label, attach_zone_labels, resolve_codes
from starflow.operators.modeling import fact_rows
from starflow.session import path_exists

SURVIVOR_COLUMNS = schemas.DEDUP_ORDER
# Lines of a source file that land in one Parquet file.
LINES_PER_FILE = 1_000_000
# Micro-batches in which files that have already landed are taken, at most.
BACKLOG_BATCHES = 4
# Landed files have small row groups, so that many tasks can share the few files of a batch.
ROW_GROUP_BYTES = 4 * 1024 * 1024
ADAPTIVE = "spark.sql.adaptive.enabled"


@dataclass
class TripStream:
    """Paths and settings of one continuous trip ingestion."""

    spark: SparkSession
    landing_dir: str
    state_dir: str
    lookups: Lookups
    year: int = DEFAULT_YEAR
    max_files_per_trigger: int = 1

    def path(self, name: str) -> str:
        return f"{self.state_dir.rstrip('/')}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.path("_checkpoint")

    # ----------------------------------------------------------------------------- reading

    def source(self) -> DataFrame:
        """Landed trip lines as a stream of files."""
        return (
            self.spark.readStream.schema(schemas.TRIP_RECORDS)
            .option("maxFilesPerTrigger", self.max_files_per_trigger)
            .parquet(self.landing_dir)
        )

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), True)])
        if not path_exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.path(name))

    def _write(self, df: DataFrame, name: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
        (
            df.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*by, "batch_id")
            .parquet(self.path(name))
        )

    # ----------------------------------------------------------------------------- one batch

    def process_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Write the outputs of one batch. Each pass reads the landed files again, which costs less than
        keeping their text."""
        session = lines.sparkSession
        # Streams run without adaptive execution; here it keeps a batch from being written in many small files.
        adaptive = session.conf.get(ADAPTIVE)
        session.conf.set(ADAPTIVE, "true")
        try:
            self._write(rejected_rows(lines, self.year), "quarantine", batch_id)
            self._write(self._progress(lines, batch_id), "progress", batch_id)
            self._merge_survivors(lines, batch_id)
        finally:
            session.conf.set(ADAPTIVE, adaptive)

    def _progress(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Lines received per file; those that the batch has not put into quarantine are valid."""
        received = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("received_rows"), F.max("line_number").alias("max_line"))
        quarantined = self._read("quarantine", QUARANTINE).where(F.col("batch_id") == batch_id)
        rejected = quarantined.groupBy("source_file").agg(F.count(F.lit(1)).alias("_rejected"))
        return received.join(rejected, "source_file", "left").select(
            "source_file", "received_rows", (F.col("received_rows") - F.coalesce("_rejected", F.lit(0))).alias("valid_rows"), "max_line"
        )

    def _merge_survivors(self, lines: DataFrame, batch_id: int) -> None:
        typed = typed_projection(lines, with_key=True)
        month = minute_key_month(minute_key("pickup_datetime")).alias("pickup_month")
        months = sorted(int(r[0]) for r in typed.where(in_year("pickup_datetime", self.year)).select(month).distinct().collect())
        best = keep_first_per_key(typed.where(valid_rows_predicate(self.year)), "trip_key", SURVIVOR_COLUMNS)
        stored = self.current_survivors(before_batch=batch_id, months=months)
        cand = best.join(stored.select("trip_key", F.struct(*SURVIVOR_COLUMNS).alias("replaced")), "trip_key", "left")
        beats_stored = order_struct(SURVIVOR_COLUMNS) < order_struct(SURVIVOR_COLUMNS, of="replaced")
        winners = cand.where(F.col("replaced").isNull() | beats_stored)
        self._write(winners.select("trip_key", *SURVIVOR_COLUMNS, "replaced", month), "versions", batch_id, ("pickup_month",))
        # Read back, so that the batch's trips are compared with the stored ones only once.
        new = self._read("versions", VERSION_SCHEMA).where((F.col("batch_id") == batch_id) & F.col("pickup_month").isin(*months))
        plus = new.select("trip_key", *SURVIVOR_COLUMNS).withColumn("_sign", F.lit(1))
        minus = new.where(F.col("replaced").isNotNull()).select("trip_key", "replaced.*").withColumn("_sign", F.lit(-1))
        self._write(self._summary_delta(plus.unionByName(minus)), "summary_deltas", batch_id)

    def _summary_delta(self, signed: DataFrame) -> DataFrame:
        """Signed contributions of resolved survivors to each rollup cell: trips, sums, and
        counts of non-NULL values (so a cell whose values are all NULL still sums to NULL)."""
        resolved = resolve_codes(signed, self.lookups)
        cells = labelled_cells(resolved, self.lookups)
        sign = F.col("_sign")
        d15 = T.DecimalType(15, 2)
        return cells.groupBy(*[c for c in schemas.SUMMARY_KEYS if c != "quarter"]).agg(
            F.sum(sign).cast("long").alias("total_trips"),
            F.sum(F.col("total_amount") * sign).cast(d15).alias("total_revenue"),
            F.sum(F.col("tip_amount") * sign).cast(d15).alias("total_tip"),
            F.sum(F.col("trip_distance") * sign).cast(d15).alias("total_distance"),
            F.sum(F.col("total_amount").isNotNull().cast("long") * sign).alias("n_revenue"),
            F.sum(F.col("tip_amount").isNotNull().cast("long") * sign).alias("n_tip"),
            F.sum(F.col("trip_distance").isNotNull().cast("long") * sign).alias("n_distance"),
        ).withColumn("quarter", quarter_of_month("month"))

    # ----------------------------------------------------------------------------- views

    def current_survivors(self, before_batch: int | None = None, months: list[int] | None = None) -> DataFrame:
        """The survivor of every key received so far (optionally before a batch, in some months)."""
        v = self._read("versions", VERSION_SCHEMA)
        if before_batch is not None:
            v = v.where(F.col("batch_id") < before_batch)
        if months is not None:
            v = v.where(F.col("pickup_month").isin(*months)) if months else v.where(F.lit(False))
        return keep_first_per_key(v, "trip_key", SURVIVOR_COLUMNS)

    def fact(self) -> DataFrame:
        """One row per business key received, its survivor resolved against the lookups."""
        rows = fact_rows(resolve_codes(self.current_survivors(), self.lookups))
        return rows.select(*[c for c in schemas.FACT_COLUMNS if c != "trip_id"])

    def summary(self) -> DataFrame:
        d = self._read("summary_deltas", SUMMARY_DELTA)
        agg = d.groupBy(*schemas.SUMMARY_KEYS).agg(
            F.sum("total_trips").alias("trips"),
            F.sum("total_revenue").alias("rev"),
            F.sum("total_tip").alias("tip"),
            F.sum("total_distance").alias("dist"),
            F.sum("n_revenue").alias("n_rev"),
            F.sum("n_tip").alias("n_tip"),
            F.sum("n_distance").alias("n_dist"),
        ).where(F.col("trips") > 0)
        d15 = T.DecimalType(15, 2)
        return agg.select(
            *schemas.SUMMARY_KEYS,
            F.col("trips").cast("int").alias("total_trips"),
            F.when(F.col("n_rev") > 0, F.col("rev")).cast(d15).alias("total_revenue"),
            F.when(F.col("n_tip") > 0, F.col("tip")).cast(d15).alias("total_tip"),
            F.when(F.col("n_dist") > 0, F.col("dist")).cast(d15).alias("total_distance"),
        )

    def quarantine(self) -> DataFrame:
        return self._read("quarantine", QUARANTINE).select(*QUARANTINE.fieldNames())

    def progress(self) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("source_file", T.StringType()),
                T.StructField("received_rows", T.LongType()),
                T.StructField("valid_rows", T.LongType()),
                T.StructField("max_line", T.LongType()),
            ]
        )
        p = self._read("progress", schema)
        return p.groupBy("source_file").agg(
            F.sum("received_rows").alias("received_rows"),
            F.sum("valid_rows").alias("valid_rows"),
            F.max("max_line").alias("max_line"),
        ).select(
            "source_file",
            "received_rows",
            "valid_rows",
            (F.col("received_rows") - F.col("valid_rows")).alias("rejected_rows"),
            "max_line",
        )

    # ----------------------------------------------------------------------------- running

    def start(self, available_now: bool = True):
        """Start the streaming query; with ``available_now`` it stops once all landed files are in."""
        writer = self.source().writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def run_until_caught_up(self) -> None:
        query = self.start(available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


QUARANTINE = T.StructType(list(schemas.TRIP_RECORDS.fields) + [T.StructField("reason", T.StringType(), True)])

# A version keeps the stored survivor that it replaced, if any.
VERSION_SCHEMA = T.StructType(
    [
        *schemas.SILVER_TRIPS.fields,
        T.StructField("replaced", T.StructType([schemas.SILVER_TRIPS[c] for c in SURVIVOR_COLUMNS]), True),
        T.StructField("pickup_month", T.IntegerType(), True),
    ]
)

SUMMARY_DELTA = T.StructType(
    [T.StructField(k, t, True) for k, t in [
        ("year", T.IntegerType()), ("quarter", T.IntegerType()), ("month", T.IntegerType()),
        ("pickup_borough", T.StringType()), ("dropoff_borough", T.StringType()), ("payment_type", T.StringType()),
        ("total_trips", T.LongType()), ("total_revenue", T.DecimalType(15, 2)), ("total_tip", T.DecimalType(15, 2)),
        ("total_distance", T.DecimalType(15, 2)), ("n_revenue", T.LongType()), ("n_tip", T.LongType()), ("n_distance", T.LongType()),
    ]]
)


def labelled_cells(trips: DataFrame, lookups: Lookups) -> DataFrame:
    """Trips with their rollup cell: pickup year and month, both borough labels, payment name."""
    with_month = trips.select("*", F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month"))
    labelled = attach_zone_labels(
        with_month, lookups.zones, {"pickup_location_id": "pickup", "dropoff_location_id": "dropoff"}, labels=("borough",)
    )
    return attach_label(labelled, lookups.payment_types, "payment_type_id", "payment_type_name", "payment_type", "payment_type_label").drop(
        "payment_type"
    ).withColumnRenamed("payment_type_label", "payment_type")


# ------------------------------------------------------------------------------------------------- jobs


def land_trip_lines(trip_lines: DataFrame, landing_dir: str, mode: str = "overwrite") -> None:
    """Write landed trip lines as Parquet files in one folder per source file, the layout of a landing
    area that the stream picks up file by file. Only a source file of over a million lines gives several."""
    part = F.floor(F.col("line_number") / LINES_PER_FILE)
    writer = trip_lines.repartition("source_file", part).write.mode(mode).option("parquet.block.size", ROW_GROUP_BYTES)
    writer.partitionBy("source_file").parquet(landing_dir)


def batch_size(spark: SparkSession, landing_dir: str, at_least: int) -> int:
    """Files per micro-batch with which the files landed so far take ``BACKLOG_BATCHES`` batches at most.

    Every batch compares its trips with the stored ones of the same months, so a backlog taken in
    batches of a fixed size would cost the square of its length.
    """
    files = len(spark.read.schema(schemas.TRIP_RECORDS).parquet(landing_dir).inputFiles())
    return max(at_least, -(-files // BACKLOG_BATCHES))


def stream_over_source(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR, files_per_batch: int = 4) -> TripStream:
    """Land every trip line of a source folder and stream it through to the end, in batches of
    ``files_per_batch`` files, or more where many have landed."""
    from starflow.plans.batch import lookups_from_inputs
    from starflow.session import new_work_dir
    from starflow.sources.tables import InputTables

    tables = InputTables(spark, source_dir)
    root = new_work_dir(spark, "trip-stream")
    land_trip_lines(tables.trip_records, f"{root}/landing")
    size = batch_size(spark, f"{root}/landing", files_per_batch)
    stream = TripStream(spark, f"{root}/landing", f"{root}/state", lookups_from_inputs(tables), year, size)
    stream.run_until_caught_up()
    return stream


def stream_trip_ingest(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Stream every landed line through the ingestion and return the fact it keeps."""
    return stream_over_source(spark, source_dir, year).fact()


def stream_trip_summary(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Stream every landed line through the ingestion and return the rollup it keeps current."""
    return stream_over_source(spark, source_dir, year).summary()


def stream_rejected_rows(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Stream every landed line through the ingestion and return the quarantined lines."""
    return stream_over_source(spark, source_dir, year).quarantine()


def stream_file_progress(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Stream every landed line through the ingestion and return per-file progress."""
    return stream_over_source(spark, source_dir, year).progress()
