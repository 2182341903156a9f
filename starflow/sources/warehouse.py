"""The trip warehouse: layered Parquet tables under one root folder.

Layers are folders (``stage``, ``silver``, ``gold``, ``control``). Stage and
silver are replaced by each load; dimensions and the fact only ever gain rows;
the summary is replaced or refreshed month by month; the load log is an
append-only list of events.

Large tables are partitioned by month so that loads and refreshes touch only the
months present in a batch: the fact by pickup month, the calendar by the month of
each minute, the summary by year and month.

Calendar and fact rows carry the id of the load that added them. A load first marks its id
as unpublished; its rows are read only once the log says that it succeeded, so a load that
stops anywhere leaves nothing to see. In the same way a load can replace the trips of earlier
ones: they disappear at the moment it succeeds. A rewrite does so for whole months of the fact:
it stores the month's trips anew, and once it succeeds only these and later ones are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow import schemas
from starflow.session import child_names, delete_own_path, path_exists, write_marker


@dataclass(frozen=True)
class TableSpec:
    layer: str
    name: str
    schema: T.StructType
    partition_by: tuple[str, ...] = ()
    # Stored columns kept for lineage that readers of the table do not see by default.
    lineage: tuple[tuple[str, T.DataType], ...] = ()

    @property
    def stored_schema(self) -> T.StructType:
        extra = [T.StructField(n, t, True) for n, t in self.lineage]
        extra += [T.StructField(c, T.IntegerType(), True) for c in self.partition_by if c not in self.schema.fieldNames()]
        return T.StructType(list(self.schema.fields) + extra)


# Partition column of month-partitioned tables: yyyyMM of the row's minute.
MONTH_PARTITION = "month_key"
FACT_PARTITION = "pickup_month"

# Folder of marks, one per load that is not published yet.
UNPUBLISHED = "control/unpublished_loads"

TABLES: dict[str, TableSpec] = {
    "stage": TableSpec("stage", "yellow_tripdata", schemas.STAGE_TRIPS),
    "silver": TableSpec("silver", "yellow_tripdata_clean", schemas.SILVER_TRIPS),
    # Each zone keeps the edition of the zone list that added it, if any.
    "dim_location": TableSpec("gold", "dim_location", schemas.ZONE_LOOKUP, (), (("edition_id", T.LongType()),)),
    "failed_zone_editions": TableSpec("control", "failed_zone_editions", schemas.FAILED_EDITIONS),
    "dim_payment_type": TableSpec("gold", "dim_payment_type", schemas.PAYMENT_TYPES),
    "dim_rate_code": TableSpec("gold", "dim_rate_code", schemas.RATE_CODES),
    # Each minute and each trip also keeps the id of the load that added it.
    "dim_datetime": TableSpec("gold", "dim_datetime", schemas.DIM_DATETIME, (MONTH_PARTITION,), (("load_id", T.LongType()),)),
    # A trip also keeps the latest rewrite of any month that came before it or that stored it.
    "fact_trip": TableSpec(
        "gold", "fact_trip", schemas.FACT_TRIP, (FACT_PARTITION,), (("load_id", T.LongType()), ("rewrite_id", T.LongType()))
    ),
    "fact_trip_summary": TableSpec("gold", "fact_trip_summary", schemas.TRIP_SUMMARY, ("year", "month")),
    # Sketches of each pickup month's trips, which merge into those of longer periods.
    "trip_digests": TableSpec("gold", "trip_digests", schemas.TRIP_DIGESTS, ("year", "month")),
    "etl_load_events": TableSpec("control", "etl_load_events", schemas.LOAD_EVENTS),
    "replaced_loads": TableSpec("control", "replaced_loads", schemas.REPLACED_LOADS),
    "rewritten_months": TableSpec("control", "rewritten_months", schemas.REWRITTEN_MONTHS),
}
# Tables that the first change of stored trips creates.
CREATED_LATER = ("replaced_loads", "rewritten_months")


class Warehouse:
    """Read and write the warehouse's tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._open: set[int] = set()

    def path(self, table: str) -> str:
        spec = TABLES[table]
        return f"{self.root}/{spec.layer}/{spec.name}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def hide(self, load_ids: list[int]) -> None:
        """Keep what these loads write unseen until the log says that they succeeded."""
        for load_id in load_ids:
            write_marker(self.spark, f"{self.root}/{UNPUBLISHED}/{load_id}")
        self._open.update(load_ids)

    def publish(self, load_ids: list[int]) -> None:
        """Drop the marks of loads that this run has hidden and logged as successful."""
        for load_id in self._open.intersection(load_ids):
            delete_own_path(self.spark, f"{self.root}/{UNPUBLISHED}/{load_id}")
        self._open.difference_update(load_ids)

    def replace_loads(self, old: list[int], new: int) -> None:
        """Take the trips of ``old`` loads out of the fact as soon as load ``new`` is published."""
        self.append("replaced_loads", self.spark.createDataFrame([(o, new) for o in old], schemas.REPLACED_LOADS))

    def unpublished_loads(self) -> set[int]:
        """Loads whose rows must not be seen. The log decides where a stopped run left its marks."""
        marked = {int(name) for name in child_names(self.spark, f"{self.root}/{UNPUBLISHED}")}
        if marked - self._open:
            log = self.read("etl_load_events").where((F.col("status") == "SUCCESS") & F.col("load_id").isin(*marked))
            marked -= {r["load_id"] for r in log.select("load_id").distinct().collect()} - self._open
        return marked

    def replaced_loads(self) -> set[int]:
        """Loads whose trips have been taken out of the fact."""
        if not self.exists("replaced_loads"):
            return set()
        pairs, unseen = self.read("replaced_loads").collect(), self.unpublished_loads()
        return {r["load_id"] for r in pairs if r["replaced_by"] not in unseen}

    def rewritten_months(self) -> dict[int, int]:
        """The load id of the last rewrite of each month of the fact that was rewritten."""
        if not self.exists("rewritten_months"):
            return {}
        pairs, unseen = self.read("rewritten_months").collect(), self.unpublished_loads()
        return {r[FACT_PARTITION]: r["rewrite_id"] for r in sorted(pairs, key=lambda r: r["rewrite_id"]) if r["rewrite_id"] not in unseen}

    def rewrite_months(self, months: list[int], trips: DataFrame, rewrite_id: int) -> None:
        """Let ``trips`` take the place of all trips of these months as soon as load ``rewrite_id`` is published."""
        self.append("fact_trip", trips.withColumn("rewrite_id", F.lit(rewrite_id).cast("long")))
        self.append("rewritten_months", self.spark.createDataFrame([(m, rewrite_id) for m in months], schemas.REWRITTEN_MONTHS))

    def read(self, table: str, with_partition: bool = False, with_replaced: bool = False) -> DataFrame:
        """The table's rows with its declared types; an absent table reads as empty.

        Rows of unpublished loads are left out, as are replaced trips unless ``with_replaced``.
        """
        spec = TABLES[table]
        if not self.exists(table):
            df = self.spark.createDataFrame([], spec.stored_schema)
        else:
            df = self.spark.read.schema(spec.stored_schema).parquet(self.path(table))
            if table in ("dim_datetime", "fact_trip"):
                unseen = self.unpublished_loads()
                if table == "fact_trip":
                    df = self._of_last_rewrite(df, unseen, with_replaced)
                    unseen = unseen if with_replaced else unseen | self.replaced_loads()
                if unseen:
                    df = df.where(F.col("load_id").isNull() | ~F.col("load_id").isin(*sorted(unseen)))
        if not with_partition:
            df = df.select(*spec.schema.fieldNames())
        return df

    def _of_last_rewrite(self, fact: DataFrame, unpublished: set[int], with_replaced: bool) -> DataFrame:
        """Leave out what unpublished rewrites stored and, unless ``with_replaced``, what published ones replaced."""
        if unpublished:
            fact = fact.where(F.col("rewrite_id").isNull() | ~F.col("rewrite_id").isin(*sorted(unpublished)))
        months = {} if with_replaced else self.rewritten_months()
        for rewrite_id in sorted(set(months.values())):
            rewritten = F.col(FACT_PARTITION).isin(*[m for m, r in months.items() if r == rewrite_id])
            fact = fact.where(~rewritten | (F.coalesce("rewrite_id", F.lit(0)) >= rewrite_id))
        return fact

    def read_months(self, table: str, months: list[int]) -> DataFrame:
        """Rows of the given ``yyyyMM`` partitions only (partition pruning at the scan)."""
        spec = TABLES[table]
        part = spec.partition_by[0]
        return self.read(table, with_partition=True).where(_in_list(part, months))

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace the whole table."""
        spec = TABLES[table]
        writer = _stored_columns(df, spec).write.mode("overwrite")
        if spec.partition_by:
            writer = writer.partitionBy(*spec.partition_by)
        writer.parquet(self.path(table))

    def overwrite_partitions(self, table: str, df: DataFrame) -> None:
        """Replace only the partitions present in ``df``; other partitions stay as stored."""
        spec = TABLES[table]
        (
            _stored_columns(df, spec)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*spec.partition_by)
            .parquet(self.path(table))
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows under the table's column list."""
        spec = TABLES[table]
        if table == "fact_trip" and "rewrite_id" not in df.columns:
            df = df.withColumn("rewrite_id", F.lit(max(self.rewritten_months().values(), default=None)).cast("long"))
        writer = _stored_columns(df, spec).write.mode("append")
        if spec.partition_by:
            writer = writer.partitionBy(*spec.partition_by)
        writer.parquet(self.path(table))

    def init(self, reset: bool = False) -> None:
        """Create every missing table empty; with ``reset`` replace all of them with empty ones.

        The lists of replaced loads and rewritten months are created by the first such change.
        """
        for table, spec in TABLES.items():
            found = self.exists(table)
            if found and reset or not found and table not in CREATED_LATER:
                self.overwrite(table, self.spark.createDataFrame([], spec.stored_schema))


def _stored_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The columns the table stores; lineage that ``df`` lacks is NULL."""
    lacking = [F.lit(None).cast(t).alias(n) for n, t in spec.lineage if n not in df.columns]
    return df.select("*", *lacking).select(*spec.stored_schema.fieldNames())


def _in_list(column: str, values: list[int]) -> Column:
    if not values:
        return F.lit(False)
    return F.col(column).isin(*values)
