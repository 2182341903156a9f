"""Totals and estimates for any period, derived from small stored tables instead of the trips.

Sums of the monthly summary can be added up to any coarser level, so all subtotals come from it
in one pass. Medians and distinct counts can't be added up. For these the warehouse stores one
digest per pickup month and borough, and digests merge into those of quarters and years.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.functions import month_of_minute_key, quarter_of_month, year_of_minute_key
from starflow.operators.cleaning import DEFAULT_YEAR
from starflow.operators.lookups import attach_zone_labels
from starflow.plans.loads import BUILD_TRIP_SUMMARY_SQL, full_warehouse, warehouse_lookups
from starflow.sources.warehouse import Warehouse

TIME = ["year", "quarter", "month"]
LABELS = {"by_pickup": "pickup_borough", "by_dropoff": "dropoff_borough", "by_payment": "payment_type"}
# Each level of time with each choice of labels: 32 ways to group.
LEVELS = [TIME[:n] + list(labels) for n in range(4) for labels in product(*[(c, None) for c in LABELS.values()])]
LEVELS = [[c for c in level if c] for level in LEVELS]
SUMS = {"total_revenue": "decimal(17,2)", "total_tip": "decimal(17,2)", "total_distance": "decimal(17,2)"}

# Ranks are off by less than 0.3% of a group's trips, distinct routes by about 0.8%.
QUANTILE_K, DISTINCT_LG_K = 2000, 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

SUMMARY_SUBTOTALS_SQL = f"""
SELECT CASE grouping(year) + grouping(quarter) + grouping(month)
         WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 2 THEN 'year' ELSE 'all' END AS time_level,
       grouping(pickup_borough) = 0 AS by_pickup, grouping(dropoff_borough) = 0 AS by_dropoff,
       grouping(payment_type) = 0 AS by_payment, year, quarter, month, pickup_borough, dropoff_borough, payment_type,
       CAST(sum(total_trips) AS BIGINT) AS total_trips,
       {", ".join(f"CAST(sum({c}) AS {t}) AS {c}" for c, t in SUMS.items())}
FROM ({BUILD_TRIP_SUMMARY_SQL}) s
GROUP BY GROUPING SETS ({", ".join(f"({', '.join(level)})" for level in LEVELS)})
HAVING count(*) > 0
"""


def subtotals(summary: DataFrame) -> DataFrame:
    """Every subtotal of the summary, from the grand total to its own rows.

    ``time_level`` and the ``by_`` columns name the level, so a missing label (NULL where its ``by_``
    column is true) is told apart from a total over all labels.
    """
    coarser = sum((F.grouping(c).cast("int") for c in TIME), F.lit(0))
    level = F.element_at(F.array(*[F.lit(v) for v in ("month", "quarter", "year", "all")]), coarser + 1)
    totals = summary.groupingSets(LEVELS, *TIME, *LABELS.values()).agg(
        level.alias("time_level"),
        *[(F.grouping(c) == 0).alias(by) for by, c in LABELS.items()],
        F.sum("total_trips").alias("total_trips"),
        *[F.sum(c).cast(t).alias(c) for c, t in SUMS.items()],
    )
    # An empty summary still has a grand total, of no trips.
    return totals.where("total_trips is not null").select(
        "time_level", *LABELS, *TIME, *LABELS.values(), "total_trips", *SUMS
    )


def summary_subtotals(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every subtotal that a reader of the dashboard can drill down to."""
    return subtotals(full_warehouse(spark, source_dir, year).read("fact_trip_summary"))


def refresh_digests(wh: Warehouse, months: list[int] | None = None) -> None:
    """Store the digests of the given ``yyyyMM`` pickup months, or of the whole fact.

    A digest holds the number of trips, a sketch of their totals in cents, and one of the routes served.
    """
    fact = wh.read("fact_trip") if months is None else wh.read_months("fact_trip", months)
    trips = attach_zone_labels(fact, warehouse_lookups(wh, require_rows=False).zones, {"pickup_location_id": "pickup"}, ("borough",), "left")
    digests = trips.groupBy(
        year_of_minute_key("pickup_datetime_id").alias("year"), month_of_minute_key("pickup_datetime_id").alias("month"), "pickup_borough"
    ).agg(
        F.count("*").alias("trips"),
        F.kll_sketch_agg_bigint((F.col("total_amount") * 100).cast("bigint"), QUANTILE_K).alias("totals"),
        F.hll_sketch_agg(F.concat_ws(">", "pickup_location_id", "dropoff_location_id"), DISTINCT_LG_K).alias("routes"),
    )
    wh.overwrite_partitions("trip_digests", digests.repartition("year", "month"))


def estimates(digests: DataFrame) -> DataFrame:
    """Trips, typical and high totals and routes served per month, quarter and year and pickup borough."""
    dated = digests.withColumn("quarter", quarter_of_month("month"))
    out = []
    for n, period in enumerate(("year", "quarter", "month"), 1):
        merged = dated.groupBy(*TIME[:n], "pickup_borough").agg(
            F.sum("trips").alias("trips"), F.kll_merge_agg_bigint("totals").alias("totals"), F.hll_union_agg("routes").alias("routes")
        )
        values = [
            (F.kll_sketch_get_quantile_bigint("totals", F.lit(q)) / F.lit(100).cast("decimal(3,0)")).cast("decimal(10,2)").alias(name)
            for name, q in QUANTILES.items()
        ]
        time = [F.col(c) if c in TIME[:n] else F.lit(None).cast("int").alias(c) for c in TIME]
        out.append(merged.select(
            F.lit(period).alias("period"), *time, "pickup_borough", "trips", *values, F.hll_sketch_estimate("routes").cast("double").alias("routes")
        ))
    return out[0].union(out[1]).union(out[2])


def period_trip_estimates(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Store the digests of the full fact, then estimate every period from them alone."""
    wh = full_warehouse(spark, source_dir, year)
    refresh_digests(wh)
    return estimates(wh.read("trip_digests"))
