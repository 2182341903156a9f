"""Table layouts of the trip warehouse and of its inputs.

Every table has a fixed, declared schema; nothing is inferred. Raw meter
fields land as text and are typed by the cleaning step.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twenty meter fields of a trip file, in file order, as the sender names them.
RAW_TRIP_FIELDS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
]

# How each raw field becomes a typed warehouse column: (raw name, warehouse name, reading rule).
# Rules: "whole" whole-number text only; "number_to_int" any decimal number truncated toward
# zero; "decimal(p,s)" rounded decimal; "timestamp" yyyy-MM-dd HH:mm:ss wall clock; "text" as given.
TRIP_CAST_SPEC = [
    ("VendorID", "vendor_id", "whole"),
    ("tpep_pickup_datetime", "pickup_datetime", "timestamp"),
    ("tpep_dropoff_datetime", "dropoff_datetime", "timestamp"),
    ("passenger_count", "passenger_count", "number_to_int"),
    ("trip_distance", "trip_distance", "decimal(8,2)"),
    ("RatecodeID", "rate_code_id", "number_to_int"),
    ("store_and_fwd_flag", "store_and_fwd_flag", "text"),
    ("PULocationID", "pickup_location_id", "whole"),
    ("DOLocationID", "dropoff_location_id", "whole"),
    ("payment_type", "payment_type", "whole"),
    ("fare_amount", "fare_amount", "decimal(10,2)"),
    ("extra", "extra", "decimal(10,2)"),
    ("mta_tax", "mta_tax", "decimal(10,2)"),
    ("tip_amount", "tip_amount", "decimal(10,2)"),
    ("tolls_amount", "tolls_amount", "decimal(10,2)"),
    ("improvement_surcharge", "improvement_surcharge", "decimal(10,2)"),
    ("total_amount", "total_amount", "decimal(10,2)"),
    ("congestion_surcharge", "congestion_surcharge", "decimal(10,2)"),
    ("Airport_fee", "airport_fee", "decimal(10,2)"),
    ("cbd_congestion_fee", "cbd_congestion_fee", "decimal(10,2)"),
]

# Raw fields joined, in this order, into the trip business key.
BUSINESS_KEY_FIELDS = [
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "VendorID",
    "trip_distance",
    "total_amount",
]
BUSINESS_KEY_SEPARATOR = "|"

TYPED_TRIP_COLUMNS = [name for _, name, _ in TRIP_CAST_SPEC]

# Survivor order among rows sharing a business key: the two times first, then the rest.
DEDUP_ORDER = ["pickup_datetime", "dropoff_datetime"] + [
    c for c in TYPED_TRIP_COLUMNS if c not in ("pickup_datetime", "dropoff_datetime")
]

# Widths of the warehouse's text columns.
RAW_FIELD_WIDTH = 50
LABEL_WIDTH = 100
BUSINESS_KEY_WIDTH = 200

LOAD_STATUSES = ("RUNNING", "SUCCESS", "FAILED")

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_TS = T.TimestampNTZType()
_D82 = T.DecimalType(8, 2)
_D102 = T.DecimalType(10, 2)
_D152 = T.DecimalType(15, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRIP_RECORDS = _struct(("source_file", _S), ("line_number", _L), *[(f, _S) for f in RAW_TRIP_FIELDS])

STAGE_TRIPS = _struct(*[(f, _S) for f in RAW_TRIP_FIELDS])


def _typed_type(rule: str) -> T.DataType:
    if rule in ("whole", "number_to_int"):
        return _I
    if rule == "timestamp":
        return _TS
    if rule == "text":
        return _S
    if rule.startswith("decimal("):
        p, s = rule[len("decimal(") : -1].split(",")
        return T.DecimalType(int(p), int(s))
    raise ValueError(f"unknown reading rule {rule!r}")


TYPED_TRIP_FIELDS = [(name, _typed_type(rule)) for _, name, rule in TRIP_CAST_SPEC]

SILVER_TRIPS = _struct(*TYPED_TRIP_FIELDS, ("trip_key", _S))

ZONE_LOOKUP = _struct(("location_id", _I), ("borough", _S), ("zone", _S), ("service_zone", _S))
PAYMENT_TYPES = _struct(("payment_type_id", _I), ("payment_type_name", _S))
RATE_CODES = _struct(("rate_code_id", _I), ("rate_code_name", _S))

DIM_DATETIME = _struct(
    ("datetime_id", _L),
    ("full_datetime", _TS),
    ("date", T.DateType()),
    ("year", _I),
    ("quarter", _I),
    ("month", _I),
    ("day", _I),
    ("hour", _I),
    ("minute", _I),
    ("day_of_week", _I),
    ("is_weekend", T.BooleanType()),
)

FACT_TRIP = _struct(
    ("trip_id", _L),
    ("trip_key", _S),
    ("pickup_datetime_id", _L),
    ("dropoff_datetime_id", _L),
    ("pickup_location_id", _I),
    ("dropoff_location_id", _I),
    ("payment_type_id", _I),
    ("rate_code_id", _I),
    ("vendor_id", _I),
    ("passenger_count", _I),
    ("trip_distance", _D82),
    ("fare_amount", _D102),
    ("tip_amount", _D102),
    ("extra", _D102),
    ("mta_tax", _D102),
    ("tolls_amount", _D102),
    ("improvement_surcharge", _D102),
    ("congestion_surcharge", _D102),
    ("airport_fee", _D102),
    ("cbd_congestion_fee", _D102),
    ("total_amount", _D102),
)
FACT_COLUMNS = FACT_TRIP.fieldNames()

SUMMARY_KEYS = ["year", "quarter", "month", "pickup_borough", "dropoff_borough", "payment_type"]
TRIP_SUMMARY = _struct(
    ("year", _I),
    ("quarter", _I),
    ("month", _I),
    ("pickup_borough", _S),
    ("dropoff_borough", _S),
    ("payment_type", _S),
    ("total_trips", _I),
    ("total_revenue", _D152),
    ("total_tip", _D152),
    ("total_distance", _D152),
)

# One state change of a load attempt; the current state of an attempt is its last event.
LOAD_EVENTS = _struct(
    ("load_id", _L),
    ("event_seq", _I),
    ("load_year", _I),
    ("load_month", _I),
    ("status", _S),
    ("rows_loaded", _L),
    ("rows_inserted", _L),
    ("event_at", _TS),
    ("source_file_name", _S),
    ("error_message", _S),
)

LOAD_ENTRY = _struct(
    ("load_id", _L),
    ("load_year", _I),
    ("load_month", _I),
    ("status", _S),
    ("rows_loaded", _I),
    ("rows_inserted", _I),
    ("load_date", _TS),
    ("source_file_name", _S),
    ("error_message", _S),
)

FILE_MANIFEST = _struct(
    ("delivery_id", _L),
    ("source_file", _S),
    ("load_year", _I),
    ("load_month", _I),
    ("file_path", _S),
    ("arrived_at", _TS),
    ("declared_lines", _L),
)

TRIP_FILES = _struct(
    ("file_id", _L),
    ("source_file", _S),
    ("load_year", _I),
    ("load_month", _I),
    ("file_path", _S),
    ("content", _S),
)

ZONE_FILES = _struct(("edition_id", _L), ("source_file", _S), ("content", _S))
TRIP_DIGESTS = _struct(
    ("year", _I), ("month", _I), ("pickup_borough", _S), ("trips", _L), ("totals", T.BinaryType()), ("routes", T.BinaryType())
)
REPLACED_LOADS = _struct(("load_id", _L), ("replaced_by", _L))
REWRITTEN_MONTHS = _struct(("pickup_month", _I), ("rewrite_id", _L))
FAILED_EDITIONS = _struct(("edition_id", _L), ("source_file", _S), ("reason", _S))

INPUT_LOAD_EVENTS = _struct(
    ("event_id", _L),
    ("load_id", _L),
    ("event_seq", _I),
    ("load_year", _I),
    ("load_month", _I),
    ("status", _S),
    ("rows_loaded", _L),
    ("event_at", _TS),
    ("source_file_name", _S),
    ("error_message", _S),
)
