"""Column functions: tolerant readers of meter text, calendar parts and business keys.

All are built from Spark SQL expressions, so they stay inside whole-stage codegen.
"""

from starflow.functions.calendar import (
    date_parts,
    day_of_week,
    is_weekend,
    minute_floor,
    minute_key,
    minute_key_month,
    month_of_minute_key,
    period_label,
    quarter_of_month,
    year_of_minute_key,
    zero_pad,
)
from starflow.functions.keys import business_key, concat_null_safe
from starflow.functions.parsing import (
    read_field,
    try_decimal,
    try_int,
    try_int_via_number,
    try_timestamp,
)

__all__ = [
    "business_key",
    "concat_null_safe",
    "date_parts",
    "day_of_week",
    "is_weekend",
    "minute_floor",
    "minute_key",
    "minute_key_month",
    "month_of_minute_key",
    "period_label",
    "quarter_of_month",
    "read_field",
    "try_decimal",
    "try_int",
    "try_int_via_number",
    "try_timestamp",
    "year_of_minute_key",
    "zero_pad",
]
