"""Minute keys and calendar attributes of zone-less wall-clock times.

Everything is computed from the extracted year, month, day, hour and minute
fields, so results never depend on the session time zone: 02:30 on a
daylight-saving day stays 02:30.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_floor(ts: str | Column) -> Column:
    """The time with its seconds dropped, still a ``timestamp_ntz``."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.lit(0)
    )


def minute_key(ts: str | Column) -> Column:
    """``yyyyMMddHHmm`` of the time as a bigint, e.g. 202501041000."""
    t = _col(ts)
    return (
        F.year(t).cast("bigint") * 100000000
        + F.month(t).cast("bigint") * 1000000
        + F.dayofmonth(t).cast("bigint") * 10000
        + F.hour(t).cast("bigint") * 100
        + F.minute(t).cast("bigint")
    )


def minute_key_month(key: str | Column) -> Column:
    """``yyyyMM`` of a minute key, the partition value of month-partitioned tables."""
    return (_col(key) / F.lit(1000000)).cast("int")


def year_of_minute_key(key: str | Column) -> Column:
    return (_col(key) / F.lit(100000000)).cast("int")


def month_of_minute_key(key: str | Column) -> Column:
    return F.pmod((_col(key) / F.lit(1000000)).cast("bigint"), F.lit(100)).cast("int")


def quarter_of_month(month: str | Column) -> Column:
    return ((_col(month) + F.lit(2)) / F.lit(3)).cast("int")


def day_of_week(ts: str | Column) -> Column:
    """1 = Sunday to 7 = Saturday."""
    return F.dayofweek(_col(ts))


def is_weekend(ts: str | Column) -> Column:
    return F.dayofweek(_col(ts)).isin(1, 7)


def date_parts(ts: str | Column) -> dict[str, Column]:
    """The calendar dimension's attributes of a minute, keyed by column name."""
    t = _col(ts)
    return {
        "datetime_id": minute_key(t),
        "full_datetime": minute_floor(t),
        "date": t.cast("date"),
        "year": F.year(t),
        "quarter": F.quarter(t),
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "hour": F.hour(t),
        "minute": F.minute(t),
        "day_of_week": day_of_week(t),
        "is_weekend": is_weekend(t),
    }


def zero_pad(value: str | Column, width: int = 2) -> Column:
    """An integer as text, left-padded with zeros (month 3 becomes ``03``)."""
    return F.format_string(f"%0{width}d", _col(value))


def period_label(year: str | Column, month: str | Column) -> Column:
    """``yyyy-MM`` of a year and month, the label a monthly trip file carries in its name."""
    return F.concat(_col(year).cast("string"), F.lit("-"), zero_pad(month, 2))


def wall_seconds_between(start: Column, end: Column) -> Column:
    """Seconds from one wall-clock time to another, each day having 86,400 whatever the clocks do."""

    def of_day(t: Column) -> Column:
        return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)

    return F.date_diff(F.to_date(end), F.to_date(start)).cast("bigint") * 86400 + of_day(end) - of_day(start)
