"""Timestamp literals and the printed time formats of reports and prompts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_FORMAT = "yyyy-MM-dd HH:mm:ss"
LONG_LOCAL_FORMAT = "EEEE, MMMM d yyyy HH:mm:ss"


def as_datetime(value: datetime | str) -> datetime:
    return value if isinstance(value, datetime) else datetime.fromisoformat(str(value))


def ntz(value: datetime | str) -> Column:
    """A wall-clock timestamp literal (TIMESTAMP_NTZ), independent of the session time zone, so
    that comparisons against stored columns are pushed down to the Parquet scan."""
    return F.lit(as_datetime(value).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def report_text(value: datetime | str) -> str:
    return as_datetime(value).strftime("%Y-%m-%d %H:%M:%S")


def shift(value: datetime | str, **delta) -> datetime:
    return as_datetime(value) + timedelta(**delta)


def format_report_time(ts: Column) -> Column:
    return F.date_format(ts, REPORT_FORMAT)


def format_local_time(ts: Column) -> Column:
    """'Tuesday, April 25 2023 13:50:26' from a wall-clock timestamp (no shift)."""
    return F.date_format(ts, LONG_LOCAL_FORMAT)


def weekday_name(ts: Column) -> Column:
    """English weekday name ('Monday' ... 'Sunday')."""
    return F.date_format(ts, "EEEE")


def seconds_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def parse_clock(text: str) -> int:
    """Seconds since midnight of an 'H:M:S' string."""
    h, m, s = (int(p) for p in text.split(":"))
    return h * 3600 + m * 60 + s
