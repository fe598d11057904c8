"""Date expressions: days of timestamps, calendar keys, and spreadsheet day serials."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day 0 of spreadsheet date serials (the 1900 date system as spreadsheets count it).
SERIAL_EPOCH = "1899-12-30 00:00:00"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def day_of(c: str | Column, fmt: str | None = None) -> Column:
    """The calendar day of a timestamp, date or text; zone-less, so no shift applies."""
    col = F.col(c) if isinstance(c, str) else c
    return F.to_date(col, fmt) if fmt else F.to_date(col)


def date_key(day: str | Column) -> Column:
    """yyyyMMdd surrogate key of a day: year * 10000 + month * 100 + day."""
    d = F.col(day) if isinstance(day, str) else day
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def start_of_next_day(day) -> Column:
    """Midnight after the given day, as a zone-less timestamp literal bound for scans."""
    return F.lit(day).cast("date").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")


def serial_to_timestamp(serial_text: Column) -> Column:
    """A spreadsheet day serial (days since 1899-12-30, fraction as time of day) as a timestamp.

    The serial is read as an exact decimal and rounded to whole seconds, half away from zero.
    """
    seconds = F.round(serial_text.cast("decimal(20,10)") * F.lit(86400), 0).cast("bigint")
    return F.timestamp_add("SECOND", seconds, F.lit(SERIAL_EPOCH).cast("timestamp_ntz"))
