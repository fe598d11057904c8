"""High-water marks of the facts and the strict date filter of incremental loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwell.functions.dates import start_of_next_day


def high_water_mark(fact: DataFrame, calendar: DataFrame, alias: str = "mark") -> DataFrame:
    """One row: the latest calendar_date among facts whose date_key is a calendar key; NULL if none.

    It is the latest date, not the largest key, and facts with a NULL or unknown key never count.
    Only ``date_key`` is read from the fact, and it is reduced to its distinct values map-side
    (at most one row per day and task) before it meets the calendar, so neither side of the join
    grows with the facts and no size has to be assumed for a broadcast.
    """
    days = fact.select("date_key").where(F.col("date_key").isNotNull()).distinct()
    return (
        days.join(calendar.select("date_key", "calendar_date"), "date_key", "inner")
        .agg(F.max("calendar_date").alias(alias))
    )


def newer_than(df: DataFrame, day_col: str, mark: dt.date | None, timestamp_col: str | None = None) -> DataFrame:
    """Rows whose day is strictly after ``mark``; all rows when there is no mark.

    With ``timestamp_col`` the bound is also stated on the raw timestamp, so that it reaches the
    Parquet scan as a pushed filter and skips row groups that hold only older days.
    """
    if mark is None:
        return df
    cond = F.col(day_col) > F.lit(mark)
    if timestamp_col:
        cond = (F.col(timestamp_col) >= start_of_next_day(mark)) & cond
    return df.where(cond)
