"""Dimension operators: the calendar and Type 1 upserts.

An upsert is computed as a DataFrame (Parquet has no MERGE) and then rewritten in full. Each result
row carries ``_change``: ``inserted``, ``updated``, ``unchanged`` or ``kept_absent``, so that the
same computation serves the load, its run summary and the change report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwell.functions.dates import date_key

CHANGE = "_change"
INSERTED, UPDATED, UNCHANGED, KEPT_ABSENT = "inserted", "updated", "unchanged", "kept_absent"


def calendar(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end`` (both included): date_key (yyyyMMdd), calendar_date.

    Days are generated from a distributed range, not from one array in one task.
    """
    bounds = spark.createDataFrame([(str(start), str(end))], "s string, e string").select(
        F.to_date("s").alias("s"), F.to_date("e").alias("e")
    )
    n_days = bounds.select(F.datediff("e", "s")).first()[0]
    if n_days is None or n_days < 0:
        return spark.createDataFrame([], "date_key int, calendar_date date")
    return (
        spark.range(0, n_days + 1)
        .select(F.date_add(F.lit(str(start)).cast("date"), F.col("id").cast("int")).alias("calendar_date"))
        .select(date_key("calendar_date").alias("date_key"), "calendar_date")
    )


def calendar_like(spark: SparkSession, days: DataFrame, date_col: str = "calendar_date") -> DataFrame:
    """A gap-free calendar spanning the first to the last day of an existing calendar table."""
    lo, hi = days.agg(F.min(date_col), F.max(date_col)).first()
    if lo is None:
        return spark.createDataFrame([], "date_key int, calendar_date date")
    return calendar(spark, lo, hi)


def latest_per_key(source: DataFrame, key: str, order_by: str, columns: Sequence[str]) -> DataFrame:
    """The row with the largest ``order_by`` for each key: the last source row wins.

    Uses ``max_by`` over a struct, which aggregates map-side before the shuffle, so a key with many
    rows is reduced in every task before it reaches one.
    """
    attrs = [c for c in columns if c != key]
    return (
        source.groupBy(key)
        .agg(F.max_by(F.struct(*attrs), F.col(order_by)).alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in attrs])
    )


def history(rows: DataFrame, key: str, columns: Sequence[str], version: str, order_by: str) -> DataFrame:
    """The attributes of each key over the versions: one row per unbroken run of equal attributes.

    ``rows`` are the complete rows of all versions; within one, the row with the largest ``order_by``
    wins. A key missing from a version keeps its attributes. ``valid_from`` is the run's first version,
    ``valid_to`` its last, and NULL while the run lasts. Rows are reduced to one per key and version
    before they are put in order, so a key has at most as many rows as there are versions.
    """
    attrs = [c for c in columns if c != key]
    last = rows.groupBy(key, version).agg(F.max_by(F.struct(*attrs), F.col(order_by)).alias("_row"))
    by_key = Window.partitionBy(key).orderBy(version)
    starts = last.withColumn("_before", F.lag("_row").over(by_key)).where(~F.col("_row").eqNullSafe(F.col("_before")))
    return starts.select(key, *[F.col(f"_row.{c}").alias(c) for c in attrs], F.col(version).cast("int").alias("valid_from"),
                         (F.lead(version).over(by_key) - 1).cast("int").alias("valid_to"))


def upsert(target: DataFrame, latest: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Type 1 upsert of ``target`` by ``latest`` (unique on ``key``): the new dimension plus ``_change``.

    Source rows replace the target row of their key or are added; target keys absent from the
    source stay. Nothing is deleted and no history is kept. Attributes compare NULL-safe and exact.
    """
    attrs = [c for c in columns if c != key]
    t = target.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_t_{c}") for c in attrs], F.lit(True).alias("_in_t"))
    s = latest.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_s_{c}") for c in attrs], F.lit(True).alias("_in_s"))
    j = t.join(s, "_k", "full_outer")
    same = F.lit(True)
    for c in attrs:
        same = same & F.col(f"_t_{c}").eqNullSafe(F.col(f"_s_{c}"))
    change = (
        F.when(F.col("_in_t").isNull(), F.lit(INSERTED))
        .when(F.col("_in_s").isNull(), F.lit(KEPT_ABSENT))
        .when(same, F.lit(UNCHANGED))
        .otherwise(F.lit(UPDATED))
    )
    from_source = F.col("_in_s").isNotNull()
    out = [F.col("_k").alias(key)]
    for c in attrs:
        out.append(F.when(from_source, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
    return j.select(*out, change.alias(CHANGE)).select(*columns, CHANGE)


def update_matched(target: DataFrame, latest: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The target with each row whose key is in the source replaced by the source row; none added."""
    return upsert(target, latest, key, columns).where(F.col(CHANGE) != INSERTED).drop(CHANGE)


def insert_unmatched(target: DataFrame, latest: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Source rows whose key is not yet in the target."""
    return latest.select(*columns).join(target.select(key), key, "left_anti")
