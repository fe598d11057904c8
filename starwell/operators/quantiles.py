"""Quantiles from small summaries that can be stored and combined.

A summary divides the sorted values of a group into cells of equal size and keeps, for each, the largest value and
the number of rows. A value that reaches over the edge of a cell has an entry of its own. So a value is uncertain by less than a
cell in every summary, and by the same share of all rows however many summaries are combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 400


def summarise(rows: DataFrame, by: Sequence[str], value: str, cells: int = CELLS) -> DataFrame:
    """``(*by, value, row_count)``: at most ``2 * cells + 1`` rows for each group. ``value`` has no NULLs."""
    counts = rows.groupBy(*by, value).agg(F.count("*").alias("_rows"))
    group = Window.partitionBy(*by)
    placed = counts.withColumn("_end", F.sum("_rows").over(group.orderBy(value))).withColumn("_all", F.sum("_rows").over(group))
    first, last = F.expr(f"(_end - _rows) * {cells} div _all"), F.expr(f"(_end * {cells} - 1) div _all")
    return (placed.groupBy(*by, first.alias("_first"), last.alias("_last"))
            .agg(F.max(value).alias(value), F.sum("_rows").alias("row_count")).drop("_first", "_last"))


def quantiles(summaries: DataFrame, by: str, value: str, percents: Sequence[int]) -> DataFrame:
    """``(by, percent, row_count, value)`` per group and percentage: a value that occurs, at most one cell off.

    At least ``percent`` percent of the group's rows have this value or a lower one, and less than that plus one cell of every
    summary have a lower one.
    """
    merged = summaries.groupBy(by, value).agg(F.sum("row_count").alias("_rows"))
    group = Window.partitionBy(by)
    placed = merged.withColumn("_upto", F.sum("_rows").over(group.orderBy(value))).withColumn("row_count", F.sum("_rows").over(group))
    asked = placed.withColumn("percent", F.explode(F.array(*[F.lit(p) for p in percents])))
    reached = asked.where(F.col("_upto") * 100 >= F.col("percent") * F.col("row_count"))
    return reached.groupBy(by, "percent", "row_count").agg(F.min(value).alias(value))
