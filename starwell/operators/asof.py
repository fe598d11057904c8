"""As-of lookups: the value that was last known at the time of each row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwell.operators.lookups import fits_broadcast


def as_of_lookup(rows: DataFrame, known: DataFrame, on: str, at: str, since: str, columns: Sequence[str]) -> DataFrame:
    """``rows`` with the ``columns`` of the last row of ``known`` for the same ``on`` whose ``since`` is not after ``at``.

    ``known`` has at most one row per ``on`` and ``since``. Each of its rows holds until the next one, so every row meets at
    most one. Rows without a match get NULLs. The values are broadcast if they are counted to be few; otherwise both sides
    are sorted once by ``on``, and adaptive execution splits the rows of a very frequent key over several tasks.
    """
    until = F.lead(since).over(Window.partitionBy(on).orderBy(since))
    spans = known.where(F.col(on).isNotNull()).select(F.col(on).alias("_on"), F.col(since).alias("_since"), until.alias("_until"), *columns)
    if fits_broadcast(spans, spans.count()):
        spans = F.broadcast(spans)
    holds = (F.col(on) == F.col("_on")) & (F.col(at) >= F.col("_since")) & (F.col("_until").isNull() | (F.col(at) < F.col("_until")))
    return rows.join(spans, holds, "left").select(*[rows[c] for c in rows.columns], *[spans[c] for c in columns])
