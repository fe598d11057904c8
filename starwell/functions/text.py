"""Text cell handling shared by the CSV and workbook readers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwell.schemas import MISSING_VALUE_TEXTS


def missing_as_null(c: str | Column, tokens: Iterable[str] = MISSING_VALUE_TEXTS) -> Column:
    """NULL when the text is exactly one of ``tokens`` (the empty text included); else unchanged.

    White space is kept, so ``' NA'`` stays a value.
    """
    col = F.col(c) if isinstance(c, str) else c
    tokens = list(tokens)
    if not tokens:
        return col
    return F.when(col.isin(tokens), F.lit(None).cast("string")).otherwise(col)
