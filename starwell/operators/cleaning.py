"""Row cleaning: drop incomplete rows, cut timestamps to days, rename between vocabularies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwell.functions.dates import day_of


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep only rows with no NULL (or NaN) in any column, or in ``subset`` when given.

    Every column counts, including ones a later step never loads: clean first, project afterwards.
    An empty string, white space or the text ``NA`` is a value here.
    """
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def incomplete_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """The complement of ``drop_incomplete``: rows with at least one NULL, plus a ``null_columns``
    text naming the NULL columns, comma-separated, in column order."""
    cols = list(subset) if subset else df.columns
    flags = [F.when(_is_missing(df, c), F.lit(c)) for c in cols]
    return (
        df.withColumn("null_columns", F.concat_ws(",", *flags))
        .where(F.col("null_columns") != "")
    )


def _is_missing(df: DataFrame, c: str):
    dtype = df.schema[c].dataType.typeName()
    if dtype in ("double", "float"):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def normalize_dates(df: DataFrame, columns: Mapping[str, str], fmt: str | None = None) -> DataFrame:
    """Replace each timestamp column by its calendar day, under a new name, in the same position.

    ``columns`` maps the old name to the new one, e.g. ``{"sale_date": "sale_day"}``. A NULL stays
    NULL. With ``fmt``, text is parsed with that pattern; otherwise ISO text and timestamps are cut.
    """
    out = []
    for c in df.columns:
        if c in columns:
            out.append(day_of(c, fmt).alias(columns[c]))
        else:
            out.append(F.col(c))
    return df.select(*out)


def rename_columns(df: DataFrame, mapping: Mapping[str, str], only_mapped: bool = True) -> DataFrame:
    """Select and rename columns by ``mapping`` (old -> new), in mapping order.

    With ``only_mapped`` other columns are dropped; otherwise they follow, unchanged.
    """
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {', '.join(missing)}")
    cols = [F.col(f"`{old}`").alias(new) for old, new in mapping.items()]
    if not only_mapped:
        cols += [F.col(f"`{c}`") for c in df.columns if c not in mapping]
    return df.select(*cols)
