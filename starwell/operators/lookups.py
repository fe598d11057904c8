"""Many-to-one lookups from a large table into a keyed dimension.

A lookup broadcasts the dimension only when its checked row count fits a byte budget. Beyond that it
becomes a shuffle join that splits hot keys: keys with more rows than one task should handle are
found with a map-side partial count, and their rows are spread over several join tasks while the
matching dimension row is copied to each of them. Rows are never dropped or sampled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_ROWS_PER_TASK = 2_000_000
_ROW_OVERHEAD = 24


# Bytes per value of each type in an unsafe row. Text and binary values also count at their measured length.
_TYPE_BYTES = {"boolean": 1, "byte": 1, "short": 2, "integer": 4, "date": 4, "float": 4, "long": 8,
               "double": 8, "timestamp": 8, "timestamp_ntz": 8, "string": 8, "binary": 8}


def _value_bytes(dtype: T.DataType) -> int:
    if isinstance(dtype, T.DecimalType):
        return 8 if dtype.precision <= 18 else 16
    return _TYPE_BYTES.get(dtype.typeName(), 64)


def estimated_row_bytes(schema: T.StructType) -> int:
    """A rough in-memory size of one row of ``schema`` in a broadcast hash relation."""
    return _ROW_OVERHEAD + sum(_value_bytes(f.dataType) for f in schema.fields)


def fits_broadcast(dim: DataFrame, rows: int | None, limit_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether ``rows`` rows of ``dim`` may be broadcast; unknown sizes never are.

    Texts can have any length, so their bytes are summed, but only where the number of rows would fit.
    """
    room = -1 if rows is None else limit_bytes - rows * estimated_row_bytes(dim.schema)
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)).cast("long") for f in dim.schema.fields
             if f.dataType.typeName() in ("string", "binary")]
    if room < 0 or not texts:
        return room >= 0
    return (dim.agg(F.sum(sum(texts[1:], texts[0]))).first()[0] or 0) <= room


def lookup(
    df: DataFrame,
    dim: DataFrame,
    on: str,
    columns: Sequence[str],
    dim_rows: int | None,
    how: str = "left",
    dim_on: str | None = None,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Attach ``columns`` of ``dim`` to each row of ``df`` by ``df[on] == dim[dim_on]``.

    ``dim`` must already be checked unique on its key (see ``keys.require_unique``), which also
    yields ``dim_rows``. ``how`` is ``left`` (a miss gives NULLs, the row count is kept) or
    ``inner`` (a miss drops the row). A NULL key never matches.
    """
    dim_on = dim_on or on
    small = dim.select(F.col(dim_on).alias(on), *[F.col(c) for c in columns if c != dim_on])
    if fits_broadcast(small, dim_rows, broadcast_bytes):
        return df.join(F.broadcast(small), on, how)
    return skew_aware_join(df, small, on, how, rows_per_task=rows_per_task)


def hot_keys(df: DataFrame, on: str, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Keys (NULL included) with more than ``rows_per_task`` rows, and how many tasks each needs.

    Their number is at most the row count over ``rows_per_task``, which bounds what is broadcast.
    """
    return (
        df.groupBy(on).agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > rows_per_task)
        .select(F.col(on).alias("_hot_key"), F.ceil(F.col("_rows") / rows_per_task).cast("int").alias("_salts"))
    )


def skew_aware_join(
    big: DataFrame,
    small: DataFrame,
    on: str,
    how: str = "left",
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Shuffle join of a large table to a table unique on ``on`` that splits hot keys over tasks."""
    hot = hot_keys(big, on, rows_per_task)
    # The hot-key list is bounded by rows / rows_per_task and so is safe to broadcast.
    hot_b = F.broadcast(hot)
    # The salt comes from the row's contents alone, so a task repeated after a lost executor sends
    # every row to the same join task as before. Identical rows share a salt, which costs balance,
    # not correctness.
    row_tag = F.xxhash64(*[F.col(c) for c in big.columns])
    salted_big = (
        big.join(hot_b, big[on].eqNullSafe(hot_b["_hot_key"]), "left")
        .withColumn("_salt", F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(F.pmod(row_tag, F.col("_salts"))).cast("int"))
        .drop("_hot_key", "_salts")
    )
    salted_small = (
        small.join(hot_b, small[on] == hot_b["_hot_key"], "left")
        .withColumn(
            "_salt",
            F.explode(F.when(F.col("_salts").isNull(), F.array(F.lit(0)))
                      .otherwise(F.sequence(F.lit(0), F.col("_salts") - 1))),
        )
        .drop("_hot_key", "_salts")
    )
    return salted_big.join(salted_small, [on, "_salt"], how).drop("_salt")
