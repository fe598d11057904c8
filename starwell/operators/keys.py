"""Key checks that must pass before anything is written.

A lookup by key silently multiplies rows when the looked-up side repeats a key, so every load
checks its keys eagerly and fails before its first write. Several checks run as one Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A key that a load needs unique occurs more than once."""


@dataclass(frozen=True)
class KeyCheck:
    label: str
    df: DataFrame
    key: str


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring more than once, NULL counted as a key: (key, occurrences).

    Aggregates map-side first, so a key holding a large share of the rows costs one partial count.
    """
    return (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def require_unique(checks: Sequence[KeyCheck], examples: int = 5, extra: Sequence[DataFrame] = ()):
    """Run all checks in one job; raise ``DuplicateKeyError`` naming each failing dataset.

    Returns the row count of each checked dataset, which callers use to size joins. ``extra``
    single-row frames of (label, mark) ride along in the same job; when given, the result is the
    pair (counts, {label: mark}).
    """
    if not checks:
        return ({}, {}) if extra else {}
    stats = None
    for chk in checks:
        per_key = chk.df.groupBy(chk.key).agg(F.count(F.lit(1)).alias("n"))
        one = per_key.agg(
            F.lit(chk.label).alias("label"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            F.count_if(F.col("n") > 1).alias("duplicated"),
        )
        stats = one if stats is None else stats.unionByName(one)
    for e in extra:
        stats = stats.unionByName(e, allowMissingColumns=True)
    collected = stats.collect()
    rows = {r["label"]: (r["rows"], r["duplicated"]) for r in collected if r["rows"] is not None}
    marks = {r["label"]: r["mark"] for r in collected if extra and r["rows"] is None}
    failures = []
    for chk in checks:
        n_rows, n_dup = rows[chk.label]
        if n_dup:
            sample = [
                r[0] for r in duplicate_keys(chk.df, chk.key).select(F.col(chk.key).cast("string")).limit(examples).collect()
            ]
            failures.append(f"{chk.label}: {n_dup} repeated {chk.key} value(s), e.g. {sample}")
    if failures:
        raise DuplicateKeyError("; ".join(failures))
    counts = {label: v[0] for label, v in rows.items()}
    return (counts, marks) if extra else counts
