"""Days on which the level of a daily series changes for good."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_DAYS = 90
MIN_GAIN = 20
UNITS = 10_000  # amounts have four decimals and are added up as whole numbers


def _best_split(total: list[int], start: int, end: int, min_days: int) -> tuple[Fraction, int] | None:
    """The largest gain of splitting days ``start`` to ``end``, and the earliest day that has it."""
    days = np.arange(start + min_days, end - min_days + 1)
    if not len(days):
        return None
    n, whole = end - start, total[end] - total[start]

    def gain(day: int) -> Fraction:
        a, before = day - start, total[day] - total[start]
        return Fraction((before * n - whole * a) ** 2, n * a * (n - a))

    a = (days - start).astype(float)
    before = np.array([float(total[d] - total[start]) for d in days])
    rough = (before * n - float(whole) * a) ** 2 / (n * a * (n - a))
    # Floating point finds the candidates; exact fractions decide between them.
    near = days[rough >= rough.max() * (1 - 1e-6)]
    return max(((gain(int(d)), -int(d)) for d in near), default=None)


def level_breaks(amounts: list[int], min_days: int = MIN_DAYS, min_gain: int = MIN_GAIN) -> list[int]:
    """The indices at which the series of whole numbers is split, in order.

    A stretch is split where the gain, the squared difference of the parts' means weighted by their lengths, is largest, if it
    exceeds ``min_gain`` times the stretch's variance. The parts are then treated likewise.
    """
    total, squares = [0], [0]
    for x in amounts:
        total.append(total[-1] + x)
        squares.append(squares[-1] + x * x)
    found, open_stretches = [], [(0, len(amounts))]
    while open_stretches:
        start, end = open_stretches.pop()
        best = _best_split(total, start, end, min_days)
        n = end - start
        if best and best[0] * n * n > min_gain * ((squares[end] - squares[start]) * n - (total[end] - total[start]) ** 2):
            day = -best[1]
            found.append(day)
            open_stretches += [(start, day), (day, end)]
    return sorted(found)


def daily_breaks(rows: DataFrame, key: str, day: str, amount: str, min_days: int = MIN_DAYS, min_gain: int = MIN_GAIN) -> DataFrame:
    """``(key, break_day, level_before, level_after)`` for every lasting change in the daily sum of ``amount``.

    Days without a row count as 0. Rows are added up per day first, so one task holds at most one number per day of a key.
    """
    per_day = rows.groupBy(key, F.col(day).alias("day")).agg((F.sum(amount) * UNITS).cast("decimal(38,0)").alias("units"))

    def find(pdf: pd.DataFrame) -> pd.DataFrame:
        first, last = min(pdf["day"]), max(pdf["day"])
        series = [0] * ((last - first).days + 1)
        for d, units in zip(pdf["day"], pdf["units"], strict=True):
            series[(d - first).days] = int(units)
        breaks = level_breaks(series, min_days, min_gain)
        edges = [0, *breaks, len(series)]
        levels = [sum(series[a:b]) / (b - a) / UNITS for a, b in zip(edges, edges[1:], strict=False)]
        out = [(pdf[key].iloc[0], first + dt.timedelta(days=b), levels[i], levels[i + 1]) for i, b in enumerate(breaks)]
        return pd.DataFrame(out, columns=[key, "break_day", "level_before", "level_after"])

    kind = rows.schema[key].dataType.simpleString()
    return per_day.groupBy(key).applyInPandas(find, f"{key} {kind}, break_day date, level_before double, level_after double")
