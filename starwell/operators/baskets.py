"""Items that are often in the same basket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_pairs(rows: DataFrame, basket: Sequence[str], item: str, one_in: int = 500) -> DataFrame:
    """``(item_a, item_b, baskets_both, baskets_a, baskets_b)`` for pairs in at least one of ``one_in`` baskets.

    The share refers to baskets with two items or more; repeated items count once. A pair can't be more
    frequent than its rarer item, so rare items leave the baskets before pairs are formed. What stays of a basket is bounded by
    the number of frequent items, which doesn't grow with the number of baskets. Adaptive execution splits large baskets.
    """
    held = rows.select(*basket, item).distinct().checkpoint()
    several = held.groupBy(*basket).agg(F.count("*").alias("n")).where("n > 1").count()
    items = held.groupBy(item).agg(F.count("*").alias("baskets")).where(F.col("baskets") * one_in >= several)
    left = held.join(items, item)
    a, b = (left.select(*basket, F.col(item).alias(f"{item}_{s}"), F.col("baskets").alias(f"baskets_{s}")) for s in "ab")
    pairs = a.join(b, list(basket)).where(F.col(f"{item}_a") < F.col(f"{item}_b"))
    counted = pairs.groupBy(f"{item}_a", f"{item}_b", "baskets_a", "baskets_b").agg(F.count("*").alias("baskets_both"))
    return counted.where(F.col("baskets_both") * one_in >= several).select(f"{item}_a", f"{item}_b", "baskets_both", "baskets_a", "baskets_b")
