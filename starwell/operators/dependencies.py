"""Columns that determine others, found in the data, and the rows that break such a rule."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwell.operators.lookups import fits_broadcast


@dataclass(frozen=True)
class Rule:
    """Rows that are equal in ``determinant`` are equal in ``dependent``, but for ``breaking_rows`` of ``checked_rows``."""

    determinant: tuple[str, ...]
    dependent: str
    checked_rows: int
    breaking_rows: int


PART = 16  # rules are first tried on one in so many keys and values


def _known(determinant: Sequence[str], dependent: str) -> Column:
    """Whether a row has a value in every column of a rule."""
    return reduce(and_, [F.col(c).isNotNull() for c in (*determinant, dependent)])


def _values(rows: DataFrame, rules: Sequence[tuple[tuple[str, ...], str]], keep: Sequence[str]) -> DataFrame:
    """``rows`` once for each rule that they have values for: the rule's number, its key and the value it sets."""
    cases = []
    for number, (determinant, dependent) in enumerate(rules):
        key = F.array(*[F.col(c).cast("string") for c in determinant])
        cases.append(F.when(_known(determinant, dependent), F.struct(F.lit(number).alias("rule"), key.alias("key"), F.col(dependent).cast("string").alias("value"))))
    return rows.select(*keep, F.explode(F.array_compact(F.array(*cases))).alias("case")).select(*keep, "case.*")


def _uneven(cases: DataFrame) -> DataFrame:
    """The ``cases`` whose key has several values, told apart by their hashes. For a rule that mostly holds these are few."""
    value = F.xxhash64("value")
    keys = cases.groupBy("rule", "key").agg(F.min(value).alias("low"), F.max(value).alias("high")).where("low < high").select("rule", "key").checkpoint()
    fits = fits_broadcast(keys.withColumn("key", F.concat_ws("", "key")), keys.count())
    return cases.join(F.broadcast(keys) if fits else keys, ["rule", "key"])


def _broken(cases: DataFrame) -> dict[int, int]:
    """How many of the counted ``cases`` break each rule."""
    per_value = cases.groupBy("rule", "key", "value").agg(F.sum("n").alias("n"))
    per_key = per_value.groupBy("rule", "key").agg((F.sum("n") - F.max("n")).alias("breaking"))
    return {r.rule: r.breaking for r in per_key.groupBy("rule").agg(F.sum("breaking").alias("breaking")).collect()}


def find_rules(rows: DataFrame, columns: Sequence[str], one_in: int = 100) -> list[Rule]:
    """The minimal rules among ``columns`` that at most one of ``one_in`` rows breaks.

    Rows without a NULL in a rule's columns are checked. Equal rows are counted first. Determinants are tried from the smallest
    on, and none that contains one already found. Most of them fail by far, which part of the rows is enough to prove: rows
    that break a rule among a part of them break it among all. Only rules that pass this are then counted over all rows. The
    number of determinants grows exponentially with the columns, so this is for tables with few of them.
    """
    counted = rows.groupBy(*columns).agg(F.count("*").alias("n")).checkpoint()
    found: list[Rule] = []
    for size in range(1, len(columns)):
        tried = [(x, a) for x in combinations(columns, size) for a in columns
                 if a not in x and not any(r.dependent == a and set(r.determinant) <= set(x) for r in found)]
        if not tried:
            break
        checked = counted.agg(*[F.sum(F.when(_known(*rule), F.col("n"))) for rule in tried]).first()
        # Some keys with all their values, for determinants with many keys, and some values of every key, for those with few.
        part = (F.xxhash64("key") % PART == 0) | (F.xxhash64("key", "value") % PART == 0)
        at_least = _broken(_values(counted, tried, ["n"]).where(part))
        left = [(rule, n) for i, (rule, n) in enumerate(zip(tried, checked)) if n and at_least.get(i, 0) * one_in <= n]
        breaking = _broken(_uneven(_values(counted, [rule for rule, _ in left], ["n"]))) if left else {}
        found += [Rule(*rule, n, breaking.get(i, 0)) for i, (rule, n) in enumerate(left) if breaking.get(i, 0) * one_in <= n]
    return found


def breaking_rows(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rows that break a rule, with the rule as ``determinant`` and ``dependent``.

    Of the rows that are equal in the determinant, those stay that have the most frequent value, the least on a tie.
    """
    names = [F.struct(F.lit(",".join(r.determinant)).alias("determinant"), F.lit(r.dependent).alias("dependent")) for r in rules]
    if not rules:
        return rows.select(F.lit("").alias("determinant"), F.lit("").alias("dependent"), "*").limit(0)
    cases = _uneven(_values(rows, [(r.determinant, r.dependent) for r in rules], rows.columns))
    counts = cases.groupBy("rule", "key", "value").agg(F.count("*").alias("n"))
    kept = counts.groupBy("rule", "key").agg(F.min(F.struct(-F.col("n"), "value"))["value"].alias("usual"))
    odd = cases.join(kept, ["rule", "key"]).where("value <> usual")
    return odd.select(F.get(F.array(*names), F.col("rule")).alias("_rule"), *rows.columns).select("_rule.*", *rows.columns)
