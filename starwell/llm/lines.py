"""Removal of boilerplate lines, which stand on many different sites.

The number of distinct sites of every line is estimated with HyperLogLog sketches, which merge map-side
and so cost a frequent line one row per task. Lines whose estimate is near the threshold are counted
exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwell.llm.common import row_key

MIN_SITES = 10
SKETCH_LOG2 = 10
# Five standard errors of a sketch with 2^10 registers.
SKETCH_MARGIN = 5 * 1.04 / 2 ** (SKETCH_LOG2 / 2)


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\n\v\f\r")))


def _line_hashes(text: Column) -> Column:
    return F.transform(F.split(text, "\n"), _line_hash)


def spread_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``(line, keeper)``: hashes of the lines that stand on ``min_sites`` sites or more.

    ``keeper`` is the smallest doc_id with the line. White space around a line does not matter, a line
    without other characters never counts, and a NULL site is none.
    """
    lines = docs.select("doc_id", F.col(site).alias("site"), F.explode(F.array_distinct(_line_hashes(F.col("text")))).alias("line"))
    lines = lines.where(F.col("line") != F.xxhash64(F.lit("")))
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LOG2))).alias("sites"), F.min("doc_id").alias("keeper"))
    spread = spread.where(F.col("sites") >= min_sites * (1 - SKETCH_MARGIN)).checkpoint()
    clear = F.col("sites") > min_sites * (1 + SKETCH_MARGIN)
    exact = (
        lines.join(spread.where(~clear), "line").groupBy("line", "keeper", "site").count()
        .groupBy("line", "keeper").agg(F.count("site").alias("sites")).where(F.col("sites") >= min_sites)
    )
    return spread.where(clear).select("line", "keeper").unionByName(exact.select("line", "keeper"))


def _cut(docs: DataFrame, site: str, min_sites: int) -> tuple[DataFrame, Column, Column]:
    """``docs`` joined with the lines to cut from each row, the text without them, and how many lines that cuts."""
    spread = spread_lines(docs, site, min_sites)
    found = docs.select(row_key().alias("doc"), "doc_id", F.explode(F.array_distinct(_line_hashes(F.col("text")))).alias("line"))
    cuts = (
        found.join(spread, "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc").agg(F.collect_set("line").alias("cut_lines"))
        .select(F.col("doc").alias("cut_doc"), "cut_lines")
    )
    lines = F.split(docs["text"], "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(cuts["cut_lines"], _line_hash(line)))
    untouched = cuts["cut_lines"].isNull()
    text = F.when(untouched, docs["text"]).otherwise(F.array_join(kept, "\n"))
    return docs.join(cuts, row_key() == cuts["cut_doc"], "left"), text, F.when(untouched, 0).otherwise(F.size(lines) - F.size(kept))


def drop_spread_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines cut out of ``text``; every row and all other columns stay.

    One document keeps each such line, the one with the smallest doc_id, so that a text published on
    many sites is not lost altogether. NULL texts stay NULL, and a text can become empty. Repeated rows
    are cut alike. An empty table gives no rows.
    """
    rows, text, _ = _cut(docs, site, min_sites)
    return rows.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])


def line_report(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Per row of ``docs``: doc_id, n_lines before, n_removed, and the text that is left.

    A NULL text has no lines, and an empty one has one, which is never removed.
    """
    rows, text, removed = _cut(docs, site, min_sites)
    n_lines = F.when(docs["text"].isNull(), 0).otherwise(F.size(F.split(docs["text"], "\n")))
    return rows.select(docs["doc_id"], n_lines.alias("n_lines"), removed.alias("n_removed"), text.alias("text"))
