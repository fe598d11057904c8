"""Mixing the sources of a corpus to target weights by a low-discrepancy schedule.

A mix is a sequence of slots. Slot number i gets the point frac(i / golden ratio), which is mapped
through the cumulative target weights to a source, so that every stretch of the mix has the sources in
nearly the right shares. The r-th slot of a source takes the r-th block of its documents: they are
shuffled by a hash, laid end to end and cut into blocks of equally many words. A source that is used
up starts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwell.llm.common import word_count

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2
BLOCKS_PER_SOURCE = 4096
MAX_BLOCK_WORDS = 8192
# Small sources are cut into this many blocks at least, or into single words.
MIN_BLOCKS = 1024
# The points of the schedule give a source a few slots more or less than its share; so many are drawn in excess.
SPARE_SLOTS = 8
ROWS_PER_CHUNK = 5_000
GOLDEN = 0.6180339887498949


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, number, target)`` from one row (source, source_size) per source.

    Sources in code-point order, NULL last, weigh ``weights`` in turn and share ``share`` times all
    words. A target ends at ``max_repeats`` times its source's size; the excess goes to the others by
    weight until no target is above. With sources ordered by how soon they reach their limit, the common
    level is the highest of (words left) / (weights left), which two running sums give.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    every = Window.partitionBy()
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    taken = F.coalesce(F.sum("limit").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("number", F.row_number().over(order) - 1).withColumn("weight", turn)
        .withColumn("limit", F.col("source_size").cast("double") * max_repeats)
        .withColumn("level", (F.sum("source_size").over(every) * share - taken) / weight_left)
        .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(every)))
        .select("source", "source_size", "number", "target")
    )


def running_total(rows: DataFrame, group: str, chunk: str, order: list[str], value: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over the rows of the same ``group`` that come before.

    A group is added up chunk by chunk, and ``chunk`` must rise with ``order``; so even a group with
    most of the rows is spread over many tasks.
    """
    earlier = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(group, chunk).agg(F.sum(value).alias("_sum"))
    before = before.select(group, chunk, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = rows.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return inner.join(before, [group, chunk]).withColumn(name, F.col("_before") + F.col("_within")).drop("_before", "_within")


def schedule(sources: DataFrame) -> DataFrame:
    """``(slot, number, block)``: which block of which source each slot of the mix takes.

    ``sources`` has the columns number, n_blocks and slots, the number of slots that a source is due
    and, rounded, gets.
    """
    every = Window.partitionBy()
    upto = F.sum("drawn").over(Window.orderBy("number"))
    spans = sources.where("slots > 0").withColumn("drawn", F.col("slots") + SPARE_SLOTS).withColumn("all", F.sum("drawn").over(every)).select(
        "number", "n_blocks", F.round("slots").alias("due"), "all", ((upto - F.col("drawn")) / F.col("all")).alias("low"),
        (upto / F.col("all")).alias("high"))
    total = spans.agg(F.coalesce(F.round(F.max("all")), F.lit(0.0))).first()[0]
    # Points meet the spans by a grid: an equality join, and then a look at the exact limits.
    grid = 4096
    cell = lambda x: F.floor(x * grid).cast("int")
    spans = spans.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
    points = sources.sparkSession.range(int(total)).select(
        F.col("id").alias("slot"), F.pmod((F.col("id") + 0.5) * GOLDEN, F.lit(1.0)).alias("point"))
    drawn = points.withColumn("cell", cell(F.col("point"))).join(spans, "cell").where("point >= low and point < high")
    drawn = drawn.select("slot", "number", "n_blocks", "due", F.lit(1).alias("one"), F.floor(F.col("slot") / 100_000).alias("chunk"))
    ranked = running_total(drawn, "number", "chunk", ["slot"], "one", "rank")
    return ranked.where(F.col("rank") < F.least("due", MAX_REPEATS * F.col("n_blocks"))).select(
        "slot", "number", (F.col("rank") % F.col("n_blocks")).alias("block"))


def mix(docs: DataFrame) -> DataFrame:
    """The mix, piece by piece: slot, row, doc_id, size, source_size, target, first_word and n_words.

    ``slot`` is NULL for pieces that the mix leaves out, so that every row of ``docs`` appears;
    ``row`` tells rows with equal doc_ids apart. Texts that are NULL, empty or blank have no words and
    are never taken. Repeated rows are documents of their own. An empty table gives no rows. Reruns over
    the same rows give the same mix.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("place"),
                        F.monotonically_increasing_id().alias("row")).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    n_sources, n_words, n_rows = sizes.agg(F.count("*"), F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("rows"), F.lit(0))).first()
    block_words = min(MAX_BLOCK_WORDS, max(1, n_words // (BLOCKS_PER_SOURCE * max(1, n_sources))))
    sources = (
        source_targets(sizes.drop("rows"))
        .withColumn("n_blocks", F.greatest(F.lit(1), F.least("source_size", F.lit(MIN_BLOCKS)), F.round(F.col("source_size") / block_words)).cast("long"))
        .withColumn("block_words", F.col("source_size") / F.col("n_blocks"))
        .withColumn("slots", F.when(F.col("source_size") > 0, F.col("target") / F.col("block_words")).otherwise(0.0))
        .checkpoint()
    )
    chunks = 1 + n_rows // ROWS_PER_CHUNK
    chunk = F.floor((F.col("place") / 2.0**64 + 0.5) * chunks)
    # One row per source, and the count shows how many: few enough to broadcast, or else joined by a shuffle.
    few = F.broadcast(sources) if n_sources <= 100_000 else sources
    placed = sized.join(few, sized["source"].eqNullSafe(sources["source"])).drop("source").withColumn("chunk", chunk)
    laid = running_total(placed, "number", "chunk", ["place", "row"], "size", "start")
    limit = lambda block: F.ceil(block * F.col("block_words"))
    first, last = (F.floor(F.col(x) / F.col("block_words")) for x in ("start", "end"))
    pieces = (
        laid.withColumn("end", F.col("start") + F.col("size"))
        .withColumn("block", F.explode(F.when(F.col("size") > 0, F.sequence(F.greatest(first - 1, F.lit(0)), last + 1)).otherwise(F.array(F.lit(-1).cast("long")))))
        .withColumn("from", F.greatest("start", limit(F.col("block"))))
        .withColumn("n_words", F.least("end", limit(F.col("block") + 1)) - F.col("from"))
        .where("n_words > 0 or size = 0")
    )
    return pieces.join(schedule(sources), ["number", "block"], "left").select(
        "slot", "row", "doc_id", "size", "source_size", "target", (F.col("from") - F.col("start")).alias("first_word"), "n_words")


def words_taken(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, size, source_size, its source's target, and the words that the mix takes."""
    taken = F.sum(F.when(F.col("slot").isNotNull(), F.col("n_words")).otherwise(0)).alias("taken")
    return mix(docs).groupBy("row", "doc_id", "size", "source_size", "target").agg(taken).drop("row")

