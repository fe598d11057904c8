"""Fixity audit of WARC archives: which records differ between two replicas.

Every record is hashed. Ranges of offsets are hashed over what lies in them, in order, and ranges of ranges
in turn, up to one root per archive. Replicas with equal roots are equal. Where roots differ, only the
branches that differ are followed down to the records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE_BYTES = 4 << 20
FAN_OUT = 16


@dataclass(frozen=True)
class MerkleTree:
    """``records``: (archive, node, record_id, digest), node being the offset. ``ranges``: (level, archive, node, digest)."""

    records: DataFrame
    ranges: DataFrame
    levels: int


def record_digests(records: DataFrame) -> DataFrame:
    """``(archive, node, record_id, digest)`` of ``records``, which are read once and never shuffled."""
    placed = records.where("archive is not null and offset is not null")
    return placed.select("archive", F.col("offset").alias("node"), "record_id",
                         F.coalesce(F.sha2("record", 256), F.lit("")).alias("digest")).checkpoint()


def merkle_tree(leaves: DataFrame, levels: int, range_bytes: int = RANGE_BYTES, fan_out: int = FAN_OUT) -> MerkleTree:
    """The hash tree of each archive in ``leaves``, the digests of its records.

    A range holds at most the records that start within ``range_bytes`` bytes.
    """
    below, ranges, width = leaves.select("archive", "node", "digest"), None, range_bytes
    for level in range(1, levels + 1):
        below = (
            below.groupBy("archive", F.floor(F.col("node") / width).alias("node"))
            .agg(F.sort_array(F.collect_list(F.struct("node", "digest"))).alias("parts"))
            .select("archive", "node", F.sha2(F.to_json("parts"), 256).alias("digest")).checkpoint()
        )
        rows = below.select(F.lit(level).alias("level"), "archive", "node", "digest")
        ranges, width = rows if ranges is None else ranges.unionByName(rows), fan_out
    return MerkleTree(leaves, ranges, levels)


def levels_needed(*leaves: DataFrame, range_bytes: int = RANGE_BYTES, fan_out: int = FAN_OUT) -> int:
    """How many levels of ranges lead from the longest archive to a single root."""
    ranges = 1 + max((x.agg(F.max("node")).first()[0] or 0) for x in leaves) // range_bytes
    levels = 1
    while ranges > 1:
        ranges, levels = -(-ranges // fan_out), levels + 1
    return levels


def audit(replica: DataFrame, other: DataFrame, range_bytes: int = RANGE_BYTES, fan_out: int = FAN_OUT) -> DataFrame:
    """``(archive, offset, record_id, problem)``: records in which two replicas differ.

    ``problem`` is ``changed`` (other bytes at the same offset), ``missing`` (only in ``replica``) or ``extra``
    (only in ``other``). Both have the columns archive, offset, record_id and record, as ``warc.read_archives`` gives them. A NULL record counts as
    empty bytes of its own kind. If an offset holds several records, those whose bytes the other replica lacks
    there are missing or extra. Rows with a NULL archive or offset belong to no archive and are left out.
    Equal or empty replicas give no rows.
    """
    leaves = [record_digests(r) for r in (replica, other)]
    levels = levels_needed(*leaves, range_bytes=range_bytes, fan_out=fan_out)
    mine, theirs = (merkle_tree(x, levels, range_bytes, fan_out) for x in leaves)
    differing = None
    for level in range(levels, 0, -1):
        a, b = (t.ranges.where(F.col("level") == level).select("archive", "node", "digest") for t in (mine, theirs))
        if differing is not None:
            above = differing.select("archive", F.col("node").alias("parent"))
            a, b = (x.withColumn("parent", F.floor(F.col("node") / fan_out)).join(above, ["archive", "parent"], "left_semi")
                    .select("archive", "node", "digest") for x in (a, b))
        differing = a.join(b.withColumnRenamed("digest", "other"), ["archive", "node"], "full").where(
            "not digest <=> other").select("archive", "node").checkpoint()
    branch = differing.select("archive", F.col("node").alias("parent"))
    a, b = (t.records.withColumn("parent", F.floor(F.col("node") / range_bytes)).join(branch, ["archive", "parent"], "left_semi")
            for t in (mine, theirs))
    same = ["archive", "node", "digest"]
    lost, new = a.join(b, same, "left_anti"), b.join(a, same, "left_anti")
    here = lambda rows, side: rows.groupBy("archive", "node").agg(F.min("record_id").alias(side), F.lit(True).alias(f"in_{side}"))
    return here(lost, "mine").join(here(new, "theirs"), ["archive", "node"], "full").select(
        "archive", F.col("node").alias("offset"), F.coalesce("mine", "theirs").alias("record_id"),
        F.when(F.col("in_theirs").isNull(), "missing").when(F.col("in_mine").isNull(), "extra").otherwise("changed").alias("problem"))
