"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints link if they differ in at most three of their 64 bits. Instead of comparing pairs,
every distinct fingerprint emits all variants within half that radius, and fingerprints that share a
variant meet in a shuffle. Half of three is one and a half, so the odd bit is taken care of by
leaving out one 16-bit block at a time: each fingerprint emits, for each of the four blocks, the other
48 bits and their 48 one-bit variants. That is 196 rows in place of the 2,081 that full balls of
radius two would take.

Fingerprints that meet are linked without comparing all pairs:

- equal in the block left out: at most two bits apart;
- one bit apart in that block: at most three bits apart;
- equal in the other 48 bits and three apart in the block.

Every link of up to three bits falls under one of these for some block. The block has 65,536 values,
which bounds what can meet in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwell.llm.common import row_key, text_values
from starwell.llm.components import connected_components

SHINGLE_WORDS = 3
HASH_SEED = 42
BLOCK_BITS = 16
BLOCKS = 64 // BLOCK_BITS
_BITS_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
_BYTE_OFFSET = np.arange(8) * 256


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer.

    A-Z are lower-cased, and XXH64 is taken of every run of ``shingle_words`` words, repeats included
    (of the whole text if it has fewer). A bit is set if over half the hashes have it. A text without
    words gives 0.
    """
    parts = (text or "").encode("utf-8").lower().split()
    if not parts:
        return 0
    joined, n = b" ".join(parts), max(1, len(parts) - shingle_words + 1)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:n].tolist()
    ends = ends[min(shingle_words, len(parts)) - 1:].tolist()
    shingles = map(joined.__getitem__, map(slice, starts, ends))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSET).ravel(), minlength=2048)
    ones = seen.reshape(8, 256) @ _BITS_OF_BYTE
    return int.from_bytes(np.packbits(2 * ones > n, axis=1, bitorder="little").tobytes(), "little", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint_of`` as a column."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint_of(t, shingle_words) for t in text_values(texts)), pa.int64())

    return simhash(text)


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def ball_variants(fingerprints: DataFrame) -> DataFrame:
    """``(block, variant, fp)``: the half-radius variants of each ``fp``, with one block left out."""
    masks = []
    for block in range(BLOCKS):
        left_out = ((1 << BLOCK_BITS) - 1) << (block * BLOCK_BITS)
        flips = [0] + [1 << bit for bit in range(64) if not left_out >> bit & 1]
        masks.append(F.struct(F.lit(block).alias("block"), F.lit(_signed(~left_out & (2**64 - 1))).alias("kept"),
                              F.array(*[F.lit(_signed(x)) for x in flips]).alias("flips")))
    return (
        fingerprints.select("fp", F.inline(F.array(*masks)))
        .select("fp", "block", "kept", F.explode("flips").alias("flip"))
        .select("block", F.col("fp").bitwiseAND(F.col("kept")).bitwiseXOR(F.col("flip")).alias("variant"), "fp")
    )


def _links(block: np.ndarray, variant: np.ndarray, fp: np.ndarray) -> np.ndarray:
    """Links between the fingerprints of each run of equal (block, variant); see the module's text."""
    new_run = np.concatenate([[True], (variant[1:] != variant[:-1]) | (block[1:] != block[:-1])])
    run = np.cumsum(new_run) - 1
    crowded = np.bincount(run)[run] > 1
    if not crowded.any():
        return np.empty((0, 2), np.int64)
    run, block, variant, fp = run[crowded], block[crowded], variant[crowded], fp[crowded]
    shift = (block * BLOCK_BITS).astype(np.uint64)
    inside = ((fp.view(np.uint64) >> shift) & np.uint64(0xFFFF)).astype(np.int64)
    place = (run << BLOCK_BITS) | inside
    places, first, where = np.unique(place, return_index=True, return_inverse=True)
    found = [np.stack([fp[first[where]], fp], axis=1)]

    def meet(places: np.ndarray, fps: np.ndarray, differing: Iterator[int]) -> None:
        for bits in differing:
            other = places ^ bits
            at = np.minimum(np.searchsorted(places, other), len(places) - 1)
            hit = (places[at] == other) & (other < places)
            if hit.any():
                found.append(np.stack([fps[hit], fps[at[hit]]], axis=1))

    meet(places, fp[first], (1 << i for i in range(BLOCK_BITS)))
    whole = fp.view(np.uint64) & ~(np.uint64(0xFFFF) << shift) == variant.view(np.uint64)
    whole[whole] = np.bincount(run[whole])[run[whole]] > 1
    if whole.any():
        order = np.argsort(place[whole])
        meet(place[whole][order], fp[whole][order],
             (1 << i | 1 << j | 1 << k for i, j, k in combinations(range(BLOCK_BITS), 3)))
    pairs = np.concatenate(found)
    return np.unique(np.sort(pairs[pairs[:, 0] != pairs[:, 1]], axis=1), axis=0)


def _link_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [np.empty(0, np.int64)] * 3
    for batch in batches:
        rows = [np.concatenate([h, c.to_numpy().astype(np.int64)]) for h, c in zip(held, batch.columns, strict=True)]
        if not len(rows[0]):
            continue
        # The last run may go on in the next batch.
        last = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
        cut = last[-1] + 1 if len(last) else 0
        held = [r[cut:] for r in rows]
        if cut:
            yield _as_batch(_links(*(r[:cut] for r in rows)))
    if len(held[0]):
        yield _as_batch(_links(*held))


def _as_batch(pairs: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """``(a, b)``: links that join all distinct ``fp`` within three bits of each other.

    Not every close pair is listed, but every one is connected through listed links, each of which is
    itself a close pair.
    """
    # Fingerprints are small and lie in few tasks, but each makes 196 rows: deal them out first.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    balls = ball_variants(fingerprints.repartition(tasks, "fp"))
    met = balls.repartition("block", "variant").sortWithinPartitions("block", "variant")
    return met.mapInArrow(_link_runs, "a long, b long")


def _grouped(prints: DataFrame) -> DataFrame:
    """``prints``, which has the columns doc_id and fp, with the root and smallest doc_id of each row's group."""
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("fp")))
    rooted = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("fp", "root", "component_id"), "fp")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id among the documents reachable over links, the document's
    own included. Texts that are NULL, empty or blank have fingerprint 0 and link like any other.
    Copies share one fingerprint, which enters the search once. Repeated rows give repeated results; a
    NULL doc_id never names a component unless all its members lack an id. An empty table gives no rows.
    """
    prints = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")).checkpoint()
    return _grouped(prints).select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of each group of near duplicates, one with the group's smallest doc_id.

    Columns are kept as they are. Every group keeps a row, also if its documents have no doc_id or share
    theirs with documents of other groups. An empty table gives no rows.
    """
    prints = docs.select("doc_id", row_key().alias("doc"), fingerprint(F.col("text"), shingle_words).alias("fp")).checkpoint()
    first = _grouped(prints).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    stay = first.groupBy("root").agg(F.min("doc").alias("_row_key")).select("_row_key")
    return docs.withColumn("_row_key", row_key()).join(stay, "_row_key", "left_semi").dropDuplicates(["_row_key"]).select(*docs.columns)
