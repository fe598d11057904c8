"""Near-duplicate documents by the share of word shingles that they have in common.

A document's set of shingles is reduced to a sketch by fast similarity sketching. In each round every shingle is hashed
to one place of the sketch and leaves its value there if the place is empty or holds a larger value of the same round. After
as many rounds as there are places, a round fills one given place, so that every place is filled in the end.
Two sketches agree in a place with the probability that is the similarity of the sets, and the number of places that agree
keeps as close to its mean as with independent hash functions, at a fraction of their cost.

Some places are joined to bands. Sets with an equal band are candidates, and every link is confirmed on the full sets.
Candidates whose sketches agree in too few places are left out first: one bit of every place is enough to tell,
and comparing those takes a few machine instructions. Equal sets enter the search once. The others are not listed in
all pairs: each candidate is first compared with the smallest member of its band, which joins most of a group, and only
bands that still hold several groups are looked at again, for pairs across groups. Those are compared where they meet, by short
hashes of all their shingles, so that only pairs that are similar become rows. The comparisons of such a band still grow
with the square of its members; the rows and the space they take don't.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwell.llm.common import text_values
from starwell.llm.components import connected_components

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# At a similarity of 0.8 two sets share none of 48 bands of 6 places with a probability below 1e-6.
BANDS = 48
BAND_PLACES = 6
_PLACES = 1024
# Larger sets are compared only after they have met, since each band would carry all their hashes.
_CARRIED = 1024
_EMPTY = np.iinfo(np.uint64).max
_STEP = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


_ROUND_KEYS = _mixed(np.arange(1, 2 * _PLACES + 1, dtype=np.uint64) * _ODD)


def _word_hashes(text: str) -> np.ndarray:
    """A hash of every word, A-Z lower-cased. Long texts are split piece by piece."""
    data, start, pieces = text.encode("utf-8").lower(), 0, []
    while start < len(data):
        end = start + _STEP
        while end < len(data) and data[end] not in b" \t\n\v\f\r":
            end += 1
        words = data[start:end].split()
        pieces.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
        start = end
    return np.concatenate(pieces) if pieces else np.empty(0, np.uint64)


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted hashes of the different word shingles of a text; with fewer words, that of all words together."""
    words = _word_hashes(text or "")
    if not len(words):
        return words
    size = min(shingle_words, len(words))
    shingles = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        shingles = _mixed(shingles * _ODD + words[i:i + len(shingles)])
    return np.unique(shingles)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The ``_PLACES`` values that stand for a non-empty set."""
    places = np.full(_PLACES, _EMPTY, np.uint64)
    # So many rounds at once fill most sketches.
    at_once, begun = max(1, -(-4 * _PLACES // len(shingles))), 0
    while begun < 2 * _PLACES and places.max() == _EMPTY:
        rounds = np.arange(begun, min(begun + at_once, 2 * _PLACES))
        hashes = _mixed(shingles[None] ^ _ROUND_KEYS[rounds, None])
        at = ((hashes >> np.uint64(32)) * np.uint64(_PLACES) >> np.uint64(32)).astype(np.int64)
        late = rounds >= _PLACES
        at[late] = (rounds[late] - _PLACES)[:, None]
        values = rounds.astype(np.uint64)[:, None] << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)
        np.minimum.at(places, at.ravel(), values.ravel())
        begun += at_once
    return places


def bands(places: np.ndarray) -> np.ndarray:
    """One key for each run of ``BAND_PLACES`` values, different for every band."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in places[:BANDS * BAND_PLACES].reshape(BANDS, BAND_PLACES).T:
        keys = _mixed(keys * _ODD + column)
    return keys


def low_bits(places: np.ndarray) -> np.ndarray:
    """The lowest bit of every place, 64 to a number."""
    return np.packbits((places & np.uint64(1)).astype(bool)).view(np.uint64)


def _sketched(text: Column, shingle_words: int) -> Column:
    """The set's size, 128 bits that name the set, its bands and low bits; these are NULL for a text without words."""
    @F.arrow_udf("n_shingles long, set_a long, set_b long, bands array<long>, bits array<long>")
    def run(texts: pa.Array) -> pa.Array:
        sizes, names, keys, bits = [], [], [], []
        for text in text_values(texts):
            found = shingle_set(text, shingle_words)
            sizes.append(len(found))
            names.append(np.frombuffer(xxhash.xxh3_128_digest(found.tobytes()), np.int64))
            places = sketch(found) if len(found) else None
            keys.append(None if places is None else bands(places).view(np.int64))
            bits.append(None if places is None else low_bits(places).view(np.int64))
        a, b = np.array(names, np.int64).reshape(-1, 2).T
        longs = pa.list_(pa.int64())
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(a), pa.array(b), pa.array(keys, longs), pa.array(bits, longs)],
                                          ["n_shingles", "set_a", "set_b", "bands", "bits"])
    return run(text)


def _shingles(text: Column, shingle_words: int) -> Column:
    @F.arrow_udf("array<long>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t, shingle_words).view(np.int64) for t in text_values(texts)], pa.list_(pa.int64()))
    return run(text)


def _row_keys() -> list[Column]:
    """128 bits that name a document row."""
    return [F.xxhash64("doc_id", "text").alias("row_a"), F.xxhash64("text", "doc_id", F.lit(1)).alias("row_b")]


def _promising(one: str, other: str, min_percent: int) -> Column:
    """Whether two sets can be similar enough, judging by their sizes and sketches.

    Bits of places that agree are equal, and half of the others are too. Six standard deviations are allowed
    for, so that one in 1e8 similar pairs would be missed.
    """
    expected = _PLACES * (100 - min_percent) / 200
    size, other_size = F.col(f"{one}.n_shingles"), F.col(f"{other}.n_shingles")
    differing = sum((F.bit_count(F.col(f"{one}.bits")[i].bitwiseXOR(F.col(f"{other}.bits")[i])) for i in range(_PLACES // 64)), F.lit(0))
    return (100 * F.least(size, other_size) >= min_percent * F.greatest(size, other_size)) & (differing <= int(expected + 6 * expected**0.5) + 1)


def _short_hashes(shingles: Column) -> Column:
    """Half of each shingle's hash; NULL for sets that are too large to be sent along with their bands."""
    return F.when(F.size(shingles) <= _CARRIED, F.transform(shingles, lambda x: F.shiftright(x, 32).cast("int")))


def _overlapping(one: str, other: str, min_percent: int) -> Column:
    """Whether two sets can be similar enough, judging by their short hashes, if both have them.

    Two shingles of a set may share a short hash and then count once, so one more is allowed for. Two such cases in a pair that
    is just similar enough are rarer than one in 1e7.
    """
    a, b = F.col(f"{one}.hashes"), F.col(f"{other}.hashes")
    common = F.size(F.array_intersect(a, b)).cast("long") + 1
    return a.isNull() | b.isNull() | (100 * common >= min_percent * (F.col(f"{one}.n_shingles") + F.col(f"{other}.n_shingles") - common))


def _similar(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The ``pairs`` (a, b) with at least ``min_percent`` percent of their shingles in common."""
    one, other = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
    common = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    sized = pairs.join(one, "a").join(other, "b").select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("sizes"))
    return sized.where(100 * F.col("common") >= min_percent * (F.col("sizes") - F.col("common"))).select("a", "b")


def _links(classes: DataFrame, docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """``(node, root)`` for the classes of equal sets that have a similar one."""
    banded = classes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = banded.join(shared, "band").checkpoint()
    one, other = (classes.select(F.col("node").alias(c), F.struct("n_shingles", "bits").alias(f"of_{c}")) for c in "ab")

    to_pivots = members.where("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    to_pivots = to_pivots.join(one, "a").join(other, "b").where(_promising("of_a", "of_b", min_percent)).select("a", "b")
    wanted = members.select("node").distinct().join(classes.select("node", "row_a", "row_b"), "node")
    texts = docs.select(*_row_keys(), "text").join(wanted, ["row_a", "row_b"]).dropDuplicates(["row_a", "row_b"])
    sets = texts.select("node", _shingles(F.col("text"), shingle_words).alias("shingles")).checkpoint()
    groups = connected_components(_similar(to_pivots, sets, min_percent))

    # Pairs with the smallest member have been looked at.
    rooted = members.where("node <> pivot").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = rooted.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
    left = rooted.join(split, "band").select("band", "node", "root").checkpoint()
    carried = classes.select("node", "n_shingles", "bits", "bands").join(sets.select("node", _short_hashes(F.col("shingles")).alias("hashes")), "node")
    left = left.join(carried, "node")
    # A pair is taken from the first band that it shares. Were that one left out above, the pair would be in one group or looked at.
    first = F.col("a.band") == F.array_intersect("a.bands", "b.bands")[0]
    across = left.alias("a").join(left.alias("b"), (F.col("a.band") == F.col("b.band")) & (F.col("a.root") < F.col("b.root"))
                                  & _promising("a", "b", min_percent) & first & _overlapping("a", "b", min_percent))
    across = across.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    found = _similar(across, sets, min_percent)
    return connected_components(groups.select("node", "root").union(found))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents link if their sets have at least ``min_percent`` percent of their different shingles in common.
    component_id is the smallest doc_id among those reachable over links, the document's own included, and kept
    tells whether it is the document's own. A text with fewer words than a shingle has is one shingle; one without words, also
    NULL, has none and links with nothing. Repeated rows give repeated results. An empty table gives no rows.
    """
    found = docs.select("doc_id", *_row_keys(), _sketched(F.col("text"), shingle_words).alias("s"))
    found = found.select("doc_id", "row_a", "row_b", "s.*").checkpoint()
    classes = found.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("row_a", "row_b")).alias("row"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands"), F.first("bits").alias("bits"))
    classes = classes.select("*", "row.*", F.monotonically_increasing_id().alias("node")).drop("row").checkpoint()
    roots = _links(classes, docs, shingle_words, min_percent)
    rooted = classes.select("set_a", "set_b", "node", "first_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("set_a", "set_b", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (found.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
