"""Removal of long passages that occur more than once in a corpus.

A window is a fixed number of consecutive words of one document. Rabin-Karp hashes of the windows are
counted in Spark, and every word covered by a window that occurs twice or more is removed.

Shuffling one row per window would move several times the corpus. A window can only repeat if every
shorter gram inside it repeats, so each window first names one of its grams, its anchor: the one with
the smallest hash. Neighbouring windows mostly share their anchor, which leaves about one anchor per
ten words. Only the windows whose anchor occurs more than once are counted; the others cannot repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwell.llm.common import repeated, row_key, text_values

WINDOW_WORDS = 35
# An odd base and its inverse modulo 2^64, which is the modulus of the rolling hash.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


_POWERS: dict[int, np.ndarray] = {}  # kept by each worker, as long as its longest text so far


def _power(base: int, n: int) -> np.ndarray:
    if len(_POWERS.get(base, ())) < n:
        factors = np.full(max(4096, 2 * n), base, np.uint64)
        factors[0] = 1
        _POWERS[base] = np.cumprod(factors)
    return _POWERS[base][:n]


def _word_hashes(text: str | None) -> np.ndarray:
    parts = (text or "").encode("utf-8").split()
    return np.fromiter(map(xxhash.xxh64_intdigest, parts), np.uint64, len(parts))


def _rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words, in order; equal runs hash alike wherever they stand."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _power(_BASE, len(hashes)))])
    mixed = (sums[size:] - sums[:-size]) * _power(_INVERSE, len(hashes) - size + 1)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all grams of about half a window, and the position of each window's anchor."""
    gram = window // 2 + 1
    grams = _rolling(hashes, gram)
    inside = np.lib.stride_tricks.sliding_window_view(grams, window - gram + 1)
    return grams, inside.argmin(axis=1) + np.arange(len(inside))


def _rows(keys: list, hashes: list[np.ndarray], places: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    key = np.repeat(np.array(keys, np.int64), [len(h) for h in hashes])
    empty = np.empty(0, np.int64)
    return pa.record_batch([
        pa.array(np.concatenate([empty, *(h.view(np.int64) for h in hashes)])), pa.array(key),
        pa.array(np.concatenate([empty, *places]).astype(np.int32))], names)


def _in_parts(found: Iterator[tuple], names: list[str], rows: int = 200_000) -> Iterator[pa.RecordBatch]:
    """(key, hashes, places) per document as record batches of about ``rows`` rows."""
    parts, size = [], 0
    for part in found:
        parts.append(part)
        size += len(part[1])
        if size >= rows:
            yield _rows(*zip(*parts, strict=True), names)
            parts, size = [], 0
    if parts:
        yield _rows(*zip(*parts, strict=True), names)


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(key, starts)``: per row key of ``docs``, where the windows that occur twice or more start.

    ``docs`` has the columns key, doc_id and text. Two different windows are taken for one only if
    their 64-bit hashes collide.
    """
    names = ["hash", "key", "place"]

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for batch in batches:
                for key, text in zip(batch["key"].to_pylist(), text_values(batch["text"]), strict=True):
                    hashes = _word_hashes(text)
                    if len(hashes) >= window:
                        grams, chosen = _anchors(hashes, window)
                        chosen = chosen[np.concatenate([[True], chosen[1:] != chosen[:-1]])]
                        yield key, grams[chosen], chosen
        return _in_parts(found(), names)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for batch in batches:
                rows = zip(batch["key"].to_pylist(), text_values(batch["text"]), batch["places"], strict=True)
                for key, text, places in rows:
                    hashes = _word_hashes(text)
                    _, chosen = _anchors(hashes, window)
                    shared = np.zeros(len(hashes), bool)
                    shared[places.values.to_numpy()] = True
                    starts = np.flatnonzero(shared[chosen])
                    yield key, _rolling(hashes, window)[starts], starts
        return _in_parts(found(), names)

    schema = "hash long, key long, place int"
    shared = repeated(docs.select("key", "text").mapInArrow(anchors, schema))
    by_doc = shared.groupBy("key").agg(F.collect_set("place").alias("places"))
    candidates = docs.join(by_doc, "key").mapInArrow(windows, schema)
    return repeated(candidates).groupBy("key").agg(F.collect_set("place").alias("starts"))


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_removed, kept_text and kept_sha256.

    A word goes if it lies in a window whose words also start anywhere else, in the same document or
    another; all copies go, and overlapping windows merge into one interval. The words that stay are
    joined by one space. NULL, empty and blank texts have no words and an empty kept text. Texts
    shorter than a window lose nothing. Repeated rows are copies of each other. An empty table gives no
    rows.
    """
    keyed = docs.select(row_key().alias("key"), "doc_id", "text")

    @F.arrow_udf("n_words long, n_removed long, kept_text string, kept_sha256 string")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        rows = []
        for text, start in zip(text_values(texts), starts, strict=True):
            parts = (text or "").encode("utf-8").split()
            n = len(parts)
            if start.is_valid:
                depth = np.zeros(n + 1, np.int64)
                at = start.values.to_numpy()
                depth[at] += 1
                depth[at + window] -= 1
                parts = [parts[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
            kept = b" ".join(parts)
            rows.append((n, n - len(parts), kept.decode("utf-8"), hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        return pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
             pa.array(columns[2], pa.string()), pa.array(columns[3], pa.string())],
            ["n_words", "n_removed", "kept_text", "kept_sha256"])

    marked = keyed.join(repeated_windows(keyed, window), "key", "left")
    return marked.select("doc_id", cut("text", "starts").alias("cut")).select("doc_id", "cut.*")
