"""Steps that several text operators share: row keys, word splitting and repeated-key search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than the six ASCII white-space characters. Python's
# bytes.split() cuts at the same six.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit key of a document row. Rows equal in id and text share it, and are treated alike."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def words(text: Column) -> Column:
    """The words of a text as an array; NULL and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), lambda w: w != "")


def word_count(text: Column) -> Column:
    """The number of words of a text: the places where a word begins."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_values(column: pa.Array, step: int = 128) -> Iterator[str | None]:
    """The texts of an Arrow column, a few at a time, so that a batch is never held twice."""
    for start in range(0, len(column), step):
        yield from column.slice(start, step).to_pylist()


def _keep_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, known = None, False  # the last row so far, and whether it already has an equal before it
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        key = rows.column(0).to_numpy()
        same = key[1:] == key[:-1]
        keep = np.concatenate([[known], same])
        keep[:-1] |= same
        known = bool(keep[-1])
        yield from rows.slice(0, len(key) - 1).filter(pa.array(keep[:-1])).to_batches()
        held = rows.slice(len(key) - 1).to_batches()[0]
    if known:
        yield held


def repeated(rows: DataFrame) -> DataFrame:
    """The rows whose first column, a non-null long, occurs in two rows or more.

    One shuffle and one sort. Rows stream past in key order, so that a key with any number of rows
    needs no memory of its own.
    """
    key = rows.columns[0]
    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(_keep_repeated, rows.schema)
