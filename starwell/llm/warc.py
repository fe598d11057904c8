"""Records of WARC archives, plain or gzipped, also of damaged ones.

A plain archive is read by the lengths that its records state. A gzipped one holds a gzip member per record. Where a record
is unreadable, the reader looks for the next one that begins, so that damage costs no more than the records it lies in.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

RECORDS = "archive string, offset long, record_id string, record binary"
_START = re.compile(rb"WARC/\d\.\d\r\n")
_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE)
_ID = re.compile(rb"\r\nwarc-record-id:[ \t]*<?([^>\r\n]*)", re.IGNORECASE)
_BREAK = b"\r\n\r\n"
_GZIP = b"\x1f\x8b\x08"
_STEP = 1 << 14
_BATCH_BYTES = 16 << 20


def plain_records(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Offset and bytes of every record, without the empty lines behind it."""
    begun = _START.search(data)
    while begun:
        at = begun.start()
        head = data.find(_BREAK, at)
        length = _LENGTH.search(data, at, head + 2) if head >= 0 else None
        end = head + len(_BREAK) + int(length[1]) if length else -1
        if end != len(data) and data[end:end + len(_BREAK)] != _BREAK or end < 0:
            # The length is missing or wrong, so the record is taken to reach up to the next one.
            following = _START.search(data, begun.end())
            end = following.start() if following else len(data)
        yield at, data[at:end]
        begun = _START.search(data, end)


def gzipped_records(data: bytes) -> Iterator[tuple[int, bytes | None]]:
    """Offset and unpacked bytes of every record; None for a member that begins where one should, but is damaged."""
    at, due, view = data.find(_GZIP), 0, memoryview(data)
    while at >= 0:
        member, parts, to = zlib.decompressobj(zlib.MAX_WBITS | 16), [], at
        try:
            while to < len(data) and not member.eof:
                parts.append(member.decompress(view[to:to + _STEP]))
                to = min(to + _STEP, len(data))
        except zlib.error:
            parts = []
        if member.eof:
            due = end = to - len(member.unused_data)
            yield from ((at, record) for _, record in plain_records(b"".join(parts)))
        else:
            end = at + 1
            if at == due:
                yield at, None
        at = data.find(_GZIP, end)


def _record_id(record: bytes | None) -> str | None:
    found = _ID.search(record, 0, max(0, record.find(_BREAK))) if record else None
    return found[1].decode("utf-8", "replace") if found else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        archives, offsets, ids, records = zip(*rows, strict=True)
        return pa.record_batch([pa.array(archives, pa.string()), pa.array(offsets, pa.int64()), pa.array(ids, pa.string()),
                                pa.array(records, pa.binary())], ["archive", "offset", "record_id", "record"])

    for files in batches:
        for path, content in zip(files["path"], files["content"], strict=True):
            name, data = (path.as_py() or "").rpartition("/")[2], content.as_py() or b""
            gzipped = name.endswith(".gz") or data.startswith(_GZIP)
            rows, held = [], 0
            for offset, record in (gzipped_records if gzipped else plain_records)(data):
                rows.append((name, offset, _record_id(record), record))
                held += len(record or b"")
                if held >= _BATCH_BYTES:
                    yield batch(rows)
                    rows, held = [], 0
            if rows:
                yield batch(rows)


def archive_records(files: DataFrame) -> DataFrame:
    """``(archive, offset, record_id, record)``: every record of ``files``, which has the columns path and content.

    archive is the file's name without its folder, so that replicas in different folders compare. offset is where the
    record, or its gzip member, begins in the file. record_id is NULL where a record states none. A damaged gzip
    member gives a NULL record. NULL and empty files, and files of another kind, have no records.
    """
    return files.select("path", "content").mapInArrow(_read, RECORDS)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``archive_records`` of all .warc and .warc.gz files below ``folder``.

    A task holds one file at a time, in memory. Spark reads files of up to 2 GB in this way, twice the usual size of an archive.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.{warc,warc.gz}")
    return archive_records(files.load(folder))
