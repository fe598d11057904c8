"""WARC records and the fixity audit against plain Python, on archives made up for the tests, some deliberately damaged."""

from __future__ import annotations

import gzip
import random

import pytest

from starwell.llm import fixity, warc


def _record(i: int, body: bytes) -> bytes:
    return b"WARC/1.0\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: %d\r\n\r\n%s" % (i, len(body), body)


BODIES = [b"", b"text", b"\r\n\r\nWARC/1.0\r\nContent-Length: 2\r\n\r\nab\r\n\r\n", bytes(range(256)) * 300, b"\r\n\r\n", "é".encode() * 9]
RECORDS = [_record(i, body) for i, body in enumerate(BODIES)]


def _joined(parts: list[bytes]) -> tuple[bytes, list[int]]:
    return b"".join(parts), [sum(map(len, parts[:i])) for i in range(len(parts))]


def test_plain_records_follow_their_lengths():
    data, offsets = _joined([r + b"\r\n\r\n" for r in RECORDS])
    assert list(warc.plain_records(data)) == list(zip(offsets, RECORDS, strict=True))
    assert list(warc.plain_records(data[:-4])) == list(zip(offsets, RECORDS, strict=True))
    assert list(warc.plain_records(b"")) == list(warc.plain_records(b"no archive")) == []


@pytest.mark.parametrize("lost", range(len(RECORDS)))
def test_damage_costs_only_the_records_it_lies_in(lost):
    parts = [r + b"\r\n\r\n" for r in RECORDS]
    _, offsets = _joined(parts)
    parts[lost] = bytes(len(parts[lost]))
    expected = [(o, r) for i, (o, r) in enumerate(zip(offsets, RECORDS, strict=True)) if i != lost]
    assert list(warc.plain_records(b"".join(parts))) == expected

    members = [gzip.compress(r + b"\r\n\r\n") for r in RECORDS]
    _, offsets = _joined(members)
    members[lost] = bytes(len(members[lost]))
    expected = [(o, r) for i, (o, r) in enumerate(zip(offsets, RECORDS, strict=True)) if i != lost]
    assert list(warc.gzipped_records(b"".join(members))) == expected


def test_a_wrong_length_ends_at_the_next_record():
    first, second = _record(1, b"abc") + b"\r\n\r\n", _record(2, b"d")
    for wrong in (b"Content-Length: 9", b"Content-Length: 99999999", b"Content-Langth: 3"):
        damaged = first.replace(b"Content-Length: 3", wrong)
        assert list(warc.plain_records(damaged + second)) == [(0, damaged), (len(damaged), second)]


def test_a_damaged_member_has_no_record():
    members = [gzip.compress(r) for r in RECORDS]
    _, offsets = _joined(members)
    members[3] = members[3][:-6] + bytes([members[3][-6] ^ 1]) + members[3][-5:]
    found = list(warc.gzipped_records(b"".join(members)))
    assert found == [(o, None if i == 3 else r) for i, (o, r) in enumerate(zip(offsets, RECORDS, strict=True))]


def test_archives_are_read_from_folders(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "x.warc").write_bytes(b"\r\n\r\n".join(RECORDS))
    (tmp_path / "y.warc.gz").write_bytes(b"".join(map(gzip.compress, RECORDS)))
    (tmp_path / "empty.warc").write_bytes(b"")
    (tmp_path / "other.txt").write_bytes(RECORDS[0])
    found = warc.read_archives(spark, str(tmp_path)).orderBy("archive", "offset").collect()
    assert [(r.archive, r.record_id, bytes(r.record)) for r in found] == [
        (name, f"urn:x:{i}", record) for name in ("x.warc", "y.warc.gz") for i, record in enumerate(RECORDS)]
    odd = spark.createDataFrame([(None, None), ("z", None), (None, bytearray(RECORDS[1]))], "path string, content binary")
    assert [(r.archive, bytes(r.record)) for r in warc.archive_records(odd).collect()] == [("", RECORDS[1])]


def test_audit_equals_a_comparison_of_all_records(spark):
    luck = random.Random(5)
    mine = {(f"a{luck.randrange(3)}", luck.randrange(5000)): luck.choice([b"a", b"b", b"", None]) for _ in range(400)}
    theirs = {k: luck.choice([v] * 20 + [b"c"]) for k, v in mine.items() if luck.random() > 0.03}
    theirs |= {("a9", 1): None, ("a0", 6000): b"new"}
    frames = [spark.createDataFrame([(*k, str(k), v and bytearray(v) if v != b"" else bytearray()) for k, v in side.items()], warc.RECORDS)
              for side in (mine, theirs)]
    expected = {(*k, "missing" if k not in theirs else "extra" if k not in mine else "changed")
                for k in mine.keys() | theirs.keys() if k not in mine or k not in theirs or mine[k] != theirs[k]}
    found = fixity.audit(*frames, range_bytes=100, fan_out=4).collect()
    assert {(r.archive, r.offset, r.problem) for r in found} == expected and len(found) == len(expected)
