"""Fill-in-the-middle examples against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from starwell.llm import infilling

TEXTS = [None, "", "\n", "one line", "a\nb", "a\nb\n", "\n\n\n", "é漢😀\n\r\nx y", "has <S> inside", "ends with <", "a<\nP>\nb<S\n>", "x. y! z?",
         "".join(random.Random(5).choices("ab .\n", k=5_000)), "<M>"]


def _units(text, unit):
    pattern = {"line": r"[^\n]*\n|[^\n]+", "sentence": r"[^\n.!?]*[\n.!?]|[^\n.!?]+", "word": r"[^\s]*\s|[^\s]+"}[unit]
    return re.findall(pattern, text)


@pytest.mark.parametrize("unit", ["line", "sentence", "word"])
def test_units_are_counted_and_found(unit):
    for text in filter(None, TEXTS):
        units, index = _units(text, unit), infilling.UnitIndex(text, unit)
        assert index.count == len(units)
        for p in {0, 1, len(units) // 2, len(units)} & set(range(len(units) + 1)):
            assert index.end_of(p) == len("".join(units[:p]))


def test_ranks_equal_counts():
    symbols = random.Random(1).choices(range(6), k=1_000)
    matrix = infilling.WaveletMatrix(infilling.np.array(symbols, "uint8"), 3)
    assert all(matrix.rank(s, end) == symbols[:end].count(s) for s in range(8) for end in (0, 1, 63, 64, 65, 640, 999, 1_000))


def _expected(doc_id, text, seed, percent):
    text, ident = text or "", "" if doc_id is None else str(doc_id)
    digest = hashlib.sha256(f"{seed}:{ident}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    units = _units(text, "line")
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in infilling.MARKERS) or h[2] % 100 >= percent:
        return (doc_id, len(units), "plain", None, None, text)
    if h[3] % 100 < 50:
        return (doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
    return (doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")


@pytest.mark.parametrize("percent", [100, 60])
def test_examples_equal_plain_python_and_restore(spark, percent):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS * 3)] + [(None, "a\nb\nc", "clash"), (1, "", "clash"), (1, "", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    made = infilling.fill_in_middle(docs, percent=percent, seed=3)
    found = made.withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[5])
    got = sorted(((r.doc_id, r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) for r in found), key=key)
    assert got == sorted((_expected(i, t, 3, percent) for i, t, _ in rows), key=key)
    assert all(r.back == (r.text or "") for r in found) and {r.form for r in found} == {"plain", "spm", "psm"}


def test_no_documents(spark):
    assert infilling.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
