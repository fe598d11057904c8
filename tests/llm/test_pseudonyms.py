"""Pseudonyms of dates, IBANs and names in any script. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from starwell.llm import pseudonyms


def _new(spark, values, key="k"):
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in frame.select("i", pseudonyms.pseudonym(F.col("v"), key)).orderBy("i").collect()]


def test_dates_change_places_within_their_length(spark):
    days = [dt.date(2023, 12, 1) + dt.timedelta(days=i) for i in range(500)]
    dotted = _new(spark, [f"{d.day}.{d.month}.{d.year}" for d in days])
    assert all(len(n) == len(f"{d.day}.{d.month}.{d.year}") for n, d in zip(dotted, days, strict=True)) and len(set(dotted)) == 500
    parts = [list(map(int, n.split("."))) for n in dotted]
    iso = _new(spark, [d.isoformat() for d in days])
    assert [dt.date(y, m, d).isoformat() for d, m, y in parts] == iso
    assert _new(spark, ["12/31/2024"]) == ["/".join(f"{p:02}" for p in (parts[396][1], parts[396][0], parts[396][2]))]


def _valid_iban(text):
    chars = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in chars[4:] + chars[:4])) % 97 == 1


def test_ibans_are_validated_and_stay_valid(spark):
    values = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "DE88370400440532013000"]
    docs = spark.createDataFrame([(1, "to " + ", or ".join(values) + ".")], "doc_id long, text string")
    row = pseudonyms.pseudonymise(docs, "k").first()
    new = row.text.removeprefix("to ").removesuffix(".").split(", or ")
    assert row.n_iban == 3 and new[3] == values[3] and all(map(_valid_iban, new[:3]))
    assert new[1].replace(" ", "") == new[0] != values[0] and new[2][:2] == "GB"
    shape = lambda v: ["0" if c.isdigit() else "A" if c.isalpha() else c for c in v]
    assert [shape(v) for v in new] == [shape(v) for v in values]


def test_names_of_every_script_change(spark):
    names = ["иван", "müller", "müller", "José.García", "ИВАН", "γιώργος", "王小明", "김철수", "يوسف", "ann.42"]
    docs = spark.createDataFrame([(i, f"an {n}@mail.example!") for i, n in enumerate(names)], "doc_id long, text string")
    rows = pseudonyms.pseudonymise(docs, "k").orderBy("doc_id").collect()
    new = [r.text.removeprefix("an ").removesuffix("@mail.example!") for r in rows]
    assert [r.n_email for r in rows] == [1] * len(names) and new[4] == new[0].upper()
    for old, changed in zip(names, new, strict=True):
        assert old != changed and len(old) == len(changed)
        assert all(unicodedata.name(a).split()[0] == unicodedata.name(b).split()[0] for a, b in zip(old, changed, strict=True) if a.isalpha())
