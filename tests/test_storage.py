"""Warehouse storage: repeated appends of one load, self-reading replaces, export destinations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import golden
from starwell.plans import exports, loads
from starwell.schemas import FACT_SALES
from starwell.session import new_run_folder
from starwell.sources.warehouse import Warehouse


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_repeating_the_append_of_one_load_adds_nothing(spark):
    wh = Warehouse(spark, new_run_folder(spark, "append-twice"))
    loads.full_load(wh, golden.bundle(spark, 1), golden.january(spark))
    extra = wh.read(FACT_SALES).limit(2)
    extra = spark.createDataFrame(extra.collect(), extra.schema)
    wh.append(FACT_SALES, extra, load_id=7)
    once = _rows(wh.read(FACT_SALES))
    wh.append(FACT_SALES, extra, load_id=7)
    assert _rows(wh.read(FACT_SALES)) == once
    assert wh.read(FACT_SALES).count() == 7
    assert wh.load_ids(FACT_SALES) == [1, 7]


def test_replace_from_the_table_itself_is_staged(spark):
    wh = Warehouse(spark, new_run_folder(spark, "self-replace"))
    wh.replace("numbers", spark.range(10).withColumnRenamed("id", "n"))
    current = wh.read("numbers")
    assert wh.reads_table(current, "numbers")
    wh.replace("numbers", current.where(F.col("n") % 2 == 0).withColumn("n", F.col("n") * 10))
    assert [r.n for r in wh.read("numbers").orderBy("n").collect()] == [0, 20, 40, 60, 80]
    assert not wh.exists(f"{wh.root}/_staging/numbers") or not wh.subfolders(f"{wh.root}/_staging/numbers")


def test_plain_appends_keep_repeats(spark):
    wh = Warehouse(spark, new_run_folder(spark, "plain-append"))
    rows = spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string")
    wh.replace("landed", rows)
    wh.append_rows("landed", rows)
    assert wh.read("landed").count() == 4


def test_export_refuses_a_source_folder(spark):
    wh = Warehouse(spark, new_run_folder(spark, "export-guard"))
    cal = golden.january(spark)
    loads.full_load(wh, golden.bundle(spark, 1), cal)
    with pytest.raises(exports.ExportDestinationError):
        exports.export_warehouse(wh, cal, f"{wh.root}/inside", sources=())
    source = new_run_folder(spark, "a-source")
    with pytest.raises(exports.ExportDestinationError):
        exports.export_warehouse(wh, cal, f"{source}/sub", sources=(source,))
