"""Full and incremental loads in turn, full loads that fail, space freed, and extracts that arrive in pieces.

All rows are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

import golden
import pytest
from pyspark.sql import functions as F

from starwell.plans import exports, loads
from starwell.schemas import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES, WAREHOUSE_TABLES
from starwell.session import new_run_folder
from starwell.sources import bundle as src
from starwell.sources.bundle import SourceBundle
from starwell.sources.warehouse import Warehouse
from starwell.streaming.loads import start_incremental_stream


def _warehouse(spark, name):
    return Warehouse(spark, new_run_folder(spark, name))


def _state(wh):
    return {t: Counter(tuple(r) for r in wh.read(t).collect()) for t in WAREHOUSE_TABLES}


def test_full_and_incremental_loads_in_turn(spark):
    cal, wh, once = golden.january(spark), _warehouse(spark, "turns"), _warehouse(spark, "once")
    for _ in range(2):
        loads.full_load(wh, golden.bundle(spark, 1), cal)
        last = loads.incremental_load(wh, golden.bundle(spark, 2), cal)
    loads.full_load(once, golden.bundle(spark, 1), cal)
    expected = loads.incremental_load(once, golden.bundle(spark, 2), cal)
    assert _state(wh) == _state(once)
    scanned = loads.table_totals(wh)
    for t in WAREHOUSE_TABLES:
        assert (last[t].row_count, last[t].added_rows, last[t].mark_before) == (
            expected[t].row_count, expected[t].added_rows, expected[t].mark_before)
        assert (last[t].row_count, last[t].revenue, last[t].amount) == (
            scanned[t].row_count, scanned[t].revenue, scanned[t].amount)


def test_a_failed_full_load_leaves_the_old_warehouse(spark):
    cal, wh = golden.january(spark), _warehouse(spark, "failing")
    loads.full_load(wh, golden.bundle(spark, 1), cal)
    before = _state(wh)
    b, newer = golden.bundle(spark, 1), golden.bundle(spark, 2)
    broken = b.sales.withColumn("quantity", F.when(F.col("quantity") > 0, F.raise_error(F.lit("bad value"))).otherwise(1))
    with pytest.raises(Exception, match="bad value"):
        loads.full_load(wh, SourceBundle(broken, b.customers, b.products, b.expenses), cal)
    assert _state(wh) == before
    loads.incremental_load(wh, newer, cal)
    assert wh.read(FACT_SALES).count() == 8


def test_replaced_snapshots_can_be_removed(spark):
    cal, wh = golden.january(spark), _warehouse(spark, "cleanup")
    loads.full_load(wh, golden.bundle(spark, 1), cal)
    loads.full_load(wh, golden.bundle(spark, 1), cal)
    loads.incremental_load(wh, golden.bundle(spark, 2), cal)
    before = _state(wh)
    assert len(wh.remove_replaced()) == 6  # two old snapshots of each dimension, one old load of each fact
    assert _state(wh) == before and wh.remove_replaced() == []
    assert len(wh.load_ids(DIM_CUSTOMER)) == len(wh.load_ids(DIM_PRODUCT)) == 1


def test_extracts_in_many_files_or_none_give_the_same_warehouse(spark):
    cal, b = golden.january(spark), golden.bundle(spark, 2)
    step = lambda rows, day: rows.withColumn("extract_no", F.when(F.col(day) >= "2024-01-10", 2).otherwise(1))
    sales, expenses = step(b.sales, "sale_date"), step(b.expenses, "expense_date").where("extract_no = 1")
    snaps = lambda rows: rows.withColumn("snapshot_no", F.lit(1)).unionByName(rows.withColumn("snapshot_no", F.lit(2)))
    found = []
    for files in (1, 5):
        sales_in, expenses_in, announced, checkpoint = (new_run_folder(spark, x) for x in ("s", "e", "a", "c"))
        wh = _warehouse(spark, "stream")
        for k in (1, 2):
            sales.where(F.col("extract_no") == k).repartition(files).write.mode("append").parquet(sales_in)
            expenses.where(F.col("extract_no") == k).write.mode("append").parquet(expenses_in)
            spark.createDataFrame([(k,)], "extract_no int").write.mode("append").parquet(announced)
            start_incremental_stream(spark, wh, sales_in, expenses_in, announced, snaps(b.customers), snaps(b.products),
                                     cal, checkpoint).awaitTermination()
        found.append(_state(wh))
    assert found[0] == found[1] and found[0][FACT_SALES]


def test_csv_keeps_every_text(spark):
    texts = ["two\nlines", 'a "quoted" word', "a, b", "ends in \\", " outer space ", "\\\"", "line\r\nend"]
    b = golden.bundle(spark, 1)
    customers = spark.createDataFrame([(i, t, "Retail", "Sur", None, i) for i, t in enumerate(texts)], b.customers.schema)
    folder = new_run_folder(spark, "texts")
    written = SourceBundle(b.sales, customers, b.products, b.expenses).by_name()
    exports.write_bundle(Warehouse(spark, folder), written, folder, fmt="csv")
    read = src.read_sources(spark, {n: f"{folder}/{n}" for n in written}, fmt="csv").customers
    assert {r.customer_id: r.name for r in read.collect()} == dict(enumerate(texts))


def test_large_csv_exports_are_cut_into_several_files(spark):
    folder = new_run_folder(spark, "csv-files")
    rows = exports.CSV_ROWS_PER_FILE * 2 + 1
    exports.write_bundle(Warehouse(spark, folder), {"sales": spark.range(rows, numPartitions=1)}, folder, fmt="csv")
    written = spark.read.option("header", True).csv(f"{folder}/sales")
    assert written.count() == rows and len(written.inputFiles()) == 3
