"""Physical plans: marks reach the Parquet scan, lookups broadcast only checked sizes, and the
loads run without Python on the executors."""

from __future__ import annotations

import datetime as dt
import re

from starwell.operators.incremental import newer_than
from starwell.plans import loads, transform
from starwell.schemas import FACT_SALES
from starwell.session import new_run_folder
from starwell.sources import snapshots
from starwell.sources.warehouse import Warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _delta(spark, tables, rows):
    b = snapshots.workbook_version(spark, tables, 2)
    t = transform.transform_sources(b, rows, check=False)
    cal = snapshots.calendar_days(spark, tables)
    return transform.date_key_lookup(newer_than(t.sales, "sale_day", dt.date(2024, 12, 31)), cal, "sale_day", 2192)


def test_mark_is_pushed_to_the_scan(spark, sf0001):
    plan = _plan(_delta(spark, sf0001, 100))
    assert "PushedFilters" in plan
    assert "GreaterThanOrEqual(sale_date,2025-01-01T00:00)" in plan
    assert "LessThanOrEqual(extract_no,2)" in plan


def test_checked_small_dimensions_broadcast_and_unknown_sizes_do_not(spark, sf0001):
    small = _plan(_delta(spark, sf0001, 100))
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", small, re.M)) == 2
    assert not any(n in small for n in PYTHON_NODES)
    b = snapshots.workbook_version(spark, sf0001, 2)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        unknown = _plan(transform.cost_lookup(b.sales, b.products, None))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in unknown or "ShuffledHashJoin" in unknown
    assert "Generate" in unknown


def test_mark_reads_only_the_date_key(spark, sf0001):
    wh = Warehouse(spark, new_run_folder(spark, "plan-mark"))
    b = snapshots.workbook_version(spark, sf0001, 1)
    cal = snapshots.calendar_days(spark, sf0001)
    loads.full_load(wh, b, cal)
    parts = loads.mark_frames(wh, cal)
    plan = _plan(parts[0])
    assert "ReadSchema: struct<date_key:int>" in plan
    assert loads.fact_marks(wh, cal)["sales"] is not None
    assert wh.load_ids(FACT_SALES) == [1]
