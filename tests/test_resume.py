"""A replay stopped after any table write and started again ends exactly like an uninterrupted one."""

from __future__ import annotations

from collections import Counter

import golden
import pytest
from pyspark.sql import functions as F

from starwell.plans import loads
from starwell.schemas import FACT_EXPENSES, FACT_SALES, WAREHOUSE_TABLES
from starwell.session import new_run_folder
from starwell.sources.warehouse import Warehouse


class Stop(RuntimeError):
    pass


@pytest.fixture(scope="module")
def tables_dir(spark):
    """The two golden batches laid out as snapshot tables in a new folder."""
    folder = new_run_folder(spark, "golden-tables")
    b1, b2 = golden.bundle(spark, 1), golden.bundle(spark, 2)
    n1 = len(golden.SALES_1)
    sales = b2.sales.withColumn("_i", F.monotonically_increasing_id())
    first_ids = [r._i for r in sales.orderBy("_i").limit(n1).collect()]
    sales = sales.withColumn("extract_no", F.when(F.col("_i").isin(first_ids), 1).otherwise(2)).drop("_i")
    exp = b2.expenses.withColumn("extract_no", F.when(F.col("expense_id") <= 3, 1).otherwise(2))
    sales.write.parquet(f"{folder}/sale_txn.parquet")
    exp.write.parquet(f"{folder}/expense_txn.parquet")
    b1.customers.withColumn("snapshot_no", F.lit(1)).unionByName(
        b2.customers.withColumn("snapshot_no", F.lit(2))).write.parquet(f"{folder}/customer_snap.parquet")
    b1.products.withColumn("snapshot_no", F.lit(1)).unionByName(
        b2.products.withColumn("snapshot_no", F.lit(2))).write.parquet(f"{folder}/product_snap.parquet")
    golden.january(spark).write.parquet(f"{folder}/calendar_days.parquet")
    return folder


def _state(wh):
    out = {}
    for t in WAREHOUSE_TABLES:
        out[t] = Counter(tuple(r) for r in wh.read(t).collect())
    return out


def test_replay_of_two_versions(spark, tables_dir):
    wh = Warehouse(spark, new_run_folder(spark, "replay"))
    history = loads.replay(spark, wh, tables_dir)
    assert history[2][FACT_SALES].row_count == 8
    assert history[2][FACT_EXPENSES].added_rows == 1


def test_resume_after_every_write(spark, tables_dir):
    reference = Warehouse(spark, new_run_folder(spark, "uninterrupted"))
    loads.replay(spark, reference, tables_dir)
    expected = _state(reference)
    points = [(v, t) for v in (1, 2) for t in WAREHOUSE_TABLES]
    for load_id, table in points:
        wh = Warehouse(spark, new_run_folder(spark, f"stopped-{load_id}-{table}"))

        def stop(lid, tbl, at=(load_id, table)):
            if (lid, tbl) == at:
                raise Stop(f"{tbl} of load {lid}")

        with pytest.raises(Stop):
            loads.replay(spark, wh, tables_dir, on_write=stop)
        history = loads.replay(spark, wh, tables_dir)
        assert _state(wh) == expected, (load_id, table)
        assert history[2][FACT_SALES].row_count == 8
