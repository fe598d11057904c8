"""Edge and failure cases of cleaning, key checks, marks, CSV reading and lookups."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import golden
import pytest
from pyspark.sql import functions as F

from starwell.operators import cleaning
from starwell.operators.dimensions import calendar
from starwell.operators.keys import DuplicateKeyError
from starwell.plans import loads, transform
from starwell.schemas import DIM_CUSTOMER, FACT_EXPENSES, FACT_SALES
from starwell.session import new_run_folder
from starwell.sources.bundle import MissingSourceError, SourceBundle, read_sources
from starwell.sources.warehouse import Warehouse

D = Decimal


def _wh(spark, label):
    return Warehouse(spark, new_run_folder(spark, label))


def test_extra_column_null_drops_the_row(spark):
    b = golden.bundle(spark, 1)
    sales = b.sales.withColumn("note", F.when(F.col("customer_id") == 3, F.lit(None)).otherwise(F.lit("x")))
    t = transform.transform_sources(SourceBundle(sales, b.customers, b.products, b.expenses))
    assert t.sales.where("customer_id = 3").count() == 0
    assert t.sales.count() == 4


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (3, None)], "id int, x double")
    assert [r.id for r in cleaning.drop_incomplete(df).collect()] == [1]
    assert [r.id for r in transform.not_null_all(df).collect()] == [1]


def test_repeated_unused_product_fails_and_leaves_the_warehouse(spark):
    wh = _wh(spark, "dup-product")
    cal = golden.january(spark)
    loads.full_load(wh, golden.bundle(spark, 1), cal)
    b = golden.bundle(spark, 1)
    dup = b.products.unionByName(b.products.where("product_id = 3"))
    with pytest.raises(DuplicateKeyError, match="products"):
        loads.full_load(wh, SourceBundle(b.sales, b.customers, dup, b.expenses), cal)
    assert wh.read(FACT_SALES).count() == 5


def test_repeated_calendar_date_fails_before_any_write(spark):
    wh = _wh(spark, "dup-calendar")
    cal = golden.january(spark)
    bad = cal.unionByName(cal.where("calendar_date = DATE'2024-01-05'").withColumn("date_key", F.lit(1)))
    with pytest.raises(DuplicateKeyError, match="calendar"):
        loads.full_load(wh, golden.bundle(spark, 1), bad)
    assert not wh.exists(wh.path(DIM_CUSTOMER))


def test_timestamps_kept_match_only_midnight(spark):
    wh = _wh(spark, "no-normalize")
    loads.full_load(wh, golden.bundle(spark, 1), golden.january(spark), normalize=False)
    keys = {r.expense_id: r.date_key for r in wh.read(FACT_EXPENSES).collect()}
    assert keys == {1: 20240103, 3: None}


def test_incremental_load_into_an_empty_warehouse_loads_every_clean_row(spark):
    wh = _wh(spark, "empty")
    res = loads.incremental_load(wh, golden.bundle(spark, 1), golden.january(spark))
    assert res[FACT_SALES].mark_before is None
    assert res[FACT_SALES].row_count == 5
    assert res[DIM_CUSTOMER].row_count == 2


def test_one_future_sale_blocks_every_earlier_day(spark):
    wh = _wh(spark, "future")
    cal = calendar(spark, "2024-01-01", "2035-12-31")
    b1 = golden.bundle(spark, 1)
    future = b1.sales.limit(1).withColumn("sale_date", F.lit("2035-12-10 00:00:00").cast("timestamp_ntz"))
    loads.full_load(wh, SourceBundle(b1.sales.unionByName(future), b1.customers, b1.products, b1.expenses), cal)
    res = loads.incremental_load(wh, golden.bundle(spark, 2), cal)
    assert res[FACT_SALES].mark_before == dt.date(2035, 12, 10)
    assert res[FACT_SALES].added_rows == 0
    assert res[FACT_SALES].written is False


def test_mark_is_the_latest_date_not_the_largest_key(spark):
    wh = _wh(spark, "falling-keys")
    cal = golden.january(spark).withColumn("date_key", (F.lit(100) - F.dayofmonth("calendar_date")).cast("int"))
    loads.full_load(wh, golden.bundle(spark, 1), cal)
    assert loads.fact_marks(wh, cal)["sales"] == dt.date(2024, 1, 10)


def test_no_new_facts_still_updates_dimensions(spark):
    wh = _wh(spark, "no-new")
    cal = golden.january(spark)
    loads.full_load(wh, golden.bundle(spark, 1), cal)
    b = golden.bundle(spark, 1)
    no_new_sales = b.sales.where("sale_date < TIMESTAMP_NTZ'2024-01-06 00:00:00'")
    no_new_exp = b.expenses.where("expense_id = 1")
    changed = b.customers.withColumn("segment", F.when(F.col("customer_id") == 2, "Retail").otherwise(F.col("segment")))
    before = wh.load_ids(FACT_SALES)
    res = loads.incremental_load(wh, SourceBundle(no_new_sales, changed, b.products, no_new_exp), cal)
    assert (res[FACT_SALES].added_rows, res[FACT_SALES].written) == (0, False)
    assert (res[FACT_EXPENSES].added_rows, res[FACT_EXPENSES].written) == (0, False)
    assert wh.load_ids(FACT_SALES) == before
    assert {r.customer_id: r.segment for r in wh.read(DIM_CUSTOMER).collect()}[2] == "Retail"
    assert res[DIM_CUSTOMER].changes["updated"] == 1


def _csv_bundle(folder, customers_text):
    files = {
        "sales": "sale_date,customer_id,product_id,quantity,unit_price,status\n2024-01-05,1,1,2,16,paid\n",
        "customers": "customer_id,name,segment,region,registered_on\n" + customers_text,
        "products": "product_id,category,subcategory,unit_cost,margin_pct\n1,Hardware,Tools,10,50\n",
        "expenses": "expense_id,expense_date,amount,expense_type\n1,2024-01-03 10:00:00,100,rent\n",
    }
    paths = {}
    for name, text in files.items():
        os.makedirs(os.path.join(folder, name))
        with open(os.path.join(folder, name, "part.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
        paths[name] = os.path.join(folder, name)
    return paths


def test_csv_missing_value_texts(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = _csv_bundle(folder, "1,Ana,Retail,NA,2023-05-01\n2,Luis,Retail, NA,2023-06-15\n3,Eva,,Este,2023-07-20\n")
    b = read_sources(spark, paths, fmt="csv")
    clean = transform.not_null_all(b.customers)
    assert sorted(r.customer_id for r in clean.collect()) == [2]
    kept = read_sources(spark, paths, fmt="csv", na_values=())
    assert sorted(r.customer_id for r in transform.not_null_all(kept.customers).collect()) == [1, 2]
    assert b.sales.first().unit_price == D(16)


def test_unparsable_date_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = _csv_bundle(folder, "1,Ana,Retail,Norte,not a date\n")
    b = read_sources(spark, paths, fmt="csv")
    with pytest.raises(Exception, match="not a date|CAST|cast"):
        b.customers.collect()


def test_text_keys_compare_exactly(spark):
    sales = spark.createDataFrame([("p1", 1), ("P1", 2), (None, 3)], "product_id string, quantity int")
    products = spark.createDataFrame([("p1", D(1)), ("P1", D(2))], "product_id string, unit_cost decimal(18,4)")
    out = {r.quantity: r.unit_cost for r in transform.cost_lookup(sales, products, 2).collect()}
    assert out == {1: D(1), 2: D(2), 3: None}


def test_missing_dataset_or_column_is_named(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = _csv_bundle(folder, "1,Ana,Retail,Norte,2023-05-01\n")
    with pytest.raises(MissingSourceError, match="expenses"):
        read_sources(spark, {k: v for k, v in paths.items() if k != "expenses"}, fmt="csv")
    spark.createDataFrame([(1, "Ana")], "customer_id long, name string").write.mode("overwrite").csv(
        os.path.join(folder, "thin"), header=True)
    with pytest.raises(MissingSourceError, match="segment"):
        read_sources(spark, {**paths, "customers": os.path.join(folder, "thin")}, fmt="csv")
