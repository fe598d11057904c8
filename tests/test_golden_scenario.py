"""Full load, incremental load, the same load again and the export, on hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import golden
import pytest
from starwell.operators.keys import DuplicateKeyError
from starwell.plans import exports, loads
from starwell.schemas import DIM_CUSTOMER, DIM_PRODUCT, FACT_EXPENSES, FACT_SALES
from starwell.session import new_run_folder
from starwell.sources.warehouse import Warehouse

D = Decimal


def totals(r):
    return r.row_count, r.revenue, r.cost, r.profit


def test_full_incremental_rerun_and_export(spark):
    wh = Warehouse(spark, new_run_folder(spark, "golden"))
    cal = golden.january(spark)

    full = loads.full_load(wh, golden.bundle(spark, 1), cal)
    assert totals(full[FACT_SALES]) == (5, D(157), D(112), D(45))
    assert sorted(r.expense_id for r in wh.read(FACT_EXPENSES).collect()) == [1, 3]
    assert sorted(r.customer_id for r in wh.read(DIM_CUSTOMER).collect()) == [1, 2]
    assert sorted(r.product_id for r in wh.read(DIM_PRODUCT).collect()) == [1, 4]
    null_keys = wh.read(FACT_SALES).where("date_key IS NULL").count()
    assert null_keys == 1
    assert loads.fact_marks(wh, cal) == {"sales": dt.date(2024, 1, 10), "expenses": dt.date(2024, 1, 9)}

    inc = loads.incremental_load(wh, golden.bundle(spark, 2), cal)
    assert totals(inc[FACT_SALES]) == (8, D(267), D(188), D(79))
    assert inc[FACT_SALES].mark_before == dt.date(2024, 1, 10)
    assert inc[FACT_SALES].added_rows == 3
    assert inc[FACT_EXPENSES].added_rows == 1
    assert sorted(r.expense_id for r in wh.read(FACT_EXPENSES).collect()) == [1, 3, 5]
    assert loads.fact_marks(wh, cal) == {"sales": dt.date(2024, 1, 12), "expenses": dt.date(2024, 1, 10)}
    customers = {r.customer_id: r for r in wh.read(DIM_CUSTOMER).collect()}
    assert sorted(customers) == [1, 2, 4]
    assert customers[1].segment == "Premium"
    assert (customers[2].segment, customers[2].region) == ("Corporate", "Sur")
    products = {r.product_id: r for r in wh.read(DIM_PRODUCT).collect()}
    assert sorted(products) == [1, 4, 5]
    assert products[1].unit_cost == D(12)
    assert inc[DIM_CUSTOMER].changes == {"inserted": 1, "updated": 1, "unchanged": 0, "kept_absent": 1}

    again = loads.incremental_load(wh, golden.bundle(spark, 2), cal)
    assert totals(again[FACT_SALES]) == (9, D(327), D(236), D(91))
    assert again[FACT_EXPENSES].written is False
    assert again[FACT_EXPENSES].added_rows == 0

    scanned = loads.table_totals(wh)
    for t in (FACT_SALES, FACT_EXPENSES, DIM_CUSTOMER, DIM_PRODUCT):
        assert (scanned[t].row_count, scanned[t].revenue, scanned[t].amount) == (
            again[t].row_count, again[t].revenue, again[t].amount)

    sales = exports.export_sales(wh, cal, plain=True).collect()
    prices = sorted((r.ID_Producto, r.Precio_Unitario) for r in sales)
    assert prices == [(1, D(18)), (1, D(18)), (1, D(18)), (4, D("22.5")), (5, D(16))]
    assert exports.export_customers(wh).count() == 3
    assert exports.export_products(wh).count() == 3
    assert exports.export_expenses(wh, cal).count() == 3


def test_full_load_replaces_everything_and_refuses_repeats(spark):
    wh = Warehouse(spark, new_run_folder(spark, "golden-replace"))
    cal = golden.january(spark)
    loads.full_load(wh, golden.bundle(spark, 1), cal)
    loads.incremental_load(wh, golden.bundle(spark, 2), cal)
    assert sorted(r.customer_id for r in wh.read(DIM_CUSTOMER).collect()) == [1, 2, 4]

    # Batch 2 holds customer 1 twice among its clean rows: a full load of it fails before writing.
    with pytest.raises(DuplicateKeyError, match="clean customers"):
        loads.full_load(wh, golden.bundle(spark, 2), cal)
    assert sorted(r.customer_id for r in wh.read(DIM_CUSTOMER).collect()) == [1, 2, 4]
    assert wh.read(FACT_SALES).count() == 8

    loads.full_load(wh, golden.bundle(spark, 1), cal)
    assert sorted(r.customer_id for r in wh.read(DIM_CUSTOMER).collect()) == [1, 2]
    assert sorted(r.product_id for r in wh.read(DIM_PRODUCT).collect()) == [1, 4]
    assert wh.read(FACT_SALES).count() == 5
    assert cal.count() == 31
