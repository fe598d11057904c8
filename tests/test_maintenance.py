"""Repair of facts, common labels, histories, and workbooks written and loaded. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import golden
from test_workbooks import HEADERS, make_workbook

from starwell.operators.dimensions import history
from starwell.plans import branches, exports, loads
from starwell.plans.repair import compare, differences, repaired, repair_facts, repeated
from starwell.schemas import DIM_CUSTOMER, DIM_PRODUCT, FACT_EXPENSES, FACT_SALES, WAREHOUSE_TABLES
from starwell.session import new_run_folder
from starwell.sources import workbooks
from starwell.sources.bundle import SourceBundle
from starwell.sources.warehouse import Warehouse


def _state(wh):
    return {t: Counter(tuple(r) for r in wh.read(t).collect()) for t in WAREHOUSE_TABLES}


def test_repair_makes_the_facts_those_of_a_full_load(spark):
    cal, wh, full = golden.january(spark), *(Warehouse(spark, new_run_folder(spark, x)) for x in ("repair", "full"))
    loads.full_load(wh, golden.bundle(spark, 1), cal)
    b = golden.bundle(spark, 2)
    newer = SourceBundle(b.sales.unionByName(b.sales), b.customers, b.products, b.expenses)  # each sale twice
    loads.incremental_load(wh, newer, cal)
    before = _state(wh)
    changes = repair_facts(wh, newer, cal).collect()
    # Customers repeat in the newer workbook, which a full load refuses; the facts don't depend on them.
    loads.full_load(full, SourceBundle(newer.sales, golden.bundle(spark, 1).customers, b.products, b.expenses), cal)
    after, wanted = _state(wh), _state(full)
    assert changes and sum(r.added_rows - r.removed_rows for r in changes if r.fact == "sales") == (
        sum(after[FACT_SALES].values()) - sum(before[FACT_SALES].values()))
    assert after[DIM_CUSTOMER] == before[DIM_CUSTOMER] and after[DIM_PRODUCT] == before[DIM_PRODUCT]
    # Costs apart, each fact of the source is now stored as often as in a full load.
    bare = lambda rows: Counter({k: sum(n for r, n in rows.items() if (*r[:5], r[7]) == k) for k in {(*r[:5], r[7]) for r in rows}})
    stored, source = bare(after[FACT_SALES]), bare(wanted[FACT_SALES])
    assert {k: stored[k] for k in source} == dict(source)
    assert all(after[FACT_EXPENSES][k] == n for k, n in wanted[FACT_EXPENSES].items())
    assert repair_facts(wh, newer, cal).count() == 0 and _state(wh) == after
    again = loads.incremental_load(wh, newer, cal)
    assert again[FACT_SALES].row_count == sum(_state(wh)[FACT_SALES].values())


def test_copies_are_kept_added_and_removed(spark):
    frame = lambda rows: spark.createDataFrame(rows, "k string, cost int")
    stored = frame([("a", 1)] * 3 + [("a", 2)] * 2 + [("b", 1), ("gone", 1), (None, 1)])
    source = frame([("a", 2)] * 4 + [("b", 2)] * 3 + [(None, 1)] * 2)
    plan = {(r.k, r.cost): (r.kept, r.added, r.removed) for r in compare(stored, source, ["k"]).collect()}
    assert plan == {("a", 1): (3, 0, 0), ("a", 2): (1, 0, 1), ("b", 1): (1, 0, 0), ("b", 2): (0, 2, 0),
                    ("gone", 1): (1, 0, 0), (None, 1): (1, 1, 0)}
    many = spark.createDataFrame([("x", 250_001), ("y", 1), ("z", 0)], "k string, n bigint")
    assert {r.k: r["count"] for r in repeated(many, "n").groupBy("k").count().collect()} == {"x": 250_001, "y": 1}


def test_only_facts_that_differ_are_looked_at(spark):
    frame = lambda rows: spark.createDataFrame(rows, "k string, cost int")
    stored = frame([("a", 1)] * 3 + [("a", 2)] * 2 + [("b", 1), ("gone", 1), (None, 1), (None, 1), ("same", 1)])
    source = frame([("a", 2)] * 4 + [("b", 2)] * 3 + [(None, 3), ("same", 2), ("new", 5)])
    found = differences(stored, source, ["k"])
    assert {(r.k, r.cost, r.held, r.wanted) for r in found.collect()} == {("a", 2, 5, 4), ("b", 2, 1, 3), (None, 3, 2, 1), ("new", 5, 0, 1)}
    assert Counter(map(tuple, repaired(stored, found, ["k"]).collect())) == Counter({
        ("a", 1): 3, ("a", 2): 1, ("b", 1): 1, ("b", 2): 2, ("gone", 1): 1, (None, 1): 1, ("same", 1): 1, ("new", 5): 1})


def test_history_bridges_gaps_and_returns(spark):
    rows = [(1, "a", 1, 1), (1, "b", 1, 2), (1, "b", 3, 1), (1, "a", 4, 1), (1, "b", 6, 1), (2, "x", 5, 1)]
    got = history(spark.createDataFrame(rows, "id int, name string, v int, n int"), "id", ["id", "name"], "v", "n")
    assert sorted(map(tuple, got.collect()), key=lambda r: (r[0], r[2])) == [
        (1, "b", 1, 3), (1, "a", 4, 5), (1, "b", 6, None), (2, "x", 5, None)]


def test_exported_workbooks_read_back_unchanged(spark):
    cal, wh, b = golden.january(spark), Warehouse(spark, new_run_folder(spark, "books")), golden.bundle(spark, 1)
    texts = [" outer ", "a\r\nb", "<&>\"'", "\x01 _x000D_ \x0b", "ñ 漢 😀", "_x", "tab\t"]
    schema = b.customers.schema
    made = {"customer_id": 0, "name": "", "segment": "Retail", "region": "Sur", "registered_on": dt.date(1899, 1, 2), "row_num": 0}
    customers = spark.createDataFrame([tuple((made | {"customer_id": i, "name": t, "row_num": i})[f] for f in schema.names)
                                       for i, t in enumerate(texts)], schema)
    loads.full_load(wh, SourceBundle(b.sales, customers, b.products, b.expenses), cal)
    folder = new_run_folder(spark, "xlsx")
    for _ in range(2):  # the second export takes the place of the first
        exports.export_workbooks(wh, cal, folder, max_rows=3)
    files = workbooks.list_workbooks(spark, folder)
    landing = workbooks.land(spark, files, new_run_folder(spark, "cells"))
    assert landing.rejects().count() == 0 and files.count() >= 4
    read = landing.sheet(exports.CUSTOMERS)
    assert Counter(map(tuple, read.select(*exports.CUSTOMERS.names).collect())) == _state(wh)[DIM_CUSTOMER]
    assert read.groupBy("path").count().where("count > 2").count() == 0
    assert landing.sheet(exports.SALES).count() == exports.export_sales(wh, cal).count()


def test_branches_share_customers_and_products(spark):
    def book(products, customers, sales):
        rows = dict(zip(("Transacciones", "Clientes", "Productos", "Gastos"), (sales, customers, products, [[1, "2024-01-05", 5, "Luz"]])))
        return make_workbook({s: [HEADERS[s], *r] for s, r in rows.items()})

    sale = lambda product, n: ["2024-01-05", 1, product, n, 10, "ok"]
    old = book([[1, "A", "a", 2, 25], [2, "B", "b", 3, 25]], [[1, "Ana", "Retail", "Sur", "2024-01-01"]], [sale(1, 1), sale(2, 1), sale(9, 1)])
    new = book([[1, "A", None, 4, 25], [2, "B", "b", None, 25]], [[1, "Eva", "Retail", "Sur", "2024-01-01"]], [sale(1, 2)])
    day = lambda d: dt.datetime(2024, 1, d)
    files = spark.createDataFrame([("new", day(3), new), ("old", day(2), old), ("bad", day(4), b"no workbook")],
                                  "path string, modified timestamp, content binary")
    wh = Warehouse(spark, new_run_folder(spark, "branches"))
    landing = workbooks.land(spark, files, new_run_folder(spark, "cells"))
    result = branches.load_branches(wh, landing, files, golden.january(spark))
    # Product 1 costs 4 by its last row, which is incomplete; the last row of product 2 has no cost.
    assert (result[FACT_SALES].row_count, result[FACT_SALES].cost, result[FACT_EXPENSES].row_count) == (2, D(12), 2)
    assert [r.name for r in wh.read(DIM_CUSTOMER).collect()] == ["Eva"]
    assert {r.product_id: r.unit_cost for r in wh.read(DIM_PRODUCT).collect()} == {1: D(2), 2: D(3)}
    assert [(r.path, r.problem) for r in wh.read(branches.REJECTS).collect()] == [("bad", "unreadable")]
