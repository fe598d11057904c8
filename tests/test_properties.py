"""Properties of upserts, lookups and loads, checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import golden
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starwell.operators import dimensions
from starwell.operators.incremental import high_water_mark
from starwell.operators.lookups import hot_keys, lookup, skew_aware_join
from starwell.plans import loads
from starwell.schemas import FACT_SALES, WAREHOUSE_TABLES
from starwell.session import new_run_folder
from starwell.sources.bundle import SourceBundle
from starwell.sources.warehouse import Warehouse

SETTINGS = settings(max_examples=6, deadline=None)
COLS = ["id", "attr"]

targets = st.dictionaries(st.integers(0, 6), st.sampled_from(["a", "b", None]), max_size=6)
sources = st.lists(st.tuples(st.integers(0, 9), st.sampled_from(["a", "b", "c", None])), max_size=10)


@SETTINGS
@given(target=targets, source=sources)
def test_upsert_is_idempotent_and_keeps_keys_unique(spark, target, source):
    t = spark.createDataFrame(list(target.items()), "id int, attr string")
    s = spark.createDataFrame([(i, a, n) for n, (i, a) in enumerate(source)], "id int, attr string, row_num int")
    latest = dimensions.latest_per_key(s, "id", "row_num", COLS)
    once = dimensions.upsert(t, latest, "id", COLS).drop(dimensions.CHANGE)
    twice = dimensions.upsert(once, latest, "id", COLS).drop(dimensions.CHANGE)
    expected = dict(target)
    for i, a in source:
        expected[i] = a
    got = {r.id: r.attr for r in once.collect()}
    assert got == expected
    assert once.count() == len(expected)
    assert Counter(tuple(r) for r in twice.collect()) == Counter(tuple(r) for r in once.collect())


facts = st.lists(st.one_of(st.none(), st.integers(0, 5), st.just(1)), min_size=1, max_size=30)
dims = st.dictionaries(st.integers(0, 7), st.integers(0, 100), max_size=6)


@SETTINGS
@given(keys=facts, dim=dims)
def test_lookup_keeps_every_row_and_matches_a_dictionary(spark, keys, dim):
    f = spark.createDataFrame([(k, n) for n, k in enumerate(keys)], "k int, n int")
    d = spark.createDataFrame(list(dim.items()), "k int, v int")
    expected = Counter((n, dim.get(k)) for n, k in enumerate(keys))
    broadcast = lookup(f, d, "k", ["v"], len(dim))
    salted = skew_aware_join(f, d, "k", "left", rows_per_task=2)
    for out in (broadcast, salted):
        assert Counter((r.n, r.v) for r in out.collect()) == expected
    inner = skew_aware_join(f, d, "k", "inner", rows_per_task=2)
    assert Counter((r.n, r.v) for r in inner.collect()) == Counter(
        (n, dim[k]) for n, k in enumerate(keys) if k in dim)


def test_a_key_holding_a_third_of_the_rows_is_split_and_keeps_every_row(spark):
    # Key 7 holds a third of the rows, half of them identical copies; NULL keys and a key missing
    # from the dimension ride along.
    keys = [7] * 40 + [None] * 10 + [3] * 30 + list(range(40))
    rows = [(k, n if k != 7 or n % 2 else 0) for n, k in enumerate(keys)]
    f = spark.createDataFrame(rows, "k int, n int")
    d = spark.createDataFrame([(k, k * 10) for k in range(0, 41, 2) if k != 3] + [(7, 70)], "k int, v int")
    hot = {r._hot_key: r._salts for r in hot_keys(f, "k", rows_per_task=8).collect()}
    assert hot[7] == 6 and hot[3] == 4 and hot[None] == 2
    dim = {r.k: r.v for r in d.collect()}
    got = skew_aware_join(f, d, "k", "left", rows_per_task=8)
    assert Counter((r.k, r.n, r.v) for r in got.collect()) == Counter((k, n, dim.get(k)) for k, n in rows)


def _bag(wh, table):
    return Counter(tuple(r) for r in wh.read(table).collect())


def test_results_do_not_depend_on_partitioning(spark):
    cal = golden.january(spark)
    b = golden.bundle(spark, 2)
    layouts = []
    for parts in (1, 5):
        bundle = SourceBundle(b.sales.repartition(parts), b.customers.repartition(parts),
                              b.products.repartition(parts), b.expenses.repartition(parts))
        wh = Warehouse(spark, new_run_folder(spark, f"parts-{parts}"))
        loads.incremental_load(wh, bundle, cal)
        layouts.append({t: _bag(wh, t) for t in WAREHOUSE_TABLES})
    assert layouts[0] == layouts[1]


@settings(max_examples=4, deadline=None)
@given(day=st.integers(5, 12))
def test_full_load_to_a_day_plus_an_increment_equals_a_full_load(spark, day):
    cal = golden.january(spark)
    b = golden.bundle(spark, 2)
    # Same costs throughout and every sale inside the calendar.
    b = SourceBundle(b.sales.where("sale_date < TIMESTAMP_NTZ'2024-02-01 00:00:00'"), golden.bundle(spark, 1).customers,
                     golden.bundle(spark, 1).products, b.expenses)
    cut = F.lit(dt.datetime(2024, 1, day + 1))
    early = SourceBundle(b.sales.where(F.col("sale_date") < cut), b.customers, b.products,
                         b.expenses.where(F.col("expense_date") < cut))
    split = Warehouse(spark, new_run_folder(spark, "split"))
    loads.full_load(split, early, cal)
    loads.incremental_load(split, b, cal)
    whole = Warehouse(spark, new_run_folder(spark, "whole"))
    loads.full_load(whole, b, cal)
    assert _bag(split, FACT_SALES) == _bag(whole, FACT_SALES)
    assert sum((r.gross_revenue for r in split.read(FACT_SALES).collect()), Decimal(0)) == sum(
        (r.gross_revenue for r in whole.read(FACT_SALES).collect()), Decimal(0))


fact_keys = st.lists(st.one_of(st.none(), st.integers(0, 12)), max_size=25)


@SETTINGS
@given(keys=fact_keys)
def test_mark_matches_python(spark, keys):
    # Keys 0..9 are calendar days whose order is the reverse of their keys; 10..12 are unknown.
    base = dt.date(2024, 1, 1)
    days = {k: base + dt.timedelta(days=9 - k) for k in range(10)}
    cal = spark.createDataFrame(list(days.items()), "date_key int, calendar_date date")
    fact = spark.createDataFrame([(k,) for k in keys], "date_key int")
    known = [days[k] for k in keys if k in days]
    assert high_water_mark(fact, cal).first()["mark"] == (max(known) if known else None)
