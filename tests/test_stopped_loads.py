"""Loads that stop between any two steps and are started again, undone loads, and cleanup. All rows are made up for the tests."""

from __future__ import annotations

from collections import Counter

import golden
import pytest
from pyspark.sql import functions as F

from starwell.operators.keys import DuplicateKeyError
from starwell.plans import loads
from starwell.schemas import DIM_CUSTOMER, FACT_SALES, WAREHOUSE_TABLES
from starwell.session import new_run_folder
from starwell.sources.warehouse import Warehouse


class Stop(RuntimeError):
    pass


class Stopping(Warehouse):
    """Stops once, before the n-th of the calls that write a table, record it or finish a load."""

    left = 10**6

    def _count(self):
        self.left -= 1
        if self.left < 0:
            self.left = 10**6
            raise Stop

    def append(self, *args, **kwargs):
        self._count()
        return super().append(*args, **kwargs)

    def mark_done(self, *args, **kwargs):
        self._count()
        return super().mark_done(*args, **kwargs)

    def finish_load(self, *args, **kwargs):
        self._count()
        return super().finish_load(*args, **kwargs)


def _state(wh):
    return {t: Counter(tuple(r) for r in wh.read(t).collect()) for t in WAREHOUSE_TABLES}


def _totals(results):
    return {t: (r.row_count, r.revenue, r.amount, r.added_rows, r.mark_before, r.mark_after) for t, r in results.items()}


# Four writes, four records and the end of the load.
@pytest.mark.parametrize("load_id,stops", [(None, range(9)), (2, (3, 8))])
def test_a_stopped_incremental_load_is_repeated(spark, load_id, stops):
    cal, base = golden.january(spark), Warehouse(spark, new_run_folder(spark, "whole"))
    loads.full_load(base, golden.bundle(spark, 1), cal)
    before = _state(base)
    expected = _totals(loads.incremental_load(base, golden.bundle(spark, 2), cal))
    for stop in stops:
        wh = Stopping(spark, new_run_folder(spark, "stopped"))
        loads.full_load(wh, golden.bundle(spark, 1), cal)
        wh.left = stop
        with pytest.raises(Stop):
            loads.incremental_load(wh, golden.bundle(spark, 2), cal, load_id=load_id, on_write=lambda *_: None)
        assert _state(wh) == before, stop
        wh.left = 10**6
        assert _totals(loads.incremental_load(wh, golden.bundle(spark, 2), cal, load_id=load_id)) == expected, stop
        assert _state(wh) == _state(base), stop


def test_loads_started_together_get_numbers_of_their_own(spark):
    wh = Warehouse(spark, new_run_folder(spark, "numbers"))
    assert [wh.begin_load(), Warehouse(spark, wh.root).begin_load(), wh.begin_load(full=True)] == [1, 2, 3]
    assert not wh._claim(f"{wh.root}/_loads/3.begun")


def test_a_load_can_be_undone_and_repeated(spark):
    cal, wh = golden.january(spark), Warehouse(spark, new_run_folder(spark, "undo"))
    with pytest.raises(ValueError, match="no load"):
        wh.undo_last_load()
    loads.full_load(wh, golden.bundle(spark, 1), cal)
    first = _state(wh)
    loads.incremental_load(wh, golden.bundle(spark, 2), cal, extract=2)
    second = _state(wh)
    assert wh.applied_extracts() == {2} and wh.undo_last_load() == 2
    assert _state(wh) == first and wh.applied_extracts() == set()
    loads.incremental_load(wh, golden.bundle(spark, 2), cal)
    assert _state(wh) == second
    assert len(Warehouse(spark, wh.root).remove_replaced()) == 6  # two old snapshots of each dimension, and the undone facts
    assert _state(wh) == second
    with pytest.raises(ValueError, match="have been removed"):
        wh.undo_last_load()
    assert _state(wh) == second


def test_cleanup_by_another_object_keeps_what_a_load_needs(spark):
    cal, wh = golden.january(spark), Stopping(spark, new_run_folder(spark, "cleanup"))
    loads.full_load(wh, golden.bundle(spark, 1), cal)
    loads.full_load(wh, golden.bundle(spark, 1), cal)
    wh.left = 5
    with pytest.raises(Stop):
        loads.incremental_load(wh, golden.bundle(spark, 2), cal, load_id=3, on_write=lambda *_: None)
    assert len(Warehouse(spark, wh.root).remove_replaced()) == 4 and wh.replaced() == []
    assert 3 in wh.load_ids(DIM_CUSTOMER)
    loads.incremental_load(wh, golden.bundle(spark, 2), cal, load_id=3)
    assert wh.read(FACT_SALES).count() == 8


def test_a_repeated_calendar_key_fails_before_any_write(spark):
    cal, wh = golden.january(spark), Warehouse(spark, new_run_folder(spark, "keys"))
    twice = cal.withColumn("date_key", F.when(F.dayofmonth("calendar_date") == 2, 20240101).otherwise(F.col("date_key")))
    for load in (loads.full_load, loads.incremental_load):
        with pytest.raises(DuplicateKeyError, match="calendar keys"):
            load(wh, golden.bundle(spark, 1), twice)
    assert not wh.exists(wh.root)
