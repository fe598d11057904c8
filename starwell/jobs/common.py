"""Shared steps of the jobs: a fresh warehouse folder, version bundles and loaded warehouses."""

from __future__ import annotations

from pyspark.sql import SparkSession

from starwell.operators.keys import KeyCheck, require_unique
from starwell.plans import loads as plan
from starwell.plans.transform import not_null_all, transform_sources
from starwell.schemas import DIM_CUSTOMER, DIM_PRODUCT, FACT_EXPENSES
from starwell.session import new_run_folder
from starwell.sources import snapshots
from starwell.sources.warehouse import Warehouse

LATEST_VERSION = 6
FIRST_VERSION = 1


def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """An empty warehouse in a new folder below the shared folder."""
    return Warehouse(spark, new_run_folder(spark, label))


def fully_loaded(spark: SparkSession, tables_dir: str, version: int = LATEST_VERSION, label: str = "full"):
    """A new warehouse holding the full load of ``version``; returns it and the load results."""
    wh = fresh_warehouse(spark, label)
    calendar = snapshots.calendar_days(spark, tables_dir)
    bundle = snapshots.workbook_version(spark, tables_dir, version)
    return wh, plan.full_load(wh, bundle, calendar, load_id=1)


def partly_loaded(spark: SparkSession, tables_dir: str, version: int, label: str, tables: tuple[str, ...]) -> Warehouse:
    """A new warehouse with only ``tables``, dimensions or the expense fact, as a full load of ``version`` leaves them."""
    wh = fresh_warehouse(spark, label)
    source = snapshots.workbook_version(spark, tables_dir, version)
    if DIM_CUSTOMER in tables:
        plan.load_dimension(wh, DIM_CUSTOMER, not_null_all(source.customers))
    if DIM_PRODUCT in tables:
        plan.load_dimension(wh, DIM_PRODUCT, not_null_all(source.products))
    if FACT_EXPENSES in tables:
        calendar = snapshots.calendar_days(spark, tables_dir)
        counts = require_unique([KeyCheck("calendar", calendar, "calendar_date")])
        expenses = transform_sources(source, None, check=False).expenses
        plan.load_facts(wh, FACT_EXPENSES, expenses, calendar, counts["calendar"], "expense_day")
    return wh


def replayed(spark: SparkSession, tables_dir: str, label: str = "replay"):
    """A new warehouse built by replaying every workbook version; returns it and the history."""
    wh = fresh_warehouse(spark, label)
    return wh, plan.replay(spark, wh, tables_dir)
