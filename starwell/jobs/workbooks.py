"""Jobs that land the branch workbooks listed in ``workbook_files`` as typed sheet rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwell.jobs.common import fresh_warehouse
from starwell.plans import branches
from starwell.plans.loads import summary_frame
from starwell.schemas import CUSTOMERS, EXPENSES, PRODUCTS, SALES
from starwell.session import new_run_folder
from starwell.sources import snapshots
from starwell.sources import workbooks as wb


def _landing(spark: SparkSession, tables_dir: str) -> wb.Landing:
    files = snapshots.read_table(spark, tables_dir, "workbook_files")
    return wb.land(spark, files, new_run_folder(spark, "workbook-cells"))


def ingest_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed Transacciones rows of every accepted workbook, tagged with file and sheet row."""
    return _landing(spark, tables_dir).sheet(SALES)


def ingest_workbook_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed Clientes rows of every accepted workbook, tagged with file and sheet row."""
    return _landing(spark, tables_dir).sheet(CUSTOMERS)


def ingest_workbook_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed Productos rows of every accepted workbook, tagged with file and sheet row."""
    return _landing(spark, tables_dir).sheet(PRODUCTS)


def ingest_workbook_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed Gastos rows of every accepted workbook, tagged with file and sheet row."""
    return _landing(spark, tables_dir).sheet(EXPENSES)


def workbook_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The workbooks that cannot be ingested: one row per (path, problem, sheet)."""
    return _landing(spark, tables_dir).rejects()


def branch_workbooks_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A warehouse loaded from the workbooks of all branches together; each table's rows and totals."""
    files = snapshots.read_table(spark, tables_dir, "workbook_files")
    results = branches.load_branches(fresh_warehouse(spark, "branches"), _landing(spark, tables_dir), files,
                                     snapshots.calendar_days(spark, tables_dir))
    return summary_frame(spark, results)
