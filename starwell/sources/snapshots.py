"""Workbook versions from the snapshot tables of a growing source workbook.

The workbook is kept as five tables: ``sale_txn`` and ``expense_txn`` (each row tagged with the
first version, ``extract_no``, that holds it), ``customer_snap`` and ``product_snap`` (one full copy
per version, ``snapshot_no``, with the row position ``row_num``) and ``calendar_days``. Version k is
the transaction rows with ``extract_no <= k`` and the snapshot rows with ``snapshot_no = k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwell.schemas import CUSTOMERS, EXPENSES, PRODUCTS, SALES
from starwell.sources.bundle import SourceBundle, conform
from starwell.sources.tables import read_parquet

TABLES = ("sale_txn", "expense_txn", "customer_snap", "product_snap", "calendar_days")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, stored as ``<tables_dir>/<name>.parquet``."""
    return read_parquet(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")


def sales_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sales rows ever delivered, with their extract number."""
    return conform(read_table(spark, tables_dir, "sale_txn"), SALES)


def expense_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All expense rows ever delivered, with their extract number."""
    return conform(read_table(spark, tables_dir, "expense_txn"), EXPENSES)


def customer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, "customer_snap"), CUSTOMERS)


def product_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, "product_snap"), PRODUCTS)


def calendar_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "calendar_days").select(
        F.col("date_key").cast("int"), F.col("calendar_date").cast("date")
    )


def workbook_version(spark: SparkSession, tables_dir: str, version: int) -> SourceBundle:
    """The four sheets of workbook version ``version``; extra columns (extract_no, snapshot_no,
    row_num) are kept and count for cleaning like any other column."""
    return SourceBundle(
        sales=sales_rows(spark, tables_dir).where(F.col("extract_no") <= version),
        customers=customer_rows(spark, tables_dir).where(F.col("snapshot_no") == version),
        products=product_rows(spark, tables_dir).where(F.col("snapshot_no") == version),
        expenses=expense_rows(spark, tables_dir).where(F.col("extract_no") <= version),
    )


def versions(spark: SparkSession, tables_dir: str) -> list[int]:
    """Workbook versions present, in order: the distinct snapshot numbers (a tiny aggregate)."""
    rows = customer_rows(spark, tables_dir).select("snapshot_no").distinct().collect()
    return sorted(int(r[0]) for r in rows)
