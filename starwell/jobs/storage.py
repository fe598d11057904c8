"""Jobs exercising the warehouse storage: appends without deduplication and staged replaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwell.jobs.common import fresh_warehouse
from starwell.sources import snapshots

TABLE = "landed_rows"


def warehouse_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new table with the sales of extract 1, then one append per later extract; read back whole."""
    wh = fresh_warehouse(spark, "append")
    sales = snapshots.read_table(spark, tables_dir, "sale_txn")
    extracts = sorted(r[0] for r in sales.select("extract_no").distinct().collect())
    wh.replace(TABLE, sales.where(F.col("extract_no") == extracts[0]))
    for k in extracts[1:]:
        wh.append_rows(TABLE, sales.where(F.col("extract_no") == k))
    return wh.read(TABLE)


WAREHOUSE_APPEND_SQL = "SELECT * FROM sale_txn"


def warehouse_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new table with the customer rows of version 1, replaced by those of version 6; read back.

    The replacement is computed from the table itself as well (the version-6 rows that are not
    already stored, plus those that are), so the rewrite must stage its rows before removing the old.
    """
    wh = fresh_warehouse(spark, "replace")
    customers = snapshots.read_table(spark, tables_dir, "customer_snap")
    wh.replace(TABLE, customers.where(F.col("snapshot_no") == 1))
    stored = wh.read(TABLE)
    latest = customers.where(F.col("snapshot_no") == 6)
    new_rows = latest.join(stored, latest.columns, "left_anti").unionByName(
        latest.join(stored, latest.columns, "left_semi"))
    wh.replace(TABLE, new_rows)
    return wh.read(TABLE)


WAREHOUSE_REPLACE_SQL = "SELECT * FROM customer_snap WHERE snapshot_no = 6"
