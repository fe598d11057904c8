"""Jobs that look after a warehouse built by incremental loads: repair, cleanup and lost history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwell.jobs.common import LATEST_VERSION, fresh_warehouse, replayed
from starwell.jobs.sqltext import with_replay
from starwell.operators.dimensions import history
from starwell.plans import loads, repair
from starwell.plans.transform import not_null_all
from starwell.schemas import CUSTOMERS, PRODUCTS, WAREHOUSE_TABLES
from starwell.sources import snapshots

V = LATEST_VERSION


def repair_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the facts that the replay skipped and remove those it repeated; the changes per fact and day."""
    wh, _ = replayed(spark, tables_dir, "repair")
    return repair.repair_facts(wh, snapshots.workbook_version(spark, tables_dir, V), snapshots.calendar_days(spark, tables_dir))


def _changes_sql(fact: str, stored: str, source: str, columns: str, value: str) -> str:
    return f"""
SELECT '{fact}' AS fact, date_key, CAST(SUM(greatest(wanted - held, 0)) AS BIGINT) AS added_rows,
       CAST(SUM(greatest(held - wanted, 0)) AS BIGINT) AS removed_rows,
       CAST(SUM((wanted - held) * {value}) AS DECIMAL(38,4)) AS net_change
FROM (SELECT {columns}, COUNT(*) FILTER (WHERE wanted) AS wanted, COUNT(*) FILTER (WHERE NOT wanted) AS held
      FROM (SELECT {columns}, TRUE AS wanted FROM {source} UNION ALL SELECT {columns}, FALSE FROM {stored})
      GROUP BY {columns})
WHERE wanted > 0 AND wanted <> held GROUP BY date_key"""


REPAIR_FACTS_SQL = with_replay(
    _changes_sql("sales", "w_fact_sales_s6", "fact_sales_v6", ", ".join(repair.ALIKE["fact_sales"]), "gross_revenue")
    + "\nUNION ALL\n"
    + _changes_sql("expenses", "w_fact_expenses_s6", "fact_expenses_v6", ", ".join(repair.ALIKE["fact_expenses"]), "amount"))


def warehouse_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove the dimension copies that the replay has replaced; each table's totals and stored rows."""
    wh, _ = replayed(spark, tables_dir, "cleanup")
    wh.remove_replaced()
    totals = loads.table_totals(wh)
    rows = [(t.table_name, t.row_count, t.revenue, t.cost, t.profit, t.amount, wh.stored_rows(t.table_name))
            for t in (totals[name] for name in WAREHOUSE_TABLES)]
    return spark.createDataFrame(rows, loads.SUMMARY_COLUMNS + ", stored_rows bigint")


WAREHOUSE_CLEANUP_SQL = with_replay("""
SELECT table_name, row_count, revenue, cost, profit, amount, row_count AS stored_rows FROM replay_steps WHERE version = 6
""")


def undo_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undo the replay's last two loads and load the same versions again; each table's totals after both."""
    wh, _ = replayed(spark, tables_dir, "undo")
    for _ in range(2):
        wh.undo_last_load()
    undone = loads.summary_frame(spark, loads.table_totals(wh)).select(F.lit("undone").alias("stage"), "*")
    for version in (V - 1, V):
        results = loads.incremental_load(wh, snapshots.workbook_version(spark, tables_dir, version), snapshots.calendar_days(spark, tables_dir))
    return undone.unionByName(loads.summary_frame(spark, results).select(F.lit("reloaded").alias("stage"), "*"))


UNDO_LOAD_SQL = with_replay("""
SELECT CASE version WHEN 4 THEN 'undone' ELSE 'reloaded' END AS stage, table_name, row_count, revenue, cost, profit, amount
FROM replay_steps WHERE version IN (4, 6)
""")


def dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write which attributes customers and products had in which versions; returns the customers' history."""
    wh = fresh_warehouse(spark, "history")
    for spec, key, rows in ((CUSTOMERS, "customer_id", snapshots.customer_rows(spark, tables_dir)),
                            (PRODUCTS, "product_id", snapshots.product_rows(spark, tables_dir))):
        wh.replace(f"{spec.name}_history", history(not_null_all(rows), key, spec.names, "snapshot_no", "row_num"))
    return wh.read("customers_history")


DIMENSION_HISTORY_SQL = """
WITH complete AS (
  SELECT * FROM customer_snap
  WHERE name IS NOT NULL AND segment IS NOT NULL AND region IS NOT NULL AND registered_on IS NOT NULL),
last AS (
  SELECT *, (name, segment, region, registered_on) AS attrs FROM complete
  QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_no ORDER BY row_num DESC) = 1),
starts AS (
  SELECT * FROM last
  QUALIFY attrs IS DISTINCT FROM lag(attrs) OVER (PARTITION BY customer_id ORDER BY snapshot_no))
SELECT customer_id, name, segment, region, registered_on, CAST(snapshot_no AS INT) AS valid_from,
       CAST(lead(snapshot_no) OVER (PARTITION BY customer_id ORDER BY snapshot_no) - 1 AS INT) AS valid_to
FROM starts
"""
