"""Report jobs over the warehouse of a full load of the latest workbook version, or of the replay
of all versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwell.jobs.common import LATEST_VERSION, fully_loaded, replayed
from starwell.jobs.sqltext import with_replay, with_version
from starwell.plans import reports
from starwell.plans.transform import transform_sources
from starwell.schemas import DIM_CUSTOMER, DIM_PRODUCT, FACT_EXPENSES, FACT_SALES
from starwell.sources import snapshots

V = LATEST_VERSION


def monthly_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of the warehouse: sales, revenue, cost, profit, expenses and the net result."""
    wh, _ = fully_loaded(spark, tables_dir, V, "monthly")
    return reports.monthly_results(wh.read(FACT_SALES), wh.read(FACT_EXPENSES),
                                   snapshots.calendar_days(spark, tables_dir))


MONTHLY_RESULTS_SQL = with_version(V, """
, s AS (
  SELECT date_trunc('month', c.calendar_date) AS month, COUNT(*) AS sales_rows, SUM(f.gross_revenue) AS revenue,
         SUM(f.total_cost) AS cost, SUM(f.profit) AS profit
  FROM fact_sales f JOIN calendar_days c ON f.date_key = c.date_key GROUP BY 1),
e AS (
  SELECT date_trunc('month', c.calendar_date) AS month, COUNT(*) AS expense_rows, SUM(f.amount) AS expenses
  FROM fact_expenses f JOIN calendar_days c ON f.date_key = c.date_key GROUP BY 1)
SELECT CAST(COALESCE(s.month, e.month) AS DATE) AS month, COALESCE(s.sales_rows, 0) AS sales_rows,
       CAST(s.revenue AS DECIMAL(38,4)) AS revenue, CAST(s.cost AS DECIMAL(38,4)) AS cost,
       CAST(s.profit AS DECIMAL(38,4)) AS profit, COALESCE(e.expense_rows, 0) AS expense_rows,
       CAST(e.expenses AS DECIMAL(38,4)) AS expenses,
       CAST(COALESCE(s.profit, 0) - COALESCE(e.expenses, 0) AS DECIMAL(38,4)) AS net_result
FROM s FULL OUTER JOIN e ON s.month = e.month
""")


def segment_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and profit per customer segment and product category, unknown ones under NULL."""
    wh, results = fully_loaded(spark, tables_dir, V, "segments")
    return reports.segment_category_revenue(wh.read(FACT_SALES), wh.read(DIM_CUSTOMER), wh.read(DIM_PRODUCT),
                                            results[DIM_CUSTOMER].row_count, results[DIM_PRODUCT].row_count)


SEGMENT_CATEGORY_REVENUE_SQL = with_version(V, """
SELECT c.segment, p.category, COUNT(*) AS sales_rows, CAST(SUM(f.gross_revenue) AS DECIMAL(38,4)) AS revenue,
       CAST(SUM(f.profit) AS DECIMAL(38,4)) AS profit
FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
LEFT JOIN dim_product p ON f.product_id = p.product_id
GROUP BY c.segment, p.category
""")


def region_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, cost and profit per customer region and month of the replayed warehouse."""
    wh, history = replayed(spark, tables_dir, "regions")
    last = history[max(history)]
    return reports.region_monthly_revenue(wh.read(FACT_SALES), wh.read(DIM_CUSTOMER),
                                          snapshots.calendar_days(spark, tables_dir), last[DIM_CUSTOMER].row_count)


REGION_MONTHLY_REVENUE_SQL = with_replay("""
SELECT c.region, CAST(date_trunc('month', k.calendar_date) AS DATE) AS month, COUNT(*) AS sales_rows,
       CAST(SUM(f.gross_revenue) AS DECIMAL(38,4)) AS revenue, CAST(SUM(f.total_cost) AS DECIMAL(38,4)) AS cost,
       CAST(SUM(f.profit) AS DECIMAL(38,4)) AS profit
FROM w_fact_sales_s6 f JOIN calendar_days k ON f.date_key = k.date_key
LEFT JOIN w_dim_customer_s6 c ON f.customer_id = c.customer_id
GROUP BY 1, 2
""")


def unify_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spellings of sale statuses and expense types, each with its rows, its total and one common label."""
    t = transform_sources(snapshots.workbook_version(spark, tables_dir, V))
    return reports.unified_labels(t.sales, t.expenses)


UNIFY_LABELS_SQL = with_version(V, """
, spellings AS (
  SELECT 'sales' AS fact, status AS spelling, COUNT(*) AS row_count, SUM(gross_revenue) AS total FROM fact_sales GROUP BY 2
  UNION ALL
  SELECT 'expenses', expense_type, COUNT(*), SUM(amount) FROM fact_expenses GROUP BY 2),
folded AS (
  SELECT *, regexp_replace(lower(strip_accents(spelling)), '^[\\s\\v\\x{85}\\p{Z}]+|[\\s\\v\\x{85}\\p{Z}]+$', '', 'g') AS same
  FROM spellings)
SELECT fact, spelling, first_value(spelling) OVER (PARTITION BY fact, same ORDER BY row_count DESC, spelling) AS label,
       row_count, CAST(total AS DECIMAL(38,4)) AS total
FROM folded
""")
