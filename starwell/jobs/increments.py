"""Jobs of the incremental side: marks, filters, upserts, appends and the replay of all versions.

The single-step jobs start from a warehouse fully loaded from version 1 and bring it to version 2.
The replay jobs load version 1 in full and then versions 2 to 6 incrementally, in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwell.jobs.common import fresh_warehouse, fully_loaded, partly_loaded, replayed
from starwell.jobs.sqltext import with_replay, with_versions
from starwell.operators import dimensions
from starwell.operators.incremental import newer_than
from starwell.plans import loads as plan
from starwell.plans import transform as tf
from starwell.schemas import CUSTOMERS, DIM_CUSTOMER, DIM_PRODUCT, FACT_EXPENSES, FACT_SALES, PRODUCTS
from starwell.sources import snapshots
from starwell.sources.warehouse import LOAD_ID

BASE, NEXT = 1, 2


def _after_base(spark: SparkSession, tables_dir: str, label: str):
    wh, _ = fully_loaded(spark, tables_dir, BASE, label)
    return wh


def _next_bundle(spark: SparkSession, tables_dir: str):
    return snapshots.workbook_version(spark, tables_dir, NEXT)


_MARKS = """
marks AS (
  SELECT (SELECT MAX(c.calendar_date) FROM fact_sales_1 f JOIN calendar_days c ON f.date_key = c.date_key)
           AS sales_mark,
         (SELECT MAX(c.calendar_date) FROM fact_expenses_1 f JOIN calendar_days c ON f.date_key = c.date_key)
           AS expenses_mark),
latest_c AS (
  SELECT customer_id, name, segment, region, registered_on FROM clean_customers_2
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_num DESC) = 1),
latest_p AS (
  SELECT product_id, category, subcategory, unit_cost, margin_pct FROM clean_products_2
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_num DESC) = 1)
"""


# -- marks and the incremental filter --------------------------------------------------------

def incremental_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transformed sales of version 2 dated strictly after the sales mark of the version-1 load."""
    wh = _after_base(spark, tables_dir, "filter")
    marks = plan.fact_marks(wh, snapshots.calendar_days(spark, tables_dir))
    t = tf.transform_sources(_next_bundle(spark, tables_dir))
    return newer_than(t.sales, "sale_day", marks["sales"])


INCREMENTAL_FILTER_SQL = with_versions((1, 2), _MARKS + """
SELECT x.* FROM clean_sales_2 x
WHERE (SELECT sales_mark FROM marks) IS NULL OR x.sale_day > (SELECT sales_mark FROM marks)
""")


def _incremental_step(spark: SparkSession, tables_dir: str, label: str):
    wh = _after_base(spark, tables_dir, label)
    cal = snapshots.calendar_days(spark, tables_dir)
    results = plan.incremental_load(wh, _next_bundle(spark, tables_dir), cal, load_id=NEXT)
    return wh, results


def fact_sales_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales facts the incremental load of version 2 appends to the version-1 warehouse."""
    wh, _ = _incremental_step(spark, tables_dir, "sales-increment")
    return wh.read_loads(FACT_SALES).where(F.col(LOAD_ID) == NEXT).drop(LOAD_ID)


FACT_SALES_INCREMENTAL_SQL = with_versions((1, 2), _MARKS + """
SELECT c.date_key, x.customer_id, x.product_id, x.quantity, x.gross_revenue, x.total_cost, x.profit, x.status
FROM clean_sales_2 x LEFT JOIN calendar_days c ON c.calendar_date = x.sale_day
WHERE (SELECT sales_mark FROM marks) IS NULL OR x.sale_day > (SELECT sales_mark FROM marks)
""")


def fact_expenses_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expense facts the incremental load of version 2 appends, chosen by date against their own mark."""
    wh, _ = _incremental_step(spark, tables_dir, "expense-increment")
    return wh.read_loads(FACT_EXPENSES).where(F.col(LOAD_ID) == NEXT).drop(LOAD_ID)


FACT_EXPENSES_INCREMENTAL_SQL = with_versions((1, 2), _MARKS + """
SELECT x.expense_id, c.date_key, x.amount, x.expense_type
FROM clean_expenses_2 x LEFT JOIN calendar_days c ON c.calendar_date = x.expense_day
WHERE (SELECT expenses_mark FROM marks) IS NULL OR x.expense_day > (SELECT expenses_mark FROM marks)
""")


# -- dimension upserts -----------------------------------------------------------------------

def _latest(spark: SparkSession, tables_dir: str, spec, key: str):
    b = _next_bundle(spark, tables_dir)
    clean = tf.not_null_all(b.customers if spec is CUSTOMERS else b.products)
    return dimensions.latest_per_key(clean, key, "row_num", spec.names)


def update_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version-1 customer dimension with every id found among clean version-2 rows replaced."""
    wh = partly_loaded(spark, tables_dir, BASE, "update-matched", (DIM_CUSTOMER,))
    latest = _latest(spark, tables_dir, CUSTOMERS, "customer_id")
    return dimensions.update_matched(wh.read(DIM_CUSTOMER), latest, "customer_id", CUSTOMERS.names)


UPDATE_MATCHED_SQL = with_versions((1, 2), _MARKS + """
SELECT t.customer_id,
       CASE WHEN s.customer_id IS NOT NULL THEN s.name ELSE t.name END AS name,
       CASE WHEN s.customer_id IS NOT NULL THEN s.segment ELSE t.segment END AS segment,
       CASE WHEN s.customer_id IS NOT NULL THEN s.region ELSE t.region END AS region,
       CASE WHEN s.customer_id IS NOT NULL THEN s.registered_on ELSE t.registered_on END AS registered_on
FROM dim_customer_1 t LEFT JOIN latest_c s ON t.customer_id = s.customer_id
""")


def insert_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean version-2 customers (last row per id) whose id is not yet in the version-1 dimension."""
    wh = partly_loaded(spark, tables_dir, BASE, "insert-unmatched", (DIM_CUSTOMER,))
    latest = _latest(spark, tables_dir, CUSTOMERS, "customer_id")
    return dimensions.insert_unmatched(wh.read(DIM_CUSTOMER), latest, "customer_id", CUSTOMERS.names)


INSERT_UNMATCHED_SQL = with_versions((1, 2), _MARKS + """
SELECT s.* FROM latest_c s WHERE NOT EXISTS (SELECT 1 FROM dim_customer_1 t WHERE t.customer_id = s.customer_id)
""")


def _upserted(spark: SparkSession, tables_dir: str, name: str, label: str) -> DataFrame:
    wh = partly_loaded(spark, tables_dir, BASE, label, (name,))
    b = _next_bundle(spark, tables_dir)
    clean = tf.not_null_all(b.customers if name == DIM_CUSTOMER else b.products)
    cols = CUSTOMERS.names if name == DIM_CUSTOMER else PRODUCTS.names
    plan.upsert_dimension(wh, name, clean, cols, "row_num", NEXT, "")
    return wh.read(name)


def dim_customer_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension after a Type 1 upsert of version 2 onto the version-1 load."""
    return _upserted(spark, tables_dir, DIM_CUSTOMER, "customer-upsert")


DIM_CUSTOMER_UPSERT_SQL = with_versions((1, 2), _MARKS + """
SELECT t.customer_id,
       CASE WHEN s.customer_id IS NOT NULL THEN s.name ELSE t.name END AS name,
       CASE WHEN s.customer_id IS NOT NULL THEN s.segment ELSE t.segment END AS segment,
       CASE WHEN s.customer_id IS NOT NULL THEN s.region ELSE t.region END AS region,
       CASE WHEN s.customer_id IS NOT NULL THEN s.registered_on ELSE t.registered_on END AS registered_on
FROM dim_customer_1 t LEFT JOIN latest_c s ON t.customer_id = s.customer_id
UNION ALL
SELECT s.* FROM latest_c s WHERE NOT EXISTS (SELECT 1 FROM dim_customer_1 t WHERE t.customer_id = s.customer_id)
""")


def dim_product_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension after a Type 1 upsert of version 2 onto the version-1 load."""
    return _upserted(spark, tables_dir, DIM_PRODUCT, "product-upsert")


DIM_PRODUCT_UPSERT_SQL = with_versions((1, 2), _MARKS + """
SELECT t.product_id,
       CASE WHEN s.product_id IS NOT NULL THEN s.category ELSE t.category END AS category,
       CASE WHEN s.product_id IS NOT NULL THEN s.subcategory ELSE t.subcategory END AS subcategory,
       CASE WHEN s.product_id IS NOT NULL THEN s.unit_cost ELSE t.unit_cost END AS unit_cost,
       CASE WHEN s.product_id IS NOT NULL THEN s.margin_pct ELSE t.margin_pct END AS margin_pct
FROM dim_product_1 t LEFT JOIN latest_p s ON t.product_id = s.product_id
UNION ALL
SELECT s.* FROM latest_p s WHERE NOT EXISTS (SELECT 1 FROM dim_product_1 t WHERE t.product_id = s.product_id)
""")


# -- one incremental load --------------------------------------------------------------------

def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads version 2 onto the version-1 warehouse; one row per table after the load."""
    _, results = _incremental_step(spark, tables_dir, "incremental")
    return plan.step_frame(spark, results)


INCREMENTAL_LOAD_SQL = with_replay("""
SELECT table_name, row_count, revenue, cost, profit, amount, added_rows, mark_before
FROM replay_steps WHERE version = 2
""", versions=(1, 2))


# -- the replay of all versions --------------------------------------------------------------

def replay_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load of version 1, then incremental loads of versions 2 to 6; one row per (version, table)."""
    _, history = replayed(spark, tables_dir, "replay")
    return plan.replay_frame(spark, history)


REPLAY_EXTRACTS_SQL = with_replay("SELECT * FROM replay_steps")


def _fact_steps(history) -> list[tuple]:
    rows = []
    for v in sorted(history):
        for table, fact in ((FACT_SALES, "sales"), (FACT_EXPENSES, "expenses")):
            r = history[v][table]
            rows.append((v, fact, r.mark_before, r.new_rows, r.added_rows, r.mark_after, r.written))
    return rows


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per replay step and fact: the mark used, rows found new, rows written and the mark after."""
    _, history = replayed(spark, tables_dir, "load-counts")
    rows = [(v, f, mb, n, a, ma) for v, f, mb, n, a, ma, _ in _fact_steps(history)]
    return spark.createDataFrame(
        rows, "version int, fact string, mark_before date, new_rows bigint, inserted_rows bigint, mark_after date")


_MARK_AFTER = """
SELECT {k} AS version, 'sales' AS fact, {mb_s} AS mark_before, (SELECT COUNT(*) FROM new_sales_s{k}) AS new_rows,
       (SELECT COUNT(*) FROM new_sales_s{k}) AS inserted_rows,
       (SELECT MAX(c.calendar_date) FROM w_fact_sales_s{k} f JOIN calendar_days c ON f.date_key = c.date_key) AS mark_after
UNION ALL
SELECT {k}, 'expenses', {mb_e}, (SELECT COUNT(*) FROM new_expenses_s{k}), (SELECT COUNT(*) FROM new_expenses_s{k}),
       (SELECT MAX(c.calendar_date) FROM w_fact_expenses_s{k} f JOIN calendar_days c ON f.date_key = c.date_key)
"""


def _per_version(template: str) -> str:
    parts = []
    for k in range(1, 7):
        mb_s = "CAST(NULL AS DATE)" if k == 1 else f"(SELECT sales_mark FROM marks_s{k})"
        mb_e = "CAST(NULL AS DATE)" if k == 1 else f"(SELECT expenses_mark FROM marks_s{k})"
        parts.append(template.format(k=k, mb_s=mb_s, mb_e=mb_e).strip())
    return "\nUNION ALL\n".join(parts)


LOAD_COUNTS_SQL = with_replay(_per_version(_MARK_AFTER))


def sales_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales mark after each step of the replay."""
    _, history = replayed(spark, tables_dir, "sales-mark")
    rows = [(v, history[v][FACT_SALES].mark_after) for v in sorted(history)]
    return spark.createDataFrame(rows, "version int, sales_mark date")


SALES_HIGH_WATER_MARK_SQL = with_replay(" UNION ALL ".join(
    f"SELECT {k} AS version, (SELECT MAX(c.calendar_date) FROM w_fact_sales_s{k} f "
    f"JOIN calendar_days c ON f.date_key = c.date_key) AS sales_mark" for k in range(1, 7)))


def expenses_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expense mark after each step of the replay, independent of the sales mark."""
    _, history = replayed(spark, tables_dir, "expense-mark")
    rows = [(v, history[v][FACT_EXPENSES].mark_after) for v in sorted(history)]
    return spark.createDataFrame(rows, "version int, expenses_mark date")


EXPENSES_HIGH_WATER_MARK_SQL = with_replay(" UNION ALL ".join(
    f"SELECT {k} AS version, (SELECT MAX(c.calendar_date) FROM w_fact_expenses_s{k} f "
    f"JOIN calendar_days c ON f.date_key = c.date_key) AS expenses_mark" for k in range(1, 7)))


def skip_empty_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per incremental step and fact: rows found new and whether the fact was written at all."""
    _, history = replayed(spark, tables_dir, "skip-empty")
    rows = [(v, f, n, w) for v, f, _, n, _, _, w in _fact_steps(history) if v != min(history)]
    return spark.createDataFrame(rows, "version int, fact string, delta_rows bigint, written boolean")


SKIP_EMPTY_DELTA_SQL = with_replay("\nUNION ALL\n".join(
    f"SELECT {k} AS version, 'sales' AS fact, (SELECT COUNT(*) FROM new_sales_s{k}) AS delta_rows, "
    f"(SELECT COUNT(*) FROM new_sales_s{k}) > 0 AS written\nUNION ALL\n"
    f"SELECT {k}, 'expenses', (SELECT COUNT(*) FROM new_expenses_s{k}), (SELECT COUNT(*) FROM new_expenses_s{k}) > 0"
    for k in range(2, 7)))


class StopRequested(RuntimeError):
    """Raised from a write hook to stop a replay part-way, as an outage would."""


def replay_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops the replay once, between the sales and the expense append of version 4, and starts it
    again with the same inputs; returns the final tables' counts and sums, scanned from storage."""
    wh = fresh_warehouse(spark, "resume")

    def stop_once(load_id: int, table: str) -> None:
        if load_id == 4 and table == FACT_SALES and not stopped:
            stopped.append(True)
            raise StopRequested(f"stopped after {table} of load {load_id}")

    stopped: list[bool] = []
    try:
        plan.replay(spark, wh, tables_dir, on_write=stop_once)
    except StopRequested:
        pass
    plan.replay(spark, wh, tables_dir)
    return plan.summary_frame(spark, plan.table_totals(wh))


REPLAY_RESUME_SQL = with_replay("""
SELECT table_name, row_count, revenue, cost, profit, amount FROM replay_steps WHERE version = 6
""")
