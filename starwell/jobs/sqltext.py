"""Reference SQL building blocks, in DuckDB's dialect, over the source tables by their own names.

The jobs' reference queries state the same results as the Spark jobs in plain set-based SQL, one
common table expression per step, so that tests can compare the two. These blocks are shared by
them: the transform of one workbook version and the warehouse a full load of it writes.
"""

from __future__ import annotations


def version_ctes(k: int, suffix: str = "", tables: dict[str, str] | None = None) -> str:
    """CTEs for workbook version ``k``: priced sales, clean sales, customers, products, expenses,
    and the warehouse tables a full load of that version writes (``fact_sales`` and so on).

    ``tables`` renames the source tables, e.g. to views over a landed copy of them.
    """
    s = suffix
    t = {"sale_txn": "sale_txn", "expense_txn": "expense_txn", "customer_snap": "customer_snap",
         "product_snap": "product_snap", **(tables or {})}
    return f"""
p{s} AS (SELECT product_id, unit_cost FROM {t["product_snap"]} WHERE snapshot_no = {k}),
priced{s} AS (
  SELECT x.sale_date, x.customer_id, x.product_id, x.quantity, x.unit_price, x.status, x.extract_no,
         p{s}.unit_cost,
         CAST(x.quantity * x.unit_price AS DECIMAL(28,4)) AS gross_revenue,
         CAST(p{s}.unit_cost * x.quantity AS DECIMAL(28,4)) AS total_cost,
         CAST(CAST(x.quantity * x.unit_price AS DECIMAL(28,4)) - CAST(p{s}.unit_cost * x.quantity AS DECIMAL(28,4))
              AS DECIMAL(28,4)) AS profit
  FROM {t["sale_txn"]} x LEFT JOIN p{s} ON x.product_id = p{s}.product_id
  WHERE x.extract_no <= {k}),
clean_sales{s} AS (
  SELECT CAST(sale_date AS DATE) AS sale_day, customer_id, product_id, quantity, unit_price, status, extract_no,
         unit_cost, gross_revenue, total_cost, profit
  FROM priced{s}
  WHERE sale_date IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
    AND unit_price IS NOT NULL AND status IS NOT NULL AND extract_no IS NOT NULL AND unit_cost IS NOT NULL),
clean_customers{s} AS (
  SELECT * FROM {t["customer_snap"]}
  WHERE snapshot_no = {k} AND customer_id IS NOT NULL AND name IS NOT NULL AND segment IS NOT NULL
    AND region IS NOT NULL AND registered_on IS NOT NULL AND row_num IS NOT NULL),
clean_products{s} AS (
  SELECT * FROM {t["product_snap"]}
  WHERE snapshot_no = {k} AND product_id IS NOT NULL AND category IS NOT NULL AND subcategory IS NOT NULL
    AND unit_cost IS NOT NULL AND margin_pct IS NOT NULL AND row_num IS NOT NULL),
clean_expenses{s} AS (
  SELECT expense_id, CAST(expense_date AS DATE) AS expense_day, amount, expense_type, extract_no
  FROM {t["expense_txn"]}
  WHERE extract_no <= {k} AND expense_id IS NOT NULL AND expense_date IS NOT NULL AND amount IS NOT NULL
    AND expense_type IS NOT NULL),
dim_customer{s} AS (
  SELECT customer_id, name, segment, region, registered_on FROM clean_customers{s}),
dim_product{s} AS (
  SELECT product_id, category, subcategory, unit_cost, margin_pct FROM clean_products{s}),
fact_sales{s} AS (
  SELECT c.date_key, x.customer_id, x.product_id, x.quantity, x.gross_revenue, x.total_cost, x.profit, x.status
  FROM clean_sales{s} x LEFT JOIN calendar_days c ON c.calendar_date = x.sale_day),
fact_expenses{s} AS (
  SELECT x.expense_id, c.date_key, x.amount, x.expense_type
  FROM clean_expenses{s} x LEFT JOIN calendar_days c ON c.calendar_date = x.expense_day)"""


def with_version(k: int, body: str, tables: dict[str, str] | None = None, prefix: str = "") -> str:
    """A complete query: optional ``prefix`` CTEs, the CTEs of version ``k``, then ``body``."""
    head = (prefix.strip().rstrip(",") + ",\n") if prefix else ""
    return "WITH " + head + version_ctes(k, tables=tables).strip() + "\n" + body.strip() + "\n"


SUMMARY_OF_WAREHOUSE = """
SELECT 'dim_customer' AS table_name, COUNT(*) AS row_count, CAST(NULL AS DECIMAL(38,4)) AS revenue,
       CAST(NULL AS DECIMAL(38,4)) AS cost, CAST(NULL AS DECIMAL(38,4)) AS profit,
       CAST(NULL AS DECIMAL(38,4)) AS amount FROM dim_customer{s}
UNION ALL
SELECT 'dim_product', COUNT(*), NULL, NULL, NULL, NULL FROM dim_product{s}
UNION ALL
SELECT 'fact_sales', COUNT(*), CAST(SUM(gross_revenue) AS DECIMAL(38,4)), CAST(SUM(total_cost) AS DECIMAL(38,4)),
       CAST(SUM(profit) AS DECIMAL(38,4)), NULL FROM fact_sales{s}
UNION ALL
SELECT 'fact_expenses', COUNT(*), NULL, NULL, NULL, CAST(SUM(amount) AS DECIMAL(38,4)) FROM fact_expenses{s}
"""


def with_versions(ks, body: str) -> str:
    """A complete query over several versions; each version's CTEs carry the suffix ``_<k>``."""
    ctes = ",\n".join(version_ctes(k, f"_{k}").strip() for k in ks)
    return "WITH " + ctes + ",\n" + body.strip() + "\n"


def step_ctes(k: int, prev: str, cur: str) -> str:
    """CTEs of one incremental step onto the warehouse ``prev`` (suffix), producing suffix ``cur``.

    Needs the version CTEs of ``k`` under suffix ``_v<k>``. Defines the marks read before the step
    (``marks<cur>``), the latest clean dimension rows, the change of every dimension id, the new
    fact rows (``new_sales<cur>``, ``new_expenses<cur>``) and the four tables after the step.
    """
    v = f"_v{k}"
    return f"""
marks{cur} AS (
  SELECT (SELECT MAX(c.calendar_date) FROM w_fact_sales{prev} f JOIN calendar_days c ON f.date_key = c.date_key)
           AS sales_mark,
         (SELECT MAX(c.calendar_date) FROM w_fact_expenses{prev} f JOIN calendar_days c ON f.date_key = c.date_key)
           AS expenses_mark),
latest_c{cur} AS (
  SELECT customer_id, name, segment, region, registered_on FROM clean_customers{v}
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_num DESC) = 1),
latest_p{cur} AS (
  SELECT product_id, category, subcategory, unit_cost, margin_pct FROM clean_products{v}
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_num DESC) = 1),
chg_c{cur} AS (
  SELECT COALESCE(t.customer_id, s.customer_id) AS id,
         CASE WHEN t.customer_id IS NULL THEN 'inserted' WHEN s.customer_id IS NULL THEN 'kept_absent'
              WHEN t.name IS NOT DISTINCT FROM s.name AND t.segment IS NOT DISTINCT FROM s.segment
               AND t.region IS NOT DISTINCT FROM s.region AND t.registered_on IS NOT DISTINCT FROM s.registered_on
              THEN 'unchanged' ELSE 'updated' END AS change,
         CASE WHEN s.customer_id IS NOT NULL THEN s.name ELSE t.name END AS name,
         CASE WHEN s.customer_id IS NOT NULL THEN s.segment ELSE t.segment END AS segment,
         CASE WHEN s.customer_id IS NOT NULL THEN s.region ELSE t.region END AS region,
         CASE WHEN s.customer_id IS NOT NULL THEN s.registered_on ELSE t.registered_on END AS registered_on
  FROM w_dim_customer{prev} t FULL OUTER JOIN latest_c{cur} s ON t.customer_id = s.customer_id),
chg_p{cur} AS (
  SELECT COALESCE(t.product_id, s.product_id) AS id,
         CASE WHEN t.product_id IS NULL THEN 'inserted' WHEN s.product_id IS NULL THEN 'kept_absent'
              WHEN t.category IS NOT DISTINCT FROM s.category AND t.subcategory IS NOT DISTINCT FROM s.subcategory
               AND t.unit_cost IS NOT DISTINCT FROM s.unit_cost AND t.margin_pct IS NOT DISTINCT FROM s.margin_pct
              THEN 'unchanged' ELSE 'updated' END AS change,
         CASE WHEN s.product_id IS NOT NULL THEN s.category ELSE t.category END AS category,
         CASE WHEN s.product_id IS NOT NULL THEN s.subcategory ELSE t.subcategory END AS subcategory,
         CASE WHEN s.product_id IS NOT NULL THEN s.unit_cost ELSE t.unit_cost END AS unit_cost,
         CASE WHEN s.product_id IS NOT NULL THEN s.margin_pct ELSE t.margin_pct END AS margin_pct
  FROM w_dim_product{prev} t FULL OUTER JOIN latest_p{cur} s ON t.product_id = s.product_id),
w_dim_customer{cur} AS (
  SELECT id AS customer_id, name, segment, region, registered_on FROM chg_c{cur}),
w_dim_product{cur} AS (
  SELECT id AS product_id, category, subcategory, unit_cost, margin_pct FROM chg_p{cur}),
new_sales_src{cur} AS (
  SELECT x.* FROM clean_sales{v} x
  WHERE (SELECT sales_mark FROM marks{cur}) IS NULL OR x.sale_day > (SELECT sales_mark FROM marks{cur})),
new_expenses_src{cur} AS (
  SELECT x.* FROM clean_expenses{v} x
  WHERE (SELECT expenses_mark FROM marks{cur}) IS NULL OR x.expense_day > (SELECT expenses_mark FROM marks{cur})),
new_sales{cur} AS (
  SELECT c.date_key, x.customer_id, x.product_id, x.quantity, x.gross_revenue, x.total_cost, x.profit, x.status
  FROM new_sales_src{cur} x LEFT JOIN calendar_days c ON c.calendar_date = x.sale_day),
new_expenses{cur} AS (
  SELECT x.expense_id, c.date_key, x.amount, x.expense_type
  FROM new_expenses_src{cur} x LEFT JOIN calendar_days c ON c.calendar_date = x.expense_day),
w_fact_sales{cur} AS (SELECT * FROM w_fact_sales{prev} UNION ALL SELECT * FROM new_sales{cur}),
w_fact_expenses{cur} AS (SELECT * FROM w_fact_expenses{prev} UNION ALL SELECT * FROM new_expenses{cur})"""


def first_step_ctes(k: int, cur: str) -> str:
    """The warehouse tables after a full load of version ``k`` (version CTEs under ``_v<k>``)."""
    v = f"_v{k}"
    return f"""
w_dim_customer{cur} AS (SELECT * FROM dim_customer{v}),
w_dim_product{cur} AS (SELECT * FROM dim_product{v}),
w_fact_sales{cur} AS (SELECT * FROM fact_sales{v}),
w_fact_expenses{cur} AS (SELECT * FROM fact_expenses{v}),
new_sales{cur} AS (SELECT * FROM fact_sales{v}),
new_expenses{cur} AS (SELECT * FROM fact_expenses{v})"""


def step_summary(k: int, cur: str, first: bool) -> str:
    """Rows (version, table_name, row_count, sums, added_rows, mark_before) after step ``cur``."""
    if first:
        added_c = f"(SELECT COUNT(*) FROM w_dim_customer{cur})"
        added_p = f"(SELECT COUNT(*) FROM w_dim_product{cur})"
        smark = emark = "CAST(NULL AS DATE)"
    else:
        added_c = f"(SELECT COUNT(*) FROM chg_c{cur} WHERE change = 'inserted')"
        added_p = f"(SELECT COUNT(*) FROM chg_p{cur} WHERE change = 'inserted')"
        smark, emark = f"(SELECT sales_mark FROM marks{cur})", f"(SELECT expenses_mark FROM marks{cur})"
    return f"""
SELECT {k} AS version, 'dim_customer' AS table_name, COUNT(*) AS row_count, CAST(NULL AS DECIMAL(38,4)) AS revenue,
       CAST(NULL AS DECIMAL(38,4)) AS cost, CAST(NULL AS DECIMAL(38,4)) AS profit,
       CAST(NULL AS DECIMAL(38,4)) AS amount, {added_c} AS added_rows, CAST(NULL AS DATE) AS mark_before
FROM w_dim_customer{cur}
UNION ALL
SELECT {k}, 'dim_product', COUNT(*), NULL, NULL, NULL, NULL, {added_p}, NULL FROM w_dim_product{cur}
UNION ALL
SELECT {k}, 'fact_sales', COUNT(*), CAST(SUM(gross_revenue) AS DECIMAL(38,4)), CAST(SUM(total_cost) AS DECIMAL(38,4)),
       CAST(SUM(profit) AS DECIMAL(38,4)), NULL, (SELECT COUNT(*) FROM new_sales{cur}), {smark}
FROM w_fact_sales{cur}
UNION ALL
SELECT {k}, 'fact_expenses', COUNT(*), NULL, NULL, NULL, CAST(SUM(amount) AS DECIMAL(38,4)),
       (SELECT COUNT(*) FROM new_expenses{cur}), {emark}
FROM w_fact_expenses{cur}"""


def replay_ctes(versions=(1, 2, 3, 4, 5, 6)) -> str:
    """CTEs of a full load of the first version followed by one incremental step per later version.

    The state after version k carries the suffix ``_s<k>``; ``replay_steps`` holds one summary row
    per (version, table).
    """
    parts = [version_ctes(k, f"_v{k}").strip() for k in versions]
    first = versions[0]
    parts.append(first_step_ctes(first, f"_s{first}").strip())
    for prev, k in zip(versions, versions[1:]):
        parts.append(step_ctes(k, f"_s{prev}", f"_s{k}").strip())
    summaries = "\nUNION ALL\n".join(step_summary(k, f"_s{k}", k == first).strip() for k in versions)
    parts.append(f"replay_steps AS (\n{summaries}\n)")
    return ",\n".join(parts)


def with_replay(body: str, versions=(1, 2, 3, 4, 5, 6)) -> str:
    return "WITH " + replay_ctes(versions) + "\n" + body.strip() + "\n"
