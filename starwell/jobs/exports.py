"""Jobs of the export side: the warehouse of a full load of version 6, turned back into sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwell.jobs.common import LATEST_VERSION, fresh_warehouse, fully_loaded, partly_loaded
from starwell.jobs.sqltext import with_version
from starwell.plans import exports as plan
from starwell.plans import loads as load_plan
from starwell.schemas import DIM_CUSTOMER, DIM_PRODUCT, FACT_EXPENSES, SOURCES
from starwell.session import new_run_folder
from starwell.sources import bundle as src
from starwell.sources import snapshots, workbooks

V = LATEST_VERSION


def _loaded(spark: SparkSession, tables_dir: str, label: str):
    wh, _ = fully_loaded(spark, tables_dir, V, label)
    return wh, snapshots.calendar_days(spark, tables_dir)


def export_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales facts in the sheet shape, priced at each product's current list price."""
    wh, cal = _loaded(spark, tables_dir, "export-sales")
    return plan.export_sales(wh, cal, plain=True)


EXPORT_SALES_SQL = with_version(V, """
SELECT c.calendar_date AS Fecha, f.customer_id AS ID_Cliente, f.product_id AS ID_Producto, f.quantity AS Cantidad,
       CAST(p.unit_cost * (1 + p.margin_pct * 0.01) AS DECIMAL(38,10)) AS Precio_Unitario, f.status AS Estado
FROM fact_sales f JOIN calendar_days c ON f.date_key = c.date_key JOIN dim_product p ON f.product_id = p.product_id
""")


def export_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole customer dimension under the sheet's headers (accents dropped)."""
    wh = partly_loaded(spark, tables_dir, V, "export-customers", (DIM_CUSTOMER,))
    return plan.export_customers(wh, plain=True)


EXPORT_CUSTOMERS_SQL = with_version(V, """
SELECT customer_id AS ID_Cliente, name AS Nombre, segment AS Segmento, region AS Region,
       registered_on AS Fecha_Registro FROM dim_customer
""")


def export_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole product dimension under the sheet's headers (accents dropped)."""
    wh = partly_loaded(spark, tables_dir, V, "export-products", (DIM_PRODUCT,))
    return plan.export_products(wh, plain=True)


EXPORT_PRODUCTS_SQL = with_version(V, """
SELECT product_id AS ID_Producto, category AS Categoria, subcategory AS Subcategoria, unit_cost AS Costo_Unitario,
       margin_pct AS Margen_Beneficio FROM dim_product
""")


def export_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expense facts with a calendar key, dated by the calendar, under the sheet's headers."""
    wh = partly_loaded(spark, tables_dir, V, "export-expenses", (FACT_EXPENSES,))
    return plan.export_expenses(wh, snapshots.calendar_days(spark, tables_dir), plain=True)


EXPORT_EXPENSES_SQL = with_version(V, """
SELECT f.expense_id AS ID_Gasto, c.calendar_date AS Fecha, f.amount AS Monto, f.expense_type AS Categoria_Gasto
FROM fact_expenses f JOIN calendar_days c ON f.date_key = c.date_key
""")


def export_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the four sheets of the warehouse to a new folder; one row per dataset with its total."""
    wh, cal = _loaded(spark, tables_dir, "export-warehouse")
    dest = new_run_folder(spark, "exported")
    observed = plan.export_warehouse(wh, cal, dest, sources=(tables_dir,))
    rows = [(sheet, m["rows"], m.get("value")) for sheet, m in observed.items()]
    return spark.createDataFrame(rows, "dataset string, row_count bigint, value_total decimal(38,10)")


EXPORT_WAREHOUSE_SQL = with_version(V, """
, exported AS (
  SELECT f.quantity, CAST(p.unit_cost * (1 + p.margin_pct * 0.01) AS DECIMAL(38,10)) AS price
  FROM fact_sales f JOIN calendar_days c ON f.date_key = c.date_key JOIN dim_product p ON f.product_id = p.product_id)
SELECT 'Transacciones' AS dataset, COUNT(*) AS row_count, CAST(SUM(quantity * price) AS DECIMAL(38,10)) AS value_total
FROM exported
UNION ALL SELECT 'Clientes', COUNT(*), NULL FROM dim_customer
UNION ALL SELECT 'Productos', COUNT(*), CAST(SUM(unit_cost) AS DECIMAL(38,10)) FROM dim_product
UNION ALL SELECT 'Gastos', COUNT(*), CAST(SUM(f.amount) AS DECIMAL(38,10))
FROM fact_expenses f JOIN calendar_days c ON f.date_key = c.date_key
""")


def export_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes version 6's four sources under sheet names to a new folder; counts read back from it."""
    b = snapshots.workbook_version(spark, tables_dir, V)
    wh = fresh_warehouse(spark, "bundle")
    dest = new_run_folder(spark, "bundle-out")
    sheets = {}
    for spec, df in zip(SOURCES, (b.sales, b.customers, b.products, b.expenses)):
        names = spec.to_sheet()
        sheets[spec.sheet] = df.select(*[F.col(c).alias(names[c]) for c in spec.names])
    plan.write_bundle(wh, sheets, dest, sources=(tables_dir,))
    back = src.read_sources(spark, {s.sheet: f"{dest}/{s.sheet}" for s in SOURCES})
    return src.source_summary(back).select("dataset", "row_count")


EXPORT_BUNDLE_SQL = f"""
SELECT 'sales' AS dataset, COUNT(*) AS row_count FROM sale_txn WHERE extract_no <= {V}
UNION ALL SELECT 'customers', COUNT(*) FROM customer_snap WHERE snapshot_no = {V}
UNION ALL SELECT 'products', COUNT(*) FROM product_snap WHERE snapshot_no = {V}
UNION ALL SELECT 'expenses', COUNT(*) FROM expense_txn WHERE extract_no <= {V}
"""


def export_reload_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the version-6 warehouse, reads the export back as a source bundle and fully loads it
    into a second warehouse; returns that load's row per table, showing what the export loses."""
    wh, cal = _loaded(spark, tables_dir, "roundtrip")
    dest = new_run_folder(spark, "roundtrip-export")
    plan.export_warehouse(wh, cal, dest, sources=(tables_dir,))
    bundle = src.read_sources(spark, {s.sheet: f"{dest}/{s.sheet}" for s in SOURCES})
    second = fresh_warehouse(spark, "roundtrip-reload")
    return load_plan.summary_frame(spark, load_plan.full_load(second, bundle, cal))


EXPORT_RELOAD_ROUNDTRIP_SQL = with_version(V, """
, ex_sales AS (
  SELECT c.calendar_date AS day, f.customer_id, f.product_id, f.quantity, f.status,
         CAST(ROUND(CAST(p.unit_cost * (1 + p.margin_pct * 0.01) AS DECIMAL(38,10)), 4) AS DECIMAL(18,4)) AS price
  FROM fact_sales f JOIN calendar_days c ON f.date_key = c.date_key JOIN dim_product p ON f.product_id = p.product_id),
r_sales AS (
  SELECT c.date_key, x.customer_id, x.product_id, x.quantity,
         CAST(x.quantity * x.price AS DECIMAL(28,4)) AS gross_revenue,
         CAST(p.unit_cost * x.quantity AS DECIMAL(28,4)) AS total_cost, x.status
  FROM ex_sales x JOIN dim_product p ON x.product_id = p.product_id
  LEFT JOIN calendar_days c ON c.calendar_date = x.day),
r_expenses AS (
  SELECT f.amount FROM fact_expenses f JOIN calendar_days c ON f.date_key = c.date_key)
SELECT 'dim_customer' AS table_name, COUNT(*) AS row_count, CAST(NULL AS DECIMAL(38,4)) AS revenue,
       CAST(NULL AS DECIMAL(38,4)) AS cost, CAST(NULL AS DECIMAL(38,4)) AS profit,
       CAST(NULL AS DECIMAL(38,4)) AS amount FROM dim_customer
UNION ALL SELECT 'dim_product', COUNT(*), NULL, NULL, NULL, NULL FROM dim_product
UNION ALL SELECT 'fact_sales', COUNT(*), CAST(SUM(gross_revenue) AS DECIMAL(38,4)),
       CAST(SUM(total_cost) AS DECIMAL(38,4)),
       CAST(SUM(CAST(gross_revenue - total_cost AS DECIMAL(28,4))) AS DECIMAL(38,4)), NULL FROM r_sales
UNION ALL SELECT 'fact_expenses', COUNT(*), NULL, NULL, NULL, CAST(SUM(amount) AS DECIMAL(38,4)) FROM r_expenses
""")


def export_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse exported as .xlsx workbooks and landed again: each sheet's rows and exact value."""
    wh, cal = _loaded(spark, tables_dir, "export-workbooks")
    folder = new_run_folder(spark, "workbooks")
    plan.export_workbooks(wh, cal, folder, (tables_dir,))
    landing = workbooks.land(spark, workbooks.list_workbooks(spark, folder), new_run_folder(spark, "workbook-cells"))
    values = {"sales": F.col("quantity") * F.col("unit_price"), "products": F.col("unit_cost"), "expenses": F.col("amount")}
    parts = [landing.sheet(s).agg(F.lit(s.sheet).alias("sheet"), F.count(F.lit(1)).alias("row_count"),
                                  F.sum(values.get(s.name, F.lit(None))).cast("decimal(38,4)").alias("value_total"))
             for s in SOURCES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


EXPORT_WORKBOOKS_SQL = with_version(V, """
SELECT 'Transacciones' AS sheet, COUNT(*) AS row_count,
       CAST(SUM(f.quantity * CAST(round(p.unit_cost * (1 + p.margin_pct * 0.01), 4) AS DECIMAL(18,4))) AS DECIMAL(38,4)) AS value_total
FROM fact_sales f JOIN calendar_days c ON f.date_key = c.date_key JOIN dim_product p ON f.product_id = p.product_id
UNION ALL SELECT 'Clientes', COUNT(*), NULL FROM dim_customer
UNION ALL SELECT 'Productos', COUNT(*), CAST(SUM(unit_cost) AS DECIMAL(38,4)) FROM dim_product
UNION ALL SELECT 'Gastos', COUNT(*), CAST(SUM(f.amount) AS DECIMAL(38,4))
FROM fact_expenses f JOIN calendar_days c ON f.date_key = c.date_key
""")
