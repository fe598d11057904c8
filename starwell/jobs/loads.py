"""Jobs of the loading side, each a function of (spark, tables_dir) returning a DataFrame.

``tables_dir`` holds the snapshot tables of the growing source workbook (see
``starwell.sources.snapshots``). Jobs that write do so into a new warehouse folder below the shared
folder named by ``spark.checkpoint.dir``. Each job's reference SQL (DuckDB dialect, over the same
tables) is the constant named after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwell.functions.measures import list_price as list_price_expr
from starwell.jobs.common import LATEST_VERSION, fresh_warehouse, fully_loaded
from starwell.jobs.sqltext import SUMMARY_OF_WAREHOUSE, with_version
from starwell.operators import cleaning, dimensions
from starwell.operators.keys import KeyCheck, require_unique
from starwell.plans import loads as plan
from starwell.plans import transform as tf
from starwell.plans.exports import fact_with_dates, star
from starwell.schemas import CUSTOMERS, DIM_CUSTOMER, DIM_PRODUCT, FACT_EXPENSES, FACT_SALES
from starwell.sources import bundle as src
from starwell.sources import snapshots

V = LATEST_VERSION


def _version(spark: SparkSession, tables_dir: str, k: int = V):
    return snapshots.workbook_version(spark, tables_dir, k)


def _calendar(spark: SparkSession, tables_dir: str):
    return snapshots.calendar_days(spark, tables_dir)


# -- reading and transforming ---------------------------------------------------------------

def read_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads workbook version 6 whole, checks required columns, casts by name; rows and columns kept."""
    return src.source_summary(_version(spark, tables_dir))


READ_SOURCES_SQL = f"""
SELECT 'sales' AS dataset, COUNT(*) AS row_count, 7 AS column_count FROM sale_txn WHERE extract_no <= {V}
UNION ALL SELECT 'customers', COUNT(*), 7 FROM customer_snap WHERE snapshot_no = {V}
UNION ALL SELECT 'products', COUNT(*), 7 FROM product_snap WHERE snapshot_no = {V}
UNION ALL SELECT 'expenses', COUNT(*), 5 FROM expense_txn WHERE extract_no <= {V}
"""


def transform_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced, cleaned, day-level sales of version 6 (the other sources are cleaned alongside)."""
    return tf.transform_sources(_version(spark, tables_dir)).sales


TRANSFORM_SOURCES_SQL = with_version(V, "SELECT * FROM clean_sales")


def sales_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, cost and profit for every sales row of version 6, before any cleaning."""
    b = _version(spark, tables_dir)
    n = require_unique(tf.product_key_checks(b))["products"]
    return tf.sales_measures(b.sales, b.products, n)


SALES_MEASURES_SQL = with_version(V, "SELECT * FROM priced")


def cost_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale of version 6 with its product's unit cost, looked up before products are cleaned."""
    b = _version(spark, tables_dir)
    n = require_unique(tf.product_key_checks(b))["products"]
    return tf.cost_lookup(b.sales, b.products, n)


COST_LOOKUP_SQL = with_version(
    V, "SELECT sale_date, customer_id, product_id, quantity, unit_price, status, extract_no, unit_cost FROM priced")


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of version 6 with the sale timestamp cut to its calendar day."""
    return cleaning.normalize_dates(_version(spark, tables_dir).sales, {"sale_date": "sale_day"})


NORMALIZE_DATES_SQL = f"""
SELECT CAST(sale_date AS DATE) AS sale_day, customer_id, product_id, quantity, unit_price, status, extract_no
FROM sale_txn WHERE extract_no <= {V}
"""


def date_key_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of version 6 keyed to the calendar by day; days outside the calendar get a NULL key."""
    cal = _calendar(spark, tables_dir)
    n = require_unique([KeyCheck("calendar", cal, "calendar_date")])["calendar"]
    days = cleaning.normalize_dates(_version(spark, tables_dir).sales, {"sale_date": "sale_day"})
    keyed = tf.date_key_lookup(days, cal, "sale_day", n)
    return keyed.select("sale_day", "date_key", *[c for c in days.columns if c != "sale_day"])


DATE_KEY_LOOKUP_SQL = f"""
SELECT CAST(x.sale_date AS DATE) AS sale_day, c.date_key, x.customer_id, x.product_id, x.quantity, x.unit_price,
       x.status, x.extract_no
FROM sale_txn x LEFT JOIN calendar_days c ON c.calendar_date = CAST(x.sale_date AS DATE)
WHERE x.extract_no <= {V}
"""


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows of version 6 with no NULL in any of their seven columns."""
    return cleaning.drop_incomplete(_version(spark, tables_dir).customers)


DROP_INCOMPLETE_SQL = with_version(V, "SELECT * FROM clean_customers")


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of version 6 renamed to the sheet's headers (accents dropped), sheet columns only."""
    return cleaning.rename_columns(_version(spark, tables_dir).customers, CUSTOMERS.to_sheet(plain=True))


CONFORM_COLUMNS_SQL = f"""
SELECT customer_id AS ID_Cliente, name AS Nombre, segment AS Segmento, region AS Region,
       registered_on AS Fecha_Registro
FROM customer_snap WHERE snapshot_no = {V}
"""


def list_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product row of version 6 with its unit cost marked up by its margin percentage."""
    return _version(spark, tables_dir).products.select("product_id", "row_num", list_price_expr().alias("list_price"))


LIST_PRICE_SQL = f"""
SELECT product_id, row_num, CAST(unit_cost * (1 + margin_pct * 0.01) AS DECIMAL(38,10)) AS list_price
FROM product_snap WHERE snapshot_no = {V}
"""


def calendar_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A gap-free calendar over the first to the last day of calendar_days, keyed yyyyMMdd."""
    return dimensions.calendar_like(spark, _calendar(spark, tables_dir))


CALENDAR_DIMENSION_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS calendar_date
FROM (SELECT MIN(calendar_date) AS lo, MAX(calendar_date) AS hi FROM calendar_days) b,
     generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
"""


# -- full-load table writes -----------------------------------------------------------------

def dim_customer_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the customer dimension from the clean customers of version 6 and reads it back."""
    b = _version(spark, tables_dir)
    clean = tf.not_null_all(b.customers)
    require_unique([KeyCheck("clean customers", clean, "customer_id")])
    wh = fresh_warehouse(spark, "dim-customer")
    plan.load_dimension(wh, DIM_CUSTOMER, clean)
    return wh.read(DIM_CUSTOMER)


DIM_CUSTOMER_LOAD_SQL = with_version(V, "SELECT * FROM dim_customer")


def dim_product_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the product dimension from the clean products of version 6 and reads it back."""
    b = _version(spark, tables_dir)
    require_unique(tf.product_key_checks(b))
    wh = fresh_warehouse(spark, "dim-product")
    plan.load_dimension(wh, DIM_PRODUCT, tf.not_null_all(b.products))
    return wh.read(DIM_PRODUCT)


DIM_PRODUCT_LOAD_SQL = with_version(V, "SELECT * FROM dim_product")


def fact_sales_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the sales fact of version 6 (one row per clean priced sale, with its calendar key)."""
    b = _version(spark, tables_dir)
    cal = _calendar(spark, tables_dir)
    counts = require_unique(tf.product_key_checks(b) + [KeyCheck("calendar", cal, "calendar_date")])
    t = tf.transform_sources(b, counts["products"], check=False)
    wh = fresh_warehouse(spark, "fact-sales")
    plan.load_facts(wh, FACT_SALES, t.sales, cal, counts["calendar"], "sale_day")
    return wh.read(FACT_SALES)


FACT_SALES_LOAD_SQL = with_version(V, "SELECT * FROM fact_sales")


def fact_expenses_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the expense fact of version 6 (one row per clean expense, with its calendar key)."""
    b = _version(spark, tables_dir)
    cal = _calendar(spark, tables_dir)
    counts = require_unique([KeyCheck("calendar", cal, "calendar_date")])
    t = tf.transform_sources(b, None, check=False)
    wh = fresh_warehouse(spark, "fact-expenses")
    plan.load_facts(wh, FACT_EXPENSES, t.expenses, cal, counts["calendar"], "expense_day")
    return wh.read(FACT_EXPENSES)


FACT_EXPENSES_LOAD_SQL = with_version(V, "SELECT * FROM fact_expenses")


def full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds the warehouse from version 6; one row per table with its count and exact sums."""
    _, results = fully_loaded(spark, tables_dir, V, "full-load")
    return plan.summary_frame(spark, results)


FULL_LOAD_SQL = with_version(V, SUMMARY_OF_WAREHOUSE.format(s=""))


# -- reading the loaded warehouse -----------------------------------------------------------

def warehouse_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales fact of a full load of version 6, read back exactly as stored."""
    wh, _ = fully_loaded(spark, tables_dir, V, "scan")
    return wh.read(FACT_SALES)


WAREHOUSE_SCAN_SQL = FACT_SALES_LOAD_SQL


def fact_calendar_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored sales facts with their calendar date back; facts without a calendar key drop out."""
    wh, _ = fully_loaded(spark, tables_dir, V, "fact-calendar")
    return fact_with_dates(wh.read(FACT_SALES), _calendar(spark, tables_dir))


FACT_CALENDAR_JOIN_SQL = with_version(V, """
SELECT c.calendar_date, f.* FROM fact_sales f JOIN calendar_days c ON f.date_key = c.date_key
""")


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales facts joined to the calendar and the product dimension; customers are not joined."""
    wh, results = fully_loaded(spark, tables_dir, V, "star")
    return star(wh.read(FACT_SALES), _calendar(spark, tables_dir), wh.read(DIM_PRODUCT),
                results[DIM_PRODUCT].row_count)


STAR_JOIN_SQL = with_version(V, """
SELECT c.calendar_date, f.*, p.category, p.subcategory, p.unit_cost, p.margin_pct
FROM fact_sales f JOIN calendar_days c ON f.date_key = c.date_key JOIN dim_product p ON f.product_id = p.product_id
""")
