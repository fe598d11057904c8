"""The transform shared by full and incremental loads: price the sales, then clean all sources.

Order matters: the unit cost is looked up in the products *before* they are cleaned, so a product
with a cost but an incomplete row still prices its sales; then every row with a NULL in any column,
source or derived, is dropped from each of the four datasets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwell.functions.dates import day_of
from starwell.functions.measures import with_sales_measures
from starwell.operators.keys import KeyCheck, require_unique
from starwell.operators.lookups import DEFAULT_BROADCAST_BYTES, lookup
from starwell.schemas import FACT_EXPENSES_COLUMNS, FACT_SALES_COLUMNS
from starwell.sources.bundle import SourceBundle


@dataclass(frozen=True)
class Transformed:
    """Clean sales (priced, day-level) and the clean customers, products and expenses."""

    sales: DataFrame
    customers: DataFrame
    products: DataFrame
    expenses: DataFrame


def not_null_all(df: DataFrame, columns=None) -> DataFrame:
    """Rows with no NULL (or NaN in float columns) in ``columns`` (default: all).

    Stated as plain ``IS NOT NULL`` predicates so that the optimizer can use them: they turn the
    outer cost lookup into an inner join and reach the Parquet scan as pushed filters.
    """
    cond = F.lit(True)
    for c in columns or df.columns:
        dtype = df.schema[c].dataType.typeName()
        piece = F.col(f"`{c}`").isNotNull()
        if dtype in ("double", "float"):
            piece = piece & ~F.isnan(F.col(f"`{c}`"))
        cond = cond & piece
    return df.where(cond)


def product_key_checks(bundle: SourceBundle) -> list[KeyCheck]:
    """The product id must be unique among all product rows, before cleaning, for the cost lookup."""
    return [KeyCheck("products", bundle.products, "product_id")]


def cost_lookup(sales: DataFrame, products: DataFrame, product_rows: int | None,
                broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Each sale with the unit cost of its product (NULL if none); the row count is kept.

    ``products`` must be checked unique on product_id; ``product_rows`` is its checked size.
    """
    priced = lookup(sales, products, "product_id", ["unit_cost"], product_rows, "left",
                    broadcast_bytes=broadcast_bytes)
    return priced.select(*[F.col(f"`{c}`") for c in sales.columns], "unit_cost")


def sales_measures(sales: DataFrame, products: DataFrame, product_rows: int | None) -> DataFrame:
    """Cost lookup plus gross revenue, total cost and profit for every row, before any cleaning."""
    return with_sales_measures(cost_lookup(sales, products, product_rows))


def transform_sources(bundle: SourceBundle, product_rows: int | None = None, check: bool = True,
                      normalize: bool = True) -> Transformed:
    """Price, clean and date-normalize one workbook's sources.

    With ``check`` the product ids are verified unique first (one eager job), failing the run on a
    repeat even if no sale uses it. ``normalize=False`` keeps sale and expense timestamps as they
    are, so that a time of day later matches no calendar day.
    """
    if check:
        product_rows = require_unique(product_key_checks(bundle))["products"]
    priced = sales_measures(bundle.sales, bundle.products, product_rows)
    if normalize:
        priced = priced.select(*[
            day_of("sale_date").alias("sale_day") if c == "sale_date" else F.col(f"`{c}`") for c in priced.columns
        ])
    expenses = bundle.expenses
    if normalize:
        expenses = expenses.select(*[
            day_of("expense_date").alias("expense_day") if c == "expense_date" else F.col(f"`{c}`")
            for c in expenses.columns
        ])
    # A measure is NULL exactly when one of its operands is: quantity (INT) times a DECIMAL(18,4)
    # stays below 2.2e23, and the difference of two such values below the 1e24 that DECIMAL(28,4)
    # holds, so no measure can overflow. Testing the operands alone drops the same rows without
    # evaluating the decimal products in the filter.
    operands = [c for c in priced.columns if c not in ("gross_revenue", "total_cost", "profit")]
    return Transformed(
        sales=not_null_all(priced, operands),
        customers=not_null_all(bundle.customers),
        products=not_null_all(bundle.products),
        expenses=not_null_all(expenses),
    )


def date_key_lookup(df: DataFrame, calendar: DataFrame, day_col: str, calendar_rows: int | None) -> DataFrame:
    """Adds ``date_key``: the calendar key of the row's day, NULL when the day is not in the calendar.

    The calendar holds one row per day and is checked unique on its date, so it is broadcast when
    its checked size fits; rows are never dropped. A timestamp day column matches only midnight.
    """
    cal = calendar.select("date_key", F.col("calendar_date"))
    if df.schema[day_col].dataType.typeName().startswith("timestamp"):
        cal = cal.select("date_key", F.col("calendar_date").cast("timestamp_ntz").alias("calendar_date"))
    keyed = lookup(df, cal, day_col, ["date_key"], calendar_rows, "left", dim_on="calendar_date")
    return keyed.select(*[F.col(f"`{c}`") for c in df.columns], "date_key")


def sales_facts(sales: DataFrame, calendar: DataFrame, calendar_rows: int | None, day_col: str = "sale_day") -> DataFrame:
    """Fact rows of clean sales: date key, ids, quantity, the three measures and status."""
    return date_key_lookup(sales, calendar, day_col, calendar_rows).select(*FACT_SALES_COLUMNS)


def expense_facts(expenses: DataFrame, calendar: DataFrame, calendar_rows: int | None,
                  day_col: str = "expense_day") -> DataFrame:
    """Fact rows of clean expenses: id, date key, amount and type."""
    return date_key_lookup(expenses, calendar, day_col, calendar_rows).select(*FACT_EXPENSES_COLUMNS)
