"""Money measures of a sale and the rebuilt list price, as built-in column expressions.

All arithmetic is exact decimal arithmetic, so totals do not depend on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwell.schemas import MEASURE, PRICE


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gross_revenue(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """Quantity times the unit price charged; NULL when either is NULL."""
    return (_c(quantity) * _c(unit_price)).cast(MEASURE)


def total_cost(unit_cost: str | Column = "unit_cost", quantity: str | Column = "quantity") -> Column:
    """Unit cost of the product times quantity."""
    return (_c(unit_cost) * _c(quantity)).cast(MEASURE)


def profit(revenue: str | Column = "gross_revenue", cost: str | Column = "total_cost") -> Column:
    """Revenue minus cost; negative for a loss."""
    return (_c(revenue) - _c(cost)).cast(MEASURE)


def list_price(unit_cost: str | Column = "unit_cost", margin_pct: str | Column = "margin_pct") -> Column:
    """Unit cost marked up by a margin in percent (25 means 25%).

    The percentage is multiplied by 0.01 rather than divided by 100, which keeps the whole
    expression in exact decimals on every engine.
    """
    return (_c(unit_cost) * (F.lit(1) + _c(margin_pct) * F.lit(0.01).cast("decimal(3,2)"))).cast(PRICE)


def with_sales_measures(df, quantity="quantity", unit_price="unit_price", unit_cost="unit_cost"):
    """Adds gross_revenue, total_cost and profit to a DataFrame of priced sales."""
    return (
        df.withColumn("gross_revenue", gross_revenue(quantity, unit_price))
        .withColumn("total_cost", total_cost(unit_cost, quantity))
        .withColumn("profit", profit("gross_revenue", "total_cost"))
    )
