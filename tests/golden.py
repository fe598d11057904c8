"""A small hand-worked scenario: two batches of a workbook and a January 2024 calendar.

The rows are made up for the tests. Each one exercises a rule: a duplicate sale, a product with a
cost but an incomplete row, a product without cost, an unknown product, an incomplete sale, a loss
by an unknown customer, a sale past the calendar, a sale on the mark's day, a late sale, a new
customer and product, and a changed cost.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from starwell.operators.dimensions import calendar
from starwell.sources.bundle import SourceBundle, conform
from starwell.schemas import CUSTOMERS, EXPENSES, PRODUCTS, SALES

D = Decimal


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


PRODUCTS_1 = [
    (1, "Hardware", "Tools", D(10), D(50)),
    (2, "Hardware", None, D(4), D(25)),
    (3, "Software", "Apps", None, D(10)),
    (4, "Software", "Games", D(20), D("12.5")),
]
PRODUCTS_2 = [
    (1, "Hardware", "Tools", D(12), D(50)),
    (2, "Hardware", None, D(4), D(25)),
    (3, "Software", "Apps", None, D(10)),
    (5, "Services", "Support", D(8), D(100)),
]
CUSTOMERS_1 = [
    (1, "Ana", "Retail", "Norte", dt.date(2023, 5, 1)),
    (2, "Luis", "Corporate", "Sur", dt.date(2023, 6, 15)),
    (3, "Eva", None, "Este", dt.date(2023, 7, 20)),
]
CUSTOMERS_2 = [
    (3, "Eva", None, "Este", dt.date(2023, 7, 20)),
    (1, "Ana", "VIP", "Norte", dt.date(2023, 5, 1)),
    (1, "Ana", "Premium", "Norte", dt.date(2023, 5, 1)),
    (2, "Luis", "Retail", None, dt.date(2023, 6, 15)),
    (4, "Inés", "Retail", "Oeste", dt.date(2024, 1, 11)),
]
SALES_1 = [
    (ts("2024-01-05"), 1, 1, 2, D(16), "paid"),        # ordinary
    (ts("2024-01-05"), 1, 1, 2, D(16), "paid"),        # exact repeat, kept
    (ts("2024-01-06"), 2, 2, 3, D(5), "paid"),         # priced by an incomplete product
    (ts("2024-01-07"), 1, 3, 1, D(9), "paid"),         # product without cost
    (ts("2024-01-07"), 1, 99, 1, D(9), "paid"),        # unknown product
    (ts("2024-01-08"), 2, 1, 1, D(15), None),          # incomplete
    (ts("2024-01-10"), 3, 4, 1, D(18), "cancelled"),   # loss, customer not in the dimension
    (ts("2024-02-02"), 2, 1, 4, D(15), "paid"),        # past the calendar
]
SALES_2 = SALES_1 + [
    (ts("2024-01-10"), 1, 1, 1, D(15), "paid"),        # on the mark's day
    (ts("2024-01-02"), 1, 1, 1, D(15), "paid"),        # late
    (ts("2024-01-11"), 4, 5, 2, D(16), "paid"),        # new customer and product
    (ts("2024-01-12"), 1, 1, 1, D(18), "paid"),        # sold at the new cost
]
EXPENSES_1 = [
    (1, ts("2024-01-03"), D(100), "rent"),
    (2, ts("2024-01-04"), None, "power"),
    (3, ts("2024-01-09 14:30:00"), D(40), "travel"),
]
EXPENSES_2 = EXPENSES_1 + [
    (4, ts("2024-01-09 18:00:00"), D(5), "travel"),
    (5, ts("2024-01-10"), D(70), "power"),
]


def _frame(spark: SparkSession, rows, spec, with_order: bool) -> DataFrame:
    schema = ", ".join(f"{c.name} {c.dtype.simpleString()}" for c in spec.columns)
    if with_order:
        rows = [(*r, i + 1) for i, r in enumerate(rows)]
        schema += ", row_num int"
    return conform(spark.createDataFrame(rows, schema), spec)


def bundle(spark: SparkSession, batch: int) -> SourceBundle:
    """The workbook as it stood at ``batch`` (1 or 2)."""
    one = batch == 1
    return SourceBundle(
        sales=_frame(spark, SALES_1 if one else SALES_2, SALES, False),
        customers=_frame(spark, CUSTOMERS_1 if one else CUSTOMERS_2, CUSTOMERS, True),
        products=_frame(spark, PRODUCTS_1 if one else PRODUCTS_2, PRODUCTS, True),
        expenses=_frame(spark, EXPENSES_1 if one else EXPENSES_2, EXPENSES, False),
    )


def january(spark: SparkSession) -> DataFrame:
    return calendar(spark, "2024-01-01", "2024-01-31")
