"""Business reports over the star: results per month, revenue per segment and category, revenue per
customer region and month, and expenses shared out to products.

Facts are aggregated before any join (per day, per customer and product, or per customer and
day), so only one row per group meets a dimension and a customer or product holding a large share of the sales is reduced
map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwell.operators.labels import unify
from starwell.operators.lookups import lookup
from starwell.plans.exports import fact_with_dates
from starwell.schemas import TOTAL


def monthly_results(sales: DataFrame, expenses: DataFrame, calendar: DataFrame,
                    calendar_rows: int | None = None) -> DataFrame:
    """Per calendar month: sales rows, revenue, cost, profit, expense rows, expenses and the net
    result (profit minus expenses). Facts without a calendar key cannot be dated and are left out."""
    cal = calendar.select("date_key", "calendar_date")
    if calendar_rows is None:
        calendar_rows = cal.count()
    s_day = sales.where(F.col("date_key").isNotNull()).groupBy("date_key").agg(
        F.count(F.lit(1)).alias("sales_rows"), F.sum("gross_revenue").alias("revenue"),
        F.sum("total_cost").alias("cost"), F.sum("profit").alias("profit"))
    e_day = expenses.where(F.col("date_key").isNotNull()).groupBy("date_key").agg(
        F.count(F.lit(1)).alias("expense_rows"), F.sum("amount").alias("expenses"))

    def by_month(per_day: DataFrame, measures: list[str]) -> DataFrame:
        dated = lookup(per_day, cal, "date_key", ["calendar_date"], calendar_rows, "inner")
        return dated.groupBy(F.trunc("calendar_date", "month").alias("month")).agg(
            *[F.sum(m).alias(m) for m in measures])

    s_month = by_month(s_day, ["sales_rows", "revenue", "cost", "profit"])
    e_month = by_month(e_day, ["expense_rows", "expenses"])
    j = s_month.join(e_month, "month", "full_outer")
    return j.select(
        "month",
        F.coalesce("sales_rows", F.lit(0)).cast("long").alias("sales_rows"),
        F.col("revenue").cast(TOTAL).alias("revenue"),
        F.col("cost").cast(TOTAL).alias("cost"),
        F.col("profit").cast(TOTAL).alias("profit"),
        F.coalesce("expense_rows", F.lit(0)).cast("long").alias("expense_rows"),
        F.col("expenses").cast(TOTAL).alias("expenses"),
        (F.coalesce("profit", F.lit(0)) - F.coalesce("expenses", F.lit(0))).cast(TOTAL).alias("net_result"),
    )


def segment_category_revenue(sales: DataFrame, customers: DataFrame, products: DataFrame,
                             customer_rows: int | None = None, product_rows: int | None = None) -> DataFrame:
    """Sales rows, revenue and profit per customer segment and product category.

    Facts whose customer or product has no dimension row are kept, under a NULL segment or
    category, so the report adds up to the whole fact table.
    """
    pairs = sales.groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("gross_revenue").alias("rev"), F.sum("profit").alias("prof"))
    with_segment = lookup(pairs, customers, "customer_id", ["segment"], customer_rows, "left")
    with_category = lookup(with_segment, products, "product_id", ["category"], product_rows, "left")
    return with_category.groupBy("segment", "category").agg(
        F.sum("n").cast("long").alias("sales_rows"),
        F.sum("rev").cast(TOTAL).alias("revenue"),
        F.sum("prof").cast(TOTAL).alias("profit"),
    )


def region_monthly_revenue(sales: DataFrame, customers: DataFrame, calendar: DataFrame,
                           customer_rows: int | None = None, calendar_rows: int | None = None) -> DataFrame:
    """Sales rows, revenue, cost and profit per customer region and calendar month.

    Regions are the customers' current ones, since a Type 1 upsert keeps no history. Facts whose
    customer has no dimension row are kept under a NULL region; facts without a calendar key cannot
    be dated and are left out. Facts are reduced per customer and day, then per region and day,
    before the calendar is joined and the days are rolled up to months.
    """
    cal = calendar.select("date_key", "calendar_date")
    if calendar_rows is None:
        calendar_rows = cal.count()
    per_customer_day = sales.where(F.col("date_key").isNotNull()).groupBy("customer_id", "date_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("gross_revenue").alias("rev"),
        F.sum("total_cost").alias("cst"), F.sum("profit").alias("prof"))
    with_region = lookup(per_customer_day, customers, "customer_id", ["region"], customer_rows, "left")
    per_region_day = with_region.groupBy("region", "date_key").agg(
        F.sum("n").alias("n"), F.sum("rev").alias("rev"), F.sum("cst").alias("cst"), F.sum("prof").alias("prof"))
    dated = lookup(per_region_day, cal, "date_key", ["calendar_date"], calendar_rows, "inner")
    return dated.groupBy("region", F.trunc("calendar_date", "month").alias("month")).agg(
        F.sum("n").cast("long").alias("sales_rows"),
        F.sum("rev").cast(TOTAL).alias("revenue"),
        F.sum("cst").cast(TOTAL).alias("cost"),
        F.sum("prof").cast(TOTAL).alias("profit"),
    )


def unified_labels(sales: DataFrame, expenses: DataFrame) -> DataFrame:
    """Per fact and spelling of its category: the common label, the rows and the exact total.

    ``sales`` are split by status and ``expenses`` by expense type. The facts stay as they are.
    """
    def spellings(rows: DataFrame, fact: str, column: str, value: str) -> DataFrame:
        return rows.groupBy(F.col(column).alias("spelling")).agg(
            F.count(F.lit(1)).alias("row_count"), F.sum(value).cast(TOTAL).alias("total")).withColumn("fact", F.lit(fact))

    found = spellings(sales, "sales", "status", "gross_revenue").unionByName(
        spellings(expenses, "expenses", "expense_type", "amount"))
    return unify(found, "fact").select("fact", "spelling", "label", "row_count", "total")


def expense_allocation(sales: DataFrame, expenses: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each month's expenses shared out to the products sold in it, in proportion to their revenue.

    Shares are whole units of 0.0001. Each is rounded down, and the units left over go one each to the products
    that lost most, the smallest product_id first on a tie, so that a month's shares add up to its expenses exactly. Products
    without revenue above 0 get none; without any such product the expenses stand alone, under a NULL product. Undated facts are left out.
    """
    month = F.trunc("calendar_date", "month").alias("month")
    sold = fact_with_dates(sales, calendar).groupBy(month, "product_id").agg(
        F.sum("gross_revenue").cast(TOTAL).alias("revenue"), F.sum("profit").cast(TOTAL).alias("profit")).where("revenue > 0")
    spent = fact_with_dates(expenses, calendar).groupBy(month).agg(F.sum("amount").cast(TOTAL).alias("total"))
    units = lambda c: (F.col(c) * 10_000).cast("decimal(19,0)")
    both = spent.join(sold, "month", "left").withColumns({"due": F.abs(units("total")), "weight": units("revenue")})
    in_month = Window.partitionBy("month")
    both = both.withColumn("weights", F.sum("weight").over(in_month).cast("decimal(19,0)"))
    both = both.withColumns({"share": F.expr("due * weight div weights"), "lost": F.expr("due * weight % weights")})
    rank = F.row_number().over(in_month.orderBy(F.desc("lost"), "product_id"))
    both = both.withColumns({"rank": rank, "left_over": F.col("due") - F.sum("share").over(in_month)})
    share = F.col("share") + F.when(F.col("rank") <= F.col("left_over"), 1).otherwise(0)
    signed = F.when(F.col("total") < 0, -share).otherwise(share).cast("decimal(23,0)") * F.lit("0.0001").cast("decimal(5,4)")
    given = F.when(F.col("product_id").isNull(), F.col("total")).otherwise(signed).cast(TOTAL)
    return both.withColumn("expenses", given).select(
        "month", "product_id", "revenue", "expenses", (F.coalesce("profit", F.lit(0).cast(TOTAL)) - F.col("expenses")).cast(TOTAL).alias("net_result"))
