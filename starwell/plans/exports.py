"""Export: turn the warehouse back into the four source datasets under their sheet names.

The export is lossy by design. Sales are priced at each product's *current* list price, not at the
price they sold for; facts without a calendar key or without a product row drop out, while facts of
unknown customers stay; expenses outside the calendar drop out.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwell.functions.dates import SERIAL_EPOCH
from starwell.functions.measures import list_price
from starwell.operators.lookups import lookup
from starwell.schemas import CUSTOMERS, DIM_CUSTOMER, DIM_PRODUCT, EXPENSES, FACT_EXPENSES, FACT_SALES, PRODUCTS, SALES
from starwell.sources import xlsx
from starwell.sources.bundle import CSV_TEXT
from starwell.sources.warehouse import Warehouse
from starwell.sources.workbooks import MAX_COLUMNS

MAX_SHEET_ROWS = 1_048_576  # what a sheet can hold, its header included
CSV_ROWS_PER_FILE = 500_000  # a text field may hold line breaks, so one task reads a CSV file whole


class ExportDestinationError(ValueError):
    """The export destination would overwrite a source."""


def fact_with_dates(fact: DataFrame, calendar: DataFrame, calendar_rows: int | None = None) -> DataFrame:
    """Facts whose date_key is a calendar key, with calendar_date first; others drop out.

    The calendar has one row per day. It is counted (a small job) unless its size is given, and
    broadcast only when that size fits the broadcast budget.
    """
    cal = calendar.select("date_key", "calendar_date")
    if calendar_rows is None:
        calendar_rows = cal.count()
    dated = lookup(fact, cal, "date_key", ["calendar_date"], calendar_rows, "inner")
    return dated.select("calendar_date", *fact.columns)


def star(fact: DataFrame, calendar: DataFrame, products: DataFrame, product_rows: int | None = None,
         calendar_rows: int | None = None) -> DataFrame:
    """Sales facts with calendar date and product attributes; inner joins, customers not joined.

    The product dimension is broadcast only when its size is known and fits; otherwise the join
    shuffles, splitting the facts of very popular products over several tasks.
    """
    dated = fact_with_dates(fact, calendar, calendar_rows)
    prod = products.select("product_id", "category", "subcategory", "unit_cost", "margin_pct")
    joined = lookup(dated, prod, "product_id", ["category", "subcategory", "unit_cost", "margin_pct"],
                    product_rows, "inner")
    return joined.select(*dated.columns, "category", "subcategory", "unit_cost", "margin_pct")


def dimension_rows(wh: Warehouse, table: str) -> int:
    """The row count of a dimension: as recorded by the load that wrote it, else counted."""
    ids = wh.visible_loads(table)
    if ids:
        recorded = wh.done(ids[-1]).get(table)
        if recorded and "row_count" in recorded:
            return int(recorded["row_count"])
    return wh.read(table).count()


def export_sales(wh: Warehouse, calendar: DataFrame, plain: bool = False) -> DataFrame:
    """Transacciones: one row per sale that joins calendar and product, at the current list price."""
    s = star(wh.read(FACT_SALES), calendar, wh.read(DIM_PRODUCT), dimension_rows(wh, DIM_PRODUCT))
    names = SALES.to_sheet(plain)
    return s.select(
        F.col("calendar_date").alias(names["sale_date"]),
        F.col("customer_id").alias(names["customer_id"]),
        F.col("product_id").alias(names["product_id"]),
        F.col("quantity").alias(names["quantity"]),
        list_price("unit_cost", "margin_pct").alias(names["unit_price"]),
        F.col("status").alias(names["status"]),
    )


def export_customers(wh: Warehouse, plain: bool = False) -> DataFrame:
    """Clientes: the whole customer dimension under the sheet's headers."""
    names = CUSTOMERS.to_sheet(plain)
    return wh.read(DIM_CUSTOMER).select(*[F.col(c).alias(names[c]) for c in CUSTOMERS.names])


def export_products(wh: Warehouse, plain: bool = False) -> DataFrame:
    """Productos: the whole product dimension under the sheet's headers."""
    names = PRODUCTS.to_sheet(plain)
    return wh.read(DIM_PRODUCT).select(*[F.col(c).alias(names[c]) for c in PRODUCTS.names])


def export_expenses(wh: Warehouse, calendar: DataFrame, plain: bool = False) -> DataFrame:
    """Gastos: expenses with a calendar key, dated by the calendar (the time of day is gone)."""
    names = EXPENSES.to_sheet(plain)
    dated = fact_with_dates(wh.read(FACT_EXPENSES), calendar)
    return dated.select(
        F.col("expense_id").alias(names["expense_id"]),
        F.col("calendar_date").alias(names["expense_date"]),
        F.col("amount").alias(names["amount"]),
        F.col("expense_type").alias(names["expense_type"]),
    )


def _under(child: str, parent: str) -> bool:
    c, p = child.rstrip("/") + "/", parent.rstrip("/") + "/"
    return c.startswith(p) or p.startswith(c)


def refuse_sources(wh: Warehouse, destination: str, sources: tuple[str, ...]) -> None:
    """Fail if the destination is, contains or lies inside one of ``sources``."""
    for s in sources:
        if _under(wh.qualified(destination), wh.qualified(s)):
            raise ExportDestinationError(f"destination {destination} overlaps source {s}")


def write_bundle(wh: Warehouse, datasets: dict[str, DataFrame], destination: str, fmt: str = "parquet",
                 sources: tuple[str, ...] = (), metrics: dict | None = None) -> dict[str, dict]:
    """Write datasets (sheet name -> DataFrame) as ``<destination>/<sheet>``, replacing old contents.

    Refuses a destination that is, contains or lies inside one of ``sources``. CSV output carries a
    header row, writes NULL as an empty field and keeps leading and trailing white space.
    """
    refuse_sources(wh, destination, sources)
    if fmt not in ("csv", "parquet"):
        raise ValueError(f"unsupported export format {fmt!r}")

    def write(sheet: str, df: DataFrame):
        def run() -> dict:
            out, obs = df, None
            if metrics and sheet in metrics:
                out, obs = Warehouse.observed(df, metrics[sheet])
            w = out.write.mode("overwrite")
            path = f"{destination.rstrip('/')}/{sheet}"
            if fmt == "csv":
                (w.option("header", True).option("ignoreLeadingWhiteSpace", False)
                 .option("ignoreTrailingWhiteSpace", False).option("nullValue", "").options(**CSV_TEXT)
                 .option("maxRecordsPerFile", CSV_ROWS_PER_FILE)
                 .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))
            else:
                w.parquet(path)
            return obs.get if obs else {}
        return run

    # The datasets are independent, so they are written as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=max(1, len(datasets))) as pool:
        futures = {sheet: pool.submit(write(sheet, df)) for sheet, df in datasets.items()}
    return {sheet: fut.result() for sheet, fut in futures.items()}


def export_warehouse(wh: Warehouse, calendar: DataFrame, destination: str, fmt: str = "parquet",
                     sources: tuple[str, ...] = ()) -> dict[str, dict]:
    """Write Transacciones, Clientes, Productos and Gastos with sheet headers to ``destination``.

    Returns per dataset its row count and value total (quantity x price for sales, amount for
    expenses, unit cost for products), observed on the write itself.
    """
    sales = export_sales(wh, calendar)
    n = SALES.to_sheet()
    e = EXPENSES.to_sheet()
    p = PRODUCTS.to_sheet()
    total = "decimal(38,10)"
    metrics = {
        # Quantity (10 digits) times a price held in 27 digits stays within 38 digits, so the
        # product keeps all 10 decimals instead of being rounded to fit.
        SALES.sheet: {"rows": F.count(F.lit(1)),
                      "value": F.sum(F.col(n["quantity"]).cast("decimal(10,0)")
                                     * F.col(n["unit_price"]).cast("decimal(27,10)")).cast(total)},
        CUSTOMERS.sheet: {"rows": F.count(F.lit(1))},
        PRODUCTS.sheet: {"rows": F.count(F.lit(1)), "value": F.sum(F.col(p["unit_cost"])).cast(total)},
        EXPENSES.sheet: {"rows": F.count(F.lit(1)), "value": F.sum(F.col(e["amount"])).cast(total)},
    }
    datasets = {
        SALES.sheet: sales,
        CUSTOMERS.sheet: export_customers(wh),
        PRODUCTS.sheet: export_products(wh),
        EXPENSES.sheet: export_expenses(wh, calendar),
    }
    return write_bundle(wh, datasets, destination, fmt, sources + (wh.root,), metrics)


def export_workbooks(wh: Warehouse, calendar: DataFrame, destination: str, sources: tuple[str, ...] = (),
                     max_rows: int = MAX_SHEET_ROWS) -> None:
    """Write the export as .xlsx workbooks to ``destination``, replacing its contents.

    Every workbook has all four sheets, and each row stands in one of them. A task fills one workbook after
    the other, each up to ``max_rows`` rows a sheet with its header. Prices are rounded to 4 decimals. With
    nothing to export there is no workbook. Spark has no writer for binary files, so workbooks go through
    its text writer, one to a file: the line break that it adds is the comment that ends the package. A task
    repeated after a lost executor thus leaves no half-written or doubled file.
    """
    refuse_sources(wh, destination, sources + (wh.root,))
    sheets = ((SALES, export_sales(wh, calendar)), (CUSTOMERS, export_customers(wh)),
              (PRODUCTS, export_products(wh)), (EXPENSES, export_expenses(wh, calendar)))

    def is_date(c) -> bool:
        return c.dtype.typeName() in ("date", "timestamp_ntz")

    def cell(c):
        value = F.col(c.sheet)
        if is_date(c):
            value = F.datediff(value, F.to_date(F.lit(SERIAL_EPOCH)))
        elif isinstance(c.dtype, T.DecimalType):
            value = F.round(value, c.dtype.scale)
        return value.cast("string")

    rows, layout = None, []
    for i, (spec, df) in enumerate(sheets):
        blank = [F.lit(None).cast("string")] * (MAX_COLUMNS - len(spec.columns))
        part = df.select(F.lit(i).alias("sheet"), *[c.alias(f"v{k}") for k, c in enumerate([*map(cell, spec.columns), *blank])])
        rows = part if rows is None else rows.unionByName(part)
        layout.append((spec.sheet, [c.sheet for c in spec.columns],
                       ["d" if is_date(c) else "s" if c.dtype.typeName() == "string" else "n" for c in spec.columns]))

    def encode(batches):
        return xlsx.encode_batches(batches, layout, max_rows)

    books = rows.mapInPandas(encode, "content binary")
    # The writer adds the last byte, the line break, itself.
    lines = books.select(F.expr("substring(content, 1, length(content) - 1)").cast("string").alias("value"))
    lines.write.mode("overwrite").option("maxRecordsPerFile", 1).option("compression", "none").text(destination)
    wh.rename_suffix(destination.rstrip("/"), ".txt", ".xlsx")
