"""Datasets of the sales-and-expenses warehouse: source types, warehouse tables and sheet names.

One ``DatasetSpec`` per source dataset drives reading (required columns and their types), the
full and incremental loads (which columns a dimension or fact keeps) and the export back into the
workbook shape (the sheet name and its column headers).
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
PERCENT = T.DecimalType(9, 4)
MEASURE = T.DecimalType(28, 4)
TOTAL = T.DecimalType(38, 4)
PRICE = T.DecimalType(38, 10)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    sheet: str | None


@dataclass(frozen=True)
class DatasetSpec:
    """A source dataset: engine columns in sheet order, with the sheet header of each."""

    name: str
    sheet: str
    columns: tuple[Column, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def dtype(self, name: str) -> T.DataType:
        return next(c.dtype for c in self.columns if c.name == name)

    def to_sheet(self, plain: bool = False) -> dict[str, str]:
        """Engine column -> sheet header; ``plain`` strips accents (``Región`` -> ``Region``)."""
        return {c.name: (plain_name(c.sheet) if plain else c.sheet) for c in self.columns}

    def from_sheet(self) -> dict[str, str]:
        """Sheet header, with or without accents -> engine column."""
        out = {}
        for c in self.columns:
            out[c.sheet] = c.name
            out[plain_name(c.sheet)] = c.name
        return out


def plain_name(header: str) -> str:
    """Drop diacritics from a sheet header so it can be used unquoted in SQL."""
    return "".join(ch for ch in unicodedata.normalize("NFKD", header) if not unicodedata.combining(ch))


# Sheet names and headers of the source workbook, in sheet order, with the engine column each one
# maps to. The headers must stay exactly as the workbooks write them.
SALES = DatasetSpec("sales", "Transacciones", (
    Column("sale_date", T.TimestampNTZType(), "Fecha"),
    Column("customer_id", T.LongType(), "ID_Cliente"),
    Column("product_id", T.LongType(), "ID_Producto"),
    Column("quantity", T.IntegerType(), "Cantidad"),
    Column("unit_price", MONEY, "Precio_Unitario"),
    Column("status", T.StringType(), "Estado"),
))
CUSTOMERS = DatasetSpec("customers", "Clientes", (
    Column("customer_id", T.LongType(), "ID_Cliente"),
    Column("name", T.StringType(), "Nombre"),
    Column("segment", T.StringType(), "Segmento"),
    Column("region", T.StringType(), "Región"),
    Column("registered_on", T.DateType(), "Fecha_Registro"),
))
PRODUCTS = DatasetSpec("products", "Productos", (
    Column("product_id", T.LongType(), "ID_Producto"),
    Column("category", T.StringType(), "Categoría"),
    Column("subcategory", T.StringType(), "Subcategoría"),
    Column("unit_cost", MONEY, "Costo_Unitario"),
    Column("margin_pct", PERCENT, "Margen_Beneficio"),
))
EXPENSES = DatasetSpec("expenses", "Gastos", (
    Column("expense_id", T.LongType(), "ID_Gasto"),
    Column("expense_date", T.TimestampNTZType(), "Fecha"),
    Column("amount", MONEY, "Monto"),
    Column("expense_type", T.StringType(), "Categoría_Gasto"),
))

SOURCES: tuple[DatasetSpec, ...] = (SALES, CUSTOMERS, PRODUCTS, EXPENSES)

# Warehouse tables and their columns.
DIM_CUSTOMER = "dim_customer"
DIM_PRODUCT = "dim_product"
FACT_SALES = "fact_sales"
FACT_EXPENSES = "fact_expenses"
WAREHOUSE_TABLES = (DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES, FACT_EXPENSES)
DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT)
FACTS = (FACT_SALES, FACT_EXPENSES)

CUSTOMER_KEY = "customer_id"
PRODUCT_KEY = "product_id"
FACT_SALES_COLUMNS = [
    "date_key", "customer_id", "product_id", "quantity",
    "gross_revenue", "total_cost", "profit", "status",
]
FACT_EXPENSES_COLUMNS = ["expense_id", "date_key", "amount", "expense_type"]
TABLE_COLUMNS = {
    DIM_CUSTOMER: CUSTOMERS.names,
    DIM_PRODUCT: PRODUCTS.names,
    FACT_SALES: FACT_SALES_COLUMNS,
    FACT_EXPENSES: FACT_EXPENSES_COLUMNS,
}
TABLE_SCHEMAS = {
    DIM_CUSTOMER: T.StructType([T.StructField(c.name, c.dtype) for c in CUSTOMERS.columns]),
    DIM_PRODUCT: T.StructType([T.StructField(c.name, c.dtype) for c in PRODUCTS.columns]),
    FACT_SALES: T.StructType([
        T.StructField("date_key", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("gross_revenue", MEASURE),
        T.StructField("total_cost", MEASURE),
        T.StructField("profit", MEASURE),
        T.StructField("status", T.StringType()),
    ]),
    FACT_EXPENSES: T.StructType([
        T.StructField("expense_id", T.LongType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("amount", MONEY),
        T.StructField("expense_type", T.StringType()),
    ]),
}
DIM_KEYS = {DIM_CUSTOMER: CUSTOMER_KEY, DIM_PRODUCT: PRODUCT_KEY}

# Texts that spreadsheet readers treat as a missing value by default, besides the empty field.
MISSING_VALUE_TEXTS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN",
)
