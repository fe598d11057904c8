"""The four source datasets of one workbook, read whole, checked and cast by name."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwell.functions.text import missing_as_null
from starwell.schemas import MISSING_VALUE_TEXTS, SOURCES, DatasetSpec
from starwell.sources.tables import read_parquet


class MissingSourceError(ValueError):
    """A source dataset or one of its required columns is missing."""


@dataclass(frozen=True)
class SourceBundle:
    """Sales, customers, products and expenses of one workbook, in engine column names."""

    sales: DataFrame
    customers: DataFrame
    products: DataFrame
    expenses: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {"sales": self.sales, "customers": self.customers, "products": self.products, "expenses": self.expenses}


def conform(df: DataFrame, spec: DatasetSpec, dataset_label: str | None = None) -> DataFrame:
    """Check the required columns of ``spec`` and cast them by name; extra columns are kept as is.

    Sheet headers (with or without accents) are accepted and renamed to engine names. A missing
    column raises ``MissingSourceError`` naming the dataset and the column. No row is dropped.
    """
    label = dataset_label or spec.name
    renames = spec.from_sheet()
    present = {}
    for c in df.columns:
        target = c if c in spec.names else renames.get(c)
        if target and target not in present:
            present[target] = c
    missing = [n for n in spec.names if n not in present]
    if missing:
        raise MissingSourceError(f"dataset {label!r} lacks required column(s): {', '.join(missing)}")
    used = set(present.values())
    cols = [F.col(f"`{present[n]}`").cast(spec.dtype(n)).alias(n) for n in spec.names]
    cols += [F.col(f"`{c}`") for c in df.columns if c not in used and c not in spec.names]
    return df.select(*cols)


# A quoted field may hold line breaks, and a quote inside it is doubled; a backslash is an ordinary
# character. The writer and the reader must agree on this.
CSV_TEXT = {"quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n"}


def _read_one(spark: SparkSession, path: str, fmt: str, na_values) -> DataFrame:
    if fmt == "parquet":
        return read_parquet(spark, path)
    if fmt == "csv":
        # Every field is read as text; types come from the cast by name, never from inference.
        raw = (
            spark.read.option("header", True).option("inferSchema", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("enforceSchema", False).options(**CSV_TEXT).csv(path)
        )
        return raw.select(*[missing_as_null(F.col(f"`{c}`"), na_values).alias(c) for c in raw.columns])
    raise ValueError(f"unsupported source format {fmt!r}")


def read_sources(
    spark: SparkSession,
    paths: Mapping[str, str],
    fmt: str = "parquet",
    na_values=MISSING_VALUE_TEXTS,
) -> SourceBundle:
    """Read the four datasets whole and conform each one.

    ``paths`` maps each dataset (``sales``, ``customers``, ``products``, ``expenses``, or the sheet
    names ``Transacciones``, ``Clientes``, ``Productos``, ``Gastos``) to a Parquet or CSV folder.
    For CSV, an empty field and each text in ``na_values`` read as NULL; other text, white space
    included, is kept. Missing datasets and columns fail before anything is computed.
    """
    by_name = {}
    for key, path in paths.items():
        spec = next((s for s in SOURCES if key in (s.name, s.sheet)), None)
        if spec is None:
            raise MissingSourceError(f"unknown dataset {key!r}")
        by_name[spec.name] = (spec, path)
    missing = [s.name for s in SOURCES if s.name not in by_name]
    if missing:
        raise MissingSourceError(f"missing dataset(s): {', '.join(missing)}")
    frames = {}
    for name, (spec, path) in by_name.items():
        try:
            df = _read_one(spark, path, fmt, na_values)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                raise MissingSourceError(f"dataset {name!r} not found at {path}") from exc
            raise
        frames[name] = conform(df, spec, name)
    return SourceBundle(frames["sales"], frames["customers"], frames["products"], frames["expenses"])


def source_summary(bundle: SourceBundle) -> DataFrame:
    """One row per dataset: rows read and columns kept. The four counts run as one job."""
    out = None
    for name, df in bundle.by_name().items():
        one = df.agg(
            F.lit(name).alias("dataset"),
            F.count(F.lit(1)).alias("row_count"),
        ).withColumn("column_count", F.lit(len(df.columns)).cast("int"))
        out = one if out is None else out.unionByName(one)
    return out
