"""Land a folder of branch workbooks (.xlsx) as typed sheet rows, as a Spark job parallel by file.

The input is a binary-file listing (``spark.read.format("binaryFile")`` or a table with the same
``path`` and ``content`` columns). A small per-file decoder runs inside ``mapInPandas``: it opens
each workbook with ``zipfile``, streams each sheet's XML and emits the raw text and kind of the
cells under the required headers, one row per sheet row. Everything else is Spark expressions:
missing-value texts, day serials, casts, date checks and the rejection of whole files.

A file is rejected whole when it lacks one of the four sheets, when a sheet's header row lacks a
required column, or when a date cell is neither a day serial nor ``yyyy-mm-dd`` text.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwell.functions.dates import ISO_DATE_PATTERN, serial_to_timestamp
from starwell.functions.text import missing_as_null
from starwell.operators.lookups import fits_broadcast
from starwell.schemas import MISSING_VALUE_TEXTS, SOURCES, DatasetSpec
from starwell.sources import xlsx

# The decoder runs in Python workers; it is shipped with the task rather than imported there, so
# executors need no copy of this package.
cloudpickle.register_pickle_by_value(xlsx)

MAX_COLUMNS = xlsx.MAX_COLUMNS
MISSING_SHEET, MISSING_COLUMN, UNREADABLE, BAD_DATE = (xlsx.MISSING_SHEET, xlsx.MISSING_COLUMN,
                                                      xlsx.UNREADABLE, "bad_date")
SHEETS = tuple((s.sheet, tuple(c.sheet for c in s.columns)) for s in SOURCES)

DECODED_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("sheet", T.StringType()),
     T.StructField("row_number", T.IntegerType()), T.StructField("problem", T.StringType())]
    + [T.StructField(f"v{i}", T.StringType()) for i in range(MAX_COLUMNS)]
    + [T.StructField(f"k{i}", T.StringType()) for i in range(MAX_COLUMNS)]
)


# -- the Spark side ------------------------------------------------------------------------------

def decode(files: DataFrame) -> DataFrame:
    """The raw cells of every workbook in a binary-file listing (``path``, ``content``)."""
    sheets = SHEETS

    def run(batches):
        return xlsx.decode_batches(batches, sheets)

    # A listing can be one partition; workbooks are dealt out so that they are decoded in parallel. Their number of
    # bytes is small for the work, so the partitions are counted out: adaptive execution would merge them into one.
    partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "content").repartition(partitions, "path").mapInPandas(run, DECODED_SCHEMA)


def _is_missing(v, k, tokens):
    textual = k.isin("s", "e", "b")
    return v.isNull() | (textual & v.isin(list(tokens))) if tokens else v.isNull()


def _typed(v, k, dtype: T.DataType, tokens):
    missing = _is_missing(v, k, tokens)
    name = dtype.typeName()
    if name in ("timestamp_ntz", "date"):
        ts = (F.when(missing, F.lit(None).cast("timestamp_ntz"))
              .when(k == "n", serial_to_timestamp(v))
              .when(v.rlike(ISO_DATE_PATTERN), F.try_to_date(v).cast("timestamp_ntz")))
        return F.to_date(ts) if name == "date" else ts
    if name == "string":
        return missing_as_null(v, tokens) if tokens else v
    # A decimal column is rounded once, half away from zero; an integer column keeps the whole part.
    # Text that is no number, and a number that the column cannot hold, read as NULL.
    exact = v if isinstance(dtype, T.DecimalType) else v.try_cast(T.DecimalType(38, 18))
    return F.when(~missing, exact.try_cast(dtype))


def _bad_date(v, k, tokens):
    return (~_is_missing(v, k, tokens)) & (k != "n") & ~(v.rlike(ISO_DATE_PATTERN) & F.try_to_date(v).isNotNull())


@dataclass(frozen=True)
class Landing:
    """The decoded cells of a set of workbooks, and the typed views over them."""

    cells: DataFrame
    na_values: tuple[str, ...] = MISSING_VALUE_TEXTS

    def rejects(self) -> DataFrame:
        """One row per (path, problem, sheet) of every file that cannot be ingested.

        A file that is no readable workbook package has one ``unreadable`` row with a NULL sheet.
        """
        declared = self.cells.where(F.col("problem").isNotNull()).select("path", "problem", "sheet")
        bad = []
        for spec in SOURCES:
            flags = [_bad_date(F.col(f"v{i}"), F.col(f"k{i}"), self.na_values)
                     for i, c in enumerate(spec.columns) if c.dtype.typeName() in ("timestamp_ntz", "date")]
            if not flags:
                continue
            cond = flags[0]
            for f in flags[1:]:
                cond = cond | f
            bad.append(self.cells.where((F.col("sheet") == spec.sheet) & F.col("problem").isNull() & cond)
                       .select("path", F.lit(BAD_DATE).alias("problem"), "sheet"))
        out = declared
        for b in bad:
            out = out.unionByName(b)
        return out.distinct()

    def sheet(self, spec: DatasetSpec) -> DataFrame:
        """Typed rows of one sheet from the accepted files: path, row_number and the engine columns."""
        rejected = self.rejects().select("path").distinct()
        # One row per rejected file: counted, and broadcast when that fits, so the decoded rows
        # need no shuffle by path; beyond the budget the anti-join shuffles both sides.
        if fits_broadcast(rejected, rejected.count()):
            rejected = F.broadcast(rejected)
        rows = self.cells.where((F.col("sheet") == spec.sheet) & F.col("problem").isNull())
        typed = rows.select(
            "path", "row_number",
            *[_typed(F.col(f"v{i}"), F.col(f"k{i}"), c.dtype, self.na_values).alias(c.name)
              for i, c in enumerate(spec.columns)],
        )
        return typed.join(rejected, "path", "left_anti")


def ingest_workbooks(files: DataFrame, na_values=MISSING_VALUE_TEXTS) -> Landing:
    """Decode a binary-file listing of workbooks; see ``Landing`` for the typed sheets and rejects.

    The batches handed to the decoder are bounded in bytes by Spark's
    ``spark.sql.execution.arrow.maxBytesPerBatch`` (64 MiB by default); ``land`` also bounds how
    many files share a batch and keeps the decoded cells, so they are decoded only once.
    """
    return Landing(decode(files), tuple(na_values))


def land(spark: SparkSession, files: DataFrame, destination: str, na_values=MISSING_VALUE_TEXTS,
         batch_rows: int = 8) -> Landing:
    """Decode every workbook once, keep the decoded cells as Parquet at ``destination``, and return
    the landing over that stored copy, so the four sheets and the rejects never decode twice.

    ``batch_rows`` bounds how many workbooks go into one Arrow batch, since each carries its bytes.
    """
    with few_rows_per_batch(spark, batch_rows):
        decode(files).write.mode("overwrite").parquet(destination)
    return Landing(spark.read.parquet(destination), tuple(na_values))


@contextmanager
def few_rows_per_batch(spark: SparkSession, rows: int):
    """Bound the rows per Arrow batch while decoding, since every row carries a whole file."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def list_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """A binary-file listing of every .xlsx file below ``folder``."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
            .option("recursiveFileLookup", "true").load(folder))
