"""Keep the warehouse current from sales and expense extracts that arrive as files.

The rows of an extract may come in any number of files, in a sales and an expense folder. When all of
them are there, the sender announces the extract: it adds a small Parquet file with the column extract_no
to a third folder, which is what the stream reads. Announced extracts are applied in the order of their
numbers, each as an incremental load of that workbook version: all rows up to the extract, and the
customer and product snapshots of the same version. So an extract is never applied in pieces.

The warehouse records with each load which extract it applied. A batch that is repeated after a restart skips the extracts
whose loads are done, and full loads and repairs may take place between extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starwell.plans import loads as plan
from starwell.schemas import CUSTOMERS, EXPENSES, PRODUCTS, SALES
from starwell.sources.bundle import SourceBundle, conform
from starwell.sources.warehouse import Warehouse

EXTRACT = "extract_no"


def arrived(spark: SparkSession, folder: str, spec, upto: int) -> DataFrame:
    """The rows of a folder that belong to extracts up to ``upto``; none if the folder does not exist yet."""
    schema = T.StructType([T.StructField(c.name, c.dtype) for c in spec.columns] + [T.StructField(EXTRACT, T.IntegerType())])
    try:
        rows = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        rows = spark.createDataFrame([], schema)
    return conform(rows, spec).where(F.col(EXTRACT) <= upto)


def start_incremental_stream(spark: SparkSession, wh: Warehouse, sales_in: str, expenses_in: str, announced: str,
                             customers: DataFrame, products: DataFrame, calendar: DataFrame,
                             checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start applying each extract announced in ``announced`` to ``wh``; returns the running streaming query.

    ``customers`` and ``products`` hold every snapshot (``snapshot_no``); extract k loads with snapshot k. An
    extract without files for one of its sources has no rows there. One that is announced after a later
    extract was applied is not loaded by itself; its rows are taken up by the next load like other late rows.
    """
    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        # One row per extract, not per sale, so the list is short.
        for k in sorted(r[0] for r in batch.select(EXTRACT).distinct().collect()):
            if any(applied >= k for applied in wh.applied_extracts()):
                continue
            bundle = SourceBundle(
                sales=arrived(spark, sales_in, SALES, k),
                customers=conform(customers, CUSTOMERS).where(F.col("snapshot_no") == k),
                products=conform(products, PRODUCTS).where(F.col("snapshot_no") == k),
                expenses=arrived(spark, expenses_in, EXPENSES, k),
            )
            plan.incremental_load(wh, bundle, calendar, extract=k)

    arriving = spark.readStream.schema(f"{EXTRACT} int").option("recursiveFileLookup", "true").parquet(announced)
    writer = arriving.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
