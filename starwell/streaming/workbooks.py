"""Land branch workbooks continuously as they arrive in a folder, each file exactly once.

A Structured Streaming file source lists new .xlsx files (oldest modification time first) and a
``foreachBatch`` sink decodes each micro-batch into the landing's cell table, one partition per
batch id. The streaming checkpoint records which files each batch took; writing a batch replaces
its own partition, so a batch repeated after a restart never lands a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starwell.sources import workbooks as wb

BATCH = "batch_id"
# The fixed schema of Spark's binary-file source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def start_workbook_landing(spark: SparkSession, incoming: str, destination: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, root: str | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Start landing every .xlsx below ``incoming`` into ``destination``; returns the running query.

    ``root``, when given, is cut from the front of each file's path, so paths are kept relative to
    the landing area as in a binary-file listing of it. With ``available_now`` the query processes
    what has arrived and stops; otherwise it keeps watching the folder.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", "*.xlsx")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(incoming)
    if root is not None:
        prefix = root.rstrip("/") + "/"
        start = F.instr(F.col("path"), prefix) + F.lit(len(prefix))
        files = files.withColumn("path", F.col("path").substr(start, F.length("path")))

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        cells = wb.decode(batch).withColumn(BATCH, F.lit(batch_id).cast("long"))
        with wb.few_rows_per_batch(batch.sparkSession, 8):
            (cells.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BATCH).parquet(destination))

    writer = files.writeStream.foreachBatch(land_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def landed(spark: SparkSession, destination: str) -> wb.Landing:
    """The typed sheets and rejects of everything landed so far."""
    return wb.Landing(spark.read.parquet(destination).drop(BATCH))
