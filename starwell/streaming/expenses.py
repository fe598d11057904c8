"""Expenses booked once from arriving extracts, and corrected when they are sent again with another amount.

Extracts arrive and are announced as for the warehouse stream (see ``starwell.streaming.loads``). Each announced extract is
reduced to one row per expense and kept as a partition of its own. That log is the state: a batch that is repeated after a restart
writes the same partition again, and only the extract's own rows are read. The bookings are read from the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starwell.operators.keys import KeyCheck, require_unique
from starwell.plans.transform import date_key_lookup, not_null_all
from starwell.schemas import EXPENSES
from starwell.streaming.loads import EXTRACT, arrived

LOG_SCHEMA = T.StructType([*[T.StructField(c.name, c.dtype) for c in EXPENSES.columns], T.StructField(EXTRACT, T.IntegerType())])


def last_sent(expenses: DataFrame) -> DataFrame:
    """One row per expense and extract: that of the latest date, then the greatest amount, then the greatest type.

    Rows with a NULL in any column are left out. An expense that is sent very often is reduced before the shuffle.
    """
    order = F.struct("expense_date", "amount", "expense_type")
    best = not_null_all(expenses).groupBy("expense_id", EXTRACT).agg(F.max(order).alias("last"))
    return best.select("expense_id", "last.*", EXTRACT)


def start_expense_stream(spark: SparkSession, expenses_in: str, announced: str, log: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start adding each announced extract to the ``log`` folder; returns the running streaming query."""
    def add(batch: DataFrame, batch_id: int) -> None:
        for k in sorted(r[0] for r in batch.select(EXTRACT).distinct().collect()):  # one row per extract
            sent = arrived(spark, expenses_in, EXPENSES, k).where(F.col(EXTRACT) == k)
            (last_sent(sent).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(EXTRACT).parquet(log))

    arriving = spark.readStream.schema(f"{EXTRACT} int").option("recursiveFileLookup", "true").parquet(announced)
    writer = arriving.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def booked(spark: SparkSession, log: str, calendar: DataFrame) -> DataFrame:
    """Every expense as last sent: (expense_id, date_key, amount, expense_type, first_amount, corrections).

    ``corrections`` counts the extracts that changed the amount booked before. An expense has at most one row per extract in
    the log, so none is large.
    """
    counts = require_unique([KeyCheck("calendar", calendar, "calendar_date")])
    sent = spark.read.schema(LOG_SCHEMA).parquet(log)
    before = F.lag("amount").over(Window.partitionBy("expense_id").orderBy(EXTRACT))
    changed = sent.withColumn("changed", F.coalesce(F.col("amount") != before, F.lit(False)))
    last = changed.groupBy("expense_id").agg(
        F.max(F.struct(EXTRACT, "expense_date", "amount", "expense_type")).alias("last"),
        F.min(F.struct(EXTRACT, "amount"))["amount"].alias("first_amount"), F.count_if("changed").alias("corrections"))
    rows = last.select("expense_id", F.to_date("last.expense_date").alias("day"), "last.amount", "last.expense_type", "first_amount", "corrections")
    return date_key_lookup(rows, calendar, "day", counts["calendar"]).select(
        "expense_id", "date_key", "amount", "expense_type", "first_amount", "corrections")
