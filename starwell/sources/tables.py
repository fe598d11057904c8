"""Parquet reads that infer each file's schema once.

Inferring a Parquet schema runs a small Spark job that reads a footer. Sources are read again by
every load, so the inferred schema is kept per path and modification time, and later reads pass
it explicitly. The schema is the file's own, so extra columns are never hidden and no column is
invented; a rewritten path has a new modification time and is inferred again.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_schemas: dict[tuple[str, int], T.StructType] = {}
_lock = threading.Lock()


def _stamp(spark: SparkSession, path: str) -> tuple[str, int]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(p)
    return str(fs.makeQualified(p).toString()), int(status.getModificationTime())


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """``spark.read.parquet(path)``, with the schema inferred at most once per version of the path."""
    try:
        key = _stamp(spark, path)
    except Exception:
        return spark.read.parquet(path)
    with _lock:
        schema = _schemas.get(key)
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    df = spark.read.parquet(path)
    with _lock:
        _schemas[key] = df.schema
    return df
