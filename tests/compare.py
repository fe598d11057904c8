"""Compare a Spark result with a reference query run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os
from collections import Counter

import duckdb

SOURCE_TABLES = ("sale_txn", "expense_txn", "customer_snap", "product_snap", "calendar_days", "workbook_files")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def reference_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def bag_diff(a: list[tuple], b: list[tuple], limit: int = 5):
    ca, cb = Counter(a), Counter(b)
    return list((ca - cb).elements())[:limit], list((cb - ca).elements())[:limit]


def assert_same_bag(df, tables_dir: str, sql: str) -> int:
    """The Spark rows equal the reference rows as a multiset, with the same column names."""
    scols, srows = spark_rows(df)
    rcols, rrows = reference_rows(tables_dir, sql)
    assert scols == rcols, f"columns differ: {scols} vs {rcols}"
    only_spark, only_ref = bag_diff(srows, rrows)
    assert not only_spark and not only_ref, (
        f"{len(srows)} vs {len(rrows)} rows; only in Spark: {only_spark}; only in reference: {only_ref}")
    return len(srows)
