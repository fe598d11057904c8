"""Repair of incrementally loaded facts against a workbook, without loading everything again.

The date mark of incremental loads skips late rows and can append others more than once. The repair
compares how often each fact is stored with how often the workbook holds it, and adds or removes the
difference. Stored facts that the workbook doesn't hold stay.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwell.operators.incremental import high_water_mark
from starwell.operators.keys import require_unique
from starwell.operators.lookups import fits_broadcast
from starwell.plans import loads
from starwell.plans.transform import expense_facts, sales_facts, transform_sources
from starwell.schemas import DIMENSIONS, FACT_EXPENSES, FACT_SALES, FACTS, TABLE_COLUMNS, TABLE_SCHEMAS, TOTAL
from starwell.sources.bundle import SourceBundle
from starwell.sources.warehouse import LOAD_ID, Warehouse

# Facts are alike if they agree in these columns. Costs are left out, since a stored sale keeps its own.
ALIKE = {FACT_SALES: ["date_key", "customer_id", "product_id", "quantity", "gross_revenue", "status"],
         FACT_EXPENSES: TABLE_COLUMNS[FACT_EXPENSES]}
VALUE = {FACT_SALES: "gross_revenue", FACT_EXPENSES: "amount"}
CHANGES = "fact_repairs"
COPIES_PER_STEP = 100_000


def compare(stored: DataFrame, source: DataFrame, alike: Sequence[str]) -> DataFrame:
    """Each distinct fact with the number of its copies to keep, to add and to remove.

    Facts are counted map-side first, so a fact that repeats very often costs one row per task.
    """
    counted = (stored.withColumn("_stored", F.lit(1)).withColumn("_source", F.lit(0))
               .unionByName(source.withColumn("_stored", F.lit(0)).withColumn("_source", F.lit(1)))
               .groupBy(*stored.columns).agg(F.sum("_stored").alias("_stored"), F.sum("_source").alias("_source")))
    # Alike facts differ at most in their costs, so a group has a handful of rows here.
    group = Window.partitionBy(*alike)
    in_order = group.orderBy(*[c for c in stored.columns if c not in alike], F.lit(0))
    before = F.sum("_stored").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    wanted, held = F.sum("_source").over(group), F.sum("_stored").over(group)
    room = F.greatest(wanted - F.coalesce(before, F.lit(0)), F.lit(0))
    keep = F.when(wanted == 0, F.col("_stored")).otherwise(F.least(F.col("_stored"), room))
    add = F.when(F.col("_source") > 0, F.greatest(wanted - held, F.lit(0))).otherwise(0)
    return (counted.withColumns({"kept": keep, "added": add})
            .withColumn("removed", F.col("_stored") - F.col("kept")).drop("_stored", "_source"))


def repeated(rows: DataFrame, copies: str) -> DataFrame:
    """Each row as often as its column ``copies`` says, in steps, so that no long array is built."""
    steps = rows.where(F.col(copies) > 0).withColumn(
        "_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col(copies) - 1, F.lit(COPIES_PER_STEP).cast("long"))))
    size = F.least(F.col(copies) - F.col("_from"), F.lit(COPIES_PER_STEP)).cast("int")
    return steps.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), size))).drop("_from", "_copy", copies)


def differences(stored: DataFrame, source: DataFrame, alike: Sequence[str]) -> DataFrame:
    """Each distinct fact that ``source`` holds ``wanted`` times while another number, ``held``, is stored.

    Facts that only ``stored`` has are left out. The other columns are those of the source, where alike facts have one cost.
    """
    costs = [c for c in stored.columns if c not in alike]
    counted = (stored.select(*alike, *[F.lit(None).cast(stored.schema[c].dataType).alias(c) for c in costs], F.lit(1).alias("_stored"), F.lit(0).alias("_source"))
               .unionByName(source.select(*alike, *costs, F.lit(0).alias("_stored"), F.lit(1).alias("_source")))
               .groupBy(*alike).agg(*[F.max(c).alias(c) for c in costs], F.sum("_stored").alias("held"), F.sum("_source").alias("wanted")))
    return counted.where("wanted > 0 and wanted <> held").select(*stored.columns, "held", "wanted")


def repaired(stored: DataFrame, found: DataFrame, alike: Sequence[str]) -> DataFrame:
    """The ``stored`` facts after adding and removing copies as ``found`` by ``differences``.

    Only facts with copies to remove are looked up; all others are passed on as they are.
    """
    missing = repeated(found.withColumn("copies", F.col("wanted") - F.col("held")).drop("held", "wanted"), "copies")
    surplus = found.where("held > wanted").drop("held")
    n = surplus.count()
    if not n:
        return stored.unionByName(missing)
    keys = surplus.select(*[F.col(c).alias(f"_{c}") for c in alike])
    keys = F.broadcast(keys) if fits_broadcast(keys, n) else keys
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in alike])
    left = compare(stored.join(keys, same, "left_semi"), repeated(surplus, "wanted"), alike)
    return stored.join(keys, same, "left_anti").unionByName(repeated(left.drop("added", "removed"), "kept")).unionByName(missing)


def repair_facts(wh: Warehouse, bundle: SourceBundle, calendar: DataFrame) -> DataFrame:
    """Make both facts hold each fact of the workbook as often as the workbook does.

    The repaired facts are written beside the old ones, with an unchanged copy of both dimensions, and
    readers switch to them at once when all are complete. Without anything to change, nothing is rewritten. Returns the changes per fact and date key.
    """
    counts = require_unique(loads.load_checks(bundle, calendar, full=False))
    t = transform_sources(bundle, counts["products"], check=False)
    source = {FACT_SALES: sales_facts(t.sales, calendar, counts["calendar"]),
              FACT_EXPENSES: expense_facts(t.expenses, calendar, counts["calendar"])}
    stored, found = {name: wh.read(name) for name in FACTS}, {}
    for name in FACTS:
        path, _ = wh.stage(f"{name}_repair", differences(stored[name], source[name], ALIKE[name]))
        found[name] = wh.spark.read.parquet(path)

    changes = None
    more = F.col("wanted") - F.col("held")
    for name, rows in found.items():
        # 9 digits of copies times a value of 28 digits keep its 4 decimals within 38 digits.
        net = more.cast("decimal(9,0)") * F.col(VALUE[name]).cast("decimal(28,4)")
        part = rows.groupBy("date_key").agg(
            F.sum(F.greatest(more, F.lit(0))).alias("added_rows"), F.sum(F.greatest(-more, F.lit(0))).alias("removed_rows"),
            F.sum(net).cast(TOTAL).alias("net_change"))
        part = part.select(F.lit(loads.FACT_NAMES[name]).alias("fact"), "*")
        changes = part if changes is None else changes.unionByName(part)
    wh.replace(CHANGES, changes)
    if wh.read(CHANGES).isEmpty():
        wh.remove_staged()
        return wh.read(CHANGES)

    load_id = wh.begin_load(full=True)
    for name in DIMENSIONS:
        rows = wh.append(name, wh.read(name), load_id, metrics={"rows": F.count(F.lit(1))})["rows"]
        wh.mark_done(load_id, name, loads.TableResult(name, rows).to_json())
    for name in FACTS:
        facts = repaired(stored[name], found[name], ALIKE[name])
        metrics = loads.fact_metrics(name)
        m = wh.append(name, facts.select(*TABLE_COLUMNS[name]), load_id, metrics=metrics)
        written = wh.spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{wh.path(name)}/{LOAD_ID}={load_id}") if m["rows"] else None
        mark = high_water_mark(written, calendar).first()["mark"] if m["rows"] else None
        wh.mark_done(load_id, name, loads.TableResult(
            name, m["rows"], m.get("revenue"), m.get("cost"), m.get("profit"), m.get("amount"),
            added_rows=m["rows"], mark_after=mark).to_json())
    wh.finish_load(load_id)
    wh.remove_staged()
    return wh.read(CHANGES)
