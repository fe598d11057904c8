"""Full loads, incremental loads and the replay of workbook versions into a warehouse.

Every write is one Spark job whose run summary (row count, exact sums, newest day) is gathered by an
``Observation`` on that same job, so summaries cost no extra scan. Fact totals after an incremental
load are the totals before it plus the observed totals of the appended rows; the facts are never
rescanned for reporting.

Each finished table write records a progress mark (see ``Warehouse.mark_done``). A stopped replay is
started again with the same call: finished writes are skipped, and an unfinished one is repeated,
which is safe because fact appends replace their own load partition and dimension rewrites are
copied from a staged result.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from decimal import Decimal

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwell.operators.dimensions import CHANGE, INSERTED, KEPT_ABSENT, UNCHANGED, UPDATED, latest_per_key, upsert
from starwell.operators.incremental import high_water_mark, newer_than
from starwell.operators.keys import DuplicateKeyError, KeyCheck, require_unique
from starwell.plans.transform import Transformed, date_key_lookup, not_null_all, transform_sources
from starwell.schemas import (
    CUSTOMERS, DIM_CUSTOMER, DIM_KEYS, DIM_PRODUCT, DIMENSIONS, FACT_EXPENSES, FACT_EXPENSES_COLUMNS,
    FACT_SALES, FACT_SALES_COLUMNS, PRODUCTS, TOTAL, WAREHOUSE_TABLES,
)
from starwell.sources import snapshots
from starwell.sources.bundle import SourceBundle
from starwell.sources.warehouse import LOAD_ID, Warehouse

SUMMARY_COLUMNS = "table_name string, row_count bigint, revenue decimal(38,4), cost decimal(38,4), " \
                  "profit decimal(38,4), amount decimal(38,4)"
STEP_COLUMNS = SUMMARY_COLUMNS + ", added_rows bigint, mark_before date"
FACT_NAMES = {FACT_SALES: "sales", FACT_EXPENSES: "expenses"}
DIM_COLUMNS_BY_TABLE = {DIM_CUSTOMER: CUSTOMERS.names, DIM_PRODUCT: PRODUCTS.names}
DIM_NAMES = {DIM_CUSTOMER: "customer", DIM_PRODUCT: "product"}

WriteHook = Callable[[int, str], None]


@dataclass
class TableResult:
    """What one load did to one table, and the table's totals afterwards."""

    table_name: str
    row_count: int
    revenue: Decimal | None = None
    cost: Decimal | None = None
    profit: Decimal | None = None
    amount: Decimal | None = None
    added_rows: int = 0
    mark_before: dt.date | None = None
    mark_after: dt.date | None = None
    new_rows: int = 0
    written: bool = True
    changes: dict = field(default_factory=dict)
    generation: str = ""

    def to_json(self) -> dict:
        d = asdict(self)
        for k in ("revenue", "cost", "profit", "amount"):
            d[k] = None if d[k] is None else str(d[k])
        for k in ("mark_before", "mark_after"):
            d[k] = None if d[k] is None else d[k].isoformat()
        return d

    @classmethod
    def from_json(cls, d: dict) -> TableResult:
        d = dict(d)
        for k in ("revenue", "cost", "profit", "amount"):
            d[k] = None if d.get(k) is None else Decimal(d[k])
        for k in ("mark_before", "mark_after"):
            d[k] = None if d.get(k) is None else dt.date.fromisoformat(d[k])
        return cls(**d)


# -- metrics observed on writes ---------------------------------------------------------------

def _sum(c: str):
    return F.sum(F.col(c)).cast(TOTAL)


def _sales_metrics(day_col: str | None):
    m = {
        "rows": F.count(F.lit(1)),
        "revenue": _sum("gross_revenue"),
        "cost": _sum("total_cost"),
        "profit": _sum("profit"),
    }
    if day_col:
        m["last_day"] = F.max(F.when(F.col("date_key").isNotNull(), F.col(day_col)))
    return m


def _expense_metrics(day_col: str | None):
    m = {"rows": F.count(F.lit(1)), "amount": _sum("amount")}
    if day_col:
        m["last_day"] = F.max(F.when(F.col("date_key").isNotNull(), F.col(day_col)))
    return m


def fact_metrics(name: str, day_col: str | None = None):
    """The row count and exact sums of a fact, and with ``day_col`` its latest day inside the calendar."""
    return _sales_metrics(day_col) if name == FACT_SALES else _expense_metrics(day_col)


def _dim_metrics():
    return {
        "rows": F.count(F.lit(1)),
        INSERTED: F.count_if(F.col(CHANGE) == INSERTED),
        UPDATED: F.count_if(F.col(CHANGE) == UPDATED),
        UNCHANGED: F.count_if(F.col(CHANGE) == UNCHANGED),
        KEPT_ABSENT: F.count_if(F.col(CHANGE) == KEPT_ABSENT),
    }


def _later(a: dt.date | None, b: dt.date | None) -> dt.date | None:
    if a is None:
        return b
    if b is None:
        return a
    return max(a, b)


def _add(a: Decimal | None, b: Decimal | None) -> Decimal | None:
    if a is None:
        return b
    if b is None:
        return a
    return a + b


def run_together(tasks: dict[str, Callable[[], object]], in_turn: bool = False) -> dict[str, object]:
    """Run independent table writes as concurrent Spark jobs from driver threads.

    Each write records its own progress, so a failure of one leaves the others finished; the first
    failure is raised once all have ended. With ``in_turn`` they run one after the other, and a failure
    stops those that follow.
    """
    if in_turn or len(tasks) <= 1:
        return {k: fn() for k, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {k: pool.submit(fn) for k, fn in tasks.items()}
    out, errors = {}, []
    for k, fut in futures.items():
        exc = fut.exception()
        if exc is not None:
            errors.append(exc)
        else:
            out[k] = fut.result()
    if errors:
        raise errors[0]
    return out


# -- checks and marks -------------------------------------------------------------------------

def load_checks(bundle: SourceBundle, calendar: DataFrame, full: bool) -> list[KeyCheck]:
    """Keys a load needs unique: all product rows (cost lookup), the calendar's dates and keys and, for a
    full load, the clean customers (the dimension key)."""
    checks = [KeyCheck("products", bundle.products, "product_id"),
              KeyCheck("calendar", calendar, "calendar_date"),
              KeyCheck("calendar keys", calendar, "date_key")]
    if full:
        checks.append(KeyCheck("clean customers", not_null_all(bundle.customers), "customer_id"))
    return checks


def mark_frames(wh: Warehouse, calendar: DataFrame, before_load: int | None = None) -> list[DataFrame]:
    """One single-row frame (label, mark) per fact: the latest calendar date among its rows with a
    calendar key. With ``before_load`` only loads numbered below it count, so the marks a load
    starts from are read again, unchanged, when the load is repeated after a stop."""
    parts = []
    for table, label in FACT_NAMES.items():
        fact = wh.read_loads(table)
        if before_load is not None:
            fact = fact.where(F.col(LOAD_ID) < before_load)
        parts.append(high_water_mark(fact, calendar).select(F.lit(label).alias("label"), "mark"))
    return parts


def fact_marks(wh: Warehouse, calendar: DataFrame, before_load: int | None = None) -> dict[str, dt.date | None]:
    """Both facts' marks, in one job."""
    parts = mark_frames(wh, calendar, before_load)
    rows = parts[0].unionByName(parts[1]).collect()
    return {r["label"]: r["mark"] for r in rows}


def table_totals(wh: Warehouse, before_load: int | None = None) -> dict[str, TableResult]:
    """Row counts and exact sums of the four tables, scanned in one job."""
    parts = []
    for name in WAREHOUSE_TABLES:
        df = wh.read_loads(name) if name in FACT_NAMES else wh.read(name)
        if before_load is not None and name in FACT_NAMES:
            df = df.where(F.col(LOAD_ID) < before_load)
        rev = _sum("gross_revenue") if name == FACT_SALES else F.lit(None).cast(TOTAL)
        cost = _sum("total_cost") if name == FACT_SALES else F.lit(None).cast(TOTAL)
        prof = _sum("profit") if name == FACT_SALES else F.lit(None).cast(TOTAL)
        amt = _sum("amount") if name == FACT_EXPENSES else F.lit(None).cast(TOTAL)
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                            rev.alias("revenue"), cost.alias("cost"), prof.alias("profit"), amt.alias("amount")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return {r["table_name"]: TableResult(r["table_name"], r["row_count"], r["revenue"], r["cost"], r["profit"],
                                         r["amount"]) for r in out.collect()}


# -- full load --------------------------------------------------------------------------------

def load_dimension(wh: Warehouse, name: str, clean: DataFrame, load_id: int = 1, generation: str = "",
                   on_write: WriteHook | None = None) -> TableResult:
    """Write the clean rows of the source, five columns, values unchanged, as a dimension's newest snapshot."""
    m = wh.append(name, clean.select(*DIM_COLUMNS_BY_TABLE[name]), load_id, metrics={"rows": F.count(F.lit(1))})
    res = TableResult(name, m["rows"], added_rows=m["rows"], new_rows=m["rows"],
                      changes={INSERTED: m["rows"]}, generation=generation)
    wh.mark_done(load_id, name, res.to_json())
    if on_write:
        on_write(load_id, name)
    return res


def load_facts(wh: Warehouse, name: str, clean: DataFrame, calendar: DataFrame, calendar_rows: int | None,
               day_col: str, load_id: int = 1, generation: str = "",
               on_write: WriteHook | None = None) -> TableResult:
    """Write one fact row per clean source row, keyed to the calendar by its day, as load ``load_id``.

    A day missing from the calendar gives a NULL date key and the row is kept.
    """
    keyed = date_key_lookup(clean, calendar, day_col, calendar_rows)
    is_sales = name == FACT_SALES
    metrics = fact_metrics(name, day_col)
    out, obs = Warehouse.observed(keyed, metrics)
    cols = FACT_SALES_COLUMNS if is_sales else FACT_EXPENSES_COLUMNS
    m = _append_observed(wh, name, out.select(*cols), obs, load_id)
    res = TableResult(name, m["rows"], m.get("revenue"), m.get("cost"), m.get("profit"), m.get("amount"),
                      added_rows=m["rows"], mark_after=_as_date(m.get("last_day")), new_rows=m["rows"],
                      generation=generation)
    wh.mark_done(load_id, name, res.to_json())
    if on_write:
        on_write(load_id, name)
    return res


def full_load(wh: Warehouse, bundle: SourceBundle, calendar: DataFrame, load_id: int | None = None,
              normalize: bool = True, on_write: WriteHook | None = None) -> dict[str, TableResult]:
    """Rebuild both dimensions and both facts from one workbook; the calendar is left alone.

    All sources are read and every key checked before the first write: a repeated product id (even
    unused), a repeated clean customer id or a repeated calendar date fails the load and leaves the
    warehouse as it was. So does any failure while writing: the tables are written beside the old ones,
    and readers switch to all four at once when they are complete. Repeated sales stay, customer ids are not checked against the dimension
    and status is never filtered. Dimensions are written before facts.
    """
    counts = require_unique(load_checks(bundle, calendar, full=True))
    t = transform_sources(bundle, counts["products"], check=False, normalize=normalize)
    return write_full(wh, t, calendar, counts["calendar"], load_id, normalize, on_write)


def write_full(wh: Warehouse, t: Transformed, calendar: DataFrame, calendar_rows: int, load_id: int | None = None,
               normalize: bool = True, on_write: WriteHook | None = None) -> dict[str, TableResult]:
    """The writing half of a full load: replace all four tables by checked and transformed sources."""
    generation = uuid.uuid4().hex
    load_id = wh.begin_load(load_id, full=True)
    sale_day = "sale_day" if normalize else "sale_date"
    exp_day = "expense_day" if normalize else "expense_date"
    results = run_together({
        DIM_CUSTOMER: lambda: load_dimension(wh, DIM_CUSTOMER, t.customers, load_id, generation, on_write),
        DIM_PRODUCT: lambda: load_dimension(wh, DIM_PRODUCT, t.products, load_id, generation, on_write),
    }, in_turn=on_write is not None)
    results.update(run_together({
        FACT_SALES: lambda: load_facts(wh, FACT_SALES, t.sales, calendar, calendar_rows, sale_day, load_id,
                                       generation, on_write),
        FACT_EXPENSES: lambda: load_facts(wh, FACT_EXPENSES, t.expenses, calendar, calendar_rows, exp_day,
                                          load_id, generation, on_write),
    }, in_turn=on_write is not None))
    wh.finish_load(load_id)
    return {t_: results[t_] for t_ in WAREHOUSE_TABLES}


def _as_date(v) -> dt.date | None:
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def _append_observed(wh: Warehouse, name: str, df: DataFrame, obs, load_id: int) -> dict:
    wh.append(name, df, load_id)
    return obs.get


# -- incremental load -------------------------------------------------------------------------

def _latest_rows(clean: DataFrame, key: str, columns: Sequence[str], order_by: str | None) -> DataFrame:
    if order_by and order_by in clean.columns:
        return latest_per_key(clean, key, order_by, columns)
    dups = clean.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if dups:
        raise DuplicateKeyError(f"{key} {dups[0][0]} repeats and no row order is given to pick the last row")
    return clean.select(*columns)


def incremental_load(wh: Warehouse, bundle: SourceBundle, calendar: DataFrame, load_id: int | None = None,
                     previous: dict[str, TableResult] | None = None, order_by: str | None = "row_num",
                     on_write: WriteHook | None = None, generation: str = "",
                     extract: int | None = None) -> dict[str, TableResult]:
    """Bring the warehouse up to a newer workbook: Type 1 upsert of both dimensions, then an append
    to each fact of the clean rows dated strictly after that fact's mark (all rows when it has none).

    Both marks are read before any write. A fact with no new rows is not written. Stored facts are
    never updated or deleted, and keep the costs they were loaded with. For a repeated id among the
    clean source rows the row with the largest ``order_by`` wins; without an order a repeat fails.
    Returns each table's result. The prior load's results (``previous``, or else those recorded in
    the warehouse) give the marks and totals to start from, so the facts are not rescanned; only a
    warehouse without recorded results is scanned.

    Readers see the load once all four tables are complete. One that stopped can be started again by the same call:
    with its ``load_id`` it skips its finished writes, and without a number it is loaded anew while what the stopped one
    left stays hidden. ``extract`` names the extract that the load applies (see ``Warehouse.applied_extracts``).
    """
    done = {} if load_id is None else {k: TableResult.from_json(v) for k, v in wh.done(load_id).items()}
    if generation:
        done = {k: v for k, v in done.items() if v.generation == generation}
    if all(t in done for t in WAREHOUSE_TABLES):
        wh.finish_load(load_id)
        return {t: done[t] for t in WAREHOUSE_TABLES}

    if previous is None:
        previous = previous_results(wh, load_id, generation)
    if previous is not None:
        # The previous load recorded each fact's mark after its append (observed on that write),
        # so the facts need no scan to find it.
        counts = require_unique(load_checks(bundle, calendar, full=False))
        marks = {label: previous[table].mark_after for table, label in FACT_NAMES.items()}
    else:
        counts, marks = require_unique(load_checks(bundle, calendar, full=False),
                                       extra=mark_frames(wh, calendar, before_load=load_id))
        previous = table_totals(wh, before_load=load_id)
    t = transform_sources(bundle, counts["products"], check=False)
    load_id = wh.begin_load(load_id, extract=extract)
    results: dict[str, TableResult] = {k: v for k, v in done.items() if k in WAREHOUSE_TABLES}

    def dimension_task(name, clean, spec):
        def run():
            res = upsert_dimension(wh, name, clean, spec.names, order_by, load_id, generation)
            wh.mark_done(load_id, name, res.to_json())
            if on_write:
                on_write(load_id, name)
            return res
        return run

    facts = {
        name: (clean, day, cols, label)
        for name, clean, day, cols, label in (
            (FACT_SALES, t.sales, "sale_day", FACT_SALES_COLUMNS, "sales"),
            (FACT_EXPENSES, t.expenses, "expense_day", FACT_EXPENSES_COLUMNS, "expenses"),
        )
        if name not in done
    }

    def fresh(name):
        clean, day, _, label = facts[name]
        return newer_than(clean, day, marks[label])

    def write_fact(name, empty):
        def run():
            clean, day, cols, label = facts[name]
            mark = marks[label]
            prev = previous.get(name) or TableResult(name, 0)
            res = TableResult(name, prev.row_count, prev.revenue, prev.cost, prev.profit, prev.amount,
                              added_rows=0, mark_before=mark, mark_after=mark, new_rows=0, written=False,
                              generation=generation)
            if not empty:
                keyed = date_key_lookup(fresh(name), calendar, day, counts["calendar"])
                out, obs = Warehouse.observed(keyed, fact_metrics(name, day))
                m = _append_observed(wh, name, out.select(*cols), obs, load_id)
                res.row_count = prev.row_count + m["rows"]
                res.added_rows = res.new_rows = m["rows"]
                res.written = True
                res.mark_after = _later(mark, _as_date(m.get("last_day")))
                if name == FACT_SALES:
                    res.revenue = _add(prev.revenue, m["revenue"])
                    res.cost = _add(prev.cost, m["cost"])
                    res.profit = _add(prev.profit, m["profit"])
                else:
                    res.amount = _add(prev.amount, m["amount"])
            wh.mark_done(load_id, name, res.to_json())
            if on_write:
                on_write(load_id, name)
            return res
        return run

    # Dimension upserts and the probes for new fact rows (which write nothing and stop at the first
    # row) run together; the fact appends start only once both dimensions are written.
    first = run_together({
        **{name: dimension_task(name, clean, spec)
           for name, clean, spec in ((DIM_CUSTOMER, t.customers, CUSTOMERS), (DIM_PRODUCT, t.products, PRODUCTS))
           if name not in done},
        **{f"probe:{name}": fresh(name).isEmpty for name in facts},
    }, in_turn=on_write is not None)
    results.update({k: v for k, v in first.items() if not k.startswith("probe:")})
    results.update(run_together({
        name: write_fact(name, first[f"probe:{name}"]) for name in facts
    }, in_turn=on_write is not None))
    wh.finish_load(load_id)
    return {t_: results[t_] for t_ in WAREHOUSE_TABLES}


def upsert_dimension(wh: Warehouse, name: str, clean: DataFrame, columns: Sequence[str], order_by: str | None,
                      load_id: int, generation: str) -> TableResult:
    """Upsert the dimension as it was before this load and write the result as this load's snapshot.

    Reading only older snapshots makes a repeat after a stop compute exactly the same rows.
    """
    key = DIM_KEYS[name]
    latest = _latest_rows(clean, key, columns, order_by)
    result = upsert(wh.read(name, before_load=load_id), latest, key, columns)
    out, obs = Warehouse.observed(result, _dim_metrics())
    wh.append(name, out.select(*columns), load_id)
    m = obs.get
    changes = {k: m[k] for k in (INSERTED, UPDATED, UNCHANGED, KEPT_ABSENT)}
    return TableResult(name, m["rows"], added_rows=m[INSERTED], new_rows=m[INSERTED] + m[UPDATED],
                       changes=changes, generation=generation)


def previous_results(wh: Warehouse, load_id: int | None = None, generation: str = "") -> dict[str, TableResult] | None:
    """The recorded results of the latest finished load, before ``load_id`` if given (no scan)."""
    hidden = wh.hidden_loads()
    for earlier in sorted(wh.progress_loads(), reverse=True):
        if earlier in hidden or load_id is not None and earlier >= load_id:
            continue
        done = {k: TableResult.from_json(v) for k, v in wh.done(earlier).items()}
        if all(t in done for t in WAREHOUSE_TABLES):
            if generation and any(done[t].generation != generation for t in WAREHOUSE_TABLES):
                return None
            return {t: done[t] for t in WAREHOUSE_TABLES}
    return None


# -- replay of workbook versions --------------------------------------------------------------

def replay(spark: SparkSession, wh: Warehouse, tables_dir: str, versions: Sequence[int] | None = None,
           on_write: WriteHook | None = None) -> dict[int, dict[str, TableResult]]:
    """Full load of the first version, then an incremental load of each later one, in order.

    Version k is load number k. Calling it again after a stop continues with the first unfinished
    write and ends in exactly the state of an uninterrupted run.
    """
    calendar = snapshots.calendar_days(spark, tables_dir)
    versions = list(versions or snapshots.versions(spark, tables_dir))
    first = versions[0]
    out: dict[int, dict[str, TableResult]] = {}
    done = {k: TableResult.from_json(v) for k, v in wh.done(first).items()}
    gens = {v.generation for v in done.values()}
    if all(t in done for t in WAREHOUSE_TABLES) and len(gens) == 1:
        wh.finish_load(first)
        out[first] = {t: done[t] for t in WAREHOUSE_TABLES}
    else:
        out[first] = full_load(wh, snapshots.workbook_version(spark, tables_dir, first), calendar,
                               load_id=first, on_write=on_write)
    generation = out[first][DIM_CUSTOMER].generation
    prev = out[first]
    for v in versions[1:]:
        out[v] = incremental_load(wh, snapshots.workbook_version(spark, tables_dir, v), calendar, load_id=v,
                                  previous=prev, on_write=on_write, generation=generation)
        prev = out[v]
    return out


# -- summaries as DataFrames ------------------------------------------------------------------

def summary_frame(spark: SparkSession, results: dict[str, TableResult]) -> DataFrame:
    """One row per table: row_count and exact sums."""
    rows = [(r.table_name, r.row_count, r.revenue, r.cost, r.profit, r.amount)
            for r in (results[t] for t in WAREHOUSE_TABLES)]
    return spark.createDataFrame(rows, SUMMARY_COLUMNS)


def step_frame(spark: SparkSession, results: dict[str, TableResult], full: bool = False) -> DataFrame:
    """One row per table after a load: totals, rows added and the mark the load started from."""
    rows = []
    for t in WAREHOUSE_TABLES:
        r = results[t]
        rows.append((r.table_name, r.row_count, r.revenue, r.cost, r.profit, r.amount,
                     r.row_count if full else r.added_rows, None if full or t in DIMENSIONS else r.mark_before))
    return spark.createDataFrame(rows, STEP_COLUMNS)


def replay_frame(spark: SparkSession, history: dict[int, dict[str, TableResult]]) -> DataFrame:
    """One row per (version, table) of a replay."""
    first = min(history)
    rows = []
    for v in sorted(history):
        for t in WAREHOUSE_TABLES:
            r = history[v][t]
            full = v == first
            rows.append((v, r.table_name, r.row_count, r.revenue, r.cost, r.profit, r.amount,
                         r.row_count if full else r.added_rows, None if full or t in DIMENSIONS else r.mark_before))
    return spark.createDataFrame(rows, "version int, " + STEP_COLUMNS)
