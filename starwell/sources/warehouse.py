"""Warehouse storage on Parquet folders: scan, replace, append, staged rewrites and progress marks.

Layout below the warehouse root::

    dim_customer/load_id=<n>/, dim_product/load_id=<n>/
                                         dimensions: one complete snapshot per load that rewrote
                                         them; readers see the newest one
    fact_sales/load_id=<n>/, fact_expenses/load_id=<n>/
                                         facts: one partition per load that appended rows
    _staging/<table>/<token>/            staged rewrites of other tables, removed once copied
    _progress/load=<n>/<table>.json      one mark per finished table write of load n
    _loads/<n>.<mark>                    what is known of load n: begun, full, done, undone, extract-<k>

Load n writes exactly partition ``load_id=n`` (dynamic partition overwrite) and reads only older
partitions, so repeating a load's write after a stop neither adds its rows twice nor reads its own
output. Every load claims its number first and is marked done once all its tables are complete. Until then readers
see none of it, so a load that stops half-way can be started again as if it had never begun. Once a full load is done,
readers see only its rows and those of later loads. ``remove_replaced`` frees the space of what readers no longer see. A rewrite of any other table whose input reads the
table itself is staged first, because Spark removes the old files before it reads them.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from starwell.schemas import DIMENSIONS, FACTS, TABLE_COLUMNS, TABLE_SCHEMAS

LOAD_ID = "load_id"
BEGUN, FULL, DONE, UNDONE, EXTRACT = "begun", "full", "done", "undone", "extract-"

# The partitions that this process has written, through whichever object. Only these are ever removed.
_WRITTEN: set[str] = set()


def _same_form(uri: str) -> str:
    """One spelling of a URI without an authority: ``file:///x`` and ``file:/x`` become ``file:/x``."""
    return re.sub(r"^([A-Za-z][\w+.-]*):///", r"\1:/", uri)


class Warehouse:
    """A star-schema warehouse stored as Parquet folders below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: list[str] = []

    # -- paths and the file system -------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def subfolders(self, path: str) -> list[str]:
        """Names of the folders directly below ``path`` (empty when it does not exist)."""
        if not self.exists(path):
            return []
        fs, p = self._fs_path(path)
        return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def qualified(self, path: str) -> str:
        fs, p = self._fs_path(path)
        return str(fs.makeQualified(p).toString())

    def rename_suffix(self, folder: str, old: str, new: str) -> None:
        """Give the files of ``folder`` that end in ``old`` the ending ``new`` instead."""
        fs, p = self._fs_path(folder)
        for name in [status.getPath().getName() for status in fs.listStatus(p)]:
            if name.endswith(old) and not fs.rename(self._fs_path(f"{folder}/{name}")[1],
                                                    self._fs_path(f"{folder}/{name.removesuffix(old)}{new}")[1]):
                raise OSError(f"could not rename {folder}/{name}")

    def _remove_own(self, path: str) -> None:
        """Remove a folder this object created earlier in the same run; anything else is kept."""
        if path in self._made:
            fs, p = self._fs_path(path)
            fs.delete(p, True)
            self._made.remove(path)

    # -- reading -------------------------------------------------------------------------------
    def load_ids(self, name: str) -> list[int]:
        """Load numbers with a committed partition of a warehouse table (a file listing, no job)."""
        folder = self.path(name)
        if not self.exists(folder):
            return []
        fs, p = self._fs_path(folder)
        out = []
        for status in fs.listStatus(p):
            n = status.getPath().getName()
            if status.isDirectory() and n.startswith(f"{LOAD_ID}="):
                out.append(int(n.split("=", 1)[1]))
        return sorted(out)

    def load_marks(self) -> dict[int, set[str]]:
        """The marks of every load that has claimed a number."""
        folder, out = f"{self.root}/_loads", {}
        if not self.exists(folder):
            return out
        fs, p = self._fs_path(folder)
        for name in [status.getPath().getName() for status in fs.listStatus(p)]:
            number, _, mark = name.partition(".")
            if number.isdigit():
                out.setdefault(int(number), set()).add(mark)
        return out

    def begin_load(self, load_id: int | None = None, full: bool = False, extract: int | None = None) -> int:
        """Hide load ``load_id``, or one with a number that nothing has used yet, until ``finish_load``; returns its number.

        ``full`` loads take the place of all earlier ones. ``extract`` is recorded with the load, and counts as applied
        from the moment that the load is done.
        """
        if load_id is None:
            load_id = max([*self.progress_loads(), *self.load_marks()], default=0) + 1
            while not self._claim(f"{self.root}/_loads/{load_id}.{BEGUN}"):  # another load was faster
                load_id += 1
        else:
            self._write_file(f"{self.root}/_loads/{load_id}.{BEGUN}", "")
        for mark in [FULL] * full + [f"{EXTRACT}{extract}"] * (extract is not None):
            self._write_file(f"{self.root}/_loads/{load_id}.{mark}", "")
        return load_id

    def _claim(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        try:
            fs.create(p, False).close()
        except Exception:
            if not fs.exists(p):
                raise
            return False
        return True

    def finish_load(self, load_id: int) -> None:
        """Show load ``load_id`` to readers."""
        self._write_file(f"{self.root}/_loads/{load_id}.{DONE}", "")

    def undo_last_load(self) -> int:
        """Take the latest load that readers see away from them, and bring back what it replaced; returns its number.

        Nothing is removed or rewritten. Fails without any change if rows that would have to come back are gone.
        """
        marks = self.load_marks()
        shown = [i for i, m in marks.items() if DONE in m and UNDONE not in m]
        if not shown:
            raise ValueError("there is no load to undo")
        last = max(shown)
        marks[last] = marks[last] | {UNDONE}
        back = [i for i in shown if i != last and i >= self._first_shown(marks)]
        for name in (*DIMENSIONS, *FACTS):
            stored, needed = set(self.load_ids(name)), back if name in FACTS else sorted(back)[-1:]
            for i in needed:
                recorded = self.done(i).get(name, {})
                if recorded.get("added_rows" if name in FACTS else "row_count", 0) and i not in stored:
                    raise ValueError(f"load {last} can't be undone: the {name} rows of load {i} have been removed")
        self._write_file(f"{self.root}/_loads/{last}.{UNDONE}", "")
        return last

    def applied_extracts(self) -> set[int]:
        """The extracts whose loads are done."""
        return {int(m.removeprefix(EXTRACT)) for marks in self.load_marks().values() if DONE in marks and UNDONE not in marks
                for m in marks if m.startswith(EXTRACT)}

    def hidden_loads(self) -> set[int]:
        """The loads that are not done, or undone."""
        return {i for i, m in self.load_marks().items() if DONE not in m or UNDONE in m}

    @staticmethod
    def _first_shown(marks: Mapping[int, Collection[str]]) -> int:
        """The last full load that is done, which has replaced all before it."""
        return max((i for i, m in marks.items() if FULL in m and DONE in m and UNDONE not in m), default=0)

    def visible_loads(self, name: str) -> list[int]:
        """The loads of a warehouse table that readers see."""
        marks = self.load_marks()
        first = self._first_shown(marks)
        return [i for i in self.load_ids(name) if i >= first and (i not in marks or DONE in marks[i] and UNDONE not in marks[i])]

    def replaced(self, load_ids_in_use: Collection[int] = ()) -> list[str]:
        """The partitions that no reader sees any more and no load still needs.

        These are dimension snapshots and facts that a later load has replaced, and what loads have left that stopped or
        were undone before the latest one. The latest snapshots stay, as do all partitions from the oldest of
        ``load_ids_in_use`` on, with the snapshots that it reads.
        """
        marks = self.load_marks()
        newest = max((i for i, m in marks.items() if DONE in m and UNDONE not in m), default=0)
        oldest = min([*load_ids_in_use, *[i for i in marks if i > newest]], default=None)
        found = []
        for name in (*DIMENSIONS, *FACTS):
            seen = self.visible_loads(name)
            keep = set(seen[-1:] if name in DIMENSIONS else seen)
            if oldest is not None:
                keep |= {i for i in self.load_ids(name) if i >= oldest}
                keep |= set([i for i in seen if i < oldest][-1:])
            found += [f"{self.path(name)}/{LOAD_ID}={i}" for i in set(self.load_ids(name)) - keep]
        return sorted(found)

    def remove_replaced(self, load_ids_in_use: Collection[int] = ()) -> list[str]:
        """Remove the partitions that ``replaced`` lists; returns their paths.

        Only what this process has written is removed, through whichever ``Warehouse`` object. Partitions of earlier
        processes stay; ``replaced`` names them for whatever manages the storage.
        """
        removed = [p for p in self.replaced(load_ids_in_use) if self.qualified(p) in _WRITTEN]
        for path in removed:
            fs, p = self._fs_path(path)
            fs.delete(p, True)
            _WRITTEN.discard(self.qualified(path))
        return removed

    def progress_loads(self) -> list[int]:
        """The loads with a mark of at least one finished table write."""
        return [int(n.split("=", 1)[1]) for n in self.subfolders(f"{self.root}/_progress") if n.startswith("load=")]

    def _empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], TABLE_SCHEMAS[name])

    def read(self, name: str, before_load: int | None = None) -> DataFrame:
        """The table's rows exactly as written, declared columns only; empty if never written.

        A dimension reads its newest snapshot; a fact reads all its loads. With ``before_load``
        only loads numbered below it are seen, which is the table as it was before that load.
        """
        if name in DIMENSIONS:
            ids = [i for i in self.visible_loads(name) if before_load is None or i < before_load]
            if not ids:
                return self._empty(name)
            return (self.spark.read.schema(TABLE_SCHEMAS[name])
                    .parquet(f"{self.path(name)}/{LOAD_ID}={ids[-1]}").select(*TABLE_COLUMNS[name]))
        if name in FACTS:
            df = self.read_loads(name)
            if before_load is not None:
                df = df.where(F.col(LOAD_ID) < before_load)
            return df.select(*TABLE_COLUMNS[name])
        return self.spark.read.parquet(self.path(name))

    def read_loads(self, name: str) -> DataFrame:
        """A warehouse table with its ``load_id`` column, to tell loads apart.

        The schema is the table's declared one, so no job runs to infer it.
        """
        schema = T.StructType(TABLE_SCHEMAS[name].fields + [T.StructField(LOAD_ID, T.IntegerType())])
        loads = self.visible_loads(name)
        if not loads:
            return self._empty(name).withColumn(LOAD_ID, F.lit(None).cast("int"))
        try:
            folders = [f"{self.path(name)}/{LOAD_ID}={i}" for i in loads]
            return self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*folders)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return self._empty(name).withColumn(LOAD_ID, F.lit(None).cast("int"))
            raise

    # -- writing -------------------------------------------------------------------------------
    @staticmethod
    def observed(df: DataFrame, metrics: Mapping[str, Column] | None):
        """``df`` with ``metrics`` observed on whatever job computes it, and the Observation.

        The metrics are gathered in the job's final stage, so a task repeated after a lost
        executor does not count its rows twice.
        """
        if not metrics:
            return df, None
        obs = Observation()
        return df.observe(obs, *[c.alias(k) for k, c in metrics.items()]), obs

    def reads_table(self, df: DataFrame, name: str) -> bool:
        """Whether the plan of ``df`` scans files of table ``name``."""
        if not self.exists(self.path(name)):
            return False
        target = _same_form(self.qualified(self.path(name))).rstrip("/") + "/"
        return any(_same_form(f).startswith(target) for f in df.inputFiles())

    def stage(self, name: str, df: DataFrame, token: str | None = None,
              metrics: Mapping[str, Column] | None = None) -> tuple[str, dict]:
        """Write ``df`` to a staging folder of table ``name``; returns the folder and the metrics."""
        path = f"{self.root}/_staging/{name}/{token or uuid.uuid4().hex}"
        out, obs = self.observed(df, metrics)
        out.write.mode("overwrite").parquet(path)
        if path not in self._made:
            self._made.append(path)
        return path, (obs.get if obs else {})

    def remove_staged(self) -> None:
        """Remove the staged rewrites that this object has written."""
        for path in [p for p in self._made if p.startswith(f"{self.root}/_staging/")]:
            self._remove_own(path)

    def stored_rows(self, name: str) -> int:
        """All rows that the storage of a warehouse table holds, whether readers see them or not."""
        folders = [f"{self.path(name)}/{LOAD_ID}={i}" for i in self.load_ids(name)]
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(*folders).count() if folders else 0

    def replace(self, name: str, df: DataFrame, load_id: int | None = None, stage: bool | None = None,
                metrics: Mapping[str, Column] | None = None) -> dict:
        """Replace the table's contents with ``df``; returns the observed ``metrics``.

        When ``df`` reads the table itself (or ``stage`` is true) the rows are staged completely
        before the old contents are removed, and the staged copy is kept until the copy succeeds.
        """
        if stage is None:
            stage = self.reads_table(df, name)
        observed = {}
        if stage:
            staged, observed = self.stage(name, df, metrics=metrics)
            df, metrics = self.spark.read.parquet(staged), None
        out, obs = self.observed(df, metrics)
        if name in FACTS or name in DIMENSIONS:
            (
                out.withColumn(LOAD_ID, F.lit(load_id if load_id is not None else 1).cast("int"))
                .write.mode("overwrite").option("partitionOverwriteMode", "static")
                .partitionBy(LOAD_ID).parquet(self.path(name))
            )
        else:
            out.write.mode("overwrite").parquet(self.path(name))
        if stage:
            self._remove_own(staged)
        return observed or (obs.get if obs else {})

    def append(self, name: str, df: DataFrame, load_id: int, metrics: Mapping[str, Column] | None = None) -> dict:
        """Write ``df`` as load ``load_id`` of a warehouse table, leaving other loads untouched.

        For a fact this appends rows without deduplication; for a dimension it adds a new complete
        snapshot. Repeating the write of the same load replaces that load's rows instead of adding
        them again.
        """
        out, obs = self.observed(df, metrics)
        (
            out.withColumn(LOAD_ID, F.lit(load_id).cast("int"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(LOAD_ID).parquet(self.path(name))
        )
        _WRITTEN.add(self.qualified(f"{self.path(name)}/{LOAD_ID}={load_id}"))
        return obs.get if obs else {}

    def append_rows(self, name: str, df: DataFrame) -> None:
        """Plain append of rows to a table that is not load-partitioned."""
        df.write.mode("append").parquet(self.path(name))

    # -- progress marks ------------------------------------------------------------------------
    def mark_done(self, load_id: int, table: str, info: Mapping) -> None:
        """Record that the write of ``table`` for load ``load_id`` finished, with its summary."""
        self._write_file(f"{self.root}/_progress/load={load_id}/{table}.json", json.dumps(dict(info), default=str))

    def _write_file(self, path: str, text: str) -> None:
        """Write a small file under another name and then rename it, so that it is never seen half-written."""
        jvm, gateway = self.spark.sparkContext._jvm, self.spark.sparkContext._gateway
        fs, target = self._fs_path(path)
        draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{uuid.uuid4().hex}.draft")
        stream = fs.create(draft, True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        options = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        context.rename(fs.makeQualified(draft), fs.makeQualified(target), options)

    def done(self, load_id: int) -> dict[str, dict]:
        """The finished table writes of load ``load_id``: table -> recorded summary."""
        folder = f"{self.root}/_progress/load={load_id}"
        if not self.exists(folder):
            return {}
        fs, p = self._fs_path(folder)
        out = {}
        for status in fs.listStatus(p):
            fname = status.getPath().getName()
            if not fname.endswith(".json"):
                continue
            stream = fs.open(status.getPath())
            try:
                reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                    self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
                lines = []
                line = reader.readLine()
                while line is not None:
                    lines.append(line)
                    line = reader.readLine()
            finally:
                stream.close()
            out[fname[:-5]] = json.loads("\n".join(lines))
        return out
