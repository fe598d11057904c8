"""Which of their own columns rejected workbooks may mean by a required header that they lack.

The values below a header in accepted workbooks are known. A column of a rejected sheet that holds many of them is
probably that header's column under another name. All missing headers of a sheet are matched at once, one to one.
"""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwell.functions.dates import ISO_DATE_PATTERN, serial_to_timestamp
from starwell.schemas import SOURCES
from starwell.sources import xlsx
from starwell.sources.workbooks import SHEETS, Landing, few_rows_per_batch

LAST_SERIAL = 2_958_465  # 9999-12-31
SUGGESTIONS = "path string, sheet string, missing_header string, suggested_header string, known_cells long"


def comparable(text: Column, kind: Column, is_date: Column | bool, na_values) -> Column:
    """One text for all cells of equal value: days for dates, plain digits for numbers, and text as it is."""
    number = text.try_cast("decimal(38,18)")
    day = (F.when((kind == "n") & number.between(0, LAST_SERIAL), F.to_date(serial_to_timestamp(text)))
           .when((kind != "n") & text.rlike(ISO_DATE_PATTERN), F.try_to_date(text))).cast("string")
    plain = F.when((kind == "n") & number.isNotNull(), F.concat(F.lit("n"), F.regexp_replace(number.cast("string"), r"\.?0+$", "")))
    value = F.when(F.lit(is_date) if isinstance(is_date, bool) else is_date, day).otherwise(F.coalesce(plain, F.concat(F.lit("t"), text)))
    return F.when(text.isNotNull() & ((kind == "n") | ~text.isin(list(na_values))), value)


def known_values(landing: Landing) -> DataFrame:
    """``(sheet, missing_header, value)``: what accepted workbooks hold below each required header."""
    accepted = landing.cells.where("problem is null").join(landing.rejects().select("path").distinct(), "path", "left_anti")
    cells = [F.struct(F.lit(s.sheet).alias("of"), F.lit(c.sheet).alias("missing_header"),
                      comparable(F.col(f"v{i}"), F.col(f"k{i}"), "DATE" in c.dtype.simpleString().upper() or "timestamp" in c.dtype.simpleString(),
                                 landing.na_values).alias("value"))
             for s in SOURCES for i, c in enumerate(s.columns)]
    found = accepted.select("sheet", F.inline(F.array(*cells))).where("of = sheet and value is not null")
    return found.select("sheet", "missing_header", "value").distinct()


def best_matching(missing: list[str], known: Mapping[tuple[str, int], int]) -> dict[str, int]:
    """The column for each missing header, so that the most cells hold a known value of their header.

    ``known`` counts these cells per header and column. Of equally good matchings the one counts that gives the first
    header the leftmost column, then the second, and so on; no column comes last.
    """
    none = float("inf")
    # Per set of headers that have a column: the best count so far (negative) and the headers' columns.
    best = {0: (0, (none,) * len(missing))}
    for column in sorted({c for _, c in known}):
        for taken, (count, places) in list(best.items()):
            for i, header in enumerate(missing):
                cells = known.get((header, column), 0)
                if cells and not taken >> i & 1:
                    option = (count - cells, (*places[:i], column, *places[i + 1:]))
                    best[taken | 1 << i] = min(best.get(taken | 1 << i, option), option)
    return {h: int(c) for h, c in zip(missing, min(best.values())[1], strict=True) if c != none}


def suggest_headers(files: DataFrame, landing: Landing) -> DataFrame:
    """``(path, sheet, missing_header, suggested_header, known_cells)`` for each header that a sheet of ``files`` lacks.

    ``landing`` holds the same files as landed. Unreadable workbooks and absent sheets have no rows. Cells are counted in
    Spark; only the counts of one sheet meet in one task.
    """
    sheets, order = SHEETS, {s: list(h) for s, h in SHEETS}
    broken = landing.rejects().where("problem = 'missing_column'").select("path").distinct()

    def read(batches):
        return xlsx.other_column_batches(batches, sheets)

    def match(pdf: pd.DataFrame) -> pd.DataFrame:
        path, sheet = pdf["path"].iloc[0], pdf["sheet"].iloc[0]
        missing = sorted(set(pdf["missing_header"]), key=order[sheet].index)
        counted = pdf[pdf["cells"] > 0]
        known = {(r.missing_header, int(r.position)): int(r.cells) for r in counted.itertuples()}
        names = {int(r.position): r.header for r in counted.itertuples()}
        chosen = best_matching(missing, known)
        return pd.DataFrame([(path, sheet, h, names.get(chosen.get(h)), known.get((h, chosen.get(h)), 0)) for h in missing],
                            columns=["path", "sheet", "missing_header", "suggested_header", "known_cells"])

    with few_rows_per_batch(files.sparkSession, 8):
        found = files.join(broken, "path", "left_semi").select("path", "content").repartition("path").mapInPandas(
            read, "path string, sheet string, position int, header string, text string, kind string").checkpoint()
    found = found.join(found.where("sheet is null").select("path").distinct(), "path", "left_anti")
    missing = found.where("position is null").select("path", "sheet", F.col("header").alias("missing_header"))
    dated = [c.sheet for s in SOURCES for c in s.columns if c.dtype.typeName() in ("date", "timestamp_ntz")]
    cells = found.where("position is not null").groupBy("path", "sheet", "position", "header", "text", "kind").agg(F.count("*").alias("n"))
    value = comparable(F.col("text"), F.col("kind"), F.col("missing_header").isin(dated), landing.na_values)
    asked = cells.join(missing, ["path", "sheet"]).withColumn("value", value)
    hits = (asked.join(known_values(landing), ["sheet", "missing_header", "value"]).groupBy("path", "sheet", "missing_header", "position", "header")
            .agg(F.sum("n").alias("cells")))
    return missing.join(hits, ["path", "sheet", "missing_header"], "left").groupBy("path", "sheet").applyInPandas(match, SUGGESTIONS)
