"""A full load from the workbooks of many branches, taken together as one source.

Branches may list the same customer or product. The last row wins: that of the workbook modified last, then
of the greatest path, then the lowest one on the sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwell.operators.dimensions import latest_per_key
from starwell.operators.keys import KeyCheck, require_unique
from starwell.operators.lookups import lookup
from starwell.plans.loads import TableResult, write_full
from starwell.plans.transform import Transformed, not_null_all, transform_sources
from starwell.schemas import CUSTOMERS, EXPENSES, PRODUCTS, SALES, DatasetSpec
from starwell.sources.bundle import SourceBundle
from starwell.sources.warehouse import Warehouse
from starwell.sources.workbooks import Landing

REJECTS = "rejected_workbooks"


def load_branches(wh: Warehouse, landing: Landing, files: DataFrame, calendar: DataFrame) -> dict[str, TableResult]:
    """Replace the warehouse by the accepted workbooks of ``landing``, and list the rejected ones beside it.

    ``files`` says when each workbook was modified (``path``, ``modified``). A sale costs what the last row
    of its product says, complete or not; the dimensions hold the last complete row of each id.
    """
    checks = [KeyCheck("calendar", calendar, "calendar_date"), KeyCheck("workbooks", files.select("path"), "path")]
    counts = require_unique(checks)

    def placed(spec: DatasetSpec) -> DataFrame:
        rows = lookup(landing.sheet(spec), files.select("path", "modified"), "path", ["modified"], counts["workbooks"])
        return rows.select(*spec.names, F.struct("modified", "path", "row_number").alias("place"))

    def last(rows: DataFrame, spec: DatasetSpec) -> DataFrame:
        return latest_per_key(rows, spec.names[0], "place", spec.names)

    customers, products = placed(CUSTOMERS), placed(PRODUCTS)
    known = last(products.where(F.col("product_id").isNotNull()), PRODUCTS)
    bundle = SourceBundle(landing.sheet(SALES), customers, known, landing.sheet(EXPENSES))
    t = transform_sources(bundle, known.count(), check=False)
    wh.replace(REJECTS, landing.rejects())
    complete = Transformed(t.sales, last(not_null_all(customers, CUSTOMERS.names), CUSTOMERS),
                           last(not_null_all(products, PRODUCTS.names), PRODUCTS), t.expenses)
    return write_full(wh, complete, calendar, counts["calendar"])
