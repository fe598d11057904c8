"""Landing workbooks: cells written by the test come back typed, and bad files are rejected whole.

Every workbook here is made up for the test and built with the standard library, so the expected
rows are known exactly.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from decimal import Decimal
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import functions as F

from starwell.schemas import CUSTOMERS, EXPENSES, PRODUCTS, SALES
from starwell.sources import workbooks as wb

D = Decimal
HEADERS = {s.sheet: [c.sheet for c in s.columns] for s in (SALES, CUSTOMERS, PRODUCTS, EXPENSES)}


def _col(i: int) -> str:
    out = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        out = chr(65 + r) + out
    return out


def _sheet_xml(rows, shared: list[str]) -> str:
    parts = ['<?xml version="1.0" encoding="UTF-8"?><worksheet '
             'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>']
    for r, row in enumerate(rows, start=1):
        parts.append(f'<row r="{r}">')
        for c, value in enumerate(row):
            ref = f"{_col(c)}{r}"
            if value is None:
                continue
            if isinstance(value, tuple) and value[0] == "shared":
                shared.append(value[1])
                parts.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            elif isinstance(value, str):
                parts.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>')
            else:
                parts.append(f'<c r="{ref}"><v>{value}</v></c>')
        parts.append("</row>")
    parts.append("</sheetData></worksheet>")
    return "".join(parts)


def make_workbook(sheets: dict[str, list[list]]) -> bytes:
    """A minimal .xlsx package with the given sheets (first row = header)."""
    shared: list[str] = []
    bodies = {name: _sheet_xml(rows, shared) for name, rows in sheets.items()}
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                          for i, n in enumerate(bodies))
        z.writestr("xl/workbook.xml",
                   '<?xml version="1.0" encoding="UTF-8"?><workbook '
                   'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   f"<sheets>{entries}</sheets></workbook>")
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
            f'relationships/worksheet" Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(bodies)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<?xml version="1.0" encoding="UTF-8"?><Relationships '
                   f'xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for i, body in enumerate(bodies.values()):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", body)
        if shared:
            items = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml",
                       '<?xml version="1.0" encoding="UTF-8"?><sst '
                       f'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">{items}</sst>')
    return buf.getvalue()


def good_sheets():
    return {
        "Transacciones": [
            HEADERS["Transacciones"],
            [45296, 1, 10, 2, 16.5, "paid"],                 # serial 45296 = 2024-01-05
            [45296.5, 2, 11, 1, 9.12345, ("shared", " Paid ")],  # noon; price rounds half up; spaces kept
            ["2024-01-07", None, 12, 3, 1, "NA"],            # ISO text date; blank id; NA is missing
            [None, None, None, None, None, None],            # nothing at all: no row
            [45298, 4, 13, 1, -2.00005, ""],                 # negative rounds away from zero
        ],
        "Clientes": [
            HEADERS["Clientes"],
            [1, "Ana", "Retail", "NA", 45000],               # region NA is missing; serial date
            [2, "Luis", "Retail", "Sur", "2023-06-15"],
        ],
        "Productos": [HEADERS["Productos"], [10, "Hardware", "Tools", 10.00005, 50]],
        "Gastos": [HEADERS["Gastos"], [7, 45299.25, 100.5, "rent"], [8, "N/A", 5, "power"]],
    }


def _landing(spark, files):
    df = spark.createDataFrame(files, "path string, content binary")
    return wb.ingest_workbooks(df)


def test_typed_rows_of_an_accepted_workbook(spark):
    land = _landing(spark, [("a/good.xlsx", make_workbook(good_sheets()))])
    assert land.rejects().count() == 0
    sales = {r.row_number: r for r in land.sheet(SALES).collect()}
    assert sorted(sales) == [2, 3, 4, 6]
    assert sales[2].sale_date == dt.datetime(2024, 1, 5) and sales[2].unit_price == D("16.5000")
    assert sales[3].sale_date == dt.datetime(2024, 1, 5, 12, 0) and sales[3].unit_price == D("9.1235")
    assert sales[3].status == " Paid "
    assert sales[4].sale_date == dt.datetime(2024, 1, 7) and sales[4].customer_id is None
    assert sales[4].status is None
    assert sales[6].unit_price == D("-2.0001") and sales[6].status is None
    customers = {r.customer_id: r for r in land.sheet(CUSTOMERS).collect()}
    assert customers[1].region is None and customers[1].registered_on == dt.date(2023, 3, 15)
    assert customers[2].registered_on == dt.date(2023, 6, 15)
    product = land.sheet(PRODUCTS).first()
    assert (product.unit_cost, product.margin_pct) == (D("10.0001"), D("50.0000"))
    expenses = {r.expense_id: r for r in land.sheet(EXPENSES).collect()}
    assert expenses[7].expense_date == dt.datetime(2024, 1, 8, 6, 0)
    assert expenses[8].expense_date is None


def test_bad_files_are_rejected_whole(spark):
    no_gastos = {k: v for k, v in good_sheets().items() if k != "Gastos"}
    bad_date = good_sheets()
    bad_date["Transacciones"] = bad_date["Transacciones"] + [["05/03/2025", 9, 9, 1, 1, "paid"]]
    thin = good_sheets()
    thin["Productos"] = [["ID_Producto", "Categoría"], [10, "Hardware"]]
    land = _landing(spark, [
        ("good.xlsx", make_workbook(good_sheets())),
        ("no_gastos.xlsx", make_workbook(no_gastos)),
        ("bad_date.xlsx", make_workbook(bad_date)),
        ("thin.xlsx", make_workbook(thin)),
        # Made-up bytes that are no zip package, and a zip cut short.
        ("junk.xlsx", b"not a workbook at all"),
        ("cut.xlsx", make_workbook(good_sheets())[:200]),
    ])
    rejects = sorted((tuple(r) for r in land.rejects().collect()), key=repr)
    assert rejects == [
        ("bad_date.xlsx", "bad_date", "Transacciones"),
        ("cut.xlsx", "unreadable", None),
        ("junk.xlsx", "unreadable", None),
        ("no_gastos.xlsx", "missing_sheet", "Gastos"),
        ("thin.xlsx", "missing_column", "Productos"),
    ]
    for spec in (SALES, CUSTOMERS, PRODUCTS, EXPENSES):
        assert {r.path for r in land.sheet(spec).collect()} == {"good.xlsx"}


def test_decoder_on_its_own():
    rows = list(wb.xlsx.decode_workbook("x.xlsx", make_workbook(good_sheets()), wb.SHEETS))
    sheets = {r[1] for r in rows}
    assert sheets == {"Transacciones", "Clientes", "Productos", "Gastos"}
    assert all(r[3] is None for r in rows)


def test_decoded_frames_are_bounded_and_lose_no_row(monkeypatch):
    import pandas as pd
    monkeypatch.setattr(wb.xlsx, "CHUNK_ROWS", 3)
    book = make_workbook(good_sheets())
    batches = [pd.DataFrame({"path": ["a.xlsx", "b.xlsx"], "content": [book, book]}),
               pd.DataFrame({"path": ["c.xlsx"], "content": [book]})]
    frames = list(wb.xlsx.decode_batches(iter(batches), wb.SHEETS))
    one = list(wb.xlsx.decode_workbook("a.xlsx", book, wb.SHEETS))
    assert all(len(f) <= 3 for f in frames)
    assert sum(len(f) for f in frames) == 3 * len(one)
    assert sorted(pd.concat(frames)["path"].unique()) == ["a.xlsx", "b.xlsx", "c.xlsx"]


def test_odd_workbooks_do_not_stop_the_others(spark):
    late_header, both, no_day, large = (good_sheets() for _ in range(4))
    late_header["Gastos"] = [[None], *late_header["Gastos"]]
    both["Gastos"] = [["ID_Gasto", "Fecha"], [7, "05/03/2025"]]
    no_day["Clientes"] = [*no_day["Clientes"], [3, "Eva", "Retail", "Sur", "2024-02-30"]]
    large["Transacciones"] = [HEADERS["Transacciones"], [45296, 1, 10, 99999999999, "2.00004999999999", "paid"]]
    packed = make_workbook(good_sheets())
    unplaced = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(packed)) as old, zipfile.ZipFile(unplaced, "w") as new:
        for name in old.namelist():  # the same workbook without the optional positions of rows and cells
            new.writestr(name, re.sub(rb'(<(?:c|row)) r="[A-Z]*\d+"', rb"\1", old.read(name)))
    land = _landing(spark, [
        ("good.xlsx", packed), ("late_header.xlsx", make_workbook(late_header)), ("both.xlsx", make_workbook(both)),
        ("no_day.xlsx", make_workbook(no_day)), ("large.xlsx", make_workbook(large)), ("unplaced.xlsx", unplaced.getvalue())])
    assert {tuple(r) for r in land.rejects().collect()} == {
        ("late_header.xlsx", "missing_column", "Gastos"), ("both.xlsx", "missing_column", "Gastos"),
        ("both.xlsx", "bad_date", "Gastos"), ("no_day.xlsx", "bad_date", "Clientes")}
    sales = land.sheet(SALES).collect()
    assert sum(r.path == "good.xlsx" for r in sales) == 4 and sum(r.path == "unplaced.xlsx" for r in sales) >= 4
    big = next(r for r in sales if r.path == "large.xlsx")
    assert (big.quantity, big.unit_price) == (None, D("2.0000"))


def test_small_workbooks_are_decoded_in_several_tasks(spark):
    book = make_workbook(good_sheets())
    files = spark.createDataFrame([(f"{i}.xlsx", book) for i in range(24)], "path string, content binary")
    tasks = {r[0] for r in wb.decode(files).select(F.spark_partition_id()).collect()}
    assert len(tasks) > 1


def test_rows_are_written_many_at_a_time(monkeypatch):
    escaped, plain = [], wb.xlsx.escape
    monkeypatch.setattr(wb.xlsx, "escape", lambda *args: escaped.append(args[0]) or plain(*args))
    layout = [(sheet, list(headers), "ns") for sheet, headers in (("A", ("N", "T")), ("B", ("M", "U")))]
    rows = [(0, str(i), [None, "a & b", "_x0041_\r"][i % 3]) for i in range(700)] + [(1, None if i % 2 else "5", "<z>") for i in range(300)]
    frames = [pd.DataFrame(rows[k:k + 400], columns=["sheet", "v0", "v1"]).astype(object) for k in (0, 400, 800)]
    books = [f["content"][0] for f in wb.xlsx.encode_batches(iter(frames), layout, 501)]
    back = [r for book in books for r in wb.xlsx.decode_workbook("x", book, [(s, h) for s, h, _ in layout])]
    assert [(0 if r[1] == "A" else 1, *r[4:6]) for r in back] == rows
    assert [sum(r[1] == "A" for r in wb.xlsx.decode_workbook("x", b, [("A", ["N"]), ("B", ["M"])])) for b in books] == [500, 200]
    assert max(r[2] for r in back) == 501 and len(escaped) < 30
