"""Reading and writing of .xlsx workbooks as raw cell texts, with the Python standard library only.

Runs inside Spark's Python workers (see ``starwell.sources.workbooks``): a workbook is a zip
package of XML parts; each sheet is streamed row by row, and each cell yields its text and kind.
The module imports nothing from this package, so it can be shipped to executors with the task.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape, quoteattr

import pandas as pd

MAX_COLUMNS = 6
MISSING_SHEET, MISSING_COLUMN, UNREADABLE = "missing_sheet", "missing_column", "unreadable"
CHUNK_ROWS = 65_536
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_ROW, _CELL, _VALUE, _TEXT = (_MAIN + tag for tag in ("row", "c", "v", "t"))
_REF = re.compile(r"([A-Z]+)(\d+)")
# Characters that XML can't hold stand in workbooks as _xHHHH_, and so does an underscore that begins such a text.
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_TO_ESCAPE = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")


# What broken packages raise.
_FAULTS = (zipfile.BadZipFile, zlib.error, EOFError, KeyError, ET.ParseError, ValueError, TypeError, AttributeError, IndexError,
           NotImplementedError, RuntimeError)


# -- the per-file decoder (runs on executors) --------------------------------------------------

def _column_index(ref: str) -> int:
    idx = 0
    for ch in _REF.match(ref).group(1):
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _sheet_targets(z: zipfile.ZipFile) -> dict[str, str]:
    """Sheet name -> part name inside the package."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    by_id = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    out = {}
    for s in wb.iter(f"{_MAIN}sheet"):
        target = by_id.get(s.get(f"{_REL}id"), "")
        target = target.lstrip("/")
        out[s.get("name")] = target if target.startswith("xl/") else f"xl/{target}"
    return out


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_plain("".join(t.text or "" for t in si.iter(f"{_MAIN}t"))) for si in root.iter(f"{_MAIN}si")]


def _plain(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text) if "_x" in text else text


def _cell_value(c, shared: list[str]) -> tuple[str | None, str]:
    """(text, kind) of a cell; kind is 'n' for numbers, 's' for text, 'b' for booleans, 'e' for errors."""
    t = c.get("t", "n")
    if t == "inlineStr":
        return _plain("".join([x.text or "" for x in c.iter(_TEXT)])), "s"
    v = c.find(_VALUE)
    text = v.text if v is not None else None
    if text is None:
        return None, "s"
    if t == "s":
        return shared[int(text)], "s"
    if t in ("str", "e", "b"):
        return text, {"str": "s", "e": "e", "b": "b"}[t]
    return text, "n"


def _sheet_rows(stream, shared: list[str]) -> Iterator[tuple[int, dict[int, tuple[str, str]]]]:
    """(sheet row number, {column index: (text, kind)}) for each row that has at least one value."""
    number, columns = 0, {}  # the column indexes by what stands before the row number
    for _, el in ET.iterparse(stream, events=("end",)):
        if el.tag != _ROW:
            continue
        # The positions of rows and cells are optional; without one, each follows the one before it.
        row = el.get("r")
        number = int(row or number + 1)
        cells, col = {}, -1
        for c in el.iter(_CELL):
            at = c.get("r")
            if not at:
                col += 1
            elif row and at.endswith(row):
                letters = at[:-len(row)]
                if letters not in columns:
                    columns[letters] = _column_index(at)
                col = columns[letters]
            else:
                col = _column_index(at)
            text, kind = _cell_value(c, shared)
            if text is None:
                continue
            cells[col] = (text, kind)
        if cells:
            yield number, cells
        el.clear()


def decode_workbook(path: str, content: bytes, sheets) -> Iterator[tuple]:
    """Decoded rows for one workbook, one at a time: data rows, or problem rows for what is missing.

    ``sheets`` holds (sheet name, required headers) pairs. Each row is (path, sheet, row number,
    problem, the texts of the required columns, their kinds), padded to ``MAX_COLUMNS``. Content
    that is no readable workbook package yields one ``unreadable`` row with no sheet; rows already
    yielded for the file are then discarded with it, since a file with a problem is rejected whole.
    """
    pad = [None] * MAX_COLUMNS
    try:
        yield from _workbook_rows(path, content, sheets, pad)
    except _FAULTS:
        yield (path, None, None, UNREADABLE, *pad, *pad)


def _workbook_rows(path: str, content: bytes, sheets, pad: list) -> Iterator[tuple]:
    z = zipfile.ZipFile(io.BytesIO(content))
    targets = _sheet_targets(z)
    shared = _shared_strings(z)
    for sheet, headers in sheets:
        if sheet not in targets or targets[sheet] not in z.namelist():
            yield (path, sheet, None, MISSING_SHEET, *pad, *pad)
            continue
        positions: dict[str, int] = {}
        for number, cells in _sheet_rows(z.open(targets[sheet]), shared):
            if number == 1:
                positions = {text: col for col, (text, _) in cells.items() if text in headers}
                continue
            # Rows are read even if a column is missing, so that other faults are found as well.
            values = [cells.get(positions.get(h), (None, None)) for h in headers]
            texts = [v[0] for v in values] + [None] * (MAX_COLUMNS - len(values))
            kinds = [v[1] for v in values] + [None] * (MAX_COLUMNS - len(values))
            yield (path, sheet, number, None, *texts, *kinds)
        if any(h not in positions for h in headers):
            yield (path, sheet, None, MISSING_COLUMN, *pad, *pad)


def decode_batches(batches: Iterator[pd.DataFrame], sheets) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: decode each workbook of each Arrow batch of (path, content) rows.

    Output goes out in frames of at most ``CHUNK_ROWS`` rows, so a large workbook is never held
    decoded in memory as a whole.
    """
    columns = (["path", "sheet", "row_number", "problem"] + [f"v{i}" for i in range(MAX_COLUMNS)]
               + [f"k{i}" for i in range(MAX_COLUMNS)])
    rows: list[tuple] = []
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            for row in decode_workbook(path, bytes(content), sheets):
                rows.append(row)
                if len(rows) >= CHUNK_ROWS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
    if rows:
        yield pd.DataFrame(rows, columns=columns)


def other_columns(path: str, content: bytes, sheets) -> Iterator[tuple]:
    """What the sheets that lack required headers hold instead: (path, sheet, position, header, text, kind) rows.

    Each missing header has a row without a position, and each cell below a header that isn't required has one of
    its own. Absent sheets have no rows. An unreadable workbook ends in a row with no sheet.
    """
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        targets, shared = _sheet_targets(z), _shared_strings(z)
        for sheet, required in sheets:
            if sheet not in targets or targets[sheet] not in z.namelist():
                continue
            found, others = set(), {}
            for number, cells in _sheet_rows(z.open(targets[sheet]), shared):
                if number == 1:
                    found = {text for text, _ in cells.values()} & set(required)
                    others = {col: text for col, (text, _) in cells.items() if text not in required}
                if len(found) == len(required):
                    break
                if number > 1:
                    yield from ((path, sheet, col, header, *cells[col]) for col, header in others.items() if col in cells)
            yield from ((path, sheet, None, header, None, None) for header in required if header not in found)
    except _FAULTS:
        yield path, None, None, None, None, None


def other_column_batches(batches: Iterator[pd.DataFrame], sheets) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: ``other_columns`` of each workbook, in frames of at most ``CHUNK_ROWS`` rows."""
    columns = ["path", "sheet", "position", "header", "text", "kind"]
    frame = lambda rows: pd.DataFrame(rows, columns=columns).astype({"position": "Int32"})
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            found = other_columns(path, bytes(content), sheets)
            while rows := list(islice(found, CHUNK_ROWS)):
                yield frame(rows)


# -- writing (runs on executors) ---------------------------------------------------------------

def _escaped(text: str) -> str:
    return escape(_TO_ESCAPE.sub(lambda m: f"_x{ord(m[0]):04X}_", text), {"\r": "&#13;"})


def _cells(column: str, rows: list[str], values: list, kind: str) -> list[str]:
    """The cells of one column, each an empty text where there is no value."""
    if kind == "s":
        texts = {v: _escaped(v) for v in set(values) if v is not None}  # many texts repeat
        return ["" if v is None else f'<c r="{column}{n}" t="inlineStr"><is><t xml:space="preserve">{texts[v]}</t></is></c>'
                for n, v in zip(rows, values)]
    style = ' s="1"' if kind == "d" else ""
    return ["" if v is None else f'<c r="{column}{n}"{style}><v>{v}</v></c>' for n, v in zip(rows, values)]


class _Writer:
    """One workbook in the making. Rows come sheet by sheet, in the order of ``layout``, and are compressed
    as they come; ``layout`` holds (sheet name, headers, kinds), a kind being 'n', 'd' (day serial) or 's'."""

    def __init__(self, layout):
        self.layout, self.buffer, self.sheet = layout, io.BytesIO(), -1
        self.package = zipfile.ZipFile(self.buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1)
        self.part, self.rows = None, 0

    def _next_sheet(self) -> None:
        self._end_sheet()
        self.sheet, self.rows = self.sheet + 1, 0
        self.part = self.package.open(f"xl/worksheets/sheet{self.sheet + 1}.xml", "w", force_zip64=True)
        self.part.write(f'<worksheet xmlns="{_MAIN[1:-1]}"><sheetData>'.encode())
        headers = self.layout[self.sheet][1]
        self._write([[h] for h in headers], "s" * len(headers))

    def _end_sheet(self) -> None:
        if self.part:
            self.part.write(b"</sheetData></worksheet>")
            self.part.close()

    def _write(self, columns: list[list], kinds) -> None:
        rows = [str(n) for n in range(self.rows + 1, self.rows + 1 + len(columns[0]))]
        self.rows += len(rows)
        cells = [_cells(letter, rows, values, kind) for letter, values, kind in zip("ABCDEF", columns, kinds)]
        self.part.write("".join([f'<row r="{n}">{"".join(row)}</row>' for n, row in zip(rows, zip(*cells))]).encode())

    def room(self, sheet: int, max_rows: int) -> int:
        """How many more rows the sheet takes; none if a later one has been begun."""
        if sheet == self.sheet:
            return max(0, max_rows - self.rows)
        return max(1, max_rows - 1) if sheet > self.sheet else 0

    def add(self, sheet: int, columns: list[list]) -> None:
        while self.sheet < sheet:
            self._next_sheet()
        self._write(columns, self.layout[sheet][2])

    def finish(self) -> bytes:
        while self.sheet < len(self.layout) - 1:
            self._next_sheet()
        self._end_sheet()
        office, package = _REL[1:-1], _PKG_REL[1:-1]
        types = "application/vnd.openxmlformats-officedocument.spreadsheetml"
        numbers = range(1, len(self.layout) + 1)
        sheets = "".join(f'<sheet name={quoteattr(self.layout[i - 1][0])} sheetId="{i}" r:id="rId{i}"/>' for i in numbers)
        links = "".join(f'<Relationship Id="rId{i}" Type="{office}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i in numbers)
        parts = "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{types}.worksheet+xml"/>' for i in numbers)
        one = lambda tag, inner: f'<{tag}s count="1">{inner}</{tag}s>'
        for name, body in {
            "xl/workbook.xml": f'<workbook xmlns="{_MAIN[1:-1]}" xmlns:r="{office}"><sheets>{sheets}</sheets></workbook>',
            "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{package}">{links}<Relationship Id="styles" '
                                          f'Type="{office}/styles" Target="styles.xml"/></Relationships>',
            # Cell format 1 shows a day serial as a date.
            "xl/styles.xml": f'<styleSheet xmlns="{_MAIN[1:-1]}">' + one("font", "<font/>")
                             + '<fills count="2"><fill><patternFill patternType="none"/></fill><fill><patternFill '
                               'patternType="gray125"/></fill></fills>' + one("border", "<border/>")
                             + '<cellStyleXfs count="1"><xf/></cellStyleXfs><cellXfs count="2"><xf/>'
                               '<xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>',
            "_rels/.rels": f'<Relationships xmlns="{package}"><Relationship Id="rId1" Type="{office}/officeDocument" '
                           'Target="xl/workbook.xml"/></Relationships>',
            "[Content_Types].xml": '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"><Default '
                                   'Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                                   f'<Override PartName="/xl/workbook.xml" ContentType="{types}.sheet.main+xml"/><Override '
                                   f'PartName="/xl/styles.xml" ContentType="{types}.styles+xml"/>{parts}</Types>',
        }.items():
            self.package.writestr(name, body)
        self.package.comment = b"\n"
        self.package.close()
        return self.buffer.getvalue()


def encode_batches(batches: Iterator[pd.DataFrame], layout, max_rows: int) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: (sheet number, cell texts) rows to whole workbooks of at most ``max_rows`` rows a sheet.

    Each workbook ends in a comment of one line break, as a line of a text file does.
    """
    book = None
    for pdf in batches:
        numbers, start = pdf.iloc[:, 0].to_numpy(), 0
        ends = [*(numbers[1:] != numbers[:-1]).nonzero()[0] + 1, len(numbers)]  # of the rows in a row for one sheet
        for end in ends:
            while start < end:
                sheet = int(numbers[start])
                if book and not book.room(sheet, max_rows):
                    yield pd.DataFrame({"content": [book.finish()]})
                    book = None
                book = book or _Writer(layout)
                stop = min(end, start + book.room(sheet, max_rows))
                book.add(sheet, [pdf.iloc[start:stop, k].tolist() for k in range(1, pdf.shape[1])])
                start = stop
    if book:
        yield pd.DataFrame({"content": [book.finish()]})
