"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

Both cuts fall between units of the text: lines, sentences or words. A wavelet matrix over the classes of
a text's characters answers how many characters of a class stand before a position. Such ranks add up to the
number of units that end before it, and bisection on that number finds the place of a cut. The matrix takes
about half a byte per character, so a very long text is cut without listing its units.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwell.llm.common import text_values

MARKERS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
OTHER, LETTER, DIGIT, BLANK, NEWLINE, STOP = range(6)
CLASS_BITS = 3
# The classes of characters that end a unit. What follows the last of them is a unit too.
UNITS = {"line": (NEWLINE,), "sentence": (NEWLINE, STOP), "word": (NEWLINE, BLANK)}
_STEP = 1 << 20


def _class_of(char: str) -> int:
    if char == "\n":
        return NEWLINE
    if char in " \t\r\f\v":
        return BLANK
    if char in ".!?":
        return STOP
    return DIGIT if char.isdigit() else LETTER if char.isalpha() else OTHER


# Everything outside ASCII counts as a letter.
_CLASSES = np.array([_class_of(chr(i)) for i in range(128)] + [LETTER], np.uint8)


def character_classes(text: str) -> np.ndarray:
    """The class of every code point, found piece by piece."""
    pieces = (np.frombuffer(text[i:i + _STEP].encode("utf-32-le"), "<u4") for i in range(0, len(text), _STEP))
    return np.concatenate([np.empty(0, np.uint8), *(_CLASSES[np.minimum(p, 128)] for p in pieces)])


class WaveletMatrix:
    """Ranks in a sequence of symbols below ``2 ** bits``, each in a few steps."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.size, self._levels = len(symbols), []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.zeros(len(symbols) // 64 + 1, np.uint64)
            packed.view(np.uint8)[:(len(symbols) + 7) // 8] = np.packbits(ones, bitorder="little")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self._levels.append((bit, packed, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self._starts: dict[int, int] = {}

    def _follow(self, symbol: int, at: int) -> int:
        for bit, packed, before, zeros in self._levels:
            word, rest = at >> 6, at & 63
            ones = int(before[word]) + (int(packed[word]) & (1 << rest) - 1).bit_count()
            at = zeros + ones if symbol >> bit & 1 else at - ones
        return at

    def rank(self, symbol: int, end: int) -> int:
        """How often ``symbol`` stands before position ``end``."""
        if symbol not in self._starts:
            self._starts[symbol] = self._follow(symbol, 0)
        return self._follow(symbol, end) - self._starts[symbol]


class UnitIndex:
    """Counts the units of a text and finds where each ends."""

    def __init__(self, text: str, unit: str = "line"):
        classes = character_classes(text)
        self._ends, self._matrix = UNITS[unit], WaveletMatrix(classes, CLASS_BITS)
        self._closed = self.ended(len(text))
        self.count = self._closed + int(len(text) > 0 and classes[-1] not in self._ends)

    def ended(self, position: int) -> int:
        """The number of units that end at or before ``position``."""
        return sum(self._matrix.rank(c, position) for c in self._ends)

    def end_of(self, units: int) -> int:
        """The position after the first ``units`` units."""
        if units > self._closed:
            return self._matrix.size
        low, high = 0, self._matrix.size
        while low < high:
            middle = (low + high) // 2
            if self.ended(middle) < units:
                low = middle + 1
            else:
                high = middle
        return low


def cuts(text: str | None, first: int, second: int, unit: str = "line") -> tuple[int, int, int]:
    """The number n of units, and the positions after ``first % (n + 1)`` and ``second % (n + 1)`` of them, in order."""
    index = UnitIndex(text or "", unit)
    a, b = sorted((first % (index.count + 1), second % (index.count + 1)))
    return index.count, index.end_of(a), index.end_of(b)


def _cut_column(text: Column, first: Column, second: Column, unit: str) -> Column:
    @F.arrow_udf("n_units long, first_cut long, second_cut long")
    def located(texts: pa.Array, firsts: pa.Array, seconds: pa.Array) -> pa.Array:
        draws = zip(text_values(texts), firsts.to_pylist(), seconds.to_pylist(), strict=True)
        found = np.array([cuts(t, a, b, unit) for t, a, b in draws], np.int64).reshape(-1, 3)
        return pa.StructArray.from_arrays([pa.array(c) for c in found.T], ["n_units", "first_cut", "second_cut"])

    return located(text, first, second)


def fill_in_middle(docs: DataFrame, unit: str = "line", percent: int = 100, suffix_first_percent: int = 50, seed: int = 0,
                   markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """The rows of ``docs`` with the columns n_units, form, prefix_chars, middle_chars and output.

    ``percent`` of the texts are cut: ``suffix_first_percent`` of them have the form ``spm`` (suffix, prefix,
    middle), the others ``psm``. Cuts and forms follow from the seed and the doc_id alone, so repeated runs agree, and
    rows that share an id draw alike. Texts that hold a marker already, and empty ones, stay as they are: form
    ``plain``, without lengths. A NULL text counts as empty and a NULL doc_id as an empty id. Columns of ``docs`` with
    one of the new names are replaced.
    """
    p, s, m = (F.lit(x) for x in markers)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h1, h2, h3, h4 = (F.conv(F.substring(draw, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    text = F.coalesce(F.col("text"), F.lit(""))
    held = text == ""
    for marker in markers:
        held = held | text.contains(marker)
    form = F.when(held | (h3 % 100 >= percent), "plain").when(h4 % 100 < suffix_first_percent, "spm").otherwise("psm")
    own = [c for c in docs.columns if c not in ("n_units", "form", "prefix_chars", "middle_chars", "output")]
    cut = docs.select(*own, _cut_column(text, h1, h2, unit).alias("_cut"), form.alias("form"))
    first, second = F.col("_cut.first_cut").cast("int"), F.col("_cut.second_cut").cast("int")
    prefix, middle = F.substring(text, F.lit(1), first), F.substring(text, first + 1, second - first)
    suffix = F.substring(text, second + 1, F.char_length(text))
    output = (F.when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle))
              .when(F.col("form") == "spm", F.concat(s, suffix, p, prefix, m, middle)).otherwise(text))
    moved = F.col("form") != "plain"
    return cut.select(*own, F.col("_cut.n_units").alias("n_units"), "form", F.when(moved, F.col("_cut.first_cut")).alias("prefix_chars"),
                      F.when(moved, F.col("_cut.second_cut") - F.col("_cut.first_cut")).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The original text of an ``output`` of the given ``form``."""
    p, s, m = markers
    at_middle = F.instr(output, m)

    def between(start: Column | int, end: Column) -> Column:
        begin = F.lit(start) if isinstance(start, int) else start
        return F.substring(output, begin, end - begin)

    middle = F.substring(output, at_middle + len(m), F.char_length(output))
    psm = F.concat(between(len(p) + 1, F.instr(output, s)), middle, between(F.instr(output, s) + len(s), at_middle))
    spm = F.concat(between(F.instr(output, p) + len(p), at_middle), middle, between(len(s) + 1, F.instr(output, p)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
