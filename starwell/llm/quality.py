"""Quality rules: repetition and symbol counts, and divergence from what a language usually looks like.

The reference of a language is learned from all of its documents: how often each character class and
each of its common words occurs. A document whose own histograms lie too far from those, by
Jensen-Shannon distance, is not running text of that language.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwell.llm.common import text_values

SYMBOLS = "#*$%&|<>"
CLASSES = ("space", "lower", "upper", "digit", "punctuation", "symbol", "other")
COMMON_WORDS = 50
MAX_BROADCAST_LANGUAGES = 20_000
MIN_CHARACTERS = 200
MIN_WORDS = 100
MAX_CHARACTER_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.45


def _class_of(c: str) -> str:
    if c in SYMBOLS:
        return "symbol"
    if c in " \t\n\v\f\r":
        return "space"
    if c.islower():
        return "lower"
    if c.isupper():
        return "upper"
    if c.isdigit():
        return "digit"
    return "punctuation" if c.isprintable() and not c.isalnum() else "other"


# By code point; from U+3000 on, where scripts have no case, every character counts as "other".
_CLASS_OF_POINT = np.array([CLASSES.index(_class_of(chr(p))) for p in range(0x3000)] + [CLASSES.index("other")])


def character_classes(text: str) -> np.ndarray:
    """How many characters of a text fall into each of CLASSES."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.bincount(_CLASS_OF_POINT[np.minimum(points, 0x3000)], minlength=len(CLASSES))


def repeated_window_words(parts: list[bytes], size: int = 5) -> int:
    """The number of words that lie in a window of ``size`` words found twice or more in the text."""
    windows = list(zip(*(parts[i:] for i in range(size))))
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    covered = np.zeros(len(parts), bool)
    for i, w in enumerate(windows):
        if times[w] > 1:
            covered[i:i + size] = True
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """The number of lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.encode("utf-8").split()]
    return len(lines) - len(set(lines))


def js_distance(p: np.ndarray, q: np.ndarray) -> float:
    """The Jensen-Shannon distance of two histograms, from 0 (alike) to 1 (nothing in common)."""
    p, q = p / p.sum(), q / q.sum()
    m = (p + q) / 2
    divergence = sum((x[x > 0] * np.log2(x[x > 0] / m[x > 0])).sum() for x in (p, q)) / 2
    return float(np.sqrt(max(divergence, 0.0)))


def _counts(batches: Iterator[pa.RecordBatch], most: int = 300_000) -> Iterator[pa.RecordBatch]:
    """Sums of characters by class, of words, and of each word, per language; sent on when they grow large."""
    sums = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, is_word), items in sums.items():
            for batch in pa.table({"item": pa.array(items.keys(), pa.string()), "n": pa.array(items.values(), pa.int64())}
                                  ).to_batches(50_000):
                size = len(batch)
                yield pa.record_batch([pa.array([lang] * size, pa.string()), pa.array([is_word] * size), *batch.columns],
                                      ["lang", "is_word", "item", "n"])
        sums.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), text_values(batch["text"]), strict=True):
            if text:
                parts = text.lower().encode("utf-8").split()
                sums[lang, False].update(dict(zip(CLASSES, character_classes(text).tolist(), strict=True)), words=len(parts))
                sums[lang, True].update(map(bytes.decode, parts))
        if sum(map(len, sums.values())) > most:
            yield from rows()
    yield from rows()


def language_references(docs: DataFrame, common_words: int = COMMON_WORDS) -> DataFrame:
    """``(lang, reference)``: per language its character-class counts, its common words, and their counts (all others last).

    All words of all documents count; NULL is a language of its own, under the empty name.
    """
    counts = (
        docs.select(F.coalesce("lang", F.lit("")).alias("lang"), "text")
        .mapInArrow(_counts, "lang string, is_word boolean, item string, n long")
        .groupBy("lang", "is_word", "item").agg(F.sum("n").alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "is_word").orderBy(F.desc("n"), "item"))
    by_lang = (
        counts.withColumn("rank", rank).where(F.col("rank") <= max(common_words, len(CLASSES) + 1))
        .groupBy("lang").agg(
            F.map_from_entries(F.collect_list(F.when(~F.col("is_word"), F.struct("item", "n")))).alias("sums"),
            F.sort_array(F.collect_list(F.when(F.col("is_word"), F.struct("rank", "item", "n")))).alias("words"))
    )
    others = F.col("sums")["words"] - F.aggregate("words.n", F.lit(0).cast("long"), lambda a, n: a + n)
    return by_lang.select("lang", F.struct(
        F.array(*[F.col("sums")[c] for c in CLASSES]).alias("classes"), F.col("words.item").alias("words"),
        F.concat("words.n", F.array(others)).alias("times")).alias("reference"))


def judge(docs: DataFrame, max_character_distance: float = MAX_CHARACTER_DISTANCE,
          max_word_distance: float = MAX_WORD_DISTANCE) -> DataFrame:
    """One row per row of ``docs``: counts, distances from the document's language, and whether it is kept.

    - word_chars: characters inside words; n_symbols: characters of SYMBOLS.
    - n_dup_lines: lines with a word that equal an earlier line of the text.
    - n_repeat_words: words in five-word windows that the text holds twice or more.
    - base_failed: fewer than ten words, or over a fifth of them repeated in such windows.
    - character_distance, word_distance: Jensen-Shannon distances of the character classes and of the
      common words. NULL for texts too short to tell (MIN_CHARACTERS, MIN_WORDS); a NULL
      distance rejects nothing.

    NULL, empty and blank texts have no words and fail the base rules. Repeated rows are judged alike.
    An empty table gives no rows.
    """
    references = language_references(docs).checkpoint()
    if references.count() <= MAX_BROADCAST_LANGUAGES:
        references = F.broadcast(references)
    known = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang")).join(references, "lang", "left")
    fields = pa.schema([(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
                       + [("character_distance", pa.float64()), ("word_distance", pa.float64())])

    def measure(text: str, reference: tuple | None) -> tuple:
        parts, classes = text.encode("utf-8").split(), character_classes(text)
        apart, words_apart = None, None
        if reference:
            if len(text) >= MIN_CHARACTERS:
                apart = js_distance(classes, reference[0])
            if len(parts) >= MIN_WORDS:
                place, other = reference[1], len(reference[1])
                own = np.bincount([place.get(w, other) for w in text.lower().encode("utf-8").split()], minlength=other + 1)
                words_apart = js_distance(own, reference[2])
        return (len(parts), len(text) - int(classes[0]), int(classes[CLASSES.index("symbol")]), repeated_lines(text),
                repeated_window_words(parts), apart, words_apart)

    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                 "character_distance double, word_distance double")
    def measured(texts: pa.Array, langs: pa.Array, given: pa.Array) -> pa.Array:
        found, rows = {}, []
        for i, (text, lang) in enumerate(zip(text_values(texts), langs.to_pylist(), strict=True)):
            if lang not in found:
                r = given[i].as_py()
                found[lang] = r and (np.array(r["classes"]), {w.encode("utf-8"): k for k, w in enumerate(r["words"])}, np.array(r["times"]))
            rows.append(measure(text or "", found[lang]))
        columns = list(zip(*rows, strict=True)) or [[]] * len(fields)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], fields=list(fields))

    return (
        known.select("doc_id", measured("text", "lang", "reference").alias("m")).select("doc_id", "m.*")
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed")
                    & (F.coalesce("character_distance", F.lit(0.0)) <= max_character_distance)
                    & (F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance))
    )
