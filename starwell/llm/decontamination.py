"""Finding benchmark questions in training documents, also with other names, numbers and units.

Questions and documents are turned into templates: every number, name and unit becomes a placeholder of
its type. Windows of template words are joined by hash. Where they line up, the changed values must be
consistent: one value of the question becomes one value of the document throughout, with few exceptions.

At least half of a question's windows must be found, since stock phrases are in many texts. So of any selection of more
than half of them one is found, and the rarest of them lead to the documents. Only there are all windows looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwell.llm.common import row_key, words

WINDOW_WORDS = 8
MIN_LITERAL_WORDS = 5
MIN_PERCENT = 50  # of an item's windows
MAX_BROADCAST_WINDOWS = 1_000_000
NAME, NUMBER, UNIT = "<name>", "<number>", "<unit>"
# Units of length, weight, volume, time, speed, temperature, energy and money.
UNITS = (
    "mm", "cm", "km", "inch", "inches", "feet", "yards", "mile", "miles", "meter", "meters", "metres",
    "mg", "kg", "gram", "grams", "kilograms", "pounds", "ounces", "tons", "ml", "liter", "liters", "litres", "gallons",
    "seconds", "minutes", "hours", "days", "weeks", "months", "years", "kmh", "mph", "celsius", "fahrenheit",
    "joules", "watts", "kwh", "percent", "cents", "dollars", "euros", "usd", "eur",
)
_MARK = "\u0001"
# How a window is read: with ordinary words at the beginning of sentences, with names there, or as it is written.
TEMPLATE, NAMES_FIRST, WRITTEN = 0, 1, 2


def slots(text: Column) -> Column:
    """The words of a text without punctuation; certain names carry a leading mark.

    These are the capitalised words in the middle of a sentence: a letter, digit, comma or semicolon and
    one white-space character come before them.
    """
    marked = F.regexp_replace(text, r"\p{Lu}(?<=[\p{L}\p{N},;]\s.)\p{Ll}+", _MARK + "$0")
    return words(F.regexp_replace(marked, r"[^\p{L}\p{M}\p{N}\x20\x09-\x0D" + _MARK + "]+", ""))


def placeholder(word: Column) -> Column:
    """What stands for a word of ``slots`` in the template; ordinary words stand for themselves in lower case."""
    return (
        F.when(word.startswith(_MARK), NAME)
        .when(F.substring(word, 1, 1).between("0", "9"), NUMBER)
        .when(F.lower(word).isin(*UNITS), UNIT)
        .otherwise(F.lower(word))
    )


def _may_be_name(word: Column) -> Column:
    """Whether a word is capitalised. At the beginning of a sentence, names and ordinary words both are."""
    return word.startswith(_MARK) | word.rlike(r"^\p{Lu}\p{Ll}")


def _plain(word: Column) -> Column:
    return F.lower(F.translate(word, _MARK, ""))


def _windows(hashes: Column, size: int, reading: int) -> Column:
    starts = F.when(F.size(hashes) >= size, F.sequence(F.lit(1), F.size(hashes) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.lit(reading), F.slice(hashes, i, size)))


def template_windows(rows: DataFrame, key: str, size: int, lengths: list[int] | None = None) -> DataFrame:
    """``(key, reading, place, window)``: the hash of every template window of the column ``slots``.

    Every window is read twice, as TEMPLATE and as NAMES_FIRST. For each of ``lengths``, the windows of
    that many words as they are WRITTEN come as well.
    """
    hashed = rows.select(key, "slots", F.transform("slots", lambda w: F.xxhash64(placeholder(w))).alias("hashes"))
    hashed = hashed.select(
        key, "hashes", F.zip_with("slots", "hashes", lambda w, h: F.when(_may_be_name(w), F.xxhash64(F.lit(NAME))).otherwise(h)).alias("names_first"),
        F.transform("slots", lambda w: F.xxhash64(_plain(w))).alias("written"))
    kinds = F.array(_windows(F.col("hashes"), size, TEMPLATE), _windows(F.col("names_first"), size, NAMES_FIRST),
                    *[_windows(F.col("written"), n, WRITTEN) for n in lengths or ()])
    return hashed.select(key, F.posexplode(kinds).alias("reading", "windows")).select(
        key, "reading", F.posexplode("windows").alias("place", "window"))


def _matching_runs(matches: DataFrame, size: int) -> DataFrame:
    """Runs of touching windows, ``first`` to ``last``, from rows (doc, item, reading, asked_windows, item_place, shift) of matching ones."""
    aligned = Window.partitionBy("doc", "item", "reading", "shift")
    ordered = aligned.orderBy("item_place")
    begins = F.coalesce(F.col("item_place") - F.lag("item_place").over(ordered) > size, F.lit(True))
    return (
        matches.distinct().withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(ordered))
        .groupBy("doc", "item", "reading", "asked_windows", "shift", "run")
        .agg(F.min("item_place").alias("first"), F.max("item_place").alias("last"), F.collect_set("item_place").alias("places"))
    )


def _is_copy(pairs: Column, size: int) -> Column:
    """Whether a run, given as pairs of a question's word ``a`` and a document's word ``d``, repeats the question.

    It does if ``size`` words in a row are unchanged, or if the changed values are: each value of the
    question then has one new value throughout. Exceptions are forgiven while more values agree than not.
    """
    is_slot = lambda p: placeholder(p["a"]).isin(NAME, NUMBER, UNIT)
    may_change = lambda p: is_slot(p) | _may_be_name(p["a"])
    same = lambda p: _plain(p["a"]) == _plain(p["d"])
    verbatim = F.array_join(F.transform(pairs, lambda p: F.when(same(p), "=").otherwise("x")), "").contains("=" * size)
    changed = F.filter(pairs, lambda p: may_change(p) & ~same(p))
    replaced = F.array_distinct(F.transform(changed, lambda p: _plain(p["a"])))
    replacements = F.array_distinct(F.transform(changed, lambda p: F.concat_ws(" ", _plain(p["a"]), _plain(p["d"]))))
    conflicts = F.size(replacements) - F.size(replaced)
    agreeing = F.size(F.filter(pairs, lambda p: is_slot(p) & same(p))) + F.size(changed) - F.size(replacements)
    return verbatim | (conflicts == 0) | (agreeing > conflicts)


def _few(rows: DataFrame, weight: Column) -> DataFrame:
    """``rows``, computed once, and broadcast in joins if the sum of their ``weight`` allows it."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if (rows.agg(F.sum(weight)).first()[0] or 0) <= MAX_BROADCAST_WINDOWS else rows


def _matches(hits: DataFrame, asked: DataFrame) -> DataFrame:
    """The places where documents and items agree, for items of which enough windows may be in a document.

    ``hits`` are the documents' windows (doc, place, window) that any item has, and ``asked`` are the items' (item,
    reading, item_place, window). A window that many documents and items share is only looked up where a rarer one
    of the same item was found, so it doesn't multiply rows.
    """
    often = hits.groupBy("window").agg(F.count("*").alias("n"))
    of_item = Window.partitionBy("item", "reading")
    ranked = asked.join(often, "window", "left").withColumns({
        "rank": F.row_number().over(of_item.orderBy(F.coalesce("n", F.lit(0)), "item_place")), "asked_windows": F.count("*").over(of_item)})
    enough = F.ceil(F.col("asked_windows") * MIN_PERCENT / F.lit(100))
    rare = ranked.where(F.col("rank") <= F.col("asked_windows") - enough + 1).select("item", "reading", "window")
    candidates = hits.select("doc", "window").join(rare, "window").select("doc", "item", "reading").distinct()
    return candidates.join(ranked.select("item", "reading", "asked_windows", "item_place", "window"), ["item", "reading"]).join(
        hits, ["doc", "window"]).select("doc", "item", "reading", "asked_windows", "item_place", (F.col("place") - F.col("item_place")).alias("shift"))


def _lone_words(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc, item_id, n_windows)`` for items of one word, which count where that word is a whole sentence."""
    single = items.where(F.size("slots") == 1).select("item_id", _plain(F.col("slots")[0]).alias("word"))
    if single.isEmpty():
        return single.select(F.lit(0).cast("long").alias("doc"), "item_id", F.lit(1).cast("long").alias("n_windows"))
    sentences = F.transform(F.split("text", r"[.!?\n]+"), lambda s: F.lower(F.regexp_replace(s, r"[^\p{L}\p{M}\p{N}\x20\x09-\x0D]+", "")))
    alone = docs.select(row_key().alias("doc"), F.explode(F.array_distinct(F.transform(sentences, lambda s: F.btrim(s, F.lit(" \t\f\v\r"))))).alias("word"))
    return alone.join(single, "word").select("doc", "item_id", F.lit(1).cast("long").alias("n_windows"))


def contaminations(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``(doc, item_id, n_windows)``: per row key of ``docs``, the benchmark items that it contains.

    Windows with fewer than MIN_LITERAL_WORDS ordinary words say too little and are left out. At least MIN_PERCENT percent
    of the others must be found. Items without any other window, such as short ones, are found where all their words stand
    unchanged, and an item of one word only where it is a whole sentence.
    """
    items = benchmark.select("item_id", slots(F.col("text")).alias("slots")).where(F.size("slots") > 0).distinct()
    items = items.withColumn("item", F.xxhash64("item_id", "slots"))
    literal = lambda w: ~placeholder(w).isin(NAME, NUMBER, UNIT) & ((F.col("reading") == TEMPLATE) | ~_may_be_name(w))
    enough = F.size(F.filter(F.slice("slots", F.col("place") + 1, size), literal)) >= MIN_LITERAL_WORDS
    asked = (
        template_windows(items, "item", size).join(items, "item").where(enough)
        .select("item", "reading", F.col("place").alias("item_place"), "window").checkpoint()
    )
    # Whole items are looked up by their first words, a window at most, and then compared to their end.
    start = F.slice("slots", 1, size)
    whole = items.where(F.size("slots") > 1).join(asked, "item", "left_anti").select(
        "item", F.lit(WRITTEN).alias("reading"), F.lit(0).alias("item_place"),
        F.xxhash64(F.lit(WRITTEN), F.transform(start, lambda w: F.xxhash64(_plain(w)))).alias("window"), F.size(start).alias("length")).checkpoint()
    lengths = sorted(r["length"] for r in whole.select("length").distinct().collect())
    asked = asked.unionByName(whole.drop("length"))
    texts = docs.select(row_key().alias("doc"), slots(F.col("text")).alias("slots"))
    hits = template_windows(texts, "doc", size, lengths).drop("reading").join(_few(asked.select("window").distinct(), F.lit(1)), "window").checkpoint()
    runs = _matching_runs(_matches(hits, asked), size).join(items.select("item", "item_id", F.col("slots").alias("asked")), "item")
    length = F.when(F.col("reading") == WRITTEN, F.size("asked")).otherwise(F.col("last") - F.col("first") + size)
    runs = _few(runs.select("doc", "item", "item_id", "reading", "asked_windows", "places", (F.col("first") + F.col("shift")).alias("place"),
                            F.slice("asked", F.col("first") + 1, length).alias("asked")), F.size("asked"))
    said = F.slice("slots", F.col("place") + 1, F.size("asked"))
    pairs = F.zip_with("asked", said, lambda a, d: F.struct(a.alias("a"), d.alias("d")))
    copies = texts.join(runs, "doc").select("doc", "item", "item_id", "reading", "asked_windows", "places", pairs.alias("pairs"))
    unchanged = F.forall("pairs", lambda p: _plain(p["a"]).eqNullSafe(_plain(p["d"])))
    copies = copies.where(F.when(F.col("reading") == WRITTEN, unchanged).otherwise(_is_copy(F.col("pairs"), size)))
    found = copies.select("doc", "item", "item_id", "reading", "asked_windows", F.explode("places").alias("place")).groupBy(
        "doc", "item", "item_id", "reading", "asked_windows").agg(F.count_distinct("place").alias("n_windows"))
    found = found.where(F.col("n_windows") * 100 >= F.col("asked_windows") * MIN_PERCENT).select("doc", "item_id", "n_windows")
    return found.unionByName(_lone_words(docs, items)).groupBy("doc", "item_id").agg(F.max("n_windows").alias("n_windows"))


def contamination_report(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs``: doc_id, whether it is contaminated, the item_ids found, and the windows they share.

    NULL and empty texts are clean. Repeated rows and repeated items change nothing. An empty
    benchmark leaves all documents clean, and an empty table gives no rows.
    """
    found = contaminations(docs, benchmark, size).groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.sum("n_windows").alias("n_windows"))
    return docs.select("doc_id", row_key().alias("doc")).join(found, "doc", "left").select(
        "doc_id", F.col("n_windows").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"), F.coalesce("n_windows", F.lit(0)).alias("n_windows"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that contain no benchmark item."""
    found = contaminations(docs, benchmark, size).select(F.col("doc").alias("contaminated_doc")).distinct()
    return docs.join(found, row_key() == found["contaminated_doc"], "left_anti")
