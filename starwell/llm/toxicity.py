"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first, so that disguised spellings match: case, look-alike letters of other scripts
and digits or signs that stand for letters. Lexicon entries are beginnings of words. Aho-Corasick finds
all of them in one pass; the weights found are added up and set against the length of the text.
Exception phrases cancel the entries inside them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwell.llm.common import text_values

# Cyrillic and Greek letters and the Latin letters they look like.
LOOK_ALIKES = dict(zip("асеіјорѕухһԁԛԝαεικνορτυχ", "aceijopsyxhdqwaeiknoptux", strict=True))
# Digits and signs that are used in place of letters.
SUBSTITUTES = dict(zip("013457@$", "oieastas", strict=True))
MIN_PREFIX, MAX_PREFIX = 3, 10
MAX_FIT_ROWS = 20_000
MIN_TOXIC_DOCS = 5
MIN_LOG_ODDS = 2.5


def _folding() -> dict[int, str]:
    table = {p: " " for p in range(0x3000) if not chr(p).isalnum()}
    table |= {0xFF01 + i: chr(0x21 + i).lower() for i in range(94)}  # full-width forms
    return table | {ord(a): b for a, b in (LOOK_ALIKES | SUBSTITUTES).items()}


_FOLDING = _folding()


def fold(text: str | None) -> str:
    """A text in lower case with look-alikes and substitutes undone, and one space for any other sign."""
    return f" {(text or '').lower().translate(_FOLDING)} "


@dataclass(frozen=True)
class Lexicon:
    """Word beginnings with their weights, exception phrases, and the density that counts as toxic.

    ``density`` is the sum of weights per word, with the number of words raised to ``length_power``.
    """

    weights: dict[str, float]
    density: float = 1.0
    length_power: float = 1.0
    exceptions: tuple[str, ...] = ()

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(" " + entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)) - 1, None))
        if not len(found):
            return None
        found.make_automaton()
        return found


def weigh(text: str | None, automaton: ahocorasick.Automaton | None) -> tuple[float, int]:
    """The weights found in a text, outside exception phrases, and its number of words."""
    folded = fold(text)
    free_from, hits = 0, []
    for end, (length, weight) in automaton.iter(folded) if automaton else ():
        if weight is None:
            while hits and hits[-1][0] >= end - length:
                hits.pop()
            free_from = end
        elif end - length >= free_from:
            hits.append((end - length, weight))
    best = {}
    for start, weight in hits:  # of several entries that begin one word, the strongest counts
        best[start] = max(weight, best.get(start, 0.0))
    return sum(best.values()), len(folded.split())


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for toxic, text in zip(batch["toxic"].to_pylist(), text_values(batch["text"]), strict=True):
            found = {w[:n] for w in set(fold(text).split()) for n in range(MIN_PREFIX, min(len(w), MAX_PREFIX) + 1)}
            yield pa.record_batch([pa.array(found, pa.string()), pa.array([toxic] * len(found), pa.int64())], ["entry", "toxic"])


def _log_odds(n_toxic: int, n_clean: int) -> Column:
    """How much likelier toxic documents are to have an entry than others, given how many of each kind there are."""
    return F.log((F.col("n_toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("n_clean") + 0.5) / (n_clean + 1))


def phrases_around(text: str | None, automaton: ahocorasick.Automaton) -> set[str]:
    """The pairs of neighbouring words of a folded text in which a word begins with a lexicon entry."""
    folded, found = fold(text), set()
    for end, (length, _) in automaton.iter(folded):
        start, stop = end - length, folded.find(" ", end)
        found.add(folded[folded.rfind(" ", 0, start) + 1:stop])
        found.add(folded[start + 1:folded.find(" ", stop + 1)])
    return {p for p in found if 0 < p.find(" ") < len(p) - 1}


def _harmless_phrases(sample: DataFrame, weights: dict[str, float], n_toxic: int, n_clean: int) -> tuple[str, ...]:
    """Phrases with a lexicon entry that clean documents are likelier to have than toxic ones."""

    if not weights:
        return ()

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Lexicon(weights).automaton()
        for batch in batches:
            for toxic, text in zip(batch["toxic"].to_pylist(), text_values(batch["text"]), strict=True):
                found = phrases_around(text, automaton)
                yield pa.record_batch([pa.array(found, pa.string()), pa.array([toxic] * len(found), pa.int64())], ["phrase", "toxic"])

    counts = sample.mapInArrow(phrases, "phrase string, toxic long").groupBy("phrase").agg(
        F.sum("toxic").alias("n_toxic"), F.sum(1 - F.col("toxic")).alias("n_clean"))
    return tuple(sorted(r["phrase"] for r in counts.where(_log_odds(n_toxic, n_clean) < 0).collect()))


def _choose(odds: dict[str, float]) -> dict[str, float]:
    """The strongest entries, and of equally strong ones the longest, none being the beginning of another."""
    chosen, begun = {}, set()
    for entry in sorted(odds, key=lambda e: (-odds[e], -len(e), e)):
        beginnings = {entry[:n] for n in range(1, len(entry) + 1)}
        if entry not in begun and not beginnings & chosen.keys():
            chosen[entry] = odds[entry]
            begun |= beginnings
    return chosen


def learn(labelled: DataFrame, exceptions: tuple[str, ...] = ()) -> Lexicon:
    """A lexicon from the columns text and toxic (0 or 1) of labelled rows.

    An entry's weight is its log-odds: how much likelier toxic documents are to have it than others. Pairs of words
    that hold an entry, but are likelier in clean documents, become exceptions beside the given ones.
    Rows without a label are left out. Without toxic rows, or without others, the lexicon is empty. The
    weights and lengths of all rows are collected to set the density, so pass a bounded number of rows.
    """
    sample = labelled.where("toxic is not null").select("text", F.col("toxic").cast("long").alias("toxic")).checkpoint()
    n_toxic, n_clean = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    if not n_toxic or not n_clean:
        return Lexicon({}, exceptions=exceptions)
    counts = (
        sample.mapInArrow(_beginnings, "entry string, toxic long").groupBy("entry")
        .agg(F.sum("toxic").alias("n_toxic"), F.sum(1 - F.col("toxic")).alias("n_clean"))
        .where(F.col("n_toxic") >= MIN_TOXIC_DOCS)
        .withColumn("odds", _log_odds(n_toxic, n_clean))
        .where(F.col("odds") >= MIN_LOG_ODDS)
    )
    weights = _choose({r["entry"]: r["odds"] for r in counts.collect()})
    learned = _harmless_phrases(sample, weights, n_toxic, n_clean)
    return _calibrated(sample, Lexicon(weights, exceptions=tuple(dict.fromkeys((*exceptions, *learned)))))


def _calibrated(sample: DataFrame, lexicon: Lexicon) -> Lexicon:
    """The lexicon with the density and length power that tell the sample's labels apart best."""

    @F.arrow_udf("weight double, words long")
    def weighed(texts: pa.Array) -> pa.Array:
        automaton = lexicon.automaton()
        found = [weigh(t, automaton) for t in text_values(texts)]
        return pa.StructArray.from_arrays([pa.array([w for w, _ in found], pa.float64()), pa.array([n for _, n in found], pa.int64())],
                                          ["weight", "words"])

    rows = np.array([tuple(r) for r in sample.select("toxic", weighed("text").alias("w")).select("toxic", "w.*").collect()])
    best = (np.inf, 1.0, 1.0)
    for power in (1.0, 0.5, 0.0):
        density = rows[:, 1] / np.maximum(rows[:, 2], 1) ** power
        order = np.argsort(-density, kind="stable")
        toxic = rows[order, 0]
        errors = np.cumsum(1 - toxic) + toxic.sum() - np.cumsum(toxic)  # if all up to here are called toxic
        density = density[order]
        cut = np.flatnonzero((density > 0) & (density > np.append(density[1:], 0.0)))
        if len(cut):
            at = cut[np.argmin(errors[cut])]
            below = density[at + 1] if at + 1 < len(density) else 0.0
            if errors[at] < best[0]:
                best = (errors[at], float(density[at] + below) / 2, power)
    return Lexicon(lexicon.weights, best[1], best[2], lexicon.exceptions)


def score(text: Column, lexicon: Lexicon) -> Column:
    """From 0 to 1, how toxic a text looks: 0.5 at the lexicon's density. Texts without words get 0."""

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        automaton, scores = lexicon.automaton(), []
        for t in text_values(texts):
            weight, n = weigh(t, automaton)
            density = weight / max(n, 1) ** lexicon.length_power
            scores.append(density / (density + lexicon.density))
        return pa.array(scores, pa.float64())

    return toxicity(text)


def held_out() -> Column:
    """Whether a document is kept back for testing: a fifth of all, by a checksum of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def learn_from(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = (), max_fit_rows: int = MAX_FIT_ROWS) -> Lexicon:
    """A lexicon from the documents that ``labels`` marks, without the held-out ones.

    About ``max_fit_rows`` labels are used at most, chosen by a hash of doc_id. That bound is what makes
    it safe to broadcast them.
    """
    known = labels.where(~held_out()).where("toxic is not null").select("doc_id", "toxic")
    share = min(1.0, max_fit_rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    return learn(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), exceptions)


def score_documents(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` per row of ``docs``; ``predicted`` is 1 from a score of 0.5 on.

    Only the text is scored. NULL, empty and blank texts score 0. Repeated rows score alike. An empty
    table gives no rows.
    """
    scored = docs.select("doc_id", held_out().alias("held_out"), score(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text scores below 0.5."""
    return docs.where(score(docs["text"], lexicon) < 0.5)
