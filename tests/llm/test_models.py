"""Quality counts, the URL model and learned exception phrases against plain Python, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from starwell.llm import quality, toxicity, urls


def _expected_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = text.split("\n")
    repeats = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeats, len(covered)


def test_quality_counts_equal_plain_python(spark):
    luck = random.Random(3)
    texts = ["".join(luck.choices(["a ", "b ", "é ", "# ", "\n", "\t", "𝄞 ", "\r\n", "<|>", "a b a b a b "], k=luck.randrange(60))) for _ in range(200)]
    texts += [None, "", "\n\n", texts[0]]
    judged = quality.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'en' as lang")).collect()
    assert len(judged) == len(texts)
    for r in judged:
        counts = _expected_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts, repr(texts[r.doc_id])
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0]) and not (r.base_failed and r.kept)


def test_url_scores_equal_plain_python(spark):
    luck = random.Random(4)
    known = [("http://" + "".join(luck.choices("abc/.é" if i % 2 else "bcd-7", k=luck.randrange(1, 12))), bool(i % 2)) for i in range(60)]

    def grams(url):
        codes = [urls.CODES - 1] * 2 + [urls.ALPHABET.index(c) if c in urls.ALPHABET else urls.CODES - 2 for c in url.lower()]
        return list(zip(codes, codes[1:], codes[2:]))

    def model(accepted):
        seen = [g for url, yes in known if yes == accepted for g in grams(url)]
        full, pairs, thirds = Counter(seen), Counter(g[1:] for g in seen), Counter(g[2] for g in seen)
        before, middle = Counter(g[:2] for g in seen), Counter(g[1] for g in seen)

        def likelihood(g):
            none = (thirds[g[2]] + 1) / (len(seen) + urls.CODES)
            one = (pairs[g[1:]] + urls.PRIOR * none) / (middle[g[1]] + urls.PRIOR)
            return (full[g] + urls.PRIOR * one) / (before[g[:2]] + urls.PRIOR)
        return likelihood

    yes, no = model(True), model(False)
    asked = ["http://abc", "x", "HTTP://7-7", "ééé", known[0][0]]
    ratios = urls.log_ratios(spark.createDataFrame(known, "url string, accepted boolean"))
    found = {r.url: r.score for r in urls.url_scores(spark.createDataFrame([(u,) for u in asked], "url string"), ratios).collect()}
    assert found == {u: pytest.approx(sum(math.log(yes(g) / no(g)) for g in grams(u)) / len(grams(u))) for u in asked}


def test_harmless_phrases_become_exceptions(spark):
    # Insults and place names made up for the test.
    filler = lambda i: " ".join(random.Random(i).choices([f"w{n}" for n in range(300)], k=30))
    toxic = [(f"{filler(i)} you grobnik {filler(-i)}", 1) for i in range(60)]
    clean = [(f"{filler(i)} near Grobnik Street {filler(-i)}" if i % 40 == 0 else filler(i), 0) for i in range(100, 1100)]
    lexicon = toxicity.learn(spark.createDataFrame([*toxic, *clean, (None, 0), ("", 1)], "text string, toxic int"))
    assert {"near grobnik", "grobnik street"} <= set(lexicon.exceptions) and "you grobnik" not in lexicon.exceptions
    texts = ["a walk down GROBNIK street", "what a grobnik", "grobnik street is full of grobnik", "", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.predicted for r in toxicity.score_documents(frame, lexicon).orderBy("doc_id").collect()] == [0, 1, 1, 0, 0]
