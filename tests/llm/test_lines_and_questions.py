"""Spread lines against plain Python, and questions that share stock phrases with other texts. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from starwell.llm import decontamination, lines


def test_line_report_equals_plain_python(spark):
    draw = random.Random(9)
    pool = ["", " ", "terms apply", " terms apply\r", "sign up", "rare", *map(str, range(30))]
    rows = [(i, "\n".join(draw.choices(pool, k=draw.randrange(1, 7))), draw.choice([None, *"abcdef"])) for i in range(120)]
    rows += [(200, None, "a"), (201, "", "b"), (202, "sign up", "c"), (203, "sign up", "c"), rows[5]]
    sites, keeper = defaultdict(set), {}
    for i, text, site in rows:
        for line in (text or "").split("\n"):
            key = line.strip(" \t\n\v\f\r")
            sites[key] |= {site} - {None}
            keeper[key] = min(keeper.get(key, i), i)
    expected = Counter()
    for i, text, _ in rows:
        parts = [] if text is None else text.split("\n")
        cut = lambda p: (k := p.strip(" \t\n\v\f\r")) != "" and len(sites[k]) >= 4 and keeper[k] != i
        left = [p for p in parts if not cut(p)]
        expected[i, len(parts), len(parts) - len(left), None if text is None else "\n".join(left)] += 1
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    found = Counter(map(tuple, lines.line_report(frame, min_sites=4).collect()))
    assert found == expected and any(n for _, _, n, _ in expected)


def _found(spark, items, texts):
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r.item_ids for r in decontamination.contamination_report(docs, items).where("contaminated").collect()}


def test_stock_phrases_and_single_words_mark_no_other_text(spark):
    items = ["Which of the following statements about the French revolution is", "Why?"]
    texts = ["Which of the following statements about the German weather do you like", "they ask why it rains", "It rains. Why? Nobody knows.",
             "Say: which of the following statements about the French revolution is true", None, ""]
    assert _found(spark, items, texts) == {2: [1], 3: [0]}


def test_a_phrase_that_all_share_multiplies_no_rows(spark):
    stock = "please read the text below with care and then answer this question in one short sentence"
    items = [f"{stock} {' '.join(f'w{i}x{k}' for k in range(20))}" for i in range(30)]
    texts = [f"{stock} " + " ".join(f"v{i}y{k}" for k in range(20)) for i in range(40)] + [items[7]]
    assert _found(spark, items, texts) == {40: [7]}
