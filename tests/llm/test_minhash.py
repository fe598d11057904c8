"""Groups of documents with similar shingle sets against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starwell.llm import minhash


def _sets(rows, size):
    out = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        n = min(size, len(words))
        out.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
    return out


def _expected(rows, size):
    """Each row's set size and the smallest id that it reaches, by comparing all pairs."""
    sets, root = _sets(rows, size), list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[top(i)] = min(least.get(top(i), doc_id), doc_id)
    return sorted((d, len(s), least[top(i)]) for i, ((d, _), s) in enumerate(zip(rows, sets, strict=True)))


def _documents():
    """Families of texts whose members differ in ever more words, so that some link only through others."""
    draw, texts = random.Random(11), [None, "", " \n", "one", "ONE", "one two", "two one", "é é é é", "a b c d e f g h i j k l", "A b c d e f g h i j k x"]
    for family in range(12):
        words = [f"w{draw.randrange(5_000)}" for _ in range(draw.choice([12, 40, 200]))]
        for _ in range(25):
            texts.append(" ".join(words))
            for _ in range(max(1, len(words) // 40)):
                words[draw.randrange(len(words))] = f"n{draw.randrange(10**6)}"
        texts.append(" ".join(words[: len(words) // 2]) + f" tail{family}" * 30)
    order = list(range(len(texts)))
    draw.shuffle(order)
    return [(7 * n, texts[i]) for n, i in enumerate(order)]


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_a_comparison_of_all_pairs(spark, size):
    rows = _documents()
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, band string, node int").repartition(5)
    found = minhash.near_duplicates(docs, shingle_words=size).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == _expected(rows, size)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_sketches_agree_as_often_as_sets_are_similar():
    for n, common in ((3, 2), (50, 40), (2_000, 1_000)):
        draw, agree = np.random.default_rng(n), []
        for _ in range(40):
            a = draw.integers(0, 2**63, n, np.int64).astype(np.uint64)
            b = np.concatenate([a[:common], draw.integers(0, 2**63, n - common, np.int64).astype(np.uint64)])
            agree.append((minhash.sketch(np.unique(a)) == minhash.sketch(np.unique(b))).mean())
        assert abs(np.mean(agree) - common / (2 * n - common)) < 0.04


def test_long_texts_are_split_in_pieces(monkeypatch):
    text = " ".join(f"Word{i % 97}" for i in range(2_000))
    whole = minhash.shingle_set(text, 3)
    monkeypatch.setattr(minhash, "_STEP", 64)
    assert np.array_equal(minhash.shingle_set(text, 3), whole) and len(whole) == 97


def test_repeated_ids_nulls_and_no_documents(spark):
    rows = [(None, "a b c d"), (3, "a b c d"), (3, "x y z"), (3, "x y z"), (5, None), (None, None)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect()
    assert sorted(map(repr, (tuple(r) for r in found))) == sorted(map(repr, [
        (None, 3, 3, False), (3, 3, 3, True), (3, 2, 3, True), (3, 2, 3, True), (5, 0, 5, True), (None, 0, None, True)]))
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_only_similar_sets_of_a_band_are_paired(spark, monkeypatch):
    similar, asked = minhash._similar, []

    def noted(pairs, *args):
        asked.append(pairs.count())
        return similar(pairs, *args)

    monkeypatch.setattr(minhash, "_similar", noted)
    # Each text replaces 11 words of 300 by its own, which leaves any two 0.74 similar. The last two are 0.98 similar.
    texts = [" ".join(f"own{i}x{j}" if j % 27 == 2 * i and j < 297 else f"w{j}" for j in range(300)) for i in range(13)]
    texts.append(texts[-1] + " more words here")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in minhash.near_duplicates(docs, 2, 80).collect()}
    assert found == {i: min(i, 12) for i in range(14)}
    assert asked[1] <= 1
