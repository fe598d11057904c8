"""The corpus operators against plain Python, on small made-up rows with NULLs, blanks, repeats and clashing columns."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from starwell.llm import decontamination, fixity, lines, mixing, pseudonyms, quality, simhash, substrings, toxicity, urls
from starwell.llm.common import repeated

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = ("key", "fp", "line", "cut_lines", "size", "row", "doc", "slots", "score", "hash", "root", "component_id", "stays")


def _text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(400)], k=n))


def _rows() -> list[tuple]:
    base = [_text(s, 60) for s in range(12)]
    texts = [*base, base[0], base[0] + " more", base[1].upper(), None, "", " \t\n ", "one", "one two", "é " * 50,
             _text(99, 30_000), "same line\n" + base[2], "same line\n" + base[3], base[4] + " " + base[5]]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 13}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[12], (None, base[6], "en", "s1", 1), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    frame = spark.createDataFrame(_rows(), DOCS)
    return frame.select("*", *[F.lit("x").alias(c) for c in CLASHING]).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def _split(text):
    return (text or "").encode().split()


def _bag(frame):
    return Counter(tuple(r) for r in frame.collect())


def test_repeated_keys_are_found_across_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        rows = [(k, i) for i, k in enumerate([1, 2, 2, 3, 4, 4, 4, 4, 4, 5])]
        found = _bag(repeated(spark.createDataFrame(rows, "k long, i int")))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == Counter(r for r in rows if r[0] in (2, 4))


def _fingerprint(text):
    parts = [w.decode() for w in (text or "").encode().lower().split()]
    hashes = [xxhash.xxh64_intdigest(" ".join(parts[i:i + 3]), 42) for i in range(max(1, len(parts) - 2))] if parts else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, no_docs):
    rows = [(r[0], _fingerprint(r[1])) for r in _rows()]
    group = list(range(len(rows)))
    for _ in rows:
        for i, (_, a) in enumerate(rows):
            group[i] = min(group[j] for j, (_, b) in enumerate(rows) if (a ^ b).bit_count() <= 3)
    named = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    assert _bag(simhash.near_duplicates(docs)) == Counter((d, f"{f:016x}", named[g]) for (d, f), g in zip(rows, group, strict=True))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.near_duplicates(no_docs).count() == 0


def test_every_group_keeps_a_document_whatever_its_id(spark):
    rows = [(i, _text(s, 60), "en", "s", 1) for i, s in [(None, 1), (None, 2), (None, 2), (7, 3), (7, 4), (8, 4), (8, 4), (5, 5)]]
    assert _bag(simhash.drop_near_duplicates(spark.createDataFrame(rows, DOCS))) == Counter(rows[i] for i in (0, 1, 3, 4, 7))


def test_every_link_up_to_three_bits_is_followed(spark):
    rng, fps = random.Random(5), set()
    for _ in range(12):
        member = [rng.getrandbits(64)]
        for _ in range(20):
            low = 16 * rng.randrange(4)
            bits = rng.sample(range(low, low + 16) if rng.random() < 0.5 else range(64), rng.randint(1, 5))
            member.append(rng.choice(member) ^ sum(1 << b for b in bits))
        fps.update(member)
    fps, root = sorted(fps), {}
    for f in fps:
        near = {root[g] for g in root if (f ^ g).bit_count() <= 3}
        root = {g: f if r in near else r for g, r in root.items()} | {f: f}
    signed = lambda x: x - 2**64 if x >> 63 else x
    links = simhash.fingerprint_links(spark.createDataFrame([(signed(f),) for f in fps], "fp long"))
    found = {r.node: r.root for r in simhash.connected_components(links).collect()}
    groups = lambda of: sorted(sorted(g) for g in of.values())
    expected, got = defaultdict(list), defaultdict(list)
    for f in fps:
        expected[root[f]].append(f)
        got[found.get(signed(f), signed(f))].append(f)
    assert groups(got) == groups(expected)


def test_repeated_passages(docs, no_docs):
    rows, size = _rows(), 7
    times = Counter(tuple(w[i:i + size]) for w in (_split(r[1]) for r in rows) for i in range(len(w) - size + 1))
    expected = Counter()
    for doc_id, text, *_ in rows:
        w = _split(text)
        gone = {i + k for i in range(len(w) - size + 1) if times[tuple(w[i:i + size])] > 1 for k in range(size)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        expected[doc_id, len(w), len(gone), hashlib.sha256(kept).hexdigest()] += 1
    assert _bag(substrings.remove_repeats(docs, size).drop("kept_text")) == expected
    assert substrings.remove_repeats(no_docs).count() == 0


def test_quality_counts(spark, docs, no_docs):
    text = "a b c d e\na b c d e\n\n \nx # $y\nx # $y"
    row = quality.judge(spark.createDataFrame([(1, text, "en", "s", 1)], DOCS)).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (16, 18, 4, 2, 10)
    assert row.base_failed and not row.kept
    judged = quality.judge(docs)
    assert judged.count() == len(_rows()) and judged.where("n_words < 10 and kept").count() == 0
    assert quality.judge(no_docs).count() == 0
    assert quality.js_distance(*[quality.np.array(x) for x in ([1, 0], [0, 1])]) == 1


def test_unusual_text_is_rejected(spark):
    rows = [(i, _text(i, 300), "en", "s", 1) for i in range(40)] + [(40, _text(40, 300).upper().replace(" ", "!! "), "en", "s", 1)]
    kept = {r.doc_id for r in quality.judge(spark.createDataFrame(rows, DOCS)).where("kept").collect()}
    assert kept == set(range(40))


def test_rare_languages_are_judged_too(spark):
    rows = [(i, _text(i, 300), "xx", "s", 1) for i in range(20)] + [(20, _text(20, 300).upper().replace(" ", "!! "), "xx", "s", 1)]
    rows += [(100 + i, _text(i, 200_000), "en", "s", 1) for i in range(40)]
    judged = quality.judge(spark.createDataFrame(rows, DOCS)).where("doc_id < 100").collect()
    assert {r.doc_id for r in judged if r.kept} == set(range(20))


def test_toxicity(spark, docs, no_docs):
    # Insults made up for the test.
    labelled = [(_text(i, 40) + (" you grobnik" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(80)] + [(None, 0), ("", None)]
    lexicon = toxicity.learn(spark.createDataFrame(labelled, "text string, toxic int"), exceptions=("grobnik street",))
    assert any("grobnik".startswith(w) for w in lexicon.weights)
    texts = ["what a GR0BN1K", "a grоbnik", "in Grobnik Street", _text(3, 30), "", None]
    frame = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(texts)], DOCS)
    assert [r.predicted for r in toxicity.score_documents(frame, lexicon).orderBy("doc_id").collect()] == [1, 1, 0, 0, 0, 0]
    assert _bag(toxicity.drop_toxic(docs, lexicon).select("doc_id", "text")) == Counter(r[:2] for r in _rows())
    assert toxicity.learn(spark.createDataFrame([], "text string, toxic int")).weights == {}
    assert toxicity.score_documents(no_docs, lexicon).count() == 0


def test_lines_on_many_sites(spark, no_docs):
    rows = [(i, f"top {i}\n legal notice\nend {i}", "en", f"s{i % 12}", 1) for i in range(24)]
    rows += [(50 + i, "few sites", "en", f"s{i % 9}", 1) for i in range(40)] + [(200, None, "en", None, 0), (201, "", "en", "s1", 0), rows[5]]
    cut = lines.drop_spread_lines(spark.createDataFrame(rows, DOCS))
    expected = [r if not r[1] or "legal" not in r[1] or r[0] == 0 else (r[0], f"top {r[0]}\nend {r[0]}", *r[2:]) for r in rows]
    assert _bag(cut) == Counter(expected)
    assert lines.drop_spread_lines(no_docs).count() == 0


def test_white_space_around_lines_does_not_matter(spark):
    rows = [(i, f"top {i}\r\n\r\n" + ("notice\r\n" if i % 2 else "notice\n") + f"end {i}", "en", f"s{i}", 1) for i in range(12)]
    expected = [rows[0], *[(r[0], f"top {r[0]}\r\n\r\nend {r[0]}", *r[2:]) for r in rows[1:]]]
    assert _bag(lines.drop_spread_lines(spark.createDataFrame(rows, DOCS))) == Counter(expected)


def test_small_sources_get_their_share(spark):
    due = [4000.0, 3.0, 5000.0, 2.0, 900.0, 1.0, 7000.0, 4.0, 3000.0, 2.0]
    sources = spark.createDataFrame([(i, 10_000, n) for i, n in enumerate(due)], "number int, n_blocks long, slots double")
    assert {r.number: r["count"] for r in mixing.schedule(sources).groupBy("number").count().collect()} == dict(enumerate(due))


def test_mix_follows_the_targets(spark, docs, no_docs):
    sizes = {"a": 900, "b": 5000, "c": 100, "d": 2500, None: 700, "e": 0}
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight, total, target = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()), {}
    while True:
        left = total - sum(target.values())
        open_ = [s for s in order if s not in target]
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s: 2.0 * sizes[s] for s in open_ if share[s] > 2 * sizes[s]}
        target |= full or share
        if not full:
            break
    got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: round(r.target, 6) for r in got} == {s: round(t, 6) for s, t in target.items()}
    taken = mixing.words_taken(docs)
    first = _bag(taken)
    assert first == _bag(mixing.words_taken(docs)) and sum(first.values()) == len(_rows())
    assert all(t <= 2 * size for _, size, _, _, t in first)
    by_source = defaultdict(int)
    for (_, _, source_size, goal, words), n in first.items():
        by_source[source_size, goal] += n * words
    assert all(abs(words - goal) <= 0.02 * goal + 5 for (size, goal), words in by_source.items() if size > 1000)
    assert mixing.words_taken(no_docs).count() == 0


def test_benchmark_questions_with_other_values(spark, docs, no_docs):
    ask = "the farmer called {} has {} apples and sells half of them to {} before noon then {} buys more bread"
    items = spark.createDataFrame([(1, ask.format("Anna", 12, "Peter", "Anna")), (2, "too short"), (3, None)], "item_id long, text string")
    texts = [ask.format("Anna", 12, "Peter", "Anna"), "Intro, " + ask.format("Bob", 7, "Carla", "Bob") + " end.",
             ask.format("Bob", 7, "Carla", "Dora"), "the farmer has many apples", None, ""]
    found = decontamination.contamination_report(spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(texts)], DOCS), items)
    assert {r.doc_id for r in found.where("contaminated").collect()} == {0, 1}
    assert decontamination.drop_contaminated(docs, items).count() == len(_rows())
    assert decontamination.contamination_report(no_docs, items).count() == 0


def _contaminated(spark, items, texts):
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(texts)], DOCS)
    return {r.doc_id: r.item_ids for r in decontamination.contamination_report(texts, items).where("contaminated").collect()}


def test_one_odd_value_does_not_hide_a_question(spark):
    ask = "the baker sells {} loaves to every guest and then {} cakes to each child before the shop closes"
    short = "we need {} loaves and also {} cakes for lunch"
    texts = [ask.format(5, 7), short.format(5, 7), ask.format(6, 6), short.format(8, 9), "we need nothing"]
    assert _contaminated(spark, [ask.format(5, 5), short.format(5, 5)], texts) == {0: [0], 1: [1], 2: [0]}
    assert _contaminated(spark, [ask.format(5, 7)], [ask.format(6, 6)]) == {0: [0]}


def test_short_questions_are_found_whole(spark):
    items = ["What is the capital of France?", "Add 5 kg 7 kg 9 kg 11 kg and 13 kg", "?"]
    texts = ["He asked: what is the capital of France? Paris.", "What is the capital of Spain?", "Now add 5 kg, 7 kg, 9 kg, 11 kg and 13 kg.",
             "Add 5 kg 7 kg 9 kg 11 kg and 14 kg", "Add 5 kg 7 kg 9 kg 11 kg", "?"]
    assert _contaminated(spark, items, texts) == {0: [0], 2: [1]}


def test_names_may_begin_sentences(spark):
    ask = "{0} has 5 red apples. {1} has 7 green pears. {0} eats 2 apples. {1} buys 3 pears."
    texts = [ask.format("Mia", "Bob"), "Once more. " + ask.format("Eve", "Jim").replace("5", "6"), "Tom has 5 red apples."]
    assert _contaminated(spark, [ask.format("Tom", "Ann")], texts) == {0: [0], 1: [0]}


def test_pseudonyms_keep_format_and_links(spark, docs, no_docs):
    # Made-up personal data.
    values = ["4539578763621486", "4539 5787 6362 1486", "+1 (988) 555-2485", "42.144.35.254", "2024-05-31", "31.05.2024", "ann.42@example.com"]
    plain = ["4539578763621487", "300.1.1.1", "2024-02-30", "version 3.1", "12345"]
    text = "x " + " y, ".join(values + plain) + " z"
    frame = spark.createDataFrame([(1, text, "en", "s", 1), (2, "again " + values[0] + "!", "en", "s", 1)], DOCS)
    one, two = (r.text for r in pseudonyms.pseudonymise(frame, "k").orderBy("doc_id").collect())
    new = one.removeprefix("x ").removesuffix(" z").split(" y, ")
    assert new[len(values):] == plain and not set(new) & set(values)
    assert new[0] == new[1].replace(" ", "") and two == f"again {new[0]}!"
    assert new[4].split("-") == new[5].split(".")[::-1] and new[6].endswith("@example.com")
    ids = spark.range(3000).select(F.concat(F.lit("10.0."), F.floor(F.col("id") / 256), F.lit("."), F.col("id") % 256).alias("v"))
    assert ids.select(pseudonyms.pseudonym(F.col("v"), "k")).distinct().count() == 3000
    assert _bag(pseudonyms.pseudonymise(docs, "k").select("doc_id", "text")) == Counter(r[:2] for r in _rows())
    assert pseudonyms.pseudonymise(no_docs, "k").count() == 0


def test_usual_ways_to_write_numbers_and_dates(spark):
    # Made-up telephone numbers and dates.
    phones = ["+1 (988) 555-2485", "988-555-2485", "(988) 555-2485", "+19885552485", "+1 988 555 2485", "1-988-555-2485"]
    london = ["+44 20 7946 0958", "+44 (0)20 7946 0958", "+442079460958"]
    values = [*phones, *london, "12/31/2024", "31/12/2024"]
    frame = spark.createDataFrame([(1, "x " + " y, ".join([*values, "+999 1", "13/13/2024", "100-20-3000"]) + " 5 z", "en", "s", 1)], DOCS)
    row = pseudonyms.pseudonymise(frame, "k").first()
    new = row.text.removeprefix("x ").removesuffix(" 5 z").split(" y, ")
    digits = lambda v: "".join(c for c in v if c.isdigit())
    assert (row.n_phone, row.n_date) == (9, 2) and new[11:] == ["+999 1", "13/13/2024", "100-20-3000"]
    assert len({digits(v)[-10:] for v in new[:6]}) == 1 and len({digits(v)[-10:] for v in new[6:9]}) == 1
    assert not set(new[:11]) & set(values) and new[9].split("/")[:2] == new[10].split("/")[1::-1]


def test_very_long_addresses_do_no_harm(spark):
    # Made-up addresses: one with a host of many parts, and one whose name is too long to be real.
    long_host, long_name = "ann@b" + ".c" * 100_000, "a" * 100_000 + "@b.cc"
    frame = spark.createDataFrame([(1, long_host, "en", "s", 1), (2, long_name, "en", "s", 1)], DOCS)
    host, name = pseudonyms.pseudonymise(frame, "k").orderBy("doc_id").collect()
    assert host.n_email == 1 and host.text != long_host and host.text.endswith(long_host[3:])
    assert name.n_email == 0 and name.text == long_name


def test_url_verdicts(spark):
    given = {
        "http://A.example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de": ("example.net", "/de", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "http://x.example.com/de/#a": ("x.example.com", "/de/", "example.com/de/", "block"),
        "no scheme": ("", "", None, None), "http://net": ("net", "", None, None), None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(given)] + [(0, next(iter(given)))], "page_id long, url string")
    found = urls.judge_urls(pages).collect()
    assert len(found) == len(given) + 1
    for r in found:
        host, path, rule, verdict = list(given.values())[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ((verdict,) if verdict else ("allow", "block"))
    more = [(i, f"http://{'good' if i % 2 else 'spam'}{i}.{'org/fr' if i % 2 else 'net'}/{i}") for i in range(400)]
    judged = urls.judge_urls(spark.createDataFrame([*more, (1000, "http://good7.xx/fr/1"), (1001, "http://spam8.net.xx/8")], "page_id long, url string"))
    assert [r.verdict for r in judged.where("page_id >= 1000").orderBy("page_id").collect()] == ["allow", "block"]
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_damaged_records_are_located(spark):
    schema = "archive string, offset long, record_id long, record binary"
    rows = [(f"a{i % 3}", i * 1_000_000, i, bytes([i % 256]) * 9) for i in range(300)] + [("a0", None, 1, b"x"), (None, 5, 1, b"x")]
    other = [r for r in rows if r[2] != 17]
    other[40] = (*other[40][:3], b"?")
    other.append(("a9", 3, 900, None))
    a, b = (spark.createDataFrame(x, schema) for x in (rows, other))
    assert {(r.record_id, r.problem) for r in fixity.audit(a, b).collect()} == {(17, "missing"), (rows[41][2], "changed"), (900, "extra")}
    assert fixity.audit(a, a).count() == fixity.audit(a.limit(0), a.limit(0)).count() == 0


def test_pipeline_stages(spark, docs, no_docs, tmp_path):
    spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, _text(7, 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for given in (docs, no_docs):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, given, str(tmp_path)).columns == given.columns, name
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
