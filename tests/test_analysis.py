"""Matches, spreads, levels, rules and header suggestions against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal as D
from fractions import Fraction
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F
from test_workbooks import HEADERS, make_workbook

from starwell.operators.asof import as_of_lookup
from starwell.operators.baskets import frequent_pairs
from starwell.operators.breaks import daily_breaks, level_breaks
from starwell.operators import dependencies
from starwell.operators.dependencies import breaking_rows, find_rules
from starwell.operators.quantiles import quantiles, summarise
from starwell.plans.headers import best_matching, suggest_headers
from starwell.plans.reports import expense_allocation
from starwell.session import new_run_folder
from starwell.sources import workbooks


def _plain(name):
    text = "".join(c for c in unicodedata.normalize("NFD", name.casefold()) if unicodedata.category(c)[0] != "M")
    return " ".join(text.split())


def test_the_value_last_known_is_found(spark):
    known = spark.createDataFrame([(1, 1, "a"), (1, 3, "b"), (2, 2, "c"), (None, 1, "d")], "k int, since int, v string")
    rows = spark.createDataFrame([(1, 0), (1, 1), (1, 2), (1, 3), (1, 9), (1, 9), (2, 1), (2, 2), (3, 5), (None, 5), (1, None)], "k int, at int")
    assert Counter(map(tuple, as_of_lookup(rows, known, "k", "at", "since", ["v"]).collect())) == Counter([
        (1, 0, None), (1, 1, "a"), (1, 2, "a"), (1, 3, "b"), (1, 9, "b"), (1, 9, "b"), (2, 1, None), (2, 2, "c"), (3, 5, None),
        (None, 5, None), (1, None, None)])


@pytest.mark.parametrize("cells", [10, 400])
def test_quantiles_keep_their_bound_however_many_summaries_are_combined(spark, cells):
    draw, rows = random.Random(5), []
    for part in range(30):
        size = draw.choice([1, 7, 150])
        rows += [(part, part % 2, draw.choice([D(5), D(draw.randrange(1, 2_000)) / 4])) for _ in range(size)]
    frame = spark.createDataFrame(rows, "part int, period int, price decimal(18,4)")
    stored = summarise(frame, ["part", "period"], "price", cells)
    assert stored.groupBy("part").count().agg(F.max("count")).first()[0] <= 2 * cells + 1
    percents = (5, 25, 50, 75, 95)
    for r in quantiles(stored, "period", "price", percents).collect():
        prices = [p for _, period, p in rows if period == r.period]
        n, lower, upto = len(prices), sum(p < r.price for p in prices), sum(p <= r.price for p in prices)
        assert r.row_count == n and r.price in prices
        assert upto * 100 >= r.percent * n and lower < (Fraction(r.percent, 100) + Fraction(1, cells)) * n


def test_frequent_pairs_equal_plain_counting(spark):
    draw = random.Random(8)
    rows = [(draw.randrange(60), 1, draw.choice([1, 1, 2, 2, 3, *range(4, 40)])) for _ in range(500)] + [(99, 1, i) for i in range(40)]
    held = defaultdict(set)
    for customer, day, item in rows:
        held[customer, day].add(item)
    several = sum(len(b) > 1 for b in held.values())
    items, pairs = Counter(i for b in held.values() for i in b), Counter(p for b in held.values() for p in combinations(sorted(b), 2))
    expected = {(a, b, n, items[a], items[b]) for (a, b), n in pairs.items() if n * 10 >= several}
    found = frequent_pairs(spark.createDataFrame(rows, "customer int, day int, item int"), ["customer", "day"], "item", one_in=10)
    assert expected and {tuple(r) for r in found.collect()} == expected


def _slow_breaks(x, start, end, least, gain):
    n, part, best = end - start, x[start:end], None
    mean = Fraction(sum(part), n)
    variance = sum((v - mean) ** 2 for v in part) / n
    for d in range(least, n - least + 1):
        g = Fraction(d * (n - d), n) * (Fraction(sum(part[:d]), d) - Fraction(sum(part[d:]), n - d)) ** 2
        if best is None or g > best[0]:
            best = (g, start + d)
    if best is None or best[0] <= gain * variance:
        return []
    return [*_slow_breaks(x, start, best[1], least, gain), best[1], *_slow_breaks(x, best[1], end, least, gain)]


def test_levels_are_split_as_by_trying_every_day():
    draw = random.Random(2)
    for least, gain in ((1, 1), (5, 4), (5, 0)):
        for _ in range(15):
            series = [draw.choice([0, level, level + draw.randrange(9)]) for level in (0, 50, 10**12, 20) for _ in range(draw.randrange(3, 15))]
            assert level_breaks(series, least, gain) == _slow_breaks(series, 0, len(series), least, gain)
    assert level_breaks([0, 1, 0], 1, 0) == [1, 2] and level_breaks([4] * 20, 2, 0) == [] and level_breaks([], 1) == []


def test_breaks_of_daily_sums(spark):
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i)
    rows = [(1, day(i), D("1.5")) for i in range(0, 40, 2) for _ in range(2)] + [(1, day(i), D(90)) for i in range(40, 80)] + [(2, day(5), D(3))]
    found = daily_breaks(spark.createDataFrame(rows, "product long, day date, amount decimal(28,4)"), "product", "day", "amount", min_days=10)
    assert [tuple(r) for r in found.collect()] == [(1, day(40), 1.5, 90.0)]


def test_rules_equal_trying_all_columns(spark):
    draw = random.Random(4)
    rows = []
    for i in range(400):
        city = draw.choice("abcdef")
        rows.append((i % 90, city, {"a": "N", "b": "N"}.get(city, "S") if i % 150 else "?", draw.choice([None, 1, 2]), None))
    rows += rows[:20]
    names = ["id", "city", "region", "flag", "empty"]
    expected = set()
    for a in range(5):
        for size in range(1, 5):
            for x in combinations([c for c in range(5) if c != a], size):
                groups, known = defaultdict(Counter), [r for r in rows if None not in (r[a], *(r[c] for c in x))]
                for r in known:
                    groups[tuple(r[c] for c in x)][r[a]] += 1
                breaking = len(known) - sum(max(g.values()) for g in groups.values())
                if known and breaking * 100 <= len(known) and not any(e[1] == a and set(e[0]) <= set(x) for e in expected):
                    expected.add((x, a, len(known), breaking))
    frame = spark.createDataFrame(rows, "id int, city string, region string, flag int, empty string")
    rules = find_rules(frame, names)
    assert {(tuple(map(names.index, r.determinant)), names.index(r.dependent), r.checked_rows, r.breaking_rows) for r in rules} == expected
    broken = breaking_rows(frame, rules)
    counted = {(r.determinant, r.dependent): r["count"] for r in broken.groupBy("determinant", "dependent").count().collect()}
    assert counted == {(",".join(r.determinant), r.dependent): r.breaking_rows for r in rules if r.breaking_rows}
    assert broken.columns == ["determinant", "dependent", *names] and breaking_rows(frame, []).count() == 0


def test_rules_that_fail_by_far_are_not_counted_over_all_rows(spark, monkeypatch):
    values, tried = dependencies._values, []

    def noted(rows, rules, keep):
        tried.append(list(rules))
        return values(rows, rules, keep)

    monkeypatch.setattr(dependencies, "_values", noted)
    frame = spark.range(3_000).selectExpr("id", "id % 7 AS few", "id * id % 501 AS many")
    found = find_rules(frame, ["id", "few", "many"])
    assert {(r.determinant, r.dependent, r.checked_rows, r.breaking_rows) for r in found} == {(("id",), "few", 3_000, 0), (("id",), "many", 3_000, 0)}
    single = [rules for rules in tried if len(rules[0][0]) == 1]
    assert len(single[0]) == 6 and single[-1] == [(("id",), "few"), (("id",), "many")]


def test_expenses_are_shared_out_to_the_last_unit(spark):
    cal = spark.createDataFrame([(1, dt.date(2024, 1, 5)), (2, dt.date(2024, 2, 5)), (3, dt.date(2024, 3, 5))], "date_key int, calendar_date date")
    sales = spark.createDataFrame([(1, p, D(1), D("0.5")) for p in (7, 8, 9)] + [(1, 4, D(-1), D(1)), (2, 7, D(2), D(0)), (None, 7, D(5), D(0))],
                                  "date_key int, product_id long, gross_revenue decimal(28,4), profit decimal(28,4)")
    expenses = spark.createDataFrame([(1, D("0.0002")), (2, D("-3")), (3, D("4"))], "date_key int, amount decimal(18,4)")
    found = {(r.month.month, r.product_id): (r.expenses, r.net_result) for r in expense_allocation(sales, expenses, cal).collect()}
    assert found == {(1, 7): (D("0.0001"), D("0.4999")), (1, 8): (D("0.0001"), D("0.4999")), (1, 9): (D(0), D("0.5")),
                     (2, 7): (D(-3), D(3)), (3, None): (D(4), D(-4))}


def test_the_best_matching_equals_trying_all():
    draw = random.Random(6)
    for _ in range(60):
        missing = ["a", "b", "c"][:draw.randrange(1, 4)]
        known = {(h, c): draw.randrange(3) for h in missing for c in range(4)}
        options = []
        for places in permutations([*range(4), *[None] * 3], len(missing)):
            pairs = [(h, c) for h, c in zip(missing, places, strict=True) if c is not None]
            if all(known[p] for p in pairs):
                options.append((-sum(known[p] for p in pairs), tuple(9 if c is None else c for c in places), dict(pairs)))
        assert best_matching(missing, known) == min(options, key=lambda o: o[:2])[2]


def test_headers_are_suggested_by_their_values(spark):
    def book(**sheets):
        rows = {"Transacciones": [["2024-01-05", 1, 11, 2, 9.5, "ok"]], "Clientes": [[1, "Ana", "Retail", "Sur", "2024-01-01"]],
                "Productos": [[11, "A", "a", 2, 25]], "Gastos": [[1, "2024-01-05", 5, "Luz"]]}
        return make_workbook({s: sheets.get(s, [HEADERS[s], *r]) for s, r in rows.items()})

    renamed = [["Zona", "ID_Cliente", "Nombre", "Tipo", "Alta"], ["Sur", 5, "Eva", "Retail", 45292], ["Sur", 6, "NA", "Retail", "2024-02-02"],
               ["Retail", 7, "Leo", None, None]]
    unknown = [["ID_Gasto", "Fecha", "Monto", "Otro"], [1, "2024-01-05", 5, "Gas"]]
    files = spark.createDataFrame([("good", book()), ("renamed", book(Clientes=renamed)), ("unknown", book(Gastos=unknown)), ("broken", b"text")],
                                  "path string, content binary")
    found = suggest_headers(files, workbooks.land(spark, files, new_run_folder(spark, "cells"))).collect()
    assert {tuple(r) for r in found} == {
        ("renamed", "Clientes", "Segmento", "Tipo", 2), ("renamed", "Clientes", "Región", "Zona", 2),
        ("renamed", "Clientes", "Fecha_Registro", "Alta", 1), ("unknown", "Gastos", "Categoría_Gasto", None, 0)}
