"""Hotspots, descriptor variants and spreading risk against brute force on rows made up for the test."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pesolens.operators import hotspots, merchants
from pesolens.operators.identity import plain_text
from pesolens.operators.ranking import numbered


def brute_force_hotspots(points, km, least):
    def far(a, b):
        h = math.sin(math.radians(b[1] - a[1]) / 2) ** 2 + math.cos(math.radians(a[1])) * math.cos(
            math.radians(b[1])) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(1, h)))

    near = {a[0]: [b[0] for b in points if far(a, b) <= km] for a in points}
    dense, found = {i for i, others in near.items() if len(others) >= least}, {}
    while dense:
        group, todo = set(), [min(dense)]
        while todo:
            i = todo.pop()
            if i in dense:
                dense.discard(i)
                group.add(i)
                todo += [j for j in near[i] if j in dense]
        found[min(group)] = len({j for i in group for j in near[i]})
    return found


@pytest.mark.parametrize("lat, lon", [(19.4, -99.1), (0.0, 179.99), (89.97, 10.0)])
def test_hotspots_match_brute_force(spark, lat, lon):
    rng = random.Random(8)
    wide = 1 / max(0.002, math.cos(math.radians(lat)))

    def around(x, y, spread, n):
        return [(x + rng.gauss(0, spread), y + rng.gauss(0, spread) * wide) for _ in range(n)]

    spots = around(lat, lon, 0.006, 60) + around(lat - 0.05, lon, 0.004, 40) + around(lat - 0.1, lon, 0.03, 40)
    spots += around(lat - 0.3, lon, 0.1, 80) + [(lat - 0.6, lon)] * 9 + [(lat - 0.8, lon)] * 10
    spots = [(a, (b + 180) % 360 - 180) for a, b in spots if a <= 90]
    points = [(i, a, b) for i, (a, b) in enumerate(rng.sample(spots, len(spots)))]
    odd = [(900, 0.0, 0.0), (901, None, 1.0), (902, float("nan"), 1.0)]
    table = spark.createDataFrame(
        [(i, 1.5 if i % 2 else None, a, b) for i, a, b in points + odd],
        "id_transaccion long, monto double, latitud double, longitud double")
    found = hotspots.hotspots(table, km=2.0, least=10).collect()
    expected = brute_force_hotspots(points, 2.0, 10)
    assert {r.foco: r.total_fraudes for r in found} == expected and len(expected) >= 2
    assert hotspots.hotspots(table.limit(0)).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_name_variants_match_brute_force(spark):
    rng = random.Random(9)
    names = {"", " ", "é", "e", "E ", "ab", "ÁB", "abc", "OXXO 12", "oxxo  21", "OXXO 1", "x" * 90, "x" * 88, "y" * 90, "🙂a", "🙂"}
    names |= {"".join(rng.choice("abñ1") for _ in range(rng.randint(1, 7))) for _ in range(60)}
    rows = [(n,) for n in names for _ in range(1 + len(n) % 3)] + [(None,)]
    found = merchants.name_variants(spark.createDataFrame(rows, "comercio string")).collect()
    expected = set()
    for a in names:
        for b in names:
            x, y = plain_text(a), plain_text(b)
            if a < b and x and y and edits(x, y) <= 2:
                digits = [[c for c in n if c in "0123456789"] for n in (a, b)]
                expected.add((a, b, edits(x, y), digits[0] == digits[1], 1 + len(a) % 3, 1 + len(b) % 3))
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_risk_solves_its_equations(spark):
    rng = random.Random(10)
    rows = [(rng.randrange(12), f"m{rng.randrange(9)}", rng.choice([True, False, False, None])) for _ in range(80)]
    rows = [(c, m, f if c % 3 else False) for c, m, f in rows] + [(50, "calm", None), (51, "calm", False), (0, None, True)]
    found = merchants.risk_rank(spark.createDataFrame(rows, "id_cliente long, comercio string, es_fraude_potencial boolean"))
    found = {r.comercio: r for r in found.collect()}
    used = [r for r in rows if r[1] is not None]
    nodes = sorted({r[0] for r in used}) + sorted({r[1] for r in used})
    at = {n: i for i, n in enumerate(nodes)}
    left, right, total = np.eye(len(nodes)), np.zeros(len(nodes)), np.zeros(len(nodes))
    for customer, merchant, _ in used:
        total[[at[customer], at[merchant]]] += 1
    for customer, merchant, fraud in used:
        for a, b in ((customer, merchant), (merchant, customer)):
            left[at[a], at[b]] -= 0.5 / total[at[a]]
            right[at[a]] += 0.5 * bool(fraud) / total[at[a]]
    risks = np.linalg.solve(left, right)
    order = sorted(found.values(), key=lambda r: (-r.riesgo, r.comercio))
    assert [r.posicion for r in order] == list(range(1, len(order) + 1)) and found["calm"].riesgo == 0
    for merchant, row in found.items():
        assert row.riesgo == pytest.approx(risks[at[merchant]], rel=1e-5) and row.filas == total[at[merchant]]


def test_numbers_follow_the_order_of_the_whole_table(spark):
    rows = spark.range(500).selectExpr("id", "id % 7 AS k").repartition(5)
    found = numbered(rows, [F.desc("k"), F.asc("id")], "n").orderBy("n").collect()
    assert [(r.k, r.id) for r in found] == sorted(((i % 7, i) for i in range(500)), key=lambda x: (-x[0], x[1]))
    assert [r.n for r in found] == list(range(1, 501))
