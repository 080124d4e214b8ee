"""Neighbours, hotspots and polygons against plain computations."""

from __future__ import annotations

import math
import random

import pytest

from panelkit.operators import neighbours


def distance(a, b) -> float:
    (lon1, lat1), (lon2, lat2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def places(seed: int, n: int) -> list[tuple]:
    """Points around a pole, the date line and a dense town, some twice."""
    rng = random.Random(seed)
    points = [(rng.uniform(-180, 180), rng.uniform(85, 90)) for _ in range(n)]
    points += [(rng.choice([-1, 1]) * rng.uniform(178, 180), rng.uniform(-5, 5)) for _ in range(n)]
    points += [(10 + rng.gauss(0, 1e-3), 50 + rng.gauss(0, 1e-3)) for _ in range(n)]
    return points + points[:3]


def test_nearest_neighbours_match_all_pairs(spark):
    groups = {"a": places(1, 40), "b": places(2, 15), "small": places(3, 1)[:5]}
    rows = [(g, i, *p) for g, points in groups.items() for i, p in enumerate(points)] + [("a", 999, None, 1.0)]
    df = spark.createDataFrame(rows, "g string, id long, lon double, lat double")
    got = {}
    for r in neighbours.nearest_neighbours(df, ["g"], "id", k=5).orderBy("position").collect():
        got.setdefault((r.g, r.id), []).append((r.neighbour, r.km))
    assert {g for g, _ in got} == {"a", "b"} and len(got) == len(groups["a"]) + len(groups["b"])
    for (g, i), found in got.items():
        points = groups[g]
        want = sorted((round(distance(points[i], p), 8), j) for j, p in enumerate(points) if j != i)[:5]
        assert [km for _, km in found] == pytest.approx([d for d, _ in want], abs=2e-3)
        assert [j for j, _ in found] == [j for _, j in want]


def test_hotspots_match_the_statistic(spark):
    rng = random.Random(4)
    points = [(i % 8 * 1.0, i // 8 * 1.0) for i in range(48)]
    values = [round(5.0 * (x > 4) + rng.choice([0, 0.2, 0.4]), 1) for x, _ in points]
    rows = [("a", i, v, *p) for i, (v, p) in enumerate(zip(values, points))]
    rows += [("even", i, 1.0, float(i), 0.0) for i in range(9)] + [("few", i, float(i), float(i), 0.0) for i in range(6)]
    df = spark.createDataFrame(rows, "g string, id long, v double, lon double, lat double")
    out = {(r.g, r.id): r for r in neighbours.hotspots(df, "g", "id", "v").collect()}
    assert len(out) == len(rows) and all(r.score is None and r.spot is None for (g, _), r in out.items() if g != "a")
    rank = [sum(w < v for w in values) + (values.count(v) + 1) / 2 for v in values]
    n, m = len(values), sum(rank) / len(values)
    s = math.sqrt(sum((r - m) ** 2 for r in rank) / n)
    for i, p in enumerate(points):
        near = sorted((round(distance(p, q), 6), j) for j, q in enumerate(points) if j != i)[:5]
        total = rank[i] + sum(rank[j] for _, j in near)
        assert out["a", i].rank == rank[i]
        assert out["a", i].score == pytest.approx((total - 6 * m) / (s * math.sqrt(6 * (n - 6) / (n - 1))))
    assert {r.spot for (g, _), r in out.items() if g == "a"} == {"hot", "cold", "none"}


def square(x, y, size=1.0) -> list[tuple]:
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size)]
