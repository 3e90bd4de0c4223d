"""Nearest points against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from catalink.operators import nearest


@pytest.mark.parametrize("scales", [{"a": 2.0, "b": 0.5}, {"a": 1.0, "b": 0.0}, {"a": None, "b": None}])
def test_nearest_points(spark, monkeypatch, scales):
    """Clustered, repeated, far and NULL points; the tree has several levels."""
    monkeypatch.setattr(nearest, "CELL_POINTS", 4)
    rng = random.Random(3)
    value = lambda: rng.choice([None, 1e6, rng.gauss(0, 1), rng.gauss(50, 0.1)] + [float(rng.randint(0, 6))] * 5)
    points = [(f"p{n}", rng.randint(0, 3), value(), value()) for n in range(300)]
    points += [(f"q{n}", 1, 3.0, 3.0) for n in range(40)]
    queries = [(n, value(), value()) for n in range(40)]

    def apart(q, p):
        return round(math.sqrt(sum(((x - y) / s) ** 2 for x, y, s in zip(q[1:], p[2:], scales.values()) if s)), 6)

    expected = []
    for q in queries:
        if None not in q:
            best = sorted((apart(q, p), -p[1], p[0]) for p in points if None not in p)[:7]
            expected += [(q[0], rank, p, d) for rank, (d, _, p) in enumerate(best, 1)]
    asked, held = spark.createDataFrame(queries, "n int, a double, b double"), spark.createDataFrame(points, "id string, w int, a double, b double")
    find = lambda q, p: nearest.k_nearest(q, p, ["n"], scales, 7, [F.desc("w"), F.col("id")])
    found = sorted((r.n, r["rank"], r.id, r.distance) for r in find(asked, held).collect())
    assert [f[:3] for f in found] == [e[:3] for e in expected]
    assert [f[3] for f in found] == pytest.approx([e[3] for e in expected], abs=2e-6)
    assert find(asked, held.where("false")).count() == find(asked.where("false"), held).count() == 0
