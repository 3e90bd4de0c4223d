"""Exact nearest vectors against a comparison with every vector."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from catalink.llm import metric_tree

SCHEMA = "vec_id bigint, embedding array<bigint>, rank int, score string"


def plain_nearest(rows, k):
    """Per query (ids divisible by 5) its best vectors by comparing all."""
    known = [(i, v) for i, v, *_ in rows if i is not None and v is not None]
    found = []
    for i, v in known:
        if i % 5 == 0:
            scores = sorted((-sum(x * y for x, y in zip(v, w)), j) for j, w in known if j != i)
            found += [(i, n + 1, j, -s) for n, (s, j) in enumerate(scores[:k])]
    return sorted(found)


def found_nearest(spark, rows, k=5):
    df = spark.createDataFrame([(i, v, 0, "x") for i, v in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, metric_tree.nearest_vectors(df, F.col("vec_id") % 5 == 0, k).collect()))


def test_equals_comparing_all(spark, monkeypatch):
    """Small pages give a tree with many cells and pages; groups of equal vectors give ties."""
    monkeypatch.setattr(metric_tree, "PAGE", 8)
    monkeypatch.setattr(metric_tree, "SPLIT_ROWS", 40)
    monkeypatch.setattr(metric_tree, "QUERIES", 30)
    rng = random.Random(3)
    centres = [[rng.randint(-90, 90) for _ in range(6)] for _ in range(9)]
    rows = [(i, [c + rng.randint(-9, 9) for c in rng.choice(centres)]) for i in range(400)]
    rows += [(i, [70, -3, 0, 8, 1, 1]) for i in range(400, 600)]
    rows += [(600, None), (None, [1] * 6), (605, []), (610, [99]), (615, [0] * 6)]
    assert found_nearest(spark, rows) == plain_nearest(rows, 5)


def test_few_or_no_vectors(spark):
    assert found_nearest(spark, []) == []
    assert found_nearest(spark, [(5, None)]) == []
    assert found_nearest(spark, [(5, [1, 2])]) == []
    assert found_nearest(spark, [(5, [1, 2]), (1, [3, 4]), (2, [-1, 0])]) == [(5, 1, 1, 11), (5, 2, 2, -1)]


def test_refuses_inexact_products(spark):
    with pytest.raises(ValueError):
        found_nearest(spark, [(5, [1 << 30]), (6, [1])])
