"""Unbeaten rows against a comparison of all pairs."""

from __future__ import annotations

import random

from catalink.operators import tradeoffs


def test_unbeaten_rows(spark, monkeypatch):
    monkeypatch.setattr(tradeoffs, "BLOCK", 7)
    rng = random.Random(8)
    value = lambda: rng.choice([None, *range(1, 20)] if rng.random() < 0.1 else range(1, 20))
    rows = [(n, value(), value(), float(rng.randint(-3, 9))) for n in range(300)]
    rows += [(n + 300, *rows[n][1:]) for n in range(0, 300, 3)]
    beats = lambda a, b: a != b and a[0] >= b[0] and a[1] >= b[1] and a[2] <= b[2]
    whole = [r for r in rows if None not in r]
    expected = [r for r in whole if not any(beats(o[1:], r[1:]) for o in whole)]
    df = spark.createDataFrame(rows, "id int, a int, b int, c double")
    assert sorted(map(tuple, tradeoffs.unbeaten(df, ["a", "b"], ["c"]).collect())) == expected
    assert tradeoffs.unbeaten(df.where("false"), ["a", "b"], ["c"]).count() == 0
