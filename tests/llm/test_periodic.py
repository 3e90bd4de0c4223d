"""Runs of repeated words against trying every period at every place."""

from __future__ import annotations

import random

from catalink.llm import periodic


def plain_runs(words, shortest):
    found = {}
    for p in range(1, len(words) // 2 + 1):
        at = 0
        while at + p < len(words):
            end = at
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end > at and end + p - at >= max(shortest, 2 * p):
                found.setdefault((at, end + p), p)
            at = end + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def made_text(rng):
    words, letters = [], rng.choice([1, 2, 3, 9])
    while len(words) < rng.randint(0, 90):
        again = rng.randint(1, 15)
        words += (words[-again:] * 6)[: rng.randint(1, 50)] if words and rng.random() < 0.4 else [str(rng.randrange(letters))]
    return words


def test_equals_trying_everything(monkeypatch):
    monkeypatch.setattr(periodic, "MATCHES", 40)
    rng = random.Random(6)
    for shortest in (2, 3, 12) * 40:
        texts = [made_text(rng) for _ in range(rng.randint(1, 9))]
        found = {k: list(map(tuple, runs.tolist())) for k, runs in periodic._texts_runs([[w.encode() for w in t] for t in texts], shortest)}
        assert [found.get(k, []) for k in range(len(texts))] == [plain_runs(t, shortest) for t in texts]


def test_runs_and_collapsed_texts(spark, monkeypatch):
    monkeypatch.setattr(periodic, "BATCH_WORDS", 200)
    rng = random.Random(7)
    texts = [None, "", " \n", "one", "la " * 30, "la " * 11, "A a " * 9] + ["\t".join(made_text(rng)) for _ in range(60)]
    rows = [(k // 2, t, "x", 1) for k, t in enumerate(texts)] * 2
    df = spark.createDataFrame(rows, "doc_id int, text string, runs string, id int").coalesce(1)
    found = periodic.periodic_runs(df)
    assert found.columns == ["doc_id", "runs", "collapsed"]
    for (doc_id, text, *_), row in zip(rows, found.collect(), strict=True):
        words = (text or "").split()
        runs = plain_runs(words, 12)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert (row.doc_id, list(map(tuple, row.runs))) == (doc_id, runs)
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert periodic.periodic_runs(df.where("false")).count() == 0


def test_a_long_text():
    fibonacci = [b"a"], [b"a", b"b"]
    while len(fibonacci[1]) < 20_000:
        fibonacci = fibonacci[1], fibonacci[1] + fibonacci[0]
    assert sum(len(r) for _, r in periodic._texts_runs([fibonacci[1]], 12)) > 1000
    ((_, runs),) = periodic._texts_runs([[b"la"] * 200_000], 12)
    assert runs.tolist() == [[0, 200_000, 1]]
