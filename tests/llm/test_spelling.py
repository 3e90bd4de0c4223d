"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from catalink.llm import spelling


def near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_variants(texts, shortest=6, least=5, ratio=5):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", lower(t)))
    n = {w: c for w, c in counts.items() if len(w) >= shortest and c >= least}
    others = {w: sorted((v for v in n if near(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: next((v for v in others[w][:1] if n[v] >= ratio * n[w]), None) for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted(((w, form[w], root(w), n[w], len(others[w]), n.get(form[w])) for w in n), key=str)


def found_variants(spark, texts):
    df = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    return sorted(map(tuple, spelling.spelling_variants(df).collect()), key=str)


def test_equals_comparing_all_pairs(spark, monkeypatch):
    """Tiny cells and leaves, so that pairs lie in different cells and parts."""
    monkeypatch.setattr(spelling, "CELL", 12)
    monkeypatch.setattr(spelling, "LEAF", 4)
    monkeypatch.setattr(spelling, "COUNTED", 50)
    rng = random.Random(4)
    known = ["".join(rng.choice("abcdeéÿ") for _ in range(rng.randint(5, 9))) for _ in range(40)]
    known += ["".join(rng.sample("aabbccd", 7)) for _ in range(60)]
    texts = []
    for _ in range(60):
        words = []
        for _ in range(120):
            w = known[min(int(rng.expovariate(0.05)), len(known) - 1)]
            k = rng.randrange(len(w))
            words.append(rng.choice([w] * 30 + [w[:k] + w[k + 1 :], w[:k] + "a" + w[k:], w[:k] + "É" + w[k + 1 :], w.upper()]))
        texts.append(rng.choice([" ", "-", ", 7"]).join(words))
    found = found_variants(spark, [None, "", *texts, *texts[:3]])
    assert found == plain_variants([*texts, *texts[:3]])


def test_chains_of_forms(spark):
    texts = ["abcdefgh " * 5, "abcdefg " * 25, "abcdef " * 125, "xbcdef " * 625]
    found = {w: (form, root) for w, form, root, *_ in found_variants(spark, texts)}
    assert found == {"abcdefgh": ("abcdefg", "xbcdef"), "abcdefg": ("abcdef", "xbcdef"), "abcdef": ("xbcdef", "xbcdef"), "xbcdef": (None, "xbcdef")}


def test_no_words_and_long_words(spark):
    assert found_variants(spark, []) == []
    assert found_variants(spark, [None, "", "a b 1 2", "once only words"]) == []
    long = "ab" * 30_000
    assert found_variants(spark, [long] * 5 + [long + "c"] * 25) == [(long, long + "c", long + "c", 5, 1, 25), (long + "c", None, long + "c", 25, 1, None)]
