"""The model against plain dictionaries, its distributions, and gain on texts it has not seen."""

from __future__ import annotations

import functools
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from catalink.llm import ngrams


def corpus(n: int) -> list[str]:
    rng = random.Random(4)
    words = [f"w{k}" for k in range(60)]
    texts = []
    for _ in range(n):
        at, out = rng.randrange(60), []
        for _ in range(rng.randint(0, 40)):
            at = (at * 7 + rng.choice([1, 1, 1, 2, 3, 5])) % 60
            out.append(words[at].upper() if rng.random() < 0.2 else words[at])
        texts.append(" ".join(out))
    return texts


def test_scores_equal_dictionary_model(spark, monkeypatch):
    texts = [*corpus(300), None, "", " \t", "never-seen w1"]
    train = [i % 3 != 0 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, g, "x") for i, (t, g) in enumerate(zip(texts, train, strict=True))], "doc_id long, text string, g boolean, id string").repartition(4)
    got = {r.doc_id: r for r in ngrams.score_texts(docs, F.col("g")).collect()}

    split = lambda t: [*(t or "").lower().split(), "</s>"]
    used = [split(t) for t, g in zip(texts, train, strict=True) if g]
    triples = Counter(p for t in used for p in zip(["<s>", "<s>", *t], ["<s>", *t], t))
    count = Counter(w for t in used for w in t)
    pairs = Counter((b, w) for _, b, w in triples)
    joined = Counter(w for _, w in pairs)
    of = lambda c: np.array([sum(v == k for v in c.values()) for k in (1, 2, 3, 4)])
    c, d, e = ngrams._discounts(of(triples)), ngrams._discounts(of(pairs)), ngrams._discounts(of(joined))
    total, size = sum(count.values()), len(count)

    def alone(w):
        free = sum(e[min(3, n)] for n in joined.values()) / len(pairs)
        return (joined[w] - e[min(3, joined[w])]) / len(pairs) + free / (size + 1)

    def after(table, discounts, context, w, lower):
        own = [n for x, n in table.items() if x[:-1] == context]
        n = table[*context, w]
        return (n - discounts[min(3, n)] + sum(discounts[min(3, x)] for x in own) * lower) / sum(own) if own else lower

    @functools.cache
    def p(a, b, w):
        return after(triples, c, (a, b), w, after(pairs, d, (b,), w, alone(w)))

    once = next(x for x in triples if sum(n for y, n in triples.items() if y[:2] == x[:2]) == 1)
    for a, b in (("<s>", "<s>"), ("w1", "w8"), once[:2], ("unknown", "w1")):
        assert abs(sum(p(a, b, w) for w in [*count, "unknown"]) - 1) < 1e-9
    for i, t in enumerate(texts):
        t, r = split(t), got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(w in count for w in t), total)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 1) / (total + size + 1)) for w in t), rel_tol=1e-9)
        assert math.isclose(r.score, sum(math.log10(p(*x)) for x in zip(["<s>", "<s>", *t], ["<s>", *t], t)), rel_tol=1e-9)
    unseen = [got[i] for i, g in enumerate(train) if not g]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_chunks_do_not_change_scores(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(corpus(60))), "doc_id long, text string").coalesce(1)
    reader = lambda: sorted((r.doc_id, round(r.score, 9)) for r in ngrams.score_texts(docs, F.lit(True)).collect())
    whole = reader()
    assert len(whole) == 60 and whole == reader()
    monkeypatch.setattr(ngrams, "CHUNK", 30)
    assert whole == reader()


def test_second_word_before_counts(spark):
    texts = ["a x b", "c x d"] * 20
    docs = spark.createDataFrame([*enumerate(texts), (100, "a x d")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in ngrams.score_texts(docs, F.col("doc_id") < 100).collect()}
    assert score[0] > score[100] + 1


def test_no_rows_and_no_training_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ngrams.score_texts(empty, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = ngrams.score_texts(one, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0.0)
