"""Loose search, exact medians from value counts and links kept current with new crawls."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import statistics
from collections import Counter

import pytest

from catalink.operators import value_counts
from catalink.operators.catalog import catalog_latest
from catalink.plans.relink import LinkedCatalog
from catalink.sources.tables import Tables


def plain_grams(text):
    return {f"  {w} "[i : i + 3] for w in re.findall(r"[^\W_]+", text.lower()) for i in range(len(w) + 1)}


def plain_similar(texts, repos, k):
    known = {i: plain_grams(i) for i, _ in repos}
    ids = Counter(g for gs in known.values() for g in gs)
    weight = lambda gs: sum(math.log((len(repos) + 1) / (ids[g] + 1)) for g in sorted(gs))
    found = {}
    for text in texts:
        asked = plain_grams(text)
        scores = [(-round(weight(asked & known[i]) / weight(asked), 6), -(-1 if d is None else d), i) for i, d in repos] if asked else []
        found[text] = [(i, -s) for s, _, i in sorted(scores)[:k] if s < 0]
    return {t: f for t, f in found.items() if f}


def test_medians_are_exact_over_many_slices(spark, monkeypatch):
    monkeypatch.setattr(value_counts, "SLICE_VALUES", 10)
    rng = random.Random(3)
    values = {("hot", "a"): [rng.gauss(0, 50) for _ in range(501)], ("hot", "b"): [rng.choice([1.0, 2.0, 9.0]) for _ in range(400)]}
    values |= {(f"r{k}", "a"): [float(rng.randrange(5)) for _ in range(rng.randint(1, 6))] for k in range(30)}
    rows = [(r, f, x, n) for (r, f), xs in values.items() for x, n in Counter(xs).items()]
    df = spark.createDataFrame(rows, "hf_repo_id string, field string, number double, n bigint")
    found = {(r["hf_repo_id"], r["field"]): r["median"] for r in value_counts.exact_medians(df).collect()}
    assert found == pytest.approx({k: statistics.median(xs) for k, xs in values.items()})


def test_only_touched_searches_are_made_again(spark, scratch):
    """Made-up crawls."""
    day = lambda n: dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)
    crawl = lambda rows: spark.createDataFrame([(i, d, d, d, day(n)) for i, d, n in rows], "id string, likes bigint, downloads bigint, downloadsAllTime bigint, crawled_at timestamp")
    rules = Tables(spark, "", provider_rules=spark.createDataFrame([], "rule_order int, match_kind string, keyword string, prefixes array<string>")).rules
    export = spark.createDataFrame([(1, "abyss", None), (2, "prism", None), (3, "none", None), (4, None, None)], "line_no bigint, model string, provider string")
    store = LinkedCatalog(spark, scratch, k=2)
    store.start(export, crawl([("a/abyss", 9, 1), ("b/abyss", 8, 1), ("c/abyss", 1, 1), ("a/prism", 5, 1)]), rules)
    links = lambda: {r["kaggle_row_id"]: r["hf_repo_id"] for r in store.read_links().collect()}
    assert links() == {1: "a/abyss", 2: "a/prism", 3: None, 4: None}
    assert store.add_crawl(crawl([("c/abyss", 2, 2), ("a/abyss", 9, 2), ("x/other", 99, 2)])) == 0
    assert store.add_crawl(crawl([("c/abyss", 20, 3)])) == 1 and links()[1] == "c/abyss"
    assert store.add_crawl(crawl([("c/abyss", 20, 3)])) == 0
    assert store.add_crawl(crawl([("c/abyss", 0, 4), ("a/none", None, 4)])) == 2
    assert links() == {1: "a/abyss", 2: "a/prism", 3: "a/none", 4: None}


def test_relinking_broadcasts_no_line_numbers(spark, data_dir, scratch, monkeypatch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    store, seen = LinkedCatalog(spark, scratch), {}
    store.start(t.model_export.limit(50), t.hub_repos.limit(50), t.rules)
    monkeypatch.setattr(store.store, "publish", seen.update)
    store.add_crawl(t.hub_repos)
    joins = [line for line in seen["links"]._jdf.queryExecution().executedPlan().toString().splitlines() if "LeftAnti" in line]
    assert len(joins) == 1 and "SortMergeJoin" in joins[0]
