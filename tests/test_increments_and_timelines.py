"""Incremental integration, cache renewal, popularity at a point in time and rank correlations."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from catalink import schemas
from catalink.operators import enrich, stats, value_counts
from catalink.operators.timeline import popularity_at
from catalink.plans.increment import IntegratedStore
from catalink.plans.oracles import ORACLE_SQL
from catalink.sources.tables import Tables
from compare import diff


def day(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, n, hour, tzinfo=dt.timezone.utc)


def hub(spark, rows):
    """Crawl rows from (id, crawled_at, status_code, downloads, likes)."""
    filled = [{"id": i, "crawled_at": t, "status_code": s, "downloads": d, "likes": k} for i, t, s, d, k in rows]
    return spark.createDataFrame([tuple(r.get(f) for f in schemas.HUB_REPOS.fieldNames()) for r in filled], schemas.HUB_REPOS)


def test_an_empty_batch_changes_nothing(spark, data_dir, scratch):
    tables = Tables(spark, f"{data_dir}/sf0.001")
    store = IntegratedStore(spark, scratch)
    store.add(Tables(spark, tables.root, model_export=tables.model_export.where("false")))
    assert store.read_repos().count() == 0
    store.add(tables)
    before = sorted(store.read_repos().collect())
    store.add(Tables(spark, tables.root, model_export=tables.model_export.where("false")))
    assert before and sorted(store.read_repos().collect()) == before


def test_renewal_replaces_only_outdated_entries(spark):
    cache = spark.createDataFrame(
        [("a", "ok", 1, 1, 1, day(5)), ("b", "http_404", None, None, None, day(5)), ("c", "ok", 1, 1, 1, day(5)), ("d", "ok", 1, 1, 1, day(5)), ("e", "ok", 2, 2, 2, day(5))],
        schemas.METRICS_CACHE,
    )
    crawls = hub(spark, [("a", day(6), 200, 10, None), ("a", day(7), None, 99, 99), ("b", day(6), 200, 7, 3), ("c", day(6), 403, 5, 5), ("d", day(5), 200, 9, 9), ("new", day(6), 200, 1, 1)])
    renewed = enrich.renewed_cache(cache, crawls)
    found = {r[0]: tuple(r)[1:5] for r in renewed.collect()}
    assert found == {"a": ("ok", None, 10, None), "b": ("ok", 3, 7, None), "c": ("http_403", None, None, None), "d": ("ok", 1, 1, 1), "e": ("ok", 2, 2, 2)}
    assert sorted(map(str, enrich.renewed_cache(renewed, crawls).collect())) == sorted(map(str, renewed.collect()))


def test_popularity_is_that_of_the_last_crawl_before_the_line(spark):
    crawls = hub(spark, [("a", day(2, 6), 200, 20, 2), ("a", day(2, 6), 200, 20, 2), ("a", day(4, 6), 200, None, 4), ("a", day(4, 12), 404, 1, 1), ("a", day(9), 200, 90, 9)])
    lines = spark.createDataFrame(
        [(1, "a", day(1)), (2, "a", day(2, 6)), (3, "a", day(3)), (4, "a", day(4, 5)), (5, "a", day(4, 13)), (6, "a", day(8)), (7, "a", None), (8, "b", day(8)), (9, None, day(8))],
        "n int, hf_repo_id string, measured_at timestamp",
    )
    found = {r.n: (r.hf_downloads, r.hf_likes) for r in popularity_at(lines, crawls).collect()}
    none = (None, None)
    assert found == {1: none, 2: (20, 2), 3: (20, 2), 4: (20, 2), 5: (None, 4), 6: (None, 4), 7: none, 8: none, 9: none}


def test_rank_correlations_of_ties_constants_and_gaps(spark):
    rows = [("up", 1, 1.0, 5.0), ("up", 2, 10.0, 5.0), ("up", 3, 11.0, 5.0), ("tie", 1, 1.0, None), ("tie", 1, 2.0, None), ("tie", 2, 2.0, None), (None, 1, 1.0, 1.0), ("gap", None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "g string, x bigint, a double, b double")
    found = {(r.g, r.measure): (r.n, r.rho) for r in stats.rank_correlations(df, "x", ["a", "b"], "g").collect()}
    assert found == {
        ("up", "a"): (3, 1.0), ("up", "b"): (3, None), ("tie", "a"): (3, 0.5), ("tie", "b"): (0, None),
        (None, "a"): (1, None), (None, "b"): (1, None), ("gap", "a"): (0, None), ("gap", "b"): (0, None),
    }


def test_rank_correlations_in_slices(spark, monkeypatch):
    """Ranks of a large group and of one without a name, put together from slices of a few values."""
    monkeypatch.setattr(value_counts, "SLICE_VALUES", 20)
    rng = random.Random(4)
    rows = [(rng.choice(["hot", "hot", "hot", None]), rng.choice([None, *range(90)]), rng.choice([None, *(k / 7 for k in range(150))])) for _ in range(900)]
    rows = [(g, x, y if x is None or y is None else y + x / 9) for g, x, y in rows]
    found = {r.g: (r.n, r.rho) for r in stats.rank_correlations(spark.createDataFrame(rows, "g string, x long, a double"), "x", ["a"], "g").collect()}
    for group in ("hot", None):
        own = pd.DataFrame([r[1:] for r in rows if r[0] == group and None not in r[1:]], dtype=float)
        assert found[group] == (len(own), pytest.approx(own[0].rank().corr(own[1].rank()), abs=1e-8))
