"""Round trips, atomic stores, publishing, stream restarts and graph lineage."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from catalink import schemas
from catalink.functions import matching_form
from catalink.operators import enrich
from catalink.operators.catalog_store import CatalogTable
from catalink.operators.lineage import derivative_counts, derivative_lineage
from catalink.plans.persist import publish
from catalink.sources.files import csv_scan, csv_sink, keyed_json_scan, keyed_json_sink
from catalink.sources.store import BatchStore, VersionedTables
from catalink.sources.tables import read_table
from catalink.streaming import jobs as stream
from compare import canon

UTC = dt.timezone.utc


def rows_of(df):
    return sorted((tuple(canon(x) for x in r) for r in df.collect()), key=repr)


def test_csv_round_trip_keeps_text_and_nulls(spark, scratch):
    schema = "k bigint, s string, d double"
    # made-up cells covering quotes, commas, newlines, padding, non-ASCII and NULL against empty
    data = [(1, 'say "hi", ok', 1.5), (2, "line\nbreak", None), (3, "  padded  ", 1e-12), (4, "Zürich 東京", 3.0), (5, None, 2.0), (6, "", 0.0)]
    df = spark.createDataFrame(data, schema)
    csv_sink(df, f"{scratch}/t", bom=True)
    back = csv_scan(spark, f"{scratch}/t", df.schema)
    assert rows_of(back) == rows_of(df)
    inferred = csv_scan(spark, f"{scratch}/t")
    assert inferred.columns == ["k", "s", "d"]


def test_keyed_json_round_trip(spark, scratch):
    rows = [("org/model.v1", "ok", 1, None, None), ("a/b", "http_404", None, None, None), ("ü/ñ", "ok", 0, 0, 7)]
    df = spark.createDataFrame(rows, schemas.CACHE_ENTRY)
    keyed_json_sink(df, "hf_repo_id", f"{scratch}/j", shards=2)
    back = keyed_json_scan(spark, f"{scratch}/j", schemas.CACHE_ENTRY, "hf_repo_id")
    assert rows_of(back) == rows_of(df)
    missing = keyed_json_scan(spark, f"{scratch}/absent", schemas.CACHE_ENTRY, "hf_repo_id")
    assert missing.count() == 0 and missing.columns == df.columns


def test_batch_store_commits_once(spark, scratch):
    store = BatchStore(spark, f"{scratch}/s", schemas.CACHE_ENTRY)
    assert store.read().count() == 0
    df = spark.createDataFrame([("a", "ok", 1, 1, 1)], schemas.CACHE_ENTRY)
    assert store.commit(df, "one") and not store.commit(df, "one")
    assert store.read().count() == 1 and store.batches() == ["one"]


def test_cache_refresh_is_idempotent_and_resumable(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    hub = read_table(spark, root, "hub_repos")
    seed = read_table(spark, root, "metrics_cache")
    ids = hub.select(F.col("id").alias("hf_repo_id")).distinct().union(spark.createDataFrame([("no/such",)], "hf_repo_id string"))
    at = dt.datetime(2026, 6, 1, tzinfo=UTC)

    whole = enrich.MetricsCache(spark, f"{scratch}/whole")
    whole.seed(seed)
    once = rows_of(whole.refresh(ids, hub, cached_at=at))
    assert rows_of(whole.refresh(ids, hub, cached_at=at)) == once  # a second refresh adds nothing

    stopped = enrich.MetricsCache(spark, f"{scratch}/stopped")
    stopped.seed(seed)
    new = enrich.new_cache_entries(ids, stopped.read(), hub, at)
    stopped.store.commit(new.where(F.crc32(F.col("hf_repo_id").cast("binary")) % 3 == 0), "first-part")
    partial = stopped.read().count()
    resumed = rows_of(stopped.refresh(ids, hub, n_batches=5, cached_at=at))
    assert seed.count() <= partial < len(once) and resumed == once
    kept = {r.hf_repo_id: r for r in seed.collect()}
    after = {r[0]: r for r in resumed}
    assert all(after[k][1] == v.hf_status for k, v in kept.items())  # stored entries never change


def test_catalog_table_merge_and_replay(spark, data_dir, scratch):
    hub = read_table(spark, f"{data_dir}/sf0.001", "hub_repos")
    table = CatalogTable(spark, f"{scratch}/cat", schemas.HUB_REPOS)
    split = F.col("crawled_at") < F.lit(dt.datetime(2026, 1, 1, tzinfo=UTC))
    table.merge(hub.where(split), "old")
    table.merge(hub.where(~split), "new")
    first = rows_of(table.read().select("id", "crawled_at", "downloads", "likes"))
    assert not table.merge(hub.where(~split), "new")
    table.merge(hub.where(~split), "new-again")
    assert rows_of(table.read().select("id", "crawled_at", "downloads", "likes")) == first
    assert table.read().count() == hub.select("id").distinct().count()


def test_publish_validates_before_writing(spark, scratch):
    rows = spark.createDataFrame([(1.0, "a", 5, "r"), (1.0, "b", 6, "r")], "kaggle_row_id double, provider string, context_window bigint, hf_repo_id string")
    repos = spark.createDataFrame([("r",)], "hf_repo_id string")
    with pytest.raises(ValueError):
        publish(spark, rows, repos, f"{scratch}/pub")
    assert VersionedTables(spark, f"{scratch}/pub").current() is None
    good = spark.createDataFrame([(1.0, "a", 5, "r"), (2.0, "b", 6, "r")], "kaggle_row_id double, provider string, context_window bigint, hf_repo_id string")
    counts = {r.table_name: r.n_rows for r in publish(spark, good, repos, f"{scratch}/pub").collect()}
    assert counts == {"llm_row": 2, "llm_repo": 1}
    published = VersionedTables(spark, f"{scratch}/pub")
    assert published.read("llm_row").schema["kaggle_row_id"].dataType.simpleString() == "bigint"
    plan = published.read("llm_row").where("provider = 'a' AND context_window >= 5")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(provider,a)" in plan


def _split_export(spark, data_dir, scratch, parts=4):
    """The export cut into consecutive ranges of line numbers, which arrive in that order."""
    export = read_table(spark, f"{data_dir}/sf0.001", "model_export")
    top = export.agg(F.max("line_no")).first()[0] + 1
    folders = []
    for i in range(parts):
        path = f"{scratch}/src-{i}"
        lo, hi = top * i // parts, top * (i + 1) // parts
        export.where((F.col("line_no") >= lo) & (F.col("line_no") < hi)).coalesce(1).write.parquet(path)
        folders.append(path)
    return export, folders


def _copy_into(spark, src, dst):
    spark.read.parquet(src).coalesce(1).write.mode("append").parquet(dst)


def test_stream_link_map_survives_restart(spark, data_dir, scratch):
    from catalink.operators.link import link_observations
    from catalink.sources.tables import Tables

    t = Tables(spark, f"{data_dir}/sf0.001")
    export, parts = _split_export(spark, data_dir, scratch)
    source, sink, ck = f"{scratch}/arriving", f"{scratch}/links", f"{scratch}/ck"
    for i, part in enumerate(parts):
        _copy_into(spark, part, source)
        stream.run(stream.start_link_map(spark, source, t.repo_candidates, t.rules, sink, ck, files_per_trigger=1))
    got = stream.read_link_map(spark, sink)
    assert got.count() == export.count()
    assert rows_of(got) == rows_of(link_observations(t.model_export, t.repo_candidates, t.rules))


def test_stream_daily_counts_and_late_lines_across_restarts(spark, data_dir, scratch):
    export, parts = _split_export(spark, data_dir, scratch)
    source = f"{scratch}/arriving"
    for part in parts:
        _copy_into(spark, part, source)
        stream.run(stream.start_daily_counts(spark, source, f"{scratch}/daily", f"{scratch}/ck1", files_per_trigger=1))
        stream.run(stream.start_late_lines(spark, source, f"{scratch}/late", f"{scratch}/ck2", files_per_trigger=1))
    expected = (
        export.where(F.col("measured_at").isNotNull() & (stream.lag_micros() <= stream.LATE_AFTER_MICROS))
        .groupBy(F.to_date("measured_at").alias("day"), matching_form("provider").alias("provider"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    assert rows_of(stream.read_daily_counts(spark, f"{scratch}/daily")) == rows_of(expected)
    assert rows_of(spark.read.parquet(f"{scratch}/late")) == rows_of(stream.late_lines(export))


def test_stream_catalog_upsert_matches_latest(spark, data_dir, scratch):
    hub = read_table(spark, f"{data_dir}/sf0.001", "hub_repos")
    source = f"{scratch}/crawl"
    # newest crawls first, so older rows arrive after newer ones for the same id
    for i, part in enumerate([F.col("crawled_at") >= F.lit("2026-01-01"), F.col("crawled_at") < F.lit("2026-01-01")]):
        hub.where(part).coalesce(1).write.mode("append").parquet(source)
        stream.run(stream.start_catalog_upsert(spark, source, f"{scratch}/table", f"{scratch}/ck", compact_every=1))
    got = stream.read_catalog(spark, f"{scratch}/table").select("id", "crawled_at", "downloads", "likes")
    from catalink.operators.catalog import catalog_latest

    assert rows_of(got) == rows_of(catalog_latest(hub).select("id", "crawled_at", "downloads", "likes"))


def _walk(edges):
    ids = set(edges)
    parent = {i: (b if b in ids else None) for i, b in edges.items()}
    lineage, reach, direct = {}, {i: 0 for i in ids}, {i: 0 for i in ids}
    for i in ids:
        if parent[i] is not None:
            direct[parent[i]] += 1
        path, seen, v = [i], {i: 0}, i
        while parent[v] is not None and parent[v] not in seen:
            v = parent[v]
            seen[v] = len(path)
            path.append(v)
        if parent[v] is None:
            lineage[i] = (v, len(path) - 1)
        else:
            cycle = path[seen[parent[v]]:]
            lineage[i] = (min(cycle), path.index(min(cycle)))
        for a in set(path) - {i}:
            reach[a] += 1
    return lineage, {i: (direct[i], reach[i]) for i in ids}


def test_lineage_matches_a_walk(spark):
    rnd = random.Random(7)
    ids = [f"r{i:03d}" for i in range(200)]
    edges = {x: (None if rnd.random() < 0.2 else (f"gone{i}" if rnd.random() < 0.1 else rnd.choice(ids))) for i, x in enumerate(ids)}
    edges.update({"c1": "c2", "c2": "c3", "c3": "c1", "t1": "c2", "self": "self"})
    df = spark.createDataFrame(list(edges.items()), "id string, base_model string")
    lineage, counts = _walk(edges)
    assert {r.id: (r.root, r.depth) for r in derivative_lineage(df).collect()} == lineage
    assert {r.id: (r.n_direct, r.n_all) for r in derivative_counts(df).collect()} == counts


def test_catalog_compaction_keeps_the_result_and_bounds_reads(spark, data_dir, scratch):
    from catalink.operators.catalog import catalog_latest

    hub = read_table(spark, f"{data_dir}/odd", "hub_repos")
    cols = ["id", "crawled_at", "downloads", "likes"]
    table = CatalogTable(spark, f"{scratch}/cat", schemas.HUB_REPOS)
    parts = [hub.where(F.pmod(F.hash("id", "crawled_at"), F.lit(3)) == i) for i in range(3)]
    table.merge(parts[0], "a")
    table.merge(parts[1], "b")
    assert table.compact() == 1 and table.generation() == 1
    table.merge(parts[2], "c")
    table.merge(parts[1], "b")  # a replay after compaction changes nothing either
    assert rows_of(table.read().select(*cols)) == rows_of(catalog_latest(hub).select(*cols))
    assert sorted(table._batches_by_generation()[1]) == ["g000001-b", "g000001-c", "g000001-compacted"]


def test_keyed_json_with_many_writing_tasks(spark, scratch):
    rows = [(f"org/m{i}", "ok", i, i, None) for i in range(5000)]
    df = spark.createDataFrame(rows, schemas.CACHE_ENTRY)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        keyed_json_sink(df, "hf_repo_id", f"{scratch}/many", shards=40)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert rows_of(keyed_json_scan(spark, f"{scratch}/many", schemas.CACHE_ENTRY, "hf_repo_id")) == rows_of(df)


def test_future_dated_line_does_not_hide_later_ones(spark, scratch):
    """Made-up lines: the second file holds a line dated a year ahead."""
    day = dt.datetime(2025, 3, 1, 12, tzinfo=UTC)
    empty = (None,) * 13
    for n in range(4):
        arrived = day + dt.timedelta(days=n)
        measured = arrived + dt.timedelta(days=365) if n == 1 else arrived
        spark.createDataFrame([(n, "m", "p", *empty, measured, arrived)], schemas.MODEL_EXPORT).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream.run(stream.start_daily_counts(spark, f"{scratch}/in", f"{scratch}/daily", f"{scratch}/ck", files_per_trigger=1))
    assert sum(r.n_lines for r in stream.read_daily_counts(spark, f"{scratch}/daily").collect()) == 4


def test_failed_rename_raises(spark, scratch, monkeypatch):
    from catalink.sources import store

    class Failing:
        def __init__(self, fs):
            self.fs = fs

        def rename(self, a, b):
            return False

        def __getattr__(self, name):
            return getattr(self.fs, name)

    plain = store._fs
    monkeypatch.setattr(store, "_fs", lambda spark, path: (Failing(plain(spark, path)[0]), plain(spark, path)[1]))
    with pytest.raises(OSError):
        store.commit_folder(spark, spark.range(3), f"{scratch}/t/one")


def test_second_publication_replaces_the_first(spark, data_dir, scratch):
    from catalink.plans.persist import PublishedLookups, publish_integrated
    from catalink.sources.tables import Tables

    root = f"{data_dir}/sf0.001"
    export = Tables(spark, root).model_export
    publish_integrated(Tables(spark, root, model_export=export.where("line_no < 500")), f"{scratch}/pub")
    few = PublishedLookups(spark, f"{scratch}/pub").llm_row.count()
    publish_integrated(Tables(spark, root), f"{scratch}/pub")
    now = PublishedLookups(spark, f"{scratch}/pub")
    assert now.llm_row.count() > few
    listed = now.list_models(provider="Meta AI", min_context_window=1000, max_context_window=200_000).collect()
    assert listed and all(r.provider == "Meta AI" and 1000 <= r.context_window <= 200_000 for r in listed)
    top = now.top_repos(limit=1).first()
    assert now.repo_lookup(top.hf_repo_id).first() == top
    assert now.repo_detail([top.hf_repo_id]).count() == now.repo_detail().where(F.col("hf_repo_id") == top.hf_repo_id).count() == top.n_kaggle_rows
    assert sum(r.n_rows for r in now.provider_summary().collect()) == now.llm_row.count()
