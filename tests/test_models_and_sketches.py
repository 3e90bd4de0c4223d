"""The classifier by held-out accuracy, the sketches against exact counts, and the end-to-end job."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from catalink import schemas
from catalink.functions import matching_form
from catalink.operators.classify import OpenSourceModel, holdout_accuracy
from catalink.plans import jobs, persist


def test_classifier_learns_a_separable_flag(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(1500):
        flag = rnd.random() < 0.4
        price = rnd.uniform(0.1, 4.0) if flag else rnd.uniform(6.0, 30.0)
        rows.append((i, None if i % 17 == 0 else price, float(rnd.randint(10, 300)), 1 if flag else 0))
    df = spark.createDataFrame(rows, "kaggle_row_id bigint, price_per_million_tokens double, speed_tokens_per_sec double, open_source bigint")
    missing = [f for f in schemas.MODELS.fields if f.name not in df.columns and f.name not in ("model_name", "provider")]
    for f in missing:
        df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    df = df.withColumn("latency_sec", F.col("price_per_million_tokens") * 0 + F.rand(3))
    scored = OpenSourceModel.fit(df).score(df)
    assert scored.count() == df.count()
    acc = holdout_accuracy(scored).first()
    assert acc.n > 200 and acc.accuracy > 0.9 > acc.baseline


def test_distinct_estimates_are_close(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    est = persist.approx_distinct_queries(spark, root).first()
    exact_q = jobs.search_query(spark, root).where("query IS NOT NULL").select("query").distinct().count()
    exact_r = jobs.distinct_linked_repos(spark, root).count()
    assert abs(est.n_queries - exact_q) <= 0.05 * exact_q and abs(est.n_repos - exact_r) <= 0.05 * exact_r


def test_heavy_models_threshold(spark, data_dir):
    root = f"{data_dir}/odd"
    names = jobs.Tables(spark, root).model_export.select(matching_form("model").alias("m")).where("m IS NOT NULL")
    total = names.count()
    exact = {r.m: r.n for r in names.groupBy("m").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.model: r.n_est for r in persist.approx_heavy_models(spark, root).collect()}
    assert {m for m, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[m] >= 0.005 * total and abs(n - exact[m]) <= 0.001 * total for m, n in got.items())


def test_end_to_end_writes_every_output(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    out = {r.output: r.n_rows for r in persist.integrate_end_to_end(spark, root).collect()}
    assert out["models"] == out["link_map"] == jobs.Tables(spark, root).model_export.count()
    assert out["llm_row"] == jobs.integrate_rows(spark, root).count()
    assert out["llm_repo"] == out["llm_repo_norm"] == jobs.integrate_repos(spark, root).count()
    assert out["correlation_matrix"] == 36
    assert out["quarantine"] == jobs.quarantine_bad_measures(spark, root).count()
    assert out["metrics_cache"] == jobs.refresh_metrics_cache(spark, root).count()


def test_holdout_report_on_the_tables(spark, data_dir):
    row = persist.classifier_holdout_accuracy(spark, f"{data_dir}/odd").first()
    assert row.n > 0 and 0.0 <= row.accuracy <= 1.0 and 0.5 <= row.baseline <= 1.0


def test_approximate_medians_are_within_rank_error(spark, data_dir):
    from collections import defaultdict

    from catalink.presets import MEDIAN_MEASURES

    root = f"{data_dir}/odd"
    values = defaultdict(list)
    for r in jobs.integrate_rows(spark, root).collect():
        for m in MEDIAN_MEASURES:
            if r[m] is not None:
                values[(r.hf_repo_id, m)].append(float(r[m]))
    approx = {r.hf_repo_id: r for r in jobs.approx_repo_medians(spark, root).collect()}
    exact = {r.hf_repo_id: r for r in jobs.integrate_repos(spark, root).collect()}
    assert set(approx) == set(exact)
    for (repo, m), vals in values.items():
        vals.sort()
        got = approx[repo][m]
        assert got in vals
        # a repeated value holds every rank from its first to its last position
        first, last = vals.index(got) + 1, len(vals) - vals[::-1].index(got)
        middle, slack = (len(vals) + 1) / 2, 0.01 * len(vals) + 1
        assert first - slack <= middle <= last + slack
    for repo, row in exact.items():
        assert row.n_kaggle_rows == approx[repo].n_kaggle_rows and row.context_window == approx[repo].context_window
