"""Hand-built inputs for the semantics that are easy to get wrong."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from catalink import schemas
from catalink.functions import family_token, matching_form, parse_double, parse_long, utrim
from catalink.operators import clean, enrich, link, lookups, quality, rollup, stats
from catalink.operators.rules import ProviderRules

RULES = ProviderRules.default()
UTC = dt.timezone.utc


def export_rows(spark, rows):
    """Export lines (line_no, model, provider) with empty measure cells."""
    full = [(n, m, p) + (None,) * 13 + (None, dt.datetime(2025, 1, 1, tzinfo=UTC)) for n, m, p in rows]
    return spark.createDataFrame(full, schemas.MODEL_EXPORT)


def test_numeric_cells(spark):
    cells = [" 12 ", "1e3", "abc", "1d", "NaN", "", "3.0", "2.5", "1_000", "　 7\t\n", None, "-", "n/a"]
    df = spark.createDataFrame([(c,) for c in cells], "v string")
    got = df.select(parse_double("v").alias("d"), parse_long("v").alias("l")).collect()
    assert [r.d for r in got] == [12.0, 1000.0, None, None, None, None, 3.0, 2.5, None, 7.0, None, None, None]
    assert [r.l for r in got] == [12, 1000, None, None, None, None, 3, None, None, 7, None, None, None]


def test_large_integers_stay_exact(spark):
    df = spark.createDataFrame([("9007199254740993",)], "v string")
    assert df.select(parse_long("v").alias("l")).first().l == 9007199254740993


def test_cast_integer_key(spark):
    ok = spark.createDataFrame([(3.0,), (None,)], "k double")
    assert [r.k for r in clean.cast_integer_key(ok, "k").collect()] == [3, None]
    bad = spark.createDataFrame([(3.0,), (3.5,)], "k double")
    with pytest.raises(Exception, match="fractional"):
        clean.cast_integer_key(bad, "k").collect()


def test_trimming_is_unicode_aware(spark):
    df = spark.createDataFrame([(" Meta AI\t",), ("　OPENAI\n",), (None,)], "p string")
    got = df.select(utrim("p").alias("t"), matching_form("p").alias("m")).collect()
    assert [(r.t, r.m) for r in got] == [("Meta AI", "meta ai"), ("OPENAI", "openai"), (None, None)]


def test_rules(spark):
    df = spark.createDataFrame([(" OpenAI ",), ("Google DeepMind",), ("Metaphor",), ("Acme",), (None,)], "p string")
    got = df.select(RULES.is_closed("p").alias("c"), RULES.prefixes("p").alias("x")).collect()
    assert [r.c for r in got] == [True, False, False, False, False]
    assert [r.x for r in got] == [[], [], ["meta-llama/"], [], []]


def test_family_token(spark):
    df = spark.createDataFrame([("Llama-3",), (" llama-12 ",), ("Llama-3.1",), ("CodeLlama-7",), ("Llama-3\n",), (None,)], "m string")
    assert [r.t for r in df.select(family_token("m").alias("t")).collect()] == [
        "llama-3", "llama-12", None, None, "llama-3", None,
    ]


def _candidates(spark, line_rows, cand_rows):
    export = export_rows(spark, line_rows)
    recorded = spark.createDataFrame(
        [(n, None, c, None, dt.datetime(2025, 1, 1, tzinfo=UTC)) for n, c in cand_rows], schemas.REPO_CANDIDATES
    )
    return export, recorded


def test_token_has_no_word_boundary(spark):
    export, recorded = _candidates(spark, [(1, "Llama-7", "Meta AI")], [(1, [("meta-llama/CodeLlama-7b", 1, 5, None)])])
    assert link.link_observations(export, recorded, RULES).first().hf_repo_id == "meta-llama/CodeLlama-7b"


def test_best_candidate_ties(spark):
    lines = [(1, "X-1", "Acme"), (2, "X-1", "Acme"), (3, "X-1", "Acme"), (4, "X-1", "Acme")]
    cands = [
        (1, [("a/x-1", 1, 10, 0), ("b/x-1", 2, 10, 0)]),  # tie on downloads: more likes wins
        (2, [("a/x-1", 1, 10, 5), ("b/x-1", 1, 10, 5)]),  # full tie: earlier position wins
        (3, [("a/x-1", None, None, None), ("b/x-1", 0, 0, 0)]),  # NULL counts as 0: earlier wins
        (4, [("  ", 9, 99, 9), (None, 9, 99, 9), (" c/x-1 ", 0, 1, 0)]),  # blank ids skipped, id trimmed
    ]
    export, recorded = _candidates(spark, lines, cands)
    got = {r.line_no: (r.pos, r.id) for r in link.best_candidate(export, recorded, RULES).collect()}
    assert got == {1: (1, "b/x-1"), 2: (0, "a/x-1"), 3: (0, "a/x-1"), 4: (2, "c/x-1")}


def test_link_map_keeps_every_line(spark):
    lines = [(1, "GPT-4", "OpenAI"), (2, "Llama-3", "Meta AI"), (3, "X-1", None), (4, "Y-1", "Acme")]
    cands = [(1, []), (2, [("community/llama-3-copy", 1, 999, 1), ("meta-llama/Llama-3-8b", 1, 5, 1)]), (3, None)]
    export, recorded = _candidates(spark, lines, cands)
    got = {r.kaggle_row_id: r.hf_repo_id for r in link.link_observations(export, recorded, RULES).collect()}
    assert got == {1: None, 2: "meta-llama/Llama-3-8b", 3: None, 4: None}


def test_candidate_scan_keeps_empty_lists(spark):
    _, recorded = _candidates(spark, [], [(1, []), (2, None), (3, [("a/b", 1, 2, 3), ("c/d", None, None, None)])])
    got = sorted((r.line_no, r.pos, r.id) for r in link.candidate_scan(recorded).collect())
    assert got == [(1, None, None), (2, None, None), (3, 0, "a/b"), (3, 1, "c/d")]


def test_cache_refresh_and_valid_metrics(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    cache = spark.createDataFrame(
        [("a/failed", "http_403", None, None, None, t0), ("a/nulls", "ok", 1, None, None, t0), ("a/zero", "ok", 1, 0, None, t0)],
        schemas.METRICS_CACHE,
    )
    hub = spark.createDataFrame(
        [
            ("a/failed", "a", 5, 50, 500, 200, None, None, None, [], None, None, dt.datetime(2025, 1, 1, tzinfo=UTC)),
            ("a/new", "a", 1, 10, None, 200, None, None, None, [], None, None, dt.datetime(2025, 1, 1, tzinfo=UTC)),
            ("a/new", "a", 2, 20, None, 200, None, None, None, [], None, None, dt.datetime(2025, 2, 1, tzinfo=UTC)),
            ("a/gone", "a", 2, 20, None, 451, None, None, None, [], None, None, dt.datetime(2025, 2, 1, tzinfo=UTC)),
        ],
        schemas.HUB_REPOS,
    )
    ids = spark.createDataFrame([(x,) for x in ["a/failed", "a/nulls", "a/zero", "a/new", "a/gone", "a/missing"]], "hf_repo_id string")
    refreshed = enrich.refreshed_cache(ids, cache, hub)
    got = {r.hf_repo_id: (r.hf_status, r.hf_likes, r.hf_downloads) for r in refreshed.collect()}
    assert got == {
        "a/failed": ("http_403", None, None),
        "a/nulls": ("ok", 1, None),
        "a/zero": ("ok", 1, 0),
        "a/new": ("ok", 2, 20),
        "a/gone": ("http_451", None, None),
        "a/missing": ("http_404", None, None),
    }
    valid = enrich.valid_metrics(refreshed)
    assert sorted(r.hf_repo_id for r in valid.collect()) == ["a/new", "a/zero"]


def test_rollup_mode_median_and_first_status(spark):
    rows = [
        (1, "b", 1.0, "ok"), (2, "a", 2.0, None), (3, "b", 3.0, "ok"), (4, "a", 10.0, "later"), (5, None, None, "ok"),
    ]
    df = spark.createDataFrame(rows, "kaggle_row_id bigint, provider string, latency_sec double, hf_status string")
    for c, t in [(n, "double" if n != "context_window" else "bigint") for n in ["context_window", "speed_tokens_per_sec"]]:
        df = df.withColumn(c, F.lit(None).cast(t))
    for m in clean.MEASURES:
        if m[0] not in df.columns:
            df = df.withColumn(m[0], F.lit(None).cast(m[1]))
    for c in ["hf_likes", "hf_downloads", "hf_downloads_all_time"]:
        df = df.withColumn(c, F.lit(1).cast("bigint"))
    df = df.withColumn("hf_repo_id", F.lit("r"))
    r = rollup.repo_rollup(df).first()
    assert r.provider == "a" and r.n_kaggle_rows == 5 and r.latency_sec == 2.5 and r.hf_status == "ok"
    assert r.speed_tokens_per_sec is None


def test_zscores(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, None), (None, 5.0)], "a double, b double")
    got = stats.zscore(df, ["a", "b"]).collect()
    assert [None if r.a_z is None else round(r.a_z, 6) for r in got] == [-1.224745, 0.0, 1.224745, None]
    assert [r.b_z for r in got] == [0.0, 0.0, None, 0.0]


def test_histogram_edges(spark):
    rows = [("g", float(x)) for x in range(0, 101)] + [("c", 7.0), ("c", 7.0)]
    df = spark.createDataFrame(rows, "grp string, v double")
    hist = {(r.grp, r.bin): r for r in stats.grouped_histogram(df, "v", "grp").collect()}
    assert sum(r.n for k, r in hist.items() if k[0] == "g") == 101
    assert hist[("g", 24)].n == 5 and hist[("g", 24)].bin_hi == 100.0  # the maximum lands in the last bin
    assert hist[("c", 12)].n == 2 and hist[("c", 0)].bin_lo == 6.5 and hist[("c", 24)].bin_hi == 7.5
    assert len(hist) == 50


def test_correlation_with_constant_and_incomplete_rows(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 4.0, 3.0), (3.0, 7.0, 3.0), (4.0, None, 3.0)], "x double, y double, k double")
    got = {(r.col_x, r.col_y): r.r for r in stats.correlation_matrix(df, ["x", "y", "k"]).collect()}
    assert len(got) == 9
    assert got[("x", "k")] is None and got[("k", "k")] is None and got[("x", "x")] == 1.0
    assert got[("x", "y")] == got[("y", "x")] and round(got[("x", "y")], 6) == 0.993399


def test_ols_recovers_a_plane(spark):
    rows = [(float(i), float(i % 7), 3.0 + 2.0 * i - 0.5 * (i % 7)) for i in range(40)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    got = {r.term: r.coef for r in stats.ols(df, F.col("y"), {"a": F.col("a"), "b": F.col("b")}).collect()}
    assert round(got["intercept"], 6) == 3.0 and round(got["a"], 6) == 2.0 and round(got["b"], 6) == -0.5
    assert round(got["r2"], 6) == 1.0
    singular = {r.term: r.coef for r in stats.ols(df, F.col("y"), {"a": F.col("a"), "a2": F.col("a") * 2}).collect()}
    assert singular["a"] is None and singular["intercept"] is None


def test_limits_and_bounds():
    assert [lookups.parse_limit(v) for v in [None, "0", "x", "5000", " 7 ", -3]] == [200, 200, 200, 2000, 7, 200]
    with pytest.raises(ValueError):
        lookups.parse_bound("1.5", "min_context_window")
    assert lookups.parse_bound(" ", "x") is None and lookups.parse_bound("10", "x") == 10


def test_lookups_unknown_id_and_childless_repo(spark):
    repos = spark.createDataFrame([("r1", 5), ("r2", None)], "hf_repo_id string, hf_downloads bigint")
    rows = spark.createDataFrame(
        [(1, "m", "p", 10, 0.5, 1, 1, 1, "r1")],
        "kaggle_row_id bigint, model_name string, provider string, context_window bigint, latency_sec double, "
        "speed_tokens_per_sec bigint, benchmark_mmlu bigint, benchmark_chatbot_arena bigint, hf_repo_id string",
    )
    assert lookups.repo_lookup(repos, " nope ").count() == 0
    detail = {r.hf_repo_id: (r.pos, r.row_kaggle_row_id) for r in lookups.repo_detail(repos, rows).collect()}
    assert detail == {"r1": (1, 1), "r2": (None, None)}
    assert lookups.repo_detail(repos, rows, [" r2 "]).count() == 1
    assert [r.hf_repo_id for r in lookups.top_repos(repos).collect()] == ["r1", "r2"]


def test_key_checks_with_nulls(spark):
    df = spark.createDataFrame([(None,), (None,), ("a",), ("b",), ("b",)], "k string")
    row = quality.key_contract(df, "t", "k").first()
    assert row.present and row.n_repeated_values == 1 and not row.passed
    assert quality.key_contract(df.where("k != 'b' OR k IS NULL"), "t", "k").first().passed
    dups = {r.k: r.n for r in quality.duplicate_keys(df, "k").collect()}
    assert dups == {None: 2, "b": 2}
    assert not quality.key_contract(df, "t", "missing").first().present


def test_row_ids_ignore_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 3 + 11).alias("line_no"))
    one = clean.assign_row_id(df.coalesce(1), "line_no").orderBy("line_no").collect()
    many = clean.assign_row_id(df.repartition(13), "line_no", n_buckets=7).orderBy("line_no").collect()
    assert [r.row_id for r in one] == list(range(5000)) == [r.row_id for r in many]


def test_quarantine_reasons(spark):
    cells = ["1", "abc", " 2.5 ", "2.5", None] + ["1"] * 8
    row = (1, "M", " ") + tuple(cells) + (None, dt.datetime(2025, 1, 1, tzinfo=UTC))
    df = spark.createDataFrame([row], schemas.MODEL_EXPORT)
    got = quality.quarantine_bad_measures(df).first()
    assert got.bad_columns == ["speed_tokens_per_sec", "benchmark_mmlu"] and got.missing_name


def test_whole_numbers_at_the_edges(spark):
    from catalink.functions.numeric import parse_long

    cells = {"9.21e18": 9210000000000000000, "9007199254740993.0": 9007199254740993, "1e-30": None, "2.5": None, "9.3e18": None, "3.0": 3, "-1e2": -100}
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    for parsed in (parse_long("c"), parse_long(F.col("c"))):
        assert {r.c: r.n for r in df.select("c", parsed.alias("n")).collect()} == cells
