"""Jobs over a folder of input tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds ``model_export``, ``repo_candidates``, ``hub_repos``, ``metrics_cache`` and
``provider_rules`` as Parquet. Jobs that store state (cache refreshes, published tables, catalog
merges) write into a fresh folder below the session's checkpoint folder and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.functions.numeric import parse_long
from catalink.functions.text import is_blank, matching_form, utrim
from catalink.operators import catalog as cat
from catalink.operators import clean, enrich, link, lookups, quality, rollup, rules, search, similar, stats
from catalink.operators.lineage import derivative_downloads
from catalink.operators.nearest import k_nearest
from catalink.operators.timeline import popularity_at
from catalink.operators.tradeoffs import unbeaten
from catalink.plans.integration import Integrated, integrate, linked_ids
from catalink.presets import HIST_GROUPS, ZSCORE_COLUMNS
from catalink.session import ensure_checkpoint_dir, work_dir
from catalink.sources.tables import Tables

# ---------------------------------------------------------------- profiling and cleaning


def inspect_export(spark: SparkSession, root: str) -> DataFrame:
    """Row count, column count and column names of the raw export."""
    return quality.table_profile(Tables(spark, root).model_export)


def preview_export(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The first ``n`` export lines in source order, unchanged."""
    return quality.preview(Tables(spark, root).model_export, "line_no", n)


def assign_row_id(spark: SparkSession, root: str) -> DataFrame:
    """A dense zero-based row id for every export line in ``line_no`` order."""
    export = Tables(spark, root).model_export.select("line_no")
    return clean.assign_row_id(export, "line_no", "row_id").select("line_no", "row_id")


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    """The export under the models table's column names, values untouched."""
    return clean.rename_columns(Tables(spark, root).model_export)


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """The 13 measure cells of every line parsed into numbers (bad cells NULL)."""
    renamed = clean.coerce_numeric(clean.rename_columns(Tables(spark, root).model_export))
    return renamed.select("line_no", *[n for n, _ in clean.MEASURES])


def cast_integer_key(spark: SparkSession, root: str) -> DataFrame:
    """Latency cast to a BIGINT key; the job fails if any latency has a fractional part."""
    parsed = coerce_numeric(spark, root).select("line_no", "latency_sec")
    return clean.cast_integer_key(parsed, "latency_sec", "key").select("line_no", "key")


def clean_observations(spark: SparkSession, root: str) -> DataFrame:
    """The typed models table, one row per export line."""
    return clean.clean_observations(Tables(spark, root).model_export)


def best_tradeoffs(spark: SparkSession, root: str) -> DataFrame:
    """Export lines that no other line beats on context window, speed, latency, benchmark and price
    together, to choose a model from."""
    more, less = ["context_window", "speed_tokens_per_sec", "benchmark_mmlu"], ["latency_sec", "price_per_million_tokens"]
    columns = ["kaggle_row_id", "model_name", "provider", "context_window", "speed_tokens_per_sec", "latency_sec", "benchmark_mmlu", "price_per_million_tokens"]
    return unbeaten(clean_observations(spark, root).select(*columns), more, less).select(*columns)


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Each raw model and provider spelling with its trimmed and matching forms."""
    return clean.normalize_text(Tables(spark, root).model_export)


def quarantine_bad_measures(spark: SparkSession, root: str) -> DataFrame:
    """Lines with unparseable measures or missing names, with reasons."""
    return quality.quarantine_bad_measures(Tables(spark, root).model_export)


def observation_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Groups of repeated export lines, keeping the first of each."""
    return quality.observation_dedup(Tables(spark, root).model_export)


def blank_key_count(spark: SparkSession, root: str) -> DataFrame:
    """Export lines whose model name is NULL or only spaces."""
    return quality.blank_key_count(Tables(spark, root).model_export, "model")


def key_contract(spark: SparkSession, root: str) -> DataFrame:
    """Key checks of the keyed input tables."""
    t = Tables(spark, root)
    checks = [
        ("model_export", "line_no"),
        ("hub_repos", "id"),
        ("repo_candidates", "line_no"),
        ("metrics_cache", "hf_repo_id"),
    ]
    parts = [quality.key_contract(t.table(name), name, key) for name, key in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Catalog ids crawled more than once, with row counts."""
    return quality.duplicate_keys(Tables(spark, root).hub_repos, "id")


# ---------------------------------------------------------------- rules and linking


def flag_closed_providers(spark: SparkSession, root: str) -> DataFrame:
    """Whether each export line's provider is closed, so the line is never linked."""
    t = Tables(spark, root)
    return rules.flag_closed_providers(t.model_export, t.rules)


def provider_namespaces(spark: SparkSession, root: str) -> DataFrame:
    """The repository id prefixes each export line's provider allows (empty: any id)."""
    t = Tables(spark, root)
    return rules.provider_namespaces(t.model_export, t.rules)


def family_token(spark: SparkSession, root: str) -> DataFrame:
    """The family token (a whole ``llama-<digits>`` name) that candidate ids must contain."""
    return rules.family_tokens(Tables(spark, root).model_export)


def search_query(spark: SparkSession, root: str) -> DataFrame:
    """The catalog search text of each export line (NULL for closed lines and missing models)."""
    t = Tables(spark, root)
    return search.search_query(t.model_export, t.rules)


def search_query_stats(spark: SparkSession, root: str) -> DataFrame:
    """How many export lines share each search text, to size the search work."""
    t = Tables(spark, root)
    return search.search_query_stats(t.model_export, t.rules)


def candidate_scan(spark: SparkSession, root: str) -> DataFrame:
    """The recorded search results as one row per candidate, list order kept."""
    return link.candidate_scan(Tables(spark, root).repo_candidates)


def eligible_candidates(spark: SparkSession, root: str) -> DataFrame:
    """The recorded candidates that may be linked to their export line."""
    t = Tables(spark, root)
    return link.eligible_candidates(t.model_export, t.repo_candidates, t.rules)


def best_candidate(spark: SparkSession, root: str) -> DataFrame:
    """The single best eligible candidate of each export line."""
    t = Tables(spark, root)
    return link.best_candidate(t.model_export, t.repo_candidates, t.rules)


def namespace_violations(spark: SparkSession, root: str) -> DataFrame:
    """Recorded candidates outside the namespaces their line's provider allows."""
    t = Tables(spark, root)
    return link.namespace_violations(t.model_export, t.repo_candidates, t.rules)


def link_observations(spark: SparkSession, root: str) -> DataFrame:
    """The link map: at most one hub repository for every export line."""
    t = Tables(spark, root)
    return link.link_observations(t.model_export, t.repo_candidates, t.rules)


def distinct_linked_repos(spark: SparkSession, root: str) -> DataFrame:
    """Distinct repository ids of the link map with the lines linked to each."""
    return enrich.distinct_linked_repos(link_observations(spark, root))


# ---------------------------------------------------------------- catalog and search


def catalog_latest(spark: SparkSession, root: str) -> DataFrame:
    """The catalog crawl deduplicated to the latest row per repository id."""
    return cat.catalog_latest(Tables(spark, root).hub_repos)


def namespace_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Catalog namespaces ranked by total recent downloads."""
    return cat.namespace_popularity(catalog_latest(spark, root))


def catalog_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 most downloaded catalog repositories matching each distinct search text."""
    t = Tables(spark, root)
    queries = search.search_query(t.model_export, t.rules)
    catalog = cat.catalog_latest(t.hub_repos, ["id", "likes", "downloads", "downloadsAllTime", "crawled_at"])
    return search.catalog_search(queries, catalog)


def loose_catalog_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 repositories most similar to each distinct search text, so that misspelt and partial
    names find their repository."""
    t = Tables(spark, root)
    catalog = cat.catalog_latest(t.hub_repos, ["id", "likes", "downloads"])
    return similar.loose_search(search.search_query(t.model_export, t.rules), catalog)


def search_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Search the catalog for every export line and record its ordered candidates."""
    t = Tables(spark, root)
    catalog = cat.catalog_latest(t.hub_repos, ["id", "likes", "downloads", "downloadsAllTime", "crawled_at"])
    return search.search_catalog(t.model_export, catalog, t.rules)


def link_candidates_at_scale(spark: SparkSession, root: str) -> DataFrame:
    """Search and link every export line without holding the distinct queries in memory."""
    t = Tables(spark, root)
    catalog = cat.catalog_latest(t.hub_repos, ["id", "likes", "downloads", "downloadsAllTime", "crawled_at"])
    return search.link_by_search(t.model_export, catalog, t.rules)


def link_stability(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose link from the recorded search results differs from the link found by searching
    the current catalog: ``kaggle_row_id, recorded_repo_id, searched_repo_id`` (either may be NULL).
    It shows how much a fresh search run would change the link map."""
    recorded = link_observations(spark, root).select("kaggle_row_id", F.col("hf_repo_id").alias("recorded_repo_id"))
    searched = link_candidates_at_scale(spark, root).withColumnRenamed("hf_repo_id", "searched_repo_id")
    both = recorded.join(searched, "kaggle_row_id")
    return both.where(~F.col("recorded_repo_id").eqNullSafe(F.col("searched_repo_id")))


# ---------------------------------------------------------------- cache


def cache_misses(spark: SparkSession, root: str) -> DataFrame:
    """Linked repository ids the metrics cache does not hold yet."""
    t = Tables(spark, root)
    ids = linked_ids(link.link_observations(t.model_export, t.repo_candidates, t.rules))
    return enrich.cache_misses(ids, t.metrics_cache)


def lookup_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Current metrics for the cache misses, from their latest crawl rows."""
    return enrich.lookup_metrics(cache_misses(spark, root), Tables(spark, root).hub_repos)


def cache_staleness(spark: SparkSession, root: str) -> DataFrame:
    """Cached download counts against the latest crawl, with the age of each entry."""
    t = Tables(spark, root)
    return enrich.cache_staleness(t.metrics_cache, t.hub_repos)


def refresh_metrics_cache(spark: SparkSession, root: str) -> DataFrame:
    """Seed a stored cache with ``metrics_cache``, refresh it, and return the stored cache."""
    t = Tables(spark, root)
    store = enrich.MetricsCache(spark, work_dir(spark, "metrics-cache"))
    store.seed(t.metrics_cache)
    ids = linked_ids(link.link_observations(t.model_export, t.repo_candidates, t.rules))
    return store.refresh(ids, t.hub_repos)


# ---------------------------------------------------------------- integrated tables


def _integrated(spark: SparkSession, root: str) -> Integrated:
    return integrate(Tables(spark, root), persist_links=True, reuse=False)


def integrate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Linked export lines with valid metrics from the refreshed cache (``llm_row``)."""
    return _integrated(spark, root).llm_row


def integrate_repos(spark: SparkSession, root: str) -> DataFrame:
    """The row table rolled up to one row per repository (``llm_repo``)."""
    return _integrated(spark, root).llm_repo


def approx_repo_medians(spark: SparkSession, root: str) -> DataFrame:
    """The repository roll-up with approximate medians, for very large repositories."""
    return rollup.repo_rollup(_integrated(spark, root).llm_row, approx=True)


def analyze_repos(spark: SparkSession, root: str) -> DataFrame:
    """The repository table with population z-scores of six measures (``llm_repo_norm``)."""
    return _integrated(spark, root).llm_repo_norm()


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each stage output of the integration job."""
    it = _integrated(spark, root)
    return quality.row_counts(
        {
            "models": it.models,
            "link_map": it.link_map,
            "linked": it.linked(),
            "cache": it.cache,
            "llm_row": it.llm_row,
            "llm_repo": it.llm_repo,
        }
    )


def consistency_checks(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of both tables, repeated row ids and blank repository ids of the row table."""
    it = _integrated(spark, root)
    rows = it.llm_row
    per_key = rows.groupBy("kaggle_row_id").agg(F.count(F.lit(1)).alias("_n"))
    none = F.lit(None).cast("long")
    parts = [
        rows.agg(
            F.count(F.lit(1)).alias("n_rows"),
            none.alias("n_repos"),
            none.alias("n_duplicate_row_ids"),
            F.count_if(F.col("hf_repo_id").isNull() | (F.trim("hf_repo_id") == "")).alias("null_repo"),
        ),
        it.llm_repo.agg(
            none.alias("n_rows"),
            F.count(F.lit(1)).alias("n_repos"),
            none.alias("n_duplicate_row_ids"),
            none.alias("null_repo"),
        ),
        per_key.agg(
            none.alias("n_rows"),
            none.alias("n_repos"),
            F.count_if(F.col("_n") > 1).alias("n_duplicate_row_ids"),
            none.alias("null_repo"),
        ),
    ]
    # three one-row aggregates stacked, then collapsed into one row
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return stacked.agg(*[F.max(c).cast("long").alias(c) for c in ("n_rows", "n_repos", "n_duplicate_row_ids", "null_repo")])


def list_models(
    spark: SparkSession,
    root: str,
    provider=None,
    min_context_window=None,
    max_context_window=None,
    limit=None,
) -> DataFrame:
    """Integrated rows by optional provider and context-window range, largest window first."""
    return lookups.list_models(_integrated(spark, root).llm_row, provider, min_context_window, max_context_window, limit)


def export_json_records(spark: SparkSession, root: str) -> DataFrame:
    """The default model listing rendered as one JSON object per row, NULLs explicit."""
    from catalink.sources.records import json_records

    return json_records(list_models(spark, root), "kaggle_row_id")


def repo_lookup(spark: SparkSession, root: str, repo_id: str | None = None) -> DataFrame:
    """One repository row; by default the most downloaded repository's id is looked up."""
    repos = _integrated(spark, root).llm_repo
    if repo_id is None:
        first = lookups.top_repos(repos, limit=1).select("hf_repo_id").first()
        repo_id = first["hf_repo_id"] if first else ""
    return lookups.repo_lookup(repos, repo_id)


def repo_detail(spark: SparkSession, root: str, repo_ids: list[str] | None = None) -> DataFrame:
    """Repositories with their observations, one row each, of all repositories or those given."""
    it = _integrated(spark, root)
    return lookups.repo_detail(it.llm_repo, it.llm_row, repo_ids)


def provider_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per provider: linked row count and mean context window, latency, speed and MMLU."""
    return lookups.provider_summary(_integrated(spark, root).llm_row)


def top_repos(spark: SparkSession, root: str, provider=None, limit=None) -> DataFrame:
    """The most downloaded repositories, optionally of one provider."""
    return lookups.top_repos(_integrated(spark, root).llm_repo, provider, limit)


def repo_model_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct linked model names of each repository, ascending."""
    rows = _integrated(spark, root).llm_row
    names = rows.where(F.col("model_name").isNotNull()).select("hf_repo_id", "model_name").distinct()
    grouped = names.groupBy("hf_repo_id").agg(F.array_sort(F.collect_list("model_name")).alias("model_names"))
    all_repos = rows.select("hf_repo_id").distinct()
    return all_repos.join(grouped, "hf_repo_id", "left").select(
        "hf_repo_id",
        F.coalesce("model_names", F.array().cast("array<string>")).alias("model_names"),
        F.size(F.coalesce("model_names", F.array())).cast("long").alias("n_names"),
    )


def context_window_bands(spark: SparkSession, root: str) -> DataFrame:
    """Per context window: rows, repositories and medians of latency, speed, MMLU and downloads."""
    rows = _integrated(spark, root).llm_row.where(F.col("context_window").isNotNull())
    return rows.groupBy("context_window").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("hf_repo_id").alias("n_repos"),
        F.median("latency_sec").cast("double").alias("median_latency_sec"),
        F.median("speed_tokens_per_sec").cast("double").alias("median_speed_tokens_per_sec"),
        F.median("benchmark_mmlu").cast("double").alias("median_benchmark_mmlu"),
        F.median("hf_downloads").cast("double").alias("median_hf_downloads"),
    )


# ---------------------------------------------------------------- analysis


def scatter_context_latency(spark: SparkSession, root: str) -> DataFrame:
    """Context window against latency per integrated row (log x axis)."""
    return stats.scatter_points(_integrated(spark, root).llm_row, "kaggle_row_id", "context_window", "latency_sec")


def scatter_context_speed(spark: SparkSession, root: str) -> DataFrame:
    """Context window against generation speed per integrated row (log x axis)."""
    return stats.scatter_points(
        _integrated(spark, root).llm_row, "kaggle_row_id", "context_window", "speed_tokens_per_sec"
    )


def scatter_context_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Context window against downloads per repository (both axes log)."""
    return stats.scatter_points(
        _integrated(spark, root).llm_repo, "hf_repo_id", "context_window", "hf_downloads", log_x=True, log_y=True
    )


def _rows_with_window(spark: SparkSession, root: str) -> DataFrame:
    return _integrated(spark, root).llm_row.where(F.col("context_window").isNotNull())


def provider_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each trimmed provider among integrated rows with a context window."""
    return stats.value_counts(_rows_with_window(spark, root), "provider")


def keep_top_groups(spark: SparkSession, root: str, n: int = HIST_GROUPS) -> DataFrame:
    """Integrated rows of the ``n`` most frequent providers."""
    rows = _rows_with_window(spark, root).where(F.col("provider").isNotNull())
    return stats.keep_top_groups(rows, "provider", n).select("kaggle_row_id", "provider")


def context_histogram_by_provider(spark: SparkSession, root: str, n: int = HIST_GROUPS) -> DataFrame:
    """Context-window histogram of each of the most frequent providers, over its own range."""
    rows = _rows_with_window(spark, root).where(F.col("provider").isNotNull())
    kept = stats.keep_top_groups(rows, "provider", n)
    return stats.grouped_histogram(kept, "context_window", "provider")


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations among the six repository z-scores."""
    norm = _integrated(spark, root).llm_repo_norm()
    return stats.correlation_matrix(norm, [f"{c}_z" for c in ZSCORE_COLUMNS])


def popularity_regression(spark: SparkSession, root: str) -> DataFrame:
    """OLS of log10 downloads on log10 context window, latency, speed and MMLU per repository.

    Terms are named by their columns: ``intercept``, ``context_window`` (entered as its log10),
    ``latency_sec``, ``speed_tokens_per_sec``, ``benchmark_mmlu``, then ``r2``."""
    repos = _integrated(spark, root).llm_repo.where(
        (F.col("hf_downloads") > 0)
        & (F.col("context_window") > 0)
        & F.col("latency_sec").isNotNull()
        & F.col("speed_tokens_per_sec").isNotNull()
        & F.col("benchmark_mmlu").isNotNull()
    )
    return stats.ols(
        repos,
        F.log10("hf_downloads"),
        {
            "context_window": F.log10("context_window"),
            "latency_sec": F.col("latency_sec"),
            "speed_tokens_per_sec": F.col("speed_tokens_per_sec"),
            "benchmark_mmlu": F.col("benchmark_mmlu"),
        },
    )


def context_effect_by_provider(spark: SparkSession, root: str) -> DataFrame:
    """Within each provider, how strongly a larger context window goes with latency, speed and
    benchmark scores, as rank correlations over the integrated lines."""
    rows = _integrated(spark, root).llm_row.withColumn("provider", utrim("provider"))
    measures = ["latency_sec", "speed_tokens_per_sec", "benchmark_mmlu", "benchmark_chatbot_arena"]
    return stats.rank_correlations(rows, "context_window", measures, "provider")


def popularity_at_measurement(spark: SparkSession, root: str) -> DataFrame:
    """Every linked line with its repository's popularity as known when the line was measured."""
    t = Tables(spark, root)
    lines = link.lines_with_candidates(t.model_export, t.repo_candidates, t.rules, ("measured_at", "context_window"))
    linked = link.link_columns(lines, t.rules).where("hf_repo_id IS NOT NULL").select(
        F.col("line_no").alias("kaggle_row_id"), "hf_repo_id", "measured_at", parse_long("context_window").alias("context_window")
    )
    return popularity_at(linked, t.hub_repos)


def popularity_with_derivatives(spark: SparkSession, root: str) -> DataFrame:
    """Every integrated repository with the copies and fine-tunes derived from it and their downloads,
    which its own download count misses."""
    repos = _integrated(spark, root).llm_repo.select("hf_repo_id", "context_window", "hf_downloads").checkpoint()
    catalog = cat.catalog_latest(Tables(spark, root).hub_repos, ["id", "base_model", "downloads"], then="base_model")
    derived = derivative_downloads(repos.select(F.col("hf_repo_id").alias("id")), catalog)
    return repos.join(derived.withColumnRenamed("id", "hf_repo_id"), "hf_repo_id")


def open_alternatives(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For each closed provider's model, the ``k`` integrated open repositories that perform most like it.

    Differences in context window, latency, speed and benchmark score are measured in deviations
    over all repositories, so that each counts alike."""
    measures = ["context_window", "latency_sec", "speed_tokens_per_sec", "benchmark_mmlu"]
    t = Tables(spark, root)
    closed = t.model_export.where(t.rules.is_closed("provider") & ~is_blank("model"))
    lines = clean.clean_observations(closed).select(matching_form("provider").alias("provider"), matching_form("model_name").alias("model"), *measures)
    models = lines.groupBy("provider", "model").agg(F.max("context_window").alias("context_window"), *[F.median(m).alias(m) for m in measures[1:]])
    repos = _integrated(spark, root).llm_repo.select("hf_repo_id", "hf_downloads", *measures).checkpoint()
    scales = {c: deviation for c, _, deviation in stats.ZScoreModel.fit(repos, measures).stats}
    found = k_nearest(models, repos, ["provider", "model"], scales, k, [F.desc("hf_downloads"), F.col("hf_repo_id")])
    return found.select("provider", "model", "rank", "hf_repo_id", "distance")


def link_rate_by_provider(spark: SparkSession, root: str) -> DataFrame:
    """Per trimmed provider: lines, linked lines, integrated lines and the link rate."""
    return (
        _reasons(Tables(spark, root))
        .groupBy(utrim("provider").alias("provider"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count("hf_repo_id").alias("n_linked"),
            F.count_if(F.col("reason") == "integrated").alias("n_integrated"),
        )
        .withColumn("link_rate", F.col("n_linked") / F.col("n_lines"))
    )


def unlinked_reasons(spark: SparkSession, root: str) -> DataFrame:
    """For every line, the first reason it did or did not reach the row table."""
    return _reasons(Tables(spark, root)).select("line_no", "reason", "hf_repo_id")


def _reasons(t: Tables) -> DataFrame:
    """Every line's provider, link and reason. Only linked lines meet the cache: the others would
    all have the same NULL key."""
    joined = link.link_columns(link.lines_with_candidates(t.model_export, t.repo_candidates, t.rules), t.rules).select(
        "line_no", "provider", "closed", "has_record", "n_candidates", "n_eligible", "hf_repo_id",
    )
    # the linked lines feed both the cache refresh and the reasons
    ensure_checkpoint_dir(t.spark)
    joined = joined.checkpoint()
    cache = enrich.refreshed_cache(linked_ids(joined), t.metrics_cache, t.hub_repos)
    linked = joined.where("hf_repo_id IS NOT NULL").join(cache.select("hf_repo_id", "hf_status", "hf_downloads"), "hf_repo_id", "left")
    with_cache = linked.unionByName(joined.where("hf_repo_id IS NULL"), allowMissingColumns=True)
    reason = (
        F.when(F.col("closed"), "closed_provider")
        .when(~F.col("has_record"), "no_search_record")
        .when(F.coalesce(F.col("n_candidates"), F.lit(0)) <= 0, "no_candidates")
        .when(F.col("n_eligible") == 0, "none_eligible")
        .when(F.coalesce(F.col("hf_status"), F.lit("")) != "ok", "metrics_failed")
        .when(F.col("hf_downloads").isNull(), "no_downloads")
        .otherwise("integrated")
    )
    return with_cache.select("line_no", "provider", reason.alias("reason"), "hf_repo_id")
