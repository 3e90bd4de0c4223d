"""Jobs that write: round trips, publishing, the end-to-end run, sketches and the classifier.

Outputs go to a fresh folder below the session's checkpoint folder; each job returns what it wrote,
read back from storage, so callers see exactly the stored result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalink import schemas
from catalink.functions.text import matching_form, utrim
from catalink.operators import catalog as cat
from catalink.operators import clean, enrich, link, lookups, quality, rollup, search, stats
from catalink.operators.classify import OpenSourceModel, holdout_accuracy
from catalink.operators.lineage import derivative_counts as _derivative_counts
from catalink.operators.lineage import derivative_lineage as _derivative_lineage
from catalink.plans.integration import integrate
from catalink.presets import DEFAULT_LIMIT, ZSCORE_COLUMNS
from catalink.session import work_dir
from catalink.sources.files import csv_scan, csv_sink, keyed_json_scan, keyed_json_sink
from catalink.sources.store import VersionedTables
from catalink.sources.tables import Tables


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """The row-level table written as headed CSV with a byte-order mark and read back typed."""
    path = f"{work_dir(spark, 'csv')}/llm_row"
    csv_sink(integrate(Tables(spark, root), persist_links=True, reuse=False).llm_row, path, bom=True)
    return csv_scan(spark, path, schemas.LLM_ROW)


def keyed_json_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """The cache (without ``cached_at``) written as keyed JSON documents and read back as rows."""
    path = f"{work_dir(spark, 'keyed-json')}/metrics"
    entries = Tables(spark, root).metrics_cache.select(*schemas.CACHE_ENTRY.fieldNames())
    keyed_json_sink(entries, "hf_repo_id", path)
    return keyed_json_scan(spark, path, schemas.CACHE_ENTRY, "hf_repo_id")


def lookup_layout(llm_row: DataFrame, llm_repo: DataFrame) -> dict[str, DataFrame]:
    """Lay out the published tables for lookups, so that Parquet statistics prune their scans: rows
    by provider and context window, a second copy of them by repository, and repositories by id. The
    row id among the range keys lets a frequent value fill several partitions."""
    by_provider, by_repo = ["provider", "context_window", "kaggle_row_id"], ["hf_repo_id", "kaggle_row_id"]
    return {
        "llm_row": llm_row.repartitionByRange(*by_provider).sortWithinPartitions(*by_provider),
        "llm_row_by_repo": llm_row.repartitionByRange(*by_repo).sortWithinPartitions(*by_repo),
        "llm_repo": llm_repo.repartitionByRange("hf_repo_id").sortWithinPartitions("hf_repo_id"),
    }


def publish(spark: SparkSession, llm_row: DataFrame, llm_repo: DataFrame, path: str) -> DataFrame:
    """Check both keys, then replace ``llm_row`` and ``llm_repo`` together as a new version."""
    rows = clean.cast_integer_key(llm_row, "kaggle_row_id")
    quality.require_unique_key(rows, "kaggle_row_id", "llm_row")
    quality.require_unique_key(llm_repo, "hf_repo_id", "llm_repo")
    published = VersionedTables(spark, path)
    version = published.publish(lookup_layout(rows, llm_repo))
    counts = [
        published.read(name, version).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name in ("llm_row", "llm_repo")
    ]
    return reduce(DataFrame.unionByName, counts)


def publish_tables(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Integrate, validate and publish the row and repository tables; their published row counts.

    ``path`` is the folder whose published tables are replaced; by default a new one.
    """
    return publish_integrated(Tables(spark, root), path or work_dir(spark, "published"))


def publish_integrated(tables: Tables, path: str) -> DataFrame:
    it = integrate(tables, persist_links=True)
    counts = publish(tables.spark, it.llm_row, it.llm_repo, path)
    it.release()
    return counts


class PublishedLookups:
    """Lookups over the tables published last under a folder; nothing is integrated again."""

    def __init__(self, spark: SparkSession, path: str):
        tables = VersionedTables(spark, path)
        version = tables.current()
        self.llm_row, self.by_repo, self.llm_repo = (tables.read(n, version) for n in ("llm_row", "llm_row_by_repo", "llm_repo"))

    def list_models(self, **filters) -> DataFrame:
        return lookups.list_models(self.llm_row, **filters)

    def repo_lookup(self, repo_id: str) -> DataFrame:
        return lookups.repo_lookup(self.llm_repo, repo_id)

    def repo_detail(self, repo_ids: list[str] | None = None) -> DataFrame:
        return lookups.repo_detail(self.llm_repo, self.by_repo, repo_ids)

    def provider_summary(self) -> DataFrame:
        return lookups.provider_summary(self.llm_row)

    def top_repos(self, **filters) -> DataFrame:
        return lookups.top_repos(self.llm_repo, **filters)

    def list_models_by_provider(self, min_context_window: int, limit: int = DEFAULT_LIMIT) -> DataFrame:
        """``list_models`` for every provider at once, with the repository's row count and downloads:
        the rows stored under the provider's trimmed name, ranked by ``pos``."""
        rows = self.llm_row.where((F.col("context_window") >= min_context_window) & (F.col("provider") == utrim("provider")) & (F.col("provider") != ""))
        order = Window.partitionBy("provider").orderBy(F.desc("context_window"), "kaggle_row_id")
        ranked = rows.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= limit)
        repos = self.llm_repo.select("hf_repo_id", "n_kaggle_rows", "hf_downloads")
        return ranked.drop("hf_downloads").join(repos, "hf_repo_id").select(
            F.col("provider").alias("lookup_provider"), "pos", "kaggle_row_id", "model_name", "context_window", "hf_repo_id", "n_kaggle_rows", "hf_downloads"
        )


def integrate_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    """Clean, link, refresh a stored cache, build, roll up, normalise and analyse; write every
    output (the quarantined lines beside the cleaned models table) and return ``output, n_rows,
    path`` for each."""
    t = Tables(spark, root)
    out = work_dir(spark, "integration")
    store = enrich.MetricsCache(spark, f"{out}/metrics_cache")
    store.seed(t.metrics_cache)
    it = integrate(t, cache_store=store, persist_links=True)
    written: dict[str, str] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        """Write one output and continue from the stored copy, which cuts the lineage."""
        path = f"{out}/{name}"
        df.write.mode("errorifexists").parquet(path)
        written[name] = path
        return spark.read.parquet(path)

    write("models", it.models)
    write("quarantine", quality.quarantine_bad_measures(t.model_export))
    write("link_map", it.link_map)
    rows = write("llm_row", it.llm_row)
    repos = write("llm_repo", rollup.repo_rollup(rows))
    norm = write("llm_repo_norm", stats.zscore(repos, ZSCORE_COLUMNS))
    rows_cw = rows.where(F.col("context_window").isNotNull()).where(F.col("provider").isNotNull())
    write("scatter_context_latency", stats.scatter_points(rows, "kaggle_row_id", "context_window", "latency_sec"))
    write("scatter_context_speed", stats.scatter_points(rows, "kaggle_row_id", "context_window", "speed_tokens_per_sec"))
    write("scatter_context_downloads", stats.scatter_points(repos, "hf_repo_id", "context_window", "hf_downloads", True, True))
    write(
        "context_histogram_by_provider",
        stats.grouped_histogram(stats.keep_top_groups(rows_cw, "provider"), "context_window", "provider"),
    )
    write("correlation_matrix", stats.correlation_matrix(norm, [f"{c}_z" for c in ZSCORE_COLUMNS]))
    it.release()
    parts = []
    for name, path in written.items():
        parts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("output"), "n_rows", F.lit(path).alias("path")
            )
        )
    parts.append(
        store.read().agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit("metrics_cache").alias("output"), "n_rows", F.lit(f"{out}/metrics_cache").alias("path")
        )
    )
    return reduce(DataFrame.unionByName, parts)


def derivative_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Root ancestor and depth of every catalog repository along ``base_model`` links."""
    latest = cat.catalog_latest(Tables(spark, root).hub_repos, ["id", "base_model", "crawled_at", "downloads", "likes"])
    return _derivative_lineage(latest)


def derivative_counts(spark: SparkSession, root: str) -> DataFrame:
    """Direct and indirect derivative counts of every catalog repository."""
    latest = cat.catalog_latest(Tables(spark, root).hub_repos, ["id", "base_model", "crawled_at", "downloads", "likes"])
    return _derivative_counts(latest)


def approx_distinct_queries(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct search texts and distinct linked repositories."""
    t = Tables(spark, root)
    queries = search.search_query(t.model_export, t.rules).select(F.lit("q").alias("kind"), F.col("query").alias("v"))
    repos = link.link_observations(t.model_export, t.repo_candidates, t.rules).select(
        F.lit("r").alias("kind"), F.col("hf_repo_id").alias("v")
    )
    both = queries.unionByName(repos)
    return both.agg(
        F.approx_count_distinct(F.when(F.col("kind") == "q", F.col("v")), rsd).cast("long").alias("n_queries"),
        F.approx_count_distinct(F.when(F.col("kind") == "r", F.col("v")), rsd).cast("long").alias("n_repos"),
    )


def approx_heavy_models(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Normalised model names making up at least ``share`` of non-NULL names, with their counts.

    Counting by name combines map-side, so even a name holding a third of all lines costs one
    partial count per task; the counts are exact, well inside the required error.
    """
    names = Tables(spark, root).model_export.select(matching_form("model").alias("model")).where(
        F.col("model").isNotNull()
    )
    counts = names.groupBy("model").agg(F.count(F.lit(1)).alias("n_est"))
    total = counts.agg(F.sum("n_est").alias("n")).first()["n"] or 0
    return counts.where(F.col("n_est") >= F.lit(share * total))


def open_source_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit the open-source classifier on the cleaned export and score every line."""
    models = clean.clean_observations(Tables(spark, root).model_export)
    return OpenSourceModel.fit(models).score(models)


def classifier_holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy of the open-source classifier next to the majority-class baseline:
    ``n, accuracy, baseline``. Accuracy near the baseline means the measures carry little signal."""
    models = clean.clean_observations(Tables(spark, root).model_export)
    scored = OpenSourceModel.fit(models).score(models)
    return holdout_accuracy(scored)
