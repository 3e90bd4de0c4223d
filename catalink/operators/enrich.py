"""Incremental enrichment through a metrics cache.

The cache holds one entry per repository id, including failed lookups, and is never updated: a
refresh only adds entries for linked ids it does not hold yet. Lookups read a catalog snapshot
(the latest crawl row per id) instead of calling a remote service.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.functions.text import utrim
from catalink.operators.catalog import catalog_latest
from catalink.schemas import CACHE_ENTRY, METRICS_CACHE
from catalink.sources.store import BatchStore

CACHE_COLUMNS = METRICS_CACHE.fieldNames()
ENTRY_COLUMNS = CACHE_ENTRY.fieldNames()


def drop_unlinked(df: DataFrame) -> DataFrame:
    """Trim the repository id and drop rows where it is NULL or blank."""
    trimmed = df.withColumn("hf_repo_id", utrim("hf_repo_id"))
    return trimmed.where(F.col("hf_repo_id") != "")


def distinct_linked_repos(link_map: DataFrame) -> DataFrame:
    """Distinct non-NULL repository ids of the link map with the number of lines linked to each."""
    return (
        link_map.where(F.col("hf_repo_id").isNotNull())
        .groupBy("hf_repo_id")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def cache_misses(repo_ids: DataFrame, cache: DataFrame) -> DataFrame:
    """Ids without a cache entry of exactly that id, whatever the status of cached entries."""
    return repo_ids.select("hf_repo_id").join(cache.select("hf_repo_id"), "hf_repo_id", "left_anti")


def status_of(code: str = "status_code") -> F.Column:
    """``ok`` for 200, ``http_<code>`` otherwise; an id absent from the catalog is ``http_404``."""
    c = F.col(code)
    return F.when(c == 200, F.lit("ok")).otherwise(F.concat(F.lit("http_"), F.coalesce(c, F.lit(404)).cast("string")))


def lookup_metrics(repo_ids: DataFrame, hub_repos: DataFrame) -> DataFrame:
    """One entry per id from its latest crawl row: ``ok`` with three metrics, or ``http_<code>``."""
    # crawl rows combine map-side before they meet the ids, so an id crawled very often fills no task
    latest = catalog_latest(hub_repos, ["id", "status_code", "likes", "downloads", "downloadsAllTime", "crawled_at"])
    found = repo_ids.select("hf_repo_id").join(
        latest.withColumnRenamed("id", "hf_repo_id").withColumn("_found", F.lit(True)), "hf_repo_id", "left"
    )
    ok = F.col("_found") & (F.col("status_code") == 200)
    return found.select(
        "hf_repo_id",
        F.when(F.col("_found").isNull(), F.lit("http_404")).otherwise(status_of()).alias("hf_status"),
        F.when(ok, F.col("likes")).alias("hf_likes"),
        F.when(ok, F.col("downloads")).alias("hf_downloads"),
        F.when(ok, F.col("downloadsAllTime")).alias("hf_downloads_all_time"),
    )


def new_cache_entries(linked_ids: DataFrame, cache: DataFrame, hub_repos: DataFrame, cached_at: dt.datetime) -> DataFrame:
    """Entries for linked ids the cache lacks, stamped with ``cached_at``."""
    misses = cache_misses(linked_ids.select("hf_repo_id").distinct(), cache)
    return lookup_metrics(misses, hub_repos).withColumn("cached_at", F.lit(cached_at).cast("timestamp"))


def refreshed_cache(linked_ids: DataFrame, cache: DataFrame, hub_repos: DataFrame, cached_at: dt.datetime | None = None) -> DataFrame:
    """The cache after a refresh, without storing it: every entry kept, missing ids added once."""
    cached_at = cached_at or dt.datetime.now(dt.timezone.utc)
    new = new_cache_entries(linked_ids, cache, hub_repos, cached_at)
    return cache.select(*CACHE_COLUMNS).unionByName(new.select(*CACHE_COLUMNS))


def renewed_cache(cache: DataFrame, hub_repos: DataFrame) -> DataFrame:
    """The cache with every entry that has a newer crawl brought up to date, whatever its status.

    Unlike a refresh, this replaces entries: successes and earlier failures both take the values and
    the time of the id's latest crawl with a status. Entries without a newer crawl stay unchanged, and
    none is added or removed.
    """
    crawls = hub_repos.where(F.col("status_code").isNotNull()).withColumnRenamed("id", "hf_repo_id")
    order = F.struct("crawled_at", "downloads", "likes", "downloadsAllTime", -F.col("status_code"))
    row = F.struct("crawled_at", "status_code", "likes", "downloads", "downloadsAllTime")
    newest = crawls.groupBy("hf_repo_id").agg(F.max_by(row, order).alias("new"))
    newer, ok = F.col("new.crawled_at") > F.col("cached_at"), F.col("new.status_code") == 200
    values = {"hf_status": status_of("new.status_code"), "cached_at": F.col("new.crawled_at")}
    for name, source in (("hf_likes", "likes"), ("hf_downloads", "downloads"), ("hf_downloads_all_time", "downloadsAllTime")):
        values[name] = F.when(ok, F.col(f"new.{source}"))
    renewed = {name: F.when(newer, value).otherwise(F.col(name)) for name, value in values.items()}
    return cache.join(newest, "hf_repo_id", "left").withColumns(renewed).select(*CACHE_COLUMNS)


class MetricsCache:
    """The stored cache: a ``BatchStore`` of entries that only ever grows."""

    def __init__(self, spark, path: str):
        self.store = BatchStore(spark, path, METRICS_CACHE)

    def read(self) -> DataFrame:
        return self.store.read()

    def seed(self, entries: DataFrame) -> bool:
        """Store an existing cache snapshot as the first batch (once; later calls do nothing)."""
        return self.store.commit(entries.select(*CACHE_COLUMNS), "00000-seed")

    def refresh(
        self,
        linked_ids: DataFrame,
        hub_repos: DataFrame,
        n_batches: int = 1,
        cached_at: dt.datetime | None = None,
    ) -> DataFrame:
        """Add entries for linked ids not cached yet, committing them in ``n_batches`` atomic batches.

        The new entries are computed against the committed cache, checkpointed once, and split by
        a hash of the id. A run stopped after some batches is resumed by calling ``refresh`` again:
        ids stored before the stop are no longer misses, so they are neither looked up again nor
        duplicated. Returns the stored cache.
        """
        cached_at = cached_at or dt.datetime.now(dt.timezone.utc)
        stamp = cached_at.strftime("%Y%m%dT%H%M%S%f")
        new = new_cache_entries(linked_ids, self.read(), hub_repos, cached_at)
        new = new.withColumn("_batch", F.pmod(F.xxhash64("hf_repo_id"), F.lit(n_batches))).checkpoint()
        for b in range(n_batches):
            self.store.commit(new.where(F.col("_batch") == b).drop("_batch"), f"{stamp}-{b:05d}")
        return self.read()


def attach_metrics(df: DataFrame, cache: DataFrame) -> DataFrame:
    """Many-to-one left join with the cache on the repository id."""
    return df.join(cache.select(*ENTRY_COLUMNS), "hf_repo_id", "left")


def valid_metrics(df: DataFrame) -> DataFrame:
    """Rows whose cache entry is ``ok`` with non-NULL downloads (zero downloads pass)."""
    return df.where((F.col("hf_status") == "ok") & F.col("hf_downloads").isNotNull())


def cache_staleness(cache: DataFrame, hub_repos: DataFrame) -> DataFrame:
    """Cached downloads of ``ok`` entries against the latest crawl: difference and age in days."""
    ok = cache.where(F.col("hf_status") == "ok")
    latest = catalog_latest(hub_repos, ["id", "downloads", "likes", "crawled_at"])
    joined = ok.join(
        latest.withColumnRenamed("id", "hf_repo_id"), "hf_repo_id"
    )
    age_micros = F.unix_micros("crawled_at") - F.unix_micros("cached_at")
    return joined.select(
        "hf_repo_id",
        "hf_downloads",
        F.col("downloads").alias("current_downloads"),
        (F.col("downloads") - F.col("hf_downloads")).alias("delta"),
        # whole days, truncated toward zero
        (age_micros / F.lit(86_400_000_000)).cast("long").alias("age_days"),
    )
