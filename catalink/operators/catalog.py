"""Catalog maintenance: latest row per repository, merges of new crawls and namespace roll-ups.

"Latest" means the row with the greatest ``(crawled_at, downloads, likes)``, NULLs lowest. It is
computed with ``max_by`` in an aggregation rather than a window: Spark combines rows map-side
before the shuffle, so an id crawled millions of times never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LATEST_ORDER = ("crawled_at", "downloads", "likes")


def latest_order() -> Column:
    """The ordering of crawl rows of one id: newest crawl, then most downloads, then most likes."""
    return F.struct(*[F.col(c) for c in LATEST_ORDER])


def catalog_latest(hub_repos: DataFrame, columns: list[str] | None = None, key: str = "id", then: str | None = None) -> DataFrame:
    """One row per ``key``: its latest crawl row, keeping ``columns`` (all by default). ``then`` names the
    column that decides between rows that tie, the greatest value first."""
    keep = [c for c in (columns or hub_repos.columns) if c != key]
    latest = hub_repos.groupBy(key).agg(F.max_by(F.struct(*keep), F.struct(*LATEST_ORDER, *[then] * bool(then))).alias("_r"))
    return latest.select(key, *[F.col(f"_r.{c}").alias(c) for c in keep])


def namespace_of(repo_id: str | Column) -> Column:
    """The id text before the first ``/``."""
    c = F.col(repo_id) if isinstance(repo_id, str) else repo_id
    return F.substring_index(c, "/", 1)


def namespace_popularity(catalog: DataFrame) -> DataFrame:
    """Namespaces by total recent downloads of their repositories (most first, then by name)."""
    return (
        catalog.groupBy(namespace_of("id").alias("namespace"))
        .agg(
            F.count(F.lit(1)).alias("n_repos"),
            F.coalesce(F.sum("downloads"), F.lit(0)).cast("long").alias("total_downloads"),
            F.max("downloads").alias("max_downloads"),
        )
        .orderBy(F.col("total_downloads").desc(), F.col("namespace").asc())
    )
