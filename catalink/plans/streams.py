"""Streaming jobs over a folder of input tables: each runs to the end of the available input,
in a fresh sink and checkpoint folder, and returns the sink's contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalink.session import work_dir
from catalink.sources.tables import Tables
from catalink.streaming import jobs as stream


def _table(root: str, name: str) -> str:
    """The table as a file-stream path; a one-character glob lets the stream source accept a
    single Parquet file as well as a folder of them."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def stream_late_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine export lines that arrived more than seven days after measurement."""
    out = work_dir(spark, "late-lines")
    stream.run(stream.start_late_lines(spark, _table(root, "model_export"), f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table")


def stream_daily_provider_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-provider counts of export lines that arrived within seven days."""
    out = work_dir(spark, "daily-counts")
    stream.run(stream.start_daily_counts(spark, _table(root, "model_export"), f"{out}/table", f"{out}/checkpoint"))
    return stream.read_daily_counts(spark, f"{out}/table")


def stream_link_observations(spark: SparkSession, root: str) -> DataFrame:
    """The link map of arriving export lines, appended exactly once."""
    t = Tables(spark, root)
    out = work_dir(spark, "link-map")
    query = stream.start_link_map(
        spark, _table(root, "model_export"), t.repo_candidates, t.rules, f"{out}/table", f"{out}/checkpoint"
    )
    stream.run(query)
    return stream.read_link_map(spark, f"{out}/table")


def stream_catalog_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The catalog kept current from arriving crawl rows."""
    out = work_dir(spark, "catalog")
    stream.run(stream.start_catalog_upsert(spark, _table(root, "hub_repos"), f"{out}/table", f"{out}/checkpoint"))
    return stream.read_catalog(spark, f"{out}/table")
