"""The integration job: raw export to the row-level and repository-level tables.

Steps: clean the export, link every line from its recorded candidates, refresh the metrics cache
for newly linked repositories, keep linked lines with valid metrics (``llm_row``), roll them up
per repository (``llm_repo``) and standardise six measures (``llm_repo_norm``). Everything is one
lazy plan; the tables it forks on are persisted, and ``release`` drops them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.operators.enrich import (
    MetricsCache,
    attach_metrics,
    drop_unlinked,
    refreshed_cache,
    valid_metrics,
)
from catalink.operators.link import linked_models
from catalink.operators.rollup import repo_rollup_with_cache
from catalink.operators.stats import ZScoreModel
from catalink.presets import ZSCORE_COLUMNS
from catalink.schemas import LLM_ROW
from catalink.session import ensure_checkpoint_dir
from catalink.sources.tables import Tables


@dataclass
class Integrated:
    """The derived datasets of one integration run."""

    models: DataFrame
    link_map: DataFrame
    cache: DataFrame
    llm_row: DataFrame
    llm_repo: DataFrame
    lines: DataFrame | None = None

    def linked(self) -> DataFrame:
        return self.link_map.where(F.col("hf_repo_id").isNotNull())

    def llm_repo_norm(self) -> DataFrame:
        return ZScoreModel.fit(self.llm_repo, ZSCORE_COLUMNS).transform(self.llm_repo)

    def release(self) -> None:
        """Drop the cached copies kept where the plan forks."""
        for df in (self.lines, self.llm_row, self.llm_repo):
            if df is not None:
                df.unpersist()


def linked_ids(link_map: DataFrame) -> DataFrame:
    """Distinct non-NULL repository ids of a link map."""
    return link_map.where(F.col("hf_repo_id").isNotNull()).select("hf_repo_id").distinct()


def integrate(
    tables: Tables,
    cache_store: MetricsCache | None = None,
    cached_at: dt.datetime | None = None,
    persist_links: bool = False,
    reuse: bool = True,
) -> Integrated:
    """Run cleaning, linking, cache refresh, the row table and the roll-up.

    Without ``cache_store`` the refresh is computed but not stored (``metrics_cache`` plus the new
    entries); with one, the new entries are committed to the store before the row table is built.

    Each line is cleaned and linked in one pass over the export joined with its recorded
    candidates. That linked table feeds both the refresh and the row table, and the row and
    repository tables feed the statistics, whose plans branch several times, so with ``reuse``
    all three are persisted (memory, spilling to disk) where the plan forks; ``persist_links``
    checkpoints the linked table instead, cutting lineage.
    """
    export = tables.model_export
    linked = linked_models(export, tables.repo_candidates, tables.rules)
    if persist_links:
        ensure_checkpoint_dir(tables.spark)
        linked = linked.checkpoint()
    elif reuse:
        linked = linked.persist(StorageLevel.MEMORY_AND_DISK)
    link_map = linked.select("kaggle_row_id", "model_name", "provider", "hf_repo_id")
    models = linked.drop("hf_repo_id")
    ids = linked_ids(link_map)
    if cache_store is None:
        cache = refreshed_cache(ids, tables.metrics_cache, tables.hub_repos, cached_at)
    else:
        cache = cache_store.refresh(ids, tables.hub_repos, cached_at=cached_at)
    lines = drop_unlinked(linked)
    llm_row = valid_metrics(attach_metrics(lines, cache)).select(*LLM_ROW.fieldNames())
    if reuse:
        llm_row = llm_row.persist(StorageLevel.MEMORY_AND_DISK)
    llm_repo = repo_rollup_with_cache(lines, cache)
    if reuse:
        llm_repo = llm_repo.persist(StorageLevel.MEMORY_AND_DISK)
    return Integrated(models, link_map, cache, llm_row, llm_repo, linked)
