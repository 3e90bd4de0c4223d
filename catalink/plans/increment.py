"""Integrated tables that take in newly arrived export lines without integrating earlier ones again.

The row table grows by the new lines and the cache by the newly linked repositories. Beside the rows,
each batch stores how often its values occur per repository. Repositories with lines in the batch are
rolled up anew from these counts, without reading stored rows; all others keep their row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.operators.enrich import MetricsCache, attach_metrics, drop_unlinked, valid_metrics
from catalink.operators.link import linked_models
from catalink.operators.search import salted_join
from catalink.operators.value_counts import rollup_from_counts, value_counts_by_repo
from catalink.plans.integration import linked_ids
from catalink.schemas import LLM_ROW, VALUE_COUNTS
from catalink.session import ensure_checkpoint_dir
from catalink.sources.store import BatchStore, VersionedTables
from catalink.sources.tables import Tables


class IntegratedStore:
    """The stored row table, repository table and metrics cache below one folder.

    Batches may come in any order and again: lines are known by their number, so none counts twice.
    A run that stopped half-way is completed by adding its batch again. One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        ensure_checkpoint_dir(spark)
        self.cache = MetricsCache(spark, f"{path}/metrics_cache")
        self.rows = BatchStore(spark, f"{path}/llm_row", LLM_ROW)
        self.counts = BatchStore(spark, f"{path}/value_counts", VALUE_COUNTS)
        self.repos = VersionedTables(spark, f"{path}/llm_repo")

    def read_repos(self) -> DataFrame:
        """The repository table after the batches added so far."""
        return self.repos.read("llm_repo")

    def add(self, tables: Tables) -> None:
        """Take in the lines of ``tables.model_export``, linked from their recorded candidates.

        The first call seeds the cache with ``tables.metrics_cache``. Candidates and the numbers of stored
        rows are read only between the smallest and largest line number of the batch.
        """
        self.cache.seed(tables.metrics_cache)
        ends = tables.model_export.agg(F.min("line_no").alias("first"), F.max("line_no").alias("last")).first()
        near = lambda df, key: df.where(F.col(key).between(ends["first"], ends["last"]))
        lines = drop_unlinked(linked_models(tables.model_export, near(tables.repo_candidates, "line_no"), tables.rules)).checkpoint()
        cache = self.cache.refresh(linked_ids(lines), tables.hub_repos)
        batch = valid_metrics(attach_metrics(lines, cache)).select(*LLM_ROW.fieldNames()).checkpoint()

        stored = near(self.rows.read(), "kaggle_row_id").select("kaggle_row_id")
        new = batch.join(stored, "kaggle_row_id", "left_anti").checkpoint()
        if not new.isEmpty():
            # counts without rows of the same name come from a run that stopped in between, and don't count
            name = uuid.uuid4().hex
            self.counts.commit(value_counts_by_repo(new), name)
            self.rows.commit(new, name)

        changed = batch.select("hf_repo_id").distinct()
        counts = self.counts.read(self.rows.batches())
        rolled = rollup_from_counts(salted_join(counts, changed, ["hf_repo_id"], "left_semi", "value"), cache)
        if self.repos.current() is not None:
            rolled = self.read_repos().join(changed, "hf_repo_id", "left_anti").unionByName(rolled)
        self.repos.publish({"llm_repo": rolled})
