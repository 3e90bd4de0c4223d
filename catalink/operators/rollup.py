"""Roll-up of the row-level table to one row per repository.

All 19 aggregates run in one ``groupBy``. ``mode`` and ``median`` keep a map of distinct values
per group, merged across partitions, so a hot repository costs memory in its number of distinct
values, not rows. ``approx=True`` swaps the exact medians for ``percentile_approx`` sketches of
bounded size, for repositories too large for exact medians.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalink.operators.enrich import attach_metrics, valid_metrics
from catalink.presets import MAX_MEASURES, MEASURE_NAMES, METRIC_COLUMNS
from catalink.schemas import LLM_REPO

# Rank accuracy of the approximate medians: relative rank error 1 / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def first_by_order(value: str, order: str) -> Column:
    """The first non-NULL ``value`` in ``order`` (rows with a NULL value are skipped)."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def repo_rollup_with_cache(lines: DataFrame, cache: DataFrame) -> DataFrame:
    """The same roll-up from linked lines without metrics.

    Metrics and their validity depend on the repository alone, so the lines are aggregated first and
    the cache is joined to one row per repository; a hot repository never meets in one task.
    """
    empty = {m: F.lit(None).cast("string" if m == "hf_status" else "bigint") for m in METRIC_COLUMNS}
    rolled = repo_rollup(lines.withColumns(empty)).drop(*METRIC_COLUMNS)
    return valid_metrics(attach_metrics(rolled, cache)).select(*LLM_REPO.fieldNames())


def repo_rollup(rows: DataFrame, key: str = "hf_repo_id", approx: bool = False, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One row per repository: provider mode, row count, maxima, medians and first status."""
    aggs = {"provider": "mode(provider, true)", "n_kaggle_rows": "count(kaggle_row_id)"}
    for m in MEASURE_NAMES:
        if m in MAX_MEASURES:
            aggs[m] = f"max({m})"
        elif approx:
            aggs[m] = f"percentile_approx(CAST({m} AS DOUBLE), 0.5, {accuracy})"
        else:
            aggs[m] = f"median({m})"
    # the first non-NULL status in row order: rows without a status have no ordering value
    aggs["hf_status"] = "min_by(hf_status, CASE WHEN hf_status IS NOT NULL THEN kaggle_row_id END)"
    for m in ("hf_likes", "hf_downloads", "hf_downloads_all_time"):
        aggs[m] = f"max({m})"
    types = {f.name: f.dataType.simpleString() for f in LLM_REPO.fields}
    exprs = [F.expr(f"CAST({e} AS {types[n]}) AS {n}") for n, e in aggs.items()]
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(*exprs)

