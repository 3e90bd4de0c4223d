"""Parameterised lookups over the published tables.

Parameters become Column predicates, so Spark pushes them into the Parquet scan, and every sort
ends with the unique key so results are deterministic. A sort followed by a limit is planned as a
top-k (``TakeOrderedAndProject``), not a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalink.presets import DEFAULT_LIMIT, MAX_LIMIT

LIST_COLUMNS = [
    "kaggle_row_id",
    "model_name",
    "provider",
    "context_window",
    "latency_sec",
    "speed_tokens_per_sec",
    "benchmark_mmlu",
    "benchmark_chatbot_arena",
    "hf_repo_id",
    "hf_status",
    "hf_likes",
    "hf_downloads",
    "hf_downloads_all_time",
]
CHILD_COLUMNS = LIST_COLUMNS[:8]


def parse_limit(value: object, default: int = DEFAULT_LIMIT, cap: int = MAX_LIMIT) -> int:
    """The default for missing, non-integer or non-positive values; at most ``cap``."""
    try:
        n = int(str(value).strip()) if value is not None else default
    except ValueError:
        return default
    if n <= 0:
        return default
    return min(n, cap)


def parse_bound(value: object, name: str) -> int | None:
    """An inclusive integer bound, or None when absent; anything else is a ``ValueError``."""
    if value is None or (isinstance(value, str) and value.strip() == ""):
        return None
    if isinstance(value, bool):
        raise ValueError(f"{name} must be an integer")
    if isinstance(value, int):
        return value
    try:
        return int(str(value).strip())
    except ValueError:
        raise ValueError(f"{name} must be an integer, got {value!r}") from None


def _provider_filter(df: DataFrame, provider: object) -> DataFrame:
    if provider is None:
        return df
    p = str(provider).strip()
    return df.where(F.col("provider") == p) if p else df


def list_models(
    llm_row: DataFrame,
    provider: object = None,
    min_context_window: object = None,
    max_context_window: object = None,
    limit: object = None,
) -> DataFrame:
    """Rows by optional provider and inclusive context-window range, largest window first."""
    lo = parse_bound(min_context_window, "min_context_window")
    hi = parse_bound(max_context_window, "max_context_window")
    df = _provider_filter(llm_row, provider)
    if lo is not None:
        df = df.where(F.col("context_window") >= lo)
    if hi is not None:
        df = df.where(F.col("context_window") <= hi)
    return (
        df.select(*LIST_COLUMNS)
        .orderBy(F.col("context_window").desc_nulls_last(), F.col("kaggle_row_id").asc())
        .limit(parse_limit(limit))
    )


def repo_lookup(llm_repo: DataFrame, repo_id: str) -> DataFrame:
    """The repository row of one trimmed id, or no rows."""
    return llm_repo.where(F.col("hf_repo_id") == str(repo_id).strip()).limit(1)


def repo_detail(llm_repo: DataFrame, llm_row: DataFrame, repo_ids: list[str] | None = None) -> DataFrame:
    """One row per repository and observation, of all repositories or those given.

    The repository's columns come first, then ``pos`` (from 1, largest context window first) and the
    observation's own columns with the prefix ``row_``; a repository without any has one row of NULLs.
    """
    rows = llm_row.select("hf_repo_id", *[F.col(c).alias(f"row_{c}") for c in CHILD_COLUMNS])
    if repo_ids is not None:
        wanted = F.col("hf_repo_id").isin([i.strip() for i in repo_ids])
        llm_repo, rows = llm_repo.where(wanted), rows.where(wanted)
    order = Window.partitionBy("hf_repo_id").orderBy(F.col("row_context_window").desc_nulls_last(), "row_kaggle_row_id")
    rows = rows.select("hf_repo_id", F.row_number().over(order).alias("pos"), *rows.columns[1:])
    return llm_repo.join(rows, "hf_repo_id", "left")


def provider_summary(llm_row: DataFrame) -> DataFrame:
    """Per stored provider value: row count and four means, largest count first."""
    return (
        llm_row.groupBy("provider")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("context_window").alias("avg_context_window"),
            F.avg("latency_sec").alias("avg_latency_sec"),
            F.avg("speed_tokens_per_sec").alias("avg_speed_tokens_per_sec"),
            F.avg("benchmark_mmlu").alias("avg_benchmark_mmlu"),
        )
        .orderBy(F.col("n_rows").desc(), F.col("provider").asc_nulls_first())
    )


def top_repos(llm_repo: DataFrame, provider: object = None, limit: object = None) -> DataFrame:
    """Most downloaded repositories, optionally of one provider."""
    return (
        _provider_filter(llm_repo, provider)
        .orderBy(F.col("hf_downloads").desc_nulls_last(), F.col("hf_repo_id").asc())
        .limit(parse_limit(limit))
    )
