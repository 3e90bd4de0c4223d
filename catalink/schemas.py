"""Declared schemas of the raw inputs and of every derived dataset."""

from __future__ import annotations

from pyspark.sql import types as T

from catalink.presets import MEASURES, RAW_MEASURES

_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MODEL_EXPORT = _struct(
    [("line_no", T.LongType()), ("model", T.StringType()), ("provider", T.StringType())]
    + [(c, T.StringType()) for c in RAW_MEASURES]
    + [("measured_at", T.TimestampType()), ("ingested_at", T.TimestampType())]
)

CANDIDATE = _struct(
    [("id", T.StringType()), ("likes", T.LongType()), ("downloads", T.LongType()), ("downloadsAllTime", T.LongType())]
)

REPO_CANDIDATES = _struct(
    [
        ("line_no", T.LongType()),
        ("query", T.StringType()),
        ("candidates", T.ArrayType(CANDIDATE, True)),
        ("note", T.StringType()),
        ("searched_at", T.TimestampType()),
    ]
)

HUB_REPOS = _struct(
    [
        ("id", T.StringType()),
        ("author", T.StringType()),
        ("likes", T.LongType()),
        ("downloads", T.LongType()),
        ("downloadsAllTime", T.LongType()),
        ("status_code", T.IntegerType()),
        ("createdAt", T.TimestampType()),
        ("lastModified", T.TimestampType()),
        ("base_model", T.StringType()),
        ("tags", T.ArrayType(T.StringType(), True)),
        ("library_name", T.StringType()),
        ("description", T.StringType()),
        ("crawled_at", T.TimestampType()),
    ]
)

CACHE_ENTRY = _struct(
    [
        ("hf_repo_id", T.StringType()),
        ("hf_status", T.StringType()),
        ("hf_likes", T.LongType()),
        ("hf_downloads", T.LongType()),
        ("hf_downloads_all_time", T.LongType()),
    ]
)

METRICS_CACHE = T.StructType(CACHE_ENTRY.fields + [T.StructField("cached_at", T.TimestampType(), True)])

PROVIDER_RULES = _struct(
    [
        ("rule_order", T.IntegerType()),
        ("match_kind", T.StringType()),
        ("keyword", T.StringType()),
        ("closed", T.BooleanType()),
        ("prefixes", T.ArrayType(T.StringType(), True)),
    ]
)

MODELS = _struct(
    [("kaggle_row_id", T.LongType()), ("model_name", T.StringType()), ("provider", T.StringType())]
    + [(n, _TYPES[t]) for n, t in MEASURES]
)

LINK_MAP = _struct(
    [
        ("kaggle_row_id", T.LongType()),
        ("model_name", T.StringType()),
        ("provider", T.StringType()),
        ("hf_repo_id", T.StringType()),
    ]
)

LLM_ROW = T.StructType(MODELS.fields + CACHE_ENTRY.fields)

LLM_REPO = _struct(
    [("hf_repo_id", T.StringType()), ("provider", T.StringType()), ("n_kaggle_rows", T.LongType())]
    + [(n, T.LongType() if n in ("context_window", "open_source") else T.DoubleType()) for n, _ in MEASURES]
    + [(f.name, f.dataType) for f in CACHE_ENTRY.fields[1:]]
)

VALUE_COUNTS = _struct([("hf_repo_id", T.StringType()), ("field", T.StringType()), ("value", T.StringType()), ("n", T.LongType())])

TABLES = {
    "model_export": MODEL_EXPORT,
    "repo_candidates": REPO_CANDIDATES,
    "hub_repos": HUB_REPOS,
    "metrics_cache": METRICS_CACHE,
    "provider_rules": PROVIDER_RULES,
}
