"""Domain names and rules of the model-comparison to model-hub use case.

Operators take column names and rule tables as arguments; these are the default values.
"""

from __future__ import annotations

# Export header (as stored in the raw table) -> models-table name; names not listed keep their name.
RENAMES = {
    "model": "model_name",
    "speed_tokens_sec": "speed_tokens_per_sec",
    "price_million_tokens": "price_per_million_tokens",
}

# Headers of the raw CSV file -> names of the raw export's columns.
DISPLAY_HEADERS = {
    "Model": "model",
    "Provider": "provider",
    "Context Window": "context_window",
    "Speed (tokens/sec)": "speed_tokens_sec",
    "Latency (sec)": "latency_sec",
    "Benchmark (MMLU)": "benchmark_mmlu",
    "Benchmark (Chatbot Arena)": "benchmark_chatbot_arena",
    "Open-Source": "open_source",
    "Price / Million Tokens": "price_million_tokens",
    "Training Dataset Size": "training_dataset_size",
    "Compute Power": "compute_power",
    "Energy Efficiency": "energy_efficiency",
    "Quality Rating": "quality_rating",
    "Speed Rating": "speed_rating",
    "Price Rating": "price_rating",
}
# Cells that stand for a missing value in the raw CSV file.
MISSING_CELLS = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null"]

# The 13 measures of the models table, in table order, with their declared types.
# Integer measures keep whole values only; the others are doubles.
MEASURES = [
    ("context_window", "bigint"),
    ("speed_tokens_per_sec", "bigint"),
    ("latency_sec", "double"),
    ("benchmark_mmlu", "bigint"),
    ("benchmark_chatbot_arena", "bigint"),
    ("open_source", "bigint"),
    ("price_per_million_tokens", "double"),
    ("training_dataset_size", "bigint"),
    ("compute_power", "bigint"),
    ("energy_efficiency", "double"),
    ("quality_rating", "bigint"),
    ("speed_rating", "bigint"),
    ("price_rating", "bigint"),
]
MEASURE_NAMES = [name for name, _ in MEASURES]

# The same 13 measure cells as named in the raw export.
RAW_MEASURES = [next((raw for raw, clean in RENAMES.items() if clean == name), name) for name in MEASURE_NAMES]

# Roll-up: measures aggregated with max; every other measure gets an exact median.
MAX_MEASURES = ["context_window", "open_source"]
MEDIAN_MEASURES = [m for m in MEASURE_NAMES if m not in MAX_MEASURES]
METRIC_COLUMNS = ["hf_status", "hf_likes", "hf_downloads", "hf_downloads_all_time"]

# Default linking rules when no rule table is given: providers that are never linked, and
# ordered (keyword contained in provider -> allowed repository id prefixes).
CLOSED_PROVIDERS = ["anthropic", "aws", "google", "openai"]
NAMESPACE_RULES = [
    ("meta", ["meta-llama/"]),
    ("deepseek", ["deepseek-ai/"]),
    ("mistral", ["mistralai/"]),
    ("cohere", ["CohereLabs/", "CohereForAI/", "Cohere/"]),
]

# The family token: a whole normalised model name of this form must appear in candidate ids.
FAMILY_TOKEN_PATTERN = r"llama-[0-9]+"

# Note recorded for lines whose provider is closed, so no search ran.
CLOSED_NOTE = "closed_source_provider_skipped"

# Search: how many most-downloaded matches each query keeps.
SEARCH_TOP_K = 50

# Lookup queries: default and largest result size.
DEFAULT_LIMIT = 200
MAX_LIMIT = 2000

# The six columns that analysis standardises and correlates, in order.
ZSCORE_COLUMNS = [
    "context_window",
    "latency_sec",
    "speed_tokens_per_sec",
    "benchmark_mmlu",
    "hf_downloads",
    "hf_likes",
]

# Histogram defaults: bins per group and number of groups kept.
HIST_BINS = 25
HIST_GROUPS = 8
