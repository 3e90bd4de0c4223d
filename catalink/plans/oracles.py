"""Reference SQL (DuckDB dialect) stating what jobs return, over the input tables as views.

Each constant is an independent statement of a job's result, written as plain relational SQL with
window functions (no gram index, no array tricks), so the tests can check the Spark plans against
it. Shared pieces are spelled once as common table expressions and composed below.
"""

from __future__ import annotations

from catalink.functions.numeric import DECIMAL_PATTERN, INTEGER_PATTERN
from catalink.functions.text import WHITESPACE
from catalink.presets import MEASURES, RAW_MEASURES

# The white-space set as a DuckDB expression (code points, so no control character sits in the text).
_WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
# RE2 full-match patterns: the Spark patterns without their \A...\z anchors.
_DEC = DECIMAL_PATTERN[2:-2]
_INT = INTEGER_PATTERN[2:-2]


def _trim(x: str) -> str:
    return f"trim({x}, {_WS})"


def _match(x: str) -> str:
    return f"lower({_trim(x)})"


def _num(x: str, type_name: str) -> str:
    t = _trim(x)
    d = f"TRY_CAST({t} AS DOUBLE)"
    if type_name == "double":
        return f"(CASE WHEN regexp_full_match({t}, '{_DEC}') THEN {d} END)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_INT}') THEN TRY_CAST({t} AS BIGINT) "
        f"WHEN regexp_full_match({t}, '{_DEC}') AND {d} = floor({d}) AND TRY_CAST({t} AS DECIMAL(38,18)) % 1 = 0 "
        f"THEN TRY_CAST(TRY_CAST({t} AS DECIMAL(38,18)) AS BIGINT) END)"
    )


_MEASURE_SQL = ",\n  ".join(f"{_num(raw, t)} AS {name}" for (name, t), raw in zip(MEASURES, RAW_MEASURES))

COERCE_NUMERIC_SQL = f"""
SELECT line_no,
  {_MEASURE_SQL}
FROM model_export
"""

CLEAN_OBSERVATIONS_SQL = f"""
SELECT line_no AS kaggle_row_id, model AS model_name, provider,
  {_MEASURE_SQL}
FROM model_export
"""

_LINES = f"""
lines AS (
  SELECT e.line_no, e.model, e.provider,
    coalesce({_match('e.provider')} IN (SELECT keyword FROM provider_rules WHERE match_kind = 'equals'), false) AS closed,
    coalesce((SELECT r.prefixes FROM provider_rules r
              WHERE r.match_kind = 'contains' AND contains({_match('e.provider')}, r.keyword)
              ORDER BY r.rule_order LIMIT 1), []::VARCHAR[]) AS prefixes,
    CASE WHEN regexp_full_match({_match('e.model')}, 'llama-[0-9]+') THEN {_match('e.model')} END AS token
  FROM model_export e
)"""

FLAG_CLOSED_PROVIDERS_SQL = f"WITH {_LINES} SELECT line_no, closed FROM lines"
PROVIDER_NAMESPACES_SQL = f"WITH {_LINES} SELECT line_no, prefixes FROM lines"
FAMILY_TOKEN_SQL = f"WITH {_LINES} SELECT line_no, token FROM lines"

_QUERY = f"""
queries AS (
  SELECT line_no, prefixes, token, closed,
    CASE WHEN NOT closed AND model IS NOT NULL
         THEN coalesce(token, {_trim(f"concat_ws(' ', {_trim('model')}, {_trim('provider')})")}) END AS query
  FROM lines
)"""

SEARCH_QUERY_SQL = f"WITH {_LINES}, {_QUERY} SELECT line_no, query FROM queries"
SEARCH_QUERY_STATS_SQL = (
    f"WITH {_LINES}, {_QUERY} SELECT query, count(*) AS n_lines FROM queries WHERE query IS NOT NULL GROUP BY query"
)

CANDIDATE_SCAN_SQL = """
SELECT line_no, CAST(pos AS INTEGER) AS pos, c.id AS id, c.likes AS likes, c.downloads AS downloads,
       c.downloadsAllTime AS downloadsAllTime
FROM (SELECT line_no, unnest(candidates) AS c, generate_subscripts(candidates, 1) - 1 AS pos
      FROM repo_candidates WHERE len(candidates) > 0)
UNION ALL
SELECT line_no, NULL, NULL, NULL, NULL, NULL FROM repo_candidates
WHERE candidates IS NULL OR len(candidates) = 0
"""

_CANDS = """
cands AS (
  SELECT line_no, unnest(candidates) AS c, generate_subscripts(candidates, 1) - 1 AS pos
  FROM repo_candidates WHERE len(candidates) > 0
)"""

_ELIGIBLE = f"""
eligible AS (
  SELECT l.line_no, CAST(k.pos AS INTEGER) AS pos, {_trim('k.c.id')} AS id, k.c.likes AS likes,
         k.c.downloads AS downloads, k.c.downloadsAllTime AS downloadsAllTime
  FROM lines l JOIN cands k ON k.line_no = l.line_no
  WHERE NOT l.closed
    AND coalesce({_trim('k.c.id')}, '') <> ''
    AND (len(l.prefixes) = 0 OR EXISTS (SELECT 1 FROM unnest(l.prefixes) AS p(x) WHERE starts_with({_trim('k.c.id')}, p.x)))
    AND (l.token IS NULL OR contains(lower({_trim('k.c.id')}), l.token))
)"""

_BEST = """
best AS (
  SELECT line_no, pos, id FROM (
    SELECT *, row_number() OVER (PARTITION BY line_no ORDER BY coalesce(downloads, 0) DESC,
           coalesce(likes, 0) DESC, coalesce(downloadsAllTime, 0) DESC, pos) AS rn
    FROM eligible) WHERE rn = 1
)"""

_LINK_MAP = """
link_map AS (
  SELECT e.line_no AS kaggle_row_id, e.model AS model_name, e.provider, b.id AS hf_repo_id
  FROM model_export e LEFT JOIN best b ON b.line_no = e.line_no
)"""

ELIGIBLE_CANDIDATES_SQL = f"WITH {_LINES}, {_CANDS}, {_ELIGIBLE} SELECT * FROM eligible"
BEST_CANDIDATE_SQL = f"WITH {_LINES}, {_CANDS}, {_ELIGIBLE}, {_BEST} SELECT * FROM best"
LINK_OBSERVATIONS_SQL = f"WITH {_LINES}, {_CANDS}, {_ELIGIBLE}, {_BEST}, {_LINK_MAP} SELECT * FROM link_map"
DISTINCT_LINKED_REPOS_SQL = (
    f"WITH {_LINES}, {_CANDS}, {_ELIGIBLE}, {_BEST}, {_LINK_MAP} "
    "SELECT hf_repo_id, count(*) AS n_lines FROM link_map WHERE hf_repo_id IS NOT NULL GROUP BY hf_repo_id"
)

NAMESPACE_VIOLATIONS_SQL = f"""
WITH {_LINES}, {_CANDS}
SELECT l.line_no, CAST(k.pos AS INTEGER) AS pos, k.c.id AS id
FROM lines l JOIN cands k ON k.line_no = l.line_no
WHERE len(l.prefixes) > 0
  AND NOT coalesce(EXISTS (SELECT 1 FROM unnest(l.prefixes) AS p(x) WHERE starts_with({_trim('k.c.id')}, p.x)), false)
"""

_LATEST = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC, downloads DESC NULLS LAST,
           likes DESC NULLS LAST) AS rn
    FROM hub_repos) WHERE rn = 1
)"""

CATALOG_LATEST_SQL = f"WITH {_LATEST} SELECT * FROM latest"

NAMESPACE_POPULARITY_SQL = f"""
WITH {_LATEST}
SELECT split_part(id, '/', 1) AS namespace, count(*) AS n_repos,
       CAST(coalesce(sum(downloads), 0) AS BIGINT) AS total_downloads, max(downloads) AS max_downloads
FROM latest GROUP BY 1
"""

DUPLICATE_KEYS_SQL = "SELECT id, count(*) AS n FROM hub_repos GROUP BY id HAVING count(*) > 1"
BLANK_KEY_COUNT_SQL = "SELECT count(*) FILTER (WHERE model IS NULL OR trim(model) = '') AS n_blank FROM model_export"
ASSIGN_ROW_ID_SQL = "SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS row_id FROM model_export"
PREVIEW_EXPORT_SQL = "SELECT * FROM model_export ORDER BY line_no LIMIT 50"

RENAME_COLUMNS_SQL = """
SELECT * RENAME (model AS model_name, speed_tokens_sec AS speed_tokens_per_sec,
                 price_million_tokens AS price_per_million_tokens)
FROM model_export
"""

NORMALIZE_TEXT_SQL = f"""
SELECT field, raw_value, {_trim('raw_value')} AS trimmed, {_match('raw_value')} AS matching, count(*) AS n_lines
FROM (SELECT 'model' AS field, model AS raw_value FROM model_export
      UNION ALL SELECT 'provider', provider FROM model_export)
WHERE raw_value IS NOT NULL GROUP BY field, raw_value
"""

_BAD_CHECKS = ", ".join(
    f"CASE WHEN {raw} IS NOT NULL AND {_num(raw, t)} IS NULL THEN '{name}' END"
    for (name, t), raw in zip(MEASURES, RAW_MEASURES)
)

QUARANTINE_BAD_MEASURES_SQL = f"""
SELECT line_no, bad_columns, missing_name FROM (
  SELECT line_no, list_filter([{_BAD_CHECKS}], lambda x: x IS NOT NULL) AS bad_columns,
         (coalesce({_trim('model')}, '') = '' OR coalesce({_trim('provider')}, '') = '') AS missing_name
  FROM model_export)
WHERE len(bad_columns) > 0 OR missing_name
"""

_CELLS = ", ".join(["model", "provider", *RAW_MEASURES])

OBSERVATION_DEDUP_SQL = f"""
SELECT min(line_no) AS first_line_no, count(*) AS n_lines,
       list_sort(list(line_no))[2:] AS repeat_line_nos
FROM model_export GROUP BY {_CELLS} HAVING count(*) > 1
"""

_CACHE = f"""
linked AS (SELECT DISTINCT hf_repo_id FROM link_map WHERE hf_repo_id IS NOT NULL),
misses AS (SELECT hf_repo_id FROM linked WHERE hf_repo_id NOT IN (SELECT hf_repo_id FROM metrics_cache)),
{_LATEST},
new_entries AS (
  SELECT m.hf_repo_id,
    CASE WHEN h.id IS NULL THEN 'http_404' WHEN h.status_code = 200 THEN 'ok'
         ELSE 'http_' || CAST(coalesce(h.status_code, 404) AS VARCHAR) END AS hf_status,
    CASE WHEN h.status_code = 200 THEN h.likes END AS hf_likes,
    CASE WHEN h.status_code = 200 THEN h.downloads END AS hf_downloads,
    CASE WHEN h.status_code = 200 THEN h.downloadsAllTime END AS hf_downloads_all_time
  FROM misses m LEFT JOIN latest h ON h.id = m.hf_repo_id
),
cache AS (
  SELECT hf_repo_id, hf_status, hf_likes, hf_downloads, hf_downloads_all_time FROM metrics_cache
  UNION ALL SELECT * FROM new_entries
)"""

_MEASURE_NAMES = ", ".join(n for n, _ in MEASURES)

_ROWS = f"""
models AS ({CLEAN_OBSERVATIONS_SQL}),
llm_row AS (
  SELECT m.kaggle_row_id, m.model_name, m.provider, {", ".join("m." + n for n, _ in MEASURES)},
         l.hf_repo_id, c.hf_status, c.hf_likes, c.hf_downloads, c.hf_downloads_all_time
  FROM models m JOIN link_map l ON l.kaggle_row_id = m.kaggle_row_id
  JOIN cache c ON c.hf_repo_id = l.hf_repo_id
  WHERE c.hf_status = 'ok' AND c.hf_downloads IS NOT NULL
)"""

_MEDIANS = ", ".join(
    f"CAST(max({n}) AS BIGINT) AS {n}" if n in ("context_window", "open_source") else f"CAST(median({n}) AS DOUBLE) AS {n}"
    for n, _ in MEASURES
)

_REPOS = f"""
provider_counts AS (
  SELECT hf_repo_id, provider, count(*) AS n FROM llm_row WHERE provider IS NOT NULL GROUP BY ALL
),
modes AS (
  SELECT hf_repo_id, provider FROM (
    SELECT *, row_number() OVER (PARTITION BY hf_repo_id ORDER BY n DESC, provider) AS rn FROM provider_counts)
  WHERE rn = 1
),
rolled AS (
  SELECT hf_repo_id, count(kaggle_row_id) AS n_kaggle_rows, {_MEDIANS},
         arg_min(hf_status, kaggle_row_id) FILTER (WHERE hf_status IS NOT NULL) AS hf_status,
         max(hf_likes) AS hf_likes, max(hf_downloads) AS hf_downloads, max(hf_downloads_all_time) AS hf_downloads_all_time
  FROM llm_row GROUP BY hf_repo_id
),
llm_repo AS (
  SELECT r.hf_repo_id, m.provider, r.n_kaggle_rows, {", ".join("r." + n for n, _ in MEASURES)},
         r.hf_status, r.hf_likes, r.hf_downloads, r.hf_downloads_all_time
  FROM rolled r LEFT JOIN modes m ON m.hf_repo_id = r.hf_repo_id
)"""

_INTEGRATED = f"WITH {_LINES}, {_CANDS}, {_ELIGIBLE}, {_BEST}, {_LINK_MAP}, {_CACHE}, {_ROWS}, {_REPOS}"

CACHE_MISSES_SQL = f"WITH {_LINES}, {_CANDS}, {_ELIGIBLE}, {_BEST}, {_LINK_MAP}, {_CACHE} SELECT hf_repo_id FROM misses"
LOOKUP_METRICS_SQL = f"WITH {_LINES}, {_CANDS}, {_ELIGIBLE}, {_BEST}, {_LINK_MAP}, {_CACHE} SELECT * FROM new_entries"
INTEGRATE_ROWS_SQL = f"{_INTEGRATED} SELECT * FROM llm_row"
INTEGRATE_REPOS_SQL = f"{_INTEGRATED} SELECT * FROM llm_repo"

ROW_COUNTS_SQL = f"""{_INTEGRATED}
SELECT 'models' AS stage, count(*) AS n_rows FROM models
UNION ALL SELECT 'link_map', count(*) FROM link_map
UNION ALL SELECT 'linked', count(hf_repo_id) FROM link_map
UNION ALL SELECT 'cache', count(*) FROM cache
UNION ALL SELECT 'llm_row', count(*) FROM llm_row
UNION ALL SELECT 'llm_repo', count(*) FROM llm_repo
"""

CONSISTENCY_CHECKS_SQL = f"""{_INTEGRATED}
SELECT (SELECT count(*) FROM llm_row) AS n_rows,
       (SELECT count(*) FROM llm_repo) AS n_repos,
       (SELECT count(*) FROM (SELECT kaggle_row_id FROM llm_row GROUP BY 1 HAVING count(*) > 1)) AS n_duplicate_row_ids,
       (SELECT count(*) FROM llm_row WHERE hf_repo_id IS NULL OR trim(hf_repo_id) = '') AS null_repo
"""

LIST_MODELS_SQL = f"""{_INTEGRATED}
SELECT kaggle_row_id, model_name, provider, context_window, latency_sec, speed_tokens_per_sec, benchmark_mmlu,
       benchmark_chatbot_arena, hf_repo_id, hf_status, hf_likes, hf_downloads, hf_downloads_all_time
FROM llm_row ORDER BY context_window DESC NULLS LAST, kaggle_row_id LIMIT 200
"""

TOP_REPOS_SQL = f"{_INTEGRATED} SELECT * FROM llm_repo ORDER BY hf_downloads DESC NULLS LAST, hf_repo_id LIMIT 200"

REPO_LOOKUP_SQL = f"{_INTEGRATED} SELECT * FROM llm_repo ORDER BY hf_downloads DESC NULLS LAST, hf_repo_id LIMIT 1"

PROVIDER_SUMMARY_SQL = f"""{_INTEGRATED}
SELECT provider, count(*) AS n_rows, avg(context_window) AS avg_context_window, avg(latency_sec) AS avg_latency_sec,
       avg(speed_tokens_per_sec) AS avg_speed_tokens_per_sec, avg(benchmark_mmlu) AS avg_benchmark_mmlu
FROM llm_row GROUP BY provider
"""

REPO_MODEL_NAMES_SQL = f"""{_INTEGRATED}
SELECT hf_repo_id,
       coalesce(list_sort(list(DISTINCT model_name) FILTER (WHERE model_name IS NOT NULL)), []::VARCHAR[]) AS model_names,
       count(DISTINCT model_name) AS n_names
FROM llm_row GROUP BY hf_repo_id
"""

CONTEXT_WINDOW_BANDS_SQL = f"""{_INTEGRATED}
SELECT context_window, count(*) AS n_rows, count(DISTINCT hf_repo_id) AS n_repos,
       CAST(median(latency_sec) AS DOUBLE) AS median_latency_sec,
       CAST(median(speed_tokens_per_sec) AS DOUBLE) AS median_speed_tokens_per_sec,
       CAST(median(benchmark_mmlu) AS DOUBLE) AS median_benchmark_mmlu,
       CAST(median(hf_downloads) AS DOUBLE) AS median_hf_downloads
FROM llm_row WHERE context_window IS NOT NULL GROUP BY context_window
"""

SCATTER_CONTEXT_LATENCY_SQL = f"""{_INTEGRATED}
SELECT CAST(kaggle_row_id AS VARCHAR) AS row_key, CAST(context_window AS DOUBLE) AS x, CAST(latency_sec AS DOUBLE) AS y,
       CASE WHEN context_window > 0 THEN log10(context_window) END AS log_x, CAST(NULL AS DOUBLE) AS log_y
FROM llm_row WHERE context_window IS NOT NULL AND latency_sec IS NOT NULL
"""

SCATTER_CONTEXT_SPEED_SQL = f"""{_INTEGRATED}
SELECT CAST(kaggle_row_id AS VARCHAR) AS row_key, CAST(context_window AS DOUBLE) AS x,
       CAST(speed_tokens_per_sec AS DOUBLE) AS y,
       CASE WHEN context_window > 0 THEN log10(context_window) END AS log_x, CAST(NULL AS DOUBLE) AS log_y
FROM llm_row WHERE context_window IS NOT NULL AND speed_tokens_per_sec IS NOT NULL
"""

SCATTER_CONTEXT_DOWNLOADS_SQL = f"""{_INTEGRATED}
SELECT hf_repo_id AS row_key, CAST(context_window AS DOUBLE) AS x, CAST(hf_downloads AS DOUBLE) AS y,
       CASE WHEN context_window > 0 THEN log10(context_window) END AS log_x,
       CASE WHEN hf_downloads > 0 THEN log10(hf_downloads) END AS log_y
FROM llm_repo WHERE context_window IS NOT NULL AND hf_downloads IS NOT NULL
"""

_VALUE_COUNTS = f"""
value_counts AS (
  SELECT {_trim('provider')} AS provider, count(*) AS n FROM llm_row
  WHERE context_window IS NOT NULL AND provider IS NOT NULL GROUP BY 1
),
top_groups AS (SELECT provider FROM value_counts ORDER BY n DESC, provider LIMIT 8)"""

PROVIDER_VALUE_COUNTS_SQL = f"{_INTEGRATED}, {_VALUE_COUNTS} SELECT provider, n FROM value_counts"

KEEP_TOP_GROUPS_SQL = f"""{_INTEGRATED}, {_VALUE_COUNTS}
SELECT kaggle_row_id, {_trim('provider')} AS provider FROM llm_row
WHERE context_window IS NOT NULL AND {_trim('provider')} IN (SELECT provider FROM top_groups)
"""

CONTEXT_HISTOGRAM_BY_PROVIDER_SQL = f"""{_INTEGRATED}, {_VALUE_COUNTS},
vals AS (
  SELECT {_trim('provider')} AS provider, CAST(context_window AS DOUBLE) AS x FROM llm_row
  WHERE context_window IS NOT NULL AND {_trim('provider')} IN (SELECT provider FROM top_groups)
),
ranges AS (
  SELECT provider,
    CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
    CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM vals GROUP BY provider
),
grid AS (
  SELECT r.provider, b.bin, r.lo + b.bin * ((r.hi - r.lo) / 25) AS bin_lo,
         CASE WHEN b.bin = 24 THEN r.hi ELSE r.lo + (b.bin + 1) * ((r.hi - r.lo) / 25) END AS bin_hi
  FROM ranges r, (SELECT CAST(range AS INTEGER) AS bin FROM range(25)) b
)
SELECT g.provider, g.bin, g.bin_lo, g.bin_hi,
       (SELECT count(*) FROM vals v WHERE v.provider = g.provider AND v.x >= g.bin_lo
          AND (v.x < g.bin_hi OR (g.bin = 24 AND v.x <= g.bin_hi))) AS n
FROM grid g
"""

LINK_RATE_BY_PROVIDER_SQL = f"""{_INTEGRATED}
SELECT {_trim('l.provider')} AS provider, count(*) AS n_lines, count(l.hf_repo_id) AS n_linked,
       count(r.kaggle_row_id) AS n_integrated, count(l.hf_repo_id) / count(*) AS link_rate
FROM link_map l LEFT JOIN llm_row r ON r.kaggle_row_id = l.kaggle_row_id
GROUP BY 1
"""

UNLINKED_REASONS_SQL = f"""{_INTEGRATED}
SELECT l.line_no,
  CASE WHEN l.closed THEN 'closed_provider'
       WHEN rc.line_no IS NULL THEN 'no_search_record'
       WHEN rc.candidates IS NULL OR len(rc.candidates) = 0 THEN 'no_candidates'
       WHEN b.id IS NULL THEN 'none_eligible'
       WHEN coalesce(c.hf_status, '') <> 'ok' THEN 'metrics_failed'
       WHEN c.hf_downloads IS NULL THEN 'no_downloads'
       ELSE 'integrated' END AS reason,
  b.id AS hf_repo_id
FROM lines l LEFT JOIN repo_candidates rc ON rc.line_no = l.line_no
LEFT JOIN best b ON b.line_no = l.line_no
LEFT JOIN cache c ON c.hf_repo_id = b.id
"""

_Z = ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN coalesce(stddev_pop({c}) OVER (), 0) = 0 THEN 0.0 "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}_z"
    for c in ["context_window", "latency_sec", "speed_tokens_per_sec", "benchmark_mmlu", "hf_downloads", "hf_likes"]
)

ANALYZE_REPOS_SQL = f"{_INTEGRATED} SELECT *, {_Z} FROM llm_repo"

CACHE_STALENESS_SQL = f"""
WITH {_LATEST}
SELECT c.hf_repo_id, c.hf_downloads, h.downloads AS current_downloads, h.downloads - c.hf_downloads AS delta,
       CAST(trunc((epoch_us(h.crawled_at) - epoch_us(c.cached_at)) / 86400000000) AS BIGINT) AS age_days
FROM metrics_cache c JOIN latest h ON h.id = c.hf_repo_id
WHERE c.hf_status = 'ok'
"""

KEYED_JSON_ROUND_TRIP_SQL = (
    "SELECT hf_repo_id, hf_status, hf_likes, hf_downloads, hf_downloads_all_time FROM metrics_cache"
)

STREAM_LATE_LINES_SQL = """
SELECT line_no, measured_at, ingested_at,
       CAST(floor((epoch_us(ingested_at) - epoch_us(measured_at)) / 3600000000) AS BIGINT) AS lag_hours
FROM model_export
WHERE measured_at IS NOT NULL AND epoch_us(ingested_at) - epoch_us(measured_at) > 7 * 86400000000
"""

STREAM_DAILY_PROVIDER_COUNTS_SQL = f"""
SELECT CAST(to_timestamp(floor(epoch_us(measured_at) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       {_match('provider')} AS provider, count(*) AS n_lines
FROM model_export
WHERE measured_at IS NOT NULL AND epoch_us(ingested_at) - epoch_us(measured_at) <= 7 * 86400000000
GROUP BY 1, 2
"""

STREAM_CATALOG_UPSERT_SQL = (
    f"WITH {_LATEST} SELECT id, likes, downloads, downloadsAllTime, status_code, crawled_at FROM latest"
)

KEY_CONTRACT_SQL = """
SELECT 'model_export' AS table_name, 'line_no' AS key_column, true AS present,
       (SELECT count(*) FROM (SELECT line_no FROM model_export WHERE line_no IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS n_repeated_values
UNION ALL SELECT 'hub_repos', 'id', true,
       (SELECT count(*) FROM (SELECT id FROM hub_repos WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'repo_candidates', 'line_no', true,
       (SELECT count(*) FROM (SELECT line_no FROM repo_candidates WHERE line_no IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'metrics_cache', 'hf_repo_id', true,
       (SELECT count(*) FROM (SELECT hf_repo_id FROM metrics_cache WHERE hf_repo_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
"""
KEY_CONTRACT_SQL = f"SELECT *, n_repeated_values = 0 AS passed FROM ({KEY_CONTRACT_SQL})"

_SEARCH = f"""
{_LATEST},
distinct_queries AS (
  SELECT DISTINCT query, list_filter(regexp_split_to_array(lower(query), '[^\\p{{L}}\\p{{N}}]+'), lambda t: t <> '') AS tokens
  FROM queries WHERE query IS NOT NULL
),
hits AS (
  SELECT query, CAST(rank AS INTEGER) AS rank, id, likes, downloads, downloadsAllTime FROM (
    SELECT q.query, h.id, h.likes, h.downloads, h.downloadsAllTime,
           row_number() OVER (PARTITION BY q.query ORDER BY h.downloads DESC NULLS LAST, h.id) AS rank
    FROM distinct_queries q JOIN latest h
      ON len(q.tokens) > 0 AND len(list_filter(q.tokens, lambda t: NOT contains(lower(h.id), t))) = 0)
  WHERE rank <= 50
)"""

CATALOG_SEARCH_SQL = f"WITH {_LINES}, {_QUERY}, {_SEARCH} SELECT * FROM hits"

LINK_CANDIDATES_AT_SCALE_SQL = f"""
WITH {_LINES}, {_QUERY}, {_SEARCH},
line_hits AS (
  SELECT q.line_no, h.rank, {_trim('h.id')} AS id, h.likes, h.downloads, h.downloadsAllTime
  FROM queries q JOIN hits h ON h.query = q.query
  WHERE (len(q.prefixes) = 0 OR EXISTS (SELECT 1 FROM unnest(q.prefixes) AS p(x) WHERE starts_with(h.id, p.x)))
    AND {_trim('h.id')} <> '' AND (q.token IS NULL OR contains(lower({_trim('h.id')}), q.token))
),
winners AS (
  SELECT line_no, id FROM (
    SELECT *, row_number() OVER (PARTITION BY line_no ORDER BY coalesce(downloads, 0) DESC, coalesce(likes, 0) DESC,
           coalesce(downloadsAllTime, 0) DESC, rank) AS rn FROM line_hits) WHERE rn = 1
)
SELECT q.line_no AS kaggle_row_id, w.id AS hf_repo_id FROM queries q LEFT JOIN winners w ON w.line_no = q.line_no
"""

RELINK_AFTER_CRAWL_SQL = f"""
SELECT kaggle_row_id, a.hf_repo_id AS previous_repo_id, b.hf_repo_id
FROM ({LINK_CANDIDATES_AT_SCALE_SQL.replace("FROM hub_repos)", "FROM hub_repos WHERE crawled_at < TIMESTAMPTZ '2026-01-01 00:00:00+00')")}) a
JOIN ({LINK_CANDIDATES_AT_SCALE_SQL}) b USING (kaggle_row_id)
"""

LINK_STABILITY_SQL = f"""
SELECT a.kaggle_row_id, a.hf_repo_id AS recorded_repo_id, b.hf_repo_id AS searched_repo_id
FROM ({LINK_OBSERVATIONS_SQL}) a JOIN ({LINK_CANDIDATES_AT_SCALE_SQL}) b ON b.kaggle_row_id = a.kaggle_row_id
WHERE a.hf_repo_id IS DISTINCT FROM b.hf_repo_id
"""

INSPECT_EXPORT_SQL = """
SELECT count(*) AS n_rows, CAST(18 AS BIGINT) AS n_columns,
  ['line_no', 'model', 'provider', 'context_window', 'speed_tokens_sec', 'latency_sec', 'benchmark_mmlu',
   'benchmark_chatbot_arena', 'open_source', 'price_million_tokens', 'training_dataset_size', 'compute_power',
   'energy_efficiency', 'quality_rating', 'speed_rating', 'price_rating', 'measured_at', 'ingested_at'] AS column_names
FROM model_export
"""

RENEW_METRICS_CACHE_SQL = """
SELECT c.hf_repo_id,
  CASE WHEN h.id IS NULL THEN c.hf_status WHEN h.status_code = 200 THEN 'ok' ELSE 'http_' || h.status_code END AS hf_status,
  CASE WHEN h.id IS NULL THEN c.hf_likes WHEN h.status_code = 200 THEN h.likes END AS hf_likes,
  CASE WHEN h.id IS NULL THEN c.hf_downloads WHEN h.status_code = 200 THEN h.downloads END AS hf_downloads,
  CASE WHEN h.id IS NULL THEN c.hf_downloads_all_time WHEN h.status_code = 200 THEN h.downloadsAllTime END AS hf_downloads_all_time,
  coalesce(h.crawled_at, c.cached_at) AS cached_at
FROM metrics_cache c LEFT JOIN (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC, downloads DESC NULLS LAST, likes DESC NULLS LAST,
         downloadsAllTime DESC NULLS LAST, status_code) AS rn
  FROM hub_repos WHERE status_code IS NOT NULL) h ON h.id = c.hf_repo_id AND h.rn = 1 AND h.crawled_at > c.cached_at
"""

POPULARITY_AT_MEASUREMENT_SQL = f"""
WITH {_LINES}, {_CANDS}, {_ELIGIBLE}, {_BEST}, {_LINK_MAP}, known AS (
  SELECT m.kaggle_row_id, h.crawled_at, h.likes, h.downloads,
    row_number() OVER (PARTITION BY m.kaggle_row_id ORDER BY h.crawled_at DESC, h.downloads DESC NULLS LAST, h.likes DESC NULLS LAST) AS rn
  FROM link_map m JOIN model_export e ON e.line_no = m.kaggle_row_id
  JOIN hub_repos h ON h.id = m.hf_repo_id AND h.status_code = 200 AND h.crawled_at <= e.measured_at
)
SELECT m.kaggle_row_id, m.hf_repo_id, e.measured_at, {_num('e.context_window', 'bigint')} AS context_window,
       k.crawled_at, k.likes AS hf_likes, k.downloads AS hf_downloads
FROM link_map m JOIN model_export e ON e.line_no = m.kaggle_row_id
LEFT JOIN known k ON k.kaggle_row_id = m.kaggle_row_id AND k.rn = 1
WHERE m.hf_repo_id IS NOT NULL
"""

CONTEXT_EFFECT_BY_PROVIDER_SQL = f"""
WITH pairs AS (
  SELECT {_trim('r.provider')} AS provider, m.measure, r.context_window AS x,
    CASE m.measure WHEN 'latency_sec' THEN r.latency_sec WHEN 'speed_tokens_per_sec' THEN r.speed_tokens_per_sec
         WHEN 'benchmark_mmlu' THEN r.benchmark_mmlu ELSE r.benchmark_chatbot_arena END AS y
  FROM ({INTEGRATE_ROWS_SQL}) r,
    (VALUES ('latency_sec'), ('speed_tokens_per_sec'), ('benchmark_mmlu'), ('benchmark_chatbot_arena')) m(measure)
), ranked AS (
  SELECT provider, measure,
    rank() OVER (PARTITION BY provider, measure ORDER BY x) + (count(*) OVER (PARTITION BY provider, measure, x) - 1) / 2 AS rx,
    rank() OVER (PARTITION BY provider, measure ORDER BY y) + (count(*) OVER (PARTITION BY provider, measure, y) - 1) / 2 AS ry
  FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL
), found AS (
  SELECT provider, measure, count(*) AS n,
    CASE WHEN min(rx) < max(rx) AND min(ry) < max(ry) THEN round(corr(rx, ry), 9) END AS rho
  FROM ranked GROUP BY ALL
)
SELECT g.provider, g.measure, coalesce(f.n, 0) AS n, f.rho
FROM (SELECT DISTINCT provider, measure FROM pairs) g
LEFT JOIN found f ON f.provider IS NOT DISTINCT FROM g.provider AND f.measure = g.measure
"""

def _grams(text: str) -> str:
    """The distinct three-character pieces of a text's words."""
    words = f"regexp_extract_all(lower({text}), '[\\p{{L}}\\p{{Nd}}]+')"
    return f"list_distinct(flatten(list_transform({words}, lambda w: list_transform(range(1, length(w) + 2), lambda i: substring('  ' || w || ' ', i, 3)))))"


_SIMILAR = f"""
{_LATEST},
id_grams AS (SELECT id, unnest({_grams('id')}) AS g FROM latest),
asked_grams AS (SELECT text, unnest({_grams('text')}) AS g FROM (SELECT DISTINCT lower(query) AS text FROM queries WHERE query IS NOT NULL)),
weights AS (
  SELECT g, ln(((SELECT count(*) FROM latest) + 1) / (count(id) + 1)) AS w
  FROM (SELECT DISTINCT g FROM asked_grams) LEFT JOIN id_grams USING (g) GROUP BY g
),
resembling AS (
  SELECT a.text, i.id, round(sum(w) / any_value(total), 6) AS score
  FROM asked_grams a JOIN weights USING (g) JOIN id_grams i USING (g)
  JOIN (SELECT text, sum(w) AS total FROM asked_grams JOIN weights USING (g) GROUP BY text HAVING sum(w) > 0) USING (text)
  GROUP BY a.text, i.id HAVING round(sum(w) / any_value(total), 6) > 0
)"""

LOOSE_CATALOG_SEARCH_SQL = f"""
WITH {_LINES}, {_QUERY}, {_SIMILAR}
SELECT query, CAST(rank AS INTEGER) AS rank, id, score, likes, downloads FROM (
  SELECT q.query, s.id, s.score, l.likes, l.downloads,
         row_number() OVER (PARTITION BY q.query ORDER BY s.score DESC, l.downloads DESC NULLS LAST, s.id) AS rank
  FROM (SELECT DISTINCT query FROM queries WHERE query IS NOT NULL) q JOIN resembling s ON s.text = lower(q.query) JOIN latest l ON l.id = s.id)
WHERE rank <= 50
"""

LINK_MISSED_LINES_SQL = f"""
WITH {_LINES}, {_CANDS}, {_ELIGIBLE}, {_BEST}, {_LINK_MAP}, {_QUERY}, {_SIMILAR},
missed AS (
  SELECT m.*, q.prefixes, q.token, lower(q.query) AS text
  FROM link_map m JOIN queries q ON q.line_no = m.kaggle_row_id WHERE m.hf_repo_id IS NULL AND q.query IS NOT NULL
),
proposals AS (
  SELECT * FROM (
    SELECT c.*, s.id, s.score, row_number() OVER (PARTITION BY c.text, c.prefixes, c.token ORDER BY s.score DESC, l.downloads DESC NULLS LAST, s.id) AS n
    FROM (SELECT DISTINCT text, prefixes, token FROM missed) c JOIN resembling s USING (text) JOIN latest l ON l.id = s.id
    WHERE (len(c.prefixes) = 0 OR len(list_filter(c.prefixes, lambda p: starts_with(s.id, p))) > 0)
      AND (c.token IS NULL OR contains(lower(s.id), c.token)))
  WHERE n = 1
)
SELECT m.kaggle_row_id, m.model_name, m.provider, p.id AS hf_repo_id, p.score
FROM missed m LEFT JOIN proposals p ON p.text = m.text AND p.prefixes = m.prefixes AND p.token IS NOT DISTINCT FROM m.token
"""

POPULARITY_WITH_DERIVATIVES_SQL = f"""{_INTEGRATED.replace("WITH ", "WITH RECURSIVE ", 1)},
bases AS (
  SELECT id, base_model, coalesce(downloads, 0) AS d FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC, downloads DESC NULLS LAST, likes DESC NULLS LAST, base_model DESC NULLS LAST) AS rn FROM hub_repos)
  WHERE rn = 1
),
derived AS (
  SELECT r.hf_repo_id, b.id, b.d FROM llm_repo r JOIN bases b ON b.base_model = r.hf_repo_id
  UNION
  SELECT x.hf_repo_id, b.id, b.d FROM derived x JOIN bases b ON b.base_model = x.id
)
SELECT r.hf_repo_id, r.context_window, r.hf_downloads, count(x.id) AS n_derivatives, CAST(coalesce(sum(x.d), 0) AS BIGINT) AS derivative_downloads
FROM llm_repo r LEFT JOIN derived x ON x.hf_repo_id = r.hf_repo_id AND x.id <> r.hf_repo_id
GROUP BY ALL
"""

BEST_TRADEOFFS_SQL = f"""
WITH models AS (
  SELECT kaggle_row_id, model_name, provider, context_window, speed_tokens_per_sec, latency_sec, benchmark_mmlu, price_per_million_tokens
  FROM ({CLEAN_OBSERVATIONS_SQL})
  WHERE context_window + speed_tokens_per_sec + latency_sec + benchmark_mmlu + price_per_million_tokens IS NOT NULL
)
SELECT * FROM models m WHERE NOT EXISTS (
  SELECT 1 FROM models b
  WHERE b.context_window >= m.context_window AND b.speed_tokens_per_sec >= m.speed_tokens_per_sec AND b.benchmark_mmlu >= m.benchmark_mmlu
    AND b.latency_sec <= m.latency_sec AND b.price_per_million_tokens <= m.price_per_million_tokens
    AND (b.context_window > m.context_window OR b.speed_tokens_per_sec > m.speed_tokens_per_sec OR b.benchmark_mmlu > m.benchmark_mmlu
      OR b.latency_sec < m.latency_sec OR b.price_per_million_tokens < m.price_per_million_tokens))
"""

_ALIKE = ("context_window", "latency_sec", "speed_tokens_per_sec", "benchmark_mmlu")
_APART = " + ".join(f"coalesce(pow((m.{c} - r.{c}) / nullif((SELECT stddev_pop({c}) FROM llm_repo), 0), 2), 0)" for c in _ALIKE)
OPEN_ALTERNATIVES_SQL = f"""{_INTEGRATED},
closed_models AS (
  SELECT {_match('provider')} AS provider, {_match('model_name')} AS model, max(context_window) AS context_window,
    median(latency_sec) AS latency_sec, median(speed_tokens_per_sec) AS speed_tokens_per_sec, median(benchmark_mmlu) AS benchmark_mmlu
  FROM ({CLEAN_OBSERVATIONS_SQL})
  WHERE {_match('provider')} IN (SELECT keyword FROM provider_rules WHERE match_kind = 'equals') AND {_trim('model_name')} <> ''
  GROUP BY 1, 2
),
pairs AS (
  SELECT m.provider, m.model, r.hf_repo_id, r.hf_downloads, round(sqrt({_APART}), 6) AS distance
  FROM closed_models m, llm_repo r
  WHERE {" AND ".join(f"m.{c} IS NOT NULL AND r.{c} IS NOT NULL" for c in _ALIKE)}
)
SELECT provider, model, CAST(row_number() OVER (PARTITION BY provider, model ORDER BY distance, hf_downloads DESC, hf_repo_id) AS INT) AS rank, hf_repo_id, distance
FROM pairs QUALIFY rank <= 5
"""

ORACLE_SQL: dict[str, str] = {
    "inspect_export": INSPECT_EXPORT_SQL,
    "preview_export": PREVIEW_EXPORT_SQL,
    "assign_row_id": ASSIGN_ROW_ID_SQL,
    "rename_columns": RENAME_COLUMNS_SQL,
    "coerce_numeric": COERCE_NUMERIC_SQL,
    "normalize_text": NORMALIZE_TEXT_SQL,
    "observation_dedup": OBSERVATION_DEDUP_SQL,
    "blank_key_count": BLANK_KEY_COUNT_SQL,
    "key_contract": KEY_CONTRACT_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "flag_closed_providers": FLAG_CLOSED_PROVIDERS_SQL,
    "provider_namespaces": PROVIDER_NAMESPACES_SQL,
    "family_token": FAMILY_TOKEN_SQL,
    "search_query": SEARCH_QUERY_SQL,
    "search_query_stats": SEARCH_QUERY_STATS_SQL,
    "candidate_scan": CANDIDATE_SCAN_SQL,
    "eligible_candidates": ELIGIBLE_CANDIDATES_SQL,
    "best_candidate": BEST_CANDIDATE_SQL,
    "namespace_violations": NAMESPACE_VIOLATIONS_SQL,
    "distinct_linked_repos": DISTINCT_LINKED_REPOS_SQL,
    "catalog_latest": CATALOG_LATEST_SQL,
    "namespace_popularity": NAMESPACE_POPULARITY_SQL,
    "catalog_search": CATALOG_SEARCH_SQL,
    "link_candidates_at_scale": LINK_CANDIDATES_AT_SCALE_SQL,
    "link_stability": LINK_STABILITY_SQL,
    "popularity_with_derivatives": POPULARITY_WITH_DERIVATIVES_SQL,
    "best_tradeoffs": BEST_TRADEOFFS_SQL,
    "open_alternatives": OPEN_ALTERNATIVES_SQL,
    "relink_after_crawl": RELINK_AFTER_CRAWL_SQL,
    "loose_catalog_search": LOOSE_CATALOG_SEARCH_SQL,
    "cache_misses": CACHE_MISSES_SQL,
    "lookup_metrics": LOOKUP_METRICS_SQL,
    "cache_staleness": CACHE_STALENESS_SQL,
    "row_counts": ROW_COUNTS_SQL,
    "consistency_checks": CONSISTENCY_CHECKS_SQL,
    "list_models": LIST_MODELS_SQL,
    "repo_lookup": REPO_LOOKUP_SQL,
    "provider_summary": PROVIDER_SUMMARY_SQL,
    "top_repos": TOP_REPOS_SQL,
    "repo_model_names": REPO_MODEL_NAMES_SQL,
    "context_window_bands": CONTEXT_WINDOW_BANDS_SQL,
    "scatter_context_latency": SCATTER_CONTEXT_LATENCY_SQL,
    "scatter_context_speed": SCATTER_CONTEXT_SPEED_SQL,
    "scatter_context_downloads": SCATTER_CONTEXT_DOWNLOADS_SQL,
    "provider_value_counts": PROVIDER_VALUE_COUNTS_SQL,
    "keep_top_groups": KEEP_TOP_GROUPS_SQL,
    "context_histogram_by_provider": CONTEXT_HISTOGRAM_BY_PROVIDER_SQL,
    "link_rate_by_provider": LINK_RATE_BY_PROVIDER_SQL,
    "unlinked_reasons": UNLINKED_REASONS_SQL,
    "integrate_increment": INTEGRATE_REPOS_SQL,
    "popularity_at_measurement": POPULARITY_AT_MEASUREMENT_SQL,
    "context_effect_by_provider": CONTEXT_EFFECT_BY_PROVIDER_SQL,
    "csv_round_trip": INTEGRATE_ROWS_SQL,
    "keyed_json_round_trip": KEYED_JSON_ROUND_TRIP_SQL,
    "stream_late_lines": STREAM_LATE_LINES_SQL,
    "stream_daily_provider_counts": STREAM_DAILY_PROVIDER_COUNTS_SQL,
    "stream_link_observations": LINK_OBSERVATIONS_SQL,
    "stream_catalog_upsert": STREAM_CATALOG_UPSERT_SQL,
    "catalog_upsert": CATALOG_LATEST_SQL,
}
