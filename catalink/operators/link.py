"""Linking each observation to at most one catalog repository from its recorded candidates.

The recorded search results hold up to 50 candidates per line. Instead of exploding them and
ranking with a window (a shuffle per step), eligibility and the arg-max run as array functions
inside each row after a single join on ``line_no``: the work stays narrow and in codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.functions.text import starts_with_any, utrim, utrim_sql
from catalink.operators.clean import coerce_numeric, rename_columns
from catalink.operators.rules import ProviderRules, annotate_lines, sql_literal
from catalink.presets import FAMILY_TOKEN_PATTERN, MEASURE_NAMES, RAW_MEASURES


def candidate_scan(repo_candidates: DataFrame) -> DataFrame:
    """One row per recorded candidate with its 0-based ``pos``; empty or NULL lists give one NULL row."""
    return repo_candidates.select(
        "line_no", F.posexplode_outer("candidates").alias("pos", "c")
    ).select(
        "line_no",
        F.col("pos").cast("int").alias("pos"),
        F.col("c.id").alias("id"),
        F.col("c.likes").alias("likes"),
        F.col("c.downloads").alias("downloads"),
        F.col("c.downloadsAllTime").alias("downloadsAllTime"),
    )


def indexed_sql(candidates: str) -> str:
    """SQL text: candidates as ``struct(pos, id, likes, downloads, downloadsAllTime)`` with the id
    trimmed once; a NULL list is empty."""
    return (
        f"transform(coalesce({candidates}, array()), (c, i) -> named_struct('pos', i, 'id', {utrim_sql('c.id')}, "
        f"'likes', c.likes, 'downloads', c.downloads, 'downloadsAllTime', c.downloadsAllTime))"
    )


def eligible_list_sql(candidates: str, rules: ProviderRules, rule_index: str = "rule_index", token: str = "token") -> str:
    """SQL text: the eligible indexed candidates of a line, in list order: a non-empty trimmed id,
    an allowed prefix of the line's rule, and the family token when the line has one."""
    return (
        f"filter({indexed_sql(candidates)}, x -> x.id != '' AND {rules.prefix_check_sql('x.id', rule_index)} "
        f"AND ({token} IS NULL OR contains(lower(x.id), {token})))"
    )


def best_of_sql(eligible: str) -> str:
    """SQL text: the winner of an eligible list, as the greatest ranking struct (NULL if empty).

    Most downloads, then likes, then all-time downloads (NULL counts as 0); a full tie goes to the
    earliest position through the negated position."""
    return (
        f"array_max(transform({eligible}, x -> named_struct("
        f"'d', coalesce(x.downloads, 0L), 'l', coalesce(x.likes, 0L), "
        f"'a', coalesce(x.downloadsAllTime, 0L), 'neg_pos', -x.pos, 'pos', x.pos, 'id', x.id)))"
    )


def ranked_ids_sql(candidates: str) -> str:
    """SQL text: the trimmed non-empty ids of a list, best first (see ``best_of_sql``)."""
    ranking = (
        "named_struct('d', coalesce(x.downloads, 0L), 'l', coalesce(x.likes, 0L), "
        "'a', coalesce(x.downloadsAllTime, 0L), 'neg_pos', -x.pos, 'id', x.id)"
    )
    return f"transform(sort_array(transform(filter({indexed_sql(candidates)}, x -> x.id != ''), x -> {ranking}), false), x -> x.id)"


def choices_sql(candidates: str, rules: ProviderRules) -> str:
    """SQL text: the ranked ids of a list without those that no line can choose: a better id lies in the same
    namespaces and holds the same family tokens, so it suits every line that they suit."""
    pattern = sql_literal(FAMILY_TOKEN_PATTERN)
    tokens = f"IF(lower(id) RLIKE {pattern}, array_join(regexp_extract_all(lower(id), {pattern}, 0), ' '), '')"
    kinds = f"transform(ids, id -> concat({rules.namespaces_sql('id')}, ' ', {tokens}))"
    first = "transform(array_distinct(kinds), kind -> element_at(ids, CAST(array_position(kinds, kind) AS INT)))"
    # arrays of one element give names to values that are used more than once
    return f"get(transform(array({ranked_ids_sql(candidates)}), ids -> get(transform(array({kinds}), kinds -> {first}), 0)), 0)"


def _with_recorded(lines: DataFrame, recorded: DataFrame) -> DataFrame:
    """Join columns of the recorded lists to lines."""
    # the nested lists are many times larger in memory than their compressed files, so a
    # file-size estimate would broadcast them; a sort-merge join on line_no scales instead
    return lines.join(recorded.hint("merge"), "line_no", "left")


def lines_with_lists(export: DataFrame, repo_candidates: DataFrame, rules: ProviderRules) -> DataFrame:
    """Every export line with its rules and its whole recorded list."""
    return _with_recorded(annotate_lines(export.select("line_no", "model", "provider"), rules), repo_candidates.select("line_no", "candidates"))


def lines_with_candidates(
    export: DataFrame, repo_candidates: DataFrame, rules: ProviderRules, keep: tuple[str, ...] = (), choices: bool = False
) -> DataFrame:
    """Every export line with its rules and the ``ranked`` ids and length (``n_candidates``) of its
    recorded list (``has_record`` tells if a row existed); ``keep`` names further export columns to
    carry along. Lists are ranked before the join, so that their counts are not shuffled. With
    ``choices``, only the ids that a line can choose are joined (see ``choices_sql``): enough to link
    lines, but not to count their eligible candidates."""
    lines = annotate_lines(export.select("line_no", "model", "provider", *keep), rules)
    ranked = F.expr(choices_sql("candidates", rules) if choices else ranked_ids_sql("candidates")).alias("ranked")
    recorded = repo_candidates.select("line_no", ranked, F.size("candidates").alias("n_candidates"), F.lit(True).alias("has_record"))
    return _with_recorded(lines, recorded).withColumn("has_record", F.coalesce("has_record", F.lit(False)))


def eligible_candidates(export: DataFrame, repo_candidates: DataFrame, rules: ProviderRules) -> DataFrame:
    """One row per eligible recorded candidate of a non-closed line (id trimmed)."""
    joined = lines_with_lists(export, repo_candidates, rules).where(~F.col("closed"))
    return joined.select("line_no", F.inline(F.expr(eligible_list_sql("candidates", rules)))).select(
        "line_no", F.col("pos").cast("int").alias("pos"), "id", "likes", "downloads", "downloadsAllTime"
    )


def best_candidate(export: DataFrame, repo_candidates: DataFrame, rules: ProviderRules) -> DataFrame:
    """One row per line with an eligible candidate: ``line_no, pos, id`` of the winner."""
    joined = lines_with_lists(export, repo_candidates, rules).where(~F.col("closed"))
    best = F.expr(best_of_sql(eligible_list_sql("candidates", rules)))
    return (
        joined.select("line_no", best.alias("b"))
        .where(F.col("b").isNotNull())
        .select("line_no", F.col("b.pos").cast("int").alias("pos"), F.col("b.id").alias("id"))
    )


def link_columns(joined: DataFrame, rules: ProviderRules) -> DataFrame:
    """Add ``hf_repo_id`` (the first eligible id or NULL) and ``n_eligible`` to lines with ``ranked`` ids."""
    eligible = (
        f"CASE WHEN NOT closed THEN filter(ranked, id -> {rules.prefix_check_sql('id', 'rule_index')} "
        "AND (token IS NULL OR contains(lower(id), token))) END"
    )
    return joined.withColumn("_eligible", F.expr(eligible)).withColumns(
        {"hf_repo_id": F.expr("get(_eligible, 0)"), "n_eligible": F.expr("coalesce(size(_eligible), 0)")}
    ).drop("_eligible")


def link_observations(export: DataFrame, repo_candidates: DataFrame, rules: ProviderRules) -> DataFrame:
    """The link map: every export line with its chosen repository, NULL when none."""
    linked = link_columns(lines_with_candidates(export, repo_candidates, rules, choices=True), rules)
    return linked.select(
        F.col("line_no").alias("kaggle_row_id"),
        F.col("model").alias("model_name"),
        "provider",
        "hf_repo_id",
    )


def linked_models(export: DataFrame, repo_candidates: DataFrame, rules: ProviderRules) -> DataFrame:
    """The models table of every export line plus its chosen ``hf_repo_id``, in one pass: the
    measures are parsed in the same projection that links the line, so the models table and the
    link map never have to be joined back on the row id."""
    linked = link_columns(lines_with_candidates(export, repo_candidates, rules, tuple(RAW_MEASURES), choices=True), rules)
    parsed = coerce_numeric(rename_columns(linked))
    return parsed.select(
        F.col("line_no").alias("kaggle_row_id"),
        "model_name",
        "provider",
        *MEASURE_NAMES,
        "hf_repo_id",
    )


def namespace_violations(export: DataFrame, repo_candidates: DataFrame, rules: ProviderRules) -> DataFrame:
    """Recorded candidates outside the namespaces their line's provider allows (raw id kept)."""
    lines = export.select("line_no", rules.prefixes("provider").alias("prefixes")).where(F.size("prefixes") > 0)
    # only the ids are shuffled, not the counts beside them
    recorded = repo_candidates.select("line_no", F.transform("candidates", lambda c: c["id"]).alias("ids")).hint("merge")
    bad = F.filter(
        F.transform("ids", lambda c, i: F.struct(i.alias("pos"), c.alias("id"))),
        lambda x: ~F.coalesce(starts_with_any(utrim(x["id"]), F.col("prefixes")), F.lit(False)),
    )
    return lines.join(recorded, "line_no").select("line_no", F.explode(bad).alias("x")).select(
        "line_no", F.col("x.pos").cast("int").alias("pos"), F.col("x.id").alias("id")
    )
