"""Provider rules: which providers are closed and which id prefixes the others allow.

A rule table has one row per rule (``rule_order, match_kind, keyword, closed, prefixes``). ``equals``
rules name closed providers, matched against the whole normalised provider; ``contains`` rules are
tried in ``rule_order`` and the first whose keyword is a substring of the provider gives its
prefixes. Rule tables are configuration, a handful of rows, so they are compiled into Column
expressions (an ``isin`` and an ordered ``CASE``) instead of being joined against every row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalink.functions.text import family_token, matching_form, matching_sql, sql_name
from catalink.presets import CLOSED_PROVIDERS, NAMESPACE_RULES



def _empty_prefixes() -> Column:
    return F.array().cast("array<string>")


def sql_literal(s: str) -> str:
    """A string as an SQL literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


EMPTY_PREFIXES_SQL = "CAST(array() AS array<string>)"


@dataclass(frozen=True)
class ProviderRules:
    """Compiled provider rules."""

    closed: tuple[str, ...] = field(default_factory=tuple)
    namespaces: tuple[tuple[str, tuple[str, ...]], ...] = field(default_factory=tuple)

    @classmethod
    def default(cls) -> "ProviderRules":
        return cls(tuple(CLOSED_PROVIDERS), tuple((k, tuple(p)) for k, p in NAMESPACE_RULES))

    @classmethod
    def from_table(cls, rules: DataFrame) -> "ProviderRules":
        rows = rules.orderBy("rule_order").collect()
        closed = tuple(r["keyword"] for r in rows if r["match_kind"] == "equals")
        namespaces = tuple(
            (r["keyword"], tuple(r["prefixes"] or ())) for r in rows if r["match_kind"] == "contains"
        )
        return cls(closed, namespaces)

    def is_closed_sql(self, e: str) -> str:
        """SQL text of ``is_closed`` over the SQL expression ``e``."""
        if not self.closed:
            return "false"
        keywords = ", ".join(sql_literal(k) for k in self.closed)
        return f"coalesce({matching_sql(e)} IN ({keywords}), false)"

    def prefixes_sql(self, e: str) -> str:
        """SQL text of ``prefixes`` over the SQL expression ``e``: an ordered CASE."""
        p = matching_sql(e)
        branches = []
        for keyword, prefixes in self.namespaces:
            value = f"array({', '.join(sql_literal(x) for x in prefixes)})" if prefixes else EMPTY_PREFIXES_SQL
            branches.append(f"WHEN contains({p}, {sql_literal(keyword)}) THEN {value}")
        if not branches:
            return EMPTY_PREFIXES_SQL
        return f"CASE {' '.join(branches)} ELSE {EMPTY_PREFIXES_SQL} END"

    def rule_index_sql(self, e: str) -> str:
        """SQL text: the position of the first matching ``contains`` rule, NULL when none matches."""
        p = matching_sql(e)
        branches = [f"WHEN contains({p}, {sql_literal(k)}) THEN {i}" for i, (k, _) in enumerate(self.namespaces)]
        return f"CASE {' '.join(branches)} END" if branches else "CAST(NULL AS INT)"

    def prefix_check_sql(self, repo_id: str, rule_index: str) -> str:
        """SQL text: whether ``repo_id`` starts with a prefix of rule ``rule_index`` (TRUE when the
        line has no rule or the rule lists none). The prefixes are literals, so no array is scanned."""
        branches = []
        for i, (_, prefixes) in enumerate(self.namespaces):
            if prefixes:
                test = " OR ".join(f"startswith({repo_id}, {sql_literal(x)})" for x in prefixes)
                branches.append(f"WHEN {i} THEN ({test})")
        return f"(CASE {rule_index} {' '.join(branches)} ELSE true END)" if branches else "true"

    def namespaces_sql(self, repo_id: str) -> str:
        """SQL text: one digit per rule with prefixes, 1 if ``repo_id`` starts with one of them."""
        tests = [" OR ".join(f"startswith({repo_id}, {sql_literal(x)})" for x in prefixes) for _, prefixes in self.namespaces if prefixes]
        return f"concat({', '.join(f'IF({test}, 1, 0)' for test in tests)})" if tests else "''"

    def is_closed(self, provider: str | Column) -> Column:
        """TRUE when the normalised provider equals a closed keyword; FALSE for NULL."""
        if isinstance(provider, str):
            return F.expr(self.is_closed_sql(sql_name(provider)))
        if not self.closed:
            return F.lit(False)
        return F.coalesce(matching_form(provider).isin(list(self.closed)), F.lit(False))

    def prefixes(self, provider: str | Column) -> Column:
        """Prefixes of the first matching ``contains`` rule; empty when none matches or NULL."""
        if isinstance(provider, str):
            return F.expr(self.prefixes_sql(sql_name(provider)))
        p = matching_form(provider)
        expr = None
        for keyword, prefixes in self.namespaces:
            value = F.array(*[F.lit(x) for x in prefixes]).cast("array<string>") if prefixes else _empty_prefixes()
            cond = F.coalesce(F.contains(p, F.lit(keyword)), F.lit(False))
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        return _empty_prefixes() if expr is None else expr.otherwise(_empty_prefixes())


def annotate_lines(export: DataFrame, rules: ProviderRules, model: str = "model", provider: str = "provider") -> DataFrame:
    """Add ``closed``, ``prefixes`` and ``token`` to every line of the export."""
    return export.withColumns(
        {
            "closed": rules.is_closed(provider),
            "prefixes": rules.prefixes(provider),
            "rule_index": F.expr(rules.rule_index_sql(sql_name(provider))),
            "token": family_token(model),
        }
    )


def flag_closed_providers(export: DataFrame, rules: ProviderRules) -> DataFrame:
    """``line_no, closed`` for every line."""
    return export.select("line_no", rules.is_closed("provider").alias("closed"))


def provider_namespaces(export: DataFrame, rules: ProviderRules) -> DataFrame:
    """``line_no, prefixes`` for every line."""
    return export.select("line_no", rules.prefixes("provider").alias("prefixes"))


def family_tokens(export: DataFrame) -> DataFrame:
    """``line_no, token`` for every line."""
    return export.select("line_no", family_token("model").alias("token"))
