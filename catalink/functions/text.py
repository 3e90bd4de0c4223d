"""Text expressions: Unicode-aware trimming, matching forms, family tokens and query tokens.

Spark's ``trim`` strips only U+0020, while the cleaning rules strip every white-space character
(tabs, newlines, U+3000, ...). ``utrim`` strips a character set instead of using a regex, so it
stays a plain JVM string function inside whole-stage codegen.

Each builder has a SQL-text form (``*_sql``) taking an SQL expression; the Column functions parse
that text with one ``F.expr`` call when given a column name, which keeps plan construction cheap
for wide projections.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalink.presets import FAMILY_TOKEN_PATTERN

# Every white-space code point (Python's str.isspace over the Basic Multilingual Plane; there are
# none above it): the characters that leading/trailing trimming removes.
WHITESPACE = "".join(ch for ch in map(chr, range(0x10000)) if ch.isspace())
WHITESPACE_SQL = "'" + "".join(f"\\u{ord(ch):04x}" for ch in WHITESPACE) + "'"

# Separators between search tokens: runs of anything that is not a Unicode letter or digit.
TOKEN_SEPARATOR = r"[^\p{L}\p{N}]+"


def sql_name(c: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + c.replace("`", "``") + "`"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim_sql(e: str) -> str:
    return f"btrim({e}, {WHITESPACE_SQL})"


def matching_sql(e: str) -> str:
    return f"lower({utrim_sql(e)})"


def family_token_sql(e: str, pattern: str = FAMILY_TOKEN_PATTERN) -> str:
    m = matching_sql(e)
    return f"CASE WHEN {m} RLIKE '\\\\A(?:{pattern})\\\\z' THEN {m} END"


def utrim(c: str | Column) -> Column:
    """Strip leading and trailing Unicode white space; NULL stays NULL."""
    if isinstance(c, str):
        return F.expr(utrim_sql(sql_name(c)))
    return F.btrim(c, F.lit(WHITESPACE))


def matching_form(c: str | Column) -> Column:
    """The form used for rule matching: trimmed, then Unicode lower case."""
    if isinstance(c, str):
        return F.expr(matching_sql(sql_name(c)))
    return F.lower(utrim(c))


def is_blank(c: str | Column) -> Column:
    """True when the text is NULL or only white space."""
    t = utrim(c)
    return t.isNull() | (t == "")


def family_token(model: str | Column, pattern: str = FAMILY_TOKEN_PATTERN) -> Column:
    """The matching form of the model name when all of it matches ``pattern``, else NULL.

    The anchors are ``\\A`` and ``\\z`` because ``$`` would also match before a final newline.
    """
    if isinstance(model, str):
        return F.expr(family_token_sql(sql_name(model), pattern))
    m = matching_form(model)
    return F.when(m.rlike(rf"\A(?:{pattern})\z"), m)


def query_tokens(query: str | Column) -> Column:
    """Lower-cased query split on runs of non-alphanumerics, empty pieces dropped."""
    parts = F.split(F.lower(_col(query)), TOKEN_SEPARATOR)
    return F.filter(parts, lambda t: t != F.lit(""))


def contains_all(text: Column, tokens: Column) -> Column:
    """True when every token is a substring of ``text``; FALSE for an empty token list."""
    return (F.size(tokens) > 0) & F.forall(tokens, lambda t: F.contains(text, t))


def starts_with_any(text: Column, prefixes: Column) -> Column:
    """True when ``text`` starts with one of ``prefixes`` (case-sensitive)."""
    return F.exists(prefixes, lambda p: F.startswith(text, p))
