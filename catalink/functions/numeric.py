"""Numeric parsing of text cells.

A cell is a number only when, trimmed of Unicode white space, it is a plain decimal: optional sign,
digits with an optional fraction, optional exponent. Spark's own casts are looser (``1d``, ``NaN``,
``Infinity``) and DuckDB's accept ``1_000``, so the pattern is checked first and only matching text
is cast. Integer columns keep whole values only: ``3.0`` becomes 3 and ``2.5`` becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalink.functions.text import sql_name, utrim, utrim_sql

# A plain decimal number, with optional sign, fraction and exponent.
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
# A plain integer, which is cast to BIGINT directly so that large values stay exact.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Holds every BIGINT exactly, with 18 decimal places; a cell must be whole in this type and as a
# DOUBLE, which keeps fractions too small for the type from counting as 0.
_EXACT = "decimal(38,18)"


def _sql_pattern(p: str) -> str:
    return "'" + p.replace("\\", "\\\\") + "'"


def parse_double_sql(e: str) -> str:
    t = utrim_sql(e)
    return f"CASE WHEN {t} RLIKE {_sql_pattern(DECIMAL_PATTERN)} THEN try_cast({t} AS DOUBLE) END"


def parse_long_sql(e: str) -> str:
    t = utrim_sql(e)
    d = f"try_cast({t} AS DOUBLE)"
    m = f"try_cast({t} AS {_EXACT})"
    return (
        f"CASE WHEN {t} RLIKE {_sql_pattern(INTEGER_PATTERN)} THEN try_cast({t} AS BIGINT) "
        f"WHEN {t} RLIKE {_sql_pattern(DECIMAL_PATTERN)} AND {d} = floor({d}) AND {m} = floor({m}) "
        f"THEN try_cast({m} AS BIGINT) END"
    )


def parse_number_sql(e: str, type_name: str) -> str:
    if type_name == "bigint":
        return parse_long_sql(e)
    if type_name == "double":
        return parse_double_sql(e)
    raise ValueError(f"unsupported numeric type {type_name!r}")


def parse_double(cell: str | Column) -> Column:
    """DOUBLE value of a plain decimal cell, else NULL; never raises."""
    return parse_number(cell, "double")


def parse_long(cell: str | Column) -> Column:
    """BIGINT value of a cell holding a whole plain decimal, else NULL; never raises."""
    return parse_number(cell, "bigint")


def parse_number(cell: str | Column, type_name: str) -> Column:
    """Parse a cell into ``bigint`` or ``double``."""
    if isinstance(cell, str):
        return F.expr(parse_number_sql(sql_name(cell), type_name))
    return _parse_column(cell, type_name)


def _parse_column(cell: Column, type_name: str) -> Column:
    t = utrim(cell)
    d = t.try_cast("double")
    if type_name == "double":
        return F.when(t.rlike(DECIMAL_PATTERN), d)
    if type_name != "bigint":
        raise ValueError(f"unsupported numeric type {type_name!r}")
    m = t.try_cast(_EXACT)
    whole = (d == F.floor(d)) & (m == F.floor(m))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long")).when(t.rlike(DECIMAL_PATTERN) & whole, m.try_cast("long"))


def positive_log10(c: str | Column) -> Column:
    """log10 of positive values; NULL for NULL, zero and negative values."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x > 0, F.log10(x.cast("double")))
