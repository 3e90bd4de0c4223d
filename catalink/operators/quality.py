"""Profiling and data-quality checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.functions.text import is_blank
from catalink.presets import MEASURES, RAW_MEASURES
from catalink.functions.numeric import parse_number


def table_profile(df: DataFrame) -> DataFrame:
    """One row: ``n_rows``, ``n_columns`` and ``column_names`` exactly as stored."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(len(df.columns)).cast("long").alias("n_columns"),
        F.array(*[F.lit(c) for c in df.columns]).cast("array<string>").alias("column_names"),
    )


def preview(df: DataFrame, order_by: str, n: int = 50) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a top-k, not a full sort)."""
    return df.orderBy(order_by).limit(n)


def key_contract(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row: whether ``key`` exists and how many non-null values repeat (repeated NULLs pass)."""
    spark = df.sparkSession
    if key not in df.columns:
        return spark.createDataFrame(
            [(table_name, key, False, 0, False)],
            "table_name string, key_column string, present boolean, n_repeated_values bigint, passed boolean",
        )
    repeated = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).alias("n_repeated_values"))
    )
    return repeated.select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.lit(True).alias("present"),
        F.col("n_repeated_values").cast("long").alias("n_repeated_values"),
        (F.col("n_repeated_values") == 0).alias("passed"),
    )


def require_unique_key(df: DataFrame, key: str, table_name: str = "table") -> None:
    """Raise ``ValueError`` unless ``key`` exists and no non-null value repeats."""
    if key not in df.columns:
        raise ValueError(f"{table_name}: key column {key} is missing")
    row = key_contract(df, table_name, key).first()
    if not row["passed"]:
        raise ValueError(f"{table_name}: {row['n_repeated_values']} values of {key} repeat")


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring in more than one row, with their row count ``n``; NULL is one group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def blank_key_count(df: DataFrame, column: str) -> DataFrame:
    """One row: ``n_blank``, rows whose value is NULL or only U+0020 spaces."""
    c = F.col(column)
    return df.agg(F.count_if(c.isNull() | (F.trim(c) == "")).cast("long").alias("n_blank"))


def row_counts(tables: dict[str, DataFrame], label: str = "stage") -> DataFrame:
    """One row per named table with its ``n_rows``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias(label), "n_rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def quarantine_bad_measures(export: DataFrame) -> DataFrame:
    """Lines with unparseable measure cells or a missing name, with the reasons.

    ``bad_columns`` lists, in table order, measures whose cell is present but does not parse;
    ``missing_name`` is true when model or provider is NULL or blank. NULL cells are not bad.
    """
    raw_of = dict(zip([n for n, _ in MEASURES], RAW_MEASURES))
    checks = []
    for name, type_name in MEASURES:
        raw = raw_of[name]
        if raw not in export.columns:
            continue
        cell = F.col(raw)
        checks.append(F.when(cell.isNotNull() & parse_number(cell, type_name).isNull(), F.lit(name)))
    bad = F.filter(F.array(*checks), lambda x: x.isNotNull()) if checks else F.array().cast("array<string>")
    flagged = export.select(
        "line_no",
        bad.alias("bad_columns"),
        (is_blank("model") | is_blank("provider")).alias("missing_name"),
    )
    return flagged.where((F.size("bad_columns") > 0) | F.col("missing_name"))


def observation_dedup(export: DataFrame, cells: list[str] | None = None, order_by: str = "line_no") -> DataFrame:
    """Groups of lines whose cells are all equal (NULL equals NULL), keeping the first line.

    One row per group with more than one line: ``first_line_no``, ``n_lines`` and the other line
    numbers ascending. Grouping treats NULLs as equal, as required.
    """
    cells = cells or ["model", "provider", *RAW_MEASURES]
    grouped = export.groupBy(*cells).agg(
        F.min(order_by).alias("first_line_no"),
        F.count(F.lit(1)).alias("n_lines"),
        F.array_sort(F.collect_list(order_by)).alias("_all"),
    )
    return grouped.where(F.col("n_lines") > 1).select(
        "first_line_no", "n_lines", F.slice("_all", 2, F.size("_all")).alias("repeat_line_nos")
    )
