"""Cleaning: row ids, column names, numeric coercion, key casts and text normalisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalink.functions.numeric import parse_number
from catalink.functions.text import matching_form, utrim
from catalink.presets import MEASURES, RENAMES


def rename_columns(df: DataFrame, mapping: dict[str, str] = RENAMES) -> DataFrame:
    """Rename columns by ``mapping``; names absent from ``df`` are ignored, order is kept."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip white space around column names."""
    return df.toDF(*[c.strip() for c in df.columns])


def coerce_numeric(df: DataFrame, columns: list[tuple[str, str]] = MEASURES) -> DataFrame:
    """Parse text columns into ``bigint``/``double``; bad cells become NULL, absent columns are skipped."""
    present = {name: parse_number(name, type_name) for name, type_name in columns if name in df.columns}
    return df.withColumns(present) if present else df


def cast_integer_key(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Cast a numeric column to nullable BIGINT; any fractional value fails the job, naming the column."""
    c = F.col(column)
    fractional = c.isNotNull() & (c.cast("double") != F.floor(c.cast("double")))
    # a filter, unlike a projected column, is evaluated however the result is consumed
    guard = F.when(
        fractional, F.raise_error(F.concat(F.lit(f"column {column} has a fractional value: "), c.cast("string")))
    ).otherwise(F.lit(True))
    return df.where(guard.cast("boolean")).withColumn(name or column, c.cast("long"))


def assign_row_id(df: DataFrame, order_by: str, name: str = "row_id", n_buckets: int | None = None) -> DataFrame:
    """Prepend a dense zero-based id in ``order_by`` order (which must be unique).

    Rows are cut into ranges of ``order_by`` at approximate quantiles; each range is numbered by a
    window partitioned by range, and a broadcast table of per-range offsets (one row per range)
    makes the ids global. No step needs all rows in one task, and ids do not depend on file splits.
    """
    spark = df.sparkSession
    if n_buckets is None:
        n_buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = sorted({int(x) for x in df.approxQuantile(order_by, probs, 1.0 / (4 * n_buckets))}) if probs else []
    bucketed = df.withColumn("_range", bucket_of(F.col(order_by), cuts))
    sizes = bucketed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = bucketed.join(F.broadcast(offsets), "_range").withColumn(
        name,
        (F.col("_offset") + F.row_number().over(Window.partitionBy("_range").orderBy(order_by)) - 1).cast("long"),
    )
    return numbered.select(name, *df.columns)


def bucket_of(key: Column, cuts: list[float]) -> Column:
    """Index of the range holding ``key``: a balanced binary search over sorted cut points."""

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key < F.lit(cuts[mid]), search(lo, mid)).otherwise(search(mid + 1, hi))

    return search(0, len(cuts))


def clean_observations(export: DataFrame) -> DataFrame:
    """The typed models table: ``kaggle_row_id`` (the line number), names as exported, 13 measures."""
    renamed = coerce_numeric(rename_columns(export))
    return renamed.select(
        F.col("line_no").alias("kaggle_row_id"), "model_name", "provider", *[name for name, _ in MEASURES]
    )


def normalize_text(export: DataFrame, fields: tuple[str, ...] = ("model", "provider")) -> DataFrame:
    """One row per distinct raw spelling of each field, with its trimmed and matching forms.

    Counting happens before normalising, so the string functions run once per distinct value.
    """
    stacked = export.select(
        F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value")) for f in fields]))
    ).where(F.col("raw_value").isNotNull())
    counted = stacked.groupBy("field", "raw_value").agg(F.count(F.lit(1)).alias("n_lines"))
    return counted.select(
        "field",
        "raw_value",
        utrim("raw_value").alias("trimmed"),
        matching_form("raw_value").alias("matching"),
        "n_lines",
    )
