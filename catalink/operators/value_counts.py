"""Roll-up from value counts: how often each repository has each value of each field.

Medians and most frequent values can't be brought up to date from their old results, but value counts
can: those of new lines are added to those stored. A repository's row follows from its counts alone.

Medians are exact. Values are cut into slices of bounded size; the counts per slice tell which slice
holds a repository's middle values, and only that slice is sorted. So a repository with very many
different values never has them all in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalink.operators.clean import bucket_of
from catalink.operators.enrich import attach_metrics, valid_metrics
from catalink.presets import MAX_MEASURES, MEASURE_NAMES, MEDIAN_MEASURES
from catalink.schemas import LLM_REPO

# About as many values of one field are sorted together.
SLICE_VALUES = 200_000


def value_counts_by_repo(rows: DataFrame) -> DataFrame:
    """``hf_repo_id, field, value, n`` of the provider and all measures; values as text, NULLs left out.
    The field ``rows`` counts the rows themselves."""
    cells = [F.struct(F.lit("rows").alias("field"), F.lit("").alias("value"))]
    cells += [F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in ("provider", *MEASURE_NAMES)]
    stacked = rows.where("hf_repo_id IS NOT NULL").select("hf_repo_id", F.inline(F.array(*cells))).where("value IS NOT NULL")
    return stacked.groupBy("hf_repo_id", "field", "value").agg(F.count(F.lit(1)).alias("n"))


def sliced(counts: DataFrame) -> DataFrame:
    """Add ``slice``: the range of values that a number lies in, of equally many values per field."""
    sizes = {r["field"]: r["count"] for r in counts.groupBy("field").count().collect()}
    place = F.lit(0)
    for field, size in sizes.items():
        slices = size // SLICE_VALUES + 1
        if slices > 1:
            cuts = counts.where(F.col("field") == field).approxQuantile("number", [k / slices for k in range(1, slices)], 0.25 / slices)
            place = F.when(F.col("field") == field, bucket_of(F.col("number"), sorted(set(cuts)))).otherwise(place)
    return counts.withColumn("slice", place)


def exact_medians(counts: DataFrame) -> DataFrame:
    """``hf_repo_id, field, median`` from ``hf_repo_id, field, number, n`` with one row per number."""
    counts, group = sliced(counts), ["hf_repo_id", "field"]
    earlier = Window.partitionBy(*group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = counts.groupBy(*group, "slice").agg(F.sum("n").alias("size")).withColumns(
        {"before": F.coalesce(F.sum("size").over(earlier), F.lit(0)), "total": F.sum("size").over(Window.partitionBy(*group))}
    )
    # places of the two middle values, which are one if the number of values is odd
    low, high = F.expr("(total - 1) DIV 2"), F.expr("total DIV 2")
    middle = sizes.where((F.col("before") <= high) & (low < F.col("before") + F.col("size"))).drop("size")
    within = Window.partitionBy(*group, "slice").orderBy("number")
    placed = counts.join(middle, [*group, "slice"]).withColumn("end", F.col("before") + F.sum("n").over(within))
    holds = lambda place: F.max(F.when((F.col("end") - F.col("n") <= place) & (place < F.col("end")), F.col("number")))
    return placed.groupBy(*group).agg((0.5 * holds(low) + 0.5 * holds(high)).alias("median"))


def rollup_from_counts(counts: DataFrame, cache: DataFrame) -> DataFrame:
    """One row per repository with valid metrics, as ``repo_rollup`` gives for the counted rows.

    ``counts`` may hold several rows for one value, which are added up."""
    # several steps read the totals, which are shuffled once
    total = counts.groupBy("hf_repo_id", "field", "value").agg(F.sum("n").alias("n")).checkpoint()
    numbers = total.where(F.col("field").isin(MEDIAN_MEASURES)).select("hf_repo_id", "field", F.col("value").cast("double").alias("number"), "n")
    medians = exact_medians(numbers).groupBy("hf_repo_id").agg(*[F.max(F.when(F.col("field") == m, F.col("median"))).alias(m) for m in MEDIAN_MEASURES])
    of = lambda field, value: F.when(F.col("field") == field, value)
    others = total.groupBy("hf_repo_id").agg(
        F.sum(of("rows", F.col("n"))).alias("n_kaggle_rows"),
        # the most frequent provider, the smallest of equally frequent ones
        F.min_by("value", of("provider", F.struct(-F.col("n"), "value"))).alias("provider"),
        *[F.max(of(m, F.col("value").try_cast("bigint"))).alias(m) for m in MAX_MEASURES],
    )
    return valid_metrics(attach_metrics(others.join(medians, "hf_repo_id", "left"), cache)).select(
        *[F.col(f.name).cast(f.dataType) for f in LLM_REPO.fields]
    )
