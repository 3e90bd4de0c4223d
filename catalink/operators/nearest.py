"""The k nearest points of every query point, exactly, without comparing all pairs.

Points are sorted into cells: every measure is cut at its quantiles, coarsely first and then in halves.
All queries go down from the coarsest cells together. Per level the boxes around the points of each
cell bound the distances from below and above; cells that lie farther away than ``k`` points
surely do are left. Only points of the remaining smallest cells are compared.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalink.operators.clean import bucket_of
from catalink.session import ensure_checkpoint_dir

# About as many points of evenly spread ones share a smallest cell.
CELL_POINTS = 64
# Times that each measure is halved at most.
MAX_LEVELS = 6
DECIMALS = 6


def _length(parts: list[Column]) -> Column:
    return F.sqrt(reduce(lambda a, b: a + b, [p * p for p in parts], F.lit(0.0)))


def k_nearest(queries: DataFrame, points: DataFrame, key: list[str], scales: dict[str, float | None], k: int, ties: list[Column]) -> DataFrame:
    """The ``k`` nearest ``points`` of every query, with ``rank`` from 1 and ``distance``.

    The keys of ``scales`` are the measures that both tables have; the distance is Euclidean after
    dividing each by its scale, rounded to 6 decimals. A measure without a positive scale adds nothing.
    Equally distant points are ordered by ``ties``, columns of ``points``. Rows with a NULL measure are
    left out; fewer than ``k`` points give fewer rows. ``key`` identifies a query. Result: ``key``, ``rank``,
    ``distance`` and the columns of ``points`` other than the measures.
    """
    ensure_checkpoint_dir(points.sparkSession)
    names = [c for c, s in scales.items() if s and 0 < s < math.inf]
    scaled = {f"_{c}": F.col(c).cast("double") / F.lit(scales[c]) for c in names}
    asked = queries.dropna(subset=[*scales]).withColumns(scaled).select(*key, *scaled)
    # of equal points only the first k can be among the nearest
    equal = Window.partitionBy(*scaled).orderBy(*ties) if names else Window.orderBy(*ties)
    held = points.dropna(subset=[*scales]).withColumns(scaled).drop(*scales)
    held = held.withColumn("_n", F.row_number().over(equal)).where(F.col("_n") <= k).drop("_n").checkpoint()

    levels = min(MAX_LEVELS, math.ceil(math.log2(max(1.0, held.count() / CELL_POINTS)) / max(1, len(names))))
    cuts = held.approxQuantile([*scaled], [n / 2**levels for n in range(1, 2**levels)], 0.25 / 2**levels) if levels else [[]] * len(names)
    place = [bucket_of(F.col(c), sorted(set(at))) if at else F.lit(0) for c, at in zip(scaled, cuts, strict=True)]
    held = held.withColumn("_cell", F.array(*[p.cast("int") for p in place]).cast("array<int>"))

    boxes = held.groupBy("_cell").agg(F.count(F.lit(1)).alias("_n"), *[f(c).alias(f"{c}_{f.__name__}") for c in scaled for f in (F.min, F.max)])
    tree = [boxes.checkpoint()] if levels else []
    above = F.transform("_cell", lambda x: F.shiftright(x, 1))
    for _ in range(levels - 1):
        ends = [f(f"{c}_{f.__name__}").alias(f"{c}_{f.__name__}") for c in scaled for f in (F.min, F.max)]
        tree.append(tree[-1].groupBy(above.alias("_cell")).agg(F.sum("_n").alias("_n"), *ends))

    near = asked.withColumn("_cell", F.array(*[F.lit(0) for _ in names]).cast("array<int>"))
    low = _length([F.greatest(F.lit(0.0), F.col(f"{c}_min") - F.col(c), F.col(c) - F.col(f"{c}_max")) for c in scaled])
    high = _length([F.greatest(F.abs(F.col(c) - F.col(f"{c}_min")), F.abs(F.col(c) - F.col(f"{c}_max"))) for c in scaled])
    closest = Window.partitionBy(*key).orderBy("_high", "_cell")
    for cells in reversed(tree):
        inner = cells.withColumn("_above", above)
        reached = near.withColumnRenamed("_cell", "_above").join(inner, "_above").withColumns({"_low": low, "_high": high})
        enough = F.when(F.sum("_n").over(closest) >= k, F.col("_high"))
        reached = reached.withColumn("_enough", enough).withColumn("_radius", F.min("_enough").over(Window.partitionBy(*key)))
        # rounding may make a point count as near as one just before it
        near = reached.where(F.col("_radius").isNull() | (F.col("_low") <= F.col("_radius") + 2 * 10.0**-DECIMALS)).select(*key, *scaled, "_cell")

    asked_as = {c: f"{c}_asked" for c in scaled}
    pairs = near.withColumnsRenamed(asked_as).join(held, "_cell")
    pairs = pairs.withColumn("distance", F.round(_length([F.col(q) - F.col(c) for c, q in asked_as.items()]), DECIMALS))
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy("distance", *ties))).where(F.col("rank") <= k)
    return ranked.select(*key, "rank", "distance", *[c for c in points.columns if c not in scales])
