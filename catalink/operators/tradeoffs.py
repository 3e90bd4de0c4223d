"""Rows that no other row beats on several measures together.

Rows are taken in order of a score that grows with every measure, so a row is beaten only by rows
before it. The best ones are compared among themselves; what they leave are results, and everything
that these beat is dropped from the rest. Then the next best follow, until nothing is left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.session import ensure_checkpoint_dir

# Rows that are compared among themselves and sent to all tasks at a time.
BLOCK = 500


def unbeaten(rows: DataFrame, more: list[str], less: list[str]) -> DataFrame:
    """The rows that no other beats: none is at least as good in all measures and better in one.

    Of the columns ``more`` greater values are better, of ``less`` smaller ones. Rows with a NULL in any
    of them are left out. Equal rows don't beat each other, so they all stay or go.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    names = more + less
    complete = rows.dropna(subset=names)
    better = {c: F.col(c).cast("double") * (1 if c in more else -1) for c in names}
    rest = complete.select(*[better[c].alias(c) for c in names]).distinct().checkpoint()
    ends = rest.agg(*[f(c).alias(f"{c}_{f.__name__}") for c in names for f in (F.min, F.max)]).first()
    share = lambda c: (F.col(c) - F.lit(ends[f"{c}_min"])) / F.lit(max(ends[f"{c}_max"] - ends[f"{c}_min"], 1e-300))
    # rows of equal score are ordered by their measures, so that none comes before one that beats it
    order = [F.desc("score"), *[F.desc(c) for c in names]]
    rest = rest.withColumn("score", reduce(lambda a, b: a + b, map(share, names))) if ends[0] is not None else rest.withColumn("score", F.lit(0.0))

    def not_beaten(some: DataFrame, by: DataFrame) -> DataFrame:
        by = F.broadcast(by.select(*[F.col(c).alias(f"_{c}") for c in names]))
        as_good = reduce(lambda a, b: a & b, [F.col(f"_{c}") >= F.col(c) for c in names])
        return some.join(by, as_good & reduce(lambda a, b: a | b, [F.col(f"_{c}") > F.col(c) for c in names]), "left_anti")

    found = rest.limit(0)
    while not rest.isEmpty():
        block = rest.orderBy(*order).limit(BLOCK).checkpoint()
        best = not_beaten(block, block).checkpoint()
        found = found.unionByName(best)
        rest = not_beaten(rest.join(F.broadcast(block.select(*names)), names, "left_anti"), best).checkpoint()
    keys = [f"_{c}" for c in names]
    kept = complete.withColumns({f"_{c}": better[c] for c in names})
    return kept.join(found.select(*[F.col(c).alias(f"_{c}") for c in names]), keys, "left_semi").drop(*keys)
