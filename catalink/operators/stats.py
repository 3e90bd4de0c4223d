"""Descriptive statistics: z-scores, point sets, value counts, histograms, correlations, OLS.

Global statistics follow Spark ML's fit/transform pattern: one aggregation computes a fixed
number of moments on the executors, the driver receives that single row, and the transform
applies them as literals. No data rows reach the driver, and there is no cross join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalink.functions.numeric import positive_log10
from catalink.functions.text import utrim
from catalink.operators.value_counts import sliced
from catalink.presets import HIST_BINS, HIST_GROUPS, ZSCORE_COLUMNS
from catalink.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class ZScoreModel:
    """Means and population deviations of columns, over each column's non-NULL values."""

    stats: tuple[tuple[str, float | None, float | None], ...]

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str]) -> "ZScoreModel":
        aggs = []
        for c in columns:
            aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
        row = df.agg(*aggs).first()
        return cls(tuple((c, row[f"m_{c}"], row[f"s_{c}"]) for c in columns))

    def transform(self, df: DataFrame, suffix: str = "_z") -> DataFrame:
        """Append ``<col>_z``: (x - mean) / deviation; 0 when the deviation is 0 or undefined."""
        out = {}
        for c, mean, sd in self.stats:
            x = F.col(c).cast("double")
            if mean is None or sd is None or sd == 0 or math.isnan(sd):
                out[f"{c}{suffix}"] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                out[f"{c}{suffix}"] = (x - F.lit(mean)) / F.lit(sd)
        return df.withColumns(out)


def zscore(df: DataFrame, columns: list[str] = ZSCORE_COLUMNS) -> DataFrame:
    """Append population z-scores of ``columns``."""
    return ZScoreModel.fit(df, columns).transform(df)


def scatter_points(df: DataFrame, key: str, x: str, y: str, log_x: bool = True, log_y: bool = False) -> DataFrame:
    """Complete numeric ``(x, y)`` pairs, with log10 columns for log axes (NULL unless positive)."""
    pts = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(key).cast("string").alias("row_key"),
        F.col(x).cast("double").alias("x"),
        F.col(y).cast("double").alias("y"),
    )
    return pts.withColumns(
        {
            "log_x": positive_log10("x") if log_x else F.lit(None).cast("double"),
            "log_y": positive_log10("y") if log_y else F.lit(None).cast("double"),
        }
    )


def value_counts(df: DataFrame, column: str, trim: bool = True) -> DataFrame:
    """Frequency ``n`` of each (trimmed) non-NULL value, most frequent first, then by value."""
    v = utrim(column) if trim else F.col(column)
    return (
        df.select(v.alias(column))
        .where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col(column).asc())
    )


def top_groups(counts: DataFrame, column: str, n: int) -> DataFrame:
    """The first ``n`` rows of a value-count table (at most ``n`` rows, so safe to broadcast)."""
    return counts.orderBy(F.col("n").desc(), F.col(column).asc()).limit(n).select(column)


def keep_top_groups(df: DataFrame, column: str, n: int = HIST_GROUPS) -> DataFrame:
    """Rows whose trimmed ``column`` is among the ``n`` most frequent values; the column is trimmed."""
    trimmed = df.withColumn(column, utrim(column))
    top = top_groups(value_counts(trimmed, column, trim=False), column, n)
    return trimmed.join(F.broadcast(top), column, "left_semi")


def grouped_histogram(df: DataFrame, value: str, group: str, bins: int = HIST_BINS) -> DataFrame:
    """Equal-width histogram of ``value`` over each group's own range, empty bins included.

    Bins are ``[lo + b*w, lo + (b+1)*w)``, the last also holding ``hi``; a constant group is
    widened by 0.5 on each side. The bin computed by division is corrected against those edges,
    so every value falls in the bin whose reported edges contain it. Equal values are counted
    first and that table is checkpointed: ranges and bins both follow from it, so ``df`` is read once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    vals = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    vals = vals.groupBy("g", "x").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    ranges = vals.groupBy("g").agg(F.min("x").alias("lo0"), F.max("x").alias("hi0")).select(
        "g",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)

    def edge(b: Column) -> Column:
        return F.col("lo") + b.cast("double") * width

    raw = F.least(F.floor((F.col("x") - F.col("lo")) * (F.lit(bins) / (F.col("hi") - F.col("lo")))), F.lit(bins - 1))
    b0 = F.greatest(raw, F.lit(0)).cast("int")
    fixed = (
        F.when(F.col("x") < edge(b0), b0 - 1)
        .when((F.col("x") >= edge(b0 + 1)) & (b0 < bins - 1), b0 + 1)
        .otherwise(b0)
    )
    counts = vals.join(ranges, "g").select("g", fixed.alias("bin"), "n").groupBy("g", "bin").agg(F.sum("n").alias("n"))
    grid = ranges.select("g", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    hist = grid.join(counts, ["g", "bin"], "left").select(
        F.col("g").alias(group),
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin")).alias("bin_lo"),
        F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(edge(F.col("bin") + 1)).alias("bin_hi"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )
    return hist


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson matrix in long form ``(col_x, col_y, r)`` over rows complete in all columns.

    ``r`` is NULL when a column is constant or no rows remain, never an error; the matrix is
    symmetric by construction and 1 on the diagonal unless NULL.
    """
    if len(columns) < 2:
        raise ValueError("a correlation matrix needs at least two columns")
    complete = df.dropna(subset=columns).select(*[F.col(c).cast("double").alias(c) for c in columns])
    aggs = [F.stddev_pop(c).alias(f"s:{c}") for c in columns]
    aggs += [F.covar_pop(a, b).alias(f"c:{a}:{b}") for a, b in combinations(columns, 2)]
    moments = complete.agg(*aggs)
    cells = []
    for a in columns:
        for b in columns:
            if a == b:
                r = F.when(F.col(f"`s:{a}`") > 0, F.lit(1.0))
            else:
                x, y = (a, b) if columns.index(a) < columns.index(b) else (b, a)
                denom = F.col(f"`s:{x}`") * F.col(f"`s:{y}`")
                r = F.when(denom > 0, F.try_divide(F.col(f"`c:{x}:{y}`"), denom))
            cells.append(F.struct(F.lit(a).alias("col_x"), F.lit(b).alias("col_y"), r.cast("double").alias("r")))
    return moments.select(F.inline(F.array(*cells)))


def _with_ranks(counts: DataFrame, group: str, c: str) -> DataFrame:
    """Add ``r<c>``: the mean rank of a value within its group and measure, less the mean of all ranks.

    Every slice of values is ranked by itself, after as many rows as the slices before it hold."""
    values = sliced(counts.groupBy(group, F.col("measure").alias("field"), F.col(c).alias("number")).agg(F.sum("n").alias("own")))
    of_group, of_slice = Window.partitionBy(group, "field"), Window.partitionBy(group, "field", "slice")
    earlier = of_group.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = values.groupBy(group, "field", "slice").agg(F.sum("own").alias("size"))
    sizes = sizes.select("*", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"), F.sum("size").over(of_group).alias("total"))
    # rows without a group or value count too, so NULLs are joined like values
    same = lambda names: reduce(lambda a, b: a & b, [F.col(m).eqNullSafe(F.col(n)) for m, n in names.items()])
    ended = values.withColumn("end", F.sum("own").over(of_slice.orderBy("number")))
    sizes = sizes.withColumnsRenamed({group: "_group", "field": "_field", "slice": "_slice"})
    ranks = ended.join(sizes, same({group: "_group", "field": "_field", "slice": "_slice"}))
    ranks = ranks.select(F.col(group).alias("_group"), F.col("field").alias("_field"), F.col("number").alias("_number"),
                         (F.col("before") + F.col("end") - (F.col("own") + F.col("total")) / 2).alias(f"r{c}"))
    return counts.join(ranks, same({group: "_group", "measure": "_field", c: "_number"})).drop("_group", "_field", "_number")


def rank_correlations(df: DataFrame, x: str, measures: list[str], group: str) -> DataFrame:
    """Spearman's rank correlation of ``x`` with each measure per group: ``group, measure, n, rho``.

    Only rows complete in both columns count; equal values share their mean rank. ``rho`` is rounded
    to 9 decimals and NULL with fewer than two rows or a constant column. Equal pairs are counted
    before the shuffle, and a group's values are ranked in slices, so no task sorts a whole large group.
    """
    both = lambda m, value: F.when(F.col(x).isNotNull() & F.col(m).isNotNull(), F.col(value))
    pairs = [F.struct(F.lit(m).alias("measure"), both(m, x).alias("x"), both(m, m).cast("double").alias("y")) for m in measures]
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.select(group, F.inline(F.array(*pairs))).groupBy(group, "measure", "x", "y").agg(F.count("x").alias("n")).checkpoint()
    placed = _with_ranks(_with_ranks(counts, group, "x"), group, "y")
    total = lambda a, b: F.sum(F.col("n") * F.col(a) * F.col(b))
    sums = placed.groupBy(group, "measure").agg(F.sum("n").alias("n"), total("rx", "rx").alias("xx"), total("ry", "ry").alias("yy"), total("rx", "ry").alias("xy"))
    rho = F.try_divide(F.col("xy"), F.sqrt("xx") * F.sqrt("yy"))
    return sums.select(group, "measure", "n", F.when(rho.isNotNull(), F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), rho)), 9)).alias("rho"))


def ols(df: DataFrame, y: Column, terms: dict[str, Column]) -> DataFrame:
    """Ordinary least squares of ``y`` on an intercept and ``terms``: ``term, coef`` plus ``r2``.

    One aggregation computes means and (population) covariances, which are numerically stable in
    Spark; the driver solves the small normal equations. A singular design gives NULL coefficients.
    """
    import numpy as np

    names = list(terms)
    data = df.select(y.cast("double").alias("_y"), *[c.cast("double").alias(f"_x{i}") for i, c in enumerate(terms.values())])
    xs = [f"_x{i}" for i in range(len(names))]
    aggs = [F.count(F.lit(1)).alias("n"), F.avg("_y").alias("my"), F.var_pop("_y").alias("vy")]
    aggs += [F.avg(x).alias(f"m{x}") for x in xs]
    aggs += [F.covar_pop(a, b).alias(f"c{a}{b}") for i, a in enumerate(xs) for b in xs[i:]]
    aggs += [F.covar_pop(x, "_y").alias(f"c{x}_y") for x in xs]
    row = data.agg(*aggs).first()
    k = len(xs)
    coefs: list[float | None] = [None] * (k + 1)
    r2 = None
    if row["n"] and row["n"] > k:
        cxx = np.zeros((k, k))
        for i, a in enumerate(xs):
            for j, b in enumerate(xs):
                cxx[i, j] = row[f"c{a}{b}"] if i <= j else row[f"c{b}{a}"]
        cxy = np.array([row[f"c{x}_y"] for x in xs])
        scale = np.sqrt(np.maximum(np.diag(cxx), 0.0))
        if np.all(scale > 0):
            corr = cxx / np.outer(scale, scale)
            if np.linalg.matrix_rank(corr, tol=1e-10) == k:
                beta = np.linalg.solve(cxx, cxy)
                intercept = row["my"] - float(np.dot(beta, [row[f"m{x}"] for x in xs]))
                coefs = [intercept, *[float(b) for b in beta]]
                vy = row["vy"]
                r2 = float(np.dot(beta, cxy) / vy) if vy and vy > 0 else None
    out = [("intercept", coefs[0]), *zip(names, coefs[1:]), ("r2", r2)]
    return df.sparkSession.createDataFrame(out, "term string, coef double")
