"""Popularity of repositories as known at a point in time: an as-of join of lines with crawls.

Both sides are sorted together by repository and day, so a repository that a large share of all
lines links to is spread over as many groups as it has days. What was known when a day began is
carried over from earlier days by a second, much smaller table with one row per repository and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalink.session import ensure_checkpoint_dir


def popularity_at(lines: DataFrame, hub_repos: DataFrame, at: str = "measured_at") -> DataFrame:
    """Add ``crawled_at``, ``hf_likes`` and ``hf_downloads`` of the last successful crawl of each
    line's ``hf_repo_id`` that is not later than ``at``.

    Every line stays once. The three are NULL without such a crawl, id or time; NULL counts of the
    chosen crawl are not filled from older ones. Of crawls at the same time, the one with the most
    downloads, then likes, counts.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    lines = lines.checkpoint()
    dated = lines.where(F.col("hf_repo_id").isNotNull() & F.col(at).isNotNull())
    crawls = hub_repos.where("status_code = 200").withColumnRenamed("id", "hf_repo_id")
    best = F.max(F.struct("downloads", "likes")).alias("counts")
    crawls = crawls.groupBy("hf_repo_id", "crawled_at").agg(best).select(
        "hf_repo_id", F.col("crawled_at").alias("_at"), F.struct("crawled_at", "counts").alias("_crawl")
    )
    crawls = crawls.join(dated.select("hf_repo_id").distinct(), "hf_repo_id", "left_semi")
    day = F.to_date("_at").alias("_day")

    known_by_day = crawls.groupBy("hf_repo_id", day).agg(F.max("_crawl").alias("_crawl"))
    days = dated.select("hf_repo_id", F.to_date(at).alias("_day")).distinct()
    earlier = Window.partitionBy("hf_repo_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.join(known_by_day, ["hf_repo_id", "_day"], "full").withColumn("_before", F.last("_crawl", True).over(earlier))
    before = before.where("_before IS NOT NULL").select("hf_repo_id", "_day", "_before")

    line = F.struct(*lines.columns).alias("_line")
    events = dated.select("hf_repo_id", F.col(at).alias("_at"), line).unionByName(crawls, allowMissingColumns=True).withColumn("_day", day)
    # at equal times crawls come first: their missing line sorts lowest
    so_far = Window.partitionBy("hf_repo_id", "_day").orderBy("_at", F.col("_line").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    known = events.withColumn("_crawl", F.last("_crawl", True).over(so_far)).where("_line IS NOT NULL")
    known = known.join(before, ["hf_repo_id", "_day"], "left").select("_line.*", F.coalesce("_crawl", "_before").alias("_crawl"))
    rest = lines.where(F.col("hf_repo_id").isNull() | F.col(at).isNull())
    return known.unionByName(rest, allowMissingColumns=True).select(
        *lines.columns, F.col("_crawl.crawled_at").alias("crawled_at"),
        F.col("_crawl.counts.likes").alias("hf_likes"), F.col("_crawl.counts.downloads").alias("hf_downloads"),
    )
