"""A link map that is kept current as the catalog is crawled again.

A new crawl can change a line's link only through its search: a repository that the search text matches
came into the first hits, left them or changed its counts. So the ids that a crawl changed are matched
against the stored search texts, and only lines whose hits are touched are searched and linked again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.operators.catalog import catalog_latest
from catalink.operators.rules import ProviderRules
from catalink.operators.search import catalog_search, link_from_hits, matches, place, salted_join, search_lines, search_texts, with_rarest_gram
from catalink.presets import SEARCH_TOP_K
from catalink.session import ensure_checkpoint_dir
from catalink.sources.store import VersionedTables

COUNTS = ["likes", "downloads", "downloadsAllTime"]


class LinkedCatalog:
    """The stored catalog, the searches made in it and the link map, replaced together.

    Crawls may come again and in any order; the newest row of an id counts. One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, k: int = SEARCH_TOP_K):
        ensure_checkpoint_dir(spark)
        self.store, self.k = VersionedTables(spark, path), k

    def read_links(self) -> DataFrame:
        """``kaggle_row_id, hf_repo_id`` of every line, NULL where there is no link."""
        return self.store.read("links")

    def start(self, export: DataFrame, hub_repos: DataFrame, rules: ProviderRules) -> None:
        """Search the catalog for every line and store catalog, searches and links."""
        catalog = self._latest(hub_repos).checkpoint()
        lines, hits = search_lines(export, catalog, rules, self.k)
        lines, hits = lines.drop("closed").checkpoint(), hits.checkpoint()
        self.store.publish({"catalog": catalog, "lines": lines, "hits": hits, "links": link_from_hits(lines, hits)})

    def add_crawl(self, hub_repos: DataFrame) -> int:
        """Take in crawl rows; returns how many search texts were searched again."""
        stored, lines, hits, links = (self.store.read(name) for name in ("catalog", "lines", "hits", "links"))
        catalog = self._latest(stored.unionByName(self._latest(hub_repos))).checkpoint()
        before = stored.select("id", F.struct(*COUNTS).alias("old"))
        changed = catalog.join(before, "id", "left").where(~F.col("old").eqNullSafe(F.struct(*COUNTS))).select("id", *COUNTS).checkpoint()

        again = self._touched(lines, changed, hits).checkpoint()
        found = catalog_search(again, catalog, self.k).checkpoint()
        affected = salted_join(lines, again, ["query"], "left_semi", "line_no").checkpoint()
        relinked = link_from_hits(affected, found)
        # line numbers take little room in a file but much in memory; they must not be broadcast
        kept = links.join(affected.select(F.col("line_no").alias("kaggle_row_id")).hint("merge"), "kaggle_row_id", "left_anti")
        self.store.publish(
            {"catalog": catalog, "lines": lines, "hits": hits.join(again, "query", "left_anti").unionByName(found), "links": kept.unionByName(relinked)}
        )
        return again.count()

    def _latest(self, hub_repos: DataFrame) -> DataFrame:
        return catalog_latest(hub_repos, ["id", *COUNTS, "crawled_at"], then="downloadsAllTime")

    def _touched(self, lines: DataFrame, changed: DataFrame, hits: DataFrame) -> DataFrame:
        """The queries with a changed id among their stored hits, or one that now ranks before the last of them."""
        texts = search_texts(lines).checkpoint()
        last = hits.groupBy("query").agg(F.max(place()).alias("last"), F.count(F.lit(1)).alias("n"))
        # queries of the same words have the same hits
        asked = texts.join(last, "query", "left").groupBy("text").agg(F.max("last").alias("last"), F.max("n").alias("n"))
        enters = F.col("n").isNull() | (F.col("n") < self.k) | (place() < F.col("last"))
        entered = matches(with_rarest_gram(asked, changed), changed, enters).select("text").distinct()
        return texts.join(entered, "text").select("query").unionByName(hits.join(changed, "id", "left_semi").select("query")).distinct()
