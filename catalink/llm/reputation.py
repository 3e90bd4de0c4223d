"""URL filter by rules and, where no rule fits, by the reputation of the host.

Pages that a rule decides are labelled outcomes. A host's share of blocked pages is shrunk towards
that of its registered domain, the domain's towards that of its public suffix, and the suffix's
towards that of all pages, each through a beta-binomial prior whose strength is estimated from how
much the groups of that level really differ. A host is blocked only if the lower bound of its
posterior lies above one half, so little evidence never blocks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalink.session import ensure_checkpoint_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _rule(rules: list[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, NULL if none does."""
    text = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (F.concat(F.lit("."), "host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
        text = F.when(fits, F.lit(r.host + r.path)).otherwise(text)
        verdict = F.when(fits, F.lit(r.verdict)).otherwise(verdict)
    return text, verdict


def _strength(groups: DataFrame, least: float = 1.0, most: float = 1000.0) -> float:
    """Prior strength in pages, by analysis of variance between groups (n, blocked)."""
    n, p = F.col("n"), F.col("blocked") / F.col("n")
    s = groups.where("n > 0").agg(
        F.count(F.lit(1)).alias("g"), F.sum(n).alias("n"), F.sum("blocked").alias("b"), F.sum(n * n).alias("nn"),
        F.sum(n * p * p).alias("npp"), F.sum(n * p * (1 - p)).alias("inner"),
    ).first()
    if s.g < 2 or s.n <= s.g:
        return most
    between = max(0.0, s.npp - s.b * s.b / s.n) / (s.g - 1)
    within = s.inner / (s.n - s.g)
    size = (s.n - s.nn / s.n) / (s.g - 1)
    if between <= within:
        return most
    shared = (between - within) / (between + (size - 1) * within)
    return min(most, max(least, 1 / shared - 1))


def host_reputation(outcomes: DataFrame, double_suffixes: tuple[str, ...] = ("co.uk", "com.au", "co.jp", "com.br")) -> DataFrame:
    """Posterior of the blocked share per host from rows (host, verdict), verdict NULL if unlabelled.

    Returns host, ``risk`` (posterior mean) and ``risk_bound`` (mean less two standard deviations).
    """
    ensure_checkpoint_dir(outcomes.sparkSession)
    label = F.split("host", r"\.")
    tail = lambda n: F.array_join(F.slice(label, F.greatest(F.lit(1), F.size(label) - n + 1), F.least(F.lit(n), F.size(label))), ".")
    double = tail(2).isin(*double_suffixes)
    hosts = outcomes.groupBy("host").agg(F.count("verdict").alias("n"), F.count_if(F.col("verdict") == "block").alias("blocked"))
    hosts = hosts.withColumn("domain", F.when(double, tail(3)).otherwise(tail(2))).withColumn("suffix", F.when(double, tail(2)).otherwise(tail(1)))
    hosts = hosts.checkpoint()
    sums = [F.sum("n").alias("n"), F.sum("blocked").alias("blocked")]
    domains = hosts.groupBy("domain", "suffix").agg(*sums).checkpoint()
    suffixes = domains.groupBy("suffix").agg(*sums).checkpoint()
    total = suffixes.agg(*sums).first()
    overall = ((total.blocked or 0) + 0.5) / ((total.n or 0) + 1)

    k_suffix, k_domain, k_host = _strength(suffixes), _strength(domains), _strength(hosts)
    shrunk = lambda k, prior: (F.col("blocked") + k * prior) / (F.col("n") + k)
    by_suffix = suffixes.select("suffix", shrunk(k_suffix, F.lit(overall)).alias("suffix_risk"))
    by_domain = domains.join(by_suffix, "suffix").select("domain", shrunk(k_domain, F.col("suffix_risk")).alias("domain_risk"))
    risk, weight = shrunk(k_host, F.col("domain_risk")), F.col("n") + k_host + 1
    return hosts.join(by_domain, "domain").select("host", risk.alias("risk"), (risk - 2 * F.sqrt(risk * (1 - risk) / weight)).alias("risk_bound"))


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``risk``.

    The longest fitting rule decides; without one the host's reputation does. NULL urls and urls
    without ``://`` have an empty host and path, and a reputation of their own. Repeated rows stay
    repeated and count as often. Other columns are not read. ``rules`` is configuration: it is
    compiled into the plan.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    rows = pages.select(
        F.col(id_col), F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER).alias("host"), F.regexp_extract(url, _URL, 2).alias("path")
    )
    text, verdict = _rule(rules)
    rows = rows.select("*", text.alias("rule"), verdict.alias("by_rule"))
    known = host_reputation(rows.select("host", F.col("by_rule").alias("verdict"))).checkpoint()
    by_host = F.when(F.col("risk_bound") > 0.5, "block").otherwise("allow")
    return rows.join(known, "host").select(id_col, "host", "path", "rule", F.coalesce("by_rule", by_host).alias("verdict"), "risk")
