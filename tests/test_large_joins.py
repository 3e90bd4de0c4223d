"""Joins of search texts, catalog and recorded lists move and broadcast little."""

from __future__ import annotations

import random

from catalink.operators import link
from catalink.operators.rules import ProviderRules

REPO = "id string, likes bigint, downloads bigint, downloadsAllTime bigint"
RECORDED = "line_no bigint, candidates array<struct<id:string,likes:bigint,downloads:bigint,downloadsAllTime:bigint>>"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_recorded_lists_lose_their_counts_before_they_are_joined(spark):
    rules = ProviderRules((), (("meta", ("meta-llama/",)),))
    export = spark.createDataFrame([(1, "Llama-3", "Meta"), (2, "Other", None)], "line_no bigint, model string, provider string")
    lists = [(" meta-llama/Llama-3 ", 1, 5, None), ("x/llama-3", 1, 9, None), (None, 1, 99, None), ("meta-llama/Llama-3b", 2, 5, None)]
    recorded = spark.createDataFrame([(1, lists), (2, lists)], RECORDED)
    joined = link.lines_with_candidates(export, recorded, rules)
    assert dict(joined.dtypes)["ranked"] == "array<string>" and "candidates" not in joined.columns
    linked = link.link_columns(joined, rules)
    assert sorted((r.line_no, r.hf_repo_id, r.n_eligible) for r in linked.collect()) == [(1, "meta-llama/Llama-3b", 2), (2, "x/llama-3", 3)]


def test_lines_are_linked_from_the_few_ids_that_can_be_chosen(spark):
    rng = random.Random(5)
    rules = ProviderRules(("closed",), (("meta", ("meta-llama/", "meta/")), ("free", ()), ("x", ("x/", "meta/"))))
    names = ["Llama-3", "llama-31", "LLAMA-3llama-4", "Llama-", "Lyric-3", "llama-4-llama-3"]
    row = lambda: (f"{rng.choice(['meta-llama', 'meta', 'x', 'y'])}/{rng.choice(names)}-{rng.randint(1, 99)}", rng.randint(1, 3), rng.choice([None, 5, 9]), None)
    recorded = [(i, [row() for _ in range(rng.randint(0, 50))]) for i in range(400)] + [(400, None), (401, [(None, 1, 1, 1), (" ", 1, 1, 1)])]
    export = [(i, rng.choice(["Llama-3", "llama-4", "Llama-31", "Lyric", None]), rng.choice(["Meta", "Free", "X", "Closed", "Other", None])) for i in range(403)]
    lines, lists = spark.createDataFrame(export, "line_no bigint, model string, provider string"), spark.createDataFrame(recorded, RECORDED)
    best = {r.line_no: r.id for r in link.best_candidate(lines, lists, rules).collect()}
    assert len(best) > 200
    assert {r.kaggle_row_id: r.hf_repo_id for r in link.link_observations(lines, lists, rules).collect()} == {i: best.get(i) for i in range(403)}
    alike = spark.createDataFrame([(1, [(f"y/Lyric-{i}", 1, i, None) for i in range(50)])], RECORDED)
    assert link.lines_with_candidates(lines, alike, rules, choices=True).where("line_no = 1").first().ranked == ["y/Lyric-49"]


def test_namespace_check_joins_ids_alone(spark):
    rules = ProviderRules((), (("meta", ("meta-llama/",)),))
    export = spark.createDataFrame([(1, "Llama-3", "Meta")], "line_no bigint, model string, provider string")
    recorded = spark.createDataFrame([(1, [("x/y", 1, 2, 3), (" meta-llama/z", 1, 2, 3), (None, 1, 2, 3)])], RECORDED)
    found = link.namespace_violations(export, recorded, rules)
    assert [tuple(r) for r in found.orderBy("pos").collect()] == [(1, 0, "x/y"), (1, 2, None)]
    text = found._jdf.queryExecution().optimizedPlan().toString()
    assert "candidates" not in text[: text.index("Join Inner")]
