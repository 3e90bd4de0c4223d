"""Plan shape: no Python UDFs, pruned scans, pushed filters, and top-k without a full sort."""

from __future__ import annotations

import pytest

from catalink.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [ "catalog_search", "link_candidates_at_scale", "unlinked_reasons"],
)
def test_no_python_udf(spark, data_dir, name):
    text = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_of(jobs.blank_key_count(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<model:string>" in text


def test_lookup_is_top_k(spark, data_dir):
    text = plan_of(jobs.top_repos(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in text or "TopK" in text or "takeOrdered" in text.lower()


def test_search_top_k_is_limited_per_group(spark, data_dir):
    df = jobs.catalog_search(spark, f"{data_dir}/sf0.001")
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text
