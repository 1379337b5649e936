"""Compare every query with its reference SQL on realistic, edge-case and empty tables."""

import re
from pathlib import Path

import pytest

from crawlsight.plain_sql import plain_sql
from crawlsight.queries import all_queries
from crawlsight.sources import tables
from tests.comparing import assert_equals_sql

# Approximate or model-based queries. Other tests check them against bounds or known results.
WITHOUT_SQL = {
    "approx_distinct_repos",
    "approx_heavy_repos",
    "approx_latency_quantiles",
    "cluster_client_hours",
    "crawl_path_rank",
    "forecast_hourly_traffic",
    "group_failure_incidents",
    "learn_message_templates",
    "predict_request_failure",
}

CASES = [
    (name, dataset)
    for name in all_queries()
    for dataset in ("realistic", "awkward", "empty")
    if not (dataset == "realistic" and name in WITHOUT_SQL)
]


def assert_query_result(query_name: str, spark, data_dir: str) -> None:
    result = all_queries()[query_name](spark, data_dir)
    if query_name in WITHOUT_SQL:
        assert bool(result.collect()) != tables.log_records(spark, data_dir).isEmpty()
    else:
        assert_equals_sql(result, plain_sql(query_name), data_dir)


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    assert set(re.findall(r"^\| `\w+\.(\w+)`", docs, re.MULTILINE)) == set(
        all_queries()
    )
