"""Tests for the physical plan properties that determine whether the jobs scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsight.operators.joins import lookup_join, salted_join
from crawlsight.queries import all_queries
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def session(spark):
    """A session with untruncated plan output and a skew threshold low enough for test data."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def plan_of(session, data_dir, capsys):
    def explain(query: str | DataFrame) -> str:
        (
            all_queries()[query](session, data_dir) if isinstance(query, str) else query
        ).explain()
        return capsys.readouterr().out

    return explain


def test_top_k_uses_one_shuffle_and_no_global_sort(plan_of):
    plan = plan_of("top_client_by_failures")
    assert "TakeOrderedAndProject" in plan and plan.count("Exchange") == 1
    assert (
        "EqualTo(retrieval_stage,api_client.rb), StringStartsWith(rest,Failed)" in plan
    )
    assert (
        "ReadSchema: struct<download_id:int,retrieval_stage:string,rest:string>" in plan
    )


@pytest.mark.parametrize(
    ("query", "n_patterns"),
    [("most_active_repo", 1), ("catalog_match_count", 1), ("type_log_records", 3)],
)
def test_filters_do_not_repeat_regular_expressions(plan_of, query, n_patterns):
    assert len(re.findall("regexp_extract|RLIKE", plan_of(query))) == n_patterns


@pytest.mark.parametrize(
    "query", ["client_scorecard", "access_key_health", "peak_request_rate"]
)
def test_reports_scan_once_without_python_udfs_or_joins(plan_of, query):
    plan = plan_of(query)
    assert plan.count("FileScan") == 1 and not re.search("Python|Pandas|Join", plan)


def test_index_lookup_uses_partition_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("index_lookup")
    assert re.search(r"PartitionFilters: \[[^\]]*\(bucket#\d+ = \d+\)", plan)
    assert "EqualTo(download_id,22)" in plan and "Exchange" not in plan


@pytest.mark.parametrize("query", ["top_repos_per_client", "trending_repos"])
def test_top_k_per_group_limits_rows_before_shuffle(plan_of, query):
    assert re.search("WindowGroupLimit.*Partial", plan_of(query))


@pytest.mark.parametrize("query", ["sort_by_count", "failure_recovery", "fork_roots"])
def test_results_are_unchanged_after_executor_data_loss(cluster, awkward_dir, query):
    result = all_queries()[query](cluster, awkward_dir)
    expected = result.collect()
    spark_env = cluster._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in cluster._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_same_rows(result.collect(), expected)


def test_aqe_splits_skewed_partition_in_lookup_join(session, plan_of):
    skewed_df = session.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "if(id % 9 > 0, 0, id) key"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in plan_of(joined_df)


def test_multiline_stitching_joins_only_stack_trace_lines(plan_of):
    assert "log_lines.parquet" not in plan_of("stitch_multiline_records")


@pytest.mark.parametrize("value", ["id div 2", "0"])
def test_salted_join_distributes_key_skewed_on_both_sides(session, value):
    left_df = session.range(90).selectExpr(
        "nullif(if(id < 60, 0, id), 70) key", "id AS row"
    )
    right_df = session.range(300).selectExpr(
        "nullif(if(id > 80, 0, id), 70) key", f"{value} AS n"
    )
    joined_df = salted_join(left_df, right_df, "key", entries_per_salt=4)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    partition_sizes = Counter(joined_df.select(F.spark_partition_id()).collect())
    assert max(partition_sizes.values()) < partition_sizes.total() / 3
