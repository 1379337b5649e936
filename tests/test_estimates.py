"""Test that approximate aggregations stay within their error bounds."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from crawlsight.plans.traffic import latency, sketches
from crawlsight.sources.stored_table import Batch
from tests.comparing import select_from
from tests.samples import HOST, START

API_REPOS = "is_api AND repo <> ''"


@pytest.fixture(params=["sf0.1", "awkward"])
def folder(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def make_api_records(df, name_expr: str):
    """Build one API record per row, using the SQL expression `name_expr` as the repo name."""
    return df.select(
        F.lit("api_client.rb").alias("retrieval_stage"),
        F.lit(START.isoformat()).cast("timestamp_ntz").alias("logged_at"),
        F.concat(F.lit(f"{HOST}/repos/acme/"), F.expr(name_expr)).alias("rest"),
    )


def test_distinct_repo_estimates_are_within_error_bounds(spark, folder):
    calls = select_from("stored_records", "log_date, repo", folder, API_REPOS)
    rows = sketches.approx_distinct_repos(spark, folder).collect()
    assert {row.log_date: row.n_records for row in rows} == Counter(
        day for day, _ in calls
    )
    for row in rows:
        starts = row.log_date, row.log_date - timedelta(days=6), date.min
        for start, estimate in zip(
            starts, (row.repos_day, row.repos_week, row.repos_to_date)
        ):
            exact = len({repo for day, repo in calls if start <= day <= row.log_date})
            assert estimate == pytest.approx(exact, rel=0.03)


def test_merges_sketches_across_batches(spark, tmp_path):
    for start_id in (0, 100_000, 100_000):
        calls_df = make_api_records(
            spark.range(start_id, start_id + 200_000), "string(id)"
        )
        sketches.store_daily_sketches(calls_df, tmp_path, Batch("from", start_id))
    (row,) = sketches.estimate_distinct_repos(spark, tmp_path).collect()
    assert row.n_records == 400_000
    assert row.repos_day == pytest.approx(300_000, rel=0.03)


def assert_heavy_repos(rows: list, counts: Counter) -> None:
    n_total = counts.total()
    heavy_hitters = {row.repo for row in rows}
    assert {repo for repo, n in counts.items() if n >= 0.005 * n_total} <= heavy_hitters
    assert heavy_hitters <= {repo for repo, n in counts.items() if n >= 0.003 * n_total}
    assert heavy_hitters and len(heavy_hitters) == len(rows)
    for row in rows:
        assert row.n_total == n_total
        assert abs(row.n_estimate - counts[row.repo]) <= 0.0005 * n_total


def test_heavy_hitter_estimates_are_within_error_bounds(cluster, folder):
    counts = Counter(
        repo for (repo,) in select_from("stored_records", "repo", folder, API_REPOS)
    )
    assert_heavy_repos(sketches.approx_heavy_repos(cluster, folder).collect(), counts)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = """CASE WHEN id < 2000 THEN 'first' WHEN id >= 398000 THEN 'last'
        WHEN id % 180 = 0 THEN 'spread' WHEN id % 360 = 1 THEN 'light' ELSE string(id) END"""
    ids_df = spark.range(0, 400_000, numPartitions=7)
    counts = Counter(
        f"acme/{value}"
        for value in ids_df.selectExpr(name_expr).toArrow()[0].to_pylist()
    )
    assert_heavy_repos(
        sketches.estimate_heavy_repos(make_api_records(ids_df, name_expr)).collect(),
        counts,
    )


def test_latency_quantiles_are_within_rank_error_bounds(spark, folder):
    latencies = defaultdict(list)
    predicate = "NOT failed AND latency_ms IS NOT NULL"
    for client, ms in select_from(
        "stored_requests", "download_id, latency_ms", folder, predicate
    ):
        latencies[client].append(ms)
    rows = latency.approx_latency_quantiles(spark, folder).collect()
    assert {row.download_id: row.n for row in rows} == {
        c: len(ms) for c, ms in latencies.items()
    }
    for row in rows:
        values = latencies[row.download_id]
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            assert estimate in values
            assert sum(ms < estimate for ms in values) <= (quantile + 0.002) * row.n + 1
            assert (
                sum(ms <= estimate for ms in values) >= (quantile - 0.002) * row.n - 1
            )
