"""Entry points for running streaming jobs on a folder of incoming files."""

from pyspark.sql import SparkSession

from crawlsight.functions.lines import CLIENT_TAG
from crawlsight.operators.parsing import parse_records
from crawlsight.sources.raw_files import read_catalog
from crawlsight.streaming import counters, ingest, requests, sessions
from crawlsight.streaming.feeds import log_line_feed, record_feed

_RECORD_JOBS = {
    "deduplicate": ingest.start_deduplicating,
    "leaderboards": counters.start_leaderboards,
    "hourly-levels": counters.start_hourly_levels,
    "key-alerts": counters.start_key_alerts,
    "sessions": sessions.start_sessions,
}
_JOBS_REQUIRING_RECORD_ID = {
    "repo-status": requests.start_repo_status,
    "retry-queue": requests.start_retry_queue,
}


def follow_logs(
    spark: SparkSession,
    job: str,
    log_dir: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    catalog_dir: str | None = None,
    client_tag: str = CLIENT_TAG,
) -> None:
    """Run a streaming job on a folder of raw log files.

    Supported jobs are load, deduplicate, leaderboards, hourly-levels, key-alerts, sessions and
    catalog-watch, which requires a folder of CSV catalog files. With a trigger interval such as
    "1 minute", the job runs until stopped; otherwise it processes all available data and exits.
    """
    lines = log_line_feed(spark, log_dir, files_per_batch)
    records = parse_records(lines, client_tag)
    if job == "load":
        query = ingest.start_loading(lines, output_dir, interval, client_tag)
    elif job == "catalog-watch":
        if catalog_dir is None:
            raise ValueError("catalog-watch needs a catalog folder")
        catalog = read_catalog(spark, catalog_dir)
        query = counters.start_catalog_watch(records, catalog, output_dir, interval)
    else:
        query = _get_job(job, _RECORD_JOBS)(records, output_dir, interval)
    query.awaitTermination()


def follow_records(
    spark: SparkSession,
    job: str,
    record_dir: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Run a streaming job on a folder of Parquet files containing parsed records with IDs.

    Supported jobs are repo-status, retry-queue, deduplicate, leaderboards, hourly-levels,
    key-alerts and sessions.
    """
    start = _get_job(job, _RECORD_JOBS | _JOBS_REQUIRING_RECORD_ID)
    start(
        record_feed(spark, record_dir, files_per_batch), output_dir, interval
    ).awaitTermination()


def _get_job(job: str, jobs: dict):
    if job not in jobs:
        raise ValueError(f"there is no streaming job {job!r} for this input")
    return jobs[job]
