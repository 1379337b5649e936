"""Groups failed requests across clients into incidents and classifies their likely cause.

A failure's status code suggests a cause, but every status also occurs as a transient error.
Failures therefore count only in periods with a high failure rate within the cause's scope: the
whole fleet for an outage, the client using the key for a key problem, and the repository for a
deletion. Consecutive periods of this kind form an incident. A multi-day cause must reach the
threshold only once; a much lower rate keeps the incident open.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlsight.functions import clock
from crawlsight.functions.aggregates import total, sum_columns
from crawlsight.functions.messages import repo_in
from crawlsight.operators.projection import api_requests, compute_once
from crawlsight.operators.sessions import merge_spans
from crawlsight.plans.catalog.coverage import current_versions
from crawlsight.sources import tables
from crawlsight.sources.scratch import materialize

_SHORT_PERIOD = 10 * clock.MINUTE


class _Cause(NamedTuple):
    """Detection settings for one incident cause.

    ``subject`` names the column that identifies the failing entity, and ``scope`` the column that
    groups the affected requests.
    """

    subject: str
    scope: str
    lasts_days: bool
    min_share: float
    min_clients: int = 1

    @property
    def share_to_go_on(self) -> float:
        return self.min_share / 4 if self.lasts_days else self.min_share


_CAUSES = {
    "outage": _Cause(
        "service", "service", lasts_days=False, min_share=0.2, min_clients=2
    ),
    "used_up_quota": _Cause("api_key", "download_id", lasts_days=False, min_share=0.2),
    # A client rotates through several keys, so one revoked key fails only some of its requests.
    "revoked_key": _Cause("api_key", "download_id", lasts_days=True, min_share=0.2),
    "deleted_repo": _Cause("repo", "repo", lasts_days=True, min_share=0.5),
}


def find_incidents(
    records: DataFrame, catalog: DataFrame, min_failures: int = 5
) -> DataFrame:
    """Return one row per incident with at least ``min_failures`` distinct failed requests.

    ``subject`` is the affected key or repository, or "api" for an outage. ``n_requests`` counts
    the requests in scope. For a repository, ``catalog_status`` shows whether its catalog entry
    confirms the deletion ("deleted"), is stale ("live") or is missing ("unlisted").
    """
    is_first_client = F.col("download_id") == F.col("first_client")
    incidents = merge_spans(
        _high_failure_spans(materialize(_request_outcomes(records))),
        ["cause", "subject"],
        _by_cause(
            lambda cause: F.lit(clock.DAY if cause.lasts_days else _SHORT_PERIOD)
        ),
        *sum_columns("n_failed"),
        total(F.when(is_first_client, F.col("n_requests"))).alias("n_requests"),
        F.count_distinct("download_id").alias("n_clients"),
        F.max("share").alias("share"),
    )
    incidents = incidents.where(
        (F.col("n_failed") >= min_failures)
        & (F.col("n_clients") >= _by_cause(lambda cause: F.lit(cause.min_clients)))
        & (F.col("share") >= _by_cause(lambda cause: F.lit(cause.min_share)))
    ).drop("share")
    catalog_repos = current_versions(catalog).withColumnRenamed("repo", "subject")
    is_deleted = F.col("is_deleted")
    status = (
        F.when(is_deleted, "deleted").when(~is_deleted, "live").otherwise("unlisted")
    )
    return incidents.join(catalog_repos, "subject", "left").select(
        *incidents.columns,
        F.when(F.col("cause") == "deleted_repo", status).alias("catalog_status"),
    )


def group_failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failures into outage, revoked-key, exhausted-quota and deleted-repository incidents."""
    return find_incidents(
        tables.log_records(spark, data_dir), tables.repo_catalog(spark, data_dir)
    )


def _request_outcomes(records: DataFrame) -> DataFrame:
    """Return deduplicated failures with their likely ``cause``, and success counts per period."""
    status = F.when(F.col("failed"), F.col("status_code"))
    requests = compute_once(
        api_requests(records), repo=repo_in(F.col("url")), status=status
    )
    status = F.col("status")
    cause = (
        F.when(status.between(500, 599), "outage")
        .when(status == 401, "revoked_key")
        .when(status.isin(403, 429) & (F.col("remaining") == 0), "used_up_quota")
        .when(status.isin(404, 410, 451) & (F.col("repo") != ""), "deleted_repo")
    )
    return requests.groupBy(
        clock.period_start("logged_at", _SHORT_PERIOD).alias("period"),
        F.lit("api").alias("service"),
        "download_id",
        "repo",
        F.when(F.col("failed"), F.col("api_key")).alias("api_key"),
        cause.alias("cause"),
        F.when(F.col("failed"), F.xxhash64("logged_at", "rest")).alias("failure"),
    ).agg(
        # Count each failure once: duplicates come from a relay and do not indicate an incident.
        F.when(F.col("failure").isNull(), F.count("*")).otherwise(1).alias("n"),
        F.min("logged_at").alias("started_at"),
        F.max("logged_at").alias("ended_at"),
    )


def _high_failure_spans(outcomes: DataFrame) -> DataFrame:
    """Aggregate failures by cause, subject and client for each period with a high failure rate."""
    # A request that failed in an outage is no evidence about its key or repository.
    causes = F.when(F.col("cause") == "outage", F.lit(["outage"])).otherwise(
        F.lit(list(_CAUSES))
    )
    request_counts = (
        _add_cause_dimensions(outcomes.withColumn("cause", F.explode(causes)))
        .groupBy("cause", "scope", "period")
        .agg(F.sum("n").alias("n_requests"))
    )
    failures = (
        _add_cause_dimensions(outcomes)
        .where(F.col("subject").isNotNull())
        .groupBy("cause", "scope", "period", "subject", "download_id")
        .agg(
            F.sum("n").alias("n_failed"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
        )
    )
    subject_window = Window.partitionBy("cause", "scope", "period", "subject")
    return (
        failures.join(request_counts, ["cause", "scope", "period"])
        .withColumn(
            "share", F.sum("n_failed").over(subject_window) / F.col("n_requests")
        )
        .withColumn("first_client", F.min("download_id").over(subject_window))
        .where(F.col("share") >= _by_cause(lambda cause: F.lit(cause.share_to_go_on)))
    )


def _add_cause_dimensions(outcomes: DataFrame) -> DataFrame:
    """Add the ``subject``, ``scope`` and ``period`` columns for each row's cause."""
    day = F.col("period").cast("date").cast("timestamp_ntz")
    return outcomes.withColumns(
        {
            "subject": _by_cause(lambda cause: F.col(cause.subject)),
            "scope": _by_cause(lambda cause: F.col(cause.scope).cast("string")),
            "period": _by_cause(
                lambda cause: day if cause.lasts_days else F.col("period")
            ),
        }
    )


def _by_cause(build_expr: Callable[[_Cause], Column]) -> Column:
    """Return a column that selects the ``build_expr`` expression for each row's ``cause``."""
    return F.coalesce(
        *(
            F.when(F.col("cause") == name, build_expr(cause))
            for name, cause in _CAUSES.items()
        )
    )
