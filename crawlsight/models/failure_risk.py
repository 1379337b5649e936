"""Predicts request failure from features that are available before the request is sent.

The model is naive Bayes over the request's client, endpoint and repository. Each feature value
shifts the log-odds of failure by how its failure rate differs from the base rate. Training takes
a single pass and produces an interpretable table: large weights mark failure-prone values.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.functions import clock
from crawlsight.functions.aggregates import sum_columns
from crawlsight.functions.messages import repo_in
from crawlsight.functions.request import extract_endpoint
from crawlsight.operators.projection import api_requests
from crawlsight.sources import tables
from crawlsight.sources.scratch import materialize, scratch_folder
from crawlsight.sources.stored_table import StoredTable

# Retries and redelivered lines correlate the outcomes of requests with identical features. This
# correlation caps the effective sample size of each such group at 20 requests.
_CORRELATION = 0.05


def train_risk_model(
    requests: DataFrame, model_dir: str, prior_requests: float = 10
) -> None:
    """Train on requests with ``download_id``, ``url`` and ``failed``, and save the model.

    Each feature value is smoothed with ``prior_requests`` pseudo-counts at the base failure rate,
    so rare values get small weights.
    """
    n_requests = F.col("n_requests")
    n_failed = F.col("n_failed")
    features = _feature_columns()
    design_effect = 1 + _CORRELATION * (F.count("*") - 1)
    group_counts = requests.groupBy(
        *(expr.alias(name) for name, expr in features.items())
    ).agg(
        (F.count("*") / design_effect).alias("n_requests"),
        (F.count_if("failed") / design_effect).alias("n_failed"),
    )
    feature_counts = materialize(
        group_counts.unpivot([n_requests, n_failed], list(features), "facet", "value")
        .groupBy("facet", "value")
        .agg(*sum_columns("n_requests", "n_failed"))
    )
    client_counts = feature_counts.where(F.col("facet") == "client")
    total_requests, total_failed = client_counts.agg(
        *sum_columns("n_requests", "n_failed")
    ).first()
    base_rate = (total_failed + 1) / (total_requests + 2)
    base_log_odds = math.log(base_rate / (1 - base_rate))
    odds = (n_failed + prior_requests * base_rate) / (
        n_requests - n_failed + prior_requests * (1 - base_rate)
    )
    weights = feature_counts.withColumn("weight", F.log(odds) - base_log_odds)
    properties = {"base_log_odds": base_log_odds}
    StoredTable(requests.sparkSession, model_dir, ["facet"], properties).publish(
        weights
    )


def score_requests(requests: DataFrame, model_dir: str) -> DataFrame:
    """Add ``p_fail`` using a saved model. Unseen feature values have zero weight."""
    model = StoredTable(requests.sparkSession, model_dir)
    scored = requests.withColumn("log_odds", F.lit(model.properties["base_log_odds"]))
    for feature, expr in _feature_columns().items():
        scored = (
            scored.withColumn("value", expr)
            .join(model.read([feature]).select("value", "weight"), "value", "left")
            .withColumn(
                "log_odds", F.col("log_odds") + F.coalesce("weight", F.lit(0.0))
            )
            .drop("value", "weight")
        )
    return scored.select(
        *requests.columns, (1 / (1 + F.exp(-F.col("log_odds")))).alias("p_fail")
    )


def predict_request_failure(
    spark: SparkSession, data_dir: str, train_before: datetime = datetime(2024, 3, 5)
) -> DataFrame:
    """Train on earlier requests and return each later one's failure probability and outcome."""
    requests = api_requests(tables.log_records(spark, data_dir))
    is_training = F.col("logged_at") < clock.timestamp_literal(train_before)
    model_dir = scratch_folder(spark, "risk-model")
    train_risk_model(requests.where(is_training), model_dir)
    scored = score_requests(requests.where(~is_training), model_dir)
    return scored.select("record_id", "failed", "p_fail")


def _feature_columns() -> dict[str, Column]:
    return {
        "client": F.col("download_id").cast("string"),
        "endpoint": extract_endpoint(F.col("url")),
        "repo": repo_in(F.col("url")),
    }
