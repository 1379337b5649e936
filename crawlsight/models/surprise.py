"""Computes session anomaly scores from a Markov chain over event sequences.

A record's *state* is its stage and level. A *transition* links consecutive records in a session.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.functions import clock
from crawlsight.functions.aggregates import sum_columns
from crawlsight.functions.lines import CLIENT_TAG
from crawlsight.operators.joins import lookup_join
from crawlsight.operators.ordered import previous_value
from crawlsight.operators.parsing import parse_records
from crawlsight.operators.sessions import (
    SESSION_GAP_SECONDS,
    activity_spans,
    merge_spans,
)
from crawlsight.sources import tables
from crawlsight.sources.scratch import materialize


def count_transitions(
    records: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count ``origin`` to ``state`` transitions as ``n_seen``. A null origin starts a session."""
    transitions = _with_previous_state(records, gap_seconds).groupBy("origin", "state")
    return materialize(transitions.agg(F.count("*").alias("n_seen")))


def score_sessions(
    records: DataFrame, model: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Score sessions of two or more records by their transitions' mean negative log-probability.

    Laplace smoothing, allowing for one unknown state, keeps every transition probability nonzero.
    """
    n_states = model.select("state").distinct().count()
    origin_totals = model.groupBy("origin").agg(F.sum("n_seen").alias("n_departures"))
    transitions = _with_previous_state(records, gap_seconds).join(
        model, ["origin", "state"], "left"
    )
    joined = lookup_join(transitions, origin_totals, "origin").fillna(
        0, ["n_seen", "n_departures"]
    )
    probability = (F.col("n_seen") + 1) / (F.col("n_departures") + n_states + 1)
    spans = activity_spans(
        joined,
        ["download_id"],
        gap_seconds,
        F.count("origin").alias("n_steps"),
        F.sum(F.when(F.col("origin").isNotNull(), -F.log(probability))).alias(
            "surprise"
        ),
    )
    sessions = merge_spans(
        spans, ["download_id"], gap_seconds, *sum_columns("n_steps", "surprise")
    )
    mean_surprise = (F.col("surprise") / F.col("n_steps")).alias("surprise")
    return sessions.where(F.col("n_steps") > 0).select(
        "download_id", "started_at", "n_steps", mean_surprise
    )


def score_unusual_sessions(
    spark: SparkSession, data_dir: str, client_tag: str = CLIENT_TAG
) -> DataFrame:
    """Score each session in the raw log using a transition model trained on the typed log."""
    model = count_transitions(tables.log_records(spark, data_dir))
    parsed = parse_records(tables.log_lines(spark, data_dir), client_tag).drop(
        "log_file", "rest"
    )
    return score_sessions(
        materialize(parsed.withColumnRenamed("line_id", "record_id")), model
    )


def _with_previous_state(records: DataFrame, gap_seconds: int) -> DataFrame:
    """Return each record's ``state``, with the previous state in its session as ``origin``."""
    state = F.struct("retrieval_stage", "debug_level").alias("state")
    lagged = previous_value(
        records.select("download_id", "logged_at", "record_id", state),
        ["download_id"],
        ["logged_at", "record_id"],
        F.struct("logged_at", "state"),
        "before",
    )
    is_same_session = F.col("logged_at") - F.col("before.logged_at") <= clock.seconds(
        gap_seconds
    )
    return lagged.withColumn("origin", F.when(is_same_session, F.col("before.state")))
