"""Test model accuracy on held-out days and recovery of known patterns in synthetic data."""

import random
from collections import Counter
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from crawlsight.models import behaviour_modes, failure_risk, forecast, templates
from crawlsight.operators.projection import api_requests
from crawlsight.plans.failures.incidents import find_incidents, group_failure_incidents
from crawlsight.schema import REPO_CATALOG
from crawlsight.sources import tables
from crawlsight.sources.stored_table import read_table
from tests.comparing import assert_same_rows, select_from
from tests.samples import HOST, at, event, failure, frame, make_records_df, success

HELD_OUT_FROM = date(2024, 3, 5)
HOUR, DAY = 3_600, 86_400


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_root) -> str:
    return str(data_root / request.param)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_risk_model_beats_client_and_endpoint_baselines_on_holdout(spark, folder):
    columns = ["record_id", "log_date", "download_id", "endpoint", "failed"]
    rows = select_from("stored_requests", ", ".join(columns), folder)
    requests = pd.DataFrame(rows, columns=columns).set_index("record_id").sort_index()
    train, test = (
        split for _, split in requests.groupby(requests.log_date >= HELD_OUT_FROM)
    )
    scored = failure_risk.predict_request_failure(spark, folder).toPandas()
    scored = scored.set_index("record_id").sort_index()
    assert scored.failed.equals(test.failed)
    assert scored.p_fail.between(0, 1).all()
    assert scored.p_fail.mean() == pytest.approx(test.failed.mean(), abs=0.03)
    for feature in ("download_id", "endpoint"):
        rates = (
            test[feature]
            .map(train.groupby(feature).failed.mean())
            .fillna(train.failed.mean())
        )
        assert area_under_roc(test.failed, scored.p_fail) > area_under_roc(
            test.failed, rates
        )


@pytest.mark.parametrize("training", [[], [success()] * 3, [failure()] * 3])
def test_risk_model_scores_unseen_requests_from_url_and_client(
    spark, tmp_path, training
):
    events = [event(0, message, client) for client, message in enumerate(training)]
    failure_risk.train_risk_model(
        api_requests(make_records_df(spark, events)), tmp_path
    )
    requests_df = frame(spark, [(9, "")], "download_id int, url string")
    (scored,) = failure_risk.score_requests(requests_df, tmp_path).collect()
    assert scored.p_fail == pytest.approx(
        (training.count(failure()) + 1) / (len(training) + 2)
    )


def test_duplicate_failures_do_not_inflate_risk_of_other_requests(spark, tmp_path):
    events = [event(0, success(f"acme/{n}"), n % 5) for n in range(500)]
    events += [event(0, failure("acme/gone"))] * 5_000
    failure_risk.train_risk_model(
        api_requests(make_records_df(spark, events)), tmp_path
    )
    urls = [(1, f"{HOST}/repos/acme/{name}/tags") for name in ("gone", "new")]
    requests_df = frame(spark, urls, "download_id int, url string")
    failing, unseen = sorted(
        failure_risk.score_requests(requests_df, tmp_path).collect()
    )
    assert unseen.p_fail < 0.2 and failing.p_fail > 0.8


def test_clusters_are_well_separated_and_centroids_are_stored(
    spark, data_dir, tmp_path
):
    feature_cols = list(behaviour_modes.SHARE_FEATURES)
    labelled_df = behaviour_modes.label_modes(
        tables.log_records(spark, data_dir), tmp_path, k=4
    )
    predicates = (
        "is_api",
        "is_api AND opens_failed",
        "repo <> ''",
        "debug_level = 'DEBUG'",
    )
    avg_exprs = ", ".join(f"avg(({predicate})::INTEGER)" for predicate in predicates)
    columns = f"download_id, date_trunc('hour', logged_at), {avg_exprs}"
    expected = select_from("stored_records", columns, data_dir, "true GROUP BY ALL")
    assert_same_rows(labelled_df.drop("cluster"), expected)

    client_hours = labelled_df.toPandas()
    centroids = client_hours.groupby("cluster")[feature_cols].mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        client_hours[feature_cols].to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) == client_hours.cluster).mean() >= 0.98
    stored_centroids = read_table(spark, tmp_path).orderBy("cluster").toPandas()
    assert np.allclose(stored_centroids[feature_cols], centroids, atol=0.01)


@pytest.mark.parametrize("n_kinds", [1, 2])
def test_clustering_handles_fewer_distinct_points_than_clusters(
    spark, tmp_path, n_kinds
):
    events = [
        event(hour * HOUR, [success(), failure()][hour % n_kinds]) for hour in range(6)
    ]
    labelled_df = behaviour_modes.label_modes(
        make_records_df(spark, events), tmp_path, k=4
    )
    expected = [(at(hour * HOUR), hour % n_kinds) for hour in range(6)]
    assert_same_rows(labelled_df.select("hour_start", "cluster"), expected)


def test_clustering_handles_single_point_at_origin(spark, tmp_path):
    records_df = make_records_df(spark, [event(0, "", stage="store.rb")])
    labelled_df = behaviour_modes.label_modes(records_df, tmp_path, k=4)
    assert_same_rows(labelled_df, [(1, at(0), 0.0, 0.0, 0.0, 0.0, 0)])


def test_forecast_error_is_comparable_to_hourly_mean_baseline_on_holdout(spark, folder):
    counts = Counter(
        select_from("stored_records", "retrieval_stage, log_date, hour", folder)
    )
    train_days = {day for _, day, _ in counts if day < HELD_OUT_FROM}
    rows = forecast.forecast_hourly_traffic(spark, folder).collect()
    assert len(rows) == 48 * len(
        {stage for stage, day, _ in counts if day in train_days}
    )
    forecast_error = baseline_error = 0
    for stage, start, n_actual, n_forecast in rows:
        assert n_actual == counts[stage, start.date(), start.hour] and n_forecast >= 0
        forecast_error += abs(n_actual - n_forecast)
        baseline_error += abs(
            n_actual - np.mean([counts[stage, day, start.hour] for day in train_days])
        )
    assert forecast_error <= 1.05 * baseline_error


@pytest.mark.parametrize("n_days", [1, 4])
def test_forecast_preserves_nightly_peak_without_data_leakage(spark, n_days):
    nightly = [event(2 * HOUR - day * DAY, "") for day in range(1, n_days + 1)] * 5
    records_df = make_records_df(
        spark, nightly + [event(9 * HOUR, "")] * 7 + [event(0, "", stage="new")]
    )
    assert_same_rows(
        forecast.forecast_volume(records_df, date(2024, 3, 10), 1).drop(
            "retrieval_stage"
        ),
        [(at(hour * HOUR), 7 * (hour == 9), 5.0 * (hour == 2)) for hour in range(24)],
    )


def test_learns_templates_and_flags_novel_messages(cluster, tmp_path):
    def make_word() -> str:
        return "".join(rng.choices("abcdefgh", k=7))

    rng = random.Random(6)
    training = [f"Copied {make_word()} to {make_word()} safely" for _ in range(200)]
    training += [f"Copied nothing for {make_word()}" for _ in range(6)]
    training += [
        f"Tags: {' '.join(make_word() for _ in range(size))} (end)"
        for size in range(1, 9)
    ]
    training += (
        [f"{make_word()} signed in" for _ in range(9)] + [""] * 3 + training[:1] * 500
    )
    templates_df = templates.learn_templates(
        make_records_df(cluster, [event(0, text) for text in training]), tmp_path
    )
    expected = {
        "Copied é to x y safely": "Copied <*> to <*> safely",
        "Copied nothing for you": "Copied nothing for <*>",
        "Tags:" + " x" * 9_000 + " (end)": "Tags: <*> (end)",
        "ada signed in": "<*> signed in",
        "": "",
        "Copied a from b safely": None,
        "Disk is full": None,
    }
    assert {row.template for row in templates_df.collect()} == set(
        expected.values()
    ) - {None}
    incoming_df = make_records_df(cluster, [event(0, text) for text in expected])
    assert_same_rows(
        templates.match_templates(incoming_df, tmp_path).select(
            "rest", "template", "is_novel"
        ),
        [(text, template, template is None) for text, template in expected.items()],
    )


def test_truncated_lines_do_not_produce_catch_all_template(spark, tmp_path):
    complete = [success(f"acme/r{n}", remaining=n, ms=n) for n in range(400)]
    # Simulate lines truncated by a log relay.
    truncated = [text[: 12 + n] for n, text in enumerate(complete[:7])]
    templates_df = templates.learn_templates(
        make_records_df(spark, [event(0, text) for text in complete + truncated]),
        tmp_path,
    )
    assert templates_df.count() == 1
    incoming_df = make_records_df(
        spark, [event(0, "Successful login as root"), event(0, success())]
    )
    matched_df = templates.match_templates(incoming_df, tmp_path)
    assert_same_rows(
        matched_df.select("record_id", "is_novel"), [(1, True), (2, False)]
    )


def test_small_template_set_covers_holdout_log(spark, data_dir):
    matched = templates.learn_message_templates(spark, data_dir).toPandas()
    assert [(len(matched),)] == select_from("log_record_count", "n", data_dir)
    assert matched.template.nunique() < 60
    assert 0 < matched.is_novel.mean() < 0.01


def test_detects_injected_incidents_and_ignores_sporadic_failures(cluster):
    def make_message(minute: int, client: int) -> str:
        if 120 <= minute < 150:
            return failure(status=503)
        if client == 1 and 300 <= minute < 320:
            return failure(status=403, remaining=0, key="key-spent")
        if client == 2 and minute >= 200:
            return failure(status=401, key="key-revoked")
        if client > 2 and minute % 100 == 7:
            return failure(["acme/gone", "acme/hidden"][client % 2])
        if minute % 37 == client:
            return failure(status=[500, 401, 404, 403][minute % 4])
        return success()

    clients = range(1, 6)
    events = [
        event(60 * m, make_message(m, client), client)
        for m in range(600)
        for client in clients
    ]
    events += [event(2 * DAY, failure("acme/blip"))] * 50
    deleted_repo = (
        "1",
        f"{HOST}/repos/acme/gone",
        *[None] * 5,
        "1",
        "2024-01-01 00:00:00",
    )
    incidents_df = find_incidents(
        make_records_df(cluster, events), frame(cluster, [deleted_repo], REPO_CATALOG)
    )
    assert_same_rows(
        incidents_df,
        [
            ("outage", "api", at(60 * 120), at(60 * 149), 150, 150, 5, None),
            ("used_up_quota", "key-spent", at(60 * 300), at(60 * 319), 20, 20, 1, None),
            # Of client 2's 600 requests, 30 fall in the outage and one more gets status 500.
            (
                "revoked_key",
                "key-revoked",
                at(60 * 200),
                at(60 * 599),
                400,
                569,
                1,
                None,
            ),
            (
                "deleted_repo",
                "acme/hidden",
                at(60 * 7),
                at(60 * 507),
                12,
                12,
                2,
                "unlisted",
            ),
            ("deleted_repo", "acme/gone", at(60 * 7), at(60 * 507), 6, 6, 1, "deleted"),
        ],
    )


def test_key_revocation_spanning_outage_is_single_incident(spark):
    def make_daily_events(
        day: int, n_unauthorized: int, n_unavailable: int
    ) -> list[tuple]:
        messages = (
            [failure(status=401)] * n_unauthorized
            + [failure(status=503)] * n_unavailable
            + [success()] * 70
        )
        return [
            event(day * DAY + 60 * n, message) for n, message in enumerate(messages)
        ]

    records_df = make_records_df(
        spark,
        make_daily_events(0, 30, 0)
        + make_daily_events(1, 8, 400)
        + make_daily_events(2, 30, 0)
        + make_daily_events(9, 8, 0),
    )
    incidents_df = find_incidents(records_df, frame(spark, [], REPO_CATALOG))
    assert_same_rows(
        incidents_df.select("cause", "started_at", "n_failed"),
        [("revoked_key", at(0), 68)],
    )


def test_incidents_with_same_cause_and_subject_do_not_overlap(spark, data_dir):
    last_ended_at = {}
    incidents = sorted(group_failure_incidents(spark, data_dir).collect())
    for cause, subject, started_at, ended_at, n_failed, n_requests, *_ in incidents:
        assert (
            last_ended_at.get((cause, subject), datetime.min) < started_at <= ended_at
        )
        assert 5 <= n_failed <= n_requests
        last_ended_at[cause, subject] = ended_at
    assert len({cause for cause, _ in last_ended_at}) == 4
