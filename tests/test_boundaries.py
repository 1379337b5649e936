"""Boundary tests with hand-computed results for values at and adjacent to each threshold."""

import math
from datetime import date

import pytest

from crawlsight.queries import all_queries
from tests.comparing import assert_same_rows
from tests.samples import (
    CSV_HEADER,
    HOST,
    at,
    event,
    failure,
    line,
    with_row_ids,
    success,
    write_tables,
)

TICK = 0.000001


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, events=(), lines=(), **tables):
        rows = {
            "log_records": with_row_ids(events),
            "log_lines": with_row_ids(lines),
            **tables,
        }
        return all_queries()[name](spark, write_tables(tmp_path, **rows))

    return run_query


def entry(
    repo_id: str | None, name: str, seconds: int = 0, deleted="0", parent=None
) -> tuple:
    url = f"{HOST}/repos/acme/{name}"
    return repo_id, url, "5", name, "Go", str(at(0)), parent, deleted, str(at(seconds))


def requests(
    seconds: int, n_failed: int, n_requests: int, client: int = 1
) -> list[tuple]:
    messages = [failure()] * n_failed + [success()] * (n_requests - n_failed)
    return [event(seconds, message, client) for message in messages]


def test_retry_window_is_zero_to_ten_minutes_inclusive(run):
    delays = {1: -TICK, 2: 0, 3: 600, 4: 600 + TICK}
    events = [event(-1, failure(), client) for client in (*delays, 5)]
    events += [event(delay - 1, success(), client) for client, delay in delays.items()]
    events += [event(0, success(endpoint="pulls"), 5)]
    unrecovered_df = run("stream_unrecovered_failures", events)
    assert_same_rows(unrecovered_df.select("download_id"), [(1,), (4,), (5,)])


def test_line_is_late_only_beyond_five_minutes(run):
    times = [1_000, 700, 700 - TICK, 2_000]
    lines = [("a.log", line(event(time, ""))) for time in times] + [
        ("b.log", line(event(0, "")))
    ]
    expected = [("a.log", 1, 4, 1, 300), ("b.log", 1, 1, 0, 0)]
    assert_same_rows(run("late_line_report", lines=lines), expected)


def test_hotspot_requires_twenty_requests_and_twice_overall_failure_rate(run):
    events = requests(0, 6, 20, 1) + requests(0, 19, 19, 2) + requests(0, 6, 21, 3)
    events += requests(0, 2, 160, 4)
    day = date(2024, 3, 10)
    expected = [
        (1, endpoint, d, 20, 6, 2.0) for endpoint in (None, "tags") for d in (None, day)
    ]
    assert_same_rows(run("failure_hotspots", events), expected)


def test_no_hotspots_without_failures(run):
    assert run("failure_hotspots", requests(0, 0, 30)).isEmpty()


@pytest.mark.parametrize(("n_requests", "is_spike"), [(15, True), (16, False)])
def test_spike_requires_twice_trailing_24_hour_failure_rate(run, n_requests, is_spike):
    events = requests(-900, 9, 9) + requests(0, 1, 6) + requests(86_400, 5, n_requests)
    expected = [
        (at(-900), 9, 9, None, False),
        (at(0), 6, 1, 1.0, False),
        (at(86_400), n_requests, 5, 1 / 6, is_spike),
    ]
    assert_same_rows(run("failure_spikes", events), expected)


def test_record_leaves_rate_window_after_exactly_one_wall_clock_hour(run):
    times = {
        1: [7_200, 10_800, 10_800],
        2: [7_200 + TICK, 10_800, 10_800],
        3: [0, 9_000],
    }
    events = [event(time, "", client) for client in times for time in times[client]]
    expected = [(1, 3, 2, at(10_800)), (2, 3, 3, at(10_800)), (3, 2, 1, at(0))]
    assert_same_rows(run("peak_request_rate", events), expected)


def test_catalog_version_start_time_is_inclusive(run):
    catalog = [
        entry("1", "rocket", 10, "1"),
        entry("1", "rocket", 10),
        entry("1", "rocket", 20),
    ]
    events = [event(time, success()) for time in (10 - TICK, 10, 20 - TICK, 20)]
    traffic_df = run("deleted_repo_traffic", events, repo_catalog=catalog)
    assert_same_rows(traffic_df, [("acme/rocket", 2, 0, at(10), at(20 - TICK))])


def test_repo_fetched_at_update_time_is_not_stale(run):
    catalog = [entry("1", name) for name in ("fresh", "old", "failing")] + [
        entry("2", "x", 0, "1")
    ]
    events = [
        event(0, success("acme/fresh")),
        event(-TICK, success("acme/old")),
        event(9, failure("acme/failing")),
    ]
    expected = [("acme/old", at(0), at(-TICK)), ("acme/failing", at(0), None)]
    assert_same_rows(run("stale_repos", events, repo_catalog=catalog), expected)


def test_catalog_validation_counts_only_invalid_entries(run):
    catalog = [
        entry("1", "sound"),
        entry("2", "twin", parent="1"),
        entry("2", "twin", seconds=-1, parent="01"),
        entry(None, "a"),
        entry(None, "b"),
    ]
    counts = dict(run("validate_repo_catalog", repo_catalog=catalog).collect())
    assert len(counts) == 10
    assert {rule: n for rule, n in counts.items() if n} == {
        "bad_id": 2,
        "repeated_id": 2,
        "shared_name": 2,
        "updated_before_created": 1,
        "unknown_parent": 1,
    }


def test_stitches_long_stack_trace_without_crossing_files(run):
    frames = [f"\tframe {i}" for i in range(25_000)]
    lines = [("a.log", text) for text in ["\tno head", line(event(0, "boom")), *frames]]
    lines += [("b.log", "\tother file"), ("a.log", ""), ("a.log", "\tafter a blank")]
    stitched_df = run("stitch_multiline_records", lines=lines)
    assert_same_rows(
        stitched_df, [(2, 1, at(0), "boom", len(frames), "\n".join(frames))]
    )


def test_groups_clients_transitively_by_shared_keys(run):
    client_keys = [
        (9, "a"),
        (4, "a"),
        (4, "b"),
        (7, "b"),
        (7, "c"),
        (2, "c"),
        (5, "A"),
        (6, ""),
    ]
    events = [event(0, failure(key=key), client) for client, key in client_keys]
    expected = [(client, 2, 4, 3) for client in (2, 4, 7, 9)] + [(5, 5, 1, 1)]
    assert_same_rows(run("key_sharing_groups", events), expected)


def fetch(path: str, outcome: str = "Successful") -> tuple:
    return event(1, f"{outcome} request. URL: {HOST}/{path}, Remaining: 5")


def export(*entries: tuple, file: str = "new.csv") -> list[tuple]:
    rows = [",".join(value or "" for value in values) for values in entries]
    return with_row_ids((file, text) for text in [CSV_HEADER, *rows])


def test_url_ending_in_repo_name_refreshes_repo(run):
    catalog = [entry("1", "fresh"), entry("2", "stale")]
    stale_df = run("stale_repos", [fetch("repos/acme/fresh")], repo_catalog=catalog)
    assert_same_rows(stale_df, [("acme/stale", at(0), None)])


def test_duplicate_is_attributed_to_later_file_regardless_of_name(run):
    old = line(event(0, "a"))
    new = [line(event(400_000 + n, "b")) for n in range(3)]
    lines = [
        ("relay01.log", old),
        *(("relay00.log", text) for text in [*new, old, old]),
    ]
    expected = [("relay01.log", 1, 0, 0), ("relay00.log", 5, 1, 1)]
    assert_same_rows(run("redelivery_report", lines=lines), expected)


def test_supports_long_file_names_with_special_characters(run):
    name = "журнал/=%" * 34
    loaded_df = run("load_logs_strict", lines=[(name, line(event(0, ""))), ("", "x")])
    assert_same_rows(loaded_df.select("log_file", "n_loaded"), [(name, 1), ("", 0)])
    catalog_df = run(
        "load_repo_catalog", catalog_lines=export(entry("1", "a"), file=name)
    )
    assert_same_rows(catalog_df, [entry("1", "a")])


@pytest.mark.parametrize("query", ["load_logs", "stream_load_logs"])
def test_byte_order_mark_is_preserved_in_log_level(run, query):
    events = [event(n, "", level="\N{BYTE ORDER MARK}WARN") for n in range(7)]
    assert_same_rows(
        run(query, lines=[("a.log", line(fields)) for fields in events]), events
    )


def test_strict_load_preserves_byte_order_mark_in_each_file(run):
    text = line(event(0, "", level="\N{BYTE ORDER MARK}"))
    loaded_df = run(
        "load_logs_strict", lines=[("a.log", text), ("b.log", text), ("b.log", text)]
    )
    assert_same_rows(
        loaded_df.select("log_file", "n_loaded"), [("a.log", 1), ("b.log", 2)]
    )


def test_upsert_tiebreak_prefers_export_then_greatest_row(run):
    invalid_date_row = (*entry("3", "z")[:-1], "2024-02-30 00:00:00")
    stored = [
        entry("1", "z"),
        entry("2", "a", 1),
        invalid_date_row,
        entry("4", "a"),
        entry("4", "a", parent="1"),
    ]
    exported = export(
        entry("1", "a"), entry("1", "b"), entry("2", "z"), entry("3", "a", -9)
    )
    merged_df = run("upsert_repo_catalog", repo_catalog=stored, catalog_lines=exported)
    assert_same_rows(
        merged_df.select("id", "name", "forked_from", "source"),
        [
            ("1", "b", None, "export"),
            ("2", "a", None, "stored"),
            ("3", "a", None, "export"),
            ("4", "a", "1", "stored"),
        ],
    )


def test_classifies_each_export_change_type(run):
    stored = [entry(repo_id, "a") for repo_id in "1234"]
    exported = export(
        entry("1", "a"), entry("2", "b", 1), entry("3", "a", -1), entry("5", "a")
    )
    assert_same_rows(
        run("catalog_export_changes", repo_catalog=stored, catalog_lines=exported),
        [
            ("1", "unchanged", ""),
            ("2", "updated", "url,name,updated_at"),
            ("3", "outdated", "updated_at"),
            ("4", "missing", None),
            ("5", "new", None),
        ],
    )


def test_late_arriving_version_splits_validity_period(run):
    stored = [entry("1", "a", seconds) for seconds in (0, 20, 30)] + [entry(None, "a")]
    exported = export(entry("1", "b", 10), entry("1", "a", 5), entry("1", "0", 30))
    history_df = run("catalog_history", repo_catalog=stored, catalog_lines=exported)
    assert_same_rows(
        history_df.select("name", "valid_from", "valid_to"),
        [
            ("a", at(0), at(10)),
            ("b", at(10), at(20)),
            ("a", at(20), at(30)),
            ("0", at(30), None),
        ],
    )


def test_search_requires_whole_word_match_for_every_term(run):
    events = [
        event(5, "Disk-FULL now"),
        event(5, "full disk"),
        event(9, "disks full"),
        event(0, "caféx"),
    ]
    searches = with_row_ids(
        ("words", text) for text in ("full DISK disk", "dis", "x caf", "é", None)
    )
    expected = [(1, 2, 2), (2, 0, None), (3, 1, 4), (4, 0, None), (5, 0, None)]
    assert_same_rows(run("search_messages", events, lookup_requests=searches), expected)


def test_redundant_fetch_window_is_one_hour_inclusive(run):
    events = [
        event(0, success()),
        event(3_600, success(ms=7), 2),
        event(7_200 + TICK, success()),
    ]
    assert_same_rows(run("redundant_fetches", events), [("tags", 3, 1, 1, 7)])


def test_concurrent_crawl_window_is_one_minute_inclusive(run):
    calls = [(0, "a", 1), (60, "a", 2), (120 + TICK, "a", 1), (0, "b", 1), (1, "b", 1)]
    events = [
        event(seconds, success(f"acme/{name}"), client)
        for seconds, name, client in calls
    ]
    assert_same_rows(
        run("concurrent_repo_crawls", events), [("acme/a", 3, 2, 2, at(0))]
    )


def test_quota_outage_ends_at_recovery_or_last_request(run):
    exhausted = success(remaining=0)
    rejected = failure(remaining=0)
    messages = {
        0: exhausted,
        10: rejected,
        20: success(remaining="?"),
        30.9: success(),
        50: rejected,
        54: rejected,
    }
    events = [event(seconds, message) for seconds, message in messages.items()]
    assert_same_rows(run("quota_outages", events), [(1, 2, 3, 34, 30)])


def test_session_score_is_mean_negative_log_of_smoothed_transition_probabilities(run):
    training_events = [event(n, "", level=level) for n, level in enumerate("ABAB")]
    new_events = [
        event(seconds, "", level=level)
        for seconds, level in ((0, "A"), (300, "B"), (301, "C"), (602, "A"))
    ]
    scores_df = run(
        "score_unusual_sessions",
        training_events,
        [("a.log", line(fields)) for fields in new_events],
    )
    assert_same_rows(
        scores_df, [(1, at(0), 2, -(math.log(3 / 5) + math.log(1 / 4)) / 2)]
    )


def test_reports_ranges_of_missing_pages(run):
    fetched = [
        "a",
        "a?per_page=9&page=4&page=2",
        "a?page=x&page=7",
        "b?page=999999999",
        "c?page=0",
    ]
    failed = ["a?page=03", "a?page=3", "a?page=4", "a?page=6", "c", "d?x=?page=5"]
    events = [*map(fetch, fetched), *(fetch(path, "Failed") for path in failed)]
    assert_same_rows(
        run("pagination_gaps", events),
        [
            (f"{HOST}/a", 2, 3, 2),
            (f"{HOST}/a", 5, 6, 1),
            (f"{HOST}/b", 1, 999_999_998, 0),
        ],
    )


def test_trial_comparison_counts_latency_ties_as_half(run):
    def make_log_lines(*messages: str) -> list[tuple]:
        return [("a.log", line(event(0, message))) for message in messages]

    baseline = make_log_lines(
        success(ms=10), success(ms=20), failure(), success(ms="?")
    )
    trial = make_log_lines(success(ms=20), success(ms=30), failure(endpoint="new"))
    assert_same_rows(
        run("compare_trial_release", lines=baseline, trial_lines=with_row_ids(trial)),
        [
            ("tags", 4, 2, 0.25, 0.0, 10, 20, 3.5 / 4),
            ("new", 0, 1, None, 1.0, None, None, None),
        ],
    )
