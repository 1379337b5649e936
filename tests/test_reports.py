"""End-to-end CLI tests on a small log with hand-computed expected results."""

import os

import pytest

from crawlsight.cli import build_parser, main
from crawlsight.plans.indexing.fields import client_distinct_repos_indexed, index_lookup
from crawlsight.sources.stored_table import read_table
from tests.comparing import assert_same_rows
from tests.samples import CSV_HEADER, HOST, failure, frame, success, write_text

# Synthetic log with fake access keys. The last two lines do not parse as records.
LOG_LINES = [
    "DEBUG, 2017-03-23T09:15:00+00:00, bot-22 -- mirror.rb: Repo acme/rocket exists",
    f"INFO, 2017-03-23T10:00:01+00:00, bot-22 -- api_client.rb: {success('acme/rocket')}",
    f"INFO, 2017-03-23T10:00:02+00:00, bot-22 -- api_client.rb: Got {HOST}/repos/zen/rocket?n=1",
    f"INFO, 2017-03-24T10:30:00+05:30, bot-7 -- api_client.rb: Got {HOST}/users/acme/orgs?n=1",
    f"WARN, 2017-03-23T10:05:00+00:00, bot-7 -- api_client.rb: {failure('acme/anvil')}",
    f"WARN, 2017-03-23T10:05:00+00:00, bot-7 -- api_client.rb: {failure('acme/anvil')}",
    f"WARN, 2017-03-23T11:00:00+00:00, bot-007 -- api_client.rb: {failure('acme/DataAccess')}",
    "ERROR, 2017-03-23T11:10:00+00:00, bot-9 -- fetcher.rb: Failed login, Access: key-a",
    f"INFO, 2017-03-23T12:00:00+00:00, bot-22 -- fetcher.rb: Retry after {failure('acme/anvil')}",
    f"INFO, 2017-03-23T12:01:00+00:00, bot-9 -- api_client.rb: Got {HOST}/repos/acme/rocket, OK",
    f"INFO, 2017-03-23T13:00+00:00, bot-9 -- api_client.rb: Got {HOST}/repos/acme/",
    "warn, 2017-03-23T23:59:59.250-08:00, bot-3 -- places.rb: lookup: no match -- skipped",
    "\tstack trace continuation",
    "x INFO, 2017-03-23T10:00:00+00:00, bot-1 -- api_client.rb: leading junk",
]
INVALID_LINE = "INFO, 2017-02-30T10:00:00+00:00, bot-1 -- mirror.rb: no such day"
CATALOG_CSV_LINES = [
    CSV_HEADER,
    f"1,{HOST}/repos/acme/rocket,10,rocket,Scala,2015-01-01 00:00:00,,0,2017-01-01 00:00:00",
    f"2,{HOST}/repos/other/rocket,11,rocket,Go,2016-01-01 00:00:00,1,0,2017-01-02 00:00:00",
    f"3,{HOST}/repos/acme/anvil,10,anvil,,2014-01-01 00:00:00,,1,2017-01-03 00:00:00",
    f",{HOST}/repos/acme/unused,10,unused,C,2013-01-01 00:00:00,,0,2017-01-04 00:00:00",
]
EXPECTED_RESULTS = [
    ("log_record_count", None, 12),
    ("warn_count", None, 3),
    ("api_distinct_repos", None, 6),
    ("top_client_by_requests", "7", 4),
    ("top_client_by_failures", "7", 3),
    ("most_active_hour", "10", 5),
    ("most_active_repo", "acme/anvil", 2),
    ("top_failing_access_key", "key-a", 3),
    ("client_distinct_repos", None, 4),
    ("client_distinct_repos_indexed", None, 4),
    ("catalog_record_count", None, 4),
    ("catalog_match_count", None, 7),
    ("top_failing_catalog_repo", "anvil", 3),
]
CLIENT_TAG_ARG = "--client-tag=bot-"


@pytest.fixture
def logs(tmp_path) -> str:
    write_text(tmp_path / "logs" / "older" / "a.log", LOG_LINES[:5])
    return write_text(tmp_path / "logs" / "b.log", LOG_LINES[5:])


@pytest.fixture
def catalog(tmp_path) -> str:
    return write_text(tmp_path / "catalog" / "repos.csv", CATALOG_CSV_LINES)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def run(spark):
    return lambda *args: main(args, spark)


def test_answers_command_overwrites_report_on_rerun(spark, run, logs, catalog, out):
    overrides = "--level=ERROR", "--stage=mirror.rb", "--client=3"
    run("answers", logs, catalog, out, CLIENT_TAG_ARG, *overrides)
    counts = {
        row.question: row.n for row in read_table(spark, f"{out}/report").collect()
    }
    assert counts["warn_count"] == counts["client_distinct_repos_indexed"] == 1
    assert "most_active_repo" not in counts and "top_client_by_failures" not in counts
    run("answers", logs, catalog, out, CLIENT_TAG_ARG)
    assert_same_rows(read_table(spark, f"{out}/report"), EXPECTED_RESULTS)


@pytest.mark.parametrize(("client", "numbers"), [(22, (4, 4, 3)), (404, (0, 0, 0))])
def test_index_lookup_matches_full_scan(spark, run, logs, out, client, numbers):
    run("client-report", logs, out, CLIENT_TAG_ARG, f"--client={client}")
    assert_same_rows(
        read_table(spark, f"{out}/report"), [("scan", *numbers), ("index", *numbers)]
    )


def test_strict_load_rejects_only_invalid_file(spark, run, tmp_path, logs, out):
    write_text(tmp_path / "logs" / "c.log", [LOG_LINES[0], "", INVALID_LINE])
    run("load-sound-files", logs, out, CLIENT_TAG_ARG)
    (rejected,) = read_table(spark, f"{out}/audit").where("NOT accepted").collect()
    assert (
        rejected.log_file.endswith("/c.log") and rejected.offending_line == INVALID_LINE
    )
    assert (rejected.n_lines, rejected.n_malformed, rejected.n_invalid) == (3, 1, 1)
    assert read_table(spark, f"{out}/records").count() == 12
    with pytest.raises(Exception, match="bad_time"):
        run("load-logs", logs, f"{out}/all", CLIENT_TAG_ARG, "--strict")


def test_append_ingests_new_file_with_old_modification_time(
    spark, run, tmp_path, logs, out
):
    run("append-logs", logs, out, CLIENT_TAG_ARG)
    write_text(tmp_path / "logs" / "found-later.log", LOG_LINES[:2])
    os.utime(tmp_path / "logs" / "found-later.log", (1e9, 1e9))
    run("append-logs", logs, out, CLIENT_TAG_ARG)
    assert read_table(spark, out).count() == 14


def test_count_repos_is_idempotent_per_batch(spark, run, logs, out):
    for batch in ("monday", "monday", "tuesday"):
        run("count-repos", logs, out, batch, CLIENT_TAG_ARG)
    counts_df = (
        read_table(spark, out)
        .where("repo = 'acme/anvil'")
        .select("n_records", "n_failed")
    )
    assert_same_rows(counts_df, [(4, 4)])


def test_merge_catalog_is_idempotent(spark, run, catalog, out):
    for _ in range(2):
        run("merge-catalog", catalog, out)
        assert read_table(spark, f"{out}/catalog").count() == 3
        assert_same_rows(
            read_table(spark, f"{out}/rejected/export").select("name"), [("unused",)]
        )


def test_index_commands(run, logs, out, capsys):
    run("index", logs, out, CLIENT_TAG_ARG, "--field=repo", "--dated")
    run(
        "add-to-index",
        logs,
        out,
        "again",
        CLIENT_TAG_ARG,
        "--keep-from=2017-03-23T11:00",
    )
    capsys.readouterr()
    run("look-up", out, "acme/anvil")
    stdout = capsys.readouterr().out
    assert stdout.count("Retry after") == 2 and "WARN" not in stdout


def test_queries_run_on_imported_files(spark, run, tmp_path, logs, catalog, out):
    new_log_dir = write_text(tmp_path / "new" / "c.log", LOG_LINES[:3])
    run("import", logs, catalog, out, CLIENT_TAG_ARG, f"--new-log-dir={new_log_dir}")
    for name, options, expected in [
        ("count_rows", [], [(12,)]),
        ("log_record_count", [CLIENT_TAG_ARG], [(3,)]),
        (
            "client_index_report",
            [CLIENT_TAG_ARG, "--client=7"],
            [("index", 0, 0, 0), ("scan", 0, 0, 0)],
        ),
        ("catalog_record_count", [], [(4,)]),
        ("top_failing_catalog_repo", [], [("anvil", 3)]),
        ("most_active_hour", ["--k=2"], [(10, 5), (11, 2)]),
    ]:
        run("query", name, out, f"--export={tmp_path / name}", *options)
        assert_same_rows(spark.read.parquet(str(tmp_path / name)), expected)


def test_import_does_not_double_count_records(spark, run, tmp_path, logs, catalog, out):
    run("import", logs, catalog, out, CLIENT_TAG_ARG)
    run(
        "query",
        "merge_daily_repo_counts",
        out,
        CLIENT_TAG_ARG,
        f"--export={tmp_path / 'counts'}",
    )
    counts_df = spark.read.parquet(str(tmp_path / "counts")).where(
        "repo = 'acme/anvil'"
    )
    assert_same_rows(counts_df.select("n_records"), [(2,)])


def test_stored_indexes_serve_queries_without_source_logs(
    spark, run, tmp_path, logs, out
):
    indexes_dir = str(tmp_path / "indexes")
    lookups_dir = str(tmp_path / "lookups")
    run("index-for-profiles", logs, indexes_dir, CLIENT_TAG_ARG)
    lookup_keys = [
        ("download_id", "+07"),
        ("repo", "acme/anvil"),
        ("repo", "none"),
        ("words", "x"),
    ] * 2
    frame(spark, lookup_keys, "field_name string, wanted string").write.parquet(
        lookups_dir
    )
    run("profiles", indexes_dir, lookups_dir, out, "--level=INFO")
    assert_same_rows(
        read_table(spark, f"{out}/report"),
        [
            ("download_id", "+07", 4, 1, 3, 2, 7, 7, 10, "acme/anvil", "key-a"),
            ("repo", "acme/anvil", 3, 1, 1, 1, 7, 7, 10, "acme/anvil", "key-a"),
        ],
    )
    client_index_dir = f"{indexes_dir}/download_id"
    assert_same_rows(
        client_distinct_repos_indexed(spark, "nowhere", 22, client_index_dir), [(4, 3)]
    )
    assert (
        index_lookup(
            spark, "nowhere", "WARN", "debug_level", f"{indexes_dir}/debug_level"
        ).count()
        == 3
    )
    with pytest.raises(ValueError, match="not by repo"):
        index_lookup(spark, "nowhere", "acme/anvil", "repo", client_index_dir)


def test_follow_logs_command(run, logs, catalog, out, capsys):
    options = CLIENT_TAG_ARG, "--files-per-batch=1", f"--catalog-dir={catalog}"
    run("follow-logs", "catalog-watch", logs, out, *options)
    run("show", out)
    assert "|anvil|3|3|2017-03-2312:00:00|" in capsys.readouterr().out.replace(" ", "")
    with pytest.raises(ValueError, match="no streaming job"):
        run("follow-logs", "retry-queue", logs, out)


def test_help_describes_each_query(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "--help"])
    assert "How many records are warnings." in capsys.readouterr().out
