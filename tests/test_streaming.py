"""Test exactly-once results for streams and incremental loads that fail around a commit."""

import random
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from crawlsight.operators.parsing import parse_records
from crawlsight.plans.loading.incremental import append_log_files
from crawlsight.schema import LOG_RECORDS
from crawlsight.sources import tables
from crawlsight.sources.filesystem import Folder
from crawlsight.sources.stored_table import StoredTable, read_table
from crawlsight.streaming import counters, ingest, requests, sessions
from crawlsight.streaming.feeds import log_line_feed, record_feed, replay_records
from crawlsight.streaming.runner import for_each_batch
from tests.comparing import assert_same_rows, collect_sorted_rows, select_from
from tests.samples import (
    arrow_table,
    at,
    event,
    failure,
    frame,
    line,
    with_row_ids,
    success,
    write_text,
)


def typed_feed(spark, inbox: str):
    return parse_records(log_line_feed(spark, inbox))


def make_table_reader(name: str):
    return lambda spark, output_dir: read_table(spark, f"{output_dir}/{name}")


# Reference SQL name -> (streaming source, job, output reader).
JOBS = {
    "stream_load_logs": (
        log_line_feed,
        ingest.start_loading,
        make_table_reader("records"),
    ),
    "stream_drop_redelivered": (typed_feed, ingest.start_deduplicating, read_table),
    "stream_hourly_levels": (typed_feed, counters.start_hourly_levels, read_table),
    "stream_client_sessions": (typed_feed, sessions.start_sessions, read_table),
    "stream_log_profile": (record_feed, counters.start_leaderboards, read_table),
    "stream_failing_key_alerts": (record_feed, counters.start_key_alerts, read_table),
    "stream_repo_status": (record_feed, requests.start_repo_status, read_table),
    "stream_unrecovered_failures": (
        record_feed,
        requests.start_retry_queue,
        make_table_reader("queue"),
    ),
    "stream_catalog_failures": (record_feed, counters.start_catalog_watch, read_table),
    "load_logs": (log_line_feed, append_log_files, read_table),
}


class FaultInjector:
    """Fail the job writing to a given directory once, just before or after its next commit."""

    def __init__(self, publish_text):
        self.publish_text = publish_text
        self.plans = {}

    def __call__(self, folder: Folder, name: str, text: str) -> None:
        target_dir = next(
            (path for path in list(self.plans) if folder.location.startswith(path)),
            None,
        )
        failure_point = self.plans.pop(target_dir, None)
        if failure_point != "before":
            self.publish_text(folder, name, text)
        if failure_point:
            raise OSError("stopped on purpose")


def write_input_batches(data_dir: str, as_records: bool, inbox: Path):
    """Write a random third of the table to the input directory on each iteration."""
    table = pq.read_table(
        tables.path(data_dir, "log_records" if as_records else "log_lines")
    )
    shuffled_indices = random.Random(5).sample(range(len(table)), len(table))
    inbox.mkdir()
    for batch_id in range(3):
        batch = table.take(shuffled_indices[batch_id::3])
        if as_records:
            pq.write_table(batch, inbox / f"{batch_id}.parquet")
        else:
            write_text(inbox / f"{batch_id}.log", batch["line_text"].to_pylist())
        yield


def run_with_stops(
    spark, name: str, data_dir: str, folder: Path, saboteur: FaultInjector
) -> str:
    source, job, _ = JOBS[name]
    inbox = folder / "inbox"
    output_dir = str(folder / "output")

    def run_job() -> None:
        if job is append_log_files:
            return job(spark, str(inbox), output_dir)
        inputs = [source(spark, str(inbox))]
        if job is counters.start_catalog_watch:
            inputs.append(tables.repo_catalog(spark, data_dir))
        return job(*inputs, output_dir).awaitTermination()

    batches = write_input_batches(data_dir, source is record_feed, inbox)
    for _, failure_point in zip(batches, [None, "after", "before"], strict=True):
        if failure_point:
            saboteur.plans[output_dir] = failure_point
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                run_job()
        run_job()
    run_job()
    return output_dir


@pytest.fixture(scope="module")
def outputs(spark, awkward_dir, tmp_path_factory) -> dict[str, Future]:
    """Run the jobs concurrently and yield futures of their output directories, by job name."""
    injector = FaultInjector(Folder.publish_text)
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(Folder, "publish_text", lambda *args: injector(*args))
        yield {
            name: pool.submit(
                run_with_stops,
                spark,
                name,
                awkward_dir,
                tmp_path_factory.mktemp(name),
                injector,
            )
            for name in JOBS
        }


def test_quarantine_is_correct_after_restarts(spark, awkward_dir, outputs):
    quarantine_df = make_table_reader("quarantine")(
        spark, outputs["stream_load_logs"].result()
    )
    expected = select_from("quarantine_bad_lines", "line_text, reason", awkward_dir)
    assert_same_rows(quarantine_df.select("line_text", "reason"), expected)


def test_late_event_merges_two_sessions_in_running_stream(spark, tmp_path):
    def ingest_and_get_sessions(name: str, *times: int) -> list[tuple]:
        write_text(tmp_path / name, [line(event(time, "")) for time in times])
        (tmp_path / name).rename(inbox / name)
        query.processAllAvailable()
        return collect_sorted_rows(read_table(spark, output_dir).drop("end_date"))

    inbox = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    inbox.mkdir()
    query = sessions.start_sessions(
        typed_feed(spark, str(inbox)), output_dir, "100 milliseconds"
    )
    try:
        separate_sessions = [(1, at(-300), at(-300), 1, 0), (1, at(300), at(300), 1, 0)]
        assert ingest_and_get_sessions("first.log", -300, 300) == separate_sessions
        assert ingest_and_get_sessions("nothing.log") == separate_sessions
        assert ingest_and_get_sessions("late.log", 0) == [(1, at(-300), at(300), 3, 0)]
    finally:
        query.stop()


@pytest.mark.parametrize("n_files", [1, 7])
def test_replay_streams_all_rows_in_multiple_batches(
    spark, awkward_dir, tmp_path, n_files
):
    records_df = tables.log_records(spark, awkward_dir)
    batch_sizes = []
    records_df.repartition(n_files).write.parquet(str(tmp_path / "table"))
    stream_df = replay_records(spark, str(tmp_path / "table"))
    for_each_batch(
        stream_df, tmp_path, lambda df, _: batch_sizes.append(df.count())
    ).awaitTermination()
    assert len(batch_sizes) > 1 and sum(batch_sizes) == records_df.count()


def test_partitioned_table_is_replayed_in_place(spark, awkward_dir, tmp_path):
    table_dir, files = str(tmp_path / "table"), set()
    records_df = tables.log_records(spark, awkward_dir).selectExpr(
        "*", "pmod(record_id, 4) AS part"
    )
    records_df.write.parquet(table_dir, partitionBy="part")
    stream_df = replay_records(spark, table_dir).select("_metadata.file_path")
    for_each_batch(
        stream_df, tmp_path, lambda df, _: files.update(df.collect())
    ).awaitTermination()
    assert len(files) == 4 and all(table_dir in file for (file,) in files)


@pytest.fixture
def deliver(spark, tmp_path):
    """A helper that adds an input file, runs a job to completion and returns its output path."""

    def run_job(start_job, events: list[tuple], *extra_inputs) -> str:
        inbox = tmp_path / "inbox"
        output_dir = str(tmp_path / "output")
        inbox.mkdir(exist_ok=True)
        batch_id = len(list(inbox.iterdir()))
        batch = arrow_table(with_row_ids(events, batch_id * 1_000_000), LOG_RECORDS)
        pq.write_table(batch, inbox / f"{batch_id}.parquet")
        start_job(
            record_feed(spark, str(inbox)), *extra_inputs, output_dir
        ).awaitTermination()
        return output_dir

    return run_job


def test_status_table_has_one_row_per_repo_after_each_batch(spark, deliver):
    deliver(
        requests.start_repo_status,
        [event(50, success(f"acme/r{n}")) for n in range(3_000)],
    )
    for n_requests, seconds in enumerate((60, 40), start=2):
        output_dir = deliver(
            requests.start_repo_status, [event(seconds, failure("acme/r7"), seconds)]
        )
        result = read_table(spark, output_dir)
        assert result.count() == 3_000
        assert_same_rows(
            result.where("n_requests > 1"),
            [("acme/r7", at(60), 60, True, 404, n_requests)],
        )


def test_catalog_watch_has_one_row_per_name_after_each_batch(spark, deliver):
    start_job = counters.start_catalog_watch
    catalog_df = frame(spark, [(f"r{n}",) for n in range(3_000)], "name string")
    deliver(
        start_job, [event(0, success(f"acme/r{n}")) for n in range(3_000)], catalog_df
    )
    result = read_table(
        spark, deliver(start_job, [event(5, failure("acme/r7"))], catalog_df)
    )
    assert result.count() == 3_000
    assert_same_rows(result.where("n_pairs > 1"), [("r7", 2, 1, at(5))])


@pytest.mark.parametrize(
    "start", [ingest.start_deduplicating, requests.start_retry_queue]
)
def test_small_batch_avoids_full_day_scan(deliver, monkeypatch, start):
    def read_and_count(table: StoredTable, partitions=None):
        df = original_read(table, partitions)
        row_counts.append(df.count())
        return df

    full_day_events = [
        event(30 * n, (success, failure)[n % 2](f"acme/r{n}")) for n in range(2_880)
    ]
    deliver(start, full_day_events)
    original_read, row_counts = StoredTable.read, []
    monkeypatch.setattr(StoredTable, "read", read_and_count)
    deliver(start, [event(30 * n, success(f"acme/r{n}")) for n in range(1_250, 1_260)])
    assert 0 < sum(row_counts) < len(full_day_events) / 10


def test_table_rejects_stream_after_checkpoint_loss(spark, tmp_path):
    inbox = write_text(tmp_path / "inbox" / "a.log", [line(event(0, ""))])
    table_dir = tmp_path / "table"
    append_log_files(spark, inbox, str(table_dir))
    (table_dir / "_checkpoint").rename(tmp_path / "mislaid")
    write_text(tmp_path / "inbox" / "b.log", [line(event(1, ""))])
    with pytest.raises(ValueError, match="another checkpoint"):
        append_log_files(spark, inbox, str(table_dir))
    (tmp_path / "mislaid").rename(table_dir / "_checkpoint")
    append_log_files(spark, inbox, str(table_dir))
    assert read_table(spark, table_dir).count() == 2
