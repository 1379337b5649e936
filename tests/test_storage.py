"""Tests for stored tables, scratch space and the raw line archive."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from crawlsight.functions.aggregates import sum_columns
from crawlsight.operators.upserts import (
    aggregate_combiner,
    overwrite_combiner,
    upsert_by_key,
)
from crawlsight.plain_sql import plain_sql
from crawlsight.sources import tables
from crawlsight.sources.archive import archive_lines, restore_catalog_files
from crawlsight.sources.raw_files import read_catalog
from crawlsight.sources.scratch import SCRATCH_SETTING, materialize, scratch_folder
from crawlsight.sources.stored_table import Batch, StoredTable, publish, read_table
from tests.comparing import assert_equals_sql, assert_same_rows
from tests.samples import CSV_HEADER, frame, write_text


def counts(spark, *rows: tuple):
    df = frame(spark, rows, "day int, key string, n bigint")
    return df.withColumn("day", F.date_add(F.lit(date(2024, 2, 29)), "day"))


def test_publish_overwrites_rows_and_preserves_other_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    snapshot_df = publish(spark.range(3), tmp_path)
    for n_rows in range(4, 9):
        publish(spark.range(n_rows).toDF("renamed"), tmp_path)
        assert read_table(spark, tmp_path).select("renamed").count() == n_rows
    assert snapshot_df.count() == 3
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    failing_df = spark.range(0, 100, numPartitions=4).where(
        "assert_true(id < 99) IS NULL"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        publish(failing_df, tmp_path)
    with pytest.raises(FileNotFoundError):
        read_table(spark, tmp_path)
    publish(spark.range(3), tmp_path)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        publish(failing_df, tmp_path)
    assert read_table(spark, tmp_path).count() == 3


def test_concurrent_writer_fails_on_commit_conflict(spark, tmp_path):
    first_writer = StoredTable(spark, tmp_path)
    second_writer = StoredTable(spark, tmp_path)
    first_writer.publish(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.publish(spark.range(2))
    assert read_table(spark, tmp_path).count() == 1


def test_append_is_idempotent_per_batch(spark, tmp_path):
    for batch in (Batch("a"), Batch("a"), Batch("a", 1), Batch("b"), Batch("a")):
        StoredTable(spark, tmp_path).append(spark.range(1), batch)
    assert read_table(spark, tmp_path).count() == 3


@pytest.mark.parametrize("adds_up", [True, False])
def test_merge_rewrites_only_affected_partitions(spark, tmp_path, adds_up):
    keys = ["day", "key"]
    table = StoredTable(spark, tmp_path, ["day"])
    table.publish(counts(spark, (1, "a", 1), (2, "a", 2), (2, "b", 3)))
    unaffected_paths = table.paths(["2024-03-01"])
    combiner = (
        aggregate_combiner(keys, *sum_columns("n"))
        if adds_up
        else overwrite_combiner(keys)
    )
    for _ in range(2):
        table.merge(counts(spark, (2, "a", 10), (3, "c", 4)), combiner, Batch("new"))
    merged_row = (2, "a", 12 if adds_up else 10)
    assert_same_rows(
        table.read(), counts(spark, (1, "a", 1), merged_row, (2, "b", 3), (3, "c", 4))
    )
    assert (
        len(unaffected_paths) == 1 and table.paths(["2024-03-01"]) == unaffected_paths
    )


def test_compaction_preserves_rows_and_batch_ids_and_lists_unused_paths(
    spark, tmp_path
):
    table = StoredTable(spark, tmp_path, ["day"])
    rows = [(1, "a", 1), (2, "a", 2), (2, "b", 3)]
    for batch_id, row in enumerate(rows):
        table.append(counts(spark, row), Batch("feed", batch_id))
    uncompacted_dirs = [str(Path(path).parent) for path in table.paths(["2024-03-02"])]
    table.compact().append(counts(spark, rows[-1]), Batch("feed", 2))
    assert_same_rows(table.read(), counts(spark, *rows))
    assert len(table.paths()) == 2 and table.unused_paths() == sorted(uncompacted_dirs)


def test_upsert_keeps_one_row_per_key_for_any_batch_size(spark, tmp_path):
    def upsert(n_rows: int, batch_id: int, n_buckets: int) -> set[str]:
        updates_df = spark.range(0, n_rows, numPartitions=1).withColumn(
            "n", F.lit(1).cast("bigint")
        )
        upsert_by_key(
            updates_df,
            tmp_path,
            "id",
            sum_columns("n"),
            Batch("stream", batch_id),
            n_buckets,
        )
        return set(StoredTable(spark, tmp_path).paths())

    initial_paths = upsert(20_000, 0, n_buckets=8)
    updated_paths = upsert(1, 1, n_buckets=3)
    assert (
        len(updated_paths - initial_paths) == 1
        and upsert(1, 1, n_buckets=8) == updated_paths
    )
    assert_same_rows(
        read_table(spark, tmp_path).groupBy("n").count(), [(1, 19_999), (2, 1)]
    )
    with pytest.raises(ValueError, match="only their owner"):
        StoredTable(spark, tmp_path).compact()
    upsert(10_000, 2, n_buckets=8)
    result = read_table(spark, tmp_path)
    assert result.columns == ["id", "n"]
    assert_same_rows(result.groupBy("n").count(), [(1, 10_000), (2, 9_999), (3, 1)])


def test_materialize_writes_to_shared_scratch_dir(spark):
    scratch_dir = (
        spark.conf.get(SCRATCH_SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(scratch_dir.removeprefix("file:") in file for file in files)


def test_cluster_requires_configured_scratch_dir():
    mock_context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    with pytest.raises(ValueError, match=SCRATCH_SETTING):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=mock_context), "step")


def test_archive_preserves_line_order_across_file_splits(spark, tmp_path):
    lines_by_file = {
        name: [f"{name} {n}" * (n % 3) for n in range(400)]
        for name in ("a.log", "b.log")
    }
    for name, lines in lines_by_file.items():
        write_text(tmp_path / name, lines)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    archived_rows = (
        archive_lines(session, str(tmp_path), "log_file").orderBy("line_id").collect()
    )
    assert [row.line_id for row in archived_rows] == list(range(1, 801))
    assert [(Path(row.log_file).name, row.line_text) for row in archived_rows] == [
        (name, text) for name, lines in lines_by_file.items() for text in lines
    ]


def test_csv_restored_as_part_files_preserves_rows(spark, awkward_dir, tmp_path):
    export_dir = tmp_path / "export"
    restore_catalog_files(
        tables.catalog_lines(spark, awkward_dir), str(export_dir), lines_per_part=4
    )
    assert len(list(export_dir.rglob("part-*.txt"))) > 10
    assert_equals_sql(
        read_catalog(spark, str(export_dir)), plain_sql("export_rows"), awkward_dir
    )


def test_csv_quoting_is_optional_and_never_spans_lines(spark, tmp_path):
    csv_dir = write_text(
        tmp_path / "a.csv", ["", CSV_HEADER, '1,"a,b",c', '2,"open', " ", '3,x"y']
    )
    urls_by_id = {row.id: row.url for row in read_catalog(spark, csv_dir).collect()}
    assert urls_by_id.keys() == {"1", "2", "3"} and urls_by_id["1"] == "a,b"
    unquoted_df = read_catalog(spark, csv_dir, quoted=False).select("id", "url")
    assert_same_rows(unquoted_df, [("1", '"a'), ("2", '"open'), ("3", 'x"y')])
