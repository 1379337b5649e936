"""Test that stored inverted index lookups match a filter on any field, before and after refresh."""

import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crawlsight.operators.inverted_index import InvertedIndex
from crawlsight.plans.indexing.words import search_word_index, build_word_index
from crawlsight.sources import tables
from crawlsight.sources.stored_table import Batch, StoredTable
from tests.comparing import assert_same_rows
from tests.samples import at, event, frame, make_records_df

DAY = 86_400


@pytest.fixture(scope="module")
def records(spark, awkward_dir):
    return tables.log_records(spark, awkward_dir)


@pytest.mark.parametrize(
    ("field", "values"),
    [
        ("download_id", [22, -7, 2**31 - 1, 5, 2**40]),
        ("rest", ["", "ok", "OK"]),
        ("logged_at", [at(600), at(9_000)]),
    ],
)
def test_lookup_from_new_session_matches_filter(
    spark, records, tmp_path, field, values
):
    InvertedIndex.build(records, field, tmp_path, n_buckets=3)
    index = InvertedIndex(spark.newSession(), tmp_path)
    all_rows = records.collect()
    assert_same_rows(index.records(), all_rows)
    for value in values:
        assert_same_rows(
            index.lookup(value), [row for row in all_rows if row[field] == value]
        )


def test_lookup_coerces_value_to_key_type(spark, records, tmp_path):
    index = InvertedIndex.build(records, "download_id", tmp_path)
    expected = records.where("download_id = 22").count()
    for value in ("22", F.lit(22).cast("bigint"), F.lit(22).cast("tinyint")):
        assert index.lookup(value).count() == expected
    assert (
        index.lookup_all(frame(spark, [(22,), (22,), (None,)], "v bigint")).count()
        == expected
    )


def test_lookup_scans_single_bucket(records, tmp_path):
    def get_input_buckets(df) -> set[str]:
        return {Path(file).parent.name for file in df.inputFiles()}

    index = InvertedIndex.build(records, "download_id", tmp_path)
    assert (
        len(get_input_buckets(index.records()))
        > len(get_input_buckets(index.lookup(22)))
        == 1
    )


def test_missing_index_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        InvertedIndex(spark, tmp_path)


@pytest.mark.parametrize("dated", [True, False])
def test_refresh_is_idempotent_and_matches_rebuild(spark, tmp_path, dated):
    old = [event(time, "old") for time in (-DAY, 99, 100, 100, DAY)]
    new = [event(time, "new", client=2) for time in (99, 100, 2 * DAY)]
    InvertedIndex.build(
        make_records_df(spark, old), "download_id", tmp_path, dated=not dated
    )
    InvertedIndex.build(
        make_records_df(spark, old), "download_id", tmp_path, dated=dated
    )
    for _ in range(2):
        index = InvertedIndex(spark, tmp_path)
        index.refresh(
            make_records_df(spark, new).drop("record_id"),
            Batch("monday"),
            keep_from=at(100),
        )
    assert_same_rows(index.records().drop("record_id"), old[2:] + new[1:])
    assert_same_rows(index.lookup(2), [(None, *fields) for fields in new[1:]])


def test_expiring_whole_date_partitions_does_not_rewrite_files(spark, tmp_path):
    records_df = make_records_df(spark, [event(day * DAY, "x") for day in range(3)])
    index = InvertedIndex.build(records_df, "download_id", tmp_path, dated=True)
    original_paths = StoredTable(spark, tmp_path).paths()
    index.refresh(
        records_df.limit(0), Batch("nothing"), keep_from=datetime(2024, 3, 11)
    )
    assert StoredTable(spark, tmp_path).paths() == original_paths[1:]


def test_word_index_stores_frequent_terms_compactly(spark, tmp_path):
    records_df = make_records_df(
        spark, [event(n, f"request {n % 3} failed") for n in range(2_000)]
    )
    assert build_word_index(records_df, tmp_path).records().count() < 100


def test_search_aggregates_matches_across_segments(cluster, tmp_path):
    rng = random.Random(1)
    words = [*"aaaabbc", *(f"w{n}" for n in range(12))]
    rows = [
        (7 * n, at(n % 50), "/".join(rng.choices(words, k=4))) for n in range(2_000)
    ]
    rows += [
        rows[0],
        (1, at(0), None),
        (2, at(0), " Rare a "),
        (2, at(0), "b"),
        (None, None, "x"),
    ]
    queries = [" ".join(rng.choices(words, k=rng.randint(1, 4))) for _ in range(60)]
    queries += ["rare b", "rare c", "a absent", "x"]
    record_terms = {}
    for record_id, time, text in rows:
        terms = (text or "").lower().replace("/", " ").split()
        record_terms.setdefault((time, record_id), set()).update(terms)
    matches = [
        [key for key in record_terms if record_terms[key] >= set(text.split())]
        for text in queries
    ]
    records_df = frame(
        cluster, rows, "record_id bigint, logged_at timestamp_ntz, rest string"
    )
    build_word_index(records_df, tmp_path, segment_records=700)
    queries_df = frame(
        cluster, list(enumerate(queries)), "lookup_id bigint, wanted string"
    )
    assert_same_rows(
        search_word_index(queries_df, InvertedIndex(cluster, tmp_path)),
        [
            (n, len(keys), max(keys)[1] if keys else None)
            for n, keys in enumerate(matches)
        ],
    )
