"""Compare range-partitioned windows and sessions with plain Python, for keys that span many partitions."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from crawlsight.operators import ordered, sessions
from crawlsight.operators.counting import most_frequent, rank_by_frequency
from tests.comparing import assert_same_rows
from tests.samples import at, frame


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Sorted rows. The hot key has values only at its ends, so some partitions hold only nulls."""
    rng = random.Random(1)
    keys = ["a"] * 30 + ["hot"] * 400 + ["m"] + ["z"] * 70
    return [
        (
            key,
            position,
            (
                rng.randrange(99)
                if rng.random() < 0.3 and not 60 < position < 400
                else None
            ),
        )
        for position, key in enumerate(keys)
    ]


@pytest.fixture(scope="module")
def table(cluster, rows):
    shuffled = random.Random(2).sample(rows, len(rows))
    return frame(cluster, shuffled, "key string, place int, value int")


def non_null_values_for_key(key: str, rows: list[tuple]) -> list[int]:
    return [value for row_key, _, value in rows if row_key == key and value is not None]


def test_running_total(table, rows):
    result = ordered.running_total(table, ["key", "place"], F.col("place"), "sum")
    totals = accumulate(position for _, position, _ in rows)
    assert_same_rows(result, [(*row, total) for row, total in zip(rows, totals)])


def test_running_max(table, rows):
    result = ordered.running_max(table, ["key"], ["place"], F.col("value"), "max")
    expected = [
        (*row, max(non_null_values_for_key(row[0], rows[: row[1] + 1]), default=None))
        for row in rows
    ]
    assert_same_rows(result, expected)


def test_previous_value(table, rows):
    result = ordered.previous_value(
        table, ["key"], ["place"], F.col("value"), "previous"
    )
    expected = [
        (*row, [None, *non_null_values_for_key(row[0], rows[: row[1]])][-1])
        for row in rows
    ]
    assert_same_rows(result, expected)


def test_next_value(table, rows):
    result = ordered.next_value(table, ["key"], ["place"], F.col("value"), "next")
    expected = [
        (*row, [*non_null_values_for_key(row[0], rows[row[1] + 1 :]), None][0])
        for row in rows
    ]
    assert_same_rows(result, expected)


def test_runs_span_partitions_and_include_terminating_row(table, rows):
    is_null = F.col("value").isNull()
    aggregations = F.min("place"), F.count_if(is_null), F.max("value")
    expected = []
    for (key, is_null_run), run in groupby(rows, lambda row: (row[0], row[2] is None)):
        positions = [position for _, position, _ in run]
        end_values = non_null_values_for_key(
            key, rows[positions[-1] + 1 : positions[-1] + 2]
        )
        if is_null_run:
            expected.append(
                (key, positions[0], len(positions), max(end_values, default=None))
            )
    result = ordered.summarize_runs(table, ["key"], ["place"], is_null, *aggregations)
    assert_same_rows(result, expected)


def test_hot_key_is_spread_across_partitions(table):
    result = ordered.previous_value(
        table, ["key"], ["place"], F.col("value"), "previous"
    )
    result_rows = result.select(
        F.spark_partition_id().alias("task"), "previous"
    ).collect()
    assert max(Counter(row.task for row in result_rows).values()) < len(result_rows) / 3


def test_rankings_break_ties_by_code_point(cluster):
    words_df = frame(
        cluster, [(word,) for word in "b 𝒜 Ａ B b c c".split()], "word string"
    )
    expected = [("b", 2, 1), ("c", 2, 2), ("B", 1, 3), ("Ａ", 1, 4), ("𝒜", 1, 5)]
    assert_same_rows(rank_by_frequency(words_df, "word"), expected)
    assert_same_rows(most_frequent(words_df, "word"), [("b", 2)])


def test_session_ends_only_when_gap_is_exceeded(cluster):
    times = [0, 0, 300, 600, 900.000001, 7_100, 7_300, 10_900]
    records_df = frame(
        cluster, [(1, at(time)) for time in times], "key int, logged_at timestamp_ntz"
    )
    spans_df = sessions.activity_spans(
        records_df, ["key"], 300, F.count("*").alias("n")
    )
    expected = [
        (0, 600, 4),
        (900.000001, 900.000001, 1),
        (7_100, 7_300, 2),
        (10_900, 10_900, 1),
    ]
    assert_same_rows(
        sessions.merge_spans(spans_df, ["key"], 300, F.sum("n")),
        [(1, at(start), at(end), n) for start, end, n in expected],
    )
