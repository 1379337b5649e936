"""Test exact deduplication against Python and SQL reference implementations."""

import hashlib
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from crawlsight.llm import queries
from crawlsight.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from crawlsight.plain_sql import plain_sql
from tests.comparing import assert_same_rows
from tests.llm.brute_force import ascii_lower, id_order
from tests.llm.corpora import documents, edge_case_rows

ROWS = [
    *enumerate(["Hot É", "hot É", "HOT é", "hot É "] + ["hOt É"] * 40),
    *edge_case_rows(100),
]


def expected_groups() -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[ascii_lower(text)].append(doc_id)
    return [
        (
            doc_id,
            keep_id,
            len(ids),
            doc_id == keep_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for keep_id in [
            max((member_id for member_id in ids if member_id is not None), default=None)
        ]
        for doc_id in ids
    ]


@pytest.mark.parametrize("n_salts", [1, 1024])
def test_finds_duplicate_groups(cluster, n_salts):
    assert_same_rows(
        find_exact_duplicates(documents(cluster, ROWS), n_salts=n_salts),
        expected_groups(),
    )


def test_hash_collisions_do_not_merge_distinct_texts(cluster):
    actual_df = find_exact_duplicates(
        documents(cluster, ROWS), digest=lambda text: F.length(text) % 7
    )
    assert_same_rows(actual_df.drop("digest"), [row[:-1] for row in expected_groups()])


def test_keeps_one_complete_row_per_text(cluster):
    docs_df = documents(cluster, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    keep_id_by_digest = {
        digest: keep_id for _, keep_id, _, _, digest in expected_groups()
    }
    rows = deduplicated_df.select("doc_id", "text").collect()
    assert sorted((row.doc_id for row in rows), key=id_order) == sorted(
        keep_id_by_digest.values(), key=id_order
    )
    assert set(rows) <= set(ROWS)


def test_handles_empty_input(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    expected = conn.execute(plain_sql("exact_copies")).fetchall()
    assert_same_rows(queries.exact_copies(spark, data_dir), expected)
