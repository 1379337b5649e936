"""Suffix arrays against plain sorting, and passage removal against a table of all windows."""

import os
import random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from crawlsight.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeated_passages,
)
from crawlsight.llm.suffix_array import permuted_lcp, suffix_array
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from([0, 1, 255]), max_size=400).map(bytes)
)
@example(b"mississippi" * 70)
@example((b"a" * 40 + b"b" * 30 + b"\0") * 9)
@example(random.Random(0).randbytes(900) * 3)
def test_suffixes_and_common_prefixes(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda at: text[at:])
    suffixes = [b"", *(text[at:] for at in order)]
    expected = [len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
    assert permuted_lcp(data, order)[order].tolist() == expected


def overlapping_rows() -> list[tuple]:
    rng = random.Random(3)
    passage = random_text(rng, 60)
    base = random_text(rng, 200)
    letters = rng.randbytes(60).hex()
    texts = [
        *(
            f"{random_text(rng, rng.randint(0, 30))} {passage} {random_text(rng, 9)}"
            for _ in range(30)
        ),
        *(replace_random_words(rng, base, rng.randint(0, 9)) for _ in range(30)),
        *(
            f"{random_text(rng, 9)}{passage[:25]}{random_text(rng, 9)}"
            for _ in range(20)
        ),
        *("ab" * rng.randint(20, 300) for _ in range(5)),
        passage * 3,
        *(
            letters,
            f"<{letters[:49]}>",
            f"({letters[60:110]})",
            letters[:30],
            letters[30:70],
        ),
        "a" * 200,
    ]
    rng.shuffle(texts)
    return [*enumerate(texts, -5), *edge_case_rows(1000)]


@pytest.mark.parametrize(
    "options",
    [{}, {"block_bytes": 30_000, "hot_anchor": 10}, {"length": 13, "hot_anchor": 40}],
)
def test_removed_bytes(cluster, options):
    rows = overlapping_rows()
    found = find_repeated_passages(documents(cluster, rows), **options)
    assert_same_rows(
        found, brute_force.repeated_passages(rows, options.get("length", 50))
    )


def test_blocks_come_out_the_same_after_the_loss_of_all_executor_data(cluster):
    found = find_repeated_passages(
        documents(cluster, overlapping_rows()), block_bytes=100_000
    )
    before = found.collect()
    environment = cluster._jsc.sc().env()
    environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
    assert_same_rows(found.collect(), before)


def test_cutting_keeps_columns_and_whole_characters(cluster):
    shared = "0123456789" * 5
    docs = documents(
        cluster, [(1, f"é{shared}é"), (2, f"x©{shared}èy"), (3, None), (None, shared)]
    )
    cut = remove_repeated_passages(docs)
    assert cut.dtypes == docs.dtypes
    expected = [(1, f"é{shared}é"), (2, "xy"), (3, ""), (None, "")]
    assert_same_rows(
        cut.select("doc_id", "text", "kept"), [(*row, "extra") for row in expected]
    )


def test_no_rows(no_docs):
    assert find_repeated_passages(no_docs).collect() == []
