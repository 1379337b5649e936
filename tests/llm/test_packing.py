"""Test bin completion against an exhaustive search, and packed sequences against the tokenizer."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate, chain

import numpy as np
import pytest
from tokenizers import Tokenizer

from crawlsight.llm import bpe, packing
from crawlsight.llm.bin_completion import best_fit, lower_bound, pack
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, random_text


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum bin count by minimising (bin count, last bin's load) for each subset."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(sizes)):
        candidates = []
        for item, size in enumerate(sizes):
            if subset >> item & 1:
                n, load = best[subset ^ 1 << item]
                candidates.append(
                    (n, load + size) if load + size <= capacity else (n + 1, size)
                )
        best.append(min(candidates))
    return best[-1][0]


def assert_valid_packing(bins: list[tuple], sizes: list[int], capacity: int) -> None:
    assert sorted(chain.from_iterable(bins)) == sorted(sizes)
    assert all(0 < sum(bin_items) <= capacity for bin_items in bins)


def test_small_cases_are_packed_optimally():
    rng, n_improved = random.Random(0), 0
    for _ in range(600):
        capacity = rng.randint(9, 40)
        low, high = rng.choice([(1, capacity), (capacity // 5, capacity // 2)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(0, 11))]
        bins = pack(sizes, capacity, max_steps=10**7)
        assert_valid_packing(bins, sizes, capacity)
        assert (
            lower_bound(sizes, capacity)
            <= len(bins)
            == optimal_bin_count(sizes, capacity)
        )
        n_improved += len(bins) < len(best_fit(sizes, capacity))
    assert n_improved > 10


@pytest.mark.parametrize("max_steps", [0, 300, 100_000])
def test_packs_all_items_when_step_limit_is_reached(max_steps):
    sizes = random.Random(1).choices(range(200, 500), k=600)
    bins = pack(sizes, 1024, max_steps)
    assert_valid_packing(bins, sizes, 1024)
    assert len(bins) <= len(best_fit(sizes, 1024)) - (max_steps > 300)


def test_rejects_item_larger_than_capacity():
    with pytest.raises(ValueError, match="between 1 and 4"):
        pack([5], 4, max_steps=10)


@pytest.fixture(scope="module")
def corpus() -> tuple[list[tuple], list[tuple]]:
    """Return document rows and their expected pieces as ``(doc_id, piece, start, ids)``."""
    rng = random.Random(2)
    boundary_texts = [" a" * n for n in (1022, 1023, 1024, 2047)]
    rows = [
        *enumerate(
            boundary_texts + [random_text(rng, rng.randint(1, 400)) for _ in range(80)]
        ),
        *edge_case_rows(100),
    ]
    tokenizer = Tokenizer.from_file(str(bpe.resolve_tokenizer_path(packing.TOKENIZER)))
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        offsets = [0, *reversed(range(len(ids), 0, -1024))]
        pieces += [
            (doc_id, n, offsets[n], ids[offsets[n] : offsets[n + 1]])
            for n in range(len(offsets) - 1)
        ]
    return rows, pieces


def test_packs_every_piece_without_gaps(cluster, corpus):
    rows, pieces = corpus
    pieces_df = packing.split_documents(
        documents(cluster, rows), bpe.resolve_tokenizer_path(packing.TOKENIZER), 1024, 2
    )
    packed_rows = packing.pack_pieces(
        pieces_df.selectExpr("*", "0 AS offset", "1 AS shard"), 1024, 150
    ).collect()
    expected = [
        (*metadata, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for *metadata, ids in pieces
    ]
    assert_same_rows([row[:5] for row in packed_rows], expected)
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 1024
    assert len(sequences) <= 1.03 * sum(row.length for row in packed_rows) / 1024


def test_sequences_unpack_to_original_pieces(cluster, corpus):
    rows, pieces = corpus
    path = bpe.resolve_tokenizer_path(packing.TOKENIZER)
    actual = [
        (doc_id, row.ids[start:end])
        for row in packing.build_sequences(
            documents(cluster, rows), path, 1024, 2
        ).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], 1024]
        )
    ]
    assert_same_rows(actual, [(doc_id, ids) for doc_id, *_, ids in pieces])


def test_empty_input(no_docs):
    assert packing.plan_sequences(no_docs).collect() == []
