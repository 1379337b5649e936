"""Executor-side functions that build and search the inverted index of one log *segment*.

Records in a segment are numbered in timestamp order. A word's *postings* are the numbers of the
records that contain it, delta-encoded as ``gaps`` in bounded-length rows that each use a base of 0.
Each row's gaps are packed as 32-bit integers in one binary value, which is opaque to Spark.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel term whose postings list all records. Only its rows have ``record_id`` and ``logged_at``.
ALL_RECORDS_TERM = ""

_RECORD_KEY_COLUMNS = ["logged_at", "record_id"]
_POSTINGS_PER_ROW = 256
_POSTINGS_PER_BATCH = 1 << 20
_RECORD_NUMBER_MASK = 0xFFFFFFFF
_NORMALIZATION_TABLE = bytes(
    code if bytes([code]).isalnum() else ord(" ") for code in range(256)
).lower()


def list_postings(records: pa.Table) -> pa.Table:
    """Build a segment's inverted index. Rows with the same id and timestamp count as one record."""
    sort_keys = [(name, "ascending") for name in _RECORD_KEY_COLUMNS]
    records = records.sort_by(sort_keys, null_placement="at_start").combine_chunks()
    is_new_key = np.any(
        [_change_mask(records[name].chunk(0)) for name in _RECORD_KEY_COLUMNS], 0
    )
    vocabulary, word_ids, row_indices = _tokenize(records["rest"].chunk(0))
    postings = word_ids << 32 | (np.cumsum(is_new_key) - 1)[row_indices]
    postings.sort()
    word_rows = _build_index_rows(
        vocabulary, postings[np.diff(postings, prepend=-1) > 0]
    )
    sentinel_rows = _build_index_rows(
        pa.array([ALL_RECORDS_TERM]), np.arange(is_new_key.sum())
    )
    offsets = np.minimum(
        _POSTINGS_PER_ROW * np.arange(len(sentinel_rows) + 1), is_new_key.sum()
    )
    for name in _RECORD_KEY_COLUMNS:
        key_lists = pa.ListArray.from_arrays(
            offsets, records[name].chunk(0).filter(is_new_key)
        )
        sentinel_rows = sentinel_rows.append_column(name, key_lists)
    index = pa.concat_tables([sentinel_rows, word_rows], promote_options="default")
    return index.append_column("segment", pa.repeat(records["segment"][0], len(index)))


def search_segment(index: pa.Table, searches: pa.Table) -> pa.Table:
    """Return ``n_records`` and the latest match for each ``terms`` list that matches in a segment.

    Only records containing a search's rarest term are checked as candidates.
    """
    index, terms = index.sort_by("word"), searches["terms"].combine_chunks()
    words = index["word"].combine_chunks().dictionary_encode()
    gaps = np.frombuffer(b"".join(index["gaps"].to_numpy()), "<i4")
    row_lengths = pc.binary_length(index["gaps"]).to_numpy() // gaps.itemsize
    prefix_sums = np.cumsum(gaps, dtype=np.int64)
    row_starts = np.cumsum(row_lengths) - row_lengths
    row_bases = (
        (words.indices.to_numpy().astype(np.int64) << 32)
        + gaps[row_starts]
        - prefix_sums[row_starts]
    )
    postings = prefix_sums + np.repeat(row_bases, row_lengths)
    # The ALL_RECORDS_TERM rows sort first.
    record_keys = pa.table(
        {name: pc.list_flatten(index[name]) for name in _RECORD_KEY_COLUMNS}
    )
    record_keys = record_keys.take(np.argsort(postings[: len(record_keys)]))
    postings.sort()

    unknown_id = len(words.dictionary)
    word_ids = (
        pc.index_in(terms.flatten(), words.dictionary)
        .fill_null(unknown_id)
        .to_numpy()
        .astype(int)
    )
    offsets = np.searchsorted(postings, np.arange(unknown_id + 2) << 32)
    n_postings = np.diff(offsets)
    n_terms = terms.value_lengths().to_numpy()
    word_ids = word_ids[
        np.lexsort((n_postings[word_ids], np.repeat(np.arange(len(terms)), n_terms)))
    ]
    rarest_pos = np.cumsum(n_terms) - n_terms
    n_candidates = n_postings[word_ids[rarest_pos]]
    match_counts, latest_matches = np.zeros((2, len(terms)), np.int64)
    batch_bounds = (
        np.flatnonzero(np.diff(np.cumsum(n_candidates) // _POSTINGS_PER_BATCH)) + 1
    )
    for batch in np.split(np.arange(len(terms)), batch_bounds):
        search_ids = np.repeat(batch, n_candidates[batch])
        starts = offsets[word_ids[rarest_pos[batch]] + 1] - np.cumsum(
            n_candidates[batch]
        )
        candidates = (
            postings[
                np.repeat(starts, n_candidates[batch]) + np.arange(len(search_ids))
            ]
            & _RECORD_NUMBER_MASK
        )
        n_matched_terms = 1
        while len(search_ids):
            is_match = n_terms[search_ids] == n_matched_terms
            np.add.at(match_counts, search_ids[is_match], 1)
            np.maximum.at(latest_matches, search_ids[is_match], candidates[is_match])
            search_ids = search_ids[~is_match]
            candidates = candidates[~is_match]
            probe_keys = (
                word_ids[rarest_pos[search_ids] + n_matched_terms] << 32 | candidates
            )
            has_word = (
                postings.take(np.searchsorted(postings, probe_keys), mode="clip")
                == probe_keys
            )
            search_ids = search_ids[has_word]
            candidates = candidates[has_word]
            n_matched_terms = n_matched_terms + 1
    matched_ids = np.flatnonzero(match_counts)
    results = record_keys.take(latest_matches[matched_ids]).append_column(
        "terms", terms.take(matched_ids)
    )
    return results.append_column("n_records", pa.array(match_counts[matched_ids]))


def _change_mask(values: pa.Array) -> np.ndarray:
    """Flag each value that differs from the previous one, using null-safe comparison."""
    current, previous = values[1:], values[:-1]
    null_mismatch = pc.xor(current.is_null(), previous.is_null())
    return np.append(
        True,
        pc.coalesce(pc.not_equal(current, previous), null_mismatch).to_numpy(False),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts, returning the vocabulary and each token's word id and source row index."""
    texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    normalized = pa.py_buffer(bytes(data or b"").translate(_NORMALIZATION_TABLE))
    texts = pa.Array.from_buffers(
        texts.type, len(texts), [None, offsets, normalized], 0, texts.offset
    )
    token_lists = pc.ascii_split_whitespace(texts)
    words = token_lists.flatten().dictionary_encode()
    word_ids = words.indices.to_numpy()
    row_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), token_lists.value_lengths().to_numpy()
    )
    is_word = word_ids != words.dictionary.index("").as_py()
    return (
        words.dictionary.cast(pa.string()),
        word_ids[is_word].astype(np.int64),
        row_indices[is_word],
    )


def _build_index_rows(vocabulary: pa.Array, postings: np.ndarray) -> pa.Table:
    """Delta-encode sorted postings into rows. A word's first row holds its total ``n_records``."""
    word_ids = postings >> 32
    record_numbers = postings.astype(np.int32)
    word_offsets = np.searchsorted(word_ids, np.arange(len(vocabulary) + 1))
    n_rows = -(-np.diff(word_offsets) // _POSTINGS_PER_ROW)
    row_word_ids = np.repeat(np.arange(len(vocabulary)), n_rows)
    chunk_indices = (
        np.arange(len(row_word_ids)) - (np.cumsum(n_rows) - n_rows)[row_word_ids]
    )
    row_starts = word_offsets[row_word_ids] + _POSTINGS_PER_ROW * chunk_indices
    gaps = np.diff(record_numbers, prepend=np.int32(0)).astype("<i4", copy=False)
    gaps[row_starts] = record_numbers[row_starts]
    byte_offsets = pa.array(
        gaps.itemsize * np.append(row_starts, len(gaps)), pa.int32()
    )
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(gaps)]
    return pa.table(
        {
            "word": vocabulary.take(row_word_ids),
            "n_records": pa.array(
                np.diff(word_offsets)[row_word_ids], mask=chunk_indices > 0
            ),
            "gaps": pa.Array.from_buffers(pa.binary(), len(row_starts), buffers),
        }
    )
