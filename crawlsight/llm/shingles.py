"""Computes word shingle sets for batches of texts, as sorted 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from crawlsight.llm import arrays

_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class Sets:
    """Integer sets stored as one flat array with offsets, each sorted in ascending order."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> "Sets":
        return Sets(*arrays.take_sequences(self.values, self.offsets, indices))


def shingle_sets(texts: pa.Array | pa.ChunkedArray, n_words: int) -> Sets:
    """Return each text's distinct hashed shingles of ``n_words`` words, after lowercasing A-Z.

    Words are split on ASCII whitespace. A text with fewer than ``n_words`` words yields a single
    shingle, and a null or blank text yields none.
    """
    data, offsets = arrays.flatten_bytes(texts)
    values = [np.empty(0, np.uint64)]
    sizes = [np.empty(0, np.int64)]
    for batch_slice in arrays.bounded_slices(offsets, _BATCH_BYTES):
        bounds = offsets[batch_slice.start : batch_slice.stop + 1]
        words = word_hashes(data[bounds[0] : bounds[-1]], bounds - bounds[0])
        unique_hashes, set_offsets = arrays.sort_and_deduplicate(
            *_hash_shingles(*words, n_words)
        )
        values.append(unique_hashes)
        sizes.append(np.diff(set_offsets))
    return Sets(
        np.concatenate(values), arrays.lengths_to_offsets(np.concatenate(sizes))
    )


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash each lowercased word in a flat byte array, returning the hashes and per-text offsets."""
    is_space = (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)
    is_upper = data - np.uint8(ord("A")) < 26
    starts, lengths = arrays.find_true_runs(~is_space, offsets)
    lowercased = data | is_upper.view(np.uint8) * np.uint8(0x20)
    return arrays.hash_spans(lowercased, starts, lengths), np.searchsorted(
        starts, offsets
    )


def _hash_shingles(
    words: np.ndarray, offsets: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    # Zero-pad each text so that one with fewer than n_words words still forms a full shingle.
    counts = np.diff(offsets)
    starts = offsets + n_words * np.arange(len(offsets))
    padded = np.zeros(starts[-1] + n_words, np.uint64)
    padded[arrays.concat_ranges(starts[:-1], counts)] = words
    hashes = np.zeros(starts[-1], np.uint64)
    for position, multiplier in enumerate(
        arrays.mix64(np.arange(n_words)) | np.uint64(1)
    ):
        hashes += padded[position : position + len(hashes)] * multiplier
    n_shingles = np.maximum(counts - n_words + 1, counts > 0)
    return hashes[
        arrays.concat_ranges(starts[:-1], n_shingles)
    ], arrays.lengths_to_offsets(n_shingles)
