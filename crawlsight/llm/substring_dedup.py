"""Cross-document exact substring deduplication using sharded suffix arrays.

A *window* is a substring of ``length`` bytes within a document, and its *owner* is that document's
id. The corpus is partitioned by content, so identical windows always land in the same suffix array:

1. Compute each window's *anchor* (minimizer), the minimum hash of its 20-byte substrings.
   Consecutive windows usually share an anchor and are grouped into a *segment*.
2. Count anchors across the corpus. A segment with a unique anchor has no duplicates and is skipped.
3. Deduplicate the remaining segments within each block and shuffle them by anchor. To limit skew,
   segments with a hot anchor are split into single windows and shuffled by window hash instead.
4. Build a suffix array over each shard's distinct segments. Adjacent suffixes with a common prefix
   of ``length`` bytes are the same window, which is removed from all but the earliest document.

Hashes are used only for partitioning. Every match is verified against the actual bytes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlsight.llm import arrays, blocks
from crawlsight.llm.suffix_array import permuted_lcp, suffix_array

HOT_ANCHOR_THRESHOLD = 20_000

_ANCHOR_BYTES = 20
_SEGMENT_WINDOWS = 64
_WINDOWS_PER_STEP = 1 << 15
_SHARDS_PER_BLOCK = 2
_NO_OWNER = np.iinfo(np.int64).max

# Runs of windows, identified by block offset. If source is set, the run duplicates the windows at
# that offset in the same block. If it is null, the run is known to occur in an earlier document.
_RUNS_SCHEMA = (
    "start array<int>, n_windows array<tinyint>, source array<int>, block int"
)
_RESULT_SCHEMA = (
    "n_bytes long, removed array<struct<start:long,length:long>>, kept binary"
)


def find_repeated_passages(
    docs: DataFrame,
    length: int = 50,
    block_bytes: int = blocks.BLOCK_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` byte ranges and the ``kept`` bytes per row.

    A byte is removed if it lies in a substring of ``length`` bytes that also occurs in a document
    with a smaller ``doc_id``. Matches use the original UTF-8 bytes and never span documents.

    Null text is treated as empty and null ids sort last. Rows with the same id are not deduplicated
    against each other. Other columns are ignored, and empty input gives an empty result.
    ``block_bytes`` and ``hot_anchor``, the count above which an anchor's windows are spread across
    shards, only affect performance.
    """
    return _deduplicate_passages(
        docs.select(*_input_columns()),
        length,
        block_bytes,
        hot_anchor,
        whole_characters=False,
    )


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages` from ``text``.

    All rows and columns are preserved. A partially matched multi-byte character is removed
    entirely. Null text becomes an empty string.
    """
    text_index = docs.columns.index("text")
    renamed = docs.select(*_input_columns(), "*").toDF(
        "doc_id", "text", *(f"column_{i}" for i in range(len(docs.columns)))
    )
    deduplicated = _deduplicate_passages(
        renamed.drop(f"column_{text_index}"), length, whole_characters=True
    )
    deduplicated = deduplicated.withColumn(
        f"column_{text_index}", F.col("kept").cast("string")
    )
    return deduplicated.select(renamed.columns[2:]).toDF(*docs.columns)


def _input_columns() -> list:
    return [F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")]


def _deduplicate_passages(
    docs: DataFrame,
    length: int,
    block_bytes: int = blocks.BLOCK_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
    *,
    whole_characters: bool,
) -> DataFrame:
    if length < 8:
        raise ValueError("passages must be at least 8 bytes long")
    corpus = blocks.BlockedCorpus(docs, block_bytes)
    n_shards = corpus.count * _SHARDS_PER_BLOCK
    segments = corpus.map_with_counts(
        lambda rows: _Block(rows, length).segments().anchor,
        lambda rows, count_lookup: _Block(rows, length).send(
            count_lookup, hot_anchor, n_shards
        ),
        f"shard int, owner array<long>, content binary, {_RUNS_SCHEMA}",
    )
    duplicate_runs = blocks.map_shards(
        segments, lambda shard: _search_shard(shard, length), _RUNS_SCHEMA
    )
    return corpus.map_with(
        duplicate_runs,
        lambda rows, runs: _Block(rows, length).remove(runs, whole_characters),
        StructType(
            [*docs.drop("text").schema, *StructType.fromDDL(_RESULT_SCHEMA)]
        ).toNullable(),
    )


class _Segments(NamedTuple):
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray

    def where(self, selector: np.ndarray) -> "_Segments":
        return _Segments(*(column[selector] for column in self))

    def cut(self, max_windows: int) -> "_Segments":
        """Split the segments so that each has at most ``max_windows`` windows."""
        n_parts = -(-self.n_windows // max_windows)
        parents = self.where(arrays.parent_indices(n_parts))
        offsets = max_windows * arrays.concat_ranges(0, n_parts)
        return _Segments(
            parents.start + offsets,
            np.minimum(parents.n_windows - offsets, max_windows),
            parents.anchor,
        )

    def columns(self) -> dict[str, np.ndarray]:
        return {
            "start": self.start.astype(np.int32),
            "n_windows": self.n_windows.astype(np.int8),
        }


class _Block:
    """A block's texts, sorted by ``doc_id`` and concatenated into one byte buffer."""

    def __init__(self, rows: pa.Table, length: int):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.data, self.offsets = arrays.flatten_bytes(self.rows["text"])
        self.ids = self.rows["doc_id"].fill_null(_NO_OWNER).to_numpy()
        self.length = length

    def segments(self) -> _Segments:
        """Return the runs of windows that share an anchor and lie within one document."""
        n_windows = max(len(self.data) - self.length + 1, 0)
        is_boundary = np.zeros(n_windows + 1, bool)
        is_boundary[
            np.append(self.offsets, self.offsets - self.length + 1).clip(0, n_windows)
        ] = True
        anchors = [np.empty(0, np.uint64)]
        for start in range(0, n_windows, _WINDOWS_PER_STEP):
            end = min(start + _WINDOWS_PER_STEP, n_windows)
            window_anchors = _find_anchors(
                self.data[start : end + self.length - 1], self.length
            )
            is_boundary[start:end] |= arrays.opens_run(window_anchors)
            anchors.append(window_anchors.compress(is_boundary[start:end]))
        bounds = np.flatnonzero(is_boundary)
        runs = _Segments(bounds[:-1], np.diff(bounds), np.concatenate(anchors))
        text_end = np.repeat(
            self.offsets[1:], np.diff(np.searchsorted(runs.start, self.offsets))
        )
        return runs.where(runs.start + self.length <= text_end).cut(_SEGMENT_WINDOWS)

    def send(
        self, count_lookup: blocks.CountLookup, hot_anchor: int, n_shards: int
    ) -> pa.Table:
        """Pack the distinct segments by destination shard.

        The output also includes references for in-block duplicates, which shards pass through.
        """
        segments = self.segments()
        counts = count_lookup(segments.anchor)
        regular, regular_refs = self._distinct(
            segments.where((counts > 1) & (counts <= hot_anchor))
        )
        hot, hot_refs = self._distinct(segments.where(counts > hot_anchor))
        windows, window_refs = self._distinct(hot.cut(1))
        hashes = arrays.hash_spans(
            self.data, windows.start, windows.n_windows * self.length
        )

        outgoing = _Segments(*map(np.append, regular, windows._replace(anchor=hashes)))
        shards = arrays.mix64(outgoing.anchor) % np.uint64(n_shards)
        outgoing = outgoing.where(np.argsort(shards))
        shards = np.sort(shards)
        table = blocks.pack_by_destination(
            "shard", shards, owner=self._owners(outgoing.start), **outgoing.columns()
        )
        data, offsets = self._content(outgoing)
        content = arrays.binary_array(data, offsets[arrays.run_offsets(shards)])
        tables = [
            table.append_column("content", content),
            regular_refs,
            hot_refs,
            window_refs,
        ]
        table = pa.concat_tables(tables, promote_options="default")
        return blocks.with_group_key(table, self.rows, "block")

    def remove(self, runs: pa.Table, whole_characters: bool) -> pa.Table:
        """Remove duplicate windows and return each row's removed ranges and remaining bytes."""
        starts, n_windows = arrays.find_true_runs(
            self._repeated_windows(runs), self.offsets
        )
        coverage_deltas = np.zeros(len(self.data) + 1, np.int32)
        coverage_deltas[starts] = 1
        coverage_deltas[starts + n_windows + self.length - 1] -= 1
        is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0
        if whole_characters:
            continuation_positions = np.flatnonzero(self.data & 0xC0 == 0x80)
            for _ in range(3):
                is_removed[continuation_positions] |= is_removed[
                    continuation_positions - 1
                ]
                is_removed[continuation_positions - 1] |= is_removed[
                    continuation_positions
                ]
        starts, lengths = arrays.find_true_runs(is_removed, self.offsets)
        span_offsets = np.searchsorted(starts, self.offsets)
        starts = starts - np.repeat(self.offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays([starts, lengths], ["start", "length"])
        kept_offsets = self.offsets - arrays.lengths_to_offsets(lengths)[span_offsets]
        return (
            self.rows.drop_columns(["text", "block"])
            .append_column("n_bytes", pa.array(np.diff(self.offsets)))
            .append_column("removed", arrays.list_array(spans, span_offsets))
            .append_column(
                "kept", arrays.binary_array(self.data[~is_removed], kept_offsets)
            )
        )

    def _repeated_windows(self, runs: pa.Table) -> np.ndarray:
        """Return a mask of the positions whose window also occurs in an earlier document."""
        matches, duplicate_refs = (
            runs.filter(predicate(runs["source"]))
            for predicate in (pc.is_null, pc.is_valid)
        )
        is_duplicate = np.zeros(len(self.data), bool)
        is_duplicate[_expand_window_runs(matches, "start")] = True
        in_later_doc = self._owners(
            blocks.flatten_column(duplicate_refs, "start")
        ) > self._owners(blocks.flatten_column(duplicate_refs, "source"))
        targets = _expand_window_runs(duplicate_refs, "start")
        sources = _expand_window_runs(duplicate_refs, "source")
        is_duplicate[targets] = np.repeat(
            in_later_doc, blocks.flatten_column(duplicate_refs, "n_windows")
        )
        # Propagate twice: a duplicate segment may reference a window that is itself a duplicate.
        for _ in range(2):
            is_duplicate[targets] |= is_duplicate[sources]
        return is_duplicate

    def _distinct(self, segments: _Segments) -> tuple[_Segments, pa.Table]:
        """Return the distinct segments and a table mapping duplicates to their first occurrence."""
        content = arrays.binary_array(*self._content(segments))
        content_ids = content.dictionary_encode().indices.to_numpy()
        source = segments.start[np.unique(content_ids, return_index=True)[1]][
            content_ids
        ]
        is_duplicate = source != segments.start
        shards = np.full(np.count_nonzero(is_duplicate), self.rows["block"][0].as_py())
        columns = segments.where(is_duplicate).columns() | {
            "source": source[is_duplicate].astype(np.int32)
        }
        return segments.where(~is_duplicate), blocks.pack_by_destination(
            "shard", shards, **columns
        )

    def _content(self, segments: _Segments) -> tuple[np.ndarray, np.ndarray]:
        sizes = segments.n_windows + self.length - 1
        offsets = arrays.lengths_to_offsets(sizes)
        chunks = [
            self.data[
                arrays.concat_ranges(segments.start[chunk_slice], sizes[chunk_slice])
            ]
            for chunk_slice in arrays.bounded_slices(offsets, 1 << 17)
        ]
        return np.concatenate([self.data[:0], *chunks]), offsets

    def _owners(self, positions: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.offsets, positions, "right") - 1]


def _find_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the anchor (minimizer hash) of every window in ``data``."""
    ngram_size = min(_ANCHOR_BYTES, length)
    words64 = arrays.sliding_uint64(data).copy()
    n_ngrams = len(data) - ngram_size + 1
    hashes = np.zeros(n_ngrams, np.uint64)
    for offset in (*range(0, ngram_size - 8, 8), ngram_size - 8):
        hashes ^= hashes >> np.uint64(32)
        hashes += words64[offset : offset + n_ngrams]
        hashes *= arrays.GOLDEN_GAMMA
    width, target_width = 1, length - ngram_size + 1
    while width < target_width:
        step = min(width, target_width - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def _expand_window_runs(runs: pa.Table, column: str) -> np.ndarray:
    starts = blocks.flatten_column(runs, column).astype(np.int64)
    return arrays.concat_ranges(starts, blocks.flatten_column(runs, "n_windows"))


def _search_shard(shard: pa.Table, length: int) -> pa.Table:
    """Find a shard's window runs that also occur in an earlier document, grouped by block."""
    segments = shard.filter(shard["source"].is_null())
    n_windows = blocks.flatten_column(segments, "n_windows").astype(int)
    owners = blocks.flatten_column(segments, "owner")
    content_offsets = arrays.lengths_to_offsets(n_windows + length - 1)
    encoded = arrays.binary_array(
        arrays.flatten_bytes(segments["content"])[0], content_offsets
    ).dictionary_encode()
    (data, offsets), content_ids = (
        arrays.flatten_bytes(encoded.dictionary),
        encoded.indices.to_numpy(),
    )
    min_segment_owners = np.full(len(offsets) - 1, _NO_OWNER)
    np.minimum.at(min_segment_owners, content_ids, owners)
    min_window_owners = _earliest_owners(data, offsets, min_segment_owners, length)

    is_duplicate = min_window_owners[
        arrays.concat_ranges(offsets[content_ids], n_windows)
    ] < np.repeat(owners, n_windows)
    window_offsets = arrays.lengths_to_offsets(n_windows)
    starts, run_lengths = arrays.find_true_runs(is_duplicate, window_offsets)
    segment_indices = np.searchsorted(window_offsets, starts, "right") - 1
    starts = (
        blocks.flatten_column(segments, "start")[segment_indices]
        + starts
        - window_offsets[segment_indices]
    )
    block_ids = blocks.repeat_per_item(segments, "block", "start")[segment_indices]
    matches = blocks.pack_by_destination(
        "block",
        block_ids,
        start=starts.astype(np.int32),
        n_windows=run_lengths.astype(np.int8),
    )
    duplicate_refs = shard.select(["block", "start", "n_windows", "source"]).drop_null()
    return pa.concat_tables([matches, duplicate_refs], promote_options="default")


def _earliest_owners(
    data: np.ndarray, offsets: np.ndarray, owners: np.ndarray, length: int
) -> np.ndarray:
    """Return each window's minimum owner id across all segments that contain it."""
    order = suffix_array(data)
    group_starts = np.flatnonzero(permuted_lcp(data, order)[order] < length)
    # A substring that crosses a segment boundary is not a valid window, so it has no owner.
    n_windows = np.diff(offsets) - length + 1
    owner_by_position = np.full(len(data), _NO_OWNER)
    owner_by_position[arrays.concat_ranges(offsets[:-1], n_windows)] = np.repeat(
        owners, n_windows
    )
    min_owners = np.minimum.reduceat(owner_by_position[order], group_starts)
    owner_by_position[order] = np.repeat(
        min_owners, np.diff(group_starts, append=len(data))
    )
    return owner_by_position
