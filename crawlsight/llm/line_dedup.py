"""Removes exact and near-duplicate lines across the corpus.

A line is normalised to lower-case words of letters and digits. Two lines are linked if their edit
similarity is high, and only the first occurrence in each connected component is kept.

Lines are compared only if they share a *bucket*. There are three kinds of bucket key:

- Word blocking: all but one block of words match. Lines that differ in one word always share one.
- SimHash: some blocks of bits match in the *fingerprint*, a 256-bit SimHash of character n-grams.
- MinHash: a sampled character shingle matches. Lines with several edits very likely share one.

Unrelated lines also collide on the last two, and are filtered out by the Hamming distance of their
fingerprints. Fingerprints of short lines are unreliable, so short lines are always verified.

Links are found in two stages, so that a thousand variants of one line do not produce half a million
pairs. First each line is verified against one near neighbour per bucket, which connects most of
each component. Then the pairs in each bucket that are still in different components are verified.

A line has about thirty keys, far too many to shuffle as individual rows. The distinct lines are
therefore partitioned into *blocks* of a few megabytes and the buckets into as many *shards*, and
data is shuffled between the two as packed rows. A skewed bucket is split into *tiles* of bounded
size, which together cover all of its pairs. Second-stage pairs are verified within the tasks and
never materialised as rows.
"""

import math
import unicodedata
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsight.llm import arrays
from crawlsight.llm.blocks import (
    map_shards,
    pack_by_destination,
    flatten_column,
    with_group_key,
)
from crawlsight.llm.folding import normalize_character
from crawlsight.llm.frames import row_key, stored
from crawlsight.llm.line_buckets import (
    ENTRY_DTYPE,
    MEMBER_DTYPE,
    CANDIDATE_DTYPE,
    FEATURES_DTYPE,
    earlier_buckets,
    length_classes,
    find_component_links,
    find_nearest_neighbours,
    compute_line_features,
    near_duplicate_mask,
    candidate_mask,
    has_length_compatible_neighbour,
)
from crawlsight.llm.line_keys import (
    N_FINGERPRINT_PARTS,
    decode_utf8,
    minhash_keys,
    simhash,
    word_blocking_keys,
)
from crawlsight.operators.graphs import connected_components

_BATCH_BYTES = 1 << 18
_BLOCK_BYTES = 12 << 20
# Blocks are read many times, and each of their files costs a task.
_BLOCKS_PER_FILE = 4
# Estimated size of a line's keys. This also keeps a block's line count well within _ROW_BITS.
_LINE_BYTES = 300
# A line ID has the block ID in its high bits and the row index within the block in its low bits.
_ROW_BITS = 16
_ROW_MASK = (1 << _ROW_BITS) - 1
# Number of preceding entries in its bucket that a line is compared with in the first stage.
_REACH = 32
_CHUNK_ENTRIES = 10_000
# Entries shuffled per pass: a budget per line (about the size of its keys) and an overall minimum.
_ENTRIES_PER_PASS = 4
_MIN_TURN_ENTRIES = 1 << 20
_SIGN_BIT = 1 << 63
# A text whose bytes are all below this accent's UTF-8 lead byte is already in NFC.
_FIRST_COMPOSABLE = "\N{COMBINING GRAVE ACCENT}".encode()[0]
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or byte == ord("\n") else normalize_character(chr(byte))[0]
    for byte in range(256)
)

_POSITION_SCHEMA = "key struct<doc_id:long,hash:long>, number int"
# Packed positions sort bytewise in order of occurrence, which requires flipping the sign bits.
_POSITION_DTYPE = np.dtype(
    [("is_last", "?"), ("doc_id", ">i8"), ("hash", ">i8"), ("number", ">i4")]
)
_MEMBERS_SCHEMA = "block int, keys binary, shard int"
_ENTRIES_SCHEMA = "shard int, entries binary"


def deduplicate_lines(
    docs: DataFrame,
    max_distance: int = 25,
    min_similarity: float = 0.8,
    table_distance: int = 3,
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines`` and ``n_removed`` for each row.

    The edit distance of two linked lines is at most ``1 - min_similarity`` times the longer length.
    All such pairs that differ in one word are found. For other pairs, recall falls as the edits get
    denser, and unless the lines are short their fingerprints may differ in at most ``max_distance``
    of every 64 bits. Lines are guaranteed to share a bucket if their first 64 bits are within a
    Hamming distance of ``table_distance``.

    The first occurrence is determined by ordering on ``doc_id`` (nulls last) and then line number.

    Lines without a letter or digit are always kept. A null text counts as one empty line. Rows with
    the same ID and text are treated as one document and each get the same result. Other columns are
    ignored, and empty input produces empty output.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    docs = docs.select(row_key().alias("key"), text)
    blocks, n_blocks = _build_line_blocks(docs)
    search = _DuplicateSearch(
        blocks, n_blocks, N_FINGERPRINT_PARTS * max_distance, min_similarity
    )
    components = search.similar_groups(table_distance)
    retained = _retained_line_numbers(blocks, components, n_blocks)
    line_numbers = F.coalesce("numbers", F.array().cast("array<int>"))
    # Wrapping the split in a generator makes Spark evaluate it once instead of once per line.
    split_docs = docs.join(retained, "key", "left").select(
        "*", F.explode(F.array(F.split("text", "\n"))).alias("all")
    )
    return split_docs.select(
        "key.doc_id",
        F.array_join(F.transform(line_numbers, lambda i: F.col("all")[i]), "\n").alias(
            "text"
        ),
        F.size("all").cast("long").alias("n_lines"),
        (F.size("all") - F.size(line_numbers)).cast("long").alias("n_removed"),
    )


def table_masks(n_lines: int, max_distance: int) -> list[int]:
    """Return a bit mask per SimHash table, with enough bit blocks to keep chance collisions rare."""
    if not 0 <= max_distance <= 16:
        raise ValueError("fingerprints may differ in 0 to 16 bits")
    key_bits = min(math.log2(max(n_lines, 2)), 40)
    n_matching = max(math.ceil(max_distance * key_bits / (64 - key_bits)), 2)
    n_blocks = max_distance + n_matching
    blocks = [
        sum(1 << bit for bit in range(first, 64, n_blocks)) for first in range(n_blocks)
    ]
    return [
        (sum(subset) ^ _SIGN_BIT) - _SIGN_BIT
        for subset in combinations(blocks, n_matching)
    ]


def _build_line_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """Hash-partition the distinct lines, returning one row per block and the maximum block count.

    A block holds the compressed ``words`` of its ``n_lines`` lines, their features (``traits``) and
    the positions of their first occurrences (``places``), followed by the positions of lines without
    words. Its ``sample`` holds a copy of a few lines, used to estimate bucket sizes.
    """
    size = F.octet_length("text").cast("long")
    n_lines = size - F.octet_length(F.replace("text", F.lit("\n"))) + 1
    n_bytes = docs.agg(F.sum(size + _LINE_BYTES * n_lines)).first()[0] or 0
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(n_bytes / _BLOCK_BYTES), n_cores)
    line_hash = F.when(F.col("words") != "", F.xxhash64("words")).otherwise(
        F.xxhash64("key", "number")
    )
    sample_field = "sample array<struct<line:long,words:string>>"
    stride = _sample_stride()
    schema = f"n_lines long, words binary, traits binary, places binary, block int, {sample_field}"
    blocks = (
        docs.mapInArrow(_extract_lines, f"{_POSITION_SCHEMA}, words string")
        .withColumn("block", F.pmod(line_hash, F.lit(n_blocks)).cast("int"))
        .repartitionById(max(math.ceil(n_blocks / _BLOCKS_PER_FILE), n_cores), "block")
        .groupBy("block")
        .applyInArrow(lambda occurrences: _pack_block(occurrences, stride), schema)
    )
    return stored(blocks), n_blocks


def _sample_stride() -> int:
    return max(_CHUNK_ENTRIES // 25, 1)


def _retained_line_numbers(
    blocks: DataFrame, components: DataFrame, n_shards: int
) -> DataFrame:
    """Return the ``numbers`` of the first-occurrence lines to keep for each document ``key``."""

    def emit_positions(block: pa.Table, labels: pa.Table) -> pa.Table:
        """Emit one row per shard with the positions of unlinked lines, and one per linked line."""
        positions = _unpack_positions(block)
        rows = labels["line"].to_numpy() & _ROW_MASK
        shards = _assign_salts(
            positions["doc_id"] ^ positions["hash"], n_shards
        ).astype(np.int32)
        unlinked_rows = np.delete(np.arange(len(positions)), rows)
        packed = pack_by_destination("shard", shards[unlinked_rows], row=unlinked_rows)
        order, offsets = arrays.flatten_lists(packed["row"])
        data = positions.take(np.append(rows, order)).view(np.uint8)
        offsets = np.append(np.arange(len(rows)), len(rows) + offsets)
        return pa.table(
            {
                "places": arrays.binary_array(data, offsets * positions.itemsize),
                "shard": np.append(shards[rows], packed["shard"].to_numpy()),
                "component": np.append(
                    labels["component"].to_numpy(), np.full(len(packed), -1)
                ),
            }
        )

    def group_by_document(shard: pa.Table) -> pa.Table:
        positions = _unpack_positions(shard)
        positions = positions.take(
            np.lexsort([positions[name] for name in _POSITION_DTYPE.names[::-1]])
        )
        is_null_id, ids, hashes, numbers = (
            positions[name] for name in _POSITION_DTYPE.names
        )
        starts = np.flatnonzero(
            np.any([*map(arrays.opens_run, (is_null_id, ids, hashes))], 0)
        )
        return pa.table(
            {
                "doc_id": pa.array(ids[starts] ^ -_SIGN_BIT, mask=is_null_id[starts]),
                "hash": hashes[starts] ^ -_SIGN_BIT,
                "numbers": arrays.list_array(
                    numbers.astype(np.int32), np.append(starts, len(ids))
                ),
            }
        )

    positions_df = stored(
        blocks.select("block", "places")
        .groupBy("block")
        .cogroup(components.select(_line_block_id("line"), "*").groupBy("block"))
        .applyInArrow(emit_positions, "places binary, shard int, component long")
    )
    first = F.min(F.struct("places", "shard")).alias("first")
    earliest = (
        positions_df.where("component >= 0")
        .groupBy("component")
        .agg(first)
        .select("first.*")
    )
    retained = positions_df.where("component < 0").drop("component").union(earliest)
    by_doc = map_shards(
        retained, group_by_document, "doc_id long, hash long, numbers array<int>"
    )
    return by_doc.select(F.struct("doc_id", "hash").alias("key"), "numbers")


def _extract_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield normalised lines, deduplicated within each batch of documents before the shuffle."""
    fold_cache = np.zeros(0x110000, np.uint32)

    def split_lines(docs: pa.RecordBatch) -> pa.Table:
        data, offsets = arrays.flatten_bytes(docs["text"])
        line_counts, n_composable = (
            np.diff(np.searchsorted(np.flatnonzero(mask), offsets))
            for mask in (data == ord("\n"), data >= _FIRST_COMPOSABLE)
        )
        line_counts += 1
        texts = arrays.binary_array(data, offsets).to_numpy(False).tolist()
        for row in np.flatnonzero(n_composable).tolist():
            texts[row] = unicodedata.normalize("NFC", texts[row].decode()).encode()
        data = _folded(texts, fold_cache)
        data = data[(data != ord(" ")) | arrays.opens_run(data)]
        offsets = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
        lines = arrays.binary_array(data, offsets).view(pa.string())
        return pa.table(
            {
                "key": docs["key"].take(arrays.parent_indices(line_counts)),
                "number": arrays.concat_ranges(0, line_counts).astype(np.int32),
                "words": pc.ascii_trim_whitespace(lines),
            }
        )

    for batch in batches:
        for rows in arrays.text_slices(batch["text"], 8 * _BATCH_BYTES):
            docs = batch[rows]
            slices = arrays.text_slices(docs["text"], _BATCH_BYTES)
            lines = pa.concat_tables(
                split_lines(docs[row_slice]) for row_slice in slices
            )
            yield from _first_occurrences(lines).to_batches()


def _folded(texts: list[bytes], fold_cache: np.ndarray) -> np.ndarray:
    """Return the normalised texts as UTF-8 bytes, with a newline after each text.

    Only non-ASCII bytes are decoded. ``fold_cache`` caches the normalised form of each code point.
    """
    data = np.frombuffer(
        bytearray(b"\n").join([*texts, b""]).translate(_BYTE_NORMALIZATION_TABLE),
        np.uint8,
    )
    non_ascii = np.flatnonzero(data > 127)
    code_points = decode_utf8(data[non_ascii])
    while not (folded := fold_cache.take(code_points)).all():
        for code_point in np.unique(code_points[folded == 0]).tolist():
            fold_cache[code_point] = normalize_character(chr(code_point))[0]
    sizes = _utf8_sizes(code_points)
    is_space = folded == ord(" ")
    # A few letters change byte length when lower-cased, so they cannot be replaced in place.
    if len(
        resized := np.unique(code_points[(_utf8_sizes(folded) != sizes) & ~is_space])
    ):
        for code_point in resized.tolist():
            old, new = chr(code_point).encode(), chr(fold_cache[code_point]).encode()
            texts = [text.replace(old, new) for text in texts]
        return _folded(texts, fold_cache)
    padded = np.repeat(folded, np.where(is_space, sizes, 1))
    data[non_ascii] = np.frombuffer(str(padded, "utf-32-le").encode(), np.uint8)
    return data


def _utf8_sizes(code_points: np.ndarray) -> np.ndarray:
    return (
        np.uint8(1)
        + (code_points > 0x7F)
        + (code_points > 0x7FF)
        + (code_points > 0xFFFF)
    )


def _first_occurrences(lines: pa.Table) -> pa.Table:
    """Return the first occurrence of each non-blank line, then one row per blank line position."""
    lines = lines.combine_chunks()
    words, (ids, hashes) = lines["words"].chunk(0), lines["key"].chunk(0).flatten()
    fields = lines["number"].chunk(0), hashes, ids.fill_null(0), ids.is_null()
    positions = np.stack([field.to_numpy(False) for field in fields])
    order = np.lexsort(positions)
    is_blank = pc.equal(words, "").to_numpy(False)[order]
    non_blank = order[~is_blank]
    blank = order[is_blank]
    first_idx = np.unique(
        words.dictionary_encode().indices.to_numpy()[non_blank], return_index=True
    )[1]
    is_new = np.any([arrays.opens_run(field[blank]) for field in positions], 0)
    return lines.take(np.concatenate([non_blank[first_idx], blank[is_new]]))


def _pack_block(occurrences: pa.Table, stride: int) -> pa.Table:
    lines = _first_occurrences(occurrences)
    if len(lines) > _ROW_MASK:
        raise ValueError(
            "the hashes of the lines are too uneven to deal them into blocks"
        )
    words = lines["words"].chunk(0)
    words = words[: pc.not_equal(words, "").true_count]
    # The offsets are stored before the text, so the first offset also encodes their count.
    data, offsets = arrays.flatten_bytes(words)
    payload = np.concatenate(
        [(offsets + 4 * len(offsets)).astype(np.int32).view(np.uint8), data]
    )
    ids, hashes = lines["key"].chunk(0).flatten()
    sign_flipped = (
        field.fill_null(0).to_numpy() ^ -_SIGN_BIT for field in (ids, hashes)
    )
    positions = [
        ids.is_null().to_numpy(False),
        *sign_flipped,
        lines["number"].to_numpy(),
    ]
    columns = {
        "n_lines": [len(words)],
        "words": [zstandard.compress(payload, 1)],
        "traits": [compute_line_features(words, simhash(words)).tobytes()],
        "places": [np.rec.fromarrays(positions, _POSITION_DTYPE).tobytes()],
    }
    block = with_group_key(pa.table(columns), occurrences, "block")
    lines_with_ids = pa.StructArray.from_arrays(
        [_block_line_ids(block), words], ["line", "words"]
    )
    sample = lines_with_ids.filter(_assign_salts(~_block_line_ids(block), stride) == 0)
    return block.append_column("sample", arrays.list_array(sample, [0, len(sample)]))


def _block_line_ids(block: pa.Table) -> np.ndarray:
    return (block["block"][0].as_py() << _ROW_BITS) + np.arange(
        block["n_lines"][0].as_py()
    )


def _unpack_words(block: pa.Table) -> pa.Array:
    data = np.frombuffer(zstandard.decompress(block["words"][0].as_buffer()), np.uint8)
    offsets = data[: data[:4].view(np.int32)[0]].view(np.int32)
    return arrays.binary_array(data, offsets).view(pa.string())


def _unpack_features(block: pa.Table) -> np.ndarray:
    return np.frombuffer(block["traits"][0].as_py(), FEATURES_DTYPE)


def _unpack_positions(rows: pa.Table) -> np.ndarray:
    return arrays.flatten_bytes(rows["places"])[0].view(_POSITION_DTYPE)


def _line_block_id(line: str) -> Column:
    return F.shiftright(line, _ROW_BITS).cast("int").alias("block")


def _assign_buckets(
    words: pa.Array, fingerprints: np.ndarray, masks: list[int], min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lines' bucket IDs and the row index for each. Word blocking buckets have odd IDs.

    Keys are truncated to leave room for a row index. The resulting collisions only add candidate
    pairs.
    """
    rows = np.arange(len(words))
    bits = fingerprints[:, 0].astype(np.uint64)
    bit_masks = np.array(masks, np.int64).view(np.uint64)
    key_sets = [
        (arrays.mix64(arrays.mix64(bits & mask) + mask), rows, 0) for mask in bit_masks
    ]
    for row_slice in arrays.text_slices(words, 2 * _BATCH_BYTES):
        by_kind = minhash_keys(words[row_slice], min_similarity), word_blocking_keys(
            words[row_slice]
        )
        key_sets += [
            (keys, rows[row_slice][idx], kind)
            for kind, (keys, idx) in enumerate(by_kind)
        ]
    buckets = np.concatenate(
        [keys >> _ROW_BITS + 1 << 1 | kind for keys, _, kind in key_sets]
    )
    return buckets.view(np.int64), np.concatenate([idx for _, idx, _ in key_sets])


def _assign_salts(numbers: np.ndarray, n_salts: np.ndarray | int) -> np.ndarray:
    return (arrays.mix64(numbers) >> 32).view(np.int64) * n_salts >> 32


class _SkewedBuckets:
    """Detects buckets that are too large for one task and splits them by salting.

    Sizes are estimated from a sample of one in ``stride`` lines. The estimates only affect load
    balancing: every pair in a bucket is covered regardless.
    """

    def __init__(self, sample: DataFrame, stride: int):
        total_size, largest_size = (
            size * stride / _CHUNK_ENTRIES for size in (F.sum("count"), F.max("count"))
        )
        skewed = (
            sample.groupBy("bucket", "component")
            .count()
            .groupBy("bucket")
            .agg(
                F.max(F.struct("count", "component"))["component"].alias("largest"),
                F.ceil(largest_size).alias("n_chunks"),
                (F.floor(total_size - largest_size) + 1).alias("n_parties"),
                total_size.alias("size"),
            )
            .where("size > 1")
            .drop("size")
        )
        sentinel = (1 << 62, -1, 0, 1)
        columns = np.array([*sorted(map(tuple, skewed.collect())), sentinel]).T.copy()
        self._buckets, self._largest, self._n_chunks, self._n_parties = columns

    def hold(self, buckets: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the buckets that are skewed."""
        return self._buckets[np.searchsorted(self._buckets, buckets)] == buckets

    def pieces(self, buckets: np.ndarray, lines: np.ndarray) -> np.ndarray:
        """Return each line's bucket ID, salted if the bucket is skewed."""
        rows = np.flatnonzero(self.hold(buckets))
        salted = buckets.copy()
        idx = np.searchsorted(self._buckets, buckets[rows])
        n_salts = self._n_chunks[idx] + self._n_parties[idx]
        salted[rows] += _assign_salts(buckets[rows] ^ lines[rows], n_salts)
        return salted

    def tiles(self, entries: np.ndarray) -> np.ndarray:
        """Replicate the entries of skewed buckets into one new bucket (tile) per pair of salts.

        The largest component is spread over ``n_chunks`` salts, which need not be paired with each
        other. The rest is spread over ``n_parties`` salts, which are paired with every salt.
        """
        buckets = entries["bucket"]
        idx = np.where(self.hold(buckets), np.searchsorted(self._buckets, buckets), -1)
        n_largest_salts = self._n_chunks[idx]
        n_other_salts = self._n_parties[idx]
        in_largest = entries["component"] == self._largest[idx]
        salts = _assign_salts(
            entries["line"], np.where(in_largest, n_largest_salts, n_other_salts)
        )
        n_copies = n_other_salts + n_largest_salts * ~in_largest
        own = np.repeat(salts + n_other_salts * in_largest, n_copies)
        paired = arrays.concat_ranges(0, n_copies)
        tile_ids = arrays.mix64(np.minimum(own, paired) << 32 | np.maximum(own, paired))
        entries = np.repeat(entries, n_copies)
        entries["bucket"] ^= tile_ids.view(np.int64) << 1
        entries["side"] = np.sign(own - paired)
        return entries


class _DuplicateSearch:
    """Clusters blocks of distinct lines into connected components of near-duplicates.

    Bucket *members* are shuffled as one packed row per ``shard`` and ``block``. Each of its ``keys``
    is a bucket ID followed by a row index. Keys are serialised as bytes, because Spark would convert
    an array element by element.
    """

    def __init__(
        self, blocks: DataFrame, n_shards: int, max_bits: int, min_similarity: float
    ):
        self._blocks = blocks.where("n_lines > 0")
        self._n_lines = blocks.agg(F.sum("n_lines")).first()[0] or 0
        self._n_shards = n_shards
        self._max_bits = max_bits
        self._min_similarity = min_similarity

    def similar_groups(self, table_distance: int) -> DataFrame:
        """Return the ``component`` of each ``line`` that is linked to another."""
        masks = table_masks(self._n_lines, table_distance)
        stride = _sample_stride()
        sample = self._sample(masks)
        skewed = _SkewedBuckets(sample.withColumn("component", F.lit(-1)), stride)
        neighbours = self._partnered(self._shared(masks, skewed), skewed)
        pair_cols = "line", "partner"
        candidate_pairs = stored(
            neighbours.select(F.inline(F.arrays_zip(*pair_cols)))
            .select(
                F.least(*pair_cols).alias("source"),
                F.greatest(*pair_cols).alias("target"),
            )
            .distinct()
        )
        verified_pairs = stored(self._verified(candidate_pairs))
        components = stored(
            connected_components(verified_pairs).toDF("line", "component")
        )

        sample = sample.join(components, "line", "left")
        skewed = _SkewedBuckets(
            sample.withColumn("component", F.coalesce("component", "line")), stride
        )
        links = self._links(
            self._suspects(neighbours.drop(*pair_cols), components, skewed)
        )
        merged = stored(connected_components(links).toDF("component", "merged"))
        return stored(
            components.join(merged, "component", "left")
            .select("line", F.coalesce("merged", "component").alias("component"))
            .union(merged)
            .distinct()
        )

    def _map_blocks(
        self, function: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield from function(pa.table(batch[row : row + 1])).to_batches()

        return self._blocks.drop("places", "sample").mapInArrow(apply, schema)

    def _sample(self, masks: list[int]) -> DataFrame:
        """Return one row per ``bucket`` of each sampled ``line``."""
        min_similarity = self._min_similarity

        def emit_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in arrays.text_slices(batch["words"], _BLOCK_BYTES):
                    line_ids, words = batch[row_slice].columns
                    buckets, rows = _assign_buckets(
                        words, simhash(words), masks, min_similarity
                    )
                    yield pa.record_batch(
                        {"bucket": buckets, "line": line_ids.take(rows)}
                    )

        lines = self._blocks.select(F.inline("sample")).hint("rebalance")
        return stored(lines.mapInArrow(emit_buckets, "bucket long, line long"))

    def _shared(self, masks: list[int], skewed: _SkewedBuckets) -> DataFrame:
        """Return all bucket members except those known to have no length-compatible neighbour."""
        n_shards = self._n_shards
        min_similarity = self._min_similarity

        def emit_keys(block: pa.Table) -> pa.Table:
            line_ids = _block_line_ids(block)
            words = _unpack_words(block)
            features = _unpack_features(block)
            buckets, rows = _assign_buckets(
                words, features["fingerprint"], masks, min_similarity
            )
            shards = _assign_salts(skewed.pieces(buckets, line_ids[rows]), n_shards)
            classes = length_classes(features["length"])[rows]
            packed = pack_by_destination(
                "shard", shards, keys=buckets << _ROW_BITS | rows, classes=classes
            )
            return with_group_key(
                _pack_column(_pack_column(packed, "keys"), "classes"), block, "block"
            )

        def drop_singletons(shard: pa.Table) -> pa.Table:
            keys, offsets = _unpack_keys(shard)
            buckets = _extract_bucket_ids(keys)
            classes = arrays.flatten_bytes(shard["classes"])[0]
            has_neighbour = has_length_compatible_neighbour(
                buckets, classes, min_similarity
            )
            rows = np.flatnonzero(has_neighbour | skewed.hold(buckets))
            block_ids = np.repeat(
                shard["block"].to_numpy(), np.diff(np.searchsorted(rows, offsets))
            )
            members = pack_by_destination("block", block_ids, keys=keys[rows])
            return with_group_key(_pack_column(members, "keys"), shard, "shard")

        keys_df = self._map_blocks(
            emit_keys, "shard int, keys binary, classes binary, block int"
        )
        return stored(map_shards(keys_df, drop_singletons, _MEMBERS_SCHEMA))

    def _partnered(self, members: DataFrame, skewed: _SkewedBuckets) -> DataFrame:
        """Return members with unchecked pairs, and neighbours as ``line`` and ``partner`` arrays."""
        limits = _REACH, self._max_bits, self._min_similarity

        def pair_neighbours(shard: pa.Table) -> pa.Table:
            entries, neighbours, is_resolved = find_nearest_neighbours(
                _unpack_entries(shard), *limits
            )
            buckets = entries["bucket"]
            line_ids = entries["line"]
            is_pending = ~is_resolved | skewed.hold(buckets)
            is_paired = neighbours >= 0
            rows = np.flatnonzero(is_pending | is_paired)
            packed = pack_by_destination("block", line_ids[rows] >> _ROW_BITS, row=rows)
            rows, offsets = arrays.flatten_lists(packed["row"])

            def collect_by_block(values: np.ndarray, mask: np.ndarray) -> pa.Array:
                selected = np.flatnonzero(mask[rows])
                return arrays.list_array(
                    values[rows[selected]], np.searchsorted(selected, offsets)
                )

            columns = {
                "block": packed["block"],
                "keys": collect_by_block(
                    buckets << _ROW_BITS | line_ids & _ROW_MASK, is_pending
                ),
                "line": collect_by_block(line_ids, is_paired),
                "partner": collect_by_block(neighbours, is_paired),
            }
            return with_group_key(
                _pack_column(pa.table(columns), "keys"), shard, "shard"
            )

        def emit_entries(block: pa.Table, received: pa.Table) -> pa.Table:
            shards = np.repeat(
                received["shard"].to_numpy() // n_passes,
                np.diff(_unpack_keys(received)[1]),
            )
            return _pack_entries(
                _with_features(_unpack_members(received, block), block, ENTRY_DTYPE),
                shards,
            )

        blocks = self._blocks.select("block", "traits")
        n_passes = self._n_turns(members)
        schema = f"{_MEMBERS_SCHEMA}, line array<long>, partner array<long>"
        pass_dfs = (
            members.where(F.col("shard") % n_passes == pass_id)
            for pass_id in range(n_passes)
        )
        results = (
            _shuffle_entries(
                blocks, df, emit_entries, _ENTRIES_SCHEMA, pair_neighbours, schema
            )
            for df in pass_dfs
        )
        return reduce(DataFrame.union, results)

    def _suspects(
        self, members: DataFrame, components: DataFrame, skewed: _SkewedBuckets
    ) -> DataFrame:
        """Return candidates: members close to a line of another component in their bucket or tile."""
        limits = self._max_bits, self._min_similarity

        def filter_candidates(shard: pa.Table) -> pa.Table:
            entries = _unpack_entries(shard)
            entries = entries[candidate_mask(entries, *limits)]
            columns = {name: entries[name] for name in MEMBER_DTYPE.names}
            packed = pack_by_destination(
                "block", entries["line"] >> _ROW_BITS, **columns
            )
            n_bytes = entries["traits"][
                "length"
            ].sum() + CANDIDATE_DTYPE.itemsize * len(entries)
            return packed.append_column(
                "weight", pa.repeat(n_bytes / max(len(packed), 1), len(packed))
            )

        def run_pass(pass_id: int) -> DataFrame:
            def emit_entries(block: pa.Table, received: pa.Table) -> pa.Table:
                line_ids, labels = block["labels"].combine_chunks().flatten().flatten()
                component_ids = _block_line_ids(block)
                component_ids[line_ids.to_numpy() & _ROW_MASK] = labels.to_numpy()
                block_members = _unpack_members(received, block)
                block_members["component"] = component_ids[
                    block_members["line"] & _ROW_MASK
                ]
                tiled = skewed.tiles(block_members)
                shards, pass_ids = np.divmod(
                    _assign_salts(tiled["bucket"], n_shards), n_passes
                )
                in_pass = pass_ids == pass_id
                return _pack_entries(
                    _with_features(tiled[in_pass], block, ENTRY_DTYPE), shards[in_pass]
                )

            return _shuffle_entries(
                blocks,
                members,
                emit_entries,
                _ENTRIES_SCHEMA,
                filter_candidates,
                schema,
            )

        labels_df = components.groupBy(_line_block_id("line")).agg(
            F.collect_list(F.struct("line", "component")).alias("labels")
        )
        blocks = self._blocks.select("block", "n_lines", "traits").join(
            labels_df, "block", "left"
        )
        n_shards = self._n_shards
        n_passes = self._n_turns(members)
        array_fields = "bucket array<long>, line array<long>, component array<long>, side array<int>"
        schema = f"block int, {array_fields}, weight double"
        return reduce(DataFrame.union, map(run_pass, range(n_passes)))

    def _links(self, candidates: DataFrame) -> DataFrame:
        """Shuffle and compare candidate texts, returning linked ``source``/``target`` components."""
        limits = self._max_bits, self._min_similarity

        def verify(shard: pa.Table) -> pa.Table:
            words = shard["words"].combine_chunks().flatten()
            links = find_component_links(
                _unpack_entries(shard, CANDIDATE_DTYPE), words, *limits
            )
            return pa.table(
                list(np.array(links, np.int64).reshape(-1, 2).T), ["source", "target"]
            )

        def run_pass(pass_id: int) -> DataFrame:
            def emit_entries(block: pa.Table, received: pa.Table) -> pa.Table:
                members = np.rec.fromarrays(
                    [flatten_column(received, n) for n in MEMBER_DTYPE.names],
                    MEMBER_DTYPE,
                )
                entries = _with_features(members, block, CANDIDATE_DTYPE)
                entries["earlier"] = earlier_buckets(entries)
                shards, pass_ids = np.divmod(
                    _assign_salts(entries["bucket"], n_shards), n_passes
                )
                in_pass = pass_ids == pass_id
                return _pack_entries(
                    entries[in_pass], shards[in_pass], _unpack_words(block)
                )

            blocks = self._blocks.select("block", "traits", "words")
            map_schema = f"{_ENTRIES_SCHEMA}, words array<string>"
            return _shuffle_entries(
                blocks,
                candidates,
                emit_entries,
                map_schema,
                verify,
                "source long, target long",
            )

        size_in_blocks = (
            candidates.agg(F.sum("weight")).first()[0] or 1
        ) / _BLOCK_BYTES
        n_shards = max(
            math.ceil(size_in_blocks),
            candidates.sparkSession.sparkContext.defaultParallelism,
        )
        n_passes = math.ceil(2 * size_in_blocks / self._n_shards)
        return reduce(DataFrame.union, map(run_pass, range(n_passes)))

    def _n_turns(self, members: DataFrame) -> int:
        """Return the number of shuffle passes.

        Entries are wide, so they are shuffled in passes, each of which frees its shuffle data.
        """
        n_members = members.agg(F.sum(F.octet_length("keys")) / 8).first()[0] or 1
        return math.ceil(
            n_members / max(_ENTRIES_PER_PASS * self._n_lines, _MIN_TURN_ENTRIES)
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose ``source`` and ``target`` lines meet the similarity threshold."""
        min_similarity = self._min_similarity

        def fetch_texts(block: pa.Table, requested: pa.Table) -> pa.Table:
            line_ids = np.unique(requested["line"].to_numpy())
            return pa.table(
                {
                    "line": line_ids,
                    "words": _unpack_words(block).take(line_ids & _ROW_MASK),
                }
            )

        def filter_similar(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                offsets = sum(
                    arrays.flatten_bytes(batch[side])[1] for side in ("one", "other")
                )
                for rows in arrays.bounded_slices(offsets, _BLOCK_BYTES):
                    chunk = batch[rows]
                    is_similar = near_duplicate_mask(
                        chunk["one"], chunk["other"], min_similarity
                    )
                    yield chunk.select(["source", "target"]).filter(is_similar)

        line_ids_df = pairs.select(F.explode(F.array("source", "target")).alias("line"))
        texts = stored(
            self._blocks.select("block", "words")
            .groupBy("block")
            .cogroup(
                line_ids_df.select(_line_block_id("line"), "line").groupBy("block")
            )
            .applyInArrow(fetch_texts, "line long, words string")
        )
        text_pairs = pairs.join(texts.toDF("source", "one"), "source")
        text_pairs = text_pairs.join(texts.toDF("target", "other"), "target")
        return text_pairs.mapInArrow(filter_similar, "source long, target long")


def _shuffle_entries(
    blocks: DataFrame,
    members: DataFrame,
    mapper: Callable,
    map_schema: str,
    reducer: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``mapper`` to each block and its members, then ``reducer`` to each shard's entries."""
    cogrouped = blocks.groupBy("block").cogroup(members.groupBy("block"))
    return stored(
        map_shards(cogrouped.applyInArrow(mapper, map_schema), reducer, schema)
    )


def _pack_column(table: pa.Table, name: str) -> pa.Table:
    values, offsets = arrays.flatten_lists(table[name])
    packed = arrays.binary_array(values.view(np.uint8), offsets * values.itemsize)
    return table.set_column(table.column_names.index(name), name, packed)


def _unpack_keys(received: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.flatten_bytes(received["keys"])
    return data.view(np.int64), offsets // 8


def _extract_bucket_ids(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) >> _ROW_BITS).view(np.int64)


def _unpack_members(received: pa.Table, block: pa.Table) -> np.ndarray:
    """Unpack keys into member records, each in its own component and with ``side`` set to 0."""
    keys = _unpack_keys(received)[0]
    members = np.zeros(len(keys), MEMBER_DTYPE)
    members["bucket"] = _extract_bucket_ids(keys)
    members["line"] = members["component"] = (
        block["block"][0].as_py() << _ROW_BITS | keys & _ROW_MASK
    )
    return members


def _with_features(members: np.ndarray, block: pa.Table, dtype: np.dtype) -> np.ndarray:
    features = _unpack_features(block).take(members["line"] & _ROW_MASK)
    entries = np.zeros(len(members), dtype)
    entries[list(MEMBER_DTYPE.names)] = members
    # Copy the features as raw bytes to avoid a field-by-field copy.
    entries["traits"].view(f"V{FEATURES_DTYPE.itemsize}")[:] = features.view(
        f"V{FEATURES_DTYPE.itemsize}"
    )
    return entries


def _pack_entries(
    entries: np.ndarray, shards: np.ndarray, words: pa.Array | None = None
) -> pa.Table:
    packed = pack_by_destination("shard", shards, row=np.arange(len(entries)))
    order, offsets = arrays.flatten_lists(packed["row"])
    entries = entries.take(order)
    columns = {
        "entries": arrays.binary_array(
            entries.view(np.uint8), offsets * entries.itemsize
        )
    }
    if words is not None:
        columns["words"] = arrays.list_array(
            words.take(entries["line"] & _ROW_MASK), offsets
        )
    return pa.table({"shard": packed["shard"], **columns})


def _unpack_entries(shard: pa.Table, dtype: np.dtype = ENTRY_DTYPE) -> np.ndarray:
    return arrays.flatten_bytes(shard["entries"])[0].view(dtype)
