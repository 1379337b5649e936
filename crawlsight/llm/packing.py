"""Packs tokenised documents into training sequences, splitting only those that exceed one sequence.

Packing shuffles piece lengths rather than tokens. Pieces are hash-partitioned into shards, so each
shard has the length distribution of the whole corpus, and :mod:`bin_completion` packs each shard.
"""

import math
import zlib
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlsight.llm import arrays, bin_completion, bpe
from crawlsight.llm.blocks import map_shards
from crawlsight.llm.frames import stored

TOKENIZER = "byte_bpe_50k.json"
CAPACITY = 1024
EOS_TOKEN_ID = 2

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_STEPS_PER_PIECE = 50
_MIN_STEPS = 500_000


def plan_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split and pack documents using the default tokenizer, capacity and EOS token."""
    pieces = split_documents(
        docs,
        bpe.resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        CAPACITY,
        EOS_TOKEN_ID,
    )
    return pack_pieces(pieces, CAPACITY)


def split_documents(
    docs: DataFrame,
    tokenizer: Path | str,
    capacity: int,
    eos_id: int,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if ``with_ids`` is set,
    ``ids``. The checksum is computed over the ids as little-endian 32-bit integers.

    ``eos_id`` is appended to every document, so null or empty text yields one token. Only documents
    longer than ``capacity`` are split: the first piece holds the remainder and the others are full.
    Duplicate rows and null ids are processed like any other row. Other columns are ignored.
    """
    vocabulary = bpe.Vocabulary(tokenizer)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe.Encoder(vocabulary)
        for batch in batches:
            doc_ids = batch["doc_id"]
            for ids in encoder.encode(batch["text"]):
                pieces = _build_piece_batch(doc_ids[: len(ids)], ids, capacity, eos_id)
                yield pieces if with_ids else pieces.drop_columns("ids")
                doc_ids = doc_ids[len(ids) :]

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        encode_and_split, _PIECE_SCHEMA + ", ids array<int>" * with_ids
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_size: int = 100_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, replacing those columns if present.

    Expects narrow rows with a ``length`` from 1 to ``capacity``. Sequences are filled contiguously,
    longest piece first. Shards of about ``shard_size`` pieces are packed independently, which costs
    about one extra sequence per shard. Every row is assigned, including duplicates, and empty input
    produces empty output.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    n_shards = max(math.ceil(pieces.count() / shard_size), 1)
    keyed = pieces.select(
        F.struct("*").alias("row"), "length", F.xxhash64("*").alias("hash")
    )
    keyed = keyed.withColumn("shard", F.pmod("hash", F.lit(n_shards)).cast("int"))
    schema = (
        StructType([keyed.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = map_shards(keyed, lambda shard: _pack_shard(shard, capacity), schema)
    return packed.select("row.*", "sequence_id", "offset")


def build_sequences(
    docs: DataFrame, tokenizer: Path | str, capacity: int, eos_id: int
) -> DataFrame:
    """Build training rows: ``sequence_id``, ``ids``, and per-piece ``doc_ids`` and ``offsets``."""
    pieces = split_documents(docs, tokenizer, capacity, eos_id, with_ids=True)
    pieces = stored(pieces.withColumn("number", F.monotonically_increasing_id()))
    assignments = pack_pieces(pieces.select("number", "length"), capacity)
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        assignments.join(pieces, "number")
        .groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.flatten("parts.ids").alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_lists: pa.Array, capacity: int, eos_id: int
) -> pa.RecordBatch:
    ids, offsets = arrays.flatten_lists(token_lists)
    ids, doc_lengths = (
        np.insert(ids, offsets[1:], eos_id).astype("<i4"),
        np.diff(offsets) + 1,
    )
    n_pieces = -(-doc_lengths // capacity)
    doc_idx = arrays.parent_indices(n_pieces)
    piece_idx = arrays.concat_ranges(0, n_pieces)
    ends = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
    lengths = np.minimum(ends, capacity)
    bounds = arrays.lengths_to_offsets(lengths)
    checksums = [zlib.crc32(ids[start:end]) for start, end in zip(bounds, bounds[1:])]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids_crc32": pa.array(checksums, pa.int64()),
            "ids": arrays.list_array(ids, bounds),
        }
    )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """Bin-pack a shard, assigning the n-th piece of each length to the n-th slot of that length."""
    shard = shard.sort_by([("length", "ascending"), ("hash", "ascending")])
    max_steps = max(_MIN_STEPS, _STEPS_PER_PIECE * len(shard))
    bins = bin_completion.pack(shard["length"].to_numpy().tolist(), capacity, max_steps)
    lengths = np.array(list(chain.from_iterable(bins)))
    n_pieces = np.array(list(map(len, bins)))
    bin_idx = arrays.parent_indices(n_pieces)
    starts = arrays.lengths_to_offsets(lengths)[:-1]
    offsets = starts - starts[arrays.lengths_to_offsets(n_pieces)[:-1]][bin_idx]
    order = np.argsort(lengths, kind="stable")
    sequence_ids = bin_idx[order] + (shard["shard"][0].as_py() << 32)
    return pa.table(
        {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets[order]}
    )
