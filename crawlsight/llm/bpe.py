"""Vectorised byte-pair encoding (BPE) and decoding of columns, using a tokenizer file.

Each task splits its texts into chunks at spaces and deduplicates them. Uncached chunks are
normalised and pre-tokenized into words as the file specifies. The symbols of all these words are
stored in one flat array and merged iteratively: in each round, every word merges its lowest-ranked
pair. Ranks are looked up by binary search over the sorted pair keys.

The ids match those of the ``tokenizers`` library without added special tokens, truncation or
padding. A special token that appears literally in a text is encoded as that token.
"""

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from crawlsight.llm import arrays

_BATCH_BYTES = 6 << 20
_BATCH_IDS = 1 << 19
_CHUNKS_PER_MERGE = 16_384
_REMEMBERED_BYTES = 8 << 20
_NO_RANK = np.iinfo(np.int32).max

# Possible first bytes of a whitespace character. A space before any other byte starts a new word.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# Default byte-level pre-tokenization pattern, used unless the tokenizer file defines its own.
_BYTE_LEVEL_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory, name)


def encode(text: Column | str, tokenizer_path: Path | str) -> Column:
    """Encode text as token ids without truncation. Null or empty text yields an empty array."""
    vocabulary = Vocabulary(tokenizer_path)

    @F.arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            yield from encoder.encode(texts)

    return bpe_encode(text)


def decode(ids: Column | str, tokenizer_path: Path | str) -> Column:
    """Decode token ids to text, including special tokens. Unknown and null ids are skipped."""
    vocabulary = Vocabulary(tokenizer_path)

    @F.arrow_udf("string")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            offsets = arrays.lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            for rows in arrays.bounded_slices(offsets, _BATCH_IDS):
                yield vocabulary.decode(id_lists[rows])

    return bpe_decode(ids)


def encode_and_decode(text: Column | str, tokenizer_path: Path | str) -> Column:
    """Return a struct of token ``ids`` and their ``decoded`` text, computed in a single UDF."""
    vocabulary = Vocabulary(tokenizer_path)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for ids in chain.from_iterable(map(encoder.encode, batches)):
            yield pa.StructArray.from_arrays(
                [ids, vocabulary.decode(ids)], ["ids", "decoded"]
            )

    return bpe_round_trip(text)


class Vocabulary:
    """Lookup tables for a byte-level BPE tokenizer whose words have spaces only at the start."""

    def __init__(self, path: Path | str):
        text = Path(path).read_text(encoding="utf-8")
        spec = json.loads(text)
        _validate_tokenizer_spec(spec)
        self.normalizer = Tokenizer.from_str(text).normalizer
        self.word_pattern = _compile_word_pattern(spec["pre_tokenizer"])
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first))})"
        )

        ids = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        byte_map = _byte_alphabet()
        alphabet = list(map(chr, sorted(byte_map, key=byte_map.get)))
        self.inner_symbols = np.array([ids[char] for char in alphabet], np.int32)
        self.last_symbols = np.array(
            [ids[char + suffix] for char in alphabet], np.int32
        )

        merges = spec["model"]["merges"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        keys = np.array(
            [ids[left] << 32 | ids[right] for left, right in pairs], np.int64
        )
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(order, _NO_RANK).astype(np.int32)
        self.merged = np.array([ids[left + right] for left, right in pairs], np.int32)

        self.decodes_bytes = spec["decoder"] is not None
        tokens = [None] * (max(chain(ids.values(), self.special.values())) + 1)
        for token, token_id in (ids | self.special).items():
            as_bytes = self.decodes_bytes and all(
                ord(char) in byte_map for char in token
            )
            tokens[token_id] = (
                token.translate(byte_map).encode("latin-1") if as_bytes else token
            )
        self.spellings = pa.array(tokens, pa.binary())

    def encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode short binary chunks, returning flattened token ids and per-chunk offsets."""
        texts = [chunk.decode(errors="replace") for chunk in chunks.to_numpy(False)]
        splits = self._words(texts)
        # Special tokens are represented by null placeholders in the word lists.
        has_special = np.any(
            [pc.match_substring(chunks, token) for token in self.special], axis=0
        )
        special_ids = []
        for row in np.flatnonzero(has_special):
            parts = self.special_pattern.split(texts[row])
            splits[row] = [
                word for words in self._words(parts[::2]) for word in (None, *words)
            ][1:]
            special_ids += map(self.special.get, parts[1::2])
        words = pa.array(
            list(chain.from_iterable(splits)), pa.string()
        ).dictionary_encode()
        ids, lengths = self.merge(*arrays.flatten_bytes(words.dictionary))
        word_indices = words.indices.fill_null(-1).to_numpy().copy()
        word_indices[word_indices < 0] = len(lengths) + np.arange(len(special_ids))
        ids, offsets = arrays.take_sequences(
            np.append(ids, np.array(special_ids, np.int32)),
            arrays.lengths_to_offsets(
                np.append(lengths, np.ones(len(special_ids), int))
            ),
            word_indices,
        )
        return ids, offsets[arrays.lengths_to_offsets(list(map(len, splits)))]

    def merge(
        self, word_bytes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges, returning flattened token ids and the token count of each word."""
        lengths = np.diff(offsets)
        word_idx = arrays.parent_indices(lengths).astype(np.int32)
        symbols = self.inner_symbols[word_bytes]
        last = offsets[1:] - 1
        symbols[last] = self.last_symbols[word_bytes[last]]
        ranks = self._ranks(symbols, word_idx, np.arange(len(symbols)))
        done_symbols = [symbols[:0]]
        done_words = [word_idx[:0]]
        while len(symbols):
            bounds = arrays.run_offsets(word_idx)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            is_active = min_ranks != _NO_RANK
            done = np.flatnonzero(~is_active)
            done_symbols.append(symbols[done])
            done_words.append(word_idx[done])
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            symbols[merge_idx] = self.merged[ranks[merge_idx]]
            is_active[merge_idx + 1] = False
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            word_idx = word_idx[active]
            ranks = ranks[active]
            changed = np.flatnonzero(ranks < 0)
            ranks[changed] = self._ranks(symbols, word_idx, changed)
        word_idx = np.concatenate(done_words)
        ids = np.concatenate(done_symbols)[np.argsort(word_idx, kind="stable")]
        return ids, np.bincount(word_idx, minlength=len(lengths))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode token bytes to text, or join tokens with spaces if no decoder is configured."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.spellings)))
        tokens = self.spellings.take(pc.if_else(in_range, ids, None))
        offsets = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        if tokens.null_count:
            offsets = arrays.lengths_to_offsets(tokens.is_valid().to_numpy(False))[
                offsets
            ]
        token_lists = arrays.list_array(tokens.drop_null(), offsets)
        if not self.decodes_bytes:
            return pc.binary_join(token_lists, b" ").view(pa.string())
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _words(self, texts: list[str]) -> list[list[str]]:
        if self.normalizer is not None:
            texts = map(self.normalizer.normalize_str, texts)
        return list(map(self.word_pattern.findall, texts))

    def _ranks(
        self, symbols: np.ndarray, word: np.ndarray, idx: np.ndarray
    ) -> np.ndarray:
        """Return merge ranks for the pairs starting at ``idx``, with one lookup per unique pair."""
        next_idx = np.minimum(idx + 1, len(symbols) - 1)
        pairs = pc.dictionary_encode(
            symbols[idx].astype(np.int64) << 32 | symbols[next_idx]
        )
        keys = pairs.dictionary.to_numpy()
        key_idx = np.searchsorted(self.pair_keys, keys)
        ranks = np.where(
            self.pair_keys[key_idx] == keys, self.pair_ranks[key_idx], _NO_RANK
        )
        same_word = (word[idx] == word[next_idx]) & (next_idx > idx)
        return np.where(same_word, ranks.take(pairs.indices.to_numpy()), _NO_RANK)


class Encoder:
    """Per-task text encoder with a size-bounded cache of encoded chunks."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._chunks = pa.array([], pa.binary())
        self._ids = np.empty(0, np.int32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text in small batches, preserving input order."""
        for batch in arrays.text_slices(texts, _BATCH_BYTES):
            data, offsets = arrays.flatten_bytes(texts[batch])
            is_boundary = np.zeros(len(data) + 1, bool)
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary[spaces] = ~_MAY_BE_SPACE[data[1:][spaces]]
            is_boundary[offsets] = True
            chunk_offsets = np.flatnonzero(is_boundary)
            cache_indices = self._number(arrays.binary_array(data, chunk_offsets))
            first_chunks = np.searchsorted(chunk_offsets, offsets)
            for rows in arrays.bounded_slices(offsets, _BATCH_IDS):
                bounds = first_chunks[rows.start : rows.stop + 1]
                selected = cache_indices[bounds[0] : bounds[-1]]
                ids, id_offsets = arrays.take_sequences(
                    self._ids, self._offsets, selected
                )
                yield arrays.list_array(ids, id_offsets[bounds - bounds[0]])

    def _number(self, chunks: pa.Array) -> np.ndarray:
        """Encode any uncached chunks and return the cache index of each input chunk."""
        # Evict the newest entries, since frequent chunks tend to be cached early.
        byte_offsets = arrays.flatten_bytes(self._chunks)[1]
        n_cached = int(np.searchsorted(byte_offsets, _REMEMBERED_BYTES, "right")) - 1
        dict_encoded = pa.concat_arrays(
            [self._chunks[:n_cached], chunks]
        ).dictionary_encode()
        self._chunks = dict_encoded.dictionary
        ids = [self._ids[: self._offsets[n_cached]]]
        offsets = [self._offsets[: n_cached + 1]]
        for start in range(n_cached, len(self._chunks), _CHUNKS_PER_MERGE):
            new_chunks = self._chunks[start : start + _CHUNKS_PER_MERGE]
            new_ids, new_offsets = self._vocabulary.encode_chunks(new_chunks)
            ids.append(new_ids)
            offsets.append(new_offsets[1:] + offsets[-1][-1])
        self._ids, self._offsets = np.concatenate(ids), np.concatenate(offsets)
        return dict_encoded.indices[n_cached:].to_numpy()


def _drop_overlapping_pairs(idx: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs (e.g. ``aaaa``)."""
    lengths = np.diff(arrays.run_offsets(idx - np.arange(len(idx))))
    return (
        idx
        if len(lengths) == len(idx)
        else idx[arrays.concat_ranges(0, lengths) % 2 == 0]
    )


def _byte_alphabet() -> dict[int, int]:
    """Map code points to bytes. Printable bytes map to themselves; the rest use 256 and up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return dict(zip(printable, printable)) | dict(enumerate(non_printable, start=256))


def _compile_word_pattern(pre_tokenizer: dict) -> re.Pattern:
    """Compile the pre-tokenizer regex, expanding Unicode classes as ``tokenizers`` defines them."""
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    split_configs = [
        (step["type"], step.get("behavior"), step.get("invert")) for step in splits
    ]
    if (
        byte_level["type"] != "ByteLevel"
        or byte_level["add_prefix_space"]
        or split_configs
        != ([] if byte_level["use_regex"] else [("Split", "Removed", True)])
    ):
        raise ValueError("the tokenizer must split by one pattern and work on bytes")
    pattern = splits[0]["pattern"]["Regex"] if splits else _BYTE_LEVEL_WORDS
    pattern, class_re = pattern.replace(r"\S", r"[^\s]"), r"\\p\{[LN]\}|\\s"
    bracketed = re.sub(
        rf"(\[.*?\])|{class_re}", lambda match: match[1] or f"[{match[0]}]", pattern
    )
    ranges = {
        name: _unicode_class_ranges(name) for name in set(re.findall(class_re, pattern))
    }
    return re.compile(re.sub(class_re, lambda match: ranges[match[0]], bracketed))


def _unicode_class_ranges(name: str) -> str:
    """Expand a character class to ranges via ``tokenizers``; Python's Unicode version differs."""
    # All letters, numbers and whitespace are in the first four Unicode planes.
    characters = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x40000))))
    runs = Split(Regex(f"{name}+"), "removed", invert=True).pre_tokenize_str(characters)
    return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run, _ in runs)


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or not spec["pre_tokenizer"]
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
