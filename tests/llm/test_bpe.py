"""Test BPE encoding and decoding against the tokenizers library."""

import json
import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crawlsight.llm import bpe
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, random_text

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0 \u3000\u0301'sSΣİaA1.😀",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|startoftext|>",
]


@cache
def both(name: str) -> tuple[bpe.Vocabulary, Tokenizer]:
    path = bpe.resolve_tokenizer_path(name)
    return bpe.Vocabulary(path), Tokenizer.from_file(str(path))


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    vocabulary, reference = both(name)
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = pa.concat_arrays(list(bpe.Encoder(vocabulary).encode(pa.array(texts))))
    assert ids.to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == reference.decode_batch(expected, False)


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_matches_reference_on_arbitrary_text(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", FILES)
def test_matches_reference_on_unicode_code_points(name):
    code_points = [*range(0xD800), *range(0xF8F0, 0x34000), *range(0xE0000, 0xE0200)]
    assert_matches_reference_tokenizer(
        name,
        [
            "".join(map(chr, code_points[i : i + 9]))
            for i in range(0, len(code_points), 9)
        ],
    )


@pytest.mark.parametrize("name", FILES)
def test_cache_eviction_does_not_change_output(monkeypatch, name):
    for setting in ("_BATCH_BYTES", "_REMEMBERED_BYTES", "_CHUNKS_PER_MERGE"):
        monkeypatch.setattr(bpe, setting, 200)
    rng = random.Random(0)
    assert_matches_reference_tokenizer(
        name, [random_text(rng, size) for size in range(0, 400, 13)]
    )


@pytest.mark.parametrize("name", FILES)
def test_decoding_invalid_ids_matches_reference(name):
    vocabulary, reference = both(name)
    id_lists = [
        random.Random(seed).choices([*range(256), 99_999], k=12) for seed in range(300)
    ]
    decoded = vocabulary.decode(
        pa.array([None, [None, -1], *id_lists], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == ["", "", *reference.decode_batch(id_lists, False)]


def test_column_round_trip_is_lossless(cluster, no_docs):
    path = bpe.resolve_tokenizer_path(FILES[1])
    rows = edge_case_rows(0)
    decoded_col = bpe.decode(bpe.encode("text", path), path)
    expected = [(doc_id, text or "") for doc_id, text in rows]
    assert_same_rows(documents(cluster, rows).select("doc_id", decoded_col), expected)
    assert no_docs.select(decoded_col).collect() == []


def test_rejects_unsupported_tokenizer(tmp_path):
    spec = json.loads(bpe.resolve_tokenizer_path(FILES[1]).read_text())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="must split by one pattern"):
        bpe.Vocabulary(tmp_path / "other.json")
