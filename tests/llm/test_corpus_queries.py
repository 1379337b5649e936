"""End-to-end tests for the corpus queries and pipeline."""

import hashlib
import html
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from crawlsight.llm import bpe, queries
from crawlsight.llm.__main__ import main
from crawlsight.llm.frames import stored
from crawlsight.llm.tables import read
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import replace_random_words, random_text

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def rows(spark, data_dir) -> list[tuple]:
    return read(spark, data_dir, "documents").select("doc_id", "text").collect()


def test_token_digests_match_reference(spark, data_dir, rows):
    reference = Tokenizer.from_file(
        str(bpe.resolve_tokenizer_path(queries.WORD_TOKENIZER))
    )
    expected = []
    for doc_id, text in rows:
        ids = reference.encode(text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc_id, len(ids), *(sha256(value.encode()) for value in digest_inputs))
        )
    assert_same_rows(queries.token_digests(spark, data_dir), expected)


def test_repeated_passages_match_brute_force(spark, data_dir, rows):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes),
        )
        for doc_id, n_bytes, spans, remaining_bytes in brute_force.repeated_passages(
            rows
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)


def test_near_duplicates_match_brute_force(spark, data_dir, rows):
    assert_same_rows(
        queries.near_copies(spark, data_dir), brute_force.near_duplicates(rows)
    )


def test_page_texts_match_article_content(spark, data_dir):
    expected = []
    for page_id, url, page in read(spark, data_dir, "pages").collect():
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, data_dir), expected)


def test_toxicity_on_held_out_labels(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, input_dir).where("held_out")
    labeled_pdf = scores_df.join(read(spark, input_dir, "labels"), "doc_id").toPandas()
    assert labeled_pdf[labeled_pdf.toxic == 1].predicted.mean() > 0.9
    assert labeled_pdf[labeled_pdf.toxic == 0].predicted.mean() < 0.01


def test_nearest_neighbours_command_recall(spark, data_dir, tmp_path):
    main(["nearest_neighbours", data_dir, f"--export={tmp_path / 'found'}"], spark)
    actual = (
        spark.read.parquet(str(tmp_path / "found"))
        .select("query_id", "vec_id")
        .collect()
    )
    embedding_rows = (
        read(spark, data_dir, "embeddings").select("vec_id", "embedding").collect()
    )
    ids, vectors = map(np.array, zip(*embedding_rows))
    expected = set()
    for query_idx in np.flatnonzero(ids % 20 == 0):
        nearest = np.argsort(-vectors @ vectors[query_idx])
        expected |= {
            (ids[query_idx], vec_id)
            for vec_id in ids[nearest[nearest != query_idx][:20]]
        }
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.99 * len(
        expected
    )


def write_folder(output_dir, texts: list[str | None]) -> str:
    docs = [
        {"doc_id": n, "text": text, "n_chars": text and len(text)}
        for n, text in enumerate(texts)
    ]
    pq.write_table(
        pa.Table.from_pylist(docs + docs[:2], DOCUMENTS),
        output_dir / "documents.parquet",
    )
    pq.write_table(LABELS.empty_table(), output_dir / "labels.parquet")
    return str(output_dir)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(0)
    text_a = random_text(rng, 200)
    text_b = random_text(rng, 50)
    passage = random_text(rng, 60)
    # The toxic example is synthetic test data.
    texts = [
        text_a,
        f"A {text_b}",
        f"a {text_b}",
        replace_random_words(rng, text_a, 1),
        "you stupid idiot, you moron",
    ]
    input_dir = write_folder(
        tmp_path, [*texts, f"{random_text(rng, 60)}<{passage}>", f"({passage})", None]
    )
    docs_df, ids_by_stage = read(spark, input_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES:
        previous_df, docs_df = docs_df, stored(stage(spark, docs_df, input_dir))
        assert previous_df.columns == DOCUMENTS.names
        ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert ids_by_stage[:4] == [
        [0, 0, 1, 1, 2, 3, 5, 6, 7],
        [0, 2, 3, 5, 6, 7],
        [0, 2, 5, 6, 7],
        [0, 2, 5, 6, 7],
    ]
    assert_same_rows(
        previous_df.where("doc_id > 5"), [(6, "()", None, 2), (7, "", None, 0)]
    )
    assert_same_rows(
        docs_df.where("doc_id > 5").select("doc_id", "length"), [(6, 2), (7, 1)]
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(tmp_path, [])).collect() == []
