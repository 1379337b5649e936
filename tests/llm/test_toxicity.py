"""Test obfuscated term matching and lexicon learning. All insults here are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crawlsight.llm import toxicity
from crawlsight.llm.lexicon import Lexicon, LexiconMatcher
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, random_text

LEXICON = Lexicon(
    {"idiot*": 2, "trash": 1, "shut up": 1, "ass": 1}, ["trash can", "idiot-proof*"]
)


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOTS!", ["idiot*"]),
        ("1d10t, tr@$h", ["idiot*", "trash"]),
        ("іdіοt ｔｒａｓｈ", ["idiot*", "trash"]),
        ("id\u200bio\u0336t", ["idiot*"]),
        ("shut,\n  up trash trash", ["shut up", "trash", "trash"]),
        ("class 455 trashy", []),
        ("an idiot-proofed trash can, you trash", ["trash"]),
        ("trash candy", ["trash"]),
    ],
)
def test_finds_lexicon_terms(text, terms):
    matches = LexiconMatcher(LEXICON).find(pa.array(["shut", "up", None, text, "can"]))
    assert [list(LEXICON.weights)[term_index] for term_index in matches.terms] == terms
    assert set(matches.rows) <= {3}


def test_score_decreases_with_length_but_counts_terms_at_any_position(cluster):
    rows = [(size, "word " * size + "idiot") for size in (0, 300, 200_000)] + [
        (200_001, "word")
    ]
    scored_df = documents(cluster, rows).select(
        "doc_id", toxicity.toxicity_score("text", LEXICON)
    )
    short, medium, long, clean = (score for _, score in sorted(scored_df.collect()))
    assert 1 > short > medium > long > clean > 0


def test_drop_toxic_keeps_edge_case_rows(cluster, no_docs):
    rows = edge_case_rows(0)
    docs_df = documents(cluster, [*rows, (None, "you idiot"), (0, "trash")])
    assert_same_rows(toxicity.drop_toxic(docs_df, LEXICON), documents(cluster, rows))
    assert toxicity.drop_toxic(no_docs, Lexicon({})).collect() == []


def test_learns_new_language_despite_duplicates_and_invalid_labels(cluster):
    def make_text(is_toxic: bool) -> str:
        insults = [f"grimx{random_text(rng, 1)}" for _ in range(4 * is_toxic)]
        return " ".join(
            [random_text(rng, 80), *insults, *["grimx"] * (rng.random() < 0.3)]
        )

    rng = random.Random(6)
    rows = [(doc_id, make_text(doc_id % 5 == 0)) for doc_id in range(400)]
    rows += [
        (doc_id, f"{rows[0][1]} {random_text(rng, 1)}")
        for doc_id in range(400, 1400, 5)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] * 2 + [
        (None, 1),
        (1, None),
        (2000, 1),
    ]
    docs_df = documents(cluster, [*rows, *edge_case_rows(2000)])
    labels = documents(cluster, labels, "doc_id long, toxic int").where(
        ~toxicity.is_held_out()
    )
    lexicon = toxicity.learn_lexicon(docs_df, labels, max_examples=200)
    held_out_df = docs_df.where(toxicity.is_held_out() & (F.col("doc_id") < 2000))
    assert_same_rows(
        toxicity.drop_toxic(held_out_df, lexicon), held_out_df.where("doc_id % 5 > 0")
    )


def test_returns_seed_lexicon_when_a_class_is_missing(cluster):
    labels_df = cluster.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert (
        toxicity.learn_lexicon(documents(cluster, [(1, "a")]), labels_df, LEXICON)
        == LEXICON
    )
