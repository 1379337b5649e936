"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "block content digest hash key kept length line node offset row salt score shard".split()


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` words from random syllables, including non-ASCII ones."""
    syllables = "ka lo mi ru te sha vin dor él ün çe 世 po ba ne zu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows with null, empty and very long texts, null IDs, and a duplicate row and ID."""
    rng = random.Random(first_id)
    text = random_text(rng, 40)
    long_text = random_text(rng, 40_000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "😀\x00",
        long_text,
        long_text + " end",
        "a" * 70_000,
    ]
    duplicate_id = first_id + len(texts)
    return [
        *enumerate(texts, first_id),
        *[(duplicate_id, text)] * 2,
        (duplicate_id, random_text(rng, 30)),
        (None, text),
        (None, random_text(rng, 30)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS
) -> DataFrame:
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    df = spark.createDataFrame(rows, schema).coalesce(3).checkpoint()
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
