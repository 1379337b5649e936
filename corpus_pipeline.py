"""Pipeline that turns raw documents into a packing plan for training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the
last return the columns of ``docs``. See each operator's docstring for edge-case handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.llm import exact_dedup, jaccard_join, packing, substring_dedup, toxicity
from crawlsight.llm.frames import stored
from crawlsight.llm.tables import read


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept. Held-out labels are excluded from training.
    """
    train_labels = read(spark, sf_dir, "labels").where(~toxicity.is_held_out())
    lexicon = toxicity.learn_lexicon(read(spark, sf_dir, "documents"), train_labels)
    return toxicity.drop_toxic(docs, lexicon)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the last document. Null and empty texts are treated as equal."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster. Texts without words are kept."""
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document and recompute ``n_chars``. All rows are kept."""
    deduped_docs = substring_dedup.remove_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduped_docs
    return deduped_docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. An empty text counts as one token."""
    return packing.plan_sequences(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
