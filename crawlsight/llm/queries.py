"""Queries that run each operator on a full table in a data directory, using production settings.

When an operator's output is as large as the corpus, the query returns sizes and digests instead,
which can be used to compare runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.llm import (
    bpe,
    exact_dedup,
    html_extraction,
    jaccard_join,
    line_dedup,
    neighbours,
    packing,
    quotations,
    substring_dedup,
    toxicity,
)
from crawlsight.llm.frames import stored
from crawlsight.llm.tables import read

WORD_TOKENIZER = "word_bpe_49k.json"


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = bpe.resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    docs = read(spark, data_dir, "documents")
    encoded = docs.select(
        "doc_id", bpe.encode_and_decode("text", tokenizer).alias("tokens")
    )
    ids = F.col("tokens.ids")
    return encoded.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical document and size of each document's exact-duplicate group."""
    duplicates = exact_dedup.find_exact_duplicates(read(spark, data_dir, "documents"))
    return duplicates.withColumnRenamed("digest", "text_sha256")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication statistics and a digest of the remaining text.

    Spans of at least 50 bytes that occur in an earlier document count as duplicates.
    """
    deduplicated = substring_dedup.find_repeated_passages(
        read(spark, data_dir, "documents")
    )
    n_bytes = F.col("n_bytes")
    return deduplicated.select(
        "doc_id",
        n_bytes,
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in packed sequences of at most 1024 tokens."""
    return packing.plan_sequences(read(spark, data_dir, "documents"), tokenizer_dir)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained without the held-out labels."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    lexicon = toxicity.learn_lexicon(docs, labels.where(~toxicity.is_held_out()))
    scored = docs.select(
        "doc_id",
        toxicity.is_held_out().alias("held_out"),
        toxicity.toxicity_score("text", lexicon).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and match count.

    Uses a Jaccard similarity threshold of 0.8 on five-word shingles.
    """
    return jaccard_join.find_near_duplicates(read(spark, data_dir, "documents"))


def nearest_neighbours(
    spark: SparkSession, data_dir: str, query_step: int = 20
) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is a multiple of ``query_step``."""
    vectors = read(spark, data_dir, "embeddings")
    index = stored(neighbours.build_index(vectors))
    return neighbours.search_index(
        index, vectors.where(F.col("vec_id") % query_step == 0)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    texts = html_extraction.extract_main_text(read(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines from documents, keeping the first occurrence."""
    return line_dedup.deduplicate_lines(read(spark, data_dir, "documents"))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each conversation to transcripts in reply order, with quoted text removed."""
    return quotations.build_transcripts(read(spark, data_dir, "conversations"))
