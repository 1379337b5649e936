"""Scores texts for toxicity with a weighted lexicon, and learns such a lexicon from labels.

The weights of matched terms are summed and normalized for text length. The squared sum is treated
as the odds of toxicity, so an isolated match scores low while several matches score high.

Training starts from a seed lexicon of common English insults. Spark computes per-class document
frequencies for every word and word prefix, so term selection works for any language. Weights are
fitted by maximum likelihood under a noisy-OR model, where each match is an independent cause.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsight.llm import arrays
from crawlsight.llm.folding import CharacterNormalizer, undisguised_character
from crawlsight.llm.frames import get_shuffle_partitions, stored
from crawlsight.llm.lexicon import Lexicon, LexiconMatcher
from crawlsight.llm.shingles import shingle_sets

THRESHOLD = 0.3
MAX_EXAMPLES = 10_000
MAX_TERMS = 2_000

# Common English insults and profanity, with exceptions for benign phrases that contain them.
SEED_LEXICON = Lexicon(
    weights={
        **dict.fromkeys(
            ("asshole*", "bitch*", "dumbass*", "fuck*", "kill yourself", "scumbag*"), 1
        ),
        **dict.fromkeys(
            ("bastard", "cretin", "idiot*", "imbecile*", "moron*", "shit*", "scum"), 0.5
        ),
        **dict.fromkeys(
            ("dumb", "jerk", "loser", "pathetic", "shut up", "stupid", "trash"), 0.25
        ),
    },
    exceptions=(
        "bastard sword",
        "dumb waiter",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pathetic fallacy",
        "shitake*",
        "soap scum",
        "take out the trash",
        "trash bag*",
        "trash can",
    ),
)

_BATCH_BYTES = 1 << 18
_COUNT_BATCH_BYTES = 4 << 20
_STEM_LENGTHS = range(3, 9)
_WORDS_PER_VOTE = 150
# Minimum toxic-to-clean frequency ratio and log-likelihood ratio for a term to be selected.
_MIN_LIFT = 10
_MIN_EVIDENCE = 4
_PRIOR_STRENGTH = 1.0
_FITTING_STEPS = 300


def toxicity_score(text: Column | str, lexicon: Lexicon = SEED_LEXICON) -> Column:
    """Score the full, untruncated text from 0 to 1. Null or empty text scores close to 0."""
    weights = np.array(list(lexicon.weights.values()), float)

    @F.arrow_udf("double")
    def lexicon_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for texts in batches:
            for row_slice in arrays.text_slices(texts, _BATCH_BYTES):
                matches = matcher.find(texts[row_slice])
                weighted_sum = np.bincount(
                    matches.rows,
                    weights[matches.terms] * matches.shares,
                    len(texts[row_slice]),
                )
                odds = np.square(weighted_sum + lexicon.baseline)
                yield pa.array(odds / (1 + odds))

    return lexicon_score(text)


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores below the threshold, unchanged and with duplicates."""
    return docs.where(toxicity_score("text", lexicon) < threshold)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = SEED_LEXICON,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Extend ``seed`` with up to ``max_terms`` terms and as many exceptions, then fit all weights.

    ``labels`` has columns ``doc_id`` and ``toxic``. Up to ``max_examples`` per class are sampled by
    id hash, and their texts are approximately deduplicated. Null ids and labels are ignored, and an
    id with conflicting labels is treated as toxic. If either class has no examples, ``seed`` is
    returned unchanged.
    """
    examples = _sample_examples(docs, labels, max_examples)
    n_toxic, n_clean = examples.select(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    if not n_toxic or not n_clean:
        return seed
    counts = stored(
        examples.mapInArrow(_count_terms, "term string, toxic double, clean double")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic + clean > 1")
    )
    terms = _select_discriminative_terms(counts, n_toxic, n_clean, max_terms)
    exceptions = [
        *seed.exceptions,
        *_find_exception_words(counts, terms, n_toxic / n_clean, max_terms),
    ]
    return _fit_weights(
        examples, Lexicon(dict.fromkeys(terms, 0) | dict(seed.weights), exceptions)
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max(F.col("toxic").cast("int")) > 0).alias("toxic")
    )
    clean, toxic = (
        doc_labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
        for label in (False, True)
    )

    @F.arrow_udf("long")
    def min_shingle_hash(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, 5)
        min_hashes = np.append(sets.values.view(np.int64), 0)[sets.offsets[:-1]]
        return pa.array(np.where(sets.sizes > 0, min_hashes, 0))

    # Safe to broadcast because each class is limited to max_examples rows.
    sample = docs.select("doc_id", "text").join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    fingerprinted = sample.select(
        "toxic", "text", min_shingle_hash("text").alias("kind")
    )
    deduplicated = fingerprinted.groupBy("kind", "toxic").agg(
        F.min("text").alias("text")
    )
    return stored(
        deduplicated.repartition(get_shuffle_partitions(docs), "kind").drop("kind")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield weighted toxic and clean document frequencies for each batch's words and stems."""
    normalizer = CharacterNormalizer(undisguised_character)
    for batch in batches:
        for row_slice in arrays.text_slices(batch["text"], _COUNT_BATCH_BYTES):
            texts = batch["text"][row_slice]
            chunks = (
                texts[chunk_slice]
                for chunk_slice in arrays.text_slices(texts, _BATCH_BYTES)
            )
            normalized = "".join(
                normalizer.fold(chunk.to_numpy(False))[0] for chunk in chunks
            )
            lines = pc.ascii_trim_whitespace(pa.array(normalized.split("\n")[:-1]))
            is_toxic = batch["toxic"][row_slice].to_numpy(False)
            yield from _count_words_and_stems(
                pc.ascii_split_whitespace(lines), is_toxic
            )


def _count_words_and_stems(
    token_lists: pa.Array, is_toxic: np.ndarray
) -> Iterator[pa.RecordBatch]:
    words = token_lists.flatten().dictionary_encode()
    word_ids = words.indices.to_numpy()
    doc_indices = token_lists.value_parent_indices().to_numpy()
    length_weights = _WORDS_PER_VOTE / np.bincount(doc_indices)
    yield _aggregate_term_counts(
        words.dictionary, word_ids, doc_indices, length_weights, is_toxic
    )
    lengths = pc.utf8_length(words.dictionary).to_numpy()
    for length in _STEM_LENGTHS:
        is_longer = lengths[word_ids] > length
        word_ids = word_ids[is_longer]
        doc_indices = doc_indices[is_longer]
        stems = pc.utf8_slice_codeunits(words.dictionary, 0, length).dictionary_encode()
        wildcard_terms = pc.binary_join_element_wise(stems.dictionary, "*", "")
        yield _aggregate_term_counts(
            wildcard_terms,
            stems.indices.to_numpy()[word_ids],
            doc_indices,
            length_weights,
            is_toxic,
        )


def _aggregate_term_counts(
    vocabulary: pa.Array,
    term_ids: np.ndarray,
    doc_indices: np.ndarray,
    length_weights: np.ndarray,
    is_toxic: np.ndarray,
) -> pa.RecordBatch:
    """Sum length-normalized term frequencies by class, capped at 1 per term and document."""
    pairs, counts = np.unique(
        term_ids.astype(np.int64) << 32 | doc_indices, return_counts=True
    )
    term_ids, doc_indices = pairs >> 32, pairs & 0xFFFFFFFF
    weighted_counts = np.minimum(counts * length_weights[doc_indices], 1)
    class_counts = {
        label: np.bincount(
            term_ids, weighted_counts * mask[doc_indices], len(vocabulary)
        ).astype(float)
        for label, mask in (("toxic", is_toxic), ("clean", ~is_toxic))
    }
    return pa.record_batch({"term": vocabulary, **class_counts}).filter(
        sum(class_counts.values()) > 0
    )


def _select_discriminative_terms(
    counts: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> list[str]:
    """Select the terms most associated with toxic examples, ranked by log-likelihood ratio."""
    toxic, clean = F.col("toxic"), F.col("clean")
    pooled_rate = (toxic + clean) / (n_toxic + n_clean)
    log_likelihood_ratio = sum(
        F.when(observed > 0, observed * F.log(observed / (pooled_rate * n))).otherwise(
            0
        )
        for observed, n in ((toxic, n_toxic), (clean, n_clean))
    )
    candidates = counts.where(
        (toxic * n_clean >= _MIN_LIFT * clean * n_toxic)
        & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    top_terms = candidates.orderBy(log_likelihood_ratio.desc(), "term").limit(max_terms)
    return _drop_redundant_stems(dict(top_terms.select("term", "toxic").collect()))


def _drop_redundant_stems(toxic_counts: dict[str, float]) -> list[str]:
    """Drop each stem for which one more specific term reaches at least 90% of its toxic count."""
    redundant_stems = {
        stem
        for term, count in toxic_counts.items()
        for stem in (f"{term[:length]}*" for length in _STEM_LENGTHS)
        if stem != term and count >= 0.9 * toxic_counts.get(stem, 0)
    }
    return [term for term in toxic_counts if term not in redundant_stems]


def _find_exception_words(
    counts: DataFrame, terms: list[str], class_ratio: float, max_exceptions: int
) -> list[str]:
    """Find false positives: words that match a selected stem but have low toxic-to-clean lift."""
    stems = [term[:-1] for term in terms if term.endswith("*")]
    prefixes = F.array(*(F.substring("term", 1, length) for length in _STEM_LENGTHS))
    words = counts.where(~F.col("term").endswith("*") & (F.col("clean") > 1))
    benign_words = words.where(F.col("toxic") < F.col("clean") * class_ratio * 3).where(
        F.exists(prefixes, lambda prefix: prefix.isin(stems))
    )
    return [
        row.term
        for row in benign_words.orderBy(F.desc("clean"), "term")
        .limit(max_exceptions)
        .collect()
    ]


def _fit_weights(examples: DataFrame, prior: Lexicon) -> Lexicon:
    """Fit the weights by expectation-maximization (EM), regularized towards ``prior``.

    Responsibility for a toxic example is split among its matched terms. A term that only co-occurs
    with stronger predictors receives less on each iteration and is eventually pruned.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LexiconMatcher(prior)
        for batch in batches:
            for row_slice in arrays.text_slices(batch["text"], _BATCH_BYTES):
                matches = matcher.find(batch["text"][row_slice])
                pairs, pair_indices = np.unique(
                    matches.rows << 32 | matches.terms, return_inverse=True
                )
                offsets = np.searchsorted(
                    pairs >> 32, np.arange(row_slice.stop - row_slice.start + 1)
                )
                term_ids = arrays.list_array(pairs.astype(np.int32), offsets)
                frequencies = arrays.list_array(
                    np.bincount(pair_indices, matches.shares).astype(float), offsets
                )
                yield pa.record_batch(
                    {
                        "toxic": batch["toxic"][row_slice],
                        "terms": term_ids,
                        "shares": frequencies,
                    }
                )

    schema = "toxic boolean, terms array<int>, shares array<double>"
    features = examples.mapInArrow(extract_features, schema).toArrow()
    term_ids, offsets = arrays.flatten_lists(features["terms"])
    frequencies, _ = arrays.flatten_lists(features["shares"])
    doc_indices = arrays.parent_indices(np.diff(offsets))
    is_toxic = features["toxic"].to_numpy()
    prior_weights = np.array(list(prior.weights.values()), float)
    exposure = np.bincount(term_ids, frequencies, len(prior_weights)) + _PRIOR_STRENGTH
    weights, baseline = np.ones(len(prior_weights)), prior.baseline
    for _ in range(_FITTING_STEPS):
        total_rate = (
            np.bincount(doc_indices, weights[term_ids] * frequencies, len(is_toxic))
            + baseline
        )
        posterior_scale = is_toxic / -np.expm1(-total_rate)
        expected_counts = weights * np.bincount(
            term_ids, frequencies * posterior_scale[doc_indices], len(prior_weights)
        )
        weights = (expected_counts + _PRIOR_STRENGTH * prior_weights) / exposure
        baseline = (baseline * posterior_scale.sum() + prior.baseline) / (
            len(is_toxic) + 1
        )
    fitted_weights = {
        term: round(weight, 4)
        for term, weight in zip(prior.weights, weights.tolist())
        if weight > 0.01
    }
    # Keep the prior baseline because the sample does not reflect the true class distribution.
    return Lexicon(fitted_weights, prior.exceptions, prior.baseline)
