"""A weighted lexicon and an Aho-Corasick matcher that handles obfuscated spellings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa

from crawlsight.llm.folding import CharacterNormalizer, undisguised_character

# Sublinear length normalisation: a match carries less weight in a longer text.
_WORDS_PER_UNIT = 100
_LENGTH_POWER = 0.8


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus exception phrases inside which matches are ignored.

    A term matches a whole word or phrase. A trailing ``*`` makes it a prefix match.
    ``baseline`` is the weight of a text with no matches.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    baseline: float = 0.01


@dataclass(frozen=True)
class TermMatches:
    """Parallel arrays with each match's row index, term index and length normalisation factor."""

    rows: np.ndarray
    terms: np.ndarray
    shares: np.ndarray


class LexiconMatcher:
    """Finds all terms and exception phrases of a lexicon in one pass over the normalised texts."""

    def __init__(self, lexicon: Lexicon):
        self._folding = CharacterNormalizer(undisguised_character)
        self._automaton = ahocorasick.Automaton()
        phrases = [*lexicon.weights, *lexicon.exceptions]
        normalised = self._folding.fold(phrases)[0].split("\n")
        patterns = [
            text.rstrip() if raw.endswith("*") else text
            for raw, text in zip(phrases, normalised)
        ]
        for pattern_id, pattern in enumerate(patterns):
            if pattern.strip():
                self._automaton.add_word(pattern, pattern_id)
        self._automaton.make_automaton()
        self._lengths = np.array(list(map(len, patterns)), int)
        self._n_terms = len(lexicon.weights)

    def find(self, texts: pa.Array) -> TermMatches:
        """Return all term matches that are not contained in an exception phrase."""
        normalised, offsets, n_words = self._folding.fold(texts.to_numpy(False))
        matches = self._automaton.iter(normalised) if len(self._automaton) else ()
        ends, pattern_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        is_term = pattern_ids < self._n_terms
        # Sort by start offset, then drop any term whose end is covered by a preceding exception.
        order = np.lexsort((is_term, ends - self._lengths[pattern_ids]))
        ends = ends[order]
        pattern_ids = pattern_ids[order]
        is_term = is_term[order]
        is_valid = is_term & (np.maximum.accumulate(np.where(is_term, -1, ends)) < ends)
        rows = np.searchsorted(offsets, ends[is_valid], "right") - 1
        return TermMatches(
            rows,
            pattern_ids[is_valid],
            (1 + n_words[rows] / _WORDS_PER_UNIT) ** -_LENGTH_POWER,
        )
